"""License notice detection: MinHash LSH over text windows generates candidates, and shingle containment verifies them.

Templates are split into pieces short enough that any occurrence fits entirely within some window. This gives a lower
bound (``floor``) on the similarity between piece and window, and each template uses the band size that makes a
collision almost certain at that bound. Implemented entirely with Spark SQL expressions, and only the words around a
collision are shuffled.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_union,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exists,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cartloom.llm.columns import document_key, join_index, sanitise_text, with_findings
from cartloom.llm.license_notices import NOTICES
from cartloom.sources.scratch import materialize_to_parquet

# A word is a run of letters and digits; a version such as 2.0 is one word. A shingle is a word bigram.
_WORD_PATTERN = r"[\p{L}\p{N}]+(?:\.[0-9]+){0,3}"

# Sizes are measured in shingles.
_WINDOW, _STRIDE = 12, 4
_PIECE_LENGTH = _WINDOW - _STRIDE + 1
# Templates with at least this similarity floor use two hashes per band. All others use one hash per band.
_PAIRED_BAND_MIN_SIMILARITY = 0.5


def load_license_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a (license, text) DataFrame."""
    rows = array(*(struct(*map(lit, row)) for row in NOTICES))
    return spark.tvf.inline(rows).toDF("license", "text")


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    min_containment: float = 0.8,
    max_miss: float = 1e-3,
) -> DataFrame:
    """Add ``licenses``, a sorted array of (license, containment, first_word) with one entry per detected license.

    ``templates`` has ``license`` and ``text`` columns. A template matches a passage that contains at least a
    ``min_containment`` fraction of its distinct shingles, ignoring case and punctuation. ``max_miss`` bounds the false
    negative probability for a passage at that threshold. A match is dropped if a strictly better one covers all its
    words.

    Null or empty text yields an empty array. Templates with a null license or fewer than three words are ignored, and
    duplicate templates count once. Each row is evaluated on its own text, regardless of id or length.
    """
    templates = (
        load_license_templates(docs.sparkSession) if templates is None else templates
    )
    templates = materialize_to_parquet(
        _with_match_thresholds(templates, min_containment)
    )
    min_similarity = (
        templates.agg(F.min("floor")).first()[0] or _PAIRED_BAND_MIN_SIMILARITY
    )
    n_pairs = max(
        compute_required_bands(_PAIRED_BAND_MIN_SIMILARITY, 2, max_miss),
        ceil(compute_required_bands(min_similarity, 1, max_miss) / 2),
    )

    tokenised = docs.select(
        document_key().alias("document"), _extract_words().alias("words")
    )
    hashed = tokenised.withColumn("hashes", _hash_shingles(col("words")))
    starts = sequence(
        lit(0), greatest(size("hashes") - _PIECE_LENGTH, lit(0)), lit(_STRIDE)
    )
    windows = _with_band_keys(hashed.withColumn("start", explode(starts)), n_pairs)
    collisions = join_index(
        windows, materialize_to_parquet(_build_band_index(templates, n_pairs)), "key"
    )

    n_missing = size(
        array_except("piece", F.slice("hashes", col("start") + 1, _WINDOW))
    )
    aligned_start = col("start") - col("offset")
    passage_start = greatest(
        aligned_start - pmod(aligned_start, _WINDOW) - _STRIDE, lit(0)
    )
    passage = array_join(
        F.slice("words", passage_start + 1, col("n_shingles") + 3 * _WINDOW), " "
    )
    candidates = collisions.where(n_missing <= col("n_may_lack")).select(
        "document", "template", passage_start.alias("begin"), passage.alias("passage")
    )
    matches = _verify_candidates(candidates.distinct(), templates).where(
        col("containment") >= min_containment
    )
    annotated = with_findings(docs, _select_best_matches(matches))
    return annotated.withColumn("licenses", coalesce("licenses", array()))


def compute_required_bands(
    similarity: float, hashes_per_band: int, max_miss: float
) -> int:
    """Return the number of LSH bands needed for a false negative rate of at most ``max_miss`` at this similarity."""
    return ceil(log(max_miss) / log(1 - similarity**hashes_per_band))


def _with_match_thresholds(templates: DataFrame, min_containment: float) -> DataFrame:
    """Tokenise and deduplicate templates, then add their match thresholds.

    ``n_may_lack`` is the maximum number of shingles that can be missing from the best piece of a match, and ``floor``
    is the resulting lower bound on similarity.
    """
    tokenised = templates.select("license", _extract_words().alias("words")).where(
        "license IS NOT NULL AND size(words) >= 3"
    )
    n_shingles = size("words") - 1
    piece_length = least(n_shingles, lit(_PIECE_LENGTH))
    max_missing_shingles = floor(
        floor(n_shingles * (1 - min_containment) + 1e-9)
        / floor(n_shingles / piece_length)
    )
    return tokenised.distinct().withColumns(
        {
            "template": xxhash64("license", "words"),
            "n_shingles": n_shingles,
            "n_may_lack": max_missing_shingles,
            "floor": greatest(piece_length - max_missing_shingles, lit(1))
            / (_WINDOW + max_missing_shingles),
        }
    )


def _build_band_index(templates: DataFrame, n_pairs: int) -> DataFrame:
    last_offset = greatest(col("n_shingles") - _PIECE_LENGTH, lit(0))
    offsets = array_union(
        sequence(lit(0), last_offset, lit(_PIECE_LENGTH)), array(last_offset)
    )
    pieces = templates.withColumn("hashes", _hash_shingles(col("words"))).withColumn(
        "offset", explode(offsets)
    )
    pieces = pieces.withColumns(
        {"hashes": F.slice("hashes", col("offset") + 1, _PIECE_LENGTH), "start": lit(0)}
    )
    keyed = _with_band_keys(pieces, n_pairs).where(
        (col("band") == 0) == (col("floor") >= _PAIRED_BAND_MIN_SIMILARITY)
    )
    return keyed.select(
        "key",
        "template",
        "n_shingles",
        "n_may_lack",
        "offset",
        col("hashes").alias("piece"),
    )


def _with_band_keys(windows: DataFrame, n_pairs: int) -> DataFrame:
    """Emit three LSH keys per MinHash pair for the window at ``start``.

    Band 0 combines both hashes, while bands 1 and 2 use one each.
    """
    col_names = [f"shingle_{offset}" for offset in range(_WINDOW)]
    # Clamp out-of-range positions to the last shingle; repeating it does not affect the minimum.
    positions = [
        least(col("start") + offset, size("hashes") - 1) for offset in range(_WINDOW)
    ]
    expanded = windows.withColumns(
        {
            name: get("hashes", position)
            for name, position in zip(col_names, positions, strict=True)
        }
    )
    seeded = expanded.withColumn(
        "seed", explode(array(*(xxhash64(lit(i)) for i in range(n_pairs))))
    )
    first_minhash, second_minhash = (
        least(*(xxhash64(col(name).bitwiseXOR(seed)) for name in col_names))
        for seed in (col("seed"), bitwise_not("seed"))
    )
    keys = posexplode(array(xxhash64("one", "other"), "one", "other")).alias(
        "band", "key"
    )
    return seeded.withColumns({"one": first_minhash, "other": second_minhash}).select(
        *windows.columns, keys
    )


def _verify_candidates(candidates: DataFrame, templates: DataFrame) -> DataFrame:
    """Compute each candidate's exact containment from unhashed shingles, and the positions of the matching shingles."""
    template_shingles = templates.select(
        "template",
        "license",
        array_distinct(_build_shingles(col("words"))).alias("wanted"),
    )
    joined = candidates.join(template_shingles, "template").withColumn(
        "present", _build_shingles(split("passage", " "))
    )
    n_found = size(array_intersect("wanted", "present"))
    positions = transform(
        "present",
        lambda shingle, i: when(array_contains("wanted", shingle), col("begin") + i),
    )
    return joined.select(
        "document",
        "license",
        (n_found / size("wanted")).alias("containment"),
        n_found.alias("n_found"),
        array_compact(positions).alias("positions"),
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Return (document, licenses) with the best match per license, dropping any fully covered by a better match."""

    def get_rank_key(match: Column) -> Column:
        return array(match["containment"], match["n_found"])

    def is_not_subsumed(match: Column) -> Column:
        def subsumes_match(other: Column) -> Column:
            uncovered = array_except(match["positions"], other["positions"])
            return (get_rank_key(other) > get_rank_key(match)) & (size(uncovered) == 0)

        return ~exists("matches", subsumes_match)

    def build_summary(match: Column) -> Column:
        fields = {
            "license": match["license"],
            "containment": match["containment"],
            "first_word": match["positions"][0],
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    best_match = F.max(struct("containment", "n_found", "positions", "license")).alias(
        "best"
    )
    best_per_license = matches.groupBy("document", "license").agg(best_match)
    doc_matches = best_per_license.groupBy("document").agg(
        collect_list("best").alias("matches")
    )
    return doc_matches.select(
        "document",
        sort_array(
            transform(F.filter("matches", is_not_subsumed), build_summary)
        ).alias("licenses"),
    )


def _extract_words() -> Column:
    return regexp_extract_all(lower(sanitise_text()), lit(_WORD_PATTERN), 0)


def _bigram_slices(words: Column) -> list[Column]:
    return [
        F.slice(words, start, greatest(size(words) - 1, lit(0))) for start in (1, 2)
    ]


def _build_shingles(words: Column) -> Column:
    return zip_with(
        *_bigram_slices(words), lambda left, right: concat_ws(" ", left, right)
    )


def _hash_shingles(words: Column) -> Column:
    return zip_with(*_bigram_slices(words), lambda left, right: xxhash64(left, right))
