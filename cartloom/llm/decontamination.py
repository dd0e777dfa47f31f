"""Detect benchmark items in documents, including copies with different numbers, names or units.

Both sides are normalised to templates that replace these tokens with typed placeholders (slots). Sliding windows over
the templates are hashed and joined. A match counts only if the document fills the slots consistently: if the item names
the same person twice, so must the document. Implemented entirely with Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zip_with,
)

from cartloom.llm.columns import document_key, join_index, sanitise_text, with_findings
from cartloom.sources.scratch import materialize_to_parquet

# Ideographs are written without spaces, so each one is a separate token.
_IDEOGRAPH_RANGE = r"\x{3400}-\x{9FFF}"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_IDEOGRAPH_RANGE}]]+|[0-9]+(?:[.,][0-9]+){{0,6}}|[$%£¥€°{_IDEOGRAPH_RANGE}]"

# English numerals, units of measure, and words that are capitalised only because they start a sentence.
_NUMERALS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
_UNITS = """$ £ ¥ € cent cents dollar dollars euro euros pound pounds yen % percent ° degree degrees
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards
    mile miles mph mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs ton tons ml l liter liters litre litres
    cup cups gallon gallons second seconds minute minutes hour hours day days week weeks month months
    year years""".split()
_SENTENCE_STARTERS = """a after an and at before each every find for he her his how if in it on she the then there they this to
    what when where which who why""".split()
# English pronouns that change when a name is substituted, so they are normalised to a single token.
_PRONOUNS = "he her hers herself him himself his she".split()

# A token's code is the hash of its lowercase form, with the token kind in the two lowest bits.
_WORD, _NUMBER, _NAME, _UNIT = range(4)
_TOKEN_KIND_MASK = 3


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_matched_tokens: int = 13,
    min_coverage: float = 0.7,
    min_consistency: float = 0.8,
    min_item_tokens: int = 4,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of ``benchmark`` items (item_id, text) found in each document.

    A leak is (item_id, n_matched, coverage, slot_consistency, is_reparameterised). An item has leaked if matching
    windows cover at least ``min_matched_tokens`` tokens or a ``min_coverage`` fraction of its tokens. Punctuation and
    whitespace are ignored, and lowercase or uppercase copies are also detected. Slot consistency is 1 if item and
    document values map one-to-one, and passages below ``min_consistency`` are dropped. A window that is mostly
    placeholders must also match on their values. All forms of "he" and "she" are treated as the same token, and each
    ideograph is a separate token.

    Items shorter than a window must match in full. Items with null text or fewer than ``min_item_tokens`` tokens are
    ignored, and duplicate items count once. Null or empty documents are never flagged. Each row is evaluated on its own
    text, regardless of id or length.
    """
    index = materialize_to_parquet(
        _build_benchmark_index(benchmark, window, min_item_tokens)
    )
    widths = sorted(
        width for (width,) in index.select("width").distinct().collect()
    ) or [window]
    encoded = _encode_tokens(
        docs.select(document_key().alias("document"), sanitise_text().alias("text"))
    )
    window_matches = join_index(
        _explode_windows(encoded, lit(widths), window).drop("width"), index, "template"
    )

    item_values, doc_values = (
        F.filter(window_col, _is_slot) for window_col in ("item_window", "window")
    )
    pair_hashes = zip_with(
        item_values, doc_values, lambda left, right: xxhash64(left, right)
    )
    n_values = least(
        size(_collect_distinct_values(item_values)),
        size(_collect_distinct_values(doc_values)),
    )
    group_keys = "document", "item_id", "reading", "n_item_tokens"
    passages = window_matches.groupBy(
        *group_keys, col("position") - col("item_position")
    ).agg(
        _collect_distinct_values(
            sequence("item_position", col("item_position") + col("width") - 1)
        ).alias("matched"),
        coalesce(
            try_divide(n_values, size(_collect_distinct_values(pair_hashes))), lit(1.0)
        ).alias("slot_consistency"),
        bool_or(col("item_window") != col("window")).alias("is_reparameterised"),
    )
    variant_matches = (
        passages.where(col("slot_consistency") >= min_consistency)
        .groupBy(*group_keys)
        .agg(
            size(_collect_distinct_values(col("matched"))).alias("n_matched"),
            F.min("slot_consistency").alias("slot_consistency"),
            bool_or("is_reparameterised").alias("is_reparameterised"),
        )
        .withColumn("coverage", col("n_matched") / col("n_item_tokens"))
        .where(
            (col("n_matched") >= min_matched_tokens) | (col("coverage") >= min_coverage)
        )
    )
    best_match = F.max(
        struct("n_matched", "coverage", "slot_consistency", "is_reparameterised")
    ).alias("best")
    best_per_item = variant_matches.groupBy("document", "item_id").agg(best_match)
    leaks = best_per_item.select("document", struct("item_id", "best.*").alias("leak"))
    annotated = with_findings(
        docs,
        leaks.groupBy("document").agg(sort_array(collect_list("leak")).alias("leaks")),
    )
    return annotated.withColumns(
        {"contaminated": col("leaks").isNotNull(), "leaks": coalesce("leaks", array())}
    )


def _build_benchmark_index(
    benchmark: DataFrame, window: int, min_item_tokens: int
) -> DataFrame:
    """Index the windows of two variants of each item: original and lowercase, where no token is treated as a name."""
    items = _encode_tokens(
        benchmark.select(
            "item_id",
            explode(array(sanitise_text(), lower(sanitise_text()))).alias("text"),
        )
    )
    n_tokens = size("codes")
    variants = items.distinct().withColumns(
        {"reading": xxhash64("codes"), "n_item_tokens": n_tokens}
    )
    windows = _explode_windows(
        variants.where(n_tokens >= min_item_tokens),
        array(least(n_tokens, lit(window))),
        window,
    )
    full_windows = windows.where(col("position") + col("width") <= col("n_item_tokens"))
    return full_windows.withColumnsRenamed(
        {"position": "item_position", "window": "item_window"}
    )


def _encode_tokens(texts: DataFrame) -> DataFrame:
    """Tokenise ``text`` and replace it with an array of token ``codes``."""

    def encode_token(token: Column, lowercased: Column) -> Column:
        is_capitalised = (token != lowercased) & (token != upper(token))
        kind = (
            when((token < ":") & (token >= "0") | lowercased.isin(_NUMERALS), _NUMBER)
            .when(lowercased.isin(_UNITS), _UNIT)
            .when(is_capitalised & ~lowercased.isin(_SENTENCE_STARTERS), _NAME)
            .otherwise(_WORD)
        )
        normalised = when(lowercased.isin(_PRONOUNS), _PRONOUNS[0]).otherwise(
            lowercased
        )
        return shiftleft(xxhash64(normalised), 2).bitwiseOR(kind)

    tokenised = texts.withColumn(
        "tokens", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)
    )
    codes = zip_with(
        "tokens", transform("tokens", lambda token: lower(token)), encode_token
    )
    return tokenised.withColumn("codes", codes).drop("text", "tokens")


def _explode_windows(encoded: DataFrame, widths: Column, max_width: int) -> DataFrame:
    """Explode ``codes`` into one row per position and width, with the ``window`` of codes and its ``template`` hash."""
    positions = encoded.select("*", explode(widths).alias("width")).select(
        "*",
        explode(sequence(lit(0), greatest(size("codes") - col("width"), lit(0)))).alias(
            "position"
        ),
    )
    col_names = [f"code_{offset}" for offset in range(max_width)]
    codes = list(map(col, col_names))
    expanded = positions.withColumns(
        {
            name: when(i < col("width"), get("codes", col("position") + i))
            for i, name in enumerate(col_names)
        }
    )
    n_slots = sum(when(_is_slot(code), 1).otherwise(0) for code in codes)
    masked_codes = [
        when(_is_slot(code), code.bitwiseAND(_TOKEN_KIND_MASK)).otherwise(code)
        for code in codes
    ]
    template_hash = when(2 * n_slots <= col("width"), xxhash64("width", *masked_codes))
    return expanded.withColumns(
        {
            "template": template_hash.otherwise(xxhash64("width", *codes)),
            "window": array(*codes),
        }
    ).drop("codes", *col_names)


def _is_slot(code: Column) -> Column:
    return code.bitwiseAND(_TOKEN_KIND_MASK) != _WORD


def _collect_distinct_values(arrays: Column) -> Column:
    """Collect the distinct elements of a group's arrays.

    Uses ``collect_set`` so that duplicate rows don't grow the aggregation buffer.
    """
    return array_distinct(flatten(collect_set(arrays)))
