"""Set similarity join over sets given as distinct (item, member) rows."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)

from cartloom.distributed.joins import skew_join, tiled_join
from cartloom.distributed.ordering import with_row_numbers
from cartloom.sources.scratch import checkpoint, materialize_to_parquet

_SIGNATURE_WORDS = 8


def find_similar_items(df: DataFrame, min_size: int, threshold: Fraction) -> DataFrame:
    """Return (a, b, similarity) for items a < b with at least ``min_size`` members that meet the Jaccard ``threshold``.

    Uses prefix filtering (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007): two sets that share ``n``
    members also share one outside either's ``n - 1`` most frequent, so sets are joined only on their rarer members.
    Members that occur in nearly every set, which would skew the buckets of a MinHash scheme, generate no candidates.
    """

    def compute_min_overlap(size: Column, other_size: Column | int) -> Column:
        return ceil(
            (size + other_size)
            * threshold.numerator
            / (threshold.numerator + threshold.denominator)
        )

    members = checkpoint(df.select("item", xxhash64("member").alias("member")))
    size = col("size")
    min_match_size = greatest(
        lit(min_size), ceil(size * threshold.numerator / threshold.denominator)
    )
    ranked = checkpoint(_rank_members_by_rarity(members, min_size))
    small_prefixes = _select_prefix_members(
        ranked, compute_min_overlap(size, size), "small"
    )
    large_prefixes = _select_prefix_members(
        ranked, compute_min_overlap(size, min_match_size), "large"
    )

    small_size = col("small_size")
    large_size = col("large_size")
    min_overlap = compute_min_overlap(small_size, large_size)
    # The Hamming distance between two signatures is a lower bound on the number of members the sets don't share.
    hamming_distance = sum(
        bit_count(col("small_signature")[word].bitwiseXOR(col("large_signature")[word]))
        for word in range(_SIGNATURE_WORDS)
    )
    pair_columns = ["small_item", "large_item", "small_size", "large_size"]
    candidates = (
        tiled_join(small_prefixes, large_prefixes, "member")
        .where(
            (small_size < large_size)
            | ((small_size == large_size) & (col("small_item") < col("large_item")))
        )
        .where(
            (min_overlap <= small_size)
            & (2 * min_overlap <= small_size + large_size - hamming_distance)
        )
        .groupBy(*pair_columns)
        .agg(
            (count("*") + F.max(greatest("small_unseen", "large_unseen"))).alias(
                "most_shared"
            )
        )
        .where(col("most_shared") >= min_overlap)
    )
    return (
        skew_join(
            members.withColumnRenamed("item", "small_item"), candidates, "small_item"
        )
        .join(
            members.withColumnRenamed("item", "large_item"),
            ["large_item", "member"],
            "left_semi",
        )
        .groupBy(*pair_columns)
        .count()
        .where(col("count") >= min_overlap)
        .select(
            least("small_item", "large_item").alias("a"),
            greatest("small_item", "large_item").alias("b"),
            (col("count") / (small_size + large_size - col("count"))).alias(
                "similarity"
            ),
        )
    )


def _rank_members_by_rarity(members: DataFrame, min_size: int) -> DataFrame:
    """Return the shared members of each large enough set, with their rarity ``rank``, its ``size`` and ``signature``.

    The signature is a bitmap in which every member flips one bit (Sandes et al., "Bitmap Filter", 2017).
    """
    signature_words = [
        expr(
            f"bit_xor(if(pmod(member >> 6, {_SIGNATURE_WORDS}) = {word}, shiftleft(1L, int(member & 63)), 0))"
        )
        for word in range(_SIGNATURE_WORDS)
    ]
    set_stats = materialize_to_parquet(
        members.groupBy("item")
        .agg(count("*").alias("size"), array(*signature_words).alias("signature"))
        .where(col("size") >= min_size)
    )
    members_with_counts = skew_join(
        members, members.groupBy("member").count(), "member"
    )
    ranked = with_row_numbers(
        members_with_counts, "rank", ["count", "member"], ["item"]
    )
    return skew_join(ranked.where(col("count") > 1), set_stats, "item")


def _select_prefix_members(
    ranked: DataFrame, min_overlap: Column, side: str
) -> DataFrame:
    """Return each set's members except the ``min_overlap - 1`` most frequent, recording that count as ``unseen``."""
    prefixes = ranked.withColumn("unseen", min_overlap - 1).where(
        col("rank") <= col("size") - col("unseen")
    )
    set_columns = [
        col(name).alias(f"{side}_{name}")
        for name in ("item", "size", "signature", "unseen")
    ]
    return prefixes.select("member", *set_columns)
