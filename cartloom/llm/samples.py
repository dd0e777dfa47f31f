"""Deterministic, size-bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    least,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from cartloom.llm.columns import document_key, join_index, sanitise_text
from cartloom.sources.scratch import materialize_to_parquet

# A text counts as long if it exceeds this fraction of the per-label byte budget.
_LONG_TEXT_FRACTION = 1 / 8


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> DataFrame:
    """Return a stratified sample of distinct texts as (label, text, weight).

    ``labels`` has columns (doc_id, label) and a small number of classes. For each label, whole texts are selected in
    hash order until ``max_docs`` or ``max_bytes`` is reached. Long texts sort last so that one cannot dominate its
    label. ``weight`` is the number of the label's distinct texts that each sampled text represents. Rows missing an id,
    label or text are dropped, and a text with two labels counts for both. Sampling uses only hashes and sizes, so only
    the selected texts are shuffled.
    """
    doc_stats = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        octet_length("text").alias("size"),
    )
    texts = materialize_to_parquet(
        doc_stats.where(col("size") > 0)
        .join(labels.select("doc_id", "label").dropna().distinct(), "doc_id")
        .groupBy("label", "text_hash", "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    label_stats = texts.groupBy("label").agg(
        count("*").alias("n_texts"), avg("size").alias("mean_size")
    )
    # Hashes are uniform, so a threshold oversamples by a safe margin while leaving few enough texts to sort.
    n_candidates = 2 * least(lit(max_docs), max_bytes / col("mean_size")) + 50
    uniform = col("text_hash") / 2.0**64 + 0.5
    candidates = join_index(texts, label_stats, "label").where(
        uniform <= n_candidates / col("n_texts")
    )
    label_window = Window.partitionBy("label")
    ordered = label_window.orderBy(
        col("size") > _LONG_TEXT_FRACTION * max_bytes, "text_hash"
    )
    in_budget = (row_number().over(ordered) <= max_docs) & (
        F.sum("size").over(ordered) - col("size") < max_bytes
    )
    weight = col("n_texts") / count("*").over(label_window)
    sampled = (
        candidates.withColumn("has_room", in_budget)
        .where("has_room")
        .select(
            struct("doc_id", "text_hash").alias("document"),
            "label",
            weight.alias("weight"),
        )
    )
    keyed = docs.select(document_key().alias("document"), "text")
    return (
        keyed.join(broadcast(sampled), "document")
        .select("label", sanitise_text().alias("text"), "weight")
        .distinct()
    )
