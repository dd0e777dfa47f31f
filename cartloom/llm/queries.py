"""Reports on a folder of corpus tables: ``documents``, plus ``labels`` or ``benchmark`` where needed.

Each report returns one row per document. Classifier reports hold some documents out of training and flag them, so
accuracy can be measured directly from the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2, size

from cartloom.llm.decontamination import find_leaks
from cartloom.llm.languages import fit_languages, identify_languages
from cartloom.llm.licenses import scan_licenses
from cartloom.llm.near_duplicates import group_near_duplicates
from cartloom.llm.pieces import encode_and_verify, load_piece_model
from cartloom.llm.quality import fit_quality, score_quality
from cartloom.llm.repeats import remove_repeats
from cartloom.llm.toxicity import fit_toxicity, score_toxicity


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination and list the benchmark items found in each document."""
    flagged_docs = find_leaks(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    return flagged_docs.select(
        "doc_id", "contaminated", size("leaks").alias("n_leaks"), "leaks"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each document is to be toxic, holding out a fifth of the labels."""
    docs = read_table(spark, folder)
    held_out = _is_in_fold(0, of=5)
    model = fit_toxicity(docs, _read_labels(spark, folder, "toxic").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", "predicted", "log_ratio"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each document is to be of good quality, holding out a third of the labels."""
    docs = read_table(spark, folder)
    held_out = _is_in_fold(1, of=3)
    model = fit_quality(docs, _read_labels(spark, folder, "quality").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out, "score", "predicted")


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_and_verify(read_table(spark, folder), load_piece_model())
    return encoded.select("doc_id", "piece_ids", "n_pieces", "round_trips")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's passages of 50+ bytes duplicated from earlier documents, and hash the remaining text."""
    return remove_repeats(read_table(spark, folder).select("doc_id", "text")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("remainder")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, matching on a Jaccard similarity of at least 0.85."""
    clustered_docs = group_near_duplicates(read_table(spark, folder), threshold=0.85)
    return clustered_docs.select("doc_id", "n_shingles", "component_id", "kept")


def stated_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """List the licences declared in each document."""
    return scan_licenses(read_table(spark, folder)).select(
        "doc_id", size("licenses").alias("n_licenses"), "licenses"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents."""
    docs = read_table(spark, folder)
    held_out = _is_in_fold(2, of=4)
    predictions = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "phrase_length")


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of == fold).alias(
        "held_out"
    )


def _read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    return read_table(spark, folder, "labels").select(
        "doc_id", col(label_col).alias("label")
    )
