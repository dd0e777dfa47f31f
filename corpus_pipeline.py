"""Clean and tokenize raw documents for training: ``python corpus_pipeline.py SOURCE TARGET``.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the folder of the corpus tables. All but the last preserve
the input columns. Empty input produces empty output, and duplicate rows are processed identically.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, size, when

from cartloom.llm.columns import has_letter
from cartloom.llm.decontamination import find_leaks
from cartloom.llm.languages import UNDETERMINED, fit_languages, identify_languages
from cartloom.llm.near_duplicates import group_near_duplicates
from cartloom.llm.pieces import encode_and_verify, load_piece_model
from cartloom.llm.queries import read_table
from cartloom.llm.repeats import remove_repeats
from cartloom.session import build_session
from cartloom.sources.scratch import materialize_to_parquet

# Text with a mean phrase length below this threshold matches none of the corpus's languages.
MIN_PHRASE_LENGTH = 1.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match no language in ``lang``. Impute null and 'und' labels.

    If no row has a language label, there is no training data, so every text containing a letter is kept unchanged.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(has_letter())
    predictions = identify_languages(_rename_passthrough_columns(docs), model)
    matched = predictions.where(
        (col("lang_pred") != UNDETERMINED) & (col("phrase_length") >= MIN_PHRASE_LENGTH)
    )
    language = when(col("lang") != UNDETERMINED, col("lang")).otherwise(
        col("lang_pred")
    )
    return _restore_columns(matched.withColumn("lang", language), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    return _restore_columns(
        group_near_duplicates(_rename_passthrough_columns(docs)).where("kept"), docs
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that become empty as a result."""
    deduplicated = remove_repeats(
        _rename_passthrough_columns(docs), whole_characters=True
    )
    is_unchanged = size("removed_spans") == 0
    remainder = col("remainder").cast("string")
    new_values = {"text": remainder, "n_chars": length(remainder)}
    retained_docs = deduplicated.where(is_unchanged | (octet_length("remainder") > 0))
    column_updates = {
        name: when(is_unchanged, col(name)).otherwise(value)
        for name, value in new_values.items()
    }
    return _restore_columns(retained_docs.withColumns(column_updates), docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with an item from the ``benchmark`` table."""
    flagged_docs = find_leaks(
        _rename_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(flagged_docs.where("NOT contaminated"), docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, token count and round-trip check result."""
    return encode_and_verify(docs, load_piece_model()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table, materializing each stage's output in the shared folder."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def _rename_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename the columns that no stage reads, so that operator output columns cannot overwrite them."""
    stage_columns = ("doc_id", "text", "lang", "n_chars")
    return docs.toDF(
        *(
            name if name in stage_columns else f"carried_{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _restore_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(_rename_passthrough_columns(docs).columns).toDF(*docs.columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="new folder for the result, as Parquet")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.source).write.parquet(options.target)
