"""Builders for small test corpora. All words and texts are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support.rows import make_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ra", "te", "nu", "so", "pa", "vi", "de"],
    "bb": ["sch", "öm", "urg", "enz", "ik", "bre", "wäl", "tz", "hof", "ag"],
    "cc": ["жи", "ва", "но", "ст", "ли", "ду", "ре", "мо", "ки", "ша"],
}


def words(seed: object, n_words: int, language: str = "aa") -> list[str]:
    rng = Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed: object, n_words: int = 60, language: str = "aa") -> str:
    return " ".join(words(seed, n_words, language))


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return make_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def make_labels_df(spark: SparkSession, labels: Sequence[int | None]) -> DataFrame:
    return make_df(spark, list(enumerate(labels)), "doc_id bigint, label int")


def column(df: DataFrame, name: str) -> list:
    """Collect a column as a list, ordered by doc_id."""
    return df.select("doc_id", name).toArrow().sort_by("doc_id").column(1).to_pylist()
