"""Tests that training samples are bounded in size, deterministic and diverse."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cartloom.llm.samples import labelled_sample
from tests.llm.corpus import make_documents_df, make_labels_df, generate_text
from tests.support.compare import assert_same_rows, to_sorted_rows


def test_long_text_does_not_displace_short_texts(spark):
    short_texts = [generate_text(seed, 20) for seed in range(10)]
    long_texts = [generate_text(seed, 2000) for seed in range(10, 40)]
    sample_df = labelled_sample(
        make_documents_df(spark, short_texts + long_texts),
        make_labels_df(spark, [1] * 40),
        max_docs=100,
        max_bytes=4000,
    )
    sampled_texts = {text for (text,) in to_sorted_rows(sample_df.select("text"))}
    assert (
        sampled_texts >= set(short_texts) and len(sampled_texts & set(long_texts)) == 1
    )


def test_each_label_is_capped_and_weighted_regardless_of_partitioning(spark):
    docs = make_documents_df(
        spark, [generate_text(seed % 300, 10) for seed in range(600)]
    )
    labels = make_labels_df(spark, [int(seed % 300 < 4) for seed in range(600)])
    single_partition_df, multi_partition_df = (
        labelled_sample(docs.repartition(n), labels, max_docs=8, max_bytes=10**6)
        for n in (1, 5)
    )
    assert_same_rows(single_partition_df, multi_partition_df)
    assert_same_rows(
        single_partition_df.groupBy("label").agg(count("*"), F.sum("weight")),
        [(0, 8, 296.0), (1, 4, 4.0)],
    )
