"""Tests for the report queries on the sample corpus."""

from hashlib import sha256
from zlib import crc32

import pandas as pd
import pytest

from cartloom.llm import queries
from tests.llm.test_repeats import reference_remove_repeats
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def truth(folder):
    docs, labels = (
        pd.read_parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")
    )
    return docs.merge(labels, how="left")


@pytest.mark.parametrize(
    ("query", "predicted", "actual", "fold", "n_folds", "least_recall"),
    [
        (queries.toxicity_scores, "predicted", "toxic", 0, 5, 0.5),
        (queries.quality_scores, "predicted", "quality", 1, 3, 0.95),
        (queries.document_languages, "lang_pred", "lang", 2, 4, 0.95),
    ],
)
def test_per_class_recall_on_held_out_documents(
    spark, folder, truth, query, predicted, actual, fold, n_folds, least_recall
):
    result_pdf = query(spark, folder).toPandas().merge(truth)
    assert len(result_pdf) == len(truth) and result_pdf.score.between(0, 1).all()
    assert result_pdf.held_out.tolist() == [
        crc32(str(doc_id).encode()) % n_folds == fold for doc_id in result_pdf.doc_id
    ]
    held_out_pdf = result_pdf[result_pdf.held_out]
    assert (held_out_pdf[predicted] == held_out_pdf[actual]).groupby(
        held_out_pdf[actual]
    ).mean().min() >= least_recall


def test_flags_only_documents_quoting_benchmark_items(spark, folder, truth):
    items = pd.read_parquet(f"{folder}/benchmark.parquet").text
    result_pdf = queries.benchmark_leaks(spark, folder).toPandas().merge(truth)
    has_full_item = result_pdf.text.map(
        lambda text: any(item in text for item in items)
    )
    has_prefix_or_suffix = result_pdf.text.map(
        lambda text: any(item[:50] in text or item[-50:] in text for item in items)
    )
    assert (
        has_full_item.any()
        and result_pdf.contaminated[has_full_item].all()
        and not result_pdf.contaminated[~has_prefix_or_suffix].any()
    )


def test_repeated_passages_match_reference(spark, folder, truth):
    reference_rows = reference_remove_repeats(
        zip(truth.doc_id, truth.text, strict=True), 50
    )
    expected = [
        (doc_id, n, n - len(remainder), len(spans), sha256(remainder).hexdigest())
        for doc_id, _, n, spans, remainder in reference_rows
    ]
    assert_same_rows(queries.repeated_passages(spark, folder), expected)


@pytest.mark.parametrize("query", [queries.benchmark_leaks, queries.stated_licenses])
def test_scan_plans_avoid_python_udfs_and_cross_joins(spark, folder, query, capsys):
    query(spark, folder).explain()
    plan = capsys.readouterr().out
    assert "regexp_extract_all" in plan
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
