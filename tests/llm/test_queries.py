"""Tests for the built-in corpus queries on the sample tables."""

from __future__ import annotations

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from feedgauge.llm import queries
from tests.support import assert_same_rows, get_sample_data_dir


@pytest.fixture
def folder() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(autouse=True)
def tasks_carry_all_their_code(monkeypatch):
    """Check that tasks reference no feedgauge package but ``llm``, the only one shipped with them."""
    modules = set()
    original_reducer = cloudpickle.Pickler.reducer_override

    def record_module(pickler, value):
        modules.add(str(getattr(value, "__module__", "")))
        return original_reducer(pickler, value)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", record_module)
    yield
    assert {
        name.split(".")[1] for name in modules if name.startswith("feedgauge.")
    } <= {"llm"}


def table(data_dir: str, name: str):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.class_model_scores, queries.UNIGRAM_BASE_SCORES_SQL),
        (queries.repeated_passage_removal, queries.REPEATED_PASSAGE_REMOVAL_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
    ],
    ids=["base_scores", "passages", "urls"],
)
def test_results_match_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = pa.table(connection.sql(statement))
    assert_same_rows(query(spark, folder).select(expected.column_names), expected)


def test_class_model_outperforms_unigram_model_on_held_out_documents(spark, folder):
    scores_pdf = queries.class_model_scores(spark, folder).where("held_out").toPandas()
    assert (scores_pdf.score > scores_pdf.base_score).mean() > 0.9
    assert (
        scores_pdf.score - scores_pdf.base_score
    ).sum() / scores_pdf.n_tokens.sum() > 0.15


def test_held_out_quality_accuracy(spark, folder):
    pdf = (
        queries.quality_scores(spark, folder).toPandas().merge(table(folder, "labels"))
    )
    assert list(pdf.held_out) == [
        zlib.crc32(str(i).encode()) % 3 == 1 for i in pdf.doc_id
    ]
    assert (pdf.predicted == pdf.quality)[pdf.held_out].mean() > 0.98


def test_held_out_toxicity_f1_score(spark):
    data_dir = get_sample_data_dir("sf0.1")
    scores_pdf = queries.toxicity_scores(spark, data_dir).where("held_out").toPandas()
    pdf = scores_pdf.merge(table(data_dir, "labels"))
    for predictions in (pdf.predicted, pdf.flagged):
        assert (
            2 * (predictions * pdf.toxic).sum() / (predictions.sum() + pdf.toxic.sum())
            > 0.88
        )


def test_held_out_language_accuracy(spark, folder):
    predictions_pdf = (
        queries.language_predictions(spark, folder).where("held_out").toPandas()
    )
    pdf = predictions_pdf.merge(table(folder, "documents"))
    assert (pdf.lang_pred == pdf.lang).mean() > 0.98


def test_exact_duplicates_share_fingerprint_and_group(spark, folder):
    pdf = (
        queries.simhash_groups(spark, folder)
        .toPandas()
        .merge(table(folder, "documents"))
    )
    assert pdf.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (pdf.groupby("text")[["fingerprint", "component_id"]].nunique() == 1).all(
        axis=None
    )


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, folder
):
    contamination_pdf = queries.benchmark_contamination(spark, folder).toPandas()
    pdf = contamination_pdf.merge(table(folder, "documents"))
    items = table(folder, "benchmark").text.str.upper()
    expected_counts = [
        sum(item in text for item in items) for text in pdf.text.str.upper()
    ]
    assert (
        list(pdf.n_items) == expected_counts
        and 0 < pdf.contaminated.sum() == pdf.item_id.count()
    )


def test_every_token_is_packed_once_without_padding(spark, folder):
    chunks_pdf = queries.packed_sequences(spark, folder).toPandas()
    by_document = chunks_pdf.groupby("doc_id")
    assert (by_document.length.sum() == by_document.doc_tokens.max()).all()
    assert chunks_pdf.sequence_id.is_unique and set(chunks_pdf.length) == {
        2**n for n in range(12)
    }
    assert set(chunks_pdf[chunks_pdf.length == 1].ids_crc32) == {
        zlib.crc32(b"\1\0\0\0")
    }


def test_every_embedding_is_assigned_to_a_group(spark, folder):
    groups_pdf = queries.embedding_groups(spark, folder).toPandas()
    assert sorted(groups_pdf.vec_id) == sorted(table(folder, "embeddings").vec_id)
