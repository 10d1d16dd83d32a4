"""Tests for the corpus pipeline with injected cases, edge-case rows and empty input."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose
from tests.support import rows_of

# Synthetic data: a benchmark item, a shared passage, clean prose, and low-quality variants of it.
ITEM = generate_prose(900, 25)
PASSAGE = generate_prose(901, 60)
CLEAN_TEXTS = [generate_prose(seed, 150 + 7 * seed) for seed in range(30)]
LOW_QUALITY_TEXTS = [" !! ".join(text.upper().split()) for text in CLEAN_TEXTS[:10]]
INJECTED_TEXTS = [
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[29]} Indeed.",
    f"{generate_prose(100, 99)}\n{PASSAGE}\n{generate_prose(101, 99)}",
    f"{PASSAGE} {generate_prose(102, 200)}",
    PASSAGE,
    f"{generate_prose(103, 99)} {ITEM.lower()} {generate_prose(104, 99)}",
]


@pytest.fixture
def data_dir(documents, frame, tmp_path) -> str:
    labels = [
        (i, int(i < len(CLEAN_TEXTS)))
        for i in range(len(CLEAN_TEXTS + LOW_QUALITY_TEXTS))
    ]
    tables = {
        "documents": documents(
            CLEAN_TEXTS + LOW_QUALITY_TEXTS + INJECTED_TEXTS
        ).selectExpr("*", "bigint(len(text)) n_chars"),
        "labels": frame(labels, "doc_id bigint, quality int"),
        "benchmark": frame([(0, ITEM)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_each_stage_removes_its_injected_case_and_keeps_clean_documents(
    spark, data_dir
):
    packed_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = set(range(46))
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [range(30, 40), [40, 41], [44], [45]]
    ):
        stage_df = spark.read.parquet(f"{data_dir}/out/{name}")
        remaining_ids -= set(removed_ids)
        assert stage_df.dtypes == docs_df.dtypes
        assert {row.doc_id for row in stage_df.collect()} == remaining_ids

    expected_texts = dict(enumerate(CLEAN_TEXTS))
    expected_texts |= {
        42: f"{generate_prose(100, 99)}\n{generate_prose(101, 99)}",
        43: generate_prose(102, 200),
    }
    assert rows_of(stage_df) == rows_of(
        (i, text, len(text)) for i, text in expected_texts.items()
    )
    assert {row.doc_id for row in packed_df.collect()} == remaining_ids


def test_failed_run_resumes_after_last_completed_stage(spark, data_dir, monkeypatch):
    started_stages = []
    id_exprs = ["bigint(raise_error('stopped')) AS doc_id", "doc_id"]

    def first_stage(spark, docs_df, sf_dir):
        started_stages.append("first")
        return docs_df.filter("doc_id < 3")

    def second_stage(spark, docs_df, sf_dir):
        started_stages.append("second")
        return docs_df.selectExpr(id_exprs.pop(0))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    output_dir = f"{data_dir}/out"
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    for _ in range(2):
        result_df = corpus_pipeline.run(spark, data_dir, output_dir, resume=True)
        assert rows_of(result_df) == [(0,), (1,), (2,)]
    assert started_stages == ["first", "second", "second"]
    with pytest.raises(AnalysisException, match="already exists"):
        corpus_pipeline.run(spark, data_dir, output_dir)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_handle_edge_cases_column_collisions_and_empty_input(
    spark, documents, data_dir, stage
):
    texts = [
        CLEAN_TEXTS[0],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(500, 60_000),
    ]
    extra_columns = [
        "score",
        "document",
        "matches",
        "n_removed",
        "row",
        "node",
        "length",
        "rest",
        "a.b",
    ]
    ids = [7, *[None, 1] * len(EDGE_CASE_TEXTS), 2]
    docs_df = documents(
        texts, ids, **dict.fromkeys(extra_columns, ["x", *[None] * (len(texts) - 1)])
    )
    result_df = stage(spark, docs_df, data_dir)
    if stage is corpus_pipeline.pack_sequences:
        assert result_df.filter("start = 0").count() == len(texts)
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert (7, CLEAN_TEXTS[0], *["x"] * len(extra_columns)) in (
            rows := rows_of(result_df)
        )
        assert set(rows) <= set(rows_of(docs_df))
    empty_df = stage(spark, docs_df.limit(0), data_dir)
    assert empty_df.dtypes == result_df.dtypes and rows_of(empty_df) == []
