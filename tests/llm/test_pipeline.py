"""Tests for the pipeline stages from raw documents to shards, and for all queries on empty tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from fillbook.cli import get_module_queries
from fillbook.llm import corpus_queries
from fillbook.llm.__main__ import main
from fillbook.llm.corpus import read_table, store
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

QUERIES = {**get_module_queries(corpus_queries), "pipeline": corpus_pipeline.run}


def test_each_stage_removes_expected_rows_and_preserves_columns(spark, tmp_path):
    benchmark_text = generate_text(1000, 30)
    documents(spark, [(1, benchmark_text)]).select(
        col("doc_id").alias("item_id"), "text"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    clean_rows = [
        (doc_id, generate_text(doc_id, 100), "large" if doc_id % 10 else "small")
        for doc_id in range(200)
    ]
    duplicates = [
        (301, clean_rows[1][1]),
        (302, apply_random_edits(clean_rows[2][1], 1, 1)),
    ]
    bad_rows = [
        (300, "too short"),
        *duplicates,
        (303, f"{generate_text(303, 60)} {benchmark_text}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + bad_rows + make_edge_case_rows())
    )
    columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs, _ = store(stage(spark, docs, str(tmp_path)))
        results[name] = docs.select("doc_id", "text", "source").collect()

    def get_doc_ids(stage: str) -> set:
        return {row.doc_id for row in results[stage]}

    assert get_doc_ids("quality_rules") == {
        *range(200),
        301,
        302,
        303,
        920,
        921,
        930,
        931,
        None,
        -5,
        2**63 - 1,
    }
    assert get_doc_ids("quality_rules") - get_doc_ids("near_duplicates") == {
        301,
        302,
        921,
        2**63 - 1,
    }
    assert get_doc_ids("near_duplicates") - get_doc_ids("decontamination") == {303}
    assert len(results["decontamination"]) == 206 and set(results["mixing"]) <= set(
        results["decontamination"]
    )
    assert sum(row.source == "small" for row in results["mixing"]) > 40
    assert_same_rows(results["sharding"], results["mixing"])
    assert docs.select("shard", "slot").distinct().count() == len(results["sharding"])


@pytest.fixture(scope="module")
def empty_folder(sample_folder, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "benchmark", "labels", "pages"):
        pq.write_table(
            pq.read_table(f"{sample_folder}/{name}.parquet")[:0],
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_folder, name):
    assert QUERIES[name](spark, empty_folder).collect() == []


def test_cli_writes_query_result(spark, sample_folder, tmp_path):
    main(["page_texts", "--source", sample_folder, "--output", f"{tmp_path}/texts"])
    output_df = spark.read.parquet(f"{tmp_path}/texts").filter("n_chars > 0")
    assert output_df.count() == read_table(spark, sample_folder, "pages").count()
