"""Tests for source mixing with Poisson sampling."""

import math
from collections import Counter
from itertools import count

import pytest
from pyspark.sql.functions import col, lit

from fillbook.llm.mixing import (
    mix_sources,
    mix_documents,
    poisson_quantile,
    compute_sampling_rates,
)
from tests.llm.texts import documents, make_edge_case_rows, with_conflicting_columns

SIZES = {"large": 9000, "medium": 900, None: 100}


@pytest.fixture(scope="module")
def corpus(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    return documents(
        spark,
        [(doc_id, f"{doc_id:010d}", source) for doc_id, source in enumerate(sources)],
    )


def test_poisson_quantile_matches_pmf_summation(spark):
    def reference_quantile(rate: float, probability: float) -> int:
        cdf = 0.0
        for k in count():
            cdf += (
                math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else 1
            )
            if cdf > probability:
                return k

    cases = [
        (rate, p)
        for rate in (0.0, 0.01, 0.7, 1.0, 12.5, 800.0, 20_000.0)
        for p in (1e-9, 0.3, 0.5, 0.999999)
    ]
    df = spark.createDataFrame(cases, "rate double, p double")
    actual = df.withColumn("k", poisson_quantile(col("rate"), col("p"))).collect()
    assert [row.k for row in actual] == [reference_quantile(*case) for case in cases]


def test_mix_matches_source_weights_with_poisson_counts_in_random_order(corpus):
    rates = compute_sampling_rates(
        corpus, {"large": 3, "medium": 6, None: 1, "absent": 5}, budget_bytes=60_000
    )
    mixed_rows = mix_sources(corpus, rates).collect()
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"large": 1800, "medium": 3600, None: 600}, rel=0.1
    )
    copy_counts = Counter(row.doc_id for row in mixed_rows if row.source == "medium")
    assert sum(
        (copy_counts[doc_id] - 4) ** 2 for doc_id in range(9000, 9900)
    ) / 900 == pytest.approx(4, rel=0.15)
    assert all(
        row.copy_number < copy_counts[row.doc_id]
        for row in mixed_rows
        if row.source == "medium"
    )
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        {row.shuffle_key for row in mixed_rows}
    )
    assert Counter(row.source for row in mixed_rows[:1000])["medium"] == pytest.approx(
        600, rel=0.12
    )


def test_default_weight_is_square_root_of_source_size(corpus):
    rates = {row.source: row for row in compute_sampling_rates(corpus).collect()}
    assert rates["medium"].target_share == pytest.approx(3 * rates[None].target_share)
    assert sum(row.rate * row.text_bytes for row in rates.values()) == pytest.approx(
        100_000
    )


def test_mix_depends_on_seed_but_not_partitioning(corpus, as_if_huge):
    def collect_mixed_ids(docs, seed):
        return [row.doc_id for row in mix_sources(docs, seed=seed).collect()]

    assert (
        collect_mixed_ids(corpus, 1)
        == collect_mixed_ids(corpus.repartition(7), 1)
        != collect_mixed_ids(corpus, 2)
    )


def test_heavy_upsampling_assigns_unique_contiguous_copy_numbers(spark):
    docs = documents(spark, [(1, "text")])
    copy_numbers = sorted(
        row.copy_number
        for row in mix_sources(
            docs, compute_sampling_rates(docs, budget_bytes=12_000)
        ).collect()
    )
    assert copy_numbers == list(range(len(copy_numbers))) and len(
        copy_numbers
    ) == pytest.approx(3000, rel=0.1)


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows())).withColumn(
        "shuffle_key", lit("own")
    )
    mixed_df = mix_documents(
        docs, compute_sampling_rates(docs, temperature=1, budget_bytes=8e6)
    )
    assert mixed_df.columns == docs.columns
    assert set(mixed_df.collect()) == set(docs.collect())
    assert mix_sources(docs).columns.count("shuffle_key") == 1


def test_rejects_negative_weights(corpus):
    with pytest.raises(ValueError, match="negative"):
        compute_sampling_rates(corpus, {"large": -1})
