"""Tests for document quality rules and host-level filtering."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from fillbook.llm.corpus import read_table
from fillbook.llm.corpus_queries import quality_verdicts
from fillbook.llm.quality_rules import (
    fit_beta_prior,
    extract_domain,
    evaluate_quality,
    filter_by_quality,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.texts import (
    make_arrow_documents,
    documents,
    make_edge_case_rows,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
)

SIGNAL_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_quality_signals_match_reference_sql(spark):
    rng = random.Random(3)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "a b a b ",
        "\n",
        "\r\n",
        " ",
        "#|",
        "é\t",
        "A ",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(45))))
        for doc_id in range(300)
    ] + make_edge_case_rows()
    quality_df = evaluate_quality(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(
        quality_df.select(SIGNAL_COLUMNS).collect(),
        run_reference_sql("quality_signals", make_arrow_documents(rows)),
    )


def test_each_rule_passes_at_threshold_and_fails_beyond_it(spark):
    repeated_phrase = "one two three four five " * 2
    cases = {
        generate_text(1, 10): [],
        generate_text(1, 9): ["too_short"],
        repeated_phrase + generate_text(2, 40): [],
        repeated_phrase + generate_text(2, 39): ["repetitive"],
        generate_text(3, 20) + "#" * 5: [],
        generate_text(3, 20) + "#" * 6: ["symbols"],
        generate_text(4, 20) + "\nagain" * 3: [],
        generate_text(4, 20) + "\nagain" * 4: ["duplicate_lines"],
        f"{generate_text(5, 12).upper()} {generate_text(6, 8)}": [],
        f"{generate_text(5, 13).upper()} {generate_text(6, 7)}": ["upper_case"],
    }
    actual = (
        evaluate_quality(documents(spark, enumerate(cases))).orderBy("doc_id").collect()
    )
    assert [(row.failed_rules, row.kept) for row in actual] == [
        (failed_rules, not failed_rules) for failed_rules in cases.values()
    ]


def test_drops_low_quality_host_but_keeps_valid_pages_from_small_host(
    spark, as_if_huge
):
    host_stats = {
        "spam": (54, 60),
        "unlucky": (2, 3),
        None: (30, 31),
        **{f"fine{n}": (n, 40) for n in range(8)},
    }
    pages = [
        (host, page < n_failed)
        for host, (n_failed, n_pages) in host_stats.items()
        for page in range(n_pages)
    ]
    rows = [
        (doc_id, "junk" if is_bad else generate_text(doc_id, 30), host)
        for doc_id, (host, is_bad) in enumerate(pages)
    ]
    docs = with_conflicting_columns(documents(spark, rows + rows[-1:]))
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    expected = [
        row for row in rows + rows[-1:] if row[1] != "junk" and row[2] != "spam"
    ]
    assert_same_rows(filtered_df.select("doc_id", "text", "source").collect(), expected)


def test_recovers_beta_prior_from_hosts_of_varying_size(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 3000)
    counts = zip(
        sizes.astype(float).tolist(),
        rng.binomial(sizes, rng.beta(3, 12, len(sizes))).tolist(),
    )
    mean, concentration = fit_beta_prior(
        spark.createDataFrame(counts, "documents double, failures long")
    )
    assert (mean, concentration) == pytest.approx((0.2, 15), rel=0.1)


def test_extracts_domain_from_url(spark):
    urls = [
        "https://WWW.Example.com/a?b",
        "http://blog.example.org:8080",
        "not a url",
        None,
    ]
    domains_df = documents(spark, enumerate(urls)).select(
        "doc_id", extract_domain(col("text"))
    )
    assert sorted(collect_sorted_rows(domains_df)) == [
        (0, "example.com"),
        (1, "blog.example.org"),
        (2, None),
        (3, None),
    ]


def test_verdicts_agree_with_quality_labels(spark, large_folder):
    labelled_df = quality_verdicts(spark, large_folder).join(
        read_table(spark, large_folder, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.filter("n_words >= 10")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.1
