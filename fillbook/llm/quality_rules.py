"""Document-level and host-level quality filtering, using only built-in Spark functions.

Each document is checked against a set of rules. Failures are counted per host, and each host's failure rate is shrunk
towards a beta prior estimated from all hosts. A host is blocked, and all its documents dropped, when the lower credible
bound of its rate exceeds the threshold. This avoids blocking a small host for a few bad pages.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    count_if,
    get,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from fillbook.llm.corpus import (
    join_lookup,
    select_doc_columns,
    row_key,
    store,
    exclude_rows,
)

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_SYMBOLS = "#*$%&|<>"
_REPETITION_WINDOW = 5
# Minimum and maximum prior strength, as a pseudo-count of documents per host.
_PRIOR_DOCUMENTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Document-level ratios are integer percentages so that comparisons are exact."""

    min_words: int = 10
    max_repeated_word_percent: int = 20
    max_symbols_per_100_words: int = 25
    max_duplicate_line_percent: int = 50
    max_upper_case_word_percent: int = 60
    max_host_failure_rate: float = 0.5
    host_standard_deviations: float = 2.0


def evaluate_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per document with its quality signals, ``failed_rules``, host status and ``kept`` flag.

    ``host`` is a column or an expression such as :func:`extract_domain`. ``base_failed`` flags texts that are too short
    or too repetitive. A document is kept if it passes every rule and its host is not blocked.

    Null or empty text has no words and therefore fails. Documents without a host skip the host check. Long texts are
    not truncated, and a value equal to a threshold passes. Duplicate rows are each counted and returned, null ids pass
    through, other columns are ignored, and empty input produces an empty result.
    """
    return _with_quality_columns(docs, host, rules).drop("row_key")


def filter_by_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, with all columns unchanged."""
    return exclude_rows(
        docs, _with_quality_columns(docs, host, rules).filter(~col("kept"))
    )


def extract_domain(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def _with_quality_columns(
    docs: DataFrame, host: Column | str, rules: QualityRules
) -> DataFrame:
    texts = select_doc_columns(
        docs,
        (col(host) if isinstance(host, str) else host).cast("string").alias("host"),
    )
    metrics = texts.select(
        "doc_id",
        "host",
        row_key().alias("row_key"),
        inline(array(_quality_signals(col("text")))),
    )
    signals, _ = store(metrics.withColumns(_evaluate_rules(rules)))
    host_results, n_hosts = _evaluate_hosts(signals, rules)
    is_blocked = coalesce("host_blocked", lit(False))
    return join_lookup(signals, host_results, n_hosts, "host", "left").withColumns(
        {"host_blocked": is_blocked, "kept": (size("failed_rules") == 0) & ~is_blocked}
    )


def _evaluate_rules(rules: QualityRules) -> dict[str, Column]:
    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * col(count_col) > percent * col(total_col)

    violations = {
        "too_short": col("n_words") < rules.min_words,
        "repetitive": exceeds_percent(
            "n_repeat_words", rules.max_repeated_word_percent, "n_words"
        ),
        "symbols": exceeds_percent(
            "n_symbols", rules.max_symbols_per_100_words, "n_words"
        ),
        "duplicate_lines": exceeds_percent(
            "n_dup_lines", rules.max_duplicate_line_percent, "n_lines"
        ),
        "upper_case": exceeds_percent(
            "n_upper_words", rules.max_upper_case_word_percent, "n_words"
        ),
    }
    return {
        "base_failed": violations["too_short"] | violations["repetitive"],
        "failed_rules": array_compact(
            array(*(when(condition, name) for name, condition in violations.items()))
        ),
    }


def _evaluate_hosts(signals: DataFrame, rules: QualityRules) -> tuple[DataFrame, int]:
    """Return each host's posterior failure rate and blocked flag, along with the number of hosts."""
    host_stats, n_hosts = store(
        signals.filter(isnotnull("host"))
        .groupBy("host")
        .agg(
            F.count("*").cast("double").alias("documents"),
            count_if(size("failed_rules") > 0).alias("failures"),
        )
    )
    prior_mean, prior_strength = fit_beta_prior(host_stats)
    posterior_strength = col("documents") + prior_strength
    rate = (col("failures") + prior_mean * prior_strength) / posterior_strength
    lower_bound = rate - rules.host_standard_deviations * sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    is_blocked = lower_bound > rules.max_host_failure_rate
    return (
        host_stats.select(
            "host", rate.alias("host_failure_rate"), is_blocked.alias("host_blocked")
        ),
        n_hosts,
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's mean and strength (alpha + beta) from per-host ``failures`` and ``documents``.

    Uses the method of moments for the beta-binomial (Kleinman, 1973): the observed dispersion of the failure rates
    minus the dispersion expected from sampling alone. The more the hosts differ, the weaker the prior.
    """
    documents = col("documents")
    failures = col("failures").cast("double")
    sums = map(
        F.sum,
        (documents, failures, documents * documents, failures * failures / documents),
    )
    n_hosts, n_docs, n_failures, sum_sq_sizes, weighted_sq_rates = host_stats.agg(
        F.count("*"), *sums
    ).first()
    min_strength, max_strength = _PRIOR_DOCUMENTS
    mean = n_failures / n_docs if n_hosts else 0.0
    if n_hosts < 2 or mean in (0, 1) or n_docs == n_hosts:
        return mean, min_strength
    dispersion = (weighted_sq_rates - n_docs * mean**2) / (mean * (1 - mean))
    correlation = (dispersion - (n_hosts - 1)) / (
        n_docs - sum_sq_sizes / n_docs - (n_hosts - 1)
    )
    return mean, (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )


def _quality_signals(text: Column) -> Column:
    """Build a struct of the counts used by the quality rules."""
    text = coalesce(text, lit(""))

    def count_chars(chars: str) -> Column:
        return sum(
            octet_length(text) - octet_length(replace(text, lit(char)))
            for char in chars
        )

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(text) - count_chars(" \t\n\x0b\x0c\r"),
            "n_symbols": count_chars(_SYMBOLS),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_upper_words": regexp_count(text, lit(rf"\p{{Lu}}{{2}}{_NOT_SPACE}*")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = array_remove(split(text, _SPACE), "")
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_NOT_SPACE))
    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            non_blank_lines, lambda lines: build_signals(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a five-word window that occurs more than once in the text.

    Window hashes cheaply rule out duplicates in most texts. Windows with matching hashes are compared word for word.
    """
    n_windows = size(words) - (_REPETITION_WINDOW - 1)
    windows = arrays_zip(
        *(F.slice(words, offset + 1, n_windows) for offset in range(_REPETITION_WINDOW))
    )

    def count_repeats(hashes: Column) -> Column:
        return when(size(array_distinct(hashes)) == n_windows, 0).otherwise(
            _count_covered_words(find_repeated_starts(hashes))
        )

    def find_repeated_starts(hashes: Column) -> Column:
        candidate_starts = _find_duplicate_starts(
            transform(hashes, lambda value, start: _key_start_struct(value, start))
        )
        candidate_windows = transform(
            candidate_starts,
            lambda start: _key_start_struct(
                F.slice(words, start + 1, _REPETITION_WINDOW), start
            ),
        )
        return _find_duplicate_starts(candidate_windows)

    return when(
        n_windows > 1,
        _evaluate_once(
            transform(windows, lambda window: xxhash64(window)), count_repeats
        ),
    ).otherwise(0)


def _key_start_struct(key: Column, start: Column) -> Column:
    return struct(key.alias("key"), start.alias("start"))


def _find_duplicate_starts(entries: Column) -> Column:
    """Return the ``start`` of every entry with a duplicate ``key``."""

    def select_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            matches_prev, matches_next = (
                get(sorted_entries, i + offset)["key"].eqNullSafe(entry["key"])
                for offset in (-1, 1)
            )
            return matches_prev | matches_next

        return F.filter(sorted_entries, is_duplicate)["start"]

    return _evaluate_once(sort_array(entries), select_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, clipping each at the next to avoid double counting."""

    def sum_lengths(sorted_starts: Column) -> Column:
        lengths = transform(
            sorted_starts,
            lambda start, i: least(
                get(sorted_starts, i + 1) - start, lit(_REPETITION_WINDOW)
            ),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    return _evaluate_once(sort_array(starts), sum_lengths)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]
