"""The data quality report, and the gate that must pass before a summary is generated."""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    from_json,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    when,
)

from fillbook.operators.frames import union_all
from fillbook.quality.checks import Check, RelationResolver, Relationship
from fillbook.quality.suite import DECLARED_CHECKS
from fillbook.sources.warehouse import Warehouse

REPORT_TABLE = "check_report"


@dataclass(frozen=True)
class QualityGateResult:
    """The stored quality report and a message for each failed check."""

    report: DataFrame
    failed: tuple[str, ...]

    @property
    def passed(self) -> bool:
        return not self.failed


def run_gate(
    warehouse: Warehouse, checks: Sequence[Check] = DECLARED_CHECKS
) -> QualityGateResult:
    """Run the checks against the published relations and write the report to the warehouse."""
    warehouse.store(
        "quality", {REPORT_TABLE: build_quality_report(warehouse.table, checks)}
    )
    report_df = warehouse.table(REPORT_TABLE)
    failed_rows = report_df.filter(~col("passed")).collect()
    return QualityGateResult(
        report_df,
        tuple(
            f"{r.check_name} on {r.relation}.{r.column_name}: {r.failures}"
            for r in failed_rows
        ),
    )


def build_quality_report(
    resolve_relation: RelationResolver, checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """Return one row per check with its failure count; ``gate_passed`` is true if all checks pass.

    Each relation is scanned once regardless of how many checks it has, and all checks share one shuffle of
    partially aggregated counts. Parent keys go through the same aggregation, so relationship checks need no join.
    """
    check_ids = {
        check: check_id
        for check_id, check in enumerate(
            dict.fromkeys(check.stand_in() for check in checks)
        )
    }
    value_counts_df = (
        _extract_check_values(resolve_relation, list(check_ids))
        .groupBy("check", "value")
        .agg(
            count_if(~col("is_parent")).alias("occurrences"),
            bool_or("is_parent").alias("has_parent"),
        )
    )
    failures_df = (
        value_counts_df.groupBy("check")
        .agg(F.sum(_failure_count_expr(list(check_ids))).alias("failures"))
        .filter("failures > 0")
    )
    failure_map_df = failures_df.agg(
        map_from_entries(collect_list(struct("check", "failures"))).alias("failed")
    )
    check_metadata = [
        [check.relation, check.column, check.kind, str(check_ids[check.stand_in()])]
        for check in checks
    ]
    checks_df = failure_map_df.withColumn(
        "line",
        explode(from_json(lit(json.dumps(check_metadata)), "array<array<string>>")),
    )
    return checks_df.selectExpr(
        "line[0] AS relation",
        "line[1] AS column_name",
        "line[2] AS check_name",
        "coalesce(failed[int(line[3])], 0) AS failures",
        "failed[int(line[3])] IS NULL AS passed",
        "size(failed) = 0 AS gate_passed",
    )


def _extract_check_values(
    resolve_relation: RelationResolver, checks: Sequence[Check]
) -> DataFrame:
    """Return one row for each value that a check needs to count, tagged with the check ID."""
    value_dfs = (
        resolve_relation(name).select(inline(expr))
        for name, expr in _check_value_exprs(tuple(checks)).items()
    )
    return union_all(value_dfs).filter(isnotnull("value"))


@cache
def _check_value_exprs(checks: tuple[Check, ...]) -> dict[str, Column]:
    """Map each relation to an array expression holding a row's check values.

    Valid rows have entries only for the checks that count all rows.
    """

    def build_entry(check_id: int, is_parent: bool) -> Column:
        value = checks[check_id].evidence().cast("string")
        return struct(
            lit(check_id).alias("check"),
            value.alias("value"),
            lit(is_parent).alias("is_parent"),
        )

    all_row_exprs = defaultdict(list)
    invalid_row_exprs = defaultdict(list)
    is_invalid = defaultdict(lambda: lit(False))
    for check_id, check in enumerate(checks):
        (all_row_exprs if check.tallies_all_rows else invalid_row_exprs)[
            check.relation
        ].append(build_entry(check_id, is_parent=False))
        if isinstance(check, Relationship):
            all_row_exprs[check.parent].append(build_entry(check_id, is_parent=True))
        if not check.tallies_all_rows:
            is_invalid[check.relation] |= check.evidence().isNotNull()
    return {
        name: when(
            is_invalid[name], array(*all_row_exprs[name], *invalid_row_exprs[name])
        ).otherwise(array(*all_row_exprs[name]))
        for name in all_row_exprs | invalid_row_exprs
    }


def _failure_count_expr(checks: Sequence[Check]) -> Column:
    """Return the failure count for a row of aggregated value counts, based on its check type."""
    check_ids_by_type = defaultdict(list)
    for check_id, check in enumerate(checks):
        check_ids_by_type[type(check)].append(check_id)
    return coalesce(
        *(
            when(
                col("check").isin(check_ids),
                check_type.failures(col("occurrences"), col("has_parent")),
            )
            for check_type, check_ids in check_ids_by_type.items()
        )
    )
