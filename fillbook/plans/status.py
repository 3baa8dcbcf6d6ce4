"""Status reports for a daily refresh run, computed from the stored warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from fillbook.functions.money import MONEY_TYPE, sum_or_zero
from fillbook.operators.frames import create_empty_df, union_all
from fillbook.plans.build import MARTS
from fillbook.plans.refresh import STEPS, Run
from fillbook.quality.gate import REPORT_TABLE
from fillbook.schemas import ENTITIES
from fillbook.sources.warehouse import Warehouse
from fillbook.summary.bundle import SECTIONS

_STEP_TABLES = {
    "load": [entity.table for entity in ENTITIES],
    "build": [mart.name for mart in MARTS],
    "check": [REPORT_TABLE],
    "summarize": [section.table for section in SECTIONS],
}


def compute_run_totals(warehouse: Warehouse, run: Run) -> DataFrame:
    """Return one row with the run outcome, current raw and per-mart row counts, and total customer notional."""
    metrics_by_table = {
        **{entity.table: [lit(1).alias("raw_rows")] for entity in ENTITIES},
        "mart_customer_activity": [lit(1).alias("customer_rows"), "total_notional"],
        "mart_risk_signals": [lit(1).alias("risk_rows")],
    }
    empty_df = create_empty_df(
        warehouse.spark,
        f"raw_rows int, customer_rows int, risk_rows int, total_notional {MONEY_TYPE}",
    )
    metric_dfs = [
        warehouse.table(name).select(columns)
        for name, columns in metrics_by_table.items()
        if warehouse.exists(name)
    ]
    return union_all([empty_df, *metric_dfs]).agg(
        lit(date.fromisoformat(run.run_date)).alias("delivery_date"),
        lit(run.outcome).cast("string").alias("outcome"),
        lit(run.failed_checks).cast("bigint").alias("failed_checks"),
        *(sum_or_zero(name).alias(name) for name in empty_df.columns),
    )


def build_step_report(warehouse: Warehouse, run: Run) -> DataFrame:
    """Return each step's status, whether it started before and after the last restart, and its result count.

    ``result_count`` is the number of rows the step wrote, or the number of failed checks for 'check'.
    It is null for a step that wrote no tables.
    """
    *previous_attempts, last_attempt = (
        run.attempts if len(run.attempts) > 1 else [*run.attempts, []]
    )

    def build_step_row(step: str) -> DataFrame:
        status = run.status.get(step, "pending")
        has_result = status == "done" or (step, status) == ("check", "failed")
        output_dfs = [
            warehouse.table(name) for name in _STEP_TABLES[step] if has_result
        ]
        result_dfs = [
            df.filter(~col("passed") if step == "check" else lit(True)).select()
            for df in output_dfs
        ]
        return union_all(
            [create_empty_df(warehouse.spark, "nothing int"), *result_dfs]
        ).agg(
            lit(step).alias("step"),
            lit(status).alias("status"),
            lit(any(step in attempt for attempt in previous_attempts)).alias(
                "ran_before_stop"
            ),
            lit(step in last_attempt).alias("ran_after_restart"),
            when(lit(has_result), count("*")).alias("result_count"),
        )

    return union_all(map(build_step_row, STEPS))
