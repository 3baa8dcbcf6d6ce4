"""Customer reports by cohort, country, value and risk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    element_at,
    lit,
    months_between,
)

from fillbook.functions.calendar import month_start
from fillbook.functions.money import safe_divide, sum_or_zero
from fillbook.functions.rules import SEGMENTS, TIERS, grade_rank
from fillbook.models.staging import deduplicate_dimension
from fillbook.operators.joins import join_null_safe
from fillbook.operators.ranking import top_n_per_group


def cohort_retention(users: DataFrame, fills: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort that trades in its sign-up month and each later month."""
    user_cohorts = deduplicate_dimension(users, "user_id", "created_at").select(
        "user_id", month_start("created_at").alias("cohort_month")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    active_months = fills.select(
        "user_id", month_start("traded_at").alias("month")
    ).distinct()
    months_since = (
        F.round(months_between("month", "cohort_month"))
        .cast("int")
        .alias("months_since")
    )
    active_counts = (
        active_months.join(user_cohorts, "user_id")
        .filter(col("month") >= col("cohort_month"))
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_users"))
    )
    retention = safe_divide(col("active_users"), col("cohort_size")).alias("retention")
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_users", retention
    )


def top_customers_per_country(customer_mart: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each country's top customers by notional, with their share of the country total.

    Customers with a null country form their own group.
    """
    output_columns = [
        "user_id",
        "customer_segment",
        "total_trades",
        "total_notional",
        "total_risk_events",
    ]
    customers = customer_mart.dropna(subset=["total_notional"]).select(
        "country", *output_columns
    )
    order_by = [
        desc("total_notional"),
        asc("user_id"),
        asc("customer_segment"),
        asc("total_trades"),
    ]
    top_customers = top_n_per_group(
        customers, ["country"], order_by, top_n, "country_position"
    )
    country_totals = customers.groupBy("country").agg(
        F.sum("total_notional").alias("country_notional")
    )
    share = safe_divide(col("total_notional"), col("country_notional")).alias(
        "country_share"
    )
    return join_null_safe(top_customers, country_totals, ["country"]).select(
        "country", "country_position", *output_columns, share
    )


def segment_tier_matrix(
    users: DataFrame, customer_mart: DataFrame, risk_mart: DataFrame
) -> DataFrame:
    """Aggregate customers by declared risk profile, value segment and observed risk tier.

    Each user is counted once, under their highest segment and tier, or 'none' if absent from that mart.
    """
    user_segments = customer_mart.groupBy("user_id").agg(
        _highest_grade("customer_segment", SEGMENTS),
        F.max("total_notional").alias("total_notional"),
    )
    user_tiers = risk_mart.groupBy("user_id").agg(
        _highest_grade("risk_tier", TIERS), F.max("risk_score").alias("risk_score")
    )
    enriched_users = (
        deduplicate_dimension(users, "user_id", "risk_profile")
        .join(user_segments, "user_id", "left")
        .join(user_tiers, "user_id", "left")
        .fillna("none", ["customer_segment", "risk_tier"])
    )
    return enriched_users.groupBy("risk_profile", "customer_segment", "risk_tier").agg(
        count("*").alias("customers"),
        sum_or_zero("total_notional").alias("total_notional"),
        avg("risk_score").alias("avg_risk_score"),
    )


def _highest_grade(column: str, grades: tuple[str, ...]) -> Column:
    return element_at(
        lit(list(grades)), F.min(grade_rank(column, grades)).cast("int")
    ).alias(column)
