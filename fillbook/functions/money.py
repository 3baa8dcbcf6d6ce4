"""Exact decimal arithmetic.

Spark caps decimal precision at 38 digits and silently reduces the scale when a result type would
exceed it. Totals already have precision 38, so a plain ``a - b`` or ``a * n`` on them
is inexact. These helpers preserve all 16 decimal places of a notional.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

MONEY_TYPE = "decimal(38,2)"
TOTAL_QUANTITY_TYPE = "decimal(38,8)"
TOTAL_NOTIONAL_TYPE = "decimal(38,16)"
NOTIONAL_TYPE = "decimal(37,16)"


def round_money(amount: Column | str) -> Column:
    """Round to cents using HALF_UP (ties round away from zero)."""
    return F.round(amount, 2).cast(MONEY_TYPE)


def sum_where(amount: Column | str, condition: Column) -> Column:
    """Sum ``amount``, treating rows that do not match ``condition`` as 0."""
    return F.sum(
        when(condition, col(amount) if isinstance(amount, str) else amount).otherwise(0)
    )


def sum_or_zero(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 instead of null for empty or all-null input."""
    return zero_if_null(F.sum(amount))


def zero_if_null(amount: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(amount, lit(0))


def exact_subtract(left: Column, right: Column) -> Column:
    """Compute ``left - right`` to 16 decimal places."""
    return left.cast(NOTIONAL_TYPE) - right.cast(NOTIONAL_TYPE)


def exact_multiply(total: Column, row_count: Column) -> Column:
    """Multiply a total by a row count, preserving 16 decimal places."""
    product = _multiply_in_parts(
        total, "decimal(22,0)", row_count.cast("decimal(15,0)")
    )
    return when(row_count == 1, total.cast(TOTAL_NOTIONAL_TYPE)).otherwise(product)


def exact_notional(total_quantity: Column, price: Column) -> Column:
    """Multiply a summed quantity by a price, preserving 16 decimal places."""
    return _multiply_in_parts(total_quantity, "decimal(19,0)", price)


def _multiply_in_parts(value: Column, integer_part_type: str, factor: Column) -> Column:
    """Multiply the integer and fractional parts separately so that each product fits in 38 digits."""
    fraction = value % 1
    integer_part = (value - fraction).cast(integer_part_type)
    return (integer_part * factor).cast(NOTIONAL_TYPE) + (fraction * factor).cast(
        NOTIONAL_TYPE
    )


def mean_money(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to cents as if the division were exact, or null if ``count`` is 0.

    The total is first truncated to three decimal places to avoid double rounding. Further digits cannot move
    the exact mean across a half-cent boundary, but could make Spark's 16-place quotient round up to one.
    """
    truncated = (total - total % lit(Decimal("0.001"))).cast(TOTAL_NOTIONAL_TYPE)
    return round_money(try_divide(truncated, count))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def relative_change(price: Column, base: Column) -> Column:
    """Compute ``(price - base) / base``. Divides integer tick counts so that equal changes give identical doubles."""
    ticks_per_unit = 10**8
    return safe_divide((price - base) * ticks_per_unit, base * ticks_per_unit)
