"""Column expressions shared by every job.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000

# A string that is empty or made only of white space, Unicode spaces included.
BLANK_PATTERN = r"(?U)^\s*$"


def blank_to_null(col: Column) -> Column:
    """Return ``col`` with empty and white-space-only strings turned into null."""
    return F.when(~col.rlike(BLANK_PATTERN), col)


def round_half_even(col: Column, places: int) -> Column:
    """Round a double to ``places`` decimals the way NumPy does.

    The value is scaled, rounded half to even and scaled back, all in double
    arithmetic. Spark's ``round`` rounds half up on the decimal expansion and
    ``bround`` rounds the decimal value, and both disagree with NumPy on values
    such as 2.675.
    """
    scale = float(10**places)
    return F.rint(col.cast("double") * F.lit(scale)) / F.lit(scale)


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, floored, as an int.

    36 hours that cross two midnights count as one day, and -36 hours as -2
    days. ``datediff`` counts midnights instead, which is not the same.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    day = F.lit(DAY_MICROS)
    return ((micros - F.pmod(micros, day)) / day).cast("int")


def safe_ratio(numerator: Column, denominator: Column, otherwise=0.0) -> Column:
    """``numerator / denominator`` as a double, or ``otherwise`` when the divisor is 0 or null."""
    d = denominator.cast("double")
    return F.when(d != 0, numerator.cast("double") / d).otherwise(F.lit(otherwise).cast("double"))


def null_if_zero_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, null when the divisor is 0 or null."""
    d = denominator.cast("double")
    return F.when(d != 0, numerator.cast("double") / d)


def double_mean(col: Column) -> Column:
    """Mean as a double: the exact (decimal) sum divided by the non-null count."""
    return F.sum(col).cast("double") / F.count(col)


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal from a date or datetime, independent of any time zone."""
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else f"{value.isoformat()} 00:00:00"
    return F.to_timestamp_ntz(F.lit(text))


def scalars(one_row: DataFrame) -> dict[str, Column]:
    """Each column of a one-row aggregate as a scalar subquery column.

    The aggregate runs once (the optimizer merges sibling scalar subqueries
    over the same input) and its values are attached to every row without a
    join.
    """
    return {c: one_row.select(c).scalar() for c in one_row.columns}


def money_sum(col: Column, precision: int = 20) -> Column:
    """Sum of a money column as ``decimal(precision, 2)``; 0.00 when there is nothing to sum."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(f"decimal({precision},2)")
