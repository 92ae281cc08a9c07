"""Salary cleaning: sentinel filter, amount parsing, annualisation, integer formatting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw salary strings that mean "no answer"; compared exactly, case-sensitive, untrimmed.
SENTINEL_SALARIES = ("NA", "0")

# Multipliers from a pay period to a year; any other period (null included) is yearly.
PERIOD_FACTORS = {"Weekly": 52, "Monthly": 12}

INT_MIN = -2147483648
INT_MAX = 2147483647


def is_valid_salary(salary: Column, sentinels: Sequence[str] = SENTINEL_SALARIES) -> Column:
    """True unless the raw string equals a sentinel; a null salary is valid."""
    return salary.isNull() | ~salary.isin(*sentinels)


def parse_amount(salary: Column) -> Column:
    """Remove every comma and read the rest as a double; unreadable text gives null."""
    return F.regexp_replace(salary, ",", "").try_cast("double")


def annualize(amount: Column, period: Column, factors: Mapping[str, float] = PERIOD_FACTORS) -> Column:
    """Scale an amount to a year by its exact (case-sensitive) pay period."""
    expr = None
    for name, factor in factors.items():
        expr = (F.when(period == name, amount * F.lit(float(factor))) if expr is None
                else expr.when(period == name, amount * F.lit(float(factor))))
    return amount if expr is None else expr.otherwise(amount)


def truncate_toward_zero(x: Column) -> Column:
    """Drop the fractional part of a double without any range limit (``x - x % 1``)."""
    return x - (x % F.lit(1.0))


def truncate_saturated_int(x: Column) -> Column:
    """Truncate toward zero and saturate to a 32-bit int; the range is checked before the cast."""
    return (
        F.when(x.isNull(), F.lit(None).cast("int"))
        .when(x >= F.lit(float(INT_MAX)), F.lit(INT_MAX))
        .when(x <= F.lit(float(INT_MIN)), F.lit(INT_MIN))
        .otherwise(x.cast("int"))
    )
