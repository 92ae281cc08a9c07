"""Survey analytics: valid responses, counts per country and annual salary statistics.

A response is valid unless its raw salary is a sentinel (``NA`` or ``0``,
compared exactly). Countries are raw strings: case, trailing spaces and Unicode
form all make separate groups, and a null country is a group of its own.
All statistics are single ``groupBy`` aggregates, so partial aggregation runs
before the shuffle and a country holding a large share of rows costs nothing
extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datamill.functions.salary import (
    SENTINEL_SALARIES,
    annualize,
    is_valid_salary,
    parse_amount,
    truncate_saturated_int,
    truncate_toward_zero,
)
from datamill.functions.text import caseless


def drop_sentinels(df: DataFrame, col: str = "salary", values: Sequence[str] = SENTINEL_SALARIES) -> DataFrame:
    """Keep rows whose raw ``col`` is null or not one of ``values``."""
    return df.filter(is_valid_salary(F.col(col), values))


def annual_salaries(
    survey: DataFrame,
    salary: str = "salary",
    period: str = "salary_type",
    keep: Sequence[str] = ("respondent_id", "country"),
) -> DataFrame:
    """Valid responses with ``annual_salary``: commas stripped, x52 weekly, x12 monthly."""
    valid = drop_sentinels(survey, salary)
    return valid.select(*keep, annualize(parse_amount(F.col(salary)), F.col(period)).alias("annual_salary"))


def total_count(df: DataFrame, name: str = "total") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by_key(df: DataFrame, key: str = "country", name: str = "respondents") -> DataFrame:
    """Rows per distinct key; a null key is its own group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def salary_stats(
    survey: DataFrame,
    key: str = "country",
    overflow: str = "saturate",
) -> DataFrame:
    """Per key: respondents, truncated min and max annual salary, mean rounded half-even to 2 places.

    ``overflow='saturate'`` casts min and max to 32-bit ints clamped to the int
    range; ``overflow='wide'`` keeps them as truncated doubles with no limit.
    Null amounts count as respondents but are ignored by min, max and mean.
    """
    annual = annual_salaries(survey, keep=(key,))
    agg = annual.groupBy(key).agg(
        F.count(F.lit(1)).alias("respondents"),
        F.min("annual_salary").alias("_min"),
        F.max("annual_salary").alias("_max"),
        F.avg("annual_salary").alias("_avg"),
    )
    if overflow == "saturate":
        lo, hi = truncate_saturated_int(F.col("_min")), truncate_saturated_int(F.col("_max"))
        names = ("min_salary", "max_salary")
    elif overflow == "wide":
        lo, hi = truncate_toward_zero(F.col("_min")), truncate_toward_zero(F.col("_max"))
        names = ("min_annual", "max_annual")
    else:
        raise ValueError(f"overflow must be 'saturate' or 'wide', not {overflow!r}")
    return agg.select(
        key,
        "respondents",
        lo.alias(names[0]),
        hi.alias(names[1]),
        F.bround(F.col("_avg"), 2).alias("avg_salary"),
    )


def salary_range_wide(survey: DataFrame, key: str = "country") -> DataFrame:
    """Per key: min and max annual salary truncated toward zero, as doubles with no range limit."""
    return salary_stats(survey, key, overflow="wide").select(key, "min_annual", "max_annual")


def salary_quantiles(
    survey: DataFrame,
    key: str = "country",
    probabilities: Sequence[float] = (0.5, 0.9),
    names: Sequence[str] = ("p50", "p90"),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate percentiles of annual salary per key (rank error about 1/accuracy of the group).

    ``percentile_approx`` keeps a fixed-size sketch per group and merges the
    sketches after the shuffle, so a hot country needs no special handling.
    Groups with no non-null amount are left out.
    """
    annual = annual_salaries(survey, keep=(key,)).filter(F.col("annual_salary").isNotNull())
    q = F.percentile_approx("annual_salary", list(probabilities), accuracy)
    agg = annual.groupBy(key).agg(q.alias("_q"))
    return agg.select(key, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def merge_spellings(counts: DataFrame, key: str, count: str) -> DataFrame:
    """Sum the counts of keys that differ only in case, outer white space or Unicode form.

    Each group goes by its commonest spelling (ties: the first in binary order); ``spellings`` is their number.
    """
    commonest = F.struct(-F.col(count), F.col(key))
    named = counts.withColumn("_name", caseless(F.col(key)))
    return named.groupBy("_name").agg(F.min_by(key, commonest).alias(key), F.count(key).alias("spellings"),
                                      F.sum(count).alias(count)).drop("_name")
