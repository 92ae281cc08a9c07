"""Rating files: loading, cleaning, id dictionaries, per-user and per-business means, centring.

Rating lines arrive as raw CSV rows: a header line may appear anywhere, stars
may be missing, lines repeat and a (user, business) pair may be rated again.
Cleaning collapses each (source, user, business) to the mean of its valid
lines; every model trains on the cleaned training rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datamill.operators.ids import dense_ids
from datamill.operators.skew import hot_from_counts, split_hot_join

USER, ITEM, STARS = "user_id", "business_id", "stars"


def is_header(df: DataFrame) -> F.Column:
    """A stray CSV header line: user and business fields equal to their column names."""
    return (F.col(USER) == F.lit(USER)) & (F.col(ITEM) == F.lit(ITEM))


def load_rating_files(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Union both files with a ``source`` column; return (valid lines, quarantined lines).

    Header lines are dropped wherever they occur. Lines without stars are not
    valid; they are returned separately so a job can count or store them.
    """
    both = (train.select(F.lit("train").alias("source"), USER, ITEM, STARS)
            .unionByName(test.select(F.lit("test").alias("source"), USER, ITEM, STARS)))
    body = both.filter(~is_header(both))
    return body.filter(F.col(STARS).isNotNull()), body.filter(F.col(STARS).isNull())


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    """Number of set-aside lines per source."""
    return quarantined.groupBy("source").agg(F.count(F.lit(1)).alias("lines"))


def clean_ratings(valid: DataFrame) -> DataFrame:
    """One row per (source, user, business): mean stars of its lines and the number of lines."""
    return valid.groupBy("source", USER, ITEM).agg(F.avg(STARS).alias(STARS), F.count(F.lit(1)).alias("lines"))


def training(clean: DataFrame) -> DataFrame:
    """Averaged training ratings (user_id, business_id, stars)."""
    return clean.filter(F.col("source") == "train").select(USER, ITEM, STARS)


def requested_pairs(clean: DataFrame) -> DataFrame:
    """Distinct test pairs, with their averaged test stars as ``truth``."""
    return clean.filter(F.col("source") == "test").select(USER, ITEM, F.col(STARS).alias("truth"))


def rating_id_dictionary(valid: DataFrame) -> DataFrame:
    """Dense 1-based ids per kind ('user', 'business'), in ascending binary key order."""
    keys = (valid.select(F.lit("user").alias("kind"), F.col(USER).alias("key"))
            .unionByName(valid.select(F.lit("business").alias("kind"), F.col(ITEM).alias("key"))))
    return dense_ids(keys, "key", group="kind")


def item_means(train: DataFrame) -> DataFrame:
    """Per business: mean rating and number of raters."""
    return item_stats(train).select(ITEM, "mean_stars", "raters")


def item_stats(train: DataFrame) -> DataFrame:
    """Per business, in one aggregate: mean rating, raters and the norm of the deviations.

    ``norm = sqrt(sum((r - mean)^2))``, taken as ``sum(r^2) - sum(r) * mean``;
    it is exactly 0 when all of the business's ratings are equal (min = max),
    so that case is recognised without relying on cancellation.
    """
    agg = train.groupBy(ITEM).agg(
        F.avg(STARS).alias("mean_stars"), F.count(F.lit(1)).alias("raters"),
        F.sum(STARS).alias("_s"), F.sum(F.col(STARS) * F.col(STARS)).alias("_ss"),
        F.min(STARS).alias("_lo"), F.max(STARS).alias("_hi"))
    sq = F.greatest(F.lit(0.0), F.col("_ss") - F.col("_s") * F.col("mean_stars"))
    norm = F.when(F.col("_lo") == F.col("_hi"), F.lit(0.0)).otherwise(F.sqrt(sq))
    return agg.select(ITEM, "mean_stars", "raters", norm.alias("norm"))


def user_means(train: DataFrame) -> DataFrame:
    """Per user: mean rating and number of rated businesses."""
    return train.groupBy(USER).agg(F.avg(STARS).alias("mean_stars"), F.count(F.lit(1)).alias("rated"))


def center_ratings(train: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Each rating minus its business's mean, with the business's ``norm`` on every row.

    The join to the per-business statistics splits hot businesses; which ones
    are hot is read off their rater counts, so no extra counting pass runs.
    """
    stats = item_stats(train) if stats is None else stats
    hot = hot_from_counts(stats, [ITEM], "raters")
    joined = split_hot_join(train, stats.select(ITEM, "mean_stars", "norm"), ITEM, hot=hot)
    return joined.select(USER, ITEM, STARS, (F.col(STARS) - F.col("mean_stars")).alias("deviation"), "norm")
