"""Rating jobs: file loading and cleaning, means, similarity, neighbours and three recommenders."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datamill.config import cut_lineage
from datamill.functions.hashing import hash_bucket
from datamill.operators import als as A
from datamill.operators import evaluation as E
from datamill.operators import ratings as R
from datamill.operators import recommend as P
from datamill.operators import similarity as S
from datamill.plans.scratch import fresh_output_dir
from datamill.sinks import reports
from datamill.sources import read_table

# Fixed prior toward which the shrunk test-mean baseline pulls each business mean.
SHRINK_PRIOR = 2.467648379465
# Default cut points of the item-neighbourhood error histogram.
CF_ERROR_EDGES = (1.0, 1.8, 2.2, 2.5)


def _load(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return R.load_rating_files(read_table(spark, base_dir, "ratings_train"), read_table(spark, base_dir, "ratings_test"))


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned ratings, persisted: every recommender reads them several times."""
    return R.clean_ratings(_load(spark, base_dir)[0]).persist()


def _training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned training ratings for jobs that read them once: nothing is cached, the test file is not read."""
    return R.training(R.clean_ratings(_load(spark, base_dir)[0]))


def rating_file_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines of both rating files with their source; header and star-less lines removed."""
    return _load(spark, base_dir)[0]


def rating_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines set aside for having no stars, counted per source."""
    return R.quarantine_counts(_load(spark, base_dir)[1])


def clean_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One averaged rating per (source, user, business)."""
    return R.clean_ratings(_load(spark, base_dir)[0])


def rating_id_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense 1-based ids per kind in binary key order over both files."""
    return R.rating_id_dictionary(_load(spark, base_dir)[0])


def business_rating_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean training rating and raters per business."""
    return R.item_means(_training(spark, base_dir))


def user_rating_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean training rating and rated businesses per user."""
    return R.user_means(_training(spark, base_dir))


def centered_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training ratings minus their business's mean."""
    return R.center_ratings(R.training(_clean(spark, base_dir))).drop("norm")


def item_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-amplified weight of every pair of businesses sharing a training rater."""
    train = R.training(_clean(spark, base_dir))
    return S.item_similarity(R.center_ratings(train))


def item_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 heaviest-weighted businesses each requesting user rated, per requested pair."""
    clean = _clean(spark, base_dir)
    train = R.training(clean)
    stats = R.item_stats(train).persist()
    nb = S.top_neighbors(R.requested_pairs(clean), R.center_ratings(train, stats).persist(), stats, 20)
    return nb.drop("neighbor_stars")


def test_pair_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct test pair, flagged by whether its user and business occur in training."""
    from datamill.operators.skew import split_hot_join

    valid = _load(spark, base_dir)[0]
    tr = valid.filter(F.col("source") == "train")
    pairs = valid.filter(F.col("source") == "test").select(R.USER, R.ITEM).distinct()
    users = tr.select(R.USER).distinct().withColumn("known_user", F.lit(True))
    items = tr.select(R.ITEM).distinct().withColumn("known_business", F.lit(True))
    out = split_hot_join(split_hot_join(pairs, users, R.USER, "left"), items, R.ITEM, "left")
    return out.select(R.USER, R.ITEM, F.coalesce("known_user", F.lit(False)).alias("known_user"),
                      F.coalesce("known_business", F.lit(False)).alias("known_business"))


def _item_mean_scored(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    clean = _clean(spark, base_dir) if clean is None else clean
    return P.predict_item_mean(R.training(clean), R.requested_pairs(clean))


def _item_cf_scored(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    clean = _clean(spark, base_dir) if clean is None else clean
    return P.predict_item_based(R.training(clean), R.requested_pairs(clean), 20)


def _als_scored(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    valid, _ = _load(spark, base_dir)
    clean = R.clean_ratings(valid).persist() if clean is None else clean
    train = R.training(clean)
    dictionary = R.rating_id_dictionary(valid)
    model = A.fit_on_training(train, dictionary)
    return A.predict_als(model, train, R.requested_pairs(clean), dictionary)


def item_mean_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline: the business's mean training rating, then the user's mean, then 2.5."""
    return _item_mean_scored(spark, base_dir).select(R.USER, R.ITEM, "stars")


def item_mean_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE and error buckets of the item-mean baseline on the test pairs."""
    return E.evaluate(_item_mean_scored(spark, base_dir))


def item_cf_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item-neighbourhood predictions for every requested pair."""
    return _item_cf_scored(spark, base_dir).select(R.USER, R.ITEM, "stars")


def item_cf_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE and error buckets of the item-neighbourhood recommender."""
    return E.evaluate(_item_cf_scored(spark, base_dir))


def item_cf_error_buckets(spark: SparkSession, base_dir: str, edges: Sequence[float] = CF_ERROR_EDGES) -> DataFrame:
    """Absolute-error histogram of the item-neighbourhood recommender for the given edges."""
    return E.error_buckets(_item_cf_scored(spark, base_dir), edges)


def als_rating_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """ALS (rank 2, 18 iterations, lambda 0.3, seed 8) predictions with cold-start fallbacks."""
    return _als_scored(spark, base_dir).select(R.USER, R.ITEM, "stars")


def als_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE and error buckets of the ALS recommender."""
    return E.evaluate(_als_scored(spark, base_dir))


def als_parameter_search(spark: SparkSession, base_dir: str, ranks: Sequence[int] = (2, 5, 10),
                         regularisations: Sequence[float] = (0.1, 0.3)) -> DataFrame:
    """Error of the ALS recommender per rank and regularisation on a fifth of the training ratings, the best marked.

    The fifth is picked by a hash of the pair and kept out of every fit and mean.
    """
    held_out = hash_bucket(F.concat(R.USER, F.lit(":"), R.ITEM), 5) == 0
    ratings = _training(spark, base_dir).persist()
    numbered = A.attach_ids(ratings, R.rating_id_dictionary(ratings), "inner", *map(cut_lineage, A.hot_tables(ratings)))
    # from here on the ids stand for users and businesses
    dealt = cut_lineage(numbered.select(F.when(held_out, "test").otherwise("train").alias("source"),
                                        F.col("uid").alias(R.USER), F.col("iid").alias(R.ITEM), R.STARS))
    train, as_ids = R.training(dealt), {R.USER: "uid", R.ITEM: "iid"}
    asked = cut_lineage(P.with_means(R.requested_pairs(dealt), train).withColumnsRenamed(as_ids))
    params = [{"rank": rank, "reg": reg} for rank in ranks for reg in regularisations]
    rows = [E.evaluate(A.score_with_means(model, asked)).select(
        F.lit(p["rank"]).alias("rank"), F.lit(float(p["reg"])).alias("regularisation"), "pairs", "rmse")
        for p, model in zip(params, A.fit_each(train.withColumnsRenamed(as_ids), params))]
    errors = cut_lineage(reduce(DataFrame.unionByName, rows))
    best = errors.orderBy(F.col("rmse").asc_nulls_last(), "rank", F.desc("regularisation")).first()
    chosen = (F.col("rank") == best["rank"]) & (F.col("regularisation") == best["regularisation"])
    return errors.withColumn("best", chosen)


def als_factor_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank-2 latent factors of every training user and business."""
    valid, _ = _load(spark, base_dir)
    train = R.training(R.clean_ratings(valid).persist())
    dictionary = R.rating_id_dictionary(valid)
    return A.factor_table(A.fit_on_training(train, dictionary), dictionary)


def top_businesses_per_user(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every training user, the ``k`` unrated businesses that the ALS recommender scores highest, from the written table."""
    valid = _load(spark, base_dir)[0].filter(F.col("source") == "train")
    train = cut_lineage(R.training(R.clean_ratings(valid)))
    dictionary = cut_lineage(R.rating_id_dictionary(valid))
    best = A.top_unrated(A.fit_on_training(train, dictionary), train, dictionary, k)
    out = fresh_output_dir(spark, "recommendations")
    best.write.parquet(out)
    return spark.read.schema(best.schema).parquet(out)


def recommendation_hit_rates(spark: SparkSession, base_dir: str, k: int = 10, least: float = 4.0) -> DataFrame:
    """How many businesses that users later rated ``least`` or better were among their ``k`` recommendations.

    Lists of the ALS recommender are compared with lists of the most popular businesses.
    """
    clean = cut_lineage(_clean(spark, base_dir))
    train = R.training(clean)
    liked = cut_lineage(P.liked_pairs(train, R.requested_pairs(clean), least))
    hits = {"als": top_businesses_per_user(spark, base_dir, k).select(R.USER, R.ITEM).join(liked, [R.USER, R.ITEM]),
            "popular": P.popular_hits(train, liked, k)}
    totals = liked.agg(F.count_distinct(R.USER).alias("users"), F.count("*").alias("liked"))
    rows = [totals.select(F.lit(model).alias("model"), "users", "liked", found.agg(F.count("*")).scalar().alias("hits"))
            for model, found in hits.items()]
    return rows[0].unionByName(rows[1]).withColumn("recall", F.try_divide(F.col("hits"), F.col("liked")))


RECOMMENDATION_HITS_OF_POPULAR_SQL = """
WITH lines AS (
  SELECT 'train' AS source, * FROM ratings_train UNION ALL SELECT 'test', * FROM ratings_test
), clean AS (
  SELECT source, user_id, business_id, avg(stars) AS stars FROM lines
  WHERE stars IS NOT NULL AND NOT (user_id = 'user_id' AND business_id = 'business_id') GROUP BY ALL
), train AS (SELECT * FROM clean WHERE source = 'train'
), liked AS (
  SELECT user_id, business_id FROM clean WHERE source = 'test' AND stars >= 4
  AND user_id IN (SELECT user_id FROM train) AND business_id IN (SELECT business_id FROM train)
  AND (user_id, business_id) NOT IN (SELECT (user_id, business_id) FROM train)
), popular AS (SELECT business_id, count(*) AS raters FROM train GROUP BY business_id
), lists AS (
  SELECT u.user_id, p.business_id FROM (SELECT DISTINCT user_id FROM liked) u CROSS JOIN popular p
  WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = u.user_id AND t.business_id = p.business_id)
  QUALIFY row_number() OVER (PARTITION BY u.user_id ORDER BY p.raters DESC, p.business_id) <= 10
)
SELECT 'popular' AS model, count(DISTINCT user_id) AS users, count(*) AS liked,
       count_if((user_id, business_id) IN (SELECT (user_id, business_id) FROM lists)) AS hits,
       count_if((user_id, business_id) IN (SELECT (user_id, business_id) FROM lists)) / nullif(count(*), 0) AS recall
FROM liked"""


def recommender_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE of the three recommenders on the same requested pairs."""
    clean = _clean(spark, base_dir)
    parts = [
        E.evaluate(_item_mean_scored(spark, base_dir, clean)).select(F.lit("item_mean").alias("model"), "pairs", "rmse"),
        E.evaluate(_item_cf_scored(spark, base_dir, clean)).select(F.lit("item_cf").alias("model"), "pairs", "rmse"),
        E.evaluate(_als_scored(spark, base_dir, clean)).select(F.lit("als").alias("model"), "pairs", "rmse"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def test_mean_shrunk_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per test pair: the business's mean over the test file shrunk halfway to a fixed prior.

    It scores the test file against itself, so it leaks the labels; it is kept
    only as a point of comparison for the honest predictors.
    """
    valid, _ = _load(spark, base_dir)
    test_lines = valid.filter(F.col("source") == "test")
    return P.predict_shrunk_test_mean(test_lines, SHRINK_PRIOR)


def recommender_job(spark: SparkSession, train_path: str, test_path: str, out_dir: str, model: str = "item_cf") -> DataFrame:
    """Whole job on rating CSV files: fit on the training file, write predictions and the error report."""
    from datamill.sources.files import read_ratings_csv

    valid, quarantined = R.load_rating_files(read_ratings_csv(spark, train_path), read_ratings_csv(spark, test_path))
    clean = R.clean_ratings(valid).persist()
    train, pairs = R.training(clean), R.requested_pairs(clean)
    if model == "item_mean":
        scored = P.predict_item_mean(train, pairs)
    elif model == "item_cf":
        scored = P.predict_item_based(train, pairs, 20)
    elif model == "als":
        dictionary = R.rating_id_dictionary(valid)
        scored = A.predict_als(A.fit_on_training(train, dictionary), train, pairs, dictionary)
    else:
        raise ValueError(f"unknown model {model!r}")
    scored = scored.persist()
    reports.write_predictions(scored, f"{out_dir}/predictions")
    reports.write_evaluation_report(E.evaluate(scored), f"{out_dir}/evaluation")
    R.quarantine_counts(quarantined).write.mode("overwrite").json(f"{out_dir}/quarantine")
    return scored


def evaluation_job(spark: SparkSession, predictions_path: str, test_path: str, out_dir: str) -> DataFrame:
    """Judge a predictions CSV, of whatever recommender, by a test file.

    Writes the error report and, as ``missing``, the requested pairs without a usable prediction. A pair that is
    predicted more than once counts with the mean.
    """
    from datamill.sources.files import read_ratings_csv

    predicted, asked = read_ratings_csv(spark, predictions_path), read_ratings_csv(spark, test_path)
    pairs = R.requested_pairs(R.clean_ratings(R.load_rating_files(asked.limit(0), asked)[0])).persist()
    usable = E.drop_undefined(predicted).groupBy(R.USER, R.ITEM).agg(F.avg(R.STARS).alias(R.STARS)).persist()
    report = E.evaluate(E.score_predictions(pairs, usable))
    reports.write_evaluation_report(report, f"{out_dir}/evaluation")
    E.unscored_pairs(pairs, usable).select(R.USER, R.ITEM).write.mode("overwrite").csv(f"{out_dir}/missing", header=True)
    return report


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_BASE_CTES = """
lines AS (
  SELECT 'train' AS source, user_id, business_id, stars FROM ratings_train
  UNION ALL SELECT 'test', user_id, business_id, stars FROM ratings_test
), valid AS (
  SELECT * FROM lines
  WHERE NOT (user_id = 'user_id' AND business_id = 'business_id') AND stars IS NOT NULL
), clean AS (
  SELECT source, user_id, business_id, avg(stars) AS stars, count(*) AS lines
  FROM valid GROUP BY source, user_id, business_id
), train AS (
  SELECT user_id, business_id, stars FROM clean WHERE source = 'train'
), req AS (
  SELECT user_id, business_id, stars AS truth FROM clean WHERE source = 'test'
), im AS (
  SELECT business_id, avg(stars) AS mean_stars, count(*) AS raters FROM train GROUP BY business_id
), um AS (
  SELECT user_id, avg(stars) AS mean_stars, count(*) AS rated FROM train GROUP BY user_id
), c AS (
  SELECT t.user_id, t.business_id, t.stars, t.stars - im.mean_stars AS d
  FROM train t JOIN im USING (business_id)
), n AS (
  SELECT business_id, sqrt(sum(d * d)) AS norm FROM c GROUP BY business_id
)"""

_WEIGHT = "CASE WHEN {na} = 0 OR {nb} = 0 THEN 0.001 ELSE ({num} / ({na} * {nb})) * pow(abs({num} / ({na} * {nb})), 1.5) END"

_NEIGHBOR_CTES = _BASE_CTES + """, known AS (
  SELECT user_id, business_id AS i FROM req WHERE business_id IN (SELECT business_id FROM train)
), cand AS (
  SELECT k.user_id, k.i, t.business_id AS j, t.stars AS rj
  FROM known k JOIN train t ON t.user_id = k.user_id AND t.business_id <> k.i
), s2 AS (
  SELECT a.business_id AS i, b.business_id AS j, sum(a.d * b.d) AS num
  FROM c a JOIN c b ON a.user_id = b.user_id AND a.business_id <> b.business_id
  WHERE a.business_id IN (SELECT i FROM known)
  GROUP BY 1, 2
), w AS (
  SELECT cand.*, CASE WHEN s2.num IS NOT NULL THEN """ + _WEIGHT.format(na="ni.norm", nb="nj.norm", num="s2.num") + """
                      WHEN ni.norm = 0 OR nj.norm = 0 THEN 0.001 ELSE 0.0 END AS weight
  FROM cand LEFT JOIN s2 USING (i, j)
  JOIN n ni ON ni.business_id = cand.i JOIN n nj ON nj.business_id = cand.j
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, i ORDER BY round(sign(weight) * pow(abs(weight), 0.4), 12) DESC, j ASC) AS rk FROM w
), nb AS (
  SELECT * FROM ranked WHERE rk <= 20
), cf AS (
  SELECT user_id, i AS business_id, sum(abs(weight)) AS s, sum(weight * rj) AS num FROM nb GROUP BY 1, 2
), cf_pred AS (
  SELECT r.user_id, r.business_id, r.truth,
         CASE WHEN im.mean_stars IS NOT NULL THEN
                CASE WHEN cf.s > 0 AND round(cf.num / cf.s, 9) BETWEEN 0 AND 5 THEN cf.num / cf.s ELSE im.mean_stars END
              WHEN um.mean_stars IS NOT NULL THEN um.mean_stars ELSE 2.5 END AS stars
  FROM req r LEFT JOIN cf USING (user_id, business_id)
  LEFT JOIN im ON im.business_id = r.business_id LEFT JOIN um ON um.user_id = r.user_id
)"""

_MEAN_PRED = """, mean_pred AS (
  SELECT r.user_id, r.business_id, r.truth,
         least(greatest(coalesce(im.mean_stars, um.mean_stars, 2.5), 0), 5) AS stars
  FROM req r LEFT JOIN im ON im.business_id = r.business_id LEFT JOIN um ON um.user_id = r.user_id
)"""


def _evaluation_sql(table: str) -> str:
    return f"""
SELECT CAST(count(*) AS BIGINT) AS pairs, sqrt(avg(e * e)) AS rmse,
       CAST(count(*) FILTER (WHERE eb < 1) AS BIGINT) AS lt1,
       CAST(count(*) FILTER (WHERE eb >= 1 AND eb < 2) AS BIGINT) AS lt2,
       CAST(count(*) FILTER (WHERE eb >= 2 AND eb < 3) AS BIGINT) AS lt3,
       CAST(count(*) FILTER (WHERE eb >= 3 AND eb < 4) AS BIGINT) AS lt4,
       CAST(count(*) FILTER (WHERE eb >= 4) AS BIGINT) AS ge4
FROM (SELECT abs(stars - truth) AS e, round(abs(stars - truth), 9) AS eb FROM {table})"""


RATING_FILE_LOAD_SQL = "WITH" + _BASE_CTES + " SELECT source, user_id, business_id, stars FROM valid"
CLEAN_RATINGS_SQL = "WITH" + _BASE_CTES + " SELECT source, user_id, business_id, stars, CAST(lines AS BIGINT) AS lines FROM clean"
RATING_ID_DICTIONARY_SQL = "WITH" + _BASE_CTES + """
SELECT kind, key, CAST(row_number() OVER (PARTITION BY kind ORDER BY key) AS INTEGER) AS id
FROM (SELECT DISTINCT 'user' AS kind, user_id AS key FROM valid
      UNION SELECT DISTINCT 'business', business_id FROM valid)"""
BUSINESS_RATING_MEANS_SQL = "WITH" + _BASE_CTES + " SELECT business_id, mean_stars, CAST(raters AS BIGINT) AS raters FROM im"
USER_RATING_MEANS_SQL = "WITH" + _BASE_CTES + " SELECT user_id, mean_stars, CAST(rated AS BIGINT) AS rated FROM um"
CENTERED_RATINGS_SQL = "WITH" + _BASE_CTES + " SELECT user_id, business_id, stars, d AS deviation FROM c"
ITEM_SIMILARITY_SQL = "WITH" + _BASE_CTES + """, s AS (
  SELECT a.business_id AS ba, b.business_id AS bb, count(*) AS co, sum(a.d * b.d) AS num
  FROM c a JOIN c b ON a.user_id = b.user_id AND a.business_id < b.business_id GROUP BY 1, 2
)
SELECT ba AS business_a, bb AS business_b, CAST(co AS BIGINT) AS co_raters, """ + _WEIGHT.format(
    na="na.norm", nb="nb.norm", num="s.num") + """ AS weight
FROM s JOIN n na ON na.business_id = ba JOIN n nb ON nb.business_id = bb"""
ITEM_NEIGHBORS_SQL = "WITH" + _NEIGHBOR_CTES + """
SELECT user_id, i AS business_id, j AS neighbor_id, weight, CAST(rk AS INTEGER) AS rank FROM nb"""
TEST_PAIR_COVERAGE_SQL = "WITH" + _BASE_CTES + """
SELECT DISTINCT user_id, business_id,
       user_id IN (SELECT user_id FROM valid WHERE source = 'train') AS known_user,
       business_id IN (SELECT business_id FROM valid WHERE source = 'train') AS known_business
FROM valid WHERE source = 'test'"""
ITEM_MEAN_PREDICTIONS_SQL = "WITH" + _BASE_CTES + _MEAN_PRED + " SELECT user_id, business_id, stars FROM mean_pred"
ITEM_MEAN_EVALUATION_SQL = "WITH" + _BASE_CTES + _MEAN_PRED + _evaluation_sql("mean_pred")
ITEM_CF_PREDICTIONS_SQL = "WITH" + _NEIGHBOR_CTES + " SELECT user_id, business_id, stars FROM cf_pred"
ITEM_CF_EVALUATION_SQL = "WITH" + _NEIGHBOR_CTES + _evaluation_sql("cf_pred")
ITEM_CF_ERROR_BUCKETS_SQL = "WITH" + _NEIGHBOR_CTES + """, e AS (
  SELECT round(abs(stars - truth), 9) AS e FROM cf_pred
), b AS (
  SELECT 1 + (e >= 1)::INT + (e >= 1.8)::INT + (e >= 2.2)::INT + (e >= 2.5)::INT AS bucket, count(*) AS n FROM e GROUP BY 1
), t AS (
  SELECT * FROM (VALUES (1, 0.0, 1.0), (2, 1.0, 1.8), (3, 1.8, 2.2), (4, 2.2, 2.5), (5, 2.5, NULL)) v(bucket, lower, upper)
)
SELECT CAST(t.bucket AS INTEGER) AS bucket, CAST(t.lower AS DOUBLE) AS lower, CAST(t.upper AS DOUBLE) AS upper,
       CAST(coalesce(b.n, 0) AS BIGINT) AS pairs
FROM t LEFT JOIN b USING (bucket)"""
TEST_MEAN_SHRUNK_PREDICTIONS_SQL = "WITH" + _BASE_CTES + """, tv AS (
  SELECT * FROM valid WHERE source = 'test'
), m AS (
  SELECT business_id, avg(stars) AS m FROM tv GROUP BY business_id
)
SELECT DISTINCT tv.user_id, tv.business_id, least(greatest((m.m + 2.467648379465) / 2, 0), 5) AS stars
FROM tv JOIN m USING (business_id)"""

RATING_QUARANTINE_SQL = """
SELECT source, CAST(count(*) AS BIGINT) AS lines FROM (
  SELECT 'train' AS source, * FROM ratings_train UNION ALL SELECT 'test', * FROM ratings_test)
WHERE NOT (user_id = 'user_id' AND business_id = 'business_id') AND stars IS NULL
GROUP BY source"""
