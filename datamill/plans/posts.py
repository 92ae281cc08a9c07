"""Jobs over the feed of post records.

The stream jobs (``post_ingest``, the windowed counts, ``tracked_phrase_posts``,
``top_hashtags_per_hour``) run the Structured Streaming jobs of
:mod:`datamill.streaming.jobs` over the feed table as a file stream, with a
checkpoint and an exactly-once sink in a fresh folder, until all available
rows are processed; they return what the sink holds. Each has a ``*_batch``
twin applying the same transformations to a plain read of the table, which
is the result the stream must converge to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datamill.operators import posts as P
from datamill.operators.clustermodel import load_model
from datamill.plans import clustering
from datamill.plans.scratch import fresh_output_dir
from datamill.sources import read_table, table_path
from datamill.sources.tables import stream_location
from datamill.streaming import jobs

# Lateness admitted by the bounded event-time count, in seconds.
LATENESS_BOUND_SECONDS = 3600


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.valid_posts(read_table(spark, base_dir, "feed_posts"))


def post_ingest_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every well-formed received post with text, parsed; re-deliveries included."""
    return _valid(spark, base_dir)


def rejected_post_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Received rows set aside: malformed JSON or no text, with the raw payload."""
    return P.rejected_posts(read_table(spark, base_dir, "feed_posts"))


def sliding_word_counts_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-sensitive word counts in 20-second windows sliding every 10 seconds of arrival time."""
    return P.windowed_counts(P.words(_valid(spark, base_dir)), "word", "received_at", "20 seconds", "10 seconds")


def tumbling_hashtag_counts_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased hashtag counts in 10-second tumbling windows of arrival time."""
    return P.windowed_counts(P.hashtag_occurrences(_valid(spark, base_dir)), "hashtag", "received_at", "10 seconds")


def tracked_phrase_posts_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Received posts containing any tracked phrase (case-insensitive substring), with the phrase ids."""
    return P.match_phrases(_valid(spark, base_dir), read_table(spark, base_dir, "tracked_phrases"))


def entity_hashtag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the tag texts listed in the records' entities, case kept."""
    return P.entity_tag_counts(_valid(spark, base_dir))


def top_hashtags_per_hour_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent lower-cased hashtags in each hour of arrival time."""
    hourly = P.windowed_counts(P.hashtag_occurrences(_valid(spark, base_dir)), "hashtag", "received_at", "1 hour")
    return P.top_per_window(hourly, 10)


def deduplicated_post_stream_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """First arrival of each post id."""
    return P.first_arrivals(_valid(spark, base_dir))


def event_time_hashtag_counts_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly lower-cased hashtag counts by creation time, late arrivals counted in their true hour."""
    posts = _valid(spark, base_dir).filter(F.col("created_at").isNotNull())
    counts = P.windowed_counts(P.hashtag_occurrences(posts, "created_at"), "hashtag", "created_at", "1 hour")
    return counts.select("window_start", "hashtag", "count")


def late_post_hashtag_counts_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly hashtag counts by creation time, admitting posts at most an hour late."""
    posts = P.within_lateness(_valid(spark, base_dir), LATENESS_BOUND_SECONDS)
    counts = P.windowed_counts(P.hashtag_occurrences(posts, "created_at"), "hashtag", "created_at", "1 hour")
    return counts.select("window_start", "hashtag", "count")


def approx_distinct_posters_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct screen names per hour of arrival (1% relative standard error)."""
    posts = _valid(spark, base_dir).filter(F.col("screen_name").isNotNull())
    return posts.groupBy(F.window("received_at", "1 hour").alias("w")).agg(
        F.approx_count_distinct("screen_name", 0.01).cast("double").alias("posters")).select(
        F.col("w.start").alias("window_start"), "posters")


_VALID_SQL = """
vp AS (
  SELECT post_id, received_at, payload::JSON AS j FROM feed_posts
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.text') = 'VARCHAR'
), posts AS (
  SELECT post_id, received_at, j->>'text' AS text, j->'user'->>'screen_name' AS screen_name,
         try_strptime(substr(j->>'created_at', 5), '%b %d %H:%M:%S %z %Y') AS created_at,
         coalesce(list_transform(CAST(j->'entities'->'hashtags' AS JSON[]), lambda h: h->>'text'), []) AS hashtags
  FROM vp
), words AS (
  SELECT received_at, w AS word FROM (SELECT received_at, unnest(string_split(text, ' ')) AS w FROM posts) WHERE w <> ''
), tags AS (
  SELECT received_at, created_at, lower(w) AS hashtag
  FROM (SELECT received_at, created_at, unnest(string_split(text, ' ')) AS w FROM posts) WHERE w LIKE '#%'
)"""

POSTER_SESSIONS_SQL = "WITH" + _VALID_SQL + """, firsts AS (
  SELECT arg_min({'made': created_at, 'name': screen_name}, received_at) AS r FROM posts GROUP BY post_id
), own AS (SELECT r.made AS made, r.name AS screen_name FROM firsts WHERE r.made IS NOT NULL AND r.name IS NOT NULL
), steps AS (
  SELECT *, coalesce(made - lag(made) OVER (PARTITION BY screen_name ORDER BY made) > INTERVAL 30 MINUTE, true) AS begins FROM own
), numbered AS (SELECT *, count_if(begins) OVER (PARTITION BY screen_name ORDER BY made) AS session FROM steps)
SELECT screen_name, min(made) AS session_start, max(made) AS session_end, CAST(count(*) AS BIGINT) AS posts
FROM numbered GROUP BY screen_name, session"""

POST_INGEST_SQL = "WITH" + _VALID_SQL + """
SELECT post_id, received_at, created_at, screen_name, text, hashtags FROM posts"""

SLIDING_WORD_COUNTS_SQL = "WITH" + _VALID_SQL + """, win AS (
  SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS b, word FROM words
)
SELECT s AS window_start, s + INTERVAL 20 SECOND AS window_end, word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT b AS s, word FROM win UNION ALL SELECT b - INTERVAL 10 SECOND, word FROM win)
GROUP BY s, word"""

TUMBLING_HASHTAG_COUNTS_SQL = "WITH" + _VALID_SQL + """
SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS window_start,
       time_bucket(INTERVAL 10 SECOND, received_at) + INTERVAL 10 SECOND AS window_end,
       hashtag, CAST(count(*) AS BIGINT) AS count
FROM tags GROUP BY 1, 2, 3"""

ENTITY_HASHTAG_COUNTS_SQL = "WITH" + _VALID_SQL + """
SELECT h AS hashtag, CAST(count(*) AS BIGINT) AS occurrences FROM (SELECT unnest(hashtags) AS h FROM posts) GROUP BY 1"""

TOP_HASHTAGS_PER_HOUR_SQL = "WITH" + _VALID_SQL + """, hourly AS (
  SELECT date_trunc('hour', received_at) AS window_start, hashtag, count(*) AS n FROM tags GROUP BY 1, 2
)
SELECT window_start, CAST(rk AS INTEGER) AS rank, hashtag, CAST(n AS BIGINT) AS count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, hashtag ASC) AS rk FROM hourly)
WHERE rk <= 10"""

RISING_HASHTAGS_SQL = "WITH" + _VALID_SQL + """, hourly AS (
  SELECT date_trunc('hour', received_at) AS h, hashtag, count(*) AS n FROM tags GROUP BY 1, 2
), risen AS (
  SELECT a.h, a.hashtag, a.n, a.n - coalesce(b.n, 0) AS rise
  FROM hourly a LEFT JOIN hourly b ON b.hashtag = a.hashtag AND b.h = a.h - INTERVAL 1 HOUR
)
SELECT h AS window_start, CAST(rk AS INTEGER) AS rank, hashtag, CAST(n AS BIGINT) AS count, CAST(rise AS BIGINT) AS rise FROM (
  SELECT *, row_number() OVER (PARTITION BY h ORDER BY rise DESC, hashtag ASC) AS rk FROM risen WHERE rise > 0)
WHERE rk <= 10"""

DEDUPLICATED_POST_STREAM_SQL = "WITH" + _VALID_SQL + """
SELECT post_id, min(received_at) AS received_at, arg_min(text, received_at) AS text FROM posts GROUP BY post_id"""

EVENT_TIME_HASHTAG_COUNTS_SQL = "WITH" + _VALID_SQL + """
SELECT date_trunc('hour', created_at) AS window_start, hashtag, CAST(count(*) AS BIGINT) AS count
FROM tags WHERE created_at IS NOT NULL GROUP BY 1, 2"""

LATE_POST_HASHTAG_COUNTS_SQL = "WITH" + _VALID_SQL + """
SELECT date_trunc('hour', created_at) AS window_start, hashtag, CAST(count(*) AS BIGINT) AS count
FROM tags WHERE created_at IS NOT NULL AND received_at - created_at <= INTERVAL 3600 SECOND GROUP BY 1, 2"""

TRACKED_PHRASE_POSTS_SQL = "WITH" + _VALID_SQL + """, numbered AS (
  SELECT row_number() OVER () AS rid, post_id, received_at, text FROM posts
)
SELECT post_id, received_at, list_sort(list(DISTINCT t.phrase_id)) AS phrase_ids
FROM numbered p JOIN tracked_phrases t ON contains(lower(p.text), lower(t.phrase))
GROUP BY p.rid, p.post_id, p.received_at"""

REJECTED_POST_RECORDS_SQL = """
SELECT post_id, received_at, payload FROM feed_posts
WHERE NOT coalesce(CASE WHEN json_valid(payload)
                        THEN json_type(payload) = 'OBJECT' AND json_type(payload, '$.text') = 'VARCHAR' END, false)"""


# ---------------------------------------------------------------------------
# The same jobs as streams over the feed table.

# Columns of the partial counts that the streams write.
_WINDOW_WORDS = "window_start timestamp, window_end timestamp, word string, count bigint"
_WINDOW_TAGS = "window_start timestamp, window_end timestamp, hashtag string, count bigint"
_HOURLY_TAGS = "window_start timestamp, hashtag string, count bigint"


def _run_stream(spark: SparkSession, base_dir: str, name: str) -> str:
    """Run a named feed stream over ``base_dir``'s feed table until caught up; return its output folder."""
    root = fresh_output_dir(spark, f"stream-{name}")
    out, checkpoint = f"{root}/out", f"{root}/checkpoint"
    feed_dir, glob = stream_location(spark, base_dir, "feed_posts")
    started = jobs.start_named(spark, name, feed_dir, out, checkpoint,
                               phrases_path=table_path(base_dir, "tracked_phrases"),
                               trigger={"availableNow": True}, glob=glob)
    for q in started:
        q.awaitTermination()
    return out


def post_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream ingest: parsed posts as written by the exactly-once file sink (re-deliveries included)."""
    out = _run_stream(spark, base_dir, "ingest")
    return spark.read.parquet(f"{out}/posts").select(
        "post_id", "received_at", "created_at", "screen_name", "text", "hashtags")


def sliding_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream of word counts in 20-second windows sliding every 10 seconds; the final value of each."""
    out = _run_stream(spark, base_dir, "sliding-words")
    return jobs.total_counts(spark, out, _WINDOW_WORDS).select(
        "window_start", "window_end", "word", "count")


def tumbling_hashtag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream of lower-cased hashtag counts in 10-second tumbling windows; the final value of each."""
    out = _run_stream(spark, base_dir, "tumbling-hashtags")
    return jobs.total_counts(spark, out, _WINDOW_TAGS).select(
        "window_start", "window_end", "hashtag", "count")


def tracked_phrase_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream of posts matching a tracked phrase, as written for every micro-batch."""
    return jobs.read_partials(spark, _run_stream(spark, base_dir, "tracked-phrases"), jobs.TRACKED_POSTS)


def top_hashtags_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten hashtags per hour from the stream of hourly counts."""
    out = _run_stream(spark, base_dir, "hourly-hashtags")
    return jobs.top_hashtags_per_hour(spark, out, 10)


def rising_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten hashtags per hour that grew most over the hour before, from the stream of hourly counts."""
    return jobs.rising_hashtags(spark, _run_stream(spark, base_dir, "hourly-hashtags"), 10)


def event_time_hashtag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream of hourly hashtag counts by creation time; the final value of each."""
    out = _run_stream(spark, base_dir, "event-time-hashtags")
    return jobs.total_counts(spark, out, _HOURLY_TAGS).select(
        "window_start", "hashtag", "count")


def late_post_hashtag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream of hourly hashtag counts by creation time, posts at most an hour late; final values."""
    out = _run_stream(spark, base_dir, "bounded-lateness-hashtags")
    return jobs.total_counts(spark, out, _HOURLY_TAGS).select(
        "window_start", "hashtag", "count")


def deduplicated_post_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream de-duplication: the earliest arrival of each post id over all micro-batches."""
    return jobs.earliest_arrivals(spark, _run_stream(spark, base_dir, "first-arrivals"))


def poster_sessions(spark: SparkSession, base_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Stream of account activity: each account's posts in sessions, which end at a pause of over 30 minutes."""
    return jobs.account_sessions(spark, _run_stream(spark, base_dir, "account-posts"), pause_minutes)


def post_review_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream that places every post in the nearest review cluster of a stored TF-IDF model."""
    root = fresh_output_dir(spark, "placed-posts")
    clustering.store_review_clusters(spark, base_dir, f"{root}/model")
    feed = jobs.read_feed_stream(spark, *stream_location(spark, base_dir, "feed_posts"))
    jobs.place_posts(feed, load_model(spark, f"{root}/model", clustering.LLOYD_K), f"{root}/out", f"{root}/checkpoint",
                     {"availableNow": True}).awaitTermination()
    return jobs.read_partials(spark, f"{root}/out", jobs.PLACED_POSTS)
