"""Streaming jobs: ingest, windowed counts, phrase tracking and de-duplication of posts.

Sources are file streams (new Parquet files in a folder, as a relay or a
connector lands them); any other streaming source with the same columns works
too, e.g. ``spark.readStream.format("kafka")`` followed by a projection.
Every job writes through a checkpoint folder, so a restarted job resumes where
it stopped without losing or repeating rows.

Counts and first arrivals keep no state. Every micro-batch writes its own partial result to its own
folder, and readers combine the folders. So nothing is ever too late, whatever the order in which
files arrive, and a replayed batch only overwrites itself. Now and then the results so far are merged
into one folder, so reading them doesn't take longer as the stream goes on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from datamill.functions.text import tokens
from datamill.operators import posts as P
from datamill.operators.clustermodel import ClusterModel, place_documents
from datamill.sources.streams import read_text_stream
from datamill.sources.tables import complete_folders

FEED_SCHEMA = "post_id bigint, received_at timestamp, payload string"
TRIGGER_INTERVAL = "10 seconds"
# Files per micro-batch, so that a backlog is worked off in bounded steps.
FILES_PER_TRIGGER = 1000
# Micro-batches whose partial results are read one by one before they are merged.
MERGE_EVERY = 100
# Length and slide of the windows over text lines, in seconds.
LINE_WINDOW = (20, 10)


def read_feed_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                     max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A stream of received rows (post_id, received_at, payload) from Parquet files landing in ``folder``."""
    return (spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", glob)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder))


def parsed_posts(feed: DataFrame) -> DataFrame:
    """Valid posts of a (streaming) feed."""
    return P.valid_posts(feed)


def sliding_word_counts(feed: DataFrame, size: str = "20 seconds", slide: str = "10 seconds") -> DataFrame:
    """Word counts in sliding windows of arrival time."""
    posts = parsed_posts(feed)
    return P.windowed_counts(P.words(posts), "word", "received_at", size, slide)


def tumbling_hashtag_counts(feed: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Lower-cased hashtag counts in tumbling windows of arrival time."""
    posts = parsed_posts(feed)
    return P.windowed_counts(P.hashtag_occurrences(posts), "hashtag", "received_at", size)


def hourly_hashtag_counts(feed: DataFrame) -> DataFrame:
    """Lower-cased hashtag counts per hour of arrival time (input of the hourly top ten)."""
    posts = parsed_posts(feed)
    return P.windowed_counts(P.hashtag_occurrences(posts), "hashtag", "received_at", "1 hour")


def event_time_hashtag_counts(feed: DataFrame) -> DataFrame:
    """Hourly hashtag counts by creation time, however late a post arrives."""
    posts = parsed_posts(feed).filter(F.col("created_at").isNotNull())
    counts = P.windowed_counts(P.hashtag_occurrences(posts, "created_at"), "hashtag", "created_at", "1 hour")
    return counts.select("window_start", "hashtag", "count")


def bounded_lateness_hashtag_counts(feed: DataFrame, bound_seconds: int = 3600) -> DataFrame:
    """Hourly hashtag counts by creation time, admitting posts at most ``bound_seconds`` late.

    The per-post bound decides admission, so the result does not depend on how
    rows are grouped into micro-batches.
    """
    posts = P.within_lateness(parsed_posts(feed), bound_seconds)
    counts = P.windowed_counts(P.hashtag_occurrences(posts, "created_at"), "hashtag", "created_at", "1 hour")
    return counts.select("window_start", "hashtag", "count")


def first_arrivals(feed: DataFrame) -> DataFrame:
    """One row per post id with its earliest arrival."""
    return P.first_arrivals(parsed_posts(feed))


def account_posts(feed: DataFrame) -> DataFrame:
    """Account and creation time of the first arrival of every post."""
    return P.account_posts(parsed_posts(feed))


def start_to_files(df: DataFrame, path: str, checkpoint: str, output_mode: str = "append",
                   trigger: dict | None = None, fmt: str = "parquet", name: str | None = None) -> StreamingQuery:
    """Write a stream to files through a checkpoint folder (exactly-once file sink)."""
    w = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint).outputMode(output_mode)
    w = w.trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL}))
    if name:
        w = w.queryName(name)
    return w.start()


def sum_counts(partials: DataFrame) -> DataFrame:
    """Partial counts added up; every column but ``count`` is a key."""
    return partials.groupBy(*[c for c in partials.columns if c != "count"]).agg(F.sum("count").alias("count"))


def write_partials(feed: DataFrame, summarize: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
                   trigger: dict | None = None, combine: Callable[[DataFrame], DataFrame] = sum_counts,
                   merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Write ``summarize`` of every micro-batch to its own folder (``batch=<id>``, overwritten on replay).

    Before every ``merge_every``-th micro-batch, ``combine`` merges all that came before into one folder
    (``merged=<id of the next>``), so that readers open only that folder and the few since. A micro-batch starts
    only after the earlier ones are complete, so the merged rows are the same however often it is repeated. Folders that
    were merged stay, for readers that began before; they may be removed once no such reader runs.
    With ``merge_every`` 0, nothing is merged.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = summarize(batch)
        if merge_every and batch_id and batch_id % merge_every == 0 and f"merged={batch_id}" not in complete_folders(spark, path):
            combine(read_partials(spark, path, rows.schema, batch_id)).write.mode("overwrite").parquet(f"{path}/merged={batch_id}")
        rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    w = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return w.trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL})).start()


def read_partials(spark: SparkSession, path: str, schema: str | StructType, before: int | None = None) -> DataFrame:
    """The rows of the last merged folder and of the micro-batches since; none before the first micro-batch.

    With ``before``, only micro-batches with smaller ids count.
    """
    found = [(kind, int(number)) for kind, _, number in (name.partition("=") for name in complete_folders(spark, path)) if number.isdigit()]
    if before is not None:
        found = [(kind, number) for kind, number in found if number < before]
    merged = max((number for kind, number in found if kind == "merged"), default=0)
    folders = [f"{path}/{kind}={number}" for kind, number in found
               if (number == merged if kind == "merged" else number >= merged)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def total_counts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Counts over all micro-batches; ``schema`` names the key columns and ``count``."""
    return sum_counts(read_partials(spark, path, schema))


def earliest_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """The first arrival of every post id over all micro-batches."""
    return P.first_arrivals(read_partials(spark, path, "post_id bigint, received_at timestamp, text string"))


def account_sessions(spark: SparkSession, path: str, pause_minutes: int = 30) -> DataFrame:
    """Sessions of every account from the ``account-posts`` stream's output; late posts count where they were created."""
    posts = P.account_posts(read_partials(spark, path, "post_id bigint, received_at timestamp, created_at timestamp, screen_name string"))
    return P.account_sessions(posts, pause_minutes)


def start_post_ingest(spark: SparkSession, feed: DataFrame, out_path: str, rejected_path: str, checkpoint_root: str,
                      trigger: dict | None = None) -> list[StreamingQuery]:
    """Parsed posts to ``out_path`` and malformed or text-less records to ``rejected_path``.

    Two queries over the same source, each with its own checkpoint, so each
    sink is exactly-once on its own.
    """
    good = start_to_files(P.valid_posts(feed), out_path, f"{checkpoint_root}/posts", "append", trigger)
    bad = start_to_files(P.rejected_posts(feed), rejected_path, f"{checkpoint_root}/rejected", "append", trigger)
    return [good, bad]


# Streams whose micro-batches are summarized each on its own.
PARTIAL_STREAMS = {
    "sliding-words": sliding_word_counts,
    "tumbling-hashtags": tumbling_hashtag_counts,
    "hourly-hashtags": hourly_hashtag_counts,
    "event-time-hashtags": event_time_hashtag_counts,
    "bounded-lateness-hashtags": bounded_lateness_hashtag_counts,
    "first-arrivals": first_arrivals,
    "account-posts": account_posts,
}
# How the partial results of streams that don't count are merged.
COMBINE = {"first-arrivals": P.first_arrivals, "account-posts": P.account_posts}


def line_word_counts(lines: DataFrame) -> DataFrame:
    """Case-sensitive word counts of text lines (``ts``, ``text``) in the windows that ``LINE_WINDOW`` names.

    Lines carry no time of their own; ``ts`` is their arrival, which a replayed micro-batch keeps.
    """
    words = lines.select("ts", F.explode(tokens(F.col("text"))).alias("word"))
    return P.windowed_counts(words, "word", "ts", f"{LINE_WINDOW[0]} seconds", f"{LINE_WINDOW[1]} seconds")


_LINE_WORDS = "window_start timestamp, window_end timestamp, word string, count bigint"


def latest_line_words(spark: SparkSession, path: str) -> DataFrame:
    """Word counts of the latest window of the ``line-words`` stream: the last 20 seconds of arrival, every 10 seconds."""
    counts = read_partials(spark, path, _LINE_WORDS)
    # the last line to arrive lies in two windows; the one that ends first is the one that its arrival completes
    ends = F.max("window_end") - F.expr(f"INTERVAL {LINE_WINDOW[1]} SECONDS")
    return sum_counts(counts.filter(F.col("window_end") == counts.agg(ends).scalar()))


def total_line_words(spark: SparkSession, path: str) -> DataFrame:
    """Occurrences of every word in the whole ``line-words`` stream; windows that don't overlap hold each once."""
    apart = F.unix_seconds("window_start") % LINE_WINDOW[0] == 0
    return sum_counts(read_partials(spark, path, _LINE_WORDS).filter(apart).select("word", "count"))


TRACKED_POSTS = "post_id bigint, received_at timestamp, phrase_ids array<bigint>"


def track_phrases(feed: DataFrame, phrases: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the posts that contain any of the ``phrases`` (phrase_id, phrase); ``read_partials`` returns them."""
    return write_partials(feed, lambda batch: P.match_phrases(parsed_posts(batch), phrases), path, checkpoint, trigger, merge_every=0)


PLACED_POSTS = "post_id bigint, received_at timestamp, cluster int, distance_sq double"


def place_posts(feed: DataFrame, model: ClusterModel, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Place every valid post of the feed in the nearest cluster of a stored model; ``read_partials`` returns them."""
    def place(batch: DataFrame) -> DataFrame:
        posts = parsed_posts(batch).select("post_id", "received_at", "text")
        return place_documents(posts, model).select("post_id", "received_at", "cluster", "distance_sq")

    return write_partials(feed, place, path, checkpoint, trigger, merge_every=0)


def start_named(spark: SparkSession, name: str, feed_dir: str, out: str, checkpoint: str,
                phrases_path: str | None = None, trigger: dict | None = None,
                glob: str = "*.parquet") -> list[StreamingQuery]:
    """Start one of the streams by name, reading files matching ``glob`` in ``feed_dir``.

    They are Parquet files of the post feed or, for ``line-words``, plain text files.
    """
    if name == "line-words":
        lines = read_text_stream(spark, "text", feed_dir, pathGlobFilter=glob, maxFilesPerTrigger=FILES_PER_TRIGGER)
        return [write_partials(lines, line_word_counts, out, checkpoint, trigger)]
    feed = read_feed_stream(spark, feed_dir, glob)
    if name == "ingest":
        return start_post_ingest(spark, feed, f"{out}/posts", f"{out}/rejected", checkpoint, trigger)
    if name == "tracked-phrases":
        if phrases_path is None:
            raise ValueError("tracked-phrases needs the phrase table")
        return [track_phrases(feed, spark.read.parquet(phrases_path), out, checkpoint, trigger)]
    return [write_partials(feed, PARTIAL_STREAMS[name], out, checkpoint, trigger, COMBINE.get(name, sum_counts))]


_HOURLY = "window_start timestamp, window_end timestamp, hashtag string, count bigint"


def top_hashtags_per_hour(spark: SparkSession, hourly_path: str, n: int = 10) -> DataFrame:
    """The current top ``n`` hashtags per hour from the ``hourly-hashtags`` stream's output."""
    return P.top_per_window(total_counts(spark, hourly_path, _HOURLY), n)


def rising_hashtags(spark: SparkSession, hourly_path: str, n: int = 10) -> DataFrame:
    """The ``n`` fastest-growing hashtags per hour from the ``hourly-hashtags`` stream's output."""
    return P.rising_per_hour(total_counts(spark, hourly_path, _HOURLY), n)
