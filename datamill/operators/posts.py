"""Post records from a feed relay: parsing and the word and hashtag streams built on them.

Every function here is a DataFrame transformation that runs on a batch read of the feed and, but for
``match_phrases``, on a ``readStream`` of it; streams apply that one to every micro-batch, and the streaming jobs
in :mod:`datamill.streaming` only add sources, watermarks, triggers and sinks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from datamill.config import cut_lineage
from datamill.functions.text import hashtags, tokens

# 'Mon Mar 02 10:00:00 +0000 2026' without the weekday, which Spark cannot parse.
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"
# Characters of a phrase by which it is indexed; longer ones meet fewer texts in vain.
PHRASE_KEY = 6


def parse_created_at(raw: Column) -> Column:
    """Timestamp of a record's created_at string; null when missing or unreadable."""
    return F.try_to_timestamp(F.substr(raw, F.lit(5)), F.lit(CREATED_AT_FORMAT))


def parse_posts(feed: DataFrame, payload: str = "payload") -> DataFrame:
    """Parse each payload, judging it by its text alone.

    Adds ``valid`` (the payload is one well-formed JSON object whose ``text`` is a string),
    ``created_at``, ``screen_name``, ``text`` and ``entity_tags`` (the ``entities.hashtags[].text``
    values, empty when absent). Every other field is read on its own and is null where it is missing
    or of another type. Invalid records keep their raw payload so they can be set aside.
    """
    # The parser stops at the end of a value and ignores what follows. Text that ends neither an array nor an object
    # around it, nor adds to the array, is exactly one value.
    record = F.try_parse_json(F.concat(F.lit("["), F.col(payload), F.lit("]")))
    closed = F.try_parse_json(F.concat(F.lit('{"record":'), F.col(payload), F.lit("}"))).isNotNull()

    def value(path: str, kind: str = "string") -> Column:
        return F.try_variant_get(F.col("_r"), path, kind)

    def string(path: str, of: Column | None = None) -> Column:
        of = F.col("_r") if of is None else of
        return F.when(F.schema_of_variant(F.try_variant_get(of, path, "variant")) == "STRING", F.try_variant_get(of, path, "string"))

    tags = F.filter(F.transform(value("$[0].entities.hashtags", "array<variant>"), lambda h: string("$.text", h)), lambda t: t.isNotNull())
    return feed.withColumn("_r", record).select(
        *[c for c in feed.columns],
        (string("$[0].text").isNotNull() & value("$[1]", "variant").isNull() & closed).alias("valid"),
        parse_created_at(string("$[0].created_at")).alias("created_at"),
        string("$[0].user.screen_name").alias("screen_name"),
        string("$[0].text").alias("text"),
        F.coalesce(tags, F.array().cast("array<string>")).alias("entity_tags"),
    )


def valid_posts(feed: DataFrame) -> DataFrame:
    """Well-formed posts with text: post_id, received_at, created_at, screen_name, text, hashtags."""
    p = parse_posts(feed).filter(F.col("valid"))
    return p.select("post_id", "received_at", "created_at", "screen_name", "text", F.col("entity_tags").alias("hashtags"))


def rejected_posts(feed: DataFrame) -> DataFrame:
    """Rows whose payload is malformed or has no text, with the raw payload."""
    p = parse_posts(feed).filter(~F.col("valid"))
    return p.select("post_id", "received_at", "payload")


def words(posts: DataFrame) -> DataFrame:
    """One row per word occurrence: received_at, word (case kept, single-space tokens)."""
    return posts.select("received_at", F.explode(tokens(F.col("text"))).alias("word"))


def hashtag_occurrences(posts: DataFrame, time_col: str = "received_at") -> DataFrame:
    """One row per lower-cased hashtag occurrence in the text, with ``time_col``."""
    return posts.select(time_col, F.explode(hashtags(F.col("text"))).alias("hashtag"))


def windowed_counts(events: DataFrame, key: str, time_col: str, size: str, slide: str | None = None) -> DataFrame:
    """Counts of ``key`` per time window: window_start, window_end, key, count."""
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return events.groupBy(w.alias("w"), key).agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "count")


def match_phrases(posts: DataFrame, phrases: DataFrame) -> DataFrame:
    """post_id, received_at and the sorted ids of the ``phrases`` (phrase_id, phrase) that each post's text contains.

    Case is ignored. Every phrase is indexed by its first ``PHRASE_KEY`` characters, or all if it has fewer; posts are
    compared only with phrases whose key stands in their text, so the work hardly grows with the number of phrases. Posts
    without any phrase are left out, repeated rows come again, and an empty phrase is in every text. Null phrases are in none.
    """
    tracked = phrases.select("phrase_id", F.lower("phrase").alias("_phrase")).dropna()
    index = tracked.withColumn("_key", F.substring("_phrase", 1, PHRASE_KEY))
    lengths = sorted(r[0] for r in index.select(F.length("_key")).distinct().collect())  # one for each possible length of a key
    rows = cut_lineage(posts.select("post_id", "received_at", F.lower("text").alias("_low"), F.monotonically_increasing_id().alias("_row")))

    def stretches(n: int) -> Column:
        """All stretches of ``n`` characters; looking ahead finds those that overlap, in one pass."""
        return F.regexp_extract_all("_low", F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1))

    held = F.concat(F.array().cast("array<string>"), *[stretches(n) for n in lengths])
    near = rows.select("_row", F.explode(held).alias("_key")).join(index, "_key").select("_row", "phrase_id", "_phrase").distinct()
    found = rows.join(near, "_row").filter(F.contains("_low", "_phrase"))
    return found.groupBy("_row").agg(F.first("post_id").alias("post_id"), F.first("received_at").alias("received_at"),
                                     F.array_sort(F.collect_set("phrase_id")).alias("phrase_ids")).drop("_row")


def entity_tag_counts(posts: DataFrame) -> DataFrame:
    """Occurrences of each tag text listed in the records' entities (case kept)."""
    return posts.select(F.explode("hashtags").alias("hashtag")).groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("occurrences"))


def first_arrivals(posts: DataFrame) -> DataFrame:
    """One row per post_id: its earliest received_at and that delivery's text."""
    return posts.groupBy("post_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by("text", F.struct("received_at", "text")).alias("text"))


def account_posts(posts: DataFrame) -> DataFrame:
    """post_id, received_at, created_at, screen_name of the first arrival of each post."""
    return posts.groupBy("post_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by(F.struct("created_at", "screen_name"), F.struct("received_at", "created_at", "screen_name")).alias("_r")).select(
        "post_id", "received_at", "_r.created_at", "_r.screen_name")


def account_sessions(posts: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """screen_name, session_start, session_end, posts: each account's posts up to a pause of more than ``pause_minutes``.

    Posts of one slot of that length always belong together, so they are counted by slot first and only the slots
    are put in order: however much an account posts, it has few. Posts without account or creation time are left out.
    """
    pause = pause_minutes * 60_000_000
    slots = (posts.filter(F.col("created_at").isNotNull() & F.col("screen_name").isNotNull())
             .groupBy("screen_name", F.floor(F.unix_micros("created_at") / pause).alias("_slot"))
             .agg(F.min("created_at").alias("_first"), F.max("created_at").alias("_last"), F.count("*").alias("_n")))
    w = Window.partitionBy("screen_name").orderBy("_slot")
    begins = F.coalesce(F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(w)) > pause, F.lit(True))
    numbered = slots.withColumn("_begins", begins.cast("int")).withColumn("_session", F.sum("_begins").over(w))
    return numbered.groupBy("screen_name", "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"), F.sum("_n").alias("posts")).drop("_session")


def top_per_window(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest counts per window_start, ties by hashtag ascending."""
    w = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("hashtag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n).select(
        "window_start", F.col("rank").cast("int").alias("rank"), "hashtag", "count")


def rising_per_hour(hourly: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hashtags of each hour whose count grew most over the hour before, ties by hashtag ascending.

    Each hour's counts are also taken off the next hour, so one aggregate gives every rise.
    """
    now = hourly.select("window_start", "hashtag", "count", F.col("count").alias("rise"))
    before = hourly.select((F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_start"), "hashtag",
                           F.lit(0).cast("bigint").alias("count"), (-F.col("count")).alias("rise"))
    risen = now.unionByName(before).groupBy("window_start", "hashtag").agg(
        F.sum("count").alias("count"), F.sum("rise").alias("rise")).filter(F.col("rise") > 0)
    w = Window.partitionBy("window_start").orderBy(F.col("rise").desc(), F.col("hashtag").asc())
    return risen.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select(
        "window_start", F.col("rank").cast("int").alias("rank"), "hashtag", "count", "rise")


def within_lateness(posts: DataFrame, bound_seconds: int) -> DataFrame:
    """Posts with a creation time that arrived at most ``bound_seconds`` after it."""
    lag = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("created_at"))
    return posts.filter(F.col("created_at").isNotNull() & (lag <= F.lit(bound_seconds * 1_000_000)))
