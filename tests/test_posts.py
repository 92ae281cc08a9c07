"""Post parsing, windowed counts and phrase matching on hand-made records, and streams that
equal their batch form, including a restart from a checkpoint."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from datamill.functions.text import tokens
from datamill.operators import posts as P
from datamill.plans import posts as plans
from datamill.sources import read_table
from datamill.streaming import jobs
from tests.conftest import scale_dir
from tests.helpers import assert_same_rows

T0 = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)


WORDS = "window_start timestamp, window_end timestamp, word string, count bigint"
TAGS = WORDS.replace("word", "hashtag")


def record(i, text, created="Mon Mar 02 10:00:00 +0000 2026", tags=(), name="someone"):
    # Invented post records for the tests, shaped like the relay's JSON.
    rec = {"id": i, "created_at": created, "user": {"screen_name": name},
           "entities": {"hashtags": [{"text": t, "indices": [0, 1]} for t in tags]}, "lang": "en"}
    if text is not None:
        rec["text"] = text
    return json.dumps(rec)


def feed(spark, rows):
    return spark.createDataFrame(rows, "post_id long, received_at timestamp, payload string")


def test_parse_keeps_only_wellformed_posts_with_text(spark):
    rows = [
        (1, T0, record(1, "hello #World", tags=["World"])),
        (2, T0, record(2, None)),
        (3, T0, '{"id": 3, "created_at": "Mon Mar 02 10:00:00 +0'),
        (4, T0, '{"id": 4, "text": null}'),
        (5, T0, record(5, "line\nbreak café 😀", created="garbage")),
    ]
    got = {r["post_id"]: r for r in P.valid_posts(feed(spark, rows)).collect()}
    assert sorted(got) == [1, 5]
    assert got[1]["hashtags"] == ["World"] and got[1]["screen_name"] == "someone"
    assert got[1]["created_at"].replace(tzinfo=None) == dt.datetime(2026, 3, 2, 10, 0)
    assert got[5]["created_at"] is None and got[5]["text"] == "line\nbreak café 😀"
    assert sorted(r["post_id"] for r in P.rejected_posts(feed(spark, rows)).collect()) == [2, 3, 4]


def test_window_worked_example(spark):
    rows = [(1, T0 + dt.timedelta(seconds=1), record(1, "#A x")),
            (2, T0 + dt.timedelta(seconds=9), record(2, "#a #b!")),
            (3, T0 + dt.timedelta(seconds=10), record(3, "#a"))]
    posts = P.valid_posts(feed(spark, rows))
    tumbling = {(r[0].second, r[2]): r[3] for r in
                P.windowed_counts(P.hashtag_occurrences(posts), "hashtag", "received_at", "10 seconds").collect()}
    assert tumbling == {(0, "#a"): 2, (0, "#b!"): 1, (10, "#a"): 1}
    sliding = {(r[0], r[2]): r[3] for r in
               P.windowed_counts(P.words(posts), "word", "received_at", "20 seconds", "10 seconds").collect()}
    start = lambda s: (T0 + dt.timedelta(seconds=s)).astimezone(dt.timezone.utc).replace(tzinfo=None)
    got = {(k[0].replace(tzinfo=None) if k[0].tzinfo else k[0], k[1]): v for k, v in sliding.items()}
    assert got[(start(-10), "#a")] == 1 and got[(start(0), "#a")] == 2 and got[(start(10), "#a")] == 1
    assert got[(start(-10), "#A")] == 1


def test_hashtag_rules(spark):
    rows = [(1, T0, record(1, "#Promo #promo a#b # #launchday! ÉTÉ #ÉTÉ  #x"))]
    tags = [r[1] for r in P.hashtag_occurrences(P.valid_posts(feed(spark, rows))).collect()]
    assert sorted(tags) == sorted(["#promo", "#promo", "#", "#launchday!", "#été", "#x"])


def test_phrase_matching(spark):
    phrases = [(1, "launchday"), (2, " rainy day"), (3, "Promo"), (4, "promo"), (5, "#launchday"), (6, "été chaud")]
    rows = [(1, T0, record(1, "big #LaunchDay! today")), (2, T0, record(2, "a rainy day")),
            (3, T0, record(3, "rainy day")), (4, T0, record(4, "ÉTÉ CHAUD")), (5, T0, record(5, "nothing"))]

    def found(phrases):
        table = spark.createDataFrame([*phrases, (7, None)], "phrase_id long, phrase string")
        return {r["post_id"]: r["phrase_ids"] for r in P.match_phrases(P.valid_posts(feed(spark, rows)), table).collect()}

    got = found(phrases)
    assert got == {1: [1, 5], 2: [2], 4: [6]}
    many = phrases + [(100 + i, f"zz{i}zz") for i in range(50_000)]
    assert found(many) == got
    assert found([*many, (99, "")]) == {i: got.get(i, []) + [99] for i in range(1, 6)}
    assert found([(1, "g"), (2, "gt")]) == {1: [1], 5: [1]}
    assert found([]) == {}


def test_first_arrivals(spark):
    rows = [(7, T0 + dt.timedelta(minutes=5), record(7, "late copy")),
            (7, T0, record(7, "first")), (7, T0, record(7, "first")), (8, T0, record(8, "other"))]
    got = {r[0]: (r[1], r[2]) for r in P.first_arrivals(P.valid_posts(feed(spark, rows))).collect()}
    assert got[7][1] == "first" and got[7][0].replace(tzinfo=None) == T0.replace(tzinfo=None)


@pytest.fixture(scope="module")
def landing(spark):
    """The sf0.001 feed split into 6 Parquet files by arrival order, in a fresh folder."""
    root = tempfile.mkdtemp(prefix="datamill-feed-")
    src = read_table(spark, scale_dir("sf0.001"), "feed_posts")
    staged = os.path.join(root, "staged")
    src.repartitionByRange(6, "received_at").write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return root, staged, files, src


def _land(staged, files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        target = os.path.join(folder, f)
        if not os.path.exists(target):
            with open(os.path.join(staged, f), "rb") as a, open(target + ".tmp", "wb") as b:
                b.write(a.read())
            os.replace(target + ".tmp", target)
            stamp = 1_700_000_000 + files.index(f) * 10
            os.utime(target, (stamp, stamp))


def test_stream_ingest_equals_batch_across_restart(spark, landing):
    root, staged, files, src = landing
    run = tempfile.mkdtemp(prefix="datamill-run-", dir=root)
    inbox, out, bad, ckpt = (os.path.join(run, x) for x in ("inbox", "out", "bad", "ckpt"))
    _land(staged, files[:3], inbox)
    for q in jobs.start_post_ingest(spark, jobs.read_feed_stream(spark, inbox), out, bad, ckpt, {"availableNow": True}):
        q.awaitTermination()
    _land(staged, files[3:], inbox)
    for q in jobs.start_post_ingest(spark, jobs.read_feed_stream(spark, inbox), out, bad, ckpt, {"availableNow": True}):
        q.awaitTermination()
    assert_same_rows(spark.read.parquet(out).collect(), P.valid_posts(src).collect())
    assert spark.read.parquet(bad).count() == P.rejected_posts(src).count()


def test_stream_aggregates_equal_batch(spark, landing):
    root, staged, files, src = landing
    run = tempfile.mkdtemp(prefix="datamill-run-", dir=root)
    inbox = os.path.join(run, "inbox")
    _land(staged, files, inbox)
    stream = jobs.read_feed_stream(spark, inbox, max_files_per_trigger=2)
    cases = [
        ("tumbling", jobs.tumbling_hashtag_counts(stream),
         P.windowed_counts(P.hashtag_occurrences(P.valid_posts(src)), "hashtag", "received_at", "10 seconds")),
        ("event_time", jobs.event_time_hashtag_counts(stream), plans.event_time_hashtag_counts_batch(spark, scale_dir("sf0.001"))),
        ("late", jobs.bounded_lateness_hashtag_counts(stream), plans.late_post_hashtag_counts_batch(spark, scale_dir("sf0.001"))),
    ]
    for name, streaming, batch in cases:
        q = (streaming.writeStream.format("memory").queryName(f"agg_{name}").outputMode("complete")
             .option("checkpointLocation", os.path.join(run, f"ckpt_{name}")).trigger(availableNow=True).start())
        q.awaitTermination()
        assert_same_rows(spark.table(f"agg_{name}").collect(), batch.collect())


def test_stream_upserts_and_phrases(spark, landing):
    root, staged, files, src = landing
    run = tempfile.mkdtemp(prefix="datamill-run-", dir=root)
    inbox = os.path.join(run, "inbox")
    _land(staged, files, inbox)
    stream = jobs.read_feed_stream(spark, inbox, max_files_per_trigger=2)
    out = os.path.join(run, "sliding")
    q = jobs.write_partials(stream, jobs.sliding_word_counts, out, os.path.join(run, "ck1"), {"availableNow": True})
    q.awaitTermination()
    got = jobs.total_counts(spark, out, WORDS).select("window_start", "window_end", "word", "count")
    assert_same_rows(got.collect(), plans.sliding_word_counts_batch(spark, scale_dir("sf0.001")).collect())
    q = jobs.track_phrases(stream, read_table(spark, scale_dir("sf0.001"), "tracked_phrases"), os.path.join(run, "phr"),
                           os.path.join(run, "ck2"), {"availableNow": True})
    q.awaitTermination()
    assert_same_rows(jobs.read_partials(spark, os.path.join(run, "phr"), jobs.TRACKED_POSTS).collect(),
                     plans.tracked_phrase_posts_batch(spark, scale_dir("sf0.001")).collect())


def test_text_line_stream_counts_words(spark, tmp_path):
    from datamill.sources.streams import read_text_stream

    inbox = tmp_path / "lines"
    inbox.mkdir()
    (inbox / "a.txt").write_text("Promo promo x\n#a  b\n")
    lines = read_text_stream(spark, "text", str(inbox))
    words = lines.select("ts", F.explode(tokens(F.col("text"))).alias("word"))
    counts = P.windowed_counts(words, "word", "ts", "20 seconds", "10 seconds")
    q = (counts.writeStream.format("memory").queryName("line_words").outputMode("complete")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    per_word = {r[0]: r[1] for r in spark.table("line_words").groupBy("word").agg(F.sum("count")).collect()}
    assert per_word == {"Promo": 2, "promo": 2, "x": 2, "#a": 2, "b": 2}


def test_named_streams_and_hourly_top(spark, landing):
    root, staged, files, src = landing
    run = tempfile.mkdtemp(prefix="datamill-run-", dir=root)
    inbox = os.path.join(run, "inbox")
    _land(staged, files, inbox)
    out = os.path.join(run, "hourly")
    for q in jobs.start_named(spark, "hourly-hashtags", inbox, out, os.path.join(run, "ck"), trigger={"availableNow": True}):
        q.awaitTermination()
    assert_same_rows(jobs.top_hashtags_per_hour(spark, out).collect(),
                     plans.top_hashtags_per_hour_batch(spark, scale_dir("sf0.001")).collect())


@pytest.mark.parametrize("name", ["post_ingest", "sliding_word_counts", "tumbling_hashtag_counts", "tracked_phrase_posts",
                                  "top_hashtags_per_hour", "event_time_hashtag_counts", "late_post_hashtag_counts",
                                  "deduplicated_post_stream"])
def test_stream_jobs_equal_batch_twins(spark, name):
    base = scale_dir("sf0.01")
    streamed = getattr(plans, name)(spark, base)
    batch = getattr(plans, f"{name}_batch")(spark, base)
    assert streamed.columns == batch.columns
    assert_same_rows(streamed.collect(), batch.collect())


@pytest.mark.parametrize("name, read, batch", [
    ("tumbling-hashtags", lambda s, out: jobs.total_counts(s, out, TAGS), plans.tumbling_hashtag_counts_batch),
    ("event-time-hashtags", lambda s, out: jobs.total_counts(s, out, TAGS.replace("window_end timestamp, ", "")),
     plans.event_time_hashtag_counts_batch),
    ("first-arrivals", jobs.earliest_arrivals, plans.deduplicated_post_stream_batch)])
def test_streams_lose_nothing_newest_first_and_across_a_restart(spark, landing, name, read, batch):
    root, staged, files, src = landing
    run = tempfile.mkdtemp(prefix="datamill-run-", dir=root)
    inbox, out, ckpt = (os.path.join(run, x) for x in ("inbox", "out", "ckpt"))
    newest_first = files[::-1]
    for part in (newest_first[:3], newest_first[3:]):
        _land(staged, part, inbox)
        feed = jobs.read_feed_stream(spark, inbox, max_files_per_trigger=1)
        jobs.write_partials(feed, jobs.PARTIAL_STREAMS[name], out, ckpt, {"availableNow": True},
                            P.first_arrivals if name == "first-arrivals" else jobs.sum_counts, merge_every=2).awaitTermination()
    want = batch(spark, scale_dir("sf0.001"))
    assert_same_rows(read(spark, out).select(*want.columns).collect(), want.collect())


def test_stream_jobs_read_a_table_stored_as_a_folder(spark, tmp_path):
    base = str(tmp_path / "tables")
    src = scale_dir("sf0.001")
    read_table(spark, src, "feed_posts").repartition(3).write.parquet(os.path.join(base, "feed_posts.parquet"))
    read_table(spark, src, "tracked_phrases").write.parquet(os.path.join(base, "tracked_phrases.parquet"))
    assert_same_rows(plans.tracked_phrase_posts(spark, base).collect(), plans.tracked_phrase_posts_batch(spark, src).collect())
    assert_same_rows(plans.post_ingest(spark, base).collect(), plans.post_ingest_batch(spark, src).collect())


def test_partial_results_are_merged_and_read_once(spark, tmp_path):
    inbox, out, schema = tmp_path / "lines", str(tmp_path / "out"), "word string, count bigint"

    def count(lines):
        return lines.groupBy(F.col("value").alias("word")).agg(F.count("*").alias("count"))

    inbox.mkdir()
    for i in range(7):
        (inbox / f"{i}.txt").write_text(f"a\n{i % 2}\n")
        stream = spark.readStream.text(str(inbox))
        jobs.write_partials(stream, count, out, str(tmp_path / "ck"), {"availableNow": True}, merge_every=3).awaitTermination()
    assert {p.name for p in (tmp_path / "out").iterdir()} == {*(f"batch={i}" for i in range(7)), "merged=3", "merged=6"}
    rows = jobs.read_partials(spark, out, schema)
    assert {f.rsplit("/", 2)[-2] for f in rows.inputFiles()} == {"merged=6", "batch=6"}
    assert {tuple(r) for r in jobs.total_counts(spark, out, schema).collect()} == {("a", 7), ("0", 4), ("1", 3)}
    assert {tuple(r) for r in jobs.sum_counts(jobs.read_partials(spark, out, schema, before=3)).collect()} == {("a", 3), ("0", 2), ("1", 1)}


def test_counts_before_any_batch(spark, tmp_path):
    empty = jobs.total_counts(spark, str(tmp_path / "nothing"), WORDS)
    assert empty.count() == 0 and empty.columns == ["window_start", "window_end", "word", "count"]


def test_posts_are_judged_by_their_text_alone(spark):
    # records made up for this test
    good = ['{"text": "a"}', '{"text": "b", "id": "x", "user": 3}',
            '{"text": "c", "entities": {"hashtags": [{"text": "t", "indices": "z"}, {"text": 5}, 6]}}',
            ' {"text": ""} ']
    bad = ['{"text": 5}', '{"text": {"a": 1}}', '{"text": null}', '{"id": 1}', '{"text": "a"} x', '{"text": "a"}{"text": "b"}',
           '{"text": "a"}, {"text": "b"}', '{"text": "a"}],[1', '{"text": "a"}, "x": {"text": "b"}', '{"text": "a"}}', '{"text": "a"}, null',
           '{"text": "a", "x": 1, "x": 2}', "{'text': 'a'}", '{"text": "a', '[{"text": "a"}]', '"text"', ""]
    feed = spark.createDataFrame([(i, dt.datetime(2026, 3, 2), p) for i, p in enumerate(good + bad)],
                                 "post_id long, received_at timestamp, payload string")
    assert [r.text for r in P.valid_posts(feed).orderBy("post_id").collect()] == ["a", "b", "c", ""]
    assert [r.payload for r in P.rejected_posts(feed).orderBy("post_id").collect()] == bad
    assert P.valid_posts(feed).where("post_id = 2").first().hashtags == ["t"]
