"""Whole-file jobs: raw exports in, reports out, read back and checked."""

from __future__ import annotations

import json

from datamill.__main__ import main, table_jobs


def _text(folder):
    parts = sorted(p for p in folder.iterdir() if p.name.startswith("part-"))
    return "".join(p.read_text() for p in parts)


def test_country_report_and_stats_from_csv(spark, tmp_path):
    csv = tmp_path / "survey.csv"
    # Invented survey export for the test.
    csv.write_text('Respondent,country,salary,salary_type\n1,"Kestrel Islands, Republic of","1,500",Monthly\n'
                   '2,Norvania,NA,Yearly\n3,Norvania,100,Weekly\n4,Norvania ,0.5,\n')
    main(["country-report", str(csv), str(tmp_path / "report")])
    assert _text(tmp_path / "report").splitlines() == [
        "Total, 3", '"Kestrel Islands, Republic of", 1', '"Norvania", 1', '"Norvania ", 1']
    main(["salary-stats", str(csv), str(tmp_path / "stats")])
    lines = _text(tmp_path / "stats").splitlines()
    assert lines == ['"Kestrel Islands, Republic of",1,18000,18000,18000.0', "Norvania,1,5200,5200,5200.0",
                     "Norvania ,1,0,0,0.5"]
    csv.write_text(csv.read_text().replace("country,salary,salary_type", "Country,Salary,SalaryType"))
    main(["salary-stats", str(csv), str(tmp_path / "named"), "--columns", "Country", "Salary", "SalaryType"])
    assert _text(tmp_path / "named").splitlines() == lines


def test_recommend_from_csv(spark, tmp_path):
    train = tmp_path / "train.csv"
    test = tmp_path / "test.csv"
    # Invented rating files for the test, with a stray header and a line without stars.
    train.write_text("user_id,business_id,stars\nu1,A,5\nu1,B,4\nu2,A,3\nu2,B,2\nuser_id,business_id,stars\nu3,A,\n")
    test.write_text("user_id,business_id,stars\nu1,A,4\nu9,Z,3\n")
    for model in ("item_mean", "item_cf", "als"):
        out = tmp_path / model
        main(["recommend", str(train), str(test), str(out), "--model", model])
        pred = _text(out / "predictions").splitlines()
        assert pred[0] == "user_id,business_id,stars" and len(pred) == 3
        assert pred[2] == "u9,Z,2.5"
        report = _text(out / "evaluation").splitlines()
        assert len(report) == 6 and report[-1].startswith("RMSE: ")


def test_evaluate_predictions_of_another_recommender(spark, tmp_path):
    # Invented predictions for the test: one is missing, one no number, one given twice.
    (tmp_path / "p.csv").write_text("user_id,business_id,stars\nu1,A,3\nu2,A,NaN\nu3,B,4\nu3,B,5\nu9,Z,1\n")
    (tmp_path / "t.csv").write_text("user_id,business_id,stars\nu1,A,5\nu2,A,4\nu3,B,4.5\nu4,C,1\nu4,C,\n")
    main(["evaluate", str(tmp_path / "p.csv"), str(tmp_path / "t.csv"), str(tmp_path / "out")])
    report = _text(tmp_path / "out" / "evaluation").splitlines()
    assert [line.rsplit(" ", 1)[1] for line in report[:5]] == ["1", "0", "1", "0", "0"]
    assert report[5] == f"RMSE: {2 ** 0.5}"
    assert {line for line in _text(tmp_path / "out" / "missing").splitlines()} == {"user_id,business_id", "u2,A", "u4,C"}


def test_itemsets_and_cluster_from_text(spark, tmp_path):
    lines = tmp_path / "baskets.txt"
    lines.write_text("\n".join(f"b{i},{x},extra" for i, b in enumerate(["abc", "aba", "ac", "abc", "d"]) for x in b) + "\n")
    main(["itemsets", str(lines), "2", str(tmp_path / "sets")])
    assert _text(tmp_path / "sets").splitlines() == ["(a), (b), (c)", "", "(a,b), (a,c), (b,c)", "", "(a,b,c)", ""]
    docs = tmp_path / "docs.txt"
    docs.write_text("a a b\na a a b\nc c\nc c c c\n")
    for method in ("W", "T", "K", "B"):
        main(["cluster", str(docs), method, str(tmp_path / f"c{method}")])
        report = json.loads(_text(tmp_path / f"c{method}"))
        assert sum(c["size"] for c in report["clusters"]) == 4
        assert abs(sum(c["error"] for c in report["clusters"]) - report["WSSSE"]) < 1e-9
        main(["cluster", str(docs), method, str(tmp_path / f"two{method}"), "--clusters", "2", "--iterations", "3"])
        assert len(json.loads(_text(tmp_path / f"two{method}"))["clusters"]) == 2


def test_table_job_names():
    assert {"salary_stats_by_country", "item_cf_predictions", "son_frequent_itemsets", "post_ingest"} <= set(table_jobs())


def test_stream_command_catch_up(spark, tmp_path):
    import os

    from datamill.plans import posts
    from datamill.streaming import jobs
    from tests.conftest import scale_dir

    base = scale_dir("sf0.001")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for _ in range(2):  # the second run finds nothing new and adds nothing
        main(["stream", "tumbling-hashtags", base, out, ckpt, "--available-now", "--glob", "feed_posts.parquet"])
    got = jobs.total_counts(spark, out, "window_start timestamp, window_end timestamp, hashtag string, count bigint").select("window_start", "window_end", "hashtag", "count")
    want = posts.tumbling_hashtag_counts_batch(spark, base)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert os.path.isdir(os.path.join(ckpt, "offsets"))


def test_stream_command_counts_words_of_text_lines(spark, tmp_path):
    from datamill.streaming import jobs

    inbox, out = tmp_path / "lines", str(tmp_path / "out")
    inbox.mkdir()
    for name, text in (("a.txt", "b a a\n"), ("b.txt", "a A\n\n")):  # the second file arrives after a restart
        (inbox / name).write_text(text)
        main(["stream", "line-words", str(inbox), out, str(tmp_path / "ck"), "--available-now", "--glob", "*.txt"])
    assert {r["word"]: r["count"] for r in jobs.total_line_words(spark, out).collect()} == {"a": 3, "b": 1, "A": 1}
    latest = jobs.latest_line_words(spark, out).collect()
    assert {r["word"]: r["count"] for r in latest}["A"] == 1
    assert {(r["window_end"] - r["window_start"]).total_seconds() for r in latest} == {20.0}
