"""Command line: ``spark-submit -m datamill <command> ...`` or ``python -m datamill <command> ...``.

Commands run the whole-file jobs (read raw exports, write reports) or any
table job over a folder of Parquet tables, writing its result as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from datamill.plans import clustering, itemsets, posts, ratings, survey, text

TABLE_JOB_MODULES = (survey, ratings, itemsets, text, clustering, posts)


def table_jobs() -> dict:
    """Every job of (spark, base_dir) in :mod:`datamill.plans`, by name."""
    jobs = {}
    for mod in TABLE_JOB_MODULES:
        for name, fn in vars(mod).items():
            if (not name.startswith("_") and inspect.isfunction(fn) and fn.__module__ == mod.__name__
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="datamill")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("table-job", help="run a job over a folder of <table>.parquet and write Parquet")
    p.add_argument("name", choices=sorted(table_jobs()))
    p.add_argument("base_dir")
    p.add_argument("out")
    p = sub.add_parser("salary-stats", help="survey CSV -> one headerless statistics CSV")
    p.add_argument("survey_csv")
    p.add_argument("out")
    p = sub.add_parser("country-report", help="survey CSV -> total-and-counts report")
    p.add_argument("survey_csv")
    p.add_argument("out")
    for name in ("salary-stats", "country-report"):
        sub.choices[name].add_argument("--columns", nargs=3, default=survey.SURVEY_COLUMNS,
                                       metavar=("COUNTRY", "SALARY", "PERIOD"), help="the file's names of these columns")
    p = sub.add_parser("recommend", help="rating CSVs -> predictions CSV and error report")
    p.add_argument("train_csv")
    p.add_argument("test_csv")
    p.add_argument("out_dir")
    p.add_argument("--model", choices=["item_mean", "item_cf", "als"], default="item_cf")
    p = sub.add_parser("evaluate", help="predictions CSV of any recommender, test CSV -> error report and missing pairs")
    p.add_argument("predictions_csv")
    p.add_argument("test_csv")
    p.add_argument("out_dir")
    p = sub.add_parser("itemsets", help="basket,item lines -> frequent itemset report")
    p.add_argument("lines")
    p.add_argument("support", type=int)
    p.add_argument("out")
    p.add_argument("--method", choices=["son", "apriori", "fpgrowth"], default="son")
    p = sub.add_parser("cluster", help="one document per line -> JSON cluster report")
    p.add_argument("docs")
    p.add_argument("method", choices=["W", "T", "K", "B"])
    p.add_argument("out")
    p.add_argument("--clusters", type=int, help="number of clusters (5 for W and T, 8 for K and B)")
    p.add_argument("--iterations", type=int, default=clustering.LLOYD_ROUNDS)
    p = sub.add_parser("stream", help="start a stream over files landing in a folder: posts as Parquet, or text lines")
    p.add_argument("name", choices=["ingest", "first-arrivals", "tracked-phrases", "sliding-words",
                                    "tumbling-hashtags", "hourly-hashtags", "event-time-hashtags",
                                    "bounded-lateness-hashtags", "account-posts", "line-words"])
    p.add_argument("feed_dir")
    p.add_argument("out")
    p.add_argument("checkpoint")
    p.add_argument("--phrases", help="Parquet table of tracked phrases (phrase_id, phrase)")
    p.add_argument("--available-now", action="store_true",
                   help="process what has landed, then stop (for scheduled catch-up runs)")
    p.add_argument("--glob", default="*.parquet", help="file-name pattern of the feed files")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"datamill {args.command}").getOrCreate()
    if args.command == "table-job":
        table_jobs()[args.name](spark, args.base_dir).write.mode("overwrite").parquet(args.out)
    elif args.command == "salary-stats":
        survey.salary_stats_job(spark, args.survey_csv, args.out, args.columns)
    elif args.command == "country-report":
        survey.country_response_report_job(spark, args.survey_csv, args.out, args.columns)
    elif args.command == "recommend":
        ratings.recommender_job(spark, args.train_csv, args.test_csv, args.out_dir, args.model)
    elif args.command == "evaluate":
        ratings.evaluation_job(spark, args.predictions_csv, args.test_csv, args.out_dir)
    elif args.command == "itemsets":
        itemsets.itemset_job(spark, args.lines, args.support, args.out, args.method)
    elif args.command == "cluster":
        clustering.clustering_job(spark, args.docs, args.method, args.out, args.clusters, args.iterations)
    elif args.command == "stream":
        from datamill.streaming import jobs

        trigger = {"availableNow": True} if args.available_now else None
        for q in jobs.start_named(spark, args.name, args.feed_dir, args.out, args.checkpoint, args.phrases,
                                  trigger=trigger, glob=args.glob):
            q.awaitTermination()


if __name__ == "__main__":
    main()
