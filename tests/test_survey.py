"""Survey statistics on hand-made rows, the JVM string hash and the file round trips."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from datamill.functions.hashing import hash_bucket, jvm_string_hash
from datamill.operators import partitions, survey
from datamill.plans import survey as plans
from datamill.sinks import reports
from datamill.sources.files import read_survey_csv
from tests.conftest import scale_dir

# Invented survey rows for the tests, with sentinels, a null salary and a name with a comma.
ROWS = [
    ("A", "1,000", "Monthly"),
    ("A", "100", "Weekly"),
    ("A", "0.5", "NA"),
    ("A", "NA", "Yearly"),
    ("A", "0", "Yearly"),
    ("B, Rep.", "9,000,000,000", "Yearly"),
    ("B, Rep.", None, "Yearly"),
    ("A ", "10", "Yearly"),
]
SCHEMA = "country string, salary string, salary_type string"


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_worked_example_stats(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["country"]: tuple(r)[1:] for r in survey.salary_stats(df).collect()}
    assert got["A"] == (3, 0, 12000, 5733.5)
    assert got["B, Rep."] == (2, 2147483647, 2147483647, 9e9)
    assert got["A "] == (1, 10, 10, 10.0)
    assert survey.total_count(survey.drop_sentinels(df)).first()[0] == 6


def test_unsaturated_range_keeps_large_values(spark):
    df = spark.createDataFrame(ROWS + [("C", "-12.75", "Yearly")], SCHEMA)
    got = {r[0]: (r[1], r[2]) for r in survey.salary_range_wide(df).collect()}
    assert got["B, Rep."] == (9e9, 9e9)
    assert got["C"] == (-12.0, -12.0)


def test_sentinels_are_exact_strings(spark):
    vals = ["NA", "0", "00", " 0", "0.5", "n/a", None, "na"]
    df = spark.createDataFrame([("X", v, "Yearly") for v in vals], SCHEMA)
    kept = [r["salary"] for r in survey.drop_sentinels(df).collect()]
    assert sorted(kept, key=str) == sorted(["00", " 0", "0.5", "n/a", None, "na"], key=str)


def test_huge_amount_is_finite(spark):
    big = "1" + "0" * 105
    df = spark.createDataFrame([("X", big, "Weekly")], SCHEMA)
    (v,) = survey.annual_salaries(df, keep=("country",)).select("annual_salary").first()
    assert math.isfinite(v) and v > 1e106


def test_count_report_lines(spark):
    counts = spark.createDataFrame([("b", 2), ("a, x", 1), (None, 4), ("Z", 3), ("é", 1)], "country string, respondents long")
    lines = [r["line"] for r in reports.count_report_lines(counts).orderBy("line_no").collect()]
    assert lines == ["Total, 11", '"Z", 3', '"a, x", 1', '"b", 2', '"é", 1', "null, 4"]


def test_jvm_hash_matches_brute_force(spark):
    rnd = random.Random(7)
    words = ["", "a", "Norvania", "Norvania ", "Ünterwald", "Ünterwald", "Kestrel Islands, Republic of",
             "😀x", "zz" * 40] + ["".join(rnd.choice("abcXYZéß😀 ,") for _ in range(rnd.randint(0, 30))) for _ in range(200)]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = df.select("s", jvm_string_hash(F.col("s")).alias("h"), hash_bucket(F.col("s"), 7).alias("b")).collect()
    for s, h, b in got:
        assert h == java_hash(s), s
        assert b == java_hash(s) % 7
    nulls = spark.createDataFrame([(None,)], "s string").select(hash_bucket(F.col("s"), 5)).first()[0]
    assert nulls == 0


def test_hash_bucket_load_counts_every_row(spark):
    df = spark.createDataFrame([("a",)] * 5 + [("b",)] * 3 + [(None,)], "k string")
    got = {r[0]: r[1] for r in partitions.hash_bucket_load(df, "k", 4).collect()}
    assert set(got) == {0, 1, 2, 3}
    assert sum(got.values()) == 9
    assert got[java_hash("a") % 4] >= 5


def test_partition_profile_sums(spark):
    df = spark.range(1000).withColumn("k", (F.col("id") % 3).cast("string"))
    for prof in (partitions.partition_profile(df), partitions.partition_profile(df, n=4),
                 partitions.partition_profile(df, n=2, by="k")):
        assert sum(r["rows"] for r in prof.collect()) == 1000


def test_quantiles_within_rank_error(spark):
    base = scale_dir("sf0.01")
    got = {r[0]: (r[1], r[2]) for r in plans.approx_country_salary_quantiles(spark, base).collect()}
    annual = plans.annual_salary_rows(spark, base).filter(F.col("annual_salary").isNotNull()).collect()
    groups: dict = {}
    for r in annual:
        groups.setdefault(r["country"], []).append(r["annual_salary"])
    assert set(got) == set(groups)
    for c, vals in groups.items():
        vals.sort()
        m = len(vals)
        slack = math.ceil(0.01 * m)
        for q, v in zip((0.5, 0.9), got[c]):
            exact = math.ceil(q * m)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= slack


def test_stats_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    stats = survey.salary_stats(df)
    out = str(tmp_path / "stats")
    reports.write_stats_csv(stats, out)
    parts = [p for p in (tmp_path / "stats").iterdir() if p.name.startswith("part-")]
    assert len(parts) == 1
    lines = parts[0].read_text().splitlines()
    assert lines[0].startswith("A,3,0,12000,5733.5")
    assert lines[1].startswith("A ,1,10,10,10.0")
    assert lines[2].startswith('"B, Rep.",2,2147483647,2147483647')
    back = spark.read.csv(out, schema=plans.STATS_CSV_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, stats.collect()))


def test_survey_csv_reader_selects_by_name(spark, tmp_path):
    path = tmp_path / "survey.csv"
    # Invented survey export for the test.
    path.write_text('Extra,country,salary_type,salary\n1,"Kestrel Islands, Republic of",Monthly,"1,500"\n2,A,NA,NA\n')
    df = read_survey_csv(spark, str(path))
    assert df.columns == ["country", "salary", "salary_type"]
    rows = survey.annual_salaries(df, keep=("country",)).collect()
    assert [(r[0], r[1]) for r in rows] == [("Kestrel Islands, Republic of", 18000.0)]


def test_salary_stats_plan_has_one_aggregate_shuffle(spark):
    plan = plans.salary_stats_by_country(spark, scale_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in plan


def test_mean_rounds_half_even_on_the_decimal_value(spark):
    # Invented rows: means of exactly 2.675 and 2.665 in decimal.
    df = spark.createDataFrame([("X", "2.675", "Yearly"), ("Y", "2.665", "Yearly"), ("Z", "1.005", "Yearly")], SCHEMA)
    got = {r["country"]: r["avg_salary"] for r in survey.salary_stats(df).collect()}
    assert got == {"X": 2.68, "Y": 2.66, "Z": 1.0}
