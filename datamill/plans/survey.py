"""Survey jobs: valid responses, counts per country, salary statistics and partition skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datamill.operators import partitions, survey
from datamill.plans.scratch import fresh_output_dir
from datamill.sinks import reports
from datamill.sources import read_table

SURVEY_COLUMNS = ("country", "salary", "salary_type")


def _survey(spark: SparkSession, base_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The survey table, keeping the used columns by name."""
    return read_table(spark, base_dir, "survey_responses").select(*extra, *SURVEY_COLUMNS)


def annual_salary_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per valid respondent: the annual salary after comma stripping and period scaling."""
    return survey.annual_salaries(_survey(spark, base_dir, ("respondent_id",)))


ANNUAL_SALARY_ROWS_SQL = """
SELECT respondent_id, country,
       CASE WHEN salary_type = 'Weekly' THEN amount * 52
            WHEN salary_type = 'Monthly' THEN amount * 12
            ELSE amount END AS annual_salary
FROM (SELECT respondent_id, country, salary_type,
             TRY_CAST(replace(salary, ',', '') AS DOUBLE) AS amount
      FROM survey_responses
      WHERE salary IS NULL OR salary NOT IN ('NA', '0'))
"""


def valid_response_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of responses that survive the sentinel-salary filter."""
    return survey.total_count(survey.drop_sentinels(_survey(spark, base_dir)))


VALID_RESPONSE_TOTAL_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total FROM survey_responses
WHERE salary IS NULL OR salary NOT IN ('NA', '0')
"""


def country_response_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid respondents per raw country string (null is its own row)."""
    return survey.count_by_key(survey.drop_sentinels(_survey(spark, base_dir)), "country", "respondents")


COUNTRY_RESPONSE_COUNTS_SQL = """
SELECT country, CAST(count(*) AS BIGINT) AS respondents FROM survey_responses
WHERE salary IS NULL OR salary NOT IN ('NA', '0')
GROUP BY country
"""


def merged_country_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid respondents per country, its spellings merged under the commonest one."""
    return survey.merge_spellings(country_response_counts(spark, base_dir), "country", "respondents")


MERGED_COUNTRY_COUNTS_SQL = """
WITH counts AS (
  SELECT country, count(*) AS n FROM survey_responses
  WHERE salary IS NULL OR salary NOT IN ('NA', '0') GROUP BY country
)
SELECT first(country ORDER BY n DESC, country) AS country, CAST(count(country) AS BIGINT) AS spellings,
       CAST(sum(n) AS BIGINT) AS respondents
FROM counts GROUP BY nfc_normalize(lower(nfc_normalize(trim(country))))
"""


def country_count_report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The count-by-country report as numbered lines: total, then quoted countries in binary order."""
    return reports.count_report_lines(country_response_counts(spark, base_dir))


COUNTRY_COUNT_REPORT_LINES_SQL = """
WITH counts AS (
  SELECT country, count(*) AS n FROM survey_responses
  WHERE salary IS NULL OR salary NOT IN ('NA', '0') GROUP BY country
), lines AS (
  SELECT 0 AS grp, NULL AS k, 'Total, ' || CAST(coalesce(sum(n), 0) AS VARCHAR) AS line FROM counts
  UNION ALL
  SELECT CASE WHEN country IS NULL THEN 2 ELSE 1 END, country,
         CASE WHEN country IS NULL THEN 'null, ' || CAST(n AS VARCHAR)
              ELSE '"' || country || '", ' || CAST(n AS VARCHAR) END
  FROM counts
)
SELECT CAST(row_number() OVER (ORDER BY grp, k) AS INTEGER) AS line_no, line FROM lines
"""


def country_response_report_job(spark: SparkSession, survey_path: str, out_path: str,
                                columns: Sequence[str] = SURVEY_COLUMNS) -> DataFrame:
    """Whole count-by-country job on a survey CSV: read, filter, count, write the report."""
    from datamill.sources.files import read_survey_csv

    responses = read_survey_csv(spark, survey_path, columns)
    counts = survey.count_by_key(survey.drop_sentinels(responses), "country", "respondents")
    reports.write_count_report(counts, out_path)
    return counts


def salary_stats_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country: respondents, truncated and saturated min and max, mean rounded to 2 places."""
    return survey.salary_stats(_survey(spark, base_dir), "country", overflow="saturate")


SALARY_STATS_BY_COUNTRY_SQL = """
WITH annual AS (
  SELECT country,
         CASE WHEN salary_type = 'Weekly' THEN amount * 52
              WHEN salary_type = 'Monthly' THEN amount * 12 ELSE amount END AS a
  FROM (SELECT country, salary_type, TRY_CAST(replace(salary, ',', '') AS DOUBLE) AS amount
        FROM survey_responses WHERE salary IS NULL OR salary NOT IN ('NA', '0'))
), g AS (
  SELECT country, count(*) AS respondents, min(a) AS lo, max(a) AS hi, avg(a) AS mean
  FROM annual GROUP BY country
)
SELECT country, CAST(respondents AS BIGINT) AS respondents,
       CASE WHEN lo IS NULL THEN NULL WHEN lo >= 2147483647 THEN 2147483647
            WHEN lo <= -2147483648 THEN -2147483648 ELSE CAST(trunc(lo) AS INTEGER) END AS min_salary,
       CASE WHEN hi IS NULL THEN NULL WHEN hi >= 2147483647 THEN 2147483647
            WHEN hi <= -2147483648 THEN -2147483648 ELSE CAST(trunc(hi) AS INTEGER) END AS max_salary,
       round_even(mean, 2) AS avg_salary
FROM g
"""


def salary_stats_job(spark: SparkSession, survey_path: str, out_path: str,
                     columns: Sequence[str] = SURVEY_COLUMNS) -> DataFrame:
    """Whole salary job on a survey CSV: statistics written as one headerless CSV file."""
    from datamill.sources.files import read_survey_csv

    stats = survey.salary_stats(read_survey_csv(spark, survey_path, columns), "country")
    reports.write_stats_csv(stats, out_path)
    return stats


STATS_CSV_SCHEMA = "country string, respondents bigint, min_salary int, max_salary int, avg_salary double"


def salary_stats_csv_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the per-country statistics as one headerless CSV file and read it back.

    The rows returned are those of the written file, with a ``row_no`` giving
    their order in it, so the file's layout (one part, ascending binary
    country order) can be checked.
    """
    out = fresh_output_dir(spark, "salary-stats-csv")
    reports.write_stats_csv(salary_stats_by_country(spark, base_dir), out)
    back = spark.read.csv(out, schema=STATS_CSV_SCHEMA, header=False, nullValue="",
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return back.select(
        (F.monotonically_increasing_id() + 1).alias("row_no"),
        *back.columns,
    )


def salary_range_unsaturated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country: min and max annual salary truncated toward zero, unbounded doubles."""
    return survey.salary_range_wide(_survey(spark, base_dir), "country")


SALARY_RANGE_UNSATURATED_SQL = """
WITH annual AS (
  SELECT country,
         CASE WHEN salary_type = 'Weekly' THEN amount * 52
              WHEN salary_type = 'Monthly' THEN amount * 12 ELSE amount END AS a
  FROM (SELECT country, salary_type, TRY_CAST(replace(salary, ',', '') AS DOUBLE) AS amount
        FROM survey_responses WHERE salary IS NULL OR salary NOT IN ('NA', '0'))
)
SELECT country, trunc(min(a)) AS min_annual, trunc(max(a)) AS max_annual
FROM annual GROUP BY country
"""


def hash_bucket_load(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Valid rows per bucket when split by the JVM string hash of the country into ``n`` buckets."""
    valid = survey.drop_sentinels(_survey(spark, base_dir))
    return partitions.hash_bucket_load(valid, "country", n, "rows")


# The JVM string hash over UTF-16 code units, written with DuckDB list functions.
JVM_HASH_DUCKDB = """
CASE WHEN {s} IS NULL OR {s} = '' THEN 0 ELSE (
  SELECT CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END FROM (
    SELECT list_reduce(
      flatten(list_transform(string_split({s}, ''), lambda ch:
        CASE WHEN unicode(ch) < 65536 THEN [CAST(unicode(ch) AS BIGINT)]
             ELSE [55296 + (unicode(ch) - 65536) // 1024, 56320 + (unicode(ch) - 65536) % 1024] END)),
      lambda acc, c: (acc * 31 + c) % 4294967296, CAST(0 AS BIGINT)) AS h))
END
"""

HASH_BUCKET_LOAD_SQL = f"""
WITH keyed AS (
  SELECT country, count(*) AS n FROM survey_responses
  WHERE salary IS NULL OR salary NOT IN ('NA', '0') GROUP BY country
), hashed AS (
  SELECT CAST(((({JVM_HASH_DUCKDB.format(s='country')}) % 2) + 2) % 2 AS INTEGER) AS bucket, n FROM keyed
)
SELECT CAST(b.bucket AS INTEGER) AS bucket, CAST(coalesce(sum(h.n), 0) AS BIGINT) AS rows
FROM (SELECT range AS bucket FROM range(2)) b LEFT JOIN hashed h ON h.bucket = b.bucket
GROUP BY b.bucket
"""


def partition_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid survey rows per physical partition, one report line per layout.

    Layouts: as scanned; hash-partitioned by country into two by Spark
    (Murmur3); and the two buckets a JVM ``HashPartitioner`` would give.
    """
    valid = survey.drop_sentinels(_survey(spark, base_dir))
    scanned = partitions.partition_profile(valid)
    hashed = partitions.partition_profile(valid, n=2, by="country")
    jvm = partitions.hash_bucket_load(valid, "country", 2, "rows").withColumnRenamed("bucket", "partition")
    profiles = (
        scanned.select(F.lit("scan").alias("layout"), F.lit(1).alias("layout_no"), "partition", "rows")
        .unionByName(hashed.select(F.lit("hash(country) into 2").alias("layout"), F.lit(2).alias("layout_no"), "partition", "rows"))
        .unionByName(jvm.select(F.lit("jvm string hash(country) into 2").alias("layout"), F.lit(3).alias("layout_no"), "partition", "rows"))
    )
    return reports.partition_report_lines(profiles)


def approx_country_salary_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of annual salary per country (rank error under 1%)."""
    return survey.salary_quantiles(_survey(spark, base_dir), "country")
