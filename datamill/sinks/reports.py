"""Report writers. Each report is first built as a DataFrame of numbered lines
(``line_no``, ``line``) so its exact text can be inspected and tested; writing
is a separate, final step.

Reports are small (one line per country, itemset size or bucket); tables that
grow with the data (predictions, assignments) are written partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a (line_no, line) frame as one text file in line order."""
    (lines.repartition(1).sortWithinPartitions("line_no").select("line").write.mode(mode).text(path))


def count_report_lines(counts: DataFrame, key: str = "country", count: str = "respondents") -> DataFrame:
    """'Total, N', then '"key", n' per non-null key in binary order, then 'null, n' if any.

    Keys are numbered by :func:`datamill.operators.ids.dense_ids` (range
    partitions plus offsets), so no single task sorts all keys.
    """
    from datamill.operators.ids import dense_ids

    total = counts.agg(F.coalesce(F.sum(count), F.lit(0)).alias("n")).select(
        F.lit(1).alias("line_no"), F.concat(F.lit("Total, "), F.col("n").cast("string")).alias("line"))
    named = counts.filter(F.col(key).isNotNull())
    numbered = dense_ids(named.select(key), key, id_col="_i").join(named, key)
    body = numbered.select((F.col("_i") + 1).cast("int").alias("line_no"),
                           F.concat(F.lit('"'), F.col(key), F.lit('", '), F.col(count).cast("string")).alias("line"))
    n_named = named.agg(F.count(F.lit(1))).scalar()
    tail = counts.filter(F.col(key).isNull()).select(
        (n_named + 2).cast("int").alias("line_no"), F.concat(F.lit("null, "), F.col(count).cast("string")).alias("line"))
    return total.unionByName(body).unionByName(tail)


def write_count_report(counts: DataFrame, path: str, key: str = "country", count: str = "respondents") -> None:
    """Write the total-and-counts report as one text file."""
    write_lines(count_report_lines(counts, key, count), path)


def write_stats_csv(stats: DataFrame, path: str, key: str = "country", mode: str = "overwrite") -> None:
    """One headerless CSV file of the stats columns, rows in ascending binary key order.

    Fields are quoted only where needed (names with commas); leading and
    trailing spaces are kept, since 'X' and 'X ' are different countries;
    numbers are written as Spark formats them.
    """
    (stats.repartition(1).sortWithinPartitions(F.col(key).asc_nulls_last())
     .write.mode(mode).option("header", "false").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def partition_report_lines(profiles: DataFrame) -> DataFrame:
    """One line per layout: the label, then the row count of each partition in partition order."""
    grouped = profiles.groupBy("layout").agg(
        F.array_sort(F.collect_list(F.struct("partition", "rows"))).alias("_parts"),
        F.min("layout_no").alias("layout_no"),
    )
    line = F.concat_ws(", ", F.col("layout"), F.array_join(F.transform("_parts", lambda p: p["rows"].cast("string")), ", "))
    return grouped.select(F.col("layout_no").cast("int").alias("line_no"), line.alias("line"))


def write_predictions(pred: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with header ``user_id,business_id,stars``, sorted by user then business.

    The sort is a range-partitioned global sort, so part files are ordered by
    name and no single task holds all rows.
    """
    (pred.select("user_id", "business_id", "stars").orderBy("user_id", "business_id")
     .write.mode(mode).option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def evaluation_report_lines(report: DataFrame, edges: Sequence[float] = (1, 2, 3, 4)) -> DataFrame:
    """Five labelled error-bucket lines, then 'RMSE: x', from a one-row evaluation."""
    labels = []
    lo = 0
    cols = ["lt1", "lt2", "lt3", "lt4", "ge4"]
    for i, hi in enumerate(edges):
        labels.append((f">={_fmt(lo)} and <{_fmt(hi)}", cols[i]))
        lo = hi
    labels.append((f">={_fmt(lo)}", cols[-1]))
    parts = [F.struct(F.lit(i + 1).alias("line_no"), F.concat(F.lit(lab + ": "), F.col(c).cast("string")).alias("line"))
             for i, (lab, c) in enumerate(labels)]
    parts.append(F.struct(F.lit(len(labels) + 1).alias("line_no"), F.concat(F.lit("RMSE: "), F.col("rmse").cast("string")).alias("line")))
    return report.select(F.explode(F.array(*parts)).alias("_l")).select(F.col("_l.line_no").cast("int").alias("line_no"), "_l.line")


def _fmt(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


def itemset_report_lines(itemsets: DataFrame) -> DataFrame:
    """One line per itemset size: '(a,b), (a,c)' in item-list order, each followed by a blank line.

    Sizes of frequent itemsets are contiguous from 1 (every subset of a
    frequent set is frequent), so size k owns lines 2k-1 and 2k.
    """
    formatted = itemsets.select(
        "size", "items", F.concat(F.lit("("), F.array_join("items", ","), F.lit(")")).alias("_s")
    )
    per_size = formatted.groupBy("size").agg(F.array_sort(F.collect_list(F.struct("items", "_s"))).alias("_sets"))
    line = F.array_join(F.transform("_sets", lambda s: s["_s"]), ", ")
    return per_size.select(
        F.explode(F.array(
            F.struct((F.col("size") * 2 - 1).cast("int").alias("line_no"), line.alias("line")),
            F.struct((F.col("size") * 2).cast("int").alias("line_no"), F.lit("").alias("line")),
        )).alias("_l")
    ).select("_l.line_no", "_l.line")


def write_cluster_report(summary: DataFrame, algorithm: str, path: str, mode: str = "overwrite") -> None:
    """One JSON object: algorithm, WSSSE (a number) and clusters with id, size, error and terms."""
    report = summary.agg(
        F.lit(algorithm).alias("algorithm"),
        F.sum("error").alias("WSSSE"),
        F.array_sort(F.collect_list(F.struct(
            F.col("cluster").alias("id"), F.col("size"), F.col("error"), F.col("terms")
        ))).alias("clusters"),
    )
    report.coalesce(1).write.mode(mode).json(path)


def write_partition_report(profiles: DataFrame, path: str) -> None:
    """Write one line per layout (label, then rows per partition) as one text file."""
    write_lines(partition_report_lines(profiles), path)


def write_evaluation_report(report: DataFrame, path: str, edges: Sequence[float] = (1, 2, 3, 4)) -> None:
    """Write the five error-bucket lines and the RMSE line as one text file."""
    write_lines(evaluation_report_lines(report, edges), path)


def write_itemset_report(itemsets: DataFrame, path: str) -> None:
    """Write the itemset report (one line per size, each followed by a blank line)."""
    write_lines(itemset_report_lines(itemsets), path)
