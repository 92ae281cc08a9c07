"""CSV files whose quoted fields span lines, read in parallel."""

from __future__ import annotations

import csv
import io
import random

import pytest

from datamill.__main__ import main
from datamill.sources.files import read_csv_records, read_survey_csv

PIECES = ["a", "Ünï", ",", '"', "\\", "\n", "\r\n", "\r", " ", "\t", "85,000", "''", "#", ""]


def _field(text, rng):
    """A field as exports write it: null as nothing, other text quoted where it must be or by chance."""
    if text is None:
        return ""
    if text == "" or rng.random() < 0.3 or any(c in text for c in ',"\n\r'):
        return '"' + text.replace('"', '""') + '"'
    return text


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_any_text_comes_back_from_any_block_size(spark, tmp_path, end):
    rng = random.Random(7)
    rows = [[str(i), *(rng.choice([None, "".join(rng.choices(PIECES, k=rng.randint(0, 6)))]) for _ in range(3))] for i in range(400)]
    for part in range(2):  # two files, each with a header
        lines = [["Id", "Some name", "b", "c.d"], *rows[part::2]]
        (tmp_path / f"{part}.csv").write_bytes(end.join(",".join(_field(f, rng) for f in line) for line in lines).encode() + end.encode() * (part + 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("64", "1000", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = read_csv_records(spark, str(tmp_path))
            assert got.columns == ["Id", "Some name", "b", "c.d"]
            assert sorted((list(r) for r in got.collect()), key=lambda r: int(r[0])) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_short_records_and_no_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1\n\n2,3,4\n")
    assert sorted(map(tuple, read_csv_records(spark, str(tmp_path / "a.csv")).collect())) == [("1", None), ("2", "3")]
    (tmp_path / "b.csv").write_text("x,y\n")
    assert read_csv_records(spark, str(tmp_path / "b.csv")).collect() == []


def test_survey_jobs_run_on_an_export_with_line_breaks(spark, tmp_path):
    # Invented survey export for the test.
    rows = [["Salary", "Note", "Country", "Respondent", "SalaryType"], ["1,000", "two\nlines", "Norvania\nNorth", "7", "Monthly"],
            ["100", 'a "quoted"\n\nnote', "Norvania\nNorth", "8", "Weekly"], ["NA", "", "Kestrel", "9", "Yearly"]]
    text = io.StringIO()
    csv.writer(text, lineterminator="\n").writerows(rows)
    (tmp_path / "survey.csv").write_text(text.getvalue())
    names = ("Country", "Salary", "SalaryType")
    loaded = read_survey_csv(spark, str(tmp_path / "survey.csv"), names, respondent="Respondent")
    assert sorted(map(tuple, loaded.collect()))[0] == (7, "Norvania\nNorth", "1,000", "Monthly")
    main(["salary-stats", str(tmp_path / "survey.csv"), str(tmp_path / "stats"), "--columns", *names])
    stats = "".join(p.read_text() for p in sorted((tmp_path / "stats").glob("part-*")))
    assert next(csv.reader(io.StringIO(stats))) == ["Norvania\nNorth", "2", "5200", "12000", "8600.0"]
