"""Archives written and read back: payloads, revisits and odd pages."""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

import pytest

from datamill.llm.warc import read_archives, resolve_revisits, write_archives

LONG = "x" * 120
# made-up pages; some hold what separates records in an archive
PAGES = [(1, "http://a/1", LONG), (2, "http://a/\r\n2", LONG), (3, None, None), (4, "u4", ""), (5, "u5", "short"), (6, "u6", "short"),
         (7, "u7", "WARC/1.1\r\nWARC-Type: response\r\n\r\n" + "é" * 80 + "\nWARC/1.1"), (8, "u8", "a\r\n\r\n" * 30),
         (9, "u9", "\nWARC/1.1\r\n" * 20 + "0\r\n\r\n"), (10, "u", "\nWARC/1.1\r\n" * 20 + "0\r\n\r\n"), (None, "n", LONG), (2, "http://a/\r\n2", LONG),
         (11, "u11", "y" * 99), (12, "u12", "y" * 99), (13, "u13", "é" * 50), (14, "u14", "é" * 50), (15, "u15", "long page " * 200_000)]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "archive")
    frame = spark.createDataFrame([(*p, "x", 1) for p in PAGES], "page_id long, url string, html string, digest string, size int")
    write_archives(frame, path, date=datetime(2026, 3, 2, tzinfo=timezone.utc))
    return path


def test_every_page_comes_back(spark, archive):
    got = sorted(map(tuple, resolve_revisits(read_archives(spark, archive)).collect()), key=repr)
    first = {2: 1, 10: 9, 14: 13}
    want = [(i, len(p), hashlib.sha256(p).hexdigest(), "revisit" if i in first else "response", first.get(i))
            for i, p in ((i, (html or "").encode()) for i, _, html in PAGES)]
    assert got == sorted(want, key=repr)


def test_payloads_are_stored_once_and_unchanged(spark, archive):
    records = read_archives(spark, archive).collect()
    stored = sorted(bytes(r.payload) for r in records if r.record_type == "response")
    assert stored == sorted((html or "").encode() for i, _, html in PAGES if i not in (2, 10, 14))
    assert {r.target_uri for r in records if r.page_id == 2} == {"http://a/%0D%0A2"}
    assert {r.target_uri for r in records if r.page_id == 3} == {None}
    ids = {r.record_id for r in records}
    assert len(ids) == len(records) - 1  # page 2 stands there twice
    assert {r.refers_to_id for r in records} - {None} <= ids


def test_plain_archives_are_cut_at_record_borders(spark, archive):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        small = read_archives(spark, archive)
        assert small.rdd.getNumPartitions() > 10
        assert small.count() == len(PAGES)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_archives_of_other_writers(spark, tmp_path):
    # made-up archive with a record type and fields that the writer here doesn't use
    info = b"WARC/1.1\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 5\r\n\r\na: b\n\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(info + info.replace(b"uuid:1", b"uuid:2"))
    assert [(r.record_id, bytes(r.payload)) for r in read_archives(spark, str(tmp_path)).orderBy("record_id").collect()] == [
        ("<urn:uuid:1>", b"a: b\n"), ("<urn:uuid:2>", b"a: b\n")]
    (tmp_path / "b.warc").write_bytes(info[:-7])
    with pytest.raises(Exception, match="another length"):
        read_archives(spark, str(tmp_path)).collect()


def test_compressed_archives(spark, tmp_path):
    path = str(tmp_path / "zipped")
    write_archives(spark.createDataFrame([(1, "u", LONG), (2, "v", LONG)], "page_id long, url string, html string"), path, compression="gzip")
    assert list((tmp_path / "zipped").glob("*.gz"))
    assert {(r.page_id, r.refers_to) for r in resolve_revisits(read_archives(spark, path)).collect()} == {(1, None), (2, 1)}


def test_no_pages(spark, tmp_path):
    path = str(tmp_path / "none")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert resolve_revisits(read_archives(spark, path)).count() == 0
