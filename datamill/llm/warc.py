"""WARC archives in which every payload is stored once (revisit resolution).

Only headers (page, payload digest, length) are shuffled by digest, to find the first page with each
payload. Later pages become revisit records, which hold no payload but refer to that page's response.
Archives are plain text to Spark: its reader cuts them at record borders, so that a large archive is
read by many tasks, and revisits are joined to the responses they refer to.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from datamill.llm.storage import written
from datamill.operators.skew import hot_from_counts, split_hot_join

VERSION = "WARC/1.1"
_END = "\r\n\r\n"  # of a header, and of a record
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column, digest: Column, date: str) -> Column:
    """A UUID (version 5 in form) that a repeated task gives the same record again."""
    made = F.sha1(F.concat_ws("/", F.lit(date), page_id.cast("string"), digest))
    parts = [F.substring(made, 1, 8), F.substring(made, 9, 4), F.concat(F.lit("5"), F.substring(made, 14, 3)),
             F.concat(F.lit("8"), F.substring(made, 18, 3)), F.substring(made, 21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _fields(**values: Column) -> Column:
    """Header lines; fields that are null are left out."""
    return F.concat_ws("\r\n", *[F.concat(F.lit(name.replace("_", "-") + ": "), value) for name, value in values.items()])


def _uri(url: Column) -> Column:
    return F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def _chunked(payload: Column) -> Column:
    """The payload in HTTP's chunked coding, cut inside every mention of the version line."""
    chunks = F.split(payload, r"(?<=WA)(?=RC/1\.1)")
    return F.concat(F.concat_ws("", F.transform(chunks, lambda c: F.concat(F.hex(F.octet_length(c)), F.lit("\r\n"), c, F.lit("\r\n")))),
                    F.lit("0" + _END))


def _unchunked(body: Column) -> Column:
    """The payload of a body in chunked coding."""
    def add(done: Column, _: Column) -> Column:
        size = F.substring_index(F.substring(body, done["at"], F.lit(20)).cast("string"), "\r\n", 1)
        n = F.conv(F.regexp_extract(size, "^[0-9A-Fa-f]*", 0), 16, 10).cast("int")
        begin = done["at"] + F.length(size) + 2
        return F.when(n > 0, F.struct((begin + n + 2).alias("at"), F.concat(done["out"], F.substring(body, begin, n)).alias("out"))
                      ).otherwise(done)

    steps = F.sequence(F.lit(1), F.size(F.split(body.cast("string"), "\r\n")))
    return F.reduce(steps, F.struct(F.lit(1).alias("at"), F.lit(b"").alias("out")), add)["out"]


def write_archives(pages: DataFrame, path: str, least: int = 100, date: datetime | None = None,
                   compression: str = "none") -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in the new folder ``path``.

    Of rows with equal payloads of at least ``least`` bytes, the one with the smallest ``page_id`` becomes a
    ``response``, the others ``revisit`` records that refer to it; shorter payloads are all stored. The payload is
    ``html`` in UTF-8, null as empty. Every record gets a new header; ``date`` (default: now) is its WARC-Date.
    With ``compression`` (``gzip``, say) archives are smaller, but each is then read by one task.

    Repeated rows give repeated records with the same record id. Rows without ``page_id`` are stored whole and never
    referred to; a null ``url`` gives a record without target. Other columns are ignored.
    """
    stamp = (date or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("html"),
                        F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    headers = written(rows.where((F.col("size") >= least) & F.col("page_id").isNotNull()).select("page_id", "url", "digest"), "page-headers")
    firsts = (headers.groupBy("digest").agg(F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("n"))
              .where(F.col("n") > 1))
    # written first, so that Spark knows its size and moves the payloads only if it is large
    revisits = written(split_hot_join(headers, firsts.select("digest", "first"), "digest", hot=hot_from_counts(firsts, ["digest"], "n"))
                       .where(F.col("page_id") > F.col("first.page_id")).select("page_id", "digest", "first")
                       .dropDuplicates(["page_id", "digest"]), "revisits")
    first = F.col("first")
    is_revisit = first.isNotNull()
    # a payload must not hold what separates records, nor complete it with the lines around it
    mixed = F.contains(F.concat(F.lit("\n"), "html", F.lit("\r\n")), F.lit(f"\n{VERSION}\r\n"))
    coding = F.when(mixed & ~is_revisit, F.lit("chunked"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _fields(
        Content_Type=F.lit("text/html; charset=utf-8"), Transfer_Encoding=coding,
        Content_Length=F.when(coding.isNull(), F.col("size").cast("string"))), F.lit(_END))
    block = F.concat(http, F.when(is_revisit, "").when(mixed, _chunked(F.col("html"))).otherwise(F.col("html")))
    header = _fields(
        WARC_Type=F.when(is_revisit, "revisit").otherwise("response"),
        WARC_Record_ID=_record_id(F.col("page_id"), F.col("digest"), stamp), WARC_Date=F.lit(stamp),
        WARC_Target_URI=_uri(F.col("url")), WARC_Payload_Digest=F.concat(F.lit("sha256:"), "digest"),
        WARC_Refers_To=F.when(is_revisit, _record_id(first["page_id"], F.col("digest"), stamp)),
        WARC_Refers_To_Target_URI=_uri(first["url"]), WARC_Profile=F.when(is_revisit, _PROFILE),
        X_Page_ID=F.col("page_id").cast("string"), Content_Type=F.lit("application/http; msgtype=response"),
        Content_Length=F.octet_length("block").cast("string"))
    (rows.join(revisits, ["page_id", "digest"], "left").withColumn("block", block)
     .select(F.concat(F.lit(VERSION + "\r\n"), header, F.lit(_END), "block").alias("value"))
     .write.option("lineSep", _END).text(path, compression=compression))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, plain or compressed.

    Returns ``record_id``, ``record_type``, ``page_id`` (null in archives of other writers), ``target_uri``,
    ``date``, ``refers_to_id`` (of revisits), ``payload`` (binary; null for revisits) and ``payload_digest``
    (lower-case hex SHA-256 of the payload as read; for revisits as recorded). A record whose length differs from
    what its header says is an error, so a damaged archive is never read in part.
    """
    value = F.col("value")
    parts = spark.read.option("lineSep", f"\n{VERSION}\r\n").text(path).where(F.length("value") > 0).select(
        F.when(F.startswith(value, F.lit(VERSION + "\r\n")), F.substring(value.cast("binary"), F.lit(len(VERSION) + 3), F.octet_length(value)))
        .otherwise(value.cast("binary")).alias("record"))
    head = F.substring_index(F.col("record").cast("string"), _END, 1)

    def field(text: Column | str, name: str) -> Column:
        return F.nullif(F.regexp_extract(text, rf"(?im)^{name}: *([^\r\n]*)", 1), F.lit(""))

    length = field("head", "Content-Length").cast("int")
    begin = F.octet_length("head") + len(_END) + 1
    # the separator takes the last line feed of every record but an archive's last
    whole = (F.octet_length("record") - begin + 1 - length).isin(len(_END) - 1, len(_END))
    blocks = parts.withColumn("head", head).select("head", F.when(F.coalesce(whole, F.lit(False)), F.substring("record", begin, length)).otherwise(
        F.raise_error(F.concat(F.lit("record of another length than its header says: "), "head")).cast("binary")).alias("block"))
    http = F.substring_index(F.col("block").cast("string"), _END, 1)
    body = F.substring("block", F.octet_length("http") + len(_END) + 1, F.octet_length("block"))
    is_http = F.coalesce(F.startswith(field("head", "Content-Type"), F.lit("application/http")), F.lit(False))
    payload = (F.when(F.col("record_type") == "revisit", None).when(~is_http, F.col("block"))
               .when(F.lower(field("http", "Transfer-Encoding")) == "chunked", _unchunked(body)).otherwise(body))
    return (blocks.withColumn("http", http).withColumn("record_type", field("head", "WARC-Type")).withColumn("payload", payload).select(
        field("head", "WARC-Record-ID").alias("record_id"), "record_type", field("head", "X-Page-ID").cast("long").alias("page_id"),
        field("head", "WARC-Target-URI").alias("target_uri"), field("head", "WARC-Date").cast("timestamp").alias("date"),
        field("head", "WARC-Refers-To").alias("refers_to_id"), "payload",
        F.when(F.col("payload").isNotNull(), F.sha2("payload", 256)).otherwise(
            F.substring_index(field("head", "WARC-Payload-Digest"), ":", -1)).alias("payload_digest")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Page, payload length and digest of every record, revisits joined to the responses they refer to.

    ``records`` is what ``read_archives`` returns. Returns ``page_id``, ``payload_bytes`` (of the full payload),
    ``payload_digest``, ``record_type`` and ``refers_to`` (``page_id`` of the response; null unless a revisit).
    Revisits of a response that is in none of the archives have neither ``payload_bytes`` nor ``refers_to``.
    """
    headers = written(records.select("record_id", "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
                                     "payload_digest", "record_type", "refers_to_id"), "record-headers")
    revisits = headers.where("record_type = 'revisit'").select("page_id", "payload_digest", "record_type", "refers_to_id")
    asked = revisits.groupBy("refers_to_id").agg(F.count("*").alias("n"))
    originals = (headers.where("record_type != 'revisit'").dropDuplicates(["record_id"])
                 .select(F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to"), "payload_bytes"))
    resolved = split_hot_join(revisits, originals, "refers_to_id", "left", hot=hot_from_counts(asked, ["refers_to_id"], "n"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (headers.where("record_type != 'revisit'").withColumn("refers_to", F.lit(None).cast("long")).select(columns)
            .unionByName(resolved.select(columns)))
