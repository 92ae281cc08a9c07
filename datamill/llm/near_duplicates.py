"""Near-duplicate documents: MinHash bands, verification and connected components.

A document is its set of word shingles. Documents with equal sets are one from the start. Of the
others, many universal hash functions give each set's minima; documents that agree in all minima of
a band meet in a bucket. There everyone is compared with one member drawn by chance, not with all,
which joins most groups. Buckets that still hold several components are then cleared of documents
with too many shingles of their own to be linked with anyone there, get a second round with another
member, and only what is left after that is compared all with all, in blocks. So groups of any size are found
whole without listing all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datamill.llm import rolling
from datamill.llm.components import connected_components, merge_components
from datamill.llm.storage import written

BANDS, ROWS = 32, 6  # a pair of similarity 0.8 shares no band with a chance of 6 in 100,000
_SEEDS = np.random.default_rng(20240301).integers(0, 2**63, (BANDS * ROWS, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after the other, and their numbers.

    Words are runs without ASCII white space, A-Z lower-cased. Texts of fewer than ``size`` words
    have their whole word sequence as the one shingle.
    """
    flat, lengths = rolling.text_bytes(texts)
    flat = _LOWER[flat]
    start, end, counts = rolling.word_bounds(flat, lengths, rolling.WHITE_SPACE)
    words = rolling.hashes_at(flat, start, end)
    many = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), many)
    at = np.arange(len(text)) - (np.cumsum(many) - many)[text] + (np.cumsum(counts) - counts)[text]
    shingles = rolling.hashes_at(words, at, at + np.minimum(counts, size)[text])
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.bincount(text[new], minlength=len(counts))


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in rolling.portions(whole, 1)):
            sets, counts = shingle_sets(batch.column(1), size)
            some = np.flatnonzero(counts)
            first = (np.cumsum(counts) - counts)[some]
            minima = np.zeros((len(some), BANDS * ROWS), np.uint64)
            whole = np.zeros((2, len(counts)), np.int64)
            if len(some):
                for i, (factor, shift) in enumerate(_SEEDS):
                    minima[:, i] = np.minimum.reduceat((sets * factor + shift) >> np.uint64(32), first)
                whole[0, some] = np.add.reduceat(sets, first).view(np.int64)
                whole[1, some] = np.bitwise_xor.reduceat(rolling.mix(sets), first).view(np.int64)
            bands = np.zeros((len(some), BANDS), np.uint64)
            for i in range(ROWS):
                bands = rolling.mix(bands * np.uint64(31) + minima[:, i::ROWS])
            signature = rolling.mix(minima).astype(np.uint8)
            has = counts > 0
            sizes = np.where(has, BANDS, 0)
            offsets = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
            marks = iter(signature)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), pa.array(whole[0]), pa.array(whole[1]),
                 pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64))),
                 pa.array([next(marks).tobytes() if x else None for x in has.tolist()], pa.binary())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"])

    return sketch


def _alike(threshold: float):
    """Whether two signatures may belong to sets of the wanted similarity.

    Their share of equal minima estimates it; five standard deviations are allowed for chance.
    """
    n = BANDS * ROWS
    least = n * threshold - 5 * (n * threshold * (1 - threshold)) ** 0.5

    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        if not len(a):
            return pa.array([], pa.bool_())
        x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, n) for c in (a, b))
        return pa.array((x == y).sum(axis=1) >= least)

    return F.arrow_udf(alike, "boolean")


def _verify(size: int, percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                sets = []
                for column in (2, 3):
                    values, counts = shingle_sets(part.column(column), size)
                    sets.append(np.split(values, np.cumsum(counts)[:-1]))
                same = []
                for a, b in zip(*sets):
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    same.append(100 * common >= percent * (len(a) + len(b) - common))
                keep = pa.array(same)
                yield pa.RecordBatch.from_arrays([part.column(i).filter(keep) for i in (0, 1)], names=["a", "b"])

    return verify


def _links(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those candidate ``pairs`` whose signatures and then whole shingle sets are alike."""
    def side(frame: DataFrame, value: str, name: str) -> DataFrame:
        return frame.select(F.col("doc_id").alias(name), F.col(value).alias(f"{value}_{name}"))

    likely = (pairs.join(side(sketches, "signature", "a"), "a").join(side(sketches, "signature", "b"), "b")
              .where(_alike(percent / 100)("signature_a", "signature_b")).select("a", "b"))
    likely = written(likely, "likely-pairs")
    return written(likely.join(side(texts, "text", "a"), "a").join(side(texts, "text", "b"), "b")
                   .select("a", "b", "text_a", "text_b").mapInArrow(_verify(size, percent), "a long, b long"), "links")


def _meetings(buckets: DataFrame, seed: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of each document with one member of every bucket it lies in."""
    chance = F.struct(F.xxhash64("doc_id", "band", F.lit(seed)).alias("by_chance"), "doc_id")
    middle = (buckets.groupBy("band", "value").agg(F.min(chance).alias("middle"), F.count("*").alias("n"))
              .where("n > 1").select("band", "value", F.col("middle.doc_id").alias("middle")))
    return (buckets.join(middle, ["band", "value"]).where("doc_id <> middle")
            .select(F.least("doc_id", "middle").alias("a"), F.greatest("doc_id", "middle").alias("b")).distinct())


def _mixed(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """The rows of buckets that hold several components, each with its ``component``."""
    placed = (buckets.drop("component").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = placed.groupBy("band", "value").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return written(placed.join(mixed.where("low < high").select("band", "value"), ["band", "value"]), "mixed-buckets")


def _shingles(size: int):
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in rolling.portions(whole, 1)):
            sets, counts = shingle_sets(batch.column(1), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(len(counts)), counts))), pa.array(sets.view(np.int64))],
                names=["doc_id", "shingle"])

    return shingles


def _linkable(buckets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Without the documents that can't be linked with anyone in their bucket.

    Shingles that no other document in these buckets has are shared with nobody. The rest of a set
    bounds its intersection with any other, and the smallest set of the bucket bounds the union.
    """
    wanted = buckets.select("doc_id").distinct()
    owners = (texts.join(wanted, "doc_id").select("doc_id", "text").mapInArrow(_shingles(size), "doc_id long, shingle long")
              .groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")))
    own = owners.where("n = 1").groupBy("doc_id").agg(F.count("*").alias("own"))
    sized = buckets.join(own, "doc_id", "left").withColumn("common", F.col("n_shingles") - F.coalesce("own", F.lit(0)))
    least = sized.groupBy("band", "value").agg(F.min("n_shingles").alias("least"))
    other = F.greatest(F.col("least"), F.ceil(F.col("n_shingles") * percent / 100))
    possible = (100 + percent) * F.col("common") >= percent * (F.col("n_shingles") + other)
    return written(sized.join(least, ["band", "value"]).where(possible).drop("own", "least"), "linkable")


def _set_rows(size: int):
    """The shingles of each document, cut to 32 bits."""
    def set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in rolling.portions(whole, 1)):
            sets, counts = shingle_sets(batch.column(1), size)
            offsets = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32))
            short = pa.array((sets >> np.uint64(32)).astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, short)], names=["doc_id", "shingles"])

    return set_rows


def _cross(percent: int):
    """Pairs of a group that lie in different components and share enough shingles."""
    def cross(rows: pa.Table) -> pa.Table:
        doc, component, size, part, low, high = (rows[c].to_numpy() for c in ("doc_id", "component", "n_shingles", "part", "low", "high"))
        shingles = rows["shingles"].combine_chunks()
        owner = np.repeat(np.arange(len(doc)), shingles.value_lengths().to_numpy(zero_copy_only=False))
        _, which, times = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = times[which] > 1
        owner, which = owner[shared], np.unique(which[shared], return_inverse=True)[1]
        order = np.argsort(which)
        owner, which = owner[order], which[order]
        common = np.zeros((len(doc), len(doc)), np.float32)
        for first in range(0, int(which[-1]) + 1 if len(which) else 0, 4096):  # some thousand shingles at a time
            cut = slice(*np.searchsorted(which, [first, first + 4096]))
            has = np.zeros((len(doc), 4096), np.float32)
            has[owner[cut], which[cut] - first] = 1
            common += has @ has.T
        common += 1  # two shingles of a document may have become one in 32 bits; links are confirmed later
        enough = 100 * common >= percent * (size[:, None] + size[None, :] - common)
        enough &= (component[:, None] != component[None, :]) & (doc[:, None] < doc[None, :])
        if len(doc) and low[0] != high[0]:
            enough &= part[:, None] != part[None, :]
        i, j = np.nonzero(enough)
        return pa.table({"a": doc[i], "b": doc[j]})

    return cross


def _across(rest: DataFrame, texts: DataFrame, size: int, percent: int, block: int = 256) -> DataFrame:
    """Candidate pairs among all documents of different components that share a bucket.

    Buckets are dealt into blocks, and each two blocks of a bucket meet in one small group, where all sets
    are compared as matrices. Only pairs that may be links leave it.
    """
    sets = (texts.join(rest.select("doc_id").distinct(), "doc_id").select("doc_id", "text")
            .mapInArrow(_set_rows(size), "doc_id long, shingles array<int>"))
    blocks = rest.groupBy("band", "value").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = (rest.join(blocks, ["band", "value"]).withColumn("part", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
             .join(sets, "doc_id")
             .select("band", "value", "low", "high", "doc_id", "component", "n_shingles", "part", "shingles"))
    return dealt.groupBy("band", "value", "low", "high").applyInArrow(_cross(percent), "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by a shingle similarity of ``percent`` or more.

    Documents are linked if 100 * shared shingles >= ``percent`` * all shingles of both, over their
    distinct runs of ``shingle`` words; links are confirmed on the full sets. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over links) and ``kept``
    (whether that is the document itself).

    Null and empty texts and texts without words have no shingles and stand alone; shorter texts have
    their whole word sequence as one shingle. Equal texts are linked. Rows without ``doc_id`` are left
    out; other columns are ignored.
    """
    texts = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    sketched = written(texts.mapInArrow(_sketch(shingle), "doc_id long, n_shingles long, set_a long, set_b long, "
                                        "bands array<long>, signature binary"), "sketches")
    whole = ["set_a", "set_b"]
    classes = written(sketched.where("n_shingles > 0").groupBy(*whole).agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        F.first("signature").alias("signature")), "classes")
    buckets = classes.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "value"))
    components = connected_components(_links(_meetings(buckets, 1), classes, texts, shingle, percent))
    rest = _linkable(_mixed(buckets, components), texts, shingle, percent)
    components = merge_components(components, _links(_meetings(rest, 2), classes, texts, shingle, percent))
    pairs = _across(_mixed(rest, components), texts, shingle, percent)
    components = merge_components(components, _links(pairs, classes, texts, shingle, percent))
    components = components.withColumnRenamed("node", "first")
    named = (classes.select(*whole, F.col("doc_id").alias("first")).join(components, "first", "left")
             .select(*whole, F.coalesce("component", "first").alias("component_id")))
    return (sketched.join(named, whole, "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
