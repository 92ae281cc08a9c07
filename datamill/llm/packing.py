"""Pack tokenised documents into training sequences, like next to like.

Each document becomes a vector of hashed words, projected to a few dimensions; its place on a
Hilbert curve through them orders the corpus, so that neighbouring documents share words. Spark
range-partitions the corpus by this place, and every partition packs its stretch of the curve from
end to end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datamill.llm.hilbert import hilbert_keys, to_grid
from datamill.llm.rolling import mix, portions, text_bytes, word_hashes

DIMENSIONS, BITS = 4, 12
CACHED_WORDS = 1_000_000  # word encodings a task keeps; more only costs encoding them again


def _curve_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in portions(whole, 1)):
        words, counts = word_hashes(batch.column(1))
        bits = mix(words)
        filled = np.flatnonzero(counts)
        begins = (np.cumsum(counts) - counts)[filled]
        vector = np.zeros((len(counts), DIMENSIONS))
        for i in range(DIMENSIONS if len(filled) else 0):  # each word adds its own random sign
            signs = ((bits >> np.uint64(i)) & np.uint64(1)).astype(np.int64) * 2 - 1
            vector[filled, i] = np.add.reduceat(signs, begins)
        place = hilbert_keys(to_grid(vector / np.sqrt(np.maximum(counts, 1))[:, None] / 2, BITS), BITS)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(place)], names=["doc_id", "text", "place"])


def _spaced(flat: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case A-Z and put a space wherever a letter or digit meets another ASCII mark.

    The tokenizer splits there anyway and ignores case, so this only makes fewer distinct words.
    Apostrophes stay, as they may begin a contraction, and so do texts that may hold special tokens.
    """
    if b"<|" in flat.tobytes():
        return flat, lengths
    kinds = _KINDS[flat]
    meets = (kinds[1:] + kinds[:-1]) == 3
    ends = np.cumsum(lengths)
    added = np.r_[0, np.cumsum(meets), 0]
    added[-1] = added[-2] if len(flat) else 0
    at = np.flatnonzero(meets) + 1
    # a space between two texts belongs to the first of them
    return np.insert(_LOWER[flat], at, 32), np.diff(np.r_[0, ends + added[ends]])


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KINDS = np.zeros(256, np.int8)  # 1: letter or digit, 2: mark, 0: neither
_KINDS[33:127] = [1 if chr(i).isalnum() else 2 for i in range(33, 127)]
_KINDS[39] = 0


class WordIds(dict):
    """Token ids of words as little-endian 32-bit integers, encoded when first asked for.

    The tokenizer drops white space, so each word is encoded on its own and only once. Words of
    Latin letters go straight to its vocabulary model: lower-cased, they are what its normalising
    and splitting steps would leave. With ``plain``, the strings of special tokens are plain text.
    """

    def __init__(self, tokenizer: str, plain: bool = False):
        super().__init__()
        self.file, self.plain = tokenizer, plain
        self.model = None

    def _load(self) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(self.file)
        self.tokenizer.encode_special_tokens = self.plain
        self.model = self.tokenizer.model
        symbols = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [c for c in map(chr, range(0x250)) if c.isalpha()]
        self.symbols = {ord(c): symbols.pre_tokenize_str(c)[0][0] for c in letters}
        self.bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]

    def __missing__(self, word: bytes) -> bytes:
        if self.model is None:
            self._load()
        if len(self) > CACHED_WORDS:
            self.clear()
        text = word.decode()
        lower = text.lower()
        if not lower.isalpha() or max(lower) >= "\u0250":
            tokens = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            tokens = [t.id for t in self.model.tokenize(lower.translate(self.symbols))]
        ids = self[word] = b"".join([self.bytes[i] for i in tokens])
        return ids


def kept_word_ids(sent: dict) -> WordIds:
    """``WordIds`` for what was broadcast: ``file`` (the tokenizer) and ``plain``.

    It is kept there, so later tasks of an executor find the words of earlier ones. What is sent holds only text, as
    executors have no copy of this package.
    """
    if "ids" not in sent:
        sent["ids"] = WordIds(sent["file"], sent["plain"])
    return sent["ids"]


def _pack(words: Broadcast, end_id: int, length: int):
    end = np.array([end_id], "<u4").tobytes()

    def pieces(held: list, sequence: int, size: int):
        """Rows of the next ``size`` tokens held, as one sequence; takes them from ``held``."""
        offset = 0
        while offset < size:
            doc, start, ids, total = held[0]
            n = min(len(ids) // 4, size - offset)
            yield doc, start, ids[: 4 * n], total, sequence, offset
            offset += n
            if 4 * n == len(ids):
                held.pop(0)
            else:
                held[0] = (doc, start + n, ids[4 * n:], total)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        word_ids = kept_word_ids(words.value).__getitem__
        sequence = TaskContext.get().partitionId() << 40
        held: list = []
        waiting = 0
        rows: list = []

        def made():
            types = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            out = pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])
            rows.clear()
            return out

        for batch in (part for whole in batches for part in portions(whole, 1)):
            flat, lengths = _spaced(*text_bytes(batch.column(1)))
            flat, ends = flat.tobytes(), np.cumsum(lengths).tolist()
            for doc, low, high in zip(batch.column(0).to_pylist(), [0, *ends], ends):
                ids = b"".join(map(word_ids, flat[low:high].split())) + end
                held.append((doc, 0, ids, len(ids) // 4))
                waiting += len(ids) // 4
                while waiting >= length:
                    rows += pieces(held, sequence, length)
                    sequence += 1
                    waiting -= length
            if rows:
                yield made()
        while waiting:  # the rest goes to sequences of a power of two each, which need no padding
            size = 1 << (waiting.bit_length() - 1)
            rows += pieces(held, sequence, size)
            sequence += 1
            waiting -= size
        if rows:
            yield made()

    return pack


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = 2, length: int = 4096) -> DataFrame:
    """Every document's tokens, followed by ``end_id``, in sequences of ``length`` tokens.

    ``tokenizer_file`` is a tokenizer that drops white space and joins no tokens across it. Documents are
    cut where a sequence is full; only the last tokens of a partition go to shorter sequences, each
    of a power of two. ``length`` must be a power of two. Returns a row per piece: ``doc_id``,
    ``start`` (the document's tokens before it), ``ids`` (binary: little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (the piece's place in its sequence).

    Null and empty texts are just ``end_id``. Equal texts lie side by side, in order of ``doc_id``; a
    null ``doc_id`` is carried through. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        words = documents.sparkSession.sparkContext.broadcast({"file": file.read(), "plain": False})
    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(_curve_places, "doc_id long, text string, place long")
            .repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
            .select("doc_id", "text")
            .mapInArrow(_pack(words, end_id, length),
                        "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"))
