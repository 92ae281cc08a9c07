"""Identify languages with interpolated Kneser-Ney character models.

One model per language is counted from a bounded sample of labelled texts. All models share sorted
arrays of hashed character sequences, one per order, each row holding the log probabilities in every
language. A text gets the language with the lowest cross-entropy per character, unless even that is
far above what labelled texts of the language show.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from datamill.llm.rolling import mix

ORDER = 4  # characters, each packed into 16 bits
DISCOUNT = 0.75
PIECE = 1 << 17  # characters handled at once; bounds a task's memory
_MASKS = [np.uint64((1 << (16 * k)) - 1) for k in range(ORDER + 1)]
_16 = np.uint64(16)


def _folding() -> np.ndarray:
    """Lower-case letter of every character; 32 for what is no letter, U+FFFD beyond 16 bits."""
    fold = np.full(0x110000, 32, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = ord(c.lower()[0])
            fold[i] = low if low < 0x10000 else 0xFFFD
    return fold


def _sequences(texts: list[str], fold: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each character with the three before it, as packed keys; its text; each text's letters.

    Runs of other characters count as one space. Every text begins after spaces, whatever text stands before it.
    """
    codes = fold[np.frombuffer(("\n" + "\n".join(texts)).encode("utf-32-le", "replace"), np.uint32)]
    text = np.repeat(np.arange(len(texts)), np.array([len(t) + 1 for t in texts], np.int64))
    space = codes == 32
    keep = ~space
    keep[1:] |= ~space[:-1]
    keep[np.flatnonzero(np.diff(text, prepend=-1))] = True
    letters = np.bincount(text[~space], minlength=len(texts))
    codes, text = codes[keep].astype(np.uint64), text[keep]
    keys = codes.copy()
    for back in range(1, ORDER):
        before = np.full(len(codes), 32, np.uint64)
        same = text[back:] == text[:-back]
        before[back:][same] = codes[:-back][same]
        keys |= before << np.uint64(16 * back)
    inner = np.r_[False, text[1:] == text[:-1]] if len(text) else np.zeros(0, bool)  # not the opening space
    return keys[inner], text[inner], letters


def _pieces(texts: pa.Array) -> Iterator[tuple[list[int], list[str]]]:
    """Runs of about ``PIECE`` characters, with the row of each text; longer texts are cut, each piece a text to the models."""
    rows: list[int] = []
    group: list[str] = []
    held = 0
    for row, text in enumerate(texts):
        text = text.as_py() or ""
        for start in range(0, len(text), PIECE):
            piece = text[start: start + PIECE]
            if held + len(piece) > PIECE:
                yield rows, group
                rows, group, held = [], [], 0
            rows.append(row)
            group.append(piece)
            held += len(piece)
    if group:
        yield rows, group


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fold = _folding()
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in dict.fromkeys(langs.tolist()):
            for _, texts in _pieces(batch.column(1).filter(pa.array(langs == lang))):
                keys, count = np.unique(_sequences(texts, fold)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(count)],
                    names=["lang", "key", "n"])


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of hashed ``keys`` in a sorted hash array, and whether they are there."""
    hashes = mix(keys)
    at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return at, table[at] == hashes


@dataclass
class LanguageModels:
    """Log probabilities of character sequences in each language, in sorted hash arrays.

    ``seen[k]`` holds the sequences of k + 1 characters and ``log_seen[k]`` their last character's
    log probability after the others; ``before[k]`` and ``log_before[k]`` hold contexts and the log
    weight with which an unseen continuation falls back to the shorter sequence.
    """

    languages: list[str]
    seen: list[np.ndarray]
    log_seen: list[np.ndarray]
    before: list[np.ndarray]
    log_before: list[np.ndarray]

    @classmethod
    def from_counts(cls, languages: list[str], lang: np.ndarray, key: np.ndarray, n: np.ndarray) -> LanguageModels:
        """Interpolated Kneser-Ney estimates from counts of full-length sequences."""
        parts = []  # by language, then order: sequences, discounted share, contexts, fall-back weight
        for i in range(len(languages)):
            keys, counts = key[lang == i], n[lang == i].astype(float)
            orders = []
            for order in range(ORDER, 0, -1):
                context, which = np.unique(keys >> _16, return_inverse=True)
                total = np.bincount(which, counts)
                fall = DISCOUNT * np.bincount(which) / total
                orders.append((keys, (counts - DISCOUNT) / total[which], context, fall))
                # shorter sequences count the different characters they follow
                keys, counts = np.unique(keys & _MASKS[order - 1], return_counts=True)
            parts.append(orders[::-1])
        letters = max(2, len(np.unique(key & _MASKS[1])))
        model = cls(languages, [], [], [], [])
        for order in range(1, ORDER + 1):
            union = np.unique(np.concatenate([p[order - 1][0] for p in parts]))
            contexts = np.unique(np.concatenate([p[order - 1][2] for p in parts]))
            weights = np.zeros((len(contexts), len(parts)), np.float32)
            share = np.zeros((len(union), len(parts)))
            for i, orders in enumerate(parts):
                keys, own, context, fall = orders[order - 1]
                weights[np.searchsorted(contexts, context), i] = np.log(fall)
                share[np.searchsorted(union, keys), i] = own
            lower = (np.full(share.shape, -np.log(letters)) if order == 1
                     else model.log_probabilities(union & _MASKS[order - 1], order - 1))
            share += np.exp(weights[np.searchsorted(contexts, union >> _16)] + lower)
            for table, values, out, logs in ((union, np.log(share), model.seen, model.log_seen),
                                             (contexts, weights, model.before, model.log_before)):
                hashes = mix(table)
                by_hash = np.argsort(hashes)
                out.append(hashes[by_hash])
                logs.append(values[by_hash].astype(np.float32))
        return model

    def log_probabilities(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of the last of ``order`` characters, in each language."""
        at, found = _find(self.seen[order - 1], keys)
        out = self.log_seen[order - 1][at]
        missing = np.flatnonzero(~found)
        if len(missing):
            keys = keys[missing]
            context, known = _find(self.before[order - 1], keys >> _16)
            fall = np.where(known[:, None], self.log_before[order - 1][context], 0)
            out[missing] = fall + (self.log_probabilities(keys & _MASKS[order - 1], order - 1) if order > 1
                                   else -np.log(max(2, len(self.seen[0]))))
        return out

    def entropies(self, texts: pa.Array, fold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text in each language, and the letters of each text."""
        total, characters, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for rows, pieces in _pieces(texts):
            keys, piece, some = _sequences(pieces, fold)
            np.add.at(letters, rows, some)
            if len(keys):
                np.add.at(characters, rows, np.bincount(piece, minlength=len(pieces)))
                starts = np.flatnonzero(np.diff(piece, prepend=-1))
                nats = -np.add.reduceat(self.log_probabilities(keys), starts, axis=0, dtype=float)
                np.add.at(total, np.array(rows)[piece[starts]], nats)
        return total / np.maximum(characters, 1)[:, None], letters


def _identify(model: LanguageModels, limits: dict[str, float]):
    """Arrow function from texts to language, nats per character, confidence and rejection."""
    shape = pa.struct([("lang", pa.string()), ("nats", pa.float64()), ("score", pa.float64()), ("rejected", pa.bool_())])
    folding: list[np.ndarray] = []

    def identify(texts: pa.Array) -> pa.Array:
        if not folding:
            folding.append(_folding())
        out = [("und", None, 0.0, True)] * len(texts)
        if model.languages and len(texts):
            nats, letters = model.entropies(texts, folding[0])
            best = nats.argmin(axis=1)
            least = nats[np.arange(len(texts)), best]
            # odds of the languages given as many characters as there are, up to a short sentence
            score = 1 / np.exp((least[:, None] - nats) * np.minimum(letters, 40)[:, None]).sum(axis=1)
            for row in np.flatnonzero(letters).tolist():
                lang, n = model.languages[best[row]], float(least[row])
                out[row] = lang, n, float(score[row]), n > limits.get(lang, np.inf)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), shape)], fields=list(shape)
                                          ) if out else pa.array([], shape)

    return identify


_RESULT = "lang string, nats double, score double, rejected boolean"


def fit_language_models(labelled: DataFrame, sample: int = 2000, sequences: int = 500_000,
                        tolerance: float = 0.5) -> tuple[LanguageModels, dict[str, float]]:
    """Models of the languages in ``labelled`` (``text``, ``lang``), and each one's rejection limit.

    At most ``sample`` different whole texts per language are counted, chosen by their hash, and at most the
    ``sequences`` most frequent character sequences per language are kept; these bound the model,
    whatever the size of the table. The limit lies the share ``tolerance`` of the way from the sample's
    mean cross-entropy to that of letters drawn at random. Rows with a null or empty text or a null language are left out.
    """
    first = Window.partitionBy("lang").orderBy("by_chance", "text")
    usable = labelled.where("lang is not null and text is not null and text != ''").select("lang", "text")
    # one row per language; copies don't count, as they leave the sample later
    sizes = F.broadcast(usable.groupBy("lang").agg(F.approx_count_distinct("text").alias("different")))
    # only some thousand texts of a language, however large, are sorted in one task: four times the sample and
    # some more, so that neither chance nor the error of the estimate leaves fewer texts than the sample takes
    texts = (usable.withColumn("by_chance", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53).join(sizes, "lang")
             .where(F.col("by_chance") * F.col("different") < 4 * sample + 50).select("lang", "text", "by_chance").distinct()
             .withColumn("place", F.row_number().over(first)).where(F.col("place") <= sample).select("lang", "text"))
    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "key")
    counts = (texts.mapInArrow(_count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))
              .withColumn("place", F.row_number().over(frequent)).where(F.col("place") <= sequences)
              .select("lang", "key", "n").toArrow())
    names = sorted(set(counts["lang"].to_pylist()))
    if not names:
        return LanguageModels([], [], [], [], []), {}
    lang = np.searchsorted(np.array(names), np.array(counts["lang"].to_pylist()))
    model = LanguageModels.from_counts(names, lang, counts["key"].to_numpy().view(np.uint64), counts["n"].to_numpy())
    found = F.arrow_udf(_identify(model, {}), _RESULT)
    usual = (texts.select("lang", found("text").alias("found")).where("found.lang = lang").groupBy("lang")
             .agg(F.avg("found.nats").alias("nats")).collect())
    chance = float(np.log(max(2, len(model.seen[0]))))
    return model, {r["lang"]: r["nats"] + tolerance * max(chance - r["nats"], 1.0) for r in usual}


def identify_languages(documents: DataFrame, labelled: DataFrame, **bounds) -> DataFrame:
    """All columns of ``documents`` and ``language``: what models fitted on ``labelled`` find in ``text``.

    ``language`` is a struct of ``lang``, ``nats`` (cross-entropy per character), ``score`` (0 to 1) and
    ``rejected``. Only ``text`` is looked at, whole. Null texts and texts without a letter are ``und`` and
    rejected; so is every text if no row is labelled. An existing column ``language`` is replaced.
    ``bounds`` go to ``fit_language_models``.
    """
    model, limits = fit_language_models(labelled, **bounds)
    return documents.withColumn("language", F.arrow_udf(_identify(model, limits), _RESULT)("text"))
