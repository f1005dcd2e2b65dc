"""Language identification by multinomial naive Bayes over hashed n-grams.

Features are runs of one, two and three characters around each letter, lower
case, with everything that is not a letter read as a word boundary.  Their
hashes index a fixed number of buckets.  Counting is spread over all labelled
documents; the log-probability matrix has one row per bucket and one column
per language and is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.storage import once

UNDETERMINED = "und"
BUCKETS = 1 << 15
#: Beyond so many labels the column is no language column: the broadcast matrix
#: and each task's counts grow with it.
MAX_LANGUAGES = 500
_PIECE = 1 << 19
_LAST_LETTER = 0x40000


@dataclass(frozen=True)
class LanguageModel:
    """``languages`` in order, and per bucket their log probabilities."""

    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Of each code point: its lower-case form if a letter, else 0."""
    table = np.zeros(_LAST_LETTER + 1, np.uint32)
    for k in range(_LAST_LETTER):
        c = chr(k)
        if c.isalpha():
            low = c.lower()
            table[k] = ord(low) if len(low) == 1 else k
    return table


def _features(texts: list[str | None], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (row of each letter, buckets of its three n-grams).

    Long texts are read in pieces with a character of context on either side.
    """
    pieces: list[tuple[int, str]] = []

    def block() -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer("".join(p for _, p in pieces).encode("utf-32-le"), np.uint32)
        rows = np.repeat([r for r, _ in pieces], [len(p) for _, p in pieces])
        c = _letters()[np.minimum(codes, _LAST_LETTER)]
        before, after = np.append(np.uint32(0), c[:-1]), np.append(c[1:], np.uint32(0))
        # The first and last character of a piece are context only.
        inner = c != 0
        ends = np.cumsum([len(p) for _, p in pieces])
        inner[ends - 1] = False
        inner[np.append(0, ends[:-1])] = False
        at = np.flatnonzero(inner)
        one = c[at] * np.uint32(0x9E3779B1)
        two = (one ^ before[at]) * np.uint32(0x85EBCA6B) + np.uint32(1)
        three = (two ^ after[at]) * np.uint32(0xC2B2AE35) + np.uint32(2)
        grams = np.stack([one, two, three])
        grams ^= grams >> np.uint32(15)
        grams *= np.uint32(0x2C1B3C6D)
        pieces.clear()
        return rows[at], grams >> np.uint32(32 - buckets.bit_length() + 1)

    held = 0
    for row, text in enumerate(texts):
        text = text or ""
        for a in range(0, len(text), _PIECE):
            left = text[a - 1] if a else "\n"
            right = text[a + _PIECE] if a + _PIECE < len(text) else "\n"
            pieces.append((row, left + text[a : a + _PIECE] + right))
            held += len(pieces[-1][1])
            if held >= _PIECE:
                yield block()
                held = 0
    if pieces:
        yield block()


def fit_language_model(
    docs: DataFrame, text: str = "text", language: str = "lang", buckets: int = BUCKETS
) -> LanguageModel:
    """Count the n-grams of every document whose language is known.

    ``buckets`` is a power of two.  Rows with null text or language are left
    out.  Without any labelled row the model knows no language.
    """
    labelled = docs.select(F.col(language).alias("lang"), F.col(text).alias("text")).dropna()
    priors = labelled.groupBy("lang").count().orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(priors) > MAX_LANGUAGES:
        raise ValueError(f"{language} has more than {MAX_LANGUAGES} values")
    names = [r["lang"] for r in priors]
    index = {name: k for k, name in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(names) * buckets, np.int64)
        for batch in batches:
            of = np.array([index[x] for x in batch.column("lang").to_pylist()], np.int64)
            for rows, grams in _features(batch.column("text").to_pylist(), buckets):
                for gram in grams:
                    seen += np.bincount(of[rows] * buckets + gram, minlength=len(seen))
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["cell", "n"])

    counts = np.zeros(len(names) * buckets)
    if names:
        cells = labelled.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    counts = counts.reshape(len(names), buckets) + 0.5
    log_prob = np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)
    share = np.array([r["count"] for r in priors], float)
    return LanguageModel(names, np.log(share / max(share.sum(), 1)), np.ascontiguousarray(log_prob))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and its posterior probability ``score``.

    Text that is null or has no letters, or any text under a model without
    languages, is ``und`` with score 0.  Ties go to the first language by name.
    """
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(column: pa.Array) -> pa.Array:
        known = shared.value
        names, buckets = known.languages, len(known.log_prob)
        total = np.zeros((len(column), max(len(names), 1)))
        letters = np.zeros(len(column), np.int64)
        for rows, grams in _features(column.to_pylist(), buckets):
            letters += np.bincount(rows, minlength=len(column))
            for k in range(len(names)):
                of = known.log_prob[:, k]
                total[:, k] += np.bincount(rows, of[grams].sum(axis=0), len(column))
        found = (letters > 0) & bool(names)
        total += known.log_prior if names else 0
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        lang = [names[b] if f else UNDETERMINED for b, f in zip(best.tolist(), found.tolist(), strict=True)]
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(np.where(found, score, 0.0))], ["lang", "score"])

    return once(predict)(text)


def has_letters(text: Column) -> Column:
    """Whether there is a letter; not so for null."""

    @F.arrow_udf("boolean")
    def find(column: pa.Array) -> pa.Array:
        return pa.array((any(map(str.isalpha, x.as_py() or "")) for x in column), pa.bool_())

    return find(text)
