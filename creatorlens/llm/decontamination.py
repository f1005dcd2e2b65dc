"""Passages that training documents share with benchmark items.

Every shard of documents gets a suffix array over its words, and each test
suffix of the benchmark is binary-searched in it.  Neighbouring hits join into
the longest verbatim matches, which say where in the document and in the item
they lie.  The array leaves out suffixes whose first words start no test
suffix; they could not match.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.arrow_text import BY_SYMBOL, blocks, byte_view, fold, word_hashes
from creatorlens.llm.storage import stored

WINDOW_WORDS = 13
SHARD_BYTES = 1 << 22
#: Benchmark text that one pass broadcasts; a larger benchmark takes more passes.
PASS_BYTES = 16 << 20
_LEADING = 3
_GATE_BITS = 20
_MATCH = "item_id string, doc_word int, item_word int, n_words int"


@dataclass(frozen=True)
class _TestSuffixes:
    """Distinct windows of the items in sorted order, with the places they come from."""

    width: int
    low: np.ndarray
    high: np.ndarray
    first_place: np.ndarray
    item: np.ndarray
    word: np.ndarray
    size: np.ndarray
    gates: dict[int, np.ndarray]
    names: list[str]


def _suffix_keys(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int, fill: int = 0) -> np.ndarray:
    """The ``width`` words from each start as one sortable string, filled up after ``ends``."""
    at = starts[:, None] + np.arange(width)
    words = hashes[np.minimum(at, max(len(hashes) - 1, 0))]
    words[at >= ends[:, None]] = np.uint64(fill)
    return np.ascontiguousarray(words).view(f"S{8 * width}").ravel()


def _test_suffixes(names: list[str], texts: pa.Array, width: int) -> _TestSuffixes:
    hashes, at, _, _ = word_hashes(*byte_view(texts), BY_SYMBOL)
    count = np.diff(at)
    windows = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    item = np.repeat(np.arange(len(names)), windows)
    word = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = at[item] + word
    size = np.minimum(count[item], width)
    low = _suffix_keys(hashes, start, start + size, width)
    high = _suffix_keys(hashes, start, start + size, width, fill=(1 << 64) - 1)
    # A window that an item repeats is looked for once, at its first place.
    distinct, rank = np.unique(low, return_inverse=True)
    order = np.lexsort((word, item, rank))
    new = np.ones(len(order), bool)
    new[1:] = (rank[order][1:] != rank[order][:-1]) | (item[order][1:] != item[order][:-1])
    order = order[new]
    first_place = np.searchsorted(rank[order], np.arange(len(distinct) + 1))
    gates = {}
    for lead in np.unique(np.minimum(size, _LEADING)).tolist():
        gates[lead] = np.zeros(1 << _GATE_BITS, bool)
        begins = start[np.minimum(size, _LEADING) == lead]
        gates[lead][fold(hashes, lead)[begins] >> np.uint64(64 - _GATE_BITS)] = True
    kept = order[first_place[:-1]]
    return _TestSuffixes(width, distinct, high[kept], first_place, item[order], word[order], size[order], gates, names)


def _shard_matches(hashes: np.ndarray, at: np.ndarray, test: _TestSuffixes) -> tuple[np.ndarray, ...]:
    """Document, item, first words in both and length of each longest match in a shard."""
    held = np.zeros(len(hashes), bool)
    for lead, gate in test.gates.items():
        leading = fold(hashes, lead)
        held[: len(leading)] |= gate[leading >> np.uint64(64 - _GATE_BITS)]
    starts = np.flatnonzero(held)
    doc = np.searchsorted(at, starts, "right") - 1
    keys = _suffix_keys(hashes, starts, at[doc + 1], test.width)
    order = np.argsort(keys, kind="stable")
    suffixes, keys, doc = starts[order], keys[order], doc[order]
    low, high = np.searchsorted(keys, test.low, "left"), np.searchsorted(keys, test.high, "right")
    places = np.diff(test.first_place)
    hits = np.maximum(high - low, 0) * places
    window = np.repeat(np.arange(len(hits)), hits)
    nth = np.arange(len(window)) - np.repeat(np.cumsum(hits) - hits, hits)
    found, place = low[window] + nth // places[window], test.first_place[window] + nth % places[window]
    doc, item, here, there = doc[found], test.item[place], suffixes[found], test.word[place]
    order = np.lexsort((here, here - there, item, doc))
    doc, item, here, there, size = doc[order], item[order], here[order], there[order], test.size[place][order]
    new = np.ones(len(doc), bool)
    new[1:] = (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(here) != 1) | (np.diff(there) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1 if len(doc) else first
    return doc[first], item[first], here[first] - at[doc[first]], there[first], here[last] - here[first] + size[last]


def _matches(text: Column, test: _TestSuffixes) -> Column:
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(test)

    @F.arrow_udf(f"struct<n_words long, matches array<struct<{_MATCH}>>>")
    def search(column: pa.Array) -> pa.Array:
        test = shared.value
        data, offsets = byte_view(column)
        counts, found = [np.zeros(0, np.int64)], []
        for first, last in blocks(offsets, SHARD_BYTES):
            inner = offsets[first : last + 1] - offsets[first]
            hashes, at, _, _ = word_hashes(data[offsets[first] : offsets[last]], inner, BY_SYMBOL)
            counts.append(np.diff(at))
            doc, *rest = _shard_matches(hashes, at, test)
            found.append((doc + first, *rest))
        doc, item, here, there, size = map(np.concatenate, zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 5
        ends = np.searchsorted(doc, np.arange(len(column) + 1))
        columns = [pa.array([test.names[k] for k in item.tolist()], pa.string())]
        columns += [pa.array(x.astype(np.int32)) for x in (here, there, size)]
        rows = pa.StructArray.from_arrays(columns, ["item_id", "doc_word", "item_word", "n_words"])
        lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), rows)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), lists], ["n_words", "matches"])

    return search(text)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Add ``n_words`` and ``matches`` to every document.

    A match is at least ``window_words`` long, or a whole item that is shorter.
    Words are runs of letters, digits and non-ASCII characters, ``A-Z`` in lower
    case.  Null texts have no words; a null item id reads as empty and items of
    one id count as one in ``contamination``.  Columns of ``docs`` that have the
    output's names are replaced.
    """
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + total // PASS_BYTES
    out = docs.drop("n_words", "matches").withColumn("matches", F.array().cast(f"array<struct<{_MATCH}>>"))
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).toArrow()
        test = _test_suffixes(part.column("id").to_pylist(), part.column("text"), window_words)
        found = out.withColumn("__found", _matches(F.col(text), test))
        out = found.withColumns({"n_words": F.col("__found.n_words"), "matches": F.concat("matches", "__found.matches")})
        out = out.drop("__found") if k == passes - 1 else stored(out.drop("__found"))
    return out


def contamination(matched: DataFrame, one_in: int = 20) -> DataFrame:
    """Add what the matches amount to.

    ``n_hit`` counts the document's words inside any match and ``items`` lists
    the matched items.  A document is ``contaminated`` if at least one in
    ``one_in`` of its words is hit.
    """
    inside = F.transform("matches", lambda m: F.sequence(m.doc_word, m.doc_word + m.n_words - 1))
    hit = F.size(F.array_distinct(F.flatten(inside))).cast("long")
    return matched.withColumns(
        {"n_hit": hit, "items": F.array_sort(F.array_distinct(F.col("matches.item_id")))}
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))
