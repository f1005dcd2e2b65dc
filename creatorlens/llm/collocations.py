r"""Phrases whose words belong together, mined exactly by Toivonen's method.

A sample proposes the phrases that are probably frequent.  All texts are then
searched for these and their negative border: the phrases of which every shorter
part was proposed.  A frequent phrase that the sample missed lies on the border,
so it is found, and what only it makes possible is counted in a further pass, until
nothing frequent is missing.  The sample decides how much work there is, never the
result.

A phrase is counted as its last word and the id of what precedes it.  That is itself
a frequent phrase or word, so only frequent phrases are spelt out, once each.

Texts are lower-cased (``A-Z``) and split into pieces at ``. , ; : ! ?`` and line
ends; a phrase never crosses pieces.  Words are what spaces and tabs separate.  A
text counts for its language; a missing one is ``und``.  Null texts have no words.
Words, with their language, and beginnings of phrases are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.llm.arrow_text import byte_view, mix, word_hashes, word_table
from creatorlens.llm.bitmap import bitmap_of, is_member
from creatorlens.llm.storage import stored

UNKNOWN = "und"
LONGEST = 4
PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
_WORDS = word_table(PIECE_ENDS + b"\x20\x09")
_LOWER = word_table(b"\0")
_ENDS = np.isin(np.arange(256), np.frombuffer(PIECE_ENDS, np.uint8))
#: Share of the texts in the sample, and how often a phrase must occur there.
SAMPLE_SHARE, SAMPLE_COUNT = 0.125, 2
#: Bytes that a task reads at once, and phrases that it gathers before it adds up equal ones.
_BLOCK, _GATHERED = 1 << 18, 1 << 18
#: Counted phrases that a task hands to Spark at once.
_SENT = 1 << 16
_KEYS = ["size", "begin", "last"]


def _cuts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about a block that end where a piece or a text does."""
    at, n = 0, len(data)
    while at < n:
        end = min(at + _BLOCK, n)
        while end < n:
            row = int(offsets[np.searchsorted(offsets, end, "right") - 1])
            ends = np.flatnonzero(_ENDS[data[max(at, end - 4096) : end]])
            found = max(row, max(at, end - 4096) + int(ends[-1]) + 1 if len(ends) else at)
            if found > at:
                end = found
                break
            end = min(end + 4096, n)
        yield at, end
        at = end


def _words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Ids of words by block, the piece of each, its row, its span and the block's bytes."""
    data, offsets = byte_view(batch.column("text"))
    languages = batch.column("lang").to_pylist()
    seeds = {x: np.uint64(xxhash.xxh3_64_intdigest(x.encode()) | 1) for x in set(languages)}
    seed = np.array([seeds[x] for x in languages], np.uint64)
    for a, b in _cuts(data, offsets):
        block = data[a:b]
        lo, hi = np.searchsorted(offsets, (a, b), "right")
        inside = np.concatenate([[0], offsets[lo:hi] - a, [b - a]])
        hashes, _, starts, ends = word_hashes(block, np.unique(inside), _WORDS)
        row = np.searchsorted(offsets, starts + a, "right") - 1
        piece = np.searchsorted(np.flatnonzero(_ENDS[block]), starts) + row
        yield mix(hashes * seed[row]), piece, row, starts, ends, block


def _spelt(block: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The lower-cased words at the given places of a block."""
    offsets = np.append(0, np.cumsum(ends - starts))
    places = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    data = _LOWER[block[places]]
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []

    def added_up() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        ids, n = rows.column("w0").to_numpy(), rows.column("n").to_numpy()
        _, first, inverse = np.unique(ids, return_index=True, return_inverse=True)
        out = rows.take(pa.array(first))
        sums = np.bincount(inverse, n, len(first)).astype(np.int64)
        return out.set_column(3, "n", pa.array(sums)).combine_chunks().to_batches()[0]

    for batch in batches:
        for ids, _, row, starts, ends, block in _words(batch):
            if not len(ids):
                continue
            distinct, first, counts = np.unique(ids, return_index=True, return_counts=True)
            columns = [
                pa.array(distinct.view(np.int64)),
                batch.column("lang").take(pa.array(row[first])),
                _spelt(block, starts[first], ends[first]),
                pa.array(counts),
            ]
            held.append(pa.RecordBatch.from_arrays(columns, ["w0", "lang", "word", "n"]))
            if sum(len(b) for b in held) > _GATHERED:
                yield added_up()
                held.clear()
    if held:
        yield added_up()


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in each language, with its id."""
    found = texts.mapInArrow(_count_words, "w0 long, lang string, word binary, n long")
    return found.groupBy("w0", "lang", "word").agg(F.sum("n").alias("n"))


def _chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Ids of phrases that are each one word longer than those on the left."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def _eligible(ids: np.ndarray, piece: np.ndarray, words: np.ndarray, known: np.ndarray, longest: int):
    """For each length from 2, by first word: ids of all but the last word and of the phrase, and
    where all shorter parts are known."""
    phrase, part = ids, is_member(words, ids)
    for k in range(2, longest + 1):
        n = max(len(ids) - k + 1, 0)
        begin = phrase[:n]
        phrase = _chain(begin, ids[k - 1 :])
        counted = part[:n] & part[1 : n + 1] & (piece[:n] == piece[k - 1 :])
        yield k, begin, phrase, counted
        part = counted & is_member(known, phrase)


@dataclass(frozen=True)
class Proposal:
    """Which phrases a pass counts, as bitmaps that all tasks hold.

    Those of ``words`` whose shorter parts are all ``known``, but not the ones of
    which that was so ``before``.
    """

    longest: int
    words: Broadcast
    known: Broadcast
    before: Broadcast | None = None

    def found(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Of the counted phrases in each block: length, ids of beginning and last word, own ids."""
        for batch in batches:
            for ids, piece, *_ in _words(batch):
                done = self.before and _eligible(ids, piece, self.words.value, self.before.value, self.longest)
                for k, begin, phrase, counted in _eligible(ids, piece, self.words.value, self.known.value, self.longest):
                    at = np.flatnonzero(counted & ~next(done)[3] if done else counted)
                    yield k, begin[at], ids[at + k - 1], phrase[at]


def bound_counts(texts: DataFrame, proposal: Proposal) -> DataFrame:
    """How often each phrase id occurs; never less than any phrase with that id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def added_up() -> pa.RecordBatch:
            distinct, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(counts)], ["phrase", "n"])

        for *_, phrase in proposal.found(batches):
            held.append(phrase)
            if sum(map(len, held)) > 4 * _GATHERED:
                yield added_up()
        if held:
            yield added_up()

    return texts.mapInArrow(count, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))


def _added_up(found: Iterator[np.ndarray], gathered: int = _GATHERED) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct rows and how often each occurs, told apart by all columns and sorted by the last.

    Counts are carried on from one block to the next and only handed out early
    when the distinct rows become too many to hold.
    """
    held: list[tuple[np.ndarray, np.ndarray]] = []
    fresh = 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        rows, n = (np.concatenate(part) for part in zip(*held, strict=True))
        held.clear()
        order = np.argsort(rows[:, -1])
        rows = rows[order]
        first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1)))
        return rows[first], np.add.reduceat(n[order], first)

    for rows in found:
        if not len(rows):
            continue
        held.append((rows, np.ones(len(rows), np.int64)))
        fresh += len(rows)
        if fresh > gathered:
            held.append(merged())
            fresh = 0
            if len(held[0][0]) > 2 * gathered:
                yield held.pop()
    if held:
        yield merged()


def count_phrases(texts: DataFrame, proposal: Proposal) -> DataFrame:
    """Exact occurrences of the proposed phrases.

    A phrase is given by its ``size`` in words, the id of what it begins with and its last word's.
    """

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for k, begin, last, phrase in proposal.found(batches):
            yield np.stack([np.full(len(phrase), k, np.uint64), begin, last, phrase], axis=1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, n in _added_up(occurrences(batches)):
            for k in range(0, len(n), _SENT):
                columns = [pa.array(rows[k : k + _SENT, c].view(np.int64)) for c in range(len(_KEYS))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(n[k : k + _SENT])], [*_KEYS, "n"])

    found = texts.mapInArrow(count, ", ".join(f"{c} long" for c in [*_KEYS, "n"]))
    return found.groupBy(*_KEYS).agg(F.sum("n").alias("n"))


def _phrase_ids(phrases: DataFrame) -> DataFrame:
    """Adds the id of each phrase, as tasks compute it."""

    @F.arrow_udf("long")
    def chained(begin: pa.Array, last: pa.Array) -> pa.Array:
        return pa.array(_chain(begin.to_numpy().view(np.uint64), last.to_numpy().view(np.uint64)).view(np.int64))

    return phrases.withColumn("phrase", chained("begin", "last"))


def _spelt_out(phrases: DataFrame, longest: int) -> DataFrame:
    """The word ids ``p`` of each phrase, and ``n``; beginnings of phrases are phrases too."""
    shorter = phrases.filter("size = 2").select("phrase", F.array("begin", "last").alias("p"), "n")
    found = [shorter]
    for k in range(3, longest + 1):
        begins = shorter.select(F.col("phrase").alias("begin"), F.col("p").alias("first"))
        longer = phrases.filter(F.col("size") == k).join(begins, "begin")
        shorter = longer.select("phrase", F.concat("first", F.array("last")).alias("p"), "n")
        found.append(shorter)
    return reduce(DataFrame.union, found).select("p", "n")


def frequent_phrases(texts: DataFrame, words: DataFrame, least: int, longest: int, share: float) -> DataFrame:
    """All phrases of 2 to ``longest`` words that occur at least ``least`` times, counted exactly.

    Returns their word ids ``p`` and count ``n``.
    """
    share_with = texts.sparkSession.sparkContext.broadcast
    frequent = share_with(bitmap_of(words, "w0"))
    everything = share_with(np.full(1, np.iinfo(np.uint64).max, np.uint64))
    sampled = bound_counts(texts.sample(share, seed=7), Proposal(longest - 1, frequent, everything))
    proposed = bitmap_of(sampled.filter(F.col("n") >= SAMPLE_COUNT), "phrase")
    proposal, found = Proposal(longest, frequent, share_with(proposed)), []
    while True:
        counted = count_phrases(texts, proposal).filter(F.col("n") >= least)
        found.append(stored(_phrase_ids(counted)))
        # Frequent phrases that were not proposed; what contains them is not counted yet.
        extendable = found[-1].filter(F.col("size") < longest)
        border = bitmap_of(extendable, "phrase") & ~proposed
        if not border.any():
            return stored(_spelt_out(reduce(DataFrame.unionByName, found), longest))
        proposed |= border
        proposal = Proposal(longest, frequent, share_with(proposed), before=proposal.known)


def collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    least: int = 30,
    longest: int = LONGEST,
    top: int = 2000,
    sample_share: float = SAMPLE_SHARE,
) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    A phrase of 2 to ``longest`` words that occurs ``a`` times, at least ``least``,
    is cut where that tells most against it: the score is the lowest of
    ``2000000 * a / (l + r)``, rounded down, with ``l`` and ``r`` the occurrences of
    both sides.  Phrases that mostly, four times in five, occur within one longer
    phrase are left out.  Equal scores are ranked by ``a``, then by the phrase's bytes.
    Returns lang, rank, phrase, a, l, r, n (words of the language) and score; a table
    without words gives no rows.
    """
    if not 2 <= longest <= LONGEST:
        raise ValueError(f"phrases have 2 to {LONGEST} words")
    texts = docs.select(
        F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang")
    )
    counted = stored(count_words(texts))
    total = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    words = counted.filter(F.col("n") >= least)
    phrases = frequent_phrases(texts, words, least, longest, sample_share)
    several = phrases.withColumnRenamed("n", "a")
    known = several.unionByName(words.select(F.array("w0").alias("p"), F.col("n").alias("a")))

    # A phrase within a longer one is also within one of just a word more, at least as often.
    size = F.size("p")
    wider = several.filter(size > 2).select(
        F.explode(F.array(F.expr("slice(p, 1, size(p) - 1)"), F.expr("slice(p, 2, size(p) - 1)"))).alias("p"), "a"
    )
    wider = wider.groupBy("p").agg(F.max("a").alias("within"))
    own = several.join(wider, "p", "left").filter("within IS NULL OR 5 * within < 4 * a")

    cuts = own.select("p", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).selectExpr(
        "*", "slice(p, 1, cut) AS first", "slice(p, cut + 1, size(p)) AS rest"
    )
    for side, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select(F.col("p").alias(side), F.col("a").alias(count)), side)
    exact = F.expr("CAST(2000000 * CAST(a AS DECIMAL(20,0)) DIV (CAST(l AS DECIMAL(20,0)) + r) AS BIGINT)")
    scored = (
        cuts.groupBy("p", "a")
        .agg(F.min(F.struct(exact.alias("score"), "cut", "l", "r")).alias("lowest"))
        .select("p", "a", "lowest.l", "lowest.r", "lowest.score")
    )

    # Only phrases that can rank need their words.
    best = [F.desc("score"), F.desc("a")]
    language = scored.join(words.select(F.col("w0"), "lang"), F.col("p")[0] == F.col("w0")).drop("w0")
    close = language.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*best))).filter(F.col("rank") <= top)
    spelt = (
        close.select("*", F.posexplode("p").alias("at", "w0"))
        .join(words.select("w0", F.col("word").cast("string").alias("word")), "w0")
        .groupBy("lang", "p", "a", "l", "r", "score")
        .agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "word"))).getField("word"), " ").alias("phrase"))
    )
    ranked = spelt.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase")))
    return (
        ranked.filter(F.col("rank") <= top)
        .join(total, "lang")
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
    )
