"""A hidden Markov language model of a corpus, and the likelihood of its texts.

A text is its words and one end mark.  Latent states emit word classes: each of
the most frequent words is a class, the others share classes by their ending.
Within a class a word has its share of the training counts, plus a share that
all unseen words have together.  So the counts of any vocabulary enter the
likelihood exactly while the model that is broadcast has a fixed size.

Baum-Welch runs over the whole training corpus: every task adds up expected
counts for its texts, Spark sums them, and the next pass starts from the sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.llm.arrow_text import BY_SPACE, blocks, byte_view, word_hashes
from creatorlens.llm.storage import stored

STATES = 8
PASSES = 3
#: Frequent words with a class of their own, and classes of the other words.
OWN_CLASSES, ENDINGS = 4096, 1024
#: Words whose counts each task has at hand; counts of the others are joined.
HEAD_WORDS = 1 << 18
#: Documents whose words the states start from, taken by hash.
SEED_DOCUMENTS = 500
END_MARK = np.uint64(0x656E64)
_HELD_WORDS = 1 << 21
_STEP_TOKENS = 1 << 18
_PRIOR = 20.0


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, ending and text of each word, with an end mark behind each text."""
    hashes, at, starts, ends = word_hashes(data, offsets, BY_SPACE)
    ending = np.zeros(len(ends), np.uint32)
    for back in (1, 2, 3):
        letter = BY_SPACE[data[np.maximum(ends - back, 0)]] if len(ends) else np.zeros(0, np.uint8)
        ending = ending * np.uint32(0x01000193) + np.where(ends - back >= starts, letter, 0).astype(np.uint32)
    ending = (ending * np.uint32(0x9E3779B1)) >> np.uint32(22)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
    behind = at[1:]
    return np.insert(hashes, behind, END_MARK), np.insert(ending, behind, 0), np.insert(rows, behind, np.arange(len(behind)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, ...]] = []

    def merged() -> tuple[np.ndarray, ...]:
        word, ending, n = map(np.concatenate, zip(*held, strict=True))
        distinct, first, of = np.unique(word, return_index=True, return_inverse=True)
        return distinct, ending[first], np.bincount(of, n).astype(np.int64)

    def rows() -> pa.RecordBatch:
        word, ending, n = merged()
        held.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(word.view(np.int64)), pa.array(ending.astype(np.int32)), pa.array(n)], ["word", "ending", "n"]
        )

    for batch in batches:
        data, offsets = byte_view(batch.column(0))
        for first, last in blocks(offsets):
            inner = offsets[first : last + 1]
            word, ending, _ = _words(data[inner[0] : inner[-1]], inner - inner[0])
            distinct, at, n = np.unique(word, return_index=True, return_counts=True)
            held.append((distinct, ending[at], n))
            if sum(len(x[0]) for x in held) > _HELD_WORDS:
                held[:] = [merged()]
                if len(held[0][0]) > _HELD_WORDS // 2:
                    yield rows()
    if held:
        yield rows()


@dataclass(frozen=True)
class _Vocabulary:
    """Frequent words in hash order with their counts, and the classes' totals."""

    word: np.ndarray
    log_count: np.ndarray
    own_class: np.ndarray
    log_total: np.ndarray
    train_tokens: int
    distinct: int

    @property
    def classes(self) -> int:
        return 1 + OWN_CLASSES + ENDINGS


def _vocabulary(counts: DataFrame) -> _Vocabulary:
    # Counts in steps of a sixteenth power of two: from which on do they fit?
    grade = F.ceil(F.log2("n") * 16)
    least, held = 1 << 30, 0
    for row in counts.groupBy(grade.alias("grade")).agg(F.count("*").alias("words")).orderBy(F.desc("grade")).collect():
        held += row["words"]
        if held > HEAD_WORDS:
            break
        least = row["grade"]
    head = counts.filter(grade >= least).toArrow()
    word, n = head.column("word").to_numpy().view(np.uint64), head.column("n").to_numpy()
    order = np.lexsort((word, -n))
    word, n, ending = word[order], n[order], head.column("ending").to_numpy()[order]
    own = np.zeros(len(word), np.int64)
    mark = word == END_MARK
    frequent = np.flatnonzero(~mark)[:OWN_CLASSES]
    own[frequent] = 1 + np.arange(len(frequent))
    total = np.ones(ENDINGS)
    alone = mark | (own > 0)
    tokens = distinct = 0
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        total[row["ending"]] += row["n"] + row["words"]
        tokens, distinct = tokens + row["n"], distinct + row["words"]
    total -= np.bincount(ending[alone], n[alone] + 1, ENDINGS)
    order = np.argsort(word)
    own[~alone] = -1
    return _Vocabulary(word[order], np.log10(n[order] + 1.0), own[order], np.log10(total), tokens, distinct)


def _encoded(text: Column, vocabulary: _Vocabulary) -> Column:
    """What a text's words amount to, apart from the counts of rare words.

    ``classes`` is the sequence that the states emit, two bytes each.
    ``word_log`` sums the log shares of words within shared classes.
    """
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<n_tokens long, n_known long, count_log double, word_log double, classes binary, rare array<long>>")
    def encode(column: pa.Array) -> pa.Array:
        known, parts, classes, rare = shared.value, [], [], []
        data, offsets = byte_view(column)
        for first, last in blocks(offsets):
            inner, n = offsets[first : last + 1], last - first
            word, ending, row = _words(data[inner[0] : inner[-1]], inner - inner[0])
            at = np.minimum(np.searchsorted(known.word, word), max(len(known.word) - 1, 0))
            found = known.word[at] == word if len(known.word) else np.zeros(len(word), bool)
            own = np.full(len(word), -1)
            own[found] = known.own_class[at[found]]
            own[word == END_MARK] = 0
            count_log = np.zeros(len(word))
            count_log[found] = known.log_count[at[found]]
            shares = own < 0
            word_log = np.where(shares, count_log - known.log_total[ending], 0.0)
            sequence = np.where(shares, 1 + OWN_CLASSES + ending, own).astype(np.uint16)
            size = np.bincount(row, minlength=n)
            ends = np.cumsum(size)
            classes += [sequence[e - s : e].tobytes() for s, e in zip(size.tolist(), ends.tolist(), strict=True)]
            missing = ~found
            rare.append((np.bincount(row[missing], minlength=n), word[missing].view(np.int64)))
            parts.append((size, np.bincount(row[found], minlength=n), np.bincount(row, count_log, n), np.bincount(row, word_log, n)))
        columns = [pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)]
        sizes, words = map(np.concatenate, zip(*rare, strict=True))
        columns += [pa.array(classes, pa.binary()), pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(words))]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "count_log", "word_log", "classes", "rare"])

    return encode(text)


@dataclass(frozen=True)
class MarkovModel:
    """Probabilities of the first state, of the next one, and of a class (row) by state."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray


class _Sequences:
    """Class sequences side by side, longest first: one array step serves all still running."""

    def __init__(self, rows: list[bytes]):
        size = np.fromiter(map(len, rows), np.int64, len(rows)) // 2
        self.order = np.argsort(-size, kind="stable")
        self.classes = np.frombuffer(b"".join(rows[k] for k in self.order.tolist()), np.uint16)
        size = size[self.order]
        self.first = np.cumsum(size) - size
        self.running = len(size) - np.cumsum(np.bincount(size))[:-1] if len(size) else np.zeros(0, np.int64)

    def forward(self, model: MarkovModel, keep: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """Log10 likelihood by scaled forward recursion, in the order of the rows given."""
        likelihood = np.zeros(len(self.order))
        state = np.empty((0, len(model.start)))
        for t, n in enumerate(self.running.tolist()):
            at = self.first[:n] + t
            state = (state[:n] @ model.step if t else model.start) * model.emit[self.classes[at]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            likelihood[:n] += np.log10(scale)
            if keep:
                keep[0][at], keep[1][at] = state, scale
        out = np.empty_like(likelihood)
        out[self.order] = likelihood
        return out

    def expected(self, model: MarkovModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of first states, steps and emissions (Baum-Welch)."""
        states = len(model.start)
        forward, scale = np.empty((len(self.classes), states)), np.empty(len(self.classes))
        self.forward(model, (forward, scale))
        steps, backward = np.zeros((states, states)), np.ones((len(self.first), states))
        for t in range(len(self.running) - 1, 0, -1):
            n = self.running[t]
            at = self.first[:n] + t
            ahead = model.emit[self.classes[at]] * backward[:n] / scale[at][:, None]
            forward[at] *= backward[:n]
            steps += forward[at - 1].T @ ahead
            backward[:n] = ahead @ model.step.T
        forward[self.first] *= backward
        emitted = [np.bincount(self.classes, forward[:, k], len(model.emit)) for k in range(states)]
        return forward[self.first].sum(axis=0), steps * model.step, np.stack(emitted, axis=1)


def _start_model(seeds: list[bytes], classes: int, states: int) -> MarkovModel:
    """States that begin as groups of seed documents with similar words."""
    texts = np.array([np.bincount(np.frombuffer(s, np.uint16), minlength=classes) for s in seeds], float).reshape(-1, classes)
    shape = np.sqrt(texts / np.maximum(texts.sum(axis=1, keepdims=True), 1))
    chosen = [0] if len(texts) else []
    while 0 < len(chosen) < min(states, len(texts)):
        chosen.append(int((shape @ shape[chosen].T).max(axis=1).argmin()))
    centres = shape[chosen]
    for _ in range(10 if len(chosen) else 0):
        group = (shape @ centres.T).argmax(axis=1)
        centres = np.array([shape[group == k].mean(axis=0) if (group == k).any() else centres[k] for k in range(len(chosen))])
    emit = np.full((classes, states), 1.0) + texts.sum(axis=0)[:, None] * 0.1
    for k in range(len(chosen)):
        emit[:, k] += texts[group == k].sum(axis=0)
    step = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return MarkovModel(np.full(states, 1 / states), step, emit / emit.sum(axis=0))


def _next_model(encoded: DataFrame, model: MarkovModel) -> MarkovModel:
    """One Baum-Welch pass over all training texts."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    sizes = [model.start.size, model.step.size, model.emit.size]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total = shared.value, np.zeros(sum(sizes))
        for batch in batches:
            rows = sorted(batch.column(0).to_pylist(), key=len)
            while rows:
                some, tokens = [], 0
                while rows and (not some or tokens < _STEP_TOKENS):
                    some.append(rows.pop())
                    tokens += len(some[-1]) // 2
                total += np.concatenate([x.ravel() for x in _Sequences(some).expected(now)])
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["cell", "n"])

    cells = encoded.select("classes").mapInArrow(expect, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(sum(sizes))
    total[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    start, step, emit = np.split(total, np.cumsum(sizes)[:-1])
    start, step, emit = start + 1, step.reshape(model.step.shape) + 1, emit.reshape(model.emit.shape)
    overall = (emit.sum(axis=1, keepdims=True) + 1) / (emit.sum() + len(emit))
    emit = emit + _PRIOR * overall
    return MarkovModel(start / start.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def score_texts(
    docs: DataFrame, key: str = "doc_id", text: str = "text", held_out: str = "held_out", states: int = STATES, passes: int = PASSES
) -> DataFrame:
    """Log10 probability of every text under a model of those not ``held_out``.

    Returns ``key``, ``held_out``, ``n_tokens`` with the end mark, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (add-one word
    frequencies) and ``score`` (the hidden Markov model).  A null text reads as
    empty and is an end mark only; a null ``held_out`` reads as false.  Without
    training texts the model is uniform.  Repeated keys keep their rows.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    counts = stored(
        rows.filter("not held_out")
        .select("text")
        .mapInArrow(_count_words, "word long, ending int, n long")
        .groupBy("word")
        .agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))
    )
    vocabulary = _vocabulary(counts)
    encoded = stored(
        rows.select("key", "held_out", F.monotonically_increasing_id().alias("row"), _encoded(F.col("text"), vocabulary).alias("of"))
        .select("key", "held_out", "row", "of.*")
    )
    training = encoded.filter("not held_out")
    chosen = [r["row"] for r in training.select("row").orderBy(F.xxhash64("row"), "row").limit(SEED_DOCUMENTS).collect()]
    seeds = training.filter(F.col("row").isin(chosen)).orderBy("row").select(F.substring("classes", 1, 20_000).alias("c"))
    model = _start_model([bytes(r["c"]) for r in seeds.collect()], vocabulary.classes, states)
    for _ in range(passes):
        model = _next_model(training, model)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def likelihood(column: pa.Array) -> pa.Array:
        return pa.array(_Sequences(column.to_pylist()).forward(shared.value))

    rare = (
        encoded.select("row", F.explode("rare").alias("word"))
        .join(counts.select("word", "n"), "word")
        .groupBy("row")
        .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    )
    scored = encoded.select("*", likelihood("classes").alias("path_log")).drop("classes", "rare").join(rare, "row", "left")
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    per_token = float(np.log10(vocabulary.train_tokens + vocabulary.distinct + 1))
    return scored.select(
        F.col("key").alias(key),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.train_tokens).cast("long").alias("train_tokens"),
        (F.col("count_log") + rare_log - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("path_log") + F.col("word_log") + rare_log).alias("score"),
    )
