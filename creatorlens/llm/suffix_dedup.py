"""Passages that occur more than once, found by sorting suffixes.

Every string of ``window`` bytes contains the smallest hash of its short
substrings, at the same place wherever the string occurs.  Only suffixes that
start at such places are needed, about one in eighty, and of these only those
whose leading bytes are repeated; a bitmap tells all tasks which may be.  What
stands around each is its surroundings: enough bytes on both sides for all windows
that chose it.

Where two surroundings are equal, all their windows are repeated.  The others
with the same leading bytes are range-partitioned by sampled splitters, sorted,
and compared with their neighbours, which tells exactly which windows repeat.
Leading bytes with very many surroundings would fill one task; the windows
around these are counted by their hashes, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.arrow_text import BLOCK_BYTES, RunHashes, blocks, byte_codes, byte_view, mix
from creatorlens.llm.bitmap import bitmap_of, is_member
from creatorlens.llm.storage import stored

WINDOW_BYTES = 200
LEADING_BYTES = 40
#: Tables with up to so many places or spans are sent to all tasks; larger ones are
#: joined by a shuffle.
BROADCAST_ITEMS = 1 << 20
#: Leading bytes with more surroundings than this are compared by window hashes.
CROWDED = 1 << 15
_SORTED_TOGETHER = 1 << 15
_PLACE_BITS = np.uint64((1 << 22) - 1)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, ~np.uint64(0))
    padded[: len(values)] = values
    table = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(table, axis=1).ravel()
    from_right = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[:n], from_left[width - 1 : width - 1 + n])


def _chosen(data: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Chosen places in texts that end at ``bounds[1:]``, with hashes of what is there.

    Returns the place, its text, and the hashes of its leading bytes and of its
    surroundings.
    """
    width = window - LEADING_BYTES + 1
    if len(data) < window:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    runs = RunHashes(byte_codes()[data])
    at = np.arange(len(data) - LEADING_BYTES + 1)
    ranked = runs.of(at, at + LEADING_BYTES)
    # Equal strings rank by their place, so the first of them is chosen.
    place = _least((ranked & ~_PLACE_BITS) | at.astype(np.uint64), width) & _PLACE_BITS
    inside = np.ones(len(place), bool)
    for end in bounds[1:].tolist():
        inside[max(end - window + 1, 0) : end] = False
    place = np.unique(place[inside]).astype(np.int64)
    text = np.searchsorted(bounds, place, "right") - 1
    left = np.minimum(place - bounds[text], width - 1)
    right = np.minimum(bounds[text + 1] - place, window)
    around = runs.of(place - left, place + right) ^ mix((left * 1000 + right).astype(np.uint64))
    return place, text, ranked[place].view(np.int64), around.view(np.int64)


def _places(column: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Row, place there, and hashes of leading bytes and surroundings of all chosen places."""
    data, offsets = byte_view(column)
    found = []
    for first, last in blocks(offsets):
        begin, end = int(offsets[first]), int(offsets[last])
        # A text longer than a block is read in parts that overlap by what a place needs.
        for a in range(begin, max(end, begin + 1), BLOCK_BYTES):
            low, high = max(a - 2 * window, begin), min(a + BLOCK_BYTES + 2 * window, end)
            bounds = offsets[first : last + 1] if end - begin <= BLOCK_BYTES else np.array([low, high])
            low, high = (begin, end) if end - begin <= BLOCK_BYTES else (low, high)
            place, row, leading, around = _chosen(data[low:high], bounds - low, window)
            mine = (place + low >= a) & (place + low < a + BLOCK_BYTES)
            row, place, leading, around = row[mine], place[mine] + low, leading[mine], around[mine]
            found.append((row + first, place - offsets[row + first], leading, around))
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (np.zeros(0, np.int64),) * 4


def _listed(row: np.ndarray, rows: int, columns: dict[str, pa.Array]) -> pa.Array:
    """One list of structs for each row; ``row`` is ascending."""
    ends = np.searchsorted(row, np.arange(rows + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def _leading(text: Column, window: int) -> Column:
    """Hashes of what each chosen suffix of a text begins with."""

    @F.arrow_udf("array<long>")
    def find(column: pa.Array) -> pa.Array:
        row, _, leading, _ = _places(column, window)
        ends = np.searchsorted(row, np.arange(len(column) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leading))

    return find(text)


def _suffixes(text: Column, window: int, repeated: Broadcast) -> Column:
    """The chosen suffixes of each text whose leading bytes may be repeated."""

    @F.arrow_udf("array<struct<place int, leading long, around long>>")
    def find(column: pa.Array) -> pa.Array:
        row, place, leading, around = _places(column, window)
        held = is_member(repeated.value, leading.view(np.uint64))
        columns = {"place": pa.array(place[held].astype(np.int32)), "leading": pa.array(leading[held]), "around": pa.array(around[held])}
        return _listed(row[held], len(column), columns)

    return find(text)


#: Tells the places of a document apart in ``_place_id``; odd, below 2**32.
_SPREAD = 2654435761


def _surroundings(text: Column, row: Column, window: int, wanted: Broadcast) -> Column:
    """The bytes before and from each place in ``wanted``, as many as its windows reach."""
    width = window - LEADING_BYTES + 1

    @F.arrow_udf("array<struct<place int, leading long, before binary, suffix binary>>")
    def cut(texts: pa.Array, rows: pa.Array) -> pa.Array:
        of, place, leading, _ = _places(texts, window)
        ids = rows.to_numpy()[of] ^ place * _SPREAD
        held = is_member(wanted.value, ids.view(np.uint64))
        of, place, leading = of[held], place[held], leading[held]
        data, offsets = byte_view(texts)
        at, low, high = place + offsets[of], offsets[of], offsets[of + 1]
        before = [data[a:b].tobytes() for a, b in zip(np.maximum(at - width + 1, low).tolist(), at.tolist(), strict=True)]
        suffix = [data[a:b].tobytes() for a, b in zip(at.tolist(), np.minimum(at + window, high).tolist(), strict=True)]
        columns = {"place": pa.array(place.astype(np.int32)), "leading": pa.array(leading)}
        return _listed(of, len(texts), columns | {"before": pa.array(before, pa.binary()), "suffix": pa.array(suffix, pa.binary())})

    return cut(text, row)


def _window_hashes(before: Column, suffix: Column, window: int) -> Column:
    """Of each window in the surroundings, where it begins there and its hash.

    The hash covers the distance to the place, which equal windows share.
    """

    @F.arrow_udf("array<struct<at int, hash long>>")
    def find(before: pa.Array, suffix: pa.Array) -> pa.Array:
        left, right = before.to_pylist(), suffix.to_pylist()
        ahead = np.fromiter(map(len, left), np.int64, len(left))
        size = ahead + np.fromiter(map(len, right), np.int64, len(right))
        count = np.maximum(size - window + 1, 0)
        ends = np.append(0, np.cumsum(count))
        row = np.repeat(np.arange(len(left)), count)
        at = np.arange(ends[-1]) - ends[row]
        hashed = np.zeros(0, np.uint64)
        if len(at):
            data = np.frombuffer(b"".join(a + b for a, b in zip(left, right, strict=True)), np.uint8)
            begin = (np.cumsum(size) - size)[row] + at
            hashed = RunHashes(byte_codes()[data]).of(begin, begin + window) ^ mix((ahead[row] - at).astype(np.uint64))
        columns = [pa.array(at.astype(np.int32)), pa.array(hashed.view(np.int64))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["at", "hash"]))

    return find(before, suffix)


def _counted(around: DataFrame, window: int) -> DataFrame:
    """The repeated span around each place, found by counting window hashes."""
    each = around.select("row", "s.place", F.octet_length("s.before").alias("ahead"), F.explode(_window_hashes(F.col("s.before"), F.col("s.suffix"), window)).alias("w"))
    each = each.select("row", "place", (F.col("place") - F.col("ahead") + F.col("w.at")).cast("long").alias("begin"), "w.hash")
    repeated = each.groupBy("hash").count().filter("count > 1").select("hash")
    spans = each.join(repeated, "hash", "left_semi").groupBy("row", "place")
    return spans.agg(F.min("begin").alias("begin"), (F.max("begin") + window).alias("end")).drop("place")


def _matrix(rows: list[bytes], width: int, from_right: bool) -> tuple[np.ndarray, np.ndarray]:
    size = np.fromiter(map(len, rows), np.int64, len(rows))
    padded = b"".join(r.rjust(width, b"\0") if from_right else r.ljust(width, b"\0") for r in rows)
    return np.frombuffer(padded, np.uint8).reshape(len(rows), width), size


def _repeated(before: list[bytes], suffix: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted suffixes, how far left the first and last repeated window start; -1 if none."""
    width = window - LEADING_BYTES + 1
    right, right_size = _matrix(suffix, window, from_right=False)
    left, left_size = _matrix(before, width - 1, from_right=True)
    # Length of what each suffix shares with the one above it.
    differ = right[1:] != right[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), window)
    common = np.append(0, np.minimum(common, np.minimum(right_size[1:], right_size[:-1])))
    farthest, nearest = np.full(len(suffix), -1), np.full(len(suffix), -1)
    codes, hashed = byte_codes(), np.zeros(len(suffix), np.uint64)
    for back in range(width):
        if back:
            hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + codes[left[:, width - 1 - back]] + np.uint64(1)
        # Suffixes in one run share all bytes of the window from here on.
        run = np.cumsum(common < window - back).astype(np.uint64)
        at = np.flatnonzero((left_size >= back) & (right_size >= window - back))
        _, of, count = np.unique(mix(hashed[at] + mix(run[at] + np.uint64(1))), return_inverse=True, return_counts=True)
        at = at[count[of] > 1]
        farthest[at] = back
        nearest[at] = np.where(nearest[at] < 0, back, nearest[at])
    return farthest, nearest


def _compare(window: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def spans(table: pa.Table) -> pa.RecordBatch:
            farthest, nearest = _repeated(table["before"].to_pylist(), table["suffix"].to_pylist(), window)
            at = np.flatnonzero(farthest >= 0)
            place = table["place"].to_numpy()[at].astype(np.int64)
            row = pa.array(table["row"].to_numpy()[at])
            return pa.RecordBatch.from_arrays([row, pa.array(place - farthest[at]), pa.array(place - nearest[at] + window)], ["row", "begin", "end"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if len(held) > _SORTED_TOGETHER:
                leading = held["leading"].to_numpy()
                others = np.flatnonzero(leading != leading[-1])
                whole = int(others[-1]) + 1 if len(others) else 0
                if whole:
                    yield spans(held.slice(0, whole))
                    held = held.slice(whole)
        if held is not None and len(held):
            yield spans(held)

    return compare


def _joined(docs: DataFrame, more: DataFrame, items: str, how: str) -> DataFrame:
    """The documents with what ``more`` lists for them in its column ``items``."""
    held = more.agg(F.sum(F.size(items) + 1)).first()[0] or 0
    return docs.join(F.broadcast(more) if held <= BROADCAST_ITEMS else more, "row", how)


def _merge(spans: Column) -> Column:
    """Sorted spans with those that touch or overlap joined."""

    @F.arrow_udf("array<struct<begin long, end long>>")
    def merge(column: pa.Array) -> pa.Array:
        out = []
        for row in column:
            merged: list[dict] = []
            for span in sorted(row.as_py(), key=lambda s: s["begin"]):
                if merged and span["begin"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(span)
            out.append(merged)
        return pa.array(out, pa.list_(pa.struct({"begin": pa.int64(), "end": pa.int64()})))

    return merge(spans)


def _kept(text: Column, spans: Column) -> Column:
    """The text's bytes outside the spans."""

    @F.arrow_udf("binary")
    def keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = byte_view(texts)
        ends, out = offsets.tolist(), []
        for k, row in enumerate(spans):
            mine, parts, at = data[ends[k] : ends[k + 1]], [], 0
            for span in row.as_py() or []:
                parts.append(mine[at : span["begin"]].tobytes())
                at = span["end"]
            out.append(b"".join([*parts, mine[at:].tobytes()]))
        return pa.array(out, pa.binary())

    return keep(text, spans)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_BYTES) -> DataFrame:
    """The text of every document without what any other place repeats.

    A byte is removed if it lies in a string of ``window`` bytes that also
    starts elsewhere, in the same document or another one; all occurrences go.
    Texts are UTF-8 bytes, null reads as empty.  Returns ``key``, ``n_bytes``,
    ``removed`` (begin and end of each removed run) and ``kept`` (binary); other
    columns are not read.  Rows that repeat a key and text repeat each other.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("key", "text"))
    context = docs.sparkSession.sparkContext
    leading = rows.select(F.explode(_leading(F.col("text"), window)).alias("leading"))
    often = bitmap_of(leading.groupBy("leading").count().filter("count > 1"), "leading")
    suffixes = rows.select("row", F.explode(_suffixes(F.col("text"), window, context.broadcast(often))).alias("s"))
    suffixes = stored(suffixes.select("row", "s.*"))
    same = suffixes.groupBy("leading", "around").agg(F.count("*").alias("n"), F.min(F.struct("row", "place")).alias("one"))
    same = stored(same)

    # Surroundings that occur again as a whole: all windows around the place are repeated.
    again = suffixes.join(same.filter("n > 1").select("leading", "around"), ["leading", "around"], "left_semi")
    reach = window - LEADING_BYTES
    whole = again.select("row", F.greatest(F.col("place") - reach, F.lit(0)).cast("long").alias("begin"), (F.col("place") + window).cast("long").alias("end"))

    # Of leading bytes with several surroundings, one suffix for each of these.
    several = same.groupBy("leading").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    wanted = same.join(several.select("leading"), "leading", "left_semi")
    ids = wanted.select(F.col("one.row").bitwiseXOR(F.col("one.place").cast("long") * _SPREAD).alias("id"))
    found = _surroundings(F.col("text"), F.col("row"), window, context.broadcast(bitmap_of(ids, "id")))
    around = rows.select("row", F.explode(found).alias("s"))
    # There is at most one such entry for every CROWDED places of the corpus.
    crowded = stored(several.filter(F.col("kinds") > CROWDED).select("leading"))
    few = around if crowded.isEmpty() else around.join(F.broadcast(crowded), F.col("s.leading") == F.col("leading"), "left_anti")
    ordered = (
        few.select("row", "s.*")
        .repartitionByRange(F.substring("suffix", 1, LEADING_BYTES))
        .sortWithinPartitions("suffix")
    )
    partly = ordered.mapInArrow(_compare(window), "row long, begin long, end long")
    if not crowded.isEmpty():
        many = around.join(F.broadcast(crowded), F.col("s.leading") == F.col("leading"), "left_semi")
        partly = partly.union(_counted(many, window))

    spans = whole.union(partly).groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    removed = stored(spans.select("row", _merge(F.col("spans")).alias("removed")))
    found = _joined(rows, removed, "removed", "left")
    size = F.octet_length("text").cast("long")
    clipped = F.transform("removed", lambda s: F.struct(s.begin.alias("begin"), F.least(s.end, size).alias("end")))
    found = found.select("key", size.alias("n_bytes"), "text", F.coalesce(clipped, F.array().cast("array<struct<begin: bigint, end: bigint>>")).alias("removed"))
    return found.select(F.col("key").alias(key), "n_bytes", "removed", _kept(F.col("text"), F.col("removed")).alias("kept"))
