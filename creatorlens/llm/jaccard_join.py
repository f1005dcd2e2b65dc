"""Documents linked by the Jaccard similarity of their word shingles.

Similar documents form groups, and a token-group matrix says in which groups
each shingle occurs.  A document can only be similar to one outside its group
if enough of its shingles occur in other groups; only documents for which that
is so are compared with others, and only with those near them.

The work before that is proportional to the text.  Documents with the same set
of shingles are one set.  Of each set a fixed share of shingles is looked up
first, rare ones before common ones: similar sets must have part of these in
common, which leaves out most documents that merely quote the same passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.llm.arrow_text import BY_SPACE, blocks, byte_view, fold, word_hashes
from creatorlens.llm.bitmap import bitmap_of, is_member, part_by
from creatorlens.llm.components import connected_components
from creatorlens.llm.storage import once, stored

#: Share of the texts that tell which shingles are common.  It decides how much work there is, never the result.
SAMPLE_SHARE = 1 / 32
#: Hundredths of a set's shingles that it must share with others among its leading ones.
LEADING_PERCENT = 3
#: Shingles in a group of sets that is opened at once, and words compared in one step.
GROUP_SHINGLES, COMPARED_WORDS = 1 << 17, 1 << 20


def _common_least(size, percent: int):
    """Fewest shingles that a set of ``size`` shares with any similar one."""
    return -(-size * percent // 100)


def _leading(size, percent: int):
    """How many leading shingles of a set of ``size`` are looked up.

    Similar sets miss few of each other's, so that they share
    ``LEADING_PERCENT`` of the smaller one's size, and one more, among these.
    """
    return size - _common_least(size, percent) + 1 + size * LEADING_PERCENT // 100


def _shingle_sets(text: Column, width: int, common: Broadcast | None = None, leading: int | None = None) -> Column:
    """The size, id and hashes of each text's shingles, those in ``common`` last.

    With ``leading``, the least similarity, only the leading hashes are returned.
    """

    @F.arrow_udf("struct<n_shingles long, set_id long, shingles array<long>>")
    def find(column: pa.Array) -> pa.Array:
        sizes, ids, kept = [], [], []
        data, offsets = byte_view(column)
        for first, last in blocks(offsets):
            inner = offsets[first : last + 1]
            words, at, _, _ = word_hashes(data[inner[0] : inner[-1]], inner - inner[0], BY_SPACE)
            shingles = fold(words, width)
            for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                found = np.unique(shingles[a : b - width + 1] if b - a >= width else fold(words[a:b], max(b - a, 1)))
                n = len(found)
                sizes.append(n)
                ids.append(xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63) if n else None)
                if common:
                    often = is_member(common.value, found)
                    found = np.concatenate([found[~often], found[often]])
                kept.append(found[: _leading(n, leading)] if leading and n else found)
        ends = np.append(0, np.cumsum([len(x) for x in kept]))
        values = np.concatenate(kept).view(np.int64) if kept else np.zeros(0, np.int64)
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), lists], ["n_shingles", "set_id", "shingles"])

    return once(find)(text)


def _common_shingles(text: DataFrame, width: int) -> Broadcast:
    """Shingles that different sets of a sample share, as a bitmap."""
    sets = text.sample(SAMPLE_SHARE, seed=7).select(_shingle_sets(F.col("text"), width).alias("of"))
    tokens = sets.select("of.set_id", F.explode("of.shingles").alias("token"))
    shared = tokens.groupBy("token").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).filter("low <> high")
    return text.sparkSession.sparkContext.broadcast(bitmap_of(shared, "token"))


def _partners(tokens: DataFrame, least_common: Column) -> DataFrame:
    """Of sets with enough shingles in other groups, the group that shares most of them.

    ``tokens`` has set_id, n, group and token.  Each token names its lowest and
    highest group, so one in any number of sets brings one row for each of them.
    A group's name is the id of a set in it, the partner to compare with.
    """
    same = Window.partitionBy("token")
    ends = tokens.select("*", F.min("group").over(same).alias("low"), F.max("group").over(same).alias("high")).filter("low <> high")
    other = F.when(F.col("low") != F.col("group"), F.col("low")).otherwise(F.col("high"))
    return (
        ends.select("set_id", "n", other.alias("other"))
        .groupBy("set_id", "n", "other")
        .agg(F.count("*").alias("common"))
        .groupBy("set_id", "n")
        .agg(F.sum("common").alias("shared"), F.max_by("other", F.struct("common", "other")).alias("other"))
        .filter(F.col("shared") >= least_common)
        .select("set_id", "other")
    )


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of sets (two columns) that are similar, as a and b."""
    pairs = pairs.toDF("a", "b")
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    similar = both * 100 >= (F.size("left") + F.size("right") - both) * percent
    return pairs.join(left, "a").join(right, "b").filter(similar).select("a", "b")


def _groups(sets: DataFrame, links: DataFrame) -> DataFrame:
    """The component that each set is in."""
    found = connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("group"))
    return stored(sets.select("set_id").join(found, "set_id", "left").withColumn("group", F.coalesce("group", "set_id")))


def _matrix(sets: DataFrame, group: Column) -> DataFrame:
    """The shingles of each set with the group they are in."""
    return sets.select("set_id", F.col("n_shingles").alias("n"), group.alias("group"), F.explode("shingles").alias("token"))


def similar_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """``n_shingles`` and ``component_id`` of every document.

    Two documents link if their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths; a component is what links
    connect, named by its smallest key.  Words are split by white space, ``A-Z``
    in lower case.  A text of fewer words is one shingle.  Null texts and texts
    without words have none and link with nothing.  Other columns are not read.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    common = _common_shingles(rows.select("text"), width)
    leading = _shingle_sets(F.col("text"), width, common, leading=percent)
    leading = stored(rows.select("key", F.xxhash64("text").alias("text_id"), leading.alias("of")).select("key", "text_id", "of.*"))
    least = F.ceil(F.col("n") * percent / 100)

    # Sets that share enough of their leading shingles with others.  Copies count
    # repeatedly here, which can only let more sets pass.
    alone = F.col("set_id")
    likely = stored(_partners(_matrix(leading, alone), 1 + F.floor(least * LEADING_PERCENT / 100)))
    # Without its shingles the table is small; the larger one is no longer needed.
    leading = stored(leading.drop("shingles"))
    texts = leading.join(likely, "set_id", "left_semi").select("text_id")
    _, whole = part_by(rows, F.xxhash64("text"), texts)
    whole = whole.select(_shingle_sets(F.col("text"), width, common).alias("of"))
    sets = whole.select("of.*").dropDuplicates(["set_id"])
    sets = stored(sets.join(likely, "set_id", "left_semi"))

    # A set without enough shingles in other groups has no partner there, now or
    # later, for groups only grow.
    likely = stored(_partners(_matrix(sets, alone), least))
    sets = stored(sets.join(likely, "set_id", "left_semi"))
    links = stored(_linked(likely, sets, percent))
    sets = sets.join(_groups(sets, links), "set_id")
    likely = _partners(_matrix(sets, F.col("group")), least)
    links = links.union(_across_groups(stored(sets.join(likely, "set_id", "left_semi")), percent))

    named = connected_components(links).select(F.col("node").alias("set_id"), "component")
    members = leading.select("key", "n_shingles", "set_id").join(named, "set_id", "left")
    members = stored(members.select("key", "n_shingles", F.coalesce("component", "set_id").alias("component")))
    names = members.filter("component is not null").groupBy("component").agg(F.min("key").alias("name"))
    return members.join(names, "component", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("name", "key").alias("component_id")
    )


def _members(cell: pa.ListScalar) -> tuple[np.ndarray, ...]:
    """Ids, components, sizes and shingles of a group's sets."""
    rows = cell.values
    shingles = rows.field("shingles")
    sizes = shingles.value_lengths().to_numpy()
    return rows.field("set_id").to_numpy(), rows.field("group").to_numpy(), sizes, shingles.flatten().to_numpy()


def _qualifying(members: tuple[np.ndarray, ...], union: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """The sets of which a union of shingles holds enough, with these as bits."""
    ids, groups, sizes, shingles = members
    row = np.repeat(np.arange(len(ids)), sizes)
    at = np.minimum(np.searchsorted(union, shingles), max(len(union) - 1, 0))
    held = union[at] == shingles if len(union) else np.zeros(len(shingles), bool)
    enough = np.flatnonzero(np.bincount(row[held], minlength=len(ids)) * 100 >= sizes * percent)
    place = np.full(len(ids), -1)
    place[enough] = np.arange(len(enough))
    bits = np.zeros((len(enough), -(-max(len(union), 1) // 64) * 64), bool)
    mine = held & (place[row] >= 0)
    bits[place[row[mine]], at[mine]] = True
    return ids[enough], groups[enough], sizes[enough].astype(np.int64), np.packbits(bits, axis=1).view(np.uint64)


def _links_between(one: tuple[np.ndarray, ...], two: tuple[np.ndarray, ...] | None, percent: int) -> list[tuple[int, int]]:
    """Similar sets of two groups, or within one, as few as connect their components."""
    in_both = [one[3]] if two is None else [np.unique(one[3]), np.unique(two[3])]
    found, count = np.unique(np.concatenate(in_both), return_counts=True)
    union = found[count > 1]
    ids, groups, sizes, bits = _qualifying(one, union, percent)
    its_ids, its_groups, its_sizes, its_bits = _qualifying(two, union, percent) if two else (ids, groups, sizes, bits)
    links, leads = [], {}

    def lead(group: int) -> int:
        while leads.setdefault(group, group) != group:
            leads[group] = group = leads[leads[group]]
        return group

    step = max(1, COMPARED_WORDS // max(its_bits.size, 1))
    for k in range(0, len(ids) if len(its_ids) else 0, step):
        here, there = slice(k, k + step), slice(0 if two else k, None)
        both = np.bitwise_count(bits[here, None] & its_bits[None, there]).sum(axis=2, dtype=np.int64)
        similar = both * 100 >= (sizes[here, None] + its_sizes[None, there] - both) * percent
        a, b = np.nonzero(similar & (groups[here, None] != its_groups[None, there]))
        a, b = a + k, b + there.start
        for g, h, i, j in zip(groups[a].tolist(), its_groups[b].tolist(), ids[a].tolist(), its_ids[b].tolist(), strict=True):
            if lead(g) != lead(h):
                leads[lead(g)] = lead(h)
                links.append((i, j))
    return links


def _neighbourhoods(sets: DataFrame, percent: int) -> DataFrame:
    """``sets`` with ``near``, the same for any two that share a leading shingle."""
    n = F.col("n_shingles")
    leading = n - F.ceil(n * percent / 100) + 1 + F.floor(n * LEADING_PERCENT / 100)
    first = F.slice("shingles", F.lit(1), leading.cast("int"))
    tokens = sets.select("set_id", F.explode(first).alias("token"))
    edges = tokens.select(F.col("set_id").alias("a"), F.min("set_id").over(Window.partitionBy("token")).alias("b"))
    found = connected_components(edges).select(F.col("node").alias("set_id"), F.col("component").alias("near"))
    return sets.join(found, "set_id", "left").withColumn("near", F.coalesce("near", "set_id"))


def _across_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets of different components.

    Similar sets share a leading shingle, so they are in one neighbourhood.  Large
    ones are split into parts of a bounded number of shingles, which are compared
    in pairs: of their sets only those that the other part's union mostly covers.
    """
    near = _neighbourhoods(sets, percent)
    sizes = near.groupBy("near").agg(
        (1 + F.floor(F.sum("n_shingles") / GROUP_SHINGLES)).alias("parts"), (F.min("group") < F.max("group")).alias("several")
    )
    part = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    member = F.struct("set_id", "group", "shingles")
    opened = near.join(sizes.filter("several"), "near").groupBy("near", "parts", part.alias("part")).agg(F.collect_list(member).alias("one"))
    opened = stored(opened)
    # Each part meets itself and those after it.
    later = opened.filter("part + 1 < parts").select("near", F.explode(F.expr("sequence(part + 1, parts - 1)")).alias("part"), "one")
    pairs = later.join(opened.select("near", "part", F.col("one").alias("two")), ["near", "part"]).select("one", "two")
    pairs = opened.select("one", F.lit(None).alias("two")).union(pairs)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, two in zip(*batch.columns, strict=True):
                links = _links_between(_members(one), _members(two) if two.is_valid else None, percent)
                yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links], pa.schema({"a": pa.int64(), "b": pa.int64()}))

    return pairs.mapInArrow(compare, "a long, b long")
