"""Exact duplicates by sorting content.

Rows are range-partitioned by sampled splitters over the first characters, a
content hash and the key, then sorted, so equal texts lie next to each other
and are compared in full with their neighbour.  The key is part of the range:
copies of a very common text spread over as many tasks as their number needs.
Runs that reach the edge of a partition are joined by a table of at most two
rows a partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.storage import stored

LEADING_CHARS = 16


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Describe the run of equal texts that each row of a sorted partition is in."""
    keys, digests, same, last = [], [], [], None
    for batch in batches:
        text = batch.column("text")
        if not len(text):
            continue
        like_above = np.zeros(len(text), bool)
        like_above[0] = last is not None and last.equals(text[0])
        like_above[1:] = pc.equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        # A copy, so that the batch with all its text can be freed.
        last = pa.scalar(text[-1].as_py(), text.type)
        keys.append(pa.concat_arrays([batch.column("key")]).take(pa.array(np.arange(len(text)))))
        digests.append(batch.column("text_sha256").take(pa.array(np.arange(len(text)))))
        same.append(like_above)
    if not keys:
        return
    first = ~np.concatenate(same)
    starts, run = np.flatnonzero(first), np.cumsum(first) - 1
    sizes = np.diff(np.append(starts, len(first)))
    final = starts + sizes - 1
    key = pa.concat_arrays(keys)
    yield pa.RecordBatch.from_arrays(
        [
            key,
            pa.concat_arrays(digests),
            pa.array(np.full(len(first), TaskContext.get().partitionId(), np.int32)),
            pa.array(sizes[run]),
            key.take(pa.array(final[run])),
            pa.array(np.arange(len(first)) == final[run]),
            pa.array((run == 0) | (run == run[-1])),
        ],
        ["key", "text_sha256", "part", "run_size", "run_keep", "is_final", "at_edge"],
    )


def exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    keep: str = "smallest",
    normalise=None,
) -> DataFrame:
    """One row per document with its group of equal texts and whether it stays.

    ``keep`` is ``smallest`` or ``largest``, by key; null keys sort as the
    smallest.  ``normalise`` maps the text column to what is compared, by
    default the text as it is.  Null texts read as empty and equal each other.
    Of rows that repeat the kept key and text, one has ``kept``.  Returns
    ``key`` under its own name, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``; other columns of ``docs`` are not read.
    """
    order = {"smallest": F.desc_nulls_last, "largest": F.asc_nulls_first}[keep]
    compared: Column = F.coalesce(normalise(F.col(text)) if normalise else F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), compared.alias("text")).select(
        "key", "text", F.substring("text", 1, LEADING_CHARS).alias("leading"), F.xxhash64("text").alias("hash")
    )
    placed = (
        rows.repartitionByRange("leading", "hash", order("key"))
        .sortWithinPartitions("leading", "hash", "text", order("key"))
        .select("key", "text", F.sha2("text", 256).alias("text_sha256"))
    )
    kind = rows.schema["key"].dataType.simpleString()
    marked = stored(
        placed.mapInArrow(
            _mark_runs,
            f"key {kind}, text_sha256 string, part int, run_size long, run_keep {kind}, is_final boolean, at_edge boolean",
        )
    )
    edges = (
        marked.filter("is_final and at_edge")
        .groupBy("text_sha256")
        .agg(
            F.sum("run_size").alias("all_size"),
            F.max_by("run_keep", "part").alias("all_keep"),
            F.max("part").alias("last_part"),
        )
        .withColumn("at_edge", F.lit(True))
    )
    joined = marked.join(F.broadcast(edges), ["text_sha256", "at_edge"], "left")
    met = F.col("last_part").isNotNull()
    return joined.select(
        F.col("key").alias(key),
        F.when(met, F.col("all_keep")).otherwise(F.col("run_keep")).alias("keep_id"),
        F.coalesce("all_size", "run_size").alias("group_size"),
        (F.col("is_final") & (~met | (F.col("part") == F.col("last_part")))).alias("kept"),
        "text_sha256",
    )
