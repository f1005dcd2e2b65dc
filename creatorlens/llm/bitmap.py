"""Sets of 64-bit hashes as bitmaps of a fixed size, small enough for every task.

A bitmap never misses a member.  It lets others through the more the fuller it is,
so what passes is settled by a join or a count; memory stays the same at any size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.storage import stored

#: Bits of a bitmap, 8 MB; a power of two.
BITS = 1 << 26
#: Bits of a bitmap that is joined as a table, of 131,072 rows at most.
JOINED_BITS = 1 << 23


def _marks(hashes: DataFrame, column: str, bits: int) -> DataFrame:
    """The words of a bitmap that are not zero, with their place."""
    return (
        hashes.select(F.col(column).bitwiseAND(bits - 1).alias("bit"))
        .selectExpr("cast(shiftright(bit, 6) as int) as at", "shiftleft(1L, cast(bit & 63 as int)) as mark")
        .groupBy("at")
        .agg(F.bit_or("mark").alias("marks"))
    )


def bitmap_of(hashes: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """The bitmap of a column of hashes, put together by Spark.

    The driver receives at most ``bits / 64`` words, however many hashes there are.
    """
    words = _marks(hashes, column, bits).toArrow()
    out = np.zeros(bits // 64, np.int64)
    out[words.column("at").to_numpy()] = words.column("marks").to_numpy()
    return out.view(np.uint64)


def is_member(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the set; a clear no is certain."""
    bit = hashes & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) != 0


def part_by(rows: DataFrame, hashed: Column, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose hash is surely not in ``members``, a table of one column, and the others.

    Rows meet a bitmap of bounded size where they are read, so none is shuffled.
    """
    marks = F.broadcast(stored(_marks(members, members.columns[0], JOINED_BITS)))
    placed = rows.withColumn("__bit", hashed.bitwiseAND(JOINED_BITS - 1))
    met = placed.join(marks, F.shiftright("__bit", 6) == F.col("at"), "left")
    inside = F.expr("coalesce(marks & shiftleft(1L, cast(__bit & 63 as int)), 0L) <> 0")
    return met.filter(~inside).select(rows.columns), met.filter(inside).select(rows.columns)
