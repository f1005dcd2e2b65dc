"""Snapshot-versioned raw tables: pick the newest snapshot, list snapshots.

Every pull or export lands as a snapshot whose name sorts by time
(``youtube_raw_YYYYMMDD_HHMMSS``).  The modeling jobs read only the newest
snapshot.  Finding it is a one-column aggregate (the scan reads only the
``snapshot_name`` column); the main read then filters on that literal name,
which Parquet pushes down to skip row groups, and which prunes whole folders
when the table is partitioned by ``snapshot_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import YOUTUBE_LEGACY

SNAPSHOT = "snapshot_name"


class NoSnapshotError(RuntimeError):
    """Raised when a raw table holds no snapshot to read."""


def latest_snapshot_name(df: DataFrame, column: str = SNAPSHOT) -> str:
    """Greatest snapshot name in ``df`` compared as text; raises when empty.

    Returns one string to the driver, nothing else.
    """
    row = df.select(F.max(F.col(column)).alias("m")).first()
    name = row["m"] if row is not None else None
    if name is None:
        raise NoSnapshotError("the raw table holds no snapshot")
    return name


def latest_snapshot_names(tables: dict, column: str = SNAPSHOT) -> dict:
    """Greatest snapshot name of each table, found in one job.

    ``tables`` maps a label to a DataFrame; the one-column projections are
    stacked with their label and reduced together.  Raises when any table
    holds no snapshot.
    """
    parts = [
        df.select(F.lit(label).alias("_t"), F.col(column).alias("_s"))
        for label, df in tables.items()
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    found = {r["_t"]: r["m"] for r in stacked.groupBy("_t").agg(F.max("_s").alias("m")).collect()}
    missing = [label for label in tables if found.get(label) is None]
    if missing:
        raise NoSnapshotError(f"no snapshot in: {', '.join(missing)}")
    return found


def recent_snapshot_names(df: DataFrame, count: int = 2, column: str = SNAPSHOT) -> list:
    """The greatest snapshot names of a table, newest first; fewer if it has fewer."""
    named = df.select(column).where(F.col(column).isNotNull()).distinct()
    return [r[0] for r in named.orderBy(F.col(column).desc()).limit(count).collect()]


def read_latest_snapshot(df: DataFrame, column: str = SNAPSHOT) -> DataFrame:
    """Rows of the newest snapshot only, all columns, repeated rows kept."""
    name = latest_snapshot_name(df, column)
    return df.where(F.col(column) == F.lit(name))


def snapshot_inventory(tables: dict) -> DataFrame:
    """One row per (source table, snapshot) with row and video counts.

    ``tables`` maps a source-table label to its DataFrame.  ``is_latest``
    marks the snapshot the modeling jobs read: the greatest name per table.
    """
    parts = []
    for label, df in tables.items():
        vid = F.col("video_id")
        counted = df.groupBy(SNAPSHOT).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(
                F.when(vid.isNotNull() & (vid != ""), vid)
            ).alias("video_count"),
        )
        parts.append(counted.withColumn("source_table", F.lit(label)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Window over the per-snapshot rows only: a handful per table.
    from pyspark.sql import Window

    newest = F.max(SNAPSHOT).over(Window.partitionBy("source_table"))
    return out.select(
        "source_table",
        SNAPSHOT,
        F.col("row_count").cast("bigint"),
        F.col("video_count").cast("bigint"),
        (F.col(SNAPSHOT) == newest).alias("is_latest"),
    )


# Numbers in the older text layout: plain, with a decimal part or in exponent
# form, optionally signed; surrounding spaces are allowed.
_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_WIDE = "decimal(38,18)"


def text_to_long(c):
    """The whole number that a text column spells, such as 5.0 or 1e3; else null."""
    s = F.col(c)
    d = F.when(s.rlike(_NUMBER), F.trim(s).try_cast(_WIDE))
    whole = d == F.floor(d)
    return F.when(whole, d.try_cast("bigint")).cast("bigint")


def _text_to_double(c):
    s = F.col(c)
    return F.when(s.rlike(_NUMBER), F.trim(s).try_cast("double"))


def _text_to_date(c):
    s = F.col(c)
    return F.when(
        s.rlike(r"^\s*\d{4}-\d{2}-\d{2}\s*$"),
        F.try_to_date(F.trim(s), "yyyy-MM-dd"),
    )


def type_legacy_layout(text_df: DataFrame) -> DataFrame:
    """Cast the older, all-text YouTube layout to its declared types by name.

    Empty or non-numeric text becomes null; a count written with a decimal
    part or exponent keeps its exact whole value, and a fractional count is
    null.  Text columns pass through unchanged.
    """
    cols = []
    for f in YOUTUBE_LEGACY.fields:
        if isinstance(f.dataType, T.LongType):
            e = text_to_long(f.name)
        elif isinstance(f.dataType, T.DoubleType):
            e = _text_to_double(f.name)
        elif isinstance(f.dataType, T.DateType):
            e = _text_to_date(f.name)
        else:
            e = F.col(f.name).cast("string")
        cols.append(e.alias(f.name))
    return text_df.select(*cols)
