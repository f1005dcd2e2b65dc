"""Snapshots as named CSV exports in one raw folder.

Pulls and exports land as ``<raw folder>/<snapshot name>.csv``, and the jobs that
follow pick the newest by name.  Spark writes each export as a folder of part
files; a single file of that name, put there by another tool, is read as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import sinks
from .snapshots import SNAPSHOT, NoSnapshotError

SUFFIX = ".csv"


def publish_snapshots(raw: DataFrame, folder: str) -> list:
    """Write every snapshot of a raw table to ``folder`` under its own name.

    Each export replaces an earlier one of the same name, so a rerun leaves one
    copy.  Rows without a snapshot name belong to none.  Returns the names.
    """
    names = [r[0] for r in raw.select(SNAPSHOT).where(F.col(SNAPSHOT).isNotNull()).distinct().collect()]
    rest = [c for c in raw.columns if c != SNAPSHOT]

    exports = {f"{name}{SUFFIX}": raw.where(F.col(SNAPSHOT) == name).select(*[f"`{c}`" for c in rest]) for name in names}
    sinks.export_tables(exports, folder, fmt="csv")
    return sorted(names)


def newest_export(spark: SparkSession, folder: str, prefix: str) -> str:
    """The greatest snapshot name among the exports ``<prefix>*.csv`` of a folder.

    An export that Spark has not finished doesn't count.  Raises when there is none.
    """
    found = [
        n.removesuffix(SUFFIX)
        for n, is_dir in sinks.list_entries(spark, folder)
        if n.startswith(prefix) and n.endswith(SUFFIX)
        and (not is_dir or sinks.committed(spark, f"{folder.rstrip('/')}/{n}"))
    ]
    if not found:
        raise NoSnapshotError(f"no {prefix}*{SUFFIX} in {folder}")
    return max(found)


def read_newest_export(spark: SparkSession, folder: str, prefix: str, schema) -> DataFrame:
    """The newest export with a given prefix, bound to ``schema`` by column name."""
    name = newest_export(spark, folder, prefix)
    rows = sinks.read_csv_table(spark, f"{folder.rstrip('/')}/{name}{SUFFIX}", schema)
    return rows.withColumn(SNAPSHOT, F.lit(name))
