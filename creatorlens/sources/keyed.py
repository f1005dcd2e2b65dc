"""Keyed tables: plain Parquet, of which a merge rewrites only what it touches.

Rows lie in ``<table>/rows``, partitioned by a hash of their key.  A merge first
stages the new content of the buckets that its rows fall in, then overwrites just
those partitions from the staged copy.  A merge stopped while it stages has
changed nothing; one stopped while it overwrites is finished from the staged copy
when the next merge begins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import sinks

#: Rows of a bucket at most; beyond that the table is dealt to twice as many.
BUCKET_ROWS = 2_000_000
_LAYOUT = ["buckets", "bucket"]


def _rows(table: str) -> str:
    return f"{table}/rows"


def _staged(table: str) -> str:
    return f"{table}/staged"


def _bucket_count(spark: SparkSession, folder: str) -> int:
    """Number of buckets that a folder is dealt to; 0 if it holds no rows."""
    names = [n for n in sinks.list_dirs(spark, folder) if n.startswith("buckets=")]
    return max((int(n.partition("=")[2]) for n in names), default=0)


def _publish(spark: SparkSession, table: str) -> None:
    """Overwrite the table's partitions that are staged, or all if their number changed."""
    buckets = _bucket_count(spark, _staged(table))
    if buckets:
        mode = "dynamic" if buckets == _bucket_count(spark, _rows(table)) else "static"
        staged = spark.read.parquet(_staged(table)).repartition(*_LAYOUT)
        writer = staged.write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.partitionBy(*_LAYOUT).parquet(_rows(table))
    sinks.touch(spark, f"{_staged(table)}/_PUBLISHED")


def finish_merge(spark: SparkSession, table: str) -> None:
    """Finish a merge that was stopped after it had staged its result."""
    if sinks.committed(spark, _staged(table)) and not sinks.exists(spark, f"{_staged(table)}/_PUBLISHED"):
        _publish(spark, table)


def read_keyed(spark: SparkSession, table: str) -> DataFrame | None:
    """The table after its last merge; None while it holds no rows."""
    if not _bucket_count(spark, _rows(table)):
        return None
    return spark.read.parquet(_rows(table)).drop(*_LAYOUT)


def merge_keyed(
    rows: DataFrame, table: str, keys: list[str], newest: Callable[[DataFrame], DataFrame]
) -> None:
    """Merge ``rows`` into the table.

    ``newest`` picks one row per key.  It must not depend on the order of its
    input; then merging rows again, or in another order, changes nothing.
    """
    spark = rows.sparkSession
    finish_merge(spark, table)
    old, buckets = read_keyed(spark, table), _bucket_count(spark, _rows(table))
    size = rows.count() + (old.count() if old is not None else 0)
    wanted = max(buckets, 1)
    while wanted * BUCKET_ROWS < size:
        wanted *= 2

    def dealt(df: DataFrame) -> DataFrame:
        place = F.pmod(F.xxhash64(*keys), F.lit(wanted)).cast("int")
        return df.withColumns({"buckets": F.lit(wanted), "bucket": place})

    if old is not None:
        if wanted == buckets > 1:
            touched = [r[0] for r in dealt(rows).select("bucket").distinct().collect()]
            old = spark.read.parquet(_rows(table)).where(F.col("bucket").isin(touched))
        rows = old.select(rows.columns).unionByName(rows)
    sinks.write_table(dealt(newest(rows)).repartition(*_LAYOUT), _staged(table), partition_by=_LAYOUT)
    _publish(spark, table)
