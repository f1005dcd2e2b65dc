"""Writing tables and snapshots, and small file-system helpers.

Paths go through Hadoop's FileSystem API, so the same code works on a local
disk, HDFS or an object store.  Library code deletes only folders it wrote
itself in the same run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .snapshots import text_to_long


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def touch(spark: SparkSession, path: str) -> None:
    """Leave an empty file at ``path`` as a mark."""
    fs, p = _path(spark, path)
    fs.create(p, True).close()


def list_entries(spark: SparkSession, path: str) -> list:
    """Name of each entry of ``path`` and whether it is a folder (empty without ``path``)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p)]


def list_dirs(spark: SparkSession, path: str) -> list:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    return [name for name, is_dir in list_entries(spark, path) if is_dir]


def write_table(df: DataFrame, path: str, partition_by: list | None = None) -> None:
    """Write ``df`` as Parquet, replacing the previous table at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_together(writes: list, max_parallel: int = 8) -> None:
    """Run functions that each write a table as concurrent Spark jobs.

    Spark schedules jobs submitted from several threads side by side, so
    small tables do not wait for each other and executors stay busy.  The
    first failure is raised after all writes have finished.
    """
    if not writes:
        return
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(writes))) as pool:
        futures = [pool.submit(write) for write in writes]
    for f in futures:
        f.result()


def write_tables(tables: dict) -> None:
    """Write independent tables ``{path: DataFrame}`` side by side."""
    write_together([partial(write_table, df, path) for path, df in tables.items()])


# Quotes are doubled, everything else in a field stands as it is.
_CSV = {"header": "true", "escape": '"', "encoding": "UTF-8", "nullValue": "", "emptyValue": ""}


def write_csv_export(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Export as CSV with a header, replacing the previous export.

    Quoted fields may hold line ends; null and empty text are both an empty
    field.  ``single_file`` is for small reports: all rows pass one task.
    """
    out = df.coalesce(1) if single_file else df
    kept = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    out.write.mode("overwrite").options(**_CSV, **kept).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV export by header name, all text, then cast to ``schema``.

    Binding by name (not position) lets two column layouts share a reader.
    Empty fields are null, quoted fields may span lines, and a count written as
    ``5.0`` is 5.
    """
    text = spark.read.options(**_CSV, multiLine="true", inferSchema="false").csv(path)
    present = set(text.columns)
    cols = []
    for f in schema.fields:
        kind = f.dataType.simpleString()
        if f.name not in present:
            value = F.lit(None).cast(kind)
        elif kind in ("bigint", "int"):
            value = text_to_long(f.name).cast(kind)
        else:
            value = F.col(f"`{f.name}`").try_cast(kind)
        cols.append(value.alias(f.name))
    return text.select(*cols)


def export_tables(tables: dict, out_dir: str, fmt: str = "parquet", single_file: bool = False) -> dict:
    """Export named tables under ``out_dir``, replacing earlier exports.

    ``fmt`` is ``parquet`` or ``csv`` with a header.  ``single_file`` gives one
    CSV file per table, for small reports.  Returns name -> path.
    """
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in tables}
    if fmt == "csv":
        write_together([partial(write_csv_export, df, paths[name], single_file) for name, df in tables.items()])
    elif fmt == "parquet":
        write_tables({paths[name]: df for name, df in tables.items()})
    else:
        raise ValueError(f"unknown export format: {fmt}")
    return paths


def register_views(views: dict) -> None:
    """Make each DataFrame queryable by SQL under its name in this session."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
