"""Streaming reads of Parquet tables that grow by new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the rows of the Parquet table at ``path`` as files arrive.

    ``path`` is a folder of part files, or a single Parquet file; a single
    file is watched through its folder with a file-name filter, since a file
    stream lists a folder.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)
