"""Reading the input tables.

Tables are Parquet datasets named ``<root>/<name>.parquet`` (a file or a
folder of part files).  Readers select by column name, so extra columns in a
newer file are ignored and the scan reads only what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CREATOR_ROSTER = "creator_roster"
API_LANDING = "api_landing"
YOUTUBE_RAW = "youtube_raw"
YOUTUBE_RAW_LEGACY = "youtube_raw_legacy"
TIKTOK_RAW = "tiktok_raw"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))
