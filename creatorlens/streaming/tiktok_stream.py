"""Streaming TikTok ingest: keep each post's newest normalized state.

Export rows arrive in any order.  Each row is normalized on arrival (measures
filled, analytics columns) and each micro-batch is merged into the buckets of a
keyed table that its posts fall in.  The merge keeps the greater row per key, so
a row from an older snapshot arriving late never wins and a batch replayed after
a restart changes nothing.  The table is the only state: the stream keeps no
keys of its own.  Progress lives in the stream's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import config as C
from .. import schemas as S
from ..operators.upsert import (
    POST_KEY,
    UPSERT_COLUMNS,
    newest_per_post,
    normalized_tiktok_snapshots,
)
from ..sources import keyed
from .source import read_stream


def _merge_batch(table_dir: str):
    def merge(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        keyed.merge_keyed(batch.select(*UPSERT_COLUMNS), table_dir, POST_KEY, newest_per_post)
        batch.unpersist()

    return merge


def start_tiktok_stream(
    spark: SparkSession,
    source_path: str,
    work_dir: str,
    rules: C.Rules = C.DEFAULT,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the ingest stream; returns the running query."""
    raw = read_stream(spark, source_path, S.TIKTOK_RAW, max_files_per_trigger)
    writer = (
        normalized_tiktok_snapshots(raw, rules)
        .writeStream
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(_merge_batch(work_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_keyed_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """The keyed TikTok table after the last finished merge."""
    table = keyed.read_keyed(spark, work_dir)
    if table is None:
        return spark.createDataFrame([], S.ANALYTICS.add("snapshot_name", S.S))
    return table.select(*UPSERT_COLUMNS)


def run_tiktok_stream(
    spark: SparkSession, source_path: str, work_dir: str, rules: C.Rules = C.DEFAULT
) -> DataFrame:
    """Consume every row available now, then return the keyed table."""
    q = start_tiktok_stream(spark, source_path, work_dir, rules)
    q.awaitTermination()
    return read_keyed_table(spark, work_dir)
