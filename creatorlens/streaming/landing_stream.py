"""Streaming validation of landed API responses.

Two streaming queries read the landing table as files arrive:

* a stateless one that records every row's status (``http_error``,
  ``malformed`` or valid) and writes failed rows to a quarantine table in the
  micro-batch they arrive in, one folder per batch, so a replayed batch
  overwrites its own output;
* one that merges each batch's valid rows into a keyed table with the greatest
  ``(fetched_at, landing_id)`` per (endpoint, request key).

The verdict of any row is then a join of the row log with the current
responses, so a row first current becomes superseded as soon as a later
valid response for its request has been merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..sources import landing as LD
from ..sources import keyed, sinks
from .source import read_stream


def _log_batch(work_dir: str):
    def write(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(
            "landing_id",
            "endpoint",
            "request_key",
            "fetched_at",
            "http_status",
            "body",
            LD.status_verdict(batch).alias("_failed"),
        )
        sinks.write_table(
            rows.drop("body", "http_status"), f"{work_dir}/log/batch={epoch}"
        )
        sinks.write_table(
            rows.where(F.col("_failed").isNotNull()).withColumnRenamed("_failed", "verdict"),
            f"{work_dir}/quarantine/batch={epoch}",
        )

    return write


REQUEST = ["endpoint", "request_key"]


def _newest_per_request(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct("fetched_at", "landing_id")).alias("_m")
    return rows.groupBy(*REQUEST).agg(latest).select(*REQUEST, "_m.fetched_at", "_m.landing_id")


def _merge_current(work_dir: str):
    def merge(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        rows = batch.select(*REQUEST, "fetched_at", "landing_id")
        keyed.merge_keyed(rows, f"{work_dir}/current", REQUEST, _newest_per_request)
        batch.unpersist()

    return merge


def start_landing_streams(
    spark: SparkSession,
    source_path: str,
    work_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the row-log and current-response streams; returns both queries."""
    landing = read_stream(spark, source_path, S.API_LANDING, max_files_per_trigger)
    log_writer = (
        landing.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint_log")
        .foreachBatch(_log_batch(work_dir))
    )
    valid = landing.where(
        (F.col("http_status") == 200) & LD.is_json_object(F.col("body"))
    ).select("endpoint", "request_key", "fetched_at", "landing_id")
    current_writer = (
        valid.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint_current")
        .foreachBatch(_merge_current(work_dir))
    )
    if available_now:
        log_writer = log_writer.trigger(availableNow=True)
        current_writer = current_writer.trigger(availableNow=True)
    return log_writer.start(), current_writer.start()


def landing_verdicts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Verdict of every row logged so far, from the log and current responses."""
    log = spark.read.parquet(f"{work_dir}/log").drop("batch")
    current = keyed.read_keyed(spark, f"{work_dir}/current")
    if current is not None:
        cur = current.select(F.col("landing_id").alias("_cur_id"))
        log = log.join(cur, log["landing_id"] == cur["_cur_id"], "left")
    else:
        log = log.withColumn("_cur_id", F.lit(None).cast("long"))
    verdict = F.coalesce(
        F.col("_failed"),
        F.when(F.col("_cur_id").isNotNull(), F.lit(LD.CURRENT)).otherwise(F.lit(LD.SUPERSEDED)),
    )
    return log.select(
        "landing_id", "endpoint", "request_key", "fetched_at", verdict.alias("verdict")
    )


def run_landing_stream(spark: SparkSession, source_path: str, work_dir: str) -> DataFrame:
    """Consume every landed row available now; return the verdict of each row."""
    queries = start_landing_streams(spark, source_path, work_dir)
    for q in queries:
        q.awaitTermination()
    return landing_verdicts(spark, work_dir)
