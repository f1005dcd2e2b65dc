"""Intermediate results that outlive the executors that made them, and settings for whole texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from creatorlens.session import ensure_checkpoint_dir

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CLEAN_CHECKPOINTS = "spark.cleaner.referenceTracking.cleanCheckpoints"
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Texts, and bytes, that a Python worker receives at once.
TEXTS_AT_ONCE, BYTES_AT_ONCE = 1000, 4 << 20


def suit_texts(spark: SparkSession) -> None:
    """Settings of the session that jobs over whole texts need.

    Python workers receive at most ``TEXTS_AT_ONCE`` texts in a batch, and no more
    once it holds ``BYTES_AT_ONCE``: the usual 10,000 rows suit numbers, but as
    texts or groups of them fill tens of megabytes in the executor and again in
    each of its workers.  Smaller settings stay.  Spark deletes the shuffle files
    of a query when it has ended, since steps hand on stored tables.
    """
    if not 0 < int(spark.conf.get(_BATCH_ROWS)) <= TEXTS_AT_ONCE:
        spark.conf.set(_BATCH_ROWS, TEXTS_AT_ONCE)
    if spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(_BATCH_BYTES)) > BYTES_AT_ONCE:
        spark.conf.set(_BATCH_BYTES, BYTES_AT_ONCE)
    spark.conf.set(_CLEAN_UP, True)


def once(function: Callable) -> Callable:
    """The user-defined ``function``, computed once a row however often its result is used.

    Spark computes a deterministic one again for each filter on its result, in
    further Python workers that receive the texts too and keep their memory.
    """
    return function.asNondeterministic()


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the session's shared checkpoint folder.

    Later readers start from the stored rows: neither a lost executor nor a
    second use computes them again.  Spark deletes the shuffle files of earlier
    steps, and stored tables that no frame reads any more, when the driver collects
    what refers to them.  A driver with little to do seldom does, so each step
    begins with that.
    """
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(ensure_checkpoint_dir(frame.sparkSession))
    context._jvm.System.gc()
    # Only for this table: other checkpoints of the session are not ours to delete.
    conf = context._jsc.sc().conf()
    before = conf.get(_CLEAN_CHECKPOINTS, "false")
    conf.set(_CLEAN_CHECKPOINTS, "true")
    try:
        return frame.checkpoint()
    finally:
        conf.set(_CLEAN_CHECKPOINTS, before)
