"""Batch jobs that write tables: the stages a data team schedules.

Every job reads its inputs as DataFrames, writes Parquet tables under an
output folder it is given, and returns a DataFrame read back from what it
wrote (so callers see exactly the published rows).  Each write replaces the
previous version at that path, which makes every job safe to rerun after a
stop: a rerun ends with the same outputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config as C
from .. import schemas as S
from ..operators import history, readout, reports, scoring
from ..operators.upsert import (
    POST_KEY,
    UPSERT_COLUMNS,
    all_snapshots,
    newest_per_post,
)
from ..sources import landing as LD
from ..sources import keyed, sinks, snapshot_files, snapshots
from . import pipeline


def _out(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table.

    Cuts the lineage: later steps read the stored rows instead of
    recomputing them, and a lost executor costs a re-read, not a rerun.
    """
    sinks.write_table(df, path)
    return spark.read.parquet(path)


# -- TikTok ingest --------------------------------------------------------------

def run_tiktok_ingest(
    spark: SparkSession, tiktok_raw: DataFrame, out_path: str, rules: C.Rules = C.DEFAULT
) -> DataFrame:
    """Newest TikTok export with measures filled, written as the current raw table.

    Fails before writing anything when the export table holds no snapshot.
    """
    current = pipeline.tiktok_current(tiktok_raw, rules)
    sinks.write_table(current, out_path)
    return spark.read.parquet(out_path)


# -- YouTube pull -----------------------------------------------------------------

def snapshot_path(youtube_dir: str, snapshot_name: str) -> str:
    """Folder of one pull snapshot inside a table partitioned by snapshot name."""
    return f"{youtube_dir.rstrip('/')}/snapshot_name={snapshot_name}"


def run_youtube_pull(
    spark: SparkSession,
    roster: DataFrame,
    landing: DataFrame,
    youtube_dir: str,
    snapshot_name: str,
    dropouts_path: str | None = None,
    rules: C.Rules = C.DEFAULT,
) -> bool:
    """Append pull snapshot ``snapshot_name`` to the table at ``youtube_dir``.

    Older snapshots are untouched.  The drop-outs and the snapshot are steps of
    their own: each is skipped once it is complete, so a rerun after a stop does
    what is missing and keeps one copy.  The pull's rows are stored beside the
    table first; without any, no snapshot is published.  Returns whether the
    snapshot exists.
    """
    target = snapshot_path(youtube_dir, snapshot_name)
    if dropouts_path and not sinks.committed(spark, dropouts_path):
        sinks.write_table(pipeline.youtube_pull_dropouts(roster, landing, rules), dropouts_path)
    if sinks.committed(spark, target):
        return True
    staged = f"{youtube_dir.rstrip('/')}_pulled/{snapshot_name}"
    if not sinks.committed(spark, staged):
        rows = pipeline.youtube_pull(roster, landing, snapshot_name, rules)
        sinks.write_table(rows.drop("snapshot_name"), staged)
    pulled = spark.read.parquet(staged)
    if pulled.isEmpty():
        return False
    sinks.write_table(pulled, target)
    return True


def youtube_table(spark: SparkSession, base: DataFrame | None, youtube_dir: str) -> DataFrame:
    """The raw YouTube table: a base table plus snapshots appended by pulls."""
    parts = []
    if base is not None:
        parts.append(base.select(*[f.name for f in S.YOUTUBE_RAW.fields]))
    if sinks.list_dirs(spark, youtube_dir):
        appended = spark.read.parquet(youtube_dir)
        parts.append(
            appended.select(
                *[F.col(f.name).cast(f.dataType.simpleString()) for f in S.YOUTUBE_RAW.fields]
            )
        )
    if not parts:
        raise snapshots.NoSnapshotError("no raw YouTube table or snapshot")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- Snapshots as files -------------------------------------------------------------

def run_analytics_from_files(
    spark: SparkSession, raw_dir: str, out_path: str, rules: C.Rules = C.DEFAULT
) -> DataFrame:
    """Analytics over the newest named export of each platform in ``raw_dir``.

    Fails before it writes anything when a platform has no export.
    """
    rows = []
    for prefix, layout in (("youtube_raw_", S.YOUTUBE_RAW), ("tiktok_raw_", S.TIKTOK_RAW)):
        columns = T.StructType([f for f in layout.fields if f.name != snapshots.SNAPSHOT])
        rows.append(snapshot_files.read_newest_export(spark, raw_dir, prefix, columns))
    return materialize(spark, pipeline.analytics_of(*rows, rules), out_path)


# -- Modeling stage -------------------------------------------------------------

def run_modeling(
    spark: SparkSession,
    youtube_raw: DataFrame,
    tiktok_raw: DataFrame,
    out_dir: str,
    rules: C.Rules = C.DEFAULT,
) -> DataFrame:
    """Analytics, creator scorecard and platform summary, written as tables.

    Both platforms must have a snapshot; otherwise the job fails before it
    writes anything.  Analytics is written once and every later table reads
    the written copy, so normalization runs once.
    """
    names = snapshots.latest_snapshot_names({"youtube": youtube_raw, "tiktok": tiktok_raw})
    yt_name, tt_name = names["youtube"], names["tiktok"]
    from ..operators import ingest, normalize

    yt = normalize.normalize_youtube(
        youtube_raw.where(F.col("snapshot_name") == yt_name), rules
    )
    tt = normalize.normalize_tiktok(
        ingest.tiktok_measures(tiktok_raw.where(F.col("snapshot_name") == tt_name), rules),
        rules,
    )
    analytics = materialize(spark, normalize.build_analytics(yt, tt), _out(out_dir, "analytics"))
    sinks.write_tables(
        {
            _out(out_dir, "creator_scorecard"): scoring.creator_scorecard(analytics, rules),
            _out(out_dir, "platform_summary"): reports.platform_summary(analytics),
        }
    )
    return spark.read.parquet(_out(out_dir, "creator_scorecard")).orderBy(
        *scoring.scorecard_order()
    )


# -- Reporting stage ----------------------------------------------------------------

def run_report_views(
    spark: SparkSession, analytics: DataFrame, out_dir: str, rules: C.Rules = C.DEFAULT
) -> DataFrame:
    """Register analytics and the eight views for SQL, export each view.

    Views are re-registered on every run (an edited definition takes effect)
    and any failing view fails the run.  Returns view name and row count,
    counted from the exported tables.
    """
    views = pipeline.report_views(analytics, rules)
    sinks.register_views({"analytics": analytics, **views})
    sinks.write_tables({_out(out_dir, name): df for name, df in views.items()})
    counts = [
        spark.read.parquet(_out(out_dir, name))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("view_name"), "row_count")
        for name in views
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_csv_export(spark: SparkSession, tables: dict, out_dir: str) -> DataFrame:
    """Export tables as CSV, read each back by column name and profile it.

    One row per table and column: its position in the header, how many values
    it has, the characters of its text and the sum of its counts.
    """
    paths = sinks.export_tables(tables, out_dir, fmt="csv")
    profiles = []
    for name, df in tables.items():
        back = sinks.read_csv_table(spark, paths[name], df.schema)
        none = F.lit(None).cast("bigint")
        columns = []
        for k, f in enumerate(df.schema.fields):
            kind, value = f.dataType.simpleString(), F.col(f"`{f.name}`")
            columns.append(
                F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(k + 1).cast("bigint").alias("position"),
                    F.count(value).alias("value_count"),
                    (F.sum(F.length(value)) if kind == "string" else none).alias("text_length"),
                    (F.sum(value) if kind == "bigint" else none).alias("count_total"),
                )
            )
        profiles.append(back.agg(F.array(*columns).alias("_c")).select(F.inline("_c")))
    return reduce(DataFrame.unionByName, profiles)


# -- Readout ------------------------------------------------------------------------

def run_readout(
    spark: SparkSession,
    analytics: DataFrame,
    scorecard: DataFrame,
    out_dir: str,
    rules: C.Rules = C.DEFAULT,
    top_k: int = 3,
    formats_k: int = 5,
) -> DataFrame:
    """Headline row plus the five readout tables, written under ``out_dir``."""
    tiers = reports.tier_analysis(analytics)
    tables = {
        "platform_totals": readout.platform_totals(analytics),
        "top_performers": readout.top_performers(scorecard, top_k),
        "tier_comparison": readout.tier_comparison(tiers),
        "top_formats": readout.top_formats(reports.format_performance(analytics), formats_k),
        "funnel_distribution": readout.funnel_distribution(reports.funnel_summary(analytics)),
    }
    tables["readout"] = readout.readout_summary(analytics, scorecard)
    sinks.write_tables({_out(out_dir, name): df for name, df in tables.items()})
    return spark.read.parquet(_out(out_dir, "readout"))


# -- Full refresh ---------------------------------------------------------------------

def run_campaign_refresh(
    spark: SparkSession,
    roster: DataFrame,
    landing: DataFrame,
    youtube_base: DataFrame | None,
    tiktok_raw: DataFrame,
    out_dir: str,
    snapshot_name: str,
    rules: C.Rules = C.DEFAULT,
) -> DataFrame:
    """Pull snapshot ``snapshot_name``, then modeling, reports and readout.

    The pull appends to ``out_dir/youtube_raw`` at most once; every later
    table is replaced, so a rerun after a stop ends with the same outputs.
    """
    youtube_dir = _out(out_dir, "youtube_raw")
    run_youtube_pull(
        spark, roster, landing, youtube_dir, snapshot_name,
        dropouts_path=_out(out_dir, "youtube_pull_dropouts"), rules=rules,
    )
    youtube_raw = youtube_table(spark, youtube_base, youtube_dir)
    run_modeling(spark, youtube_raw, tiktok_raw, out_dir, rules)
    analytics = spark.read.parquet(_out(out_dir, "analytics"))
    scorecard = spark.read.parquet(_out(out_dir, "creator_scorecard"))
    run_report_views(spark, analytics, _out(out_dir, "views"), rules)
    return run_readout(spark, analytics, scorecard, _out(out_dir, "readout"), rules)


# -- Landing validation -------------------------------------------------------------

def run_landing_validation(spark: SparkSession, landing: DataFrame, out_dir: str) -> DataFrame:
    """Verdict per landed row; failures to a quarantine table, current rows kept.

    Bodies are validated once into a stored narrow status table.  The
    quarantine and the current responses are joined back to their bodies by
    landing id.
    """
    status = materialize(spark, LD.landing_status(landing), _out(out_dir, "landing_status"))
    verdicts = LD.verdicts_from_status(status)
    sinks.write_table(verdicts, _out(out_dir, "landing_verdicts"))
    v = spark.read.parquet(_out(out_dir, "landing_verdicts"))
    failed = status.where(F.col("_failed").isNotNull()).select("landing_id", F.col("_failed").alias("verdict"))
    quarantine = landing.join(failed, "landing_id").select(*landing.columns, "verdict")
    sinks.write_table(quarantine, _out(out_dir, "landing_quarantine"))
    current_ids = v.where(F.col("verdict") == LD.CURRENT).select("landing_id")
    sinks.write_table(landing.join(current_ids, "landing_id", "left_semi"), _out(out_dir, "landing_current"))
    return v


# -- Keyed analytics upsert ---------------------------------------------------------

def _snapshot_states(platform: str, raw: DataFrame) -> DataFrame:
    """Row count and content hash of each snapshot, whatever the rows' order."""
    content = F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)")).cast("string")
    return (
        raw.where(F.col("snapshot_name").isNotNull())
        .groupBy("snapshot_name")
        .agg(F.count(F.lit(1)).alias("row_count"), content.alias("content"))
        .select(F.lit(platform).alias("platform"), "snapshot_name", "row_count", "content")
    )


def _pending_snapshots(
    spark: SparkSession, youtube_raw: DataFrame, tiktok_raw: DataFrame, record: str
) -> tuple[DataFrame, set]:
    """The state of every snapshot, and platform and name of those that ``record`` lacks."""
    found = _snapshot_states(C.YOUTUBE, youtube_raw).unionByName(_snapshot_states(C.TIKTOK, tiktok_raw))
    # One entry per snapshot: a handful of names per platform, not data rows.
    states = {tuple(r) for r in found.collect()}
    if not states:
        raise snapshots.NoSnapshotError("no snapshot to read")
    known = {tuple(r) for r in spark.read.parquet(record).collect()} if sinks.committed(spark, record) else set()
    return spark.createDataFrame(sorted(states), found.schema).coalesce(1), {s[:2] for s in states - known}


def _rows_of(pending: set, youtube_raw: DataFrame, tiktok_raw: DataFrame, rules: C.Rules) -> DataFrame:
    """The normalized rows of the pending snapshots."""
    youtube, tiktok = ([name for p, name in pending if p == platform] for platform in (C.YOUTUBE, C.TIKTOK))
    return all_snapshots(
        youtube_raw.where(F.col("snapshot_name").isin(youtube)),
        tiktok_raw.where(F.col("snapshot_name").isin(tiktok)),
        rules,
    )


def run_analytics_upsert(
    spark: SparkSession,
    youtube_raw: DataFrame,
    tiktok_raw: DataFrame,
    table_dir: str,
    rules: C.Rules = C.DEFAULT,
) -> DataFrame:
    """Merge new and changed snapshots into the keyed analytics table.

    ``table_dir/merged`` records the state of each snapshot that was merged.  A
    snapshot with late rows differs from its recorded state and is merged again;
    merging keeps the row of the greatest snapshot per post, so repeating a merge
    changes nothing and an older snapshot arriving late never replaces a newer
    row.  The record is written last: a run stopped before it merges again.
    """
    record = _out(table_dir, "merged")
    states, pending = _pending_snapshots(spark, youtube_raw, tiktok_raw, record)
    if pending:
        rows = _rows_of(pending, youtube_raw, tiktok_raw, rules)
        keyed.merge_keyed(rows.select(*UPSERT_COLUMNS), table_dir, POST_KEY, newest_per_post)
        sinks.write_table(states, record)
    return keyed.read_keyed(spark, table_dir).select(*UPSERT_COLUMNS)


# -- Alert log ----------------------------------------------------------------------

# Stated when reading, so that no snapshot name is taken for a date or number.
_SHOWN = (
    "creator_handle string, period_month string, current_er double, prior_er double, "
    "er_pct_change double, alert boolean, platform string, snapshot_name string"
)


def run_alert_log(
    spark: SparkSession,
    youtube_raw: DataFrame,
    tiktok_raw: DataFrame,
    log_dir: str,
    rules: C.Rules = C.DEFAULT,
) -> DataFrame:
    """Log the large drops in engagement that new and changed snapshots show.

    ``log_dir/shown`` holds the alerts of each snapshot, ``log_dir/read`` the state
    of those read, and each run with new snapshots writes the alerts that no run
    reported before to ``log_dir/notices/<number>``.  The record of what was read is
    written last: a run stopped before it reads those snapshots again and reports
    what it had not yet.
    """
    record, shown_dir, notices = (_out(log_dir, name) for name in ("read", "shown", "notices"))
    states, pending = _pending_snapshots(spark, youtube_raw, tiktok_raw, record)
    if pending:
        rows = _rows_of(pending, youtube_raw, tiktok_raw, rules)
        changes = reports.monthly_changes(rows, rules, by=(snapshots.SNAPSHOT,))
        alerts = changes.where(F.col("alert_status") == C.ALERT_DECLINING)
        names = spark.createDataFrame(sorted(pending), "platform string, snapshot_name string")
        # Every snapshot gets at least one row, which replaces those it had.
        found = names.join(alerts, ["platform", "snapshot_name"], "left")
        found = found.withColumn("alert", F.col("alert_status").isNotNull()).drop("alert_status")
        writer = found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("platform", "snapshot_name").parquet(shown_dir)
    log = history.alert_log(spark.read.schema(_SHOWN).parquet(shown_dir))
    if pending:
        reported = [f"{notices}/{k}" for k in sinks.list_dirs(spark, notices) if sinks.committed(spark, f"{notices}/{k}")]
        new = log
        if reported:
            old = spark.read.parquet(*reported)
            same = [log[k].eqNullSafe(old[k]) for k in history.ALERT_KEY]
            new = log.join(old, reduce(Column.__and__, same), "left_anti")
        sinks.write_table(new, f"{notices}/{len(reported)}")
        sinks.write_table(states, record)
    return log
