"""Named queries over a folder of input tables.

Each function takes ``(spark, root)``, where ``root`` holds the input tables
(``creator_roster``, ``api_landing``, ``youtube_raw``, ``youtube_raw_legacy``,
``tiktok_raw``), and returns a DataFrame.  Queries that run a writing job
write under a fresh folder inside the session's checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at shared storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import (
    activity,
    forecast,
    history,
    ingest,
    normalize,
    readout,
    reports,
    scoring,
    statistics,
    titles,
    upsert,
)
from ..schemas import YOUTUBE_RAW as YOUTUBE_RAW_SCHEMA
from ..session import new_work_dir
from ..sources import snapshot_files, snapshots
from ..sources.tables import (
    API_LANDING,
    CREATOR_ROSTER,
    TIKTOK_RAW,
    YOUTUBE_RAW,
    YOUTUBE_RAW_LEGACY,
    read_table,
)
from . import jobs, pipeline

# Default name of the snapshot a pull writes; it sorts after the snapshots
# already in the tables.
DEFAULT_PULL_SNAPSHOT = "youtube_raw_20250701_060000"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def analytics(spark: SparkSession, root: str, rules: C.Rules = C.DEFAULT) -> DataFrame:
    return pipeline.analytics_from_raw(
        _t(spark, root, YOUTUBE_RAW), _t(spark, root, TIKTOK_RAW), rules
    )


# -- sources ----------------------------------------------------------------------

def read_latest_tiktok_snapshot(spark, root):
    """Rows of the newest TikTok export snapshot, unchanged."""
    return snapshots.read_latest_snapshot(_t(spark, root, TIKTOK_RAW))


def read_latest_youtube_snapshot(spark, root):
    """Rows of the newest raw YouTube pull snapshot, unchanged."""
    return snapshots.read_latest_snapshot(_t(spark, root, YOUTUBE_RAW))


def read_legacy_snapshot(spark, root):
    """Newest older-layout YouTube snapshot, text cast to types by column name."""
    return snapshots.type_legacy_layout(
        snapshots.read_latest_snapshot(_t(spark, root, YOUTUBE_RAW_LEGACY))
    )


def snapshot_inventory(spark, root):
    """Snapshots per raw table with row and video counts and the newest marked."""
    return snapshots.snapshot_inventory(
        {
            YOUTUBE_RAW: _t(spark, root, YOUTUBE_RAW),
            YOUTUBE_RAW_LEGACY: _t(spark, root, YOUTUBE_RAW_LEGACY),
            TIKTOK_RAW: _t(spark, root, TIKTOK_RAW),
        }
    )


# -- landed responses ----------------------------------------------------------------

def resolve_channels(spark, root):
    """Channel id and title of the first hit of each landed channel search."""
    return ingest.resolve_channels(_t(spark, root, API_LANDING))


def channel_stats(spark, root):
    """Channel name and counters from landed channel responses."""
    return ingest.channel_stats(_t(spark, root, API_LANDING))


def recent_videos(spark, root, n: int = 15):
    """Each channel's newest videos from landed video-list responses."""
    return ingest.recent_videos(_t(spark, root, API_LANDING), n)


def video_stats(spark, root):
    """Per-video counters, duration and tags from landed video responses."""
    return ingest.video_stats(_t(spark, root, API_LANDING))


def duration_seconds(spark, root):
    """Seconds of every distinct landed duration text."""
    return ingest.duration_texts(_t(spark, root, API_LANDING))


def title_formats(spark, root):
    """Content format of each newly listed video from title and duration."""
    landing = _t(spark, root, API_LANDING)
    return ingest.title_formats(ingest.recent_videos(landing), ingest.video_stats(landing))


def youtube_pull(
    spark, root, snapshot_name: str = DEFAULT_PULL_SNAPSHOT, work_dir: str | None = None
):
    """Write a new pull snapshot and its drop-outs; the rows of that snapshot.

    Give the same ``work_dir`` again to resume a pull that was stopped.
    """
    out = work_dir or new_work_dir(spark, "youtube_pull")
    jobs.run_youtube_pull(
        spark, _t(spark, root, CREATOR_ROSTER), _t(spark, root, API_LANDING),
        f"{out}/youtube_raw", snapshot_name, f"{out}/youtube_pull_dropouts",
    )
    none = spark.createDataFrame([], YOUTUBE_RAW_SCHEMA)
    written = jobs.youtube_table(spark, none, f"{out}/youtube_raw")
    return written.where(F.col("snapshot_name") == snapshot_name)


def creator_roster_current(spark, root):
    """The current roster entry of each creator handle."""
    return ingest.current_roster(_t(spark, root, CREATOR_ROSTER))


def youtube_pull_dropouts(spark, root):
    """Roster creators the pull skips, with the first failing step."""
    return pipeline.youtube_pull_dropouts(
        _t(spark, root, CREATOR_ROSTER), _t(spark, root, API_LANDING)
    )


def landing_validation(spark, root):
    """Verdict of every landed response; quarantine and current rows written."""
    return jobs.run_landing_validation(
        spark, _t(spark, root, API_LANDING), new_work_dir(spark, "landing_validation")
    )


# -- TikTok and normalization ------------------------------------------------------------

def tiktok_measures(spark, root):
    """Every TikTok row with absent derived measures filled."""
    return ingest.tiktok_measures(_t(spark, root, TIKTOK_RAW))


def tiktok_ingest(spark, root):
    """Newest TikTok snapshot with measures filled, written as the current table."""
    out = new_work_dir(spark, "tiktok_ingest")
    return jobs.run_tiktok_ingest(spark, _t(spark, root, TIKTOK_RAW), f"{out}/tiktok_raw")


def normalize_youtube(spark, root):
    """Newest YouTube snapshot as analytics rows."""
    return normalize.normalize_youtube(pipeline.youtube_current(_t(spark, root, YOUTUBE_RAW)))


def normalize_tiktok(spark, root):
    """Newest TikTok snapshot, measures filled, as analytics rows."""
    return normalize.normalize_tiktok(pipeline.tiktok_current(_t(spark, root, TIKTOK_RAW)))


def normalize_legacy_youtube(spark, root):
    """Newest older-layout YouTube snapshot as analytics rows."""
    return normalize.normalize_youtube(read_legacy_snapshot(spark, root).drop("view_sub_ratio"))


def build_analytics(spark, root):
    """Write the analytics table: normalized newest snapshots of both platforms."""
    return _written_analytics(spark, root, new_work_dir(spark, "analytics"))


def analytics_upsert(spark, root, work_dir: str | None = None):
    """Keyed analytics over every snapshot; the newest state of each post.

    Give the same ``work_dir`` again to merge what has changed since.
    """
    return jobs.run_analytics_upsert(
        spark,
        _t(spark, root, YOUTUBE_RAW),
        _t(spark, root, TIKTOK_RAW),
        work_dir or new_work_dir(spark, "analytics_upsert"),
    )


def analytics_from_files(spark, root, work_dir: str | None = None):
    """Every raw snapshot published as a named file, then analytics from the newest files."""
    out = work_dir or new_work_dir(spark, "analytics_from_files")
    for table in (YOUTUBE_RAW, TIKTOK_RAW):
        snapshot_files.publish_snapshots(_t(spark, root, table), f"{out}/raw")
    return jobs.run_analytics_from_files(spark, f"{out}/raw", f"{out}/analytics")


# -- history and habits of creators -------------------------------------------------------

def _newest_posts(spark, root, columns: list) -> DataFrame:
    return pipeline.newest_posts(_t(spark, root, YOUTUBE_RAW), _t(spark, root, TIKTOK_RAW), columns)


def cross_platform_sequencing(spark, root):
    """Does a YouTube post followed by a TikTok post go with more engagement on both?"""
    return activity.cross_platform_sequencing(_newest_posts(spark, root, activity.POST_COLUMNS))


def posting_bursts(spark, root):
    """Each creator's posts on both platforms as bursts of activity, with their engagement."""
    return activity.posting_bursts(_newest_posts(spark, root, activity.POST_COLUMNS))


def creator_growth(spark, root):
    """Views and engagements that creators' posts gained from snapshot to snapshot."""
    return history.creator_growth(
        upsert.all_snapshots(_t(spark, root, YOUTUBE_RAW), _t(spark, root, TIKTOK_RAW))
    )


def scorecard_changes(spark, root):
    """Who moved up or down, joined or left the scorecard since the previous snapshots."""
    previous = pipeline.previous_analytics(_t(spark, root, YOUTUBE_RAW), _t(spark, root, TIKTOK_RAW))
    return history.scorecard_changes(analytics(spark, root), previous)


def week_old_results(spark, root):
    """Every post's counts at the first measurement a week after publication."""
    rows = upsert.all_snapshots(_t(spark, root, YOUTUBE_RAW), _t(spark, root, TIKTOK_RAW))
    return history.results_at_age(rows, _t(spark, root, API_LANDING))


def title_copies(spark, root):
    """YouTube posts whose title nearly repeats another creator's earlier one, with its source."""
    out = new_work_dir(spark, "title_copies")
    columns = ["platform", "video_id", "creator_handle", "title", "published_date"]
    posts = _newest_posts(spark, root, columns).where(F.col("platform") == C.YOUTUBE)
    return titles.title_copies(jobs.materialize(spark, posts, f"{out}/posts"))


def expected_views(spark, root, cut_off: dt.date = dt.date(2025, 3, 1)):
    """Views to expect of each post from ``cut_off`` on, learned from the posts before."""
    out = new_work_dir(spark, "expected_views")
    posts = jobs.materialize(spark, _newest_posts(spark, root, forecast.FORECAST_COLUMNS), f"{out}/posts")
    return forecast.expected_views(posts, cut_off)


def alert_log(spark, root, work_dir: str | None = None):
    """Every large drop in engagement once, with the snapshot that first showed it.

    Give the same ``work_dir`` again to read only new snapshots and report only new drops.
    """
    return jobs.run_alert_log(
        spark,
        _t(spark, root, YOUTUBE_RAW),
        _t(spark, root, TIKTOK_RAW),
        work_dir or new_work_dir(spark, "alert_log"),
    )


# -- creators --------------------------------------------------------------------------

def creator_rollup(spark, root):
    """Per creator, platform, tier and campaign: counts, totals and means."""
    return scoring.creator_rollup(analytics(spark, root))


def creator_scorecard(spark, root):
    """Creator rollup with performance score and Scale / Optimize / Cut."""
    return scoring.creator_scorecard(analytics(spark, root))


def creator_scorecard_platform_reach(spark, root):
    """Scorecard scoring TikTok reach against TikTok's own strong benchmark."""
    return scoring.creator_scorecard(analytics(spark, root), C.PLATFORM_REACH)


def creator_benchmarks(spark, root):
    """Benchmark view per creator, platform and tier."""
    return scoring.creator_benchmarks(analytics(spark, root))


def creator_benchmarks_standalone(spark, root):
    """Benchmark view with best format and the stricter YouTube floor."""
    return scoring.creator_benchmarks(analytics(spark, root), C.STANDALONE, with_best_format=True)


def best_format(spark, root):
    """Each creator's best content format per platform by mean ER."""
    return scoring.best_format(analytics(spark, root))


def creator_profile(spark, root):
    """Ingest check: mean views and ER per creator in the newest YouTube pull."""
    return reports.creator_profile(pipeline.youtube_current(_t(spark, root, YOUTUBE_RAW)))


def tier_profile(spark, root):
    """Ingest check: mean ER, reach and CPE per tier in the newest TikTok export."""
    return reports.tier_profile(pipeline.tiktok_current(_t(spark, root, TIKTOK_RAW)))


# -- report views -----------------------------------------------------------------------

def video_metrics(spark, root):
    return reports.video_metrics(analytics(spark, root))


def video_metrics_mixed(spark, root):
    return reports.video_metrics(analytics(spark, root), mixed=True)


def platform_summary(spark, root):
    return reports.platform_summary(analytics(spark, root))


def funnel_summary(spark, root):
    return reports.funnel_summary(analytics(spark, root))


def platform_trend(spark, root):
    return reports.platform_trend(analytics(spark, root))


def platform_trend_approx(spark, root):
    return reports.platform_trend_approx(analytics(spark, root))


def format_performance(spark, root):
    return reports.format_performance(analytics(spark, root))


def tier_analysis(spark, root):
    return reports.tier_analysis(analytics(spark, root))


def campaign_phases(spark, root):
    return reports.campaign_phases(analytics(spark, root))


def engagement_alerts(spark, root):
    return reports.engagement_alerts(analytics(spark, root))


def engagement_alerts_emoji(spark, root):
    return reports.engagement_alerts(analytics(spark, root), markers=True)


def report_cube(spark, root):
    """Totals of every combination of the report dimensions with all subtotals, as a table."""
    out = new_work_dir(spark, "report_cube")
    return jobs.materialize(spark, statistics.report_cube(analytics(spark, root)), f"{out}/report_cube")


def engagement_percentiles(spark, root):
    """Engagement percentiles per tier and month, and over all months, from stored sketches."""
    out = new_work_dir(spark, "engagement_percentiles")
    summary = jobs.materialize(spark, statistics.engagement_summary(analytics(spark, root)), f"{out}/summary")
    return statistics.percentiles(summary.unionByName(statistics.combine_months(summary)))


def phase_change_confidence(spark, root):
    """Did engagement change between campaign phases by more than chance?"""
    return statistics.phase_change_confidence(analytics(spark, root))


def report_reconciliation(spark, root):
    """Do the funnel, trend and tier views add up to analytics per platform?"""
    a = analytics(spark, root)
    return reports.report_reconciliation(
        a, reports.funnel_summary(a), reports.platform_trend(a), reports.tier_analysis(a)
    )


# -- readout -------------------------------------------------------------------------------

def platform_totals(spark, root):
    return readout.platform_totals(analytics(spark, root))


def program_totals(spark, root):
    return readout.program_totals(analytics(spark, root))


def top_performers(spark, root, k: int = 3):
    return readout.top_performers(scoring.creator_scorecard(analytics(spark, root)), k)


def tier_comparison(spark, root):
    return readout.tier_comparison(reports.tier_analysis(analytics(spark, root)))


def top_formats(spark, root, k: int = 5):
    return readout.top_formats(reports.format_performance(analytics(spark, root)), k)


def funnel_distribution(spark, root):
    return readout.funnel_distribution(reports.funnel_summary(analytics(spark, root)))


def budget_reallocation(spark, root):
    return readout.budget_reallocation(scoring.creator_scorecard(analytics(spark, root)))


def reallocation_plan(spark, root):
    """Planned spend of every creator when the money of those to cut moves on."""
    return readout.reallocation_plan(scoring.creator_scorecard(analytics(spark, root)))


def cpe_gap(spark, root):
    return readout.cpe_gap(scoring.creator_scorecard(analytics(spark, root)))


# -- stage runs --------------------------------------------------------------------------

def creator_scorecard_run(spark, root):
    """Modeling stage: writes analytics, scorecard and platform summary."""
    return jobs.run_modeling(
        spark,
        _t(spark, root, YOUTUBE_RAW),
        _t(spark, root, TIKTOK_RAW),
        new_work_dir(spark, "modeling"),
    )


def _written_analytics(spark, root, out: str) -> DataFrame:
    """Analytics written once under ``out``, so every later table reads it."""
    return jobs.materialize(spark, analytics(spark, root), f"{out}/analytics")


def report_views_run(spark, root):
    """Reporting stage: registers and exports the eight views; row counts."""
    out = new_work_dir(spark, "report_views")
    return jobs.run_report_views(spark, _written_analytics(spark, root, out), out)


def readout_run(spark, root):
    """Readout: headline row, with the five readout tables written."""
    out = new_work_dir(spark, "readout")
    a = _written_analytics(spark, root, out)
    scorecard = jobs.materialize(spark, scoring.creator_scorecard(a), f"{out}/creator_scorecard")
    return jobs.run_readout(spark, a, scorecard, out)


def report_csv_export(spark, root):
    """Analytics, the report views and the older-layout table as CSV, profiled."""
    out = new_work_dir(spark, "csv_export")
    a = _written_analytics(spark, root, out)
    tables = {"analytics": a, **pipeline.report_views(a), YOUTUBE_RAW_LEGACY: _t(spark, root, YOUTUBE_RAW_LEGACY)}
    return jobs.run_csv_export(spark, tables, f"{out}/csv")


def campaign_refresh(
    spark, root, snapshot_name: str = DEFAULT_PULL_SNAPSHOT, work_dir: str | None = None
):
    """Full refresh from landed responses to the readout row.

    Give the same ``work_dir`` again to resume a refresh that was stopped.
    """
    return jobs.run_campaign_refresh(
        spark,
        _t(spark, root, CREATOR_ROSTER),
        _t(spark, root, API_LANDING),
        _t(spark, root, YOUTUBE_RAW),
        _t(spark, root, TIKTOK_RAW),
        work_dir or new_work_dir(spark, "campaign_refresh"),
        snapshot_name,
    )


# -- streaming ------------------------------------------------------------------------------

def tiktok_stream_ingest(spark, root, work_dir: str | None = None):
    """TikTok rows consumed as a stream into the keyed analytics table."""
    from ..streaming.tiktok_stream import run_tiktok_stream

    return run_tiktok_stream(spark, f"{root.rstrip('/')}/{TIKTOK_RAW}.parquet",
                             work_dir or new_work_dir(spark, "tiktok_stream"))


def landing_stream_validation(spark, root, work_dir: str | None = None):
    """Landed responses consumed as a stream: quarantine and current responses."""
    from ..streaming.landing_stream import run_landing_stream

    return run_landing_stream(spark, f"{root.rstrip('/')}/{API_LANDING}.parquet",
                              work_dir or new_work_dir(spark, "landing_stream"))
