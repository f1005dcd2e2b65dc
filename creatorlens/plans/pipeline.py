"""Composed stages: from raw tables to analytics and the derived views.

These functions wire operators together lazily; nothing runs until an action
or a write.  Inputs are DataFrames so the same stages serve tables read from
any location, snapshots written by an earlier job, or test rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..operators import ingest, normalize, reports, scoring, upsert
from ..sources import snapshots


def tiktok_current(tiktok_raw: DataFrame, rules: C.Rules = C.DEFAULT) -> DataFrame:
    """The newest TikTok snapshot with absent measures filled."""
    return ingest.tiktok_measures(snapshots.read_latest_snapshot(tiktok_raw), rules)


def youtube_current(youtube_raw: DataFrame) -> DataFrame:
    """The newest raw YouTube snapshot."""
    return snapshots.read_latest_snapshot(youtube_raw)


def analytics_from_raw(
    youtube_raw: DataFrame, tiktok_raw: DataFrame, rules: C.Rules = C.DEFAULT
) -> DataFrame:
    """The analytics table over the newest snapshot of each platform.

    Fails when either raw table holds no snapshot.
    """
    names = snapshots.latest_snapshot_names({"youtube": youtube_raw, "tiktok": tiktok_raw})
    return analytics_of(
        youtube_raw.where(F.col(snapshots.SNAPSHOT) == F.lit(names["youtube"])),
        tiktok_raw.where(F.col(snapshots.SNAPSHOT) == F.lit(names["tiktok"])),
        rules,
    )


def analytics_of(youtube_rows: DataFrame, tiktok_rows: DataFrame, rules: C.Rules = C.DEFAULT) -> DataFrame:
    """The analytics table over exactly the given raw rows."""
    yt = normalize.normalize_youtube(youtube_rows, rules)
    tt = normalize.normalize_tiktok(ingest.tiktok_measures(tiktok_rows, rules), rules)
    return normalize.build_analytics(yt, tt)


def previous_analytics(
    youtube_raw: DataFrame, tiktok_raw: DataFrame, rules: C.Rules = C.DEFAULT
) -> DataFrame:
    """Analytics over the second newest snapshot of each table; without one, no rows."""
    rows = []
    for raw in (youtube_raw, tiktok_raw):
        older = snapshots.recent_snapshot_names(raw)[1:]
        rows.append(raw.where(F.col(snapshots.SNAPSHOT).isin(older)))
    return analytics_of(*rows, rules)


def newest_posts(
    youtube_raw: DataFrame, tiktok_raw: DataFrame, columns: list, rules: C.Rules = C.DEFAULT
) -> DataFrame:
    """``columns`` of each post's newest state over all snapshots of both platforms."""
    return upsert.newest_per_post(upsert.all_snapshots(youtube_raw, tiktok_raw, rules), columns)


@dataclass
class LandedAnswers:
    """The four per-creator answers of a YouTube pull, as tables."""

    channels_found: DataFrame
    stats: DataFrame
    videos: DataFrame
    per_video: DataFrame


def landed_answers(landing: DataFrame, rules: C.Rules = C.DEFAULT) -> LandedAnswers:
    return LandedAnswers(
        channels_found=ingest.resolve_channels(landing),
        stats=ingest.channel_stats(landing),
        videos=ingest.recent_videos(landing, rules.videos_per_channel),
        per_video=ingest.video_stats(landing, rules.tags_per_video),
    )


def youtube_pull(
    roster: DataFrame, landing: DataFrame, snapshot_name: str, rules: C.Rules = C.DEFAULT
) -> DataFrame:
    a = landed_answers(landing, rules)
    return ingest.youtube_pull(
        roster, a.channels_found, a.stats, a.videos, a.per_video, snapshot_name
    )


def youtube_pull_dropouts(
    roster: DataFrame, landing: DataFrame, rules: C.Rules = C.DEFAULT
) -> DataFrame:
    a = landed_answers(landing, rules)
    return ingest.youtube_pull_dropouts(roster, a.channels_found, a.stats, a.videos)


# The eight report views, by the names they are registered under for SQL.
def report_views(analytics: DataFrame, rules: C.Rules = C.DEFAULT) -> dict:
    return {
        "vw_creator_video_metrics": reports.video_metrics(analytics),
        "vw_creator_scorecard": scoring.creator_benchmarks(analytics, rules),
        "vw_funnel_stage": reports.funnel_summary(analytics),
        "vw_platform_trend": reports.platform_trend(analytics),
        "vw_format_performance": reports.format_performance(analytics),
        "vw_tier_analysis": reports.tier_analysis(analytics),
        "vw_incrementality_proxy": reports.campaign_phases(analytics, rules),
        "vw_alerts": reports.engagement_alerts(analytics, rules),
    }
