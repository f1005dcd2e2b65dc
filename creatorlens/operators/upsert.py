"""Keyed analytics: the newest state of every post across all snapshots.

A post's newest state is its normalized row from the greatest snapshot that
holds it; inside one snapshot the greater view count, then like count, wins
and remaining ties are broken by the row's other values so the choice is
deterministic (greatest first, nulls losing).  Picking that row is a maximum over a total order, so merging
snapshots one at a time in any order, or one twice, gives the same table as
merging all at once.  The same function serves a batch rebuild, an
incremental merge (old table plus new rows) and the streaming ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from .. import schemas as S
from .ingest import tiktok_measures
from .normalize import normalize_tiktok, normalize_youtube

UPSERT_COLUMNS = S.ANALYTICS_COLUMNS + ["snapshot_name"]
POST_KEY = ["platform", "video_id"]

# The newest-state order: greater snapshot, then views, likes, publication date,
# engagement rate and creator, then the remaining columns, so the same row wins
# however the rows are grouped.
_FIRST = ["snapshot_name", "view_count", "like_count", "published_date", "engagement_rate", "creator_handle"]
NEWEST_ORDER = _FIRST + [c for c in S.ANALYTICS_COLUMNS if c not in (*_FIRST, *POST_KEY)]


def normalized_youtube_snapshots(raw: DataFrame, rules: C.Rules = C.DEFAULT) -> DataFrame:
    """Every YouTube snapshot normalized, with its snapshot name."""
    return normalize_youtube(raw, rules, keep=("snapshot_name",))


def normalized_tiktok_snapshots(raw: DataFrame, rules: C.Rules = C.DEFAULT) -> DataFrame:
    """Every TikTok snapshot with measures filled, normalized, with its name."""
    return normalize_tiktok(tiktok_measures(raw, rules), rules, keep=("snapshot_name",))


def newest_per_post(rows: DataFrame, columns: list | None = None) -> DataFrame:
    """One row per (platform, video_id) with non-null id: the newest state.

    ``rows`` has the analytics columns plus ``snapshot_name``.  A window with
    a row-number limit of one lets Spark keep only the best row per key in
    each task before the shuffle.  With ``columns`` only those are returned
    and read, besides the ones that decide which row is newest.
    """
    used = NEWEST_ORDER if columns is None else [c for c in NEWEST_ORDER if c in (*_FIRST, *columns)]
    order = [F.col(c).desc_nulls_last() for c in used]
    w = Window.partitionBy("platform", "video_id").orderBy(*order)
    return (
        rows.where(F.col("video_id").isNotNull())
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select(*(columns or UPSERT_COLUMNS))
    )


def all_snapshots(youtube_raw: DataFrame, tiktok_raw: DataFrame, rules: C.Rules = C.DEFAULT) -> DataFrame:
    """Every row of every snapshot of both platforms, normalized, with its snapshot name."""
    youtube = normalized_youtube_snapshots(youtube_raw, rules)
    return youtube.unionByName(normalized_tiktok_snapshots(tiktok_raw, rules))
