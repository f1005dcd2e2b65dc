"""What changed between snapshots: growth of posts, results at equal age, scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from .. import schemas as S
from ..sources import landing as LD
from .ingest import count_of
from .scoring import ROLLUP_KEYS, creator_scorecard

LONG = "bigint"
POST = ["platform", "creator_handle", "video_id"]


def creator_growth(rows: DataFrame) -> DataFrame:
    """Views and engagements each creator's posts gained since they were last listed.

    ``rows`` has the normalized rows of every snapshot with its name.  A post
    counts once per snapshot, with its greatest views and engagements there.  It
    is compared with the nearest older snapshot that lists it, which may be
    several back; a count that fell is a negative gain and a missing one gains 0.
    """
    listed = rows.dropna(subset=[*POST, "snapshot_name"])
    measured = listed.groupBy(*POST, "snapshot_name").agg(
        F.max("view_count").alias("views"), F.max("total_engagements").alias("engagements")
    )
    history = Window.partitionBy(*POST).orderBy("snapshot_name")
    compared = measured.withColumns(
        {
            "_new": F.row_number().over(history) == 1,
            "_views": F.col("views") - F.lag("views").over(history),
            "_engagements": F.col("engagements") - F.lag("engagements").over(history),
        }
    )

    def gained(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(LONG)

    return compared.groupBy("platform", "creator_handle", "snapshot_name").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.count_if("_new").alias("new_posts"),
        gained("_views").alias("views_gained"),
        gained("_engagements").alias("engagements_gained"),
    )


def snapshot_time(name: Column) -> Column:
    """The UTC time in a snapshot's name (``..._YYYYMMDD_HHMMSS``); null without one."""
    stamp = F.regexp_extract(name, r"([0-9]{8}_[0-9]{6})$", 1)
    return F.try_to_timestamp(F.concat(stamp, F.lit(" +0000")), F.lit("yyyyMMdd_HHmmss Z"))


def landed_measurements(landing: DataFrame) -> DataFrame:
    """Counters of every video in every valid statistics response, with their time."""
    bodies = LD.valid_responses(landing, LD.VIDEOS).select(
        "fetched_at", F.explode(F.from_json("body", S.VIDEOS_BODY).getField("items")).alias("item")
    )
    found = F.col("item.statistics")
    engaged = count_of(found.getField("likeCount")) + count_of(found.getField("commentCount"))
    return bodies.where("item.id IS NOT NULL").select(
        F.lit(C.YOUTUBE).alias("platform"),
        F.col("item.id").alias("video_id"),
        F.col("fetched_at").alias("measured_at"),
        count_of(found.getField("viewCount")).alias("view_count"),
        engaged.alias("total_engagements"),
    )


def results_at_age(rows: DataFrame, landing: DataFrame, days: int = 7) -> DataFrame:
    """Each post's counts when first measured at least ``days`` days after publication.

    ``rows`` has the normalized rows of every snapshot; each is a measurement at
    the time in its snapshot's name.  Landed statistics responses measure YouTube
    posts in between.  Of measurements at the same time the greater views, then
    engagements, count.  A post not measured that late has nulls; one that no
    snapshot dates is left out.
    """
    measure = ["platform", "video_id", "measured_at", "view_count", "total_engagements"]
    key = ["platform", "video_id"]
    listed = rows.where(F.col("video_id").isNotNull())
    listed = listed.withColumn("measured_at", snapshot_time(F.col("snapshot_name")))
    posts = listed.groupBy(*key).agg(F.min("published_date").alias("published_date")).where("published_date IS NOT NULL")
    seen = listed.select(*measure).unionByName(landed_measurements(landing))
    # Repeats of a measurement meet before the shuffle.
    seen = seen.groupBy(*key, "measured_at").agg(
        F.max(F.struct("view_count", "total_engagements")).alias("counts")
    )
    old_enough = F.unix_seconds("measured_at") >= (F.unix_date("published_date") + days).cast(LONG) * 86400
    first = F.min_by(F.struct("measured_at", "counts"), F.when(old_enough, F.col("measured_at")))
    return (
        posts.join(seen, key, "left")
        .groupBy(*key, "published_date")
        .agg(first.alias("first"))
        .select(*key, "published_date", "first.measured_at", "first.counts.view_count", "first.counts.total_engagements")
    )


_RANKS = {"Cut": 0, "Optimize": 1, "Scale": 2}


def scorecard_changes(current: DataFrame, previous: DataFrame, rules: C.Rules = C.DEFAULT) -> DataFrame:
    """The creator scorecard of two analytics tables side by side.

    ``change`` is New or Gone for a creator on one side only, Up or Down when
    the recommendation moved, else Same.  Creators match by handle, platform,
    tier and campaign, so a new tier label is one Gone and one New.
    """
    sides = []
    for name, analytics in (("current", current), ("previous", previous)):
        card = creator_scorecard(analytics, rules)
        sides.append(
            card.select(
                *ROLLUP_KEYS,
                F.col("performance_score").alias(f"{name}_score"),
                F.col("recommendation").alias(f"{name}_recommendation"),
            )
        )
    both = sides[0].join(sides[1], ROLLUP_KEYS, "full")
    now, then = (_rank(F.col(f"{side}_recommendation")) for side in ("current", "previous"))
    change = (
        F.when(then.isNull(), "New").when(now.isNull(), "Gone").when(now > then, "Up").when(now < then, "Down")
    ).otherwise("Same")
    return both.select(
        *ROLLUP_KEYS,
        "previous_score",
        "current_score",
        F.round(F.col("current_score") - F.col("previous_score"), 1).alias("score_change"),
        "previous_recommendation",
        "current_recommendation",
        change.alias("change"),
    )


def _rank(recommendation: Column) -> Column:
    rank = F.lit(None).cast("int")
    for label, k in _RANKS.items():
        rank = F.when(recommendation == label, k).otherwise(rank)
    return rank


ALERT_KEY = ["creator_handle", "platform", "period_month"]


def alert_log(shown: DataFrame) -> DataFrame:
    """Each alert once, with the first snapshot that shows it and its values there.

    ``shown`` has the alerts of every snapshot; a snapshot without any has one
    row that is no alert (``alert`` false), so that it counts as the newest.
    """
    # One row per platform.
    newest = shown.groupBy("platform").agg(F.max("snapshot_name").alias("newest"))
    values = ["current_er", "prior_er", "er_pct_change"]
    alerts = shown.where("alert").groupBy(*ALERT_KEY).agg(
        F.min("snapshot_name").alias("first_snapshot"),
        F.min_by(F.struct(*values), "snapshot_name").alias("first"),
        F.max("snapshot_name").alias("last_snapshot"),
    )
    return alerts.join(F.broadcast(newest), "platform").select(
        *ALERT_KEY,
        "first_snapshot",
        *[f"first.{v}" for v in values],
        (F.col("last_snapshot") == F.col("newest")).alias("still_shown"),
    )
