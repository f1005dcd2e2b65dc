"""When creators post on the two platforms, and how engagement goes with it.

Both jobs first reduce posts to one row per creator and day.  A creator has at
most one such row for each day of the program, however many posts, so the
windows that follow hold a bounded number of rows per creator and no post is
ever paired with another.

``posts`` has one row per post: platform, creator_handle, published_date,
view_count and engagement_rate.  Posts without a creator or a date are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.numeric import exact_sum, ratio

POST_COLUMNS = ["platform", "creator_handle", "published_date", "view_count", "engagement_rate"]
#: A post follows another closely when it is at most this many days later.
WITHIN_DAYS = 7
_SHORT = {C.YOUTUBE: "youtube", C.TIKTOK: "tiktok"}


def creator_days(posts: DataFrame) -> DataFrame:
    """Per creator and day: views, and the posts and exact sum of rates of each platform."""
    rates = {f"_{p}": F.when(F.col("platform") == label, F.col("engagement_rate")) for label, p in _SHORT.items()}
    measures = [F.sum("view_count").alias("views")]
    for label, p in _SHORT.items():
        measures += [
            F.count_if(F.col("platform") == label).alias(f"{p}_posts"),
            exact_sum(f"_{p}").alias(f"{p}_sum"),
            F.count(f"_{p}").alias(f"{p}_rated"),
        ]
    dated = posts.where(F.col("creator_handle").isNotNull() & F.col("published_date").isNotNull())
    return dated.withColumns(rates).groupBy("creator_handle", "published_date").agg(*measures)


def _mean(platform: str, where: Column | None = None) -> Column:
    """Mean rate of a platform's posts over the days for which ``where`` holds."""
    total, rated = F.col(f"{platform}_sum"), F.col(f"{platform}_rated")
    if where is not None:
        total, rated = F.when(where, total), F.when(where, rated)
    return F.try_divide(F.sum(total), F.sum(rated)).cast("double")


def posting_bursts(posts: DataFrame, within_days: int = WITHIN_DAYS) -> DataFrame:
    """Runs of a creator's posts in which each is at most ``within_days`` after the last.

    A later post opens a new burst.  Posts of one day share a burst, a single
    post is one, and the calendar plays no part.
    """
    by_day = Window.partitionBy("creator_handle").orderBy("published_date")
    gap = F.date_diff("published_date", F.lag("published_date").over(by_day))
    opens = F.coalesce((gap > within_days).cast("int"), F.lit(1))
    numbered = creator_days(posts).withColumn("_opens", opens).withColumn("_burst", F.sum("_opens").over(by_day))
    return (
        numbered.groupBy("creator_handle", "_burst")
        .agg(
            F.min("published_date").alias("burst_start"),
            F.max("published_date").alias("burst_end"),
            F.sum("youtube_posts").alias("youtube_posts"),
            F.sum("tiktok_posts").alias("tiktok_posts"),
            F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("total_views"),
            _mean("youtube").alias("youtube_er"),
            _mean("tiktok").alias("tiktok_er"),
        )
        .drop("_burst")
    )


def cross_platform_sequencing(posts: DataFrame, within_days: int = WITHIN_DAYS) -> DataFrame:
    """Engagement of posts that belong to a YouTube-then-TikTok sequence, and of the rest.

    A YouTube post is sequenced when the creator posts on TikTok 1 to
    ``within_days`` days later, a TikTok post when one on YouTube precedes it so.
    Posts of the same day don't sequence each other.  One row per creator and
    platform, for creators with posts on both.
    """
    days = creator_days(posts).withColumn("_day", F.unix_date("published_date"))
    by_day = Window.partitionBy("creator_handle").orderBy("_day")
    after, before = by_day.rangeBetween(1, within_days), by_day.rangeBetween(-within_days, -1)
    everything = Window.partitionBy("creator_handle")
    marked = days.withColumns(
        {
            "youtube_sequenced": F.coalesce(F.max(F.col("tiktok_posts") > 0).over(after), F.lit(False)),
            "tiktok_sequenced": F.coalesce(F.max(F.col("youtube_posts") > 0).over(before), F.lit(False)),
            "_both": (F.sum("youtube_posts").over(everything) > 0) & (F.sum("tiktok_posts").over(everything) > 0),
        }
    )

    def side(label: str, p: str) -> Column:
        hit = F.col(f"{p}_sequenced")
        return F.struct(
            F.lit(label).alias("platform"),
            F.sum(f"{p}_posts").alias("post_count"),
            F.coalesce(F.sum(F.when(hit, F.col(f"{p}_posts"))), F.lit(0)).cast("bigint").alias("sequenced_count"),
            _mean(p, hit).alias("sequenced_er"),
            _mean(p, ~hit).alias("other_er"),
        )

    sides = F.array(*[side(label, p) for label, p in _SHORT.items()]).alias("_sides")
    per_creator = marked.where("_both").groupBy("creator_handle").agg(sides)
    return per_creator.select("creator_handle", F.inline("_sides")).withColumn(
        "er_ratio", ratio("sequenced_er", "other_er")
    )
