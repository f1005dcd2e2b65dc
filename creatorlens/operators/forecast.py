"""What a creator's next post is worth: views to expect before it is published."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .history import snapshot_time

FORECAST_COLUMNS = ["platform", "video_id", "creator_handle", "published_date", "audience_size", "view_count", "snapshot_name"]
#: Days after publication at which views have clearly grown further.
AGES = (7, 30, 90)
#: So many posts count as much as what is known without them.
PRIOR_POSTS = 20
_ACCURACY = 1000


def _age_class(days: Column) -> Column:
    """0 for posts just published up to ``len(AGES)``, also if the age isn't known."""
    found = F.lit(len(AGES))
    for k, limit in reversed(list(enumerate(AGES))):
        found = F.when(days < limit, k).otherwise(found)
    return found


def _towards(value: str, count: str, otherwise: str) -> Column:
    """``value``, found from ``count`` rows, drawn towards what holds without it."""
    n = F.coalesce(F.col(count), F.lit(0))
    return (F.coalesce(F.col(value), F.lit(0.0)) * n + F.col(otherwise) * PRIOR_POSTS) / (n + PRIOR_POSTS)


def expected_views(posts: DataFrame, cut_off: dt.date) -> DataFrame:
    """Expected views of each post published on or after ``cut_off``.

    ``posts`` has one row per post with ``FORECAST_COLUMNS``.  Views are taken
    relative to the audience, on a log scale, since few posts go far beyond the
    usual.  Posts before the cut-off tell the median of their platform, how it
    depends on a post's age when its snapshot was taken, and how far each creator
    lies above or below it; age and creator count for more the more posts they
    have.  A post without audience is given the platform's median audience; on a
    platform without earlier posts 0 views are expected.  Of later posts only
    platform, creator, audience and dates are used.
    """
    age = F.date_diff(F.to_date(snapshot_time(F.col("snapshot_name"))), F.col("published_date"))
    dated = posts.dropna(subset=["creator_handle", "published_date"]).withColumn("age", _age_class(age))
    reach = F.ln((F.col("view_count") + 1) / (F.col("audience_size") + 1))
    earlier = dated.where((F.col("published_date") < F.lit(cut_off)) & (F.col("audience_size") > 0) & (F.col("view_count") >= 0))
    earlier = earlier.select("platform", "creator_handle", "age", "audience_size", reach.alias("reach"))

    def median(column: str) -> Column:
        return F.percentile_approx(column, 0.5, _ACCURACY)

    usual = earlier.groupBy("platform").agg(median("reach").alias("usual"), median("audience_size").alias("usual_audience"))
    aged = earlier.groupBy("platform", "age").agg(median("reach").alias("aged"), F.count(F.lit(1)).alias("aged_posts"))
    # A row per platform and age: small whatever the number of posts.
    levels = aged.join(usual, "platform").select(
        "platform", "age", _towards("aged", "aged_posts", "usual").alias("level")
    )
    above = (
        earlier.join(F.broadcast(levels), ["platform", "age"])
        .groupBy("platform", "creator_handle")
        .agg((F.sum(F.col("reach") - F.col("level")) / (F.count(F.lit(1)) + PRIOR_POSTS)).alias("above"))
    )
    later = (
        dated.where(F.col("published_date") >= F.lit(cut_off))
        .join(F.broadcast(usual), "platform", "left")
        .join(F.broadcast(levels), ["platform", "age"], "left")
        .join(above, ["platform", "creator_handle"], "left")
    )
    audience = F.when(F.col("audience_size") > 0, F.col("audience_size")).otherwise(F.col("usual_audience"))
    log_reach = F.coalesce("level", "usual") + F.coalesce("above", F.lit(0.0))
    views = F.greatest(F.exp(log_reach) * (audience + 1) - 1, F.lit(0.0))
    return later.select(
        "platform", "video_id", "creator_handle", "view_count", F.coalesce(views, F.lit(0.0)).alias("expected_views")
    )
