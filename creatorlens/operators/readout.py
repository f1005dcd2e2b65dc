"""Executive readout: headline totals, top lists and the budget signal.

Each function returns a small DataFrame of numbers; formatting is left to the
caller.  Global totals are single aggregates (partial per task, one final
row); top lists are ``orderBy().limit(k)``, which Spark runs as a bounded
top-k per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.numeric import EXACT, exact_mean, exact_sum, to_double
from .scoring import scorecard_order

LONG = "bigint"


def platform_totals(analytics: DataFrame) -> DataFrame:
    """Totals per platform, always one row for each of YouTube and TikTok.

    The aggregate is joined onto a two-row table of platform names, so a
    platform without posts appears with zero totals and null means.
    """
    spark: SparkSession = analytics.sparkSession
    names = spark.createDataFrame([(p,) for p in C.PLATFORMS], "platform string")
    g = analytics.where(F.col("platform").isin(*C.PLATFORMS)).groupBy("platform").agg(
        F.count_distinct("creator_handle").alias("creator_count"),
        F.count_distinct("video_id").alias("video_count"),
        F.sum("view_count").alias("total_views"),
        F.sum("total_engagements").alias("total_engagements"),
        exact_mean("engagement_rate").alias("_er"),
        exact_sum("modeled_spend_usd").alias("_spend"),
        exact_mean("cost_per_engagement").alias("_cpe"),
    )
    zero = F.lit(0).cast(LONG)
    j = names.join(F.broadcast(g), "platform", "left")
    order = F.when(F.col("platform") == C.YOUTUBE, 0).otherwise(1)
    return j.select(
        "platform",
        F.coalesce(F.col("creator_count"), zero).cast(LONG).alias("creator_count"),
        F.coalesce(F.col("video_count"), zero).cast(LONG).alias("video_count"),
        F.coalesce(F.col("total_views"), zero).alias("total_views"),
        F.coalesce(F.col("total_engagements"), zero).alias("total_engagements"),
        (F.lit(100.0) * to_double("_er")).alias("avg_er_pct"),
        to_double(F.coalesce(F.col("_spend"), F.lit(0).cast(EXACT))).alias("total_spend"),
        to_double("_cpe").alias("avg_cpe"),
    ).orderBy(order)


def program_totals(analytics: DataFrame) -> DataFrame:
    """One row of program totals and the blended CPE (spend over engagements)."""
    zero = F.lit(0).cast(LONG)
    g = analytics.agg(
        F.coalesce(F.sum("view_count"), zero).alias("total_views"),
        F.coalesce(F.sum("total_engagements"), zero).alias("total_engagements"),
        F.coalesce(exact_sum("modeled_spend_usd"), F.lit(0).cast(EXACT)).alias("_spend"),
    )
    blended = F.when(
        F.col("total_engagements") != 0,
        to_double("_spend") / to_double("total_engagements"),
    ).otherwise(F.lit(0.0))
    return g.select(
        "total_views",
        "total_engagements",
        to_double("_spend").alias("total_spend"),
        blended.alias("blended_cpe"),
    )


def top_performers(scorecard: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` Scale rows of the scorecard in its order, ranked 1..k.

    Scale rows are sorted first and the filter is applied after the limit: a
    filter below the sort would be pushed into the scorecard projection and
    recompute the whole score expression for the predicate.
    """
    scale = F.col("recommendation") == "Scale"
    top = scorecard.orderBy(scale.desc(), *scorecard_order()).limit(k).where(scale)
    w = Window.orderBy(*scorecard_order())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "creator_handle",
        "platform",
        "tier",
        "avg_er",
        "avg_reach_ratio",
        "avg_cpe",
        "performance_score",
    )


def tier_comparison(tiers: DataFrame, platform: str = C.TIKTOK) -> DataFrame:
    """Every tier row of one platform from the tier view."""
    return tiers.where(F.col("platform") == platform).select(
        "tier", "avg_er", "avg_reach_ratio", "avg_cpe", "views_per_dollar"
    )


def top_formats(formats: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` format rows with the highest rounded mean ER, ranked 1..k."""
    order = [F.col("avg_er").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ("platform", "content_format", "funnel_stage")
    ]
    top = formats.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "platform",
        "content_format",
        "funnel_stage",
        "avg_er",
        "avg_cpe",
        "pct_strong_er",
    )


def funnel_distribution(funnel: DataFrame) -> DataFrame:
    """The funnel view narrowed to stage, platform, videos, views and ER."""
    return funnel.select("funnel_stage", "platform", "video_count", "total_views", "avg_er")


def budget_reallocation(scorecard: DataFrame) -> DataFrame:
    """Scorecard rows to scale and to cut, and the spend on rows to cut."""
    rec = F.col("recommendation")
    g = scorecard.agg(
        F.count_if(rec == "Scale").alias("scale_count"),
        F.count_if(rec == "Cut").alias("cut_count"),
        F.coalesce(
            F.sum(F.when(rec == "Cut", F.col("total_spend").cast(EXACT))),
            F.lit(0).cast(EXACT),
        ).alias("_cut"),
    )
    return g.select(
        F.col("scale_count").cast(LONG),
        F.col("cut_count").cast(LONG),
        to_double("_cut").alias("cut_spend"),
    )


def cpe_gap(scorecard: DataFrame) -> DataFrame:
    """Mean creator CPE on each platform and the YouTube-to-TikTok ratio."""
    p = F.col("platform")
    g = scorecard.agg(
        F.avg(F.when(p == C.YOUTUBE, F.col("avg_cpe").cast(EXACT))).alias("_yt"),
        F.avg(F.when(p == C.TIKTOK, F.col("avg_cpe").cast(EXACT))).alias("_tt"),
    )
    yt, tt = to_double("_yt"), to_double("_tt")
    return g.select(
        yt.alias("youtube_avg_cpe"),
        tt.alias("tiktok_avg_cpe"),
        F.try_divide(yt, F.when(tt != 0, tt)).alias("cpe_gap_ratio"),
    )


def readout_summary(analytics: DataFrame, scorecard: DataFrame) -> DataFrame:
    """One headline row: program totals, budget signal and CPE gap.

    The analytics rows and scorecard rows are stacked with a tag and reduced
    by one global aggregate, so the three results meet without a join.
    """
    exact0 = F.lit(0).cast(EXACT)
    zero = F.lit(0).cast(LONG)
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast(EXACT)
    a = analytics.select(
        F.lit("a").alias("_src"),
        F.col("view_count").cast(LONG).alias("_views"),
        F.col("total_engagements").cast(LONG).alias("_eng"),
        F.col("modeled_spend_usd").cast(EXACT).alias("_spend"),
        null_s.alias("_rec"),
        null_s.alias("_platform"),
        null_d.alias("_cpe"),
    )
    s = scorecard.select(
        F.lit("s").alias("_src"),
        F.lit(None).cast(LONG).alias("_views"),
        F.lit(None).cast(LONG).alias("_eng"),
        F.col("total_spend").cast(EXACT).alias("_spend"),
        F.col("recommendation").alias("_rec"),
        F.col("platform").alias("_platform"),
        F.col("avg_cpe").cast(EXACT).alias("_cpe"),
    )
    src, rec, plat = F.col("_src"), F.col("_rec"), F.col("_platform")
    is_a, is_s = src == "a", src == "s"
    g = a.unionByName(s).agg(
        F.coalesce(F.sum(F.when(is_a, F.col("_views"))), zero).alias("total_views"),
        F.coalesce(F.sum(F.when(is_a, F.col("_eng"))), zero).alias("total_engagements"),
        F.coalesce(F.sum(F.when(is_a, F.col("_spend"))), exact0).alias("_spend_total"),
        F.count_if(is_s & (rec == "Scale")).alias("scale_count"),
        F.count_if(is_s & (rec == "Cut")).alias("cut_count"),
        F.coalesce(F.sum(F.when(is_s & (rec == "Cut"), F.col("_spend"))), exact0).alias("_cut"),
        F.avg(F.when(is_s & (plat == C.YOUTUBE), F.col("_cpe"))).alias("_yt"),
        F.avg(F.when(is_s & (plat == C.TIKTOK), F.col("_cpe"))).alias("_tt"),
    )
    blended = F.when(
        F.col("total_engagements") != 0,
        to_double("_spend_total") / to_double("total_engagements"),
    ).otherwise(F.lit(0.0))
    yt, tt = to_double("_yt"), to_double("_tt")
    return g.select(
        "total_views",
        "total_engagements",
        to_double("_spend_total").alias("total_spend"),
        blended.alias("blended_cpe"),
        F.col("scale_count").cast(LONG),
        F.col("cut_count").cast(LONG),
        to_double("_cut").alias("cut_spend"),
        yt.alias("youtube_avg_cpe"),
        tt.alias("tiktok_avg_cpe"),
        F.try_divide(yt, F.when(tt != 0, tt)).alias("cpe_gap_ratio"),
    )


# -- next quarter's budget --------------------------------------------------------

SMALL_TIERS = ("Nano", "Micro")


def reallocation_plan(scorecard: DataFrame) -> DataFrame:
    """Move the spend of rows to cut to the small TikTok creators to scale.

    Every campaign keeps its own money.  Receivers share what is freed in
    proportion to what they spend now; in a campaign without one nothing moves.
    Engagements are expected to follow the spend.
    """
    rec, spend = F.col("recommendation"), F.col("total_spend")
    small = (F.col("platform") == C.TIKTOK) & F.col("tier").isin(*SMALL_TIERS)
    receives = (rec == "Scale") & small & (spend > 0)
    cut = rec == "Cut"
    money = scorecard.groupBy("campaign").agg(
        F.coalesce(F.sum(F.when(cut, spend)), F.lit(0.0)).alias("_freed"),
        F.sum(F.when(receives, spend)).alias("_receiving"),
    )
    moves = F.col("_receiving").isNotNull()
    planned = (
        F.when(cut & moves, F.lit(0.0))
        .when(receives, spend + F.col("_freed") * spend / F.col("_receiving"))
        .otherwise(spend)
    )
    engagements = F.col("total_engagements").cast("double")
    return scorecard.join(money, "campaign").select(
        "creator_handle",
        "platform",
        "tier",
        "campaign",
        "recommendation",
        spend.alias("current_spend"),
        planned.alias("planned_spend"),
        F.when(spend == 0, engagements).otherwise(engagements * planned / spend).alias("expected_engagements"),
    )
