"""Report views over the analytics table.

Every view is one grouped aggregate (partial + final hash aggregation, with
Spark's Expand rewrite when a view counts distinct values) followed by a
sort of the small result.  Means are exact decimals rounded once; label
rules read the unrounded means.  Group keys keep null as their own group,
as SQL ``GROUP BY`` does, unless a view says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.numeric import (
    EXACT,
    RATE,
    round_even_to,
    exact_mean,
    exact_sum,
    pct_of_rows,
    round_to,
    to_double,
)

LONG = "bigint"


# -- per-post view -----------------------------------------------------------

def duration_bucket() -> Column:
    d = F.col("duration_sec")
    expr = None
    for bound, label in C.DURATION_BUCKETS:
        expr = F.when(d < bound, F.lit(label)) if expr is None else expr.when(d < bound, F.lit(label))
    return expr.otherwise(F.lit(C.LONGEST_BUCKET))


def overall_performance(mixed: bool = False) -> Column:
    """Label from the two benchmark flags.

    Both Strong: Top Performer; one Strong: Strong; both Weak: Underperformer;
    otherwise Average, or with ``mixed`` 'Mixed' unless both are Average.
    """
    er, rc = F.col("er_flag"), F.col("reach_flag")
    both_strong = (er == "Strong") & (rc == "Strong")
    one_strong = (er == "Strong") | (rc == "Strong")
    both_weak = (er == "Weak") & (rc == "Weak")
    expr = (
        F.when(both_strong, F.lit("Top Performer"))
        .when(one_strong, F.lit("Strong"))
    )
    if mixed:
        both_avg = (er == "Average") & (rc == "Average")
        return (
            expr.when(both_avg, F.lit("Average"))
            .when(both_weak, F.lit("Underperformer"))
            .otherwise(F.lit("Mixed"))
        )
    return expr.when(both_weak, F.lit("Underperformer")).otherwise(F.lit("Average"))


def video_metrics(analytics: DataFrame, mixed: bool = False) -> DataFrame:
    """All analytics columns plus cost per view, share rate, bucket and label."""
    views = F.col("view_count")
    spend = F.col("modeled_spend_usd")
    cpv = F.when((views > 0) & spend.isNotNull(), round_to(spend / views, 6))
    share = F.when(
        (F.col("platform") == F.lit(C.TIKTOK)) & (views > 0),
        round_to(F.col("share_count") / views, 5),
    )
    return analytics.select(
        "*",
        cpv.cast("double").alias("cost_per_view"),
        share.cast("double").alias("share_rate"),
        duration_bucket().alias("duration_bucket"),
        overall_performance(mixed).alias("overall_performance"),
    )


# -- monthly and dimension views ---------------------------------------------

def platform_summary(analytics: DataFrame) -> DataFrame:
    """Per (platform, month), both non-null: totals, mean ER (4 places), counts."""
    keyed = analytics.where(F.col("platform").isNotNull() & F.col("period_month").isNotNull())
    zero = F.lit(0).cast(LONG)
    g = keyed.groupBy("platform", "period_month").agg(
        F.coalesce(F.sum("view_count"), zero).alias("total_views"),
        F.coalesce(F.sum("total_engagements"), zero).alias("total_engagements"),
        exact_mean("engagement_rate").alias("_er"),
        F.coalesce(exact_sum("modeled_spend_usd"), F.lit(0).cast(EXACT)).alias("_spend"),
        F.count("video_id").alias("video_count"),
        F.count_distinct("creator_handle").alias("creator_count"),
    )
    return g.select(
        "platform",
        "period_month",
        "total_views",
        "total_engagements",
        round_even_to("_er", 4).alias("avg_er"),
        round_even_to("_spend", 4).alias("total_spend"),
        F.col("video_count").cast(LONG),
        F.col("creator_count").cast(LONG),
    ).orderBy("platform", "period_month")


def _ordinal(column: str, order: tuple) -> Column:
    c = F.col(column)
    expr = None
    for i, v in enumerate(order):
        expr = F.when(c == v, F.lit(i)) if expr is None else expr.when(c == v, F.lit(i))
    return expr.otherwise(F.lit(len(order)))


def funnel_summary(analytics: DataFrame) -> DataFrame:
    """Per (funnel stage, platform): videos, views, engagements, ER, spend, CPE."""
    g = analytics.groupBy("funnel_stage", "platform").agg(
        F.count_distinct("video_id").alias("video_count"),
        F.sum("view_count").alias("total_views"),
        F.sum("total_engagements").alias("total_engagements"),
        exact_mean("engagement_rate").alias("_er"),
        exact_sum("modeled_spend_usd").alias("_spend"),
        exact_mean("cost_per_engagement").alias("_cpe"),
    )
    return g.select(
        "funnel_stage",
        "platform",
        F.col("video_count").cast(LONG),
        "total_views",
        "total_engagements",
        round_to("_er", 5).alias("avg_er"),
        round_to("_spend", 2).alias("total_spend"),
        round_to("_cpe", 4).alias("avg_cpe"),
    ).orderBy(
        _ordinal("funnel_stage", C.FUNNEL_ORDER),
        F.col("platform").asc_nulls_first(),
        F.col("funnel_stage").asc_nulls_first(),
    )


def _trend_measures() -> list:
    return [
        F.sum("view_count").alias("total_views"),
        F.sum("total_engagements").alias("total_engagements"),
        exact_mean("engagement_rate").alias("_er"),
        exact_sum("modeled_spend_usd").alias("_spend"),
    ]


def _trend_select(g: DataFrame) -> DataFrame:
    return g.select(
        "platform",
        "period_month",
        F.col("active_creators").cast(LONG),
        F.col("video_count").cast(LONG),
        "total_views",
        "total_engagements",
        round_to("_er", 5).alias("avg_er"),
        round_to("_spend", 2).alias("total_spend"),
    ).orderBy(F.col("platform").asc_nulls_first(), F.col("period_month").asc_nulls_first())


def platform_trend(analytics: DataFrame) -> DataFrame:
    """Per (platform, month) present: distinct creators and videos, totals, ER."""
    g = analytics.groupBy("platform", "period_month").agg(
        F.count_distinct("creator_handle").alias("active_creators"),
        F.count_distinct("video_id").alias("video_count"),
        *_trend_measures(),
    )
    return _trend_select(g)


def platform_trend_approx(analytics: DataFrame, lg_k: int = 14) -> DataFrame:
    """``platform_trend`` with sketch-based distinct counts.

    Exact distinct counts need every (group, value) pair shuffled; a
    mergeable HyperLogLog sketch per group (``lg_k`` = 14: about 0.8%
    relative error) aggregates map-side in one shuffle.  Small counts are
    exact because the sketch keeps distinct hashes until it fills.  The sketch
    leaves out empty text, which counts as one value here.
    """

    def with_empty(column: str) -> Column:
        return F.coalesce(F.max((F.col(column) == "").cast("int")), F.lit(0))
    g = analytics.groupBy("platform", "period_month").agg(
        F.hll_sketch_agg("creator_handle", lg_k).alias("_c"),
        F.hll_sketch_agg("video_id", lg_k).alias("_v"),
        with_empty("creator_handle").alias("_c0"),
        with_empty("video_id").alias("_v0"),
        *_trend_measures(),
    )
    g = g.withColumns(
        {
            "active_creators": F.hll_sketch_estimate("_c") + F.col("_c0"),
            "video_count": F.hll_sketch_estimate("_v") + F.col("_v0"),
        }
    )
    return _trend_select(g)


def format_performance(analytics: DataFrame) -> DataFrame:
    """Per (platform, format, stage): videos, ER, reach, WTI, CPE, strong share."""
    keys = ["platform", "content_format", "funnel_stage"]
    g = analytics.groupBy(*keys).agg(
        F.count_distinct("video_id").alias("video_count"),
        exact_mean("engagement_rate").alias("_er"),
        exact_mean("view_reach_ratio").alias("_reach"),
        exact_mean("watch_time_index").alias("_wti"),
        exact_mean("cost_per_engagement").alias("_cpe"),
        pct_of_rows(F.col("er_flag") == "Strong").alias("pct_strong_er"),
    )
    return g.select(
        *keys,
        F.col("video_count").cast(LONG),
        round_to("_er", 5).alias("avg_er"),
        round_to("_reach", 4).alias("avg_reach_ratio"),
        round_to("_wti", 3).alias("avg_wti"),
        round_to("_cpe", 4).alias("avg_cpe"),
        "pct_strong_er",
    ).orderBy(F.col("avg_er").desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys])


def tier_analysis(analytics: DataFrame) -> DataFrame:
    """Per (platform, tier): creators, videos, means, spend, views, views per dollar."""
    g = analytics.groupBy("platform", "tier").agg(
        F.count_distinct("creator_handle").alias("creator_count"),
        F.count_distinct("video_id").alias("video_count"),
        exact_mean("engagement_rate").alias("_er"),
        exact_mean("view_reach_ratio").alias("_reach"),
        exact_mean("cost_per_engagement").alias("_cpe"),
        exact_sum("modeled_spend_usd").alias("_spend"),
        F.sum("view_count").alias("total_views"),
    )
    vpd = F.when(
        F.col("_spend") > 0,
        round_to(F.col("total_views").cast(EXACT) / F.col("_spend"), 2),
    )
    return g.select(
        "platform",
        "tier",
        F.col("creator_count").cast(LONG),
        F.col("video_count").cast(LONG),
        round_to("_er", 5).alias("avg_er"),
        round_to("_reach", 4).alias("avg_reach_ratio"),
        round_to("_cpe", 4).alias("avg_cpe"),
        round_to("_spend", 2).alias("total_spend"),
        "total_views",
        vpd.cast("double").alias("views_per_dollar"),
    ).orderBy(
        F.col("platform").asc_nulls_first(),
        _ordinal("tier", C.TIER_ORDER),
        F.col("tier").asc_nulls_first(),
    )


def campaign_phase(rules: C.Rules = C.DEFAULT) -> Column:
    first, second = rules.phase_cutoffs
    d = F.col("published_date")
    return (
        F.when(d < F.lit(first), F.lit("1_Pre-Campaign"))
        .when(d < F.lit(second), F.lit("2_Mid-Campaign"))
        .otherwise(F.lit("3_Late-Campaign"))
    )


def campaign_phases(analytics: DataFrame, rules: C.Rules = C.DEFAULT) -> DataFrame:
    """Per (platform, phase): videos, ER, reach and views; no post is dropped."""
    g = analytics.withColumn("campaign_phase", campaign_phase(rules)).groupBy(
        "platform", "campaign_phase"
    ).agg(
        F.count_distinct("video_id").alias("video_count"),
        exact_mean("engagement_rate").alias("_er"),
        exact_mean("view_reach_ratio").alias("_reach"),
        F.sum("view_count").alias("total_views"),
    )
    return g.select(
        "platform",
        "campaign_phase",
        F.col("video_count").cast(LONG),
        round_to("_er", 5).alias("avg_er"),
        round_to("_reach", 4).alias("avg_reach_ratio"),
        "total_views",
    ).orderBy(F.col("platform").asc_nulls_first(), F.col("campaign_phase").asc_nulls_first())


# -- alerts -------------------------------------------------------------------

def monthly_changes(
    analytics: DataFrame, rules: C.Rules = C.DEFAULT, markers: bool = False, by: tuple = ()
) -> DataFrame:
    """Monthly ER per creator and platform against the previous active month.

    The previous month is the previous group row (gaps are not filled), so
    the window runs over monthly aggregates only.  Rows without a prior
    value are dropped.  Status compares unrounded means.  With ``by`` the rows
    of each value of those columns are taken by themselves.
    """
    keys = [*by, "creator_handle", "platform"]
    monthly = analytics.groupBy(*keys, "period_month").agg(
        exact_mean("engagement_rate").alias("_cur")
    )
    w = Window.partitionBy(*keys).orderBy(F.col("period_month").asc_nulls_first())
    m = monthly.withColumn("_prev", F.lag("_cur", 1).over(w)).where(F.col("_prev").isNotNull())
    # (cur - prev) / prev first, then * 100: narrow decimals keep nine or
    # more fraction digits, so the half-away-from-zero rounding is exact.
    # Rates too large for them are compared as doubles.
    cur, prev = F.col("_cur").try_cast(RATE), F.col("_prev").try_cast(RATE)
    wide_cur, wide_prev = to_double("_cur"), to_double("_prev")
    exact_change = F.round(((cur - prev) / prev) * F.lit(100), 1).cast("double")
    wide_change = F.round((wide_cur - wide_prev) / wide_prev * 100, 1)
    change = F.when(F.col("_prev") != 0, F.coalesce(exact_change, wide_change))

    def below(share: float) -> Column:
        return F.coalesce(cur < prev * F.lit(share).cast("decimal(6,4)"), wide_cur < wide_prev * share)

    status = (
        F.when(below(rules.alert_declining_ratio), F.lit(C.ALERT_DECLINING))
        .when(below(rules.alert_slight_ratio), F.lit(C.ALERT_SLIGHT))
        .otherwise(F.lit(C.ALERT_STABLE))
    )
    if markers:
        status = F.concat(
            F.when(status == C.ALERT_DECLINING, F.lit(C.ALERT_MARKERS[C.ALERT_DECLINING]))
            .when(status == C.ALERT_SLIGHT, F.lit(C.ALERT_MARKERS[C.ALERT_SLIGHT]))
            .otherwise(F.lit(C.ALERT_MARKERS[C.ALERT_STABLE])),
            F.lit(" "),
            status,
        )
    return m.select(
        *keys,
        "period_month",
        round_to("_cur", 5).alias("current_er"),
        round_to("_prev", 5).alias("prior_er"),
        change.alias("er_pct_change"),
        status.alias("alert_status"),
    )


def engagement_alerts(
    analytics: DataFrame, rules: C.Rules = C.DEFAULT, markers: bool = False
) -> DataFrame:
    """The monthly changes of every creator's ER, the greatest fall first."""
    return monthly_changes(analytics, rules, markers).orderBy(
        F.col("er_pct_change").asc_nulls_first(),
        *[F.col(k).asc_nulls_first() for k in ("creator_handle", "platform", "period_month")],
    )


# -- ingest checks --------------------------------------------------------------

def creator_profile(youtube_latest: DataFrame) -> DataFrame:
    """Per non-null creator: mean views and mean ER (4 places)."""
    g = youtube_latest.where(F.col("creator_handle").isNotNull()).groupBy("creator_handle").agg(
        exact_mean("view_count").alias("_v"), exact_mean("engagement_rate").alias("_er")
    )
    return g.select(
        "creator_handle",
        round_even_to("_v", 4).alias("avg_views"),
        round_even_to("_er", 4).alias("avg_er"),
    )


def tier_profile(tiktok_latest: DataFrame) -> DataFrame:
    """Per non-null tier (exact text): mean ER, view-to-follower ratio and CPE."""
    g = tiktok_latest.where(F.col("tier").isNotNull()).groupBy("tier").agg(
        exact_mean("engagement_rate").alias("_er"),
        exact_mean("view_follower_ratio").alias("_vfr"),
        exact_mean("cost_per_engagement").alias("_cpe"),
    )
    return g.select(
        "tier",
        round_even_to("_er", 4).alias("avg_er"),
        round_even_to("_vfr", 4).alias("avg_view_follower_ratio"),
        round_even_to("_cpe", 4).alias("avg_cpe"),
    )


# -- reconciliation -------------------------------------------------------------

def report_reconciliation(
    analytics: DataFrame, funnel: DataFrame, trend: DataFrame, tiers: DataFrame
) -> DataFrame:
    """Per platform: do the funnel, trend and tier views add up to analytics?

    Views must match exactly; each view's spend total must match within 0.01
    per group of that view (each group rounds its spend to cents).
    """
    zero_l = F.lit(0).cast(LONG)
    base = analytics.groupBy("platform").agg(
        F.coalesce(F.sum("view_count"), zero_l).alias("analytics_views"),
        F.coalesce(exact_sum("modeled_spend_usd"), F.lit(0).cast(EXACT)).alias("_spend"),
    )

    def view_totals(v: DataFrame, name: str) -> DataFrame:
        return v.groupBy("platform").agg(
            F.coalesce(F.sum("total_views"), zero_l).alias(f"{name}_views"),
            F.coalesce(exact_sum("total_spend"), F.lit(0).cast(EXACT)).alias(f"_{name}_spend"),
            F.count(F.lit(1)).alias(f"_{name}_groups"),
        )

    # A null platform is a platform too, so the joins match keys null-safely.
    j = base
    for v, name in ((funnel, "funnel"), (trend, "trend"), (tiers, "tier")):
        totals = view_totals(v, name).withColumnRenamed("platform", "_p")
        j = j.join(totals, j["platform"].eqNullSafe(totals["_p"]), "left").drop("_p")
    views_equal = F.lit(True)
    for name in ("funnel", "trend", "tier"):
        views_equal = views_equal & F.coalesce(
            F.col("analytics_views") == F.coalesce(F.col(f"{name}_views"), zero_l), F.lit(False)
        )
    spend_ok = F.lit(True)
    for name in ("funnel", "trend", "tier"):
        gap = F.abs(F.coalesce(F.col(f"_{name}_spend"), F.lit(0).cast(EXACT)) - F.col("_spend"))
        allowed = F.lit(0.01).cast(EXACT) * F.coalesce(F.col(f"_{name}_groups"), zero_l).cast(EXACT)
        spend_ok = spend_ok & (gap <= allowed + F.lit(1e-9).cast(EXACT))
    return j.select(
        "platform",
        "analytics_views",
        F.coalesce(F.col("funnel_views"), zero_l).alias("funnel_views"),
        F.coalesce(F.col("trend_views"), zero_l).alias("trend_views"),
        F.coalesce(F.col("tier_views"), zero_l).alias("tier_views"),
        to_double("_spend").alias("analytics_spend"),
        (views_equal & spend_ok).alias("balanced"),
    )
