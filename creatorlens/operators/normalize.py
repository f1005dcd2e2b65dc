"""Normalization: raw platform rows to the 26-column analytics table.

Each step is a narrow projection, so reading a snapshot, normalizing both
platforms and the union all run in one stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from .. import schemas as S
from ..functions import sqltext
from ..functions.numeric import nan_to_null, round_scaled_even, with_rounded
from ..functions.text import period_month


def with_modeled_spend_youtube(df: DataFrame, rules: C.Rules = C.DEFAULT) -> DataFrame:
    """Spend = round((views / 1000) * rate, 2), rate by exact tier, else the default."""
    rate = F.coalesce(
        sqltext.lookup(rules.youtube_cpm_by_tier, "tier"),
        F.lit(float(rules.youtube_default_cpm)),
    )
    return with_rounded(
        df, {"modeled_spend_usd": ((F.col("view_count") / F.lit(1000)) * rate, 2)}
    )


def with_cost_per_engagement(df: DataFrame) -> DataFrame:
    """CPE = round(spend / engagements, 4) when engagements > 0, else 0.

    A null operand gives null.
    """
    te = F.col("total_engagements")
    df = with_rounded(df, {"_cpe": (F.when(te > 0, F.col("modeled_spend_usd") / te), 4)})
    cpe = F.when(te > 0, F.col("_cpe")).when(te.isNotNull(), F.lit(0.0))
    return df.withColumn("cost_per_engagement", cpe).drop("_cpe")


def funnel_stage(platform: str, rules: C.Rules = C.DEFAULT) -> Column:
    """Funnel stage by exact content format; the platform default otherwise."""
    return F.coalesce(
        sqltext.lookup(rules.funnel_by_format, "content_format"),
        F.lit(rules.default_funnel[platform]),
    )


def benchmark_flag(value: Column, strong: float, average: float) -> Column:
    """'Strong' at or above ``strong``, 'Average' at or above ``average``, else 'Weak'.

    A missing value (null or NaN) is 'Weak'.
    """
    v = nan_to_null(value)
    return (
        F.when(v >= strong, F.lit("Strong"))
        .when(v >= average, F.lit("Average"))
        .otherwise(F.lit("Weak"))
    )


def with_flags(df: DataFrame, platform: str, rules: C.Rules = C.DEFAULT) -> DataFrame:
    er_s, er_a = rules.er_thresholds[platform]
    rc_s, rc_a = rules.reach_thresholds[platform]
    return df.withColumns(
        {
            "er_flag": benchmark_flag(F.col("engagement_rate"), er_s, er_a),
            "reach_flag": benchmark_flag(F.col("view_reach_ratio"), rc_s, rc_a),
        }
    )


def conform(df: DataFrame, platform: str, keep: tuple = ()) -> DataFrame:
    """Stamp the platform and select the analytics columns in order and type.

    Columns the input lacks are null; extra columns are dropped except those
    named in ``keep``, which follow the analytics columns unchanged.
    """
    present = set(df.columns)
    cols = []
    for f in S.ANALYTICS.fields:
        if f.name == "platform":
            e = sqltext.literal(platform)
        elif f.name in present:
            e = sqltext.name(f.name)
        else:
            e = "NULL"
        cols.append(f"CAST({e} AS {f.dataType.simpleString()}) AS {sqltext.name(f.name)}")
    return df.selectExpr(*cols, *[sqltext.name(k) for k in keep])


def normalize_youtube(
    raw: DataFrame, rules: C.Rules = C.DEFAULT, keep: tuple = ()
) -> DataFrame:
    """Raw YouTube rows (current or older layout) to analytics rows.

    Audience is the subscriber count and engagements are likes plus comments.
    Engagement rate and watch-time index pass through.  When the input has no
    ``view_reach_ratio`` column at all (the older layout), reach is the
    unrounded views over subscribers, reading 0 subscribers as 1.
    """
    df = raw
    if "view_reach_ratio" not in df.columns:
        subs = F.col("subscriber_count")
        den = F.when(subs == 0, F.lit(1)).otherwise(subs)
        df = df.withColumn(
            "view_reach_ratio", F.col("view_count").cast("double") / den
        )
    df = df.withColumns(
        {
            "audience_size": F.col("subscriber_count"),
            "total_engagements": F.col("like_count") + F.col("comment_count"),
            "period_month": period_month("published_date"),
            "share_count": F.lit(None).cast("bigint"),
            "watch_through_rate": F.lit(None).cast("double"),
        }
    )
    df = with_modeled_spend_youtube(df, rules)
    df = with_cost_per_engagement(df)
    df = df.withColumn("funnel_stage", funnel_stage(C.YOUTUBE, rules))
    df = with_flags(df, C.YOUTUBE, rules)
    return conform(df, C.YOUTUBE, keep)


def normalize_tiktok(
    measured: DataFrame, rules: C.Rules = C.DEFAULT, keep: tuple = ()
) -> DataFrame:
    """TikTok rows with measures filled to analytics rows.

    Audience is the follower count, reach the view-to-follower ratio, the
    title is ``format · handle`` (null when either is null) and the
    watch-time index round(duration / 600 * ER * 100, 4).  Engagements,
    spend and CPE pass through.
    """
    wti = round_scaled_even(
        (F.col("duration_sec") / F.lit(600)) * F.col("engagement_rate") * F.lit(100), 4
    )
    df = measured.withColumns(
        {
            "audience_size": F.col("follower_count"),
            "view_reach_ratio": F.col("view_follower_ratio"),
            "watch_time_index": wti,
            "title": F.concat(F.col("content_format"), F.lit(" · "), F.col("tiktok_handle")),
            "period_month": period_month("published_date"),
        }
    )
    df = df.withColumn("funnel_stage", funnel_stage(C.TIKTOK, rules))
    df = with_flags(df, C.TIKTOK, rules)
    return conform(df, C.TIKTOK, keep)


def build_analytics(youtube_norm: DataFrame, tiktok_norm: DataFrame) -> DataFrame:
    """Bag union of normalized YouTube and TikTok rows; nothing is deduplicated."""
    return youtube_norm.unionByName(tiktok_norm)
