"""Creator rollups, the performance score and the rule-based benchmark view.

Two creator views exist on purpose and give different verdicts:

* the *scorecard* (rollup per creator, platform, tier and campaign, then a
  weighted score on rounded means), which the readout uses, and
* the *benchmark view* (per creator, platform and tier, labels from
  unrounded means against the platform thresholds).

All groupings are hash aggregates with a partial (map-side) phase, so a
creator holding a large share of all posts costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.numeric import (
    EXACT,
    exact_mean,
    exact_sum,
    pct_of_rows,
    round_even_to,
    round_to,
    with_rounded,
)

LONG = "bigint"
ROLLUP_KEYS = ["creator_handle", "platform", "tier", "campaign"]
BENCHMARK_KEYS = ["creator_handle", "platform", "tier"]


def creator_rollup(analytics: DataFrame) -> DataFrame:
    """Per (creator, platform, tier, campaign), all four non-null.

    Counts repeat rows, sums are 0 without values, means skip nulls and
    every float is rounded to five places.
    """
    keyed = analytics.where(
        F.col("creator_handle").isNotNull()
        & F.col("platform").isNotNull()
        & F.col("tier").isNotNull()
        & F.col("campaign").isNotNull()
    )
    zero = F.lit(0).cast(LONG)
    g = keyed.groupBy(*ROLLUP_KEYS).agg(
        F.max("audience_size").alias("audience_size"),
        F.count("video_id").alias("total_videos"),
        F.coalesce(F.sum("view_count"), zero).alias("total_views"),
        F.coalesce(F.sum("total_engagements"), zero).alias("total_engagements"),
        exact_mean("engagement_rate").alias("_er"),
        exact_mean("view_reach_ratio").alias("_reach"),
        F.coalesce(exact_sum("modeled_spend_usd"), F.lit(0).cast(EXACT)).alias("_spend"),
        exact_mean("cost_per_engagement").alias("_cpe"),
        exact_mean("watch_time_index").alias("_wti"),
        pct_of_rows(F.col("er_flag") == "Strong").alias("pct_strong_er"),
    )
    return g.select(
        *ROLLUP_KEYS,
        "audience_size",
        F.col("total_videos").cast(LONG),
        F.col("total_views").cast(LONG),
        F.col("total_engagements").cast(LONG),
        round_even_to("_er", 5).alias("avg_er"),
        round_even_to("_reach", 5).alias("avg_reach_ratio"),
        round_even_to("_spend", 5).alias("total_spend"),
        round_even_to("_cpe", 5).alias("avg_cpe"),
        round_even_to("_wti", 5).alias("avg_wti"),
        "pct_strong_er",
    )


def performance_score(rules: C.Rules = C.DEFAULT) -> Column:
    """Unrounded weighted score on the rounded means; null without ER, reach or WTI.

    100 * (w_er * min(ER / strong ER, cap) + w_reach * min(reach / target, cap)
    + w_wti * min(WTI / WTI target, cap) + w_cpe * K), K = 1 / (1 + CPE) when
    CPE > 0, else 0.5.  Not capped at 100; the scorecard rounds it to one place.
    """
    sr = rules.score
    er, reach, wti, cpe = (
        F.col("avg_er"),
        F.col("avg_reach_ratio"),
        F.col("avg_wti"),
        F.col("avg_cpe"),
    )
    tiktok = F.col("platform") == F.lit(C.TIKTOK)
    strong_er = F.when(tiktok, F.lit(rules.er_thresholds[C.TIKTOK][0])).otherwise(
        F.lit(rules.er_thresholds[C.YOUTUBE][0])
    )
    reach_target = F.lit(sr.default_reach_target)
    for platform, target in sr.reach_target.items():
        reach_target = F.when(F.col("platform") == F.lit(platform), F.lit(target)).otherwise(
            reach_target
        )
    cap = F.lit(sr.cap)
    k = F.when(cpe > 0, F.lit(1.0) / (F.lit(1.0) + cpe)).otherwise(F.lit(0.5))
    raw = (
        F.lit(sr.er_weight) * F.least(er / strong_er, cap)
        + F.lit(sr.reach_weight) * F.least(reach / reach_target, cap)
        + F.lit(sr.wti_weight) * F.least(wti / F.lit(sr.wti_target), cap)
        + F.lit(sr.cpe_weight) * k
    )
    missing = er.isNull() | reach.isNull() | wti.isNull()
    return F.when(missing, F.lit(None).cast("double")).otherwise(F.lit(100.0) * raw)


def recommendation(score: Column, rules: C.Rules = C.DEFAULT) -> Column:
    sr = rules.score
    return (
        F.when(score >= sr.scale_from, F.lit("Scale"))
        .when(score >= sr.optimize_from, F.lit("Optimize"))
        .otherwise(F.lit("Cut"))
    )


def scorecard_order() -> list:
    return [F.col("performance_score").desc_nulls_last()] + [
        F.col(k).asc_nulls_first() for k in ROLLUP_KEYS
    ]


def creator_scorecard(analytics: DataFrame, rules: C.Rules = C.DEFAULT) -> DataFrame:
    """Rollup plus performance score and Scale / Optimize / Cut, best first."""
    r = with_rounded(
        creator_rollup(analytics), {"performance_score": (performance_score(rules), 1)}
    )
    r = r.withColumn("recommendation", recommendation(F.col("performance_score"), rules))
    return r.orderBy(*scorecard_order())


def _benchmark_aggregates(analytics: DataFrame, keys: list) -> DataFrame:
    """Shared measures of the report views; exact (unrounded) means kept."""
    return analytics.groupBy(*keys).agg(
        F.max("audience_size").alias("audience_size"),
        F.count_distinct("video_id").alias("video_count"),
        F.sum("view_count").alias("total_views"),
        F.sum("total_engagements").alias("total_engagements"),
        exact_mean("engagement_rate").alias("_er"),
        exact_mean("view_reach_ratio").alias("_reach"),
        exact_sum("modeled_spend_usd").alias("_spend"),
        exact_mean("cost_per_engagement").alias("_cpe"),
        exact_mean("watch_time_index").alias("_wti"),
        pct_of_rows(F.col("er_flag") == "Strong").alias("pct_strong_er"),
    )


def _benchmark_labels(rules: C.Rules) -> tuple:
    er, reach, cpe = F.col("_er"), F.col("_reach"), F.col("_cpe")
    cpe_class = (
        F.when(cpe <= F.lit(rules.cpe_efficient_max), F.lit("Efficient"))
        .when(cpe <= F.lit(rules.cpe_average_max), F.lit("Average"))
        .otherwise(F.lit("Expensive"))
    )
    yt = F.col("platform") == F.lit(C.YOUTUBE)
    yt_er_s, _ = rules.er_thresholds[C.YOUTUBE]
    yt_rc_s, _ = rules.reach_thresholds[C.YOUTUBE]
    tt_er_s, tt_er_a = rules.er_thresholds[C.TIKTOK]
    tt_rc_s, _ = rules.reach_thresholds[C.TIKTOK]
    er_strong = F.when(yt, F.lit(yt_er_s)).otherwise(F.lit(tt_er_s))
    reach_strong = F.when(yt, F.lit(yt_rc_s)).otherwise(F.lit(tt_rc_s))
    er_floor = F.when(yt, F.lit(rules.youtube_optimize_floor)).otherwise(F.lit(tt_er_a))
    rec = (
        F.when((er >= er_strong) & (reach >= reach_strong), F.lit("Scale"))
        .when(er >= er_floor, F.lit("Optimize"))
        .otherwise(F.lit("Cut"))
    )
    return cpe_class, rec


def benchmark_order() -> list:
    return [F.col("avg_er").desc_nulls_last()] + [
        F.col(k).asc_nulls_first() for k in BENCHMARK_KEYS
    ]


def best_format(analytics: DataFrame) -> DataFrame:
    """Per (creator, platform), both non-null: the format with the highest mean ER.

    A format whose mean is null ranks last; ties go to the smaller format
    text, a null format last.  Aggregate per format first, then rank the few
    format rows of each creator.
    """
    keyed = analytics.where(
        F.col("creator_handle").isNotNull() & F.col("platform").isNotNull()
    )
    per_format = keyed.groupBy("creator_handle", "platform", "content_format").agg(
        exact_mean("engagement_rate").alias("_er")
    )
    w = Window.partitionBy("creator_handle", "platform").orderBy(
        F.col("_er").desc_nulls_last(), F.col("content_format").asc_nulls_last()
    )
    return (
        per_format.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("creator_handle", "platform", F.col("content_format").alias("best_format"))
    )


def creator_benchmarks(
    analytics: DataFrame, rules: C.Rules = C.DEFAULT, with_best_format: bool = False
) -> DataFrame:
    """Benchmark view per (creator, platform, tier); null keys form groups.

    Cost class and recommendation come from unrounded means; the view is
    ordered by rounded mean ER, best first.  ``with_best_format`` adds each
    creator's best format (the standalone definition, used with its rules).
    """
    g = _benchmark_aggregates(analytics, BENCHMARK_KEYS)
    cpe_class, rec = _benchmark_labels(rules)
    g = g.withColumns({"cpe_efficiency": cpe_class, "recommendation": rec})
    cols = [
        *BENCHMARK_KEYS,
        "audience_size",
        F.col("video_count").cast(LONG).alias("video_count"),
        "total_views",
        "total_engagements",
        round_to("_er", 5).alias("avg_er"),
        round_to("_reach", 4).alias("avg_reach_ratio"),
        round_to("_spend", 2).alias("total_spend"),
        round_to("_cpe", 4).alias("avg_cpe"),
        round_to("_wti", 3).alias("avg_wti"),
    ]
    if with_best_format:
        bf = best_format(analytics)
        g = g.join(bf, ["creator_handle", "platform"], "left")
        cols.append("best_format")
    cols += ["pct_strong_er", "cpe_efficiency", "recommendation"]
    return g.select(*cols).orderBy(*benchmark_order())
