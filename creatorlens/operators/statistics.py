"""Subtotals, percentiles and confidence of the reports.

Each job first reduces posts to a small table: combinations of dimensions,
sketches, or sums per creator.  What follows works on that table, so neither the
number of subtotals nor of resamples multiplies the posts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.numeric import exact_sum
from .reports import campaign_phase

LONG = "bigint"

# -- subtotals ------------------------------------------------------------------------

CUBE_DIMENSIONS = ["platform", "campaign", "tier", "content_format", "period_month"]


def _members(analytics: DataFrame, column: str, dimensions: list) -> DataFrame:
    """How many values of ``column`` occur in exactly each set of combinations.

    Most posts have one combination and a creator has few, so there are about as
    many distinct sets as combinations, however many posts there are.
    """
    named = analytics.where(F.col(column).isNotNull())
    sets = named.groupBy(column).agg(F.array_sort(F.collect_set(F.struct(*dimensions))).alias("combinations"))
    return sets.groupBy("combinations").agg(F.count(F.lit(1)).alias("members"))


def report_cube(analytics: DataFrame, dimensions: list | None = None) -> DataFrame:
    """Totals for every combination of the dimensions, with all subtotals.

    ``grouped_by`` names the dimensions of a row's grouping; the others are null
    there, and so may be a dimension that is grouped by.  Distinct creators and
    posts are exact: each value knows the combinations it occurs in, and counts
    once wherever several of them fall into the same subtotal.
    """
    dims = dimensions or CUBE_DIMENSIONS
    measures = {"creators": LONG, "videos": LONG, "views": LONG, "engagements": LONG, "spend": "decimal(38,18)",
                "rates": "decimal(38,18)", "rated": LONG}
    sums = analytics.groupBy(*dims).agg(
        F.sum("view_count").alias("views"),
        F.sum("total_engagements").alias("engagements"),
        exact_sum("modeled_spend_usd").alias("spend"),
        exact_sum("engagement_rate").alias("rates"),
        F.count("engagement_rate").alias("rated"),
    )
    parts = [
        sums.withColumn("combinations", F.array(F.struct(*dims))),
        _members(analytics, "creator_handle", dims).withColumnRenamed("members", "creators"),
        _members(analytics, "video_id", dims).withColumnRenamed("members", "videos"),
    ]
    whole = None
    for part in parts:
        missing = {m: F.lit(None).cast(t) for m, t in measures.items() if m not in part.columns}
        part = part.withColumns(missing).select("combinations", *measures)
        whole = part if whole is None else whole.unionByName(part)

    kept = {d: F.col("grouping").bitwiseAND(1 << k) != 0 for k, d in enumerate(dims)}
    grouped_by = F.concat_ws(",", *[F.when(on, F.lit(d)) for d, on in kept.items()])
    projected = F.transform(
        "combinations", lambda c: F.struct(*[F.when(on, c.getField(d)).alias(d) for d, on in kept.items()])
    )
    groupings = F.explode(F.array(*[F.lit(k) for k in range(1 << len(dims))])).alias("grouping")
    spread = whole.select("*", groupings).select(
        grouped_by.alias("grouped_by"), F.explode(F.array_distinct(projected)).alias("at"), *measures
    )
    zero = F.lit(0).cast(LONG)
    return spread.groupBy("grouped_by", *[F.col(f"at.{d}").alias(d) for d in dims]).agg(
        F.coalesce(F.sum("creators"), zero).alias("creator_count"),
        F.coalesce(F.sum("videos"), zero).alias("video_count"),
        F.sum("views").alias("total_views"),
        F.sum("engagements").alias("total_engagements"),
        F.sum("spend").cast("double").alias("total_spend"),
        F.try_divide(F.sum("rates"), F.sum("rated")).cast("double").alias("avg_er"),
    )


# -- percentiles ----------------------------------------------------------------------

SHARES = (0.10, 0.25, 0.50, 0.75, 0.90)
#: Size of the quantile sketches: a rank is off by under 0.2% of the rows.
SKETCH_SIZE = 2048
EVERY_MONTH = "all"
_GROUP = ["platform", "tier"]


def engagement_summary(analytics: DataFrame) -> DataFrame:
    """A mergeable sketch of the engagement rates per platform, tier and month.

    This is what to store: the percentiles of any months together come from
    merging their sketches, without the posts.
    """
    rated = analytics.where(F.col("engagement_rate").isNotNull() & ~F.isnan("engagement_rate"))
    return rated.groupBy(*_GROUP, "period_month").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.kll_sketch_agg_double("engagement_rate", SKETCH_SIZE).alias("rates"),
    )


def combine_months(summary: DataFrame, label: str = EVERY_MONTH) -> DataFrame:
    """The summary of all months in ``summary`` together, as one month called ``label``."""
    return summary.groupBy(*_GROUP).agg(
        F.lit(label).alias("period_month"),
        F.sum("post_count").alias("post_count"),
        F.kll_merge_agg_double("rates", SKETCH_SIZE).alias("rates"),
    )


def percentiles(summary: DataFrame) -> DataFrame:
    """Percentiles of the engagement rate in each row of a summary; each is a rate of a post."""
    found = [
        F.kll_sketch_get_quantile_double("rates", F.lit(share)).alias(f"er_p{round(share * 100)}") for share in SHARES
    ]
    return summary.select(*_GROUP, "period_month", "post_count", *found)


# -- confidence of the phases' change ---------------------------------------------------

#: Resamples drawn, and how many of them count: those nearest to the number of creators.
RESAMPLES, COUNTED = 4000, 2000
_BEFORE, *_LATER = ("1_Pre-Campaign", "2_Mid-Campaign", "3_Late-Campaign")


def _times_drawn() -> Column:
    """How often a creator is in a resample, from a hash of both.

    Drawing as many creators as there are gives each of them a number of draws
    that is Poisson distributed with mean 1.
    """
    u = F.shiftrightunsigned(F.xxhash64("creator_handle", "resample"), 11) / F.lit(float(1 << 53))
    bound, bounds = 0.0, []
    for k in range(18):
        bound += math.exp(-1) / math.factorial(k)
        bounds.append(bound)
    times = F.when(u < bounds[0], 0)
    for k, b in enumerate(bounds[1:], 1):
        times = times.when(u < b, k)
    return times.otherwise(len(bounds))


def phase_change_confidence(analytics: DataFrame, rules: C.Rules = C.DEFAULT) -> DataFrame:
    """Change of the mean engagement rate since before the campaign, with its 95% interval.

    Creators are redrawn with all their posts, since those resemble each other.
    Draws follow from hashes, so the interval doesn't depend on where rows lie.
    All resamples are sums of one aggregate over creators.  Those whose number of
    draws is nearest to the number of creators count, which a fixed number of
    draws would give.
    """
    phases = (_BEFORE, *_LATER)
    rated = analytics.where(F.col("engagement_rate").isNotNull() & ~F.isnan("engagement_rate"))
    rated = rated.withColumn("_phase", campaign_phase(rules)).withColumns(
        {f"_r{k}": F.when(F.col("_phase") == p, F.col("engagement_rate")) for k, p in enumerate(phases)}
    )
    sums = [x for k in range(3) for x in (exact_sum(f"_r{k}").alias(f"s{k}"), F.count(f"_r{k}").alias(f"n{k}"))]
    creators = rated.groupBy("platform", "creator_handle").agg(*sums)

    def change(k: int) -> Column:
        mean = [F.try_divide(F.sum(f"s{i}"), F.sum(f"n{i}")).cast("double") for i in (0, k)]
        return mean[1] - mean[0]

    def rows(*columns) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(p).alias("campaign_phase"), *[c(k).alias(n) for n, c in columns])
                                  for k, p in enumerate(_LATER, 1)]))

    observed = creators.groupBy("platform").agg(
        F.count(F.lit(1)).alias("creators"), change(1).alias("c1"), change(2).alias("c2")
    )
    # Billionths as whole numbers add up to the same sum in any order.
    units = {f"u{k}": F.round(F.col(f"s{k}") * 1_000_000_000).cast(LONG) for k in range(3)}
    drawn = (
        creators.withColumns(units)
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(RESAMPLES))).alias("resample"))
        .withColumn("times", _times_drawn())
        .where("times > 0")
    )
    totals = [F.sum(F.col("times") * F.col(f"{x}{k}")).alias(f"{x}{k}") for k in range(3) for x in "un"]
    resampled = drawn.groupBy("platform", "resample").agg(F.sum("times").alias("draws"), *totals)
    nearest = Window.partitionBy("platform").orderBy(F.abs(F.col("draws") - F.col("creators")), "resample")
    counted = (
        resampled.join(observed.select("platform", "creators"), "platform")
        .withColumn("_k", F.row_number().over(nearest))
        .where(F.col("_k") <= COUNTED)
    )

    def resampled_change(k: int) -> Column:
        mean = [F.try_divide(F.col(f"u{i}").cast("double"), F.col(f"n{i}")) for i in (0, k)]
        return (mean[1] - mean[0]) / 1e9

    bounds = (
        counted.select("platform", rows(("change", resampled_change)))
        .groupBy("platform", "campaign_phase")
        .agg(F.percentile("change", F.array(F.lit(0.025), F.lit(0.975))).alias("bounds"))
    )
    changes = observed.select("platform", rows(("er_change", lambda k: F.col(f"c{k}")))).where("er_change IS NOT NULL")
    return changes.join(bounds, ["platform", "campaign_phase"]).select(
        "platform",
        "campaign_phase",
        "er_change",
        F.col("bounds")[0].alias("lower"),
        F.col("bounds")[1].alias("upper"),
        ((F.col("bounds")[0] > 0) | (F.col("bounds")[1] < 0)).alias("beyond_chance"),
    )
