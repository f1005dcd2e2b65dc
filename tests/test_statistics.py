"""Subtotals, percentile sketches and resampled intervals against plain computation."""

import random

import numpy as np

from creatorlens.operators import statistics
from creatorlens.operators.readout import reallocation_plan
from helpers import analytics, post


def test_null_dimension_is_not_a_subtotal(spark):
    rows = [post(tier=None, campaign="x"), post(tier="Mid", campaign="x"), post(tier="Mid", campaign=None, view_count=None)]
    got = statistics.report_cube(analytics(spark, rows), ["tier", "campaign"]).collect()
    views = {(r.grouped_by, r.tier, r.campaign): (r.total_views, r.video_count) for r in got}
    assert views == {
        ("", None, None): (200, 1),
        ("tier", None, None): (100, 1), ("tier", "Mid", None): (100, 1),
        ("campaign", None, "x"): (200, 1), ("campaign", None, None): (None, 1),
        ("tier,campaign", None, "x"): (100, 1), ("tier,campaign", "Mid", "x"): (100, 1),
        ("tier,campaign", "Mid", None): (None, 1),
    }


def _within(rates, share, value):
    """The value is a rate of the group whose rank is off by at most a hundredth."""
    rates = np.asarray(rates)
    return (value in rates and np.mean(rates < value) <= share + 0.01 and np.mean(rates <= value) >= share - 0.01)


def test_percentiles_of_months_and_of_merged_months(spark):
    rng = random.Random(3)
    rates = {m: [round(rng.lognormvariate(-3, 1), 5) for _ in range(n)] for m, n in (("2025-01", 30_000), ("2025-02", 10), (None, 1))}
    rows = spark.createDataFrame(
        [("TikTok", "Mid", m, r) for m, values in rates.items() for r in values]
        + [("TikTok", "Mid", "2025-02", None), ("TikTok", "Mid", "2025-02", float("nan"))],
        "platform string, tier string, period_month string, engagement_rate double",
    ).repartition(6)
    summary = statistics.engagement_summary(rows).cache()
    both = statistics.combine_months(summary.where("period_month IS NOT NULL"), "both")
    got = {r.period_month: r for r in statistics.percentiles(summary.unionByName(both)).collect()}
    rates["both"] = rates["2025-01"] + rates["2025-02"]
    assert set(got) == set(rates)
    for month, values in rates.items():
        found = [got[month][f"er_p{round(s * 100)}"] for s in statistics.SHARES]
        assert got[month].post_count == len(values) and found == sorted(found)
        assert all(_within(values, s, v) for s, v in zip(statistics.SHARES, found))


def _redraws(creators, phase, rng, times=20_000):
    """Changes of the mean over redraws of whole creators, as many as there are."""
    sums = np.array([[sum(c[0]), len(c[0]), sum(c[phase]), len(c[phase])] for c in creators])
    total = rng.multinomial(len(creators), np.full(len(creators), 1 / len(creators)), times) @ sums
    total = total[(total[:, 1] > 0) & (total[:, 3] > 0)]
    return total[:, 2] / total[:, 3] - total[:, 0] / total[:, 1]


def test_interval_agrees_with_redrawing_creators(spark):
    rng = np.random.default_rng(11)
    dates = ("2025-01-01", "2025-02-01", "2025-04-01")
    for creators, shift in ((4, 0.0), (12, 0.03), (150, 0.004)):
        rates = []
        for _ in range(creators):
            own = rng.normal(0.05, 0.01)
            rates.append([(own + k * shift + rng.normal(0, 0.004, rng.integers(1, 9))).round(5).tolist() for k in range(3)])
        rows = spark.createDataFrame(
            [("TikTok", f"c{i}", dates[k], r) for i, c in enumerate(rates) for k in range(3) for r in c[k]],
            "platform string, creator_handle string, published_date string, engagement_rate double",
        ).selectExpr("platform", "creator_handle", "CAST(published_date AS DATE) published_date", "engagement_rate")
        got = {r.campaign_phase[0]: r for r in statistics.phase_change_confidence(rows.repartition(7)).collect()}
        again = {r.campaign_phase[0]: r for r in statistics.phase_change_confidence(rows.coalesce(1)).collect()}
        assert got == again and set(got) == {"2", "3"}
        for phase in (1, 2):
            redrawn, row = _redraws(rates, phase, rng), got[str(phase + 1)]
            low, high = np.quantile(redrawn, [0.005, 0.045]), np.quantile(redrawn, [0.955, 0.995])
            slack = 1e-9
            assert low[0] - slack <= row.lower <= low[1] + slack and high[0] - slack <= row.upper <= high[1] + slack
            assert row.beyond_chance == (row.lower > 0 or row.upper < 0)


def test_phase_without_rows_before_the_campaign_has_no_row(spark):
    rows = spark.createDataFrame([("TikTok", "a", 0.1)], "platform string, creator_handle string, engagement_rate double")
    rows = rows.selectExpr("*", "DATE'2025-04-01' AS published_date")
    assert statistics.phase_change_confidence(rows).collect() == []


def test_freed_money_stays_in_its_campaign(spark):
    card = spark.createDataFrame(
        [("a", "TikTok", "Nano", "x", "Scale", 100.0, 10), ("b", "TikTok", "Micro", "x", "Scale", 200.0, 10),
         ("c", "YouTube", "Mid", "x", "Cut", 300.0, 9), ("d", "TikTok", "Nano", "x", "Scale", 0.0, 4),
         ("e", "TikTok", "Mid", "y", "Scale", 50.0, 5), ("f", "TikTok", "Nano", "y", "Cut", 70.0, 7)],
        "creator_handle string, platform string, tier string, campaign string, recommendation string, total_spend double, total_engagements long",
    )
    got = {r.creator_handle: (r.planned_spend, r.expected_engagements) for r in reallocation_plan(card).collect()}
    assert got == {"a": (200, 20), "b": (400, 20), "c": (0, 0), "d": (0, 4), "e": (50, 5), "f": (70, 7)}
