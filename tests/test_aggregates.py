"""Grouped measures, scores, labels, alerts and readout totals."""

import datetime as dt

from pyspark.sql import functions as F

from creatorlens import config as C
from creatorlens.operators import readout, reports, scoring

from helpers import analytics, post, rows_of


def _scorecard_row(spark, **means):
    """A one-row rollup-shaped frame to score."""
    from creatorlens.functions.numeric import with_rounded

    df = spark.createDataFrame(
        [(means.get("platform", "TikTok"), means.get("er"), means.get("reach"),
          means.get("wti"), means.get("cpe"))],
        "platform string, avg_er double, avg_reach_ratio double, avg_wti double, avg_cpe double",
    )
    rules = means.get("rules", C.DEFAULT)
    s = with_rounded(df, {"performance_score": (scoring.performance_score(rules), 1)})
    return s.withColumn("rec", scoring.recommendation(F.col("performance_score"), rules)).first()


def test_score_spot_values(spark):
    r = _scorecard_row(spark, er=0.14175, reach=1.07386, wti=2.04733, cpe=0.01143)
    assert (r.performance_score, r.rec) == (123.1, "Scale")
    r = _scorecard_row(spark, er=0.0598, reach=0.21471, wti=0.71949, cpe=0.04287)
    assert (r.performance_score, r.rec) == (95.3, "Scale")
    r = _scorecard_row(spark, er=0.0598, reach=0.21471, wti=0.71949, cpe=0.04287,
                       rules=C.PLATFORM_REACH)
    assert (r.performance_score, r.rec) == (65.2, "Optimize")


def test_score_edges(spark):
    r = _scorecard_row(spark, platform="YouTube", er=0.0, reach=0.0, wti=0.0, cpe=0.0)
    assert (r.performance_score, r.rec) == (5.0, "Cut")
    r = _scorecard_row(spark, platform="YouTube", er=0.05, reach=0.3, wti=None, cpe=0.1)
    assert r.performance_score is None and r.rec == "Cut"


def test_rollup_counts_repeats_and_drops_null_keys(spark):
    rows = [
        post(video_id="v1", er_flag="Strong", engagement_rate=0.04),
        post(video_id="v1", er_flag="Strong", engagement_rate=0.04),
        post(video_id="v2", er_flag="Weak", engagement_rate=None, view_count=None,
             modeled_spend_usd=None),
        post(video_id=None, er_flag="Weak", engagement_rate=0.01),
        post(creator_handle=None),
        post(tier=None),
    ]
    a = analytics(spark, rows)
    roll = scoring.creator_rollup(a).collect()
    assert len(roll) == 1
    r = roll[0]
    assert r.total_videos == 3 and r.total_views == 300
    assert r.avg_er == 0.03 and r.pct_strong_er == 50.0 and r.total_spend == 3.0
    bench = {(x.creator_handle, x.tier): x for x in scoring.creator_benchmarks(a).collect()}
    assert bench[("alice", "Mid")].video_count == 2
    assert (None, "Mid") in bench and ("alice", None) in bench


def test_rollup_sums_are_zero_without_values(spark):
    rows = [post(view_count=None, total_engagements=None, modeled_spend_usd=None,
                 engagement_rate=None)]
    r = scoring.creator_rollup(analytics(spark, rows)).first()
    assert (r.total_views, r.total_engagements, r.total_spend, r.avg_er) == (0, 0, 0.0, None)
    b = scoring.creator_benchmarks(analytics(spark, rows)).first()
    assert (b.total_views, b.total_spend, b.cpe_efficiency) == (None, None, "Expensive")


def test_benchmark_labels_and_floor_variant(spark):
    rows = [
        post(creator_handle="y", platform="YouTube", engagement_rate=0.015,
             view_reach_ratio=0.2, cost_per_engagement=0.03),
        post(creator_handle="s", platform="YouTube", engagement_rate=0.03,
             view_reach_ratio=0.15, cost_per_engagement=0.0500001),
        post(creator_handle="t", platform="TikTok", engagement_rate=0.06,
             view_reach_ratio=0.49, cost_per_engagement=None),
    ]
    a = analytics(spark, rows)
    plain = {r.creator_handle: r for r in scoring.creator_benchmarks(a).collect()}
    strict = {r.creator_handle: r for r in scoring.creator_benchmarks(
        a, C.STANDALONE, with_best_format=True).collect()}
    assert plain["y"].recommendation == "Optimize" and strict["y"].recommendation == "Cut"
    assert plain["y"].cpe_efficiency == "Efficient"
    assert plain["s"].recommendation == "Scale" and plain["s"].cpe_efficiency == "Expensive"
    assert plain["t"].recommendation == "Optimize" and plain["t"].cpe_efficiency == "Expensive"
    assert strict["t"].best_format == "Review"
    assert list(strict["t"].asDict())[12] == "best_format"


def test_best_format_ties_and_nulls(spark):
    rows = [
        post(content_format="B", engagement_rate=0.05),
        post(content_format="A", engagement_rate=0.05),
        post(content_format=None, engagement_rate=0.05),
        post(content_format="C", engagement_rate=None),
        post(creator_handle="bob", content_format="C", engagement_rate=None),
        post(creator_handle="bob", content_format=None, engagement_rate=0.01),
    ]
    got = {r.creator_handle: r.best_format for r in scoring.best_format(analytics(spark, rows)).collect()}
    assert got == {"alice": "A", "bob": None}


def test_tier_order_and_views_per_dollar(spark):
    rows = [
        post(tier="Nano", view_count=45730236, modeled_spend_usd=549057.23),
        post(tier="Mega", modeled_spend_usd=0.0),
        post(tier="zeta"),
        post(tier=None),
        post(tier="Micro"),
    ]
    t = reports.tier_analysis(analytics(spark, rows)).collect()
    assert [r.tier for r in t] == ["Mega", "Micro", None, "Nano", "zeta"]
    by = {r.tier: r for r in t}
    assert by["Nano"].views_per_dollar == 83.29 and by["Mega"].views_per_dollar is None


def test_funnel_order(spark):
    rows = [post(funnel_stage=s, platform=p) for s, p in [
        ("Consideration", "YouTube"), ("Engagement", "TikTok"), ("Awareness", "YouTube"),
        ("Awareness", "TikTok"), (None, "YouTube"), ("Zeta", "TikTok")]]
    got = [(r.funnel_stage, r.platform) for r in reports.funnel_summary(analytics(spark, rows)).collect()]
    assert got == [("Awareness", "TikTok"), ("Awareness", "YouTube"), ("Engagement", "TikTok"),
                   ("Zeta", "TikTok"), (None, "YouTube"), ("Consideration", "YouTube")]


def test_alert_statuses_and_gaps(spark):
    def month(m, er, who="alice"):
        return post(creator_handle=who, period_month=m, engagement_rate=er, video_id=f"{who}{m}")

    rows = [
        month("2011-09", 0.10), month("2015-02", 0.07), month("2015-03", 0.0595),
        month("2015-04", 0.0565),
        month("2024-01", 0.0, "bob"), month("2024-02", 0.02, "bob"),
        month("2024-01", 0.05, "carol"),
    ]
    got = {(r.creator_handle, r.period_month): r for r in
           reports.engagement_alerts(analytics(spark, rows)).collect()}
    assert ("carol", "2024-01") not in got and ("alice", "2011-09") not in got
    assert got[("alice", "2015-02")].alert_status == C.ALERT_DECLINING
    assert got[("alice", "2015-02")].er_pct_change == -30.0
    assert got[("alice", "2015-03")].alert_status == C.ALERT_SLIGHT
    assert got[("alice", "2015-03")].er_pct_change == -15.0
    assert got[("alice", "2015-04")].alert_status == C.ALERT_STABLE
    # -5.0420..% rounds half away from zero at one place.
    assert got[("alice", "2015-04")].er_pct_change == -5.0
    assert got[("bob", "2024-02")].er_pct_change is None
    assert got[("bob", "2024-02")].alert_status == C.ALERT_STABLE
    emoji = {(r.creator_handle, r.period_month): r.alert_status for r in
             reports.engagement_alerts(analytics(spark, rows), markers=True).collect()}
    assert emoji[("alice", "2015-02")] == "🔴 Declining ER (>20% drop)"
    assert emoji[("bob", "2024-02")] == "🟢 Stable"


def test_alert_change_rounds_exact_ties_away_from_zero(spark):
    rows = [post(period_month="2024-01", engagement_rate=0.04, video_id="a"),
            post(period_month="2024-02", engagement_rate=0.0349, video_id="b")]
    r = reports.engagement_alerts(analytics(spark, rows)).first()
    assert r.er_pct_change == -12.8


def test_platform_totals_always_two_rows(spark):
    rows = [post(platform="TikTok", engagement_rate=0.05, cost_per_engagement=0.02)]
    got = {r.platform: r for r in readout.platform_totals(analytics(spark, rows)).collect()}
    assert set(got) == {"YouTube", "TikTok"}
    assert got["YouTube"].total_views == 0 and got["YouTube"].avg_er_pct is None
    assert abs(got["TikTok"].avg_er_pct - 5.0) < 1e-12


def test_program_totals_on_empty_input(spark):
    r = readout.program_totals(analytics(spark, [])).collect()
    assert len(r) == 1 and tuple(r[0]) == (0, 0, 0.0, 0.0)


def test_top_performers_ties_break_by_keys(spark):
    sc = spark.createDataFrame(
        [("b", "TikTok", "Mid", "c", 120.1, "Scale", 0.1, 0.2, 0.01),
         ("a", "YouTube", "Mid", "c", 120.1, "Scale", 0.1, 0.2, 0.01),
         ("z", "TikTok", "Mid", "c", 130.0, "Scale", 0.1, 0.2, 0.01),
         ("q", "TikTok", "Mid", "c", 140.0, "Cut", 0.1, 0.2, 0.01),
         ("a", "TikTok", "Mid", "c", 120.1, "Scale", 0.1, 0.2, 0.01)],
        "creator_handle string, platform string, tier string, campaign string, "
        "performance_score double, recommendation string, avg_er double, "
        "avg_reach_ratio double, avg_cpe double",
    )
    got = [(r["rank"], r.creator_handle, r.platform) for r in readout.top_performers(sc).collect()]
    assert got == [(1, "z", "TikTok"), (2, "a", "TikTok"), (3, "a", "YouTube")]


def test_budget_and_cpe_gap(spark):
    sc = spark.createDataFrame(
        [("Scale", "YouTube", 10.0, 0.5), ("Cut", "YouTube", 2.5, 0.6),
         ("Cut", "TikTok", 1.25, 0.0), ("Optimize", "TikTok", 1.0, None)],
        "recommendation string, platform string, total_spend double, avg_cpe double",
    )
    b = readout.budget_reallocation(sc).first()
    assert (b.scale_count, b.cut_count, b.cut_spend) == (1, 2, 3.75)
    g = readout.cpe_gap(sc).first()
    assert abs(g.youtube_avg_cpe - 0.55) < 1e-12 and g.tiktok_avg_cpe == 0.0
    assert g.cpe_gap_ratio is None


def test_views_add_up_after_repartition(spark):
    rows = [post(video_id=f"v{i}", platform=p, tier=t, funnel_stage=s, period_month=m,
                 view_count=i * 7, modeled_spend_usd=i * 0.013)
            for i, (p, t, s, m) in enumerate(
                [(p, t, s, m) for p in ("YouTube", "TikTok") for t in ("Mid", None)
                 for s in ("Awareness", "Engagement") for m in ("2025-01", "2025-02", None)])]
    a = analytics(spark, rows).repartition(7)
    rec = reports.report_reconciliation(
        a, reports.funnel_summary(a), reports.platform_trend(a), reports.tier_analysis(a))
    out = rec.collect()
    assert len(out) == 2 and all(r.balanced for r in out)
    assert sum(r.analytics_views for r in out) == sum(r["view_count"] for r in rows)


def test_phase_view_keeps_every_post(spark):
    rows = [post(video_id="a", published_date=dt.date(2024, 1, 1)),
            post(video_id="b", published_date=None),
            post(video_id="c", published_date=dt.date(2025, 2, 1))]
    got = {r.campaign_phase: r.video_count for r in
           reports.campaign_phases(analytics(spark, rows)).collect()}
    assert got == {"1_Pre-Campaign": 1, "2_Mid-Campaign": 1, "3_Late-Campaign": 1}


def test_alerts_on_very_large_rates(spark):
    rows = [post(period_month="2025-01", engagement_rate=2_000_000.0), post(period_month="2025-02", engagement_rate=1_000_000.0)]
    r = reports.engagement_alerts(analytics(spark, rows)).first()
    assert (r.current_er, r.prior_er, r.er_pct_change) == (1e6, 2e6, -50.0)
    assert r.alert_status == C.ALERT_DECLINING


def test_share_of_rows_rounds_exactly(spark):
    from creatorlens.functions.numeric import pct_of_rows

    # 12.34999994 %, which six fraction digits would push over the tie.
    share = spark.range(800_583).agg(pct_of_rows(F.col("id") < 98_872).alias("p")).first().p
    assert share == 12.3
    assert spark.range(16).agg(pct_of_rows(F.col("id") < 1, 2).alias("p")).first().p == 6.25


def test_approximate_trend_counts_empty_text_and_small_groups_exactly(spark):
    rows = [post(video_id=v, creator_handle=c) for v, c in [("", ""), ("a", "x"), ("b", None), (None, "x")]]
    rows += [post(period_month="2025-02", video_id=f"v{k}", creator_handle=f"c{k % 90}") for k in range(100)]
    rows += [post(period_month="2025-03", video_id=f"v{k}") for k in range(5000)]
    df = analytics(spark, rows)
    exact = reports.platform_trend(df).collect()
    for near, want in zip(reports.platform_trend_approx(df).collect(), exact, strict=True):
        for count in ("active_creators", "video_count"):
            off = abs(near[count] - want[count])
            assert off == 0 if want[count] <= 100 else off <= 0.05 * want[count]
