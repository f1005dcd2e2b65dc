"""Rules of single rows: durations, formats, rates, spend, flags, labels."""

import datetime as dt

from pyspark.sql import functions as F

from creatorlens import config as C
from creatorlens.functions.numeric import round_half_even
from creatorlens.functions.text import content_format, duration_seconds
from creatorlens.operators import ingest, normalize, reports

from helpers import tiktok, youtube


def test_duration_reads_only_leading_pt_form(spark):
    texts = ["PT1H2M3S", "PT45S", "PT2H", "PT", "P1DT2H", "PT3S5M", "pt5s", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(duration_seconds("t")).collect()]
    assert got == [3723, 45, 7200, 0, 0, 3, 0, 0]


def test_title_rules_in_order(spark):
    cases = [
        ("Honest review", 59, "Short"),
        ("Honest review", 60, "Review"),
        ("Night cream review", 60, "Routine"),
        ("Prettier brows", 60, "Test/Rank"),
        ("My PR box", 60, "Haul"),
        ("New PR", 60, "Vlog/Other"),
        ("tonight's look", 600, "Routine"),
        ("HOW TO contour", 120, "Tutorial"),
        (None, 120, "Vlog/Other"),
    ]
    df = spark.createDataFrame([(t, d) for t, d, _ in cases], "title string, d long")
    got = [r[0] for r in df.select(content_format(F.col("title"), F.col("d"))).collect()]
    assert got == [c[2] for c in cases]


def test_python_rounding_of_binary_values(spark):
    # 2.135 is stored just below 2.135 and rounds down; 0.125 is an exact
    # binary tie and rounds to even; 2.675 is stored below and rounds down.
    xs = [(2.135, 2), (0.125, 2), (0.375, 2), (2.675, 2), (1.0849, 4), (-2.5, 0)]
    df = spark.createDataFrame(xs, "x double, d int")
    for x, d in xs:
        got = df.where(F.col("x") == x).select(round_half_even("x", d)).first()[0]
        assert got == round(x, d), (x, d, got)


def test_python_rounding_over_ties_and_random_values(spark):
    # Every printed tie at each precision the measures use, their negatives,
    # and random doubles; each must round as Python's round does.
    import random

    rng = random.Random(7)
    for d in (1, 2, 4, 5):
        step = 10.0 ** -(d + 1)
        xs = [(k * 10 + 5) * step for k in range(-300, 300)]
        xs += [rng.uniform(-1e4, 1e4) for _ in range(300)]
        xs += [rng.uniform(0, 1) for _ in range(300)]
        # Magnitudes up to the exact range, |x| * 10**d below 2**52.
        xs += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-8, 15 - d) for _ in range(300)]
        rows = [(x,) for x in xs]
        df = spark.createDataFrame(rows, "x double")
        got = [r[0] for r in df.select(round_half_even("x", d)).collect()]
        assert got == [round(x, d) for (x,) in rows], d
    nulls = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    got = [r[0] for r in nulls.select(round_half_even("x", 2)).collect()]
    assert got[0] is None and got[1] != got[1]


def test_youtube_rates_and_zero_subscribers(spark):
    df = youtube(
        spark,
        [
            dict(subscriber_count=810000, view_count=878739, like_count=560, comment_count=33,
                 duration_sec=161),
            dict(subscriber_count=0, view_count=500, like_count=5, comment_count=1,
                 duration_sec=100),
        ],
    )
    rows = ingest.youtube_rates(df).select(
        "engagement_rate", "view_reach_ratio", "watch_time_index"
    ).collect()
    assert tuple(rows[0]) == (0.00073, 1.0849, 0.0196)
    assert tuple(rows[1]) == (0.0, 0.0, 0.0)


def test_tiktok_measures_fill_only_missing(spark):
    base = dict(
        snapshot_name="s1", platform="TikTok", creator_handle="c", tiktok_handle="@c",
        tier="Mega", video_id="t1", follower_count=6800000, view_count=1525539,
        like_count=406623, comment_count=47838, share_count=23919, duration_sec=30,
        watch_through_rate=0.912, modeled_spend_usd=16639.05,
    )
    zero_followers = dict(base, video_id="t2", follower_count=0, modeled_spend_usd=None,
                          tier="Pico")
    kept = dict(base, video_id="t3", engagement_rate=0.5, total_engagements=7)
    no_eng = dict(base, video_id="t4", like_count=0, comment_count=0, share_count=0,
                  modeled_spend_usd=None)
    out = {r.video_id: r for r in ingest.tiktok_measures(
        tiktok(spark, [base, zero_followers, kept, no_eng])).collect()}
    r = out["t1"]
    assert r.total_engagements == 478380
    assert r.engagement_rate == 0.07035
    assert r.view_follower_ratio == 0.2243
    assert r.watch_time_total_sec == 41738747
    assert r.cost_per_engagement == 0.0348
    r = out["t2"]
    assert r.engagement_rate is None and r.view_follower_ratio is None
    assert r.modeled_spend_usd is None and r.cost_per_engagement is None
    r = out["t3"]
    assert r.engagement_rate == 0.5 and r.total_engagements == 7
    assert out["t4"].cost_per_engagement == 0.0


def test_youtube_normalization_spend_stage_and_flags(spark):
    rows = [
        dict(video_id="a", tier="Unknown", view_count=2500, like_count=0, comment_count=0,
             engagement_rate=0.03, view_reach_ratio=0.15, content_format="Live",
             published_date=dt.date(2025, 1, 2)),
        dict(video_id="b", tier="Mega", view_count=1000, like_count=5, comment_count=5,
             engagement_rate=0.01, view_reach_ratio=0.05, content_format="Tutorial"),
        dict(video_id="c", tier="mid", view_count=4795, like_count=30, comment_count=6,
             engagement_rate=0.00999, view_reach_ratio=0.0499),
        dict(video_id="d", tier=None, view_count=None, like_count=1, comment_count=1,
             engagement_rate=None, view_reach_ratio=float("nan")),
    ]
    out = {r.video_id: r for r in normalize.normalize_youtube(youtube(spark, rows)).collect()}
    assert out["a"].modeled_spend_usd == 25.0 and out["a"].cost_per_engagement == 0.0
    assert out["a"].funnel_stage == "Awareness" and out["a"].period_month == "2025-01"
    assert (out["a"].er_flag, out["a"].reach_flag) == ("Strong", "Strong")
    assert out["b"].modeled_spend_usd == 18.0 and out["b"].cost_per_engagement == 1.8
    assert out["b"].funnel_stage == "Consideration"
    assert (out["b"].er_flag, out["b"].reach_flag) == ("Average", "Average")
    # 4795 views at $10 per 1,000 views is 47.95; 'mid' is not a listed tier.
    assert out["c"].modeled_spend_usd == 47.95
    assert (out["c"].er_flag, out["c"].reach_flag) == ("Weak", "Weak")
    assert out["d"].modeled_spend_usd is None and out["d"].cost_per_engagement is None
    assert (out["d"].er_flag, out["d"].reach_flag) == ("Weak", "Weak")
    assert out["d"].platform == "YouTube" and out["d"].share_count is None


def test_youtube_spend_tie_rounds_like_the_stored_binary_value(spark):
    # 305 views at $7 per 1,000 is 2.135 in decimal but stored below it.
    df = youtube(spark, [dict(video_id="a", tier="Micro", view_count=305, like_count=4,
                              comment_count=1)])
    r = normalize.normalize_youtube(df).first()
    assert r.modeled_spend_usd == 2.13 and r.cost_per_engagement == 0.426


def test_older_layout_reach_reads_zero_subscribers_as_one(spark):
    rows = [
        dict(video_id="v", view_count=500, subscriber_count=0, like_count=1, comment_count=1),
        dict(video_id="w", view_count=None, subscriber_count=10, like_count=1, comment_count=1),
    ]
    df = youtube(spark, rows).drop("view_reach_ratio")
    out = {r.video_id: r for r in normalize.normalize_youtube(df).collect()}
    assert out["v"].view_reach_ratio == 500.0 and out["v"].reach_flag == "Strong"
    assert out["w"].view_reach_ratio is None and out["w"].reach_flag == "Weak"


def test_tiktok_normalization(spark):
    rows = [
        dict(video_id="a", content_format="Live", tiktok_handle="@x", duration_sec=30,
             engagement_rate=0.07035, view_follower_ratio=0.5, follower_count=10),
        dict(video_id="b", content_format=" GRWM", tiktok_handle=None, duration_sec=None,
             engagement_rate=0.04, view_follower_ratio=0.3),
        dict(video_id="c", content_format="GRWM", tiktok_handle="@é", engagement_rate=None,
             view_follower_ratio=None, published_date=None),
    ]
    out = {r.video_id: r for r in normalize.normalize_tiktok(tiktok(spark, rows)).collect()}
    assert out["a"].title == "Live · @x" and out["a"].funnel_stage == "Engagement"
    assert out["a"].watch_time_index == 0.3518 and out["a"].audience_size == 10
    assert (out["a"].er_flag, out["a"].reach_flag) == ("Strong", "Strong")
    assert out["b"].title is None and out["b"].funnel_stage == "Engagement"
    assert (out["b"].er_flag, out["b"].reach_flag) == ("Average", "Average")
    assert out["c"].title == "GRWM · @é" and out["c"].funnel_stage == "Awareness"
    assert (out["c"].er_flag, out["c"].reach_flag) == ("Weak", "Weak")
    assert out["c"].period_month is None and out["c"].platform == "TikTok"


def test_video_view_buckets_and_labels(spark):
    from helpers import analytics, post

    rows = [
        post(video_id="1", duration_sec=59, er_flag="Strong", reach_flag="Strong"),
        post(video_id="2", duration_sec=60, er_flag="Strong", reach_flag="Weak"),
        post(video_id="3", duration_sec=180, er_flag="Average", reach_flag="Weak"),
        post(video_id="4", duration_sec=600, er_flag="Weak", reach_flag="Weak"),
        post(video_id="5", duration_sec=None, er_flag="Average", reach_flag="Average"),
        post(video_id="6", platform="TikTok", view_count=0, share_count=3),
        post(video_id="7", platform="TikTok", view_count=200, share_count=3,
             modeled_spend_usd=None),
    ]
    a = analytics(spark, rows)
    plain = {r.video_id: r for r in reports.video_metrics(a).collect()}
    mixed = {r.video_id: r for r in reports.video_metrics(a, mixed=True).collect()}
    assert [plain[k].duration_bucket for k in "12345"] == [
        "Short (<1 min)", "Medium (1-3 min)", "Long (3-10 min)", "Deep (10+ min)",
        "Deep (10+ min)",
    ]
    assert [plain[k].overall_performance for k in "12345"] == [
        "Top Performer", "Strong", "Average", "Underperformer", "Average",
    ]
    assert mixed["3"].overall_performance == "Mixed"
    assert mixed["5"].overall_performance == "Average"
    assert plain["1"].cost_per_view == 0.01 and plain["1"].share_rate is None
    assert plain["6"].share_rate is None and plain["6"].cost_per_view is None
    assert plain["7"].share_rate == 0.015 and plain["7"].cost_per_view is None


def test_campaign_phase_cutoffs(spark):
    d = spark.createDataFrame(
        [(dt.date(2025, 1, 14),), (dt.date(2025, 1, 15),), (dt.date(2025, 3, 1),), (None,)],
        "published_date date",
    )
    got = [r[0] for r in d.select(reports.campaign_phase(C.DEFAULT)).collect()]
    assert got == ["1_Pre-Campaign", "2_Mid-Campaign", "3_Late-Campaign", "3_Late-Campaign"]


def test_sql_text_literals_and_lookup(spark):
    from creatorlens.functions import sqltext

    # Keys with quotes, a backslash and a backtick-named column are made up
    # to exercise quoting.
    rates = {"it's": 1.5, "back\\slash": 0.1, "Macro": 3}
    df = spark.createDataFrame(
        [("it's",), ("back\\slash",), ("Macro",), ("macro",), (None,)], "`t`` k` string"
    )
    got = [r[0] for r in df.select(sqltext.lookup(rates, "t` k")).collect()]
    assert got == [1.5, 0.1, 3.0, None, None]
    lit = df.selectExpr(sqltext.literal("a'b\\c"), sqltext.literal(0.1), "1").first()
    assert lit[0] == "a'b\\c" and lit[1] == 0.1
