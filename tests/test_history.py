"""Posting habits, growth between snapshots and named snapshot files, on small rows."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from creatorlens.operators import activity, history
from creatorlens.plans import jobs, queries
from creatorlens.sources import snapshot_files, snapshots

from helpers import analytics, landing, post, tiktok, youtube

DAY = dt.date(2025, 1, 28)


def _posts(spark, rows):
    """Posts from (creator, platform, days after DAY, views, rate)."""
    names = "creator_handle string, platform string, published_date date, view_count long, engagement_rate double"
    dated = [(c, p, None if d is None else DAY + dt.timedelta(d), v, e) for c, p, d, v, e in rows]
    return spark.createDataFrame(dated, names)


def _brute_sequencing(rows):
    out = {}
    for c, p, d, _, e in rows:
        others = [x for x in rows if x[0] == c and x[1] != p]
        if others:
            sign = 1 if p == "YouTube" else -1
            hit = any(1 <= sign * (x[2] - d) <= 7 for x in others)
            out.setdefault((c, p), []).append((hit, e))
    return {k: (len(v), sum(h for h, _ in v)) for k, v in out.items()}


def test_sequencing_equals_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.choice("abc"), rng.choice(["YouTube", "TikTok"]), rng.randrange(90), 1, 0.5) for _ in range(120)]
    # One creator holds most posts, many on the same day.
    rows += [("hot", rng.choice(["YouTube", "TikTok"]), rng.randrange(40), 1, 0.25) for _ in range(500)]
    rows += [("only", "TikTok", 3, 1, 0.5)]
    found = activity.cross_platform_sequencing(_posts(spark, rows).repartition(5))
    assert {(r[0], r[1]): (r.post_count, r.sequenced_count) for r in found.collect()} == _brute_sequencing(rows)


def test_sequencing_bounds_and_means(spark):
    rows = [
        ("a", "YouTube", 0, 1, 0.2), ("a", "TikTok", 0, 1, 0.1), ("a", "TikTok", 7, 1, 0.4), ("a", "TikTok", 8, 1, None),
        ("b", "YouTube", 0, 1, 0.2), ("b", "TikTok", 8, 1, 0.0),
        (None, "YouTube", 0, 1, 0.2), ("c", "YouTube", None, 1, 0.2), ("c", "TikTok", 1, 1, 0.2),
    ]
    found = {r[:2]: r[2:] for r in map(tuple, activity.cross_platform_sequencing(_posts(spark, rows)).collect())}
    assert found == {
        ("a", "YouTube"): (1, 1, 0.2, None, None),
        ("a", "TikTok"): (3, 1, 0.4, 0.1, 4.0),
        ("b", "YouTube"): (1, 0, None, 0.2, None),
        ("b", "TikTok"): (1, 0, None, 0.0, None),
    }


def test_bursts_cross_month_ends_and_split_after_the_gap(spark):
    rows = [("a", "YouTube", 0, 5, 0.5), ("a", "TikTok", 7, None, 0.25), ("a", "TikTok", 7, 2, 0.75),
            ("a", "TikTok", 15, None, None), ("b", "TikTok", 3, 1, 0.5)]
    got = activity.posting_bursts(_posts(spark, rows)).orderBy("creator_handle", "burst_start").collect()
    day = lambda n: DAY + dt.timedelta(n)
    assert [tuple(r) for r in got] == [
        ("a", day(0), day(7), 1, 2, 7, 0.5, 0.5),
        ("a", day(15), day(15), 0, 1, 0, None, None),
        ("b", day(3), day(3), 0, 1, 1, None, 0.5),
    ]


def test_growth_with_gaps_falls_and_absent_posts(spark):
    def row(snapshot, video, views, engagements, **more):
        return dict(post(video_id=video, view_count=views, total_engagements=engagements, **more), snapshot_name=snapshot)

    listed = [row("s1", "v1", 100, 10), row("s1", "v1", 90, 12), row("s1", "v2", 50, 5), row("s2", "v2", 40, None),
              row("s3", "v1", 130, 11), row("s3", "v3", 7, 7), row("s3", None, 7, 7), row("s3", "v3", 7, 7, creator_handle=None)]
    names = [r.pop("snapshot_name") for r in listed]
    rows = [analytics(spark, [r]).withColumn("snapshot_name", F.lit(n)) for r, n in zip(listed, names)]
    whole = rows[0]
    for r in rows[1:]:
        whole = whole.unionByName(r)
    got = history.creator_growth(whole).orderBy("snapshot_name").collect()
    assert [tuple(r)[2:] for r in got] == [("s1", 2, 2, 0, 0), ("s2", 1, 0, -10, 0), ("s3", 2, 1, 30, -1)]


def test_scorecard_changes_show_new_gone_and_moves(spark):
    strong = dict(engagement_rate=0.05, view_reach_ratio=0.3, watch_time_index=9.0)
    weak = dict(engagement_rate=0.001, view_reach_ratio=0.01, watch_time_index=0.1)
    before = analytics(spark, [post(creator_handle="up", **weak), post(creator_handle="left", **weak), post(creator_handle="same", **weak)])
    now = analytics(spark, [post(creator_handle="up", **strong), post(creator_handle="joined", **weak), post(creator_handle="same", **weak)])
    got = {r.creator_handle: r for r in history.scorecard_changes(now, before).collect()}
    assert {k: r.change for k, r in got.items()} == {"up": "Up", "left": "Gone", "joined": "New", "same": "Same"}
    assert got["up"].score_change == round(got["up"].current_score - got["up"].previous_score, 1)
    assert got["left"].current_recommendation is None and got["same"].score_change == 0.0


def test_results_at_age_takes_the_first_measurement_after_a_week(spark):
    def listed(snapshot, **more):
        row = post(**more)
        return analytics(spark, [row]).withColumn("snapshot_name", F.lit(snapshot))

    day = dt.date(2025, 1, 1)
    rows = listed("youtube_raw_20250107_235959", video_id="v", published_date=day, view_count=1)
    for more in (
        listed("youtube_raw_20250201_000000", video_id="v", published_date=None, view_count=9),
        listed("youtube_raw_20250108_000000", video_id="edge", published_date=day, view_count=4),
        listed("youtube_raw_20250108_000000", video_id="edge", published_date=day, view_count=6),
        listed("youtube_raw_20250102_000000", video_id="fresh", published_date=day, view_count=4),
        listed("youtube_raw_20250102_000000", video_id="undated", published_date=None, view_count=4),
    ):
        rows = rows.unionByName(more)
    stats = {"items": [{"id": "v", "statistics": {"viewCount": "5", "likeCount": "2"}}, {"id": "unlisted"}]}
    answers = landing(spark, [(1, "videos", "UC", dt.datetime(2025, 1, 20), 200, stats),
                              (2, "videos", "UC", dt.datetime(2025, 1, 9), 200, '{"items": [{"id": "v"'),
                              (3, "videos", "UC", dt.datetime(2025, 1, 9), 403, stats)])
    got = {r.video_id: (str(r.measured_at)[:10], r.view_count, r.total_engagements)
           for r in history.results_at_age(rows, answers).collect()}
    assert got == {"v": ("2025-01-20", 5, 2), "edge": ("2025-01-08", 6, 11), "fresh": ("None", None, None)}


def _raw(spark):
    text = 'He said "hi",\nthen left \\ '
    yt = [dict(snapshot_name=f"youtube_raw_2025010{k}_000000", video_id=f"v{k}", title=text, view_count=k, tier="",
               like_count=1, comment_count=1) for k in (1, 2)]
    tt = [dict(snapshot_name="tiktok_raw_20250101_000000", video_id="t", tier="Nano", like_count=5, comment_count=1,
               share_count=1, follower_count=10)] * 2
    return youtube(spark, yt), tiktok(spark, tt)


def test_newest_named_files_become_analytics(spark, scratch):
    yt, tt = _raw(spark)
    folder = f"{scratch}/raw"
    snapshot_files.publish_snapshots(yt, folder)
    with pytest.raises(snapshots.NoSnapshotError):
        jobs.run_analytics_from_files(spark, folder, f"{scratch}/analytics")
    assert not os.path.exists(f"{scratch}/analytics")
    for _ in range(2):  # a rerun leaves one copy
        snapshot_files.publish_snapshots(yt, folder)
        snapshot_files.publish_snapshots(tt, folder)
    # Neither other names nor exports that never finished count.
    os.makedirs(f"{folder}/youtube_raw_20990101_000000.csv")
    os.makedirs(f"{folder}/youtube_legacy_20990101_000000.csv")
    got = jobs.run_analytics_from_files(spark, folder, f"{scratch}/analytics").orderBy("video_id").collect()
    assert [r.video_id for r in got] == ["t", "t", "v2"]
    assert got[2].title == yt.first().title and got[2].tier is None and got[0].total_engagements == 7


def test_single_file_with_other_column_order_is_read_by_name(spark, scratch):
    yt, tt = _raw(spark)
    snapshot_files.publish_snapshots(tt, scratch)
    with open(f"{scratch}/youtube_raw_20250301_000000.csv", "w") as out:
        out.write("view_count,video_id,like_count,comment_count,subscriber_count\n5.0,x,1.0,2,\n")
    got = jobs.run_analytics_from_files(spark, scratch, f"{scratch}/analytics").where("platform = 'YouTube'").first()
    assert (got.video_id, got.view_count, got.total_engagements, got.audience_size) == ("x", 5, 3, None)


def test_absurd_duration_gives_a_row(spark):
    # Made up: an hour count whose seconds fit no whole number.
    items = [{"id": "v", "contentDetails": {"duration": d}} for d in ("PT9999999999999999H", "PT2H", "PT" + "9" * 40 + "S")]
    from creatorlens.operators import ingest

    got = ingest.duration_texts(landing(spark, [(1, "videos", "UC", dt.datetime(2025, 1, 1), 200, {"items": items})]))
    assert sorted(r.duration_sec for r in got.collect()) == [0, 0, 7200]


def test_report_views_answer_sql(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    counts = {r.view_name: r.row_count for r in queries.report_views_run(spark, root).collect()}
    assert len(counts) == 8
    for view, rows in counts.items():
        assert spark.sql(f"SELECT * FROM {view}").count() == rows
    total = spark.sql("SELECT SUM(view_count) FROM analytics").first()[0]
    assert spark.sql("SELECT SUM(total_views) FROM vw_funnel_stage").first()[0] == total
