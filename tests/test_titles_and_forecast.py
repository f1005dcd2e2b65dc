"""Copied titles, expected views and the log of alerts."""

import datetime as dt
import math
import random
import statistics

from creatorlens.operators import forecast, titles
from creatorlens.plans import jobs, queries

from helpers import tiktok, youtube

DAY = dt.date(2025, 1, 28)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _brute_copies(rows) -> dict:
    known = [(v, c, " ".join(t.lower().split()), d) for v, c, t, d in rows if None not in (c, t, d)]
    found = {}
    for v, c, t, d in known:
        near = [(e, w, x, _edits(t, u)) for w, x, u, e in known if x != c and e < d]
        near = [n for n in near if n[3] <= 2]
        if near:
            found[v] = min(near)[1:]
    return found


def _copies(spark, rows) -> dict:
    posts = spark.createDataFrame(rows, "video_id string, creator_handle string, title string, published_date date")
    found = titles.title_copies(posts.repartition(3)).collect()
    assert len({r.video_id for r in found}) == len(found)
    return {r.video_id: (r.source_video_id, r.source_creator_handle, r.edits) for r in found}


def test_title_copies_equal_brute_force(spark):
    rng = random.Random(11)
    stems = ["", "a", "ab", "new pr", "日本の コスメ", "my pr box from velin", "serum tutorial for beginners " * 4]
    rows = []
    for k in range(260):
        title = list(rng.choice(stems))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(title) + 1)
            title[at : at + rng.randrange(2)] = rng.choice(["", "x", "😳", " ", "A"])
        day = DAY + dt.timedelta(days=rng.randrange(12))
        rows.append((f"v{k:03}", rng.choice("abcde"), "".join(title), day))
    assert _copies(spark, rows) == _brute_copies(rows)


def test_title_copies_with_odd_rows(spark):
    rows = [
        ("v1", "a", "New PR", DAY), ("v2", "b", " new  pr!", DAY + dt.timedelta(1)), ("v3", "c", "new pr", DAY),
        ("v4", None, "new pr", DAY), ("v5", "d", None, DAY), ("v6", "d", "new pr", None),
        ("v7", "a", "NEW PR", DAY + dt.timedelta(2)),
    ]
    assert _copies(spark, rows) == {"v2": ("v1", "a", 1), "v7": ("v3", "c", 0)}
    assert _copies(spark, rows[3:6]) == {}


_POSTS = (
    "platform string, video_id string, creator_handle string, published_date date, "
    "audience_size long, view_count long, snapshot_name string"
)


def test_expected_views_follow_creators_and_ignore_later_results(spark):
    def rows(later_views):
        for k in range(200):
            high = k % 2
            yield ("TikTok", f"e{k}", "high" if high else "low", DAY, 1000, 800 if high else 200, "s_20250628_000000")
        after = DAY + dt.timedelta(40)
        for name, creator, audience in (("p", "high", 1000), ("q", "low", 1000), ("r", "new", None), ("s", "new", 0)):
            yield ("TikTok", name, creator, after, audience, later_views, "s_20250628_000000")
        yield ("YouTube", "t", "high", after, 1000, later_views, None)
        yield ("TikTok", "u", None, after, 1000, later_views, None)

    def expected(later_views):
        posts = spark.createDataFrame(list(rows(later_views)), _POSTS)
        return {r.video_id: r.expected_views for r in forecast.expected_views(posts, DAY + dt.timedelta(30)).collect()}

    found = expected(5)
    assert set(found) == set("pqrst")
    assert 600 < found["p"] <= 801 and 199 <= found["q"] < 300
    assert found["r"] == found["s"] > 0 and found["t"] == 0
    assert expected(None) == found


def test_expected_views_are_as_good_as_the_platforms_median(spark, data_dir):
    root, cut_off = f"{data_dir}/sf0.01", dt.date(2025, 3, 1)
    posts = queries._newest_posts(spark, root, forecast.FORECAST_COLUMNS).dropna(subset=["published_date", "view_count"])
    posts = posts.where("audience_size > 0 AND creator_handle IS NOT NULL").collect()
    found = {(r.platform, r.video_id): r.expected_views for r in queries.expected_views(spark, root).collect()}
    for platform in ("YouTube", "TikTok"):
        mine = [p for p in posts if p.platform == platform]
        usual = statistics.median(p.view_count / p.audience_size for p in mine if p.published_date < cut_off)
        later = [p for p in mine if p.published_date >= cut_off]

        def error(guess):
            return statistics.median(abs(math.log((guess(p) + 1) / (p.view_count + 1))) for p in later)

        assert error(lambda p: found[p.platform, p.video_id]) <= 1.05 * error(lambda p: p.audience_size * usual)


def _monthly(snapshot, creator, rates):
    """A TikTok post for each month's engagement rate."""
    return [
        {
            "snapshot_name": snapshot, "platform": "TikTok", "creator_handle": creator, "video_id": f"{creator}{m}",
            "published_date": dt.date(2025, m, 1), "view_count": 1000, "engagement_rate": rate, "follower_count": 10,
        }
        for m, rate in enumerate(rates, 1)
    ]


def test_alerts_are_reported_once(spark, scratch):
    first = _monthly("tiktok_raw_1", "a", [0.2, 0.1]) + _monthly("tiktok_raw_1", "b", [0.2, 0.2])
    second = _monthly("tiktok_raw_2", "a", [0.2, 0.05]) + _monthly("tiktok_raw_2", "b", [0.2, 0.1])
    third = _monthly("tiktok_raw_3", "b", [0.2, 0.2])
    none = youtube(spark, [])

    def run(rows, folder="log"):
        log = jobs.run_alert_log(spark, none, tiktok(spark, rows), f"{scratch}/{folder}")
        return sorted((r.creator_handle, r.first_snapshot, r.er_pct_change, r.still_shown) for r in log.collect())

    def reported(k):
        return [r.creator_handle for r in spark.read.parquet(f"{scratch}/log/notices/{k}").collect()]

    assert run(first) == [("a", "tiktok_raw_1", -50.0, True)]
    assert run(first + second) == [("a", "tiktok_raw_1", -50.0, True), ("b", "tiktok_raw_2", -50.0, True)]
    assert run(first + second) == run(first + second, "anew")
    everything = run(first + second + third)
    assert everything == [("a", "tiktok_raw_1", -50.0, False), ("b", "tiktok_raw_2", -50.0, False)]
    assert everything == run(third + second + first, "at_once")
    assert [reported(k) for k in range(3)] == [["a"], ["b"], []]


def test_alerts_of_a_changed_snapshot_are_replaced(spark, scratch):
    none = youtube(spark, [])
    for rates, alerts in (([0.2, 0.1], 1), ([0.2, 0.2], 0)):
        rows = tiktok(spark, _monthly("2025-01-01", "a", rates))
        assert jobs.run_alert_log(spark, none, rows, f"{scratch}/log").count() == alerts
