"""Writing jobs, snapshots, keyed merges and streams: reruns and restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from creatorlens import schemas as S
from creatorlens.operators import ingest, upsert
from creatorlens.plans import jobs, pipeline, queries
from creatorlens.sources import keyed, sinks, snapshots
from creatorlens.sources import landing as LD
from creatorlens.sources.tables import read_table
from creatorlens.streaming import landing_stream, tiktok_stream

from helpers import landing, tiktok, youtube

T0 = dt.datetime(2025, 6, 1, 8, 0, 0)


def test_latest_snapshot_and_empty_table(spark):
    df = youtube(spark, [dict(snapshot_name="youtube_raw_20240101_000000", video_id="a"),
                         dict(snapshot_name="youtube_raw_20250101_000000", video_id="b"),
                         dict(snapshot_name="youtube_raw_20250101_000000", video_id="b")])
    got = snapshots.read_latest_snapshot(df).collect()
    assert [r.video_id for r in got] == ["b", "b"]
    with pytest.raises(snapshots.NoSnapshotError):
        snapshots.read_latest_snapshot(df.limit(0))


def test_legacy_text_cast_by_name(spark):
    from creatorlens import schemas as S

    names = [f.name for f in S.YOUTUBE_LEGACY.fields]
    text = {n: None for n in names}
    text.update(snapshot_name="s", view_count="8.787390e+05", like_count="5.0",
                comment_count="", duration_sec="12.5", subscriber_count="abc",
                engagement_rate="1e-3", published_date="2024-02-30",
                title='a "quoted", title\nwith a newline')
    df = spark.createDataFrame([tuple(text[n] for n in names)],
                               ", ".join(f"{n} string" for n in names))
    r = snapshots.type_legacy_layout(df).first()
    assert (r.view_count, r.like_count, r.comment_count) == (878739, 5, None)
    assert r.duration_sec is None and r.subscriber_count is None
    assert r.engagement_rate == 0.001 and r.published_date is None
    assert r.title == 'a "quoted", title\nwith a newline'


def _landed(spark):
    ok = {"items": [{"snippet": {"channelId": "UC1", "title": "Chan"}}]}
    return landing(spark, [
        (1, "search", "alice", T0, 200, ok),
        (2, "search", "alice", T0 + dt.timedelta(hours=1), 403, {"error": {"code": 403}}),
        (3, "search", "alice", T0 + dt.timedelta(hours=2), 200, '{"items": [{"snip'),
        (4, "search", "bob", T0, 200, {"items": []}),
        (5, "search", "bob", T0, 200, {"items": [{"snippet": {"channelId": "UC2"}}]}),
        (6, "channels", "UC1", T0, 200, {"items": [{"statistics": {"subscriberCount": "10"}}]}),
        (7, "search_videos", "UC1", T0, 200, {"items": [
            {"id": {"kind": "youtube#playlist"}, "snippet": {"publishedAt": "2025-05-01T00:00:00Z"}},
            {"id": {"videoId": ""}, "snippet": {"publishedAt": "2025-05-02T00:00:00Z"}},
            {"id": {"videoId": "v1"}, "snippet": {"publishedAt": "2025-05-03T00:00:00Z",
                                                 "title": "My night routine"}},
            {"id": {"videoId": "v2"}, "snippet": {"publishedAt": "2025-05-01T00:00:00Z",
                                                 "title": "Haul"}},
            {"id": {"videoId": "v1"}, "snippet": {"publishedAt": "2024-01-01T00:00:00Z",
                                                 "title": "again"}}]}),
        (8, "videos", "UC1", T0, 200, {"items": [
            {"id": "v1", "statistics": {"viewCount": "5", "commentCount": "1"},
             "contentDetails": {"duration": "PT2M"},
             "snippet": {"tags": [f"t{i}" for i in range(12)]}},
            {"id": "v1", "statistics": {"viewCount": "7", "likeCount": "2"},
             "contentDetails": {"duration": "PT1H"}}]}),
    ])


def test_landing_verdicts_and_answers(spark):
    df = _landed(spark)
    verdict = {r.landing_id: r.verdict for r in LD.landing_verdicts(df).collect()}
    assert verdict == {1: "current", 2: "http_error", 3: "malformed", 4: "superseded",
                       5: "current", 6: "current", 7: "current", 8: "current"}
    a = pipeline.landed_answers(df)
    found = {r.search_text: (r.channel_id, r.channel_name) for r in a.channels_found.collect()}
    assert found == {"alice": ("UC1", "Chan"), "bob": ("UC2", None)}
    st = a.stats.first()
    assert (st.channel_name, st.subscriber_count, st.total_view_count) == ("", 10, 0)
    vids = [(r.video_id, r.title) for r in a.videos.orderBy("published_at").collect()]
    assert vids == [("v2", "Haul"), ("v1", "My night routine")]
    v = a.per_video.first()
    assert (v.view_count, v.like_count, v.comment_count, v.duration_sec, v.tags) == (
        7, 2, 0, 3600, "")


def test_current_response_of_a_hot_key(spark):
    # One channel key retried 600 times across many partitions, plus nulls
    # and equal fetch times: the newest (fetched_at, landing_id) wins and a
    # null fetch time counts as oldest.
    rows = [(i, "channels", "UC9", T0 - dt.timedelta(minutes=i), 200,
             {"items": [{"statistics": {"subscriberCount": str(i)}}]})
            for i in range(1, 601)]
    rows += [(700, "channels", "UC9", None, 200,
              {"items": [{"statistics": {"subscriberCount": "700"}}]}),
             (601, "channels", "UC9", T0 - dt.timedelta(minutes=1), 200,
              {"items": [{"statistics": {"subscriberCount": "601"}}]}),
             (900, "channels", "UC8", None, 200,
              {"items": [{"statistics": {"subscriberCount": "900"}}]}),
             (901, "channels", "UC8", None, 200,
              {"items": [{"statistics": {"subscriberCount": "901"}}]})]
    df = landing(spark, rows).repartition(7)
    cur = {r.request_key: r.landing_id
           for r in LD.current_responses(df, LD.CHANNELS, S.CHANNELS_BODY).collect()}
    assert cur == {"UC9": 601, "UC8": 901}
    verdict = {r.landing_id for r in LD.landing_verdicts(df).collect()
               if r.verdict == "current"}
    assert verdict == {601, 901}


def test_pull_joins_drop_and_fill(spark):
    df = _landed(spark)
    roster = spark.createDataFrame(
        [(1, "alice", "alice", "Mid", "c", "b"), (2, "bob", "bob", "Mega", "c", "b"),
         (3, "carl", "nobody", "Nano", "c", "b"), (4, "dan", None, "Nano", "c", "b")],
        "roster_id long, creator_handle string, search_text string, tier string, "
        "campaign string, brand string")
    rows = {r.video_id: r for r in pipeline.youtube_pull(roster, df, "youtube_raw_x").collect()}
    assert set(rows) == {"v1", "v2"}
    assert rows["v2"].view_count == 0 and rows["v2"].content_format == "Short"
    assert rows["v2"].tags == "" and rows["v2"].published_date == dt.date(2025, 5, 1)
    assert rows["v1"].content_format == "Routine" and rows["v1"].engagement_rate == 0.2
    assert rows["v1"].view_reach_ratio == 0.7 and rows["v1"].channel_name == "Chan"
    drops = {r.creator_handle: r.reason for r in pipeline.youtube_pull_dropouts(roster, df).collect()}
    assert drops == {"bob": "no_channel_stats", "carl": "no_channel"}


def test_pull_snapshot_written_once(spark, scratch):
    df = _landed(spark)
    roster = spark.createDataFrame([(1, "alice", "alice", "Mid", "c", "b")],
                                   "roster_id long, creator_handle string, search_text string, "
                                   "tier string, campaign string, brand string")
    target = f"{scratch}/youtube_raw"
    assert jobs.run_youtube_pull(spark, roster, df, target, "youtube_raw_20250701_060000")
    assert jobs.run_youtube_pull(spark, roster, df, target, "youtube_raw_20250701_060000")
    table = jobs.youtube_table(spark, None, target)
    assert table.count() == 2
    assert {r[0] for r in table.select("snapshot_name").distinct().collect()} == {
        "youtube_raw_20250701_060000"}
    empty = roster.where("false")
    assert not jobs.run_youtube_pull(spark, empty, df, target, "youtube_raw_20250801_060000")
    assert not os.path.exists(f"{target}/snapshot_name=youtube_raw_20250801_060000")


class Stopped(Exception):
    """Stands for a job that is killed."""


def _tables_under(spark, root):
    found = {}
    for folder, _, names in os.walk(root):
        if "_SUCCESS" in names:
            found[os.path.relpath(folder, root)] = sorted(map(str, spark.read.parquet(folder).collect()))
    return found


def test_refresh_stopped_after_any_write_ends_the_same(spark, scratch, data_dir, monkeypatch):
    root, write = f"{data_dir}/sf0.001", sinks.write_table
    whole = queries.campaign_refresh(spark, root, work_dir=f"{scratch}/whole").collect()
    want = _tables_under(spark, f"{scratch}/whole")
    assert any("youtube_pull_dropouts" in k for k in want)
    for last in range(1, 5):
        done = []

        def stop_after(df, path, *args, done=done, last=last, **more):
            if len(done) == last:
                raise Stopped
            write(df, path, *args, **more)
            done.append(path)

        work = f"{scratch}/stopped{last}"
        monkeypatch.setattr(sinks, "write_table", stop_after)
        with pytest.raises(Stopped):
            queries.campaign_refresh(spark, root, work_dir=work)
        monkeypatch.setattr(sinks, "write_table", write)
        assert queries.campaign_refresh(spark, root, work_dir=work).collect() == whole
        assert _tables_under(spark, work) == want


def test_modeling_fails_before_writing_without_snapshot(spark, scratch, data_dir):
    root = f"{data_dir}/sf0.001"
    yt = read_table(spark, root, "youtube_raw")
    tt = read_table(spark, root, "tiktok_raw").limit(0)
    with pytest.raises(snapshots.NoSnapshotError):
        jobs.run_modeling(spark, yt, tt, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def _tt(video, snap, views, likes=1):
    return dict(snapshot_name=snap, platform="TikTok", creator_handle="c", tiktok_handle="@c",
                tier="Mid", video_id=video, content_format="Haul", follower_count=100,
                view_count=views, like_count=likes, comment_count=0, share_count=0,
                duration_sec=10, watch_through_rate=0.5, published_date=dt.date(2025, 1, 1))


TT_ROWS = [
    _tt("a", "tiktok_raw_1", 10), _tt("a", "tiktok_raw_2", 20), _tt("a", "tiktok_raw_2", 20),
    _tt("b", "tiktok_raw_1", 5), _tt("b", "tiktok_raw_1", 9), _tt("b", "tiktok_raw_1", 9, 3),
    _tt(None, "tiktok_raw_3", 99), _tt("c", "tiktok_raw_3", 1),
]


def test_newest_state_is_order_independent(spark, scratch):
    rows = upsert.normalized_tiktok_snapshots(tiktok(spark, TT_ROWS))
    whole = {r.video_id: r for r in upsert.newest_per_post(rows).collect()}
    assert (whole["a"].snapshot_name, whole["a"].view_count) == ("tiktok_raw_2", 20)
    assert (whole["b"].view_count, whole["b"].like_count) == (9, 3)
    assert set(whole) == {"a", "b", "c"}
    # Merge snapshots one at a time, newest first and one twice.
    for snap in ["tiktok_raw_3", "tiktok_raw_2", "tiktok_raw_1", "tiktok_raw_2"]:
        part = rows.where(F.col("snapshot_name") == snap).select(*upsert.UPSERT_COLUMNS)
        keyed.merge_keyed(part, f"{scratch}/t", upsert.POST_KEY, upsert.newest_per_post)
    step = {r.video_id: r for r in keyed.read_keyed(spark, f"{scratch}/t").select(*upsert.UPSERT_COLUMNS).collect()}
    assert step == whole


def _greatest(df):
    return df.groupBy("k").agg(F.max("v").alias("v"))


def _part_files(table):
    return {os.path.join(d, f) for d, _, files in os.walk(f"{table}/rows") for f in files if f.endswith(".parquet")}


def test_merge_leaves_other_buckets_alone(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed, "BUCKET_ROWS", 100)
    keyed.merge_keyed(spark.range(500).selectExpr("id as k", "0 as v"), scratch, ["k"], _greatest)
    before = _part_files(scratch)
    assert len(before) == 8
    monkeypatch.setattr(keyed, "BUCKET_ROWS", 200)
    keyed.merge_keyed(spark.createDataFrame([(7, 5)], "k long, v int"), scratch, ["k"], _greatest)
    assert len(before - _part_files(scratch)) == 1
    table = keyed.read_keyed(spark, scratch)
    assert table.count() == 500 and table.where("v = 5").first().k == 7


def test_a_grown_table_is_dealt_to_more_buckets(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed, "BUCKET_ROWS", 100)
    for k in range(4):
        keyed.merge_keyed(spark.range(k * 90, k * 90 + 100).selectExpr("id as k", f"{k} as v"), scratch, ["k"], _greatest)
    assert {r.k: r.v for r in keyed.read_keyed(spark, scratch).collect()} == {k: min(k // 90, 3) for k in range(370)}
    assert os.listdir(f"{scratch}/rows").count("buckets=4") == 1 and not os.path.exists(f"{scratch}/rows/buckets=1")


@pytest.mark.parametrize("stop", ["staging", "publishing", "marking"])
def test_merge_stopped_at_any_write_is_made_good(spark, scratch, monkeypatch, stop):
    monkeypatch.setattr(keyed, "BUCKET_ROWS", 100)
    keyed.merge_keyed(spark.range(300).selectExpr("id as k", "0 as v"), scratch, ["k"], _greatest)
    new = spark.range(250, 450).selectExpr("id as k", "1 as v")

    def fail(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        module, name = {"staging": (sinks, "write_table"), "publishing": (keyed, "_publish"), "marking": (sinks, "touch")}[stop]
        broken.setattr(module, name, fail)
        with pytest.raises(RuntimeError):
            keyed.merge_keyed(new, scratch, ["k"], _greatest)
    want = {k: int(k >= 250) for k in range(450)}
    if stop != "staging":
        keyed.finish_merge(spark, scratch)
        assert {r.k: r.v for r in keyed.read_keyed(spark, scratch).collect()} == want
    keyed.merge_keyed(new, scratch, ["k"], _greatest)
    assert {r.k: r.v for r in keyed.read_keyed(spark, scratch).collect()} == want


def test_late_rows_of_a_merged_snapshot_are_merged(spark, scratch):
    yt = youtube(spark, []).limit(0)
    jobs.run_analytics_upsert(spark, yt, tiktok(spark, TT_ROWS), scratch)
    late = tiktok(spark, [*TT_ROWS, _tt("late", "tiktok_raw_1", 3)])
    assert "late" in {r.video_id for r in jobs.run_analytics_upsert(spark, yt, late, scratch).collect()}


def test_upsert_job_resumes_without_double_merge(spark, scratch):
    tt = tiktok(spark, TT_ROWS)
    yt = youtube(spark, [dict(snapshot_name="youtube_raw_1", video_id="y", view_count=1,
                              like_count=1, comment_count=0, subscriber_count=10, tier="Mid",
                              engagement_rate=0.1, view_reach_ratio=0.1)])
    first = jobs.run_analytics_upsert(spark, yt, tt.where("snapshot_name < 'tiktok_raw_3'"),
                                      f"{scratch}/keyed")
    assert first.count() == 3
    again = jobs.run_analytics_upsert(spark, yt, tt, f"{scratch}/keyed")
    assert sorted((r.platform, r.video_id) for r in again.collect()) == [
        ("TikTok", "a"), ("TikTok", "b"), ("TikTok", "c"), ("YouTube", "y")]
    same = jobs.run_analytics_upsert(spark, yt, tt, f"{scratch}/keyed")
    assert same.count() == 4


def test_tiktok_stream_keeps_newest_across_restarts(spark, scratch):
    tt = tiktok(spark, TT_ROWS)
    src = f"{scratch}/src"
    work = f"{scratch}/work"
    # Newer snapshot arrives first; the older one lands after a restart.
    tt.where("snapshot_name >= 'tiktok_raw_2'").write.parquet(f"{src}/p1")
    tiktok_stream.run_tiktok_stream(spark, f"{src}/p1", work)
    tt.where("snapshot_name < 'tiktok_raw_2'").write.mode("append").parquet(f"{src}/p1")
    out = {r.video_id: r for r in tiktok_stream.run_tiktok_stream(spark, f"{src}/p1", work).collect()}
    assert (out["a"].snapshot_name, out["a"].view_count) == ("tiktok_raw_2", 20)
    assert (out["b"].view_count, out["b"].like_count) == (9, 3)
    assert set(out) == {"a", "b", "c"}
    again = {r.video_id: r for r in tiktok_stream.run_tiktok_stream(spark, f"{src}/p1", work).collect()}
    assert again == out


def test_landing_stream_matches_batch_verdicts(spark, scratch):
    df = _landed(spark)
    src, work = f"{scratch}/landing", f"{scratch}/lwork"
    df.where("landing_id <= 4").write.parquet(src)
    landing_stream.run_landing_stream(spark, src, work)
    df.where("landing_id > 4").write.mode("append").parquet(src)
    got = {r.landing_id: r.verdict for r in landing_stream.run_landing_stream(spark, src, work).collect()}
    want = {r.landing_id: r.verdict for r in LD.landing_verdicts(df).collect()}
    assert got == want
    quarantined = spark.read.parquet(f"{work}/quarantine").select("landing_id", "verdict").collect()
    assert sorted(tuple(r) for r in quarantined) == [(2, "http_error"), (3, "malformed")]


def test_csv_export_round_trip_by_column_name(spark, scratch):
    # Invented rows with a quoted, multi-line, non-ASCII title and a missing count.
    rows = [dict(snapshot_name="youtube_raw_1", platform="YouTube", creator_handle="Inès ✨",
                 video_id="a", title='He said "wow",\nthen left', view_count=5,
                 engagement_rate=0.00073, published_date=dt.date(2024, 2, 9)),
            dict(snapshot_name="youtube_raw_1", platform="YouTube", creator_handle="b",
                 video_id="b", title=" \\ spaced\r\n, ", view_count=None)]
    df = youtube(spark, rows)
    paths = sinks.export_tables({"youtube_raw": df.select(*reversed(df.columns))},
                                scratch, fmt="csv")
    back = sinks.read_csv_table(spark, paths["youtube_raw"], S.YOUTUBE_RAW)
    assert back.columns == df.columns
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_counts_with_a_decimal_part(spark, scratch):
    # Made-up export of another tool that writes counts as decimals.
    spark.createDataFrame([("a", "5.0"), ("b", "1e3"), ("c", "x")], "video_id string, view_count string").write.option("header", True).csv(f"{scratch}/t")
    back = sinks.read_csv_table(spark, f"{scratch}/t", S.YOUTUBE_RAW)
    assert {r.video_id: r.view_count for r in back.collect()} == {"a": 5, "b": 1000, "c": None}


# Bodies made up for the test, and whether the whole text is one JSON object.
BODIES = {
    '{"a":1}': True, ' {"a":{"b":["}"]}}\n': True, '{"a":1,"a":2}': True, "{}": True,
    '{"a":1} x}': False, '{"a":1}}': False, '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False,
    "{'a':1}": False, '{"a":1}] [{}': False, "[1]": False, "null": False, "": False, '{"a":': False,
}


def test_only_whole_json_objects_are_valid(spark, scratch):
    rows = [(k, "search", f"q{k}", dt.datetime(2025, 1, 1), 200, b) for k, b in enumerate(BODIES)]
    landed = spark.createDataFrame(rows, "landing_id long, endpoint string, request_key string, fetched_at timestamp, http_status int, body string")
    want = {k: "current" if good else "malformed" for k, good in enumerate(BODIES.values())}
    assert {r.landing_id: r.verdict for r in LD.landing_verdicts(landed).collect()} == want
    landed.write.parquet(f"{scratch}/in")
    streamed = landing_stream.run_landing_stream(spark, f"{scratch}/in", f"{scratch}/work")
    assert {r.landing_id: r.verdict for r in streamed.collect()} == want
    assert {r.landing_id: r.verdict for r in jobs.run_landing_validation(spark, landed, f"{scratch}/out").collect()} == want
    failed = spark.read.parquet(f"{scratch}/out/landing_quarantine")
    assert {r.landing_id for r in failed.collect()} == {k for k, v in want.items() if v == "malformed"}


def test_current_roster_takes_one_entry_whole(spark):
    day = dt.datetime
    rows = [(1, "a", "Mid", day(2025, 1, 1)), (2, "a", None, day(2025, 2, 1)), (3, "a", "x", day(2025, 2, 1)), (4, "A", "y", day(2025, 1, 1)), (5, "a", "old", day(2024, 1, 1))]
    roster = spark.createDataFrame(rows, "roster_id long, creator_handle string, tier string, added_at timestamp")
    assert sorted(r.roster_id for r in ingest.current_roster(roster).collect()) == [3, 4]
