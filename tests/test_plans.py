"""Plan shape: native expressions only, filters and columns reach the scan."""

import pytest

from creatorlens.plans import queries

PLAN_QUERIES = [
    "analytics", "creator_scorecard", "creator_benchmarks_standalone", "platform_trend",
    "platform_trend_approx", "engagement_alerts", "youtube_pull_dropouts", "video_stats",
    "landing_validation", "analytics_upsert", "top_formats", "platform_totals",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_evaluation_or_cartesian_product(spark, data_dir, name):
    plan = _plan(getattr(queries, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name} plans {bad}"


def test_newest_snapshot_filter_and_columns_reach_the_scan(spark, data_dir):
    df = queries.creator_rollup(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(snapshot_name), EqualTo(snapshot_name," in plan
    # The rollup reads a dozen columns of each raw table, not all of them.
    assert "tags" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_windows_are_partitioned(spark, data_dir):
    for name in ("engagement_alerts", "recent_videos", "analytics_upsert", "best_format"):
        plan = _plan(getattr(queries, name)(spark, f"{data_dir}/sf0.001"))
        assert "SinglePartition" not in plan, name


def test_top_list_does_not_recompute_the_score(spark, data_dir):
    # A predicate on the recommendation pushed below the scorecard projection
    # would inline the whole score expression a second time.
    root = f"{data_dir}/sf0.001"
    card = queries.creator_scorecard(spark, root)._jdf.queryExecution().optimizedPlan()
    top = queries.top_performers(spark, root)._jdf.queryExecution().optimizedPlan()
    assert len(top.toString()) < 1.5 * len(card.toString())


def test_current_response_pick_is_partial_before_the_shuffle(spark, data_dir):
    plan = _plan(queries.channel_stats(spark, f"{data_dir}/sf0.001"))
    assert "Window" not in plan
    assert "partial_max_by" in plan
