"""Reference SQL (DuckDB dialect) of the queries over posts' history and subtotals.

Written as plainly as SQL allows, pairs of posts and all, as a second statement
of what the queries return; see ``oracle``.
"""

from __future__ import annotations

from .oracle import ANALYTICS_CTES, ANALYTICS_UPSERT_BODY, BUILD_ANALYTICS_SQL, _scorecard_body, with_analytics

POSTS = (
    "WITH "
    + ANALYTICS_UPSERT_BODY
    + """,
posts AS (SELECT * FROM ranked
          WHERE rn = 1 AND creator_handle IS NOT NULL AND published_date IS NOT NULL)"""
)

CROSS_PLATFORM_SEQUENCING_SQL = (
    POSTS
    + """,
marked AS (
  SELECT p.*, EXISTS (
      SELECT 1 FROM posts q
      WHERE q.creator_handle = p.creator_handle AND q.platform <> p.platform
        AND CASE WHEN p.platform = 'YouTube' THEN q.published_date - p.published_date
                 ELSE p.published_date - q.published_date END BETWEEN 1 AND 7) AS hit
  FROM posts p
  WHERE EXISTS (SELECT 1 FROM posts q
                WHERE q.creator_handle = p.creator_handle AND q.platform <> p.platform)),
g AS (
  SELECT creator_handle, platform, count(*) AS post_count, count(*) FILTER (hit) AS sequenced_count,
    avg(engagement_rate) FILTER (hit) AS sequenced_er, avg(engagement_rate) FILTER (NOT hit) AS other_er
  FROM marked GROUP BY ALL)
SELECT *, CASE WHEN other_er <> 0 THEN sequenced_er / other_er END AS er_ratio FROM g"""
)

POSTING_BURSTS_SQL = (
    POSTS
    + """,
gaps AS (
  SELECT *, published_date - lag(published_date) OVER (
    PARTITION BY creator_handle ORDER BY published_date, platform, video_id) AS gap FROM posts),
runs AS (
  SELECT *, count(*) FILTER (gap IS NULL OR gap > 7) OVER (
    PARTITION BY creator_handle ORDER BY published_date, platform, video_id) AS burst FROM gaps)
SELECT creator_handle, min(published_date) AS burst_start, max(published_date) AS burst_end,
  count(*) FILTER (platform = 'YouTube') AS youtube_posts,
  count(*) FILTER (platform = 'TikTok') AS tiktok_posts,
  CAST(coalesce(sum(view_count), 0) AS BIGINT) AS total_views,
  avg(engagement_rate) FILTER (platform = 'YouTube') AS youtube_er,
  avg(engagement_rate) FILTER (platform = 'TikTok') AS tiktok_er
FROM runs GROUP BY creator_handle, burst"""
)

CREATOR_GROWTH_SQL = (
    "WITH "
    + ANALYTICS_UPSERT_BODY
    + """,
seen AS (
  SELECT platform, creator_handle, video_id, snapshot_name, max(view_count) AS v, max(total_engagements) AS e
  FROM allrows
  WHERE platform IS NOT NULL AND creator_handle IS NOT NULL AND video_id IS NOT NULL
  GROUP BY ALL),
older AS (
  SELECT a.*, b.snapshot_name AS before, a.v - b.v AS dv, a.e - b.e AS de
  FROM seen a LEFT JOIN seen b
    ON (a.platform, a.creator_handle, a.video_id) = (b.platform, b.creator_handle, b.video_id)
    AND b.snapshot_name = (SELECT max(c.snapshot_name) FROM seen c
      WHERE (a.platform, a.creator_handle, a.video_id) = (c.platform, c.creator_handle, c.video_id)
        AND c.snapshot_name < a.snapshot_name))
SELECT platform, creator_handle, snapshot_name, count(*) AS post_count,
  count(*) FILTER (before IS NULL) AS new_posts,
  CAST(coalesce(sum(dv), 0) AS BIGINT) AS views_gained,
  CAST(coalesce(sum(de), 0) AS BIGINT) AS engagements_gained
FROM older GROUP BY ALL"""
)


def _scorecard_of(newest: str) -> str:
    """The scorecard over the snapshot of each table that ``newest`` picks."""
    ctes = ANALYTICS_CTES
    for table in ("youtube_raw", "tiktok_raw"):
        ctes = ctes.replace(f"(SELECT max(snapshot_name) FROM {table})", newest.format(table=table))
    return f"(WITH {ctes}, {_scorecard_body(0.15)} SELECT * FROM scorecard)"


SCORECARD_CHANGES_SQL = f"""
WITH c AS {_scorecard_of("(SELECT max(snapshot_name) FROM {table})")},
p AS {_scorecard_of("(SELECT DISTINCT snapshot_name FROM {table} ORDER BY 1 DESC LIMIT 1 OFFSET 1)")},
r(recommendation, k) AS (VALUES ('Cut', 0), ('Optimize', 1), ('Scale', 2))
SELECT creator_handle, platform, tier, campaign,
  p.performance_score AS previous_score, c.performance_score AS current_score,
  round(c.performance_score - p.performance_score, 1) AS score_change,
  p.recommendation AS previous_recommendation, c.recommendation AS current_recommendation,
  CASE WHEN p.recommendation IS NULL THEN 'New' WHEN c.recommendation IS NULL THEN 'Gone'
       WHEN rc.k > rp.k THEN 'Up' WHEN rc.k < rp.k THEN 'Down' ELSE 'Same' END AS change
FROM c FULL JOIN p USING (creator_handle, platform, tier, campaign)
LEFT JOIN r rc ON rc.recommendation = c.recommendation
LEFT JOIN r rp ON rp.recommendation = p.recommendation"""

WEEK_OLD_RESULTS_SQL = (
    "WITH "
    + ANALYTICS_UPSERT_BODY
    + """,
posts AS (
  SELECT platform, video_id, min(published_date) AS published_date FROM allrows
  WHERE video_id IS NOT NULL GROUP BY ALL HAVING min(published_date) IS NOT NULL),
items AS (
  SELECT fetched_at, unnest(CAST(json_extract(body, '$.items[*]') AS JSON[])) AS item
  FROM api_landing
  WHERE endpoint = 'videos' AND http_status = 200 AND json_valid(body) AND starts_with(ltrim(body), '{')),
seen AS (
  SELECT platform, video_id, strptime(right(snapshot_name, 15), '%Y%m%d_%H%M%S') AS measured_at,
    view_count, total_engagements FROM allrows
  UNION ALL
  SELECT 'YouTube', json_extract_string(item, '$.id'), CAST(fetched_at AS TIMESTAMP),
    coalesce(TRY_CAST(json_extract_string(item, '$.statistics.viewCount') AS BIGINT), 0),
    coalesce(TRY_CAST(json_extract_string(item, '$.statistics.likeCount') AS BIGINT), 0)
    + coalesce(TRY_CAST(json_extract_string(item, '$.statistics.commentCount') AS BIGINT), 0)
  FROM items),
ordered AS (
  SELECT p.*, s.measured_at, s.view_count, s.total_engagements,
    row_number() OVER (PARTITION BY p.platform, p.video_id
      ORDER BY s.measured_at NULLS LAST, s.view_count DESC NULLS LAST, s.total_engagements DESC NULLS LAST) AS k
  FROM posts p LEFT JOIN seen s
    ON s.platform = p.platform AND s.video_id = p.video_id AND s.measured_at >= p.published_date + INTERVAL 7 DAY)
SELECT * EXCLUDE (k) FROM ordered WHERE k = 1"""
)

_CUBE = ("platform", "campaign", "tier", "content_format", "period_month")
REPORT_CUBE_SQL = with_analytics(
    "g AS (SELECT concat_ws(',', "
    + ", ".join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in _CUBE)
    + ") AS grouped_by, "
    + ", ".join(_CUBE)
    + """,
  count(DISTINCT creator_handle) AS creator_count, count(DISTINCT video_id) AS video_count,
  CAST(sum(view_count) AS BIGINT) AS total_views, CAST(sum(total_engagements) AS BIGINT) AS total_engagements,
  sum(modeled_spend_usd) AS total_spend, avg(engagement_rate) AS avg_er
FROM analytics GROUP BY CUBE ("""
    + ", ".join(_CUBE)
    + "))\nSELECT * FROM g"
)

REALLOCATION_PLAN_SQL = with_analytics(
    _scorecard_body(0.15)
    + """,
marked AS (
  SELECT *, recommendation = 'Scale' AND platform = 'TikTok' AND tier IN ('Nano', 'Micro') AND total_spend > 0 AS gets
  FROM scorecard),
shared AS (
  SELECT *, coalesce(sum(total_spend) FILTER (recommendation = 'Cut') OVER c, 0) AS freed,
    sum(total_spend) FILTER (gets) OVER c AS receiving
  FROM marked WINDOW c AS (PARTITION BY campaign)),
planned AS (
  SELECT *, CASE WHEN receiving IS NULL THEN total_spend WHEN recommendation = 'Cut' THEN 0
                 WHEN gets THEN total_spend + freed * total_spend / receiving ELSE total_spend END AS plan
  FROM shared)
SELECT creator_handle, platform, tier, campaign, recommendation, total_spend AS current_spend,
  plan AS planned_spend,
  CASE WHEN total_spend = 0 THEN CAST(total_engagements AS DOUBLE)
       ELSE total_engagements * plan / total_spend END AS expected_engagements
FROM planned"""
)

ALERT_LOG_SQL = (
    "WITH "
    + ANALYTICS_UPSERT_BODY
    + """,
m AS (SELECT snapshot_name, creator_handle, platform, period_month, avg(engagement_rate) AS cur
      FROM allrows GROUP BY ALL),
l AS (SELECT *, lag(cur) OVER (PARTITION BY snapshot_name, creator_handle, platform
                               ORDER BY period_month NULLS FIRST) AS prev FROM m),
a AS (SELECT *, min(snapshot_name) OVER k AS first_snapshot, max(snapshot_name) OVER k AS last_snapshot
      FROM l WHERE cur < prev * 0.80 WINDOW k AS (PARTITION BY creator_handle, platform, period_month))
SELECT creator_handle, platform, period_month, first_snapshot, round(cur, 5) AS current_er,
  round(prev, 5) AS prior_er, CASE WHEN prev <> 0 THEN round(100 * (cur - prev) / prev, 1) END AS er_pct_change,
  last_snapshot = (SELECT max(snapshot_name) FROM allrows n WHERE n.platform = a.platform) AS still_shown
FROM a WHERE snapshot_name = first_snapshot"""
)

HISTORY_SQL = {
    "alert_log": ALERT_LOG_SQL,
    "reallocation_plan": REALLOCATION_PLAN_SQL,
    "report_cube": REPORT_CUBE_SQL,
    "analytics_from_files": BUILD_ANALYTICS_SQL,
    "cross_platform_sequencing": CROSS_PLATFORM_SEQUENCING_SQL,
    "posting_bursts": POSTING_BURSTS_SQL,
    "creator_growth": CREATOR_GROWTH_SQL,
    "scorecard_changes": SCORECARD_CHANGES_SQL,
    "week_old_results": WEEK_OLD_RESULTS_SQL,
}
