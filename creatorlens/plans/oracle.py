"""Reference SQL (DuckDB dialect) stating what the named queries return.

The tests run these statements in DuckDB over the same Parquet tables,
registered as views under their table names, and compare the results with
the Spark queries.  They are written independently of the Spark code, in
plain SQL, as a second statement of the same rules.  Queries without an
exact statement (approximate counts, writing jobs whose output depends on a
run folder) have no entry.
"""

from __future__ import annotations


def _split_const(v: float):
    c = 134217729.0 * v
    hi = c - (c - v)
    return hi, v - hi


def pyround(expr: str, places: int) -> str:
    """SQL rounding ``expr`` the way Python's ``round(x, places)`` does.

    The exact binary value of ``x * 10**places`` decides (Dekker two-product
    from plain double arithmetic); an exact binary tie rounds to even.
    """
    scale = float(10**places)
    ph, pl = _split_const(scale)
    x = f"CAST(({expr}) AS DOUBLE)"
    prod = f"({x} * {scale!r})"
    xh = f"((134217729.0 * {x}) - ((134217729.0 * {x}) - {x}))"
    xl = f"({x} - {xh})"
    err = f"((({xh} * {ph!r} - {prod}) + {xh} * {pl!r} + {xl} * {ph!r}) + {xl} * {pl!r})"
    return (
        f"(CASE WHEN {prod} - floor({prod}) = 0.5 AND {err} > 0 THEN floor({prod}) + 1 "
        f"WHEN {prod} - floor({prod}) = 0.5 AND {err} < 0 THEN floor({prod}) "
        f"ELSE round_even({prod}, 0) END / {scale!r})"
    )


def npround(expr: str, places: int) -> str:
    """SQL rounding as array libraries do: ``rint(x * 10**places) / 10**places``."""
    scale = float(10**places)
    return f"(round_even(CAST(({expr}) AS DOUBLE) * {scale!r}, 0) / {scale!r})"



def ravg(column: str, places: int, even: bool = False) -> str:
    """SQL for the mean of ``column`` rounded exactly to ``places`` decimals.

    Values are summed as integers at 10**-10 (every stored rate fits), and
    the quotient is rounded in integer arithmetic: half away from zero, or
    half to even with ``even``.  Means here are of non-negative values.
    """
    a = f"sum(CAST(round(CAST({column} AS DOUBLE) * 1e10) AS HUGEINT))"
    b = f"(count({column}) * CAST({10 ** (10 - places)} AS HUGEINT))"
    q = f"({a} // {b})"
    r = f"({a} - {q} * {b})"
    if even:
        up = f"(2 * {r} > {b} OR (2 * {r} = {b} AND {q} % 2 = 1))"
    else:
        up = f"(2 * {r} >= {b})"
    return (
        f"(CASE WHEN count({column}) = 0 THEN NULL "
        f"ELSE CAST({q} + CASE WHEN {up} THEN 1 ELSE 0 END AS DOUBLE) / {float(10 ** places)!r} END)"
    )


# Funnel stage by exact content format.
FUNNEL_CASE = """CASE content_format
    WHEN 'Routine' THEN 'Awareness' WHEN 'Short' THEN 'Awareness'
    WHEN 'Vlog/Other' THEN 'Awareness' WHEN 'GRWM' THEN 'Awareness'
    WHEN 'Skincare Routine' THEN 'Awareness'
    WHEN 'Haul' THEN 'Engagement' WHEN 'Duet/Stitch' THEN 'Engagement'
    WHEN 'Trending Sound' THEN 'Engagement'
    WHEN 'Tutorial' THEN 'Consideration' WHEN 'Review' THEN 'Consideration'
    WHEN 'Test/Rank' THEN 'Consideration' WHEN 'Product Review' THEN 'Consideration'
  END"""

TIKTOK_MEASURED_CTE = """
tiktok_measured AS (
  SELECT snapshot_name, platform, creator_handle, tiktok_handle, tier, video_id,
    content_format, sound_type, published_date, follower_count, view_count,
    like_count, comment_count, share_count, duration_sec, watch_through_rate,
    watch_time_total_sec, engagement_rate, view_follower_ratio, total_engagements,
    modeled_spend_usd,
    coalesce(cpe0, CASE WHEN total_engagements > 0
                        THEN """ + pyround("modeled_spend_usd / total_engagements", 4) + """
                        WHEN total_engagements IS NOT NULL THEN 0.0 END)
      AS cost_per_engagement,
    campaign, brand
  FROM (
    SELECT *, coalesce(spend0, """ + pyround("""total_engagements *
        CASE tier WHEN 'Mega' THEN 0.042::DOUBLE WHEN 'Macro' THEN 0.031::DOUBLE
                  WHEN 'Mid' THEN 0.022::DOUBLE WHEN 'Micro' THEN 0.016::DOUBLE
                  WHEN 'Nano' THEN 0.011::DOUBLE END""", 2) + """) AS modeled_spend_usd
    FROM (
      SELECT * EXCLUDE (total_engagements, engagement_rate, view_follower_ratio,
                        watch_time_total_sec, modeled_spend_usd, cost_per_engagement),
        te AS total_engagements,
        coalesce(er0, CASE WHEN follower_count > 0 THEN """ + pyround("te / follower_count", 5) + """ END)
          AS engagement_rate,
        coalesce(vfr0, CASE WHEN follower_count > 0 THEN """ + pyround("view_count / follower_count", 4) + """ END)
          AS view_follower_ratio,
        coalesce(wt0, CAST(trunc(CAST(duration_sec * view_count AS DOUBLE) * watch_through_rate)
                           AS BIGINT)) AS watch_time_total_sec,
        spend0, cpe0
      FROM (
        SELECT *, coalesce(total_engagements, like_count + comment_count + share_count) AS te,
          engagement_rate AS er0, view_follower_ratio AS vfr0, watch_time_total_sec AS wt0,
          modeled_spend_usd AS spend0, cost_per_engagement AS cpe0
        FROM tiktok_raw
      )
    )
  )
)"""

YT_NORMALIZED_SELECT = """
  SELECT 'YouTube' AS platform, campaign, brand, creator_handle, tier, video_id, title,
    published_date, strftime(published_date, '%Y-%m') AS period_month, content_format,
    coalesce({funnel}, 'Awareness') AS funnel_stage,
    subscriber_count AS audience_size, view_count, like_count, comment_count,
    CAST(NULL AS BIGINT) AS share_count, duration_sec,
    like_count + comment_count AS total_engagements, engagement_rate, view_reach_ratio,
    CAST(NULL AS DOUBLE) AS watch_through_rate, watch_time_index, spend AS modeled_spend_usd,
    CASE WHEN like_count + comment_count > 0 THEN """ + pyround("spend / (like_count + comment_count)", 4).replace("{", "{{").replace("}", "}}") + """
         WHEN like_count + comment_count IS NOT NULL THEN 0.0 END AS cost_per_engagement,
    CASE WHEN engagement_rate >= 0.030 THEN 'Strong' WHEN engagement_rate >= 0.010 THEN 'Average'
         ELSE 'Weak' END AS er_flag,
    CASE WHEN view_reach_ratio >= 0.15 THEN 'Strong' WHEN view_reach_ratio >= 0.05 THEN 'Average'
         ELSE 'Weak' END AS reach_flag{extra}
  FROM (SELECT *, """ + pyround("""(view_count / 1000) * CASE tier WHEN 'Mega' THEN 18 WHEN 'Macro' THEN 14
          WHEN 'Mid' THEN 10 WHEN 'Micro' THEN 7 WHEN 'Nano' THEN 4 ELSE 10 END""", 2).replace("{", "{{").replace("}", "}}") + """ AS spend
        FROM {source})"""

TT_NORMALIZED_SELECT = """
  SELECT 'TikTok' AS platform, campaign, brand, creator_handle, tier, video_id,
    content_format || ' · ' || tiktok_handle AS title,
    published_date, strftime(published_date, '%Y-%m') AS period_month, content_format,
    coalesce({funnel}, 'Engagement') AS funnel_stage,
    follower_count AS audience_size, view_count, like_count, comment_count, share_count,
    duration_sec, total_engagements, engagement_rate, view_follower_ratio AS view_reach_ratio,
    watch_through_rate, """ + npround("(duration_sec / 600) * engagement_rate * 100", 4).replace("{", "{{").replace("}", "}}") + """ AS watch_time_index,
    modeled_spend_usd, cost_per_engagement,
    CASE WHEN engagement_rate >= 0.06 THEN 'Strong' WHEN engagement_rate >= 0.04 THEN 'Average'
         ELSE 'Weak' END AS er_flag,
    CASE WHEN view_follower_ratio >= 0.50 THEN 'Strong' WHEN view_follower_ratio >= 0.30
         THEN 'Average' ELSE 'Weak' END AS reach_flag{extra}
  FROM {source}"""

# The analytics table over the newest snapshot of each platform.
ANALYTICS_CTES = (
    TIKTOK_MEASURED_CTE
    + """,
yt_latest AS (
  SELECT * FROM youtube_raw WHERE snapshot_name = (SELECT max(snapshot_name) FROM youtube_raw)),
tt_latest AS (
  SELECT * FROM tiktok_measured
  WHERE snapshot_name = (SELECT max(snapshot_name) FROM tiktok_raw)),
yt_norm AS ("""
    + YT_NORMALIZED_SELECT.format(funnel=FUNNEL_CASE, extra="", source="yt_latest")
    + """),
tt_norm AS ("""
    + TT_NORMALIZED_SELECT.format(funnel=FUNNEL_CASE, extra="", source="tt_latest")
    + """),
analytics AS (SELECT * FROM yt_norm UNION ALL SELECT * FROM tt_norm)"""
)


def with_analytics(body: str) -> str:
    return "WITH " + ANALYTICS_CTES + ",\n" + body


READ_LATEST_TIKTOK_SQL = (
    "SELECT * FROM tiktok_raw WHERE snapshot_name = (SELECT max(snapshot_name) FROM tiktok_raw)"
)
READ_LATEST_YOUTUBE_SQL = (
    "SELECT * FROM youtube_raw WHERE snapshot_name = (SELECT max(snapshot_name) FROM youtube_raw)"
)

SNAPSHOT_INVENTORY_SQL = """
WITH s AS (
  SELECT 'youtube_raw' AS source_table, snapshot_name, count(*) AS row_count,
    count(DISTINCT CASE WHEN video_id <> '' THEN video_id END) AS video_count
  FROM youtube_raw GROUP BY snapshot_name
  UNION ALL
  SELECT 'youtube_raw_legacy', snapshot_name, count(*),
    count(DISTINCT CASE WHEN video_id <> '' THEN video_id END)
  FROM youtube_raw_legacy GROUP BY snapshot_name
  UNION ALL
  SELECT 'tiktok_raw', snapshot_name, count(*),
    count(DISTINCT CASE WHEN video_id <> '' THEN video_id END)
  FROM tiktok_raw GROUP BY snapshot_name)
SELECT source_table, snapshot_name, CAST(row_count AS BIGINT) AS row_count,
  CAST(video_count AS BIGINT) AS video_count,
  snapshot_name = max(snapshot_name) OVER (PARTITION BY source_table) AS is_latest
FROM s"""

TIKTOK_MEASURES_SQL = "WITH " + TIKTOK_MEASURED_CTE + "\nSELECT * FROM tiktok_measured"

TIKTOK_INGEST_SQL = (
    "WITH "
    + TIKTOK_MEASURED_CTE
    + "\nSELECT * FROM tiktok_measured "
    + "WHERE snapshot_name = (SELECT max(snapshot_name) FROM tiktok_raw)"
)

NORMALIZE_YOUTUBE_SQL = with_analytics("q AS (SELECT * FROM yt_norm) SELECT * FROM q")
NORMALIZE_TIKTOK_SQL = with_analytics("q AS (SELECT * FROM tt_norm) SELECT * FROM q")
BUILD_ANALYTICS_SQL = with_analytics("q AS (SELECT * FROM analytics) SELECT * FROM q")

CREATOR_ROLLUP_BODY = """
rollup AS (
  SELECT creator_handle, platform, tier, campaign,
    max(audience_size) AS audience_size,
    CAST(count(video_id) AS BIGINT) AS total_videos,
    CAST(coalesce(sum(view_count), 0) AS BIGINT) AS total_views,
    CAST(coalesce(sum(total_engagements), 0) AS BIGINT) AS total_engagements,
    """ + ravg("engagement_rate", 5, even=True) + """ AS avg_er,
    """ + ravg("view_reach_ratio", 5, even=True) + """ AS avg_reach_ratio,
    round(coalesce(sum(modeled_spend_usd), 0), 5) AS total_spend,
    """ + ravg("cost_per_engagement", 5, even=True) + """ AS avg_cpe,
    """ + ravg("watch_time_index", 5, even=True) + """ AS avg_wti,
    round(100.0 * count(*) FILTER (WHERE er_flag = 'Strong') / count(*), 1) AS pct_strong_er
  FROM analytics
  WHERE creator_handle IS NOT NULL AND platform IS NOT NULL AND tier IS NOT NULL
    AND campaign IS NOT NULL
  GROUP BY creator_handle, platform, tier, campaign)"""

CREATOR_ROLLUP_SQL = with_analytics(CREATOR_ROLLUP_BODY + "\nSELECT * FROM rollup")


def _scorecard_body(tiktok_reach_target: float) -> str:
    score = pyround(
        f"""100 * (
      0.40 * least(avg_er / CASE WHEN platform = 'TikTok' THEN 0.06 ELSE 0.03 END, 1.5)
      + 0.30 * least(avg_reach_ratio / CASE WHEN platform = 'TikTok' THEN {tiktok_reach_target}
                                            ELSE 0.15 END, 1.5)
      + 0.20 * least(avg_wti / 5.0, 1.5)
      + 0.10 * CASE WHEN avg_cpe > 0 THEN 1.0 / (1.0 + avg_cpe) ELSE 0.5 END)""",
        1,
    )
    return (
        CREATOR_ROLLUP_BODY
        + f""",
scored AS (
  SELECT *, CASE WHEN avg_er IS NULL OR avg_reach_ratio IS NULL OR avg_wti IS NULL THEN NULL
    ELSE {score} END
    AS performance_score
  FROM rollup),
scorecard AS (
  SELECT *, CASE WHEN performance_score >= 70 THEN 'Scale'
                 WHEN performance_score >= 45 THEN 'Optimize' ELSE 'Cut' END AS recommendation
  FROM scored)"""
    )


SCORECARD_ORDER = (
    "ORDER BY performance_score DESC NULLS LAST, creator_handle, platform, tier, campaign"
)
CREATOR_SCORECARD_SQL = with_analytics(
    _scorecard_body(0.15) + "\nSELECT * FROM scorecard " + SCORECARD_ORDER
)
CREATOR_SCORECARD_PLATFORM_REACH_SQL = with_analytics(
    _scorecard_body(0.50) + "\nSELECT * FROM scorecard " + SCORECARD_ORDER
)

PLATFORM_SUMMARY_SQL = with_analytics(
    """q AS (
  SELECT platform, period_month,
    CAST(coalesce(sum(view_count), 0) AS BIGINT) AS total_views,
    CAST(coalesce(sum(total_engagements), 0) AS BIGINT) AS total_engagements,
    """ + ravg("engagement_rate", 4, even=True) + """ AS avg_er,
    round(coalesce(sum(modeled_spend_usd), 0), 4) AS total_spend,
    CAST(count(video_id) AS BIGINT) AS video_count,
    CAST(count(DISTINCT creator_handle) AS BIGINT) AS creator_count
  FROM analytics WHERE platform IS NOT NULL AND period_month IS NOT NULL
  GROUP BY platform, period_month)
SELECT * FROM q ORDER BY platform, period_month"""
)

CREATOR_PROFILE_SQL = """
SELECT creator_handle, """ + ravg("view_count", 4, even=True) + """ AS avg_views, """ + ravg("engagement_rate", 4, even=True) + """ AS avg_er
FROM youtube_raw
WHERE snapshot_name = (SELECT max(snapshot_name) FROM youtube_raw) AND creator_handle IS NOT NULL
GROUP BY creator_handle"""

TIER_PROFILE_SQL = (
    "WITH "
    + TIKTOK_MEASURED_CTE
    + """
SELECT tier, """ + ravg("engagement_rate", 4, even=True) + """ AS avg_er,
  """ + ravg("view_follower_ratio", 4, even=True) + """ AS avg_view_follower_ratio,
  """ + ravg("cost_per_engagement", 4, even=True) + """ AS avg_cpe
FROM tiktok_measured
WHERE snapshot_name = (SELECT max(snapshot_name) FROM tiktok_raw) AND tier IS NOT NULL
GROUP BY tier"""
)

VIDEO_METRICS_BODY = """
vm AS (
  SELECT *,
    CASE WHEN view_count > 0 AND modeled_spend_usd IS NOT NULL
         THEN round(modeled_spend_usd / view_count, 6) END AS cost_per_view,
    CASE WHEN platform = 'TikTok' AND view_count > 0 THEN round(share_count / view_count, 5) END
      AS share_rate,
    CASE WHEN duration_sec < 60 THEN 'Short (<1 min)' WHEN duration_sec < 180 THEN 'Medium (1-3 min)'
         WHEN duration_sec < 600 THEN 'Long (3-10 min)' ELSE 'Deep (10+ min)' END AS duration_bucket,
    {label} AS overall_performance
  FROM analytics)"""
PLAIN_LABEL = """CASE WHEN er_flag = 'Strong' AND reach_flag = 'Strong' THEN 'Top Performer'
      WHEN er_flag = 'Strong' OR reach_flag = 'Strong' THEN 'Strong'
      WHEN er_flag = 'Weak' AND reach_flag = 'Weak' THEN 'Underperformer' ELSE 'Average' END"""
MIXED_LABEL = """CASE WHEN er_flag = 'Strong' AND reach_flag = 'Strong' THEN 'Top Performer'
      WHEN er_flag = 'Strong' OR reach_flag = 'Strong' THEN 'Strong'
      WHEN er_flag = 'Average' AND reach_flag = 'Average' THEN 'Average'
      WHEN er_flag = 'Weak' AND reach_flag = 'Weak' THEN 'Underperformer' ELSE 'Mixed' END"""
VIDEO_METRICS_SQL = with_analytics(VIDEO_METRICS_BODY.format(label=PLAIN_LABEL) + "\nSELECT * FROM vm")
VIDEO_METRICS_MIXED_SQL = with_analytics(
    VIDEO_METRICS_BODY.format(label=MIXED_LABEL) + "\nSELECT * FROM vm"
)


def _benchmarks_body(optimize_floor: float) -> str:
    return f"""
bm AS (
  SELECT creator_handle, platform, tier, max(audience_size) AS audience_size,
    CAST(count(DISTINCT video_id) AS BIGINT) AS video_count,
    CAST(sum(view_count) AS BIGINT) AS total_views,
    CAST(sum(total_engagements) AS BIGINT) AS total_engagements,
    avg(engagement_rate) AS er, avg(view_reach_ratio) AS reach,
    avg(cost_per_engagement) AS cpe, avg(watch_time_index) AS wti,
    sum(modeled_spend_usd) AS spend,
    round(100.0 * count(*) FILTER (WHERE er_flag = 'Strong') / count(*), 1) AS pct_strong_er
  FROM analytics GROUP BY creator_handle, platform, tier),
bm2 AS (
  SELECT creator_handle, platform, tier, audience_size, video_count, total_views,
    total_engagements, round(er, 5) AS avg_er, round(reach, 4) AS avg_reach_ratio,
    round(spend, 2) AS total_spend, round(cpe, 4) AS avg_cpe, round(wti, 3) AS avg_wti,
    pct_strong_er,
    CASE WHEN cpe <= 0.03 THEN 'Efficient' WHEN cpe <= 0.05 THEN 'Average' ELSE 'Expensive' END
      AS cpe_efficiency,
    CASE WHEN platform = 'YouTube' THEN
           CASE WHEN er >= 0.030 AND reach >= 0.15 THEN 'Scale'
                WHEN er >= {optimize_floor} THEN 'Optimize' ELSE 'Cut' END
         ELSE CASE WHEN er >= 0.060 AND reach >= 0.50 THEN 'Scale'
                   WHEN er >= 0.040 THEN 'Optimize' ELSE 'Cut' END END AS recommendation
  FROM bm)"""


BEST_FORMAT_BODY = """
fmt AS (
  SELECT creator_handle, platform, content_format, avg(engagement_rate) AS er
  FROM analytics WHERE creator_handle IS NOT NULL AND platform IS NOT NULL
  GROUP BY creator_handle, platform, content_format),
best AS (
  SELECT creator_handle, platform, content_format AS best_format FROM (
    SELECT *, row_number() OVER (PARTITION BY creator_handle, platform
      ORDER BY er DESC NULLS LAST, content_format ASC NULLS LAST) AS rn FROM fmt)
  WHERE rn = 1)"""

BENCHMARK_ORDER = "ORDER BY avg_er DESC NULLS LAST, creator_handle NULLS FIRST, platform NULLS FIRST, tier NULLS FIRST"
CREATOR_BENCHMARKS_SQL = with_analytics(
    _benchmarks_body(0.010) + "\nSELECT * FROM bm2 " + BENCHMARK_ORDER
)
CREATOR_BENCHMARKS_STANDALONE_SQL = with_analytics(
    _benchmarks_body(0.018)
    + ","
    + BEST_FORMAT_BODY
    + """
SELECT b.creator_handle, b.platform, b.tier, audience_size, video_count, total_views,
  total_engagements, avg_er, avg_reach_ratio, total_spend, avg_cpe, avg_wti, f.best_format,
  pct_strong_er, cpe_efficiency, recommendation
FROM bm2 b LEFT JOIN best f ON b.creator_handle = f.creator_handle AND b.platform = f.platform
"""
    + BENCHMARK_ORDER
)
BEST_FORMAT_SQL = with_analytics(BEST_FORMAT_BODY + "\nSELECT * FROM best")

FUNNEL_SUMMARY_BODY = """
fs AS (
  SELECT funnel_stage, platform, CAST(count(DISTINCT video_id) AS BIGINT) AS video_count,
    CAST(sum(view_count) AS BIGINT) AS total_views,
    CAST(sum(total_engagements) AS BIGINT) AS total_engagements,
    """ + ravg("engagement_rate", 5) + """ AS avg_er, round(sum(modeled_spend_usd), 2) AS total_spend,
    """ + ravg("cost_per_engagement", 4) + """ AS avg_cpe
  FROM analytics GROUP BY funnel_stage, platform)"""
FUNNEL_ORDER = """ORDER BY CASE funnel_stage WHEN 'Awareness' THEN 0 WHEN 'Engagement' THEN 1 ELSE 2 END,
  platform NULLS FIRST, funnel_stage NULLS FIRST"""
FUNNEL_SUMMARY_SQL = with_analytics(FUNNEL_SUMMARY_BODY + "\nSELECT * FROM fs " + FUNNEL_ORDER)
FUNNEL_DISTRIBUTION_SQL = with_analytics(
    FUNNEL_SUMMARY_BODY
    + "\nSELECT funnel_stage, platform, video_count, total_views, avg_er FROM fs "
    + FUNNEL_ORDER
)

PLATFORM_TREND_BODY = """
pt AS (
  SELECT platform, period_month, CAST(count(DISTINCT creator_handle) AS BIGINT) AS active_creators,
    CAST(count(DISTINCT video_id) AS BIGINT) AS video_count,
    CAST(sum(view_count) AS BIGINT) AS total_views,
    CAST(sum(total_engagements) AS BIGINT) AS total_engagements,
    """ + ravg("engagement_rate", 5) + """ AS avg_er, round(sum(modeled_spend_usd), 2) AS total_spend
  FROM analytics GROUP BY platform, period_month)"""
PLATFORM_TREND_SQL = with_analytics(
    PLATFORM_TREND_BODY + "\nSELECT * FROM pt ORDER BY platform NULLS FIRST, period_month NULLS FIRST"
)

FORMAT_PERFORMANCE_BODY = """
fp AS (
  SELECT platform, content_format, funnel_stage,
    CAST(count(DISTINCT video_id) AS BIGINT) AS video_count,
    """ + ravg("engagement_rate", 5) + """ AS avg_er, """ + ravg("view_reach_ratio", 4) + """ AS avg_reach_ratio,
    """ + ravg("watch_time_index", 3) + """ AS avg_wti, """ + ravg("cost_per_engagement", 4) + """ AS avg_cpe,
    round(100.0 * count(*) FILTER (WHERE er_flag = 'Strong') / count(*), 1) AS pct_strong_er
  FROM analytics GROUP BY platform, content_format, funnel_stage)"""
FORMAT_ORDER = """ORDER BY avg_er DESC NULLS LAST, platform NULLS FIRST, content_format NULLS FIRST,
  funnel_stage NULLS FIRST"""
FORMAT_PERFORMANCE_SQL = with_analytics(FORMAT_PERFORMANCE_BODY + "\nSELECT * FROM fp " + FORMAT_ORDER)
TOP_FORMATS_SQL = with_analytics(
    FORMAT_PERFORMANCE_BODY
    + """
SELECT CAST(row_number() OVER (""" + FORMAT_ORDER + """) AS INTEGER) AS rank,
  platform, content_format, funnel_stage, avg_er, avg_cpe, pct_strong_er
FROM fp """ + FORMAT_ORDER + " LIMIT 5"
)

TIER_ANALYSIS_BODY = """
ta AS (
  SELECT platform, tier, CAST(count(DISTINCT creator_handle) AS BIGINT) AS creator_count,
    CAST(count(DISTINCT video_id) AS BIGINT) AS video_count,
    """ + ravg("engagement_rate", 5) + """ AS avg_er, """ + ravg("view_reach_ratio", 4) + """ AS avg_reach_ratio,
    """ + ravg("cost_per_engagement", 4) + """ AS avg_cpe, round(sum(modeled_spend_usd), 2) AS total_spend,
    CAST(sum(view_count) AS BIGINT) AS total_views,
    CASE WHEN sum(modeled_spend_usd) > 0 THEN round(sum(view_count) / sum(modeled_spend_usd), 2) END
      AS views_per_dollar
  FROM analytics GROUP BY platform, tier)"""
TIER_ORDER = """ORDER BY platform NULLS FIRST,
  CASE tier WHEN 'Mega' THEN 0 WHEN 'Macro' THEN 1 WHEN 'Mid' THEN 2 WHEN 'Micro' THEN 3 ELSE 4 END,
  tier NULLS FIRST"""
TIER_ANALYSIS_SQL = with_analytics(TIER_ANALYSIS_BODY + "\nSELECT * FROM ta " + TIER_ORDER)
TIER_COMPARISON_SQL = with_analytics(
    TIER_ANALYSIS_BODY
    + "\nSELECT tier, avg_er, avg_reach_ratio, avg_cpe, views_per_dollar FROM ta "
    + "WHERE platform = 'TikTok' "
    + TIER_ORDER
)

CAMPAIGN_PHASES_SQL = with_analytics(
    """cp AS (
  SELECT platform,
    CASE WHEN published_date < DATE '2025-01-15' THEN '1_Pre-Campaign'
         WHEN published_date < DATE '2025-03-01' THEN '2_Mid-Campaign'
         ELSE '3_Late-Campaign' END AS campaign_phase,
    video_id, engagement_rate, view_reach_ratio, view_count
  FROM analytics)
SELECT platform, campaign_phase, CAST(count(DISTINCT video_id) AS BIGINT) AS video_count,
  """ + ravg("engagement_rate", 5) + """ AS avg_er, """ + ravg("view_reach_ratio", 4) + """ AS avg_reach_ratio,
  CAST(sum(view_count) AS BIGINT) AS total_views
FROM cp GROUP BY platform, campaign_phase ORDER BY platform NULLS FIRST, campaign_phase NULLS FIRST"""
)


def _alerts_sql(markers: bool) -> str:
    if markers:
        status = """CASE WHEN cur < prev * 0.80 THEN '🔴 Declining ER (>20% drop)'
         WHEN cur < prev * 0.90 THEN '🟡 Slight ER Decline' ELSE '🟢 Stable' END"""
    else:
        status = """CASE WHEN cur < prev * 0.80 THEN 'Declining ER (>20% drop)'
         WHEN cur < prev * 0.90 THEN 'Slight ER Decline' ELSE 'Stable' END"""
    return with_analytics(
        f"""m AS (
  SELECT creator_handle, platform, period_month, avg(engagement_rate) AS cur
  FROM analytics GROUP BY creator_handle, platform, period_month),
l AS (
  SELECT *, lag(cur) OVER (PARTITION BY creator_handle, platform
                           ORDER BY period_month ASC NULLS FIRST) AS prev FROM m)
SELECT creator_handle, platform, period_month, round(cur, 5) AS current_er,
  round(prev, 5) AS prior_er,
  CASE WHEN prev <> 0 THEN round(100 * (cur - prev) / prev, 1) END AS er_pct_change,
  {status} AS alert_status
FROM l WHERE prev IS NOT NULL
ORDER BY er_pct_change ASC NULLS FIRST, creator_handle NULLS FIRST, platform NULLS FIRST,
  period_month NULLS FIRST"""
    )


ENGAGEMENT_ALERTS_SQL = _alerts_sql(False)
ENGAGEMENT_ALERTS_EMOJI_SQL = _alerts_sql(True)

PLATFORM_TOTALS_SQL = with_analytics(
    """p(platform, o) AS (VALUES ('YouTube', 0), ('TikTok', 1)),
g AS (
  SELECT platform, count(DISTINCT creator_handle) AS creator_count,
    count(DISTINCT video_id) AS video_count, sum(view_count) AS total_views,
    sum(total_engagements) AS total_engagements, 100 * avg(engagement_rate) AS avg_er_pct,
    sum(modeled_spend_usd) AS total_spend, avg(cost_per_engagement) AS avg_cpe
  FROM analytics GROUP BY platform)
SELECT p.platform, CAST(coalesce(creator_count, 0) AS BIGINT) AS creator_count,
  CAST(coalesce(video_count, 0) AS BIGINT) AS video_count,
  CAST(coalesce(total_views, 0) AS BIGINT) AS total_views,
  CAST(coalesce(total_engagements, 0) AS BIGINT) AS total_engagements, avg_er_pct,
  coalesce(total_spend, 0) AS total_spend, avg_cpe
FROM p LEFT JOIN g ON p.platform = g.platform ORDER BY o"""
)

PROGRAM_TOTALS_BODY = """
pg AS (
  SELECT CAST(coalesce(sum(view_count), 0) AS BIGINT) AS total_views,
    CAST(coalesce(sum(total_engagements), 0) AS BIGINT) AS total_engagements,
    CAST(coalesce(sum(modeled_spend_usd), 0) AS DOUBLE) AS total_spend
  FROM analytics),
pt2 AS (
  SELECT *, CASE WHEN total_engagements = 0 THEN 0.0 ELSE total_spend / total_engagements END
    AS blended_cpe FROM pg)"""
PROGRAM_TOTALS_SQL = with_analytics(PROGRAM_TOTALS_BODY + "\nSELECT * FROM pt2")

BUDGET_BODY = """
br AS (
  SELECT CAST(count(*) FILTER (WHERE recommendation = 'Scale') AS BIGINT) AS scale_count,
    CAST(count(*) FILTER (WHERE recommendation = 'Cut') AS BIGINT) AS cut_count,
    coalesce(sum(total_spend) FILTER (WHERE recommendation = 'Cut'), 0) AS cut_spend
  FROM scorecard),
cg AS (
  SELECT avg(avg_cpe) FILTER (WHERE platform = 'YouTube') AS youtube_avg_cpe,
    avg(avg_cpe) FILTER (WHERE platform = 'TikTok') AS tiktok_avg_cpe
  FROM scorecard),
cg2 AS (
  SELECT *, CASE WHEN tiktok_avg_cpe <> 0 THEN youtube_avg_cpe / tiktok_avg_cpe END AS cpe_gap_ratio
  FROM cg)"""
BUDGET_REALLOCATION_SQL = with_analytics(
    _scorecard_body(0.15) + "," + BUDGET_BODY + "\nSELECT * FROM br"
)
CPE_GAP_SQL = with_analytics(_scorecard_body(0.15) + "," + BUDGET_BODY + "\nSELECT * FROM cg2")
TOP_PERFORMERS_SQL = with_analytics(
    _scorecard_body(0.15)
    + """
SELECT CAST(row_number() OVER (""" + SCORECARD_ORDER + """) AS INTEGER) AS rank,
  creator_handle, platform, tier, avg_er, avg_reach_ratio, avg_cpe, performance_score
FROM scorecard WHERE recommendation = 'Scale' """ + SCORECARD_ORDER + " LIMIT 3"
)
READOUT_RUN_SQL = with_analytics(
    _scorecard_body(0.15)
    + ","
    + BUDGET_BODY
    + ","
    + PROGRAM_TOTALS_BODY
    + """
SELECT total_views, total_engagements, total_spend, blended_cpe, scale_count, cut_count,
  cut_spend, youtube_avg_cpe, tiktok_avg_cpe, cpe_gap_ratio
FROM pt2, br, cg2"""
)

REPORT_RECONCILIATION_SQL = with_analytics(
    FUNNEL_SUMMARY_BODY
    + ","
    + PLATFORM_TREND_BODY
    + ","
    + TIER_ANALYSIS_BODY
    + """,
a AS (SELECT platform, CAST(coalesce(sum(view_count), 0) AS BIGINT) AS analytics_views,
        coalesce(sum(modeled_spend_usd), 0) AS analytics_spend FROM analytics GROUP BY platform),
f AS (SELECT platform, coalesce(sum(total_views), 0) AS v, coalesce(sum(total_spend), 0) AS s,
        count(*) AS n FROM fs GROUP BY platform),
t AS (SELECT platform, coalesce(sum(total_views), 0) AS v, coalesce(sum(total_spend), 0) AS s,
        count(*) AS n FROM pt GROUP BY platform),
r AS (SELECT platform, coalesce(sum(total_views), 0) AS v, coalesce(sum(total_spend), 0) AS s,
        count(*) AS n FROM ta GROUP BY platform)
SELECT a.platform, analytics_views, CAST(coalesce(f.v, 0) AS BIGINT) AS funnel_views,
  CAST(coalesce(t.v, 0) AS BIGINT) AS trend_views, CAST(coalesce(r.v, 0) AS BIGINT) AS tier_views,
  analytics_spend,
  (analytics_views = coalesce(f.v, 0) AND analytics_views = coalesce(t.v, 0)
   AND analytics_views = coalesce(r.v, 0)
   AND abs(coalesce(f.s, 0) - analytics_spend) <= 0.01 * coalesce(f.n, 0) + 1e-9
   AND abs(coalesce(t.s, 0) - analytics_spend) <= 0.01 * coalesce(t.n, 0) + 1e-9
   AND abs(coalesce(r.s, 0) - analytics_spend) <= 0.01 * coalesce(r.n, 0) + 1e-9) AS balanced
FROM a LEFT JOIN f ON a.platform IS NOT DISTINCT FROM f.platform
  LEFT JOIN t ON a.platform IS NOT DISTINCT FROM t.platform
  LEFT JOIN r ON a.platform IS NOT DISTINCT FROM r.platform"""
)

# Keyed analytics over every snapshot: newest state per (platform, video_id).
_UPSERT_ORDER_TAIL = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in (
        "published_date", "engagement_rate", "creator_handle",
        "campaign", "brand", "tier", "title",
        "period_month", "content_format", "funnel_stage", "audience_size", "comment_count",
        "share_count", "duration_sec", "total_engagements",
        "view_reach_ratio", "watch_through_rate", "watch_time_index", "modeled_spend_usd",
        "cost_per_engagement", "er_flag", "reach_flag",
    )
)
ANALYTICS_UPSERT_BODY = (
    TIKTOK_MEASURED_CTE
    + """,
yt_all AS ("""
    + YT_NORMALIZED_SELECT.format(funnel=FUNNEL_CASE, extra=", snapshot_name", source="youtube_raw")
    + """),
tt_all AS ("""
    + TT_NORMALIZED_SELECT.format(funnel=FUNNEL_CASE, extra=", snapshot_name", source="tiktok_measured")
    + """),
allrows AS (SELECT * FROM yt_all UNION ALL SELECT * FROM tt_all),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY platform, video_id
    ORDER BY snapshot_name DESC NULLS LAST, view_count DESC NULLS LAST, like_count DESC NULLS LAST, """
    + _UPSERT_ORDER_TAIL
    + """) AS rn
  FROM allrows WHERE video_id IS NOT NULL)"""
)
ANALYTICS_UPSERT_SQL = "WITH " + ANALYTICS_UPSERT_BODY + "\nSELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1"
TIKTOK_STREAM_INGEST_SQL = (
    "WITH "
    + ANALYTICS_UPSERT_BODY
    + "\nSELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1 AND platform = 'TikTok'"
)

# -- landed responses ---------------------------------------------------------------

LANDING_CTES = """
valid AS (
  SELECT * FROM api_landing
  WHERE http_status = 200 AND json_valid(body) AND starts_with(ltrim(body), '{')),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY endpoint, request_key
                                 ORDER BY fetched_at DESC, landing_id DESC) AS rn
    FROM valid) WHERE rn = 1)"""

LANDING_VALIDATION_SQL = (
    "WITH "
    + LANDING_CTES
    + """
SELECT l.landing_id, l.endpoint, l.request_key, l.fetched_at,
  CASE WHEN l.http_status IS DISTINCT FROM 200 THEN 'http_error'
       WHEN NOT coalesce(json_valid(l.body) AND starts_with(ltrim(l.body), '{'), false) THEN 'malformed'
       WHEN c.landing_id IS NOT NULL THEN 'current' ELSE 'superseded' END AS verdict
FROM api_landing l LEFT JOIN cur c ON l.landing_id = c.landing_id"""
)

RESOLVE_CHANNELS_SQL = (
    "WITH "
    + LANDING_CTES
    + """
SELECT request_key AS search_text,
  json_extract_string(body, '$.items[0].snippet.channelId') AS channel_id,
  json_extract_string(body, '$.items[0].snippet.title') AS channel_name
FROM cur WHERE endpoint = 'search'"""
)

CHANNEL_STATS_BODY = """
cs AS (
  SELECT request_key AS channel_id,
    coalesce(json_extract_string(body, '$.items[0].snippet.title'), '') AS channel_name,
    coalesce(TRY_CAST(json_extract_string(body, '$.items[0].statistics.subscriberCount') AS BIGINT), 0)
      AS subscriber_count,
    coalesce(TRY_CAST(json_extract_string(body, '$.items[0].statistics.viewCount') AS BIGINT), 0)
      AS total_view_count,
    coalesce(TRY_CAST(json_extract_string(body, '$.items[0].statistics.videoCount') AS BIGINT), 0)
      AS video_count
  FROM cur WHERE endpoint = 'channels' AND json_array_length(body, '$.items') > 0)"""
CHANNEL_STATS_SQL = "WITH " + LANDING_CTES + "," + CHANNEL_STATS_BODY + "\nSELECT * FROM cs"

RECENT_VIDEOS_BODY = """
lst AS (
  SELECT request_key AS channel_id, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item,
    generate_subscripts(CAST(json_extract(body, '$.items') AS JSON[]), 1) AS pos
  FROM cur WHERE endpoint = 'search_videos'),
lst2 AS (
  SELECT channel_id, pos, json_extract_string(item, '$.id.videoId') AS video_id,
    json_extract_string(item, '$.snippet.publishedAt') AS published_at,
    json_extract_string(item, '$.snippet.title') AS title
  FROM lst),
once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY channel_id, video_id ORDER BY pos) AS k
                 FROM lst2 WHERE video_id IS NOT NULL AND video_id <> '') WHERE k = 1),
rv AS (
  SELECT channel_id, video_id, published_at, title FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_id
                                 ORDER BY published_at DESC NULLS LAST, video_id) AS r FROM once)
  WHERE r <= 15)"""
RECENT_VIDEOS_SQL = "WITH " + LANDING_CTES + "," + RECENT_VIDEOS_BODY + "\nSELECT * FROM rv"

DURATION_RE = "'^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?'"


def _duration_seconds_sql(x: str) -> str:
    parts = [
        f"coalesce(TRY_CAST(regexp_extract({x}, {DURATION_RE}, {i}) AS BIGINT), 0)"
        for i in (1, 2, 3)
    ]
    return f"({parts[0]} * 3600 + {parts[1]} * 60 + {parts[2]})"


VIDEO_STATS_BODY = (
    """
vit AS (
  SELECT request_key AS channel_id, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item,
    generate_subscripts(CAST(json_extract(body, '$.items') AS JSON[]), 1) AS pos
  FROM cur WHERE endpoint = 'videos'),
vlast AS (
  SELECT * FROM (
    SELECT *, json_extract_string(item, '$.id') AS video_id,
      row_number() OVER (PARTITION BY channel_id, json_extract_string(item, '$.id')
                         ORDER BY pos DESC) AS k
    FROM vit) WHERE k = 1 AND video_id IS NOT NULL),
vs AS (
  SELECT channel_id, video_id,
    coalesce(TRY_CAST(json_extract_string(item, '$.statistics.viewCount') AS BIGINT), 0) AS view_count,
    coalesce(TRY_CAST(json_extract_string(item, '$.statistics.likeCount') AS BIGINT), 0) AS like_count,
    coalesce(TRY_CAST(json_extract_string(item, '$.statistics.commentCount') AS BIGINT), 0)
      AS comment_count,
    """
    + _duration_seconds_sql(
        "coalesce(json_extract_string(item, '$.contentDetails.duration'), 'PT0S')"
    )
    + """ AS duration_sec,
    coalesce(array_to_string(list_slice(json_extract_string(item, '$.snippet.tags[*]'), 1, 10), '|'), '')
      AS tags
  FROM vlast)"""
)
VIDEO_STATS_SQL = "WITH " + LANDING_CTES + "," + VIDEO_STATS_BODY + "\nSELECT * FROM vs"

DURATION_SECONDS_SQL = (
    """
WITH valid AS (
  SELECT * FROM api_landing
  WHERE endpoint = 'videos' AND http_status = 200 AND json_valid(body)
    AND starts_with(ltrim(body), '{')),
d AS (
  SELECT DISTINCT json_extract_string(unnest(CAST(json_extract(body, '$.items') AS JSON[])),
                                      '$.contentDetails.duration') AS duration_text
  FROM valid)
SELECT duration_text, """
    + _duration_seconds_sql("duration_text")
    + " AS duration_sec FROM d WHERE duration_text IS NOT NULL"
)

TITLE_FORMAT_CASE = """CASE WHEN dur < 60 THEN 'Short'
    WHEN contains(lower(title), 'routine') OR contains(lower(title), 'grwm')
      OR contains(lower(title), 'get ready') OR contains(lower(title), 'morning')
      OR contains(lower(title), 'night') THEN 'Routine'
    WHEN contains(lower(title), 'review') OR contains(lower(title), 'honest')
      OR contains(lower(title), 'worth it') OR contains(lower(title), 'first impression') THEN 'Review'
    WHEN contains(lower(title), 'tutorial') OR contains(lower(title), 'how to')
      OR contains(lower(title), 'technique') THEN 'Tutorial'
    WHEN contains(lower(title), 'haul') OR contains(lower(title), 'unboxing')
      OR contains(lower(title), 'pr ') THEN 'Haul'
    WHEN contains(lower(title), 'rank') OR contains(lower(title), 'tier')
      OR contains(lower(title), 'testing') OR contains(lower(title), 'tried') THEN 'Test/Rank'
    ELSE 'Vlog/Other' END"""

TITLE_FORMATS_SQL = (
    "WITH "
    + LANDING_CTES
    + ","
    + RECENT_VIDEOS_BODY
    + ","
    + VIDEO_STATS_BODY
    + """,
tf AS (SELECT rv.channel_id, rv.video_id, rv.title, coalesce(vs.duration_sec, 0) AS dur
       FROM rv LEFT JOIN vs ON rv.channel_id = vs.channel_id AND rv.video_id = vs.video_id)
SELECT channel_id, video_id, title, dur AS duration_sec, """
    + TITLE_FORMAT_CASE
    + " AS content_format FROM tf"
)

RESOLVE_BODY = """
rc AS (
  SELECT request_key AS search_text,
    json_extract_string(body, '$.items[0].snippet.channelId') AS channel_id,
    json_extract_string(body, '$.items[0].snippet.title') AS channel_name
  FROM cur WHERE endpoint = 'search')"""

YOUTUBE_PULL_SQL = (
    "WITH "
    + LANDING_CTES
    + ","
    + RESOLVE_BODY
    + ","
    + CHANNEL_STATS_BODY
    + ","
    + RECENT_VIDEOS_BODY
    + ","
    + VIDEO_STATS_BODY
    + """,
j AS (
  SELECT r.creator_handle, r.tier, r.campaign, r.brand, rc.channel_name, rc.channel_id,
    cs.subscriber_count, rv.video_id, rv.title, rv.published_at,
    coalesce(vs.view_count, 0) AS view_count, coalesce(vs.like_count, 0) AS like_count,
    coalesce(vs.comment_count, 0) AS comment_count, coalesce(vs.duration_sec, 0) AS dur,
    coalesce(vs.tags, '') AS tags
  FROM creator_roster r
  JOIN rc ON r.search_text = rc.search_text AND rc.channel_id IS NOT NULL
  JOIN cs ON rc.channel_id = cs.channel_id
  JOIN rv ON rc.channel_id = rv.channel_id
  LEFT JOIN vs ON rv.channel_id = vs.channel_id AND rv.video_id = vs.video_id
  WHERE r.search_text IS NOT NULL),
j2 AS (
  SELECT *, CASE WHEN subscriber_count > 0
                 THEN """ + pyround("(like_count + comment_count) / subscriber_count", 5) + """ ELSE 0.0 END AS er
  FROM j)
SELECT 'youtube_raw_20250701_060000' AS snapshot_name, 'YouTube' AS platform, creator_handle,
  channel_name, channel_id, tier, video_id, title, published_at,
  TRY_CAST(substr(published_at, 1, 10) AS DATE) AS published_date, """
    + TITLE_FORMAT_CASE
    + """ AS content_format,
  subscriber_count, view_count, like_count, comment_count, CAST(NULL AS BIGINT) AS share_count,
  dur AS duration_sec, er AS engagement_rate,
  CASE WHEN subscriber_count > 0 THEN """ + pyround("view_count / subscriber_count", 4) + """ ELSE 0.0 END
    AS view_reach_ratio,
  CAST(NULL AS DOUBLE) AS watch_through_rate, """ + pyround("(dur / 600) * er * 100", 4) + """ AS watch_time_index,
  CAST(NULL AS DOUBLE) AS modeled_spend_usd, CAST(NULL AS DOUBLE) AS cost_per_engagement,
  tags, campaign, brand
FROM j2"""
)

YOUTUBE_PULL_DROPOUTS_SQL = (
    "WITH "
    + LANDING_CTES
    + ","
    + RESOLVE_BODY
    + ","
    + CHANNEL_STATS_BODY
    + ","
    + RECENT_VIDEOS_BODY
    + """
SELECT r.roster_id, r.creator_handle,
  CASE WHEN rc.channel_id IS NULL THEN 'no_channel'
       WHEN NOT EXISTS (SELECT 1 FROM cs WHERE cs.channel_id = rc.channel_id) THEN 'no_channel_stats'
       WHEN NOT EXISTS (SELECT 1 FROM rv WHERE rv.channel_id = rc.channel_id) THEN 'no_videos' END
    AS reason
FROM creator_roster r LEFT JOIN rc ON r.search_text = rc.search_text
WHERE r.search_text IS NOT NULL AND reason IS NOT NULL"""
)

# Query name -> statement.
ORACLE_SQL = {
    "snapshot_inventory": SNAPSHOT_INVENTORY_SQL,
    "report_reconciliation": REPORT_RECONCILIATION_SQL,
    "landing_stream_validation": LANDING_VALIDATION_SQL,
    "read_latest_tiktok_snapshot": READ_LATEST_TIKTOK_SQL,
    "read_latest_youtube_snapshot": READ_LATEST_YOUTUBE_SQL,
    "resolve_channels": RESOLVE_CHANNELS_SQL,
    "channel_stats": CHANNEL_STATS_SQL,
    "recent_videos": RECENT_VIDEOS_SQL,
    "video_stats": VIDEO_STATS_SQL,
    "duration_seconds": DURATION_SECONDS_SQL,
    "title_formats": TITLE_FORMATS_SQL,
    "tiktok_measures": TIKTOK_MEASURES_SQL,
    "youtube_pull": YOUTUBE_PULL_SQL,
    "tiktok_ingest": TIKTOK_INGEST_SQL,
    "build_analytics": BUILD_ANALYTICS_SQL,
    "creator_scorecard_run": CREATOR_SCORECARD_SQL,
    "readout_run": READOUT_RUN_SQL,
    "analytics_upsert": ANALYTICS_UPSERT_SQL,
    "tiktok_stream_ingest": TIKTOK_STREAM_INGEST_SQL,
    "landing_validation": LANDING_VALIDATION_SQL,
    "normalize_youtube": NORMALIZE_YOUTUBE_SQL,
    "normalize_tiktok": NORMALIZE_TIKTOK_SQL,
    "creator_rollup": CREATOR_ROLLUP_SQL,
    "creator_scorecard": CREATOR_SCORECARD_SQL,
    "creator_scorecard_platform_reach": CREATOR_SCORECARD_PLATFORM_REACH_SQL,
    "platform_summary": PLATFORM_SUMMARY_SQL,
    "creator_profile": CREATOR_PROFILE_SQL,
    "tier_profile": TIER_PROFILE_SQL,
    "youtube_pull_dropouts": YOUTUBE_PULL_DROPOUTS_SQL,
    "engagement_alerts": ENGAGEMENT_ALERTS_SQL,
    "engagement_alerts_emoji": ENGAGEMENT_ALERTS_EMOJI_SQL,
    "platform_totals": PLATFORM_TOTALS_SQL,
    "program_totals": PROGRAM_TOTALS_SQL,
    "top_performers": TOP_PERFORMERS_SQL,
    "tier_comparison": TIER_COMPARISON_SQL,
    "top_formats": TOP_FORMATS_SQL,
    "funnel_distribution": FUNNEL_DISTRIBUTION_SQL,
    "budget_reallocation": BUDGET_REALLOCATION_SQL,
    "cpe_gap": CPE_GAP_SQL,
    "video_metrics": VIDEO_METRICS_SQL,
    "video_metrics_mixed": VIDEO_METRICS_MIXED_SQL,
    "creator_benchmarks": CREATOR_BENCHMARKS_SQL,
    "creator_benchmarks_standalone": CREATOR_BENCHMARKS_STANDALONE_SQL,
    "best_format": BEST_FORMAT_SQL,
    "funnel_summary": FUNNEL_SUMMARY_SQL,
    "platform_trend": PLATFORM_TREND_SQL,
    "format_performance": FORMAT_PERFORMANCE_SQL,
    "tier_analysis": TIER_ANALYSIS_SQL,
    "campaign_phases": CAMPAIGN_PHASES_SQL,
}
