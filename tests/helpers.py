"""Builders for small hand-written inputs."""

from __future__ import annotations

import json

from creatorlens import schemas as S


def rows_of(spark, schema, rows: list[dict]):
    """A DataFrame of ``schema`` from dicts; missing keys are null."""
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def analytics(spark, rows: list[dict]):
    return rows_of(spark, S.ANALYTICS, rows)


def tiktok(spark, rows: list[dict]):
    return rows_of(spark, S.TIKTOK_RAW, rows)


def youtube(spark, rows: list[dict]):
    return rows_of(spark, S.YOUTUBE_RAW, rows)


def landing(spark, rows: list[tuple]):
    """Landed rows from (id, endpoint, key, fetched_at, status, body) tuples.

    A dict or list body is serialized as JSON; a string is kept as given.
    """
    out = []
    for lid, ep, key, ts, status, body in rows:
        text = body if isinstance(body, str) else json.dumps(body)
        out.append(
            {
                "landing_id": lid,
                "endpoint": ep,
                "request_key": key,
                "fetched_at": ts,
                "http_status": status,
                "body": text,
            }
        )
    return rows_of(spark, S.API_LANDING, out)


def post(**kw) -> dict:
    """An analytics row with neutral defaults."""
    base = {
        "platform": "YouTube",
        "campaign": "Camp",
        "brand": "Brand",
        "creator_handle": "alice",
        "tier": "Mid",
        "video_id": "v1",
        "period_month": "2025-01",
        "content_format": "Review",
        "funnel_stage": "Consideration",
        "audience_size": 1000,
        "view_count": 100,
        "like_count": 10,
        "comment_count": 1,
        "total_engagements": 11,
        "engagement_rate": 0.011,
        "view_reach_ratio": 0.1,
        "watch_time_index": 0.5,
        "modeled_spend_usd": 1.0,
        "cost_per_engagement": 0.0909,
        "er_flag": "Average",
        "reach_flag": "Average",
    }
    base.update(kw)
    return base
