"""Declared types of the raw tables, landed API bodies and the analytics table."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, DT, I, TS = (
    T.StringType(),
    T.LongType(),
    T.DoubleType(),
    T.DateType(),
    T.IntegerType(),
    T.TimestampType(),
)


def struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw YouTube pull, current layout: the snapshot name, then 25 columns.
YOUTUBE_RAW = struct(
    ("snapshot_name", S),
    ("platform", S),
    ("creator_handle", S),
    ("channel_name", S),
    ("channel_id", S),
    ("tier", S),
    ("video_id", S),
    ("title", S),
    ("published_at", S),
    ("published_date", DT),
    ("content_format", S),
    ("subscriber_count", L),
    ("view_count", L),
    ("like_count", L),
    ("comment_count", L),
    ("share_count", L),
    ("duration_sec", L),
    ("engagement_rate", D),
    ("view_reach_ratio", D),
    ("watch_through_rate", D),
    ("watch_time_index", D),
    ("modeled_spend_usd", D),
    ("cost_per_engagement", D),
    ("tags", S),
    ("campaign", S),
    ("brand", S),
)

# Raw YouTube pull, older layout, typed (stored as text).
YOUTUBE_LEGACY = struct(
    ("snapshot_name", S),
    ("platform", S),
    ("creator_handle", S),
    ("channel_id", S),
    ("tier", S),
    ("country", S),
    ("video_id", S),
    ("title", S),
    ("published_at", S),
    ("content_format", S),
    ("subscriber_count", L),
    ("channel_total_views", L),
    ("view_count", L),
    ("like_count", L),
    ("comment_count", L),
    ("duration_sec", L),
    ("engagement_rate", D),
    ("view_sub_ratio", D),
    ("watch_time_index", D),
    ("tags", S),
    ("campaign", S),
    ("brand", S),
    ("published_date", DT),
)

# Raw TikTok export: the snapshot name, then 23 columns.
TIKTOK_RAW = struct(
    ("snapshot_name", S),
    ("platform", S),
    ("creator_handle", S),
    ("tiktok_handle", S),
    ("tier", S),
    ("video_id", S),
    ("content_format", S),
    ("sound_type", S),
    ("published_date", DT),
    ("follower_count", L),
    ("view_count", L),
    ("like_count", L),
    ("comment_count", L),
    ("share_count", L),
    ("duration_sec", L),
    ("watch_through_rate", D),
    ("watch_time_total_sec", L),
    ("engagement_rate", D),
    ("view_follower_ratio", D),
    ("total_engagements", L),
    ("modeled_spend_usd", D),
    ("cost_per_engagement", D),
    ("campaign", S),
    ("brand", S),
)

CREATOR_ROSTER = struct(
    ("roster_id", L),
    ("creator_handle", S),
    ("search_text", S),
    ("tier", S),
    ("tiktok_handle", S),
    ("follower_count", L),
    ("campaign", S),
    ("brand", S),
    ("added_at", TS),
)

API_LANDING = struct(
    ("landing_id", L),
    ("endpoint", S),
    ("request_key", S),
    ("fetched_at", TS),
    ("http_status", I),
    ("body", S),
)

# The analytics table: one row per post, 26 columns in this order.
ANALYTICS = struct(
    ("platform", S),
    ("campaign", S),
    ("brand", S),
    ("creator_handle", S),
    ("tier", S),
    ("video_id", S),
    ("title", S),
    ("published_date", DT),
    ("period_month", S),
    ("content_format", S),
    ("funnel_stage", S),
    ("audience_size", L),
    ("view_count", L),
    ("like_count", L),
    ("comment_count", L),
    ("share_count", L),
    ("duration_sec", L),
    ("total_engagements", L),
    ("engagement_rate", D),
    ("view_reach_ratio", D),
    ("watch_through_rate", D),
    ("watch_time_index", D),
    ("modeled_spend_usd", D),
    ("cost_per_engagement", D),
    ("er_flag", S),
    ("reach_flag", S),
)
ANALYTICS_COLUMNS = [f.name for f in ANALYTICS.fields]

# Landed API bodies.  Only the fields the jobs read are declared, so the JSON
# reader materializes nothing else; counters arrive as strings.
SEARCH_BODY = T.StructType(
    [
        T.StructField(
            "items",
            T.ArrayType(
                struct(("snippet", struct(("channelId", S), ("title", S))))
            ),
        )
    ]
)

CHANNELS_BODY = T.StructType(
    [
        T.StructField(
            "items",
            T.ArrayType(
                struct(
                    ("snippet", struct(("title", S))),
                    (
                        "statistics",
                        struct(
                            ("subscriberCount", S), ("viewCount", S), ("videoCount", S)
                        ),
                    ),
                )
            ),
        )
    ]
)

VIDEO_LIST_BODY = T.StructType(
    [
        T.StructField(
            "items",
            T.ArrayType(
                struct(
                    ("id", struct(("kind", S), ("videoId", S))),
                    ("snippet", struct(("publishedAt", S), ("title", S))),
                )
            ),
        )
    ]
)

VIDEOS_BODY = T.StructType(
    [
        T.StructField(
            "items",
            T.ArrayType(
                struct(
                    ("id", S),
                    (
                        "statistics",
                        struct(("viewCount", S), ("likeCount", S), ("commentCount", S)),
                    ),
                    ("contentDetails", struct(("duration", S))),
                    ("snippet", struct(("tags", T.ArrayType(S)))),
                )
            ),
        )
    ]
)
