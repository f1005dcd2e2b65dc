"""Ingestion: landed API responses to the raw YouTube table; TikTok measures.

The YouTube pull asks four questions per roster creator: which channel does
the search text find, what are the channel's statistics, which are its newest
videos, and what are each video's statistics.  Here each answer is a table
derived from the landed responses, and the per-creator loop becomes joins on
channel and video ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from .. import schemas as S
from ..functions import sqltext
from ..functions.numeric import round_half_even, with_rounded
from ..functions.text import content_format, date_from_iso_text, duration_seconds
from ..sources import landing as LD

LONG = "bigint"


def count_of(field: Column) -> Column:
    """A string counter read as an integer; 0 when missing or unreadable."""
    return F.coalesce(field.try_cast(LONG), F.lit(0).cast(LONG))


def resolve_channels(landing: DataFrame) -> DataFrame:
    """Per channel search: the first hit's channel id and title (null if none)."""
    cur = LD.current_responses(landing, LD.SEARCH, S.SEARCH_BODY)
    first = F.try_element_at(F.col("parsed.items"), F.lit(1))
    return cur.select(
        F.col("request_key").alias("search_text"),
        first.getField("snippet").getField("channelId").alias("channel_id"),
        first.getField("snippet").getField("title").alias("channel_name"),
    )


def channel_stats(landing: DataFrame) -> DataFrame:
    """Per channel with at least one item: name and counters of the first item."""
    cur = LD.current_responses(landing, LD.CHANNELS, S.CHANNELS_BODY)
    first = F.col("parsed.items").getItem(0)
    stats = first.getField("statistics")
    return cur.where(F.size(F.col("parsed.items")) > 0).select(
        F.col("request_key").alias("channel_id"),
        F.coalesce(first.getField("snippet").getField("title"), F.lit("")).alias(
            "channel_name"
        ),
        count_of(stats.getField("subscriberCount")).alias("subscriber_count"),
        count_of(stats.getField("viewCount")).alias("total_view_count"),
        count_of(stats.getField("videoCount")).alias("video_count"),
    )


def recent_videos(landing: DataFrame, n: int = 15) -> DataFrame:
    """Each channel's ``n`` newest videos from its current video-list response.

    Items without a video id (playlists) or with an empty one are skipped; a
    video listed twice keeps its first item.  Newest by ``publishedAt`` text,
    ties by the smaller video id.  Both windows are keyed by channel first,
    so they reuse the partitioning of the current-response step.
    """
    cur = LD.current_responses(landing, LD.SEARCH_VIDEOS, S.VIDEO_LIST_BODY)
    items = cur.select(
        F.col("request_key").alias("channel_id"),
        F.posexplode(F.col("parsed.items")).alias("pos", "item"),
    )
    vid = F.col("item.id.videoId")
    listed = items.where(vid.isNotNull() & (vid != "")).select(
        "channel_id",
        "pos",
        vid.alias("video_id"),
        F.col("item.snippet.publishedAt").alias("published_at"),
        F.col("item.snippet.title").alias("title"),
    )
    first_item = Window.partitionBy("channel_id", "video_id").orderBy("pos")
    once = listed.withColumn("_k", F.row_number().over(first_item)).where("_k = 1")
    newest = Window.partitionBy("channel_id").orderBy(
        F.col("published_at").desc_nulls_last(), F.col("video_id").asc()
    )
    return (
        once.withColumn("_r", F.row_number().over(newest))
        .where(F.col("_r") <= n)
        .select("channel_id", "video_id", "published_at", "title")
    )


def video_stats(landing: DataFrame, tags_per_video: int = 10) -> DataFrame:
    """Per (channel, video): counters, duration seconds and the first tags.

    A video listed twice in one response keeps its later item.  Missing
    counters are 0, a missing duration is 0 seconds, and missing or empty
    tags give ``''``.
    """
    cur = LD.current_responses(landing, LD.VIDEOS, S.VIDEOS_BODY)
    items = cur.select(
        F.col("request_key").alias("channel_id"),
        F.posexplode(F.col("parsed.items")).alias("pos", "item"),
    ).where(F.col("item.id").isNotNull())
    later_item = Window.partitionBy("channel_id", "video_id").orderBy(
        F.col("pos").desc()
    )
    last = (
        items.withColumn("video_id", F.col("item.id"))
        .withColumn("_k", F.row_number().over(later_item))
        .where("_k = 1")
    )
    st = F.col("item.statistics")
    tags = F.col("item.snippet.tags")
    return last.select(
        "channel_id",
        "video_id",
        count_of(st.getField("viewCount")).alias("view_count"),
        count_of(st.getField("likeCount")).alias("like_count"),
        count_of(st.getField("commentCount")).alias("comment_count"),
        duration_seconds(
            F.coalesce(F.col("item.contentDetails.duration"), F.lit("PT0S"))
        ).alias("duration_sec"),
        F.coalesce(
            F.array_join(F.slice(tags, 1, tags_per_video), "|"), F.lit("")
        ).alias("tags"),
    )


def duration_texts(landing: DataFrame) -> DataFrame:
    """Each distinct duration text in valid video responses, with its seconds.

    Reads every valid response, not only the current one; the distinct is a
    partial (map-side) aggregate, so a very common text costs one row per task.
    """
    items = LD.valid_responses(landing, LD.VIDEOS).select(
        F.explode(F.from_json(F.col("body"), S.VIDEOS_BODY).getField("items")).alias(
            "item"
        )
    )
    texts = (
        items.select(F.col("item.contentDetails.duration").alias("duration_text"))
        .where(F.col("duration_text").isNotNull())
        .distinct()
    )
    return texts.select("duration_text", duration_seconds("duration_text").alias("duration_sec"))


def title_formats(recent: DataFrame, stats: DataFrame) -> DataFrame:
    """Content format of each listed video from its title and duration."""
    j = recent.join(
        stats.select("channel_id", "video_id", "duration_sec"),
        ["channel_id", "video_id"],
        "left",
    )
    dur = F.coalesce(F.col("duration_sec"), F.lit(0).cast(LONG))
    return j.select(
        "channel_id",
        "video_id",
        "title",
        dur.alias("duration_sec"),
        content_format(F.col("title"), dur).alias("content_format"),
    )


def youtube_rates(df: DataFrame) -> DataFrame:
    """Engagement rate, reach and watch-time index of raw YouTube rows.

    ER = round((likes + comments) / subscribers, 5), reach =
    round(views / subscribers, 4), both 0 unless subscribers > 0; the
    watch-time index uses the rounded ER.
    """
    subs = F.col("subscriber_count")
    df = with_rounded(
        df,
        {
            "engagement_rate": (
                F.when(subs > 0, (F.col("like_count") + F.col("comment_count")) / subs)
                .otherwise(F.lit(0.0)),
                5,
            ),
            "view_reach_ratio": (
                F.when(subs > 0, F.col("view_count") / subs).otherwise(F.lit(0.0)),
                4,
            ),
        },
    )
    wti = (F.col("duration_sec") / F.lit(600)) * F.col("engagement_rate") * F.lit(100)
    return with_rounded(df, {"watch_time_index": (wti, 4)})


def youtube_pull(
    roster: DataFrame,
    channels_found: DataFrame,
    stats: DataFrame,
    videos: DataFrame,
    per_video: DataFrame,
    snapshot_name: str,
) -> DataFrame:
    """Raw YouTube rows for every roster entry with a search text.

    Roster entry -> resolved channel (no channel: dropped) -> channel
    statistics (none: dropped) -> newest videos (none: dropped) -> video
    statistics (missing: zeros, 0 seconds, no tags).  Joins are plain equi-joins;
    adaptive execution broadcasts a side only when its measured size is small.
    """
    r = roster.where(F.col("search_text").isNotNull()).select(
        "search_text", "creator_handle", "tier", "campaign", "brand"
    )
    j = r.join(
        channels_found.where(F.col("channel_id").isNotNull()).select(
            "search_text", "channel_id", "channel_name"
        ),
        "search_text",
    )
    j = j.join(stats.select("channel_id", "subscriber_count"), "channel_id")
    j = j.join(videos.select("channel_id", "video_id", "published_at", "title"), "channel_id")
    j = j.join(
        per_video.select(
            "channel_id",
            "video_id",
            "view_count",
            "like_count",
            "comment_count",
            "duration_sec",
            "tags",
        ),
        ["channel_id", "video_id"],
        "left",
    )
    zero = F.lit(0).cast(LONG)
    j = j.withColumns(
        {
            "view_count": F.coalesce("view_count", zero),
            "like_count": F.coalesce("like_count", zero),
            "comment_count": F.coalesce("comment_count", zero),
            "duration_sec": F.coalesce("duration_sec", zero),
            "tags": F.coalesce("tags", F.lit("")),
        }
    )
    j = youtube_rates(j)
    null_long, null_double = F.lit(None).cast(LONG), F.lit(None).cast("double")
    return j.select(
        F.lit(snapshot_name).alias("snapshot_name"),
        F.lit(C.YOUTUBE).alias("platform"),
        "creator_handle",
        "channel_name",
        "channel_id",
        "tier",
        "video_id",
        "title",
        "published_at",
        date_from_iso_text("published_at").alias("published_date"),
        content_format(F.col("title"), F.col("duration_sec")).alias("content_format"),
        "subscriber_count",
        "view_count",
        "like_count",
        "comment_count",
        null_long.alias("share_count"),
        "duration_sec",
        "engagement_rate",
        "view_reach_ratio",
        null_double.alias("watch_through_rate"),
        "watch_time_index",
        null_double.alias("modeled_spend_usd"),
        null_double.alias("cost_per_engagement"),
        "tags",
        "campaign",
        "brand",
    )


def youtube_pull_dropouts(
    roster: DataFrame, channels_found: DataFrame, stats: DataFrame, videos: DataFrame
) -> DataFrame:
    """Roster entries with a search text that the pull skips, with the reason.

    The reason is the first failing step: no channel, no channel statistics
    or no videos.
    """
    r = roster.where(F.col("search_text").isNotNull()).select(
        "roster_id", "creator_handle", "search_text"
    )
    j = r.join(channels_found.select("search_text", "channel_id"), "search_text", "left")
    has_stats = stats.select("channel_id", F.lit(True).alias("_stats"))
    has_videos = videos.select("channel_id").distinct().withColumn("_videos", F.lit(True))
    j = j.join(has_stats, "channel_id", "left").join(has_videos, "channel_id", "left")
    reason = (
        F.when(F.col("channel_id").isNull(), F.lit("no_channel"))
        .when(F.col("_stats").isNull(), F.lit("no_channel_stats"))
        .when(F.col("_videos").isNull(), F.lit("no_videos"))
    )
    return j.select("roster_id", "creator_handle", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def tiktok_measures(raw: DataFrame, rules: C.Rules = C.DEFAULT) -> DataFrame:
    """Fill absent derived TikTok measures; values already present are kept.

    engagements = likes + comments + shares; ER = round(engagements /
    followers, 5) and reach = round(views / followers, 4) when followers > 0;
    watch seconds = trunc(duration * views * watch-through); spend =
    round(engagements * tier rate, 2); CPE = round(spend / engagements, 4),
    0 without engagements.  Fills build on the filled engagements and spend.
    """
    followers = F.col("follower_count")
    te = F.coalesce(
        F.col("total_engagements"),
        F.col("like_count") + F.col("comment_count") + F.col("share_count"),
    )
    df = raw.withColumn("total_engagements", te)
    te = F.col("total_engagements")
    rate = sqltext.lookup(rules.tiktok_rate_per_engagement, "tier")
    df = with_rounded(
        df,
        {
            "_er": (F.when(followers > 0, te / followers), 5),
            "_vfr": (F.when(followers > 0, F.col("view_count") / followers), 4),
            "_spend": (te * rate, 2),
        },
    )
    watched = (F.col("duration_sec") * F.col("view_count")).cast("double") * F.col(
        "watch_through_rate"
    )
    df = df.withColumns(
        {
            "engagement_rate": F.coalesce(F.col("engagement_rate"), F.col("_er")),
            "view_follower_ratio": F.coalesce(F.col("view_follower_ratio"), F.col("_vfr")),
            "watch_time_total_sec": F.coalesce(
                F.col("watch_time_total_sec"), watched.try_cast(LONG)
            ),
            "modeled_spend_usd": F.coalesce(F.col("modeled_spend_usd"), F.col("_spend")),
        }
    )
    df = with_rounded(df, {"_cpe": (F.when(te > 0, F.col("modeled_spend_usd") / te), 4)})
    cpe = F.coalesce(
        F.col("cost_per_engagement"),
        F.when(te > 0, F.col("_cpe")).when(te.isNotNull(), F.lit(0.0)),
    )
    return df.withColumn("cost_per_engagement", cpe).select(
        *[F.col(f.name).cast(f.dataType.simpleString()) for f in S.TIKTOK_RAW.fields]
    )


# -- roster ------------------------------------------------------------------

def current_roster(roster: DataFrame) -> DataFrame:
    """One entry per creator handle: the latest added, then the greatest id.

    Values are taken from that entry alone, nulls included.
    """
    newest = F.max_by(F.struct(*roster.columns), F.struct("added_at", "roster_id")).alias("_entry")
    return roster.groupBy("creator_handle").agg(newest).select("_entry.*")
