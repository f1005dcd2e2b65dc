"""Business rules of the campaign measurement, as one frozen configuration.

Every threshold, rate card and label map the jobs use lives here so that a
team can run the same jobs for another brand or campaign by passing a changed
copy (``dataclasses.replace(DEFAULT, ...)``) instead of editing code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date
from types import MappingProxyType
from typing import Mapping


def _frozen(d: dict) -> Mapping:
    return MappingProxyType(dict(d))


YOUTUBE = "YouTube"
TIKTOK = "TikTok"
PLATFORMS = (YOUTUBE, TIKTOK)

# Benchmark thresholds per platform: (strong, average) for engagement rate
# and for reach (views over audience).
ER_THRESHOLDS = {YOUTUBE: (0.030, 0.010), TIKTOK: (0.06, 0.04)}
REACH_THRESHOLDS = {YOUTUBE: (0.15, 0.05), TIKTOK: (0.50, 0.30)}

# YouTube modeled cost: dollars per 1,000 views by tier; any other tier costs 10.
YOUTUBE_CPM_BY_TIER = {"Mega": 18, "Macro": 14, "Mid": 10, "Micro": 7, "Nano": 4}
YOUTUBE_DEFAULT_CPM = 10

# TikTok modeled cost: dollars per engagement by tier; other tiers have no rate.
TIKTOK_RATE_PER_ENGAGEMENT = {
    "Mega": 0.042,
    "Macro": 0.031,
    "Mid": 0.022,
    "Micro": 0.016,
    "Nano": 0.011,
}

# Content format to funnel stage.
FUNNEL_BY_FORMAT = {
    "Routine": "Awareness",
    "Short": "Awareness",
    "Vlog/Other": "Awareness",
    "GRWM": "Awareness",
    "Skincare Routine": "Awareness",
    "Haul": "Engagement",
    "Duet/Stitch": "Engagement",
    "Trending Sound": "Engagement",
    "Tutorial": "Consideration",
    "Review": "Consideration",
    "Test/Rank": "Consideration",
    "Product Review": "Consideration",
}
# Stage for a format missing from the map, per platform.
DEFAULT_FUNNEL = {YOUTUBE: "Awareness", TIKTOK: "Engagement"}

# Title keyword rules for YouTube videos, tried in this order after the
# duration rule; a title matches a rule when it contains any keyword.
SHORT_MAX_SECONDS = 60
TITLE_FORMAT_RULES = (
    ("Routine", ("routine", "grwm", "get ready", "morning", "night")),
    ("Review", ("review", "honest", "worth it", "first impression")),
    ("Tutorial", ("tutorial", "how to", "technique")),
    ("Haul", ("haul", "unboxing", "pr ")),
    ("Test/Rank", ("rank", "tier", "testing", "tried")),
)
FALLBACK_FORMAT = "Vlog/Other"

# Duration buckets of the per-video view: (upper bound in seconds, label).
DURATION_BUCKETS = (
    (60, "Short (<1 min)"),
    (180, "Medium (1-3 min)"),
    (600, "Long (3-10 min)"),
)
LONGEST_BUCKET = "Deep (10+ min)"

# Tiers in report order; tiers not listed sort after them.
TIER_ORDER = ("Mega", "Macro", "Mid", "Micro")
# Funnel stages in report order; other stages sort after them.
FUNNEL_ORDER = ("Awareness", "Engagement")

# Alert status labels and the markers of the emoji variant.
ALERT_DECLINING = "Declining ER (>20% drop)"
ALERT_SLIGHT = "Slight ER Decline"
ALERT_STABLE = "Stable"
ALERT_MARKERS = {ALERT_DECLINING: "🔴", ALERT_SLIGHT: "🟡", ALERT_STABLE: "🟢"}


@dataclass(frozen=True)
class ScoreRules:
    """Weights and caps of the creator performance score."""

    er_weight: float = 0.40
    reach_weight: float = 0.30
    wti_weight: float = 0.20
    cpe_weight: float = 0.10
    cap: float = 1.5
    wti_target: float = 5.0
    # Reach target per platform; the default scores both against 0.15.
    reach_target: Mapping = field(
        default_factory=lambda: _frozen({YOUTUBE: 0.15, TIKTOK: 0.15})
    )
    default_reach_target: float = 0.15
    scale_from: float = 70.0
    optimize_from: float = 45.0


@dataclass(frozen=True)
class Rules:
    """All rules of one campaign measurement."""

    er_thresholds: Mapping = field(default_factory=lambda: _frozen(ER_THRESHOLDS))
    reach_thresholds: Mapping = field(
        default_factory=lambda: _frozen(REACH_THRESHOLDS)
    )
    youtube_cpm_by_tier: Mapping = field(
        default_factory=lambda: _frozen(YOUTUBE_CPM_BY_TIER)
    )
    youtube_default_cpm: float = YOUTUBE_DEFAULT_CPM
    tiktok_rate_per_engagement: Mapping = field(
        default_factory=lambda: _frozen(TIKTOK_RATE_PER_ENGAGEMENT)
    )
    funnel_by_format: Mapping = field(
        default_factory=lambda: _frozen(FUNNEL_BY_FORMAT)
    )
    default_funnel: Mapping = field(default_factory=lambda: _frozen(DEFAULT_FUNNEL))
    score: ScoreRules = field(default_factory=ScoreRules)
    # Creator benchmark view: cost classes (inclusive upper bounds) and the
    # YouTube mean-ER floor for Optimize (the standalone variant uses 0.018).
    cpe_efficient_max: float = 0.03
    cpe_average_max: float = 0.05
    youtube_optimize_floor: float = 0.010
    # Campaign phase cut-offs: before the first is Pre, before the second Mid.
    phase_cutoffs: tuple = (date(2025, 1, 15), date(2025, 3, 1))
    # Alert ratios of current to prior monthly ER.
    alert_declining_ratio: float = 0.80
    alert_slight_ratio: float = 0.90
    # Videos listed per channel in a pull, and tags kept per video.
    videos_per_channel: int = 15
    tags_per_video: int = 10


DEFAULT = Rules()

# The score variant that holds TikTok reach to TikTok's own strong benchmark.
PLATFORM_REACH = Rules(
    score=ScoreRules(
        reach_target=_frozen({YOUTUBE: 0.15, TIKTOK: REACH_THRESHOLDS[TIKTOK][0]})
    )
)

# The rules of the standalone view definitions: stricter YouTube Optimize floor.
STANDALONE = Rules(youtube_optimize_floor=0.018)
