"""Text rules as native column expressions: durations, formats, dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config as C
from .numeric import col

# ISO-8601 duration read narrowly: 'PT', then optional hours, minutes and
# seconds in that order; anything after is ignored, a day part gives 0.
_DURATION = r"^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?"


def duration_seconds(text) -> Column:
    """Seconds of an ISO-8601 duration text; 0 when it does not start with PT.

    A duration whose seconds don't fit a bigint is unreadable too and gives 0.
    """
    t = col(text)

    def part(i: int) -> Column:
        digits = F.regexp_extract(t, _DURATION, i)
        return F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("decimal(30,0)"))

    seconds = part(1) * 3600 + part(2) * 60 + part(3)
    return F.coalesce(seconds.try_cast("bigint"), F.lit(0).cast("bigint"))


def content_format(title, duration_sec, rules: C.Rules | None = None) -> Column:
    """Content format of a video by ordered rules on duration and title.

    Short videos first, then keyword tests on the lower-cased title in rule
    order; keywords match anywhere, also inside words.
    """
    low = F.lower(col(title))
    expr = F.when(col(duration_sec) < C.SHORT_MAX_SECONDS, F.lit("Short"))
    for label, words in C.TITLE_FORMAT_RULES:
        hit = None
        for w in words:
            h = low.contains(w)
            hit = h if hit is None else (hit | h)
        expr = expr.when(hit, F.lit(label))
    return expr.otherwise(F.lit(C.FALLBACK_FORMAT))


def period_month(date_col) -> Column:
    """'yyyy-MM' of a date; null for a null date."""
    return F.date_format(col(date_col), "yyyy-MM")


def date_from_iso_text(ts_text) -> Column:
    """The date of an ISO timestamp text from its first ten characters."""
    return F.try_to_date(F.substring(col(ts_text), 1, 10), "yyyy-MM-dd")
