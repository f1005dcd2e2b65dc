"""Landed API responses: validity, the current response per request, parsing.

Each landed row is one HTTP response.  Retries land the same request again
later, quota errors arrive as 403 and some bodies are cut off.  A response is
*valid* when its status is 200 and its body is a JSON object; the *current*
response of an (endpoint, request key) is its valid row with the latest
``fetched_at``, then the greatest ``landing_id``.

Validity and parsing happen in the scan stage; only narrow parsed structs
(never whole bodies) cross the one shuffle that picks the current response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HTTP_ERROR = "http_error"
MALFORMED = "malformed"
CURRENT = "current"
SUPERSEDED = "superseded"

SEARCH = "search"
CHANNELS = "channels"
SEARCH_VIDEOS = "search_videos"
VIDEOS = "videos"


def is_json_object(body: Column) -> Column:
    """True when ``body`` as a whole is one well-formed JSON object.

    Spark's parser stops at the end of the first value.  So the body is also
    read as the only element of an array and as the only field of an object:
    text behind it would have to close both.  The second reading refuses what
    JSON does not allow, such as single quotes; repeated keys are allowed.
    """
    strict = {
        "columnNameOfCorruptRecord": "_bad",
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
    }
    in_array = F.concat(F.lit("["), body, F.lit("]"))
    in_object = F.concat(F.lit('{"v":'), body, F.lit("}"))
    return F.coalesce(
        F.json_object_keys(body).isNotNull()
        & (F.json_array_length(in_array) == 1)
        & F.from_json(in_object, "_bad string", strict)["_bad"].isNull(),
        F.lit(False),
    )


def status_verdict(df: DataFrame) -> Column:
    """'http_error', 'malformed' or null (valid) for each landed row."""
    return (
        F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit(HTTP_ERROR))
        .when(~is_json_object(F.col("body")), F.lit(MALFORMED))
    )


def valid_responses(landing: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Rows with status 200 and a JSON-object body, optionally one endpoint."""
    df = landing
    if endpoint is not None:
        df = df.where(F.col("endpoint") == F.lit(endpoint))
    return df.where((F.col("http_status") == 200) & is_json_object(F.col("body")))


def current_responses(landing: DataFrame, endpoint: str, body_schema) -> DataFrame:
    """The current response per request key of one endpoint, body parsed.

    Returns ``request_key, landing_id, fetched_at, parsed`` where ``parsed``
    holds only the fields of ``body_schema``.  The newest response per key
    (greatest ``(fetched_at, landing_id)``, nulls lowest) is picked by a
    partial aggregate: each task keeps one parsed body per key before the
    shuffle, so a request retried very often does not land in one task.  The
    result is partitioned by ``request_key``, so later per-channel steps need
    no further shuffle.
    """
    parsed = valid_responses(landing, endpoint).select(
        "request_key",
        "landing_id",
        "fetched_at",
        F.from_json(F.col("body"), body_schema).alias("parsed"),
    )
    newest = F.max_by(
        F.struct("landing_id", "fetched_at", "parsed"),
        F.struct("fetched_at", "landing_id"),
    )
    return (
        parsed.groupBy("request_key")
        .agg(newest.alias("_c"))
        .select("request_key", "_c.landing_id", "_c.fetched_at", "_c.parsed")
    )


def landing_status(landing: DataFrame) -> DataFrame:
    """Keys of each landed row with its failure verdict (null when valid).

    This is the only step that reads bodies; the result is narrow.
    """
    return landing.select(
        "landing_id",
        "endpoint",
        "request_key",
        "fetched_at",
        status_verdict(landing).alias("_failed"),
    )


def landing_verdicts(landing: DataFrame) -> DataFrame:
    """Verdict per landed row: http_error, malformed, current or superseded.

    Bodies are reduced to a validity flag in the scan stage.  The winner of
    each (endpoint, request key) is a partial aggregate (the greatest
    ``(fetched_at, landing_id)`` per task first), so a request retried very
    often costs one row per task; the winners are then matched back by the
    unique ``landing_id``, which no key can skew.
    """
    return verdicts_from_status(landing_status(landing))


def verdicts_from_status(pre: DataFrame) -> DataFrame:
    """Verdicts from the narrow status rows of ``landing_status``.

    ``pre`` is read twice (winners and the match back); jobs pass a stored
    copy so bodies are parsed once.
    """
    winners = (
        pre.where(F.col("_failed").isNull())
        .groupBy("endpoint", "request_key")
        .agg(F.max(F.struct("fetched_at", "landing_id")).alias("_w"))
        .select(F.col("_w.landing_id").alias("_winner"))
    )
    j = pre.join(winners, pre["landing_id"] == winners["_winner"], "left")
    verdict = F.coalesce(
        F.col("_failed"),
        F.when(F.col("_winner").isNotNull(), F.lit(CURRENT)).otherwise(F.lit(SUPERSEDED)),
    )
    return j.select(
        "landing_id", "endpoint", "request_key", "fetched_at", verdict.alias("verdict")
    )
