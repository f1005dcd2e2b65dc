"""Secrets in text, with a random forest that sorts out false positives.

Candidates are the values that follow a credential word and a sign such as = or
:, passwords before the host of a URL, and anywhere else long runs of letters,
digits and key characters that hold a digit or change to upper case.  The forest
sees a candidate's length, its changes between character classes, how much of it
a dictionary covers, the path of its text and the words around it, and learns
from labelled findings.  All steps are column expressions and
Spark's own forest; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that credentials, and words that harmless identifiers are introduced by.
CREDENTIAL_WORDS = "token|secret|passw|passphrase|pass\\b|pwd|api.?key|access.?key|auth|credential|private|bearer"
IDENTIFIER_WORDS = "sha1|sha256|md5|hash|commit|checksum|digest|uuid|revision|etag|card|order|invoice"

_KEY = "A-Za-z0-9_+/=-"
_NAME = f"(?i:{CREDENTIAL_WORDS})[\\w.-]{{0,32}}"
# What stands before a value.  The first, cheap test spares most places the second.
_ASSIGNED = f"(?<=[=:>]\\s{{0,20}}[\"'`]?)(?<={_NAME}[\"'`\\])]{{0,2}}\\s{{0,20}}[=:>]{{1,3}}\\s{{0,20}}([\"'`])?)"
# An unquoted value ends at a space, a closing quote or tag, or the next name and value.
_VALUE_END = "[&;,][\"'`]?[\\w.-]{1,64}[\"'`]?[=:]|[,;](?:\\s|\\z)|[\"'`](?:[\\s,;:)\\]}>&]|\\z)|</"
_UNQUOTED = f"(?![\\s=:>\"'`])(?:(?!{_VALUE_END})\\S){{4,}}+"
_QUOTED = "(?:\\\\.|(?!\\1)[^\\\\\\r\\n]){4,256}+(?=\\1)"
_IN_URL = "(?<=:)[^\\s/?#\"<>]{1,1024}(?=@[\\w\\[])"
# A run stops where a credential's name and value begin, which is a candidate of its own.
_RUN = (
    f"(?<![{_KEY}])(?=[{_KEY}]*?(?:[0-9]|[a-z][A-Z]))"
    f"(?:(?!{_NAME}=[^\\s=&,;:)\\]}}>\"'`|<]\\S{{3}})[{_KEY}]){{16,}}+"
)
CANDIDATE = (
    f"(?<=[=:>\\s\"'`])(?:{_ASSIGNED}(?:{_QUOTED}|{_UNQUOTED})|(?<=(?i:bearer)\\s){_UNQUOTED})|{_IN_URL}|{_RUN}"
)
BEFORE_CHARS, AFTER_CHARS = 40, 12
#: Most labelled findings that a forest is fitted on, taken by hash.
MAX_LABELLED = 20_000
DICTIONARY_WORDS = 200

CLASSES = {"lower": "[a-z]", "upper": "[A-Z]", "digit": "[0-9]", "sign": "[^A-Za-z0-9]"}
HARMLESS_PATHS = "test|example|sample|fixture|mock|demo|lock|vendor|docs?/"


@dataclass(frozen=True)
class SecretFilter:
    """A fitted forest and the dictionary its features were made with."""

    forest: RandomForestClassificationModel
    dictionary: list[str]


def find_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per candidate: the document's columns but its text, and where it is.

    Adds ``candidate``, ``start`` (character, from 0), ``before`` and ``after``,
    which replace columns of those names.  Null texts have no candidates.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in {text, "candidate", "start", "before", "after"}]
    found = docs.select(*kept, F.col(text).alias("__text")).withColumn(
        "__found", F.regexp_extract_all("__text", F.lit(CANDIDATE), F.lit(0))
    )
    between = found.filter(F.size("__found") > 0).withColumn("__between", F.split("__text", CANDIDATE, -1))
    # Candidates and the texts between them alternate, so their lengths give the places.
    place = F.aggregate(
        F.arrays_zip("__found", "__between"),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda s, x: F.struct(
            (s.at + F.length(x["__between"]) + F.coalesce(F.length(x["__found"]), F.lit(0))).alias("at"),
            F.concat(s.starts, F.array(s.at + F.length(x["__between"]))).alias("starts"),
        ),
        lambda s: s.starts,
    )
    each = between.withColumn("__start", place).select(*kept, "__between", "__start", F.posexplode("__found").alias("__k", "candidate"))
    return each.select(
        *kept,
        "candidate",
        F.get("__start", F.col("__k")).alias("start"),
        F.expr(f"right(__between[__k], {BEFORE_CHARS})").alias("before"),
        F.expr(f"left(__between[__k + 1], {AFTER_CHARS})").alias("after"),
    )


def _features(findings: DataFrame, path: str | None, dictionary: list[str]) -> dict[str, Column]:
    size = F.length("candidate")
    covered = F.lit(0.0)
    if dictionary:
        left = F.regexp_replace(F.lower("candidate"), "|".join(dictionary), "")
        covered = (size - F.length(left)) / size
    features = {"length": size.cast("double"), "covered": covered}
    for one, first in CLASSES.items():
        features[f"share_{one}"] = F.regexp_count("candidate", F.lit(first)) / size
        for two, second in CLASSES.items():
            if one != two:
                features[f"{one}_{two}"] = F.regexp_count("candidate", F.lit(f"{first}(?={second})")) / size
    where = F.lower(F.coalesce(F.col(path).cast("string"), F.lit(""))) if path else F.lit("")
    before = F.lower("before")
    flags = {
        "harmless_path": where.rlike(HARMLESS_PATHS),
        "credential_word": before.rlike(CREDENTIAL_WORDS),
        "identifier_word": before.rlike(IDENTIFIER_WORDS),
        "assigned": before.rlike("[=:]\\s*[\"'`]?$"),
        "quoted": before.rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]"),
        "in_url": before.rlike("//[^\\s/]*:$") & F.col("after").startswith("@"),
    }
    return features | {k: v.cast("double") for k, v in flags.items()}


def _with_vector(findings: DataFrame, path: str | None, dictionary: list[str]) -> DataFrame:
    named = {f"__{k}": v for k, v in _features(findings, path, dictionary).items()}
    joined = VectorAssembler(inputCols=list(named), outputCol="__features", handleInvalid="keep")
    return joined.transform(findings.withColumns(named)).drop(*named)


def fit_secret_filter(
    findings: DataFrame, label: str = "is_secret", path: str | None = "source", trees: int = 20, depth: int = 8
) -> SecretFilter:
    """Learn from findings with a boolean ``label``; rows without one are left out.

    At most ``MAX_LABELLED`` findings are used.  The dictionary holds the most
    frequent words around them.
    """
    labelled = (
        findings.filter(F.col(label).isNotNull())
        .orderBy(F.xxhash64("candidate", "before"), "candidate", "before", "after")
        .limit(MAX_LABELLED)
        .cache()
    )
    words = labelled.select(F.explode(F.regexp_extract_all(F.lower("before"), F.lit("[a-z]{4,}"), F.lit(0))).alias("word"))
    common = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()
    dictionary = sorted((r["word"] for r in common), key=lambda w: (-len(w), w))
    rows = _with_vector(labelled, path, dictionary).withColumn("__label", F.col(label).cast("double"))
    forest = RandomForestClassifier(
        featuresCol="__features", labelCol="__label", numTrees=trees, maxDepth=depth, seed=1
    ).fit(rows.select("__features", "__label"))
    labelled.unpersist()
    return SecretFilter(forest, dictionary)


def score_findings(findings: DataFrame, model: SecretFilter, path: str | None = "source") -> DataFrame:
    """Add ``secret_score`` (0 to 1) and ``is_secret`` to each finding."""
    scored = model.forest.transform(_with_vector(findings, path, model.dictionary))
    score = vector_to_array("probability")[1]
    out = scored.withColumn("secret_score", score).withColumn("is_secret", F.col("secret_score") >= 0.5)
    return out.drop("__features", "rawPrediction", "probability", "prediction")


def redacted(candidate: Column) -> Column:
    """The first quarter, at most four characters, and a star for each further one."""
    size = F.length(candidate)
    shown = F.least(F.lit(4), F.floor(size / 4).cast("int"))
    return F.concat(F.left(candidate, shown), F.repeat(F.lit("*"), size - shown))
