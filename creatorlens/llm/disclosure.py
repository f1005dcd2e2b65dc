r"""Personal data in texts, and the words that would still give it away.

Patterns find e-mail and IP addresses, card and phone numbers.  Removing them is
not enough where other words lead to the same person, such as a nickname that is
mostly written next to one phone number.  How much a term tells about a value
follows from the corpus: the information that the term gives about it (pointwise
mutual information), as a share of the information that the value itself carries.
Terms above a share of ``generalise_from`` are replaced by the kind of what they
reveal, those above ``remove_from`` are removed, wherever they occur.

A term counts as written near a value when it lies within ``NEAR_CHARS`` characters.
Copies of a passage say nothing new: the same surroundings count once.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.arrow_text import BY_SYMBOL, blocks, byte_view, word_hashes
from creatorlens.llm.bitmap import bitmap_of, is_member
from creatorlens.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
NEAR_CHARS = 60
#: Surroundings in which a term must be seen near a value to count at all.
LEAST_SEEN = 3
GENERALISE_FROM, REMOVE_FROM = 0.90, 0.98

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NO_DIGITS = re.compile(r"[^0-9]+")
_SPANS = "array<struct<start: int, end: int, kind: int>>"


def _emails(text: str):
    """Addresses from left to right, in time proportional to the text however its runs look."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        begin, domain = len(local.rstrip(_LOCAL_PART)) + free, _DOMAIN.match(text, at + 1)
        free = at + 1
        if begin < at and domain:
            free = domain.end()
            yield begin, free
        at = text.find("@", free)


def _is_card(digits: str) -> bool:
    """14 to 19 digits that pass the Luhn check."""
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_values(text: str) -> list[tuple[int, int, int]]:
    """Start, end and kind of all values that patterns find, ordered so."""
    found = [(a, b, 0) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            found.append((*m.span(), 1))
    found += [(*m.span(), 2) for m in _CARD.finditer(text) if _is_card(_NO_DIGITS.sub("", m[0]))]
    if "+" in text:
        found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= len(_NO_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


def _lowered(text: str) -> str:
    return text.encode().lower().decode()


def _surroundings(text: str) -> list[dict]:
    """Of each value: what it is, a hash of its surroundings and the whole words there."""
    values = find_values(text)
    if not values:
        return []
    parts, at = [], 0
    for a, b, _ in values:
        if b > at:
            parts += [text[at : max(a, at)], "\0" * (b - max(a, at))]
            at = b
    masked, out = "".join([*parts, text[at:]]), []
    for a, b, kind in values:
        value = _lowered(text[a:b]) if kind < 2 else _NO_DIGITS.sub("", text[a:b])
        lo, hi = max(a - NEAR_CHARS, 0), b + NEAR_CHARS
        words = set()
        for m in _WORD.finditer(masked, lo, hi):
            cut = m.start() == lo > 0 and _WORD.match(masked[lo - 1]) or m.end() == hi and _WORD.match(masked[hi : hi + 1])
            if not cut and len(m[0]) > 2:
                words.add(_lowered(m[0]))
        near = _lowered(masked[lo:a] + "\0" + masked[b:hi])
        out.append({"value": f"{KINDS[kind]} {value}", "around": xxhash.xxh3_64_intdigest(near.encode()) >> 1, "terms": sorted(words)})
    return out


def _find_surroundings(text: Column) -> Column:
    @F.arrow_udf("array<struct<value: string, around: long, terms: array<string>>>")
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct({"value": pa.string(), "around": pa.int64(), "terms": pa.list_(pa.string())}))
        return pa.array([_surroundings(t.as_py() or "") for t in texts], kind)

    return find(text)


def _hash_of(term: Column) -> Column:
    @F.arrow_udf("long")
    def hashed(terms: pa.Array) -> pa.Array:
        return pa.array(word_hashes(*byte_view(terms), BY_SYMBOL)[0].view(np.int64))

    return hashed(term)


def suspected_terms(texts: DataFrame, documents: int, generalise_from: float) -> DataFrame:
    """Terms often enough near one value that only their other occurrences can clear them."""
    near = texts.select(F.explode(_find_surroundings(F.col("text"))).alias("found")).select("found.*")
    near = stored(near.dropDuplicates(["value", "around"]))
    values = near.groupBy("value").agg(F.count(F.lit(1)).alias("n_value")).filter(F.col("n_value") >= LEAST_SEEN)
    terms = near.select("value", F.explode("terms").alias("term"))
    both = terms.groupBy("value", "term").agg(F.count(F.lit(1)).alias("n_both")).filter(F.col("n_both") >= LEAST_SEEN)
    anywhere = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_near"))
    share = F.least(F.col("n_value") / documents, F.lit(1.0))
    return (
        both.join(values, "value")
        .join(anywhere, "term")
        .withColumn("share", share)
        .filter(F.col("n_both") / F.col("n_near") >= F.pow("share", F.lit(1 - generalise_from)))
        .select("term", F.substring_index("value", " ", 1).alias("reveals"), "n_both", "share")
    )


def _scan(text: Column, bitmap: Broadcast) -> Column:
    """Values that patterns find in each text, and where suspected terms stand."""
    suspects = bitmap.value.any()

    @F.arrow_udf(f"struct<spans: {_SPANS}, terms: array<struct<term: string, start: int, end: int>>>")
    def scan(texts: pa.Array) -> pa.Array:
        spans = [[dict(zip(("start", "end", "kind"), v)) for v in find_values(t.as_py() or "")] for t in texts]
        terms: list[list[dict]] = [[] for _ in spans]
        data, offsets = byte_view(texts) if suspects else (None, np.zeros(1, np.int64))
        for first, last in blocks(offsets):
            lo = offsets[first]
            part, inside = data[lo : offsets[last]], offsets[first : last + 1] - lo
            hashes, _, starts, ends = word_hashes(part, inside, BY_SYMBOL)
            hits = np.flatnonzero(is_member(bitmap.value, hashes))
            points = np.append(0, np.cumsum((part & 0xC0) != 0x80)) if len(hits) else None
            for k in hits.tolist():
                row = int(np.searchsorted(inside, starts[k], "right")) - 1
                a, b = (int(points[x] - points[inside[row]]) for x in (starts[k], ends[k]))
                if not any(s["start"] < b and a < s["end"] for s in spans[first + row]):
                    word = part[starts[k] : ends[k]].tobytes().lower().decode()
                    terms[first + row].append({"term": word, "start": a, "end": b})
        kind = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.int32()}))
        places = pa.list_(pa.struct({"term": pa.string(), "start": pa.int32(), "end": pa.int32()}))
        return pa.StructArray.from_arrays([pa.array(spans, kind), pa.array(terms, places)], ["spans", "terms"])

    return scan(text)


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    keep: list[str] | None = None,
    generalise_from: float = GENERALISE_FROM,
    remove_from: float = REMOVE_FROM,
) -> DataFrame:
    """Add ``spans``: where each text holds personal data or a term that reveals some.

    A span has its ``start``, ``end`` (exclusive, both in code points), ``kind`` and
    ``replacement``; spans are ordered by start, then kind.  ``keep`` names the columns
    to return beside it, by default all; a column called ``spans`` is replaced.  Null
    texts read as empty; rows with equal or null keys stay separate.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(text).alias("text"))
    suspects = stored(suspected_terms(texts, max(docs.count(), 1), generalise_from))
    bitmap = context.broadcast(bitmap_of(suspects.select(_hash_of(F.col("term")).alias("hash")), "hash"))
    kept = [c for c in (keep or docs.columns) if c != "spans"]
    scanned = stored(
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"),
            F.monotonically_increasing_id().alias("row"),
            _scan(F.col(text), bitmap).alias("found"),
        )
    )
    places = scanned.select("row", F.explode("found.terms").alias("at")).select("row", "at.*")
    used = places.groupBy("term", "row").agg(F.lit(1).alias("one")).groupBy("term").agg(F.count("one").alias("n_term"))
    # The information a term gives about a value, by that which the value carries.
    told = 1 - F.log(F.col("n_term") / F.least("n_both", "n_term")) / -F.log("share")
    revealing = (
        suspects.join(used, "term")
        .withColumn("told", F.when(F.col("share") < 1, told).otherwise(0.0))
        .filter(F.col("told") >= generalise_from)
        .groupBy("term")
        .agg(F.max(F.struct("told", "reveals")).alias("most"))
    )
    replacement = F.when(F.col("most.told") >= remove_from, "").otherwise(F.concat(F.lit("["), "most.reveals", F.lit("]")))
    # Spans sort by their fields in this order.
    span = F.struct("start", F.lit(len(KINDS)).alias("kind"), "end", replacement.alias("replacement"))
    added = places.join(revealing, "term").groupBy("row").agg(F.collect_list(span).alias("added"))
    names = F.array(*map(F.lit, (*KINDS, TERM)))
    base = F.transform(
        "found.spans", lambda s: F.struct(s.start, s.kind, s.end, F.concat(F.lit("["), names[s.kind], F.lit("]")).alias("replacement"))
    )
    every = F.array_sort(F.when(F.col("added").isNull(), base).otherwise(F.concat(base, "added")))
    spans = F.transform(
        every,
        lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), names[s.kind].alias("kind"), s.replacement.alias("replacement")),
    )
    return scanned.join(added, "row", "left").select("doc.*", spans.alias("spans"))


def sanitise(text: Column, spans: Column) -> Column:
    """The text with each span replaced; of spans that overlap, the first one's replacement stands."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for t, spans in zip(texts.to_pylist(), found.to_pylist(), strict=True):
            parts, at = [], 0
            for s in spans or []:
                if s["start"] >= at:
                    parts += [t[at : s["start"]], s["replacement"]]
                at = max(at, s["end"])
            out.append(t and "".join([*parts, t[at:]]))
        return pa.array(out, pa.string())

    return replace(text, spans)
