r"""Byte-level BPE token ids of whole texts, and the bytes they stand for.

Texts are cut into overlapping chunks that are pre-tokenised in parallel.  Two
neighbouring chunks are stitched at the first place in their overlap where
both have a pre-token boundary: from there on the split pattern reads the same
text from the same place, so the pieces between such places can be encoded on
their own.  Texts no longer than a chunk are one piece and need no shuffle.

A null text reads as empty and has no tokens.  Rows with equal or null keys
stay separate rows; all other columns pass through, and a column that already
has the output's name is replaced.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.llm.arrow_text import SUMMED, RunHashes, mix
from creatorlens.llm.storage import stored

# The split pattern that belongs to the rank file.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 11
#: Distinct pre-tokens a worker remembers before it starts afresh.
REMEMBERED = 150_000
SPACE, LETTER, NUMBER, OTHER = range(4)
_BLOCK_CHARS = 1 << 19


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Of each code point: white space, letter, number or other."""
    import regex

    codes = np.arange(0x110000, dtype=np.uint32)
    chars = codes[(codes < 0xD800) | (codes >= 0xE000)].tobytes().decode("utf-32-le")
    table = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        found = "".join(regex.findall(pattern, chars))
        table[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return table


def pre_tokens(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Start of each match of the split pattern in texts laid end to end.

    ``codes`` are code points; ``firsts`` is where the (non-empty) texts begin.
    """
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    kind = _classes()[codes]
    first = np.zeros(n + 1, bool)
    first[firsts], first[n] = True, True
    new = first[:n].copy()
    new[1:] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    starts = new.copy()
    # The last space of a run before a word is read with the word or alone.
    before_word = space[:-1] & ~space[1:] & ~first[1:n]
    starts[:-1] |= before_word
    starts[1:] &= ~(before_word & (codes[:-1] == 32))
    # Contractions: an apostrophe that starts a match takes one or two letters.
    padded = np.append(codes, [0, 0])
    at = np.flatnonzero(starts & (codes == 39))
    at = at[~first[at + 1]]
    one, two = padded[at + 1], padded[at + 2]
    size = np.isin(one, [115, 116, 109, 100]).astype(np.int64)
    pair = ((one == 114) | (one == 118)) & (two == 101) | (one == 108) & (two == 108)
    size[pair & ~first[np.minimum(at + 2, n)]] = 2
    at, size = at[size > 0], size[size > 0]
    starts[at + 1] = False
    rest = at + 1 + size
    rest = rest[rest < n]
    starts[rest[kind[rest] == LETTER]] = True
    return np.flatnonzero(starts)


class _Encoder:
    """Encodes each distinct pre-token once and copies its ids to all places."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        size = max(ranks.values()) + 1
        pieces = [b""] * size
        for piece, rank in ranks.items():
            pieces[rank] = piece
        self.size = np.fromiter(map(len, pieces), np.int64, size)
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.known: dict[int, bytes] = {}

    def encode(self, text: str, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text, given as characters and code points, and how many each pre-token has."""
        ends = np.append(starts[1:], len(codes))
        hashes = RunHashes(mix(codes.astype(np.uint64) + np.uint64(1))).of(starts, ends)
        for k in np.flatnonzero(ends - starts > SUMMED).tolist():
            hashes[k] = xxhash.xxh3_64_intdigest(codes[starts[k] : ends[k]].tobytes())
        distinct, first, index = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known = {}
        known, ids = self.known, []
        for h, a, b in zip(distinct.tolist(), starts[first].tolist(), ends[first].tolist(), strict=True):
            found = known.get(h)
            if found is None:
                # One match of the pattern is one piece, so it needs no splitting again.
                found = known[h] = array("i", self.bpe._encode_single_piece(text[a:b])).tobytes()
            ids.append(found)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        values = np.frombuffer(b"".join(ids), np.int32)
        return _gather(values, (np.cumsum(sizes) - sizes)[index], sizes[index]), sizes[index]


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices ``values[start : start + size]``, end to end."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> _Encoder:
    return _Encoder(path)


def rank_file(path: str | None) -> str:
    """The rank file at ``path``, by default the one in ``$TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def encode_pieces(text: Column, path: str | None = None) -> Column:
    """Token ids of each text, encoded by one task; for texts of bounded length."""

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        encoder, values, counts = _encoder(rank_file(path)), [], []
        texts: list[str] = []

        def flush() -> None:
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            joined, ends = "".join(texts), np.cumsum(sizes)
            codes = _code_points(joined)
            if len(codes):
                starts = pre_tokens(codes, (ends - sizes)[sizes > 0])
                ids, per = encoder.encode(joined, codes, starts)
                values.append(ids)
                sums = np.append(0, np.cumsum(per))
                counts.append(np.diff(sums[np.searchsorted(starts, np.append(0, ends))]))
            else:
                counts.append(sizes)
            texts.clear()

        held = 0
        for text in column:
            texts.append(text.as_py() or "")
            held += len(texts[-1])
            if held >= _BLOCK_CHARS:
                flush()
                held = 0
        flush()
        offsets = np.append(0, np.cumsum(np.concatenate(counts)))
        ids = np.concatenate(values) if values else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))

    return encode(text)


def decode_ids(ids: Column, path: str | None = None) -> Column:
    """The bytes that token ids stand for, concatenated; null has none."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        encoder, out = _encoder(rank_file(path)), []
        for row in column:
            mine = row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.zeros(0, np.int32)
            out.append(_gather(encoder.bytes, encoder.start[mine], encoder.size[mine]).tobytes())
        return pa.array(out, pa.binary())

    return decode(ids)


def _chunks(text: Column, size: int, overlap: int) -> Column:
    """The text from every ``size`` characters on, each ``overlap`` longer than that."""

    @F.arrow_udf("array<string>")
    def cut(column: pa.Array) -> pa.Array:
        texts = (row.as_py() for row in column)
        return pa.array([[t[a : a + size + overlap] for a in range(0, len(t), size)] for t in texts], pa.list_(pa.string()))

    return cut(text)


def _boundaries(chunk: Column, size: int, overlap: int) -> Column:
    """Where a chunk can be cut, in its first and last ``overlap`` characters.

    A place counts if it is a pre-token boundary whatever follows the chunk.
    Places after white space don't: how a run of it splits depends on the word
    behind, which would be in the next piece.
    """

    @F.arrow_udf("struct<head: array<int>, tail: array<int>>")
    def find(column: pa.Array) -> pa.Array:
        out = []
        for row in column:
            codes = _code_points(row.as_py())
            starts = pre_tokens(codes, np.zeros(1, np.int64))
            sure = starts[1:][starts[:-1] + 3 <= len(codes)]
            sure = sure[_classes()[codes[sure - 1]] != SPACE]
            out.append({"head": sure[sure < overlap].tolist(), "tail": (sure[sure >= size] - size).tolist()})
        return pa.array(out, pa.struct({"head": pa.list_(pa.int32()), "tail": pa.list_(pa.int32())}))

    return find(chunk)


def encode_texts(
    docs: DataFrame,
    text: str = "text",
    output: str = "token_ids",
    path: str | None = None,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add the token ids of each whole text, long ones encoded in parallel pieces.

    ``path`` names the rank file on every executor.  If two chunks share no
    boundary in their overlap, as within one endless word, the text is encoded
    in one piece.
    """
    docs = docs.drop(output) if output != text else docs
    is_long = F.coalesce(F.length(text) > chunk_chars, F.lit(False))
    short = docs.filter(~is_long).withColumn(output, encode_pieces(F.col(text), path))

    row, part = "__row", "__part"
    # Stored, so that all readers see the same numbers.
    long = stored(docs.filter(is_long).select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias(row)))
    chunks = long.select(
        row,
        F.posexplode(_chunks(F.col(f"doc.`{text}`"), chunk_chars, overlap_chars)).alias(part, "chunk"),
    ).repartition(row, part)
    in_text = Window.partitionBy(row).orderBy(part)
    found = chunks.withColumn("found", _boundaries(F.col("chunk"), chunk_chars, overlap_chars))
    stitched = (
        found.withColumn("next", F.lead("found.head").over(in_text))
        .withColumn("cut", F.array_min(F.array_intersect("found.tail", "next")))
        .withColumn("whole", F.max(F.col("next").isNotNull() & F.col("cut").isNull()).over(Window.partitionBy(row)))
        .withColumn("begin", F.coalesce(F.lag("cut").over(in_text), F.lit(0)))
        .withColumn("end", F.coalesce(F.col("cut") + chunk_chars, F.when(F.col("next").isNull(), F.length("chunk"))))
    )
    pieces = stitched.filter("not whole").select(
        row, part, F.expr("substring(chunk, begin + 1, end - begin)").alias("piece")
    )
    unbroken = (
        stitched.filter("whole")
        .groupBy(row)
        .agg(F.array_sort(F.collect_list(F.struct(part, F.substring("chunk", 1, chunk_chars).alias("piece")))).alias("all"))
        .select(row, F.lit(0).alias(part), F.array_join("all.piece", "").alias("piece"))
    )
    encoded = (
        pieces.unionByName(unbroken)
        .select(row, part, encode_pieces(F.col("piece"), path).alias("ids"))
        .groupBy(row)
        .agg(F.array_sort(F.collect_list(F.struct(part, "ids"))).alias("all"))
        .select(row, F.flatten("all.ids").alias(output))
    )
    joined = long.join(encoded, row).select("doc.*", output)
    return short.unionByName(joined)
