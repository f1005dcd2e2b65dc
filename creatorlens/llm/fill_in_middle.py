"""Documents rearranged so that a model learns to fill in their middle.

A text is cut at two places that are drawn from its key, between units: runs of
ASCII letters and all other single characters.  To find a cut without walking
through the text, a Fenwick tree over its blocks holds how many units and code
points begin in each.  Descending the tree by halves leads to the block of the
cut, and only this block is searched for the place itself.

The parts are marked and written as prefix, suffix, middle (``psm``) or suffix,
prefix, middle (``spm``).  Empty texts, texts that hold a mark and a drawn share of
the others stay ``plain``.  Rows with equal keys are drawn alike; a missing key
draws as an empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.arrow_text import byte_view

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 4096
#: Blocks whose counts are taken at once.
_AT_ONCE = 256
_LETTER = np.isin(np.arange(256), np.frombuffer(bytes(range(65, 91)) + bytes(range(97, 123)), np.uint8))
_BEGINS = (np.arange(256) & 0xC0) != 0x80


def _starts(data: np.ndarray, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether a unit, and whether a code point, begins at each byte from ``a`` to ``b``."""
    points = _BEGINS[data[a:b]]
    letters = _LETTER[data[max(a - 1, 0) : b]]
    after = letters[:-1] if a else np.append(False, letters[:-1])
    return points & ~(letters[-len(points) :] & after), points


class BlockTree:
    """A Fenwick tree over the blocks of a text: units and code points that begin in each."""

    def __init__(self, data: np.ndarray):
        self.data, self.size = data, -(-len(data) // BLOCK)
        counts = np.zeros((self.size + 1, 2), np.int64)
        for first in range(0, self.size, _AT_ONCE):
            a, b = first * BLOCK, min((first + _AT_ONCE) * BLOCK, len(data))
            edges = np.arange(0, b - a, BLOCK)
            for k, flags in enumerate(_starts(data, a, b)):
                counts[first + 1 : first + 1 + len(edges), k] = np.add.reduceat(flags, edges, dtype=np.int64)
        total = np.cumsum(counts, axis=0)
        node = np.arange(self.size + 1)
        self.tree = total - total[node & (node - 1)]
        self.units, self.points = total[-1].tolist()

    def cut(self, units: int) -> int:
        """Code points before the unit that ``units`` others precede, or in all of the text."""
        if units >= self.units:
            return self.points
        block, left, before = 0, units, 0
        step = 1 << self.size.bit_length()
        while step := step >> 1:
            if block + step <= self.size and self.tree[block + step, 0] <= left:
                block += step
                left -= int(self.tree[block, 0])
                before += int(self.tree[block, 1])
        begin, points = _starts(self.data, block * BLOCK, min((block + 1) * BLOCK, len(self.data)))
        return before + int(np.count_nonzero(points[: np.flatnonzero(begin)[left]]))


def find_cuts(text: Column, draws: list[Column]) -> Column:
    """Units of a text, and the code points before each of two drawn cuts, in order."""

    @F.arrow_udf("struct<n: long, first: long, second: long>")
    def find(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        data, offsets = byte_view(texts)
        out = np.zeros((3, len(texts)), np.int64)
        for k, (a, b, h1, h2) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), one.to_pylist(), two.to_pylist())):
            if a < b:
                tree = BlockTree(data[a:b])
                places = sorted((h1 % (tree.units + 1), h2 % (tree.units + 1)))
                out[:, k] = (tree.units, *map(tree.cut, places))
        return pa.StructArray.from_arrays([pa.array(x) for x in out], ["n", "first", "second"])

    return find(text, *draws)


def drawn_numbers(key: Column, seed: str, count: int = 4) -> list[Column]:
    """Numbers of 32 bits that follow from a key and a seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(count)]


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: str = "1",
    plain_percent: int = 10,
    spm_percent: int = 20,
) -> DataFrame:
    """Add ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to each row.

    Null texts read as empty.  Other columns pass through; one that has the name of
    an added column is replaced.
    """
    h1, h2, h3, h4 = drawn_numbers(F.col(key), seed)
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    plain = (whole == "") | marked | (h3 % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(h4 % 100 < spm_percent, "spm").otherwise("psm")
    rest = [c for c in docs.columns if c not in ("n", "form", "prefix_chars", "middle_chars", "output")]
    cut = docs.select(
        *[F.col(f"`{c}`") for c in rest], whole.alias("__text"), form.alias("form"), find_cuts(whole, [h1, h2]).alias("__at")
    )
    first, second = F.col("__at.first"), F.col("__at.second")
    prefix = F.concat(F.lit(PREFIX), F.substring("__text", F.lit(1), first.cast("int")))
    middle = F.concat(F.lit(MIDDLE), F.substring("__text", (first + 1).cast("int"), (second - first).cast("int")))
    suffix = F.concat(F.lit(SUFFIX), F.substring("__text", (second + 1).cast("int"), F.length("__text")))
    cutting = F.col("form") != "plain"
    return cut.select(
        *[F.col(f"`{c}`") for c in rest],
        F.col("__at.n").alias("n"),
        "form",
        F.when(cutting, first).alias("prefix_chars"),
        F.when(cutting, second - first).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("__text"))
        .alias("output"),
    )


def restore(output: Column, form: Column) -> Column:
    """The text that an output was made of; no part holds a mark, so each is found."""
    middle = F.substring_index(output, MIDDLE, -1)
    marked = F.substring_index(output, MIDDLE, 1)
    psm = F.concat(F.substring_index(F.substring(marked, 4, 1 << 30), SUFFIX, 1), middle, F.substring_index(marked, SUFFIX, -1))
    spm = F.concat(F.substring_index(marked, PREFIX, -1), middle, F.substring_index(F.substring(marked, 4, 1 << 30), PREFIX, 1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
