"""Cuts equal those found by listing all units, and every output gives its text back."""

import hashlib
import random
import re

import numpy as np

from creatorlens.llm.fill_in_middle import BLOCK, BlockTree, fill_in_middle, restore


def rearranged(key, text):
    """Form, lengths and output by splitting the whole text into its units."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_cut_of_a_text_over_many_blocks():
    rng = random.Random(2)
    text = "".join(rng.choice(["ab", "é", " ", "漢", "🙂", "Z", "x" * 5000, "\n"]) for _ in range(2400))
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    tree = BlockTree(np.frombuffer(text.encode(), np.uint8))
    assert tree.size > 256 and (tree.units, tree.points) == (len(units), len(text))
    at = 0
    for k, unit in enumerate(units):
        assert tree.cut(k) == at
        at += len(unit)
    assert tree.cut(len(units)) == len(text)


def test_blocks_without_a_beginning():
    tree = BlockTree(np.frombuffer(b"." + b"a" * (3 * BLOCK) + b"!b", np.uint8))
    assert [tree.cut(k) for k in range(5)] == [0, 1, 3 * BLOCK + 1, 3 * BLOCK + 2, 3 * BLOCK + 3]


def test_outputs_equal_plain_rearrangement_and_restore(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["word", " ", "é", "<", "S>", "P", "\\", "🙂", "9", "."]) for _ in range(rng.randrange(60))) for _ in range(300)]
    # Made up texts that hold a mark, almost hold one, are missing, empty or very long.
    texts += ["a <M> b", "<P", "<P<S", None, "", "x", "é" * 70_000, "word " * 50_000]
    rows = [(k, t, "kept", "old") for k, t in enumerate(texts)] + [(None, "no key", "kept", "old"), (3, "same key", "kept", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, extra string, output string")
    found = fill_in_middle(docs)
    assert found.columns == ["doc_id", "text", "extra", "n", "form", "prefix_chars", "middle_chars", "output"]
    got = found.select("*", restore(found.output, found.form).alias("back")).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == rearranged(r.doc_id, r.text)
        assert r.back == (r.text or "")


def test_empty_table(documents):
    assert fill_in_middle(documents([])).collect() == []
