"""Mined phrases equal those found by counting every phrase."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from creatorlens.llm.collocations import _added_up, collocations


def brute(docs, least, top, longest=4):
    """Counts every phrase of every text in memory."""
    counts, totals = {}, Counter()
    for text, lang in docs:
        lowered = (text or "").encode().lower().decode()
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    counts.setdefault(lang or "und", Counter())[tuple(words[i : i + k])] += 1
    rows = []
    for lang, f in counts.items():
        found = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            inside = (q for q in candidates if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if any(100 * f[q] >= 80 * a for q in inside):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1):
            rows.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(rows)


def _texts(rng, n):
    words = ["The", "the", "new", "york", "los", "angeles", "é", "x" * 70, "a\0b", "Ünï", "of", "1"]
    fixed = ["new york city hall", "los angeles", "of the"]
    out = []
    for _ in range(n):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randrange(40))]
        out.append("".join(p + rng.choice(["  ", " ", "\t", ". ", "\n", "!"]) for p in parts))
    return out


@pytest.mark.parametrize("share", [0.0, 0.3, 1.0])
def test_phrases_equal_brute_force_whatever_the_sample(documents, share):
    rng = random.Random(4)
    texts = [*_texts(rng, 150), None, "", "..!", "new york city hall " * 3000]
    langs = [rng.choice(["en", "fr", None]) for _ in texts]
    docs = documents(texts, lang=langs).repartition(3)
    got = sorted(tuple(r) for r in collocations(docs, least=5, top=25, sample_share=share).collect())
    assert got == brute(list(zip(texts, langs)), 5, 25)


def test_shorter_phrases_only(documents):
    texts = _texts(random.Random(9), 80)
    got = sorted(tuple(r) for r in collocations(documents(texts, lang=["de"] * 80), least=4, longest=2, top=10).collect())
    assert got == brute([(t, "de") for t in texts], 4, 10, longest=2)


def test_tables_without_words(documents):
    for texts in ([], [None, "", " .,"]):
        assert collocations(documents(texts, lang=[None] * len(texts))).collect() == []


def test_a_task_counts_a_phrase_once_however_many_blocks_it_is_in():
    blocks = [np.array([[1, 2, 0, 0, 7], [3, 4, 5, 0, 9], [1, 2, 0, 0, 7]], np.uint64)] * 50
    [(rows, n)] = _added_up(iter(blocks), gathered=4)
    assert rows.tolist() == [[1, 2, 0, 0, 7], [3, 4, 5, 0, 9]] and n.tolist() == [100, 50]


def test_counts_are_handed_out_when_too_many_to_hold():
    blocks = np.arange(600, dtype=np.uint64).reshape(40, 3, 5)
    parts = list(_added_up(iter([*blocks, *blocks]), gathered=4))
    counts = Counter()
    for rows, n in parts:
        assert len(rows) <= 4 * 4
        for row, times in zip(rows.tolist(), n.tolist()):
            counts[tuple(row)] += times
    assert len(counts) == 120 and set(counts.values()) == {2}


def test_texts_are_read_once_for_all_counts_that_the_sample_proposed(documents, monkeypatch):
    docs, passes = documents(_texts(random.Random(6), 60), lang=["en"] * 60), []
    read = type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda *a, **b: passes.append(a[1].__qualname__) or read(*a, **b))
    assert collocations(docs, least=4, sample_share=1.0).count()
    # Words, the sample, and the phrases that it proposed.
    assert len(passes) == 3, passes
