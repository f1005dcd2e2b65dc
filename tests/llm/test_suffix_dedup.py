import random
from collections import Counter

import pytest

from creatorlens.llm import suffix_dedup
from creatorlens.llm.suffix_dedup import remove_repeats


def expected(texts, window=200):
    data = [(t or "").encode() for t in texts]
    strings = Counter(d[k : k + window] for d in data for k in range(len(d) - window + 1))
    out = {}
    for key, d in enumerate(data):
        gone = bytearray(len(d))
        for k in range(len(d) - window + 1):
            if strings[d[k : k + window]] > 1:
                gone[k : k + window] = b"\1" * window
        runs = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(d)))
        out[key] = (len(d), runs, bytes(b for b, g in zip(d, gone, strict=True) if not g))
    return out


def check(documents, texts):
    found = remove_repeats(documents(texts)).collect()
    assert {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in found} == expected(texts)


@pytest.mark.parametrize("crowded", [1, 5, suffix_dedup.CROWDED])
@pytest.mark.parametrize("broadcast", [0, suffix_dedup.BROADCAST_ITEMS])
def test_removed_bytes_match_brute_force(documents, monkeypatch, broadcast, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    monkeypatch.setattr(suffix_dedup, "BROADCAST_ITEMS", broadcast)
    random.seed(4)
    base = ["".join(random.choices("abé \0z", k=n)) for n in (150, 200, 230, 700)] + ["a" * 900, "ab" * 300]
    texts = [None, "", "short"]
    for _ in range(80):
        parts = [random.choice([random.choice(base), random.choice(base)[random.randint(0, 60) :], "".join(random.choices("xy", k=40))]) for _ in range(random.randint(0, 4))]
        texts.append("".join(parts))
    check(documents, texts)


def test_long_texts_are_read_in_overlapping_parts(documents):
    random.seed(6)
    passage = "".join(random.choices("abcdef ", k=450))
    long = "".join(random.choices("abcdef ", k=suffix_dedup.BLOCK_BYTES - 300)) + passage + "".join(random.choices("abcdef ", k=900))
    found = {r.doc_id: r for r in remove_repeats(documents([long, "x" + passage + "y", "z"])).collect()}
    assert bytes(found[1].kept) == b"xy" and [tuple(s) for s in found[0].removed] == [(suffix_dedup.BLOCK_BYTES - 300, suffix_dedup.BLOCK_BYTES + 150)]
    assert remove_repeats(documents([])).count() == 0


def test_no_task_compares_all_surroundings_of_a_common_line(documents, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWDED", 20)
    compared = []
    monkeypatch.setattr(suffix_dedup, "_counted", lambda around, window, count=suffix_dedup._counted: compared.append(around.count()) or count(around, window))
    random.seed(8)
    make = lambda n: "".join(random.choices("abcdef ", k=n))
    line = make(210)
    check(documents, [make(200) + line + make(200) for _ in range(40)])
    assert compared and compared[0] >= 40
