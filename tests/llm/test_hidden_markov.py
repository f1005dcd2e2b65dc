import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from creatorlens.llm import hidden_markov
from creatorlens.llm.hidden_markov import MarkovModel, _Sequences, score_texts


def _model(states, classes, seed=0):
    rng = np.random.default_rng(seed)
    share = lambda *shape: rng.dirichlet(np.ones(shape[-1]), shape[:-1])
    return MarkovModel(share(states), share(states, states), share(states, classes).T)


def test_forward_recursion_sums_all_paths():
    model, texts = _model(3, 5), [[0], [1, 4, 2], [3, 3, 0, 1, 2], [2, 2]]
    found = _Sequences([np.array(t, np.uint16).tobytes() for t in texts]).forward(model)
    for text, likelihood in zip(texts, found, strict=True):
        total = 0.0
        for path in product(range(3), repeat=len(text)):
            p = model.start[path[0]] * model.emit[text[0], path[0]]
            for a, b, c in zip(path, path[1:], text[1:], strict=False):
                p *= model.step[a, b] * model.emit[c, b]
            total += p
        assert likelihood == pytest.approx(math.log10(total))


def test_expected_counts_improve_the_likelihood():
    rng = np.random.default_rng(1)
    texts = [np.repeat(rng.integers(0, 2, 20), 5).astype(np.uint16).tobytes() for _ in range(30)]
    model, before = _model(2, 2, 3), -np.inf
    for _ in range(6):
        now = _Sequences(texts).forward(model).sum()
        assert now >= before - 1e-9
        before = now
        start, step, emit = _Sequences(texts).expected(model)
        assert start.sum() == pytest.approx(30) and emit.sum() == pytest.approx(3000) and step.sum() == pytest.approx(2970)
        model = MarkovModel(start / start.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


@pytest.mark.parametrize("head", [4, 1 << 10])
def test_counts_and_held_out_texts(spark, monkeypatch, head):
    monkeypatch.setattr(hidden_markov, "HEAD_WORDS", head)
    monkeypatch.setattr(hidden_markov, "OWN_CLASSES", head // 2)
    random.seed(2)
    words = [[f"{x}{k}" for k in range(20)] for x in "AB"]
    rows = [(k, " ".join(random.choices(words[k % 2], k=random.randint(1, 60))), k % 7 == 2) for k in range(300)]
    rows += [(1000, None, False), (1001, "", True), (1002, "unseen é words", None), (1002, "x " * 30_000, True)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), states=2).collect()
    tokens = [(k, [*(t or "").lower().split(), None], h) for k, t, h in rows]
    seen = Counter(w for _, t, h in tokens if not h for w in t)
    total, distinct = sum(seen.values()), len(seen)
    want = sorted((k, len(t), sum(w in seen for w in t), round(sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in t), 6)) for k, t, _ in tokens)
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == want
    assert {r.train_tokens for r in found} == {total}
    held = [r for r in found if r.held_out and r.doc_id < 1000]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_without_training_texts(spark):
    found = score_texts(spark.createDataFrame([(1, "a b", True)], "doc_id long, text string, held_out boolean")).first()
    assert (found.n_tokens, found.n_known, found.train_tokens, found.base_score) == (3, 0, 0, 0) and found.score <= 0
