import random

import pytest
from pyspark.sql import functions as F

from creatorlens.llm import jaccard_join
from creatorlens.llm.jaccard_join import similar_documents


def expected(texts, width, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and 100 * len(one & sets[b]) >= percent * len(one | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group, strict=True))}


@pytest.mark.parametrize("seed,width,percent", [(0, 4, 85), (1, 5, 80)])
def test_components_match_brute_force(documents, seed, width, percent):
    random.seed(seed)
    base = [random.choices("abcdefghijklmnopqrst", k=random.choice([1, 3, 5, 8, 20, 60, 200])) for _ in range(10)]
    texts = [None, "", " ", "A b", "a B"]
    for _ in range(250):
        words = random.choice(base) + (random.choice(base) if random.random() < 0.3 else [])
        for _ in range(random.randint(0, 1 + len(words) // 25)):
            words[random.randrange(len(words))] = f"new{random.randint(0, 9)}"
        texts.append(" ".join(words))
    found = similar_documents(documents(texts), width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(texts, width, percent)


def test_empty_table(documents):
    assert similar_documents(documents([])).count() == 0


def test_common_passages_alone_bring_no_comparison(spark):
    # Ten pairs of sets; all twenty share the last third of their shingles.
    rows = []
    for k in range(20):
        own = [1000 * (k // 2) + x for x in range(60)] + [1000 * k + 500 + x for x in range(10)]
        rows.append((k, 100, k, own + [-x for x in range(1, 31)]))
    sets = spark.createDataFrame(rows, "set_id long, n_shingles long, group long, shingles array<long>")
    near = {r.set_id: r.near for r in jaccard_join._neighbourhoods(sets, 85).collect()}
    assert near == {k: k // 2 * 2 for k in range(20)}


def test_large_neighbourhoods_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP_SHINGLES", 400)
    random.seed(3)
    members = [sorted(random.sample(range(45), 40)) for _ in range(50)]
    rows = [(k, len(m), k, m) for k, m in enumerate(members)]
    sets = spark.createDataFrame(rows, "set_id long, n_shingles long, group long, shingles array<long>")
    links = {(r.a, r.b) for r in jaccard_join._across_groups(sets, 85).collect()}
    assert all(100 * len({*members[a]} & {*members[b]}) >= 85 * len({*members[a]} | {*members[b]}) for a, b in links)
    texts = [" ".join(map(str, m)) for m in members]
    group = list(range(50))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    assert {k: (40, g) for k, g in enumerate(group)} == expected(texts, 1, 85)


def test_shingles_of_a_text_are_found_once(documents):
    found = documents(["a b c", None]).select(jaccard_join._shingle_sets(F.col("text"), 2).alias("of"))
    tokens = found.select("of.set_id", F.explode("of.shingles").alias("token"))
    assert tokens.count() == 2
    assert tokens._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython") == 1
