import random

import pytest

from creatorlens.llm.components import connected_components


@pytest.mark.parametrize("edges", [[], [(1, 1)], [(k, k + 1) for k in range(60)], [(9, 1), (9, 2), (8, 2), (1, 9)], None])
def test_components_match_brute_force(spark, edges):
    if edges is None:
        random.seed(8)
        edges = [(random.randint(0, 99), random.randint(0, 99)) for _ in range(60)]
    group = {n: n for e in edges for n in e}
    for a, b in edges:
        low, high = sorted((group[a], group[b]))
        group = {n: low if g == high else g for n, g in group.items()}
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in found) == sorted((n, g) for n, g in group.items() if n != g)
