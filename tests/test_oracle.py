"""Every query with reference SQL returns the same rows as that SQL."""

import os
import re

import pytest

from creatorlens.plans import oracle, oracle_history, queries

from compare import duck_result, mismatches, spark_result

REFERENCE = oracle.ORACLE_SQL | oracle_history.HISTORY_SQL
NAMES = sorted(REFERENCE)
SCALES = tuple(os.environ.get("ORACLE_SCALES", "sf0.001 odd").split())


def is_ordered(sql: str) -> bool:
    """True when the statement as a whole, not one in parentheses, orders its rows."""
    while (outer := re.sub(r"\([^()]*\)", "", sql)) != sql:
        sql = outer
    return "ORDER BY" in sql


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    got = spark_result(getattr(queries, name)(spark, root))
    want = duck_result(root, REFERENCE[name])
    bad = mismatches(got, want, ordered=is_ordered(REFERENCE[name]))
    assert not bad, f"{name}: {bad}"


def test_reports_are_compared_in_order():
    assert is_ordered(REFERENCE["creator_scorecard"]) and is_ordered(REFERENCE["tier_analysis"])
    assert not is_ordered(REFERENCE["analytics_upsert"])


def test_comparison_sees_small_differences():
    rows = [(0.1,), (0.12345,)]
    assert not mismatches((["x"], rows), (["x"], [(0.1,), (0.12346,)]))
    assert mismatches((["x"], rows), (["x"], [(0.2,), (0.12345,)]))
    assert mismatches((["x"], [(1,), (2,)]), (["x"], [(2,), (1,)]), ordered=True)
