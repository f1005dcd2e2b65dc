import hashlib
import random

from creatorlens.llm.exact_dedup import exact_duplicates

ODD = [None, "", "", " ", "a", "A", "a", "é", "é", "x" * 100_000, "x" * 100_000, "\0", "line\nline"]


def expected(rows, keep):
    groups = {}
    for key, text in rows:
        groups.setdefault(text or "", []).append(key)
    return {
        key: (keep(groups[text or ""]), len(groups[text or ""]), hashlib.sha256((text or "").encode()).hexdigest())
        for key, text in rows
    }


def test_groups_match_brute_force(documents):
    random.seed(1)
    texts = ODD + random.choices(["the same", "also the same", "the sama", "z"], k=400)
    for keep, pick in (("smallest", min), ("largest", max)):
        found = exact_duplicates(documents(texts), keep=keep).collect()
        want = expected(list(enumerate(texts)), pick)
        assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in found} == want
        assert {r.doc_id for r in found if r.kept} == {k[0] for k in want.values()}


def test_a_run_over_many_partitions_is_one_group(spark, documents):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = exact_duplicates(documents(["copy"] * 500 + ["other"]), keep="largest").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [(r.doc_id, r.group_size) for r in found if r.kept and r.group_size > 1] == [(499, 500)]
    assert {r.keep_id for r in found} == {499, 500}


def test_repeated_rows_keep_one_and_null_keys_are_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, "b")]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 5 and sum(r.kept for r in found) == 2


def test_empty_table_and_normalised_text(spark, documents):
    assert exact_duplicates(documents([])).count() == 0
    from pyspark.sql import functions as F

    assert {r.group_size for r in exact_duplicates(documents(["A", "a"]), normalise=F.lower).collect()} == {2}
