import hashlib
import random

from pyspark.sql import functions as F

from creatorlens.llm.secret_scan import find_candidates, fit_secret_filter, redacted, score_findings


def test_candidates_and_places(documents):
    # Made-up strings that look like keys.
    key = "ab12" * 6
    texts = [f"{key} é token = \"{key}X\" {key}Y", None, "", "nothing here", "letters" * 5, "x" * 100_000 + " " + key]
    found = find_candidates(documents(texts)).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.candidate) for r in found] == [(0, key), (0, key + "X"), (0, key + "Y"), (5, key)]
    for r in found:
        assert texts[r.doc_id][r.start :].startswith(r.candidate)
    assert found[1].before.endswith('token = "') and found[1].after.startswith('"')
    assert found[0].kept == "extra"


def test_candidates_of_any_form_after_credential_words_and_in_urls(documents):
    # Made-up credentials, each with the candidates that its text holds.
    key = "ab12" * 6
    expected = {
        'password = "Tr0ub4dor3"': ["Tr0ub4dor3"],
        "DB_PASSWORD=p@ss!w0rd.2024 next": ["p@ss!w0rd.2024"],
        "my_service_1_password=p@ss!word": ["p@ss!word"],
        '{"passphrase":"correct horse \\\\ staple","token":"abcdef"}': ["correct horse \\\\ staple", "abcdef"],
        "?token=abcd&pwd=efgh; x": ["abcd", "efgh"],
        "postgres://user:pw@host/db and redis://:p@ss@[::1]/": ["pw", "p@ss"],
        "secret_key: qwertyuiopasdfghjk": ["qwertyuiopasdfghjk"],
        "Authorization: Bearer abc.def": ["Bearer", "abc.def"],
        "<password>hunter</password>": ["hunter"],
        f"/hooks/{key}/token=abcd": [f"/hooks/{key}/", "abcd"],
        f"{key}pwd== next": [f"{key}pwd==", "next"],
        "see QwErTyUiOpAsDfGhJk": ["QwErTyUiOpAsDfGhJk"],
        "the password is not here: https://host:80/a": [],
        "token=" + "é😀" * 50_000: ["é😀" * 50_000],
    }
    found = find_candidates(documents(list(expected))).orderBy("doc_id", "start").collect()
    for k, (text, candidates) in enumerate(expected.items()):
        mine = [r for r in found if r.doc_id == k]
        assert [r.candidate for r in mine] == candidates
        assert all(text[r.start :].startswith(r.candidate) for r in mine)


def test_short_candidates_are_not_shown_whole(spark):
    # Made-up values.
    texts = spark.createDataFrame([("x",), ("abcdefgh",), ("k" * 20,)], "c string")
    assert [r[0] for r in texts.select(redacted(F.col("c"))).collect()] == ["*", "ab******", "kkkk" + "*" * 16]


def _made_up(n, seed):
    """Texts with one made-up credential or checksum each."""
    random.seed(seed)
    rows = []
    for k in range(n):
        digest, secret = hashlib.sha1(f"{seed} {k}".encode()).hexdigest(), random.random() < 0.5
        lead = random.choice(["token = ", "api_key: "] if secret else ["commit ", "sha1 "])
        rows.append((f"{random.choice(['see', 'the', 'new'])} {lead}{digest} end", secret))
    return rows


def test_forest_tells_secrets_from_checksums_it_has_not_seen(spark):
    findings = lambda seed: find_candidates(spark.createDataFrame(_made_up(300, seed), "text string, is_true boolean").withColumn("source", F.lit(None).cast("string")))
    model = fit_secret_filter(findings(1), label="is_true", trees=5, depth=4)
    scored = score_findings(findings(2), model)
    assert scored.filter("is_secret = is_true").count() >= 0.95 * 300
    assert score_findings(findings(2).limit(0), model).count() == 0
    assert "Python" not in scored._jdf.queryExecution().toString()
