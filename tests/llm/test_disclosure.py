"""Personal data equals plain pattern matching; revealing terms follow from counts."""

import random
import re
import time

from creatorlens.llm.disclosure import find_personal_data, find_values, sanitise

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def _luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def matched(text):
    """Values by the patterns as they are usually written."""
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = (
                True,
                kind == 1 and all(int(p) <= 255 for p in m[0].split(".")),
                14 <= len(digits) <= 19 and _luhn(digits or "1"),
                10 <= len(digits) <= 15,
            )[kind]
            if good:
                out.append((*m.span(), kind))
    return sorted(out)


def test_values_equal_the_patterns():
    rng = random.Random(8)
    # Made-up fragments: none belongs to a person.
    bits = ["a@b.c", "@", ".", "x_y", "+1", " ", "-", "(555)", "4111 1111 1111 1111", "10.0.0.1", "256", "0", "007", "é", "ab", "1", "--", "+", "b.c"]
    for _ in range(4000):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(1, 14)))
        assert find_values(text) == matched(text), text


def test_long_runs_take_linear_time():
    begin = time.time()
    for run in ("a" * 10**6, "1" * 10**6, "1." * 10**6, "@" * 10**6, "a@" * 10**6, "a.b@c" * 10**5, "+1 " * 10**6, "1 " * 10**6, "+1" + " " * 10**6):
        find_values(run)
    assert time.time() - begin < 30


def _corpus():
    """Made up: a nickname stands near one address in many letters, and alone in one."""
    rng = random.Random(3)
    words = [f"w{k}x" for k in range(4000)]

    def filler(n):
        return " ".join(rng.choice(words) for _ in range(n))

    letters = [f"{filler(6)} the Zorro77 writes from kim@mail.example {filler(6)}" for _ in range(8)]
    copies = [f"{filler(0)}always copied rarephrase bob@mail.example with this"] * 9
    half = [f"{filler(5)} aide lee@mail.example {filler(5)}" for _ in range(6)] + [f"aide {filler(8)}" for _ in range(2)]
    plain = [f"{filler(5)} the {filler(30)}" for _ in range(500)]
    return [*letters, *copies, *half, *plain, "Nobody but zorro77 knows", None, "", "the é aide"]


def test_terms_that_reveal_a_value_are_found_everywhere(documents):
    texts = _corpus()
    found = find_personal_data(documents(texts).repartition(4))
    got = {r.doc_id: r for r in found.select("*", sanitise(found.text, found.spans).alias("clean")).collect()}
    assert len(got) == len(texts)
    terms = {(texts[k][s.start : s.end].lower(), s.replacement) for k, r in got.items() for s in r.spans if s.kind == "term"}
    # Some also stand elsewhere and tell a little less; "the" is everywhere and tells nothing.
    assert terms == {("zorro77", "[email]"), ("writes", ""), ("from", ""), ("aide", "[email]")}
    assert got[len(texts) - 4].clean == "Nobody but [email] knows"
    assert got[len(texts) - 1].clean == "the é [email]"
    assert got[len(texts) - 3].clean is None and got[len(texts) - 3].spans == []
    for k, r in got.items():
        base = [(s.start, s.end, s.kind) for s in r.spans if s.kind != "term"]
        assert base == [(a, b, ("email", "ip", "card", "phone")[kind]) for a, b, kind in matched(texts[k] or "")]
        assert r.kept == "extra" and (r.spans or r.clean == r.text)


def test_repeated_keys_and_empty_tables(spark, documents):
    assert find_personal_data(documents([])).collect() == []
    # An invented card number, twice under one key and once without any.
    rows = [(1, "pay 4111 1111 1111 1111", "old"), (1, "pay 4111 1111 1111 1111", "old"), (None, "4111 1111 1111 1111", "old")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string"), keep=["doc_id"]).collect()
    assert sorted((r.doc_id or 0, len(r.spans)) for r in got) == [(0, 1), (1, 1), (1, 1)]
