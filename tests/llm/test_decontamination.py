import random
import re

from creatorlens.llm.decontamination import benchmark_matches, contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(texts, items, width):
    out = {}
    windows = [(name, w[k : k + width]) for name, t in items for w in [_words(t)] for k in range(max(1, len(w) - width + 1)) if w]
    for doc, text in enumerate(texts):
        words, hit, names = _words(text), set(), set()
        for name, window in windows:
            for k in range(len(words) - len(window) + 1):
                if words[k : k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    names.add(name)
        out[doc] = (len(words), len(hit), sorted(names))
    return out


def test_hits_match_brute_force(spark, documents):
    random.seed(7)
    make = lambda n: " ".join(random.choices("a b C d é 1".split(), k=n))
    items = [(str(k), make(random.choice([0, 1, 2, 4, 5, 9]))) for k in range(12)] + [("null", None), ("3", "same id"), ("99", "!!")]
    texts = [None, "", "?", "same, ID"] + [make(random.randint(0, 40)) for _ in range(80)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = contamination(benchmark_matches(documents(texts), benchmark, window_words=5)).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected(texts, items, 5)


def test_longest_match_and_its_place(spark, documents):
    passage = " ".join(f"w{k}" for k in range(30))
    benchmark = spark.createDataFrame([(7, passage)], "item_id long, text string")
    found = contamination(benchmark_matches(documents(["x y " + " ".join(passage.split()[3:25]) + " z", "clean"]), benchmark)).orderBy("doc_id").collect()
    assert [tuple(m) for m in found[0].matches] == [("7", 2, 3, 22)]
    assert [r.contaminated for r in found] == [True, False] and found[0].kept == "extra"


def test_empty_benchmark(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert contamination(benchmark_matches(documents(["a", None]), benchmark)).filter("contaminated").count() == 0


def test_unlike_long_words_do_not_match(spark, documents):
    one, two = "a", "b"
    for _ in range(10):
        one, two = one + two, two + one
    benchmark = spark.createDataFrame([(1, one)], "item_id long, text string")
    found = contamination(benchmark_matches(documents([one, two]), benchmark)).orderBy("doc_id").collect()
    assert [r.n_hit for r in found] == [1, 0]
