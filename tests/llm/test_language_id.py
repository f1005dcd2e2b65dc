import random

from creatorlens.llm.language_id import fit_language_model, predict_language

# Made-up words in three invented languages.
WORDS = {"aa": "tion the ing and".split(), "bb": "ación los ñez que".split(), "cc": "über sch ung die".split()}


def _texts(n, seed):
    random.seed(seed)
    langs = random.choices(list(WORDS), k=n)
    return [" ".join("".join(random.choices(WORDS[x], k=2)) for _ in range(12)) for x in langs], langs


def test_held_out_texts_and_odd_ones(documents):
    model = fit_language_model(documents(*[_texts(300, 1)[0]], lang=_texts(300, 1)[1]), language="lang")
    assert model.languages == ["aa", "bb", "cc"]
    texts, langs = _texts(200, 2)
    odd = [None, "", "123 !?", "the " * 300_000]
    docs = documents(odd + texts)
    found = {r.doc_id: r.found for r in docs.select("doc_id", predict_language(docs["text"], model).alias("found")).collect()}
    assert [found[k].lang for k in range(4)] == ["und", "und", "und", "aa"]
    assert found[0].score == 0 and all(0 <= f.score <= 1 for f in found.values())
    right = sum(found[k + 4].lang == lang for k, lang in enumerate(langs))
    assert right / len(langs) > 0.98


def test_without_labels_nothing_is_known(documents):
    model = fit_language_model(documents(["abc", None], lang=[None, "aa"]))
    docs = documents(["abc"])
    assert docs.select(predict_language(docs["text"], model)).first()[0] == ("und", 0.0)
