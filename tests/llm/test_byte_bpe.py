import os
import random

import pytest

from creatorlens.llm import byte_bpe
from creatorlens.llm.byte_bpe import decode_ids, encode_texts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
# Pieces around which the split pattern behaves differently.
PARTS = ["a", "b", "é", "s", "'", "'s", "'re", "'ll", "'t", " ", "  ", "\n", "\t", "1", "２", "!", "\xa0", "中", "😀", "\x85", "²"]
ODD = [None, "", " ", "  a", "a\n\n", "\n\nb", "it's", "x''s", "a" * 5000]


def reference(text):
    return byte_bpe._encoder(byte_bpe.rank_file(None)).bpe.encode_ordinary(text or "")


@pytest.mark.parametrize("size", [{}, {"chunk_chars": 40, "overlap_chars": 20}])
def test_ids_are_those_of_the_whole_text(documents, size):
    random.seed(3)
    texts = ODD + ["".join(random.choices(PARTS, k=random.randint(0, 200))) for _ in range(500)]
    found = encode_texts(documents(texts), **size)
    assert found.columns == ["doc_id", "text", "kept", "token_ids"]
    assert {r.doc_id: r.token_ids for r in found.collect()} == {k: reference(t) for k, t in enumerate(texts)}


def test_decoding_gives_the_text_back(documents):
    texts = [*ODD, "ende 😀"]
    found = encode_texts(documents(texts)).select("doc_id", decode_ids("token_ids").alias("back")).collect()
    assert {r.doc_id: bytes(r.back) for r in found} == {k: (t or "").encode() for k, t in enumerate(texts)}


def test_empty_table_and_replaced_column(documents):
    assert encode_texts(documents([])).count() == 0
    assert encode_texts(documents(["a"]), output="kept").columns == ["doc_id", "text", "kept"]


def alternating(n):
    """Two unlike words of 2**n letters for which sums of powers agree."""
    one, two = "a", "b"
    for _ in range(n):
        one, two = one + two, two + one
    return one, two


def test_unlike_long_words_keep_their_own_ids(documents):
    one, two = alternating(10)
    found = encode_texts(documents([one, two, f"{one} {two}"])).orderBy("doc_id").collect()
    assert [r.token_ids for r in found] == [reference(one), reference(two), reference(f"{one} {two}")]
    assert found[0].token_ids != found[1].token_ids


def test_long_run_of_spaces(documents):
    text = "a" + " " * 1_200_000 + "b"
    found = encode_texts(documents([text])).select(decode_ids("token_ids").alias("back")).first()
    assert bytes(found.back) == text.encode()


def test_repeated_keys_stay_separate_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "c"), (None, "a b"), (None, "x " * 60)], "doc_id long, text string")
    found = encode_texts(docs, chunk_chars=40, overlap_chars=20).collect()
    assert sorted((r.text, r.token_ids) for r in found) == sorted((r.text, reference(r.text)) for r in docs.collect())
