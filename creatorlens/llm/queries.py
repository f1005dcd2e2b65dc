"""The operators applied to whole tables with production settings.

Each function takes the session and the folder that holds the tables, and
returns one row per document with digests of what its operator did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.llm.byte_bpe import decode_ids, encode_texts
from creatorlens.llm.collocations import collocations
from creatorlens.llm.decontamination import benchmark_matches, contamination
from creatorlens.llm.disclosure import KINDS, find_personal_data
from creatorlens.llm.exact_dedup import exact_duplicates
from creatorlens.llm.fill_in_middle import fill_in_middle, restore
from creatorlens.llm.hidden_markov import score_texts
from creatorlens.llm.html_text import extract_text
from creatorlens.llm.jaccard_join import similar_documents
from creatorlens.llm.language_id import fit_language_model, predict_language
from creatorlens.llm.storage import suit_texts
from creatorlens.llm.suffix_dedup import remove_repeats
from creatorlens.sources.tables import read_table


def _fold(key: str, folds: int) -> Column:
    """A row's fold by the checksum of its key written as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def _documents(spark: SparkSession, root: str) -> DataFrame:
    suit_texts(spark)
    return read_table(spark, root, "documents")


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is not learnt from."""
    docs = read_table(spark, root, "documents")
    held_out = _fold("doc_id", 4) == 2
    model = fit_language_model(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with identical texts; the newest of each stays."""
    return exact_duplicates(read_table(spark, root, "documents"), keep="largest")


def byte_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids, and of the text that they decode to."""
    docs = encode_texts(_documents(spark, root).select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("token_ids")), 256).alias("decoded_sha256"),
    )


def decontamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is in the benchmark, and which items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = contamination(benchmark_matches(docs, read_table(spark, root, "benchmark")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def html_text(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    pages = read_table(spark, root, "pages")
    return pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))


def language_model(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of every document; one in seven is not learnt from."""
    docs = read_table(spark, root, "documents")
    return score_texts(docs.select("doc_id", "text", (_fold("doc_id", 7) == 2).alias("held_out")))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that nearly repeat each other's four-word shingles."""
    return similar_documents(_documents(spark, root), width=4, percent=85)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 200-byte strings found elsewhere too."""
    found = remove_repeats(_documents(spark, root))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s.end - s.begin)
    return found.select(
        "doc_id",
        "n_bytes",
        length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words most belong together."""
    return collocations(_documents(spark, root))


def fill_in_middles(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged to fill in its middle, as digests of the output and of the text restored."""
    docs = fill_in_middle(_documents(spark, root).select("doc_id", "text"))
    return docs.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data or terms that would reveal some."""
    found = find_personal_data(_documents(spark, root), keep=["doc_id"])
    base = F.filter("spans", lambda s: s.kind.isin(*KINDS))

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select("doc_id", *map(of_kind, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
