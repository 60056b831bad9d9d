"""The corpus operators applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import (alignment, katz, language, licences, main_text, metric_tree, mixing, packing, quality, reputation,
                          secrets, shingle_join, whitening)
from tunestar.llm.common import stored, table, tokenizer_file

URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url.

    A page's path names the document taken from it; the quality and toxicity
    labels of those documents are the outcomes behind the hosts' reputation.
    """
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    labels = table(spark, data_dir, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
    named = F.expr("try_cast(regexp_extract(url, '://[^?#]*/([0-9]+)', 1) AS BIGINT)")
    outcomes = pages.select(reputation.url_host(F.col("url")).alias("host"), named.alias("doc_id")).join(labels, "doc_id")
    judged = reputation.judge_urls(pages, reputation.host_reputation(outcomes), URL_RULES)
    return judged.select("page_id", "verdict_on_url.*")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    judged = quality.judge(stored(quality.measure(docs).drop("text"), "quality-measures"))
    return judged.select("doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines",
                         "stats.n_repeat_words", "quality.base_failed", "quality.kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the training mix takes."""
    rows = mixing.sized(table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    rows = stored(rows.select("doc.doc_id", "source", "size", "slice"), "mix-sizes")  # the texts are read once
    return mixing.mixed(rows, mixing.mix_plan(rows)).select(
        "doc_id", "mixed.size", "mixed.source_size", "mixed.target",
                        (F.col("mixed.size") * F.col("mixed.repetitions")).alias("taken"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    found = licences.scan_licences(table(spark, data_dir, "documents").select("doc_id", "text"))
    starts = F.transform("licences.places", lambda p: p["first_word"].cast("long"))
    base = F.array_sort(F.array_distinct(F.transform("licences.places", lambda p: p["label"])))
    return found.select(
        "doc_id", "licences.n_words", F.size("licences.places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join("licences.labels", ",").alias("labels"), "licences.score")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and place of the secrets in every document."""
    found = table(spark, data_dir, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("spans"))
    shapes = ("assign", "access", "hex")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"].isin(*shapes))
    return found.select("doc_id", *[number(k) for k in shapes], F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of every piece."""
    pieces = packing.pack(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of every document: 3-word shingles, Jaccard similarity 0.9 or more."""
    return shingle_join.near_copies(table(spark, data_dir, "documents"), width=3, percent=90)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document by a model of four fifths of them; the last fifth is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = table(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("learned"))
    scored, train_tokens = katz.scores(docs)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.col("word_score").alias("base_score"), "score")


def whole_steps(x: Column, per_unit: int) -> Column:
    """``x`` in whole steps, rounded down; beyond 2**60 steps it counts as that many."""
    largest = F.lit(2.0 ** 60)
    return F.floor(F.greatest(F.least(per_unit * x.cast("double"), largest), -largest))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth embedding, in steps of 1/64."""
    rows = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    finite = rows.where(~F.exists("embedding", lambda x: F.isnan(x) | (F.abs(x) == float("inf"))))
    steps = finite.select("vec_id", F.transform("embedding", lambda x: whole_steps(x, 64)).alias("vector"))
    return metric_tree.top_k(steps, steps.where("vec_id % 20 = 0"), 20)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight principal axes of all of them, in steps of 1/1024, scaled to variance one."""
    rows = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    finite = rows.where(~F.exists("embedding", lambda x: F.isnan(x) | (F.abs(x) == float("inf"))))
    found = whitening.whiten(finite.select("vec_id", F.transform("embedding", lambda x: whole_steps(x, 1024)).alias("vector")))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS BIGINT)"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = pages.select("page_id", "url", main_text.main_text(F.col("html"), main_text.layout_trees(spark)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; the last fifth is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify(docs, language.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer meet in every document."""
    docs = table(spark, data_dir, "documents")
    rows = stored(alignment.linked(docs, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")), "linked-tokens")
    return alignment.link_report(rows, alignment.link_counts(rows))
