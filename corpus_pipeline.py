"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those it
keeps, with the columns of ``documents``; the last one returns sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import mixing, packing, quality, secrets, shingle_join
from tunestar.llm.common import free_name, stored, table, tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    judged = quality.judge(stored(quality.measure(docs), "pipeline-measures"))
    return judged.where(F.col(judged.columns[-1])["kept"]).select(*docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id.

    Repeated rows stay once.  Rows without a doc_id stay once for each text.
    """
    groups = stored(shingle_join.near_copies(docs, width=5, percent=80), "pipeline-copies")
    firsts = groups.where("doc_id = component_id").groupBy("doc_id").count()
    single = docs.join(firsts.where("count = 1").select("doc_id"), "doc_id", "left_semi")
    repeated = docs.join(firsts.where("count > 1").select("doc_id"), "doc_id", "left_semi").unionByName(docs.where("doc_id IS NULL"))
    return single.unionByName(repeated.dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    spans = free_name(docs, "secret_spans")
    found = docs.withColumn(spans, secrets.secret_spans(F.col("text")))
    clean = found.withColumn("text", secrets.redacted(F.col("text"), F.col(spans)))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    mixed = mixing.mix(docs)
    repetitions, time = F.col(mixed.columns[-1])["repetitions"], free_name(docs, "time")
    return mixed.where(repetitions > 0).select(*docs.columns, F.explode(F.sequence(F.lit(1), repetitions)).alias(time)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, one row for each piece of a document in them."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_of_copies),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``; each result is stored and read back."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
