"""Prepares a corpus for training: quality, duplicates, repeated passages,
benchmark leaks, token ids.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before has kept and the warehouse folder, and works on all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow import catalog
from tableflow.llm.chunked_bpe import encode_documents
from tableflow.llm.jobs import tokenizer_json
from tableflow.llm.near_duplicates import near_duplicates
from tableflow.llm.quality import judge_measures, text_measures
from tableflow.llm.repeated_text import remove_repeats
from tableflow.llm.storage import materialize
from tableflow.llm.template_leaks import find_leaks

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_bad_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely of good quality than not."""
    measures = materialize(text_measures(docs.select("doc_id", "text")).drop("text"), "text-measures")
    bad = materialize(judge_measures(measures).where("not good").select("doc_id"), "bad-documents")
    return docs.join(bad, "doc_id", "left_anti").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest
    id."""
    others = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds.  A character
    of which a passage takes some bytes goes as a whole; a document of which
    nothing is left is dropped."""
    cut = remove_repeats(docs).withColumn("left", F.try_validate_utf8(F.col("kept_bytes").cast("string")))
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.coalesce("left", F.make_valid_utf8(F.col("kept_bytes").cast("string"))))
    cut = cut.withColumn("text", F.when(F.col("n_removed") > 0, F.translate(text, "�", "")).otherwise(text))
    cut = cut.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.char_length("text"))).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, catalog.table(spark, sf_dir, "benchmark"))
    leaks = materialize(leaks.select("doc_id").distinct(), "leaking-documents")
    return docs.join(leaks, "doc_id", "left_anti").select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids."""
    return encode_documents(docs.select("doc_id", "text"), tokenizer_json()).select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("quality rules", drop_bad_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to what the one before
    has written."""
    docs = catalog.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
