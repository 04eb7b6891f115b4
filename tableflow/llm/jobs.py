"""The operators of this package over the tables of a warehouse folder.

Each job takes the session and the folder, reads whole tables and returns one
row per document or page.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow import catalog
from tableflow.llm.chunked_bpe import encode_documents
from tableflow.llm.near_duplicates import near_duplicates
from tableflow.llm.prefix_tokens import count_prefixes
from tableflow.llm.quality import judge_measures, text_measures
from tableflow.llm.repeated_text import remove_repeats
from tableflow.llm.sharding import assign_shards
from tableflow.llm.storage import materialize
from tableflow.llm.template_leaks import find_leaks
from tableflow.llm.token_files import read_token_files, write_token_files
from tableflow.llm.vector_codes import compress_vectors
from tableflow.workspace import run_folder


def tokenizer_json(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The tokenizer's file from ``folder``, or from the one that the
    environment variable ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts over each document's text, whether it fails the basic limits,
    and whether it is kept: those that pass them need a probability of good
    quality of one half."""
    docs = catalog.table(spark, sf_dir, "documents").select("doc_id", "text")
    judged = judge_measures(materialize(text_measures(docs).drop("text"), "text-measures"))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "p_good",
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents shuffled into eight shards whose row counts differ by one
    at most."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = catalog.table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = assign_shards(docs, 8, ["doc_id", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the strings of 100 bytes that
    occur earlier."""
    docs = catalog.table(spark, sf_dir, "documents").select("doc_id", "text")
    kept = F.sha2("kept_bytes", 256).alias("kept_sha256")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", kept)


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to files, each with id 2 at its end,
    and tell from the files where each document lies."""
    path = run_folder(spark, "token-files")
    write_token_files(catalog.table(spark, sf_dir, "documents"), path, tokenizer_json(), end_id=2)
    return read_token_files(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, of which the one with the smallest
    id is kept."""
    found = near_duplicates(catalog.table(spark, sf_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode
    to."""
    docs = catalog.table(spark, sf_dir, "documents").select("doc_id", "text")
    coded = encode_documents(docs, tokenizer_json(), decode=True).drop("text")
    return coded.select(
        "doc_id", "n_tokens", F.sha2("decimal_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 1024) -> DataFrame:
    """The tokens of every document's text, and whether they are over
    ``limit``."""
    docs = catalog.table(spark, sf_dir, "documents").select("doc_id", "text")
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    counted = count_prefixes(docs, tokenizer_json("byte_bpe_50k.json"))
    n_tokens = F.element_at("prefix_tokens", -1).cast("bigint")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding as four bytes, with the squared distance to what they
    stand for, its sum over the label, and a digest of the codebooks."""
    vectors = catalog.table(spark, sf_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, books = compress_vectors(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    # A hash as a second key makes the join shuffle both sides anew, so that
    # Spark can split a label that very many rows have.
    again = F.hash("label").alias("h")
    coded = materialize(coded.select("vec_id", "label", again, code.alias("code"), F.col("code_error").alias("error")), "vector-codes")
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).select(F.col("label").alias("l"), F.hash("label").alias("k"), "label_error")
    joined = coded.join(totals, F.expr("label <=> l and h = k"))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that contain benchmark items, word for word or with other
    numbers, names and units."""
    return find_leaks(catalog.table(spark, sf_dir, "documents"), catalog.table(spark, sf_dir, "benchmark"))
