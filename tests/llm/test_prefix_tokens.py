"""Prefix counts against the tokenizers library, prefix by prefix."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableflow.llm import prefix_tokens as prefixes

PARTS = ["a", "b", " ", "  ", "\n", "'", "'s", "'re", "é", "日本", "<|endoftext|>", "<|endof", "12", ".", "!!", "\x85", "😀", "The", " the", "ing"]


@pytest.fixture(scope="module")
def source():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_every_prefix_has_the_librarys_count(source):
    counter, library, rng = prefixes.PrefixCounter(source), Tokenizer.from_str(source), random.Random(3)
    for _ in range(1500):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12)))
        want = [len(library.encode(text[:i], add_special_tokens=False)) for i in range(len(text) + 1)]
        assert counter.counts(text).tolist() == want, text


def test_budgets_are_answered_from_the_counts(spark, source):
    long = "A very long text. " * 60_000
    rows = [(1, None, 7), (2, "", 7), (3, "One two three four.", 7), (3, "One two three four.", 7), (4, long, 7)]
    docs = spark.createDataFrame(rows, "id int, text string, prefix_tokens int")
    found = prefixes.count_prefixes(docs, source)
    assert found.columns == ["id", "text", "prefix_tokens"]
    last = F.element_at("prefix_tokens", -1)
    got = found.select(
        "id", last, prefixes.tokens_of_prefix(F.col("prefix_tokens"), 7), prefixes.longest_prefix(F.col("prefix_tokens"), 2)
    ).collect()
    n = len(Tokenizer.from_str(source).encode(long, add_special_tokens=False).ids)
    assert sorted(map(tuple, got)) == [(1, 0, 0, 0), (2, 0, 0, 0), (3, 5, 2, 7), (3, 5, 2, 7), (4, n, 3, 6)]
    assert prefixes.count_prefixes(docs.limit(0), source).count() == 0
