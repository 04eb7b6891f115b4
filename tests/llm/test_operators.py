"""Each operator against a plain computation over a few rows. All texts and
pages here are made up for the tests."""

import os

import numpy as np
import pytest

from tableflow.llm.chunked_bpe import encode_documents
from tableflow.llm.near_duplicates import BLOCK_SHINGLES, _cells, _families, _features, min_hashes, near_duplicates
from tableflow.llm.preferences import format_preferences
from tableflow.llm.quality import judge_measures, text_measures
from tableflow.llm.repeated_text import _compared, _open_windows, _runs, remove_repeats
from tableflow.llm.sharding import Permutation, assign_shards
from tableflow.llm.template_leaks import find_leaks
from tableflow.llm.token_files import EliasFano, read_token_files, write_token_files
from tableflow.llm.url_rules import judge_urls
from tableflow.llm.words import WordEncoder

SCHEMA = "doc_id bigint, text string, start bigint, shard string"  # the last two clash with names of results
PASSAGE = " ".join(f"word{i}" for i in range(40))
TEXTS = [
    PASSAGE, PASSAGE + " and an end", "before it " + PASSAGE, None, "", " \n ", "é" * 120 + PASSAGE[:130], "ab" * 400,
    "THE Same words, 12 km!", "the same words, 12 km!", "x", "x",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 7, "own") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_permutation_is_one_to_one_and_reversible():
    for n in (1, 2, 5, 1000, 4097):
        order = Permutation(n, seed=3)
        places = order.place(np.arange(n))
        assert sorted(places.tolist()) == list(range(n))
        assert order.row(places).tolist() == list(range(n))


def test_shards_are_even_and_slots_have_no_gaps(docs):
    rows = assign_shards(docs.union(docs.limit(1)), 5, ["doc_id"]).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [2, 2, 3, 3, 3]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(docs.limit(0), 5, ["doc_id"]).count() == 0


def test_elias_fano_returns_every_value():
    for values in ([], [5], [0, 0, 0], [-9, -9, 4, 10**12], np.cumsum(np.arange(9000) % 97)):
        packed = EliasFano(EliasFano.pack(np.array(values, np.int64)))
        assert packed.values().tolist() == list(values)
        assert [packed.select(i) for i in range(0, len(values), 500)] == list(values)[::500]


def test_token_files_and_chunks_agree_with_the_library(spark, docs, tokenizer, scratch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    got = {r.doc_id: r for r in encode_documents(docs, tokenizer, decode=True).collect()}
    write_token_files(docs, scratch + "/ids", tokenizer, end_id=2)
    files = {r.key: r for r in read_token_files(spark, scratch + "/ids").collect()}
    start = 0
    for i, ids in enumerate(want):
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)
        assert (files[i].start, np.frombuffer(files[i].ids, "<u4").tolist()) == (start, [*ids, 2])
        start += len(ids) + 1


def test_frequent_words_are_learned_once(tokenizer, monkeypatch):
    learned = []
    learn = WordEncoder._learn
    monkeypatch.setattr(WordEncoder, "_learn", lambda self, words: (learned.extend(words), learn(self, words)))
    encoder = WordEncoder(tokenizer, max_words=50)
    for i in range(20):
        text = "often, seen 12km " + " ".join(f"rare{i}x{k}" for k in range(20))
        assert np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist() == encoder.tokenizer.encode(text).ids
    assert learned.count(b"often,") == learned.count(b"12km") == 1


def test_words_of_any_kind_are_encoded_as_the_library_does(tokenizer):
    # Made up for the test.
    parts = ["it's", "'LL", "''s", "x", "É", "é,", "«ß»", "½", "²3", "12", "...", "<|endoftext|>", "a<|b", "\x1f", "\u0301", "\u03a9", " ", "\n", "\xa0"]
    texts = ["", " ", *parts, *(a + b + c for a in parts for b in parts for c in parts)]
    encoder = WordEncoder(tokenizer, max_words=500)
    for at in range(0, len(texts), 100):
        some = texts[at : at + 100]
        want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in some]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([t.encode() for t in some])] == want
    assert encoder.encode([]) == []


@pytest.mark.parametrize("width", [100, 30])
def test_repeats_are_cut_to_the_byte(docs, width):
    seen, want = set(), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - width + 1):
            piece = data[at : at + width]
            gone[at : at + width] |= piece in seen
            seen.add(piece)
        want[i] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    assert {r.doc_id: bytes(r.kept_bytes) for r in remove_repeats(docs, width=width).collect()} == want


def test_filters_on_the_results_do_not_cut_the_texts_again(docs):
    kept = remove_repeats(docs).where("n_removed = 0 or octet_length(kept_bytes) > 5")
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_texts_that_share_a_short_line_do_not_meet_in_one_task(spark):
    line = "All rights reserved by the makers of this page, 1999 to 2024"
    draw = np.random.default_rng(4)
    texts = ["".join(map(chr, draw.integers(97, 123, 150))) for _ in range(600)]
    texts = [t[:75] + line + t[75:] for t in texts]
    rows = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string").selectExpr("id", "cast(text as binary) text", "0L at", "0L heart")
    runs = _compared(_runs(rows, 100, 24)).cache()
    assert runs.where("state = 2").groupBy("core").count().agg({"count": "max"}).first()[0] > 300
    windows = _open_windows(runs, rows, 100, 100)
    assert windows.count() == runs.where("state = 2").selectExpr("sum(stop - start)").first()[0]
    assert windows.groupBy("core").count().agg({"count": "max"}).first()[0] == 1
    assert remove_repeats(rows, "id").where("n_removed > 0").count() == 0


def test_near_duplicates_link_through_each_other(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got[1] == (39, 0) and got[2] == (38, 0) and got[9] == (1, 8) and got[11] == (1, 10)
    assert got[3] == (0, 3) and got[4] == (0, 4) and got[5] == (0, 5)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_agree_with_a_comparison_of_all_pairs(spark):
    """Short texts at and around the limit, and a group of copies with few to many changes."""
    draw = np.random.default_rng(11)
    texts = []
    for i in range(150):
        words = [f"t{i}w{k}" for k in range(39)]
        texts.append(" ".join(words))
        words[int(draw.integers(4, 35))] = "changed"  # 30 of 40 shingles stay
        texts.append(" ".join(words))
    for i in range(300):
        words = [f"base{k}" for k in range(120)]
        for k in draw.choice(120, int(draw.integers(0, 12)), replace=False):
            words[k] = f"copy{i}x{k}"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[k : k + 5]) for k in range(len(words) - 4)})
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if component[a] != component[b] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(rows).collect()}
    assert len(set(component[300:])) > 10
    assert [got[i] for i in range(len(texts))] == component


def test_copies_just_below_the_limit_are_not_paired_one_by_one(spark):
    """Any two of these 300 texts share 96 of 136 shingles."""
    n, rows = 300, []
    for i in range(n):
        words = [f"copy{i}x{k}" if k in (20, 40, 60, 80) else f"base{k}" for k in range(120)]
        rows.append((i, " ".join(words).encode()))
    docs = spark.createDataFrame(rows, "id bigint, text binary")
    features = _features(docs).cache()
    members = features.selectExpr("explode(bands) band", "id", "id component")
    near = _families(members, features.select("id", "sketch", "n_shingles"), 75).cache()
    assert near.select("id").distinct().count() == n
    assert near.count() < n * (n - 1) / 2 / 4
    family = near.selectExpr("0L family", "id", "component", "100L weight").distinct()
    assert _cells(family, "family", BLOCK_SHINGLES).count() <= 2 * n
    assert near_duplicates(docs, "id").where("id != component_id").count() == 0


def test_short_texts_at_the_limit_share_a_band():
    draw, missed = np.random.default_rng(8), 0
    for _ in range(20_000):
        shingles = draw.integers(0, 2**64, 16, dtype=np.uint64)  # 12 of 16 are in both sets
        missed += not (min_hashes(shingles[:14]) == min_hashes(np.delete(shingles, [0, 1]))).all(axis=1).any()
    assert missed <= 4


def test_quality_votes_reject_shouting_and_keep_prose(spark):
    prose = [(i, " ".join(f"plain{i}x{k} words" for k in range(30))) for i in range(40)]
    bad = [(100 + i, "BUY!! " * 40) for i in range(4)]
    rows = spark.createDataFrame([*prose, *bad, (200, None)], "doc_id bigint, text string")
    judged = {r.doc_id: r for r in judge_measures(text_measures(rows)).collect()}
    assert all(judged[i].good for i, _ in prose) and not any(judged[i].good for i, _ in bad)
    assert judged[200].n_words == 0 and judged[100].n_repeat_words == 40 and judged[100].n_doubled == 39


def test_leaks_are_found_with_other_numbers_but_not_with_mixed_ones(spark):
    item = "If Anna buys 12 apples and sells all 12 apples to Bert then she has no apples left"
    other = item.replace("12", "35")
    mixed = item.replace("sells all 12", "sells all 7").replace("buys 12", "buys 9")
    rows = [(0, "Start. " + item), (1, other), (2, "Nothing of the kind is written in this text here"), (3, None), (4, mixed)]
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id bigint, text string")
    found = find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), items, agreement=0.9).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 7), (1, 7)}


def test_leaks_are_found_beside_other_fillings_of_their_slots(spark):
    numbers = "Find the mean of the numbers 3, 5, 7, 9, 11, 13, 15 and 17 and round it."
    problem = "A shop sells 12 pens in the morning and 30 pens at noon, so how many of the 12 and 30 pens are left?"
    variants = [problem.replace("12", str(n)).replace("30", str(n + 50)) for n in range(60, 64)]
    longer = numbers.replace("and round", "and then, if you like, round")
    rows = [
        (0, numbers), (1, " ".join([problem, *variants])), (2, " ".join([*variants, problem])), (3, "1, 2, 3, 4, 5, 6, 7, 8, 9, 10 " * 9),
        (4, longer + " " + numbers.replace("1", "2")), (5, problem[:50] + " " + "something else " * 80 + problem[50:]),
    ]
    items = spark.createDataFrame([(7, numbers), (8, problem)], "item_id bigint, text string")
    found = find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 7), (1, 8), (2, 8), (4, 7), (5, 8)]
    assert all(r.slot_agreement == 1 for r in found if r.doc_id < 3)


def test_shared_turns_become_the_prompt(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (2, 0, "user", None)], schema)
    rejected = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "No"), (3, 0, "user", "?")], schema)
    (row,) = format_preferences(chosen, rejected).collect()
    assert (row.conv_id, row.n_shared_turns, row.prompt) == (1, 1, "<|user|>\nHi\n")
    (span,) = row.chosen_mask
    assert row.chosen[span.start : span.start + span.length] == "Hello"
    same = format_preferences(chosen, chosen).where("conv_id = 1").first()
    assert same.n_shared_turns == 2 and same.chosen == "" and same.chosen_mask == []


def test_blocks_reach_aliases_unless_a_rule_allows(spark):
    urls = ["http://bad.com/x", "http://alias.net/", "http://ok.org/", "http://free.net/", None, "no scheme"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    links = spark.createDataFrame([(urls[1], "http://mid.net/"), ("http://mid.net/", urls[0]), (urls[2], urls[0]), (None, urls[3])], "src string, dst string")
    judged = judge_urls(pages, links, [("block", "bad.com", "/"), ("allow", "org", "/")])
    assert [r.verdict for r in judged.orderBy("page_id").collect()] == ["block", "block", "allow", "allow", "allow", "allow"]


def test_only_own_tables_are_discarded(spark, tmp_path):
    from tableflow.llm.storage import discard, materialize

    own = materialize(spark.range(5), "some")
    spark.range(5).write.parquet(str(tmp_path / "other"))
    other = spark.read.parquet(str(tmp_path / "other"))
    folder = own.inputFiles()[0].rpartition("/")[0].removeprefix("file://")
    discard(own, other)
    assert not os.path.exists(folder) and other.count() == 5
