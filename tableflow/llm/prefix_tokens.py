"""Token counts of every prefix of a text, for questions about budgets."""

from __future__ import annotations

import functools
import json
import unicodedata
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType
from tokenizers import Tokenizer

from tableflow.llm.chunked_bpe import slices

#: How byte-level tokenizers cut a text into pieces that are encoded alone.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_INNER_SPACE = regex.compile(r"\s{2,}(?=\S)")


def _settled(text: str) -> bool:
    """Whether all versions of Unicode agree on the kinds of the characters."""
    return text.isascii() or all(unicodedata.category(c) != "Cn" for c in set(text))


def _byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = iter(range(256, 512))
    return "".join(chr(b if b in shown else next(rest)) for b in range(256))


class PrefixCounter:
    """Counts the tokens of every prefix of a text in one pass.

    The last token of a prefix is the only vocabulary entry that ends there
    and can follow the last token of the shorter prefix before it: two tokens
    can follow each other if no merge across their border would come before
    the merges that make them.  So the counts of a piece grow from left to
    right, each from an earlier one, and no prefix is encoded.  Counts of
    pieces are kept, up to ``max_chars`` characters.

    Takes the file of a byte-level tokenizer with the usual split pattern and
    no normalizer; any other raises ``ValueError``.
    """

    def __init__(self, tokenizer_json: str, max_chars: int = 8_000_000):
        config = json.loads(tokenizer_json)
        model, cut, added = config["model"], config.get("pre_tokenizer") or {}, config.get("added_tokens") or []
        plain = model.get("type") == "BPE" and not any(
            model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
        )
        plain = plain and cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut["add_prefix_space"]
        if not plain or config.get("normalizer") or any(t[k] for t in added for k in ("lstrip", "rstrip", "single_word")):
            raise ValueError("only byte-level tokenizers with the usual split pattern can be counted by prefix")
        self.max_chars = max_chars
        self._library = Tokenizer.from_str(tokenizer_json).pre_tokenizer
        self._letters = {b: letter for b, letter in enumerate(_byte_letters())}
        self._special = regex.compile("|".join(map(regex.escape, sorted((t["content"] for t in added), key=len, reverse=True))) or r"(?!)")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        ids = model["vocab"]
        self._rank = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        halves = {ids[a + b]: (ids[a], ids[b]) for a, b in merges}
        if len(halves) < len(merges):
            raise ValueError("the tokenizer has several merges for one token")
        self._halves = halves
        self._fits: dict[tuple[int, int], bool] = {}
        self._ends: dict[int, list[tuple[int, float]]] = {}
        self._starts: dict[int, list[tuple[int, float]]] = {}
        self._tokens = ahocorasick.Automaton()
        for token, i in ids.items():
            if len(token) == 1 or i in halves and self._follows(*halves[i], whole=False):
                self._tokens.add_word(token, (i, len(token)))
        self._tokens.make_automaton()
        self._fits.clear()
        self._known: dict[str, bytes] = {}
        self._held = 0

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one edge of ``token`` while it is merged,
        each with the rank of the merge that ends it."""
        known = (self._starts, self._ends)[side]
        if token not in known:
            inner, until, found = token, float("inf"), []
            while True:
                found.append((inner, until))
                if inner not in self._halves:
                    break
                until = self._rank[self._halves[inner]]
                inner = self._halves[inner][side]
            known[token] = found
        return known[token]

    def _follows(self, a: int, b: int, whole: bool = True) -> bool:
        """Whether ``a`` and ``b`` stay side by side; without ``whole``, apart
        from a merge of the two themselves."""
        for left, left_until in self._edge(a, 1):
            for right, right_until in self._edge(b, 0):
                rank = self._rank.get((left, right))
                if rank is not None and rank < left_until and rank <= right_until and (whole or (left, right) != (a, b)):
                    return False
        return True

    def _piece(self, piece: str) -> bytes:
        """By how much each character of a piece changes the count."""
        data = piece.encode()
        last, counts, done, fits = [-1] * (len(data) + 1), [0] * (len(data) + 1), 0, self._fits
        for end, (token, length) in self._tokens.iter(data.decode("latin-1").translate(self._letters)):
            if end < done:
                continue
            start = end + 1 - length
            if start:
                pair = last[start], token
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self._follows(*pair)
                if not fit:
                    continue
            done = end + 1
            last[done], counts[done] = token, counts[start] + 1
        if len(data) != len(piece):
            counts = [0] + [counts[i] for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]
        if piece in ("'re", "'ve", "'ll"):  # until its last letter, not yet a piece of its own
            counts[2] = 2
        return array("h", map(int.__sub__, counts[1:], counts)).tobytes()

    def _ordinary(self, text: str) -> np.ndarray:
        """The counts of a text without special tokens."""
        if _settled(text):
            pieces = PIECES.findall(text)
        else:
            pieces = [text[a:b] for _, (a, b) in self._library.pre_tokenize_str(text)]
        known = self._known
        for piece in set(pieces).difference(known):
            known[piece] = self._piece(piece)
            self._held += len(piece) + 50
        counts = np.zeros(len(text) + 1, np.int32)
        np.cumsum(np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int16), dtype=np.int32, out=counts[1:])
        for space in _INNER_SPACE.finditer(text):  # one piece at the end of a prefix, two within the text
            counts[space.end()] = counts[space.start()] + sum(array("h", self._piece(space.group())))
        return counts

    def counts(self, text: str) -> np.ndarray:
        """The number of tokens of ``text[:i]`` for each ``i`` from 0 to the
        text's length."""
        if self._held > self.max_chars:
            self._known.clear()
            self._held = 0
        if len(self._fits) > 1_000_000:
            self._fits.clear()
        parts, start, before = [], 0, 0
        for special in self._special.finditer(text):
            part = self._ordinary(text[start : special.end() - 1]) + before
            parts.append(part)
            before = part[special.start() - start] + 1
            start = special.end()
        parts.append(self._ordinary(text[start:]) + before)
        return np.concatenate(parts)


@functools.lru_cache(maxsize=1)
def shared_counter(tokenizer_json: str) -> PrefixCounter:
    """The counter of this process, so that its tasks learn each piece once."""
    return PrefixCounter(tokenizer_json)


def count_prefixes(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """``docs`` with the exact token count of every prefix of ``text`` in the
    array ``prefix_tokens``: entry ``i``, from 0, is the number of tokens that the first
    ``i`` characters have on their own.

    A null text counts as empty and gives ``[0]``.  A column called
    ``prefix_tokens`` is replaced; all other columns and rows, repeated rows
    too, stay as they are and in their partition.
    """
    source = next(f.name for f in docs.schema if f.name.lower() == text.lower())
    kept = [f for f in docs.schema.fields if f.name.lower() != "prefix_tokens"]
    packed = docs.select(
        F.struct(*[F.col(f"`{f.name}`") for f in kept]).alias("row") if kept else F.lit(0).alias("row"),
        F.coalesce(F.col(f"`{source}`").cast("string"), F.lit("")).cast("binary").alias("utf8"),
    )
    schema = StructType([packed.schema["row"], StructField("prefix_tokens", ArrayType(IntegerType()))])
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared_counter(shared.value)
        for batch in batches:
            for part in slices(batch, "utf8"):
                counts = [counter.counts(t.decode("utf-8", "replace")) for t in part.column("utf8").to_pylist()]
                ends = np.cumsum([0, *map(len, counts)]).astype(np.int32)
                arrays = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(counts)))
                yield pa.RecordBatch.from_arrays([part.column("row"), arrays], names=["row", "prefix_tokens"])

    counted = packed.mapInArrow(run, schema)
    return counted.select(*["row.*"] * bool(kept), "prefix_tokens")


def tokens_of_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """The number of tokens of the first ``n_chars`` characters; of the whole
    text, if it has no more."""
    at = F.least(F.lit(n_chars) if isinstance(n_chars, int) else n_chars, F.array_size(prefix_tokens) - 1)
    return F.get(prefix_tokens, at)


def longest_prefix(prefix_tokens: Column, budget: Column | int) -> Column:
    """The most characters from the start that take at most ``budget`` tokens."""
    most = F.lit(budget) if isinstance(budget, int) else budget
    return F.array_max(F.transform(prefix_tokens, lambda n, at: F.when(n <= most, at)))
