"""Token ids of whole texts, encoding each distinct word once per process."""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

#: Words made of these characters only are their own canonical composition,
#: and Python and the tokenizers library agree on their lower case.
_PLAIN = re.compile(r"[!-~¡-ÿ]+").fullmatch


def _cut(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    raw, at = ids.tobytes(), (ends * 4).tolist()
    return [raw[a:b] for a, b in zip(at, at[1:])]


def _values(array: pa.Array, bounds: np.ndarray | slice = slice(None)) -> list[bytes]:
    """The bytes of a large binary or string array without nulls, those between
    two ``bounds`` as one; ``to_pylist`` takes several times as long."""
    _, ends, raw = array.buffers()
    at = np.frombuffer(ends, np.int64)[array.offset : array.offset + len(array) + 1][bounds].tolist() if ends else []
    data = raw.to_pybytes() if raw else b""
    return [data[a:b] for a, b in zip(at, at[1:])]


#: Stands between the ids of two words.
_GAP = b"\xff" * 4


def _unknown(wanted: set, now: dict, before: dict) -> set:
    """What neither dictionary holds.  Entries of ``before`` that are wanted
    again move on to ``now``."""
    missing = wanted.difference(now)
    again = [x for x in missing if x in before]
    now.update((x, before[x]) for x in again)
    return missing.difference(again)


class WordEncoder:
    """Encodes UTF-8 texts as ``tokenizers`` does, without truncation, padding
    or special tokens around the text.

    ASCII white space never lies inside a token of a tokenizer that drops
    white space, so a text's ids are its words' ids put together.  Natural
    text repeats its words, so most of them come from a dictionary, in which the
    distinct words of all texts at hand are looked up once.  It also holds the
    pieces of words with signs or digits.  When it holds ``max_words`` entries,
    a new one is begun, which takes over those that come again.  So rare words
    are forgotten and frequent ones are not.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 200_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.max_words = max_words
        self._words: dict[bytes, bytes] = {}
        self._old_words: dict[bytes, bytes] = {}
        self._split = self._piece_pattern(json.loads(tokenizer_json))
        if self._split:
            self._bare = Tokenizer(self.tokenizer.model)  # the same vocabulary in memory
            self._bare.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
            )
            vocab = self.tokenizer.get_vocab()
            self._ends = np.zeros(max(vocab.values()) + 1, bool)
            self._ends[[i for token, i in vocab.items() if token.endswith("</w>")]] = True

    @staticmethod
    def _piece_pattern(config: dict):
        """What cuts lower-cased words into pieces which are encoded alone, and
        spaces between them; None if the tokenizer works in another way."""
        if config["model"].get("end_of_word_suffix") != "</w>":
            return None
        steps = [s["type"] for s in (config.get("normalizer") or {}).get("normalizers", [])]
        cuts = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if steps == ["NFC", "Replace", "Lowercase"] and [c["type"] for c in cuts] == ["Split", "ByteLevel"]:
            if cuts[0]["invert"] and cuts[0]["behavior"] == "Removed":
                return regex.compile(cuts[0]["pattern"]["Regex"] + "| ").findall
        return None

    @staticmethod
    def _encode_each(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
        """The ids of each word, whatever characters it holds."""
        out: list[bytes] = []
        for at in range(0, len(words), 5_000):
            some = words[at : at + 5_000]
            coded = tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ends = np.searchsorted(np.array(coded.word_ids, np.int64), np.arange(len(some) + 1))
            out += _cut(np.array(coded.ids, "<u4"), ends)
        return out

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece; the last id of a piece is a word end."""
        lines = [" ".join(pieces[at : at + 1_000]) for at in range(0, len(pieces), 1_000)]
        coded = self._bare.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.array([i for c in coded for i in c.ids], "<u4")
        return _cut(ids, np.append(0, np.flatnonzero(self._ends[ids]) + 1))

    def _learn(self, words: set[bytes]) -> None:
        # Most words are one piece.  A list for each of them would keep the
        # garbage collector busy for longer than the rest of this takes.
        single: dict[bytes, str] = {}
        several: dict[bytes, str] = {}
        other: dict[bytes, str] = {}
        for word in words:
            text = word.decode("utf-8", "replace")
            if not self._split or not _PLAIN(text) or "<|" in text:
                other[word] = text
            elif text.isalpha():
                single[word] = text.lower()
            else:
                several[word] = text.lower()
        whole = "\n".join(single.values()).encode().split(b"\n") if single else []
        pieces = "\n".join(self._split(" ".join(several.values()))).encode().split(b"\n") if several else []
        ids = self._words
        if new := list(_unknown({*whole, *pieces} - {b" "}, ids, self._old_words)):
            ids.update(zip(new, self._encode_pieces(b"\n".join(new).decode().split("\n"))))
        ids.update([(word, ids[piece]) for word, piece in zip(single, whole) if word != piece])
        if several:
            found = np.frombuffer(b"".join([_GAP if p == b" " else ids[p] for p in pieces]) + _GAP, "<u4")
            gap = found == 0xFFFFFFFF
            ends = np.flatnonzero(gap) - np.arange(len(several))
            ids.update(zip(several, _cut(found[~gap], np.append(0, ends))))
        if other:
            self._words.update(zip(other, self._encode_each(self.tokenizer, list(other.values()))))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self._words) > self.max_words:
            self._old_words, self._words = self._words, {}
        if self._split:  # it lower-cases; the strings of special tokens keep their case
            texts = [t if b"<|" in t else t.lower() for t in texts]
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).view(pa.large_string()))
        words = split.flatten().dictionary_encode()
        distinct = _values(words.dictionary)
        if new := _unknown({*distinct} - {b""}, self._words, self._old_words):
            self._learn(new)
        self._words[b""] = b""  # stands around white space at a text's ends
        ids = pa.array(map(self._words.__getitem__, distinct), pa.large_binary(), size=len(distinct))
        return _values(ids.take(words.indices), split.offsets.to_numpy())


@functools.lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this process: its tasks learn each word once, and a
    reused Python worker holds one vocabulary only."""
    return WordEncoder(tokenizer_json)
