"""Token ids of whole texts, with each distinct word tokenized once per worker.

For vocabularies whose tokenizer drops white space and works on each word by
itself, a text's ids are the ids of its words in a row. Most words of a corpus
are repeats, so a worker keeps the ids of the words it has met and looks up
whole batches of words by hash.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from quarry.llm.textarrays import WHITE, Texts, byte_set, running, slices

# Distinct words kept per worker; beyond it the worker starts a new collection.
KNOWN_WORDS = 4_000_000

_LETTERS = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
# Not the bar: it ends the vocabulary's special tokens, which must stay whole.
_STOPS = byte_set(".,;:!?)")
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


class KnownPieces:
    """Token ids of pieces of text; each distinct piece goes through ``encode`` once while it is remembered."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int = KNOWN_WORDS):
        self.encode, self.most = encode, most
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def tokenize(self, texts: Texts, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and where each text's ids begin and end."""
        pieces, first, which = np.unique(texts.hashes(start, end), return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, pieces)
        new = np.ones(len(pieces), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != pieces[inside]
        if new.any():
            raw, at = texts.data.tobytes(), first[new]
            self._learn(pieces[new], [raw[a:b].decode() for a, b in zip(start[at], end[at], strict=True)])
            place = np.searchsorted(self.known, pieces)
        place = place[which]
        sizes = self.size[place]
        ends = running(sizes)
        ids = self.ids[np.repeat(self.at[place] - ends[:-1], sizes) + np.arange(ends[-1])]
        if len(self.known) > self.most:
            self._forget()
        return ids, ends[np.searchsorted(start, texts.offsets)]

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = self.encode(pieces)
        size = np.fromiter(map(len, found), np.int64, len(found))
        at = len(self.ids) + running(size)[:-1]
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.int32, size.sum())])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.at, self.size = np.concatenate([self.at, at])[order], np.concatenate([self.size, size])[order]


class WordTokenizer:
    """``tokenize`` gives the ids and their offsets for a column of texts.

    It needs a tokenizer file that lower-cases, drops white space and takes a
    run of letters as one word, as CLIP-style byte-pair vocabularies do.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.whole = Tokenizer.from_file(path)
        # A run of Latin letters is one word already: only its case and merges are left to do.
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = normalizers.Lowercase()
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.words = KnownPieces(self._encode_words)

    def tokenize(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin and end; a null text has none."""
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for texts in slices(column):
            got, at = self.words.tokenize(texts, *_pieces(texts))
            ids.append(got)
            counts.append(np.diff(at))
        return np.concatenate(ids), running(np.concatenate(counts))

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        plain = [_LATIN.fullmatch(w) is not None for w in words]
        of = {True: iter(encode_all(self.letters, [w for w, p in zip(words, plain, strict=True) if p])),
              False: iter(encode_all(self.whole, [w for w, p in zip(words, plain, strict=True) if not p]))}
        return [next(of[p]) for p in plain]


def encode_all(tokenizer: Tokenizer, pieces: list[str]) -> list[list[int]]:
    return [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


def _pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Spans of the words, with closing marks after a plain letter split off: both parts then repeat more often."""
    start, end = texts.spans(WHITE)
    data = texts.data
    cut = np.flatnonzero(_LETTERS[data[:-1]] & _STOPS[data[1:]]) + 1
    cut = cut[~np.isin(cut, texts.offsets)]
    return np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for a file; words it has met stay known from one batch to the next."""
    return WordTokenizer(path)
