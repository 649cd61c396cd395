"""Counting byte-level BPE tokens with merges applied to whole arrays of words at once.

The words of a batch lie end to end in one array of symbols.  Each step finds
the lowest-ranked adjacent pair of every word and merges it everywhere in that
word, for all words together, until no word has a pair left.  A text's count is
the number of symbols that survive.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.llm.pretokens import Memo, chunk_pretokens, chunks

_NONE = np.iinfo(np.int64).max
_SLICE_CHARS = 1 << 21


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabularies of this family."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library does for one ``tokenizer.json``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        vocab, merges = settings["model"]["vocab"], settings["model"]["merges"]
        added = settings["added_tokens"]
        if settings["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path}: normalizers and added tokens that take in white space are not supported")
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in merges]
        self.size = len(vocab) + len(added)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.byte_ids = np.array([vocab[letter] for letter in _byte_letters()], np.int64)
        self.byte_pairs = self._ranks(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256))
        self.special = re.compile("|".join(re.escape(t["content"]) for t in added)) if added else None
        self.counts = Memo(None)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], _NONE)

    def count_words(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of each (non-empty) word."""
        sizes = np.array([len(w) for w in words], np.int64)
        raw = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        owner = np.repeat(np.arange(len(words)), sizes)
        symbols = self.byte_ids[raw]
        ranks = np.full(len(raw), _NONE)  # of each symbol with the next one of its word
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inner] = self.byte_pairs[raw[inner] * 256 + raw[inner + 1]]
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(owner)))
            unfinished = lowest < _NONE
            symbols, owner, ranks, lowest = (x[unfinished] for x in (symbols, owner, ranks, lowest))
            hits = np.flatnonzero(ranks == lowest)
            if not len(hits):
                break
            # In a run such as "aaaa" the pairs overlap: every other one merges, from the left.
            turn = np.arange(len(hits))
            opens = np.diff(hits, prepend=-2) != 1
            hits = hits[(turn - np.maximum.accumulate(np.where(opens, turn, 0))) % 2 == 0]
            sizes -= np.bincount(owner[hits], minlength=len(sizes))
            symbols[hits] = self.merged[ranks[hits]]
            changed = np.zeros(len(symbols), bool)
            changed[hits] = changed[np.maximum(hits - 1, 0)] = True
            kept = np.ones(len(symbols), bool)
            kept[hits + 1] = False
            symbols, owner, ranks, changed = (x[kept] for x in (symbols, owner, ranks, changed | ~kept))
            changed |= np.append(changed[1:], False)
            at = np.flatnonzero(changed)
            following = np.minimum(at + 1, len(symbols) - 1)
            joined = (owner[following] == owner[at]) & (following > at)
            ranks[at] = np.where(joined, self._ranks(symbols[at], symbols[following]), _NONE)
        return sizes

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text; strings of special tokens count as one token each."""
        split = [self.special.split(t) if self.special else [t] for t in texts]
        parts = [[c for piece in pieces if piece for c in chunks(piece)] for pieces in split]
        new = [c for c in {c for p in parts for c in p} if c not in self.counts]
        if new:
            words = [chunk_pretokens(c) for c in new]
            distinct = list({w for ws in words for w in ws})
            sizes = dict(zip(distinct, self.count_words([w.encode() for w in distinct]).tolist()))
            self.counts.update((c, sum(sizes[w] for w in ws)) for c, ws in zip(new, words))
        totals = [sum(map(self.counts.__getitem__, p)) + len(s) - 1 for p, s in zip(parts, split)]
        self.counts.trim()
        return totals


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    """Runs of texts that are small enough to be split into words together; null counts as empty."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= _SLICE_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


_loaded: dict[str, TokenCounter] = {}


def token_count(text: Column, path: str | None = None) -> Column:
    """Tokens (long) of each whole text; null and empty texts have none.

    ``path`` is a ``tokenizer.json`` that every executor can read and defaults to
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def count(texts: pa.Array) -> pa.Array:
        if path not in _loaded:
            _loaded[path] = TokenCounter(path)
        return pa.array([n for group in _slices(texts) for n in _loaded[path].count(group)], pa.int64())

    return F.arrow_udf(count, "long")(text)
