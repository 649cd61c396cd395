"""Splitting text into the pieces that byte-level BPE encodes one by one.

A space followed by a character that is no white space always opens the next
pre-token, whatever stands before it.  So a text can be cut in front of every
such space and each chunk tokenized by itself: the pre-tokens are the same.
Chunks are words with their punctuation and repeat often, which lets callers
keep each chunk's result and look it up instead of running the pattern again.
"""

from __future__ import annotations

import re

import regex

#: The split pattern published with byte-level BPE vocabularies of this family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

pretokens = regex.compile(PATTERN).findall
_wide_gap = re.compile(r" (?:\s|\Z)").search
_before_word = regex.compile(r" (?=\S)").split

#: Opens the first chunk of a text, which has no space before it; no other chunk starts so.
FIRST = " "


def chunks(text: str) -> list[str]:
    """The chunks of ``text``, each without its leading space; the first one opens with FIRST."""
    parts = _before_word(text) if _wide_gap(text) else text.split(" ")
    parts[0] = FIRST + parts[0]
    return parts


def chunk_pretokens(chunk: str) -> list[str]:
    """The pre-tokens of one result of ``chunks``."""
    return pretokens(chunk[1:] if chunk.startswith(FIRST) else " " + chunk)


class Memo(dict):
    """Results by chunk, computed on first use; emptied when it holds ``limit`` of them.

    A worker keeps one memo for all its tasks.  The limit bounds its memory and
    changes no result.
    """

    def __init__(self, compute, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, chunk: str):
        value = self[chunk] = self.compute(chunk)
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()
