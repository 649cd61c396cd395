"""Byte-level BPE encoding and decoding with a published rank file.

Each pre-token is resolved in two tiers.  A minimal perfect hash over the
vocabulary answers at once when the whole pre-token is a vocabulary entry.
Any other pre-token starts as single bytes in a linked list, and a heap hands
out the adjacent pair of lowest rank until no pair is in the vocabulary; a
pre-token of n bytes takes O(n log n) steps, however long it is.

Decoding looks the ids up in an Arrow table of the vocabulary's bytes, so a
batch is decoded without a Python loop.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.pretokens import Memo, chunk_pretokens, chunks

#: Spreads displaced hashes over the slots.
SPREAD = 0x9E3779B97F4A7C15
#: Latin letters alone, for which the split pattern needn't be run.
_plain_word = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+").fullmatch


class PerfectHash:
    """A minimal perfect hash: every key has its own slot among ``len(keys)``.

    Keys are dealt into buckets by their hash.  From the fullest bucket to the
    emptiest, each bucket of several keys takes the first displacement that puts
    all of them into free slots; buckets of one key name one of the slots left.
    ``find`` compares the key in the slot, so other strings are never taken for
    members.
    """

    def __init__(self, keys: list[bytes]):
        self.size = size = max(1, len(keys))
        self.n_buckets = size // 2 + 1
        self.displacements = [0] * self.n_buckets
        self.slots: list[tuple[bytes, int]] = [(b"", -1)] * size
        buckets: dict[int, list[tuple[int, bytes, int]]] = {}
        for i, key in enumerate(keys):
            h = xxhash.xxh3_64_intdigest(key)
            buckets.setdefault(h % self.n_buckets, []).append((h, key, i))
        free = bytearray(b"\1") * size
        for b, members in sorted(buckets.items(), key=lambda x: -len(x[1])):
            if len(members) == 1:
                at = [free.index(1)]
                self.displacements[b] = ~at[0]
            else:
                hashes, d = [h >> 20 for h, _, _ in members], 0
                while True:
                    at = [(h ^ d * SPREAD) % size for h in hashes]
                    if all(map(free.__getitem__, at)) and len({*at}) == len(at):
                        break
                    d += 1
                self.displacements[b] = d
            for s, (_, key, i) in zip(at, members):
                free[s], self.slots[s] = 0, (key, i)

    def find(self, key: bytes) -> int | None:
        """The position of ``key`` among the keys, or None."""
        h = xxhash.xxh3_64_intdigest(key)
        d = self.displacements[h % self.n_buckets]
        found, i = self.slots[~d if d < 0 else ((h >> 20) ^ d * SPREAD) % self.size]
        return i if found == key and i >= 0 else None


class ByteBPE:
    """Encoder and decoder for one vocabulary, given as token bytes in order of rank."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ranks = {token: i for i, token in enumerate(tokens)}
        self.whole = PerfectHash(tokens)
        self.pairs = [len(tokens)] * (1 << 16)  # ranks of two bytes, by their value
        for i, token in enumerate(tokens):
            if len(token) == 2:
                self.pairs[token[0] << 8 | token[1]] = i
        self.words, self.chunks = Memo(self._encode_word), Memo(self._encode_chunk)

    def _encode_chunk(self, chunk: str) -> bytes:
        if _plain_word(chunk):
            return self.words[" " + chunk]
        return b"".join([self.words[word] for word in chunk_pretokens(chunk)])

    def _encode_word(self, word: str) -> bytes:
        token = self.whole.find(raw := word.encode())
        return array("i", self.merge(raw) if token is None else [token]).tobytes()

    def merge(self, word: bytes) -> list[int]:
        """The ids of ``word`` after merging the lowest-ranked adjacent pair again and again."""
        n, rank, none = len(word), self.ranks.get, len(self.ranks)
        end = list(range(1, n + 1))  # of the part that starts here
        before = list(range(-1, n))  # where the part in front of this one starts
        pairs = self.pairs
        pair = [pairs[a << 8 | b] for a, b in zip(word, word[1:])]  # rank with the next part
        pair.append(none)
        heap = [r * n + i for i, r in enumerate(pair) if r < none]  # by rank, then from the left
        heapify(heap)
        while heap:
            r, start = divmod(heappop(heap), n)
            if pair[start] != r:
                continue  # one of the two parts has been merged since
            middle = end[start]
            end[start] = stop = end[middle]
            end[middle], pair[middle] = 0, -1
            pair[start] = none
            if stop < n:
                before[stop] = start
                pair[start] = r = rank(word[start:end[stop]], none)
                if r < none:
                    heappush(heap, r * n + start)
            if start:
                left = before[start]
                pair[left] = r = rank(word[left:stop], none)
                if r < none:
                    heappush(heap, r * n + left)
        return [self.ranks[word[i:j]] for i, j in enumerate(end) if j]

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text; a null text counts as empty."""
        look_up, packed, offsets = self.chunks.__getitem__, bytearray(), [0]
        for text in texts:
            packed += b"".join(map(look_up, chunks(text.as_py() or "")))
            offsets.append(len(packed) // 4)
            self.words.trim()
            self.chunks.trim()
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(packed, np.int32)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for; a null list gives none."""
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        parts = pa.array(self.tokens, pa.binary()).take(ids.flatten())
        ends = np.frombuffer(parts.buffers()[1], np.int32)[parts.offset:parts.offset + len(parts) + 1]
        offsets = ends[np.concatenate([[0], np.cumsum(lengths)])].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids),
                                     [None, pa.py_buffer(offsets), parts.buffers()[2]])


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a ``.tiktoken`` rank file (base64 token, space, rank), in order of rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token))
                        for token, rank in (line.split() for line in lines if line.strip()))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"the ranks in {path} are not consecutive from 0")
    return [token for _, token in ranked]


_loaded: dict[str, ByteBPE] = {}


def _codec(vocabulary) -> ByteBPE:
    """One codec for each vocabulary in a worker process; it serves all its tasks."""
    name, tokens = vocabulary.value
    if name not in _loaded:
        _loaded.clear()
        _loaded[name] = ByteBPE(tokens)
    return _loaded[name]


class Tokenizer:
    """Column functions for one rank file.

    The file is read once, where the job is defined, and its tokens are sent to
    the workers; their size is that of the vocabulary, whatever the data.
    """

    def __init__(self, spark, path: str):
        tokens = read_ranks(path)
        name = xxhash.xxh3_128_hexdigest(b"\n".join(tokens))
        vocabulary = spark.sparkContext.broadcast((name, tokens))

        def encode(texts: pa.Array) -> pa.Array:
            return _codec(vocabulary).encode(texts)

        def decode(ids: pa.Array) -> pa.Array:
            return _codec(vocabulary).decode(ids)

        self._encode = F.arrow_udf(encode, "array<int>")
        self._decode = F.arrow_udf(decode, "binary")

    def encode(self, text: Column) -> Column:
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids array<int>``, the ids of the whole ``text``.

    A null or empty text has no ids.  All other columns stay; one that is
    already called ``token_ids`` is replaced.  ``ranks_path`` defaults to
    ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = Tokenizer(docs.sparkSession, ranks_path or default_ranks())
    return docs.withColumn("token_ids", tokenizer.encode(F.col("text")))


def decode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``docs`` with ``decoded binary``, the bytes that ``token_ids`` stand for.

    Null ids decode to no bytes.  A column already called ``decoded`` is replaced.
    """
    tokenizer = Tokenizer(docs.sparkSession, ranks_path or default_ranks())
    return docs.withColumn("decoded", tokenizer.decode(F.col("token_ids")))


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
