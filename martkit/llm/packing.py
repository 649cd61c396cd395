"""Harmonic packing: documents dealt into token sequences of a fixed capacity.

Lengths fall into reciprocal-capacity classes: class i holds the lengths of which
exactly i fit into one sequence, so each of its sequences takes i pieces, whatever
else is packed.  Every worker fills the sequences of its own partition in one pass;
nothing is shuffled.

A length just above C/(i+1) would leave much of its sequences empty.  Documents may
be cut, so such a rest gives up the longest piece that fills its class's sequences to
within ``SLACK`` tokens, and what remains is classed again.  Rests below ``SHORTEST``
and the classes' last unfilled sequences are strung together and cut at the capacity.
At the very end a worker cuts the remainder into lengths of powers of two, which need
no padding either.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame

from martkit.llm.byte_bpe import read_ranks
from martkit.llm.pretokens import PATTERN

CAPACITY = 2048
#: Tokens that the sequences of a class may leave empty at most.
SLACK = 4
#: Shorter rests of documents are strung together instead of classed.
SHORTEST = 64
#: Marks the end of every document.
END_ID = 1
#: Pieces are handed on in batches of about so many bytes.
BATCH_BYTES = 16 << 20


class Packer:
    """Fills sequences with pieces of documents; ``full`` holds the pieces of closed sequences.

    A piece is (document, start, ids, sequence, offset), a document anything that
    identifies it, and ids are packed as little-endian unsigned 32-bit numbers.
    """

    def __init__(self, capacity: int = CAPACITY, first_sequence: int = 0):
        self.capacity, self.sequence = capacity, first_sequence
        fills = [n for n in range(SHORTEST, capacity + 1) if capacity - capacity // n * n <= SLACK]
        self.cuts = [0] * (capacity + 1)  # the longest well-filling piece of each length
        for short, longer in zip(fills, fills[1:] + [capacity + 1]):
            self.cuts[short:longer] = [short] * (longer - short)
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.loose: list[tuple] = []
        self.loose_tokens = 0
        self.full: list[tuple] = []

    def add(self, document, ids: bytes) -> None:
        start, left = 0, len(ids) // 4
        while left:
            length = self.cuts[min(left, self.capacity)]
            piece = (document, start, ids[4 * start:4 * (start + (length or left))])
            if not length:
                self._string(piece)
                return
            together = self.capacity // length
            self.waiting[together].append(piece)
            if len(self.waiting[together]) == together:
                self._close(self.waiting.pop(together))
            start, left = start + length, left - length

    def finish(self) -> None:
        """Closes every open sequence."""
        for _, pieces in sorted(self.waiting.items()):
            for piece in pieces:
                self._string(piece)
        self.waiting.clear()
        while self.loose:
            self._close(self._take(1 << self.loose_tokens.bit_length() - 1))

    def _string(self, piece: tuple) -> None:
        self.loose.append(piece)
        self.loose_tokens += len(piece[2]) // 4
        if self.loose_tokens >= self.capacity:
            self._close(self._take(self.capacity))

    def _take(self, tokens: int) -> list[tuple]:
        """The first loose pieces with ``tokens`` tokens in all; the last one may be cut."""
        taken, self.loose_tokens = [], self.loose_tokens - tokens
        for k, (document, start, ids) in enumerate(self.loose):
            taken.append((document, start, ids[:4 * tokens]))
            tokens -= len(ids) // 4
            if tokens <= 0:
                rest = [(document, start + len(ids) // 4 + tokens, ids[4 * tokens:])] if tokens else []
                self.loose = rest + self.loose[k + 1:]
                break
        return taken

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for document, start, ids in pieces:
            self.full.append((document, start, ids, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


_loaded: dict[str, tiktoken.Encoding] = {}


def _encoder(vocabulary) -> tiktoken.Encoding:
    """One encoder for each vocabulary in a worker process; it serves all its tasks."""
    name, tokens = vocabulary.value
    if name not in _loaded:
        _loaded.clear()
        _loaded[name] = tiktoken.Encoding(
            "packing", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)},
            special_tokens={"<|endoftext|>": len(tokens)})
    return _loaded[name]


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, ranks_path: str | None = None) -> DataFrame:
    """The pieces of all ``docs`` (``doc_id``, ``text``) and their places in sequences.

    Returns doc_id, start (the document's tokens before the piece), length, token_ids
    (binary, little-endian unsigned 32-bit), doc_tokens, sequence_id, and offset, the
    piece's place in its sequence.  The pieces of a sequence follow one another without a
    gap and hold at most ``capacity`` tokens.

    Every row is packed, also one that repeats a doc_id or has none; its tokens end with
    ``END_ID``, which is all that a null or empty text has.  Other columns are left out.
    ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.

    A sequence's number follows from the partition and its rows, so a task that runs again
    after a lost executor packs them as before if ``docs`` is read from files.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    tokens = read_ranks(ranks_path or default_ranks())
    vocabulary = spark.sparkContext.broadcast((xxhash.xxh3_128_hexdigest(b"\n".join(tokens)), tokens))
    key = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)
        encode, end = _encoder(vocabulary).encode_to_numpy, END_ID.to_bytes(4, "little")
        kind, size = pa.int64(), 0
        for batch in batches:
            kind = batch.column(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encode(text.as_py() or "", allowed_special="all").astype("<u4").tobytes() + end
                packer.add((doc_id.as_py(), len(ids) // 4), ids)
                size += len(ids)
                if size >= BATCH_BYTES:
                    yield _batch(packer.full, kind)
                    packer.full, size = [], 0
        packer.finish()
        yield _batch(packer.full, kind)

    return docs.mapInArrow(pack, f"doc_id {key}, start long, length long, token_ids binary, "
                                 "doc_tokens long, sequence_id long, offset long")


def _batch(pieces: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    documents, starts, ids, sequences, offsets = zip(*pieces) if pieces else [()] * 5
    return pa.RecordBatch.from_arrays(
        [pa.array([d for d, _ in documents], kind), pa.array(starts, pa.int64()),
         pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
         pa.array([n for _, n in documents], pa.int64()), pa.array(sequences, pa.int64()),
         pa.array(offsets, pa.int64())],
        ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])
