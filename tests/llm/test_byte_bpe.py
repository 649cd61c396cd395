"""Byte-level BPE against the published encoder for the same rank file."""

import random

import pyarrow as pa
import pytest
import tiktoken

from martkit.llm.byte_bpe import (ByteBPE, decode_documents, default_ranks, encode_documents,
                                  read_ranks)
from martkit.llm.pretokens import PATTERN


@pytest.fixture(scope="module")
def tokens():
    return read_ranks(default_ranks())


@pytest.fixture(scope="module")
def published(tokens):
    return tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={t: i for i, t in enumerate(tokens)})


def test_ids_equal_the_published_encoder_on_odd_texts(tokens, published):
    codec, rng = ByteBPE(tokens), random.Random(1)
    letters = "ab  \n\t'stré1²٣\x1c\x85　 <|>😀ñéA.,\0"  # made-up mixtures of white space and scripts
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(5000)]
    texts += ["a" * 50_000, " " * 5000 + "x", "", " ", "  "]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == published.encode_ordinary_batch(texts)
    assert codec.decode(ids).to_pylist() == [t.encode() for t in texts]


def test_perfect_hash_finds_members_only(tokens):
    whole = ByteBPE(tokens).whole
    assert [whole.find(t) for t in tokens] == list(range(len(tokens)))
    assert whole.find(b"no such entry") is None


def test_documents_keep_rows_and_columns(spark, published):
    rows = [(1, "the  end\n", "x"), (1, "the  end\n", "x"), (None, None, None), (2, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    out = decode_documents(encode_documents(docs)).collect()
    assert [(r.doc_id, bytes(r.decoded).decode()) for r in out] == [(r[0], r[1] or "") for r in rows]
    assert out[0].token_ids == published.encode_ordinary("the  end\n")
    assert encode_documents(docs.limit(0)).count() == 0
