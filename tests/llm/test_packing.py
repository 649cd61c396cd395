"""Packed sequences hold every token of every document once, with little padding."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from martkit.llm.packing import CAPACITY, END_ID, Packer, pack_documents


def padding(sizes):
    """Tokens needed to fill sequences up, where lengths of powers of two need none."""
    return sum(0 if n & (n - 1) == 0 else CAPACITY - n for n in sizes)


def sequences(pieces):
    """The pieces of each sequence, by place."""
    found = defaultdict(list)
    for document, start, ids, sequence, offset in sorted(pieces, key=lambda p: p[3:]):
        assert offset == sum(len(i) // 4 for _, _, i in found[sequence])
        found[sequence].append((document, start, ids))
    return found


@pytest.mark.parametrize("longest", [3, 100, 3000, 30_000])
def test_every_token_lies_in_one_sequence(longest):
    rng = random.Random(longest)
    texts = [np.arange(k, k + rng.randint(1, longest), dtype="<u4").tobytes() for k in range(500)]
    packer = Packer()
    for k, ids in enumerate(texts):
        packer.add(k, ids)
    packer.finish()
    whole = defaultdict(bytes)
    for document, start, ids, _, _ in sorted(packer.full, key=lambda p: p[:2]):
        assert len(whole[document]) == 4 * start
        whole[document] += ids
    assert [whole[k] for k in range(500)] == texts
    sizes = [sum(len(ids) // 4 for _, _, ids in s) for s in sequences(packer.full).values()]
    assert max(sizes) <= CAPACITY
    assert padding(sizes) <= 0.002 * sum(sizes)


def test_a_class_fills_its_sequences_with_a_fixed_number_of_documents():
    packer = Packer()
    for k in range(12):
        packer.add(k, bytes(4 * 512))
    assert [len(s) for s in sequences(packer.full).values()] == [4, 4, 4]


def test_documents_keep_their_published_tokens(spark):
    texts = ["the  end\n", "the  end\n", None, "", "x <|endoftext|> y", "word " * 30_000, " 　é😀" * 50]
    rows = [(None if k == 1 else k, text, k) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    pieces = sorted(pack_documents(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.start))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    published = Tokenizer.from_file(path)
    for k, text in enumerate(texts):
        own = [r for r in pieces if r.doc_id == rows[k][0]]
        ids = published.encode(text or "", add_special_tokens=False).ids + [END_ID]
        assert np.frombuffer(b"".join(r.token_ids for r in own), "<u4").tolist() == ids
        assert {r.doc_tokens for r in own} == {len(ids)}
        assert all(r.length == len(r.token_ids) // 4 for r in own)
    assert pack_documents(docs.limit(0)).count() == 0
