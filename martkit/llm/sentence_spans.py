"""Removing passages that other documents, or the same one, already hold.

Every run of several consecutive sentences is hashed.  A run found more than once in the
corpus stays where it stands first, in order of document and position; its other occurrences
are removed.

A sentence of more than ``LONGEST`` words counts as several.  It is cut in front of words that
their hashes choose among their neighbours, so copies are cut alike wherever they begin.  A
repeated passage of 50 words thus always holds a whole run, be it one long sentence or text
without any punctuation.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from martkit.sources.storage import saved

RUN_SENTENCES = 3
LONGEST = 10

_RUN = pa.struct([("hash", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
_sentence_ends = re.compile(r"(?<=[.!?][ \t-\r])|(?<=\n)").finditer
_words = re.compile(r"\S+").finditer


def sentences(text: str) -> list[tuple[int, int]]:
    """Start and end of each sentence, with the white space after it; blank ones are left out."""
    bounds = [0, *(m.start() for m in _sentence_ends(text)), len(text)]
    return [(s, e) for s, e in zip(bounds, bounds[1:]) if s < e and not text[s:e].isspace()]


def short_sentences(text: str) -> np.ndarray:
    """Start and end (two rows) of all ``sentences``, the long ones cut into parts of at most ``LONGEST`` words."""
    starts, ends = np.array(sentences(text), np.int64).reshape(-1, 2).T
    words = text.split()
    if len(words) <= LONGEST:
        return np.stack([starts, ends])
    places = np.array([m.start() for m in _words(text)])
    hashes = np.array([crc32(w.encode()) for w in words], np.uint32)
    owner = np.searchsorted(starts, places, "right")
    # Of so many neighbours in a long sentence the least opens a part; the words before the first are a part too.
    least = np.lib.stride_tricks.sliding_window_view(hashes, LONGEST).argmin(axis=1) + np.arange(
        len(words) - LONGEST + 1)
    inside = (owner[:len(least)] == owner[LONGEST - 1:]) & (np.bincount(owner)[owner[:len(least)]] > LONGEST)
    opens = np.unique(np.concatenate([starts, places[least[inside]]]))
    # The first word of a sentence is no second part of it.
    opens = opens[np.isin(opens, starts) | ~np.isin(opens, places[np.diff(owner, prepend=0) > 0])]
    return np.stack([opens, np.minimum(np.append(opens[1:], len(text)),
                                       ends[np.searchsorted(starts, opens, "right") - 1])])


def sentence_runs(text: str, run: int) -> np.ndarray:
    """Rows of hash, start and end for every ``run`` short sentences; a text of fewer is one run."""
    starts, ends = short_sentences(text)
    run = min(run, len(starts))
    if not run:
        return np.empty((0, 3), np.int64)
    own = np.array([xxh3_64_intdigest(text[s:e].strip()) for s, e in zip(starts.tolist(), ends.tolist())], np.uint64)
    n = len(own) - run + 1
    hashes = np.zeros(n, np.uint64)
    for k in range(run):
        hashes = (hashes ^ own[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return np.column_stack([hashes.view(np.int64), starts[:n], ends[run - 1:]])


def repeated_spans(docs: DataFrame, run: int = RUN_SENTENCES) -> DataFrame:
    """``row, removed``: for each row of ``docs`` (``row, text``) the spans held by an earlier one, sorted.

    Sentences are compared without the white space around them.
    """
    def runs(texts: pa.Array) -> pa.Array:
        ends, parts = [0], [np.empty((0, 3), np.int64)]
        for text in texts:
            parts.append(sentence_runs(text.as_py(), run))
            ends.append(ends[-1] + len(parts[-1]))
        columns = np.concatenate(parts).T
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(c.astype(f.type.to_pandas_dtype())) for c, f in zip(columns, _RUN)], fields=list(_RUN)))

    find = F.arrow_udf(runs, "array<struct<hash:long,start:int,end:int>>")
    found = saved(docs.where("text is not null").select("row", F.inline(find("text"))), "runs")
    # Only hashes and their counts are shuffled for all runs; places follow for the repeated ones.
    repeated = saved(found.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "repeated")
    again = saved(found.join(repeated, "hash"), "repeated_runs")
    place = F.struct("row", "start")
    first = again.groupBy("hash").agg(F.min(place).alias("first"))
    later = again.join(first, "hash").where(place != F.col("first"))
    return later.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed"))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without its spans, and how many of its sentences lose words."""
    rows = []
    for text, removed in zip(texts.to_pylist(), spans.to_pylist()):
        if not removed:
            rows.append(None)
            continue
        merged = []
        for start, end in ((s["start"], s["end"]) for s in removed):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([start, end])
        kept = [text[a:b] for a, b in zip([0, *(e for _, e in merged)], [*(s for s, _ in merged), len(text)])]
        n, i = 0, 0
        for start, end in sentences(text):
            while i < len(merged) and merged[i][1] <= start:
                i += 1
            n += i < len(merged) and merged[i][0] < end
        rows.append({"text": "".join(kept), "n": n})
    return pa.array(rows, pa.struct([("text", pa.string()), ("n", pa.int64())]))


def without_repeated_sentences(docs: DataFrame, run: int = RUN_SENTENCES) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; ``n_removed`` (long) counts the sentences cut.

    A sentence counts when it loses any of its words.  Every row stays, and the first one in order
    of ``doc_id`` keeps what it shares.  Rows that agree on ``doc_id`` and ``text`` are one document
    and are cut alike.  A null text stays null.  A column called ``n_removed`` is replaced.
    """
    rows = docs.withColumn("_row", F.struct(F.coalesce("doc_id", F.lit(-1)).alias("id"),
                                            F.xxhash64("text").alias("hash")))
    removed = repeated_spans(rows.select(F.col("_row").alias("row"), "text"), run)
    joined = rows.join(removed.toDF("_key", "_removed"), F.col("_row") == F.col("_key"), "left")
    changed: Column = F.when(F.col("_removed").isNotNull(), F.col("text"))
    return (joined.withColumn("_cut", F.arrow_udf(_cut, "text string, n long")(changed, "_removed"))
            .withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.col("_cut.text")))
            .withColumn("n_removed", F.coalesce("_cut.n", F.lit(0)).cast("long"))
            .drop("_row", "_key", "_removed", "_cut"))
