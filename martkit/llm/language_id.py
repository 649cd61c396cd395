"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language in order.  A document's
own list is compared with each profile by the out-of-place distance: how many
ranks each of its n-grams is away from its rank there, and the largest possible
distance for an n-gram that the profile lacks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Returned for texts without a letter.
UNDETERMINED = "und"
PROFILE_SIZE = 300
_BITS = 21  # of a code point; three of them fit one signed 64-bit integer
_SLICE = 1 << 20  # characters handled at once, up to the next gap between words

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams (1 to 3 characters, as integers) of the words of ``text`` and their counts.

    Text is lower-cased; everything that is no letter separates words, and a
    word's n-grams include the gap on either side.  No letters give no n-grams.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    text = text or ""
    start = 0
    while start < len(text):
        end = min(start + _SLICE, len(text))
        while end < len(text) and text[end - 1].isalpha():  # a slice never ends inside a word
            end += 1
        codes = np.frombuffer(text[start:end].lower().encode("utf-32-le"), np.uint32)
        start = end
        codes = np.where(_is_letter()[codes], codes, 0).astype(np.int64)
        codes = np.concatenate([[0], codes, [0]])
        codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
        if len(codes) < 3:
            continue
        pairs = codes[:-1] << _BITS | codes[1:]
        triples = (pairs[:-1] << _BITS | codes[2:])[codes[1:-1] != 0]  # none spans two words
        # Two gaps around one letter are kept; a lone gap says nothing.
        grams = np.concatenate([codes[codes > 0], pairs | 1 << 62, triples])
        found.append(np.unique(grams, return_counts=True))
    if len(found) < 2:
        return found[0] if found else (np.empty(0, np.int64), np.empty(0, np.int64))
    return _sum_counts(found)


def _sum_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    counts = np.bincount(where, np.concatenate([c for _, c in parts]), len(grams))
    return grams, counts.astype(np.int64)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; ties go to the smaller integer."""
    return grams[np.lexsort((grams, -counts))[:size]]


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The profile of every language in ``lang``, from all whole texts of ``docs``.

    Rows with a null ``lang`` teach nothing.  Tasks count each batch before the
    shuffle, so a language that most rows share costs no more than a rare one.
    The result has ``size`` integers for each distinct value of ``lang``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                parts = by_language.setdefault(lang, [])
                parts.append(count_ngrams(text.as_py()))
                if len(parts) == 500:
                    parts[:] = [_sum_counts(parts)]
            for lang, parts in by_language.items():
                grams, counts = _sum_counts(parts)
                yield pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()),
                                       "gram": grams, "n": counts})

    counts = (docs.where("lang is not null and text is not null").select("lang", "text")
              .mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class Profiles:
    """Language profiles arranged so that one lookup gives an n-gram's rank in all of them."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.size, self.languages = size, sorted(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(profiles)), -1, np.int64)
        for column, lang in enumerate(self.languages):
            profile = np.array(profiles[lang], np.int64)
            self.ranks[np.searchsorted(self.grams, profile), column] = np.arange(len(profile))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the nearest profile, and 1 minus its distance as a share of the largest."""
        own = most_frequent(*count_ngrams(text), self.size)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.grams, own)
        known = at < len(self.grams)
        known[known] = self.grams[at[known]] == own[known]
        ranks = self.ranks[np.where(known, at, len(self.grams))]
        away = np.where(ranks < 0, self.size, abs(ranks - np.arange(len(own))[:, None]))
        distance = away.sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], 1.0 - float(distance[best]) / (self.size * len(own))


def language_of(text: Column, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each whole text.

    Null texts and texts without a letter get ``und`` and 0.  Equal distances go
    to the language that sorts first.
    """
    fitted = Profiles(profiles, size)

    def predict(texts: pa.Array) -> pa.Array:
        found = [fitted.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())],
                                          ["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")(text)
