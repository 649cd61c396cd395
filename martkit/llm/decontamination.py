"""Finding training documents that hold copies of benchmark items, edited ones included.

Rare runs of words (seeds) shared with an item point to a passage of a document.
A Smith-Waterman alignment of the item with that passage then tells how much of
the item is there, whatever words were replaced, added or left out.

Each item leaves out its commonest seeds, such as those of a phrase that many items
share, but never more than an edited copy is sure to keep besides.  So rarity saves
work and costs no copy.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.documents import document_key
from martkit.sources.storage import saved

SEED_WORDS = 3
MIN_SCORE = 0.6
_PLACE_WORDS = 16  # passages are placed in steps of this many words


def words_of(text: Column) -> Column:
    """The lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _seeds(rows: DataFrame, words: int) -> DataFrame:
    """Replaces the column ``words`` with a row for each run: its hash ``seed`` and position ``at``.

    Texts with fewer words are one run.
    """
    last = F.greatest(F.size("words") - words, F.lit(0))
    hashes = F.transform(F.sequence(F.lit(0), last),
                         lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(words)]))
    return rows.where(F.size("words") > 0).select(*[c for c in rows.columns if c != "words"],
                                                  F.posexplode(hashes).alias("at", "seed"))


def _rare(seeds: DataFrame, hits: DataFrame, words: int, min_score: float) -> DataFrame:
    """``seeds`` without those of each item that would pair the most documents with items.

    A replaced or missing word costs 3 of the 2 points a word that a whole copy scores, and
    breaks at most ``words`` seeds.  An item leaves out one seed fewer than then remain.
    """
    pairs = (hits.groupBy("seed").agg(F.count(F.lit(1)).alias("places"))
             .join(seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("items")), "seed")
             .select("seed", (F.col("places") * F.col("items")).alias("pairs")))
    changed = F.floor(F.col("n_words") * 2 * (1 - min_score) / 3 + 1e-9)
    surely_kept = F.col("n_words") - words + 1 - words * changed
    commonest = Window.partitionBy("item_id", "version").orderBy(F.desc("pairs"), "seed", "item_at")
    return (seeds.join(pairs, "seed").withColumn("rank", F.row_number().over(commonest))
            .where(F.col("rank") >= surely_kept).select("item_id", "item_at", "seed"))


@lru_cache(maxsize=10_000)
def alignment_score(item: str, passage: str) -> float:
    """The best local alignment of two space-joined word lists, as a share of a whole copy's score.

    Equal words score 2; a replaced, added or missing word costs 1.
    """
    numbers: dict[str, int] = {}
    a, b = (np.array([numbers.setdefault(w, len(numbers)) for w in t.split(" ")]) for t in (item, passage))
    steps, row, best = np.arange(len(b) + 1), np.zeros(len(b) + 1, int), 0
    for word in a:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(b == word, 2, -1))
        row = np.maximum.accumulate(new + steps) - steps  # words added to the passage
        best = max(best, int(row.max()))
    return best / (2 * len(a))


def _best_score(items: pa.Array, passages: pa.Array) -> pa.Array:
    return pa.array([max(alignment_score(item, p) for p in found)
                     for item, found in zip(items.to_pylist(), passages.to_pylist())], pa.float64())


def benchmark_copies(docs: DataFrame, items: DataFrame, seed_words: int = SEED_WORDS,
                     min_score: float = MIN_SCORE) -> DataFrame:
    """``document, item_id, score`` for each document that holds a copy of an item.

    ``document`` is the document's ``document_key``.  Copies with replaced or missing words
    are found at every score from ``min_score`` on, if the item has at least nine words.
    Copies with many added words may be missed where these leave no ``seed_words`` words
    of the item together.  An item of fewer than ``seed_words`` words is found where it is
    a document's whole text, since other texts hold such words by chance.  Null and empty
    texts match nothing; repeated rows count once.
    """
    benchmark = items.select("item_id", words_of(F.col("text")).alias("words")).distinct()
    seeds = saved(_seeds(benchmark.select("item_id", F.xxhash64("words").alias("version"),
                                          F.size("words").alias("n_words"), "words"), seed_words)
                  .withColumnRenamed("at", "item_at"), "item_seeds")
    spread = _seeds(docs.select(document_key().alias("document"), words_of(F.col("text")).alias("words")), seed_words)
    hits = saved(spread.join(seeds, "seed", "left_semi"), "seed_hits")
    places = (hits.join(_rare(seeds, hits, seed_words, min_score), "seed").groupBy("document", "item_id")
              .agg(F.collect_set(F.floor((F.col("at") - F.col("item_at")) / _PLACE_WORDS).cast("int"))
                   .alias("places")))
    texts = docs.select(document_key().alias("document"), "text")
    by_document = places.groupBy("document").agg(F.collect_list(F.struct("item_id", "places")).alias("found"))
    # One row for each copied text, with only the passages that are to be aligned.
    passages = (texts.join(by_document, "document").select("document", words_of(F.col("text")).alias("words"), "found")
                .select("document", "words", F.inline("found"))
                .join(benchmark.select("item_id", F.col("words").alias("item")), "item_id"))

    # A copy that reaches the score has at most this many words more or fewer than the item.
    shift = F.ceil(F.size("item") * 2 * (1 - min_score)).cast("int")

    def passage(place: Column) -> Column:
        start = F.greatest(F.lit(0), place * _PLACE_WORDS - shift)
        return F.slice("words", start + 1, F.size("item") + 2 * shift + _PLACE_WORDS)

    def may_reach(words: Column) -> Column:
        # Each item word that the passage lacks costs at least its share of the score.
        return 1 - F.size(F.array_except("item", words)) / F.size("item") >= min_score - 1e-9

    likely = passages.select("document", "item_id", "item", F.filter(
        F.transform("places", passage), may_reach).alias("passages")).where(F.size("passages") > 0)
    scored = likely.select("document", "item_id", F.arrow_udf(_best_score, "double")(
        F.array_join("item", " "), F.transform("passages", lambda words: F.array_join(words, " "))).alias("score"))
    return scored.where(F.col("score") >= min_score).groupBy("document", "item_id").agg(F.max("score").alias("score"))


def without_benchmark_copies(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a copy of an item; all columns stay."""
    copies = benchmark_copies(docs, items).select(F.col("document").alias("_document")).distinct()
    return docs.withColumn("_document", document_key()).join(copies, "_document", "left_anti").select(docs.columns)
