"""Quality rules for documents, with Spark's own functions only.

Besides fixed limits on length and repetition, a document's histograms of
character classes and of common words are compared with those of each language
in the corpus, by Jensen-Shannon distance.  Text that is far from every language,
such as tables of symbols or word lists, fails.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = r"[ \t-\r]+"
_GAPS = " \t\n\x0b\x0c\r"
WINDOW = 8  # words, a power of two
CLASSES = ("other", "capital", "digit", "mark", "gap")
#: Shorter texts have histograms too coarse to judge.
MIN_WORDS = 50
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.5
#: Of the distance of a text without common words, which depends on how much these cover.
MAX_WORD_DISTANCE_SHARE = 0.9
#: That share judges texts in which every language would have so many common words or more.
MIN_COMMON_WORDS = 20


def _without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with ``words`` and the counts that the rules need; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    core = F.btrim(text, F.lit(_GAPS))
    docs = docs.withColumn("words", F.when(core == "", F.array().cast("array<string>")).otherwise(F.split(core, GAP)))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_GAPS)) != "")
    length = F.length(text)
    return (docs.withColumns({"n_words": F.size("words").cast("long"), "_length": length, "_lines": lines,
                              "word_chars": F.length(F.array_join("words", "")).cast("long"),
                              "n_symbols": (length - _without(text, "[#*$%&|<>]+")).cast("long"),
                              "capital": length - _without(text, r"\p{Lu}+"),
                              "digit": length - _without(text, r"\p{N}+"),
                              "mark": length - _without(text, r"[\p{P}\p{S}]+")})
            .withColumns({"n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                          "gap": F.col("_length") - F.col("word_chars"),
                          "other": F.col("word_chars") - F.col("capital") - F.col("digit") - F.col("mark")})
            .drop("_length", "_lines"))


def repeated_words(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_repeat_words``: words inside windows of 8 words found twice or more in the text."""
    # A window's hash comes from those of its halves, so each word is hashed once.
    docs = docs.withColumn("_windows", F.transform("words", lambda w: F.xxhash64(w)))
    width = 1
    while width < WINDOW:
        docs = docs.withColumn("_windows", F.transform("_windows", lambda h, i: F.xxhash64(
            h, F.get("_windows", i + width))))
        width *= 2
    whole = F.greatest(F.lit(0), F.size("words") - WINDOW + 1)
    docs = docs.withColumn("_windows", F.slice("_windows", F.lit(1), whole))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    docs = docs.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))

    def same(k: Column, other: Column) -> Column:
        return F.coalesce(F.get("_sorted", k)["h"] == F.get("_sorted", other)["h"], F.lit(False))

    found = F.filter("_sorted", lambda w, k: same(k, k - 1) | same(k, k + 1))
    docs = docs.withColumn("_starts", F.sort_array(F.transform(found, lambda w: w["i"])))
    # Each window adds the words up to the next one's start; the last adds all of its own.
    covered = F.aggregate(F.transform("_starts", lambda s, k: F.least(
        F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - s, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "_windows", "_sorted", "_starts")


def learn_references(docs: DataFrame, common: int = 20) -> list[dict]:
    """For each language in ``lang``: the share of each character class and of its most common words.

    All documents count.  The common words come from a frequent-items sketch, so a
    task passes on a few thousand words per language at most.
    """
    measured = measure(docs.where("lang is not null").select("lang", "text"))
    classes = measured.groupBy("lang").agg(*[F.sum(c).alias(c) for c in CLASSES], F.sum("n_words").alias("n_words"))
    words = (docs.where("lang is not null").select("lang", F.explode(F.split(F.lower("text"), GAP)).alias("word"))
             .groupBy("lang").agg(F.expr(f"approx_top_k(word, {common}, 8192)").alias("top")))
    references = []
    for row in classes.join(words, "lang").where("n_words > 0").orderBy("lang").collect():
        total = sum(row[c] for c in CLASSES)
        shares = {t["item"]: t["count"] / row.n_words for t in row.top if t["item"]}
        references.append({"lang": row.lang, "classes": [row[c] / total for c in CLASSES], "words": shares})
    return references


def _term(p: Column, q: Column) -> Column:
    """What one bin with p > 0 adds to twice the divergence, less the q it would add if p were 0."""
    return p * F.log2(2 * p / (p + q)) + F.when(q > 0, q * F.log2(2 * q / (p + q))).otherwise(0.0) - q


def _distance(terms: Column) -> Column:
    return F.sqrt(F.greatest(F.lit(0.0), (terms + 1) / 2))


def _distance_without_common(reference: dict) -> float:
    """The word distance between a language and a text that has none of its common words."""
    left = max(0.0, 1 - sum(reference["words"].values()))
    missing = math.log2(2 / (1 + left)) + (left * math.log2(2 * left / (1 + left)) if left else 0.0)
    return math.sqrt(max(0.0, (missing + 1 - left) / 2))


def add_distances(docs: DataFrame, references: list[dict]) -> DataFrame:
    """``docs`` with ``class_distance`` and ``word_distance`` (0 to 1) to the nearest language.

    ``word_distance_share`` is the least share of the distance that a text without common
    words has; it is null where some language would have too few of them to tell.  All
    three are null without words or without references.
    """
    if not references:
        return docs.withColumns({n: F.lit(None).cast("double") for n in (
            "class_distance", "word_distance", "word_distance_share")})
    total = sum((F.col(c) for c in CLASSES), F.lit(0))
    by_class = [_distance(sum((F.when(F.col(c) > 0, _term(F.col(c) / total, F.lit(q))).otherwise(-q)
                               for c, q in zip(CLASSES, r["classes"])), F.lit(0.0)) + (sum(r["classes"]) - 1))
                for r in references]
    vocabulary = sorted({w for r in references for w in r["words"]})
    docs = docs.withColumn("_common", F.filter(
        F.split(F.lower(F.array_join("words", " ")), " "), lambda w: w.isin(vocabulary)))
    docs = docs.withColumn("_shares", F.transform(F.array_distinct("_common"), lambda w: F.struct(
        w.alias("word"), (F.size(F.filter("_common", lambda v: v == w)) / F.col("n_words")).alias("p"))))
    rest = 1 - F.size("_common") / F.col("n_words")
    by_word = []
    for r in references:
        shares = F.create_map(*[F.lit(x) for pair in r["words"].items() for x in pair])
        left = 1 - sum(r["words"].values())
        expected = F.transform("_shares", lambda s: _term(
            s["p"], F.coalesce(F.try_element_at(shares, s["word"]), F.lit(0.0))))
        terms = F.aggregate(expected, F.lit(0.0), lambda a, term: a + term)
        by_word.append(_distance(terms + F.when(rest > 0, _term(rest, F.lit(left))).otherwise(-left)))
    docs = docs.withColumn("_by_word", F.when(F.col("n_words") > 0, F.array(*by_word)))
    covered = min(sum(r["words"].values()) for r in references)
    shares = F.array(*[F.get("_by_word", i) / (_distance_without_common(r) or 1.0) for i, r in enumerate(references)])
    nearest = {"class_distance": F.array_min(F.array(*by_class)), "word_distance": F.array_min("_by_word"),
               "word_distance_share": F.when(F.col("n_words") * covered >= MIN_COMMON_WORDS, F.array_min(shares))}
    return docs.withColumns({n: F.when(F.col("n_words") > 0, d) for n, d in nearest.items()}).drop(
        "_common", "_shares", "_by_word")


def judge(docs: DataFrame, references: list[dict]) -> DataFrame:
    """``docs`` with all counts, ``base_failed`` and ``kept``.

    The fixed limits fail texts of fewer than 20 words and texts of which more than
    30% of the words are repeated.  The distances judge texts of 50 words or more.
    """
    judged = add_distances(repeated_words(measure(docs)), references)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    strange = (F.col("n_words") >= MIN_WORDS) & ((F.col("class_distance") > MAX_CLASS_DISTANCE)
                                                 | (F.col("word_distance") > MAX_WORD_DISTANCE)
                                                 | F.coalesce(F.col("word_distance_share") > MAX_WORD_DISTANCE_SHARE,
                                                              F.lit(False)))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce(strange, F.lit(False)))
