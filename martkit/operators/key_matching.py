"""Finding the known keys that misspelt ones probably mean.

Two texts that differ by at most d insertions, deletions and replacements become equal when
at most d characters are left out of each.  So both sides are joined on such shortened variants,
and only pairs that share one are measured.  Keys are tried with no character left out first, then
with one, then two; a key that has found its nearest ones leaves the search, so variants that many
keys share are met only by those that nothing closer explains.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.sources.storage import saved


def folded(key: Column) -> Column:
    """Without spaces at either end, and with the letters A-Z in lower case."""
    return F.trim(F.translate(key, ascii_uppercase, ascii_lowercase))


def _shortened(texts: Column) -> Column:
    """``texts`` and all that leaving out one character makes of them."""
    fewer = F.flatten(F.transform(texts, lambda t: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
        lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))))
    return F.array_distinct(F.concat(texts, fewer))


def nearest_keys(unknown: DataFrame, known: DataFrame, most: int = 2, characters_each: int = 4) -> DataFrame:
    """The nearest of ``known`` for each of ``unknown`` (both ``location_key``, each key once).

    A known key counts if it differs by at most ``most`` characters and by at most one for every
    ``characters_each`` of the unknown key.  Returns location_key, nearest_key (the first one in
    binary order), distance, and candidates, the number of known keys at that distance; NULL, NULL
    and 0 where none is near enough.
    """
    known = known.select(F.col("location_key").alias("known"), folded(F.col("location_key")).alias("right"))
    keys = unknown.select("location_key", folded(F.col("location_key")).alias("left"))
    longest = F.broadcast(known.agg(F.max(F.length("right")).alias("longest")))
    open_keys = saved(keys.join(longest, F.length("left") <= F.col("longest") + most), "unknown_keys")
    left, right, found = F.array("left"), F.array("right"), []
    for distance in range(most + 1):
        allowed = open_keys.where(F.length("left") >= distance * characters_each)
        pairs = (allowed.withColumn("variant", F.explode(left))
                 .join(known.withColumn("variant", F.explode(right)), "variant")
                 .where(F.levenshtein("left", "right") == distance)
                 .select("location_key", "known").distinct())
        hits = saved(pairs.groupBy("location_key").agg(
            F.min("known").alias("nearest_key"), F.lit(distance).alias("distance"),
            F.count(F.lit(1)).alias("candidates")), "nearest_keys")
        found.append(hits)
        open_keys = open_keys.join(hits, "location_key", "left_anti")
        left, right = _shortened(left), _shortened(right)
    return unknown.join(reduce(DataFrame.union, found), "location_key", "left").select(
        "location_key", "nearest_key", "distance", F.coalesce("candidates", F.lit(0)).alias("candidates"))
