"""Resolving chains of merge requests to each source's final survivor.

Chains are followed by pointer doubling: every id keeps a pointer and a hop
count, and each round replaces the pointer of an unresolved id with its
target's pointer, adding the target's hops.  The reach of a pointer doubles
per round, so a chain of length L resolves in about log2(L) rounds of one
join each, whatever the length.  An id whose walk revisits an id never
reaches an end; after enough rounds to cover every possible chain it is
reported with NULL.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.sources.storage import work_root


def latest_request_per_source(requests: DataFrame) -> DataFrame:
    """For each source, the request with the latest ``requested_at`` (ties: larger request_id).

    A maximum over (requested_at, request_id, to_id) structs rather than a
    window: the aggregate combines partially before the shuffle, so a source
    named by a large share of all requests never lands whole in one task.  A
    NULL ``requested_at`` sorts below every time, as in a descending sort.
    """
    valid = requests.filter(F.col("from_id").isNotNull() & F.col("to_id").isNotNull()
                            & (F.col("from_id") != F.col("to_id")))
    latest = F.max(F.struct("requested_at", "request_id", "to_id"))
    return (valid.groupBy("from_id").agg(latest.alias("_latest"))
            .select("from_id", F.col("_latest.to_id").alias("next_id")))


def resolve_chains(requests: DataFrame) -> DataFrame:
    """One row per source: ``final_id`` and ``hops``, NULL for both on a cycle."""
    spark = requests.sparkSession
    work_root(spark)
    edges = latest_request_per_source(requests).checkpoint(eager=True)
    sources = edges.select(F.col("from_id").alias("_s"))
    state = (edges.join(sources, F.col("next_id") == F.col("_s"), "left")
             .select("from_id", F.col("next_id").alias("target"),
                     F.lit(1).alias("hops"), F.col("_s").isNull().alias("done")))
    n = edges.count()
    rounds = max(1, math.ceil(math.log2(n + 1)) + 1)
    for _ in range(rounds):
        if state.filter(~F.col("done")).limit(1).count() == 0:
            break
        nxt = state.select(F.col("from_id").alias("_t"), F.col("target").alias("_tt"),
                           F.col("hops").alias("_th"), F.col("done").alias("_td"))
        state = (state.join(nxt, (F.col("target") == F.col("_t")) & ~F.col("done"), "left")
                 .select("from_id",
                         F.when(F.col("done"), F.col("target")).otherwise(F.col("_tt"))
                         .alias("target"),
                         F.when(F.col("done"), F.col("hops"))
                         .otherwise(F.col("hops") + F.col("_th")).alias("hops"),
                         F.when(F.col("done"), True).otherwise(F.col("_td")).alias("done"))
                 .checkpoint(eager=True))
    return state.select(
        "from_id",
        F.when(F.col("done"), F.col("target")).alias("final_id"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"))
