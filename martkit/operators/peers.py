"""Finding the rows that are most like each row in a few whole numbers.

Points are put in an order that keeps near ones together and dealt into blocks of equal size.
Each point first measures how far its nearest ones in its own block are.  That tells which blocks
can hold any that are as near, mostly a few, and the point is compared with those alone.  The
result is exact, and what moves between tasks grows with the number of points.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.sequencing import number_rows
from martkit.sources.storage import saved


def _apart(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances, a row for each point and a column for each other."""
    return sum((points[:, None, i] - others[None, :, i]) ** 2 for i in range(points.shape[1]))


def nearest_others(points: DataFrame, group: str, key: str, axes: list[str], carried: str, count: int,
                   block_size: int = 1000) -> DataFrame:
    """``key, place, <carried>``: what the ``count`` nearest others of each point carry, from place 1.

    ``points`` has one row for each ``key``; ``axes`` are bigint columns of 0 or more.  Others are
    of the same ``group``, compared by squared Euclidean distance, then by ``key``.  A group with
    fewer others gives all of them; a point without others has no rows.  ``block_size`` different
    points are compared with each other at once.
    """
    points = saved(points.select(group, key, *axes, carried), "points")
    top = int(points.agg(F.max(F.greatest(*axes))).first()[0] or 0).bit_length()
    wide = top > 30  # squares don't fit in 64 bits
    number, kind, endless = ("decimal(38,0)", object, 10 ** 38 - 1) if wide else ("bigint", np.int64, 2 ** 63 - 1)

    def squared(gaps: list[Column]) -> Column:
        return reduce(add, [g * g for g in gaps]).cast(number)

    def typed(c: str) -> Column:
        return F.col(c).cast("decimal(19,0)" if wide else "bigint")

    # Equal points share a spot.  Interleaved bits, highest first, order spots by ever smaller cubes.
    bits = " + ".join(f"shiftleft(shiftright({a}, bit) & 1, {i})" for i, a in enumerate(axes))
    cubes = F.expr(f"transform(sequence({top}, 0, -1), bit -> {bits})")
    spots = number_rows(points.select(group, *axes).distinct().withColumn("cubes", cubes), [group, "cubes"], "spot")
    spots = spots.select(group, *axes, "spot", F.floor(F.col("spot") / block_size).alias("block"))

    def reach(block: pd.DataFrame) -> pd.DataFrame:
        own, far = block[axes].to_numpy().astype(kind), np.full(len(block), endless, dtype=kind)
        if len(own) > count:
            for i in range(0, len(own), 256):
                far[i:i + 256] = np.sort(_apart(own[i:i + 256], own), axis=1)[:, count]
        return block.assign(reach=far)

    schema = f"{points.select(group, *axes).schema.simpleString()[7:-1]}, spot bigint, block bigint, reach {number}"
    spots = saved(spots.groupBy(group, "block").applyInPandas(reach, schema), "spots")
    boxes = spots.groupBy(group, "block").agg(
        F.max("reach").alias("most"), *[f(a).alias(f"{a}_{end}") for a in axes for f, end in ((F.min, "low"), (F.max, "high"))])
    others = boxes.drop("most").select(group, F.col("block").alias("at"), *[
        typed(f"{a}_{end}").alias(f"at_{a}_{end}") for a in axes for end in ("low", "high")])
    near = boxes.join(others, group).where(squared([F.greatest(
        F.col(f"at_{a}_low") - typed(f"{a}_high"), typed(f"{a}_low") - F.col(f"at_{a}_high"), F.lit(0)) for a in axes])
        <= F.col("most")).select(group, "block", *[c for c in others.columns if c != group])
    asked = spots.join(near, [group, "block"]).where(squared([F.greatest(
        F.col(f"at_{a}_low") - typed(a), typed(a) - F.col(f"at_{a}_high"), F.lit(0)) for a in axes])
        <= F.col("reach")).select(group, "at", "spot", *axes, "reach")

    def compare(asking: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        own, found = block[axes].to_numpy().astype(kind), []
        for i in range(0, len(asking), 256):
            part = asking.iloc[i:i + 256]
            apart = _apart(part[axes].to_numpy().astype(kind), own)
            most = part["reach"].to_numpy().astype(kind)
            if len(own) > count:
                most = np.minimum(most, np.sort(apart, axis=1)[:, count])
            row, column = np.nonzero(apart <= most[:, None])
            found.append(pd.DataFrame({"spot": part["spot"].to_numpy()[row], "other_spot": block["spot"].to_numpy()[column],
                                       "distance": apart[row, column]}))
        return pd.concat(found) if found else pd.DataFrame({"spot": [], "other_spot": [], "distance": []})

    pairs = asked.groupBy(group, "at").cogroup(spots.toDF(*spots.columns).groupBy(group, "block")).applyInPandas(
        compare, f"spot bigint, other_spot bigint, distance {number}")
    # Of equal points, only the first by key can be among anyone's nearest.
    members = points.join(spots.select(group, *axes, "spot"), [group, *axes]).select(
        "spot", key, carried, F.row_number().over(Window.partitionBy("spot").orderBy(key)).alias("first"))
    by_distance = Window.partitionBy("spot").orderBy("distance", "other")
    nearest = (pairs.join(members.where(F.col("first") <= count + 1).select(
        F.col("spot").alias("other_spot"), F.col(key).alias("other"), carried), "other_spot")
        .select("spot", carried, F.row_number().over(by_distance).alias("rank")).where(F.col("rank") <= count + 1))
    # A point is itself among the nearest of its spot, at the rank it has there by key.
    place = F.col("rank") - F.when(F.col("rank") > F.col("first"), 1).otherwise(0)
    return (members.select("spot", key, "first").join(nearest, "spot").where("rank <> first")
            .select(key, place.alias("place"), carried).where(F.col("place") <= count))
