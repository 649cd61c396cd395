"""What a location's daily history really holds: gaps, days counted once, corrections, and
lasting changes of level.

Every operator collapses the feed to one row for each location and date before a window or a
Python function sees it, so what a location brings along is bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions import cleaning as C


def reporting_gaps(fact: DataFrame) -> DataFrame:
    """Unbroken runs of dates without a row, between a location's first and last date."""
    dates = fact.where(F.col("date").isNotNull()).select("location_key", "date").distinct()
    following = dates.withColumn("next", F.lead("date").over(
        Window.partitionBy("location_key").orderBy("date")))
    return following.select(
        "location_key", F.date_add("date", 1).alias("gap_start"), F.date_sub("next", 1).alias("gap_end"),
        (F.datediff("next", "date") - 1).alias("days")).where("days > 0")


def daily_maxima(fact: DataFrame) -> DataFrame:
    """One row for each location and date: the largest counts sent, and all confirmed cases sent."""
    return fact.where(F.col("date").isNotNull()).groupBy("location_key", "date").agg(
        F.max("new_confirmed").alias("new_confirmed"), F.max("new_deceased").alias("new_deceased"),
        F.max("new_tested").alias("new_tested"), F.sum("new_confirmed").alias("sent_confirmed"))


def totals_of_days(days: DataFrame) -> DataFrame:
    """Totals of ``daily_maxima`` for locations with cases, and what repeated days had added."""
    totals = days.groupBy("location_key").agg(
        F.count(F.lit(1)).alias("days"), F.sum("new_confirmed").alias("new_confirmed_sum"),
        F.sum("new_deceased").alias("new_deceased_sum"), F.sum("new_tested").alias("new_tested_sum"),
        F.sum("sent_confirmed").alias("sent"))
    return totals.where("new_confirmed_sum > 0").select(
        "location_key", "days", "new_confirmed_sum", "new_deceased_sum", "new_tested_sum",
        C.decimal_ratio("new_deceased_sum", "new_confirmed_sum").alias("deceased_percentage_over_confirmed"),
        (F.col("sent") - F.col("new_confirmed_sum")).alias("confirmed_overcount"))


def corrected_counts(feed: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Daily counts with negative corrections taken back from the nearest earlier days.

    ``reported`` is the largest positive plus the smallest negative count sent for a date.  The
    running total of ``corrected`` never exceeds a later running total of ``reported``, nor falls
    below 0.  Cells that are no signed integer are ignored.
    """
    cells = feed.select("location_key", C.parse_date("date").alias("date"), *[
        C.signed_count(m).alias(f"n{i}") for i, m in enumerate(measures)])
    # NULL where no cell counts, which greatest() and least() alone would read as 0.
    days = cells.where(F.col("date").isNotNull()).groupBy("location_key", "date").agg(*[
        F.when(F.max(f"n{i}").isNotNull(), F.greatest(F.max(f"n{i}"), F.lit(0)) + F.least(F.min(f"n{i}"), F.lit(0)))
        .alias(f"n{i}") for i in range(len(measures))])
    reported = days.repartition("location_key").select("location_key", "date", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"n{i}").alias("reported")) for i, m in enumerate(measures)]))
    ).where(F.col("reported").isNotNull())
    history = Window.partitionBy("location_key", "measure")
    # The smallest total of all later dates is a running minimum from the last date backwards.
    backwards = history.orderBy(F.desc("date"))
    total = F.sum(F.col("reported").cast("decimal(28,0)")).over(history.orderBy("date"))
    reached = F.greatest(F.min("total").over(backwards), F.lit(0))
    return (reported.withColumn("total", total).withColumn("reached", reached)
            .select("location_key", "measure", "date", "reported",
                    (F.col("reached") - F.lead("reached", 1, 0).over(backwards)).cast("long").alias("corrected")))


def cut_points(values: np.ndarray, shortest: int, price: float) -> list[int]:
    """Where to cut ``values`` into segments of at least ``shortest``, at the lowest cost.

    The cost is the sum of squared distances to the segments' means, plus ``price`` for each cut.
    Among costs less than 1e-9 apart the fewest cuts win, then the earliest.
    """
    n = len(values)
    total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values ** 2))
    cost = np.full(n + 1, np.inf)
    cuts: list[tuple[int, ...]] = [()] * (n + 1)
    for end in range(shortest, n + 1):
        start = np.arange(0, end - shortest + 1)
        spread = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
        whole = np.where(start > 0, cost[start] + price, 0.0) + spread
        best = np.flatnonzero(whole < whole.min() + 1e-9)
        cuts[end] = min(((*cuts[k], int(k)) if k else () for k in best), key=lambda c: (len(c), c))
        cost[end] = whole[cuts[end][-1] if cuts[end] else 0]
    return list(cuts[n])


def change_points(days: DataFrame, shortest: int = 14, weight: float = 3.0) -> DataFrame:
    """Dates on which a location's ``day_confirmed`` moved to a lasting other level.

    Levels are compared as ln(1 + cases).  A cut must pay for ``weight`` times the day-to-day
    variance times the logarithm of the number of dates.
    """
    def find(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("date")
        cases = group["day_confirmed"].to_numpy(np.float64)
        cuts: list[int] = []
        if len(cases) >= 2 * shortest and cases.min() < cases.max():
            level = np.log1p(cases)
            variance = np.mean(np.diff(level) ** 2) / 2
            cuts = cut_points(level, shortest, weight * variance * np.log(len(cases)))
        means = [part.mean() for part in np.split(cases, cuts)]
        return pd.DataFrame({"location_key": group["location_key"].iloc[0],
                             "change_date": group["date"].iloc[cuts].to_numpy(),
                             "mean_before": means[:-1], "mean_after": means[1:]})

    return days.groupBy("location_key").applyInPandas(
        find, "location_key string, change_date date, mean_before double, mean_after double")
