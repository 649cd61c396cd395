"""Sharing orders among the people who held a territory on the order's date.

Orders collapse to one row for each territory and date first.  Who held a territory for a time
then gets the difference between two running totals, so no order or date is paired with the
people who held the territory on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOLDING = ["BusinessEntityID", "TerritoryID"]
#: Shares keep so many decimals until they are added up, whatever the order of rows.
SHARE = "decimal(38,14)"


def holdings(history: DataFrame) -> DataFrame:
    """Unbroken times, first to last date, over which someone held a territory; they never overlap."""
    rows = history.select(*HOLDING, F.to_date("StartDate").alias("first"), F.coalesce(
        F.to_date("EndDate"), F.lit("9999-12-30").cast("date")).alias("last")).where("first <= last")
    earlier = Window.partitionBy(*HOLDING).orderBy("first", "last")
    reached = F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first") <= reached, 0).otherwise(1)
    return (rows.withColumn("opens", opens).withColumn("time", F.sum("opens").over(earlier))
            .groupBy(*HOLDING, "time").agg(F.min("first").alias("first"), F.max("last").alias("last")))


def territory_days(orders: DataFrame, held: DataFrame) -> DataFrame:
    """Each territory's dates from its first to its last order: orders, amount and holders."""
    days = orders.groupBy("TerritoryID", F.to_date("OrderDate").alias("date")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("TotalDue").alias("due"))
    spans = days.groupBy("TerritoryID").agg(F.min("date").alias("from"), F.max("date").alias("to"))
    calendar = spans.select("TerritoryID", F.explode(F.sequence("from", "to")).alias("date"))
    starts = held.join(spans, "TerritoryID").where("first <= to and last >= from")
    changes = (starts.select("TerritoryID", F.greatest("first", "from").alias("date"), F.lit(1).alias("more"))
               .union(starts.select("TerritoryID", F.date_add("last", 1), F.lit(-1)))
               .groupBy("TerritoryID", "date").agg(F.sum("more").alias("more")))
    so_far = Window.partitionBy("TerritoryID").orderBy("date")
    return (calendar.join(days, ["TerritoryID", "date"], "left").join(changes, ["TerritoryID", "date"], "left")
            .withColumn("holders", F.sum(F.coalesce("more", F.lit(0))).over(so_far)).drop("more"))


def territory_credit(history: DataFrame, held: DataFrame, days: DataFrame) -> DataFrame:
    """Orders and credit of everyone for each territory in their history.

    ``held`` is ``holdings(history)`` and ``days`` is ``territory_days``.  With n holders on its
    date, each gets the order and an nth of its TotalDue.
    """
    so_far = Window.partitionBy("TerritoryID").orderBy("date")
    shared = F.col("holders") > 0

    def total(value: Column, kind: str) -> Column:
        return F.sum(F.coalesce(F.when(shared, value), F.lit(0)).cast(kind)).over(so_far).cast(kind)

    share = F.col("due").cast("decimal(24,4)") / F.when(shared, F.col("holders")).cast("decimal(12,0)")
    running = days.select("TerritoryID", "date", total(F.col("orders"), "long").alias("orders"),
                          total(share, SHARE).alias("credit"))
    spans = running.groupBy("TerritoryID").agg(F.min("date").alias("from"), F.max("date").alias("to"))
    times = (held.join(spans, "TerritoryID").where("first <= to and last >= from")
             .select(*HOLDING, F.least("last", "to").alias("until"), F.date_sub("first", 1).alias("before")))
    ends = running.select("TerritoryID", F.col("date").alias("until"), "orders", "credit")
    starts = running.select("TerritoryID", F.col("date").alias("before"), F.col("orders").alias("orders_before"),
                            F.col("credit").alias("credit_before"))
    earned = (times.join(ends, ["TerritoryID", "until"]).join(starts, ["TerritoryID", "before"], "left")
              .groupBy(*HOLDING).agg(
                  F.sum(F.col("orders") - F.coalesce("orders_before", F.lit(0))).alias("orders"),
                  F.sum(F.col("credit") - F.coalesce("credit_before", F.lit(0))).alias("credit")))
    return history.select(*HOLDING).distinct().join(earned, HOLDING, "left").select(
        *HOLDING, F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce(F.col("credit").cast("double"), F.lit(0.0)).alias("credit"))
