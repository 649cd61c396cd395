"""Sales analytics over orders and quota history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quota_attainment(quota: DataFrame, orders: DataFrame) -> DataFrame:
    """Each quota row with the exact value of orders booked in [QuotaDate, QuotaDate + 3 months).

    Orders are first summed per salesperson and day (the partial aggregate
    absorbs a salesperson with a large share of all orders).  Each quota row
    lists the calendar months its window touches (at most four), and the
    daily totals join on (salesperson, month) before the exact day filter,
    so a quota row only meets the days of those months.
    """
    daily = (orders.filter(F.col("SalesPersonID").isNotNull())
             .groupBy(F.col("SalesPersonID").alias("BusinessEntityID"),
                      F.to_date("OrderDate").alias("day"))
             .agg(F.sum("TotalDue").alias("day_total"))
             .withColumn("month", F.trunc("day", "month")))
    windows = (quota.select("BusinessEntityID", "QuotaDate")
               .withColumn("_end", F.add_months("QuotaDate", 3))
               .withColumn("month", F.explode(F.sequence(
                   F.trunc("QuotaDate", "month"), F.trunc(F.date_sub("_end", 1), "month"),
                   F.expr("INTERVAL 1 MONTH")))))
    totals = (windows.join(daily, ["BusinessEntityID", "month"])
              .filter((F.col("day") >= F.col("QuotaDate")) & (F.col("day") < F.col("_end")))
              .groupBy("BusinessEntityID", "QuotaDate")
              .agg(F.sum("day_total").alias("orders_total")))
    zero = F.lit(0).cast("decimal(29,4)")
    return (quota.select("BusinessEntityID", "QuotaDate", "SalesQuota")
            .join(totals, ["BusinessEntityID", "QuotaDate"], "left")
            .withColumn("orders_total", F.coalesce(F.col("orders_total").cast("decimal(29,4)"),
                                                   zero))
            .withColumn("attainment", F.when(
                F.col("SalesQuota") != 0,
                # a narrower dividend keeps 14 decimals in the quotient before rounding
                F.try_divide(F.col("orders_total").cast("decimal(24,4)"), F.col("SalesQuota")))
                .cast("decimal(18,4)")))
