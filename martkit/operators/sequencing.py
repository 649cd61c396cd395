"""Consecutive numbering in a total order without funnelling rows through one task.

A window with an ORDER BY and no PARTITION BY moves every row into a
single partition.  Here the rows are range partitioned on the ordering
instead, numbered inside each partition, and shifted by the number of rows
in all earlier partitions.  The per-partition counts are one row per
partition, so the offset table that is broadcast is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.sources.storage import work_root


def number_rows(df: DataFrame, order: list[Column | str], name: str = "position",
                start: int | Column = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``, which must be a total order.

    ``start`` may be a literal or a column literal.  The range-partitioned
    rows are checkpointed to the session's checkpoint folder so that the
    partition counts and the numbered rows come from the same materialised
    partitioning.
    """
    spark = df.sparkSession
    work_root(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (df.repartitionByRange(*order_cols)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"),
    )
    local = tagged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols))
    )
    first = start if isinstance(start, Column) else F.lit(start)
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (first + F.col("_before") + F.col("_local") - 1))
            .drop("_part", "_before", "_local"))
