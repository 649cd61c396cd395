"""Streaming versions of the daily reporting jobs.

Each job reads the raw daily feed as a stream of files, applies exactly the
batch rules (purge, activity test, match to the static location index,
typing) and keeps its progress in a checkpoint folder, so a restart resumes
after the last committed micro-batch: no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from martkit.functions import cleaning as C
from martkit.operators import reporting as R
from martkit.sources.storage import mark_published, read_markers


def daily_fact_sink(stream: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Append the typed daily fact of every arriving row to a table partitioned by level.

    The file sink commits each micro-batch's files in its own log, and the
    checkpoint records which source files were consumed, so after a restart
    each row is written exactly once.  Returns the sink table as it stands.
    """
    fact = R.daily_fact(R.purge_empty(stream), index)
    q = (fact.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{folder}/_checkpoint")
         .option("path", f"{folder}/daily_fact")
         .partitionBy("aggregate_level")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return (stream.sparkSession.read.schema(fact.schema).parquet(f"{folder}/daily_fact")
            .select(*R.FACT_COLUMNS))


def running_totals(stream: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Keep per-location totals current as rows arrive; return the latest snapshot.

    The aggregation state lives in the checkpoint's state store, so totals
    do not depend on how rows were split into micro-batches.  Every batch
    writes the complete current totals to its own snapshot folder and marks
    it when finished; readers take the newest marked snapshot.  Rows are summed
    by key first, so a hot location meets the index as one row.
    """
    levels = R.locations(index).select("location_key", "aggregate_level")
    totals = (R.active_facts(R.purge_empty(stream)).groupBy("location_key")
              .agg(F.sum("new_confirmed").alias("new_confirmed_sum"),
                   F.sum("new_deceased").alias("new_deceased_sum"),
                   F.sum("new_tested").alias("new_tested_sum")))

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        target = f"{folder}/snapshots/batch={batch_id:012d}"
        batch.join(levels, "location_key").write.mode("overwrite").parquet(f"{target}/totals")
        mark_published(batch.sparkSession, target, ["totals"])

    q = (totals.writeStream.outputMode("complete")
         .option("checkpointLocation", f"{folder}/_checkpoint")
         .foreachBatch(write_snapshot).trigger(availableNow=True).start())
    q.awaitTermination()
    return latest_totals(stream.sparkSession, folder)


def latest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Summary rows (with cases) from the newest complete snapshot."""
    try:
        marks = read_markers(spark, f"{folder}/snapshots/batch=*/_published")
    except AnalysisException:
        return spark.createDataFrame(
            [], "aggregate_level string, location_key string, new_confirmed_sum bigint, "
                "new_deceased_sum bigint, new_tested_sum bigint, "
                "deceased_percentage_over_confirmed decimal(18,4)")
    newest = marks.agg(F.max("run")).first()[0]
    totals = spark.read.parquet(f"{newest}/totals")
    return (totals.filter(F.col("new_confirmed_sum") > 0)
            .select("aggregate_level", "location_key", "new_confirmed_sum", "new_deceased_sum",
                    "new_tested_sum",
                    C.decimal_ratio("new_deceased_sum", "new_confirmed_sum")
                    .alias(R.RATIO)))


def closed_monthly_trend(stream: DataFrame, index: DataFrame, folder: str,
                         lateness: str = "31 days") -> DataFrame:
    """Monthly per-country totals, emitted once the stream has moved past the month.

    The event time is the start of the row's month.  With a ``lateness``
    of 31 days a month closes when rows two months later arrive; rows for a
    month that has already closed are dropped as too late, and months still
    open when the stream stops are not emitted.  Rows without a valid date
    cannot be placed in a month and are left out.
    """
    countries = (R.locations(index).filter(F.col("aggregate_level") == "country")
                 .select("location_key", "country_name"))
    rows = (R.active_facts(R.purge_empty(stream)).filter(F.col("date").isNotNull())
            .join(countries, "location_key")
            .withColumn("month_start", F.trunc("date", "month").cast("timestamp")))
    monthly = (rows.withWatermark("month_start", lateness)
               .groupBy("location_key", "country_name", "month_start")
               .agg(F.sum("new_confirmed").alias("sum_new_confirmed"),
                    F.sum("new_deceased").alias("sum_new_deceased"),
                    F.count(F.lit(1)).alias("rows")))
    q = (monthly.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{folder}/_checkpoint")
         .option("path", f"{folder}/monthly")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    out = stream.sparkSession.read.schema(monthly.select(
        "location_key", "country_name", "month_start", "sum_new_confirmed", "sum_new_deceased",
        "rows").schema).parquet(f"{folder}/monthly")
    return out.select(
        "location_key", "country_name",
        F.year("month_start").alias("year"), F.month("month_start").alias("month_number"),
        F.date_format("month_start", "MMMM").alias("month_name"),
        "sum_new_confirmed", "sum_new_deceased", "rows")
