"""Jobs about where locations lie and which ones a report is about.

Each takes (spark, tables_dir), the folder of the raw reporting tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import cleaning as C
from martkit.operators import reporting as R
from martkit.operators.key_matching import nearest_keys
from martkit.operators.peers import nearest_others
from martkit.operators.proximity import near_totals
from martkit.plans import reporting
from martkit.sources.storage import saved
from martkit.sources.tables import load_table


def cases_near_county(spark: SparkSession, tables_dir: str, radius_km: float = 500) -> DataFrame:
    """Confirmed cases that other counties within ``radius_km`` report, across all borders."""
    near = near_totals(reporting.summary_county(spark, tables_dir), load_table(spark, tables_dir, "geography"),
                       "new_confirmed_sum", radius_km)
    return near.toDF("location_key", "new_confirmed_sum", "near_counties", "near_confirmed_sum")


def report_by_locality(spark: SparkSession, tables_dir: str, country_name: str | None = "",
                       state: str | None = "") -> DataFrame:
    """The state report for localities alone, with their names; filters work as there."""
    localities = load_table(spark, tables_dir, "location_index").where(~C.is_blank("locality_code")).select(
        "location_key", F.coalesce("locality_name", F.lit("")).alias("locality"))
    found = reporting.report_state(spark, tables_dir, country_name, state).join(localities, "location_key")
    names = ["location_key", "country_name", "state", "locality"]
    return found.select(*names, *[c for c in R.report_columns("state") if c not in names]).orderBy(
        "country_name", "state", F.desc("new_confirmed_sum"), "location_key")


def nearest_location_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known location that each unmatched key of the daily feed probably means."""
    unmatched = reporting.unmatched_fact_keys(spark, tables_dir).select("location_key")
    return nearest_keys(unmatched, load_table(spark, tables_dir, "location_index").select("location_key"))


def fatality_vs_peers(spark: SparkSession, tables_dir: str, count: int = 20) -> DataFrame:
    """Each location's fatality ratio beside those of the ``count`` locations of its level most like it in age."""
    people = reporting.location_profile(spark, tables_dir).groupBy("location_key").agg(
        *[F.max(c).alias(c) for c in R.PROFILE_GATE])
    shares = [(C.decimal_ratio(band, "population") * 10_000).cast("bigint").alias(band) for band in R.SENIOR_BANDS]
    totals = reporting._totals(spark, tables_dir).where("new_confirmed_sum > 0").select(
        "aggregate_level", "location_key", C.decimal_ratio("new_deceased_sum", "new_confirmed_sum").alias("ratio"))
    known = saved(totals.where("ratio is not null").join(people.select("location_key", *shares), "location_key"),
                  "aged_locations")
    near = nearest_others(known, "aggregate_level", "location_key", list(R.SENIOR_BANDS), "ratio", count)
    compared = near.withColumnRenamed("ratio", "peer_ratio").join(known.select("location_key", "ratio"), "location_key")
    found = compared.groupBy("location_key").agg(
        F.count(F.lit(1)).alias("peers"), F.count_if(F.col("peer_ratio") < F.col("ratio")).alias("peers_below"),
        F.percentile(F.col("peer_ratio").cast("double"), F.lit(0.5)).alias("peer_median"))
    return known.join(found, "location_key", "left").select(
        "aggregate_level", "location_key", "ratio", F.coalesce("peers", F.lit(0)).cast("bigint").alias("peers"),
        F.coalesce("peers_below", F.lit(0)).cast("bigint").alias("peers_below"), "peer_median")
