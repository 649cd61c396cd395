"""Jobs that judge and repair the daily history of locations.

Each takes (spark, tables_dir), the folder of the raw reporting tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import history as H
from martkit.operators import reporting as R
from martkit.operators.analytics import day_totals
from martkit.sources.storage import input_files, job_folder, publish_run, read_published
from martkit.sources.tables import load_table, load_tables, table_path

FEED = ("epidemiology", "location_index")
MEASURES = ("new_confirmed", "new_deceased", "new_tested")


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, FEED)
    return R.daily_fact(R.purge_empty(t["epidemiology"]), t["location_index"])


def _locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.locations(load_table(spark, tables_dir, "location_index"))


def _published(spark: SparkSession, tables_dir: str, job: str, table: DataFrame) -> DataFrame:
    """``table`` written as the job's result over the feed as it is now, or found from before."""
    digest, _ = input_files(spark, [table_path(tables_dir, n) for n in FEED])
    folder = job_folder(spark, job, digest)
    publish_run(spark, folder, {job: table})
    return read_published(spark, folder, job)


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a location sent nothing, which trends and averages shouldn't be trusted over."""
    gaps = H.reporting_gaps(_fact(spark, tables_dir))
    return gaps.join(_locations(spark, tables_dir), "location_key").select(
        "aggregate_level", "location_key", "gap_start", "gap_end", "days")


def totals_counted_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals and fatality ratio of every location with each day counted once, however often it was sent.

    The daily counts are written as a table of their own.
    """
    days = _published(spark, tables_dir, "daily_counts", H.daily_maxima(_fact(spark, tables_dir)))
    return H.totals_of_days(days).join(_locations(spark, tables_dir), "location_key").select(
        "aggregate_level", "location_key", "country_name", "days", *R.SUMS, R.RATIO, "confirmed_overcount")


def corrected_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily counts with negative corrections taken back from earlier days, and return them."""
    t = load_tables(spark, tables_dir, FEED)
    feed = t["epidemiology"].join(t["location_index"].select("location_key"), "location_key", "left_semi")
    return _published(spark, tables_dir, "corrected_daily_counts", H.corrected_counts(feed, MEASURES))


def case_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which a location's daily confirmed cases moved to a lasting higher or lower level."""
    return H.change_points(day_totals(_fact(spark, tables_dir)))
