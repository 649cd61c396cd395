"""The reporting job over a daily feed that keeps changing.

Every run keeps what each file of the feed adds to each location, beside a record of the files.
The next run reads only files that are new or changed, drops what removed ones had added, and
makes summaries and reports from the totals.  Record, totals and reports are published together,
so a run that was stopped leaves the one before it in force and counts no file twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from martkit.operators import reporting as R
from martkit.sources.storage import MARKER, job_folder, publish_run, read_markers
from martkit.sources.tables import REPORTING_TABLES, load_tables, table_path

DIMENSIONS = tuple(name for name in REPORTING_TABLES if name != "epidemiology")
FILE = ["path", "modificationTime", "length"]


def _plain(path: Column) -> Column:
    """The same text for a file, however Spark names it."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def list_files(spark: SparkSession, paths: Sequence[str], daily: bool) -> DataFrame:
    """Path, change time and size of the files under ``paths``, which are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    return files.select(_plain(F.col("path")).alias("path"), "modificationTime", "length",
                        F.lit(daily).alias("daily"))


def file_totals(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """What each of the daily files adds to each location's confirmed, deceased and tested total."""
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rows = spark.read.parquet(*paths).withColumn("path", _plain(name))
    counts = R.purge_empty(rows).where(R.active()).select("path", "location_key", *R.cleaned_counts(rows))
    return counts.groupBy("path", "location_key").agg(
        *[F.sum(total.removesuffix("_sum")).alias(total) for total in R.SUMS])


def latest_run(spark: SparkSession, series: str) -> int:
    """The number of the last complete run of a series, 0 if there is none."""
    try:
        runs = read_markers(spark, f"{job_folder(spark, series)}/run=*/{MARKER}")
        return runs.agg(F.max(F.regexp_extract("run", r"run=(\d+)$", 1).cast("int"))).first()[0] or 0
    except AnalysisException:
        return 0


def refresh(spark: SparkSession, daily_files: Sequence[str], tables_dir: str, series: str) -> DataFrame:
    """Bring the reports up to date with the feed as it is now, and return all three as one table.

    ``daily_files`` names every Parquet file or folder of the feed, ``tables_dir`` holds the location
    tables, and ``series`` names the sequence of runs to continue.  The result is that of
    ``reporting_refresh`` over these files, whatever earlier runs had seen.
    """
    last = latest_run(spark, series)
    before = job_folder(spark, series, str(last))
    files = list_files(spark, daily_files, True).union(
        list_files(spark, [table_path(tables_dir, n) for n in DIMENSIONS], False))
    known = spark.read.parquet(f"{before}/files") if last else files.limit(0)
    fresh = files.join(known, FILE, "left_anti")
    if last and fresh.isEmpty() and known.join(files, FILE, "left_anti").isEmpty():
        return _reports(spark, before)

    folder = job_folder(spark, series, str(last + 1))
    to_read = [row.path for row in fresh.where("daily").select("path").collect()]
    kept = files.where("daily").join(known, FILE, "left_semi").select("path")

    def totals() -> DataFrame:
        parts = [file_totals(spark, to_read)] if to_read else []
        if last:
            parts.append(spark.read.parquet(f"{before}/file_totals").join(kept, "path", "left_semi"))
        return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    def summary(level: str) -> DataFrame:
        sums = read("file_totals").groupBy("location_key").agg(*[F.sum(c).alias(c) for c in R.SUMS])
        return R.level_summary(sums.join(R.locations(tables["location_index"]), "location_key"), level)

    tables = load_tables(spark, tables_dir, DIMENSIONS)
    publish_run(spark, folder, {
        "files": files,
        "location_profile": R.location_profile(*(tables[n] for n in ("location_index", "geography", "demographics"))),
        "file_totals": totals,
        **{f"summary_{level}": lambda level=level: summary(level) for level in R.LEVELS},
        **{f"report_{level}": lambda level=level: R.report(read(f"summary_{level}"), read("location_profile"), level)
           for level in R.LEVELS},
    }, waves=[["files", "location_profile", "file_totals"], [f"summary_{level}" for level in R.LEVELS],
              [f"report_{level}" for level in R.LEVELS]])
    return _reports(spark, folder)


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return R.union_reports({level: spark.read.parquet(f"{folder}/report_{level}") for level in R.LEVELS})
