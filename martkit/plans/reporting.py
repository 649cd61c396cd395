"""Reporting jobs over a folder of raw tables.

Each function takes a ``SparkSession`` and the folder holding
``location_index``, ``geography``, ``demographics`` and ``epidemiology``
(all text) and returns a DataFrame.  Jobs that save tables write them into
a run folder under the session's checkpoint folder and publish the run with
a completion marker, so a stopped job never leaves a half-written result
that readers would accept.
"""

from __future__ import annotations

import hashlib
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions import cleaning as C
from martkit.functions.sql import register_functions
from martkit.operators import reporting as R
from martkit.sources.storage import input_files, job_folder, make_current, publish_run, read_published
from martkit.sources.tables import (
    COUNT_COLUMNS,
    REPORTING_REQUIRED,
    REPORTING_TABLES,
    as_text,
    check_required,
    fill_empty,
    load_table,
    load_tables,
    table_path,
)

# The example arguments the parameterised reports run with.
EXAMPLE_COUNTRY = "Kavellan Republic"
EXAMPLE_STATE = "NO"


def _view_id(tables_dir: str) -> str:
    return hashlib.md5(tables_dir.encode()).hexdigest()[:16]


def _run(spark: SparkSession, tables_dir: str, job: str, names=REPORTING_TABLES) -> str:
    """The folder of the job's run over the tables as they are now."""
    digest, _ = input_files(spark, [table_path(tables_dir, n) for n in names])
    return job_folder(spark, job, digest)


def _raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return load_tables(spark, tables_dir, REPORTING_TABLES)


def _profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _raw(spark, tables_dir)
    return R.location_profile(t["location_index"], t["geography"], t["demographics"])


def _totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _raw(spark, tables_dir)
    return R.location_totals(R.purge_empty(t["epidemiology"]), t["location_index"])


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _raw(spark, tables_dir)
    return R.daily_fact(R.purge_empty(t["epidemiology"]), t["location_index"])


# --------------------------------------------------------------------------- cleaning and intake

def clean_count_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw text of the four count columns, what it cleans to, and how often."""
    epi = load_table(spark, tables_dir, "epidemiology")
    cells = epi.select(F.explode(F.array(*COUNT_COLUMNS)).alias("raw_value"))
    return (cells.groupBy("raw_value").agg(F.count(F.lit(1)).alias("occurrences"))
            .select("raw_value", C.clean_count("raw_value").alias("clean_value"), "occurrences"))


def sql_clean_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table cleaned through SQL calls of the registered cleaner."""
    register_functions(spark)
    epi = load_table(spark, tables_dir, "epidemiology")
    view = f"raw_epidemiology_{_view_id(tables_dir)}"
    epi.createOrReplaceTempView(view)
    return spark.sql(
        "SELECT location_key, date, "
        "fncZeroWhenEmptyOrNotInt(new_confirmed) AS new_confirmed, "
        "fncZeroWhenEmptyOrNotBigInt(new_deceased) AS new_deceased, "
        "clean_count(new_recovered) AS new_recovered, "
        "clean_count(new_tested) AS new_tested "
        f"FROM {view}"
    )


def raw_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each raw reporting table."""
    t = _raw(spark, tables_dir)
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in t.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def fact_preview(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """Any ``n`` raw daily rows, unordered; the limit is the feature."""
    return load_table(spark, tables_dir, "epidemiology").limit(n)


def raw_text_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the four raw tables as text with empty cells as ``''``; return the landed index.

    Required columns are checked on all four tables before anything is
    written; the four landed tables are published together.
    """
    t = {name: as_text(df) for name, df in _raw(spark, tables_dir).items()}
    check_required(t, REPORTING_REQUIRED)
    folder = _run(spark, tables_dir, "raw_text_intake")
    publish_run(spark, folder, {name: fill_empty(df) for name, df in t.items()}, waves=[list(t)])
    return read_published(spark, folder, "location_index")


def raw_column_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, blank, digit and other cells of every raw column, one scan per table."""
    t = _raw(spark, tables_dir)
    check_required(t, REPORTING_REQUIRED)
    parts = []
    for name, df in t.items():
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, c in enumerate(df.columns):
            col = F.col(c).cast("string")
            aggs += [
                F.count_if(col.isNull()).alias(f"n{i}"),
                F.count_if(col.isNotNull() & (F.trim(col) == "")).alias(f"b{i}"),
                F.count_if(C.is_digits(col)).alias(f"d{i}"),
            ]
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{c}', n{i}, b{i}, d{i}" for i, c in enumerate(df.columns))
        long = wide.selectExpr(
            "rows", f"stack({len(df.columns)}, {stack}) AS (column_name, null_cells, "
            "blank_cells, digit_cells)")
        parts.append(long.select(
            F.lit(name).alias("table_name"), "column_name", "rows", "null_cells", "blank_cells",
            "digit_cells",
            (F.col("rows") - F.col("null_cells") - F.col("blank_cells") - F.col("digit_cells"))
            .alias("other_cells")))
    return reduce(lambda a, b: a.unionByName(b), parts)


# --------------------------------------------------------------------------- locations and profile

def location_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every location with its level and names."""
    return R.locations(load_table(spark, tables_dir, "location_index")).select(
        "location_key", "aggregate_level", "country_name", "state", "county")


def location_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations with complete demographics: level, names, coordinates, populations, senior share."""
    return _profile(spark, tables_dir)


def profile_by_level(spark: SparkSession, tables_dir: str, level: str = "state") -> DataFrame:
    """The profile of one level, sorted by its names."""
    return R.profile_by_level(_profile(spark, tables_dir), level)


def locations_missing_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index locations without geography or without demographics."""
    t = _raw(spark, tables_dir)
    geo = t["geography"].select("location_key").distinct().withColumn("has_geography", F.lit(True))
    demo = (t["demographics"].select("location_key").distinct()
            .withColumn("has_demographics", F.lit(True)))
    return (R.locations(t["location_index"]).select("location_key", "aggregate_level")
            .join(geo, "location_key", "left").join(demo, "location_key", "left")
            .select("location_key", "aggregate_level",
                    F.coalesce("has_geography", F.lit(False)).alias("has_geography"),
                    F.coalesce("has_demographics", F.lit(False)).alias("has_demographics"))
            .filter(~F.col("has_geography") | ~F.col("has_demographics")))


def incomplete_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located, described locations the profile drops, with their raw population texts."""
    t = _raw(spark, tables_dir)
    return R.incomplete_candidates(t["location_index"], t["geography"], t["demographics"])


def keyed_location_layout(spark: SparkSession, tables_dir: str, bucket_bytes: int = 128 << 20) -> DataFrame:
    """Store the four raw tables bucketed and sorted by ``location_key``, then build the profile.

    The same bucket count on every table lets the profile's joins read the
    tables without an exchange; it grows with the tables, one bucket for each
    ``bucket_bytes`` of input.  Rows are dealt out by bucket before they are
    sorted, and large buckets are split into several files, so no task sorts more
    than its share.  Tables are saved in the session catalog under names unique
    to this input.
    """
    suffix, size = input_files(spark, [table_path(tables_dir, n) for n in REPORTING_TABLES])
    buckets = max(8, math.ceil(size / bucket_bytes))
    t = _raw(spark, tables_dir)
    names = {}
    for name, df in t.items():
        table = f"keyed_{name}_{suffix}"
        (df.hint("rebalance", buckets, "location_key").write.mode("overwrite").bucketBy(buckets, "location_key").sortBy("location_key")
         .option("path", f"{job_folder(spark, 'keyed_location_layout', suffix)}/{name}")
         .saveAsTable(table))
        names[name] = table
    keyed = {name: spark.table(table) for name, table in names.items()}
    return R.location_profile(keyed["location_index"], keyed["geography"], keyed["demographics"])


# --------------------------------------------------------------------------- daily feed

def empty_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw daily rows that carry no count, as the purge will remove them."""
    return R.empty_rows(load_table(spark, tables_dir, "epidemiology"))


def purge_empty_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the purged raw daily table as a new table and return it."""
    epi = load_table(spark, tables_dir, "epidemiology")
    folder = _run(spark, tables_dir, "purge_empty_facts", ["epidemiology"])
    publish_run(spark, folder, {"epidemiology_purged": R.purge_empty(epi)})
    return read_published(spark, folder, "epidemiology_purged")


def daily_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed daily fact partitioned by level and return it."""
    folder = _run(spark, tables_dir, "daily_fact", ["epidemiology", "location_index"])
    fact = _fact(spark, tables_dir)
    publish_run(spark, folder, {"daily_fact": fact},
                partition_by={"daily_fact": ["aggregate_level"]})
    return read_published(spark, folder, "daily_fact", fact.schema).select(*R.FACT_COLUMNS)


def unparsed_fact_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw date texts that are not valid ``yyyy-MM-dd`` dates, with their row counts."""
    epi = load_table(spark, tables_dir, "epidemiology")
    return (epi.filter(C.parse_date("date").isNull())
            .groupBy(F.col("date").alias("raw_date")).agg(F.count(F.lit(1)).alias("rows")))


def duplicate_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location-days delivered more than once, with how many distinct versions were sent.

    Rows move once, to their location-day, with their other cells as one text.
    """
    epi = load_table(spark, tables_dir, "epidemiology")
    # Each cell's length tells where it ends, so different rows never give the same text.
    cells = [F.coalesce(F.concat(F.length(c), F.lit(":"), F.col(c)), F.lit("-"))
             for c in epi.columns if c not in ("location_key", "date")]
    sent = epi.select("location_key", "date", F.concat(*cells).alias("cells")).repartition("location_key", "date")
    versions = sent.groupBy("location_key", "date", "cells").agg(F.count(F.lit(1)).alias("copies"))
    return (versions.groupBy("location_key", "date")
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("rows") > 1))


def unmatched_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of active daily rows that match no location, and whether a near match exists."""
    t = _raw(spark, tables_dir)
    per_key = (R.active_facts(R.purge_empty(t["epidemiology"])).groupBy("location_key")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.sum("new_confirmed").alias("confirmed_sum")))
    index_keys = t["location_index"].select("location_key")
    unmatched = per_key.join(index_keys, "location_key", "left_anti")
    norm = F.lower(F.regexp_replace("location_key", r"^\s+|\s+$", ""))
    near = index_keys.select(norm.alias("_norm")).distinct().withColumn("_near", F.lit(True))
    return (unmatched.withColumn("_norm", norm).join(near, "_norm", "left")
            .select("location_key", "rows", "confirmed_sum",
                    F.coalesce("_near", F.lit(False)).alias("near_match")))


def inactive_kept_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the purge keeps but the daily fact drops as inactive, per location.

    A row survives the purge when any of its four counts cleans above 0,
    but it only enters the daily fact when raw confirmed, deceased or tested
    reads above 0.  Recovered-only rows fall between the two; this makes
    their number and the recovered cases they carry visible per location,
    with its level (NULL for keys the index does not know).
    """
    t = _raw(spark, tables_dir)
    kept = R.purge_empty(t["epidemiology"]).filter(~R.active())
    per_key = kept.groupBy("location_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(C.clean_count("new_recovered")).alias("recovered_sum"))
    levels = R.locations(t["location_index"]).select("location_key", "aggregate_level")
    return per_key.join(levels, "location_key", "left").select(
        "location_key", "aggregate_level", "rows", "recovered_sum")


def cumulative_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed daily confirmed against the largest cumulative count, per known location."""
    t = _raw(spark, tables_dir)
    per_key = t["epidemiology"].groupBy("location_key").agg(
        F.sum(C.clean_count("new_confirmed")).alias("sum_new_confirmed"),
        F.max(C.clean_count("cumulative_confirmed")).alias("max_cumulative_confirmed"))
    return (per_key.join(t["location_index"].select("location_key"), "location_key", "left_semi")
            .withColumn("difference",
                        F.col("max_cumulative_confirmed") - F.col("sum_new_confirmed")))


# --------------------------------------------------------------------------- summaries and reports

def summary_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals and fatality ratio per country-level location."""
    return R.level_summary(_totals(spark, tables_dir), "country")


def summary_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals and fatality ratio per state-level location, localities included."""
    return R.level_summary(_totals(spark, tables_dir), "state")


def summary_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals and fatality ratio per county-level location."""
    return R.level_summary(_totals(spark, tables_dir), "county")


def state_fatality(spark: SparkSession, tables_dir: str,
                   country_name: str = EXAMPLE_COUNTRY) -> DataFrame:
    """State totals and ratio for one country, unsorted."""
    return R.level_summary(_totals(spark, tables_dir), "state", country_name)


def rank_by_cases(spark: SparkSession, tables_dir: str, by: str = "state",
                  country_name: str = EXAMPLE_COUNTRY, state: str = "") -> DataFrame:
    """One country's states (or countries, or one state's counties) by confirmed total."""
    summary = R.level_summary(_totals(spark, tables_dir), by)
    return R.ranking(summary, by, "new_confirmed_sum", country_name, state)


def rank_by_fatality(spark: SparkSession, tables_dir: str, by: str = "county",
                     country_name: str = EXAMPLE_COUNTRY, state: str = EXAMPLE_STATE) -> DataFrame:
    """The same lists ranked by the rounded fatality ratio."""
    summary = R.level_summary(_totals(spark, tables_dir), by)
    return R.ranking(summary, by, R.RATIO, country_name, state)


def _report(spark: SparkSession, tables_dir: str, level: str, country_name: str | None = "",
            state: str | None = "", county: str | None = "") -> DataFrame:
    level = R.check_level(level)
    summary = R.level_summary(_totals(spark, tables_dir), level)
    return R.report(summary, _profile(spark, tables_dir), level, country_name, state, county)


def report_country(spark: SparkSession, tables_dir: str, country_name: str = "") -> DataFrame:
    """Country report: totals with coordinates and population profile, most cases first."""
    return _report(spark, tables_dir, "country", country_name)


def report_state(spark: SparkSession, tables_dir: str, country_name: str = EXAMPLE_COUNTRY,
                 state: str = "") -> DataFrame:
    """State report, filtered by country and state."""
    return _report(spark, tables_dir, "state", country_name, state)


def report_county(spark: SparkSession, tables_dir: str, country_name: str = EXAMPLE_COUNTRY,
                  state: str = "no", county: str = "") -> DataFrame:
    """County report, filtered by country, state and county."""
    return _report(spark, tables_dir, "county", country_name, state, county)


def location_report(spark: SparkSession, tables_dir: str, level: str = "county",
                    country_name: str | None = "KAVELLAN REPUBLIC ", state: str | None = "",
                    county: str | None = "aldermoor county") -> DataFrame:
    """Pick the country, state or county report by level; an unknown level raises ValueError."""
    return _report(spark, tables_dir, level, country_name, state, county)


def monthly_trend(spark: SparkSession, tables_dir: str,
                  country_name: str = EXAMPLE_COUNTRY) -> DataFrame:
    """Monthly confirmed and deceased sums for one country's country-level rows."""
    return R.monthly_trend(_fact(spark, tables_dir), country_name)


def state_daily_detail(spark: SparkSession, tables_dir: str,
                       country_name: str = EXAMPLE_COUNTRY) -> DataFrame:
    """One country's daily state-level rows."""
    return R.level_detail(_fact(spark, tables_dir), "state", country_name)


def summaries_without_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level summary rows that the reports drop for lack of a complete profile."""
    profile_keys = _profile(spark, tables_dir).select("location_key")
    return (_totals(spark, tables_dir).filter(F.col("new_confirmed_sum") > 0)
            .join(profile_keys, "location_key", "left_anti")
            .select("aggregate_level", "location_key", "new_confirmed_sum", "new_deceased_sum"))


def level_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's own confirmed total against its states' and its counties'."""
    codes = _raw(spark, tables_dir)["location_index"].select("location_key", "country_code")
    country = Window.partitionBy("country_code")

    def confirmed(level: str) -> Column:
        parts = F.when((F.col("aggregate_level") == level) & F.col("country_code").isNotNull(),
                       F.col("new_confirmed_sum"))
        return F.coalesce(F.sum(parts).over(country), F.lit(0).cast("bigint"))

    return (_totals(spark, tables_dir).join(codes, "location_key")
            .withColumns({"states_confirmed": confirmed("state"), "counties_confirmed": confirmed("county")})
            .filter(F.col("aggregate_level") == "country")
            .select("location_key", "country_name", F.col("new_confirmed_sum").alias("own_confirmed"),
                    "states_confirmed", "counties_confirmed")
            .withColumn("gap_states", F.col("own_confirmed") - F.col("states_confirmed")))


def incidence_per_100k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases and deaths per 100,000 residents for every reported location and level."""
    summaries = (_totals(spark, tables_dir).filter(F.col("new_confirmed_sum") > 0)
                 .select("location_key", *R.SUMS))
    prof = _profile(spark, tables_dir).select("location_key", "aggregate_level", "population")
    return (summaries.join(prof, "location_key")
            .select("aggregate_level", "location_key", "population", "new_confirmed_sum",
                    "new_deceased_sum",
                    C.scaled_ratio("new_confirmed_sum", "population", 100000).alias(
                        "cases_per_100k"),
                    C.scaled_ratio("new_deceased_sum", "population", 100000).alias(
                        "deaths_per_100k")))


def monthly_location_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly confirmed, deceased and tested sums for every location at every level."""
    t = _raw(spark, tables_dir)
    monthly = (R.active_facts(R.purge_empty(t["epidemiology"]))
               .groupBy("location_key", F.year("date").alias("year"),
                        F.month("date").alias("month_number"))
               .agg(F.sum("new_confirmed").alias("sum_new_confirmed"),
                    F.sum("new_deceased").alias("sum_new_deceased"),
                    F.sum("new_tested").alias("sum_new_tested")))
    levels = R.locations(t["location_index"]).select("location_key", "aggregate_level")
    return monthly.join(levels, "location_key").select(
        "location_key", "aggregate_level", "year", "month_number", "sum_new_confirmed",
        "sum_new_deceased", "sum_new_tested")


def top_counties_by_state(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` counties by confirmed total in every state (the limit is the feature)."""
    t = _raw(spark, tables_dir)
    summary = R.level_summary(R.location_totals(R.purge_empty(t["epidemiology"]),
                                                t["location_index"]), "county")
    codes = t["location_index"].select("location_key", "country_code",
                                       F.col("subregion1_code").alias("state_code"))
    w = Window.partitionBy("country_code", "state_code").orderBy(
        F.desc("new_confirmed_sum"), F.asc("location_key"))
    return (summary.join(codes, "location_key")
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= top)
            .select("country_code", F.col("state_code").alias("state"), "rank", "location_key",
                    "county", "new_confirmed_sum"))


# --------------------------------------------------------------------------- whole jobs and sinks

def reporting_views(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """Register the profile, daily fact and three summaries as views; read the county view."""
    names = register_reporting_views(spark, tables_dir, prefix)
    return spark.sql(f"SELECT * FROM {names['county']}")


def register_reporting_views(spark: SparkSession, tables_dir: str,
                             prefix: str = "") -> dict[str, str]:
    """Define or replace five temporary views over the raw tables and return their names."""
    totals = _totals(spark, tables_dir)
    views = {
        "profile": (f"{prefix}location_profile", _profile(spark, tables_dir)),
        "fact": (f"{prefix}daily_fact", _fact(spark, tables_dir)),
        "country": (f"{prefix}summary_country", R.level_summary(totals, "country")),
        "state": (f"{prefix}summary_state", R.level_summary(totals, "state")),
        "county": (f"{prefix}summary_county", R.level_summary(totals, "county")),
    }
    for name, df in views.values():
        df.createOrReplaceTempView(name)
    return {k: v[0] for k, v in views.items()}


def reporting_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole reporting job: check, clean, purge, type, summarise, report; publish as one run.

    The purged table is written once and every later table is built from
    the written copy, which cuts the lineage and avoids re-reading the raw
    feed.  The daily fact is partitioned by level so each summary reads only
    its own level's files.
    """
    t = _raw(spark, tables_dir)
    check_required(t, REPORTING_REQUIRED)
    folder = _run(spark, tables_dir, "reporting_refresh")

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    def fact() -> DataFrame:
        return spark.read.schema(_fact(spark, tables_dir).schema).parquet(f"{folder}/daily_fact")

    def summary(level: str):
        return lambda: R.level_summary(
            R.totals_from_fact(fact().filter(F.col("aggregate_level") == level)),
            level)

    def rep(level: str):
        return lambda: R.report(read(f"summary_{level}"), read("location_profile"), level)

    tables = {
        "location_profile": R.location_profile(t["location_index"], t["geography"],
                                               t["demographics"]),
        "epidemiology_purged": R.purge_empty(t["epidemiology"]),
        "daily_fact": lambda: R.daily_fact(read("epidemiology_purged"), t["location_index"]),
        **{f"summary_{lvl}": summary(lvl) for lvl in R.LEVELS},
        **{f"report_{lvl}": rep(lvl) for lvl in R.LEVELS},
    }
    waves = [["location_profile", "epidemiology_purged"], ["daily_fact"],
             [f"summary_{lvl}" for lvl in R.LEVELS], [f"report_{lvl}" for lvl in R.LEVELS]]
    publish_run(spark, folder, tables, partition_by={"daily_fact": ["aggregate_level"]},
                waves=waves)
    return R.union_reports({lvl: read(f"report_{lvl}") for lvl in R.LEVELS})


#: For writing and reading: keeps blanks, quotes and line breaks in names.  NULL is written
#: as \N, because Spark reads both an empty cell and a quoted empty one as the null value.
EXACT_CSV = {"header": "true", "escape": '"', "nullValue": r"\N", "multiLine": "true",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_exported_csv(spark: SparkSession, folder: str, level: str, schema) -> DataFrame:
    """The CSV copy of one report, row for row as its Parquet copy."""
    return spark.read.options(**EXACT_CSV).schema(schema).csv(f"{folder}/csv/report_{level}")


def report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three unfiltered reports as Parquet and as CSV with a header; count rows written.

    Each report is computed once and saved as Parquet; the CSV copy is
    written from the saved Parquet.  Both formats of all three reports go
    into one run folder that is only published when complete.  Changed input
    gets a new run, which replaces the earlier export as a whole: reporting tools
    find the export to use with ``storage.current_run(spark, "report_export")``.
    """
    folder = _run(spark, tables_dir, "report_export")

    def saved(lvl: str):
        return lambda: spark.read.parquet(f"{folder}/parquet/report_{lvl}")

    csv = ("csv", EXACT_CSV)
    tables = {**{f"parquet/report_{lvl}": _report(spark, tables_dir, lvl) for lvl in R.LEVELS},
              **{f"csv/report_{lvl}": saved(lvl) for lvl in R.LEVELS}}
    publish_run(spark, folder, tables,
                waves=[[f"{fmt}/report_{lvl}" for lvl in R.LEVELS] for fmt in ("parquet", "csv")],
                formats={f"csv/report_{lvl}": csv for lvl in R.LEVELS})
    make_current(spark, "report_export", folder)
    parts = []
    for lvl in R.LEVELS:
        pq = spark.read.parquet(f"{folder}/parquet/report_{lvl}")
        csv = read_exported_csv(spark, folder, lvl, pq.schema)
        for fmt, df in (("parquet", pq), ("csv", csv)):
            parts.append(df.agg(F.count(F.lit(1)).alias("rows_written")).select(
                F.lit(lvl).alias("aggregate_level"), F.lit(fmt).alias("file_format"),
                "rows_written"))
    return reduce(lambda a, b: a.unionByName(b), parts)
