"""Regional reporting: location levels, the profile, the purged and typed daily
fact, per-level summaries, reports, rankings and monthly trends.

All operators take and return lazy DataFrames built from native expressions.
Two choices keep them cheap at scale:

* Totals per location are aggregated from the raw feed *before* they meet
  the location index.  The partial (map-side) aggregate collapses the daily
  rows, including a hot key's re-sent snapshots, before any shuffle, and the
  join then sees one row per location instead of one per day.  Because a
  location key occurs once in the index, this gives the same rows as
  summing the joined daily fact.
* No side of a join is forced into a broadcast: the index and the profile
  grow with the data, so the planner's size check (and adaptive execution at
  run time) decides between broadcast and sort-merge joins.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions import cleaning as C
from martkit.operators.sequencing import number_rows
from martkit.sources.tables import AGE_BANDS, COUNT_COLUMNS, POPULATION_COLUMNS

LEVELS = ("country", "state", "county")

# The name columns that identify a location at each level.
LEVEL_NAMES: dict[str, tuple[str, ...]] = {
    "country": ("country_name",),
    "state": ("country_name", "state"),
    "county": ("country_name", "state", "county"),
}

SENIOR_BANDS = ("population_age_60_69", "population_age_70_79", "population_age_80_and_older")
PROFILE_GATE = ("population",) + SENIOR_BANDS

PROFILE_COLUMNS = (
    "aggregate_level", "location_key", "country_name", "state", "county", "latitude", "longitude",
) + POPULATION_COLUMNS + ("population_senior", "population_senior_percentage")

FACT_COLUMNS = (
    "aggregate_level", "location_key", "date", "country_name", "state", "county",
) + COUNT_COLUMNS

SUMS = ("new_confirmed_sum", "new_deceased_sum", "new_tested_sum")
RATIO = "deceased_percentage_over_confirmed"
REPORT_MEASURES = ("new_confirmed_sum", "new_deceased_sum", RATIO)
REPORT_PROFILE = ("latitude", "longitude", "population", "population_senior",
                  "population_senior_percentage")


def check_level(level: str) -> str:
    norm = level.lower().rstrip(" ") if isinstance(level, str) else level
    if norm not in LEVELS:
        raise ValueError(f"unknown aggregate level {level!r}; use one of {', '.join(LEVELS)}")
    return norm


def summary_columns(level: str) -> list[str]:
    return ["location_key", *LEVEL_NAMES[level], *SUMS, RATIO]


def report_columns(level: str) -> list[str]:
    return ["location_key", *LEVEL_NAMES[level], *REPORT_MEASURES, *REPORT_PROFILE]


# --------------------------------------------------------------------------- locations

def locations(index: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per index row: key, level and the names reports show.

    ``state`` is the first subregion code and ``county`` the second
    subregion name, NULL read as ``''``; nothing is trimmed.
    """
    return index.select(
        "location_key",
        C.hierarchy_level("subregion1_code", "subregion2_name").alias("aggregate_level"),
        "country_name",
        F.coalesce("subregion1_code", F.lit("")).alias("state"),
        F.coalesce("subregion2_name", F.lit("")).alias("county"),
        *extra,
    )


def location_profile(index: DataFrame, geography: DataFrame, demographics: DataFrame) -> DataFrame:
    """Level, names, raw coordinates, cleaned populations and the senior share.

    Inner joins on the exact key (a key repeated in geography or demographics
    repeats the location); only locations whose population and three senior
    bands all clean to more than 0 are kept.
    """
    demo = demographics.select(
        "location_key", *[C.clean_count(c).alias(c) for c in POPULATION_COLUMNS]
    ).filter(C.all_positive([F.col(c) for c in PROFILE_GATE]))
    geo = geography.select("location_key", "latitude", "longitude")
    senior = reduce(lambda a, b: a + b, [F.col(c) for c in SENIOR_BANDS])
    return (
        locations(index)
        .join(geo, "location_key")
        .join(demo, "location_key")
        .withColumn("population_senior", senior)
        .withColumn("population_senior_percentage",
                    C.decimal_ratio("population_senior", "population"))
        .select(*PROFILE_COLUMNS)
    )


def profile_by_level(profile: DataFrame, level: str) -> DataFrame:
    """The profile rows of one level, ordered by that level's names, then key."""
    level = check_level(level)
    return (profile.filter(F.col("aggregate_level") == level)
            .orderBy(*LEVEL_NAMES[level], "location_key"))


def incomplete_candidates(index: DataFrame, geography: DataFrame,
                          demographics: DataFrame) -> DataFrame:
    """Located, described rows the profile drops, with their raw population texts."""
    gate = C.all_positive([C.clean_count(c) for c in PROFILE_GATE])
    return (index.select("location_key")
            .join(geography.select("location_key"), "location_key")
            .join(demographics.select("location_key", *PROFILE_GATE), "location_key")
            .filter(~gate)
            .select("location_key", *PROFILE_GATE))


# --------------------------------------------------------------------------- the daily feed

def cleaned_counts(df: DataFrame) -> list[Column]:
    return [C.clean_count(c).alias(c) for c in COUNT_COLUMNS]


def keeps_counts() -> Column:
    """True when at least one of the four counts cleans to more than 0."""
    return C.any_positive([C.clean_count(c) for c in COUNT_COLUMNS])


def empty_rows(epidemiology: DataFrame) -> DataFrame:
    """Raw rows whose four counts all clean to 0, unchanged."""
    return epidemiology.filter(~keeps_counts())


def purge_empty(epidemiology: DataFrame) -> DataFrame:
    """Raw rows with at least one count above 0, unchanged; purging twice changes nothing."""
    return epidemiology.filter(keeps_counts())


def active() -> Column:
    """Raw confirmed, deceased or tested reads as an integer above 0 (recovered is ignored)."""
    return C.is_active("new_confirmed", "new_deceased", "new_tested")


def active_facts(purged: DataFrame) -> DataFrame:
    """Purged rows that are active, with the date parsed and counts cleaned; keys unmatched."""
    return purged.filter(active()).select(
        "location_key", C.parse_date("date").alias("date"), *cleaned_counts(purged)
    )


def daily_fact(purged: DataFrame, index: DataFrame) -> DataFrame:
    """Typed daily rows at all levels for active rows of known locations."""
    return (active_facts(purged)
            .join(locations(index), "location_key")
            .select(*FACT_COLUMNS))


def location_totals(purged: DataFrame, index: DataFrame) -> DataFrame:
    """Confirmed, deceased and tested sums per known location, with its level and names.

    Aggregates the feed by key first, then attaches the index, so the join
    sees one row per location.
    """
    sums = (active_facts(purged).groupBy("location_key").agg(
        F.sum("new_confirmed").alias("new_confirmed_sum"),
        F.sum("new_deceased").alias("new_deceased_sum"),
        F.sum("new_tested").alias("new_tested_sum"),
    ))
    return sums.join(locations(index), "location_key")


def totals_from_fact(fact: DataFrame) -> DataFrame:
    """The same sums computed from a materialised daily fact."""
    return fact.groupBy("location_key", "aggregate_level", "country_name", "state", "county").agg(
        F.sum("new_confirmed").alias("new_confirmed_sum"),
        F.sum("new_deceased").alias("new_deceased_sum"),
        F.sum("new_tested").alias("new_tested_sum"),
    )


def level_summary(totals: DataFrame, level: str, country_name: str | None = "") -> DataFrame:
    """Totals and fatality ratio per location of one level, for locations with cases.

    ``totals`` is ``location_totals`` (or ``totals_from_fact``).  A country's
    totals are its own rows only, never the sum of its parts.
    """
    level = check_level(level)
    df = totals.filter(F.col("aggregate_level") == level)
    cond = C.matches_filter("country_name", country_name)
    if cond is not None:
        df = df.filter(cond)
    return (df.filter(F.col("new_confirmed_sum") > 0)
            .withColumn(RATIO, C.decimal_ratio("new_deceased_sum", "new_confirmed_sum"))
            .select(*summary_columns(level)))


def apply_filters(df: DataFrame, **values: str | None) -> DataFrame:
    """Optional equality filters: ``''`` keeps all, ``None`` keeps none, else case-folded match."""
    for name, value in values.items():
        cond = C.matches_filter(name, value)
        if cond is not None:
            df = df.filter(cond)
    return df


def report(summary: DataFrame, profile: DataFrame, level: str, country_name: str | None = "",
           state: str | None = "", county: str | None = "") -> DataFrame:
    """A level summary joined with each matching profile row, filtered and sorted.

    Filters finer than the level are ignored.  Countries sort by cases;
    states by country then cases; counties by country, state then cases;
    remaining ties by key.
    """
    level = check_level(level)
    filters = {"country_name": country_name, "state": state, "county": county}
    names = LEVEL_NAMES[level]
    summary = apply_filters(summary, **{k: v for k, v in filters.items() if k in names})
    prof = profile.select("location_key", *REPORT_PROFILE)
    df = summary.join(prof, "location_key").select(*report_columns(level))
    parents = [F.col(c).asc() for c in names[:-1]] if level != "country" else []
    return df.orderBy(*parents, F.desc("new_confirmed_sum"), "location_key",
                      "latitude", "longitude", "population")


def ranking(summary: DataFrame, by: str, measure: str, country_name: str = "",
            state: str = "") -> DataFrame:
    """Rank a level summary by a measure, largest first, with a 1-based position.

    ``state`` applies only to county lists; ties are ordered by key.  The
    positions come from a range-partitioned sort, so no single task sees
    every location.
    """
    by = check_level(by)
    filters = {"country_name": country_name}
    if by == "county":
        filters["state"] = state
    df = apply_filters(summary, **filters)
    ranked = number_rows(df, [F.desc(measure), F.asc("location_key")], "position")
    return (ranked.select(F.col("position").cast("int").alias("position"), *summary.columns)
            .orderBy("position"))


def monthly_trend(fact: DataFrame, country_name: str) -> DataFrame:
    """Monthly confirmed and deceased sums of one country's own (country-level) rows."""
    df = fact.filter(F.col("aggregate_level") == "country")
    cond = C.matches_filter("country_name", country_name)
    if cond is not None:
        df = df.filter(cond)
    return (df.groupBy(
                "country_name",
                F.year("date").alias("year"),
                F.month("date").alias("month_number"),
                F.date_format("date", "MMMM").alias("month_name"))
            .agg(F.sum("new_confirmed").alias("sum_new_confirmed"),
                 F.sum("new_deceased").alias("sum_new_deceased"))
            .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month_number"),
                     "country_name"))


def level_detail(fact: DataFrame, level: str, country_name: str) -> DataFrame:
    """Daily fact rows of one level for one country, unsorted."""
    level = check_level(level)
    df = fact.filter(F.col("aggregate_level") == level)
    cond = C.matches_filter("country_name", country_name)
    return df.filter(cond) if cond is not None else df


def tag_level(df: DataFrame, level: str) -> DataFrame:
    return df.withColumn("aggregate_level", F.lit(level))


def all_summaries(totals: DataFrame) -> dict[str, DataFrame]:
    return {lvl: level_summary(totals, lvl) for lvl in LEVELS}


def union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """The three reports as one table tagged by level; absent names are ``''``."""
    cols = ["aggregate_level", "location_key", "country_name", "state", "county",
            *REPORT_MEASURES, *REPORT_PROFILE]
    parts = []
    for lvl, df in reports.items():
        for c in ("state", "county"):
            if c not in df.columns:
                df = df.withColumn(c, F.lit(""))
        parts.append(tag_level(df, lvl).select(*cols))
    return reduce(lambda a, b: a.unionByName(b), parts)


def all_of(conds: list[Column]) -> Column:
    return reduce(and_, conds)


__all__ = [
    "AGE_BANDS", "FACT_COLUMNS", "LEVELS", "LEVEL_NAMES", "PROFILE_COLUMNS", "RATIO", "SUMS",
    "active", "active_facts", "all_summaries", "apply_filters", "check_level", "daily_fact",
    "empty_rows", "incomplete_candidates", "level_detail", "level_summary", "location_profile",
    "location_totals", "locations", "monthly_trend", "profile_by_level", "purge_empty", "ranking",
    "report", "report_columns", "summary_columns", "tag_level", "totals_from_fact",
    "union_reports",
]
