"""Reading input tables: Parquet tables by name, raw text CSV feeds, required columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORTING_TABLES = ("location_index", "geography", "demographics", "epidemiology")

AGE_BANDS = (
    "population_age_00_09", "population_age_10_19", "population_age_20_29",
    "population_age_30_39", "population_age_40_49", "population_age_50_59",
    "population_age_60_69", "population_age_70_79", "population_age_80_and_older",
)
POPULATION_COLUMNS = ("population", "population_female", "population_male") + AGE_BANDS
COUNT_COLUMNS = ("new_confirmed", "new_deceased", "new_recovered", "new_tested")

# Columns the profile, daily fact and reports read from each raw table.
REPORTING_REQUIRED: dict[str, tuple[str, ...]] = {
    "location_index": ("location_key", "country_name", "subregion1_code", "subregion2_name"),
    "geography": ("location_key", "latitude", "longitude"),
    "demographics": ("location_key",) + POPULATION_COLUMNS,
    "epidemiology": ("location_key", "date") + COUNT_COLUMNS,
}

MERGE_TABLES = (
    "sales_person", "employee", "address", "business_entity_address", "sales_order_header",
    "sales_territory_history", "sales_person_quota_history",
)


class MissingColumnsError(ValueError):
    """A table lacks columns a job needs; raised before anything is written."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """All rows and columns of one Parquet table stored as ``<dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def load_tables(spark: SparkSession, tables_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: load_table(spark, tables_dir, n) for n in names}


def check_required(tables: Mapping[str, DataFrame],
                   required: Mapping[str, Iterable[str]] = REPORTING_REQUIRED) -> None:
    """Fail with every missing column named, comparing by name, before any job writes."""
    missing = []
    for name, cols in required.items():
        if name not in tables:
            missing.append(f"{name}: table not given")
            continue
        have = set(tables[name].columns)
        lacking = [c for c in cols if c not in have]
        if lacking:
            missing.append(f"{name}: {', '.join(lacking)}")
    if missing:
        raise MissingColumnsError("missing required columns - " + "; ".join(missing))


def as_text(df: DataFrame) -> DataFrame:
    """Every column as ``string``, in its original order (no inference)."""
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def fill_empty(df: DataFrame) -> DataFrame:
    """Turn NULL cells into empty text; every other value is kept as it is."""
    return df.select([F.coalesce(F.col(c), F.lit("")).alias(c) for c in df.columns])


def read_text_csv(spark: SparkSession, path: str, required: Iterable[str] = (),
                  multi_line: bool = False) -> DataFrame:
    """Read a CSV feed with a header, every field as text, empty cells as ``''``.

    The header is read first so the schema is all-string by name; no type is
    inferred, so keys such as ``NA`` and numerals with leading zeros survive,
    and surrounding spaces are kept.  Malformed lines fail the read rather
    than being dropped.  ``multi_line`` allows quoted fields that contain
    line breaks (each file is then read by one task).
    """
    header = spark.read.option("header", True).option("inferSchema", False).csv(path).columns
    lacking = [c for c in required if c not in header]
    if lacking:
        raise MissingColumnsError(f"{path}: missing required columns {', '.join(lacking)}")
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
    df = (spark.read.option("header", True).option("mode", "FAILFAST")
          .option("multiLine", multi_line).schema(schema).csv(path))
    return fill_empty(df)


def write_text_csv(df: DataFrame, path: str) -> None:
    """Write a table as a CSV feed with a header, keeping surrounding spaces in values."""
    (df.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
