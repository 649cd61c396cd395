"""Table-agnostic change operators: each returns the next state of a table.

Parquet tables are not updated in place.  A change is a new DataFrame with
the same columns in the same order: rows are repointed, stamped, flagged or
left out by joins against the set of applied changes, and inserts are
unions.  Rows a change does not touch come through unchanged.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.cleaning import name_guid


@dataclass(frozen=True)
class Stamp:
    """The audit values a run writes: one timestamp for the whole run, and
    GUIDs derived from the run time, the table and the row's new key, so
    they are unique per row, differ between runs and repeat on a rerun."""

    time: dt.datetime

    def time_col(self) -> Column:
        return F.lit(self.time).cast("timestamp_ntz")

    def tag(self) -> str:
        return self.time.strftime("%Y-%m-%d %H:%M:%S")

    def guid(self, table: str, *key: Column | str) -> Column:
        return name_guid(F.lit(table), F.lit(self.tag()), *key)


def _pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("from_id").alias("_from"), F.col("to_id").alias("_to"))


def rekey(df: DataFrame, col: str, pairs: DataFrame, stamp: Stamp | None = None,
          table: str = "", guid_key: tuple[str, ...] = ()) -> DataFrame:
    """Point ``col`` from each pair's ``from_id`` to its ``to_id``.

    Rows with a NULL key bypass the join (in a large table they would all
    land in one join partition).  With a ``stamp``, moved rows get a new
    ``rowguid`` (from ``guid_key`` of the row before the move) and the run's
    ``ModifiedDate``.
    """
    cols = df.columns
    nulls = df.filter(F.col(col).isNull())
    keyed = df.filter(F.col(col).isNotNull()).join(
        _pairs(pairs), F.col(col) == F.col("_from"), "left")
    moved = F.col("_to").isNotNull()
    out = keyed
    if stamp is not None:
        key = [F.col(k) for k in (guid_key or (col,))]
        out = (out.withColumn("rowguid", F.when(moved, stamp.guid(table, *key))
                              .otherwise(F.col("rowguid")))
               .withColumn("ModifiedDate", F.when(moved, stamp.time_col())
                           .otherwise(F.col("ModifiedDate"))))
    out = out.withColumn(col, F.coalesce(F.col("_to"), F.col(col))).select(*cols)
    return out.unionByName(nulls.select(*cols))


def delete_keys(df: DataFrame, col: str, keys: DataFrame, key_col: str = "from_id") -> DataFrame:
    """Rows whose ``col`` is not among ``keys[key_col]``."""
    return df.join(keys.select(F.col(key_col).alias("_k")), F.col(col) == F.col("_k"),
                   "left_anti")


def soft_delete(df: DataFrame, col: str, flag: str, keys: DataFrame,
                key_col: str = "from_id") -> DataFrame:
    """Set ``flag`` to false on rows whose ``col`` is among the keys; keep every row."""
    cols = df.columns
    k = keys.select(F.col(key_col).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    return (df.join(k, F.col(col) == F.col("_k"), "left")
            .withColumn(flag, F.when(F.col("_hit"), F.lit(False)).otherwise(F.col(flag)))
            .select(*cols))
