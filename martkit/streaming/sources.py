"""Reading a table folder as a stream of files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from martkit.sources.tables import table_path


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 bytes_per_batch: int = 1 << 40) -> DataFrame:
    """Stream the Parquet files of table ``name`` with its batch schema.

    A table stored as a folder of files streams that folder; a table stored
    as one local file streams its parent folder filtered to that file name.
    One micro-batch takes all waiting files up to ``bytes_per_batch``.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    if os.path.isfile(path):
        return (reader.option("pathGlobFilter", os.path.basename(path))
                .parquet(os.path.dirname(path)))
    return reader.parquet(path)


def stream_folder(spark: SparkSession, folder: str, schema,
                  bytes_per_batch: int = 1 << 40) -> DataFrame:
    """Stream every Parquet file that lands in ``folder``, up to ``bytes_per_batch`` at a time."""
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(folder))
