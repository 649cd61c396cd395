"""Streaming jobs over a table folder: the daily feed and merge requests read as streams.

Each job runs its stream until the input present at start is consumed
(``availableNow``), keeping progress in a checkpoint under the session's
checkpoint folder; running the same job again resumes from there.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from martkit.sources.storage import job_folder
from martkit.sources.tables import load_table
from martkit.streaming import daily, merge
from martkit.streaming.sources import stream_table


def _folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    return job_folder(spark, job, hashlib.md5(tables_dir.encode()).hexdigest()[:16])


def stream_daily_fact_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the typed daily fact to a level-partitioned table as raw rows stream in."""
    return daily.daily_fact_sink(stream_table(spark, tables_dir, "epidemiology"),
                                 load_table(spark, tables_dir, "location_index"),
                                 _folder(spark, "stream_daily_fact_sink", tables_dir))


def stream_location_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-location totals and fatality ratios over the streamed feed."""
    return daily.running_totals(stream_table(spark, tables_dir, "epidemiology"),
                                load_table(spark, tables_dir, "location_index"),
                                _folder(spark, "stream_location_totals", tables_dir))


def stream_monthly_trend_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly per-country totals closed as the stream advances; too-late rows dropped."""
    return daily.closed_monthly_trend(stream_table(spark, tables_dir, "epidemiology"),
                                      load_table(spark, tables_dir, "location_index"),
                                      _folder(spark, "stream_monthly_trend_watermark", tables_dir))


def stream_merge_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge requests applied as they arrive; outcomes of the latest complete run."""
    return merge.merge_request_stream(spark, tables_dir,
                                      stream_table(spark, tables_dir, "merge_requests"),
                                      _folder(spark, "stream_merge_requests", tables_dir))
