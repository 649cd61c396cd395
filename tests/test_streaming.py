"""Streaming jobs against their batch twins, over a feed split into several files,
including a restart that must neither lose nor double-count rows."""

import pytest
from pyspark.sql import functions as F

from martkit.operators import reporting as R
from martkit.sources.tables import load_table
from martkit.streaming import daily, merge
from martkit.streaming.sources import stream_folder


def split_feed(spark, tables, name, folder, parts):
    df = load_table(spark, tables, name)
    rows = df.withColumn("_part", (F.monotonically_increasing_id() % parts).cast("int"))
    for p in range(parts):
        rows.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
            f"{folder}/part={p:03d}")
    return df.schema


def as_rows(df, cols=None):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_daily_fact_sink_equals_batch(spark, small, tmp_path):
    schema = split_feed(spark, small, "epidemiology", str(tmp_path / "in"), 3)
    index = load_table(spark, small, "location_index")
    stream = stream_folder(spark, str(tmp_path / "in/*"), schema)
    out = daily.daily_fact_sink(stream, index, str(tmp_path / "sink"))
    batch = R.daily_fact(R.purge_empty(load_table(spark, small, "epidemiology")), index)
    assert as_rows(out, R.FACT_COLUMNS) == as_rows(batch, R.FACT_COLUMNS)
    # a rerun with nothing new writes nothing twice
    again = daily.daily_fact_sink(stream_folder(spark, str(tmp_path / "in/*"), schema), index,
                                  str(tmp_path / "sink"))
    assert again.count() == batch.count()


def test_running_totals_survive_restart(spark, small, tmp_path):
    feed = str(tmp_path / "in")
    df = load_table(spark, small, "epidemiology")
    index = load_table(spark, small, "location_index")
    halves = df.randomSplit([0.5, 0.5], seed=7)
    halves[0].write.parquet(f"{feed}/part=000")
    first = daily.running_totals(stream_folder(spark, f"{feed}/*", df.schema), index,
                                 str(tmp_path / "state"))
    assert first.count() > 0
    halves[1].write.parquet(f"{feed}/part=001")  # more rows arrive after a stop
    final = daily.running_totals(stream_folder(spark, f"{feed}/*", df.schema), index,
                                 str(tmp_path / "state"))
    totals = R.location_totals(R.purge_empty(df), index)
    expected = []
    for lvl in R.LEVELS:
        expected += [("%s" % lvl, *r) for r in R.level_summary(totals, lvl).select(
            "location_key", *R.SUMS, R.RATIO).collect()]
    assert as_rows(final) == sorted(expected, key=repr)


def test_monthly_watermark_closes_only_past_months(spark, small, tmp_path):
    schema = split_feed(spark, small, "epidemiology", str(tmp_path / "in"), 2)
    index = load_table(spark, small, "location_index")
    out = daily.closed_monthly_trend(stream_folder(spark, str(tmp_path / "in/*"), schema), index,
                                     str(tmp_path / "sink")).collect()
    fact = R.daily_fact(R.purge_empty(load_table(spark, small, "epidemiology")), index)
    batch = {(r["location_key"], r["y"], r["m"]): r["c"] for r in
             fact.filter("aggregate_level = 'country' AND date IS NOT NULL")
             .groupBy("location_key", F.year("date").alias("y"), F.month("date").alias("m"))
             .agg(F.sum("new_confirmed").alias("c")).collect()}
    assert out, "some months must close"
    for r in out:
        # every closed month is at most the batch total (late rows may be dropped)
        assert r["sum_new_confirmed"] <= batch[(r["location_key"], r["year"], r["month_number"])]


def test_merge_stream_equals_batch(spark, data_root, tmp_path):
    from martkit.plans import merge as P

    tables = f"{data_root}/sf0.01"
    requests = load_table(spark, tables, "merge_requests")
    feed = str(tmp_path / "requests")
    for i, part in enumerate(requests.randomSplit([0.4, 0.6], seed=3)):
        part.write.parquet(f"{feed}/part={i:03d}")
    stream = stream_folder(spark, f"{feed}/*", requests.schema)
    out = merge.merge_request_stream(spark, tables, stream, str(tmp_path / "merge"))
    assert as_rows(out) == as_rows(P.merge_sales_people(spark, tables))
