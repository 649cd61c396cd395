"""Intake, sinks, publishing and the shape of the physical plans."""

import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from builders import GEO_COLS, reporting_tables, text_schema, write
from martkit.operators import reporting as R
from martkit.plans import reporting as P
from martkit.sources import storage
from martkit.sources.tables import MissingColumnsError, check_required, read_text_csv


def test_csv_intake_keeps_text_and_empty_cells(spark, tmp_path):
    # made-up feed lines: a key that looks like a missing marker, padded numerals, empty cells
    path = tmp_path / "index.csv"
    path.write_text("location_key,country_name,subregion1_code,subregion2_name\n"
                    "NA,Borea,,\n"
                    "AA_N,Arvia,N, \n"
                    "AA_N_1,Arvia,N,0042\n")
    df = read_text_csv(spark, str(path), ["location_key", "subregion1_code"])
    rows = [tuple(r) for r in df.orderBy("location_key").collect()]
    assert rows == [("AA_N", "Arvia", "N", " "), ("AA_N_1", "Arvia", "N", "0042"),
                    ("NA", "Borea", "", "")]
    assert all(t == "string" for _, t in df.dtypes)
    with pytest.raises(MissingColumnsError):
        read_text_csv(spark, str(path), ["population"])


def test_missing_columns_fail_before_writing(spark, data_root, tmp_path):
    t = {n: spark.read.parquet(f"{data_root}/sf0.001/{n}.parquet")
         for n in ("location_index", "geography", "demographics", "epidemiology")}
    t["geography"] = t["geography"].drop("latitude")
    with pytest.raises(MissingColumnsError, match="geography: latitude"):
        check_required(t)


def test_unpublished_run_is_invisible(spark, tmp_path):
    folder = str(tmp_path / "run")

    def broken():
        raise RuntimeError("stopped halfway")

    with pytest.raises(RuntimeError):
        storage.publish_run(spark, folder, {"a": spark.range(3), "b": broken})
    assert not storage.is_published(spark, folder)
    with pytest.raises(FileNotFoundError):
        storage.read_published(spark, folder, "a")
    storage.publish_run(spark, folder, {"a": spark.range(3), "b": spark.range(2)})
    assert storage.read_published(spark, folder, "b").count() == 2


def test_concurrent_waves_publish_all_or_nothing(spark, tmp_path):
    folder = str(tmp_path / "waves")
    # a write that fails while its wave-mates succeed: 1 / 0 under ANSI mode
    failing = spark.range(4).select((F.lit(1) / (F.col("id") - 2)).alias("x"))
    tables = {"a": spark.range(3), "b": spark.range(5), "c": failing}
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        storage.publish_run(spark, folder, tables, waves=[["a"], ["b", "c"]])
    assert not storage.is_published(spark, folder)
    with pytest.raises(ValueError):
        storage.publish_run(spark, folder, {"a": spark.range(1)}, waves=[["a"], ["a"]])
    paths = storage.publish_run(
        spark, folder, {"a": spark.range(3), "b": lambda: spark.read.parquet(f"{folder}/a"),
                        "c": spark.range(7)}, waves=[["a", "c"], ["b"]])
    assert sorted(paths) == ["a", "b", "c"]
    assert [storage.read_published(spark, folder, n).count() for n in "abc"] == [3, 3, 7]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exported_csv_reads_back_as_the_parquet_rows(spark, data_root, folder):
    from collections import Counter

    tables = f"{data_root}/{folder}"
    counts = {(r[0], r[1]): r[2] for r in P.report_export(spark, tables).collect()}
    run = P._run(spark, tables, "report_export")
    for lvl in R.LEVELS:
        saved = spark.read.parquet(f"{run}/parquet/report_{lvl}")
        exported = P.read_exported_csv(spark, run, lvl, saved.schema)
        rows = Counter(tuple(r) for r in saved.collect())
        assert Counter(tuple(r) for r in exported.collect()) == rows
        assert counts[(lvl, "parquet")] == counts[(lvl, "csv")] == sum(rows.values())


def copy_tables(source, target):
    shutil.copytree(source, target, copy_function=shutil.copyfile)
    target.chmod(0o755)
    return str(target)


def test_saved_jobs_follow_their_input(spark, data_root, tmp_path):
    tables = copy_tables(f"{data_root}/sf0.001", tmp_path / "tables")
    assert storage.work_root(spark) == spark.conf.get("spark.checkpoint.dir")
    jobs = [P.purge_empty_facts, P.daily_fact, P.reporting_refresh]
    before = [job(spark, tables) for job in jobs]
    counts = [df.count() for df in before]
    assert all(counts)
    assert P.daily_fact(spark, tables).inputFiles() == before[1].inputFiles()  # unchanged: the same run
    feed = pd.read_parquet(f"{tables}/epidemiology.parquet")
    pd.concat([feed, feed]).to_parquet(f"{tables}/epidemiology.parquet", index=False)
    assert P.purge_empty_facts(spark, tables).count() == 2 * counts[0]
    assert P.daily_fact(spark, tables).count() == 2 * counts[1]
    cases = F.sum("new_confirmed_sum")
    assert P.reporting_refresh(spark, tables).agg(cases).first()[0] == 2 * before[2].agg(cases).first()[0]
    # a feed without a single active row
    feed[["new_confirmed", "new_deceased", "new_tested"]] = "0"
    feed.to_parquet(f"{tables}/epidemiology.parquet", index=False)
    assert P.daily_fact(spark, tables).count() == 0
    assert P.reporting_refresh(spark, tables).count() == 0


def test_bucketed_layout_joins_without_exchange(spark, data_root):
    df = P.keyed_location_layout(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert df.count() == P.location_profile(spark, f"{data_root}/sf0.001").count()
    joins = plan.count("SortMergeJoin") + plan.count("BroadcastHashJoin")
    assert joins >= 2
    assert "Exchange hashpartitioning" not in plan or "BroadcastHashJoin" in plan


def test_bucketed_layout_deals_rows_out_before_sorting_them(spark, data_root, scratch):
    for name in ("location_index", "geography", "demographics", "epidemiology"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(5).write.parquet(f"{scratch}/{name}.parquet")
    P.keyed_location_layout(spark, scratch)
    digest, _ = storage.input_files(spark, [f"{scratch}/{n}.parquet" for n in ("location_index", "geography", "demographics", "epidemiology")])
    stored = spark.table(f"keyed_epidemiology_{digest}")
    assert len(stored.inputFiles()) <= 8  # one file for each bucket, not one for each bucket and input file
    assert stored.count() == spark.read.parquet(f"{scratch}/epidemiology.parquet").count()


def test_repeated_days_move_once_and_differ_in_any_cell(spark, scratch):
    names = ["location_key", "date", "new_confirmed", "new_deceased"]
    rows = [("A", "d", "1", "23"), ("A", "d", "12", "3"), ("A", "d", "12", "3"), ("A", None, None, "1"), ("A", None, "1", None),
            ("A", None, "", "1"), ("A", None, "-", "1"), ("B", "d", "1", "1"), ("C", "d", None, None), ("C", "d", None, None)]
    spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)).write.parquet(f"{scratch}/epidemiology.parquet")
    found = P.duplicate_fact_rows(spark, scratch)
    assert sorted(map(tuple, found.collect()), key=str) == [("A", "d", 3, 2), ("A", None, 4, 4), ("C", "d", 2, 1)]
    assert plan_text(P.duplicate_fact_rows(spark, scratch)).count("Exchange hashpartitioning") == 1


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["report_country", "report_state", "report_county",
                                 "summary_county", "daily_fact"])
def test_plans_stay_in_the_jvm(spark, data_root, job):
    plan = plan_text(getattr(P, job)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_text(P.summary_country(spark, f"{data_root}/sf0.001"))
    assert "cumulative_confirmed" not in plan
    assert "new_recovered" in plan  # the purge reads recovered


def test_totals_aggregate_before_the_index_join(spark, data_root):
    plan = P.summary_county(spark, f"{data_root}/sf0.001")._jdf.queryExecution() \
        .optimizedPlan().toString()
    # the tree prints parents first: the join with the index sits above the aggregate
    assert plan.index("Join") < plan.index("Aggregate")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fact_preview_is_a_sub_multiset_of_the_feed(spark, data_root, folder):
    from collections import Counter

    tables = f"{data_root}/{folder}"
    feed = Counter(tuple(r) for r in spark.read.parquet(f"{tables}/epidemiology.parquet")
                   .collect())
    preview = Counter(tuple(r) for r in P.fact_preview(spark, tables).collect())
    assert sum(preview.values()) == min(1000, sum(feed.values()))
    assert not preview - feed
    small = Counter(tuple(r) for r in P.fact_preview(spark, tables, n=5).collect())
    assert sum(small.values()) == 5 and not small - feed


def test_exported_csv_keeps_names_exactly(spark, scratch):
    rows = [(1, ""), (2, None), (3, " Ost "), (4, 'a "b", c'), (5, "two\nlines")]
    spark.createDataFrame(rows, "id int, name string").write.options(**P.EXACT_CSV).csv(f"{scratch}/names")
    back = spark.read.options(**P.EXACT_CSV).schema("id int, name string").csv(f"{scratch}/names")
    assert sorted(map(tuple, back.collect())) == rows


def test_the_newest_complete_export_is_current(spark, tmp_path):
    tables = reporting_tables(spark, str(tmp_path))
    P.report_export(spark, tables)
    first = storage.current_run(spark, "report_export")
    P.report_export(spark, tables)
    assert storage.current_run(spark, "report_export") == first
    write(spark, tables, "geography", [("AA", "1", "2", None, None)], text_schema(GEO_COLS))  # changed input
    P.report_export(spark, tables)
    assert storage.is_published(spark, first) and storage.current_run(spark, "report_export") not in (first, None)


@pytest.mark.parametrize("job", [P.summaries_without_profile, P.level_consistency, P.incidence_per_100k,
                                 ])
def test_the_daily_feed_is_scanned_once(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n")
    assert plan.count("new_confirmed") == 1
