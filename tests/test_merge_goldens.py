"""The merge on the three-salesperson example: every table's next state, both modes,
rejected requests, refusing to publish, and batch against one-at-a-time."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import merge_tables
from martkit.operators import merge as M
from martkit.operators.changes import Stamp
from martkit.plans import merge as P
from martkit.sources.storage import read_published
from martkit.sources.tables import MERGE_TABLES, load_tables

STAMP = Stamp(dt.datetime(2024, 1, 1))


def states(spark, folder, mode="intended"):
    tables = load_tables(spark, folder, MERGE_TABLES)
    requests = spark.read.parquet(f"{folder}/merge_requests.parquet")
    out = M.request_outcomes(requests, tables["sales_person"], tables["business_entity_address"])
    nxt = M.merge_tables(tables, M.applied_requests(out), STAMP, P.max_address_id(
        tables["address"]), mode)
    return out, nxt


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture()
def example(spark, tmp_path):
    return merge_tables(spark, str(tmp_path))


def test_intended_next_states(spark, example):
    out, t = states(spark, example)
    assert rows(out, "request_id", "outcome") == [(1, "applied")]
    assert rows(t["sales_order_header"], "SalesOrderID", "SalesPersonID") == [
        (10, 2), (11, 2), (12, None), (13, 3)]
    links = t["business_entity_address"]
    assert rows(links, "BusinessEntityID", "AddressID", "AddressTypeID") == [
        (2, 100, 3), (2, 104, 2), (3, 101, 2)]
    assert rows(links.filter("AddressID = 104"), "ModifiedDate") == [(STAMP.time,)]
    assert rows(t["address"], "AddressID") == [(100,), (101,), (104,)]
    assert rows(t["address"].filter("AddressID = 104"), "AddressLine1", "City") == [
        ("New 1", "Newtown")]
    terr = t["sales_territory_history"]
    assert rows(terr, "BusinessEntityID", "TerritoryID") == [(2, 5), (2, 6)]
    assert rows(terr.filter("TerritoryID = 5"), "ModifiedDate") == [(STAMP.time,)]
    assert rows(t["sales_person_quota_history"], "BusinessEntityID", "QuotaDate", "SalesQuota") == [
        (2, dt.date(2021, 1, 1), Decimal("30.0000")), (2, dt.date(2021, 4, 1), Decimal("20.0000"))]
    assert rows(t["sales_person"], "BusinessEntityID", "SalesQuota", "Bonus", "SalesYTD",
                "SalesLastYear") == [
        (2, Decimal("250.0000"), Decimal("15.0000"), Decimal("300.7500"), Decimal("90.0000")),
        (3, None, Decimal("0.0000"), Decimal("0.0000"), Decimal("0.0000"))]
    assert rows(t["employee"], "BusinessEntityID", "CurrentFlag") == [
        (1, False), (2, True), (3, True)]
    assert rows(t["employee"], "ModifiedDate") == [(dt.datetime(2020, 1, 1),)] * 3


def test_as_written_mode(spark, example):
    _, t = states(spark, example, "as_written")
    assert rows(t["sales_person_quota_history"], "BusinessEntityID", "QuotaDate") == [
        (2, dt.date(2021, 1, 1))]
    assert rows(t["sales_person"].filter("BusinessEntityID = 2"), "SalesQuota", "Bonus") == [
        (Decimal("0.0000"), Decimal("15.0000"))]


def test_address_type_present_inserts_nothing(spark, tmp_path):
    folder = merge_tables(spark, str(tmp_path), requests=[(1, 1, 2, 3)])
    _, t = states(spark, folder)
    assert rows(t["address"], "AddressID") == [(100,), (101,)]
    assert rows(t["business_entity_address"], "BusinessEntityID", "AddressID") == [
        (2, 100), (3, 101)]


@pytest.mark.parametrize("requests,outcomes", [
    ([(1, 1, 1, 2)], ["self_merge"]),
    ([(1, 1, 99, 2)], ["unknown_id"]),
    ([(1, 1, None, 2)], ["null_id"]),
    ([(1, 1, 2, 2), (2, 1, 3, 2)], ["repeated_source", "repeated_source"]),
    ([(1, 1, 2, 2), (2, 2, 3, 2)], ["chain", "chain"]),
])
def test_rejections(spark, tmp_path, requests, outcomes):
    folder = merge_tables(spark, str(tmp_path), requests=requests)
    out, t = states(spark, folder)
    assert [o for _, o in rows(out, "request_id", "outcome")] == outcomes
    assert t["sales_person"].count() == 3  # nothing applied, nothing changed


def test_shared_address_is_rejected_and_reported(spark, tmp_path):
    folder = merge_tables(spark, str(tmp_path), links_extra=[(3, 102, 3)])
    out, _ = states(spark, folder)
    assert rows(out, "outcome") == [("shared_address",)]
    conflicts = P.shared_address_conflicts(spark, folder).collect()
    assert [(r["AddressID"], r["other_entities"]) for r in conflicts] == [(102, 1)]


def test_dangling_reference_blocks_publishing(spark, tmp_path):
    """A link to an address that does not exist stops the run before its marker."""
    folder = merge_tables(spark, str(tmp_path), links_extra=[(3, 555, 5)])
    with pytest.raises(P.DanglingReferencesError):
        P.merge_sales_people(spark, folder)
    run = P.MergeRun(spark, folder)
    from martkit.sources.storage import is_published, job_folder
    assert not is_published(spark, job_folder(spark, "merge_sales_people", run.run_id))
    assert spark.read.parquet(f"{folder}/sales_person.parquet").count() == 3  # inputs intact


def test_empty_requests_change_nothing(spark, tmp_path):
    folder = merge_tables(spark, str(tmp_path), requests=[])
    tables = load_tables(spark, folder, MERGE_TABLES)
    _, t = states(spark, folder)
    for name in MERGE_TABLES:
        assert sorted(map(tuple, t[name].collect())) == sorted(map(tuple, tables[name].collect()))


def test_batch_equals_one_at_a_time(spark, tmp_path):
    """Two sources into one survivor: the lower source wins the address and quota dates."""
    base = str(tmp_path / "batch")
    folder = merge_tables(spark, base, requests=[(1, 1, 2, 2), (2, 3, 2, 2)])
    _, batch = states(spark, folder)
    # one at a time: merge 1 into 2, then 3 into 2 on the result
    first = merge_tables(spark, str(tmp_path / "first"), requests=[(1, 1, 2, 2)])
    _, step1 = states(spark, first)
    step_dir = str(tmp_path / "second")
    for name, df in step1.items():
        df.write.parquet(f"{step_dir}/{name}.parquet")
    spark.read.parquet(f"{folder}/merge_requests.parquet").filter("request_id = 2") \
        .write.parquet(f"{step_dir}/merge_requests.parquet")
    _, step2 = states(spark, step_dir)
    for name in MERGE_TABLES:
        cols = [c for c in batch[name].columns if c not in ("rowguid", "ModifiedDate")]
        assert rows(batch[name], *cols) == rows(step2[name], *cols), name


def test_amounts_conserved(spark, example):
    tables = load_tables(spark, example, MERGE_TABLES)
    _, t = states(spark, example)
    for a in M.AMOUNTS:
        before = sum((r[0] or 0) for r in tables["sales_person"].select(a).collect())
        after = sum((r[0] or 0) for r in t["sales_person"].select(a).collect())
        assert before == after, a


def test_published_run_has_all_tables(spark, example):
    outcomes = P.merge_sales_people(spark, example).collect()
    assert [(r["request_id"], r["outcome"]) for r in outcomes] == [(1, "applied")]
    audit = {r["table_name"]: r for r in P.merge_run_audit(spark, example).collect()}
    assert set(audit) == set(MERGE_TABLES)
    assert audit["address"]["stamped_rows"] == 1
    assert audit["sales_order_header"]["stamped_rows"] == 0
    assert (audit["sales_person"]["rows_before"], audit["sales_person"]["rows_after"]) == (3, 2)


def test_chain_resolution(spark, tmp_path):
    folder = merge_tables(spark, str(tmp_path), requests=[
        (1, 1, 2, 2), (2, 2, 3, 2), (3, 3, 4, 2), (4, 10, 11, 2), (5, 11, 10, 2), (6, 12, 10, 2),
        (7, 20, 21, 2), (8, 20, 22, 2)])
    got = {r["from_id"]: (r["final_id"], r["hops"]) for r in
           P.merge_chain_resolution(spark, folder).collect()}
    assert got == {1: (4, 3), 2: (4, 2), 3: (4, 1), 10: (None, None), 11: (None, None),
                   12: (None, None), 20: (22, 1)}


def test_latest_request_per_source(spark):
    from martkit.operators.chains import latest_request_per_source
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [(1, 5, 6, t1), (2, 5, 7, t2), (3, 5, 8, None),   # latest time wins over NULL
            (4, 9, 10, t1), (5, 9, 11, t1),                  # tie: larger request id
            (6, 12, 12, t2), (7, 12, None, t2), (8, 13, 14, None)]
    df = spark.createDataFrame(
        rows, "request_id int, from_id int, to_id int, requested_at timestamp")
    got = {r["from_id"]: r["next_id"] for r in latest_request_per_source(df).collect()}
    assert got == {5: 7, 9: 11, 13: 14}


def test_stores_and_email_addresses(spark, example):
    seed = dt.datetime(2020, 1, 1)
    store = spark.createDataFrame(
        [(500, "North", 1, "g500", seed), (501, "South", 2, "g501", seed),
         (502, "Online", None, "g502", seed)],
        "StoreID bigint, Name string, SalesPersonID bigint, rowguid string, "
        "ModifiedDate timestamp_ntz")
    email = spark.createDataFrame(
        [(1, 1, "one@example.com"), (1, 2, "one.b@example.com"), (2, 3, "two@example.com"),
         (None, 4, "nobody@example.com")],
        "BusinessEntityID bigint, EmailAddressID bigint, EmailAddress string")
    tables = {**load_tables(spark, example, MERGE_TABLES), "store": store,
              "email_address": email}
    requests = spark.read.parquet(f"{example}/merge_requests.parquet")
    out = M.request_outcomes(requests, tables["sales_person"], tables["business_entity_address"])
    t = M.merge_tables(tables, M.applied_requests(out), STAMP, 103)
    got = {r["StoreID"]: r for r in t["store"].collect()}
    assert {k: r["SalesPersonID"] for k, r in got.items()} == {500: 2, 501: 2, 502: None}
    assert got[500]["ModifiedDate"] == STAMP.time and got[500]["rowguid"] != "g500"
    assert (got[501]["rowguid"], got[501]["ModifiedDate"]) == ("g501", seed)
    assert rows(t["email_address"], "EmailAddressID") == [(3,), (4,)]
    # a merge given both tables publishes them with the other seven
    extra = {"store": store, "email_address": email}
    P.merge_sales_people(spark, example, extra_tables=extra)
    run, folder = P.published_run(spark, example, extra_tables=extra)
    published = {n: read_published(spark, folder, n) for n in [*MERGE_TABLES, *extra]}
    assert rows(published["email_address"], "EmailAddressID") == [(3,), (4,)]
    assert {r["SalesPersonID"] for r in published["store"].collect()} == {2, None}
    assert read_published(spark, folder, "run_audit").count() == 9
    left = {r["check_name"]: r["violations"] for r in M.left_behind(run.tables, run.applied).collect()}
    assert left == {"business_entity_address_of_merged_source": 2, "store_of_merged_source": 1,
                    "email_address_of_merged_source": 2}


def test_new_requests_get_a_new_run(spark, tmp_path):
    folder = merge_tables(spark, str(tmp_path), requests=[(1, 1, 2, 2)])
    assert P.merge_sales_people(spark, folder).count() == 1
    more = spark.read.parquet(f"{folder}/merge_requests.parquet").union(
        spark.read.parquet(f"{folder}/merge_requests.parquet").withColumn("request_id", F.col("request_id") + 1))
    more.checkpoint().write.mode("overwrite").parquet(f"{folder}/merge_requests.parquet")
    assert P.merge_sales_people(spark, folder).count() == 2
