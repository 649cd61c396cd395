"""Merge jobs over a folder holding ``merge_requests`` and the seven sales tables.

Each function takes a ``SparkSession`` and the folder and returns a
DataFrame.  The whole job (``merge_sales_people``) validates the requests,
writes every table's next state into a fresh run folder, checks that no
reference dangles, and only then writes the completion marker, so readers
see all tables of a run or none of them.  Inputs are never written.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import merge as M
from martkit.operators.change_feed import merge_changes, unexplained_changes
from martkit.operators.changes import Stamp
from martkit.sources.storage import (
    input_files,
    job_folder,
    publish_run,
    read_published,
    work_root,
)
from martkit.sources.tables import MERGE_TABLES, load_table, load_tables, table_path

OWNED_TABLES = ("store", "email_address")  # merged with the sales tables where they are given
OUTCOME_COLUMNS = ("request_id", "from_id", "to_id", "outcome")


class DanglingReferencesError(RuntimeError):
    """The merged tables reference rows that do not exist; the run is not published."""


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return load_tables(spark, tables_dir, MERGE_TABLES)


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "merge_requests")


def run_time(tables: dict[str, DataFrame], requests: DataFrame) -> dt.datetime:
    """A run timestamp later than every audit time and request in the input.

    Derived from the data so that a rerun over the same input stamps the
    same values; one scalar aggregate is collected.
    """
    parts = [df.agg(F.max("ModifiedDate").cast("timestamp_ntz").alias("t"))
             for df in tables.values() if "ModifiedDate" in df.columns]
    parts.append(requests.agg(F.max("requested_at").cast("timestamp_ntz").alias("t")))
    latest = reduce(lambda a, b: a.unionByName(b), parts).agg(F.max("t")).first()[0]
    latest = latest or dt.datetime(2000, 1, 1)
    return latest.replace(microsecond=0) + dt.timedelta(seconds=1)


def max_address_id(address: DataFrame) -> int:
    return address.agg(F.max("AddressID")).first()[0] or 0


class MergeRun:
    """One merge over a table folder: outcomes, applied requests and next states, built lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str, mode: str = "intended",
                 stamp: Stamp | None = None, requests: DataFrame | None = None,
                 extra_tables: dict[str, DataFrame] | None = None):
        """``extra_tables`` adds optional tables the merge also rewrites (``store``,
        ``email_address``); their audit times count toward the run time."""
        self.spark = spark
        self.tables_dir = tables_dir
        self.mode = mode
        self.extra_tables = extra_tables or {}
        self.tables = {**_tables(spark, tables_dir), **self.extra_tables}
        self.requests = requests if requests is not None else _requests(spark, tables_dir)
        self.stamp = stamp or Stamp(run_time(self.tables, self.requests))
        self.outcomes = M.request_outcomes(self.requests, self.tables["sales_person"],
                                           self.tables["business_entity_address"])
        self._applied: DataFrame | None = None
        self._next: dict[str, DataFrame] | None = None

    @property
    def applied(self) -> DataFrame:
        """The applied requests, validated once and checkpointed: every table's next state
        joins against the same small, materialised set instead of re-validating."""
        if self._applied is None:
            work_root(self.spark)
            self._applied = M.applied_requests(self.outcomes).checkpoint(eager=True)
        return self._applied

    @property
    def run_id(self) -> str:
        """Named after the mode, the input files and the rows of any extra tables."""
        names = (*MERGE_TABLES, "merge_requests")
        digest, _ = input_files(self.spark, [table_path(self.tables_dir, n) for n in names])
        rows = [df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
                for _, df in sorted(self.extra_tables.items())]
        extra = [f"{name}_{n}_{total}" for name, (n, total) in zip(sorted(self.extra_tables), rows)]
        return "-".join([self.mode, self.stamp.tag(), digest, *extra])

    def next_states(self) -> dict[str, DataFrame]:
        if self._next is None:
            self._next = M.merge_tables(self.tables, self.applied, self.stamp,
                                        max_address_id(self.tables["address"]), self.mode)
        return self._next


def merge_sales_people(spark: SparkSession, tables_dir: str, mode: str = "intended",
                       extra_tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Validate, merge and publish all tables or none; return every request's outcome.

    ``extra_tables`` may hold ``store`` and ``email_address``, which are then
    published with the seven others.
    """
    run, folder = published_run(spark, tables_dir, mode, extra_tables)
    return read_published(spark, folder, "request_outcomes").select(*OUTCOME_COLUMNS)


def published_run(spark: SparkSession, tables_dir: str, mode: str = "intended",
                  extra_tables: dict[str, DataFrame] | None = None) -> tuple[MergeRun, str]:
    """Run the merge job (or find its complete run) and return the run and its folder."""
    run = MergeRun(spark, tables_dir, mode, extra_tables=extra_tables)
    folder = job_folder(spark, "merge_sales_people", run.run_id)
    publish_merge(run, folder)
    return run, folder


def publish_merge(run: MergeRun, folder: str) -> DataFrame:
    """Write a merge run's outcomes, quarantine, next states and audit, then publish.

    The outcomes are written first and the next states are built from the
    written copy, so every table of the run sees the same applied set.
    Rejected requests are kept in a quarantine table with their outcome.
    Publishing stops with ``DanglingReferencesError`` when a written table
    references a row that does not exist or still names a merged-away person.
    A run with stores or email addresses also keeps the feed of all changed rows,
    which must lead from the input tables to the written ones and back.
    """
    spark = run.spark
    names = list(run.tables)

    def outcomes() -> DataFrame:
        return spark.read.parquet(f"{folder}/request_outcomes")

    cache: dict[str, dict[str, DataFrame]] = {}

    def state(name: str):
        def build() -> DataFrame:
            if "states" not in cache:
                cache["states"] = M.merge_tables(run.tables, M.applied_requests(outcomes()),
                                                 run.stamp, max_address_id(run.tables["address"]),
                                                 run.mode)
            return cache["states"][name]
        return build

    def check(paths: dict[str, str]) -> None:
        written = {n: spark.read.parquet(paths[n]) for n in names}
        found = M.dangling_references(written).unionByName(
            M.left_behind(written, M.applied_requests(outcomes())))
        if run.extra_tables:
            found = found.unionByName(unexplained_changes(run.tables, written, spark.read.parquet(paths["change_feed"])))
        bad = [r for r in found.collect() if r["violations"] > 0]
        if bad:
            raise DanglingReferencesError(
                "merge not published; dangling references: "
                + ", ".join(f"{r['check_name']}={r['violations']}" for r in bad))

    tables = {
        "request_outcomes": run.outcomes,
        "quarantine": lambda: outcomes().filter(F.col("outcome") != "applied"),
        **{name: state(name) for name in names},
        **({"change_feed": lambda: merge_changes(
            run.tables, M.applied_requests(outcomes()), run.stamp, max_address_id(run.tables["address"]),
            run.mode)} if run.extra_tables else {}),
        "run_audit": lambda: _audit(spark, run.tables,
                                    {n: spark.read.parquet(f"{folder}/{n}") for n in names},
                                    run.stamp),
    }
    # the outcomes first, then everything built from them, then the audit of the written tables
    waves = [["request_outcomes"], [n for n in tables if n not in ("request_outcomes", "run_audit")], ["run_audit"]]
    publish_run(spark, folder, tables, check=check, waves=waves)
    return read_published(spark, folder, "request_outcomes").select(*OUTCOME_COLUMNS)


def published_state(spark: SparkSession, tables_dir: str, name: str,
                    mode: str = "intended") -> DataFrame:
    """Run (or reuse) the merge job and read one table of its published run."""
    _, folder = published_run(spark, tables_dir, mode)
    return read_published(spark, folder, name)


def _audit(spark: SparkSession, before: dict[str, DataFrame], after: dict[str, DataFrame],
           stamp: Stamp) -> DataFrame:
    """Rows before and after, and rows carrying the run's stamp, per rewritten table."""
    counts_before = reduce(lambda x, y: x.unionByName(y), [
        before[n].agg(F.count(F.lit(1)).alias("rows_before"))
        .select(F.lit(n).alias("table_name"), "rows_before") for n in before])
    counts_after = reduce(lambda x, y: x.unionByName(y), [
        after[n].agg(F.count(F.lit(1)).alias("rows_after"),
                     F.count_if(F.col("ModifiedDate") == stamp.time_col()
                                if "ModifiedDate" in after[n].columns else F.lit(False))
                     .alias("stamped_rows"))
        .select(F.lit(n).alias("table_name"), "rows_after", "stamped_rows") for n in before])
    return counts_before.join(counts_after, "table_name").select(
        "table_name", "rows_before", "rows_after", "stamped_rows")


# --------------------------------------------------------------------------- one table each

def merge_orders_rekey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders after the merge: sources' orders point at their survivors."""
    run = MergeRun(spark, tables_dir)
    return M.next_orders(run.tables["sales_order_header"], run.applied)


def merge_address_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address links after the merge: sources' links dropped, missing survivor types added."""
    return MergeRun(spark, tables_dir).next_states()["business_entity_address"]


def merge_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses after the merge: sources' addresses deleted, survivors' new ones added."""
    return MergeRun(spark, tables_dir).next_states()["address"]


def merge_territory_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territory history after the merge: sources' rows moved and stamped."""
    run = MergeRun(spark, tables_dir)
    return M.next_territory(run.tables["sales_territory_history"], run.applied, run.stamp)


def merge_quota_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quota history after the merge, moving rows on dates the survivor lacks."""
    run = MergeRun(spark, tables_dir)
    return M.next_quota(run.tables["sales_person_quota_history"], run.applied, run.stamp)


def merge_quota_history_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quota history as the original procedure leaves it: sources' rows deleted, none moved."""
    run = MergeRun(spark, tables_dir, "as_written")
    return M.next_quota(run.tables["sales_person_quota_history"], run.applied, run.stamp,
                        "as_written")


def merge_sales_person_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salespeople after the merge: survivors gain all four amounts, sources deleted."""
    run = MergeRun(spark, tables_dir)
    return M.next_sales_person(run.tables["sales_person"], run.applied)


def merge_sales_person_amounts_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salespeople as the original procedure leaves them: the sources' quotas are lost."""
    run = MergeRun(spark, tables_dir, "as_written")
    return M.next_sales_person(run.tables["sales_person"], run.applied, "as_written")


def merge_employee_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees after the merge: sources marked not current."""
    run = MergeRun(spark, tables_dir)
    return M.next_employee(run.tables["employee"], run.applied)


def source_address_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address ids linked to applied sources, before their links are deleted."""
    run = MergeRun(spark, tables_dir)
    return M.source_address_ids(run.tables["business_entity_address"], run.applied)


def survivors_missing_address_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applied requests whose survivor lacks the requested address type, and which inserts it."""
    run = MergeRun(spark, tables_dir)
    return M.missing_address_type(run.tables["business_entity_address"], run.applied).select(
        "request_id", "from_id", "to_id", "AddressTypeID", "inserts")


def quota_dates_to_move(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source quota rows the merge moves to the survivor."""
    run = MergeRun(spark, tables_dir)
    return M.quota_moves(run.tables["sales_person_quota_history"], run.applied).select(
        "from_id", "to_id", "QuotaDate", "SalesQuota")


def source_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each applied source's amounts as stored."""
    run = MergeRun(spark, tables_dir)
    return M.source_amounts(run.tables["sales_person"], run.applied)


def shared_address_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose source shares an address with another entity."""
    return M.shared_address_conflicts(_requests(spark, tables_dir),
                                      load_table(spark, tables_dir, "business_entity_address"))


def merge_store_rekey(spark: SparkSession, tables_dir: str, store: DataFrame) -> DataFrame:
    """Stores after the merge, for a store table that travels with the sales tables."""
    run = MergeRun(spark, tables_dir, extra_tables={"store": store})
    return M.next_store(run.tables["store"], run.applied, run.stamp)


def merge_email_cleanup(spark: SparkSession, tables_dir: str, email: DataFrame) -> DataFrame:
    """Email rows after the merge, for an email table that travels with the sales tables."""
    run = MergeRun(spark, tables_dir, extra_tables={"email_address": email})
    return M.next_email_addresses(run.tables["email_address"], run.applied)


def merge_dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dangling-reference counts over the merged tables (all five checks)."""
    return M.dangling_references(MergeRun(spark, tables_dir).next_states())


def merge_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before, after and stamped per table, as recorded with the published run."""
    return published_state(spark, tables_dir, "run_audit")


def territory_history_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territory rows that duplicate each other after the merge."""
    run = MergeRun(spark, tables_dir)
    nxt = M.next_territory(run.tables["sales_territory_history"], run.applied, run.stamp)
    return (nxt.groupBy("BusinessEntityID", "TerritoryID", "StartDate")
            .agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1))


def sales_totals_after_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and value per salesperson after the merge."""
    run = MergeRun(spark, tables_dir)
    return _order_totals(M.next_orders(run.tables["sales_order_header"], run.applied))


def _order_totals(orders: DataFrame) -> DataFrame:
    return (orders.filter(F.col("SalesPersonID").isNotNull()).groupBy("SalesPersonID")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("TotalDue").alias("total_due")))


def merge_impact_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run: per applied request, rows each table would move, delete or insert."""
    run = MergeRun(spark, tables_dir)
    t, ap = run.tables, run.applied.select("request_id", "from_id", "to_id")

    def count_by(df: DataFrame, col: str, name: str, distinct: str | None = None) -> DataFrame:
        agg = F.count_distinct(distinct) if distinct else F.count(F.lit(1))
        return (df.join(ap.select(F.col("from_id").alias(col)), col, "left_semi")
                .groupBy(F.col(col).alias("from_id")).agg(agg.alias(name)))

    moves = M.quota_moves(t["sales_person_quota_history"], run.applied)
    inserting = (M.missing_address_type(t["business_entity_address"], run.applied)
                 .filter("inserts").select("request_id", F.lit(True).alias("address_inserted")))
    parts = [
        count_by(t["sales_order_header"], "SalesPersonID", "orders_moved"),
        count_by(t["business_entity_address"], "BusinessEntityID", "links_deleted"),
        count_by(t["business_entity_address"], "BusinessEntityID", "addresses_deleted",
                 "AddressID"),
        count_by(t["sales_territory_history"], "BusinessEntityID", "territory_rows_moved"),
        moves.groupBy("from_id").agg(F.count(F.lit(1)).alias("quota_rows_moved")),
        count_by(t["sales_person_quota_history"], "BusinessEntityID", "_quota_rows"),
    ]
    out = ap
    for p in parts:
        out = out.join(p, "from_id", "left")
    zero = F.lit(0).cast("bigint")
    counts = ["orders_moved", "links_deleted", "addresses_deleted", "territory_rows_moved",
              "quota_rows_moved", "_quota_rows"]
    out = out.select("request_id", "from_id", "to_id",
                     *[F.coalesce(c, zero).alias(c) for c in counts])
    return (out.join(inserting, "request_id", "left")
            .select("request_id", "from_id", "to_id", "orders_moved", "links_deleted",
                    "addresses_deleted",
                    F.coalesce("address_inserted", F.lit(False)).alias("address_inserted"),
                    "territory_rows_moved", "quota_rows_moved",
                    (F.col("_quota_rows") - F.col("quota_rows_moved")).alias("quota_rows_deleted")))


def merge_chain_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's final survivor after following chained requests."""
    from martkit.operators.chains import resolve_chains

    return resolve_chains(_requests(spark, tables_dir))


# --------------------------------------------------------------------------- sales analytics

def orders_by_inactive_sales_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders still credited to salespeople who are no longer current employees."""
    orders = load_table(spark, tables_dir, "sales_order_header")
    inactive = (load_table(spark, tables_dir, "employee").filter(~F.col("CurrentFlag"))
                .select(F.col("BusinessEntityID").alias("SalesPersonID")))
    return _order_totals(orders).join(inactive, "SalesPersonID", "left_semi")


def quota_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quota row against the value of orders booked in its three-month window.

    Orders are summed per salesperson and day first; each quota row is then
    matched to the months its window touches, so the join is an equi-join on
    (salesperson, month) and never pairs a quota row with a whole history.
    """
    from martkit.operators.sales import quota_attainment as attain

    return attain(load_table(spark, tables_dir, "sales_person_quota_history"),
                  load_table(spark, tables_dir, "sales_order_header"))


def approx_distinct_customers_per_sales_person(spark: SparkSession, tables_dir: str,
                                               rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per salesperson (HyperLogLog++ sketches)."""
    orders = load_table(spark, tables_dir, "sales_order_header")
    return (orders.filter(F.col("SalesPersonID").isNotNull()).groupBy("SalesPersonID")
            .agg(F.approx_count_distinct("CustomerID", rsd).cast("double")
                 .alias("approx_customers")))


def merge_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row that the merge of all nine tables inserts, changes or deletes, as saved with its run."""
    _, folder = published_run(spark, tables_dir, extra_tables=load_tables(spark, tables_dir, OWNED_TABLES))
    return read_published(spark, folder, "change_feed")


def merge_nine_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the merge of all nine tables, and return what each salesperson holds afterwards.

    Stores and email addresses are read from the same folder as the other tables.
    """
    run, folder = published_run(spark, tables_dir, extra_tables=load_tables(spark, tables_dir, OWNED_TABLES))
    after = {name: read_published(spark, folder, name) for name in run.tables}
    people = run.tables["sales_person"].select("BusinessEntityID").distinct()
    applied = M.applied_requests(read_published(spark, folder, "request_outcomes"))
    held = (people.join(applied.select(F.col("from_id").alias("BusinessEntityID"), F.col("to_id").alias("merged_into")),
                        "BusinessEntityID", "left")
            .join(after["employee"].select("BusinessEntityID", "CurrentFlag"), "BusinessEntityID", "left")
            .join(after["sales_person"].select("BusinessEntityID", "SalesYTD"), "BusinessEntityID", "left"))
    counted = {"orders": ("sales_order_header", "SalesPersonID"), "stores": ("store", "SalesPersonID"),
               "territory_rows": ("sales_territory_history", "BusinessEntityID"),
               "quota_rows": ("sales_person_quota_history", "BusinessEntityID"),
               "address_links": ("business_entity_address", "BusinessEntityID"),
               "email_rows": ("email_address", "BusinessEntityID")}
    for column, (name, owner) in counted.items():
        rows = after[name].groupBy(F.col(owner).alias("BusinessEntityID")).agg(F.count("*").alias(column))
        held = held.join(rows, "BusinessEntityID", "left").withColumn(column, F.coalesce(column, F.lit(0).cast("long")))
    return held
