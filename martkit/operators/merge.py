"""Folding merged-away salespeople into their survivors across the sales tables.

A merge request names a source (``from_id``, merged away) and a survivor
(``to_id``), plus an address to give the survivor if it lacks one of the
requested type.  Requests are validated first; only *applied* requests
change data.  Applied requests never chain (no source is anyone's survivor)
and each source appears once, so the whole batch is one set of joins whose
result equals applying the requests one at a time by ascending ``from_id``:
where two sources share a survivor, the lower ``from_id`` wins the
survivor's missing address type and quota dates.

Every function returns the next state of one table with its columns
unchanged; the request table and the applied set are small next to the
order and history tables, and the planner decides whether to broadcast them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.cleaning import add_amounts
from martkit.operators.changes import Stamp, delete_keys, rekey, soft_delete
from martkit.operators.sequencing import number_rows

OUTCOMES = ("null_id", "self_merge", "unknown_id", "repeated_source", "chain", "shared_address",
            "applied")
ADDRESS_FIELDS = ("AddressLine1", "AddressLine2", "City", "StateProvinceID", "PostalCode",
                  "SpatialLocation")
AMOUNTS = ("SalesQuota", "Bonus", "SalesYTD", "SalesLastYear")
MODES = ("intended", "as_written")


def _flag(keys: DataFrame, name: str) -> DataFrame:
    return keys.distinct().withColumn(name, F.lit(True))


def shared_address_entities(links: DataFrame) -> DataFrame:
    """Entities linking an address that some other entity also links."""
    shared = (links.groupBy("AddressID")
              .agg(F.count_distinct("BusinessEntityID").alias("_entities"))
              .filter(F.col("_entities") > 1))
    return links.join(shared, "AddressID", "left_semi").select("BusinessEntityID").distinct()


def id_roles(requests: DataFrame, sales_person: DataFrame, links: DataFrame) -> DataFrame:
    """One row per id: is it a salesperson, how many requests name it as source, is it
    some request's survivor, does it share an address with another entity.

    Built as one union and one aggregation, so validating requests costs two
    joins against it whatever the number of rules.
    """
    def role(df: DataFrame, col: str, known=0, sources=0, target=False, shared=False):
        return df.filter(F.col(col).isNotNull()).select(
            F.col(col).alias("_id"), F.lit(known).alias("_known"),
            F.lit(sources).alias("_sources"), F.lit(target).alias("_target"),
            F.lit(shared).alias("_shared"))

    parts = [
        role(sales_person, "BusinessEntityID", known=1),
        role(requests, "from_id", sources=1),
        role(requests, "to_id", target=True),
        role(shared_address_entities(links), "BusinessEntityID", shared=True),
    ]
    roles = parts[0]
    for p in parts[1:]:
        roles = roles.unionByName(p)
    return roles.groupBy("_id").agg(
        (F.max("_known") > 0).alias("known"), F.sum("_sources").alias("sources"),
        F.max("_target").alias("target"), F.max("_shared").alias("shared"))


def request_outcomes(requests: DataFrame, sales_person: DataFrame, links: DataFrame) -> DataFrame:
    """Every request row with the first outcome that applies to it.

    Rejections, in order: a NULL id, a self-merge, an id that is no
    salesperson, a source named by another request, a chain (the source is
    someone's survivor or the survivor someone's source), a source sharing
    an address with another entity.  Anything else is applied.
    """
    roles = id_roles(requests, sales_person, links)
    src = roles.select(F.col("_id").alias("_f"), F.col("known").alias("_f_known"),
                       F.col("sources").alias("_f_sources"), F.col("target").alias("_f_target"),
                       F.col("shared").alias("_f_shared"))
    dst = roles.select(F.col("_id").alias("_t"), F.col("known").alias("_t_known"),
                       F.col("sources").alias("_t_sources"))
    r = (requests.join(src, F.col("from_id") == F.col("_f"), "left")
         .join(dst, F.col("to_id") == F.col("_t"), "left"))
    outcome = (F.when(F.col("from_id").isNull() | F.col("to_id").isNull(), "null_id")
               .when(F.col("from_id") == F.col("to_id"), "self_merge")
               .when(~F.coalesce("_f_known", F.lit(False)) | ~F.coalesce("_t_known", F.lit(False)),
                     "unknown_id")
               .when(F.col("_f_sources") > 1, "repeated_source")
               .when(F.coalesce("_f_target", F.lit(False)) | (F.col("_t_sources") > 0), "chain")
               .when(F.coalesce("_f_shared", F.lit(False)), "shared_address")
               .otherwise("applied"))
    return r.select(*requests.columns, outcome.alias("outcome"))


def applied_requests(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("outcome") == "applied").drop("outcome")


def source_address_ids(links: DataFrame, applied: DataFrame) -> DataFrame:
    """Address ids linked to applied sources, saved before their links are deleted."""
    return (links.join(applied.select(F.col("from_id").alias("BusinessEntityID")),
                       "BusinessEntityID")
            .select(F.col("BusinessEntityID").alias("from_id"), "AddressID").distinct())


def missing_address_type(links: DataFrame, applied: DataFrame) -> DataFrame:
    """Applied requests whose survivor has no input link of the requested type.

    ``inserts`` marks the lowest ``from_id`` per (survivor, type): the one
    request that adds the address when run in ascending order.
    """
    have = links.select(F.col("BusinessEntityID").alias("to_id"), "AddressTypeID").distinct()
    cand = (applied.filter(F.col("AddressTypeID").isNotNull())
            .join(have, ["to_id", "AddressTypeID"], "left_anti"))
    first = cand.groupBy("to_id", "AddressTypeID").agg(F.min("from_id").alias("_first"))
    return (cand.join(first, ["to_id", "AddressTypeID"])
            .withColumn("inserts", F.col("from_id") == F.col("_first")).drop("_first"))


def inserted_addresses(links: DataFrame, address: DataFrame, applied: DataFrame,
                       max_address_id: int) -> DataFrame:
    """The inserting requests with their new AddressID: M+1, M+2, ... by ascending from_id."""
    ins = missing_address_type(links, applied).filter("inserts").drop("inserts")
    return number_rows(ins, ["from_id"], "AddressID", start=max_address_id + 1)


def _with_new(kept: DataFrame, new: DataFrame) -> DataFrame:
    """``kept`` and the new rows in its types; columns that only ``kept`` has are null in these."""
    typed = new.select(*[F.col(c).cast(kept.schema[c].dataType) for c in kept.columns if c in new.columns])
    return kept.unionByName(typed, allowMissingColumns=True)


def next_links(links: DataFrame, applied: DataFrame, inserted: DataFrame,
               stamp: Stamp) -> DataFrame:
    kept = delete_keys(links, "BusinessEntityID", applied)
    new = inserted.select(
        F.col("to_id").alias("BusinessEntityID"), "AddressID", "AddressTypeID",
        stamp.guid("business_entity_address", "to_id", "AddressID", "AddressTypeID")
        .alias("rowguid"),
        stamp.time_col().alias("ModifiedDate"))
    return _with_new(kept, new)


def next_address(address: DataFrame, links: DataFrame, applied: DataFrame, inserted: DataFrame,
                 stamp: Stamp) -> DataFrame:
    gone = source_address_ids(links, applied).select("AddressID").distinct()
    kept = address.join(gone, "AddressID", "left_anti").select(*address.columns)
    new = inserted.select(
        "AddressID", *ADDRESS_FIELDS,
        stamp.guid("address", "AddressID").alias("rowguid"),
        stamp.time_col().alias("ModifiedDate"))
    return _with_new(kept, new)


def next_orders(orders: DataFrame, applied: DataFrame) -> DataFrame:
    """Orders of sources point at the survivor; orders are not stamped."""
    return rekey(orders, "SalesPersonID", applied)


def next_territory(history: DataFrame, applied: DataFrame, stamp: Stamp) -> DataFrame:
    """All territory rows of sources move to the survivor and are stamped; collisions are kept."""
    return rekey(history, "BusinessEntityID", applied, stamp, "sales_territory_history",
                 ("BusinessEntityID", "TerritoryID", "StartDate"))


def quota_moves(quota: DataFrame, applied: DataFrame) -> DataFrame:
    """Source quota rows that move: the survivor has no row on that date and no
    lower source of the same survivor has one."""
    src = quota.join(applied.select(F.col("from_id").alias("BusinessEntityID"), "to_id"),
                     "BusinessEntityID")
    taken = quota.select(F.col("BusinessEntityID").alias("to_id"), "QuotaDate")
    cand = src.join(taken, ["to_id", "QuotaDate"], "left_anti")
    first = cand.groupBy("to_id", "QuotaDate").agg(F.min("BusinessEntityID").alias("_first"))
    return (cand.join(first, ["to_id", "QuotaDate"])
            .filter(F.col("BusinessEntityID") == F.col("_first"))
            .select(F.col("BusinessEntityID").alias("from_id"), "to_id", "QuotaDate",
                    "SalesQuota", *[c for c in quota.columns
                                    if c not in ("BusinessEntityID", "QuotaDate", "SalesQuota")]))


def next_quota(quota: DataFrame, applied: DataFrame, stamp: Stamp,
               mode: str = "intended") -> DataFrame:
    """Quota history after the merge.

    ``intended`` moves source rows on dates the survivor lacks (stamped) and
    deletes the rest; ``as_written`` deletes every source row and moves none.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    others = delete_keys(quota, "BusinessEntityID", applied)
    if mode == "as_written":
        return others
    moved = (quota_moves(quota, applied)
             .withColumn("BusinessEntityID", F.col("to_id"))
             .withColumn("rowguid", stamp.guid("sales_person_quota_history", "to_id",
                                               "QuotaDate"))
             .withColumn("ModifiedDate", stamp.time_col()))
    return others.unionByName(moved.select(*quota.columns))


def source_amounts(sales_person: DataFrame, applied: DataFrame) -> DataFrame:
    """Each applied source's four amounts as stored, read before its row is deleted."""
    return (applied.select("from_id", "to_id")
            .join(sales_person.select(F.col("BusinessEntityID").alias("from_id"), *AMOUNTS),
                  "from_id"))


def next_sales_person(sales_person: DataFrame, applied: DataFrame,
                      mode: str = "intended") -> DataFrame:
    """Survivors gain their sources' amounts (NULL as 0); source rows are deleted.

    In ``as_written`` mode the sources' quotas are lost: a survivor's quota
    only has NULL replaced by 0.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    cols = sales_person.columns
    zero = F.lit(0).cast("decimal(19,4)")
    added = (source_amounts(sales_person, applied).groupBy("to_id")
             .agg(*[F.sum(F.coalesce(F.col(a), zero)).alias(f"_add_{a}") for a in AMOUNTS]))
    kept = delete_keys(sales_person, "BusinessEntityID", applied)
    out = kept.join(added, F.col("BusinessEntityID") == F.col("to_id"), "left")
    survivor = F.col("to_id").isNotNull()
    for a in AMOUNTS:
        dtype = sales_person.schema[a].dataType.simpleString()
        gain = F.col(f"_add_{a}") if (mode == "intended" or a != "SalesQuota") else zero
        out = out.withColumn(a, F.when(survivor, add_amounts(F.col(a), gain, dtype))
                             .otherwise(F.col(a)))
    return out.select(*cols)


def next_employee(employee: DataFrame, applied: DataFrame) -> DataFrame:
    """Sources are marked no longer current; rows and audit values are kept."""
    return soft_delete(employee, "BusinessEntityID", "CurrentFlag", applied)


def merge_tables(tables: dict[str, DataFrame], applied: DataFrame, stamp: Stamp,
                 max_address_id: int, mode: str = "intended") -> dict[str, DataFrame]:
    """Next states of the sales tables for a set of applied requests.

    ``store`` (repointed and stamped) and ``email_address`` (deleted) are
    handled when present.
    """
    links, address = tables["business_entity_address"], tables["address"]
    inserted = inserted_addresses(links, address, applied, max_address_id)
    out = {
        "sales_order_header": next_orders(tables["sales_order_header"], applied),
        "business_entity_address": next_links(links, applied, inserted, stamp),
        "address": next_address(address, links, applied, inserted, stamp),
        "sales_territory_history": next_territory(tables["sales_territory_history"], applied,
                                                  stamp),
        "sales_person_quota_history": next_quota(tables["sales_person_quota_history"], applied,
                                                 stamp, mode),
        "sales_person": next_sales_person(tables["sales_person"], applied, mode),
        "employee": next_employee(tables["employee"], applied),
    }
    if "store" in tables:
        out["store"] = next_store(tables["store"], applied, stamp)
    if "email_address" in tables:
        out["email_address"] = next_email_addresses(tables["email_address"], applied)
    return out


def next_store(store: DataFrame, applied: DataFrame, stamp: Stamp) -> DataFrame:
    """Stores after the merge: a source's stores point at its survivor, stamped.

    The new GUID is derived from the store's own id, which does not change.
    """
    key = ("StoreID",) if "StoreID" in store.columns else ()
    return rekey(store, "SalesPersonID", applied, stamp, "store", key)


def next_email_addresses(email: DataFrame, applied: DataFrame) -> DataFrame:
    """Email rows after the merge: a source's addresses are deleted, not moved."""
    return delete_keys(email, "BusinessEntityID", applied)


DANGLING_CHECKS = ("link_without_address", "order_without_sales_person",
                   "territory_without_sales_person", "quota_without_sales_person",
                   "sales_person_without_employee")


def dangling_references(t: dict[str, DataFrame]) -> DataFrame:
    """Five counts of references to rows that do not exist; always all five rows."""
    sp = t["sales_person"].select(F.col("BusinessEntityID").alias("_id"))
    addr = t["address"].select(F.col("AddressID").alias("_id"))
    emp = t["employee"].select(F.col("BusinessEntityID").alias("_id"))

    def missing(df: DataFrame, col: str, ref: DataFrame, name: str) -> DataFrame:
        return (df.filter(F.col(col).isNotNull())
                .join(ref, F.col(col) == F.col("_id"), "left_anti")
                .agg(F.count(F.lit(1)).alias("violations"))
                .select(F.lit(name).alias("check_name"), "violations"))

    parts = [
        missing(t["business_entity_address"], "AddressID", addr, "link_without_address"),
        missing(t["sales_order_header"], "SalesPersonID", sp, "order_without_sales_person"),
        missing(t["sales_territory_history"], "BusinessEntityID", sp,
                "territory_without_sales_person"),
        missing(t["sales_person_quota_history"], "BusinessEntityID", sp,
                "quota_without_sales_person"),
        missing(t["sales_person"], "BusinessEntityID", emp, "sales_person_without_employee"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def left_behind(t: dict[str, DataFrame], applied: DataFrame) -> DataFrame:
    """How many address links, and stores and email rows where given, still name a merged-away source."""
    gone = applied.select(F.col("from_id").alias("_id"))
    owners = {"business_entity_address": "BusinessEntityID", "store": "SalesPersonID",
              "email_address": "BusinessEntityID"}
    parts = [t[name].join(gone, F.col(owner) == F.col("_id"), "left_semi")
             .agg(F.count(F.lit(1)).alias("violations"))
             .select(F.lit(f"{name}_of_merged_source").alias("check_name"), "violations")
             for name, owner in owners.items() if name in t]
    return reduce(DataFrame.unionByName, parts)


def shared_address_conflicts(requests: DataFrame, links: DataFrame) -> DataFrame:
    """Per request and address: how many other entities link the source's address.

    Counts distinct linkers per address once, so a widely shared address
    costs one aggregate row rather than a pair per linking entity.
    """
    linkers = links.groupBy("AddressID").agg(
        F.count_distinct("BusinessEntityID").alias("_linkers"))
    src = (requests.filter(F.col("from_id").isNotNull()).select("request_id", "from_id")
           .join(links.select(F.col("BusinessEntityID").alias("from_id"), "AddressID").distinct(),
                 "from_id"))
    return (src.join(linkers, "AddressID")
            .filter(F.col("_linkers") > 1)
            .select("request_id", "from_id", "AddressID",
                    (F.col("_linkers") - 1).alias("other_entities")))
