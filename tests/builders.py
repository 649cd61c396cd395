"""Small hand-built tables written as Parquet folders that the jobs can read."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

INDEX_COLS = ["location_key", "place_id", "country_code", "country_name", "subregion1_code",
              "subregion1_name", "subregion2_code", "subregion2_name", "locality_code",
              "locality_name", "aggregation_level"]
GEO_COLS = ["location_key", "latitude", "longitude", "elevation_m", "area_sq_km"]
DEMO_COLS = ["location_key", "population", "population_male", "population_female",
             "population_rural", "population_urban", "population_density",
             "population_age_00_09", "population_age_10_19", "population_age_20_29",
             "population_age_30_39", "population_age_40_49", "population_age_50_59",
             "population_age_60_69", "population_age_70_79", "population_age_80_and_older"]
EPI_COLS = ["location_key", "date", "new_confirmed", "new_deceased", "new_recovered",
            "new_tested", "cumulative_confirmed", "cumulative_deceased", "cumulative_recovered",
            "cumulative_tested"]


def text_schema(cols):
    return ", ".join(f"{c} string" for c in cols)


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/{name}.parquet")


def reporting_tables(spark, folder):
    """The locations and facts of the worked example: two countries, states and counties."""
    index = [
        ("AA", "p1", "AA", "Arvia", "", "", "", "", "", "", "0"),
        ("AA_N", "p2", "AA", "Arvia", "N", "North", "", "", "", "", "1"),
        ("AA_S", "p3", "AA", "Arvia", "S", "South", "", "", "", "", "1"),
        ("AA_N_1", "p4", "AA", "Arvia", "N", "North", "1", "Pine County", "", "", "2"),
        ("AA_N_2", "p5", "AA", "Arvia", "N", "North", "2", "Oak County", "", "", "2"),
        ("NA", "p6", "NA", "Borea", "", "", "", "", "", "", "0"),
    ]
    write(spark, folder, "location_index", index, text_schema(INDEX_COLS))
    geo = [(k, "1.5", "2.5", None, None) for k in ("AA", "AA_N", "AA_N_1", "AA_N_2", "NA")]
    write(spark, folder, "geography", geo, text_schema(GEO_COLS))

    def demo(key, pop, b60, b70, b80):
        bands = ["1"] * 6 + [b60, b70, b80]
        return (key, pop, "1", "1", None, None, None, *bands)

    demos = [demo("AA", "1000", "100", "50", "25"), demo("AA_N", "320", "5", "3", "2"),
             demo("AA_S", "680", "95", "47", "23"), demo("AA_N_1", "90", "10", "10", "10"),
             demo("AA_N_2", "230", "20", "10", ""), demo("NA", "", "1", "1", "1")]
    write(spark, folder, "demographics", demos, text_schema(DEMO_COLS))

    def fact(key, date, c, d, r, t):
        return (key, date, c, d, r, t, None, None, None, None)

    facts = [
        fact("AA", "2020-12-31", "100", "2", "", "500"),
        fact("AA", "2021-01-01", "60", "3", "10", ""),
        fact("AA", "2021-01-02", "", "", "", ""),
        fact("AA", "2021-01-03", "-5", "0", "0", "0"),
        fact("AA", "2021-01-04", "0", "0", "7", "0"),
        fact("AA_N", "2021-01-01", "30", "1", "", "90"),
        fact("AA_N", "2021-01-02", " 12", "", "3", ""),
        fact("AA_S", "2021-01-01", "40", "0", "", ""),
        fact("AA_N_1", "2021-01-01", "3", "2", "", ""),
        fact("AA_N_2", "2021-01-01", "0", "1", "", "4"),
        fact("NA", "2021-01-01", "8", "", "", ""),
        fact("ZZ", "2021-01-01", "9", "0", "0", "0"),
    ]
    write(spark, folder, "epidemiology", facts, text_schema(EPI_COLS))
    return folder


AUDIT = "rowguid string, ModifiedDate timestamp_ntz"
SEED_TIME = dt.datetime(2020, 1, 1)


def merge_tables(spark, folder, links_extra=(), requests=None):
    """Salespeople 1, 2 and 3; the example merges 1 into 2 with address type 2."""
    a = ("seed", SEED_TIME)
    write(spark, folder, "sales_order_header", [
        (10, dt.datetime(2021, 1, 5), 100, 1, 1, False, Decimal("10"), Decimal("1"),
         Decimal("1"), Decimal("12"), *a),
        (11, dt.datetime(2021, 2, 5), 101, 2, 1, False, Decimal("20"), Decimal("2"),
         Decimal("1"), Decimal("23"), *a),
        (12, dt.datetime(2021, 3, 5), 102, None, 1, True, Decimal("30"), Decimal("3"),
         Decimal("1"), Decimal("34"), *a),
        (13, dt.datetime(2021, 4, 5), 103, 3, 1, False, Decimal("40"), Decimal("4"),
         Decimal("1"), Decimal("45"), *a),
    ], "SalesOrderID bigint, OrderDate timestamp_ntz, CustomerID bigint, SalesPersonID bigint, "
       "TerritoryID bigint, OnlineOrderFlag boolean, SubTotal decimal(19,4), "
       "TaxAmt decimal(19,4), Freight decimal(19,4), TotalDue decimal(19,4), " + AUDIT)
    links = [(1, 102, 2, *a), (1, 103, 3, *a), (2, 100, 3, *a), (3, 101, 2, *a),
             *[(e, ad, t, *a) for e, ad, t in links_extra]]
    write(spark, folder, "business_entity_address", links,
          "BusinessEntityID bigint, AddressID bigint, AddressTypeID bigint, " + AUDIT)
    write(spark, folder, "address", [
        (i, f"{i} Main Street", None, "Town", 1, f"0{i}", None, *a) for i in (100, 101, 102, 103)
    ], "AddressID bigint, AddressLine1 string, AddressLine2 string, City string, "
       "StateProvinceID bigint, PostalCode string, SpatialLocation string, " + AUDIT)
    write(spark, folder, "sales_territory_history", [
        (1, 5, dt.datetime(2020, 1, 1), None, *a), (2, 6, dt.datetime(2020, 6, 1), None, *a),
    ], "BusinessEntityID bigint, TerritoryID bigint, StartDate timestamp_ntz, "
       "EndDate timestamp_ntz, " + AUDIT)
    write(spark, folder, "sales_person_quota_history", [
        (1, dt.date(2021, 1, 1), Decimal("10"), *a), (1, dt.date(2021, 4, 1), Decimal("20"), *a),
        (2, dt.date(2021, 1, 1), Decimal("30"), *a),
    ], "BusinessEntityID bigint, QuotaDate date, SalesQuota decimal(19,4), " + AUDIT)
    write(spark, folder, "sales_person", [
        (1, 1, Decimal("250"), Decimal("10"), Decimal("0.01"), Decimal("100.5"), Decimal("90"), *a),
        (2, 1, None, Decimal("5"), Decimal("0.01"), Decimal("200.25"), None, *a),
        (3, 1, None, Decimal("0"), Decimal("0.01"), Decimal("0"), Decimal("0"), *a),
    ], "BusinessEntityID bigint, TerritoryID bigint, SalesQuota decimal(19,4), "
       "Bonus decimal(19,4), CommissionPct decimal(10,4), SalesYTD decimal(19,4), "
       "SalesLastYear decimal(19,4), " + AUDIT)
    write(spark, folder, "employee", [
        (i, f"n{i}", f"login{i}", "Sales", dt.date(2019, 1, 1), True, True, *a) for i in (1, 2, 3)
    ], "BusinessEntityID bigint, NationalIDNumber string, LoginID string, JobTitle string, "
       "HireDate date, SalariedFlag boolean, CurrentFlag boolean, " + AUDIT)
    if requests is None:
        requests = [(1, 1, 2, 2)]
    write(spark, folder, "merge_requests", [
        (rid, f, t, f"New {f}", None, "Newtown", 1, "00000", None, typ,
         dt.datetime(2024, 1, 1, 0, 0, rid)) for rid, f, t, typ in requests
    ], "request_id bigint, from_id bigint, to_id bigint, AddressLine1 string, "
       "AddressLine2 string, City string, StateProvinceID bigint, PostalCode string, "
       "SpatialLocation string, AddressTypeID bigint, requested_at timestamp_ntz")
    return folder
