"""Joins by distance, misspelt keys, duplicate people and territory credit on small invented rows."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from martkit.operators.components import connected_components
from martkit.operators.key_matching import nearest_keys
from martkit.operators.people import duplicate_groups
from martkit.operators.peers import nearest_others
from martkit.operators.proximity import EARTH_KM, near_totals
from martkit.operators.territories import holdings, territory_credit, territory_days

GEO = "location_key string, latitude string, longitude string"


def kilometres(a, b):
    (p, q), (r, s) = ([math.radians(float(x)) for x in spot] for spot in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * EARTH_KM * math.asin(min(1, math.sqrt(h)))


def test_near_totals_equal_a_comparison_of_all_places(spark):
    rng = random.Random(1)
    spots = [(f"k{k % 60}", str(round(rng.uniform(-90, 90), 3)), str(round(rng.uniform(-180, 180), 3)))
             for k in range(90)]  # thirty places lie at two positions
    spots += [("north", "89.9", "0"), ("pole", "89.9", "180"), ("west", "0.0", "-179.9"), ("east", "0", "179.9")]
    bad = [("k1", "91", "0"), ("lost", None, "1"), ("lost", "1e1", "1"), ("lost", "+1", "1"), ("lost", "", "")]
    places = sorted({k for k, _, _ in spots} | {"lost"})
    table = spark.createDataFrame([(k, i + 1) for i, k in enumerate(places)], "location_key string, n long")
    geography = spark.createDataFrame(spots * 2 + bad, GEO)
    for radius in (50, 1500, 9000, 30_000):
        found = {r.location_key: (r.near_places, r.near_total)
                 for r in near_totals(table, geography, "n", radius).collect()}
        expected = {}
        for key in places:
            own = [s[1:] for s in spots if s[0] == key]
            near = {k for k, *spot in spots if k != key and any(kilometres(o, spot) <= radius for o in own)}
            if own:
                expected[key] = (len(near), sum(places.index(k) + 1 for k in near))
        assert found == expected


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row = [last := i + 1] + [last := min(last + 1, row[j + 1] + 1, row[j] + (x != y)) for j, y in enumerate(b)]
    return row[-1]


def test_nearest_keys_equal_a_comparison_of_all_keys(spark):
    rng = random.Random(2)
    known = sorted({"".join(rng.choices("AB_1", k=rng.randint(1, 9))) for _ in range(150)})
    unknown = sorted({"".join(rng.choices("aB_1", k=rng.randint(0, 9))) + " " for _ in range(80)} | {"x" * 5000})

    def key(text):
        return text.strip(" ").lower()

    found = nearest_keys(*(spark.createDataFrame([(k,) for k in keys], "location_key string")
                           for keys in (unknown, known))).collect()
    assert len(found) == len(unknown)
    for r in found:
        most = min(2, len(key(r.location_key)) // 4)
        near = sorted((d, k) for k in known if abs(len(k) - len(key(r.location_key))) <= 2
                      and (d := edit_distance(key(r.location_key), key(k))) <= most)
        best = [k for d, k in near if d == near[0][0]]
        assert (r.distance, r.nearest_key, r.candidates) == ((near[0][0], best[0], len(best)) if near else (None, None, 0))


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = spark.range(1, 400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    hub = spark.range(1001, 3000).select(F.col("id").alias("a"), F.lit(1000).cast("long").alias("b"))
    found = {r.component: r.n for r in connected_components(chain.union(hub)).groupBy("component").agg(
        F.count("*").alias("n")).collect()}
    assert found == {1: 400, 1000: 2000}


def test_people_are_linked_by_any_shared_value(spark):
    person = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, 7)], "BusinessEntityID long")
    employee = spark.createDataFrame([(1, "n1"), (2, "n2"), (3, "n2"), (4, "N2"), (9, "n1")],
                                     "BusinessEntityID long, NationalIDNumber string")
    links = spark.createDataFrame([(1, 50), (2, 50), (4, 51), (9, 51), (6, 51), (7, 52), (9, 52)],
                                  "BusinessEntityID long, AddressID long")
    email = spark.createDataFrame([(4, " A@x.example"), (6, "a@X.example "), (5, " "), (7, ""), (7, None), (5, "")],
                                  "BusinessEntityID long, EmailAddress string")
    found = duplicate_groups(person, employee, links.union(links), email)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 2), (6, 4, 2)]


def test_orders_are_shared_by_who_held_the_territory(spark):
    def day(n, hour=0):
        return dt.datetime(2021, 1, n, hour)

    history = spark.createDataFrame([
        (1, 7, day(1, 9), day(5)), (1, 7, day(4), day(8)), (2, 7, day(5, 23), None), (2, 7, day(6), day(7)),
        (3, 7, day(9), day(8)), (3, 8, day(1), None)],
        "BusinessEntityID long, TerritoryID long, StartDate timestamp_ntz, EndDate timestamp_ntz")
    orders = spark.createDataFrame([(1, 7, day(3), 10), (2, 7, day(5, 1), 30), (3, 7, day(20), 5), (4, 9, day(3), 8),
                                    (5, 7, day(8, 23), 7)],
                                   "SalesOrderID long, TerritoryID long, OrderDate timestamp_ntz, TotalDue long")
    orders = orders.withColumn("TotalDue", F.col("TotalDue").cast("decimal(19,4)"))
    held = holdings(history)
    days = territory_days(orders, held)
    found = sorted(tuple(r) for r in territory_credit(history, held, days).collect())
    assert found == [(1, 7, 3, 28.5), (2, 7, 3, 23.5), (3, 7, 0, 0.0), (3, 8, 0, 0.0)]
    assert [r.TerritoryID for r in days.where("orders > 0 and holders = 0").collect()] == [9]


def test_nearest_others_equal_a_comparison_of_all_points(spark):
    rng = random.Random(6)
    crowd = [("a", f"c{i:03}", 7, 7, 7) for i in range(200)]  # many equal points
    spread = [("a", f"s{i:03}", *(int(rng.gauss(900, 120)) for _ in range(3))) for i in range(200)]
    far = [("a", f"f{i}", 10 ** (i + 5), 0, i) for i in range(12)]
    points = crowd + spread + far + [("few", "x", 1, 2, 3), ("few", "y", 9, 9, 9), ("alone", "z", 0, 0, 0)]
    table = spark.createDataFrame([(*p, p[1]) for p in points],
                                  "kind string, id string, x bigint, y bigint, z bigint, name string")
    found = {}
    for r in nearest_others(table, "kind", "id", ["x", "y", "z"], "name", 5).collect():
        found.setdefault(r.id, {})[r.place] = r.name
    for kind, key, *at in points:
        others = sorted((sum((a - b) ** 2 for a, b in zip(at, p[2:])), p[1]) for p in points
                        if p[0] == kind and p[1] != key)[:5]
        assert found.get(key, {}) == {i + 1: name for i, (_, name) in enumerate(others)}


def test_nearest_others_look_into_every_block_that_may_hold_them(spark):
    rng = random.Random(8)
    points = [("a", f"p{i:03}", *(int(rng.gauss(middle, 30 + middle // 9)) + 200 for _ in range(2)))
              for i, middle in enumerate([90, 300, 900] * 100)]
    table = spark.createDataFrame([(*p, p[1]) for p in points], "kind string, id string, x bigint, y bigint, name string")
    found = {}
    for r in nearest_others(table, "kind", "id", ["x", "y"], "name", 6, block_size=16).collect():
        found.setdefault(r.id, {})[r.place] = r.name
    for _, key, x, y in points:
        others = sorted(((x - p[2]) ** 2 + (y - p[3]) ** 2, p[1]) for p in points if p[1] != key)[:6]
        assert found[key] == {i + 1: name for i, (_, name) in enumerate(others)}
