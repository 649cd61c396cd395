"""Gaps, days counted once, corrections and changes of level on small invented histories."""

import datetime as dt
import itertools

import numpy as np

from martkit.operators import history as H

START = dt.date(2021, 1, 1)
FACT = "location_key string, date date, new_confirmed long, new_deceased long, new_tested long"


def day(n):
    return START + dt.timedelta(n)


def test_gaps_ignore_repeated_and_late_rows(spark):
    sent = [5, 0, 1, 1, 9, 5, 6]  # days in the order in which they were sent
    fact = spark.createDataFrame([("a", day(n), 1, 0, 0) for n in sent] + [("b", day(0), 1, 0, 0), ("b", None, 1, 0, 0)],
                                 FACT)
    found = sorted(tuple(r) for r in H.reporting_gaps(fact).collect())
    assert found == [("a", day(2), day(4), 3), ("a", day(7), day(8), 2)]
    assert H.reporting_gaps(fact.limit(0)).count() == 0


def test_sending_a_file_twice_changes_only_the_overcount(spark):
    fact = spark.createDataFrame([("a", day(0), 5, 1, 0), ("a", day(0), 7, 0, 9), ("a", day(1), 3, 0, 0),
                                  ("a", None, 100, 0, 0), ("b", day(0), 0, 4, 0)], FACT)
    once, twice = (H.totals_of_days(H.daily_maxima(f)).collect() for f in (fact, fact.union(fact)))
    assert [(r.days, r.new_confirmed_sum, r.new_deceased_sum, r.new_tested_sum, r.confirmed_overcount)
            for r in once + twice] == [(2, 10, 1, 9, 5), (2, 10, 1, 9, 20)]
    assert str(once[0].deceased_percentage_over_confirmed) == "0.1000"


def test_corrections_lower_the_nearest_earlier_days(spark):
    cells = ["10", "5", "-7", " 4 ", "-2", "x", "1"]
    feed = spark.createDataFrame([("a", str(day(n)), c) for n, c in enumerate(cells)] * 2 + [("a", "2021-02-30", "9")]
                                 + [("b", str(day(0)), "-3"), ("b", str(day(1)), str(2**63 - 1))],
                                 "location_key string, date string, new_confirmed string")
    found = {}
    for r in H.corrected_counts(feed, ["new_confirmed"]).orderBy("date").collect():
        found.setdefault(r.location_key, []).append((r.reported, r.corrected))
    assert found["a"] == [(10, 8), (5, 0), (-7, 0), (4, 2), (-2, 0), (1, 1)]
    assert found["b"] == [(-3, 0), (2**63 - 1, 2**63 - 4)]


def test_cuts_cost_least_among_all_ways_to_cut():
    rng = np.random.default_rng(3)
    for trial in range(60):
        values = rng.integers(0, 3, 10).astype(float) if trial % 2 else np.repeat(rng.normal(size=4), 3)[:10]
        price = float(rng.choice([0.1, 0.5, 2.0]))

        def cost(cuts):
            return sum(((p - p.mean()) ** 2).sum() for p in np.split(values, cuts)) + price * len(cuts)

        ways = [c for k in range(5) for c in itertools.combinations(range(1, 10), k)
                if min(np.diff((0, *c, 10))) >= 2]
        least = min(map(cost, ways))
        expected = min((c for c in ways if cost(c) < least + 1e-9), key=lambda c: (len(c), c))
        assert H.cut_points(values, 2, price) == list(expected)


def test_planted_changes_are_found_and_flat_histories_left_alone(spark):
    rng = np.random.default_rng(4)
    planted = np.r_[rng.poisson(20, 40), rng.poisson(200, 30), rng.poisson(5, 30)]
    rows = [("jumps", day(2 * n), int(c)) for n, c in enumerate(planted)]
    rows += [("flat", day(n), 7) for n in range(90)] + [("noise", day(n), int(c)) for n, c in enumerate(rng.poisson(50, 90))]
    rows += [("short", day(n), n // 13 * 100) for n in range(27)]
    found = H.change_points(spark.createDataFrame(rows[::-1], "location_key string, date date, day_confirmed long"))
    found = sorted(tuple(r) for r in found.collect())
    assert [(k, d) for k, d, *_ in found] == [("jumps", day(80)), ("jumps", day(140))]
    assert np.allclose([r[2:] for r in found], [(planted[:40].mean(), planted[40:70].mean()),
                                                (planted[40:70].mean(), planted[70:].mean())])


def test_corrections_look_ahead_without_reading_each_later_date_again(spark):
    feed = spark.createDataFrame([("A", "2021-01-01", "5")], "location_key string, date string, new_confirmed string")
    plan = H.corrected_counts(feed, ["new_confirmed"])._jdf.queryExecution().executedPlan().toString()
    assert "currentrow$()" in plan.lower() and "unboundedfollowing" not in plan.lower()
