"""The reporting jobs on the small worked example, row by row and in order."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import reporting_tables
from martkit.operators import reporting as R
from martkit.plans import reporting as P


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return reporting_tables(spark, str(tmp_path_factory.mktemp("reporting")))


def test_profile(spark, tables):
    rows = {r["location_key"]: r for r in P.location_profile(spark, tables).collect()}
    assert set(rows) == {"AA", "AA_N", "AA_N_1"}
    assert (rows["AA"]["aggregate_level"], rows["AA"]["population_senior"],
            rows["AA"]["population_senior_percentage"]) == ("country", 175, Decimal("0.1750"))
    assert (rows["AA_N"]["aggregate_level"], rows["AA_N"]["population_senior"],
            rows["AA_N"]["population_senior_percentage"]) == ("state", 10, Decimal("0.0313"))
    assert (rows["AA_N_1"]["aggregate_level"], rows["AA_N_1"]["county"],
            rows["AA_N_1"]["population_senior_percentage"]) == ("county", "Pine County",
                                                                Decimal("0.3333"))
    assert rows["AA"]["latitude"] == "1.5" and rows["AA"]["state"] == ""


def test_purge_and_fact(spark, tables):
    purged = P.purge_empty_facts(spark, tables)
    assert purged.count() == 10
    assert R.purge_empty(purged).count() == 10  # purging twice changes nothing
    assert P.empty_fact_rows(spark, tables).count() == 2
    fact = P.daily_fact(spark, tables)
    assert fact.count() == 8
    row = fact.filter("location_key = 'AA_N' AND date = DATE'2021-01-02'").first()
    assert row["new_confirmed"] == 0  # ' 12' is active but cleans to 0
    assert fact.filter("location_key = 'ZZ'").count() == 0
    assert fact.filter("new_recovered = 7").count() == 0  # recovered-only row is not active


def test_summaries(spark, tables):
    country = {r["location_key"]: r for r in P.summary_country(spark, tables).collect()}
    assert (country["AA"]["new_confirmed_sum"], country["AA"]["new_deceased_sum"],
            country["AA"]["new_tested_sum"], country["AA"][R.RATIO]) == (
        160, 5, 500, Decimal("0.0313"))
    assert country["NA"][R.RATIO] == Decimal("0.0000")
    state = {r["location_key"]: r[R.RATIO] for r in P.summary_state(spark, tables).collect()}
    assert state == {"AA_N": Decimal("0.0333"), "AA_S": Decimal("0.0000")}
    county = P.summary_county(spark, tables).collect()
    assert [(r["location_key"], r[R.RATIO]) for r in county] == [("AA_N_1", Decimal("0.6667"))]


def test_reports_are_joined_filtered_and_sorted(spark, tables):
    assert [r["location_key"] for r in P.report_country(spark, tables).collect()] == ["AA"]
    assert [r["location_key"] for r in P.report_state(spark, tables, "arvia ").collect()] == [
        "AA_N"]
    assert P.report_state(spark, tables, None).count() == 0  # NULL filter matches nothing
    assert [r["location_key"] for r in P.report_county(spark, tables, "", "n").collect()] == [
        "AA_N_1"]
    with pytest.raises(ValueError):
        P.location_report(spark, tables, "")
    with pytest.raises(ValueError):
        P.location_report(spark, tables, "region")
    rows = P.location_report(spark, tables, "State ", "Arvia", "", "ignored").collect()
    assert [r["location_key"] for r in rows] == ["AA_N"]


def test_country_total_is_not_sum_of_states(spark, tables):
    rows = P.level_consistency(spark, tables).collect()
    aa = [r for r in rows if r["location_key"] == "AA"][0]
    assert (aa["own_confirmed"], aa["states_confirmed"], aa["counties_confirmed"],
            aa["gap_states"]) == (160, 70, 3, 90)


def test_monthly_trend(spark, tables):
    rows = [tuple(r) for r in P.monthly_trend(spark, tables, "Arvia").collect()]
    assert rows == [("Arvia", 2020, 12, "December", 100, 2), ("Arvia", 2021, 1, "January", 60, 3)]


def test_rankings_in_position_order(spark, tables):
    rows = P.rank_by_cases(spark, tables, "state", "arvia").collect()
    assert [(r["position"], r["location_key"]) for r in rows] == [(1, "AA_S"), (2, "AA_N")]
    rows = P.rank_by_fatality(spark, tables, "state", "Arvia").collect()
    assert [(r["position"], r["location_key"]) for r in rows] == [(1, "AA_N"), (2, "AA_S")]


def test_state_fatality_equals_filtered_summary(spark, tables):
    a = sorted(tuple(r) for r in P.state_fatality(spark, tables, "ARVIA").collect())
    b = sorted(tuple(r) for r in P.summary_state(spark, tables)
               .filter(F.col("country_name") == "Arvia").collect())
    assert a == b


def test_profile_by_level_order(spark, tables):
    rows = P.profile_by_level(spark, tables, "country").collect()
    assert [r["location_key"] for r in rows] == ["AA"]
    with pytest.raises(ValueError):
        P.profile_by_level(spark, tables, "planet")


def test_refresh_returns_all_reports(spark, tables):
    rows = P.reporting_refresh(spark, tables).collect()
    assert sorted((r["aggregate_level"], r["location_key"]) for r in rows) == [
        ("country", "AA"), ("county", "AA_N_1"), ("state", "AA_N")]
    again = P.reporting_refresh(spark, tables).count()  # a rerun publishes the same run
    assert again == 3
