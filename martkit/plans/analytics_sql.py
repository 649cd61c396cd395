"""Analytical results restated as DuckDB SQL over the raw tables, used to test the jobs."""

from __future__ import annotations

from martkit.plans.reporting_sql import FACT, _tagged_reports, _with

DAYS = _with(FACT) + """,
days AS (SELECT location_key, date, SUM(new_confirmed)::BIGINT AS day_confirmed
         FROM fact WHERE date IS NOT NULL GROUP BY location_key, date)"""

ROLLING_7DAY_CASES = DAYS + """
SELECT location_key, date, day_confirmed,
       SUM(day_confirmed) OVER (PARTITION BY location_key ORDER BY date
                                RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)::BIGINT
         AS rolling_7day_confirmed,
       SUM(day_confirmed) OVER (PARTITION BY location_key ORDER BY date
                                RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / 7.0
         AS rolling_7day_average
FROM days"""

DAILY_CASE_OUTLIERS = DAYS + """,
s AS (SELECT *, avg(day_confirmed) OVER (PARTITION BY location_key) AS m,
             stddev_pop(day_confirmed) OVER (PARTITION BY location_key) AS sd FROM days)
SELECT location_key, date, day_confirmed, (day_confirmed - m) / sd AS z_score
FROM s WHERE sd > 0 AND (day_confirmed - m) / sd > 3"""

FIRST_CASE_DATE = _with(FACT) + """
SELECT location_key, aggregate_level,
       min(date) FILTER (WHERE new_confirmed > 0) AS first_case_date,
       min(date) FILTER (WHERE new_deceased > 0) AS first_death_date
FROM fact WHERE date IS NOT NULL GROUP BY location_key, aggregate_level
HAVING min(date) FILTER (WHERE new_confirmed > 0) IS NOT NULL"""

PEAK_DAY = DAYS + """
SELECT location_key, arg_min(date, (-day_confirmed, date)) AS peak_date,
       max(day_confirmed)::BIGINT AS peak_confirmed
FROM days GROUP BY location_key HAVING max(day_confirmed) > 0"""

_PAIRS = ("(SELECT aggregate_level, CAST(population_senior_percentage AS DOUBLE) AS x, "
          "CAST(deceased_percentage_over_confirmed AS DOUBLE) AS y FROM ("
          + "\nUNION ALL BY NAME\n".join(_tagged_reports()) + "))")

FATALITY_VS_SENIOR_SHARE = f"""
SELECT aggregate_level, count(*)::BIGINT AS pairs,
       CASE WHEN count(*) >= 3 AND min(x) <> max(x) AND min(y) <> max(y) THEN corr(y, x) END
         AS correlation
FROM {_PAIRS} p GROUP BY aggregate_level"""

FATALITY_SENIOR_REGRESSION = f"""
SELECT aggregate_level, count(*)::BIGINT AS pairs,
       CASE WHEN count(*) >= 2 AND min(x) <> max(x) THEN covar_pop(x, y) / var_pop(x) END AS slope,
       CASE WHEN count(*) >= 2 AND min(x) <> max(x)
            THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) ELSE avg(y) END AS intercept,
       CASE WHEN count(*) >= 2 AND min(x) <> max(x) AND min(y) <> max(y)
            THEN covar_pop(x, y) * covar_pop(x, y) / (var_pop(x) * var_pop(y)) END AS r_squared
FROM {_PAIRS} p GROUP BY aggregate_level"""
