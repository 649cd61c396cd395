"""Results of the history jobs restated as DuckDB SQL over the raw tables."""

from __future__ import annotations

from martkit.plans.reporting_sql import FACT, parse_date, ratio, signed

typed_rows = "WITH " + FACT.lstrip()

REPORTING_GAPS = typed_rows + """,
d AS (SELECT DISTINCT aggregate_level, location_key, date FROM fact WHERE date IS NOT NULL),
ends AS (SELECT aggregate_level, location_key, min(date) AS a, max(date) AS b FROM d GROUP BY ALL),
span AS (SELECT aggregate_level, location_key, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS date FROM ends),
missing AS (SELECT *, date - row_number() OVER (PARTITION BY location_key ORDER BY date)::INT AS run
            FROM span ANTI JOIN d USING (location_key, date))
SELECT aggregate_level, location_key, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS days
FROM missing GROUP BY aggregate_level, location_key, run"""

TOTALS_COUNTED_ONCE = typed_rows + f""",
d AS (SELECT aggregate_level, location_key, country_name, date, max(new_confirmed) AS c,
             max(new_deceased) AS x, max(new_tested) AS t
      FROM fact WHERE date IS NOT NULL GROUP BY ALL),
s AS (SELECT aggregate_level, location_key, country_name, count(*)::BIGINT AS days,
             sum(c)::BIGINT AS new_confirmed_sum, sum(x)::BIGINT AS new_deceased_sum,
             sum(t)::BIGINT AS new_tested_sum
      FROM d GROUP BY ALL HAVING sum(c) > 0)
SELECT s.*, {ratio('new_deceased_sum', 'new_confirmed_sum')} AS deceased_percentage_over_confirmed,
       ((SELECT sum(new_confirmed) FROM fact f WHERE f.location_key = s.location_key AND f.date IS NOT NULL)
        - new_confirmed_sum)::BIGINT AS confirmed_overcount
FROM s"""

CORRECTED_DAILY_COUNTS = "WITH cells AS (" + " UNION ALL ".join(
    f"SELECT location_key, '{m}' AS measure, {parse_date('date')} AS date, {signed(m)}::HUGEINT AS n "
    "FROM epidemiology SEMI JOIN location_index USING (location_key)"
    for m in ("new_confirmed", "new_deceased", "new_tested")) + """),
days AS (SELECT location_key, measure, date, greatest(max(n), 0) + least(min(n), 0) AS reported
         FROM cells WHERE date IS NOT NULL AND n IS NOT NULL GROUP BY ALL),
running AS (SELECT *, sum(reported) OVER w AS total FROM days
            WINDOW w AS (PARTITION BY location_key, measure ORDER BY date)),
reached AS (SELECT *, greatest(0, min(total) OVER (PARTITION BY location_key, measure ORDER BY date
                                                   ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS top
            FROM running)
SELECT location_key, measure, date, reported::BIGINT AS reported,
       (top - lag(top, 1, 0) OVER (PARTITION BY location_key, measure ORDER BY date))::BIGINT AS corrected
FROM reached"""
