"""Results of the jobs on places restated as DuckDB SQL over the raw tables."""

from __future__ import annotations

from martkit.plans import reporting_sql

_NUMBER = "'-?[0-9]+([.][0-9]+)?'"

CASES_NEAR_COUNTY = f"""
WITH s AS (SELECT location_key, new_confirmed_sum FROM ({reporting_sql.SUMMARY_COUNTY})),
g AS (SELECT DISTINCT location_key, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon FROM geography
      WHERE regexp_full_match(latitude, {_NUMBER}) AND regexp_full_match(longitude, {_NUMBER})
        AND abs(TRY_CAST(latitude AS DOUBLE)) <= 90 AND abs(TRY_CAST(longitude AS DOUBLE)) <= 180),
p AS (SELECT * FROM s JOIN g USING (location_key)),
near AS (SELECT DISTINCT a.location_key, b.location_key AS other, b.new_confirmed_sum AS n
         FROM p a JOIN p b ON a.location_key <> b.location_key
          AND 2 * 6371 * asin(least(1, sqrt(power(sin(radians(b.lat - a.lat) / 2), 2)
              + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(b.lon - a.lon) / 2), 2)))) <= 500)
SELECT s.location_key, s.new_confirmed_sum, count(near.other)::BIGINT AS near_counties,
       coalesce(sum(near.n), 0)::BIGINT AS near_confirmed_sum
FROM s LEFT JOIN near USING (location_key) WHERE s.location_key IN (SELECT location_key FROM g)
GROUP BY ALL"""

REPORT_BY_LOCALITY = f"""
SELECT r.location_key, r.country_name, r.state, coalesce(i.locality_name, '') AS locality,
       r.* EXCLUDE (location_key, country_name, state)
FROM (WITH {reporting_sql.report_sql('state').lstrip()}) r JOIN location_index i USING (location_key)
WHERE trim(coalesce(i.locality_code, '')) <> ''"""

_FOLDED = "trim(translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))"

NEAREST_LOCATION_KEY = f"""
WITH u AS (SELECT location_key, {_FOLDED.format('location_key')} AS k FROM ({reporting_sql.UNMATCHED_FACT_KEYS})),
i AS (SELECT location_key AS known, {_FOLDED.format('location_key')} AS k FROM location_index),
c AS (SELECT u.location_key, known, levenshtein(u.k, i.k) AS d FROM u JOIN i
      ON levenshtein(u.k, i.k) <= least(2, length(u.k) // 4)),
n AS (SELECT *, rank() OVER (PARTITION BY location_key ORDER BY d) AS place FROM c)
SELECT location_key, min(known) AS nearest_key, min(d)::INT AS distance, count(known)::BIGINT AS candidates
FROM u LEFT JOIN (SELECT * FROM n WHERE place = 1) USING (location_key) GROUP BY location_key"""

_BANDS = ("population_age_60_69", "population_age_70_79", "population_age_80_and_older")
_LEVELS = {"country": reporting_sql.SUMMARY_COUNTRY, "state": reporting_sql.SUMMARY_STATE,
           "county": reporting_sql.SUMMARY_COUNTY}

FATALITY_VS_PEERS = "WITH s AS (" + " UNION ALL ".join(
    f"SELECT '{level}' AS aggregate_level, location_key, deceased_percentage_over_confirmed AS ratio FROM ({summary})"
    for level, summary in _LEVELS.items()) + f"""),
m AS (SELECT location_key, max(population) AS population, {", ".join(f"max({b}) AS {b}" for b in _BANDS)}
      FROM ({reporting_sql.LOCATION_PROFILE}) GROUP BY location_key),
p AS (SELECT s.*, {", ".join(f"({reporting_sql.ratio(b, 'population')} * 10000)::HUGEINT AS x{i}"
                             for i, b in enumerate(_BANDS))}
      FROM s JOIN m USING (location_key) WHERE ratio IS NOT NULL),
near AS (SELECT a.location_key, a.ratio AS own, b.ratio FROM p a JOIN p b
         ON a.aggregate_level = b.aggregate_level AND a.location_key <> b.location_key
         QUALIFY row_number() OVER (PARTITION BY a.location_key ORDER BY
           {" + ".join(f"(a.x{i} - b.x{i}) * (a.x{i} - b.x{i})" for i in range(3))}, b.location_key) <= 20)
SELECT p.aggregate_level, p.location_key, p.ratio, count(near.ratio)::BIGINT AS peers,
       count(*) FILTER (WHERE near.ratio < near.own)::BIGINT AS peers_below,
       quantile_cont(near.ratio::DOUBLE, 0.5) AS peer_median
FROM p LEFT JOIN near USING (location_key) GROUP BY ALL"""
