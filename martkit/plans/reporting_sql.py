"""Reporting results restated as DuckDB SQL over the raw tables, used to test the jobs.

Each constant is one query's result computed independently of Spark, over
views named after the raw tables.  The helpers spell out the shared rules
(count cleaning, activity, date parsing, levels, half-up ratios) once.
"""

from __future__ import annotations


def clean(col: str) -> str:
    """The count cleaner: plain ASCII digits within bigint range, else 0."""
    return (f"COALESCE(CASE WHEN regexp_full_match({col}, '[0-9]+') "
            f"THEN TRY_CAST({col} AS BIGINT) END, 0::BIGINT)")


def signed(col: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT)"


def is_active() -> str:
    return " OR ".join(f"COALESCE({signed(c)} > 0, false)"
                       for c in ("new_confirmed", "new_deceased", "new_tested"))


def keeps() -> str:
    return " OR ".join(f"{clean(c)} > 0"
                       for c in ("new_confirmed", "new_deceased", "new_recovered", "new_tested"))


def parse_date(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({col} AS DATE) END")


def level(s1: str = "subregion1_code", s2: str = "subregion2_name") -> str:
    return (f"CASE WHEN {s1} IS NULL OR trim({s1}) = '' THEN 'country' "
            f"WHEN {s2} IS NULL OR trim({s2}) = '' THEN 'state' ELSE 'county' END")


def ratio(num: str, den: str, scale: int = 4, precision: int = 18, factor: int = 1) -> str:
    """Half-up rounded exact ratio, in integer arithmetic."""
    unit = 10 ** scale
    return (f"CASE WHEN {den} = 0 THEN NULL ELSE CAST(((2 * {unit} * {factor} * CAST({num} AS HUGEINT)"
            f" + {den}) // (2 * {den})) / {float(unit)} AS DECIMAL({precision},{scale})) END")


def ci(col: str, value: str) -> str:
    """Case-insensitive, trailing-space-insensitive equality with a literal."""
    v = value.replace("'", "''")
    return f"rtrim(lower({col})) = rtrim(lower('{v}'))"


LOCATIONS = f"""
locations AS (
  SELECT location_key, {level()} AS aggregate_level, country_name,
         COALESCE(subregion1_code, '') AS state, COALESCE(subregion2_name, '') AS county,
         country_code
  FROM location_index)"""

POPULATION = ["population", "population_female", "population_male",
              "population_age_00_09", "population_age_10_19", "population_age_20_29",
              "population_age_30_39", "population_age_40_49", "population_age_50_59",
              "population_age_60_69", "population_age_70_79", "population_age_80_and_older"]

PROFILE = LOCATIONS + f""",
profile AS (
  SELECT l.aggregate_level, l.location_key, l.country_name, l.state, l.county,
         g.latitude, g.longitude,
         {', '.join(f'{clean("d." + c)} AS {c}' for c in POPULATION)},
         {clean('d.population_age_60_69')} + {clean('d.population_age_70_79')}
           + {clean('d.population_age_80_and_older')} AS population_senior
  FROM locations l JOIN geography g ON g.location_key = l.location_key
  JOIN demographics d ON d.location_key = l.location_key
  WHERE {clean('d.population')} > 0 AND {clean('d.population_age_60_69')} > 0
    AND {clean('d.population_age_70_79')} > 0 AND {clean('d.population_age_80_and_older')} > 0),
profile_full AS (
  SELECT *, {ratio('population_senior', 'population')} AS population_senior_percentage
  FROM profile)"""

FACT = LOCATIONS + f""",
fact AS (
  SELECT l.aggregate_level, e.location_key, {parse_date('e.date')} AS date, l.country_name,
         l.state, l.county,
         {clean('e.new_confirmed')} AS new_confirmed, {clean('e.new_deceased')} AS new_deceased,
         {clean('e.new_recovered')} AS new_recovered, {clean('e.new_tested')} AS new_tested
  FROM epidemiology e JOIN locations l ON l.location_key = e.location_key
  WHERE ({keeps()}) AND ({is_active()}))"""

FACT_COLS = ("aggregate_level, location_key, date, country_name, state, county, new_confirmed, "
             "new_deceased, new_recovered, new_tested")


def summary_cte(lvl: str, name: str | None = None, where: str = "") -> str:
    names = {"country": "country_name", "state": "country_name, state",
             "county": "country_name, state, county"}[lvl]
    extra = f" AND {where}" if where else ""
    return f"""
{name or 'summary_' + lvl} AS (
  SELECT location_key, {names},
         CAST(SUM(new_confirmed) AS BIGINT) AS new_confirmed_sum,
         CAST(SUM(new_deceased) AS BIGINT) AS new_deceased_sum,
         CAST(SUM(new_tested) AS BIGINT) AS new_tested_sum
  FROM fact WHERE aggregate_level = '{lvl}'{extra}
  GROUP BY location_key, {names}
  HAVING SUM(new_confirmed) > 0)"""


def summary_select(lvl: str, src: str | None = None) -> str:
    names = {"country": "country_name", "state": "country_name, state",
             "county": "country_name, state, county"}[lvl]
    return (f"SELECT location_key, {names}, new_confirmed_sum, new_deceased_sum, new_tested_sum, "
            f"{ratio('new_deceased_sum', 'new_confirmed_sum')} AS deceased_percentage_over_confirmed"
            f" FROM {src or 'summary_' + lvl}")


def report_sql(lvl: str, country: str = "", state: str = "", county: str = "") -> str:
    names = {"country": ["country_name"], "state": ["country_name", "state"],
             "county": ["country_name", "state", "county"]}[lvl]
    conds = []
    for col, val in (("country_name", country), ("state", state), ("county", county)):
        if col in names and val:
            conds.append(ci("s." + col, val))
    where = ("WHERE " + " AND ".join(conds)) if conds else ""
    return FACT + "," + summary_cte(lvl) + f""",
summary AS ({summary_select(lvl)}),
""" + PROFILE.replace(LOCATIONS + ",", "") + f"""
SELECT s.location_key, {', '.join('s.' + n for n in names)}, s.new_confirmed_sum,
       s.new_deceased_sum, s.deceased_percentage_over_confirmed, p.latitude, p.longitude,
       p.population, p.population_senior, p.population_senior_percentage
FROM summary s JOIN profile_full p ON p.location_key = s.location_key
{where}"""


def _with(body: str) -> str:
    return "WITH " + body.lstrip()


CLEAN_COUNT_VALUES = f"""
WITH cells AS (
  SELECT new_confirmed AS v FROM epidemiology UNION ALL SELECT new_deceased FROM epidemiology
  UNION ALL SELECT new_recovered FROM epidemiology UNION ALL SELECT new_tested FROM epidemiology)
SELECT v AS raw_value, {clean('v')} AS clean_value, COUNT(*)::BIGINT AS occurrences
FROM cells GROUP BY v"""

SQL_CLEAN_FUNCTION = f"""
SELECT location_key, date, {clean('new_confirmed')} AS new_confirmed,
       {clean('new_deceased')} AS new_deceased, {clean('new_recovered')} AS new_recovered,
       {clean('new_tested')} AS new_tested
FROM epidemiology"""

RAW_ROW_COUNTS = """
SELECT 'location_index' AS table_name, COUNT(*)::BIGINT AS row_count FROM location_index
UNION ALL SELECT 'geography', COUNT(*)::BIGINT FROM geography
UNION ALL SELECT 'demographics', COUNT(*)::BIGINT FROM demographics
UNION ALL SELECT 'epidemiology', COUNT(*)::BIGINT FROM epidemiology"""

RAW_TEXT_INTAKE = """
SELECT COALESCE(location_key, '') AS location_key, COALESCE(place_id, '') AS place_id,
       COALESCE(country_code, '') AS country_code, COALESCE(country_name, '') AS country_name,
       COALESCE(subregion1_code, '') AS subregion1_code,
       COALESCE(subregion1_name, '') AS subregion1_name,
       COALESCE(subregion2_code, '') AS subregion2_code,
       COALESCE(subregion2_name, '') AS subregion2_name,
       COALESCE(locality_code, '') AS locality_code, COALESCE(locality_name, '') AS locality_name,
       COALESCE(aggregation_level, '') AS aggregation_level
FROM location_index"""

LOCATION_LEVELS = _with(LOCATIONS) + """
SELECT location_key, aggregate_level, country_name, state, county FROM locations"""

PROFILE_COLS = ("aggregate_level, location_key, country_name, state, county, latitude, longitude, "
                + ", ".join(POPULATION) + ", population_senior, population_senior_percentage")

LOCATION_PROFILE = _with(PROFILE) + f"\nSELECT {PROFILE_COLS} FROM profile_full"

PROFILE_BY_LEVEL = _with(PROFILE) + (
    f"\nSELECT {PROFILE_COLS} FROM profile_full WHERE aggregate_level = 'state'")

LOCATIONS_MISSING_DIMENSIONS = _with(LOCATIONS) + """
SELECT l.location_key, l.aggregate_level,
       EXISTS (SELECT 1 FROM geography g WHERE g.location_key = l.location_key) AS has_geography,
       EXISTS (SELECT 1 FROM demographics d WHERE d.location_key = l.location_key)
         AS has_demographics
FROM locations l
WHERE NOT EXISTS (SELECT 1 FROM geography g WHERE g.location_key = l.location_key)
   OR NOT EXISTS (SELECT 1 FROM demographics d WHERE d.location_key = l.location_key)"""

INCOMPLETE_LOCATIONS = f"""
SELECT i.location_key, d.population, d.population_age_60_69, d.population_age_70_79,
       d.population_age_80_and_older
FROM location_index i JOIN geography g ON g.location_key = i.location_key
JOIN demographics d ON d.location_key = i.location_key
WHERE NOT ({clean('d.population')} > 0 AND {clean('d.population_age_60_69')} > 0
       AND {clean('d.population_age_70_79')} > 0 AND {clean('d.population_age_80_and_older')} > 0)"""

EMPTY_FACT_ROWS = f"SELECT * FROM epidemiology WHERE NOT ({keeps()})"

PURGE_EMPTY_FACTS = f"SELECT * FROM epidemiology WHERE {keeps()}"

DAILY_FACT = _with(FACT) + f"\nSELECT {FACT_COLS} FROM fact"

UNPARSED_FACT_DATES = f"""
SELECT date AS raw_date, COUNT(*)::BIGINT AS rows FROM epidemiology
WHERE {parse_date('date')} IS NULL GROUP BY date"""

DUPLICATE_FACT_ROWS = """
WITH v AS (SELECT location_key, date, COUNT(*) AS copies FROM epidemiology
           GROUP BY ALL)
SELECT location_key, date, SUM(copies)::BIGINT AS rows, COUNT(*)::BIGINT AS versions
FROM (SELECT location_key, date, new_confirmed, new_deceased, new_recovered, new_tested,
             cumulative_confirmed, cumulative_deceased, cumulative_recovered, cumulative_tested,
             COUNT(*) AS copies
      FROM epidemiology GROUP BY ALL) x
GROUP BY location_key, date HAVING SUM(copies) > 1"""

UNMATCHED_FACT_KEYS = f"""
WITH a AS (SELECT location_key, {clean('new_confirmed')} AS c FROM epidemiology
           WHERE ({keeps()}) AND ({is_active()})),
u AS (SELECT location_key, COUNT(*)::BIGINT AS rows, SUM(c)::BIGINT AS confirmed_sum FROM a
      WHERE location_key NOT IN (SELECT location_key FROM location_index)
      GROUP BY location_key)
SELECT location_key, rows, confirmed_sum,
       lower(regexp_replace(location_key, '^\\s+|\\s+$', '', 'g')) IN
         (SELECT lower(regexp_replace(location_key, '^\\s+|\\s+$', '', 'g'))
          FROM location_index) AS near_match
FROM u"""

CUMULATIVE_RECONCILIATION = f"""
SELECT location_key, SUM({clean('new_confirmed')})::BIGINT AS sum_new_confirmed,
       MAX({clean('cumulative_confirmed')})::BIGINT AS max_cumulative_confirmed,
       (MAX({clean('cumulative_confirmed')}) - SUM({clean('new_confirmed')}))::BIGINT AS difference
FROM epidemiology WHERE location_key IN (SELECT location_key FROM location_index)
GROUP BY location_key"""

SUMMARY_COUNTRY = _with(FACT) + "," + summary_cte("country") + "\n" + summary_select("country")
SUMMARY_STATE = _with(FACT) + "," + summary_cte("state") + "\n" + summary_select("state")
SUMMARY_COUNTY = _with(FACT) + "," + summary_cte("county") + "\n" + summary_select("county")

STATE_FATALITY = (_with(FACT) + "," + summary_cte("state", where=ci("country_name",
                                                                    "Kavellan Republic"))
                  + "\n" + summary_select("state"))

RANK_BY_CASES = (_with(FACT) + "," + summary_cte("state") + f""",
s AS ({summary_select('state')})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY new_confirmed_sum DESC, location_key) AS INTEGER)
         AS position, *
FROM s WHERE {ci('country_name', 'Kavellan Republic')}""")

RANK_BY_FATALITY = (_with(FACT) + "," + summary_cte("county") + f""",
s AS ({summary_select('county')})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY deceased_percentage_over_confirmed DESC, location_key)
         AS INTEGER) AS position, *
FROM s WHERE {ci('country_name', 'Kavellan Republic')} AND {ci('state', 'NO')}""")

REPORT_COUNTRY = _with(report_sql("country"))
REPORT_STATE = _with(report_sql("state", "Kavellan Republic"))
REPORT_COUNTY = _with(report_sql("county", "Kavellan Republic", "no"))
LOCATION_REPORT = _with(report_sql("county", "KAVELLAN REPUBLIC ", "", "aldermoor county"))

MONTHLY_TREND = _with(FACT) + f"""
SELECT country_name, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month_number, strftime(date, '%B') AS month_name,
       SUM(new_confirmed)::BIGINT AS sum_new_confirmed, SUM(new_deceased)::BIGINT AS sum_new_deceased
FROM fact WHERE aggregate_level = 'country' AND {ci('country_name', 'Kavellan Republic')}
GROUP BY ALL"""

STATE_DAILY_DETAIL = _with(FACT) + f"""
SELECT {FACT_COLS} FROM fact
WHERE aggregate_level = 'state' AND {ci('country_name', 'Kavellan Republic')}"""

SUMMARIES_WITHOUT_PROFILE = (_with(FACT) + "," + summary_cte("country") + ","
                             + summary_cte("state") + "," + summary_cte("county") + ","
                             + PROFILE.replace(LOCATIONS + ",", "") + """
SELECT * FROM (
  SELECT 'country' AS aggregate_level, location_key, new_confirmed_sum, new_deceased_sum
  FROM summary_country
  UNION ALL SELECT 'state', location_key, new_confirmed_sum, new_deceased_sum FROM summary_state
  UNION ALL SELECT 'county', location_key, new_confirmed_sum, new_deceased_sum FROM summary_county
) s WHERE location_key NOT IN (SELECT location_key FROM profile_full)""")

LEVEL_CONSISTENCY = _with(FACT) + """,
per_key AS (SELECT f.location_key, f.aggregate_level, f.country_name, l.country_code,
                   SUM(f.new_confirmed) AS c
            FROM fact f JOIN locations l ON l.location_key = f.location_key GROUP BY ALL)
SELECT k.location_key, k.country_name, k.c::BIGINT AS own_confirmed,
       COALESCE((SELECT SUM(c) FROM per_key s WHERE s.aggregate_level = 'state'
                 AND s.country_code = k.country_code), 0)::BIGINT AS states_confirmed,
       COALESCE((SELECT SUM(c) FROM per_key s WHERE s.aggregate_level = 'county'
                 AND s.country_code = k.country_code), 0)::BIGINT AS counties_confirmed,
       (k.c - COALESCE((SELECT SUM(c) FROM per_key s WHERE s.aggregate_level = 'state'
                 AND s.country_code = k.country_code), 0))::BIGINT AS gap_states
FROM per_key k WHERE k.aggregate_level = 'country'"""

INCIDENCE_PER_100K = (_with(FACT) + "," + summary_cte("country") + "," + summary_cte("state") + ","
                      + summary_cte("county") + "," + PROFILE.replace(LOCATIONS + ",", "") + f""",
s AS (SELECT location_key, new_confirmed_sum, new_deceased_sum FROM summary_country
      UNION ALL SELECT location_key, new_confirmed_sum, new_deceased_sum FROM summary_state
      UNION ALL SELECT location_key, new_confirmed_sum, new_deceased_sum FROM summary_county)
SELECT p.aggregate_level, s.location_key, p.population, s.new_confirmed_sum, s.new_deceased_sum,
       {ratio('s.new_confirmed_sum', 'p.population', 2, 20, 100000)} AS cases_per_100k,
       {ratio('s.new_deceased_sum', 'p.population', 2, 20, 100000)} AS deaths_per_100k
FROM s JOIN profile_full p ON p.location_key = s.location_key""")

MONTHLY_LOCATION_TOTALS = _with(FACT) + """
SELECT location_key, aggregate_level, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month_number, SUM(new_confirmed)::BIGINT AS sum_new_confirmed,
       SUM(new_deceased)::BIGINT AS sum_new_deceased, SUM(new_tested)::BIGINT AS sum_new_tested
FROM fact GROUP BY ALL"""

TOP_COUNTIES_BY_STATE = _with(FACT) + "," + summary_cte("county") + """
SELECT country_code, state, rank, location_key, county, new_confirmed_sum FROM (
  SELECT i.country_code, i.subregion1_code AS state,
         CAST(ROW_NUMBER() OVER (PARTITION BY i.country_code, i.subregion1_code
                                 ORDER BY s.new_confirmed_sum DESC, s.location_key) AS INTEGER)
           AS rank,
         s.location_key, s.county, s.new_confirmed_sum
  FROM summary_county s JOIN location_index i ON i.location_key = s.location_key) x
WHERE rank <= 3"""

REPORTING_VIEWS = SUMMARY_COUNTY


def _tagged_reports() -> str:
    parts = []
    for lvl in ("country", "state", "county"):
        body = report_sql(lvl)
        parts.append(f"SELECT '{lvl}' AS aggregate_level, * FROM ({_with(body)})")
    return parts


REPORTING_REFRESH = """
SELECT aggregate_level, location_key, country_name, COALESCE(state, '') AS state,
       COALESCE(county, '') AS county, new_confirmed_sum, new_deceased_sum,
       deceased_percentage_over_confirmed, latitude, longitude, population, population_senior,
       population_senior_percentage
FROM (""" + "\nUNION ALL BY NAME\n".join(_tagged_reports()) + ")"

KEYED_LOCATION_LAYOUT = LOCATION_PROFILE

REPORT_EXPORT = """
SELECT aggregate_level, f.file_format, rows_written FROM (""" + "\nUNION ALL\n".join(
    f"SELECT '{lvl}' AS aggregate_level, COUNT(*)::BIGINT AS rows_written FROM ({_with(report_sql(lvl))})"
    for lvl in ("country", "state", "county")) + """) r
CROSS JOIN (VALUES ('parquet'), ('csv')) f(file_format)"""

RAW_COLUMN_QUALITY_TABLES = {
    "location_index": ["location_key", "place_id", "country_code", "country_name",
                       "subregion1_code", "subregion1_name", "subregion2_code", "subregion2_name",
                       "locality_code", "locality_name", "aggregation_level"],
    "geography": ["location_key", "latitude", "longitude", "elevation_m", "area_sq_km"],
    "demographics": ["location_key", "population", "population_male", "population_female",
                     "population_rural", "population_urban", "population_density",
                     "population_age_00_09", "population_age_10_19", "population_age_20_29",
                     "population_age_30_39", "population_age_40_49", "population_age_50_59",
                     "population_age_60_69", "population_age_70_79",
                     "population_age_80_and_older"],
    "epidemiology": ["location_key", "date", "new_confirmed", "new_deceased", "new_recovered",
                     "new_tested", "cumulative_confirmed", "cumulative_deceased",
                     "cumulative_recovered", "cumulative_tested"],
}

RAW_COLUMN_QUALITY = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*)::BIGINT AS rows,
       COUNT(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_cells,
       COUNT(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) = '')::BIGINT AS blank_cells,
       COUNT(*) FILTER (WHERE regexp_full_match({c}, '[0-9]+'))::BIGINT AS digit_cells,
       (COUNT(*) - COUNT(*) FILTER (WHERE {c} IS NULL)
        - COUNT(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) = '')
        - COUNT(*) FILTER (WHERE regexp_full_match({c}, '[0-9]+')))::BIGINT AS other_cells
FROM {t}""" for t, cols in RAW_COLUMN_QUALITY_TABLES.items() for c in cols)

INACTIVE_KEPT_ROWS = _with(LOCATIONS) + f"""
SELECT e.location_key, any_value(l.aggregate_level) AS aggregate_level,
       COUNT(*)::BIGINT AS rows, SUM({clean('e.new_recovered')})::BIGINT AS recovered_sum
FROM epidemiology e LEFT JOIN locations l ON l.location_key = e.location_key
WHERE ({keeps()}) AND NOT ({is_active()})
GROUP BY e.location_key"""
