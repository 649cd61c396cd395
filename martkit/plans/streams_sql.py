"""Final results of the streaming jobs restated as DuckDB SQL: they equal the batch results."""

from __future__ import annotations

from martkit.plans import reporting_sql
from martkit.plans import merge_sql

STREAM_DAILY_FACT_SINK = reporting_sql.DAILY_FACT

STREAM_LOCATION_TOTALS = "\nUNION ALL\n".join(
    f"SELECT '{lvl}' AS aggregate_level, location_key, new_confirmed_sum, new_deceased_sum, "
    f"new_tested_sum, deceased_percentage_over_confirmed FROM ({sql})"
    for lvl, sql in (("country", reporting_sql.SUMMARY_COUNTRY), ("state", reporting_sql.SUMMARY_STATE),
                     ("county", reporting_sql.SUMMARY_COUNTY)))

STREAM_MERGE_REQUESTS = merge_sql.MERGE_SALES_PEOPLE
