"""The count cleaner as a function SQL text can call by name."""

from __future__ import annotations

from pyspark.sql import SparkSession

from martkit.functions.cleaning import DIGITS_ONLY

# Names under which SQL callers reach the cleaner: our own name, and the two
# names older scripts use for the same rule.
CLEANER_NAMES = ("clean_count", "fncZeroWhenEmptyOrNotBigInt", "fncZeroWhenEmptyOrNotInt")


def _cleaner_body() -> str:
    pattern = DIGITS_ONLY.replace("\\", "\\\\")
    return (
        f"coalesce(CASE WHEN value RLIKE '{pattern}' THEN try_cast(value AS BIGINT) END, "
        "CAST(0 AS BIGINT))"
    )


def register_functions(spark: SparkSession) -> tuple[str, ...]:
    """Register the cleaner as temporary SQL functions; re-registering replaces them.

    These are SQL-bodied functions, so Catalyst inlines them like any other
    expression: calling them from SQL costs the same as the Column API.
    """
    body = _cleaner_body()
    for name in CLEANER_NAMES:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(value STRING) "
            f"RETURNS BIGINT RETURN {body}"
        )
    return CLEANER_NAMES
