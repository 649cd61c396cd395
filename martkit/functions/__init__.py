"""Column expressions and SQL functions shared by every job."""

from martkit.functions.cleaning import (
    add_amounts,
    all_positive,
    all_zero,
    any_positive,
    clean_count,
    decimal_ratio,
    hierarchy_level,
    is_active,
    is_blank,
    is_digits,
    matches_filter,
    name_guid,
    parse_date,
    scaled_ratio,
    signed_count,
)
from martkit.functions.sql import register_functions

__all__ = [
    "add_amounts", "all_positive", "all_zero", "any_positive", "clean_count", "decimal_ratio",
    "hierarchy_level", "is_active", "is_blank", "is_digits", "matches_filter", "name_guid",
    "parse_date", "register_functions", "scaled_ratio", "signed_count",
]
