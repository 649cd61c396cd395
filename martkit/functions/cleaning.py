"""Column expressions that turn landed text into typed values.

Every function here returns a native Spark ``Column``: it runs inside
whole-stage code generation on the executors, is inlined by Catalyst, and
never calls into Python per row.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text made only of ASCII digits, at least one.  ``\z`` anchors at the very
# end, so a trailing newline does not pass the way it would with ``$``.
DIGITS_ONLY = r"^[0-9]+\z"

# A date written exactly as four-digit year, two-digit month and day.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or all-space text."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def is_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else (NULL stays NULL)."""
    return _col(c).rlike(DIGITS_ONLY)


def clean_count(c: Column | str) -> Column:
    """Read a landed count.

    Plain ASCII digits that fit in a ``bigint`` give that integer; anything
    else (NULL, blanks, signs, padding, decimal points, separators,
    exponents, other scripts' digits, overflow) gives 0.  Never NULL, never
    negative.
    """
    c = _col(c)
    return F.coalesce(F.when(c.rlike(DIGITS_ONLY), c.try_cast("bigint")), F.lit(0).cast("bigint"))


def signed_count(c: Column | str) -> Column:
    """Read text as a possibly signed, white-space-padded 64-bit integer; NULL when it is not one.

    Spark's string-to-bigint cast already trims surrounding white space,
    accepts one leading sign and ASCII digits only, and rejects fractions,
    exponents, separators and overflow, so ``try_cast`` states the rule
    without a regular expression.
    """
    return _col(c).try_cast("bigint")


def is_active(*cols: Column | str) -> Column:
    """True when any of the raw texts reads as an integer above 0.

    This is the raw-text activity test of the daily feed: ``' 12'`` and
    ``'0042'`` count, ``'12.0'``, ``'1,204'``, ``''`` and NULL do not.
    """
    return reduce(or_, [F.coalesce(signed_count(c) > 0, F.lit(False)) for c in cols])


def all_zero(cols: list[Column]) -> Column:
    """True when every cleaned count is 0."""
    return reduce(and_, [c == 0 for c in cols])


def any_positive(cols: list[Column]) -> Column:
    """True when at least one cleaned count is above 0."""
    return reduce(or_, [c > 0 for c in cols])


def all_positive(cols: list[Column]) -> Column:
    """True when every cleaned count is above 0."""
    return reduce(and_, [c > 0 for c in cols])


def parse_date(c: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` to ``date``; any other text, or an impossible date, gives NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def hierarchy_level(subregion1_code: Column | str, subregion2_name: Column | str) -> Column:
    """Label a location: empty first subregion is a country, else empty second is a state, else a county."""
    return (
        F.when(is_blank(subregion1_code), F.lit("country"))
        .when(is_blank(subregion2_name), F.lit("state"))
        .otherwise(F.lit("county"))
    )


def decimal_ratio(numerator: Column | str, denominator: Column | str, scale: int = 4,
                  precision: int = 18) -> Column:
    """Exact quotient of two integers, rounded half up to ``scale`` places.

    Both operands are widened to ``decimal(19,0)`` (wide enough for any
    ``bigint``) so the division is exact before the final cast rounds.
    A zero denominator gives NULL, and so does a quotient with too many digits.
    """
    num = _col(numerator).cast("decimal(19,0)")
    den = _col(denominator).cast("decimal(19,0)")
    return F.try_divide(num, den).try_cast(f"decimal({precision},{scale})")


def scaled_ratio(numerator: Column | str, denominator: Column | str, factor: int,
                 scale: int = 2, precision: int = 20) -> Column:
    """``numerator * factor / denominator``, exact, rounded half up to ``scale`` places.

    The factor is typed with only the digits it needs so the product stays
    narrow; Spark then keeps at least 12 decimals in the quotient before the
    final half-up cast, so the result is rounded once.
    """
    digits = len(str(abs(int(factor))))
    num = _col(numerator).cast("decimal(19,0)") * F.lit(factor).cast(f"decimal({digits},0)")
    den = _col(denominator).cast("decimal(19,0)")
    return F.try_divide(num, den).try_cast(f"decimal({precision},{scale})")


def add_amounts(a: Column | str, b: Column | str, dtype: str = "decimal(19,4)") -> Column:
    """Add two amounts with NULL as 0, keeping the amount type."""
    zero = F.lit(0).cast(dtype)
    return (F.coalesce(_col(a), zero) + F.coalesce(_col(b), zero)).cast(dtype)


def matches_filter(c: Column | str, value: str | None) -> Column | None:
    """Equality that ignores case and trailing spaces, the way report arguments are matched.

    ``''`` means "all" and returns None (no filter); ``None`` matches no row.
    """
    if value is None:
        return F.lit(False)
    if value == "":
        return None
    return F.rtrim(F.lower(_col(c))) == F.rtrim(F.lower(F.lit(value)))


def name_guid(*parts: Column | str) -> Column:
    """A GUID-shaped text built from the MD5 of the given parts, unique for unique inputs."""
    h = F.md5(F.concat_ws("|", *[_col(p).cast("string") for p in parts]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )
