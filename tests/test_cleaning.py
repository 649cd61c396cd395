"""The shared cleaning rules on hand-picked texts, including the odd ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martkit.functions import cleaning as C
from martkit.functions.sql import CLEANER_NAMES, register_functions

CLEAN_CASES = [
    ("12", 12), ("9", 9), (None, 0), ("0.33", 0), ("  ", 0), ("", 0), ("-5", 0), ("+5", 0),
    (" 12", 0), ("12 ", 0), ("1e3", 0), ("12\n", 0), ("007", 7), ("2147483648", 2147483648),
    ("9" * 20, 0), ("9223372036854775807", 9223372036854775807), ("9223372036854775808", 0),
    ("1,204", 0), ("٣", 0), ("0", 0),
]


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_clean_count(spark):
    df = one_column(spark, [c[0] for c in CLEAN_CASES])
    got = [r[0] for r in df.select(C.clean_count("v")).collect()]
    assert got == [c[1] for c in CLEAN_CASES]


def test_clean_count_sql_names_agree(spark):
    register_functions(spark)
    register_functions(spark)  # registering again replaces without error
    one_column(spark, [c[0] for c in CLEAN_CASES]).createOrReplaceTempView("cleaner_cases")
    for name in CLEANER_NAMES:
        got = [r[0] for r in spark.sql(f"SELECT {name}(v) FROM cleaner_cases").collect()]
        assert got == [c[1] for c in CLEAN_CASES], name


@pytest.mark.parametrize("text,expected", [
    (" 12", True), ("0042", True), ("+5", True), ("12.0", False), ("1,204", False), ("", False),
    (None, False), ("-3", False), ("0", False), ("9" * 20, False), ("\t7\n", True),
])
def test_activity(spark, text, expected):
    df = spark.createDataFrame([(text, None, None)], "a string, b string, c string")
    assert df.select(C.is_active("a", "b", "c")).first()[0] is expected


@pytest.mark.parametrize("text,expected", [
    ("2021-03-04", dt.date(2021, 3, 4)), ("2021/03/04", None), ("2021-02-30", None),
    ("20210304", None), ("", None), (None, None), ("2021-3-4", None), (" 2021-03-04", None),
    ("2021-03-04\n", None), ("2020-02-29", dt.date(2020, 2, 29)),
])
def test_parse_date(spark, text, expected):
    assert one_column(spark, [text]).select(C.parse_date("v")).first()[0] == expected


def test_hierarchy_level(spark):
    rows = [("", ""), (None, "x"), ("  ", "County"), ("N", ""), ("N", None), ("N", " "),
            ("N", "Pine County")]
    df = spark.createDataFrame(rows, "s1 string, s2 string")
    got = [r[0] for r in df.select(C.hierarchy_level("s1", "s2")).collect()]
    assert got == ["country", "country", "country", "state", "state", "state", "county"]


def test_decimal_ratio_rounds_half_up_once(spark):
    df = spark.createDataFrame([(1, 32), (175, 1000), (1, 3), (2, 3), (499, 10000000), (5, 0),
                                (1, 20000)], "a bigint, b bigint")
    got = [r[0] for r in df.select(C.decimal_ratio("a", "b")).collect()]
    assert got == [Decimal("0.0313"), Decimal("0.1750"), Decimal("0.3333"), Decimal("0.6667"),
                   Decimal("0.0000"), None, Decimal("0.0001")]
    assert df.select(C.decimal_ratio("a", "b")).schema[0].dataType.simpleString() == \
        "decimal(18,4)"


def test_scaled_ratio_rounds_once(spark):
    # 22 * 100000 / 11889 = 185.044999957...; rounding to 6 places first would give 185.05
    df = spark.createDataFrame([(22, 11889), (1, 3), (7, 0), (0, 5)], "a bigint, b bigint")
    got = [r[0] for r in df.select(C.scaled_ratio("a", "b", 100000)).collect()]
    assert got == [Decimal("185.04"), Decimal("33333.33"), None, Decimal("0.00")]


def test_matches_filter(spark):
    df = one_column(spark, ["Kavellan Republic", "KAVELLAN REPUBLIC  ", "Kavellan", None])
    def count(value):
        cond = C.matches_filter("v", value)
        return df.count() if cond is None else df.filter(cond).count()
    assert count("kavellan republic ") == 2
    assert count("") == 4
    assert count(None) == 0


def test_add_amounts_treats_null_as_zero(spark):
    df = spark.createDataFrame([(Decimal("1.5"), None), (None, None)],
                               "a decimal(19,4), b decimal(19,4)")
    got = [r[0] for r in df.select(C.add_amounts("a", "b")).collect()]
    assert got == [Decimal("1.5000"), Decimal("0.0000")]


def test_name_guid_shape(spark):
    g = spark.range(1).select(C.name_guid(F.lit("t"), F.lit(1))).first()[0]
    assert len(g) == 36 and [len(p) for p in g.split("-")] == [8, 4, 4, 4, 12]
