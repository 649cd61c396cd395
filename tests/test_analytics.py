"""Analytical jobs without a single right answer, checked against exact or brute-force values."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from martkit.plans import merge as MP


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_approx_distinct_customers_within_five_percent(spark, tables):
    approx = {r[0]: r[1] for r in
              MP.approx_distinct_customers_per_sales_person(spark, tables).collect()}
    orders = spark.read.parquet(f"{tables}/sales_order_header.parquet")
    exact = {r[0]: r[1] for r in orders.filter("SalesPersonID IS NOT NULL")
             .groupBy("SalesPersonID").agg(F.count_distinct("CustomerID")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
