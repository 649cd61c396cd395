"""Jobs about the people in the sales tables: who was entered twice, and who earned an order.

Each takes (spark, tables_dir), the folder of the sales tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.people import duplicate_groups
from martkit.operators.territories import holdings, territory_credit as credit_of, territory_days
from martkit.sources.storage import input_files, job_folder, publish_run, read_published
from martkit.sources.tables import load_tables, table_path


def merge_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salespeople who were probably entered more than once, by group; nothing is merged."""
    return duplicate_groups(**load_tables(spark, tables_dir, (
        "sales_person", "employee", "business_entity_address", "email_address")))


def territory_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and their value shared among all who held the order's territory on its date.

    The orders whose territory nobody held are written as ``unheld_orders`` beside the result.
    """
    names = ("sales_order_header", "sales_territory_history")
    t = load_tables(spark, tables_dir, names)
    digest, _ = input_files(spark, [table_path(tables_dir, n) for n in names])
    folder = job_folder(spark, "territory_credit", digest)
    orders, history = t["sales_order_header"], t["sales_territory_history"]

    def written(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    def unheld() -> DataFrame:
        free = written("days").where("orders > 0 and holders = 0").select("TerritoryID", "date")
        return (orders.withColumn("date", F.to_date("OrderDate"))
                .join(free, ["TerritoryID", "date"], "left_semi").select(*orders.columns))

    publish_run(spark, folder, {
        "holdings": holdings(history),
        "days": lambda: territory_days(orders, written("holdings")),
        "credit": lambda: credit_of(history, written("holdings"), written("days")),
        "unheld_orders": unheld,
    }, waves=[["holdings"], ["days"], ["credit", "unheld_orders"]])
    return read_published(spark, folder, "credit")
