"""Finding people who were entered more than once."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.components import connected_components


def email_key(email: Column) -> Column:
    """Equal for addresses that differ only in spaces at the ends or the case of A-Z; NULL if blank."""
    return F.nullif(F.trim(F.translate(email, ascii_uppercase, ascii_lowercase)), F.lit(""))


def duplicate_groups(sales_person: DataFrame, employee: DataFrame, business_entity_address: DataFrame,
                     email_address: DataFrame) -> DataFrame:
    """Salespeople linked by a shared address, national id or email address, over any number of links.

    Everyone is linked to the smallest id that has the same value, not to each other, so a value
    shared by thousands costs thousands of links.  Returns BusinessEntityID, group_id (the
    smallest id of the group) and group_size, for groups of two or more.
    """
    def values(table: DataFrame, kind: str, value: Column) -> DataFrame:
        return table.select("BusinessEntityID", F.lit(kind).alias("kind"), value.cast("string").alias("value"))

    held = (values(business_entity_address, "address", F.col("AddressID"))
            .union(values(employee, "national id", F.col("NationalIDNumber")))
            .union(values(email_address, "email", email_key(F.col("EmailAddress")))).dropna()
            .join(sales_person.select("BusinessEntityID"), "BusinessEntityID", "left_semi").distinct())
    shared = held.groupBy("kind", "value").agg(F.min("BusinessEntityID").alias("first"),
                                               F.count(F.lit(1)).alias("people")).where("people > 1")
    links = held.join(shared, ["kind", "value"]).select(F.col("BusinessEntityID").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("BusinessEntityID"), F.col("component").alias("group_id"), "group_size")
