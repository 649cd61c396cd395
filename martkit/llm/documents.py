"""Telling documents apart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_key() -> Column:
    """Tells documents apart by id and text, so rows that repeat an id do not mix.

    Rows that agree on both are copies and share every result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return F.struct(F.coalesce(F.col("doc_id"), F.lit(-1)).alias("id"), F.xxhash64(text).alias("hash"),
                    F.octet_length(text).alias("bytes"), F.col("doc_id").isNull().alias("no_id"))
