"""Shared document helpers for word counts, join keys and deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct, xxhash64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def text_key() -> Column:
    """Build a compact join key from ``doc_id`` and ``text`` that handles null or duplicate ids."""
    doc_id = col("doc_id").cast("long")
    return struct(doc_id.alias("doc_id"), xxhash64("text").alias("text_hash"))


def deduplicate_by_key(df: DataFrame, key: Column) -> DataFrame:
    """Return each distinct ``key`` with an arbitrary matching row as the struct ``row``.

    Spark also applies the window limit before the shuffle, so heavily duplicated keys cause no skew.
    """
    keyed = df.select(key.alias("key"), struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return keyed.withColumn("place", row_number).filter(col("place") == 1).drop("place")
