"""Resolving tables of keys to rows, for all keys at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_rows(table: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Every key row with the matching table rows and a ``found`` flag.

    A key without a match gives one row with NULL table columns and found
    false; a key matching several rows gives one row per match.  This is the
    set form of fetching rows by id, email or (cycle, account).
    """
    marked = table.withColumn("_found", F.lit(True))
    joined = keys.join(marked, on, "left")
    return joined.withColumn("found", F.coalesce(F.col("_found"), F.lit(False))).drop("_found")


def existing_keys(table: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The key rows that name at least one table row (a semi-join)."""
    return keys.join(table.select(*on), on, "left_semi")
