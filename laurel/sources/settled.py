"""Settled auction days: plain Parquet folders, one per table and day.

Settlement changes few rows of large tables, so it writes only those: the
closed cycle, its bids, the new feature and the emails to send.  Jobs that start
from the settled state put these days in place of the stored ones.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laurel.schemas import SCHEMAS
from laurel.session import cut_lineage
from laurel.sources.sinks import latest_version, replace_days

CYCLES = "bid_cycles"
TABLES = (CYCLES, "bids", "featured")


def _folder(root: str, name: str) -> str:
    return os.path.join(root, "settled", name)


def _since(version: str | None) -> str:
    return f"v{version or ''}"


def write_settled_days(changes: dict[str, DataFrame], root: str) -> None:
    """Write the rows that settled days change, per table; each row names its day in ``settled_day``.

    The closed cycles come last, one day after the other, and a day counts as
    settled once its cycle is there.  A stopped run therefore leaves whole days,
    the earliest ones, and the next run writes the others anew.
    """
    cycles = cut_lineage(changes[CYCLES])
    days = sorted({day for (day,) in cycles.select("settled_day").collect()})  # a cycle a day
    since = _since(latest_version(cycles.sparkSession, root))
    for name, rows in changes.items():
        if name != CYCLES:
            replace_days(rows, os.path.join(_folder(root, name), f"since={since}"), "settled_day", days)
    for day in days:
        close_day(cycles.where(F.col("settled_day") == F.lit(day)), os.path.join(_folder(root, CYCLES), f"since={since}", f"day={day}"))


def close_day(cycle: DataFrame, path: str) -> None:
    cycle.coalesce(1).write.mode("overwrite").parquet(path)


def settled_days(
    spark: SparkSession, root: str, name: str, schema: StructType, version: str | None = None
) -> DataFrame | None:
    """Rows of all days settled below ``root`` since a snapshot was published there (None if no day was)."""

    def read(table: str, columns: StructType) -> DataFrame:
        stored = StructType([*columns.fields]).add("since", "string").add("day", "date")
        return spark.read.schema(stored).parquet(_folder(root, table)).where(F.col("since") >= _since(version))

    try:
        closed = read(CYCLES, SCHEMAS[CYCLES])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if name == CYCLES:
        return closed.select(schema.names)
    whole = closed.select("since", "day").distinct()
    return read(name, schema).join(F.broadcast(whole), ["since", "day"], "left_semi").select(schema.names)


def with_settled_days(table: DataFrame, root: str, name: str, version: str | None) -> DataFrame:
    """A table as settlement left it; ``version`` is the snapshot that it comes from.

    A settled day holds its cycle and all of the cycle's bids, so those replace
    the stored ones by cycle: one small broadcast row a day.  Features are added.
    """
    spark = table.sparkSession
    settled = settled_days(spark, root, name, SCHEMAS[name], version)
    if settled is None:
        return table
    if name != "featured":
        cycles = settled_days(spark, root, CYCLES, SCHEMAS[CYCLES], version).select("cycle_id")
        table = table.join(F.broadcast(cycles), "cycle_id", "left_anti").select(table.columns)
    return table.unionByName(settled)
