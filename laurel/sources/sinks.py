"""Writers: day-partitioned logs, published snapshot sets and JSON exports.

All outputs go below a folder the caller names (normally inside the shared
``spark.checkpoint.dir``).  Writes are idempotent: logs overwrite exactly the
days they carry or add only rows they lack, and a snapshot set becomes visible
only when its manifest row is written after every table of the set.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laurel.session import cut_lineage


def write_day_partitioned(df: DataFrame, path: str, ts_col: str, day_col: str = "day") -> None:
    """Write rows partitioned by the UTC day of ``ts_col``.

    Dynamic partition overwrite replaces only the days present in ``df``, so
    rerunning over the same input never writes a row twice.  A large day is
    written by several tasks.
    """
    (
        df.withColumn(day_col, F.to_date(F.col(ts_col)))
        .hint("rebalance", day_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(path)
    )


def append_by_day(df: DataFrame, path: str, ts_col: str, key: str, day_col: str = "day") -> None:
    """Add the rows whose key the log does not hold yet, as new files in the folders of their UTC days.

    Stored rows are never written again; of the touched days only the keys are
    read.  A late row costs one small file, a repeated input nothing, and a run
    that stopped halfway is completed by the next.  Rows with equal keys share
    a day; those without a key are told apart by nothing and added each time.
    """
    rows = df.withColumn(day_col, F.to_date(F.col(ts_col)))
    stored = stored_log(df.sparkSession, path)
    if stored is not None:
        rows = cut_lineage(rows)  # read for its days, then for its rows
        touched = stored.join(F.broadcast(rows.select(day_col).distinct()), day_col, "left_semi")
        rows = rows.join(touched.select(day_col, key), [day_col, key], "left_anti").select(rows.columns)
    rows.hint("rebalance", day_col).write.mode("append").partitionBy(day_col).parquet(path)


def replace_days(rows: DataFrame, path: str, ts_col: str, days: list[_dt.date], day_col: str = "day") -> None:
    """Make ``rows`` all that a log holds of some days; a day without rows is emptied."""
    rows = cut_lineage(rows)
    earlier = stored_log(rows.sparkSession, path)
    if earlier is not None:
        held = earlier.where(F.col(day_col).isin(days)).select(day_col).distinct()
        for (day,) in held.join(rows.select(F.to_date(ts_col).alias(day_col)), day_col, "left_anti").collect():
            rows.limit(0).write.mode("overwrite").parquet(os.path.join(path, f"{day_col}={day}"))
    write_day_partitioned(rows, path, ts_col, day_col)


def write_batch(rows: DataFrame, path: str, ts_col: str, batch_id: int) -> None:
    """Write a micro-batch in a folder of its own, so a repeated batch replaces only itself.

    Each file holds a range of times, so that readers skip those that they need not read.
    """
    in_order = rows.repartitionByRange(ts_col).sortWithinPartitions(ts_col)
    in_order.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))


def read_batches(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """All rows written below a path; none if nothing was written yet.

    ``schema`` names the folders' partition column too, if there is one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def on_days(rows: DataFrame, ts_col: str, days: list[_dt.date]) -> DataFrame:
    """Rows of some UTC days; the range of times lets the scan skip files."""
    ts = F.col(ts_col)
    within = (ts >= F.lit(min(days))) & (ts < F.lit(max(days) + _dt.timedelta(days=1)))
    return rows.where(within & F.to_date(ts).isin(days))


def stored_log(spark: SparkSession, path: str) -> DataFrame | None:
    """The log written at a path before, or None if there is no such path or no row was ever written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_day_partitioned(spark: SparkSession, path: str, day_col: str = "day") -> DataFrame:
    return spark.read.parquet(path).drop(day_col)


def _write_side_by_side(write: Callable[[str], None], names: Iterable[str]) -> None:
    """Write independent tables at the same time; returns, or fails, once all have ended."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        for future in [pool.submit(write, name) for name in names]:
            future.result()


def publish_snapshots(
    frames: dict[str, DataFrame],
    root: str,
    version: str | None = None,
    partition_by: dict[str, str] | None = None,
) -> str:
    """Write a set of tables as one version and publish it atomically.

    Each table goes to ``root/v=<version>/<name>``; only after all of them
    succeed is a row appended to ``root/_manifest``.  Readers resolve the
    newest version listed there, so a failed run is never half visible.
    Returns the version written.
    """
    if not frames:
        raise ValueError("nothing to publish")
    spark = next(iter(frames.values())).sparkSession
    version = version or _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    base = os.path.join(root, f"v={version}")

    def write(name: str) -> None:
        df = frames[name]
        target = os.path.join(base, name)
        day_ts = (partition_by or {}).get(name)
        if day_ts:
            write_day_partitioned(df, target, day_ts)
        else:
            df.write.mode("overwrite").parquet(target)

    _write_side_by_side(write, frames)
    _announce(spark, root, version, sorted(frames))
    return version


MANIFEST = "version string, tables array<string>"


def _announce(spark: SparkSession, root: str, version: str, tables: list[str]) -> None:
    """Make the tables of a version visible to readers."""
    entry = spark.createDataFrame([(version, tables)], MANIFEST)
    entry.coalesce(1).write.mode("append").parquet(os.path.join(root, "_manifest"))


def snapshot_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """The newest version of every table published below ``root``."""
    listed = read_batches(spark, os.path.join(root, "_manifest"), MANIFEST)
    if not listed.inputFiles():
        return {}
    newest = listed.select("version", F.explode("tables").alias("name")).groupBy("name").agg(F.max("version"))
    return dict(map(tuple, newest.collect()))


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Newest snapshot version below ``root`` (None if there is none)."""
    return max(snapshot_versions(spark, root).values(), default=None)


def read_snapshot(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    version = version or latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published snapshot below {root}")
    path = os.path.join(root, f"v={version}", name)
    df = spark.read.parquet(path)
    return df.drop("day") if "day" in df.columns else df


def export_json(df: DataFrame, path: str) -> None:
    """One JSON document per row; NULL fields are written as JSON null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
