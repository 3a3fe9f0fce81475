"""Typed reads of the site's tables.

Every read uses the declared schema from :mod:`laurel.schemas`; with
``strict=True`` the file's own schema is compared first and a mismatch raises
:class:`SchemaMismatch`, so a malformed table is never half-loaded.
"""

from __future__ import annotations

import os

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laurel.schemas import SCHEMAS, TABLE_NAMES
from laurel.sources import settled
from laurel.sources.sinks import read_snapshot, snapshot_versions


class SchemaMismatch(ValueError):
    """A table's files do not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    """Location of a table below a data folder (a file or a folder of parts)."""
    return os.path.join(data_dir, f"{name}.parquet")


def schema_problems(found: StructType, declared: StructType) -> list[str]:
    """Differences between a file schema and the declared one."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return problems


def _file_problems(spark: SparkSession, path: str, declared: StructType) -> list[str]:
    """Differences between a table's files and the declared schema, whichever file has them.

    Spark compares the types of all files while it merges their schemas.  A column
    that one file lacks is read as null there, so only files without any value in
    some column are opened by themselves.
    """
    try:
        merged = spark.read.option("mergeSchema", True).parquet(path)
    except PySparkException as error:
        if "MERGE" not in (error.getCondition() or ""):
            raise
        return [f"files disagree: {error}"]
    problems = schema_problems(merged.schema, declared)
    if problems or len(merged.inputFiles()) < 2:
        return problems
    filled = merged.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.least(*[F.count(name) for name in declared.names]).alias("values")
    )
    doubtful = [file for (file,) in filled.where("values = 0").select("file").collect()]
    return [p for file in doubtful for p in schema_problems(spark.read.parquet(file).schema, declared)]


def read_table(
    spark: SparkSession, data_dir: str, name: str, strict: bool = False
) -> DataFrame:
    """Read one table with its declared schema.

    ``strict`` reads the file footers first and rejects the table when a
    declared column is missing or has another type.
    """
    declared = SCHEMAS[name]
    path = table_path(data_dir, name)
    if strict:
        problems = _file_problems(spark, path, declared)
        if problems:
            raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return spark.read.schema(declared).parquet(path)


class Tables:
    """The site's tables under one data folder, read lazily on first use.

    Days, months and the 18:00 auction cutoff are UTC by definition, so
    loading the tables pins the session time zone to UTC.

    Tables that jobs published below ``published`` (by default the data folder
    itself) are read as those jobs left them; all others come from their files.
    """

    def __init__(self, spark: SparkSession, data_dir: str, strict: bool = False, published: str | None = None):
        if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.data_dir = data_dir
        self.strict = strict
        self.published = published or data_dir
        self._cache: dict[str, DataFrame] = {}
        self._versions: dict[str, str] | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            if self._versions is None:
                self._versions = snapshot_versions(self.spark, self.published)
            version = self._versions.get(name)
            if version:
                table = read_snapshot(self.spark, self.published, name, version).select(SCHEMAS[name].names)
            else:
                table = read_table(self.spark, self.data_dir, name, self.strict)
            if name in settled.TABLES:
                table = settled.with_settled_days(table, self.published, name, version)
            self._cache[name] = table
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables swapped for other DataFrames of the same shape."""
        other = Tables(self.spark, self.data_dir, self.strict, self.published)
        other._cache = dict(self._cache)
        other._cache.update(frames)
        return other

    def requests(self, *columns: str) -> DataFrame:
        """web_requests once per request_id, with the named columns (default: all).

        Repeated deliveries are exact copies, so a hash distinct over request_id
        and the columns in use removes them; no other column is read or shuffled.
        """
        log = self.web_requests
        return (log.select("request_id", *columns) if columns else log).distinct()


def load_tables(
    spark: SparkSession, data_dir: str, strict: bool = False, published: str | None = None
) -> Tables:
    """All twelve tables of a data folder, as jobs that published below ``published`` left them."""
    return Tables(spark, data_dir, strict, published)


def tables_from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Tables:
    """A :class:`Tables` over in-memory DataFrames (tests, derived inputs)."""
    t = Tables(spark, "", False)
    t._cache = dict(frames)
    return t


__all__ = [
    "SchemaMismatch",
    "Tables",
    "TABLE_NAMES",
    "load_tables",
    "read_table",
    "schema_problems",
    "table_path",
    "tables_from_frames",
]
