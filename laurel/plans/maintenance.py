"""Ready-made table-maintenance jobs: loading, cleanup, integrity, cascades, exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.operators import changes, profiles, tokens
from laurel.plans.auction import SNAPSHOT_AS_OF
from laurel.schemas import DAY_PARTITIONED, DEPENDENTS, TABLE_NAMES
from laurel.session import new_run_dir
from laurel.sources.sinks import export_json, publish_snapshots, read_snapshot
from laurel.sources.tables import load_tables, read_table


def load_domain_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the twelve tables strictly, drop exact repeated rows, publish all together.

    A table whose files lack a declared column or carry another type raises
    before anything is written.  Request and command logs are written
    partitioned by the UTC day of ts.  Returns one row per table with
    rows_read, rows_kept and repeats_dropped.
    """
    raw = {name: read_table(spark, data_dir, name, strict=True) for name in TABLE_NAMES}
    kept = {name: df.dropDuplicates() for name, df in raw.items()}
    root = output_dir or new_run_dir(spark, "load_domain_tables")
    publish_snapshots(kept, root, partition_by=DAY_PARTITIONED)
    reads = None
    for name in TABLE_NAMES:
        read_count = raw[name].agg(F.count(F.lit(1)).alias("rows_read")).select(
            F.lit(name).alias("table_name"), "rows_read"
        )
        kept_count = read_snapshot(spark, root, name).agg(F.count(F.lit(1)).alias("rows_kept")).select(
            F.lit(name).alias("table_name"), "rows_kept"
        )
        part = read_count.join(kept_count, "table_name", "inner")
        reads = part if reads is None else reads.unionByName(part)
    return reads.select(
        "table_name", "rows_read", "rows_kept", (F.col("rows_read") - F.col("rows_kept")).alias("repeats_dropped")
    )


def token_cleanup(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF, output_dir: str | None = None) -> DataFrame:
    """The hourly cleanup: delete expired one-time tokens, deactivate expired API tokens.

    Both new tables are published together; rerunning at the same as_of
    changes nothing further.
    """
    t = load_tables(spark, data_dir)
    root = output_dir or new_run_dir(spark, "token_cleanup")
    publish_snapshots(
        {
            "one_time_tokens": tokens.purge_expired_tokens(t.one_time_tokens, as_of),
            "api_tokens": tokens.expire_api_tokens(t.api_tokens, as_of).drop("changed"),
            "actions": tokens.token_cleanup_actions(t.one_time_tokens, t.api_tokens, as_of),
        },
        root,
    )
    return read_snapshot(spark, root, "actions")


def cascade_delete_accounts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Remove deactivated accounts with every dependent row; publish nine tables together."""
    t = load_tables(spark, data_dir)
    doomed = t.accounts.where(F.col("is_active") == F.lit(False)).select("account_id")
    new_tables, report = changes.cascade_delete_accounts(t, doomed)
    root = output_dir or new_run_dir(spark, "cascade_delete_accounts")
    publish_snapshots({**new_tables, "report": report}, root)
    return read_snapshot(spark, root, "report")


def retention_purge(spark: SparkSession, data_dir: str, keep_from: str = "2025-07-01", output_dir: str | None = None) -> DataFrame:
    """Delete cycles, attendance and closed accounts from before ``keep_from``, with all that depends on them.

    The ten tables are published together; a second run deletes nothing more.
    Returns one row per table with its expired, dependent, nulled and kept rows.
    """
    t = load_tables(spark, data_dir, published=output_dir)
    first_day = F.lit(keep_from).cast("date")
    expired = {
        "bid_cycles": t.bid_cycles.where(F.col("cycle_date") < first_day),
        "event_attendance": t.event_attendance.where(F.col("event_date") < first_day),
        "accounts": t.accounts.where(~F.col("is_active") & (F.col("updated_at") < first_day.cast("timestamp"))),
    }
    new_tables, report = changes.cascade_delete({name: t[name] for name in DEPENDENTS}, expired)
    root = output_dir or new_run_dir(spark, "retention_purge")
    publish_snapshots({**new_tables, "purge_report": report}, root)
    return read_snapshot(spark, root, "purge_report")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return changes.constraint_violations({name: t[name] for name in changes.CHECKED_TABLES})


def full_profile_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every profile document as JSON (NULL fields kept) and return the documents."""
    t = load_tables(spark, data_dir)
    docs = profiles.full_profiles(t.profiles, t.qualifications, t.employment)
    out = os.path.join(output_dir or new_run_dir(spark, "full_profile_export"), "profiles_json")
    export_json(docs, out)
    return spark.read.schema(docs.schema).json(out)


def featured_archive_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the featured document of every feature date as JSON and return the documents."""
    t = load_tables(spark, data_dir)
    docs = profiles.featured_documents(t.featured, t.accounts, t.profiles, t.qualifications, t.employment)
    out = os.path.join(output_dir or new_run_dir(spark, "featured_archive_export"), "featured_json")
    export_json(docs, out)
    return spark.read.schema(docs.schema).json(out)
