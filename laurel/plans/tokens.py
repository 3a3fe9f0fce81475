"""Ready-made token jobs over a data folder, with the default clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.operators import changes, tokens
from laurel.plans.auction import SNAPSHOT_AS_OF
from laurel.session import cut_lineage, new_run_dir
from laurel.sources.sinks import publish_snapshots, read_snapshot
from laurel.sources.tables import load_tables


def valid_one_time_tokens(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    return tokens.valid_one_time_tokens(load_tables(spark, data_dir).one_time_tokens, as_of)


def valid_api_tokens(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    return tokens.valid_api_tokens(load_tables(spark, data_dir).api_tokens, as_of)


def token_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens.token_listing(load_tables(spark, data_dir).api_tokens)


def purge_expired_tokens(
    spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF, output_dir: str | None = None
) -> DataFrame:
    """Write the one-time tokens that remain after the purge as the new table."""
    kept = tokens.purge_expired_tokens(load_tables(spark, data_dir).one_time_tokens, as_of)
    root = output_dir or new_run_dir(spark, "purge_expired_tokens")
    publish_snapshots({"one_time_tokens": kept}, root)
    return read_snapshot(spark, root, "one_time_tokens").select(
        "token_id", "kind", "account_id", "expires_at", "used_at"
    )


def expire_api_tokens(
    spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF, output_dir: str | None = None
) -> DataFrame:
    """Write the API token table with expired tokens deactivated; report each token."""
    table = tokens.expire_api_tokens(load_tables(spark, data_dir).api_tokens, as_of)
    root = output_dir or new_run_dir(spark, "expire_api_tokens")
    publish_snapshots({"api_tokens": table.drop("changed"), "report": table.select("token_id", "is_active", "changed")},
                      root)
    return read_snapshot(spark, root, "report")


def supersede_reset_tokens(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the one-time token table with superseded reset tokens stamped; report the resets."""
    t = load_tables(spark, data_dir)
    resets = tokens.supersede_reset_tokens(t.one_time_tokens)
    table = t.one_time_tokens.where(F.col("kind") != "reset").unionByName(resets.drop("superseded"))
    root = output_dir or new_run_dir(spark, "supersede_reset_tokens")
    publish_snapshots({"one_time_tokens": table, "report": resets.select("token_id", "account_id", "used_at", "superseded")},
                      root)
    return read_snapshot(spark, root, "report")


def resend_verification_links(
    spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF, output_dir: str | None = None
) -> DataFrame:
    """Send a new link to every member who never confirmed the email address and has no working link.

    Publishes the token table with the new tokens and the outbox of emails with
    their secrets together.  With the same ``output_dir`` and clock, a second run
    finds working links and issues nothing.
    """
    t = load_tables(spark, data_dir, published=output_dir)
    links = cut_lineage(changes.new_verification_links(t.accounts, t.one_time_tokens, as_of))
    if not links.isEmpty():
        stored = t.one_time_tokens.unionByName(changes.verification_token_rows(links))
        outbox = links.select("account_id", "email", "secret", "expires_at")
        root = output_dir or new_run_dir(spark, "resend_verification_links")
        publish_snapshots({"one_time_tokens": stored, "verification_emails": outbox}, root)
    return links.drop("secret")
