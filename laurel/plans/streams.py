"""Continuous jobs over the request log and the bid command log.

Each job reads its table as a file stream: files that arrive later are taken in
by the next run.  Progress is kept in the stream's checkpoint beside the output,
so a job started again with the same ``output_dir`` goes on where it stopped.
The returned DataFrame is the job's whole output so far.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.operators import access, ratelimit
from laurel.schemas import SCHEMAS
from laurel.session import new_run_dir
from laurel.sources.tables import load_tables, table_path
from laurel.streaming import auction, limiter

# How late a command may arrive.
COMMAND_LATENESS = _dt.timedelta(hours=6)
SETTLEMENT_DAYS = (_dt.date(2026, 1, 4), _dt.date(2026, 1, 10))
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table's files as a stream, oldest first.

    The path is given as a pattern, so that the table may be a folder or a single file.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", FILES_PER_BATCH)
    return reader.parquet(table_path(data_dir, table).removesuffix(".parquet") + "[.]parquet")


def _run(
    spark: SparkSession, data_dir: str, table: str, root: str, update: Callable[[DataFrame, int], object]
) -> None:
    """Hand the rows of a table that arrived to ``update``, batch by batch."""

    def take(rows: DataFrame, batch_id: int) -> None:
        update(rows, batch_id)

    (
        table_stream(spark, data_dir, table).writeStream.foreachBatch(take)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def _api_decisions(spark: SparkSession, data_dir: str, root: str, max_requests: int) -> DataFrame:
    decided = limiter.Limiter(spark, root, ratelimit.API_WINDOW, max_requests)
    _run(spark, data_dir, "web_requests", root, lambda rows, batch: decided.update(access.api_requests(rows), batch))
    return decided.decisions()


def stream_rate_limit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, max_requests: int = ratelimit.API_MAX
) -> DataFrame:
    """API limiter decisions, made continuously per client address."""
    root = output_dir or new_run_dir(spark, "stream_rate_limit")
    return ratelimit.decisions(_api_decisions(spark, data_dir, root, max_requests), "ip_address")


def stream_rate_limit_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, max_requests: int = ratelimit.API_MAX
) -> DataFrame:
    """Each address's bursts of API requests with the share that the limiter rejected."""
    root = output_dir or new_run_dir(spark, "stream_rate_limit_sessions")
    return limiter.bursts(_api_decisions(spark, data_dir, root, max_requests))


def _request_log(spark: SparkSession, data_dir: str, root: str, max_requests: int) -> limiter.AllowedLog:
    t = load_tables(spark, data_dir)

    def entries(requests: DataFrame) -> DataFrame:
        classified = access.classify_requests(requests, t.api_tokens)
        return access.request_log_rows(classified.withColumn("allowed", F.lit(True)))

    decided = limiter.Limiter(spark, root, ratelimit.API_WINDOW, max_requests)
    return limiter.AllowedLog(decided, "api_request_logs", entries, t.web_requests)


def stream_api_gateway(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, max_requests: int = ratelimit.API_MAX
) -> DataFrame:
    """The API request log, written by UTC day as requests arrive."""
    root = output_dir or new_run_dir(spark, "stream_api_gateway")
    log = _request_log(spark, data_dir, root, max_requests)
    _run(spark, data_dir, "web_requests", root, lambda rows, batch: log.update(access.api_requests(rows), batch))
    return log.read()


def stream_token_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, max_requests: int = ratelimit.API_MAX
) -> DataFrame:
    """The usage table of the API tokens, brought up to date with each batch of requests."""
    root = output_dir or new_run_dir(spark, "stream_token_usage")
    usage = limiter.Usage(_request_log(spark, data_dir, root, max_requests), load_tables(spark, data_dir).api_tokens)
    _run(spark, data_dir, "web_requests", root, lambda rows, batch: usage.update(access.api_requests(rows), batch))
    return usage.read()


def stream_login_audit(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Login audit rows behind the sign-in limiter, written by UTC day as form posts arrive."""
    t = load_tables(spark, data_dir)

    def entries(requests: DataFrame) -> DataFrame:
        return access.login_audit_rows(access.classify_logins(access.login_posts(requests), t.accounts))

    root = output_dir or new_run_dir(spark, "stream_login_audit")
    decided = limiter.Limiter(spark, root, ratelimit.AUTH_WINDOW, ratelimit.AUTH_MAX)
    log = limiter.AllowedLog(decided, "auth_audit_logs", entries, t.web_requests)
    _run(spark, data_dir, "web_requests", root, lambda rows, batch: log.update(access.auth_form_posts(rows), batch))
    return log.read()


def stream_bid_ledger(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bid admission, revisions and bids, kept current as commands arrive."""
    root = output_dir or new_run_dir(spark, "stream_bid_ledger")
    ledger = auction.Ledger(load_tables(spark, data_dir), root)
    _run(spark, data_dir, "bid_commands", root, ledger.update)
    return ledger.read("decisions")


def stream_settlement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: _dt.date = SETTLEMENT_DAYS[0],
    last_day: _dt.date = SETTLEMENT_DAYS[1],
) -> DataFrame:
    """Settle each day once its cutoff and the lateness bound have passed, and the rest at the end of the input."""
    root = output_dir or new_run_dir(spark, "stream_settlement")
    settling = auction.Settling(load_tables(spark, data_dir), root, first_day, last_day, COMMAND_LATENESS)
    _run(spark, data_dir, "bid_commands", root, settling.update)
    settling.finish()
    return settling.outcomes()
