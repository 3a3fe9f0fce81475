"""The request limiter over a stream: a micro-batch replays only what its requests can change.

An address is replayed from its first request of the batch on, starting from the
window that was open before.  The replay is the one of
:mod:`laurel.operators.ratelimit`, which cuts an address's time into hours that
are summarised and replayed by tasks of their own, so a busy address fills no
task.  Stored decisions that lie further back than a batch reaches are not read,
so an idle address costs nothing.

Everything that a batch adds goes into a folder of its own, and a batch reads
only the folders of earlier ones.  A batch that is run again after a stop thus
replaces exactly what it wrote.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laurel.operators import access, ratelimit
from laurel.session import cut_lineage
from laurel.sources.sinks import on_days, read_batches, replace_days, write_batch

REQUESTS = "request_id long, ip_address string, ts timestamp"
DECISIONS = REQUESTS + ", window_start timestamp, position int, allowed boolean, burst_start timestamp"


def _with(schema: StructType, column: str, kind: str) -> StructType:
    return StructType([*schema.fields]).add(column, kind)


def one_per_request(rows: DataFrame, order: Column) -> DataFrame:
    """Of the rows that several batches wrote for a request, the last by ``order``."""
    columns = [c for c in rows.columns if c not in ("request_id", "batch")]
    last = rows.groupBy("request_id").agg(F.max_by(F.struct(*columns), order).alias("row"))
    return last.select("request_id", "row.*")


class Limiter:
    """Limiter decisions below one folder, kept current while requests arrive in any order."""

    def __init__(self, spark: SparkSession, root: str, window: _dt.timedelta, max_requests: int):
        self.spark, self.root, self.window, self.max_requests = spark, root, window, max_requests

    def _written(self) -> DataFrame:
        return read_batches(self.spark, os.path.join(self.root, "decisions"), DECISIONS + ", batch long")

    def decisions(self, days: list[_dt.date] | None = None) -> DataFrame:
        """The decision that counts for each request (DECISIONS), of some days or of all."""
        written = self._written()
        return one_per_request(written if days is None else on_days(written, "ts", days), F.col("batch"))

    def update(self, requests: DataFrame, batch_id: int) -> list[_dt.date]:
        """Take in a batch of requests; the days on which a decision is new or has changed.

        Repeated deliveries change nothing.
        """
        arrived = os.path.join(self.root, "requests")
        write_batch(requests.select("request_id", "ip_address", "ts").distinct(), arrived, "ts", batch_id)
        # From here on in the job's own session: a stream's session plans without adaptive execution.
        new = read_batches(self.spark, os.path.join(arrived, f"batch={batch_id}"), REQUESTS)
        (reach,) = new.agg(F.unix_micros(F.min("ts") - F.lit(self.window))).first()
        if reach is None:
            return []
        earlier = one_per_request(
            self._written().where((F.col("ts") >= F.timestamp_micros(F.lit(reach))) & (F.col("batch") < batch_id)), F.col("batch")
        )
        firsts = new.groupBy(F.col("ip_address").alias("address")).agg(F.min("ts").alias("first"))
        near = cut_lineage(
            earlier.join(firsts, F.col("ip_address").eqNullSafe(F.col("address")))
            .where(F.col("ts") >= F.col("first") - F.lit(self.window))
            .drop("address")
        )
        again = near.where("ts >= first")
        seeds = cut_lineage(ratelimit.limiter_state(near.where("ts < first"), "ip_address"))
        replayed = ratelimit.rate_limit(
            new.union(again.select(new.columns)), "ip_address", self.window, self.max_requests, seeds=seeds
        ).where(~F.col("_seed"))
        # A burst that seems to start at the seed goes on from an earlier one.
        opened = seeds.select(F.col("ip_address").alias("address"), "last_ts", F.col("burst_start").alias("opened"))
        goes_on = F.col("ip_address").eqNullSafe(F.col("address")) & (F.col("burst_start") == F.col("last_ts"))
        replayed = replayed.join(opened, goes_on, "left").withColumn("burst_start", F.coalesce("opened", "burst_start"))
        known = again.select("request_id", "window_start", "position", "burst_start")
        changed = cut_lineage(
            replayed.join(known, known.columns, "left_anti").select(self._written().drop("batch").columns)
        )
        write_batch(changed, os.path.join(self.root, "decisions"), "ts", batch_id)
        return [day for (day,) in changed.select(F.to_date("ts")).distinct().collect()]


class AllowedLog:
    """A log of the requests that the limiter allows, as plain Parquet by UTC day.

    ``entries`` turns request rows into log rows with request_id and created_at.
    They are kept as judged on arrival.  A late request can push another over the
    limit, which then leaves the log, so each batch writes the days anew on which
    a decision changed.
    """

    def __init__(self, limiter: Limiter, name: str, entries: Callable[[DataFrame], DataFrame], sample: DataFrame):
        self.limiter, self.entries = limiter, entries
        self.schema = entries(sample).schema
        self.path = os.path.join(limiter.root, name)

    def update(self, requests: DataFrame, batch_id: int) -> list[_dt.date]:
        """Take in a batch of requests; the days that were written anew."""
        judged = os.path.join(self.limiter.root, "entries")
        write_batch(self.entries(requests), judged, "created_at", batch_id)
        days = self.limiter.update(requests, batch_id)
        if days:
            allowed = self.limiter.decisions(days).where("allowed").select("request_id")
            found = read_batches(self.limiter.spark, judged, _with(self.schema, "batch", "long"))
            rows = one_per_request(on_days(found, "created_at", days), -F.col("batch")).join(allowed, "request_id", "left_semi")
            replace_days(rows, self.path, "created_at", days)
        return days

    def read(self, days: list[_dt.date] | None = None) -> DataFrame:
        rows = read_batches(self.limiter.spark, self.path, _with(self.schema, "day", "date"))
        return (rows if days is None else rows.where(F.col("day").isin(days))).select(self.schema.names)


class Usage:
    """Usage per API token, kept current with a request log.

    The requests of each (day, token, url) are counted once per day that the log
    writes anew, so neither a late request nor a repeated batch counts twice, and
    distinct urls stay exact.  The table itself has one row per token.
    """

    def __init__(self, log: AllowedLog, api_tokens: DataFrame):
        self.log, self.api_tokens = log, api_tokens
        self.counts = os.path.join(log.limiter.root, "usage_by_day")
        self.path = os.path.join(log.limiter.root, "token_usage")

    def update(self, requests: DataFrame, batch_id: int) -> None:
        days = self.log.update(requests, batch_id)
        if days:
            logged = self.log.read(days).withColumnsRenamed({"endpoint_accessed": "url", "created_at": "ts"})
            replace_days(access.daily_usage(logged), self.counts, "first_used", days)
        counts = read_batches(self.log.limiter.spark, self.counts, access.DAILY_USAGE)
        access.usage_of_days(counts, self.api_tokens).write.mode("overwrite").parquet(self.path)

    def read(self) -> DataFrame:
        return self.log.limiter.spark.read.parquet(self.path)


def bursts(decisions: DataFrame) -> DataFrame:
    """Each address's bursts: ip_address, burst_start, span_seconds, requests, rejected_share."""
    span = (F.unix_micros(F.max("ts")) - F.unix_micros(F.first("burst_start"))) / F.lit(1e6)
    return decisions.groupBy("ip_address", "burst_start").agg(
        span.alias("span_seconds"),
        F.count("*").alias("requests"),
        F.avg((~F.col("allowed")).cast("double")).alias("rejected_share"),
    )
