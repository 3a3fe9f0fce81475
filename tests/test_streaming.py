"""Streaming jobs equal their batch versions, also when more input arrives after a finished run."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from laurel.operators import access as requests_of_api
from laurel.plans import access, streams
from laurel.sources.tables import load_tables, table_path
from laurel.streaming import limiter

from .helpers import spark_rows


def same(got, want):
    assert spark_rows(got, want.columns) == spark_rows(want, want.columns)


class Arriving:
    """A copy of a data folder in which one table arrives in three parts, in order of receipt."""

    def __init__(self, spark, data_dir, folder, table):
        for name in os.listdir(data_dir):
            if name != f"{table}.parquet":
                shutil.copy(os.path.join(data_dir, name), folder)
        self.folder, self.path = str(folder), table_path(str(folder), table)
        rows = load_tables(spark, data_dir)[table]
        received = F.unix_micros("received_at")
        low, high = rows.select(received.alias("at")).approxQuantile("at", [0.3, 0.7], 0.001)
        self.parts = [rows.where(received < low), rows.where((received >= low) & (received < high)), rows.where(received >= high)]

    def next_part(self):
        self.parts.pop(0).coalesce(2).write.mode("append").parquet(self.path)


@pytest.mark.parametrize(
    ("table", "job", "batch"),
    [
        ("web_requests", streams.stream_api_gateway, access.api_gateway_log),
        ("web_requests", streams.stream_token_usage, access.token_usage),
        ("web_requests", streams.stream_login_audit, access.auth_login_audit),
    ],
)
def test_equals_batch_after_every_arrival(spark, tiny_dir, tmp_path, table, job, batch):
    data = tmp_path / "data"
    data.mkdir()
    arriving = Arriving(spark, tiny_dir, data, table)
    while arriving.parts:
        arriving.next_part()
        got = job(spark, arriving.folder, str(tmp_path / "out"))
        same(got, batch(spark, arriving.folder))
    same(job(spark, arriving.folder, str(tmp_path / "out")), batch(spark, tiny_dir))  # nothing new


def test_limiter_corrects_decisions_that_late_requests_change(spark, tiny_dir, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    arriving = Arriving(spark, tiny_dir, data, "web_requests")
    while arriving.parts:
        arriving.next_part()
        got = streams.stream_rate_limit(spark, arriving.folder, str(tmp_path / "out"), max_requests=2)
        same(got, access.api_rate_limit_decisions(spark, arriving.folder, max_requests=2))


WINDOW = dt.timedelta(minutes=15)


def made_up_requests(spark, rows):
    """Requests (id, minutes after 23:50, address, url) made up for these tests."""
    midnight = dt.datetime(2026, 1, 1, 23, 50)
    values = [(i, ip, midnight + dt.timedelta(minutes=m), url) for i, m, ip, url in rows]
    return spark.createDataFrame(values, "request_id long, ip_address string, ts timestamp, url string")


def log_entries(requests):
    return requests.select("request_id", F.lit(7).cast("long").alias("api_token_id"),
                           F.col("url").alias("endpoint_accessed"), F.col("ts").alias("created_at"))


def test_late_request_pushes_the_last_one_of_a_day_out_of_log_and_usage(spark, tmp_path):
    first = made_up_requests(spark, [(1, 7, None, "/a"), (2, 8, None, "/b"), (3, 12, None, "/c"), (4, 40, "x", "/a")])
    late = made_up_requests(spark, [(5, 6, None, "/a"), (2, 8, None, "/b")])  # one new, one delivered again
    tokens = spark.createDataFrame([(7,), (8,)], "token_id long")
    log = limiter.AllowedLog(limiter.Limiter(spark, str(tmp_path), WINDOW, 3), "log", log_entries, first)
    usage = limiter.Usage(log, tokens)

    def state():
        return sorted(r.request_id for r in log.read().collect()), {r.token_id: (r.total_requests, r.unique_endpoints) for r in usage.read().collect()}

    usage.update(first.where("request_id < 4"), 0)
    assert state() == ([1, 2, 3], {7: (3, 3), 8: (0, 0)})
    for _ in range(2):  # a batch that is repeated after a stop counts nothing twice
        usage.update(late, 1)
        assert state() == ([1, 2, 5], {7: (3, 2), 8: (0, 0)})  # 3, alone on its day, is now the fourth of its window
    usage.update(first.where("request_id = 4"), 2)
    assert state() == ([1, 2, 4, 5], {7: (4, 2), 8: (0, 0)})
    usage.update(first.limit(0), 3)
    assert state() == ([1, 2, 4, 5], {7: (4, 2), 8: (0, 0)})


def test_bursts_go_on_over_batches_and_merge(spark, tmp_path):
    rows = [(i, m, "x", "/") for i, m in enumerate([0, 10, 20, 50, 60, 35, 70])]
    limits = limiter.Limiter(spark, str(tmp_path), WINDOW, 100)
    for batch, part in enumerate([rows[:3], rows[3:5], rows[5:6], rows[6:]]):
        limits.update(made_up_requests(spark, part), batch)
        found = sorted(r.requests for r in limiter.bursts(limits.decisions()).collect())
        assert found == [[3], [2, 3], [6], [7]][batch]


def test_daily_counts_give_the_usage_table(spark, tiny_dir):
    t = load_tables(spark, tiny_dir)
    gated = requests_of_api.gateway(t.web_requests, t.api_tokens, columns=[])
    daily = requests_of_api.daily_usage(requests_of_api.logged_requests(gated))
    same(requests_of_api.usage_of_days(daily, t.api_tokens), access.token_usage(spark, tiny_dir))


def test_bursts(spark, tiny_dir):
    got = streams.stream_rate_limit_sessions(spark, tiny_dir, max_requests=2)
    allowed = {r["request_id"]: r["allowed"] for r in access.api_rate_limit_decisions(spark, tiny_dir, max_requests=2).collect()}
    requests = load_tables(spark, tiny_dir).web_requests.where("url LIKE '/api/%'").select("request_id", "ip_address", "ts").distinct()
    open_bursts, bursts = {}, []
    for r in sorted(requests.collect(), key=lambda r: (r["ts"], r["request_id"])):
        burst = open_bursts.get(r["ip_address"])
        if burst is None or r["ts"] - burst[-1]["ts"] > dt.timedelta(minutes=15):
            burst = open_bursts[r["ip_address"]] = []
            bursts.append(burst)
        burst.append(r)
    want = {
        (b[0]["ip_address"], b[0]["ts"]): (
            (b[-1]["ts"] - b[0]["ts"]).total_seconds(), len(b), sum(not allowed[r["request_id"]] for r in b) / len(b)
        )
        for b in bursts
    }
    found = {(r["ip_address"], r["burst_start"]): (r["span_seconds"], r["requests"], r["rejected_share"]) for r in got.collect()}
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k]) for k in want)
