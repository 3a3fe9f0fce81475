"""Random request logs: the chunked limiter equals a one-request-at-a-time replay."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from laurel.operators import ratelimit

from .test_access import WINDOW, sequential_limiter

BASE = dt.datetime(2026, 3, 1, 22, 0, 0)

gaps = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.one_of(st.integers(0, 120), st.integers(800, 1000), st.integers(3000, 20000)),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(steps=gaps, max_requests=st.integers(1, 4))
def test_chunked_limiter_matches_replay(spark, steps, max_requests):
    clock = {}
    rows = []
    for i, (key, gap) in enumerate(steps):
        clock[key] = clock.get(key, BASE) + dt.timedelta(seconds=gap)
        rows.append((i, key, clock[key]))
    df = spark.createDataFrame(rows, "request_id bigint, ip_address string, ts timestamp")
    limited = ratelimit.rate_limit(df, "ip_address", WINDOW, max_requests, chunk=WINDOW)
    got = {r["request_id"]: (r["window_start"], r["position"], r["allowed"]) for r in limited.collect()}
    expected = sequential_limiter(
        [{"request_id": i, "ip_address": k, "ts": t} for i, k, t in rows], max_requests
    )
    assert got == expected
