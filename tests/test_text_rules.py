"""Format rules on made-up values: line breaks, symbols, query strings."""

from __future__ import annotations

import datetime as dt

from laurel.functions.text import is_url
from laurel.operators import ingest, settlement


def test_long_links_are_judged(spark):
    """Hosts of 50,000 labels neither fail the job nor stop being links."""
    df = spark.sql("SELECT repeat('ab.', 50000) || 'example/x' AS good, repeat('ab.', 50000) || '-' AS bad, 'http://a-b.c.example.:80' AS dot")
    assert tuple(df.select(is_url("good"), is_url("bad"), is_url("dot")).first()) == (True, False, False)


def test_query_starts_at_the_first_question_mark(spark):
    df = spark.createDataFrame([(1, "/api/x?programme=why?&limit=5")], "request_id long, url string")
    row = ingest.request_parameters(df).first()
    assert (row["programme"], row["limit"]) == ("why?", 5)


def test_replay_keeps_as_many_bids_as_accounts_can_be_full(spark):
    """Feature dates that repeat let more accounts be at quota than a month has days for."""
    day = dt.date(2026, 1, 5)
    featured = spark.createDataFrame([(a, day) for a in range(20) for _ in range(3)], "account_id long, featured_date date")
    days = spark.createDataFrame([(day,)], "cycle_date date")
    assert settlement.replay_candidates(days, featured) > 20
