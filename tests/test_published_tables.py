"""Jobs start from the tables that earlier jobs published."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from laurel.operators import bidding as bid_rules
from laurel.operators import settlement
from laurel.sources.tables import SchemaMismatch, read_table


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="published-", dir="/tmp")


def test_every_file_needs_every_column(spark, tiny_dir, root):
    featured = read_table(spark, tiny_dir, "featured")
    for part in (featured, featured.drop("bid_id")):
        part.coalesce(1).write.mode("append").parquet(f"{root}/featured.parquet")
    with pytest.raises(SchemaMismatch, match="missing column bid_id"):
        read_table(spark, root, "featured", strict=True)


def test_raise_keeps_the_stored_bid(spark):
    day, ts = dt.date(2026, 1, 5), dt.datetime(2026, 1, 5, 9)
    commands = spark.createDataFrame(
        [(1, ts, ts, 7, "raise", "20"), (2, ts + dt.timedelta(hours=1), ts, 7, "raise", "30")],
        "command_id long, ts timestamp, received_at timestamp, account_id long, op string, amount string",
    )
    cycles = spark.createDataFrame([(1, day, "open", ts)], "cycle_id long, cycle_date date, status string, created_at timestamp")
    bids = spark.createDataFrame(
        [(50, 1, 7, Decimal(10), "active", False, ts - dt.timedelta(hours=1), ts)],
        "bid_id long, cycle_id long, account_id long, current_bid_amount decimal(10,2), bid_status string,"
        " is_winner boolean, created_at timestamp, updated_at timestamp",
    )
    featured = spark.createDataFrame([], "account_id long, featured_date date")
    events = spark.createDataFrame([], "account_id long, event_date date, attended boolean")
    accounts = spark.createDataFrame([(7,)], "account_id long")
    decisions = bid_rules.admit_bid_commands(commands, cycles, bids, featured, events, accounts)
    revisions = bid_rules.bid_revisions(decisions)
    assert sorted((r["bid_id"], r["revision_number"]) for r in revisions.collect()) == [(50, 2), (50, 3)]
    (after,) = bid_rules.bids_after(bids, bid_rules.bids_from_revisions(revisions, cycles)).collect()
    assert (after["bid_id"], after["current_bid_amount"], after["created_at"]) == (50, 30, ts - dt.timedelta(hours=1))


def test_audit_explains_each_settled_day(spark):
    """One made-up day per verdict, in January 2026; account 1 was featured on the 2nd, 3rd and 4th."""
    noon = dt.datetime(2026, 1, 1, 12)
    days = {1: "no_bids", 2: "won_tie", 3: "won", 4: "closed", 5: "quota", 6: "unexplained"}
    cycles = [(n, dt.date(2026, 1, n), "closed") for n in days] + [(7, dt.date(2026, 1, 7), "open")]
    bids = [  # bid, cycle, account, amount, status, hours after noon
        (21, 2, 1, 9, "won", 0), (22, 2, 2, 9, "lost", 1), (23, 2, 3, 5, "lost", 0), (24, 2, 4, 4, "lost", 0),
        (31, 3, 1, 9, "won", 0), (32, 3, 2, 8, "lost", 0),
        (41, 4, 2, 9, "active", 6),
        (51, 5, 1, 9, "active", 0),
        (61, 6, 2, 9, "active", 0),
        (71, 7, 2, 9, "active", 0),
    ]
    bid_rows = [(b, c, a, Decimal(x), s, noon + dt.timedelta(days=c - 1, hours=h)) for b, c, a, x, s, h in bids]
    out = settlement.audit(
        spark.createDataFrame(cycles, "cycle_id long, cycle_date date, status string"),
        spark.createDataFrame(
            bid_rows,
            "bid_id long, cycle_id long, account_id long, current_bid_amount decimal(10,2), bid_status string, created_at timestamp",
        ),
        spark.createDataFrame([(1, dt.date(2026, 1, d)) for d in (2, 3, 4)], "account_id long, featured_date date"),
        spark.createDataFrame([(2, dt.date(2026, 1, 20), True)], "account_id long, event_date date, attended boolean"),
    )
    got = {r["cycle_id"]: r for r in out.collect()}
    assert {n: r["verdict"] for n, r in got.items()} == days
    assert [b["bid_id"] for b in got[2]["top_bids"]] == [21, 22, 23] and got[2]["tied"] == 1
    assert (got[1]["top_bids"], got[1]["tied"], got[1]["prior_features"], got[1]["monthly_limit"]) == ([], 0, None, None)
    assert [(got[n]["prior_features"], got[n]["monthly_limit"]) for n in (2, 3, 5, 6)] == [(1, 3), (2, 3), (3, 3), (0, 4)]
