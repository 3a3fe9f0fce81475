"""Verification links sent again, the auction under other limits, and what features bought."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest

from laurel.operators import insights
from laurel.plans import auction, tokens
from laurel.sources.sinks import read_snapshot
from laurel.sources.tables import load_tables


def test_links_are_sent_once(spark, small_dir):
    root = tempfile.mkdtemp(prefix="links-", dir="/tmp")
    before = load_tables(spark, small_dir)
    now = dt.datetime(2026, 1, 11)
    stored = before.one_time_tokens.collect()
    working = {t["account_id"] for t in stored if t["kind"] == "verification" and t["used_at"] is None and t["expires_at"] > now}
    want = {
        (a["account_id"], a["email"]) for a in before.accounts.collect()
        if not a["is_verified"] and a["is_active"] and a["account_id"] not in working
    }
    links = tokens.resend_verification_links(spark, small_dir, output_dir=root).collect()
    assert len(links) == len(want) > 0 and {(r["account_id"], r["email"]) for r in links} == want
    assert {(r["created_at"], r["expires_at"]) for r in links} == {(now, now + dt.timedelta(days=1))}

    table = load_tables(spark, small_dir, published=root).one_time_tokens.collect()
    hashes = {r["account_id"]: r["token_hash"] for r in links}
    assert set(stored) < set(table) and len(table) == len(stored) + len(links)
    assert len({r["token_hash"] for r in table}) == len(table) == len({r["token_id"] for r in table})
    emails = read_snapshot(spark, root, "verification_emails").collect()
    assert {r["account_id"]: hashlib.sha256(r["secret"].encode()).hexdigest() for r in emails} == hashes
    assert tokens.resend_verification_links(spark, small_dir, output_dir=root).count() == 0
    assert load_tables(spark, small_dir, published=root).one_time_tokens.count() == len(table)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_other_limits_equal_a_day_by_day_replay(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    t = load_tables(spark, data_dir)
    bids = defaultdict(list)
    for b in t.bids.collect():
        bids[b["cycle_id"]].append((-b["current_bid_amount"], b["created_at"], b["bid_id"], b["account_id"]))
    attended = {(e["account_id"], e["event_date"].replace(day=1)) for e in t.event_attendance.collect() if e["attended"]}
    cycles = sorted((c["cycle_date"], c["cycle_id"]) for c in t.bid_cycles.collect())
    want = {}
    for limit in range(1, 6):
        for runner_up in (False, True):
            features = defaultdict(int)
            for day, cycle in cycles:
                month = day.replace(day=1)
                row = want.setdefault((limit, runner_up, month), [0, 0, set(), Decimal(0)])
                order = sorted(bids[cycle])
                for amount, _, _, account in order if runner_up else order[:1]:
                    if features[account, month] < limit + ((account, month) in attended):
                        features[account, (day + dt.timedelta(days=1)).replace(day=1)] += 1
                        row[0] += 1
                        row[2].add(account)
                        row[3] -= amount
                        break
                else:
                    row[1] += bool(order)
    got = {tuple(r[:3]): tuple(r[3:]) for r in auction.quota_what_if(spark, data_dir).collect()}
    assert got == {key: (won, blocked, len(who), revenue) for key, (won, blocked, who, revenue) in want.items()}
    assert any(blocked for _, blocked, _, _ in got.values())


def test_views_of_each_feature(spark):
    day = dt.datetime(2026, 1, 5)
    hour = lambda n: day + dt.timedelta(hours=n)
    url = "/api/featured-alumni"
    log = spark.createDataFrame(
        [
            (1, "GET", url, 200, "a", hour(1)), (1, "GET", url + "?x=1", 200, None, hour(2)), (2, "GET", url, 200, "a", hour(3)),
            (2, "GET", url, 403, "b", hour(3)), (2, "POST", url, 200, "b", hour(3)), (2, "GET", "/api/alumni", 200, "b", hour(30)),
        ],
        "api_token_id long, http_method string, endpoint_accessed string, response_status_code int, ip_address string, created_at timestamp",
    )
    featured = spark.createDataFrame(
        [(day.date() + dt.timedelta(days=n), 7 + n, Decimal(6)) for n in (-1, 0, 1, 2)],
        "featured_date date, account_id long, winning_bid_amount decimal(10,2)",
    )
    rows = insights.feature_reach(log, featured).orderBy("featured_date").collect()
    assert [tuple(r)[1:] for r in rows] == [(7, 6, 3, 2, 1, 2 / 3, 2.0), (8, 6, 0, 0, 0, None, None)]
