"""Random auctions around a month end: settlement equals the sequential model."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from laurel.operators import settlement

from . import models
from .test_auction_rules import _hand_tables

START = dt.date(2026, 1, 25)
DAYS = 14

bids = st.lists(
    st.tuples(st.integers(0, DAYS - 1), st.sampled_from([1, 2, 3]), st.integers(1, 5), st.integers(0, 3)),
    min_size=0,
    max_size=40,
)
stored_features = st.lists(st.tuples(st.sampled_from([1, 2, 3]), st.integers(-10, DAYS)), max_size=6)
attended = st.lists(st.tuples(st.sampled_from([1, 2, 3]), st.sampled_from([dt.date(2026, 1, 28), dt.date(2026, 2, 3)])),
                    max_size=3)
closed_days = st.sets(st.integers(0, DAYS - 1), max_size=3)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bid_rows=bids, features=stored_features, events=attended, closed=closed_days)
def test_settlement_matches_model(spark, bid_rows, features, events, closed):
    cycles = [
        (100 + d, START + dt.timedelta(days=d), "closed" if d in closed else "open",
         dt.datetime.combine(START, dt.time()))
        for d in range(DAYS) if d != 5
    ]
    cycle_of = {c[1]: c[0] for c in cycles}
    bid_tuples = []
    for i, (d, acct, amount, hour) in enumerate(bid_rows):
        day = START + dt.timedelta(days=d)
        if day not in cycle_of:
            continue
        created = dt.datetime.combine(day, dt.time(8 + hour))
        bid_tuples.append((1000 + i, cycle_of[day], acct, Decimal(amount), "active", False, created, created))
    feature_tuples = [
        (500 + i, 1, acct, 1, START + dt.timedelta(days=d), Decimal("1.00")) for i, (acct, d) in enumerate(features)
    ]
    attendance = [(i, i, "Meetup", day, None, acct, True) for i, (acct, day) in enumerate(events)]
    t = _hand_tables(spark, [], bids=bid_tuples, featured=feature_tuples, attendance=attendance, cycles=cycles)
    end = START + dt.timedelta(days=DAYS - 1)
    got = {
        r["cycle_date"]: (r["outcome"], r["winning_bid_id"])
        for r in settlement.settle(settlement.day_range(spark, str(START), str(end)), t.bid_cycles, t.bids,
                                   t.featured, t.event_attendance).collect()
    }
    quota = models.Quota(
        [{"account_id": f[2], "featured_date": f[4]} for f in feature_tuples],
        [{"account_id": a[5], "event_date": a[3], "attended": a[6]} for a in attendance],
    )
    by_cycle = {}
    for b in bid_tuples:
        by_cycle.setdefault(b[1], []).append(
            {"bid_id": b[0], "account_id": b[2], "amount": b[3], "created_at": b[6]}
        )
    status = {c[1]: c[2] for c in cycles}
    for d in range(DAYS):
        day = START + dt.timedelta(days=d)
        outcome, best = models.settle_day(day, status.get(day), by_cycle.get(cycle_of.get(day), []), quota)
        assert got[day] == (outcome, best["bid_id"] if best else None), day
