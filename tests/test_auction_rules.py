"""Admission, settlement and replay agree with sequential models, on the tables and on hand cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from laurel.operators import bidding, settlement
from laurel.schemas import SCHEMAS
from laurel.sources.tables import load_tables, tables_from_frames

from . import models


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _cycle_status(t):
    return {r["cycle_date"]: r["status"] for r in _rows(t.bid_cycles)}


def _stored_bids_by_day(t):
    cycles = {r["cycle_id"]: r["cycle_date"] for r in _rows(t.bid_cycles)}
    out = {}
    for b in _rows(t.bids):
        day = cycles.get(b["cycle_id"])
        if day is None:
            continue
        key = (b["account_id"], day)
        out[key] = max(out.get(key, Decimal("-1")), b["current_bid_amount"])
    return out


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return load_tables(spark, small_dir)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def any_tables(request, spark):
    root = os.environ["TEST_DATA_DIR"]
    return load_tables(spark, os.path.join(root, request.param))


def test_settlement_matches_sequential_model(spark, any_tables):
    t = any_tables
    start, end = dt.date(2025, 12, 25), dt.date(2026, 1, 10)
    got = {
        r["cycle_date"]: (r["outcome"], r["winning_bid_id"])
        for r in _rows(settlement.settle(settlement.day_range(spark, str(start), str(end)),
                                         t.bid_cycles, t.bids, t.featured, t.event_attendance))
    }
    quota = models.Quota(_rows(t.featured), _rows(t.event_attendance))
    cycles = {}
    for r in _rows(t.bid_cycles):
        cycles.setdefault(r["cycle_date"], r)
    bids_by_cycle = {}
    for b in _rows(t.bids):
        bids_by_cycle.setdefault(b["cycle_id"], []).append(
            {"amount": b["current_bid_amount"], "created_at": b["created_at"], "bid_id": b["bid_id"],
             "account_id": b["account_id"]}
        )
    day = start
    while day <= end:
        c = cycles.get(day)
        outcome, best = models.settle_day(
            day, None if c is None else c["status"], bids_by_cycle.get(c["cycle_id"], []) if c else [], quota
        )
        assert got[day] == (outcome, best["bid_id"] if best else None), day
        day += dt.timedelta(days=1)


def test_replay_matches_sequential_model(spark, any_tables):
    t = any_tables
    start, end = dt.date(2026, 1, 4), dt.date(2026, 1, 10)
    result = settlement.replay(
        settlement.day_range(spark, str(start), str(end)), t.bid_commands, t.bid_cycles, t.bids,
        t.featured, t.event_attendance, t.accounts,
    )
    got = {r["cycle_date"]: (r["outcome"], r["winner_account_id"], r["winning_amount"], r["accepted_commands"])
           for r in _rows(result["outcomes"])}

    quota = models.Quota(_rows(t.featured), _rows(t.event_attendance))
    known = {r["account_id"] for r in _rows(t.accounts.select("account_id"))}
    status = _cycle_status(t)
    stored = _stored_bids_by_day(t)
    cycles = {r["cycle_date"]: r for r in _rows(t.bid_cycles)}
    stored_rows = {}
    for b in _rows(t.bids):
        for day, c in cycles.items():
            if c["cycle_id"] == b["cycle_id"]:
                stored_rows.setdefault(day, []).append(
                    {"amount": b["current_bid_amount"], "created_at": b["created_at"], "bid_id": b["bid_id"],
                     "account_id": b["account_id"]}
                )
    commands = _rows(t.bid_commands)
    day = start
    while day <= end:
        todays = [c for c in commands if c["ts"].date() == day]
        built: dict = {}
        decisions = models.admit(todays, known, status, stored, quota)
        first_ts = {}
        for c in sorted(todays, key=lambda r: (r["ts"], r["command_id"])):
            acc, reason, amount = decisions[c["command_id"]]
            if acc:
                key = c["account_id"]
                built[key] = amount
                first_ts.setdefault(key, c["ts"])
        pool = list(stored_rows.get(day, []))
        for acct, amount in built.items():
            pool.append({"amount": amount, "created_at": first_ts[acct],
                         "bid_id": int(spark.range(1).select(bidding.new_bid_id(F.lit(acct), F.lit(day))).first()[0]),
                         "account_id": acct})
        state = status.get(day)
        if state is None and todays:
            state = "open"
        outcome, best = models.settle_day(day, state, pool, quota)
        accepted = sum(1 for c in todays if decisions[c["command_id"]][0])
        expected = (outcome, best["account_id"] if best else None, best["amount"] if best else None, accepted)
        assert got[day] == expected, day
        day += dt.timedelta(days=1)


# ---- hand cases -------------------------------------------------------------------

def _ts(s):
    return dt.datetime.fromisoformat(s)


def _hand_tables(spark, commands, bids=(), featured=(), attendance=(), cycles=()):
    from laurel.schemas import SCHEMAS

    accounts = [(1, "A One", "a1@alumni.example", "h", True, True, _ts("2025-01-01 00:00:00"), _ts("2025-01-01 00:00:00")),
                (2, "B Two", "b2@alumni.example", "h", True, True, _ts("2025-01-01 00:00:00"), _ts("2025-01-01 00:00:00")),
                (3, "C Three", "c3@alumni.example", "h", True, True, _ts("2025-01-01 00:00:00"), _ts("2025-01-01 00:00:00"))]
    frames = {
        "accounts": spark.createDataFrame(accounts, SCHEMAS["accounts"]),
        "bid_commands": spark.createDataFrame(commands, SCHEMAS["bid_commands"]),
        "bids": spark.createDataFrame(list(bids), SCHEMAS["bids"]),
        "featured": spark.createDataFrame(list(featured), SCHEMAS["featured"]),
        "event_attendance": spark.createDataFrame(list(attendance), SCHEMAS["event_attendance"]),
        "bid_cycles": spark.createDataFrame(list(cycles), SCHEMAS["bid_cycles"]),
    }
    return tables_from_frames(spark, frames)


def _bid(bid_id, cycle_id, acct, amount, created):
    return (bid_id, cycle_id, acct, Decimal(amount), "active", False, _ts(created), _ts(created))


def _cycle(cid, day, status="open"):
    return (cid, dt.date.fromisoformat(day), status, _ts(day + " 00:00:00"))


def _outcomes(spark, t, start, end):
    out = settlement.settle(settlement.day_range(spark, start, end), t.bid_cycles, t.bids, t.featured, t.event_attendance)
    return {str(r["cycle_date"]): r["outcome"] for r in _rows(out)}


def test_quota_blocks_the_fourth_win_without_runner_up(spark):
    cycles = [_cycle(i, f"2026-03-0{i}") for i in range(1, 5)]
    bids = []
    for i in range(1, 5):
        bids.append(_bid(10 * i, i, 1, "50", f"2026-03-0{i} 09:00:00"))
        bids.append(_bid(10 * i + 1, i, 2, "40", f"2026-03-0{i} 08:00:00"))
    t = _hand_tables(spark, [], bids=bids, cycles=cycles)
    got = _outcomes(spark, t, "2026-03-01", "2026-03-04")
    assert got == {"2026-03-01": "winner_selected", "2026-03-02": "winner_selected",
                   "2026-03-03": "winner_selected", "2026-03-04": "limit_reached"}
    attended = [(1, 1, "Meetup", dt.date(2026, 3, 28), None, 1, True)]
    t = _hand_tables(spark, [], bids=bids, cycles=cycles, attendance=attended)
    assert set(_outcomes(spark, t, "2026-03-01", "2026-03-04").values()) == {"winner_selected"}


def test_win_without_a_feature_uses_no_quota(spark):
    """Two features are stored, one of them on the date of the next win: that win leaves room for another."""
    cycles = [_cycle(i, f"2026-03-0{i}") for i in range(1, 5)]
    bids = [_bid(10 * i, i, 1, "50", f"2026-03-0{i} 09:00:00") for i in range(1, 5)]
    t = _hand_tables(spark, [], bids=bids, cycles=cycles)
    stored = [(1, 90, 1, 900, dt.date(2026, 3, 2), Decimal("9")), (2, 91, 1, 901, dt.date(2026, 3, 20), Decimal("9"))]
    t = t.replace(featured=spark.createDataFrame(stored, SCHEMAS["featured"]))
    assert list(dict(sorted(_outcomes(spark, t, "2026-03-01", "2026-03-03").items())).values()) == ["winner_selected", "winner_selected", "limit_reached"]


def test_month_end_win_counts_next_month(spark):
    days = ["2026-01-31", "2026-02-01", "2026-02-02", "2026-02-03"]
    cycles = [_cycle(i + 1, d) for i, d in enumerate(days)]
    bids = [_bid(100 + i, i + 1, 1, "50", d + " 09:00:00") for i, d in enumerate(days)]
    t = _hand_tables(spark, [], bids=bids, cycles=cycles)
    got = _outcomes(spark, t, "2026-01-31", "2026-02-03")
    assert got["2026-02-03"] == "limit_reached"
    assert [got[d] for d in days[:3]] == ["winner_selected"] * 3


def test_no_cycle_closed_and_empty(spark):
    cycles = [_cycle(1, "2026-04-02", "closed"), _cycle(2, "2026-04-03")]
    t = _hand_tables(spark, [], cycles=cycles)
    assert _outcomes(spark, t, "2026-04-01", "2026-04-03") == {
        "2026-04-01": "no_cycle", "2026-04-02": "already_closed", "2026-04-03": "no_bids"}


def test_tie_goes_to_earliest_bid(spark):
    cycles = [_cycle(1, "2026-05-01")]
    bids = [_bid(7, 1, 1, "30", "2026-05-01 10:00:00"), _bid(5, 1, 2, "30", "2026-05-01 09:00:00"),
            _bid(6, 1, 3, "30", "2026-05-01 09:00:00")]
    t = _hand_tables(spark, [], bids=bids, cycles=cycles)
    out = settlement.settle(settlement.day_range(spark, "2026-05-01", "2026-05-01"), t.bid_cycles, t.bids,
                            t.featured, t.event_attendance).first()
    assert out["winning_bid_id"] == 5


def test_replay_wins_block_later_places(spark):
    cmds = []
    for i, day in enumerate(["2026-03-01", "2026-03-02", "2026-03-03", "2026-03-04"]):
        cmds.append((10 * i + 1, _ts(day + " 09:00:00"), _ts(day + " 09:00:00"), 1, "place", "50"))
        cmds.append((10 * i + 2, _ts(day + " 10:00:00"), _ts(day + " 10:00:00"), 2, "place", "40"))
    t = _hand_tables(spark, cmds)
    result = settlement.replay(settlement.day_range(spark, "2026-03-01", "2026-03-05"), t.bid_commands,
                               t.bid_cycles, t.bids, t.featured, t.event_attendance, t.accounts)
    got = {str(r["cycle_date"]): (r["outcome"], r["winner_account_id"], r["accepted_commands"])
           for r in _rows(result["outcomes"])}
    assert got == {
        "2026-03-01": ("winner_selected", 1, 2), "2026-03-02": ("winner_selected", 1, 2),
        "2026-03-03": ("winner_selected", 1, 2), "2026-03-04": ("winner_selected", 2, 1),
        "2026-03-05": ("no_cycle", None, 0),
    }
    reasons = {r["command_id"]: r["reason"] for r in _rows(result["decisions"])}
    assert reasons[31] == "limit_reached"
