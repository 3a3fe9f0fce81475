"""Plain-Python sequential models of the auction rules, used as brute-force oracles.

They walk commands and days one at a time, exactly as the rules read, with
no attempt at efficiency; the Spark jobs must agree with them.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
MIN_BID = Decimal("0.01")
MAX_BID = Decimal("99999999.99")


def parse_amount(raw):
    """(error, exact value, stored two-decimal value) of a raw amount."""
    if raw is None or raw == "":
        return "required", None, None
    if not NUMBER.match(raw):
        return "not_a_number", None, None
    try:
        value = Decimal(raw)
    except InvalidOperation:
        return "not_a_number", None, None
    if value < MIN_BID:
        return "below_minimum", None, None
    if value > MAX_BID:
        return "too_large", None, None
    return None, value, value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def month(d: dt.date) -> dt.date:
    return d.replace(day=1)


class Quota:
    """Features per (account, month) and attended months, for the monthly limit."""

    def __init__(self, featured_rows, attendance_rows):
        self.feature_dates = {f["featured_date"] for f in featured_rows}
        self.wins: dict = {}
        for r in featured_rows:
            key = (r["account_id"], month(r["featured_date"]))
            self.wins[key] = self.wins.get(key, 0) + 1
        self.bonus = {
            (r["account_id"], month(r["event_date"])) for r in attendance_rows if r["attended"] is True
        }

    def add_win(self, account_id, featured_date):
        key = (account_id, month(featured_date))
        self.wins[key] = self.wins.get(key, 0) + 1

    def limit(self, account_id, day):
        return 4 if (account_id, month(day)) in self.bonus else 3

    def at_quota(self, account_id, day):
        return self.wins.get((account_id, month(day)), 0) >= self.limit(account_id, day)


def admit(commands, known_accounts, cycle_status, stored_bids, quota, blocked=None):
    """Decisions of commands (dicts) judged one by one in (ts, command_id) order.

    ``stored_bids`` maps (account, day) to an amount and is updated in place;
    ``blocked`` is an optional set of (account, day) whose quota is used up.
    Returns {command_id: (accepted, reason, amount)}.
    """
    out = {}
    for c in sorted(commands, key=lambda r: (r["ts"], r["command_id"])):
        day = c["ts"].date()
        acct = c["account_id"]
        key = (acct, day)
        if acct not in known_accounts:
            out[c["command_id"]] = (False, "unknown_account", None)
            continue
        error, exact, stored = parse_amount(c["amount"])
        closed = cycle_status.get(day) == "closed" or c["ts"].hour >= 18
        if c["op"] == "place":
            if error:
                reason = "invalid_amount"
            elif closed:
                reason = "closed"
            elif quota.at_quota(acct, day) or (blocked is not None and key in blocked):
                reason = "limit_reached"
            elif key in stored_bids:
                reason = "duplicate"
            else:
                reason = "placed"
                stored_bids[key] = stored
        elif c["op"] == "raise":
            if closed:
                reason = "closed"
            elif key not in stored_bids:
                reason = "no_bid"
            elif error:
                reason = "invalid_amount"
            elif exact <= stored_bids[key]:
                reason = "not_higher"
            else:
                reason = "raised"
                stored_bids[key] = stored
        else:
            reason = "unknown_op"
        accepted = reason in ("placed", "raised")
        out[c["command_id"]] = (accepted, reason, stored if accepted else None)
    return out


def top_bid(bids):
    """Largest amount, then earliest creation, then smallest id."""
    return min(bids, key=lambda b: (-b["amount"], b["created_at"], b["bid_id"]))


def settle_day(day, cycle, bids, quota):
    """(outcome, winner bid or None) of one day; records the win in ``quota``."""
    if cycle is None:
        return "no_cycle", None
    if cycle == "closed":
        return "already_closed", None
    if not bids:
        return "no_bids", None
    best = top_bid(bids)
    if quota.at_quota(best["account_id"], day):
        return "limit_reached", None
    if day + dt.timedelta(days=1) not in quota.feature_dates:  # else the win creates no feature
        quota.add_win(best["account_id"], day + dt.timedelta(days=1))
    return "winner_selected", best
