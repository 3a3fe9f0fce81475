"""Rate limiter, request classification, logins and one-time links."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from laurel.operators import access, ratelimit
from laurel.plans import access as access_plans
from laurel.schemas import SCHEMAS
from laurel.sources.tables import load_tables

WINDOW = dt.timedelta(minutes=15)


def sequential_limiter(rows, max_requests):
    """request_id -> (window_start, position, allowed), one request at a time."""
    state = {}
    out = {}
    for r in sorted(rows, key=lambda r: (r["ts"], r["request_id"])):
        st = state.get(r["ip_address"])
        if st is None or r["ts"] > st[0] + WINDOW:
            st = [r["ts"], 0]
            state[r["ip_address"]] = st
        st[1] += 1
        out[r["request_id"]] = (st[0], st[1], st[1] <= max_requests)
    return out


def _limited(df, max_requests, seeds=None, chunk=ratelimit.CHUNK):
    lim = ratelimit.rate_limit(df, "ip_address", WINDOW, max_requests, seeds=seeds, chunk=chunk)
    if seeds is not None:
        lim = lim.where(~F.col("_seed"))
    return {r["request_id"]: (r["window_start"], r["position"], r["allowed"]) for r in lim.collect()}


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, ip_address string, ts timestamp")


def test_anchored_window_hand_case(spark):
    base = dt.datetime(2026, 1, 1, 0, 0, 0)
    minutes = [7, 14, 16, 22, 23, 24, 25]
    df = _requests(spark, [(i, "1.2.3.4", base + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)])
    got = _limited(df, 2)
    assert [got[i][2] for i in range(len(minutes))] == [True, True, False, False, True, True, False]


def test_window_end_is_inclusive_and_null_address_is_one_key(spark):
    base = dt.datetime(2026, 1, 1, 0, 0, 0)
    rows = [(1, None, base), (2, None, base + WINDOW), (3, None, base + WINDOW + dt.timedelta(microseconds=1)),
            (4, "", base), (5, "", base)]
    got = _limited(_requests(spark, rows), 5)
    assert got[2][1] == 2 and got[3][1] == 1 and got[3][0] == base + WINDOW + dt.timedelta(microseconds=1)
    assert got[5][1] == 2


@pytest.mark.parametrize(
    "folder,max_requests,chunk",
    [("sf0.01", 2, ratelimit.CHUNK), ("odd", 2, ratelimit.CHUNK), ("sf0.01", 100, ratelimit.CHUNK),
     ("sf0.01", 2, WINDOW), ("odd", 3, WINDOW)],
)
def test_limiter_matches_sequential_replay(spark, folder, max_requests, chunk):
    t = load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    req = access.api_requests(t.requests()).select("request_id", "ip_address", "ts")
    rows = [r.asDict() for r in req.collect()]
    assert _limited(req, max_requests, chunk=chunk) == sequential_limiter(rows, max_requests)


def test_one_busy_address_is_split_into_chunks(spark):
    """An address that never pauses: many chunks, one segment, same answer as one pass."""
    base = dt.datetime(2026, 1, 1)
    step = dt.timedelta(minutes=7, seconds=13)
    rows = [(i, "9.9.9.9", base + i * step) for i in range(2000)]
    rows += [(5000 + i, "9.9.9.9", base + i * step) for i in range(0, 2000, 7)]
    df = _requests(spark, rows)
    expected = sequential_limiter([{"request_id": r, "ip_address": a, "ts": t} for r, a, t in rows], 3)
    assert _limited(df, 3, chunk=WINDOW) == expected
    assert _limited(df, 3) == expected


def test_limiter_continues_from_seeds(spark, small_dir):
    """Deciding a log in two parts, the second seeded with the first's state, equals one pass."""
    t = load_tables(spark, small_dir)
    req = access.api_requests(t.requests()).select("request_id", "ip_address", "ts")
    cut = dt.datetime(2025, 11, 20)
    first = req.where(F.col("ts") <= F.lit(cut))
    second = req.where(F.col("ts") > F.lit(cut))
    lim1 = ratelimit.rate_limit(first, "ip_address", WINDOW, 2, seeds=spark.createDataFrame(
        [], "ip_address string, last_ts timestamp, window_start timestamp, position int"))
    state = ratelimit.limiter_state(lim1, "ip_address", idle_before=cut, window=WINDOW)
    got = _limited(first, 2)
    got.update(_limited(second, 2, seeds=state, chunk=WINDOW))
    assert got == _limited(req, 2)


def _web(spark, rows):
    cols = SCHEMAS["web_requests"].fieldNames()
    full = [{c: r.get(c) for c in cols} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], SCHEMAS["web_requests"])


def _token(token_id, account_id, secret, permissions, active=True, expires=None):
    return (token_id, account_id, hashlib.sha256(secret.encode()).hexdigest(), "key", permissions, active,
            expires, dt.datetime(2025, 1, 1))


def test_bearer_authentication_and_scope(spark):
    ts = dt.datetime(2026, 1, 5, 12, 0, 0)
    # Made-up secrets and headers for the test.
    tokens = spark.createDataFrame(
        [_token(1, 10, "good", "read:alumni_of_day, read:analytics"), _token(2, 11, "revoked", "read:analytics", False),
         _token(3, 12, "narrow", " read:alumni "), _token(4, 13, "old", "read:analytics", True, ts)],
        SCHEMAS["api_tokens"],
    )
    base = {"ts": ts, "received_at": ts, "http_method": "GET", "handler_status": 200, "ip_address": "1.1.1.1"}
    reqs = _web(spark, [
        dict(base, request_id=1, url="/api/analytics/degrees", authorization=None),
        dict(base, request_id=2, url="/api/analytics/degrees", authorization="Bearer revoked"),
        dict(base, request_id=3, url="/api/analytics/degrees?x=1", authorization="Bearer narrow"),
        dict(base, request_id=4, url="/api/analytics/degrees", authorization="Bearer good"),
        dict(base, request_id=5, url="/api/featured-alumni", authorization="Bearer narrow"),
        dict(base, request_id=6, url="/api/featured-alumni", authorization="bearer good"),
        dict(base, request_id=7, url="/api/featured-alumni", authorization="Bearer "),
        dict(base, request_id=8, url="/api/featured-alumni", authorization="Bearer old"),
    ])
    got = {r["request_id"]: (r["decision"], r["status"]) for r in access.classify_requests(reqs, tokens).collect()}
    assert got == {
        1: ("unauthenticated", 401), 2: ("unauthenticated", 401), 3: ("forbidden", 403), 4: ("allowed", 200),
        5: ("allowed", 200), 6: ("unauthenticated", 401), 7: ("unauthenticated", 401), 8: ("unauthenticated", 401),
    }
    gated = access.gateway(reqs, tokens)
    logged = sorted(r["request_id"] for r in access.logged_requests(gated).collect())
    assert logged == [3, 4, 5]


def test_usage_counts_query_strings_apart(spark):
    ts = dt.datetime(2026, 1, 5, 12, 0, 0)
    logged = spark.createDataFrame(
        [(1, ts, "/x?a=1"), (1, ts + dt.timedelta(seconds=1), "/x?a=2"), (1, ts, "/x?a=1")],
        "api_token_id bigint, ts timestamp, url string",
    )
    tokens = spark.createDataFrame([_token(1, 1, "s", "read:alumni"), _token(2, 2, "t", "read:alumni")],
                                   SCHEMAS["api_tokens"])
    got = {r["token_id"]: tuple(r)[1:] for r in access.token_usage(logged, tokens).collect()}
    assert got[1] == (3, ts, ts + dt.timedelta(seconds=1), 2)
    assert got[2] == (0, None, None, 0)


def test_recent_requests_keeps_latest_per_token(spark, small_dir):
    t = load_tables(spark, small_dir)
    logged = access.logged_requests(access.gateway(t.web_requests, t.api_tokens)).cache()
    got = access.recent_requests(logged, 5).toPandas()
    every = logged.select("api_token_id", "request_id", "ts").toPandas()
    every = every[every.api_token_id.notna()]
    expected = (
        every.sort_values(["ts", "request_id"], ascending=False).groupby("api_token_id").head(5)
    )
    assert sorted(got.request_id) == sorted(expected.request_id)
    logged.unpersist()


def test_login_outcomes(spark):
    ts = dt.datetime(2026, 1, 5, 12, 0, 0)
    accounts = spark.createDataFrame(
        [(1, "Active", "Ann@Alumni.example", "h", False, True, ts, ts),
         (2, "Off", "off@alumni.example", "h", True, False, ts, ts)],
        SCHEMAS["accounts"],
    )
    base = {"ts": ts, "received_at": ts, "http_method": "POST", "url": "/auth/login", "handler_status": 200}
    posts = _web(spark, [
        dict(base, request_id=1, form_email="nobody@alumni.example", password_ok=True),
        dict(base, request_id=2, form_email="off@alumni.example", password_ok=True),
        dict(base, request_id=3, form_email="  ann@alumni.example ", password_ok=None),
        dict(base, request_id=4, form_email="ANN@alumni.example", password_ok=True),
        dict(base, request_id=5, form_email="not an email", password_ok=True),
    ])
    got = {r["request_id"]: (r["outcome"], r["account_id"], r["audit_action"])
           for r in access.classify_logins(posts, accounts).collect()}
    assert got == {
        1: ("unknown_email", None, "login_failed"), 2: ("disabled", 2, None), 3: ("wrong_secret", 1, "login_failed"),
        4: ("success", 1, "login_success"), 5: ("invalid_form", None, None),
    }


def test_first_valid_attempt_redeems(spark):
    t0 = dt.datetime(2026, 1, 5, 10, 0, 0)
    # Made-up one-time secrets for the test.
    tok = lambda i, kind, secret, created: (i, kind, 1, hashlib.sha256(secret.encode()).hexdigest(),
                                             created + dt.timedelta(hours=1), None, created)
    tokens = spark.createDataFrame(
        [tok(1, "reset", "r1", t0), tok(2, "reset", "r2", t0 + dt.timedelta(minutes=10)),
         tok(3, "verification", "v1", t0)],
        SCHEMAS["one_time_tokens"],
    )
    from laurel.operators.tokens import supersede_reset_tokens

    superseded = supersede_reset_tokens(tokens)
    stamped = {r["token_id"]: r["used_at"] for r in superseded.collect()}
    assert stamped == {1: t0 + dt.timedelta(minutes=10), 2: None}
    table = tokens.where("kind = 'verification'").unionByName(superseded.drop("superseded"))
    at = t0 + dt.timedelta(minutes=20)
    attempts = spark.createDataFrame(
        [(1, at, "reset", "r1"), (2, at, "reset", "r1"), (3, at, "reset", "r2"), (4, at, "reset", "r2"),
         (5, at, "verification", "v1"), (6, at, "verification", "v1"), (7, at, "reset", "zz"),
         (8, t0 + dt.timedelta(hours=2), "verification", "v1")],
        "request_id bigint, ts timestamp, kind string, raw_token string",
    )
    got = {r["request_id"]: r["reason"] for r in access.redeem_tokens(attempts, table).collect()}
    assert got == {1: "used", 2: "used", 3: "redeemed", 4: "used", 5: "redeemed", 6: "used", 7: "no_token",
                   8: "used"}


def test_audit_rows_only_for_audited_outcomes(spark, small_dir):
    out = access_plans.login_audit(load_tables(spark, small_dir).web_requests, load_tables(spark, small_dir).accounts)
    actions = {r["action"] for r in out.select("action").distinct().collect()}
    assert actions <= {"login_failed", "login_success"}
    assert out.count() == out.select("request_id").distinct().count()


def test_sign_in_attacks_agree_with_decisions_and_logins(spark, small_dir):
    decided = access_plans.auth_rate_limit_decisions(spark, small_dir).toPandas()
    logins = access_plans.classify_logins(spark, small_dir).toPandas().set_index("request_id")
    want = {}
    for (address, start), window in decided.groupby(["ip_address", "window_start"], dropna=False):
        if window["allowed"].all():
            continue
        posts = window[window["request_id"].isin(logins.index)]
        tried = logins.loc[posts["request_id"], "account_id"].dropna()
        let_in = logins.loc[posts[posts["allowed"]]["request_id"]]
        entered = let_in[let_in["outcome"] == "success"]["account_id"]
        want[address, start] = (len(window), int((~window["allowed"]).sum()), tried.nunique(), sorted(set(entered.astype(int))))
    got = {
        (r["ip_address"], r["window_start"]): (r["requests"], r["rejected"], r["accounts_tried"], [int(a) for a in r["accounts_entered"]])
        for _, r in access_plans.sign_in_attacks(spark, small_dir).toPandas().iterrows()
    }
    assert want and got == want
