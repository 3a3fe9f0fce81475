"""Profile documents, the directory, token expiry boundaries and change application."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from laurel.operators import changes, profiles, tokens
from laurel.schemas import SCHEMAS
from laurel.sources.tables import load_tables, tables_from_frames

T0 = dt.datetime(2025, 1, 1)


def _accounts(spark, rows):
    return spark.createDataFrame(
        [(i, name, email, "h", ver, act, T0, T0) for i, name, email, ver, act in rows], SCHEMAS["accounts"]
    )


def _profiles(spark, rows):
    return spark.createDataFrame([(pid, acct, None, None, None, T0, T0) for pid, acct in rows], SCHEMAS["profiles"])


def _quals(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["qualifications"])


def _jobs(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["employment"])


@pytest.fixture(scope="module")
def hand(spark):
    d = dt.date
    accounts = _accounts(spark, [
        (1, "u1", "u1@x.example", True, True), (2, "u2", "u2@x.example", True, True),
        (3, "u3", "u3@x.example", False, True), (4, "u4", "u4@x.example", True, False),
        (5, "u5", "u5@x.example", True, True), (6, "u6", "u6@x.example", True, True),
    ])
    profs = _profiles(spark, [(11, 1), (12, 2), (13, 3), (14, 4), (16, 6)])
    quals = _quals(spark, [
        (1, 11, "degree", "CS", "North", None, d(2020, 1, 10)), (2, 11, "degree", "CS", "North", None, d(2020, 7, 10)),
        (3, 12, "degree", "CS", "North", None, d(2021, 6, 1)), (4, 12, "degree", "Maths", "North", None, None),
        (5, 13, "degree", "CS", "North", None, d(2020, 6, 1)), (6, 14, "degree", "CS", "North", None, d(2020, 6, 1)),
        (7, 11, "certification", "Cloud", "Acme", None, None), (8, 11, "certification", "Cloud", "Acme", None, None),
        (9, 12, "certification", "cloud", "Acme", None, None), (10, 12, "certification", "Cloud", None, None, None),
        (11, 13, "certification", "Cloud", "Acme", None, None), (12, 14, "certification", "Cloud", "Acme", None, None),
    ])
    jobs = _jobs(spark, [
        (1, 11, "E1", "Engineer", d(2021, 1, 1), None, True, None), (2, 11, "E2", "Tutor", None, None, True, None),
        (3, 12, "E3", "Past", d(2019, 1, 1), d(2020, 1, 1), False, None),
        (4, 13, "E4", "Engineer", None, None, True, None), (5, 14, "E5", "Engineer", None, None, True, None),
    ])
    return accounts, profs, quals, jobs


def test_directory_grain_and_filters(spark, hand):
    accounts, profs, quals, jobs = hand
    rows = profiles.member_directory(accounts, profs, quals, jobs)
    ids = sorted(r["id"] for r in rows.collect())
    assert ids == [1, 1, 1, 1, 2, 2, 6]
    eng = profiles.member_directory(accounts, profs, quals, jobs, sector="ENGINEER")
    assert sorted(r["id"] for r in eng.collect()) == [1, 1]
    assert profiles.member_directory(accounts, profs, quals, jobs, graduation_year="abc").count() == 7
    assert profiles.member_directory(accounts, profs, quals, jobs, graduation_year="2020abc").count() == 4


def test_directory_matches_brute_force(spark, small_dir):
    t = load_tables(spark, small_dir)
    got = profiles.member_directory(t.accounts, t.profiles, t.qualifications, t.employment, limit=100000).toPandas()
    acc = t.accounts.toPandas()
    acc = acc[acc.is_verified.eq(True) & acc.is_active.eq(True)]
    prof = t.profiles.toPandas().merge(acc[["account_id", "full_name"]], on="account_id")
    q = t.qualifications.toPandas()
    q = q[q.section == "degree"][["profile_id", "title", "issuer", "completion_date"]]
    e = t.employment.toPandas()
    e = e[e.is_current_role.eq(True)][["profile_id", "job_title", "employer_name"]]
    joined = prof.merge(q, on="profile_id", how="left").merge(e, on="profile_id", how="left")
    joined = joined.drop_duplicates(["account_id", "title", "issuer", "completion_date", "job_title", "employer_name"])
    assert len(got) == len(joined)
    assert sorted(got.id.tolist()) == sorted(joined.account_id.tolist())


def test_documents_order_and_empty_lists(spark, hand):
    accounts, profs, quals, jobs = hand
    docs = {r["profile_id"]: r for r in profiles.full_profiles(profs, quals, jobs).collect()}
    assert [e["entry_id"] for e in docs[11]["employment"]] == [1, 2]
    assert docs[16]["degrees"] == [] and docs[16]["employment"] == []
    feats = spark.createDataFrame([(900, 1, 5, 1, dt.date(2026, 1, 2), Decimal("12.00"))], SCHEMAS["featured"])
    doc = profiles.featured_profile(feats, accounts, profs, quals, jobs, "2026-01-02").collect()
    assert len(doc) == 1 and doc[0]["id"] == 900 and doc[0]["biography"] is None
    assert all(doc[0][n] == [] for n in profiles.SECTION_ARRAYS)


def test_expiry_boundary(spark):
    as_of = "2026-01-11 00:00:00"
    at = dt.datetime(2026, 1, 11)
    one_time = spark.createDataFrame([(1, "reset", 1, "h1", at, None, T0)], SCHEMAS["one_time_tokens"])
    api = spark.createDataFrame([(1, 1, "h", "n", "read:alumni", True, at, T0)], SCHEMAS["api_tokens"])
    assert tokens.valid_one_time_tokens(one_time, as_of).count() == 0
    assert tokens.purge_expired_tokens(one_time, as_of).count() == 1
    assert tokens.valid_api_tokens(api, as_of).count() == 0
    assert tokens.expire_api_tokens(api, as_of).first()["is_active"] is True


def test_cascade_delete(spark, hand):
    accounts, profs, quals, jobs = hand
    bids = spark.createDataFrame(
        [(50, 1, 4, Decimal("5.00"), "won", True, T0, T0), (51, 1, 1, Decimal("4.00"), "lost", False, T0, T0)],
        SCHEMAS["bids"],
    )
    feats = spark.createDataFrame([(60, 1, 1, 50, dt.date(2026, 1, 2), Decimal("5.00"))], SCHEMAS["featured"])
    api = spark.createDataFrame([(70, 4, "h", "n", "p", True, None, T0)], SCHEMAS["api_tokens"])
    t = tables_from_frames(spark, {
        "accounts": accounts, "profiles": profs, "qualifications": quals, "employment": jobs,
        "event_attendance": spark.createDataFrame([], SCHEMAS["event_attendance"]), "bids": bids,
        "featured": feats, "one_time_tokens": spark.createDataFrame([], SCHEMAS["one_time_tokens"]), "api_tokens": api,
    })
    doomed = accounts.where("is_active = false").select("account_id")
    new, report = changes.cascade_delete_accounts(t, doomed)
    counts = {r["table_name"]: (r["rows_deleted"], r["rows_nulled"]) for r in report.collect()}
    assert counts["accounts"] == (1, 0) and counts["profiles"] == (1, 0)
    assert counts["qualifications"] == (2, 0) and counts["employment"] == (1, 0)
    assert counts["bids"] == (1, 0) and counts["featured"] == (1, 0) and counts["api_tokens"] == (0, 1)
    assert new["api_tokens"].first()["account_id"] is None


def test_constraint_violations_on_injected_faults(spark, small_dir):
    t = load_tables(spark, small_dir)
    tables = {n: t[n] for n in changes.CHECKED_TABLES}
    assert changes.constraint_violations(tables).count() == 0
    acc = tables["accounts"]
    first = acc.orderBy("account_id").limit(1)
    tables["accounts"] = acc.unionByName(first).unionByName(
        first.withColumn("account_id", F.lit(1)).withColumn("email", F.upper("email"))
        .withColumn("full_name", F.lit("x" * 300))
    )
    tables["bids"] = tables["bids"].unionByName(
        tables["bids"].limit(1).withColumn("bid_id", F.lit(-5)).withColumn("cycle_id", F.lit(-9))
    )
    got = {(r["table_name"], r["rule"], r["row_id"]) for r in changes.constraint_violations(tables).collect()}
    first_id = first.first()["account_id"]
    assert ("accounts", "primary_key", first_id) in got
    assert ("accounts", "unique", 1) in got and ("accounts", "unique", first_id) in got
    assert ("accounts", "length", 1) in got
    assert ("bids", "reference", -5) in got


def test_patch_keeps_absent_and_stores_empty(spark):
    profs = spark.createDataFrame([(1, 1, "bio", "link", None, T0, T0), (2, 2, "b2", None, "p", T0, T0)],
                                  SCHEMAS["profiles"])
    patches = spark.createDataFrame(
        [(1, 1, ["biography"], "", None, None), (2, 2, [], None, None, None), (1, 3, ["linkedin_url"], None, "new", None)],
        "profile_id bigint, seq bigint, supplied array<string>, biography string, linkedin_url string, "
        "profile_image_path string",
    )
    got = {r["profile_id"]: (r["biography"], r["linkedin_url"], r["profile_image_path"])
           for r in changes.patch_profiles(profs, patches).collect()}
    assert got == {1: ("", "new", None), 2: ("b2", None, "p")}


def test_edit_after_delete_does_not_revive(spark):
    d = dt.date(2020, 1, 1)
    profs = spark.createDataFrame([(1, 10, None, None, None, T0, T0)], SCHEMAS["profiles"])
    entries = _quals(spark, [(100, 1, "degree", "A", None, None, d), (101, 1, "degree", "B", None, None, d)])
    cols = "seq bigint, actor_account_id bigint, op string, entry_id bigint, profile_id bigint, section string, " \
           "title string, issuer string, url string, completion_date date"
    ch = spark.createDataFrame([
        (1, 10, "delete", 100, None, None, None, None, None, None),
        (2, 10, "edit", 100, None, "degree", "A2", None, None, d),
        (3, 11, "edit", 101, None, "degree", "hacked", None, None, d),
        (4, 10, "edit", 101, None, "degree", "B2", None, None, None),
        (5, 10, "add", None, 1, "licence", "L", None, None, None),
        (6, 11, "add", None, 1, "licence", "X", None, None, None),
    ], cols)
    report, table = changes.apply_section_changes(entries, profs, ch)
    outcomes = {r["seq"]: r["outcome"] for r in report.collect()}
    assert outcomes == {1: "deleted", 2: "already_deleted", 3: "forbidden", 4: "replaced", 5: "added", 6: "forbidden"}
    rows = {r["title"]: r for r in table.collect()}
    assert set(rows) == {"B2", "L"} and rows["B2"]["completion_date"] is None


@pytest.mark.parametrize(
    "raw,rows",
    [(None, 30), ("", 30), ("0", 30), ("x", 30), ("5", 5), ("500", 100), ("12abc", 12), (" 5", 30), ("-1", 0)],
)
def test_history_limit(spark, small_dir, raw, rows):
    t = load_tables(spark, small_dir)
    from laurel.operators import auction

    out = auction.featured_history(t.featured, t.accounts, raw)
    assert out.count() == rows
    dates = [r["featured_date"] for r in out.collect()]
    assert dates == sorted(dates, reverse=True)


def test_lookup_rows(spark, hand):
    from laurel.operators.lookups import existing_keys, lookup_rows

    accounts = hand[0]
    keys = spark.createDataFrame([(1,), (99,), (1,)], "account_id bigint")
    got = sorted((r["account_id"], r["found"], r["full_name"]) for r in lookup_rows(accounts, keys, ["account_id"]).collect())
    assert got == [(1, True, "u1"), (1, True, "u1"), (99, False, None)]
    assert existing_keys(accounts, keys, ["account_id"]).count() == 2
