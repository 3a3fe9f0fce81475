"""Change application and referential integrity over table snapshots.

Parquet tables are immutable, so every change is "old snapshot + table of
changes -> new snapshot (+ report)": inserts are unions, deletes anti-joins,
updates left joins with ``when``.  Changes carry a ``seq`` that orders them.
"""

from __future__ import annotations

import secrets

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.functions.ids import stable_id
from laurel.functions.text import empty_to_null, is_email, normalised_email, ws_trim
from laurel.schemas import DEPENDENTS, MAX_LENGTHS, NOT_NULL, OUTLIVES_PARENT, PARENTS, UNIQUE_KEYS
from laurel.session import cut_lineage

# ---- cascade delete ----------------------------------------------------------

CASCADE_TABLES = [
    "accounts", "profiles", "qualifications", "employment", "event_attendance", "bids",
    "featured", "one_time_tokens", "api_tokens",
]


def cascade_delete_accounts(t, doomed: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete accounts (one column account_id) with every dependent row.

    Cascades: profiles -> qualifications, employment; event_attendance, bids,
    one_time_tokens of the account; featured rows naming the account or a
    deleted bid.  api_tokens keep their rows with account_id set to NULL.
    Returns (new tables, report of rows_deleted and rows_nulled per table).
    """
    gone = doomed.select("account_id").distinct().withColumn("_gone", F.lit(True))

    def mark_by_account(df: DataFrame) -> DataFrame:
        return df.join(gone, "account_id", "left").withColumn("_del", F.coalesce(F.col("_gone"), F.lit(False))).drop("_gone")

    accounts = mark_by_account(t.accounts)
    profiles = mark_by_account(t.profiles)
    gone_profiles = profiles.where("_del").select("profile_id").distinct().withColumn("_gp", F.lit(True))

    def mark_by_profile(df: DataFrame) -> DataFrame:
        return df.join(gone_profiles, "profile_id", "left").withColumn(
            "_del", F.coalesce(F.col("_gp"), F.lit(False))
        ).drop("_gp")

    qualifications = mark_by_profile(t.qualifications)
    employment = mark_by_profile(t.employment)
    attendance = mark_by_account(t.event_attendance)
    bids = mark_by_account(t.bids)
    gone_bids = bids.where("_del").select("bid_id").distinct().withColumn("_gb", F.lit(True))
    featured = (
        t.featured.join(gone, "account_id", "left")
        .join(gone_bids, "bid_id", "left")
        .withColumn("_del", F.coalesce(F.col("_gone"), F.lit(False)) | F.coalesce(F.col("_gb"), F.lit(False)))
        .drop("_gone", "_gb")
    )
    one_time = mark_by_account(t.one_time_tokens)
    api = t.api_tokens.join(gone, "account_id", "left").withColumn("_null", F.coalesce(F.col("_gone"), F.lit(False))).drop(
        "_gone"
    )
    marked = {
        "accounts": accounts, "profiles": profiles, "qualifications": qualifications,
        "employment": employment, "event_attendance": attendance, "bids": bids,
        "featured": featured, "one_time_tokens": one_time,
    }
    new_tables = {name: df.where(~F.col("_del")).drop("_del") for name, df in marked.items()}
    new_tables["api_tokens"] = api.withColumn(
        "account_id", F.when(F.col("_null"), F.lit(None).cast("bigint")).otherwise(F.col("account_id"))
    ).drop("_null")
    reports = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.sum(F.col("_del").cast("long")).alias("rows_deleted"),
            F.lit(0).cast("bigint").alias("rows_nulled"),
        )
        for name, df in marked.items()
    ]
    reports.append(
        api.agg(
            F.lit("api_tokens").alias("table_name"),
            F.lit(0).cast("bigint").alias("rows_deleted"),
            F.sum(F.col("_null").cast("long")).alias("rows_nulled"),
        )
    )
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    report = report.select(
        "table_name",
        F.coalesce(F.col("rows_deleted"), F.lit(0)).cast("bigint").alias("rows_deleted"),
        F.coalesce(F.col("rows_nulled"), F.lit(0)).cast("bigint").alias("rows_nulled"),
    )
    return new_tables, report


# ---- constraint violations -----------------------------------------------------

CHECKED_TABLES = [
    "accounts", "profiles", "qualifications", "employment", "event_attendance",
    "bid_cycles", "bids", "featured", "api_tokens", "one_time_tokens",
]


def cascade_delete(tables: dict[str, DataFrame], doomed: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete rows of any tables together with everything that depends on them.

    ``doomed`` names, per table, rows by its key.  The declared links are walked
    from parents to children; each table is joined with the deleted keys of its
    parents only.  Returns (new tables, report per table: expired rows, dependent
    rows deleted besides, rows that only lost their link, rows kept).
    """
    gone: dict[str, DataFrame] = {}
    new, reports = {}, []
    for name, (key, parents) in DEPENDENTS.items():
        rows = tables[name].withColumn("_expired", F.lit(False))
        if name in doomed:
            named = doomed[name].select(key).distinct().withColumn("_named", F.lit(True))
            rows = rows.join(named, key, "left").withColumn("_expired", F.col("_named").isNotNull()).drop("_named")
        orphan = F.lit(False)
        for column, parent in parents.items():
            lost = gone[parent].select(F.col(DEPENDENTS[parent][0]).alias(column), F.lit(True).alias(f"_lost_{column}"))
            rows = rows.join(lost, column, "left")
            orphan = orphan | F.col(f"_lost_{column}").isNotNull()
        rows = rows.withColumn("_orphan", orphan & ~F.col("_expired"))
        deleted = F.col("_expired") if name in OUTLIVES_PARENT else F.col("_expired") | F.col("_orphan")
        if any(name in links.values() for _, links in DEPENDENTS.values()):
            gone[name] = cut_lineage(rows.where(deleted).select(key).distinct())  # children join these keys, and so do their own
        unlinked = F.col("_orphan") if name in OUTLIVES_PARENT else F.lit(False)
        value = lambda c: F.when(~unlinked, F.col(c)).alias(c) if c in parents and name in OUTLIVES_PARENT else F.col(c)
        new[name] = rows.where(~deleted).select(*map(value, tables[name].columns))
        reports.append(rows.agg(
            F.count_if("_expired").alias("expired"), F.count_if(deleted & ~F.col("_expired")).alias("dependent"),
            F.count_if(unlinked).alias("nulled"), F.count_if(~deleted).alias("kept"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return new, reduce(DataFrame.unionByName, reports)


def _shared_value_rows(df: DataFrame, table: str, rule: str, key: Column) -> DataFrame:
    """Rows whose key value (non-NULL) occurs more than once."""
    first = df.columns[0]
    keyed = df.select(F.col(first).cast("bigint").alias("row_id"), key.alias("_k")).where(F.col("_k").isNotNull())
    repeated = keyed.groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_k")
    return keyed.join(repeated, "_k", "left_semi").select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "row_id"
    )


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every (table_name, rule, row_id) broken among the declared schema rules.

    Rules: primary_key (first column NULL or repeated), unique (declared
    unique keys, email ignoring case), reference (non-NULL parent ids naming
    no row), not_null and length.  Identical violations collapse.  Each rule
    is a filter, a grouped count or an anti-join; none pairs rows.
    """
    parts: list[DataFrame] = []
    for table in CHECKED_TABLES:
        df = tables[table]
        first = df.columns[0]
        # Row-local rules in one pass: an array of broken rule names, exploded.
        local = [F.when(F.col(first).isNull(), F.lit("primary_key"))]
        local += [F.when(F.col(c).isNull(), F.lit("not_null")) for c in NOT_NULL.get(table, [])]
        local += [
            F.when(F.length(c) > limit, F.lit("length")) for c, limit in MAX_LENGTHS.get(table, {}).items()
        ]
        parts.append(
            df.select(
                F.lit(table).alias("table_name"),
                F.explode(F.array_distinct(F.array_compact(F.array(*local)))).alias("rule"),
                F.col(first).cast("bigint").alias("row_id"),
            )
        )
        parts.append(_shared_value_rows(df, table, "primary_key", F.col(first)))
    # References: all child columns naming the same parent are checked with
    # one anti-join against that parent's ids.
    for col, (parent, parent_key) in PARENTS.items():
        refs = []
        for table in CHECKED_TABLES:
            df = tables[table]
            first = df.columns[0]
            if col in df.columns and col != first:
                refs.append(
                    df.where(F.col(col).isNotNull()).select(
                        F.lit(table).alias("table_name"), F.col(first).cast("bigint").alias("row_id"),
                        F.col(col).alias("_ref"),
                    )
                )
        if not refs:
            continue
        children = refs[0]
        for r in refs[1:]:
            children = children.unionByName(r)
        parent_ids = tables[parent].select(F.col(parent_key).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
        parts.append(
            children.join(parent_ids, "_ref", "left_anti").select(
                "table_name", F.lit("reference").alias("rule"), "row_id"
            )
        )
    for table, col, ignore_case in UNIQUE_KEYS:
        key = F.lower(F.col(col)) if ignore_case else F.col(col)
        parts.append(_shared_value_rows(tables[table], table, "unique", key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


# ---- account changes -------------------------------------------------------------

def apply_account_changes(accounts: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply verify / set_hash / deactivate changes (account_id, ts, seq, op, password_hash).

    Per account with changes: verified if any verify, inactive if any
    deactivate, the latest set_hash by (ts, seq) as password hash, updated_at
    the latest change time.  Changes for unknown accounts are dropped.
    Returns (changed rows, new account table).
    """
    per = changes.groupBy("account_id").agg(
        F.bool_or(F.col("op") == "verify").alias("_verify"),
        F.bool_or(F.col("op") == "deactivate").alias("_deactivate"),
        F.max_by(
            F.col("password_hash"),
            F.when(F.col("op") == "set_hash", F.struct(F.col("ts"), F.col("seq"))),
        ).alias("_hash"),
        F.max(F.when(F.col("op") == "set_hash", F.lit(1))).alias("_has_hash"),
        F.max("ts").alias("_changed_at"),
    )
    joined = accounts.join(per, "account_id", "left")
    changed = F.col("_changed_at").isNotNull()
    new = joined.select(
        *[
            F.when(changed & F.col("_verify"), F.lit(True)).otherwise(F.col("is_verified")).alias("is_verified")
            if c == "is_verified"
            else F.when(changed & F.col("_deactivate"), F.lit(False)).otherwise(F.col("is_active")).alias("is_active")
            if c == "is_active"
            else F.when(changed & F.col("_has_hash").isNotNull(), F.col("_hash")).otherwise(F.col("password_hash")).alias(
                "password_hash"
            )
            if c == "password_hash"
            else F.when(changed, F.col("_changed_at")).otherwise(F.col("updated_at")).alias("updated_at")
            if c == "updated_at"
            else F.col(c)
            for c in accounts.columns
        ],
        changed.alias("_changed"),
    )
    rows = new.where("_changed").select("account_id", "is_verified", "is_active", "password_hash", "updated_at")
    return rows, new.drop("_changed")


# ---- ownership and profile sections -----------------------------------------------

def entry_owners(qualifications: DataFrame, employment: DataFrame, profiles: DataFrame) -> DataFrame:
    """(target_table, target_id, owner_account_id) of every profile section entry."""
    owners = profiles.select("profile_id", F.col("account_id").alias("owner_account_id"))
    q = qualifications.select(F.lit("qualifications").alias("target_table"), F.col("entry_id").alias("target_id"), "profile_id")
    e = employment.select(F.lit("employment").alias("target_table"), F.col("entry_id").alias("target_id"), "profile_id")
    return q.unionByName(e).join(owners, "profile_id", "left").drop("profile_id")


def check_ownership(changes: DataFrame, owners: DataFrame) -> DataFrame:
    """Allow a change (target_table, target_id, actor_account_id) only on an own, existing entry.

    Missing and foreign targets are both refused; identical changes collapse.
    """
    distinct = changes.select("target_table", "target_id", "actor_account_id").distinct()
    joined = distinct.join(owners, ["target_table", "target_id"], "left")
    return joined.select(
        "target_table",
        "target_id",
        "actor_account_id",
        F.coalesce(F.col("owner_account_id") == F.col("actor_account_id"), F.lit(False)).alias("allowed"),
    )


SECTION_FIELDS = ["section", "title", "issuer", "url", "completion_date"]


def apply_section_changes(
    entries: DataFrame, profiles: DataFrame, changes: DataFrame, fields: list[str] = SECTION_FIELDS
) -> tuple[DataFrame, DataFrame]:
    """Apply add / edit (whole-row replace) / delete changes to a section table.

    ``changes``: seq, actor_account_id, op, entry_id (edit, delete),
    profile_id (add) and the section's fields.  Edits and deletes need an
    existing entry owned by the actor; adds need the actor's own profile.
    Per entry only changes before its first delete count, so an edit after a
    delete never revives the row; the last counting edit replaces the row,
    and an edit leaves out nothing: omitted optional fields become NULL.
    Returns (report: seq, op, entry_id, outcome; new section table).
    """
    owners = entries.select("entry_id", "profile_id").join(
        profiles.select("profile_id", F.col("account_id").alias("_owner")), "profile_id", "left"
    ).select("entry_id", "_owner")
    own_profiles = profiles.select("profile_id", F.col("account_id").alias("_profile_owner"))
    c = changes.join(owners, "entry_id", "left").join(own_profiles, "profile_id", "left")
    allowed = (
        F.when(F.col("op") == "add", F.coalesce(F.col("_profile_owner") == F.col("actor_account_id"), F.lit(False)))
        .otherwise(F.coalesce(F.col("_owner") == F.col("actor_account_id"), F.lit(False)))
    )
    c = c.withColumn("_allowed", allowed)
    first_delete = (
        c.where(F.col("_allowed") & (F.col("op") == "delete"))
        .groupBy("entry_id")
        .agg(F.min("seq").alias("_first_delete"))
    )
    c = c.join(first_delete, "entry_id", "left")
    counted = F.col("_allowed") & (F.col("_first_delete").isNull() | (F.col("seq") <= F.col("_first_delete")))
    outcome = (
        F.when(~F.col("_allowed"), F.lit("forbidden"))
        .when(~counted, F.lit("already_deleted"))
        .when(F.col("op") == "add", F.lit("added"))
        .when(F.col("op") == "edit", F.lit("replaced"))
        .otherwise(F.lit("deleted"))
    )
    c = c.withColumn("outcome", outcome)
    report = c.select(
        "seq", "op",
        F.when(F.col("op") == "add", stable_id("entry", "profile_id", "seq")).otherwise(F.col("entry_id")).alias("entry_id"),
        "outcome",
    )
    edits = (
        c.where(F.col("outcome") == "replaced")
        .groupBy("entry_id")
        .agg(F.max_by(F.struct(*fields), F.col("seq")).alias("_row"))
    )
    deleted = c.where(F.col("outcome") == "deleted").select("entry_id").distinct()
    kept = entries.join(deleted, "entry_id", "left_anti").join(edits, "entry_id", "left")
    kept = kept.select(
        "entry_id", "profile_id",
        *[F.when(F.col("_row").isNotNull(), F.col(f"_row.{f}")).otherwise(F.col(f)).alias(f) for f in fields],
    )
    added = c.where(F.col("outcome") == "added").select(
        stable_id("entry", "profile_id", "seq").alias("entry_id"), "profile_id", *fields
    )
    return report, kept.unionByName(added.select(*kept.columns))


# ---- profiles -------------------------------------------------------------------------

PROFILE_FIELDS = ["biography", "linkedin_url", "profile_image_path"]


def create_profiles(profiles: DataFrame, submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Create at most one profile per account from (account_id, seq, fields) submissions.

    Accounts that already have a profile are refused; the first submission of
    an account wins.  Fields are trimmed and empty strings stored as NULL.
    Returns (created rows, new profile table).
    """
    fresh = submissions.join(profiles.select("account_id"), "account_id", "left_anti")
    first = fresh.groupBy("account_id").agg(F.min_by(F.struct(*PROFILE_FIELDS, "ts"), F.col("seq")).alias("_s"))
    created = first.select(
        "account_id",
        stable_id("profile", "account_id").alias("profile_id"),
        *[empty_to_null(ws_trim(F.col(f"_s.{f}"))).alias(f) for f in PROFILE_FIELDS],
        F.col("_s.ts").alias("created_at"),
    ).withColumn("updated_at", F.col("created_at"))
    return created.drop("created_at", "updated_at"), profiles.unionByName(created.select(*profiles.columns))


def patch_profiles(profiles: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply partial updates (profile_id, seq, supplied array, field values).

    Only supplied fields change, the latest patch (by seq) winning per field;
    an empty string is stored as empty; a patch that supplies nothing changes
    nothing.  Returns the new profile table.
    """
    per = patches.groupBy("profile_id").agg(
        *[
            F.max_by(
                F.struct(F.col(f).alias("v")),
                F.when(F.array_contains(F.col("supplied"), f), F.col("seq")),
            ).alias(f"_p_{f}")
            for f in PROFILE_FIELDS
        ]
    )
    joined = profiles.join(per, "profile_id", "left")
    return joined.select(
        *[
            F.when(F.col(f"_p_{c}").isNotNull(), F.col(f"_p_{c}.v")).otherwise(F.col(c)).alias(c)
            if c in PROFILE_FIELDS
            else F.col(c)
            for c in profiles.columns
        ]
    )


# ---- accounts and tokens -------------------------------------------------------------------

VERIFICATION_HOURS = 24
RESET_HOURS = 1


def register_accounts(accounts: DataFrame, submissions: DataFrame, domain: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Register sign-ups (request_id, ts, form_email, full_name, password_hash, verification_hash).

    Outcome, first that applies: invalid (not one address, or not on the
    domain; subdomains fail), email_taken (an account has it, case ignored),
    duplicate_in_batch (an earlier submission registered it), registered.
    Returns (outcomes, new account rows, 24-hour verification tokens).
    """
    email = normalised_email("form_email")
    subs = submissions.withColumn("email", email)
    valid = F.coalesce(is_email(F.col("email")) & F.col("email").endswith("@" + domain), F.lit(False))
    taken = accounts.select(F.lower("email").alias("email")).distinct().withColumn("_taken", F.lit(True))
    subs = subs.withColumn("_valid", valid).join(taken, "email", "left")
    candidate = F.col("_valid") & F.col("_taken").isNull()
    order = F.struct(F.col("ts"), F.col("request_id"))
    firsts = subs.where(candidate).groupBy("email").agg(F.min(order).alias("_first"))
    subs = subs.join(firsts, "email", "left")
    outcome = (
        F.when(~F.col("_valid"), F.lit("invalid"))
        .when(F.col("_taken").isNotNull(), F.lit("email_taken"))
        .when(order != F.col("_first"), F.lit("duplicate_in_batch"))
        .otherwise(F.lit("registered"))
    )
    subs = subs.withColumn("outcome", outcome)
    outcomes = subs.select("request_id", "email", "outcome")
    reg = subs.where(F.col("outcome") == "registered")
    new_accounts = reg.select(
        stable_id("account", "email").alias("account_id"),
        "full_name",
        "email",
        "password_hash",
        F.lit(False).alias("is_verified"),
        F.lit(True).alias("is_active"),
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
    )
    tokens = reg.select(
        stable_id("one_time_token", "request_id").alias("token_id"),
        F.lit("verification").alias("kind"),
        stable_id("account", "email").alias("account_id"),
        F.col("verification_hash").alias("token_hash"),
        (F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(VERIFICATION_HOURS))).alias("expires_at"),
        F.lit(None).cast("timestamp").alias("used_at"),
        F.col("ts").alias("created_at"),
    )
    return outcomes, new_accounts, tokens


def new_verification_links(accounts: DataFrame, one_time_tokens: DataFrame, as_of: str) -> DataFrame:
    """A new secret for every active, unverified account without a working verification link.

    Columns: account_id, email, secret, token_hash, created_at, expires_at.  The
    secrets are random, so store the rows (cut_lineage) before using them twice.
    """
    from laurel.operators.tokens import valid_one_time_tokens

    @F.arrow_udf("string")
    def secret(accounts: pa.Array) -> pa.Array:
        return pa.array([secrets.token_hex(32) for _ in accounts], pa.string())

    working = valid_one_time_tokens(one_time_tokens, as_of).where(F.col("kind") == "verification")
    waiting = accounts.where(~F.col("is_verified") & F.col("is_active")).join(working, "account_id", "left_anti")
    now = F.lit(as_of).cast("timestamp")
    return waiting.select("account_id", "email", secret.asNondeterministic()("account_id").alias("secret")).select(
        "account_id",
        "email",
        "secret",
        F.sha2("secret", 256).alias("token_hash"),
        now.alias("created_at"),
        (now + F.make_dt_interval(F.lit(0), F.lit(VERIFICATION_HOURS))).alias("expires_at"),
    )


def verification_token_rows(links: DataFrame) -> DataFrame:
    """Token table rows for new verification links; the secret itself is not stored."""
    return links.select(
        stable_id("one_time_token", "token_hash").alias("token_id"),
        F.lit("verification").alias("kind"),
        "account_id",
        "token_hash",
        "expires_at",
        F.lit(None).cast("timestamp").alias("used_at"),
        "created_at",
    )


def issue_reset_tokens(
    submissions: DataFrame, accounts: DataFrame, one_time_tokens: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Reset tokens for forgot-password submissions (request_id, ts, form_email, token_hash).

    The email is trimmed, lower-cased and matched ignoring case; unknown or
    missing emails issue nothing.  Tokens expire after one hour.  Each issue
    stamps used_at on the account's earlier unused reset tokens, stored or
    issued here.  Returns (issued rows, new one-time token table).
    """
    from laurel.operators.access import accounts_by_email
    from laurel.operators.tokens import supersede_reset_tokens

    subs = submissions.withColumn("_email_key", normalised_email("form_email"))
    matched = subs.join(accounts_by_email(accounts), "_email_key", "inner")
    issued = matched.select(
        "request_id",
        F.col("_account_id").alias("account_id"),
        F.lit("reset").alias("kind"),
        "token_hash",
        F.col("ts").alias("created_at"),
        (F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(RESET_HOURS))).alias("expires_at"),
    )
    new_rows = issued.select(
        stable_id("one_time_token", "request_id").alias("token_id"),
        "kind", "account_id", "token_hash", "expires_at",
        F.lit(None).cast("timestamp").alias("used_at"),
        "created_at",
    )
    union = one_time_tokens.unionByName(new_rows)
    resets = supersede_reset_tokens(union).drop("superseded")
    table = union.where(F.col("kind") != "reset").unionByName(resets.select(*union.columns))
    return issued, table


def new_api_token_rows(requested: DataFrame) -> DataFrame:
    """Token table rows (with ids) for the output of tokens.record_api_tokens."""
    return requested.select(
        stable_id("api_token", "token_hash").alias("token_id"),
        "account_id", "token_hash", "token_name", "permissions", "is_active", "expires_at", "created_at",
    )
