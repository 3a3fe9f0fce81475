"""Token lifecycle: validity, listing, supersession, cleanup and revocation.

Validity means expiry strictly after the clock; cleanup means expiry strictly
before it, so a token expiring exactly at ``as_of`` is neither valid nor
removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laurel.functions.text import split_scopes, ws_trim


def _ts(as_of: str):
    return F.lit(as_of).cast("timestamp")


def valid_one_time_tokens(one_time_tokens: DataFrame, as_of: str) -> DataFrame:
    """Unused one-time tokens expiring strictly after ``as_of`` (both kinds)."""
    return one_time_tokens.where(
        F.col("used_at").isNull() & (F.col("expires_at") > _ts(as_of))
    ).select("token_id", "kind", "account_id", "expires_at")


def valid_api_tokens(api_tokens: DataFrame, as_of: str) -> DataFrame:
    """Active API tokens that never expire or expire strictly after ``as_of``."""
    return api_tokens.where(
        (F.col("is_active") == F.lit(True))
        & (F.col("expires_at").isNull() | (F.col("expires_at") > _ts(as_of)))
    ).select("token_id", "account_id", "permissions", "expires_at")


def token_listing(api_tokens: DataFrame) -> DataFrame:
    """API keys as the management page lists them; the hash never leaves."""
    return api_tokens.select(
        "token_id",
        "account_id",
        "token_name",
        split_scopes("permissions").alias("scopes"),
        F.when(F.col("is_active") == F.lit(True), F.lit("Active")).otherwise(F.lit("Revoked")).alias("status"),
        "expires_at",
        "created_at",
    )


def purge_expired_tokens(one_time_tokens: DataFrame, as_of: str) -> DataFrame:
    """The one-time tokens that remain after deleting those expired before ``as_of``."""
    return one_time_tokens.where(F.col("expires_at") >= _ts(as_of))


def expire_api_tokens(api_tokens: DataFrame, as_of: str) -> DataFrame:
    """API tokens with is_active cleared where expiry passed before ``as_of``.

    All columns are kept; ``changed`` marks rows switched from active to inactive.
    """
    expired = F.coalesce(F.col("expires_at") < _ts(as_of), F.lit(False))
    return api_tokens.withColumn(
        "changed", expired & F.coalesce(F.col("is_active"), F.lit(False))
    ).withColumn("is_active", F.when(expired, F.lit(False)).otherwise(F.col("is_active")))


def token_cleanup_actions(one_time_tokens: DataFrame, api_tokens: DataFrame, as_of: str) -> DataFrame:
    """The hourly cleanup's decision for every token of both tables."""
    one_time = one_time_tokens.select(
        F.lit("one_time_tokens").alias("token_table"),
        "token_id",
        F.when(F.col("expires_at") < _ts(as_of), F.lit("deleted")).otherwise(F.lit("kept")).alias("action"),
    )
    api = expire_api_tokens(api_tokens, as_of).select(
        F.lit("api_tokens").alias("token_table"),
        "token_id",
        F.when(F.col("changed"), F.lit("deactivated")).otherwise(F.lit("kept")).alias("action"),
    )
    return one_time.unionByName(api)


def supersede_reset_tokens(one_time_tokens: DataFrame) -> DataFrame:
    """Reset tokens after a newer reset token of the same account cancels older unused ones.

    All columns of the reset rows are kept; ``used_at`` is filled with the
    next token's created_at where it was NULL and ``superseded`` marks those.
    Verification tokens are not part of the output.
    """
    resets = one_time_tokens.where(F.col("kind") == "reset").withColumn("_day", F.to_date("created_at"))
    # The next token in two levels: within the account's day, and otherwise
    # the first token of the account's next day with tokens, so a flooded
    # account is spread over its days.
    in_day = Window.partitionBy("account_id", "_day").orderBy("created_at", "token_id")
    with_next = resets.withColumn("_next_in_day", F.lead("created_at").over(in_day))
    firsts = with_next.groupBy("account_id", "_day").agg(
        F.min(F.struct("created_at", "token_id")).alias("_first")
    )
    next_day = Window.partitionBy("account_id").orderBy("_day")
    carried = firsts.withColumn("_next_day_first", F.lead("_first").over(next_day)["created_at"]).select(
        "account_id", "_day", "_next_day_first"
    )
    with_next = with_next.join(carried, ["account_id", "_day"], "left").withColumn(
        "_next", F.coalesce(F.col("_next_in_day"), F.col("_next_day_first"))
    )
    superseded = F.col("used_at").isNull() & F.col("_next").isNotNull()
    return (
        with_next.withColumn("superseded", superseded)
        .withColumn("used_at", F.when(superseded, F.col("_next")).otherwise(F.col("used_at")))
        .drop("_next", "_next_in_day", "_next_day_first", "_day")
        .select(*one_time_tokens.columns, "superseded")
    )


def revoke_api_tokens(api_tokens: DataFrame, revocations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply revocation requests (token_id, actor_account_id); only owners may revoke.

    Returns (outcomes, new token table).  Outcomes hold one row per request
    with 'revoked' or 'forbidden' (missing token, NULL owner or another
    account).  Revoked tokens keep their row with is_active false.
    """
    owners = api_tokens.select("token_id", F.col("account_id").alias("_owner"))
    outcomes = revocations.join(owners, "token_id", "left").select(
        "token_id",
        "actor_account_id",
        F.when(
            F.col("_owner").isNotNull() & (F.col("_owner") == F.col("actor_account_id")),
            F.lit("revoked"),
        ).otherwise(F.lit("forbidden")).alias("outcome"),
    )
    revoked = outcomes.where(F.col("outcome") == "revoked").select("token_id").distinct().withColumn(
        "_revoked", F.lit(True)
    )
    table = (
        api_tokens.join(revoked, "token_id", "left")
        .withColumn("is_active", F.when(F.col("_revoked"), F.lit(False)).otherwise(F.col("is_active")))
        .drop("_revoked")
    )
    return outcomes, table


DEFAULT_SCOPE = "read:alumni_of_day"


def record_api_tokens(requests: DataFrame) -> DataFrame:
    """New API token rows from key requests.

    ``requests`` has account_id, token_name, raw_token, scopes (array of
    strings, may be empty or NULL), expires_at and requested_at.  The name is trimmed and an
    empty name is rejected (no row); the secret is stored only as its SHA-256
    hex; scopes are joined with ',' or default to read:alumni_of_day.
    """
    name = ws_trim("token_name")
    scopes = F.when(
        F.coalesce(F.size("scopes"), F.lit(0)) > 0, F.array_join("scopes", ",")
    ).otherwise(F.lit(DEFAULT_SCOPE))
    return requests.where(name != F.lit("")).select(
        "account_id",
        name.alias("token_name"),
        F.sha2(F.col("raw_token"), 256).alias("token_hash"),
        scopes.alias("permissions"),
        F.lit(True).alias("is_active"),
        "expires_at",
        F.col("requested_at").alias("created_at"),
    )
