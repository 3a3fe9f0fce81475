"""Bid commands: cycle creation, admission, the bid ledger and notifications.

Commands of one (account, day) are judged in (ts, command_id) order.  The
rules only need, for each command, whether a bid already exists and the
current stored amount, and both are prefix aggregates:

* a bid exists once the first admissible place has happened (or a stored bid
  exists), found as a minimum over the group;
* a raise that is not higher cannot move the running maximum, so the current
  amount is the running maximum of earlier admissible amounts.

The first is an aggregate joined back; the second runs in two levels
(windows within a minute, plus a carry over the day's minute summaries), so
even a flooded account-day is spread over many tasks, with no per-row state
machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurel.operators.auction import BASE_LIMIT, BONUS, month_of
from laurel.operators.validation import validate_bid_amounts
from laurel.session import cut_lineage

CLOSING_HOUR = 18


def command_days(commands: DataFrame) -> DataFrame:
    """Distinct UTC days that received commands."""
    return commands.select(F.to_date("ts").alias("cycle_date")).distinct()


def ensure_cycles(bid_cycles: DataFrame, dates: DataFrame, created_at: Column | None = None) -> DataFrame:
    """The whole cycle table plus an open cycle for each date lacking one.

    New ids continue after the largest existing id in date order.  The cycle
    table has one row per day, so the global window over it is bounded by the
    number of days.  Rerunning on the output adds nothing.
    """
    existing = bid_cycles.select("cycle_id", "cycle_date", "status", "created_at", F.lit(False).alias("is_new"))
    missing = (
        dates.select("cycle_date").distinct()
        .join(bid_cycles.select("cycle_date"), "cycle_date", "left_anti")
        .select(
            F.lit(None).cast("bigint").alias("cycle_id"),
            "cycle_date",
            F.lit("open").alias("status"),
            (created_at if created_at is not None else F.col("cycle_date").cast("timestamp")).alias("created_at"),
            F.lit(True).alias("is_new"),
        )
    )
    both = existing.unionByName(missing)
    everything = Window.partitionBy(F.lit(1))
    new_order = Window.partitionBy("is_new").orderBy("cycle_date")
    return both.withColumn(
        "cycle_id",
        F.when(
            F.col("is_new"),
            F.coalesce(F.max("cycle_id").over(everything), F.lit(0)) + F.row_number().over(new_order),
        ).otherwise(F.col("cycle_id")),
    )


def monthly_quota(featured: DataFrame, event_attendance: DataFrame, base: int = BASE_LIMIT, bonus: int = BONUS) -> DataFrame:
    """Per (account_id, month) with stored features: wins and that month's limit.

    Also lists (account, month) pairs with only an attended event (wins 0).
    """
    wins = featured.groupBy("account_id", month_of("featured_date").alias("month")).agg(
        F.count(F.lit(1)).alias("wins")
    )
    bonus_rows = (
        event_attendance.where(F.col("attended") == F.lit(True))
        .select("account_id", month_of("event_date").alias("month"))
        .distinct()
        .withColumn("_bonus", F.lit(True))
    )
    q = wins.join(bonus_rows, ["account_id", "month"], "full_outer")
    return q.select(
        "account_id",
        "month",
        F.coalesce(F.col("wins"), F.lit(0)).cast("bigint").alias("wins"),
        F.when(F.col("_bonus"), F.lit(base + bonus)).otherwise(F.lit(base)).cast("int").alias("monthly_limit"),
    )


def stored_bids_by_day(bids: DataFrame, cycles: DataFrame) -> DataFrame:
    """Per (account_id, cycle_date) with a stored bid: its current amount and its id."""
    stored = bids.join(F.broadcast(cycles.select("cycle_id", "cycle_date")), "cycle_id", "inner")
    return stored.groupBy("account_id", "cycle_date").agg(
        F.max("current_bid_amount").alias("_stored_amount"),
        F.max_by("bid_id", F.struct("current_bid_amount", "bid_id")).alias("stored_bid_id"),
    )


def admit_bid_commands(
    commands: DataFrame,
    bid_cycles: DataFrame,
    bids: DataFrame,
    featured: DataFrame,
    event_attendance: DataFrame,
    accounts: DataFrame,
    blocked: DataFrame | None = None,
) -> DataFrame:
    """Accept or reject each place and raise command, with its reason.

    ``blocked`` optionally lists (account_id, cycle_date) pairs whose quota is
    used up by wins outside the stored features (a replay's own wins); their
    places are refused as limit_reached.  Returns every command column plus
    cycle_date, accepted, reason, amount (stored two-decimal amount after an
    accepted command), stored_bid_id (the bid that the account already had that
    day) and the helper columns amount_exact and is_valid.
    """
    v = validate_bid_amounts(commands).withColumn("cycle_date", F.to_date("ts"))
    known = accounts.select("account_id").distinct().withColumn("_known", F.lit(True))
    cycles = bid_cycles.select("cycle_date", (F.col("status") == "closed").alias("_cycle_closed"))
    quota = monthly_quota(featured, event_attendance)
    rows = (
        v.join(known, "account_id", "left")
        .join(F.broadcast(cycles), "cycle_date", "left")
        .withColumn("month", month_of("cycle_date"))
        .join(quota, ["account_id", "month"], "left")
        .join(stored_bids_by_day(bids, bid_cycles), ["account_id", "cycle_date"], "left")
    )
    at_quota = F.coalesce(F.col("wins"), F.lit(0)) >= F.coalesce(F.col("monthly_limit"), F.lit(BASE_LIMIT))
    if blocked is not None:
        rows = rows.join(
            blocked.select("account_id", "cycle_date").distinct().withColumn("_blocked", F.lit(True)),
            ["account_id", "cycle_date"],
            "left",
        )
        at_quota = at_quota | F.coalesce(F.col("_blocked"), F.lit(False))
    known_c = F.coalesce(F.col("_known"), F.lit(False))
    closed = F.coalesce(F.col("_cycle_closed"), F.lit(False)) | (F.hour("ts") >= CLOSING_HOUR)
    has_stored = F.col("_stored_amount").isNotNull()
    order = F.struct(F.col("ts").alias("t"), F.col("command_id").alias("c"))
    rows = rows.withColumn("_order", order).withColumn("_closed", closed).withColumn(
        "_at_quota", at_quota
    ).withColumn("_known_c", known_c)
    # Commands with their lookups feed two branches (first places, and the
    # rows themselves); materialise them once instead of re-joining per branch.
    rows = cut_lineage(rows)

    place_ok = (
        (F.col("op") == "place") & F.col("_known_c") & F.col("is_valid") & ~F.col("_closed")
        & ~F.col("_at_quota") & ~has_stored
    )
    # The first admissible place of each (account, day): a partial aggregate
    # joined back, so a flooded account-day is reduced on the map side.
    firsts = rows.where(place_ok).groupBy("account_id", "cycle_date").agg(F.min("_order").alias("_first_place"))
    rows = rows.join(firsts, ["account_id", "cycle_date"], "left")
    has_bid = has_stored | (F.col("_first_place").isNotNull() & (F.col("_first_place") < F.col("_order")))
    is_first_place = F.col("_first_place").isNotNull() & (F.col("_first_place") == F.col("_order"))
    raise_ok = (F.col("op") == "raise") & F.col("_known_c") & ~F.col("_closed") & F.col("is_valid")
    eligible_amount = F.when(is_first_place | (raise_ok & has_bid), F.col("amount_value"))
    rows = cut_lineage(
        rows.withColumn("_has_bid", has_bid).withColumn("_eligible", eligible_amount).withColumn(
            "_minute", F.date_trunc("minute", "ts")
        )
    )
    # Running maximum of earlier admissible amounts in two levels: within the
    # minute, and carried from the day's earlier minutes (at most 1,440
    # summary rows per account-day).
    minute = ["account_id", "cycle_date", "_minute"]
    earlier_in_minute = Window.partitionBy(*minute).orderBy("ts", "command_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = rows.withColumn("_run_max", F.max("_eligible").over(earlier_in_minute))
    per_minute = rows.groupBy(*minute).agg(F.max("_eligible").alias("_minute_max"))
    earlier_minutes = Window.partitionBy("account_id", "cycle_date").orderBy("_minute").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = per_minute.withColumn("_carry", F.max("_minute_max").over(earlier_minutes)).select(*minute, "_carry")
    rows = rows.join(carried, minute, "left")
    current = F.greatest(F.col("_stored_amount"), F.col("_run_max"), F.col("_carry"))
    rows = rows.withColumn("_current", current)

    place_reason = (
        F.when(~F.col("is_valid"), F.lit("invalid_amount"))
        .when(F.col("_closed"), F.lit("closed"))
        .when(F.col("_at_quota"), F.lit("limit_reached"))
        .when(F.col("_has_bid"), F.lit("duplicate"))
        .otherwise(F.lit("placed"))
    )
    raise_reason = (
        F.when(F.col("_closed"), F.lit("closed"))
        .when(~F.col("_has_bid"), F.lit("no_bid"))
        .when(~F.col("is_valid"), F.lit("invalid_amount"))
        .when(F.col("amount_exact") <= F.col("_current").cast("decimal(38,18)"), F.lit("not_higher"))
        .otherwise(F.lit("raised"))
    )
    reason = (
        F.when(~F.col("_known_c"), F.lit("unknown_account"))
        .when(F.col("op") == "place", place_reason)
        .when(F.col("op") == "raise", raise_reason)
        .otherwise(F.lit("unknown_op"))
    )
    out = rows.withColumn("reason", reason).withColumn(
        "accepted", F.col("reason").isin("placed", "raised")
    ).withColumn("amount", F.when(F.col("accepted"), F.col("amount_value")))
    return out.drop(
        "_known", "_cycle_closed", "month", "wins", "monthly_limit", "_stored_amount", "_blocked",
        "_order", "_closed", "_at_quota", "_known_c", "_first_place", "_has_bid", "_eligible", "_current",
        "_minute", "_run_max", "_carry",
    )


def decision_columns(decisions: DataFrame) -> DataFrame:
    return decisions.select("command_id", "account_id", "cycle_date", "op", "accepted", "reason", "amount")


def new_bid_id(account_id: Column, cycle_date: Column) -> Column:
    """Stable id of the bid of (account, day): the same on every rerun."""
    return F.xxhash64(F.lit("bid"), account_id, cycle_date).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def bid_revisions(decisions: DataFrame) -> DataFrame:
    """One revision per accepted command; a place is revision 1, each raise the next.

    A raise of a stored bid keeps that bid's id.  The stored amount counts as its
    revision 1, since the bids table does not tell how often it was raised.
    """
    accepted = decisions.where(F.col("accepted"))
    w = Window.partitionBy("account_id", "cycle_date").orderBy("ts", "command_id")
    number = F.row_number().over(w) + F.col("stored_bid_id").isNotNull().cast("int")
    return accepted.select(
        "command_id",
        F.coalesce("stored_bid_id", new_bid_id(F.col("account_id"), F.col("cycle_date"))).alias("bid_id"),
        "account_id",
        "cycle_date",
        number.cast("int").alias("revision_number"),
        F.col("amount").alias("bid_amount"),
        F.col("ts").alias("created_at"),
    )


def bids_from_revisions(revisions: DataFrame, cycles: DataFrame) -> DataFrame:
    """The bids table rows of placed or raised bids: last revision's amount, status active."""
    per_bid = revisions.groupBy("bid_id", "account_id", "cycle_date").agg(
        F.max_by("bid_amount", "revision_number").alias("current_bid_amount"),
        F.min("created_at").alias("created_at"),
        F.max("created_at").alias("updated_at"),
    )
    return per_bid.join(F.broadcast(cycles.select("cycle_id", "cycle_date")), "cycle_date", "inner").select(
        "bid_id",
        "cycle_id",
        "account_id",
        F.col("current_bid_amount").cast("decimal(10,2)").alias("current_bid_amount"),
        F.lit("active").alias("bid_status"),
        F.lit(False).alias("is_winner"),
        "created_at",
        "updated_at",
        "cycle_date",
    )


def bids_after(bids: DataFrame, changed: DataFrame) -> DataFrame:
    """The whole bids table once bids were placed and raised; a raised bid keeps its creation time."""
    raised = changed.select("bid_id", F.struct("current_bid_amount", "updated_at").alias("_raised"))
    kept = bids.join(raised, "bid_id", "left").withColumns({
        "current_bid_amount": F.coalesce("_raised.current_bid_amount", "current_bid_amount"),
        "updated_at": F.coalesce("_raised.updated_at", "updated_at"),
    })
    placed = changed.join(bids.select("bid_id"), "bid_id", "left_anti")
    return kept.select(bids.columns).unionByName(placed.select(bids.columns))


NOTIFICATION = "email string, account_id bigint, status string, cycle_date date"


def command_notifications(decisions: DataFrame, accounts: DataFrame) -> DataFrame:
    """'Bid placed' / 'Bid updated' outbox rows of accepted commands."""
    status = F.when(F.col("op") == "place", F.lit("Bid placed")).otherwise(F.lit("Bid updated"))
    return (
        decisions.where(F.col("accepted"))
        .select("account_id", status.alias("status"), "cycle_date")
        .join(accounts.select("account_id", "email"), "account_id", "inner")
        .select("email", "account_id", "status", "cycle_date")
    )
