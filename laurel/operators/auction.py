"""Read-side auction analytics: trends, leading bids, quotas and dashboards.

The cycle table has one row per calendar day, so it is bounded by the number
of days covered (a few hundred rows per year) whatever the data volume; it is
the only table these jobs broadcast.  Per-cycle maxima are computed with
partial aggregation and broadcast back, which keeps a hot cycle (many bids on
one day) spread over all tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_LIMIT = 3
BONUS = 1


def month_of(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def bidding_trends(bid_cycles: DataFrame, bids: DataFrame, as_of: str, days: int = 60) -> DataFrame:
    """Per cycle dated on or after (as_of's date - days): bid count, mean and maximum.

    Cycles without bids give 0, 0, 0; dates without a cycle give no row; future
    cycles are included.  The mean is rounded half up to six decimals.
    """
    today = F.to_date(F.lit(as_of).cast("timestamp"))
    recent = bid_cycles.where(F.col("cycle_date") >= F.date_sub(today, days)).select(
        "cycle_id", "cycle_date"
    )
    per_cycle = (
        bids.join(F.broadcast(recent.select("cycle_id")), "cycle_id", "left_semi")
        .groupBy("cycle_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("current_bid_amount").alias("total"),
            F.max("current_bid_amount").alias("top"),
        )
    )
    out = recent.join(per_cycle, "cycle_id", "left")
    return out.select(
        "cycle_date",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_bids"),
        F.coalesce(F.round(F.col("total") / F.col("n"), 6), F.lit(0)).cast("decimal(16,6)").alias("avg_bid"),
        F.coalesce(F.col("top"), F.lit(0)).cast("decimal(10,2)").alias("highest_bid"),
    )


def cycle_maxima(bids: DataFrame) -> DataFrame:
    """Largest current amount per cycle (one row per cycle, bounded by days)."""
    return bids.groupBy("cycle_id").agg(F.max("current_bid_amount").alias("_cycle_max"))


def blind_bid_status(bids: DataFrame) -> DataFrame:
    """Each bid with is_winning (amount equals its cycle's maximum), maximum hidden."""
    maxima = cycle_maxima(bids)
    return bids.join(F.broadcast(maxima), "cycle_id", "inner").select(
        "bid_id",
        "cycle_id",
        "account_id",
        "current_bid_amount",
        (F.col("current_bid_amount") == F.col("_cycle_max")).alias("is_winning"),
    )


def highest_bids(bids: DataFrame) -> DataFrame:
    """The leading bid per cycle: largest amount, then earliest created_at, then smallest id.

    A single aggregation with ``min_by`` over that ordering key, so each task
    pre-reduces its share of a busy cycle before the shuffle.
    """
    order_key = F.struct(
        (-F.col("current_bid_amount")).alias("a"), F.col("created_at").alias("c"), F.col("bid_id").alias("i")
    )
    best = F.min_by(
        F.struct("bid_id", "account_id", "current_bid_amount", "created_at"), order_key
    )
    return bids.groupBy("cycle_id").agg(best.alias("b")).select(
        "cycle_id", "b.bid_id", "b.account_id", "b.current_bid_amount", "b.created_at"
    )


def cycle_bids(bids: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every bid of an existing account with the bidder's name and email."""
    return bids.join(accounts.select("account_id", "full_name", "email"), "account_id", "inner").select(
        "bid_id", "cycle_id", "account_id", "full_name", "email", "current_bid_amount",
        "bid_status", "created_at",
    )


def bid_history(bids: DataFrame, bid_cycles: DataFrame) -> DataFrame:
    """Every bid whose cycle exists, with the cycle's date and status."""
    cycles = bid_cycles.select("cycle_id", "cycle_date", F.col("status").alias("cycle_status"))
    return bids.join(F.broadcast(cycles), "cycle_id", "inner").select(
        "bid_id", "account_id", "cycle_id", "cycle_date", "cycle_status", "current_bid_amount",
        "bid_status", "is_winner", "created_at", "updated_at",
    )


def monthly_attendance(event_attendance: DataFrame) -> DataFrame:
    """Distinct (account_id, month) with at least one attended event that month."""
    return (
        event_attendance.where(F.col("attended") == F.lit(True))
        .select("account_id", month_of("event_date").alias("month"))
        .distinct()
    )


def monthly_wins(featured: DataFrame) -> DataFrame:
    """Features per account and calendar month of the feature date."""
    return featured.groupBy("account_id", month_of("featured_date").alias("month")).agg(
        F.count(F.lit(1)).alias("win_count")
    )


def quota_for_month(
    accounts: DataFrame,
    featured: DataFrame,
    event_attendance: DataFrame,
    month: Column,
    base: int = BASE_LIMIT,
    bonus: int = BONUS,
) -> DataFrame:
    """Per account: features in ``month``, the month's limit and whether it may bid."""
    wins = (
        featured.where(month_of("featured_date") == month)
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("wins"))
    )
    attended = (
        event_attendance.where((F.col("attended") == F.lit(True)) & (month_of("event_date") == month))
        .select("account_id")
        .distinct()
        .withColumn("_bonus", F.lit(True))
    )
    out = accounts.select("account_id").join(wins, "account_id", "left").join(attended, "account_id", "left")
    limit = F.when(F.col("_bonus"), F.lit(base + bonus)).otherwise(F.lit(base)).cast("int")
    wins_col = F.coalesce(F.col("wins"), F.lit(0)).cast("bigint")
    return out.select(
        "account_id",
        wins_col.alias("wins"),
        limit.alias("monthly_limit"),
        (wins_col < limit).alias("can_bid"),
    )


def bid_eligibility(
    accounts: DataFrame, featured: DataFrame, event_attendance: DataFrame, month: str,
    base: int = BASE_LIMIT, bonus: int = BONUS,
) -> DataFrame:
    """Each account's limit for a month (3, or 4 after attending an event) and can_bid."""
    m = F.trunc(F.lit(month).cast("date"), "month")
    return quota_for_month(accounts, featured, event_attendance, m, base, bonus)


def bidder_summary(
    accounts: DataFrame,
    bids: DataFrame,
    bid_cycles: DataFrame,
    featured: DataFrame,
    event_attendance: DataFrame,
    day: str,
) -> DataFrame:
    """Per account the bidding dashboard of one day.

    The day's bid is the earliest-created (then smallest id) bid on the
    day's cycle; is_winning compares it with the cycle maximum; the quota is
    that of the day's month; bid_count counts all the account's bids.
    """
    d = F.lit(day).cast("date")
    cycle = bid_cycles.where(F.col("cycle_date") == d).select("cycle_id")
    today = bids.join(F.broadcast(cycle), "cycle_id", "left_semi")
    first = today.groupBy("account_id").agg(
        F.min_by(
            F.struct(
                F.col("bid_id").alias("today_bid_id"),
                F.col("current_bid_amount").alias("today_amount"),
                F.col("cycle_id").alias("cycle_id"),
            ),
            F.struct("created_at", "bid_id"),
        ).alias("t")
    )
    first = first.join(
        F.broadcast(cycle_maxima(today).withColumnRenamed("_cycle_max", "_top")),
        F.col("t.cycle_id") == F.col("cycle_id"),
        "left",
    ).drop("cycle_id")
    counts = bids.groupBy("account_id").agg(F.count(F.lit(1)).alias("bid_count"))
    quota = quota_for_month(accounts, featured, event_attendance, F.trunc(d, "month"))
    out = quota.join(first, "account_id", "left").join(counts, "account_id", "left")
    return out.select(
        "account_id",
        F.col("t.today_bid_id").alias("today_bid_id"),
        F.col("t.today_amount").alias("today_amount"),
        F.when(F.col("t").isNotNull(), F.col("t.today_amount") == F.col("_top")).alias("is_winning"),
        F.col("wins").alias("wins_this_month"),
        "monthly_limit",
        "can_bid",
        F.coalesce(F.col("bid_count"), F.lit(0)).cast("bigint").alias("bid_count"),
    )


DEFAULT_HISTORY_LIMIT = 30
MAX_HISTORY_LIMIT = 100


def history_limit(raw: str | None) -> int:
    """Rows the history feed returns for a raw ``limit`` parameter.

    Absent, empty, zero or not starting with a digit means 30; otherwise the
    leading integer capped at 100.  A negative value raises ``ValueError``.
    """
    if raw is None:
        return DEFAULT_HISTORY_LIMIT
    text = str(raw)
    if re.match(r"^-[0-9]", text):
        raise ValueError(f"negative history limit: {raw!r}")
    m = re.match(r"^([0-9]+)", text)
    if not m or int(m.group(1)) == 0:
        return DEFAULT_HISTORY_LIMIT
    return min(int(m.group(1)), MAX_HISTORY_LIMIT)


def featured_history(featured: DataFrame, accounts: DataFrame, limit: str | None = None) -> DataFrame:
    """The latest features (newest first) with the winner's name and amount.

    A negative limit is an error and yields no rows.
    """
    try:
        n = history_limit(limit)
    except ValueError:
        n = 0
    joined = featured.join(accounts.select("account_id", "full_name"), "account_id", "inner")
    return (
        joined.orderBy(F.col("featured_date").desc())
        .limit(n)
        .select("featured_date", "full_name", "winning_bid_amount")
    )
