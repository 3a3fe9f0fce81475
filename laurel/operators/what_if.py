"""The auction replayed under other rules, to compare them before a change."""

from __future__ import annotations

import datetime as _dt
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laurel.operators.auction import BONUS, month_of

LIMITS = (1, 2, 3, 4, 5)
DAYS_OF_MONTH = 31


def _contenders(bid_cycles: DataFrame, bids: DataFrame, event_attendance: DataFrame, depth: int) -> DataFrame:
    """One row per cycle with the best bids of its ``depth`` best accounts, in order."""
    rank = F.struct((-F.col("current_bid_amount")).alias("a"), F.col("created_at").alias("c"), F.col("bid_id").alias("i"))
    best = bids.groupBy("cycle_id", "account_id").agg(
        F.min(rank).alias("rank"), F.min_by("current_bid_amount", rank).alias("amount")
    )
    order = Window.partitionBy("cycle_id").orderBy("rank")
    best = best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= depth)
    attended = event_attendance.where("attended").select("account_id", month_of("event_date").alias("month")).distinct()
    cycles = bid_cycles.select("cycle_id", "cycle_date", month_of("cycle_date").alias("month"))
    joined = F.broadcast(cycles).join(best, "cycle_id").join(
        attended.withColumn("bonus", F.lit(BONUS)), ["account_id", "month"], "left"
    )
    per_cycle = joined.groupBy("cycle_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "account_id", F.coalesce("bonus", F.lit(0)).alias("bonus"), "amount"))).alias("b")
    )
    return cycles.join(per_cycle, "cycle_id", "left").select(
        "cycle_date", "month", F.col("b.account_id").alias("accounts"), F.col("b.bonus").alias("bonus"), F.col("b.amount").alias("amounts")
    )


def _replay(days: pd.DataFrame) -> pd.DataFrame:
    """All days under one rule, in date order; a win counts in the month of the day after it."""
    limit, runner_up = int(days["base_limit"].iloc[0]), bool(days["runner_up"].iloc[0])
    features: Counter = Counter()
    winners, amounts = [], []
    days = days.sort_values("cycle_date")
    for day in days.itertuples(index=False):
        winner = amount = None
        bids = [] if day.accounts is None else list(zip(day.accounts, day.bonus, day.amounts))
        for account, bonus, offered in bids if runner_up else bids[:1]:
            if features[account, day.cycle_date.year, day.cycle_date.month] < limit + bonus:
                shown = day.cycle_date + _dt.timedelta(days=1)
                features[account, shown.year, shown.month] += 1
                winner, amount = account, offered
                break
        winners.append(winner)
        amounts.append(amount)
    return pd.DataFrame({
        "base_limit": limit, "runner_up": runner_up, "month": days["month"], "had_bids": days["accounts"].notna(),
        "winner": pd.array(winners, dtype="Int64"), "amount": pd.Series(amounts, index=days.index, dtype=object),
    })


def quota_what_if(
    bid_cycles: DataFrame, bids: DataFrame, event_attendance: DataFrame, limits: tuple[int, ...] = LIMITS
) -> DataFrame:
    """Winners and revenue of every month under each monthly limit, with and without a runner-up.

    Each rule settles all cycles anew, without earlier features.  A day's winner
    depends on the wins before it, so one task replays one rule.  It reads few
    rows a day, however many bids there are: a month has at most 31 features, so
    at most 31 accounts can be at their limit and the next best account wins.
    Columns: base_limit, runner_up, month, days_won, days_blocked, winners, revenue.
    """
    days = _contenders(bid_cycles, bids, event_attendance, DAYS_OF_MONTH // min(limits) + 1)
    rules = days.withColumn("base_limit", F.explode(F.lit(list(limits)))).withColumn(
        "runner_up", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    replayed = rules.groupBy("base_limit", "runner_up").applyInPandas(
        _replay, "base_limit int, runner_up boolean, month date, had_bids boolean, winner long, amount decimal(10,2)"
    )
    return replayed.groupBy("base_limit", "runner_up", "month").agg(
        F.count("winner").alias("days_won"),
        F.count_if(F.col("had_bids") & F.col("winner").isNull()).alias("days_blocked"),
        F.count_distinct("winner").alias("winners"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )
