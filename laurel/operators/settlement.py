"""Daily settlement: outcomes with monthly quotas, bid marking, features, replay.

Each cycle's candidate is fixed by its bids (largest amount, earliest
creation, smallest id; there is no runner-up), so quota only couples the days
of one account.  Outcomes are decided by a fold per candidate account over
its candidate days, in date order: a win on day d is featured on d + 1 and
counts toward that month.  Accounts are independent, so the fold runs as a
grouped pandas step whose groups hold at most one row per settled day.
"""

from __future__ import annotations

import datetime as _dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laurel.operators.auction import BASE_LIMIT, highest_bids, month_of
from laurel.session import cut_lineage
from laurel.operators.bidding import (
    CLOSING_HOUR,
    admit_bid_commands,
    bid_revisions,
    bids_after,
    bids_from_revisions,
    ensure_cycles,
    command_days,
    monthly_quota,
)

OUTCOMES = ["no_cycle", "already_closed", "no_bids", "limit_reached", "winner_selected"]


BID_LIST = "array<struct<bid_id:bigint,account_id:bigint,amount:decimal(10,2)>>"
FEATURE_COLUMNS = ["feature_id", "cycle_id", "account_id", "bid_id", "featured_date", "winning_bid_amount"]


def day_range(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from start to end inclusive (column cycle_date)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("cycle_date")
    )


def _month_start(d: _dt.date) -> _dt.date:
    return d.replace(day=1)


def feature_days(featured: DataFrame) -> DataFrame:
    """The days whose winner finds the feature date taken: (cycle_date, day_taken)."""
    return featured.select(F.date_sub("featured_date", 1).alias("cycle_date")).distinct().withColumn("day_taken", F.lit(True))


def _quota_fold(pdf: pd.DataFrame) -> pd.DataFrame:
    """One account's candidate days, in date order, against its monthly quota.

    Columns in: account_id, cycle_date, stored_wins (features stored in the
    day's month), monthly_limit, day_taken.  A win on day d adds a feature on
    d + 1, unless that day has one already: such a win uses up no quota.
    """
    pdf = pdf.sort_values("cycle_date")
    run_wins: dict = {}
    won = []
    for row in pdf.itertuples(index=False):
        day = pd.Timestamp(row.cycle_date).date()
        month = _month_start(day)
        total = int(row.stored_wins) + run_wins.get(month, 0)
        if total < int(row.monthly_limit):
            won.append(True)
            if row.day_taken:
                continue
            nxt = _month_start(day + _dt.timedelta(days=1))
            run_wins[nxt] = run_wins.get(nxt, 0) + 1
        else:
            won.append(False)
    return pd.DataFrame({"account_id": pdf["account_id"].values, "cycle_date": pdf["cycle_date"].values, "won": won})


def _fold_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("account_id", T.LongType()),
            T.StructField("cycle_date", T.DateType()),
            T.StructField("won", T.BooleanType()),
        ]
    )


def settle(
    dates: DataFrame,
    bid_cycles: DataFrame,
    bids: DataFrame,
    featured: DataFrame,
    event_attendance: DataFrame,
) -> DataFrame:
    """Outcome of each given date, earlier wins in the run using up quota.

    ``dates`` has one column cycle_date (bounded by the days to settle).
    Columns: cycle_date, outcome, cycle_id, winning_bid_id, winner_account_id,
    winning_amount, featured_date.
    """
    days = dates.select("cycle_date").distinct()
    cycles = F.broadcast(days).join(
        bid_cycles.select("cycle_id", "cycle_date", "status"), "cycle_date", "left"
    )
    open_ids = cycles.where(F.col("cycle_id").isNotNull()).select("cycle_id")
    top = highest_bids(bids.join(F.broadcast(open_ids), "cycle_id", "left_semi"))
    per_day = cycles.join(
        top.select(
            "cycle_id",
            F.col("bid_id").alias("top_bid_id"),
            F.col("account_id").alias("top_account_id"),
            F.col("current_bid_amount").alias("top_amount"),
        ),
        "cycle_id",
        "left",
    )
    # One row per settled day, read by the fold and by the result.
    per_day = cut_lineage(per_day)
    candidates = per_day.where(
        F.col("cycle_id").isNotNull() & (F.col("status") != "closed") & F.col("top_bid_id").isNotNull()
    ).select(F.col("top_account_id").alias("account_id"), "cycle_date")
    quota = monthly_quota(featured, event_attendance)
    # One row per feature date, so its size is bounded by the calendar.
    taken = feature_days(featured)
    with_quota = candidates.withColumn("month", month_of("cycle_date")).join(
        quota, ["account_id", "month"], "left"
    ).join(F.broadcast(taken), "cycle_date", "left").select(
        "account_id",
        "cycle_date",
        F.coalesce(F.col("wins"), F.lit(0)).alias("stored_wins"),
        F.coalesce(F.col("monthly_limit"), F.lit(BASE_LIMIT)).alias("monthly_limit"),
        F.coalesce(F.col("day_taken"), F.lit(False)).alias("day_taken"),
    )
    folded = with_quota.groupBy("account_id").applyInPandas(_quota_fold, _fold_schema())
    result = per_day.join(folded.select("cycle_date", "won"), "cycle_date", "left")
    outcome = (
        F.when(F.col("cycle_id").isNull(), F.lit("no_cycle"))
        .when(F.col("status") == "closed", F.lit("already_closed"))
        .when(F.col("top_bid_id").isNull(), F.lit("no_bids"))
        .when(F.col("won"), F.lit("winner_selected"))
        .otherwise(F.lit("limit_reached"))
    )
    win = F.col("outcome") == "winner_selected"
    return result.withColumn("outcome", outcome).select(
        "cycle_date",
        "outcome",
        "cycle_id",
        F.when(win, F.col("top_bid_id")).alias("winning_bid_id"),
        F.when(win, F.col("top_account_id")).alias("winner_account_id"),
        F.when(win, F.col("top_amount")).alias("winning_amount"),
        F.when(win, F.date_add("cycle_date", 1)).alias("featured_date"),
    )


def settled_in_run(outcomes: DataFrame) -> DataFrame:
    """The outcomes that close a cycle (one row per day)."""
    return outcomes.where(F.col("outcome").isin("no_bids", "limit_reached", "winner_selected"))


def _marked_bids(outcomes: DataFrame, bids: DataFrame, how: str) -> DataFrame:
    """Bids with the status and flag that settlement gives them, and cycle_date if it was settled.

    Winner cycles: the winning bid is won/true, the rest lost/false.
    limit_reached cycles keep their bids unchanged.
    """
    settled = settled_in_run(outcomes).select("cycle_id", "cycle_date", "outcome", "winning_bid_id")
    is_win = F.col("outcome") == "winner_selected"
    won = F.col("bid_id") == F.col("winning_bid_id")
    return bids.join(F.broadcast(settled), "cycle_id", how).withColumns({
        "bid_status": F.when(is_win, F.when(won, F.lit("won")).otherwise(F.lit("lost"))).otherwise(F.col("bid_status")),
        "is_winner": F.when(is_win, won).otherwise(F.col("is_winner")),
    }).select(*bids.columns, "cycle_date")


def settled_bids(outcomes: DataFrame, bids: DataFrame) -> DataFrame:
    """Bids of cycles settled in the run with their new status and flag."""
    return _marked_bids(outcomes, bids, "inner").select("bid_id", "cycle_id", "account_id", "bid_status", "is_winner")


def settlement_changes(
    outcomes: DataFrame, features: DataFrame, bid_cycles: DataFrame, bids: DataFrame, accounts: DataFrame
) -> dict[str, DataFrame]:
    """The rows that settled days change or add, per table, each with its day as settled_day."""
    day = F.col("cycle_date").alias("settled_day")
    closed = bid_cycles.join(F.broadcast(settled_in_run(outcomes).select("cycle_id")), "cycle_id", "left_semi")
    notices = settlement_notifications(outcomes, bids, accounts)
    return {
        "bid_cycles": closed.withColumn("status", F.lit("closed")).select("*", day),
        "bids": _marked_bids(outcomes, bids, "inner").select(*bids.columns, day),
        "featured": features.select(*FEATURE_COLUMNS, day),
        "notifications": notices.select("*", day),
    }


def closed_cycles(outcomes: DataFrame, bid_cycles: DataFrame) -> DataFrame:
    """The cycle table with every settled cycle closed."""
    settled = settled_in_run(outcomes).select("cycle_id").withColumn("_settled", F.lit(True))
    return bid_cycles.join(F.broadcast(settled), "cycle_id", "left").withColumn(
        "status", F.when(F.col("_settled"), F.lit("closed")).otherwise(F.col("status"))
    ).drop("_settled")


def updated_bids(outcomes: DataFrame, bids: DataFrame) -> DataFrame:
    """The whole bids table after marking settled cycles."""
    return _marked_bids(outcomes, bids, "left").drop("cycle_date")


def feature_rows(outcomes: DataFrame, featured: DataFrame) -> DataFrame:
    """Next-day feature rows of winners; written is false when the date is taken.

    New feature ids continue after the largest stored id (the new rows are
    bounded by the days settled).
    """
    winners = outcomes.where(F.col("outcome") == "winner_selected").select(
        "cycle_date",
        "featured_date",
        "cycle_id",
        F.col("winner_account_id").alias("account_id"),
        F.col("winning_bid_id").alias("bid_id"),
        F.col("winning_amount").alias("winning_bid_amount"),
    )
    taken = featured.select("featured_date").distinct().withColumn("_taken", F.lit(True))
    marked = winners.join(F.broadcast(taken), "featured_date", "left").withColumn(
        "written", ~F.coalesce(F.col("_taken"), F.lit(False))
    ).drop("_taken")
    # The feature table has at most one row per day, so one window over it
    # and the new rows is bounded by the number of days.
    both = marked.withColumn("_stored_id", F.lit(None).cast("bigint")).unionByName(
        featured.select(F.col("feature_id").alias("_stored_id")), allowMissingColumns=True
    )
    everything = Window.partitionBy(F.lit(1))
    order = Window.partitionBy("_new", "written").orderBy("featured_date")
    numbered = both.withColumn("_new", F.col("_stored_id").isNull()).withColumn(
        "feature_id",
        F.when(
            F.col("_new") & F.col("written"),
            F.coalesce(F.max("_stored_id").over(everything), F.lit(0)) + F.row_number().over(order),
        ),
    )
    return numbered.where(F.col("_new")).drop("_stored_id", "_new")


def settlement_notifications(outcomes: DataFrame, bids: DataFrame, accounts: DataFrame) -> DataFrame:
    """won / lost outbox rows for every bid of a cycle with a selected winner."""
    winners = outcomes.where(F.col("outcome") == "winner_selected").select(
        "cycle_id", "cycle_date", "winning_bid_id"
    )
    rows = bids.join(F.broadcast(winners), "cycle_id", "inner").select(
        "account_id",
        F.when(F.col("bid_id") == F.col("winning_bid_id"), F.lit("won")).otherwise(F.lit("lost")).alias("status"),
        "cycle_date",
    )
    return rows.join(accounts.select("account_id", "email"), "account_id", "inner").select(
        "email", "account_id", "status", "cycle_date"
    )


def overdue_days(bid_cycles: DataFrame, as_of: str, closing_hour: int = 18) -> DataFrame:
    """Open cycles whose closing time (cycle_date + 18:00) is at or before as_of."""
    close_at = F.col("cycle_date").cast("timestamp") + F.make_dt_interval(F.lit(0), F.lit(closing_hour))
    return bid_cycles.where(
        (F.col("status") == "open") & (close_at <= F.lit(as_of).cast("timestamp"))
    ).select("cycle_date")


def audit(bid_cycles: DataFrame, bids: DataFrame, featured: DataFrame, event_attendance: DataFrame) -> DataFrame:
    """Per closed cycle its top three bids and why the first did or did not win.

    tied counts the other bids at the top amount.  prior_features are the top
    bidder's features of the month up to the day.  verdict: no_bids, won_tie, won,
    closed (bid after the cutoff), quota, or unexplained.
    """
    closed = bid_cycles.where("status = 'closed'").select("cycle_id", "cycle_date")
    settled = bids.join(F.broadcast(closed.select("cycle_id")), "cycle_id", "left_semi")
    order = Window.partitionBy("cycle_id").orderBy(F.col("current_bid_amount").desc(), "created_at", "bid_id")
    # Spark cuts each task's share to three rows a cycle before the shuffle.
    ranked = settled.withColumn("rank", F.row_number().over(order)).where("rank <= 3")
    bid = F.struct("bid_id", "account_id", F.col("current_bid_amount").alias("amount"))
    first = F.struct("account_id", "bid_status", "created_at")
    top = ranked.groupBy("cycle_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", bid.alias("bid")))).alias("ranked"),
        F.min_by(first, "rank").alias("top"),
    )
    amounts = settled.groupBy("cycle_id", "current_bid_amount").count()
    ties = amounts.groupBy("cycle_id").agg((F.max_by("count", "current_bid_amount") - 1).alias("tied"))
    days = closed.join(top, "cycle_id", "left").join(ties, "cycle_id", "left")
    days = days.withColumns({"account_id": F.col("top.account_id"), "month": month_of("cycle_date")})

    held = featured.select("account_id", "featured_date")
    prior = days.join(held, "account_id").where("featured_date BETWEEN month AND cycle_date")
    prior = prior.groupBy("cycle_id").agg(F.count("*").alias("prior"))
    limits = monthly_quota(featured, event_attendance).select("account_id", "month", "monthly_limit")
    days = days.join(prior, "cycle_id", "left").join(limits, ["account_id", "month"], "left")

    has_bids = F.col("top").isNotNull()
    features = F.coalesce("prior", F.lit(0))
    limit = F.coalesce("monthly_limit", F.lit(BASE_LIMIT))
    cutoff = F.col("cycle_date").cast("timestamp") + F.make_dt_interval(F.lit(0), F.lit(CLOSING_HOUR))
    won = F.col("top.bid_status") == "won"
    return days.select(
        "cycle_id",
        "cycle_date",
        F.coalesce(F.col("ranked.bid"), F.array().cast(BID_LIST)).alias("top_bids"),
        F.coalesce("tied", F.lit(0)).cast("bigint").alias("tied"),
        F.when(has_bids, features).cast("bigint").alias("prior_features"),
        F.when(has_bids, limit).cast("int").alias("monthly_limit"),
        F.when(~has_bids, "no_bids")
        .when(won & (F.col("tied") > 0), "won_tie")
        .when(won, "won")
        .when(F.col("top.created_at") >= cutoff, "closed")
        .when(features >= limit, "quota")
        .otherwise("unexplained")
        .alias("verdict"),
    )


# ---- replay of a command log with daily settlement --------------------------

def replay_candidates(days: DataFrame, featured: DataFrame) -> int:
    """How many of a day's best bids a replay must keep to hold its winner.

    An account at quota has at least BASE_LIMIT features in the month, stored or
    won in the replay, so no more than (features of the fullest month + days
    of the replay) / BASE_LIMIT accounts can be passed over.
    """
    months = featured.groupBy(month_of("featured_date").alias("month")).agg(F.count("*").alias("n"))
    fullest = months.agg(F.max("n")).first()[0] or 0
    return 1 + (fullest + days.count()) // BASE_LIMIT


def _replay_fold(pdf: pd.DataFrame) -> pd.DataFrame:
    """All days of a replay in date order over their best few candidates.

    Columns in: cycle_date, rank, account_id, bid_id, amount, is_stored,
    stored_wins, monthly_limit, cycle_state ('none', 'closed', 'open'),
    day_taken (the day's feature date has a feature, so a win uses up no quota).
    Returns per day the outcome and winner.
    """
    pdf = pdf.sort_values(["cycle_date", "rank"])
    run_wins: dict = {}
    out = []
    for day, rows in pdf.groupby("cycle_date", sort=True):
        d = pd.Timestamp(day).date()
        month = _month_start(d)
        state = rows["cycle_state"].iloc[0]
        if state == "none":
            out.append((day, "no_cycle", None, None, None))
            continue
        if state == "closed":
            out.append((day, "already_closed", None, None, None))
            continue
        top = None
        for r in rows.itertuples(index=False):
            if pd.isna(r.account_id):
                continue
            used = int(r.stored_wins) + run_wins.get((int(r.account_id), month), 0)
            if bool(r.is_stored) or used < int(r.monthly_limit):
                top = (r, used)
                break
        if top is None:
            out.append((day, "no_bids", None, None, None))
            continue
        r, used = top
        if used >= int(r.monthly_limit):
            out.append((day, "limit_reached", None, None, None))
            continue
        if not rows["day_taken"].iloc[0]:
            key = (int(r.account_id), _month_start(d + _dt.timedelta(days=1)))
            run_wins[key] = run_wins.get(key, 0) + 1
        out.append((day, "winner_selected", int(r.account_id), int(r.bid_id), r.amount))
    return pd.DataFrame(out, columns=["cycle_date", "outcome", "winner_account_id", "winning_bid_id", "winning_amount"])


def _replay_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("cycle_date", T.DateType()),
            T.StructField("outcome", T.StringType()),
            T.StructField("winner_account_id", T.LongType()),
            T.StructField("winning_bid_id", T.LongType()),
            T.StructField("winning_amount", T.DecimalType(10, 2)),
        ]
    )


def replay(
    days: DataFrame,
    commands: DataFrame,
    bid_cycles: DataFrame,
    bids: DataFrame,
    featured: DataFrame,
    event_attendance: DataFrame,
    accounts: DataFrame,
) -> dict[str, DataFrame]:
    """Replay a command log day by day with settlement after each day.

    1. Admit all commands with stored quota only; a blocked account can only
       lose bids, never change anyone else's, so every other final bid is
       already right.
    2. Keep each day's best bids (new and stored), as many as accounts can be at
       quota and one more, and fold them in date order: the only sequential step.
    3. Turn the replay's own wins into blocked (account, day) pairs and admit
       again with them, giving the final decisions, bids and revisions.

    Returns outcomes, decisions, revisions, bids (placed or raised) and all cycles.
    """
    days = days.select("cycle_date").distinct()
    cmds = commands.join(F.broadcast(days), F.to_date("ts") == F.col("cycle_date"), "left_semi")
    cycles = ensure_cycles(bid_cycles, command_days(cmds))
    first = admit_bid_commands(cmds, cycles, bids, featured, event_attendance, accounts)
    new_bids = bids_from_revisions(bid_revisions(first), cycles)
    stored = bids.join(
        F.broadcast(cycles.join(F.broadcast(days), "cycle_date", "left_semi").select("cycle_id", "cycle_date")),
        "cycle_id",
        "inner",
    )
    pool = bids_after(stored.withColumn("is_stored", F.lit(True)), new_bids.withColumn("is_stored", F.lit(False)))
    pool = pool.select("cycle_date", "account_id", "bid_id", "current_bid_amount", "created_at", "is_stored")
    rank_w = Window.partitionBy("cycle_date").orderBy(
        F.col("current_bid_amount").desc(), "created_at", "bid_id"
    )
    best = pool.withColumn("rank", F.row_number().over(rank_w)).where(
        F.col("rank") <= replay_candidates(days, featured)
    )
    quota = monthly_quota(featured, event_attendance)
    best = best.withColumn("month", month_of("cycle_date")).join(quota, ["account_id", "month"], "left")
    day_state = F.broadcast(days).join(
        bid_cycles.select("cycle_date", "status"), "cycle_date", "left"
    ).join(F.broadcast(command_days(cmds).withColumn("_has_cmd", F.lit(True))), "cycle_date", "left").select(
        "cycle_date",
        F.when(F.col("status") == "closed", F.lit("closed"))
        .when(F.col("status").isNotNull() | F.col("_has_cmd"), F.lit("open"))
        .otherwise(F.lit("none"))
        .alias("cycle_state"),
    )
    fold_in = day_state.join(best, "cycle_date", "left").join(F.broadcast(feature_days(featured)), "cycle_date", "left").select(
        F.lit(1).alias("_all"),
        "cycle_date",
        "rank",
        "account_id",
        "bid_id",
        F.col("current_bid_amount").alias("amount"),
        F.coalesce(F.col("is_stored"), F.lit(False)).alias("is_stored"),
        F.coalesce(F.col("wins"), F.lit(0)).alias("stored_wins"),
        F.coalesce(F.col("monthly_limit"), F.lit(BASE_LIMIT)).alias("monthly_limit"),
        "cycle_state",
        F.coalesce("day_taken", F.lit(False)).alias("day_taken"),
    )
    outcomes = fold_in.groupBy("_all").applyInPandas(_replay_fold, _replay_schema())
    outcomes = outcomes.withColumn(
        "featured_date", F.when(F.col("outcome") == "winner_selected", F.date_add("cycle_date", 1))
    )

    wins = outcomes.where(F.col("outcome") == "winner_selected").select(
        F.col("winner_account_id").alias("account_id"), "featured_date"
    )
    # (account, day) pairs whose month is full once the replay's earlier wins count.
    run_in_month = (
        days.withColumn("month", month_of("cycle_date"))
        .join(wins.withColumn("month", month_of("featured_date")), "month", "inner")
        .where(F.col("featured_date") <= F.col("cycle_date"))
        .groupBy("account_id", "cycle_date")
        .agg(F.count(F.lit(1)).alias("_run"))
        .withColumn("month", month_of("cycle_date"))
        .join(quota, ["account_id", "month"], "left")
        .where(F.coalesce(F.col("wins"), F.lit(0)) + F.col("_run") >= F.coalesce(F.col("monthly_limit"), F.lit(BASE_LIMIT)))
        .select("account_id", "cycle_date")
    )
    decisions = admit_bid_commands(cmds, cycles, bids, featured, event_attendance, accounts, blocked=run_in_month)
    revisions = bid_revisions(decisions)
    accepted = decisions.groupBy("cycle_date").agg(F.sum(F.col("accepted").cast("int")).alias("accepted_commands"))
    result = outcomes.join(accepted, "cycle_date", "left").withColumn(
        "accepted_commands", F.coalesce(F.col("accepted_commands"), F.lit(0)).cast("bigint")
    )
    return {
        "outcomes": result,
        "decisions": decisions,
        "revisions": revisions,
        "bids": bids_from_revisions(revisions, cycles),
        "cycles": cycles,
    }
