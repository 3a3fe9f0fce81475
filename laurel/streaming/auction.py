"""The auction kept current while bid commands arrive.

Each micro-batch of commands is stored by day, and only the days that it touches
are judged again, from their stored commands.  Commands are stored by id and a
day's results replace the earlier ones, so a repeated batch changes nothing.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.operators import bidding, settlement
from laurel.session import cut_lineage
from laurel.sources.sinks import append_by_day, read_day_partitioned, stored_log, write_day_partitioned
from laurel.sources.tables import Tables


def commands_of(root: str, tables: Tables, days: list[_dt.date]) -> DataFrame:
    """The stored commands of some days; other days' files are not read."""
    return tables.spark.read.parquet(os.path.join(root, "commands")).where(F.col("day").isin(days)).drop("day")


def store_commands(commands: DataFrame, root: str) -> None:
    append_by_day(commands, os.path.join(root, "commands"), "ts", key="command_id")


class Ledger:
    """Decisions, revisions, bids and cycles below one folder, each partitioned by auction day."""

    def __init__(self, tables: Tables, root: str):
        self.tables, self.root = tables, root

    def read(self, name: str) -> DataFrame:
        return read_day_partitioned(self.tables.spark, os.path.join(self.root, name))

    def _write(self, name: str, rows: DataFrame) -> None:
        write_day_partitioned(rows, os.path.join(self.root, name), "cycle_date")

    def _cycles(self, days: DataFrame) -> DataFrame:
        """All cycles with those of new days, which keep their ids from then on."""
        known = self.tables.bid_cycles
        added = stored_log(self.tables.spark, os.path.join(self.root, "bid_cycles"))
        if added is not None:
            known = known.unionByName(added.select(known.columns))
        cycles = cut_lineage(bidding.ensure_cycles(known, days))
        self._write("bid_cycles", cycles.where("is_new").drop("is_new"))
        return cycles

    def update(self, commands: DataFrame, batch_id: int) -> None:
        days = [day for (day,) in commands.select(F.to_date("ts")).distinct().collect()]
        if not days:
            return
        store_commands(commands, self.root)
        t, touched = self.tables, commands_of(self.root, self.tables, days)
        cycles = self._cycles(bidding.command_days(touched))
        decisions = cut_lineage(
            bidding.admit_bid_commands(touched, cycles, t.bids, t.featured, t.event_attendance, t.accounts)
        )
        revisions = cut_lineage(bidding.bid_revisions(decisions))
        self._write("decisions", bidding.decision_columns(decisions))
        self._write("revisions", revisions)
        self._write("bids", bidding.bids_from_revisions(revisions, cycles))


class Settling:
    """Settles days once and for all, in date order; each win counts toward later quotas."""

    def __init__(self, tables: Tables, root: str, first_day: _dt.date, last_day: _dt.date, lateness: _dt.timedelta):
        self.tables, self.root, self.lateness = tables, root, lateness
        self.days = [first_day + _dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]

    def _settled(self) -> DataFrame | None:
        return stored_log(self.tables.spark, os.path.join(self.root, "outcomes"))

    def update(self, commands: DataFrame, batch_id: int) -> None:
        store_commands(commands, self.root)
        stored = self.tables.spark.read.parquet(os.path.join(self.root, "commands"))
        late = F.make_dt_interval(F.lit(0), F.lit(bidding.CLOSING_HOUR), F.lit(0), F.lit(self.lateness.total_seconds()))
        (through,) = stored.agg(F.to_date(F.max("ts") - late)).first()  # the last day that is over
        if through:
            self._settle([day for day in self.days if day <= through])

    def finish(self) -> None:
        """The input has ended: settle the days that are left."""
        self._settle(self.days)

    def _settle(self, days: list[_dt.date]) -> None:
        t, settled = self.tables, self._settled()
        featured = t.featured
        if settled is not None:
            done = {day for (day,) in settled.select("cycle_date").collect()}  # one row a day
            days = [day for day in days if day not in done]
            featured = featured.unionByName(settled.where("feature IS NOT NULL").select("feature.*"))
        if not days:
            return
        due = t.spark.createDataFrame([(day,) for day in days], "cycle_date date")
        commands = commands_of(self.root, t, days)
        replayed = settlement.replay(due, commands, t.bid_cycles, t.bids, featured, t.event_attendance, t.accounts)
        outcomes = cut_lineage(replayed["outcomes"])
        cycles = replayed["cycles"].select("cycle_date", "cycle_id")
        won = settlement.feature_rows(outcomes.join(cycles, "cycle_date", "left"), featured).where("written")
        won = won.select("cycle_date", F.struct(*t.featured.columns).alias("feature"))
        rows = outcomes.join(won, "cycle_date", "left")
        write_day_partitioned(rows, os.path.join(self.root, "outcomes"), "cycle_date")

    def outcomes(self) -> DataFrame:
        return self._settled().select(
            "cycle_date", "outcome", "winner_account_id", "winning_amount", "accepted_commands"
        )
