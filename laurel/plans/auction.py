"""Ready-made auction read jobs over a data folder, with the default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laurel.operators import auction, insights, what_if
from laurel.sources.tables import load_tables

# The snapshot the tables were taken at, used as the default clock.
SNAPSHOT_AS_OF = "2026-01-11 00:00:00"
ELIGIBILITY_MONTH = "2025-12-01"
SUMMARY_DAY = "2026-01-03"


def bidding_trends(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    t = load_tables(spark, data_dir)
    return auction.bidding_trends(t.bid_cycles, t.bids, as_of)


def blind_bid_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return auction.blind_bid_status(load_tables(spark, data_dir).bids)


def highest_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    return auction.highest_bids(load_tables(spark, data_dir).bids)


def cycle_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return auction.cycle_bids(t.bids, t.accounts)


def bid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return auction.bid_history(t.bids, t.bid_cycles)


def monthly_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return auction.monthly_attendance(load_tables(spark, data_dir).event_attendance)


def monthly_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    return auction.monthly_wins(load_tables(spark, data_dir).featured)


def bid_eligibility(spark: SparkSession, data_dir: str, month: str = ELIGIBILITY_MONTH) -> DataFrame:
    t = load_tables(spark, data_dir)
    return auction.bid_eligibility(t.accounts, t.featured, t.event_attendance, month)


def bidder_summary(spark: SparkSession, data_dir: str, day: str = SUMMARY_DAY) -> DataFrame:
    t = load_tables(spark, data_dir)
    return auction.bidder_summary(t.accounts, t.bids, t.bid_cycles, t.featured, t.event_attendance, day)


def featured_history(spark: SparkSession, data_dir: str, limit: str | None = None) -> DataFrame:
    t = load_tables(spark, data_dir)
    return auction.featured_history(t.featured, t.accounts, limit)


def bidder_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many members who first bid in a month bid again in each later month."""
    t = load_tables(spark, data_dir)
    return insights.bidder_retention(t.bids, t.bid_cycles)


def quota_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winners and revenue under other monthly win limits, with and without a runner-up."""
    t = load_tables(spark, data_dir)
    return what_if.quota_what_if(t.bid_cycles, t.bids, t.event_attendance)
