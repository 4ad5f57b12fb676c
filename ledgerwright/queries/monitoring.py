"""Streaming queries that process all available change journal data in a directory and return the persisted result."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwright.queries.close import END_OF_APRIL, MARCH_RUN
from ledgerwright.sources.extracts import Ledger
from ledgerwright.sources.workspace import make_unique_path
from ledgerwright.streaming import activity, alerts
from ledgerwright.streaming.feeds import read_feed


def stream_miscoding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of trade-in edits that leave an incorrect account, per branch and one-day sliding window."""
    feed = read_feed(spark, data_dir, "line_changes")
    ledger = Ledger.read(spark, data_dir)
    return alerts.miscoding_windows(
        feed, ledger, MARCH_RUN, make_unique_path(spark, "miscoding-windows")
    ).catch_up()


def stream_edits_after_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sold and trade-in lines that were edited within one day after their invoice was posted."""
    line_feed = read_feed(spark, data_dir, "line_changes")
    header_feed = read_feed(spark, data_dir, "header_changes")
    return alerts.edits_after_posting(
        line_feed, header_feed, make_unique_path(spark, "edits-after-posting")
    ).catch_up()


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each invoice's edits into sessions separated by more than 30 minutes of inactivity."""
    feed = read_feed(spark, data_dir, "line_changes")
    return activity.edit_sessions(
        feed, make_unique_path(spark, "edit-sessions")
    ).catch_up()


def stream_stalled_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find released invoices that had stalled for three days as of the end of April."""
    feed = read_feed(spark, data_dir, "header_changes")
    return activity.stalled_releases(
        feed, make_unique_path(spark, "stalled-releases"), END_OF_APRIL
    ).catch_up()
