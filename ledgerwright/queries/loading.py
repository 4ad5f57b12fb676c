"""Ingestion and validation queries for exports, change journals and the history derived from them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerwright.analytics import episodes, feed_health
from ledgerwright.functions.dates import timestamp_ntz_literal
from ledgerwright.operators import history, validation
from ledgerwright.operators.changes import HEADER_LAYOUT, LINE_LAYOUT
from ledgerwright.plans import loads
from ledgerwright.queries.close import (
    APRIL_RUN,
    END_OF_APRIL,
    MARCH_RUN,
    create_outputs,
)
from ledgerwright.sources.exports import filter_accepted_records, parse_exports
from ledgerwright.sources.extracts import Journals, Ledger, read_table, read_tables
from ledgerwright.sources.stored_queries import edit_activity
from ledgerwright.sources.workspace import materialize, make_unique_path


def scan_parameterized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line edits per branch and 90-minute interval, from seven days to one day before the end of April."""
    line_changes = read_table(spark, data_dir, "line_changes")
    return edit_activity(
        line_changes,
        END_OF_APRIL,
        minutes_start=10080,
        minutes_end=1440,
        interval_minutes=90,
    )


def load_line_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the line exports and return each record with its parsed fields or quarantine reason."""
    return loads.load_exports(
        read_table(spark, data_dir, "line_exports"),
        create_outputs(spark, "exports"),
        MARCH_RUN.tag,
    )


def reconcile_line_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the text exports against the stored invoice lines."""
    exports, lines = read_tables(spark, data_dir, "line_exports", "invoice_lines")
    return validation.reconcile_exports(
        materialize(filter_accepted_records(parse_exports(exports)), "accepted"), lines
    )


def validate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each data quality check on the source tables."""
    return loads.validate_ledger(
        data_dir, create_outputs(spark, "validation"), MARCH_RUN.tag
    )


def trade_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct segment and line keys that collide when concatenated."""
    return validation.find_key_collisions(read_table(spark, data_dir, "invoice_lines"))


def merge_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge April's change journal into the stored invoice lines."""
    lines, changes = read_tables(spark, data_dir, "invoice_lines", "line_changes")
    return loads.Replica(
        lines, LINE_LAYOUT, make_unique_path(spark, "invoice-lines")
    ).merge(changes, APRIL_RUN.tag)


def merge_header_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge April's change journal into the stored invoice headers in two batches, split mid-month by capture time."""
    headers, changes = read_tables(spark, data_dir, "invoice_headers", "header_changes")
    replica = loads.Replica(
        headers, HEADER_LAYOUT, make_unique_path(spark, "invoice-headers")
    )
    is_first_half = col("captured_at") < timestamp_ntz_literal(datetime(2024, 4, 16))
    replica.merge(changes.where(is_first_half), "first-half")
    return replica.merge(changes.where(~is_first_half), "second-half")


def line_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each trade-in's allowance account."""
    versions = history.line_account_history(
        *read_tables(spark, data_dir, "invoice_lines", "line_changes")
    )
    return create_outputs(spark, "history").account_history.replace(
        versions, APRIL_RUN.tag
    )


def reverted_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find allowance account edits that were subsequently reverted."""
    return history.reverted_edits(
        *read_tables(spark, data_dir, "invoice_lines", "line_changes")
    )


def change_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return capture latency and counts of duplicate, out-of-order and inconsistent changes per journal and day."""
    base_tables = read_tables(spark, data_dir, "invoice_lines", "invoice_headers")
    return feed_health.change_feed_health(Journals.read(spark, data_dir), *base_tables)


def miscoding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when and by whom each miscoding was introduced, whether it was invoiced, and when and how it ended."""
    return episodes.miscoding_episodes(
        Ledger.read(spark, data_dir), Journals.read(spark, data_dir)
    )
