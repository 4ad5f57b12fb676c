"""Reporting and notification queries: issue routing, worklists, digests and the outbox."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwright.analytics import workload
from ledgerwright.operators import digests, routing, unaudited, worklists
from ledgerwright.plans.cycle import all_worklists, queue_messages
from ledgerwright.queries.close import (
    MARCH_RUN,
    SETTINGS,
    build_march_issues,
    materialize_march_issues,
    create_outputs,
)
from ledgerwright.schemas import ISSUE_KEY, REPORT_COLUMNS
from ledgerwright.sources.extracts import Ledger, Routing, read_table
from ledgerwright.sources.workspace import materialize

_DIGEST_TEXT_COLUMNS = ["subject", "title", "subtitle", "table_html", "html_body"]


def owner_worklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the owner worklists with all columns, as the base for the reports below."""
    assigned_issues = worklists.assign_to_owners(
        materialize_march_issues(spark, data_dir), Routing.read(spark, data_dir)
    )
    return worklists.build_worklists(assigned_issues, SETTINGS)


def route_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each issue to its owner by salesperson override, falling back to the branch."""
    return routing.route_issues(
        build_march_issues(spark, data_dir), Routing.read(spark, data_dir)
    )


def recipient_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each email address that has issues, with its preferred display name."""
    return routing.sort_recipients(
        routing.build_recipient_directory(route_issues(spark, data_dir))
    )


def slice_by_recipient(
    spark: SparkSession, data_dir: str, address: str = " RIDGE.desk@Example.com "
) -> DataFrame:
    """Return the issues routed to one email address, matched case-insensitively."""
    issues = routing.slice_by_recipient(route_issues(spark, data_dir), address)
    return worklists.project_report_columns(issues, SETTINGS.wanted_columns)


def route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report used routes, unused routes and issues with no valid recipient."""
    return routing.compute_route_coverage(
        build_march_issues(spark, data_dir), Routing.read(spark, data_dir)
    )


def recipient_worklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's issues, ranked by priority."""
    return owner_worklists(spark, data_dir).select(
        "email", "name", "position", *REPORT_COLUMNS
    )


def unaudited_worklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's trade-ins that the audit silently skips, ranked by priority."""
    return unaudited.build_unaudited_worklists(
        Ledger.read(spark, data_dir), Routing.read(spark, data_dir), MARCH_RUN, SETTINGS
    )


def recipient_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each owner's colour-coded HTML digest."""
    digests_df = digests.build_digests(
        owner_worklists(spark, data_dir), SETTINGS, MARCH_RUN.starts_at
    )
    return digests_df.select(
        "email", "name", "total", "auto_fixed", *_DIGEST_TEXT_COLUMNS
    )


def paged_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each owner's digest at 100 issues per page."""
    pages = digests.paged_digests(
        owner_worklists(spark, data_dir), SETTINGS, page_rows=100
    )
    return pages.select(
        "email",
        "page",
        "name",
        "pages",
        "total",
        "page_rows",
        "auto_fixed",
        "table_html",
    )


def reviewer_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the reviewer's digest of invoiced issues, which need a journal entry (empty if there are none)."""
    invoiced_issues = materialize(
        worklists.assign_to_reviewer(build_march_issues(spark, data_dir), SETTINGS),
        "invoiced",
    )
    digests_df = digests.build_digests(
        worklists.build_worklists(invoiced_issues, SETTINGS),
        SETTINGS,
        MARCH_RUN.starts_at,
    )
    return digests_df.select("email", "total", *_DIGEST_TEXT_COLUMNS)


def build_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ready-to-send messages to the outbox table and return it."""
    worklists_df = all_worklists(
        materialize_march_issues(spark, data_dir),
        Routing.read(spark, data_dir),
        SETTINGS,
    )
    return queue_messages(
        worklists_df, SETTINGS, MARCH_RUN, create_outputs(spark, "outbox")
    )


def profile_worklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status rank, colour and position of each owner's issues for every report settings profile."""
    profiles = read_table(spark, data_dir, "report_settings")
    worklists_df = worklists.build_profile_worklists(
        materialize_march_issues(spark, data_dir),
        Routing.read(spark, data_dir),
        profiles,
    )
    return worklists_df.select(
        "profile", "email", "position", *ISSUE_KEY, "status", "status_rank", "color"
    )


def profile_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each owner's HTML table for every report settings profile."""
    profiles = read_table(spark, data_dir, "report_settings")
    worklists_df = worklists.build_profile_worklists(
        materialize_march_issues(spark, data_dir),
        Routing.read(spark, data_dir),
        profiles,
    )
    return digests.profile_digests(worklists_df, profiles).select(
        "profile", "email", "total", "shown_columns", "cc", "table_html"
    )


def journal_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account-to-account transfers that would correct the invoiced issues."""
    return workload.journal_transfers(build_march_issues(spark, data_dir))


def owner_backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each owner's backlog by status and age bucket."""
    return workload.owner_backlog_aging(
        route_issues(spark, data_dir), MARCH_RUN.run_date
    )
