"""One query per intermediate step of the audit cycle, for tracing why a line was or was not reported."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerwright.operators import audit, digests, repair, routing, worklists
from ledgerwright.plans import cycle
from ledgerwright.queries.auditing import PROPOSED_RULES
from ledgerwright.queries.close import (
    MARCH_RUN,
    SETTINGS,
    build_march_issues,
    materialize_march_issues,
)
from ledgerwright.queries.reporting import owner_worklists, route_issues
from ledgerwright.schemas import ISSUE_KEY, LINE_KEY, REPORT_COLUMNS, TABLE_SCHEMAS
from ledgerwright.sources import lookups
from ledgerwright.sources.extracts import Ledger, Routing, read_table

_RULE_COLUMNS = [*LINE_KEY, "rule_key", "sold_type", "acct_prefix"]


def filter_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct invoice lines that record a unit sale."""
    return audit.filter_sale_lines(
        read_table(spark, data_dir, "invoice_lines")
    ).distinct()


def filter_trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct trade-in lines that have an allowance account."""
    return audit.filter_trade_lines(
        read_table(spark, data_dir, "invoice_lines")
    ).distinct()


def filter_audit_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers that are open or were invoiced within the lookback window."""
    return audit.filter_audit_scope(
        read_table(spark, data_dir, "invoice_headers"), MARCH_RUN
    )


def join_invoice_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trade-ins to their invoice status and date, dropping those without a header."""
    headers = audit.distinct_headers(read_table(spark, data_dir, "invoice_headers"))
    return audit.join_invoice_header(filter_trade_lines(spark, data_dir), headers)


def join_unit_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sale lines to the unit master to add the unit type and salesperson."""
    return audit.join_unit_master(
        filter_sale_lines(spark, data_dir), read_table(spark, data_dir, "units")
    )


def join_account_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sale lines to the matching rule in the account rules table."""
    rules = read_table(spark, data_dir, "account_rules")
    return audit.join_account_rule(join_unit_master(spark, data_dir), rules).select(
        _RULE_COLUMNS
    )


def inline_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale lines that match the proposed rules, supplied as an inline lookup table."""
    rules = lookups.inline_lookup(spark, PROPOSED_RULES, TABLE_SCHEMAS["account_rules"])
    return audit.join_account_rule(
        join_unit_master(spark, data_dir), rules, "inner"
    ).select(_RULE_COLUMNS)


def join_trade_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each trade-in to every sale line in the same segment."""
    return audit.join_trade_to_sale(
        filter_trade_lines(spark, data_dir), filter_sale_lines(spark, data_dir)
    )


def _find_all_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = Ledger.read(spark, data_dir)
    return audit.find_mismatches(ledger, audit.distinct_headers(ledger.headers))


def filter_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade-in/sale pairs with mismatched accounts, regardless of invoice status or date."""
    return _find_all_mismatches(spark, data_dir).select(
        *ISSUE_KEY, "status_code", "current_over_acc", "correct_over_acc"
    )


def project_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project mismatches of any status and date to the report columns. Void invoices have a null status."""
    return audit.project_issues(_find_all_mismatches(spark, data_dir)).select(
        "trade_key", *REPORT_COLUMNS
    )


def filter_repairable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issues that can be corrected in place."""
    return repair.filter_repairable(build_march_issues(spark, data_dir))


def semi_join_repair_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger lines that have a repairable issue, with their pre-repair values."""
    return repair.semi_join_repair_targets(
        read_table(spark, data_dir, "invoice_lines"),
        build_march_issues(spark, data_dir),
    )


def lookup_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade-in line to its new account and cost centre, which are null if no correction applies."""
    updates = repair.corrections(build_march_issues(spark, data_dir))
    trades = read_table(spark, data_dir, "invoice_lines").where("line_type = 'T'")
    return repair.join_distinct_corrections(trades, updates)


def join_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's candidate route keys (branch and salesperson) and the selected route."""
    return route_issues(spark, data_dir).select(
        *ISSUE_KEY, "salesperson", "route_key", "name", "email"
    )


def filter_invoiced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issues that need a journal entry, with their owner if they have one."""
    return worklists.filter_invoiced(route_issues(spark, data_dir))


def invoiced_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the issues that need a journal entry, returning no rows if there are none."""
    invoiced_issues = worklists.assign_to_reviewer(
        build_march_issues(spark, data_dir), SETTINGS
    )
    return digests.recipient_counts(invoiced_issues, ["email"]).select("total")


def filter_complete_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipients that have every field required to send a message."""
    return routing.filter_complete_recipients(
        routing.build_recipient_directory(route_issues(spark, data_dir))
    )


def sort_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipient's sort position."""
    return routing.sort_recipients(filter_complete_recipients(spark, data_dir)).select(
        "position", "email"
    )


def join_recipient_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issues assigned to an owner, with the email and name from the recipient directory."""
    return worklists.assign_to_owners(
        materialize_march_issues(spark, data_dir), Routing.read(spark, data_dir)
    ).drop("kind")


def recipient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and open issues per owner."""
    return digests.recipient_counts(
        join_recipient_issues(spark, data_dir), ["email", "name"]
    )


def format_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the subject, title and subtitle of each owner's digest without rendering the body."""
    owner_counts = recipient_counts(spark, data_dir).withColumn(
        "kind", lit(worklists.OWNER)
    )
    return digests.format_headings(owner_counts, SETTINGS).select(
        "email", "subject", "title", "subtitle"
    )


def sort_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's position in every worklist that contains it, including the reviewer's."""
    worklists_df = cycle.all_worklists(
        materialize_march_issues(spark, data_dir),
        Routing.read(spark, data_dir),
        SETTINGS,
    )
    return worklists_df.select("kind", "email", "position", *ISSUE_KEY)


def project_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all issues to the configured report columns."""
    return worklists.project_report_columns(
        build_march_issues(spark, data_dir), SETTINGS.wanted_columns, strict=True
    )


def aggregate_html_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each owner's HTML table without the surrounding page."""
    return digests.aggregate_html_table(
        owner_worklists(spark, data_dir), SETTINGS
    ).select("email", "table_html")


def message_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON request payload for each owner's message without queuing it."""
    digests_df = digests.build_digests(
        owner_worklists(spark, data_dir), SETTINGS, MARCH_RUN.starts_at
    )
    return digests.build_outbox(digests_df, SETTINGS).select("to_addr", "payload")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the run summary as a dry run, without applying repairs or queuing messages."""
    issues = materialize_march_issues(spark, data_dir)
    routes = Routing.read(spark, data_dir)
    return cycle.run_summary(
        issues, routes, cycle.messages_due(issues, routes, SETTINGS), MARCH_RUN
    )
