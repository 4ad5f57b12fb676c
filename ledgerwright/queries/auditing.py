"""Queries that detect miscoded trade-ins, maintain the issues snapshot and analyse audit coverage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerwright.analytics import coverage, workload
from ledgerwright.operators import changes, pairs
from ledgerwright.plans import snapshots
from ledgerwright.plans.backfill import HistoryBackfill
from ledgerwright.queries.close import (
    APRIL_RUN,
    MARCH_RUN,
    build_march_issues,
    materialize_march_issues,
    create_outputs,
)
from ledgerwright.settings import AuditRun
from ledgerwright.sources.extracts import Journals, Ledger, read_tables
from ledgerwright.sources.workspace import make_unique_path

# Proposed account rule changes: (rule_id, sold_type, acct_prefix) rows to upsert, and rule IDs to delete.
PROPOSED_RULES = [
    ("9N", "NEW OTHER", "479009"),
    ("1R", "RENTAL TILLAGE", "490501"),
    ("3U", "USED HAY", "485103"),
]
WITHDRAWN_RULES = ["8U"]


def audit_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade-ins whose allowance account does not match a unit sold on their segment, with the correct account."""
    return build_march_issues(spark, data_dir)


def create_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the issues table and return its stored contents."""
    return snapshots.create_snapshot(
        Ledger.read(spark, data_dir),
        MARCH_RUN,
        create_outputs(spark, "create-snapshot"),
    )


def refresh_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the March issues table, overwrite it with the 10 April run and return the result."""
    ledger = Ledger.read(spark, data_dir)
    outputs = create_outputs(spark, "refresh-snapshot")
    snapshots.create_snapshot(ledger, MARCH_RUN, outputs)
    return snapshots.refresh_snapshot(ledger, AuditRun(date(2024, 4, 10)), outputs)


def incremental_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the March issues table to the end of April by auditing only the changed invoices."""
    ledger = Ledger.read(spark, data_dir)
    outputs = create_outputs(spark, "incremental-audit")
    snapshots.create_snapshot(ledger, MARCH_RUN, outputs)
    return snapshots.update_snapshot(
        ledger, Journals.read(spark, data_dir), MARCH_RUN, APRIL_RUN, outputs
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the March and April month-end issues, classifying each as new, changed, unchanged, resolved or aged out."""
    journals = Journals.read(spark, data_dir)
    old_issues = materialize_march_issues(spark, data_dir)
    # An unchanged invoice with no previous issue cannot have a new one, so it can be skipped.
    invoices = snapshots.invoices_to_audit(journals.lines, journals.headers, old_issues)
    current_ledger = changes.ledger_part(
        Ledger.read(spark, data_dir), journals, invoices
    )
    return workload.snapshot_diff(old_issues, current_ledger, APRIL_RUN)


def backfill_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the issues for all invoiced history, partitioned by accounting month."""
    return HistoryBackfill(
        Ledger.read(spark, data_dir), MARCH_RUN, make_unique_path(spark, "backfill")
    ).complete()


def posted_while_miscoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account mismatches on April's invoices as of their posting time."""
    return changes.posted_while_miscoded(
        Ledger.read(spark, data_dir), Journals.read(spark, data_dir)
    )


def sold_line_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sold line with its unit, its rule and the expected allowance account."""
    return pairs.resolve_sold_line_accounts(
        *read_tables(spark, data_dir, "invoice_lines", "units", "account_rules")
    )


def trade_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit verdict for every trade-in, including the reason when it cannot be evaluated."""
    return pairs.build_trade_sale_pairs(Ledger.read(spark, data_dir), MARCH_RUN)


def audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of in-scope trade-ins that the audit can evaluate, per branch."""
    return coverage.audit_coverage(Ledger.read(spark, data_dir), MARCH_RUN)


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rule usage, including sale types with no matching rule and unused rules."""
    return coverage.rule_usage(
        *read_tables(spark, data_dir, "invoice_lines", "units", "account_rules")
    )


def ambiguous_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments whose sold units map to different accounts."""
    return coverage.ambiguous_segments(Ledger.read(spark, data_dir), MARCH_RUN)


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issues that the proposed rule changes would raise, clear or redirect to another account."""
    ledger = Ledger.read(spark, data_dir)
    updated_rules = coverage.edit_rules(ledger.rules, PROPOSED_RULES, WITHDRAWN_RULES)
    return coverage.rule_change_impact(ledger, updated_rules, MARCH_RUN)


def lookback_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoiced miscodings reported and missed by lookback windows from three days to a year."""
    return coverage.lookback_sensitivity_analysis(
        Ledger.read(spark, data_dir), MARCH_RUN.run_date, [3, 30, 90, 365]
    )


def mine_account_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer account rules from invoiced history and compare them with the current rules."""
    return coverage.mine_account_rules(Ledger.read(spark, data_dir))
