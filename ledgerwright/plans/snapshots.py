"""Maintain the issues snapshot: the latest run's issues, used as input by both the repair and the reports.

The snapshot must be materialized. A lazy audit DataFrame would be re-evaluated after the repair, and
would then omit the repaired lines that it should report.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from ledgerwright.functions.statuses import is_invoiced, is_open
from ledgerwright.operators.audit import audit_accounts
from ledgerwright.operators.changes import ledger_part
from ledgerwright.plans.outputs import Outputs
from ledgerwright.schemas import INVOICE_KEY
from ledgerwright.settings import AuditRun
from ledgerwright.sources.conform import rtrim_columns
from ledgerwright.sources.extracts import Journals, Ledger
from ledgerwright.sources.task_sizes import bounded_tasks
from ledgerwright.sources.workspace import discarding_intermediates, materialize


def create_snapshot(ledger: Ledger, run: AuditRun, outputs: Outputs) -> DataFrame:
    """Create the issues table from an audit. Raises ``FileExistsError`` if the table already exists."""
    return outputs.issues.create(audit_accounts(ledger, run), run.tag)


def refresh_snapshot(ledger: Ledger, run: AuditRun, outputs: Outputs) -> DataFrame:
    """Overwrite the issues table with this run's issues, keeping no history."""
    return outputs.issues.supersede(audit_accounts(ledger, run), run.tag)


def invoices_to_audit(*tables: DataFrame) -> DataFrame:
    """Return the distinct invoice keys across ``tables``, materialized because they are used to filter several tables."""
    invoice_keys = reduce(
        DataFrame.union, (table.select(INVOICE_KEY) for table in tables)
    )
    return materialize(rtrim_columns(invoice_keys).distinct(), "invoices-to-audit")


def filter_undated_invoiced(issues: DataFrame) -> DataFrame:
    """Return invoiced issues with an invalid numeric date. Only the header can determine whether they have aged out."""
    return issues.where(is_invoiced() & isnull("invoice_date"))


def carry_forward_issues(
    issues: DataFrame, reaudited_invoices: DataFrame, run: AuditRun
) -> DataFrame:
    """Return an earlier run's issues that are still in scope for ``run``, excluding those on re-audited invoices."""
    in_scope_issues = issues.where(is_open() | (col("invoice_date") >= run.cutoff))
    return in_scope_issues.join(reaudited_invoices, INVOICE_KEY, "left_anti")


def update_snapshot(
    ledger: Ledger,
    journals: Journals,
    previous_run: AuditRun,
    run: AuditRun,
    outputs: Outputs,
) -> DataFrame:
    """Incrementally update the snapshot of ``ledger`` from ``previous_run``, auditing only what has changed."""
    if run.cutoff < previous_run.cutoff:
        raise ValueError(
            f"a cutoff of {run.cutoff} reaches behind the stored snapshot's, and needs a full refresh"
        )
    previous_issues = outputs.issues.read(previous_run.tag)
    with discarding_intermediates(outputs.spark), bounded_tasks(ledger.lines):
        invoices = invoices_to_audit(
            journals.lines, journals.headers, filter_undated_invoiced(previous_issues)
        )
        new_issues = audit_accounts(ledger_part(ledger, journals, invoices), run)
        return outputs.issues.supersede(
            new_issues.unionByName(
                carry_forward_issues(previous_issues, invoices, run)
            ),
            run.tag,
        )
