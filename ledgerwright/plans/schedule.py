"""Scheduled incremental runs that ingest source changes into a shared working ledger.

Each run appends the day's changes and its own repairs to the stored working ledger, and reads back only the invoices
that need re-auditing. Its cost therefore scales with the daily change volume rather than the size of the ledger.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, when

from ledgerwright.concurrency import run_concurrently
from ledgerwright.functions.dates import timestamp_ntz_literal
from ledgerwright.functions.statuses import is_invoiced, is_open
from ledgerwright.operators.audit import audit_accounts, in_scope
from ledgerwright.operators.repair import (
    corrections,
    filter_repairable,
    aggregate_issues_by_line,
)
from ledgerwright.plans.outputs import Outputs
from ledgerwright.plans.snapshots import (
    invoices_to_audit,
    carry_forward_issues,
    filter_undated_invoiced,
)
from ledgerwright.plans.working import WorkingLedger
from ledgerwright.settings import AuditRun
from ledgerwright.sources.extracts import Journals, Ledger
from ledgerwright.sources.task_sizes import bounded_tasks
from ledgerwright.sources.workspace import discarding_intermediates

_SATURDAY_WEEKDAY = 5


def weekday_runs(
    start_date: date, end_date: date, lookback_days: int = 30
) -> list[AuditRun]:
    """Return one run per weekday (Monday to Friday) from ``start_date`` to ``end_date``, inclusive."""
    days = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [
        AuditRun(day, lookback_days)
        for day in days
        if day.weekday() < _SATURDAY_WEEKDAY
    ]


def summarize_by_branch(issues: DataFrame, run: AuditRun) -> DataFrame:
    """Count the run's issues and its repaired and skipped lines for each branch code that has issues."""
    has_agreed_account = isnotnull("agreed_acc")
    return (
        aggregate_issues_by_line(issues, also=["status"])
        .groupBy(lit(run.run_date).alias("run_date"), "branch")
        .agg(
            F.sum("issues").alias("issues"),
            F.sum(when(is_invoiced(), col("issues")).otherwise(0)).alias(
                "invoiced_issues"
            ),
            count_if(is_open() & has_agreed_account).alias("lines_repaired"),
            count_if(is_open() & ~has_agreed_account).alias("lines_skipped"),
        )
    )


def working_ledger(extract: Ledger, outputs: Outputs) -> WorkingLedger:
    """Return the working ledger shared by all runs that use this output folder."""
    return WorkingLedger(extract, f"{outputs.folder}/working_ledger")


def _get_incremental_changes(
    journals: Journals, previous_run: AuditRun | None, run: AuditRun
) -> Journals:
    """Return the changes made since the previous run, plus older, late-arriving changes that it may have missed."""
    is_due = col("changed_at") <= timestamp_ntz_literal(run.starts_at)
    if previous_run:
        watermark = timestamp_ntz_literal(previous_run.starts_at)
        is_due &= (col("changed_at") > watermark) | (col("captured_at") > watermark)
    return Journals(journals.lines.where(is_due), journals.headers.where(is_due))


def _run(
    extract: Ledger,
    ledger: WorkingLedger,
    changes: Journals,
    previous_run: AuditRun | None,
    run: AuditRun,
    outputs: Outputs,
) -> None:
    """Execute one run. The first audits its full scope; later runs audit only what has been changed or repaired."""
    pre_repair_tag = f"{run.tag}-before-repair"
    if previous_run:
        previous_issues = outputs.issues.read(previous_run.tag)
        audit_candidates = [
            filter_repairable(previous_issues),
            filter_undated_invoiced(previous_issues),
        ]
    else:
        audit_candidates = [extract.headers.where(in_scope(run))]
    invoices, _ = run_concurrently(
        outputs.spark,
        lambda: invoices_to_audit(changes.lines, changes.headers, *audit_candidates),
        lambda: ledger.take(changes, pre_repair_tag),
    )

    ledger_subset = ledger.part(invoices, pre_repair_tag)
    current_issues = audit_accounts(ledger_subset, run)
    if previous_run:
        current_issues = current_issues.unionByName(
            carry_forward_issues(previous_issues, invoices, run)
        )
    issues = outputs.issues.replace(current_issues, run.tag)

    ledger.repair(ledger_subset, corrections(issues), run.tag)
    outputs.branch_summaries.append(summarize_by_branch(issues, run), run.tag)


def run_schedule(
    extract: Ledger, journals: Journals, runs: Sequence[AuditRun], outputs: Outputs
) -> DataFrame:
    """Execute the pending runs in order and return the summaries of all runs so far.

    A run is complete once its summary is written. An incomplete run restarts from the previous run's state.
    All runs that share an output folder must use the same lookback.
    """
    completed_tags = [version.tag for version in outputs.branch_summaries.versions()]
    ledger = working_ledger(extract, outputs)
    for run in runs:
        if run.tag in completed_tags:
            continue
        previous_run = (
            replace(run, run_date=date.fromisoformat(completed_tags[-1]))
            if completed_tags
            else None
        )
        if previous_run and previous_run.run_date > run.run_date:
            raise ValueError(
                f"the working ledger is already at {previous_run.tag}, after {run.tag}"
            )
        with discarding_intermediates(outputs.spark), bounded_tasks(extract.lines):
            _run(
                extract,
                ledger,
                _get_incremental_changes(journals, previous_run, run),
                previous_run,
                run,
                outputs,
            )
        outputs.issues.expire()
        completed_tags.append(run.tag)
    return outputs.branch_summaries.read()
