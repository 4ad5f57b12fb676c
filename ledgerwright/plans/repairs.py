"""Ledger repair jobs. Inputs are never modified: corrected lines are written to a separate table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerwright.concurrency import run_concurrently
from ledgerwright.operators.changes import (
    LINE_LAYOUT,
    merge_tracked,
    get_active_rows,
    table_to_tracked_rows,
)
from ledgerwright.operators.key_filters import prefilter_by_keys
from ledgerwright.operators.repair import (
    apply_corrections,
    find_blocking_lines,
    build_correction_change_set,
    corrections,
    revalidate_corrections,
    plan_rollback,
    apply_account_updates,
)
from ledgerwright.plans.outputs import Outputs
from ledgerwright.plans.snapshots import refresh_snapshot
from ledgerwright.schemas import LINE_KEY
from ledgerwright.settings import AuditRun
from ledgerwright.sources.extracts import Journals, Ledger
from ledgerwright.sources.workspace import materialize


class RepairRefusedError(Exception):
    """Raised when a strict repair aborts without changing any lines. ``blocking`` holds the offending lines."""

    def __init__(self, blocking_lines: DataFrame) -> None:
        super().__init__("repair refused: some open lines have more than one issue")
        self.blocking = blocking_lines


def repair_ledger(
    ledger: Ledger,
    run: AuditRun,
    outputs: Outputs,
    strict: bool = False,
    scope: Ledger | None = None,
) -> DataFrame:
    """Refresh the issues snapshot, then write and return the full lines table with its corrections applied.

    Lines with conflicting corrections are skipped. With ``strict``, any open line with multiple issues raises
    :class:`RepairRefusedError` instead; the snapshot is still written.
    If the run's :func:`filter_ledger_to_scope` result is available, pass it as ``scope`` to avoid redundant scans.
    """
    issues = refresh_snapshot(scope or ledger, run, outputs)
    if strict and not (blocking_lines := find_blocking_lines(issues)).isEmpty():
        raise RepairRefusedError(blocking_lines)
    return outputs.lines.supersede(apply_corrections(ledger.lines, issues), run.tag)


def export_change_set(ledger: Ledger, run: AuditRun, outputs: Outputs) -> DataFrame:
    """Write the keyed updates for the source database and the conflicts to separate tables, and return their union."""
    change_set = build_correction_change_set(refresh_snapshot(ledger, run, outputs))
    updates = outputs.updates.replace(change_set.where("outcome = 'apply'"), run.tag)
    return updates.union(
        outputs.conflicts.replace(change_set.where("outcome = 'conflict'"), run.tag)
    )


def repair_changed_ledger(
    ledger: Ledger, journals: Journals, outputs: Outputs, tag: str
) -> DataFrame:
    """Merge ``journals`` into the ledger and apply the stored snapshot's corrections that are still valid.

    Writes the resulting lines and the rejected corrections, and returns the outcome of every correction.
    """
    updates = materialize(corrections(outputs.issues.read()), "corrections")
    outcomes, merged_lines = run_concurrently(
        outputs.spark,
        lambda: materialize(
            revalidate_corrections(updates, ledger, journals), "outcomes"
        ),
        lambda: merge_tracked(
            table_to_tracked_rows(ledger.lines, LINE_LAYOUT),
            journals.lines,
            LINE_LAYOUT,
        ),
    )
    valid_updates = outcomes.where("outcome = 'applied'").selectExpr(
        *LINE_KEY, "over_acct new_acct", "over_cc new_cc"
    )
    outputs.lines.supersede(
        apply_account_updates(
            get_active_rows(merged_lines, LINE_LAYOUT), valid_updates
        ),
        tag,
    )
    outputs.refusals.replace(
        updates.join(outcomes.where("outcome <> 'applied'"), LINE_KEY), tag
    )
    return outcomes


def roll_back_rules(
    ledger: Ledger, rule_ids: Sequence[str], outputs: Outputs, tag: str
) -> DataFrame:
    """Roll back the repairs caused by ``rule_ids``, restoring the original accounts from the stored snapshot.

    Returns the current state of every repaired line, with a ``restored`` flag.
    """
    rollback_plan = materialize(
        plan_rollback(outputs.issues.read(), ledger, rule_ids), "rollback"
    )
    lines = outputs.lines.supersede(
        apply_account_updates(outputs.lines.read(), rollback_plan.where("restored")),
        tag,
    )
    trade_lines = prefilter_by_keys(
        lines.where("line_type = 'T'"), rollback_plan, LINE_KEY
    )
    return trade_lines.join(rollback_plan, LINE_KEY).select(
        *LINE_KEY, "restored", "over_acct", "over_cc"
    )
