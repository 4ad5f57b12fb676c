"""Queries that apply, verify and roll back ledger corrections, standalone or within the scheduled audit cycle."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerwright.operators import repair
from ledgerwright.operators.scope import filter_ledger_to_scope
from ledgerwright.plans import cycle, repairs, schedule
from ledgerwright.plans.outputs import Outputs
from ledgerwright.plans.snapshots import create_snapshot
from ledgerwright.queries.close import (
    APRIL_RUN,
    MARCH_RUN,
    SETTINGS,
    materialize_march_issues,
    create_outputs,
)
from ledgerwright.sources.extracts import Journals, Ledger, Routing
from ledgerwright.sources.workspace import materialize, make_unique_path


def run_audit_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full audit cycle, writing the snapshot, corrected lines, worklists and outbox, and return its summary."""
    ledger = Ledger.read(spark, data_dir)
    routing = Routing.read(spark, data_dir)
    return cycle.run_audit_cycle(
        ledger, routing, MARCH_RUN, SETTINGS, make_unique_path(spark, "audit-cycle")
    )


def resume_audit_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after its repair step, restart it twice, and return the outcome of each issue.

    The restarts share only the output directory with the first attempt and read the corrected lines as the ledger.
    """
    ledger = Ledger.read(spark, data_dir)
    routing = Routing.read(spark, data_dir)
    output_dir = make_unique_path(spark, "resumed-cycle")
    cycle.AuditCycle(
        ledger, routing, MARCH_RUN, SETTINGS, Outputs(spark, output_dir)
    ).repair()
    for _ in range(2):
        corrected_ledger = replace(
            ledger, lines=Outputs(spark, output_dir).lines.read()
        )
        cycle.run_audit_cycle(
            corrected_ledger, routing, MARCH_RUN, SETTINGS, output_dir
        )
    return cycle.trace_issues(Outputs(spark, output_dir), MARCH_RUN)


def weekday_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run April's last five weekday audits on a changing ledger and return issue and repair counts per branch."""
    runs = schedule.weekday_runs(date(2024, 4, 24), APRIL_RUN.run_date)
    ledger = Ledger.read(spark, data_dir)
    journals = Journals.read(spark, data_dir)
    return schedule.run_schedule(
        ledger, journals, runs, create_outputs(spark, "weekday-runs")
    )


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair open invoices and return the persisted invoice lines."""
    return repairs.repair_ledger(
        Ledger.read(spark, data_dir), MARCH_RUN, create_outputs(spark, "repair")
    )


def apply_corrections_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt an all-or-nothing repair and return the lines that block it (empty on success)."""
    outputs = create_outputs(spark, "strict-repair")
    try:
        repairs.repair_ledger(
            Ledger.read(spark, data_dir), MARCH_RUN, outputs, strict=True
        )
    except repairs.RepairRefusedError as error:
        return error.blocking
    return repair.find_blocking_lines(outputs.issues.read())


def correction_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the keyed updates for the source ledger and the conflicts that need manual review."""
    return repairs.export_change_set(
        Ledger.read(spark, data_dir), MARCH_RUN, create_outputs(spark, "change-set")
    )


def verify_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-audit the ledger after the repair and return each issue found with its cause."""
    ledger = Ledger.read(spark, data_dir)
    issues = materialize_march_issues(spark, data_dir)
    updates = materialize(repair.corrections(issues), "corrections")
    corrected_ledger = replace(
        ledger, lines=repair.apply_account_updates(ledger.lines, updates)
    )
    return repair.verify_repair(corrected_ledger, issues, MARCH_RUN)


def guarded_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the March close corrections after April's changes and return the outcome of each."""
    ledger = Ledger.read(spark, data_dir)
    outputs = create_outputs(spark, "guarded-repair")
    create_snapshot(ledger, MARCH_RUN, outputs)
    return repairs.repair_changed_ledger(
        ledger, Journals.read(spark, data_dir), outputs, APRIL_RUN.tag
    )


def undo_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the ledger, roll back the corrections made under rule 3U, and return all originally repaired lines."""
    ledger = Ledger.read(spark, data_dir)
    outputs = create_outputs(spark, "rollback")
    scope = filter_ledger_to_scope(ledger, MARCH_RUN)
    repairs.repair_ledger(ledger, MARCH_RUN, outputs, scope=scope)
    return repairs.roll_back_rules(scope, ["3U"], outputs, "rollback")


def repair_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iterate audit and repair, and report which lines converge, stay blocked or oscillate."""
    return repair.repair_until_stable(Ledger.read(spark, data_dir))
