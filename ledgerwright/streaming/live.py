"""An issues table updated incrementally from the header and line change feeds instead of being rebuilt daily."""

from dataclasses import replace

from pyspark.sql import DataFrame

from ledgerwright.operators.audit import audit_accounts
from ledgerwright.operators.changes import HEADER_LAYOUT, LINE_LAYOUT
from ledgerwright.operators.scope import filter_ledger_to_scope
from ledgerwright.plans.snapshots import invoices_to_audit
from ledgerwright.plans.working import WorkingLedger
from ledgerwright.schemas import INVOICE_KEY
from ledgerwright.settings import AuditRun
from ledgerwright.sources.conform import rtrim_columns
from ledgerwright.sources.extracts import Journals, Ledger
from ledgerwright.sources.tables import StoredTable
from ledgerwright.sources.workspace import discarding_intermediates
from ledgerwright.streaming.sinks import StreamJob, for_each_materialized_batch

_CHANGE_METADATA_COLUMNS = ["change_id", "changed_at", "change_type"]


def _filter_sale_and_trade_lines(lines: DataFrame) -> DataFrame:
    return lines.where("rtrim(line_type) IN ('L', 'T')")


def live_issues(
    change_feeds: Journals, ledger: Ledger, run: AuditRun, output_dir: str
) -> StreamJob:
    """Bootstrap the issues table from the stored ledger, then re-audit the invoices affected by each micro-batch.

    Changes are applied to a working ledger, from which only the affected invoices are read back. Lines may therefore
    arrive before their header, and applying a change is idempotent. The working ledger holds only sale and trade-in
    lines, so batches do not have to scan other line types.
    """
    working_ledger = WorkingLedger(
        replace(ledger, lines=_filter_sale_and_trade_lines(ledger.lines)),
        f"{output_dir}/ledger",
    )
    issues_table = StoredTable(
        ledger.lines.sparkSession, f"{output_dir}/result", INVOICE_KEY
    )
    if not issues_table.exists():
        with discarding_intermediates(issues_table.spark):
            issues_table.create(
                audit_accounts(filter_ledger_to_scope(ledger, run), run), run.tag
            )
    changes = rtrim_columns(
        change_feeds.lines.selectExpr(
            *_CHANGE_METADATA_COLUMNS, *LINE_LAYOUT.columns, "true AS of_line"
        ).unionByName(
            change_feeds.headers.selectExpr(
                *_CHANGE_METADATA_COLUMNS, *HEADER_LAYOUT.columns, "false AS of_line"
            ),
            allowMissingColumns=True,
        )
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        working_ledger.take(
            Journals(
                _filter_sale_and_trade_lines(batch_df.where("of_line")),
                batch_df.where("NOT of_line"),
            ),
            tag,
        )
        affected_invoices = invoices_to_audit(batch_df)
        issues_table.upsert(
            audit_accounts(working_ledger.part(affected_invoices, tag), run),
            tag,
            affected_invoices,
        )

    return StreamJob(
        for_each_materialized_batch(changes, write_batch), output_dir, issues_table.read
    )
