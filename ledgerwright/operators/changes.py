"""Merge a change data capture (CDC) journal of inserts, updates and deletes into a table.

Each change contains the full row. Conflicts on a key are resolved last-write-wins by ``changed_at``,
regardless of arrival order, with ``change_id`` as the tiebreaker.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from ledgerwright.concurrency import run_concurrently
from ledgerwright.functions.statuses import INVOICED_CODE
from ledgerwright.operators.audit import (
    filter_sale_lines,
    find_mismatches,
    filter_table_by_invoices,
    prefilter_records_by_invoices,
    prefilter_units,
)
from ledgerwright.operators.repeats import one_row_per_key
from ledgerwright.schemas import (
    HEADER_VALUES,
    INVOICE_KEY,
    ISSUE_KEY,
    LINE_KEY,
    LINE_VALUES,
)
from ledgerwright.sources.conform import rtrim_columns
from ledgerwright.sources.extracts import Journals, Ledger
from ledgerwright.sources.task_sizes import bounded_tasks
from ledgerwright.sources.workspace import materialize

IS_POSTING = f"status_code = '{INVOICED_CODE}' AND change_type <> 'D'"


@dataclass(frozen=True)
class TableLayout:
    """The key and value columns of a journalled table."""

    key: list[str]
    values: list[str]

    @property
    def columns(self) -> list[str]:
        return [*self.key, *self.values]


LINE_LAYOUT = TableLayout(LINE_KEY, LINE_VALUES)
HEADER_LAYOUT = TableLayout(INVOICE_KEY, HEADER_VALUES)


def table_to_tracked_rows(table: DataFrame, layout: TableLayout) -> DataFrame:
    """Convert a table snapshot to *tracked* rows with no changes applied.

    A tracked row stores the ``changed_at`` and ``change_id`` of its last write, and is kept as a ``deleted``
    tombstone when removed. This stops a late-arriving older change from overwriting or restoring it.
    """
    return rtrim_columns(table.select(layout.columns)).selectExpr(
        "*",
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "bigint(NULL) AS change_id",
        "false AS deleted",
    )


def changes_to_tracked_rows(changes: DataFrame, layout: TableLayout) -> DataFrame:
    """Convert each change to a tracked row, turning deletes into tombstones."""
    value_exprs = [
        f"if(change_type = 'D', NULL, {name}) AS {name}" for name in layout.values
    ]
    return rtrim_columns(
        changes.selectExpr(
            *layout.key,
            *value_exprs,
            "changed_at",
            "change_id",
            "change_type = 'D' AS deleted",
        )
    )


def get_latest_rows(
    tracked: DataFrame, layout: TableLayout, *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key, plus ``extra_aggs``. Uses an aggregation so that hot keys combine map-side."""
    state = struct("changed_at", "change_id", "deleted", *layout.values)
    return (
        tracked.groupBy(layout.key)
        .agg(F.max(state).alias("state"), *extra_aggs)
        .select("*", "state.*")
        .drop("state")
    )


def merge_tracked(
    tracked: DataFrame, changes: DataFrame, layout: TableLayout
) -> DataFrame:
    """Merge a batch of changes into tracked rows. The merge is idempotent and independent of batch order."""
    candidates = tracked.unionByName(changes_to_tracked_rows(changes, layout))
    return one_row_per_key(
        candidates,
        layout.key,
        choose=lambda versions: get_latest_rows(versions, layout),
    )


def get_active_rows(tracked: DataFrame, layout: TableLayout) -> DataFrame:
    """Return the current table state, without tombstones or tracking columns."""
    return tracked.where("NOT deleted").select(layout.columns)


def merge_changes(
    table: DataFrame, changes: DataFrame, layout: TableLayout
) -> DataFrame:
    """Return a view of ``table`` with ``changes`` applied, preserving predicate pushdown to the scans.

    All changes must be newer than the table. Unchanged rows are not deduplicated.
    To rewrite a whole table, use :func:`merge_tracked`.
    """
    latest_changes = get_latest_rows(changes_to_tracked_rows(changes, layout), layout)
    unchanged = rtrim_columns(table.select(layout.columns)).join(
        latest_changes, layout.key, "left_anti"
    )
    return unchanged.unionByName(get_active_rows(latest_changes, layout))


def merge_journals(ledger: Ledger, journals: Journals) -> Ledger:
    """Apply the line and header journals to the ledger."""
    return replace(
        ledger,
        lines=merge_changes(ledger.lines, journals.lines, LINE_LAYOUT),
        headers=merge_changes(ledger.headers, journals.headers, HEADER_LAYOUT),
    )


def filter_journals_by_invoices(journals: Journals, invoices: DataFrame) -> Journals:
    """Filter both journals to the changes for ``invoices``."""
    return Journals(
        filter_table_by_invoices(journals.lines.drop("remark"), invoices),
        filter_table_by_invoices(journals.headers, invoices),
    )


def _restrict_ledger_to_invoices(
    ledger: Ledger, line_changes: DataFrame, invoices: DataFrame
) -> Ledger:
    """Filter the ledger to the sale and trade-in lines of ``invoices``, with changes applied, and the units sold.

    Duplicates and a few lines from other invoices may remain; the downstream audit drops both.
    """
    merged = merge_changes(
        prefilter_records_by_invoices(
            rtrim_columns(ledger.lines, only=INVOICE_KEY), invoices
        ),
        line_changes,
        LINE_LAYOUT,
    )
    lines = materialize(merged.where("line_type IN ('L', 'T')"), "lines-to-audit")
    return replace(
        ledger,
        lines=lines,
        units=prefilter_units(ledger.units, filter_sale_lines(lines)),
    )


def ledger_part(ledger: Ledger, journals: Journals, invoices: DataFrame) -> Ledger:
    """Return the ledger subset needed to audit ``invoices``, with ``journals`` applied.

    The journals must contain changes for those invoices only. Stored tables are scanned and filtered once, so
    subsequent merging, deduplication and pairing scale with the selected invoices rather than the full ledger.
    """
    merged_headers = merge_changes(
        filter_table_by_invoices(ledger.headers, invoices),
        journals.headers,
        HEADER_LAYOUT,
    )
    with bounded_tasks(ledger.lines):
        ledger_subset, headers = run_concurrently(
            invoices.sparkSession,
            lambda: _restrict_ledger_to_invoices(ledger, journals.lines, invoices),
            lambda: materialize(merged_headers, "headers-to-audit"),
        )
    return replace(ledger_subset, headers=headers)


def posted_while_miscoded(ledger: Ledger, journals: Journals) -> DataFrame:
    """Audit each newly invoiced deal as of its first posting to find incorrect accounts that were posted."""
    posting_changes = rtrim_columns(journals.headers.where(IS_POSTING))
    postings = materialize(
        posting_changes.groupBy(INVOICE_KEY).agg(expr("min(changed_at) AS posted_at")),
        "postings",
    )
    prior_changes = (
        filter_journals_by_invoices(journals, postings)
        .lines.join(postings, INVOICE_KEY)
        .where("changed_at <= posted_at")
    )
    return find_mismatches(
        _restrict_ledger_to_invoices(ledger, prior_changes, postings),
        postings,
        ["sold_seq", "sold_unit"],
    ).select(
        *ISSUE_KEY,
        "posted_at",
        "trade_in",
        "sold_unit",
        "current_over_acc",
        "correct_over_acc",
    )
