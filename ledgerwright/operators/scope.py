"""Materialize the in-scope subset of the ledger so that downstream steps do not each scan the full history."""

from dataclasses import replace

from ledgerwright.operators.audit import in_scope, prefilter_records_by_invoices
from ledgerwright.settings import AuditRun
from ledgerwright.sources.conform import rtrim_columns
from ledgerwright.sources.extracts import Ledger
from ledgerwright.sources.workspace import materialize


def filter_ledger_to_scope(ledger: Ledger, run: AuditRun) -> Ledger:
    """Filter the ledger to a run's in-scope headers and their sold and trade-in lines, scanning each table once.

    The audit result is the same as for the full ledger. Duplicates are kept, and a few out-of-scope lines may remain.
    """
    headers = materialize(
        rtrim_columns(ledger.headers.where(in_scope(run))), "headers-in-scope"
    )
    lines = prefilter_records_by_invoices(
        rtrim_columns(ledger.lines.where("line_type IN ('L', 'T')")), headers
    )
    return replace(ledger, lines=materialize(lines, "lines-in-scope"), headers=headers)
