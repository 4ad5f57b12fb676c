"""Audit, repair and report on trade-in allowance accounts in an invoice ledger using Spark."""

from ledgerwright.operators.audit import audit_accounts
from ledgerwright.operators.repair import apply_corrections
from ledgerwright.operators.routing import route_issues
from ledgerwright.plans.outputs import Outputs
from ledgerwright.session import build_session
from ledgerwright.settings import AuditRun, ReportSettings
from ledgerwright.sources.extracts import Journals, Ledger, Routing

__all__ = [
    "AuditRun",
    "Journals",
    "Ledger",
    "Outputs",
    "ReportSettings",
    "Routing",
    "apply_corrections",
    "audit_accounts",
    "build_session",
    "route_issues",
]
