"""Worklists for manual review of the trade-ins that the audit silently skips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from ledgerwright.functions.statuses import INVOICED_CODE, decode_status
from ledgerwright.functions.text import clean_email
from ledgerwright.operators.pairs import build_trade_sale_pairs
from ledgerwright.operators.routing import route_issues
from ledgerwright.operators.worklists import build_worklists
from ledgerwright.schemas import ISSUE_KEY
from ledgerwright.settings import AuditRun, ReportSettings
from ledgerwright.sources.extracts import Ledger, Routing
from ledgerwright.sources.workspace import materialize

UNROUTED = "unrouted"

_DETAIL_COLUMNS = [
    "verdict",
    "trade_in",
    "sold_unit",
    "salesperson",
    "current_over_acc",
    "correct_over_acc",
]


def build_unaudited_worklists(
    ledger: Ledger, routing: Routing, run: AuditRun, settings: ReportSettings
) -> DataFrame:
    """Build a worklist per ``owner`` of pairs that cannot be audited or are miscoded on an out-of-scope invoice.

    Trade-ins without an account and invoices that have aged out are excluded. Unknown status codes are passed
    through and ranked last, except that a mistyped ``p`` is displayed and ranked as ``pending``.
    """
    pairs = build_trade_sale_pairs(ledger, run).where(
        f"""verdict NOT IN ('correct', 'blank_account')
        AND if(in_scope, verdict <> 'miscoded', NOT status_code <=> '{INVOICED_CODE}')"""
    )
    status = coalesce(
        decode_status("status_code"),
        expr("if(status_code = 'p', 'pending', status_code)"),
    )
    cleaned_routing = Routing(
        routing.routes.withColumn("email", clean_email("email")), routing.overrides
    )
    routed_pairs = route_issues(pairs, cleaned_routing).select(
        coalesce("email", lit(UNROUTED)).alias("owner"),
        *ISSUE_KEY,
        status.alias("status"),
        *_DETAIL_COLUMNS,
    )
    worklists = build_worklists(
        materialize(routed_pairs, "unaudited"),
        settings,
        lists=["owner"],
        ties=ISSUE_KEY,
    )
    return worklists.select(
        "owner",
        "position",
        *ISSUE_KEY,
        "status",
        "status_rank",
        "color",
        *_DETAIL_COLUMNS,
    )
