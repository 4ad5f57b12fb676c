"""DuckDB reference SQL for the queries in :mod:`ledgerwright.queries.steps`."""

from ledgerwright.queries.auditing_sql import PROPOSED_RULE_ROWS
from ledgerwright.queries.close_sql import (
    INVOICE,
    ISSUE_KEY_SQL,
    ISSUE_COLUMNS,
    LINE_KEY_SQL,
    REPORT_COLUMNS,
    WITH_LEDGER,
    sales_sql,
)
from ledgerwright.queries.repairing_sql import RUN_AUDIT_CYCLE
from ledgerwright.queries.reporting_sql import (
    JOURNAL_LIST,
    OWNER_DIGEST_CONTENT,
    RECIPIENT_DIRECTORY,
)

FILTER_SALE_LINES = f"{WITH_LEDGER} SELECT {LINE_KEY_SQL}, stock_no, sale_acct, sale_cc FROM lines WHERE line_type = 'L'"

FILTER_TRADE_LINES = f"""{WITH_LEDGER}
SELECT {LINE_KEY_SQL}, stock_no, over_acct, over_cc FROM lines WHERE line_type = 'T' AND over_acct <> ''"""

FILTER_AUDIT_SCOPE = f"""{WITH_LEDGER}
SELECT * FROM headers WHERE status_code IN ('P', 'R') OR (status_code = 'I' AND invoice_ymd >= 20240301)"""

JOIN_INVOICE_HEADER = f"""{WITH_LEDGER}
SELECT {LINE_KEY_SQL}, stock_no, over_acct, over_cc, status_code, invoice_ymd
FROM lines JOIN headers USING ({INVOICE}) WHERE line_type = 'T' AND over_acct <> ''"""

JOIN_UNIT_MASTER = f"""{WITH_LEDGER}
SELECT company, division, stock_no, branch, invoice, segment, line_type, seq, sale_acct, sale_cc, unit_type,
    salesperson, has_unit
FROM sales"""

JOIN_ACCOUNT_RULE = (
    f"{WITH_LEDGER} SELECT {LINE_KEY_SQL}, rule_key, sold_type, acct_prefix FROM sales"
)

INLINE_LOOKUP = f"""{WITH_LEDGER},
proposed AS ({PROPOSED_RULE_ROWS})
SELECT {LINE_KEY_SQL}, rule_key, sold_type, acct_prefix FROM ({sales_sql("lines", "proposed")}) WHERE acct_prefix IS NOT NULL"""

JOIN_TRADE_TO_SALE = f"""{WITH_LEDGER}
SELECT {LINE_KEY_SQL}, trade_in, over_acct, over_cc, current_over_acc, sold_seq, sold_unit, sale_acct, sale_cc
FROM all_pairs WHERE over_acct <> ''"""

FILTER_MISMATCH = f"""{WITH_LEDGER}
SELECT {ISSUE_KEY_SQL}, status_code, current_over_acc, correct_over_acc FROM judged WHERE wrong"""

PROJECT_ISSUES = (
    f"{WITH_LEDGER} SELECT trade_key, {REPORT_COLUMNS} FROM judged WHERE wrong"
)

FILTER_REPAIRABLE = (
    f"{WITH_LEDGER} SELECT {ISSUE_COLUMNS} FROM found WHERE status <> 'Invoiced'"
)

SEMI_JOIN_REPAIR_TARGETS = (
    f"{WITH_LEDGER} SELECT * FROM lines SEMI JOIN change_set USING ({LINE_KEY_SQL})"
)

LOOKUP_CORRECTION = f"""{WITH_LEDGER}
SELECT lines.*, new_acct, new_cc FROM lines LEFT JOIN change_set USING ({LINE_KEY_SQL}) WHERE line_type = 'T'"""

JOIN_ROUTE = f"{WITH_LEDGER} SELECT {ISSUE_KEY_SQL}, salesperson, route_key, name, email FROM routed"

FILTER_INVOICED = f"{WITH_LEDGER} SELECT {ISSUE_COLUMNS}, route_key, name, email FROM routed WHERE status = 'Invoiced'"

INVOICED_COUNT = f"{WITH_LEDGER} SELECT count(*) AS total FROM found WHERE status = 'Invoiced' HAVING count(*) > 0"

FILTER_COMPLETE_RECIPIENTS = (
    f"SELECT email, name, role, branch FROM ({RECIPIENT_DIRECTORY})"
)

SORT_RECIPIENTS = f"SELECT position, email FROM ({RECIPIENT_DIRECTORY})"

JOIN_RECIPIENT_ISSUES = f"{WITH_LEDGER} SELECT email, {ISSUE_COLUMNS}, name FROM listed"

RECIPIENT_COUNTS = (
    f"SELECT email, name, total, auto_fixed FROM ({OWNER_DIGEST_CONTENT})"
)

FORMAT_HEADINGS = (
    f"SELECT email, subject, title, subtitle FROM ({OWNER_DIGEST_CONTENT})"
)

SORT_BY_PRIORITY = f"""{WITH_LEDGER}
SELECT 'owner' AS kind, email, position, {ISSUE_KEY_SQL} FROM listed
UNION ALL
SELECT 'reviewer', 'reviewer@example.com', position, {ISSUE_KEY_SQL} FROM ({JOURNAL_LIST})"""

PROJECT_REPORT_COLUMNS = f"{WITH_LEDGER} SELECT {REPORT_COLUMNS} FROM found"

AGGREGATE_HTML_TABLE = f"SELECT email, table_html FROM ({OWNER_DIGEST_CONTENT})"

RUN_SUMMARY = RUN_AUDIT_CYCLE
