"""DuckDB reference queries for :mod:`ledgerwright.queries.decoding`."""

from ledgerwright.queries.close_sql import (
    INVOICE,
    ISSUE_KEY_SQL,
    LINE_KEY_SQL,
    STATUS,
    WITH_LEDGER,
    decoded,
    strip_sql,
)
from ledgerwright.queries.reporting_sql import (
    STATUS_COLOR_SQL,
    PROFILE_DIGESTS,
    escape_html_sql,
)

COMPOSITE_KEY = f"{WITH_LEDGER} SELECT {LINE_KEY_SQL}, concat({LINE_KEY_SQL}) AS joined_key FROM lines"

COMPOSE_ACCOUNT = f"""{WITH_LEDGER}
SELECT {LINE_KEY_SQL}, rtrim(rpad(sale_acct, 5, ' ') || sale_cc, ' ') AS sale_acc,
    rtrim(rpad(over_acct, 5, ' ') || over_cc, ' ') AS over_acc
FROM lines"""

EXPECTED_ACCOUNT = f"{WITH_LEDGER} SELECT {LINE_KEY_SQL}, sale_cc, correct_over_acc FROM sales WHERE acct_prefix IS NOT NULL"

SPLIT_ACCOUNT = f"""{WITH_LEDGER}
SELECT {ISSUE_KEY_SQL}, correct_over_acc, correct_over_acc[1:5] AS new_acct, correct_over_acc[6:8] AS new_cc FROM found"""

ESCAPE_CELL = f"{WITH_LEDGER} SELECT {LINE_KEY_SQL}, stock_no, {escape_html_sql('stock_no')} AS cell FROM lines"

DECODE_STATUS = (
    f"{WITH_LEDGER} SELECT {INVOICE}, status_code, {STATUS} AS status FROM headers"
)

NORMALIZE_STATUS = f"SELECT {INVOICE}, status, lower(coalesce(status, '')) AS status_key FROM ({DECODE_STATUS})"

STATUS_RANK = f"""{WITH_LEDGER}
SELECT {ISSUE_KEY_SQL}, status, list_position(['P', 'R', 'I'], status_code)::INT AS status_rank, {STATUS_COLOR_SQL} AS color FROM found"""

YMD_TO_DATE = f"{WITH_LEDGER} SELECT {INVOICE}, invoice_ymd, {decoded('invoice_ymd')} AS invoice_date FROM headers"

LOOKBACK_CUTOFF = f"""{WITH_LEDGER}
SELECT {INVOICE}, invoice_ymd, 20240301 AS cutoff_ymd, coalesce(invoice_ymd >= 20240301, false) AS within_lookback
FROM headers"""

CLEAN_EMAIL = f"{WITH_LEDGER} SELECT {ISSUE_KEY_SQL}, email, address FROM routed"

CLEAN_NAME = f"""{WITH_LEDGER}
SELECT {ISSUE_KEY_SQL}, name, coalesce(nullif({strip_sql("name")}, ''), address) AS offered_name FROM routed"""

CLEAN_ADDRESS_LIST = (
    f"SELECT profile, email, total AS issues, cc FROM ({PROFILE_DIGESTS})"
)
