"""DuckDB reference SQL for the queries in :mod:`ledgerwright.queries.reporting`.

The two ``_CONTENT`` queries omit ``html_body`` because the page wrapping a digest's table is only presentation.
"""

from ledgerwright.queries.close_sql import (
    INVOICE,
    ISSUE_KEY_SQL,
    ISSUE_COLUMNS,
    LINE_KEY_SQL,
    REPORT_COLUMNS,
    WITH_LEDGER,
    address,
    strip_sql,
)


def escape_html_sql(value: str) -> str:
    """Return a SQL expression that HTML-escapes ``value``, rendering null as an empty string."""
    return f"""coalesce({value}::VARCHAR, '').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
        .replace('"', '&quot;').replace('''', '&#x27;')"""


def _normalize_status_sql(status: str) -> str:
    return f"replace(replace(lower({strip_sql(status)}), '_', '-'), '  ', ' ')"


STATUS_COLOR_SQL = "CASE status WHEN 'Invoiced' THEN '#F5B7B1' WHEN 'Released' THEN '#F5D3B1' ELSE '#F5ECB1' END"
_HEADER_CELLS_HTML = "".join(
    f"<th>{name.upper()}</th>" for name in REPORT_COLUMNS.split(", ")
)
_CELLS = " || ".join(
    f"'<td>' || {escape_html_sql(name)} || '</td>'"
    for name in REPORT_COLUMNS.split(", ")
)
TABLE_HTML = f"""'<table><thead><tr>{_HEADER_CELLS_HTML}</tr></thead><tbody>'
    || string_agg('<tr style="background-color: ' || {STATUS_COLOR_SQL} || ';">' || {_CELLS} || '</tr>', '' ORDER BY position)
    || '</tbody></table>'"""

JOURNAL_LIST = """
SELECT *, row_number() OVER (ORDER BY invoice DESC, trade_key, sold_unit, sold_seq) AS position
FROM found WHERE status = 'Invoiced'"""

ROUTE_ISSUES = (
    f"{WITH_LEDGER} SELECT {ISSUE_COLUMNS}, route_key, name, email FROM routed"
)

RECIPIENT_DIRECTORY = f"""{WITH_LEDGER}
SELECT email, offer AS name, 'Settlement Auditor' AS role, 'All' AS branch,
    row_number() OVER (ORDER BY email) AS position
FROM directory"""

SLICE_BY_RECIPIENT = f"{WITH_LEDGER} SELECT {REPORT_COLUMNS} FROM routed WHERE address = 'ridge.desk@example.com'"

ROUTE_COVERAGE = f"""{WITH_LEDGER},
carried AS (
    SELECT route_key, count(*) AS total, count(*) FILTER (status = 'Invoiced') AS invoiced,
        count(*) FILTER (salesperson IN (FROM overrides)) AS overridden
    FROM routed GROUP BY route_key
)
SELECT route_key, usable AS email, coalesce(total, 0) AS issues, coalesce(invoiced, 0) AS invoiced_issues,
    coalesce(overridden, 0) AS override_issues,
    CASE
        WHEN known IS NULL THEN 'no_route' WHEN usable IS NULL THEN 'bad_address' WHEN total IS NULL THEN 'unused'
        ELSE 'delivered'
    END AS state
FROM (SELECT route_key, {address("email")} AS usable, true AS known FROM desks) FULL JOIN carried USING (route_key)"""

RECIPIENT_WORKLISTS = (
    f"{WITH_LEDGER} SELECT email, name, position, {REPORT_COLUMNS} FROM listed"
)

OWNER_DIGEST_CONTENT = f"""{WITH_LEDGER}
SELECT email, name, count(*) AS total, count(*) FILTER (status <> 'Invoiced') AS auto_fixed,
    printf('Account Errors for %s (%d records; %d auto-fixed)', name, total, auto_fixed) AS subject,
    'Pending and Released fixed / Invoiced requires journal' AS title,
    printf('Auto-fixed (Pending+Released): %d • Total: %d', auto_fixed, total) AS subtitle,
    {TABLE_HTML} AS table_html
FROM listed GROUP BY email, name"""

JOURNAL_DIGEST_CONTENT = f"""{WITH_LEDGER}
SELECT 'reviewer@example.com' AS email, count(*) AS total, total || ' invoiced issues requiring journal' AS subject,
    'Invoiced requires journal' AS title, 'Total Invoiced records: ' || total AS subtitle, {TABLE_HTML} AS table_html
FROM ({JOURNAL_LIST}) HAVING count(*) > 0"""

PAGED_DIGESTS = f"""{WITH_LEDGER},
paged AS (SELECT *, (position + 99) // 100 AS page, count(*) OVER (PARTITION BY email) AS total FROM listed)
SELECT email, page, name, (total + 99) // 100 AS pages, total, count(*) AS page_rows,
    count(*) FILTER (status <> 'Invoiced') AS auto_fixed, {TABLE_HTML} AS table_html
FROM paged GROUP BY email, page, name, total"""

_WITH_PROFILES = f"""{WITH_LEDGER},
profiles AS (
    SELECT *, [{_normalize_status_sql("entry")} FOR entry IN status_order IF entry IS NOT NULL] AS urgency FROM report_settings
),
styled AS (
    SELECT listed.* EXCLUDE (position), profile, wanted_columns, cc,
        coalesce(len(urgency) - list_position(urgency, lower(status)) + 1, 0)::INT AS status_rank,
        [entry.color FOR entry IN status_colors IF {_normalize_status_sql("entry.status")} = lower(listed.status)][-1] AS color
    FROM listed, profiles
),
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY profile, email ORDER BY status_rank DESC, invoice DESC, trade_key, sold_unit, sold_seq
    ) AS position
    FROM styled
)"""

PROFILE_WORKLISTS = f"{_WITH_PROFILES} SELECT profile, email, position, {ISSUE_KEY_SQL}, status, status_rank, color FROM placed"

_CELL_BY_NAME = ", ".join(
    f"'{name.upper()}': {escape_html_sql(name)}"
    for name in ["trade_key", *REPORT_COLUMNS.split(", ")]
)

PROFILE_DIGESTS = f"""{_WITH_PROFILES},
rendered AS (
    SELECT profile, email, position, MAP {{{_CELL_BY_NAME}}} AS cells,
        [wanted FOR wanted IN coalesce(wanted_columns, []) IF map_contains(cells, wanted)] AS shown_columns,
        [{strip_sql("entry")} FOR entry IN coalesce(cc, []) IF {strip_sql("entry")} <> ''] AS copied,
        if(color <> '', '<tr style="background-color: ' || {escape_html_sql("color")} || ';">', '<tr>') AS opening
    FROM placed
)
SELECT profile, email, count(*) AS total, shown_columns, copied AS cc,
    concat(
        '<table><thead><tr>', array_to_string(['<th>' || shown || '</th>' FOR shown IN shown_columns], ''),
        '</tr></thead><tbody>',
        string_agg(
            concat(opening, array_to_string(['<td>' || cells[shown] || '</td>' FOR shown IN shown_columns], ''))
                || '</tr>',
            '' ORDER BY position
        ),
        '</tbody></table>'
    ) AS table_html
FROM rendered GROUP BY profile, email, shown_columns, copied"""

JOURNAL_TRANSFERS = f"""{WITH_LEDGER},
per_line AS (
    SELECT {LINE_KEY_SQL}, invoice_date, current_over_acc AS from_account,
        if(count(DISTINCT correct_over_acc) = 1, min(correct_over_acc), 'undecided') AS to_account
    FROM found WHERE status = 'Invoiced' GROUP BY {LINE_KEY_SQL}, invoice_date, current_over_acc
)
SELECT company, division, from_account, to_account, count(*) AS lines, count(DISTINCT ({INVOICE})) AS invoices,
    min(invoice_date) AS first_date, max(invoice_date) AS last_date
FROM per_line GROUP BY ALL"""

OWNER_BACKLOG_AGING = f"""{WITH_LEDGER}
SELECT coalesce(address, 'unrouted') AS owner, status, count(*) AS issues, count(DISTINCT ({INVOICE})) AS invoices,
    count(*) FILTER (days_old IS NULL) AS undated, count(*) FILTER (days_old < 0) AS future,
    count(*) FILTER (days_old BETWEEN 0 AND 30) AS days_0_30,
    count(*) FILTER (days_old BETWEEN 31 AND 90) AS days_31_90,
    count(*) FILTER (days_old > 90) AS days_over_90, min(invoice_date) AS oldest_date
FROM (SELECT *, DATE '2024-03-31' - invoice_date AS days_old FROM routed) GROUP BY ALL"""

UNAUDITED_WORKLISTS = f"""{WITH_LEDGER},
passed_over AS (
    SELECT * REPLACE (coalesce(status, if(status_code = 'p', 'pending', status_code)) AS status),
        coalesce(list_position(['P', 'R', 'I'], replace(status_code, 'p', 'P')), 0) AS status_rank,
        if(salesperson IN (FROM overrides), salesperson, branch) AS route_key
    FROM all_pairs
    WHERE verdict NOT IN ('correct', 'blank_account') AND NOT (verdict = 'miscoded' AND in_scope)
        AND (in_scope OR status_code IS DISTINCT FROM 'I')
)
SELECT coalesce({address("email")}, 'unrouted') AS owner,
    row_number() OVER (PARTITION BY owner ORDER BY status_rank DESC, invoice DESC, {ISSUE_KEY_SQL}) AS position,
    {ISSUE_KEY_SQL}, status, status_rank, [NULL, '#F5ECB1', '#F5D3B1', '#F5B7B1'][status_rank + 1] AS color,
    verdict, trade_in, sold_unit, salesperson, current_over_acc, correct_over_acc
FROM passed_over LEFT JOIN desks USING (route_key)"""
