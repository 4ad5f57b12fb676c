"""Shared relations for the DuckDB reference queries: cleaned tables, trade-in/sold-line pairs, issues and recipients.

This SQL favours readability over performance. It builds every pair and uses simple window functions,
so that it verifies the Spark plans independently instead of duplicating their logic.
"""

INVOICE = "company, division, branch, invoice"
SEGMENT_KEY_SQL = f"{INVOICE}, segment"
LINE_KEY_SQL = f"{SEGMENT_KEY_SQL}, line_type, seq"
ISSUE_KEY_SQL = f"{LINE_KEY_SQL}, sold_seq"
LINE_VALUES = "stock_no, sale_acct, sale_cc, over_acct, over_cc"
REPORT_COLUMNS = (
    "status, branch, invoice, invoice_date, segment, trade_in, sold_unit, sale_acc, sold_type, salesperson, "
    "current_over_acc, correct_over_acc"
)
ISSUE_COLUMNS = (
    f"trade_key, {REPORT_COLUMNS}, company, division, line_type, seq, sold_seq"
)


def strip_sql(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from a string."""
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def address(email: str) -> str:
    """Return SQL that trims and lowercases an email address, yielding null if it contains no ``@``."""
    return f"CASE WHEN contains({email}, '@') THEN lower({strip_sql(email)}) END"


def decoded(ymd: str) -> str:
    """Return SQL that parses a yyyymmdd integer as a date, yielding null if it is invalid."""
    return f"CASE WHEN {ymd} BETWEEN 10000000 AND 99999999 THEN try_strptime({ymd}::VARCHAR, '%Y%m%d')::DATE END"


def _rtrim_distinct_sql(table: str, columns: str) -> str:
    trimmed = ", ".join(f"rtrim({name}, ' ') AS {name}" for name in columns.split(", "))
    return f"SELECT DISTINCT * REPLACE ({trimmed}) FROM {table}"


STATUS = "CASE status_code WHEN 'P' THEN 'Pending' WHEN 'R' THEN 'Released' WHEN 'I' THEN 'Invoiced' END"


def sales_sql(lines: str, rules: str = "rules") -> str:
    """Return SQL that left-joins the sold lines in ``lines`` to their unit and account rule."""
    return f"""
    SELECT l.*, u.stock_no IS NOT NULL AS has_unit, unit_type, salesperson,
        rtrim(left(sale_cc, 1) || unit_type, ' ') AS rule_key, sold_type, acct_prefix,
        acct_prefix || substr(sale_cc, 2, 2) AS correct_over_acc
    FROM {lines} l
    LEFT JOIN master u ON l.company = u.company AND l.division = u.division AND l.stock_no = u.stock_no
    LEFT JOIN {rules} r ON r.rule_id = left(sale_cc, 1) || unit_type
    WHERE line_type = 'L'"""


def pairs_sql(lines: str, headers: str, cutoff: int, rules: str = "rules") -> str:
    """Return SQL that pairs each trade-in with every sold line in its segment, adding header fields and a verdict."""
    return f"""
    SELECT *, concat({LINE_KEY_SQL}) AS trade_key, {STATUS} AS status, {decoded("invoice_ymd")} AS invoice_date,
        coalesce(status_code IN ('P', 'R') OR (status_code = 'I' AND invoice_ymd >= {cutoff}), false) AS in_scope,
        CASE
            WHEN has_header IS NULL THEN 'no_header'
            WHEN over_acct IS NULL OR over_acct = '' THEN 'blank_account'
            WHEN sold_seq IS NULL THEN 'no_sold_line'
            WHEN NOT has_unit THEN 'no_unit'
            WHEN acct_prefix IS NULL THEN 'no_rule'
            WHEN over_cc IS NULL THEN 'null_cost_centre'
            WHEN current_over_acc = correct_over_acc THEN 'correct'
            ELSE 'miscoded'
        END AS verdict
    FROM (
        SELECT {LINE_KEY_SQL}, stock_no AS trade_in, over_acct, over_cc,
            rtrim(rpad(over_acct, 5, ' ') || over_cc, ' ') AS current_over_acc
        FROM {lines} WHERE line_type = 'T'
    )
    LEFT JOIN (SELECT *, true AS has_header FROM {headers}) USING ({INVOICE})
    LEFT JOIN (
        SELECT * EXCLUDE (line_type, seq, stock_no, over_acct, over_cc), seq AS sold_seq, stock_no AS sold_unit,
            rtrim(rpad(sale_acct, 5, ' ') || sale_cc, ' ') AS sale_acc
        FROM ({sales_sql(lines, rules)})
    ) USING ({SEGMENT_KEY_SQL})"""


def issues_sql(lines: str, headers: str, cutoff: int, rules: str = "rules") -> str:
    """Return SQL that selects the in-scope miscoded pairs."""
    return f"SELECT * FROM ({pairs_sql(lines, headers, cutoff, rules)}) WHERE in_scope AND verdict = 'miscoded'"


def change_set_sql(issues: str) -> str:
    """Return SQL that aggregates ``issues`` into one update or conflict per open line."""
    return f"""
    SELECT {LINE_KEY_SQL}, count(*) AS issues, over_acct AS old_acct, over_cc AS old_cc,
        if(count(DISTINCT correct_over_acc) = 1, min(correct_over_acc)[1:5], NULL) AS new_acct,
        if(count(DISTINCT correct_over_acc) = 1, min(correct_over_acc)[6:8], NULL) AS new_cc,
        if(count(DISTINCT correct_over_acc) = 1, 'apply', 'conflict') AS outcome
    FROM {issues} WHERE status <> 'Invoiced' GROUP BY {LINE_KEY_SQL}, over_acct, over_cc"""


def repaired(lines: str, issues: str) -> str:
    """Return SQL that applies the corrections for ``issues`` to ``lines``."""
    return f"""
    SELECT l.* REPLACE (coalesce(new_acct, over_acct) AS over_acct, coalesce(new_cc, over_cc) AS over_cc)
    FROM {lines} l LEFT JOIN ({change_set_sql(issues)}) USING ({LINE_KEY_SQL})"""


def _merged(table: str, changes: str, key_columns: str, value_columns: str) -> str:
    return f"""
    SELECT {key_columns}, {value_columns} FROM {table} ANTI JOIN {changes} USING ({key_columns})
    UNION ALL
    SELECT {key_columns}, {value_columns} FROM {changes}
    QUALIFY row_number() OVER (PARTITION BY {key_columns} ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type <> 'D'"""


def merge_lines_sql(lines: str, changes: str) -> str:
    """Return SQL that merges the latest change per key (upsert or delete) into ``lines``."""
    return _merged(lines, changes, LINE_KEY_SQL, LINE_VALUES)


def merge_headers_sql(headers: str, changes: str) -> str:
    """Return SQL that merges the latest change per key (upsert or delete) into ``headers``."""
    return _merged(headers, changes, INVOICE, "status_code, invoice_ymd")


WITH_LEDGER = f"""WITH RECURSIVE
lines AS ({_rtrim_distinct_sql("invoice_lines", f"{INVOICE}, line_type, {LINE_VALUES}")}),
headers AS ({_rtrim_distinct_sql("invoice_headers", f"{INVOICE}, status_code")}),
master AS ({_rtrim_distinct_sql("units", "company, division, stock_no, unit_type, salesperson")}),
rules AS ({_rtrim_distinct_sql("account_rules", "rule_id, sold_type, acct_prefix")}),
desks AS ({_rtrim_distinct_sql("routes", "route_key, name, email")}),
overrides AS ({_rtrim_distinct_sql("route_overrides", "salesperson")}),
edits AS ({_rtrim_distinct_sql("line_changes", f"change_type, changed_by, {INVOICE}, line_type, {LINE_VALUES}")}),
moves AS ({_rtrim_distinct_sql("header_changes", f"change_type, changed_by, {INVOICE}, status_code")}),
postings AS (SELECT * FROM moves WHERE status_code = 'I' AND change_type <> 'D'),
april_lines AS ({merge_lines_sql("lines", "edits")}),
april_headers AS ({merge_headers_sql("headers", "moves")}),
sales AS ({sales_sql("lines")}),
all_pairs AS ({pairs_sql("lines", "headers", 20240301)}),
judged AS (SELECT *, verdict = 'miscoded' AS wrong FROM all_pairs WHERE verdict IN ('correct', 'miscoded')),
found AS (SELECT * FROM all_pairs WHERE in_scope AND verdict = 'miscoded'),
change_set AS ({change_set_sql("found")}),
routed AS (
    SELECT *, {address("email")} AS address
    FROM (SELECT *, if(salesperson IN (FROM overrides), salesperson, branch) AS route_key FROM found)
    LEFT JOIN desks USING (route_key)
),
directory AS (
    SELECT address AS email, coalesce(nullif({strip_sql("routed.name")}, ''), address) AS offer
    FROM routed WHERE address IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY length(offer) DESC, offer) = 1
),
listed AS (
    SELECT r.* EXCLUDE (name, email), d.email, d.offer AS name, row_number() OVER (
        PARTITION BY d.email
        ORDER BY list_position(['I', 'R', 'P'], status_code), invoice DESC, trade_key, sold_unit, sold_seq
    ) AS position
    FROM routed r JOIN directory d ON r.address = d.email
)"""
