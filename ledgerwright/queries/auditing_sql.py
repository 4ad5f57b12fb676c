"""DuckDB reference SQL for the queries in :mod:`ledgerwright.queries.auditing`."""

from ledgerwright.queries.close_sql import (
    INVOICE,
    ISSUE_KEY_SQL,
    ISSUE_COLUMNS,
    LINE_KEY_SQL,
    SEGMENT_KEY_SQL,
    WITH_LEDGER,
    issues_sql,
    merge_lines_sql,
    pairs_sql,
)

PROPOSED_RULE_ROWS = """
SELECT * FROM (VALUES ('9N', 'NEW OTHER', '479009'), ('1R', 'RENTAL TILLAGE', '490501'), ('3U', 'USED HAY', '485103'))
    AS literal_rules(rule_id, sold_type, acct_prefix)"""

AUDIT_ACCOUNTS = f"{WITH_LEDGER} SELECT {ISSUE_COLUMNS} FROM found"

CREATE_SNAPSHOT = AUDIT_ACCOUNTS

REFRESH_SNAPSHOT = f"{WITH_LEDGER} SELECT {ISSUE_COLUMNS} FROM ({issues_sql('lines', 'headers', 20240311)})"

INCREMENTAL_AUDIT = f"{WITH_LEDGER} SELECT {ISSUE_COLUMNS} FROM ({issues_sql('april_lines', 'april_headers', 20240331)})"

SNAPSHOT_DIFF = f"""{WITH_LEDGER},
april AS (SELECT * FROM ({pairs_sql("april_lines", "april_headers", 20240331)}) WHERE verdict = 'miscoded'),
earlier AS (
    SELECT {ISSUE_KEY_SQL}, status AS old_status, current_over_acc AS old_current, correct_over_acc AS old_correct FROM found
),
later AS (
    SELECT {ISSUE_KEY_SQL}, status AS new_status, current_over_acc AS new_current, correct_over_acc AS new_correct
    FROM april WHERE in_scope
)
SELECT * EXCLUDE (still_booked),
    CASE
        WHEN old_status IS NULL THEN 'new'
        WHEN new_status IS NULL THEN if(still_booked, 'aged_out', 'resolved')
        WHEN old_status = new_status AND old_current = new_current AND old_correct = new_correct THEN 'unchanged'
        ELSE 'changed'
    END AS state
FROM (SELECT * FROM earlier FULL JOIN later USING ({ISSUE_KEY_SQL}))
LEFT JOIN (SELECT {ISSUE_KEY_SQL}, true AS still_booked FROM april WHERE status_code = 'I') USING ({ISSUE_KEY_SQL})"""

BACKFILL_HISTORY_AUDIT = f"""{WITH_LEDGER}
SELECT {ISSUE_COLUMNS}, coalesce(strftime(invoice_date, '%Y-%m'), 'undated') AS period, NOT in_scope AS aged_out
FROM judged WHERE wrong AND status_code = 'I'"""

POSTED_WHILE_MISCODED = f"""{WITH_LEDGER},
posted AS (
    SELECT {INVOICE}, min(changed_at) AS posted_at, 'P' AS status_code, 0 AS invoice_ymd FROM postings GROUP BY ALL
),
earlier AS (SELECT edits.* FROM edits JOIN posted USING ({INVOICE}) WHERE changed_at <= posted_at),
as_posted AS ({merge_lines_sql("lines", "earlier")})
SELECT {ISSUE_KEY_SQL}, posted_at, trade_in, sold_unit, current_over_acc, correct_over_acc
FROM ({issues_sql("as_posted", "posted", 0)})"""

SOLD_LINE_ACCOUNTS = f"""{WITH_LEDGER}
SELECT {LINE_KEY_SQL}, stock_no, sale_cc, has_unit, unit_type, salesperson, rule_key, sold_type, correct_over_acc FROM sales"""

TRADE_SALE_PAIRS = f"""{WITH_LEDGER}
SELECT {ISSUE_KEY_SQL}, status_code, invoice_date, in_scope, trade_in, sold_unit, salesperson, rule_key, sold_type,
    current_over_acc, correct_over_acc, verdict
FROM all_pairs"""

AUDIT_COVERAGE = f"""{WITH_LEDGER}
SELECT company, division, branch, verdict, count(*) AS pairs, count(DISTINCT ({LINE_KEY_SQL})) AS trade_lines,
    count(DISTINCT invoice) AS invoices,
    count(*) / sum(count(*)) OVER (PARTITION BY company, division, branch) AS share
FROM all_pairs WHERE in_scope GROUP BY company, division, branch, verdict"""

RULE_USAGE = f"""{WITH_LEDGER},
used AS (
    SELECT rule_key, count(*) AS sold_lines, count(DISTINCT (company, division, stock_no)) AS units,
        count(traded) AS lines_with_trade
    FROM sales
    LEFT JOIN (SELECT DISTINCT {SEGMENT_KEY_SQL}, true AS traded FROM lines WHERE line_type = 'T' AND over_acct <> '')
        USING ({SEGMENT_KEY_SQL})
    WHERE rule_key IS NOT NULL GROUP BY rule_key
)
SELECT coalesce(used.rule_key, rule_id) AS rule_key, sold_type, coalesce(sold_lines, 0) AS sold_lines,
    coalesce(used.units, 0) AS units, coalesce(lines_with_trade, 0) AS lines_with_trade,
    CASE WHEN rule_id IS NULL THEN 'no_rule' WHEN used.rule_key IS NULL THEN 'unused' ELSE 'used' END AS state
FROM used FULL JOIN rules ON used.rule_key = rule_id"""

AMBIGUOUS_SEGMENTS = f"""{WITH_LEDGER}
SELECT {SEGMENT_KEY_SQL}, status_code, in_scope, list_sort(list(DISTINCT correct_over_acc)) AS accounts,
    count(DISTINCT seq) AS trade_lines, count(DISTINCT sold_seq) AS sold_lines,
    count(*) FILTER (wrong) AS miscoded_pairs
FROM judged GROUP BY {SEGMENT_KEY_SQL}, status_code, in_scope HAVING count(DISTINCT correct_over_acc) > 1"""

RULE_CHANGE_IMPACT = f"""{WITH_LEDGER},
proposed AS (SELECT * FROM rules WHERE rule_id NOT IN ('8U', '9N', '1R', '3U') UNION ALL {PROPOSED_RULE_ROWS})
SELECT *, CASE WHEN old_correct IS NULL THEN 'raised' WHEN new_correct IS NULL THEN 'cleared' ELSE 'redirected' END
    AS effect
FROM (SELECT {ISSUE_KEY_SQL}, status, current_over_acc, correct_over_acc AS old_correct FROM found)
FULL JOIN (
    SELECT {ISSUE_KEY_SQL}, status, current_over_acc, correct_over_acc AS new_correct
    FROM ({issues_sql("lines", "headers", 20240301, "proposed")})
) USING ({ISSUE_KEY_SQL}, status, current_over_acc)
WHERE old_correct IS DISTINCT FROM new_correct"""

LOOKBACK_SENSITIVITY = f"""{WITH_LEDGER},
lookbacks AS (
    SELECT lookback_days, strftime(DATE '2024-03-31' - lookback_days, '%Y%m%d')::INT AS cutoff_ymd
    FROM unnest([3, 30, 90, 365]) AS given(lookback_days)
)
SELECT branch, lookback_days, cutoff_ymd, count(*) FILTER (invoice_ymd >= cutoff_ymd) AS reported,
    count(*) - reported AS missed
FROM judged, lookbacks WHERE wrong AND status_code = 'I' GROUP BY branch, lookback_days, cutoff_ymd"""

MINE_ACCOUNT_RULES = f"""{WITH_LEDGER},
votes AS (
    SELECT rule_key, current_over_acc[1:6] AS learned_prefix, count(*) AS support FROM all_pairs
    WHERE status_code = 'I' AND length(rule_key) = 2 AND regexp_full_match(current_over_acc, '[0-9]{{8}}')
    GROUP BY ALL
)
SELECT rule_key, (sum(support) OVER (PARTITION BY rule_key))::BIGINT AS pairs, learned_prefix, support,
    support / pairs AS confidence, acct_prefix,
    CASE WHEN rule_id IS NULL THEN 'proposed' WHEN acct_prefix = learned_prefix THEN 'confirmed' ELSE 'disputed' END
        AS state
FROM votes LEFT JOIN rules ON rule_key = rule_id
QUALIFY row_number() OVER (PARTITION BY rule_key ORDER BY support DESC, learned_prefix) = 1"""
