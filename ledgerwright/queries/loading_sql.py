"""DuckDB reference queries for :mod:`ledgerwright.queries.loading`."""

from ledgerwright.queries.close_sql import (
    INVOICE,
    ISSUE_KEY_SQL,
    LINE_KEY_SQL,
    LINE_VALUES,
    SEGMENT_KEY_SQL,
    WITH_LEDGER,
    decoded,
    pairs_sql,
)

SCAN_PARAMETERIZED = f"""{WITH_LEDGER}
SELECT time_bucket(INTERVAL 90 MINUTES, changed_at, TIMESTAMP '2024-04-24') AS interval_start, branch,
    count(*) AS changes, count(DISTINCT ({LINE_KEY_SQL})) AS lines, count(*) FILTER (line_type = 'T') AS trade_changes
FROM edits WHERE changed_at >= TIMESTAMP '2024-04-24' AND changed_at < TIMESTAMP '2024-04-30' GROUP BY ALL"""

_TYPED_FIELDS = ", ".join(
    f"if(reason IS NULL, field[{index}], NULL)::{'INT' if name in ('segment', 'seq') else 'VARCHAR'} AS {name}"
    for index, name in enumerate(f"{LINE_KEY_SQL}, {LINE_VALUES}".split(", "), start=1)
)

_WITH_EXPORTS = f"""{WITH_LEDGER},
cut AS (
    SELECT record_id, [rtrim(nullif(part, ''), ' ') FOR part IN string_split(record_text, '|')] AS field,
        CASE
            WHEN field IS NULL OR len(field) <> 12 THEN 'field_count'
            WHEN len([part FOR part IN field[1:7] IF part <> '']) < 7 THEN 'missing_key'
            WHEN NOT regexp_full_match(field[5] || '|' || field[7], '[0-9]{{1,9}}[|][0-9]{{1,9}}') THEN 'bad_number'
            WHEN length(field[9]) > 5 OR length(field[10]) > 3 OR length(field[11]) > 5 OR length(field[12]) > 3
                THEN 'too_long'
        END AS reason
    FROM line_exports
),
loaded AS (SELECT record_id, reason, {_TYPED_FIELDS} FROM cut)"""

LOAD_LINE_EXPORTS = f"{_WITH_EXPORTS} SELECT * FROM loaded"

_DIFFERING_COLUMNS = " || ".join(
    f"if(e.{name} IS DISTINCT FROM l.{name}, ['{name}'], [])"
    for name in LINE_VALUES.split(", ")
)

RECONCILE_LINE_EXPORTS = f"""{_WITH_EXPORTS},
exported AS (FROM loaded WHERE reason IS NULL QUALIFY record_id = max(record_id) OVER (PARTITION BY {LINE_KEY_SQL})),
kept AS (SELECT *, true AS is_stored FROM lines SEMI JOIN exported USING ({INVOICE}))
SELECT {LINE_KEY_SQL}, record_id,
    CASE
        WHEN is_stored IS NULL THEN 'only_export' WHEN record_id IS NULL THEN 'only_ledger'
        WHEN len({_DIFFERING_COLUMNS}) = 0 THEN 'same' ELSE 'different'
    END AS state,
    if(state = 'different', {_DIFFERING_COLUMNS}, []) AS differing
FROM exported e FULL JOIN kept l USING ({LINE_KEY_SQL})"""

VALIDATE_LEDGER = f"""{WITH_LEDGER}
SELECT 'repeated_line' AS check_name, count(*) - (SELECT count(*) FROM lines) AS failed FROM invoice_lines
UNION ALL SELECT 'repeated_header', count(*) - (SELECT count(*) FROM headers) FROM invoice_headers
UNION ALL SELECT 'repeated_unit', count(*) - (SELECT count(*) FROM master) FROM units
UNION ALL SELECT 'line_without_header', count(*) FROM lines ANTI JOIN headers USING ({INVOICE})
UNION ALL SELECT 'header_without_lines', count(*) FROM headers ANTI JOIN lines USING ({INVOICE})
UNION ALL SELECT 'unknown_status', count(*) FROM headers WHERE coalesce(status_code, '') NOT IN ('P', 'R', 'I')
UNION ALL SELECT 'invalid_date', count(*) FROM headers WHERE invoice_ymd <> 0 AND {decoded("invoice_ymd")} IS NULL
UNION ALL SELECT 'invoiced_undated', count(*) FROM headers WHERE status_code = 'I' AND coalesce(invoice_ymd, 0) = 0
UNION ALL SELECT 'sold_without_unit', count(*) FROM sales WHERE NOT has_unit
UNION ALL SELECT 'malformed_account', count(*) FROM lines WHERE line_type = 'T' AND over_acct <> ''
    AND NOT (regexp_full_match(over_acct, '[0-9]{{5}}') AND regexp_full_match(coalesce(over_cc, ''), '[0-9]{{3}}'))"""


def _collisions_sql(key_kind: str, key_columns: str) -> str:
    return f"""
    SELECT '{key_kind}' AS key_kind, concat({key_columns}) AS joined_key, count(DISTINCT ({key_columns})) AS distinct_keys,
        count(*) AS lines, list_sort(list(DISTINCT invoice)) AS invoices
    FROM lines GROUP BY joined_key HAVING distinct_keys > 1"""


TRADE_KEY_COLLISIONS = f"{WITH_LEDGER} {_collisions_sql('segment', SEGMENT_KEY_SQL)} UNION ALL {_collisions_sql('line', LINE_KEY_SQL)}"

MERGE_LINE_CHANGES = f"{WITH_LEDGER} SELECT * FROM april_lines"

MERGE_HEADER_CHANGES = f"{WITH_LEDGER} SELECT * FROM april_headers"

_WITH_HISTORY = f"""{WITH_LEDGER},
timeline AS (
    SELECT {LINE_KEY_SQL}, NULL::TIMESTAMP AS valid_from, NULL::VARCHAR AS changed_by, [over_acct, over_cc] AS booking
    FROM lines WHERE line_type = 'T'
    UNION ALL
    SELECT {LINE_KEY_SQL}, changed_at, changed_by, if(change_type = 'D', NULL, [over_acct, over_cc])
    FROM edits WHERE line_type = 'T' QUALIFY change_id = max(change_id) OVER (PARTITION BY {LINE_KEY_SQL}, changed_at)
),
turns AS (
    FROM timeline
    QUALIFY booking IS DISTINCT FROM lag(booking) OVER (PARTITION BY {LINE_KEY_SQL} ORDER BY valid_from NULLS FIRST)
),
stretches AS (
    SELECT {LINE_KEY_SQL}, count(booking) OVER in_time AS version, booking[1] AS over_acct, booking[2] AS over_cc,
        valid_from, lead(valid_from) OVER in_time AS valid_to, changed_by
    FROM turns WINDOW in_time AS (PARTITION BY {LINE_KEY_SQL} ORDER BY valid_from NULLS FIRST) QUALIFY booking IS NOT NULL
)"""

LINE_ACCOUNT_HISTORY = f"{_WITH_HISTORY} SELECT * FROM stretches"

REVERTED_EDITS = f"""{_WITH_HISTORY}
SELECT {LINE_KEY_SQL}, c.version, c.over_acct, c.over_cc, c.valid_from AS reverted_at, c.changed_by AS reverted_by,
    b.over_acct AS undone_acct, b.over_cc AS undone_cc, b.valid_from AS edited_at, b.changed_by AS edited_by
FROM stretches a JOIN stretches b USING ({LINE_KEY_SQL}) JOIN stretches c USING ({LINE_KEY_SQL})
WHERE a.valid_to = b.valid_from AND b.valid_to = c.valid_from
    AND a.over_acct IS NOT DISTINCT FROM c.over_acct AND a.over_cc IS NOT DISTINCT FROM c.over_cc"""


def _feed_health_sql(feed: str, changes: str, base_table: str, key_columns: str) -> str:
    join_condition = " AND ".join(
        f"other.{name} = own.{name}" for name in key_columns.split(", ")
    )
    return f"""
    SELECT '{feed}' AS feed, changed_at::DATE AS change_date, count(*) AS changes,
        (sum(deliveries) - count(*))::BIGINT AS redelivered, count(*) FILTER (is_overtaken) AS overtaken,
        count(*) FILTER (was_present = (change_type = 'I')) AS inconsistent,
        list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
        list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay, max(delay) AS max_delay
    FROM (
        SELECT *, floor((epoch_us(captured_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS delay,
            (SELECT count(*) FROM {feed} other WHERE other.change_id = own.change_id) AS deliveries,
            EXISTS (
                FROM {changes} other WHERE {join_condition} AND other.captured_at < own.captured_at
                    AND (other.changed_at, other.change_id) > (own.changed_at, own.change_id)
            ) AS is_overtaken,
            coalesce(
                lag(change_type) OVER (PARTITION BY {key_columns} ORDER BY changed_at, change_id) <> 'D',
                EXISTS (FROM {base_table} other WHERE {join_condition})
            ) AS was_present
        FROM {changes} own
    ) GROUP BY ALL"""


CHANGE_FEED_HEALTH = f"""{WITH_LEDGER}
{_feed_health_sql("line_changes", "edits", "lines", LINE_KEY_SQL)}
UNION ALL {_feed_health_sql("header_changes", "moves", "headers", INVOICE)}"""


def _point_in_time_snapshots_sql(
    base_table: str, changes: str, key_columns: str, value_columns: str
) -> str:
    """Return SQL that snapshots each invoice's rows at each change time, with the snapshot ID in ``invoice``."""
    return f"""
    SELECT * EXCLUDE (scene) REPLACE (scene AS invoice) FROM (
        SELECT scene, {key_columns}, {value_columns}
        FROM moments JOIN (FROM {changes} UNION ALL BY NAME FROM {base_table}) USING ({INVOICE})
        WHERE changed_at IS NULL OR changed_at <= moment
        QUALIFY row_number() OVER (PARTITION BY scene, {key_columns} ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
            AND change_type IS DISTINCT FROM 'D'
    )"""


def _changed_by_sql(changes: str, snapshot_key: str, key_columns: str) -> str:
    change_key = ", ".join(f"made.{name}" for name in key_columns.split(", "))
    return f"""(SELECT arg_max([changed_by], change_id) FROM {changes} made
        WHERE ({change_key}) = ({snapshot_key}) AND changed_at = scenes.moment)"""


_SNAPSHOT_INVOICE_KEY = ", ".join(f"scenes.{name}" for name in INVOICE.split(", "))

MISCODING_EPISODES = f"""{WITH_LEDGER},
moments AS (
    SELECT *, (row_number() OVER (ORDER BY {INVOICE}, moment))::VARCHAR AS scene FROM (
        SELECT {INVOICE}, changed_at AS moment FROM edits UNION SELECT {INVOICE}, changed_at FROM moves
        UNION SELECT {INVOICE}, NULL FROM headers
    )
),
lines_then AS ({_point_in_time_snapshots_sql("lines", "edits", LINE_KEY_SQL, LINE_VALUES)}),
headers_then AS ({_point_in_time_snapshots_sql("headers", "moves", INVOICE, "status_code, invoice_ymd")}),
pairs_then AS (
    SELECT invoice AS scene, segment, line_type, seq, sold_seq, status_code, verdict,
        verdict = 'miscoded' AND status IS NOT NULL AS is_wrong
    FROM ({pairs_sql("lines_then", "headers_then", 0)})
),
scenes AS (
    SELECT *, coalesce(is_wrong, false) AS wrong
    FROM (SELECT DISTINCT {ISSUE_KEY_SQL} FROM pairs_then JOIN moments USING (scene) WHERE is_wrong)
    JOIN moments USING ({INVOICE}) LEFT JOIN pairs_then USING (scene, segment, line_type, seq, sold_seq)
),
turns AS (
    SELECT *, lag(wrong, 1, false) OVER (PARTITION BY {ISSUE_KEY_SQL} ORDER BY moment NULLS FIRST) AS was_wrong, coalesce(
        {_changed_by_sql("edits", f"{_SNAPSHOT_INVOICE_KEY}, scenes.segment, 'T', scenes.seq", LINE_KEY_SQL)},
        {_changed_by_sql("edits", f"{_SNAPSHOT_INVOICE_KEY}, scenes.segment, 'L', scenes.sold_seq", LINE_KEY_SQL)},
        {_changed_by_sql("moves", _SNAPSHOT_INVOICE_KEY, INVOICE)}
    )[1] AS editor
    FROM scenes
)
SELECT {ISSUE_KEY_SQL}, episode,
    any_value(moment) FILTER (NOT was_wrong) AS opened_at, any_value(editor) FILTER (NOT was_wrong) AS opened_by,
    any_value(moment) FILTER (NOT wrong) AS closed_at, any_value(editor) FILTER (NOT wrong) AS closed_by,
    bool_or(wrong AND status_code = 'I') AS invoiced,
    coalesce(any_value(if(verdict = 'correct', 'mended', 'withdrawn')) FILTER (NOT wrong), 'open') AS outcome
FROM (
    SELECT *, count(*) FILTER (NOT was_wrong) OVER (PARTITION BY {ISSUE_KEY_SQL} ORDER BY moment NULLS FIRST) AS episode
    FROM turns WHERE wrong OR was_wrong
) GROUP BY ALL"""
