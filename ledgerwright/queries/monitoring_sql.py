"""DuckDB reference SQL for the streams in :mod:`ledgerwright.queries.monitoring` after all input is processed."""

from ledgerwright.queries.close_sql import (
    INVOICE,
    LINE_KEY_SQL,
    SEGMENT_KEY_SQL,
    STATUS,
    WITH_LEDGER,
)

WITH_MISCODING_EDITS = f"""{WITH_LEDGER},
trade_edits AS (SELECT * FROM edits WHERE line_type = 'T' AND change_type <> 'D'),
miscoding_edits AS (
    SELECT t.*, s.seq AS sold_seq, {STATUS} AS status, s.stock_no AS sold_unit, salesperson, correct_over_acc,
        rtrim(rpad(t.over_acct, 5, ' ') || t.over_cc, ' ') AS current_over_acc
    FROM trade_edits t JOIN sales s USING ({SEGMENT_KEY_SQL}) JOIN headers USING ({INVOICE})
    WHERE t.over_acct <> '' AND current_over_acc <> correct_over_acc
        AND (status_code IN ('P', 'R') OR (status_code = 'I' AND invoice_ymd >= 20240301))
)"""

STREAM_MISCODING_WINDOWS = f"""{WITH_MISCODING_EDITS}
SELECT time_bucket(INTERVAL 6 HOURS, changed_at) - to_hours(hours_back) AS window_start, branch, count(*) AS changes,
    count(*) FILTER (change_id IN (SELECT change_id FROM miscoding_edits)) AS flagged, flagged / changes AS flagged_rate
FROM trade_edits, unnest([0, 6, 12, 18]) AS starts(hours_back) GROUP BY window_start, branch"""

STREAM_EDITS_AFTER_POSTING = f"""{WITH_LEDGER}
SELECT p.change_id AS posting_id, e.change_id, p.changed_at AS posted_at, e.changed_at, e.change_type, e.changed_by,
    {LINE_KEY_SQL}, over_acct, over_cc
FROM postings p JOIN edits e USING ({INVOICE})
WHERE line_type IN ('L', 'T') AND e.changed_at > p.changed_at AND e.changed_at <= p.changed_at + INTERVAL 24 HOURS"""

STREAM_EDIT_SESSIONS = f"""{WITH_LEDGER},
gapped AS (
    SELECT *,
        changed_at > lag(changed_at) OVER (PARTITION BY {INVOICE} ORDER BY changed_at) + INTERVAL 30 MINUTES AS opens
    FROM edits
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY {INVOICE} ORDER BY changed_at) AS burst FROM gapped)
SELECT {INVOICE}, min(changed_at) AS started_at, max(changed_at) AS ended_at, count(*) AS changes,
    count(*) FILTER (line_type = 'T') AS trade_changes, count(*) FILTER (change_type = 'D') AS deletes
FROM numbered GROUP BY {INVOICE}, burst"""

STREAM_STALLED_RELEASES = f"""{WITH_LEDGER},
releases AS (
    SELECT change_id, {INVOICE}, changed_at AS released_at, changed_at + INTERVAL 72 HOURS AS deadline
    FROM moves WHERE status_code = 'R' AND change_type <> 'D'
),
answered AS (
    SELECT r.change_id FROM releases r JOIN (FROM moves ANTI JOIN releases USING (change_id)) m USING ({INVOICE})
    WHERE (m.changed_at, m.change_id) > (released_at, r.change_id) AND m.changed_at <= deadline
)
SELECT * FROM releases ANTI JOIN answered USING (change_id) WHERE deadline < TIMESTAMP '2024-05-01'"""
