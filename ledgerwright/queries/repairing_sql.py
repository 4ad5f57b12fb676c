"""DuckDB reference SQL for the queries in :mod:`ledgerwright.queries.repairing`."""

from ledgerwright.queries.close_sql import (
    INVOICE,
    ISSUE_KEY_SQL,
    LINE_KEY_SQL,
    SEGMENT_KEY_SQL,
    WITH_LEDGER,
    change_set_sql,
    issues_sql,
    merge_headers_sql,
    merge_lines_sql,
    repaired,
)

RUN_AUDIT_CYCLE = f"""{WITH_LEDGER}
SELECT DATE '2024-03-31' AS run_date, count(*) AS issues, count(*) FILTER (status = 'Invoiced') AS invoiced_issues,
    (SELECT count(*) FROM change_set WHERE outcome = 'apply') AS lines_repaired,
    (SELECT count(*) FROM change_set WHERE outcome = 'conflict') AS lines_skipped,
    count(*) FILTER (address IS NULL) AS unrouted_issues, count(DISTINCT address) AS recipients,
    recipients + least(invoiced_issues, 1) AS messages
FROM routed"""

RESUME_AUDIT_CYCLE = f"""{WITH_LEDGER}
SELECT {ISSUE_KEY_SQL}, status, current_over_acc, correct_over_acc, fixed.over_acct, fixed.over_cc,
    (address IS NOT NULL)::BIGINT + (status = 'Invoiced')::BIGINT AS messages
FROM routed JOIN ({repaired("lines", "found")}) fixed USING ({LINE_KEY_SQL})"""

# The last five weekdays of April 2024, mapped to their lookback cutoff dates.
_RUN_CUTOFFS = {
    "04-24": 20240325,
    "04-25": 20240326,
    "04-26": 20240327,
    "04-29": 20240330,
    "04-30": 20240331,
}
_RUN_TIMESTAMPS = ["0001-01-01", *(f"2024-{day} 16:30:00" for day in _RUN_CUTOFFS)]


def _scheduled_run_sql(turn: int, day: str, cutoff: int) -> str:
    time_filter = f"changed_at > TIMESTAMP '{_RUN_TIMESTAMPS[turn]}' AND changed_at <= TIMESTAMP '{_RUN_TIMESTAMPS[turn + 1]}'"
    return f"""
    edits_{turn} AS (SELECT * FROM edits WHERE {time_filter}),
    moves_{turn} AS (SELECT * FROM moves WHERE {time_filter}),
    merged_{turn} AS MATERIALIZED ({merge_lines_sql(f"lines_{turn}", f"edits_{turn}")}),
    headers_{turn + 1} AS MATERIALIZED ({merge_headers_sql(f"headers_{turn}", f"moves_{turn}")}),
    found_{turn} AS MATERIALIZED ({issues_sql(f"merged_{turn}", f"headers_{turn + 1}", cutoff)}),
    lines_{turn + 1} AS ({repaired(f"merged_{turn}", f"found_{turn}")}),
    summary_{turn} AS (
        SELECT DATE '2024-{day}' AS run_date, branch, count(*) AS issues,
            count(*) FILTER (status = 'Invoiced') AS invoiced_issues,
            count(DISTINCT ({LINE_KEY_SQL})) FILTER (outcome = 'apply') AS lines_repaired,
            count(DISTINCT ({LINE_KEY_SQL})) FILTER (outcome = 'conflict') AS lines_skipped
        FROM found_{turn} LEFT JOIN ({change_set_sql(f"found_{turn}")}) USING ({LINE_KEY_SQL}) GROUP BY branch
    )"""


WEEKDAY_RUNS = f"""{WITH_LEDGER},
lines_0 AS (FROM lines),
headers_0 AS (FROM headers),
{",".join(_scheduled_run_sql(turn, day, cutoff) for turn, (day, cutoff) in enumerate(_RUN_CUTOFFS.items()))}
{" UNION ALL ".join(f"SELECT * FROM summary_{turn}" for turn in range(len(_RUN_CUTOFFS)))}"""

APPLY_CORRECTIONS = f"{WITH_LEDGER} {repaired('lines', 'found')}"

APPLY_CORRECTIONS_STRICT = f"""{WITH_LEDGER}
SELECT {LINE_KEY_SQL}, count(*) AS issues, count(DISTINCT correct_over_acc) AS accounts
FROM found WHERE status <> 'Invoiced' GROUP BY {LINE_KEY_SQL} HAVING count(*) > 1"""

CORRECTION_CHANGE_SET = f"{WITH_LEDGER} SELECT * FROM change_set"

VERIFY_REPAIR = f"""{WITH_LEDGER},
fixed AS ({repaired("lines", "found")})
SELECT {ISSUE_KEY_SQL}, status, current_over_acc, correct_over_acc,
    CASE WHEN status = 'Invoiced' THEN 'invoiced' WHEN outcome = 'conflict' THEN 'conflict' ELSE 'flipped' END AS cause
FROM ({issues_sql("fixed", "headers", 20240301)}) LEFT JOIN change_set USING ({LINE_KEY_SQL})"""

GUARDED_CORRECTIONS = f"""{WITH_LEDGER},
decided AS (
    SELECT {LINE_KEY_SQL}, new_acct, new_cc, over_acct, over_cc,
        CASE
            WHEN present IS NULL THEN 'line_gone'
            WHEN coalesce(status_code, '') NOT IN ('P', 'R') THEN 'not_open'
            WHEN over_acct IS DISTINCT FROM old_acct OR over_cc IS DISTINCT FROM old_cc THEN 'line_edited'
            WHEN resold THEN 'sale_edited'
            ELSE 'applied'
        END AS outcome
    FROM change_set
    LEFT JOIN (SELECT *, true AS present FROM april_lines) USING ({LINE_KEY_SQL})
    LEFT JOIN april_headers USING ({INVOICE})
    LEFT JOIN (SELECT DISTINCT {SEGMENT_KEY_SQL}, true AS resold FROM edits WHERE line_type = 'L') USING ({SEGMENT_KEY_SQL})
    WHERE change_set.outcome = 'apply'
)
SELECT {LINE_KEY_SQL}, outcome, if(outcome = 'applied', new_acct, over_acct) AS over_acct,
    if(outcome = 'applied', new_cc, over_cc) AS over_cc
FROM decided"""

UNDO_CORRECTIONS = f"""{WITH_LEDGER}
SELECT {LINE_KEY_SQL}, restored, if(restored, old_acct, new_acct) AS over_acct, if(restored, old_cc, new_cc) AS over_cc
FROM change_set JOIN (SELECT {LINE_KEY_SQL}, bool_or(rule_key = '3U') AS restored FROM found GROUP BY ALL) USING ({LINE_KEY_SQL})
WHERE outcome = 'apply'"""


def _repair_iteration_sql(turn: int) -> str:
    return f"""
    found_{turn} AS MATERIALIZED ({issues_sql(f"lines_{turn - 1}", "headers", 20240301)}),
    lines_{turn} AS MATERIALIZED ({repaired(f"lines_{turn - 1}", f"found_{turn}")}),
    trail_{turn} AS (
        SELECT {turn} AS turn, {LINE_KEY_SQL}, over_acct, over_cc, outcome
        FROM lines_{turn} LEFT JOIN ({change_set_sql(f"found_{turn}")}) USING ({LINE_KEY_SQL})
    )"""


def _cycle_check_sql(turn: int) -> str:
    return " OR ".join(
        f"NOT EXISTS (FROM lines_{turn} EXCEPT FROM lines_{prior_turn})"
        for prior_turn in range(turn)
    )


# A line either converges immediately or oscillates between two accounts, so three iterations are always enough.
REPAIR_UNTIL_STABLE = f"""{WITH_LEDGER},
lines_0 AS (FROM lines),
{",".join(map(_repair_iteration_sql, (1, 2, 3)))},
stop AS (SELECT CASE {" ".join(f"WHEN {_cycle_check_sql(turn)} THEN {turn}" for turn in (1, 2, 3))} END AS last_turn)
SELECT {LINE_KEY_SQL}, last_turn::BIGINT AS rounds, count(*) FILTER (outcome = 'apply') AS repairs,
    arg_max(over_acct, turn) AS over_acct, arg_max(over_cc, turn) AS over_cc,
    CASE arg_max_null(outcome, turn) WHEN 'apply' THEN 'flipping' WHEN 'conflict' THEN 'blocked' ELSE 'settled' END
        AS outcome
FROM (FROM trail_1 UNION ALL FROM trail_2 UNION ALL FROM trail_3)
SEMI JOIN change_set USING ({LINE_KEY_SQL})
JOIN stop ON turn <= last_turn
GROUP BY {LINE_KEY_SQL}, last_turn"""
