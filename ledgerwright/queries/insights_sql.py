"""DuckDB reference queries for :mod:`ledgerwright.queries.insights`, excluding sampled and estimated results."""

from itertools import combinations

from ledgerwright.queries.close_sql import (
    INVOICE,
    LINE_KEY_SQL,
    SEGMENT_KEY_SQL,
    WITH_LEDGER,
    decoded,
)

MISCODING_ROLLUP = f"""{WITH_LEDGER}
SELECT (4 - bit_count(grouping(company, division, branch, sold_type)))::INT AS depth, company, division, branch,
    sold_type, count(*) AS pairs, count(*) FILTER (wrong) AS miscoded, miscoded / pairs AS miscoded_rate,
    count(DISTINCT invoice_key) FILTER (wrong) AS miscoded_invoices, count(*) FILTER (wrong AND in_scope) AS issues
FROM (SELECT *, ({INVOICE}) AS invoice_key FROM judged)
GROUP BY ROLLUP (company, division, branch, sold_type) HAVING count(*) > 0"""

MONTHLY_MISCODING_TREND = f"""{WITH_LEDGER},
monthly AS (
    SELECT branch, date_trunc('month', invoice_date)::DATE AS month_start, count(*) AS pairs,
        count(*) FILTER (wrong) AS miscoded
    FROM judged WHERE invoice_date IS NOT NULL GROUP BY ALL
)
SELECT m.branch, m.month_start, m.pairs, m.miscoded, m.miscoded / m.pairs AS miscoded_rate,
    max(e.miscoded / e.pairs) FILTER (datediff('month', e.month_start, m.month_start) = 1) AS previous_rate,
    sum(e.miscoded) FILTER (datediff('month', e.month_start, m.month_start) <= 2)
        / sum(e.pairs) FILTER (datediff('month', e.month_start, m.month_start) <= 2) AS trailing_rate,
    sum(e.miscoded)::BIGINT AS miscoded_to_date
FROM monthly m JOIN monthly e ON m.branch = e.branch AND e.month_start <= m.month_start
GROUP BY m.branch, m.month_start, m.pairs, m.miscoded"""

MISCODING_SPIKES = f"""{WITH_LEDGER},
daily AS (
    SELECT branch, invoice_date, count(*) AS pairs, count(*) FILTER (wrong) AS miscoded
    FROM judged WHERE invoice_date IS NOT NULL GROUP BY ALL
),
based AS (
    SELECT d.*, coalesce(sum(e.pairs), 0)::BIGINT AS base_pairs, coalesce(sum(e.miscoded), 0)::BIGINT AS base_miscoded
    FROM daily d LEFT JOIN daily e ON d.branch = e.branch AND d.invoice_date - e.invoice_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, (miscoded * base_pairs - pairs * base_miscoded)
    / sqrt(nullif(pairs * base_miscoded * (base_pairs - base_miscoded), 0)) AS score
FROM based"""

TOP_MISCODING_SALESPEOPLE = f"""{WITH_LEDGER},
counted AS (
    SELECT company, division, branch, salesperson, count(DISTINCT ({LINE_KEY_SQL})) AS trade_lines,
        count(DISTINCT ({LINE_KEY_SQL})) FILTER (wrong) AS miscoded_lines
    FROM judged WHERE salesperson <> '' GROUP BY ALL
)
SELECT company, division, branch, row_number() OVER (
        PARTITION BY company, division, branch ORDER BY miscoded_lines DESC, trade_lines, salesperson
    ) AS position, salesperson, trade_lines, miscoded_lines, miscoded_lines / trade_lines AS miscoded_rate
FROM counted WHERE miscoded_lines > 0 QUALIFY position <= 3"""

APPROX_ISSUE_AGE = f"""{WITH_LEDGER},
aged AS (
    SELECT branch, status_code, count(*) AS pairs, list_sort(list((DATE '2024-03-31' - invoice_date)::INT)) AS ages
    FROM judged WHERE wrong AND status IS NOT NULL AND invoice_date IS NOT NULL GROUP BY branch, status_code
)
SELECT branch, status_code, pairs, ages[(50 * pairs + 99) // 100] AS p50_days,
    ages[(90 * pairs + 99) // 100] AS p90_days, ages[(99 * pairs + 99) // 100] AS p99_days
FROM aged"""

WITH_CAUSES = f"""{WITH_LEDGER},
booked AS (SELECT *, rtrim(current_over_acc[1:6], ' ') AS booked_prefix FROM judged WHERE wrong),
explained AS (
    SELECT *, CASE
        WHEN booked_prefix = acct_prefix THEN 'wrong_suffix'
        WHEN booked_prefix IN (SELECT r.acct_prefix FROM rules r WHERE r.rule_id[1] = rule_key[1])
            THEN 'wrong_unit_type'
        WHEN booked_prefix IN (SELECT r.acct_prefix FROM rules r) THEN 'wrong_class'
        ELSE 'unknown_account'
    END AS cause
    FROM booked
)"""

MISCODING_CAUSES = f"""{WITH_CAUSES}
SELECT rule_key, booked_prefix, cause, count(*) AS pairs, count(*) / sum(count(*)) OVER (PARTITION BY rule_key) AS share
FROM explained GROUP BY rule_key, booked_prefix, cause"""

FREQUENT_MISCODINGS = f"""{WITH_LEDGER}
SELECT current_over_acc, correct_over_acc, count(*) AS estimate, (sum(count(*)) OVER ())::BIGINT AS total
FROM judged WHERE wrong GROUP BY current_over_acc, correct_over_acc QUALIFY estimate * 500 >= total"""


def _pattern_counts_sql(columns: tuple[str, ...]) -> str:
    pattern = " || ';' || ".join(f"'{name}=' || {name}" for name in columns)
    non_empty_filter = " AND ".join(f"{name} <> ''" for name in columns)
    return f"""SELECT {pattern} AS pattern, count(*) AS pairs, count(*) FILTER (wrong) AS miscoded
    FROM judged WHERE {non_empty_filter} GROUP BY ALL"""


_FACTOR_COLUMNS = ("branch", "rule_key", "salesperson", "status_code")

MISCODING_PATTERNS = f"""{WITH_LEDGER}
SELECT *, miscoded / pairs / (SELECT avg(wrong::INT) FROM judged) AS lift
FROM ({" UNION ALL ".join(_pattern_counts_sql(columns) for size in (1, 2, 3, 4) for columns in combinations(_FACTOR_COLUMNS, size))})
WHERE miscoded > 0 AND miscoded * 100 >= (SELECT count(*) FROM judged WHERE wrong)"""

REPAIR_WINDOW = f"""{WITH_LEDGER},
spans AS (
    SELECT branch, (epoch_us(closed_at) - epoch_us(opened_at)) // 1000000 AS duration,
        [opened_at::DATE + ahead::INT + TIME '16:30:00' FOR ahead IN range(5)] AS afternoons,
        len([run FOR run IN afternoons IF isodow(run) <= 5 AND run >= opened_at AND run < closed_at]) AS runs
    FROM (SELECT {INVOICE}, min(changed_at) AS opened_at FROM moves WHERE change_type = 'I' GROUP BY ALL)
    JOIN (SELECT {INVOICE}, min(changed_at) AS closed_at FROM postings GROUP BY ALL) USING ({INVOICE})
    WHERE closed_at >= opened_at
)
SELECT branch, count(*) AS invoices, list_sort(list(duration))[(invoices + 1) // 2] AS median_seconds,
    list_sort(list(duration))[(9 * invoices + 9) // 10] AS p90_seconds, count(*) FILTER (runs = 0) AS missed
FROM spans GROUP BY branch"""

_WITH_MOVEMENTS = f"""{WITH_LEDGER},
movements AS (
    SELECT *, {decoded("invoice_ymd")} AS moved_on FROM lines JOIN headers USING ({INVOICE})
    WHERE line_type IN ('L', 'T') AND stock_no <> '' AND status_code IN ('P', 'R', 'I') AND moved_on IS NOT NULL
)"""

TRADE_IN_RESALES = f"""{_WITH_MOVEMENTS},
first_sales AS (
    SELECT company, division, stock_no, moved_on AS resold_on, branch AS resale_branch, invoice AS resale_invoice
    FROM movements WHERE line_type = 'L' AND status_code = 'I'
    QUALIFY row_number() OVER (PARTITION BY company, division, stock_no, moved_on ORDER BY branch, invoice) = 1
),
followed AS (
    SELECT t.*, resold_on, resale_branch, resale_invoice
    FROM (FROM movements WHERE line_type = 'T' AND status_code = 'I') t
    ASOF LEFT JOIN first_sales s
        ON t.company = s.company AND t.division = s.division AND t.stock_no = s.stock_no AND t.moved_on < s.resold_on
)
SELECT {LINE_KEY_SQL}, stock_no, moved_on AS traded_on, resold_on, resale_branch, resale_invoice,
    (resold_on - moved_on)::INT AS days_in_stock,
    coalesce(resold_on IS NOT NULL AND unit_type = 'N', false) AS resold_as_new
FROM followed LEFT JOIN master USING (company, division, stock_no)"""

REPEATED_TRADE_INS = f"""{_WITH_MOVEMENTS}
SELECT {LINE_KEY_SQL}, stock_no, moved_on AS traded_on, lag(branch) OVER life AS previous_branch,
    lag(invoice) OVER life AS previous_invoice, lag(moved_on) OVER life AS previous_on,
    (moved_on - previous_on)::INT AS days_between
FROM movements
WINDOW life AS (PARTITION BY company, division, stock_no ORDER BY moved_on, line_type, branch, invoice, segment, seq)
QUALIFY line_type = 'T' AND lag(line_type) OVER life = 'T'"""

WITH_TRADE_LINKS = f"""{WITH_LEDGER},
named AS (SELECT * FROM lines WHERE line_type IN ('L', 'T') AND stock_no <> ''),
stock AS (SELECT DISTINCT company, division, stock_no FROM named),
links AS (
    SELECT DISTINCT company, division, s.stock_no, t.stock_no AS traded
    FROM named s JOIN named t USING ({SEGMENT_KEY_SQL})
    WHERE s.line_type = 'L' AND t.line_type = 'T' AND s.stock_no <> t.stock_no
)"""

TRADE_CHAIN_DEPTH = f"""{WITH_TRADE_LINKS},
reached(company, division, stock_no, depth, root_stock_no) USING KEY (company, division, stock_no) AS (
    SELECT company, division, stock_no, 0, stock_no
    FROM stock ANTI JOIN (SELECT company, division, traded AS stock_no FROM links) USING (company, division, stock_no)
    UNION ALL
    SELECT step.* FROM (
        SELECT company, division, traded AS stock_no, min(depth) + 1, min(root_stock_no)
        FROM reached JOIN links USING (company, division, stock_no) GROUP BY company, division, traded
    ) step ANTI JOIN recurring.reached USING (company, division, stock_no)
)
SELECT * FROM stock LEFT JOIN reached USING (company, division, stock_no)"""

DEAL_FAMILIES = f"""{WITH_TRADE_LINKS},
both_ways AS (FROM links UNION SELECT company, division, traded, stock_no FROM links),
labelled(company, division, stock_no, family) USING KEY (company, division, stock_no) AS (
    SELECT company, division, stock_no, stock_no FROM stock
    UNION ALL
    SELECT offer.* FROM (
        SELECT company, division, traded AS stock_no, min(family) AS family
        FROM labelled JOIN both_ways USING (company, division, stock_no) GROUP BY company, division, traded
    ) offer JOIN recurring.labelled held USING (company, division, stock_no)
    WHERE offer.family < held.family
)
SELECT company, division, stock_no, family, count(*) OVER kin AS family_units,
    coalesce(sum(issues) OVER kin, 0)::BIGINT AS family_issues
FROM labelled
LEFT JOIN (SELECT company, division, sold_unit AS stock_no, count(*) AS issues FROM found GROUP BY ALL)
    USING (company, division, stock_no)
WINDOW kin AS (PARTITION BY company, division, family)"""
