"""Classify every trade-in, including those that the audit silently skips.

:func:`build_trade_sale_pairs` returns one row per pair. Statistics use :func:`count_pairs` instead, which
aggregates before joining: a deal with n trade-ins and m sold lines costs n + m rather than n * m.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, isnull, lit, when

from ledgerwright.functions.accounts import compose_account
from ledgerwright.operators.audit import (
    UNIT_ATTRIBUTES,
    decode_headers,
    distinct_headers,
    distinct_records,
    filter_sale_lines,
    filter_trade_lines,
    in_scope,
    join_account_rule,
    join_trade_to_sale,
    join_unit_master,
    get_enriched_sales,
)
from ledgerwright.schemas import INVOICE_KEY, ISSUE_KEY, LINE_KEY, SEGMENT_KEY
from ledgerwright.settings import AuditRun
from ledgerwright.sources.extracts import Ledger

# Groups a segment's trade-ins that were booked to the same account and cost centre.
TRADE_GROUP_KEY = [*SEGMENT_KEY, "over_acct", "over_cc"]


def verdict() -> Column:
    """Classify a pair as ``correct`` or ``miscoded``, or give the reason it cannot be audited."""
    return expr("""CASE
            WHEN coalesce(over_acct, '') = '' THEN 'blank_account'
            WHEN has_unit IS NULL THEN 'no_sold_line'
            WHEN NOT has_unit THEN 'no_unit'
            WHEN correct_over_acc IS NULL THEN 'no_rule'
            WHEN over_cc IS NULL THEN 'null_cost_centre'
            WHEN current_over_acc = correct_over_acc THEN 'correct'
            ELSE 'miscoded'
        END""")


def resolve_sold_line_accounts(
    lines: DataFrame, units: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return deduplicated sold lines with their unit attributes and expected allowance account, where known."""
    sales = join_account_rule(
        join_unit_master(filter_sale_lines(lines).drop("sale_acct").distinct(), units),
        rules,
    )
    return sales.select(
        *LINE_KEY,
        "stock_no",
        "sale_cc",
        "has_unit",
        *UNIT_ATTRIBUTES,
        "rule_key",
        "sold_type",
        "correct_over_acc",
    )


def build_pairs_for_invoices(
    ledger: Ledger, invoices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the trade-ins of ``invoices`` that have an account to :func:`get_enriched_sales` by segment."""
    trades = distinct_records(filter_trade_lines(ledger.lines), invoices)
    return join_trade_to_sale(
        trades, get_enriched_sales(ledger, invoices, how), "inner"
    )


def build_trade_sale_pairs(ledger: Ledger, run: AuditRun) -> DataFrame:
    """Left-join every trade-in to the sold lines of its segment and add a verdict for each pair."""
    headers = distinct_headers(ledger.headers).withColumn("has_header", lit(True))
    trades = (
        filter_trade_lines(ledger.lines, keep_blank=True)
        .distinct()
        .join(headers, INVOICE_KEY, "left")
    )
    pairs = join_trade_to_sale(
        trades, resolve_sold_line_accounts(ledger.lines, ledger.units, ledger.rules)
    )
    return decode_headers(pairs).select(
        *ISSUE_KEY,
        "status_code",
        "invoice_date",
        coalesce(in_scope(run), lit(False)).alias("in_scope"),
        "trade_in",
        "sold_unit",
        "salesperson",
        "rule_key",
        "sold_type",
        "current_over_acc",
        "correct_over_acc",
        when(isnull("has_header"), "no_header").otherwise(verdict()).alias("verdict"),
    )


def count_pairs(
    ledger: Ledger,
    by: Sequence[str] = (),
    judged_only: bool = True,
    invoices: DataFrame | None = None,
) -> DataFrame:
    """Count pairs per segment and group without joining headers, optionally restricted to ``invoices``.

    Trade-ins are pre-aggregated by booked account (``trade_lines``), and sold lines by expected account and the
    SQL expressions in ``by`` (``sold_lines``). Each row joins one group from each side and represents ``pairs``
    pairs with the same ``verdict``. ``miscoded`` equals ``pairs`` if the verdict is miscoded and is 0 otherwise.
    """
    how = "inner" if judged_only else "left"
    trades = filter_trade_lines(ledger.lines, keep_blank=not judged_only)
    if judged_only:
        trades = trades.where("over_cc IS NOT NULL")
    attributes = [name for name in UNIT_ATTRIBUTES if name == "unit_type" or name in by]
    sale_lines = filter_sale_lines(ledger.lines).drop(*({"sale_acct"} - set(by)))
    sales = join_unit_master(
        distinct_records(sale_lines, invoices), ledger.units, how, attributes
    )
    sale_counts = (
        join_account_rule(sales, ledger.rules, how)
        .groupBy(*SEGMENT_KEY, "has_unit", "correct_over_acc", *map(expr, by))
        .agg(expr("count(*) AS sold_lines"))
    )
    return (
        distinct_records(trades.drop("stock_no"), invoices)
        .groupBy(TRADE_GROUP_KEY)
        .agg(expr("count(*) AS trade_lines"))
        .join(sale_counts, SEGMENT_KEY, how)
        .withColumn("current_over_acc", compose_account("over_acct", "over_cc"))
        .withColumns(
            {
                "verdict": verdict(),
                "pairs": expr("trade_lines * coalesce(sold_lines, 1)"),
            }
        )
        .withColumn("miscoded", expr("if(verdict = 'miscoded', pairs, 0)"))
    )


def count_auditable_pairs(
    ledger: Ledger, by: Sequence[str] = (), status_codes: Sequence[str] | None = None
) -> DataFrame:
    """Return :func:`count_pairs` for correct and miscoded pairs that have a header, adding its status and date."""
    return decode_headers(
        count_pairs(ledger, by).join(
            distinct_headers(ledger.headers, status_codes), INVOICE_KEY
        )
    )


def sum_pair_counts(pair_counts: DataFrame, *by: Column | str) -> DataFrame:
    """Sum ``pairs`` and ``miscoded`` per group."""
    return pair_counts.groupBy(*by).agg(
        expr("sum(pairs) AS pairs"), expr("sum(miscoded) AS miscoded")
    )
