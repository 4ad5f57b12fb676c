"""Audit and rule coverage reports, and what-if analysis of alternative rules and settings."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lit,
)

from ledgerwright.functions.accounts import account_prefix, is_well_formed, rule_key
from ledgerwright.functions.dates import lookback_cutoff
from ledgerwright.functions.statuses import INVOICED_CODE
from ledgerwright.operators.audit import (
    decode_headers,
    distinct_headers,
    filter_audit_scope,
    filter_sale_lines,
    filter_trade_lines,
    find_mismatches,
    in_scope,
    join_unit_master,
)
from ledgerwright.operators.joins import broadcast_if_small, join_summary
from ledgerwright.operators.pairs import (
    TRADE_GROUP_KEY,
    count_auditable_pairs,
    count_pairs,
    sum_pair_counts,
)
from ledgerwright.schemas import (
    BRANCH_KEY,
    INVOICE_KEY,
    ISSUE_KEY,
    SEGMENT_KEY,
    TABLE_SCHEMAS,
    UNIT_KEY,
)
from ledgerwright.settings import AuditRun
from ledgerwright.sources.conform import rtrim_columns
from ledgerwright.sources.extracts import Ledger
from ledgerwright.sources.lookups import inline_lookup
from ledgerwright.sources.task_sizes import bounded_tasks
from ledgerwright.sources.workspace import materialize


def audit_coverage(ledger: Ledger, run: AuditRun) -> DataFrame:
    """Count in-scope pairs, trade-ins and invoices per branch and verdict, with the share of the branch's pairs."""
    return (
        count_pairs(
            ledger, judged_only=False, invoices=filter_audit_scope(ledger.headers, run)
        )
        .groupBy(*TRADE_GROUP_KEY, "trade_lines", "verdict")
        .agg(expr("sum(pairs) AS pairs"))
        .groupBy(*BRANCH_KEY, "verdict")
        .agg(
            expr("sum(pairs) AS pairs"),
            expr("sum(trade_lines) AS trade_lines"),
            expr("count(DISTINCT invoice) AS invoices"),
        )
        .withColumn(
            "share", col("pairs") / F.sum("pairs").over(Window.partitionBy(BRANCH_KEY))
        )
    )


def rule_usage(lines: DataFrame, units: DataFrame, rules: DataFrame) -> DataFrame:
    """Count sales per rule key and label it ``used``, ``unused``, or ``no_rule`` if its sales match no rule."""
    trade_segments = (
        filter_trade_lines(lines)
        .select(SEGMENT_KEY)
        .distinct()
        .withColumn("has_trade", lit(True))
    )
    sales = filter_sale_lines(lines).selectExpr(
        *SEGMENT_KEY, "seq", "stock_no", "left(sale_cc, 1) AS product_class"
    )
    unit_counts = (
        join_summary(sales.distinct(), trade_segments, SEGMENT_KEY, "left")
        .groupBy(*UNIT_KEY, "product_class")
        .agg(
            expr("count(*) AS sold_lines"), expr("count(has_trade) AS lines_with_trade")
        )
    )
    usage = (
        join_unit_master(unit_counts, units, "inner", ["unit_type"])
        .groupBy(rule_key("product_class", "unit_type").alias("rule_key"))
        .agg(
            expr("sum(sold_lines) AS sold_lines"),
            count_distinct(*UNIT_KEY).alias("units"),
            expr("sum(lines_with_trade) AS lines_with_trade"),
        )
        .where("rule_key IS NOT NULL")
    )
    with bounded_tasks(usage):
        usage = materialize(usage, "rule-usage")
    return usage.join(
        rtrim_columns(rules).withColumnRenamed("rule_id", "rule_key"),
        "rule_key",
        "full",
    ).selectExpr(
        "rule_key",
        "sold_type",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("sold_lines", "units", "lines_with_trade")
        ),
        "CASE WHEN acct_prefix IS NULL THEN 'no_rule' WHEN sold_lines IS NULL THEN 'unused' ELSE 'used' END AS state",
    )


def ambiguous_segments(ledger: Ledger, run: AuditRun) -> DataFrame:
    """Find segments whose sold units map to conflicting accounts, so they cannot be repaired automatically."""
    return (
        count_pairs(ledger)
        .groupBy(*SEGMENT_KEY, "correct_over_acc", "sold_lines")
        .agg(expr("sum(trade_lines) AS trade_lines"), expr("sum(miscoded) AS miscoded"))
        .groupBy(SEGMENT_KEY)
        .agg(
            expr("sort_array(collect_list(correct_over_acc)) AS accounts"),
            expr("max(trade_lines) AS trade_lines"),
            expr("sum(sold_lines) AS sold_lines"),
            expr("sum(miscoded) AS miscoded_pairs"),
        )
        .where("size(accounts) > 1")
        .join(distinct_headers(ledger.headers), INVOICE_KEY)
        .withColumn("in_scope", coalesce(in_scope(run), lit(False)))
        .select(
            *SEGMENT_KEY,
            "status_code",
            "in_scope",
            "accounts",
            "trade_lines",
            "sold_lines",
            "miscoded_pairs",
        )
    )


def edit_rules(
    rules: DataFrame,
    upserts: Sequence[tuple[str, str, str]],
    deleted_ids: Sequence[str] = (),
) -> DataFrame:
    """Return ``rules`` with ``deleted_ids`` removed and the literal rows in ``upserts`` upserted by rule id."""
    new_rules = inline_lookup(
        rules.sparkSession, upserts, TABLE_SCHEMAS["account_rules"]
    )
    excluded_ids = [*deleted_ids, *(row[0] for row in upserts)]
    return (
        rtrim_columns(rules)
        .where(~col("rule_id").isin(excluded_ids))
        .unionByName(new_rules)
    )


def rule_change_impact(
    ledger: Ledger, proposed_rules: DataFrame, run: AuditRun
) -> DataFrame:
    """Find the issues that ``proposed_rules`` would raise, clear or redirect, auditing both rule sets in one pass."""
    combined_rules = ledger.rules.selectExpr("*", "false AS proposed").unionByName(
        proposed_rules.selectExpr("*", "true AS proposed")
    )
    scoped_invoices = filter_audit_scope(ledger.headers, run)
    mismatches = find_mismatches(
        replace(ledger, rules=combined_rules), scoped_invoices, ["sold_seq", "proposed"]
    )
    return (
        decode_headers(mismatches)
        .groupBy(*ISSUE_KEY, "status", "current_over_acc")
        .agg(
            expr("max(if(proposed, NULL, correct_over_acc)) AS old_correct"),
            expr("max(if(proposed, correct_over_acc, NULL)) AS new_correct"),
        )
        .where("NOT old_correct <=> new_correct")
        .selectExpr(
            "*",
            """CASE
                WHEN old_correct IS NULL THEN 'raised'
                WHEN new_correct IS NULL THEN 'cleared'
                ELSE 'redirected'
            END AS effect""",
        )
    )


def lookback_sensitivity_analysis(
    ledger: Ledger, run_date: date, lookbacks: Sequence[int]
) -> DataFrame:
    """Count, per branch code, the invoiced miscodings that each lookback window (in days) would report and miss."""
    miscoded = count_auditable_pairs(ledger, status_codes=[INVOICED_CODE]).where(
        "miscoded > 0"
    )
    return (
        sum_pair_counts(miscoded, "branch", "invoice_ymd")
        .withColumn("lookback_days", explode(lit(list(lookbacks))))
        .withColumn("cutoff_ymd", lookback_cutoff(lit(run_date), "lookback_days"))
        .groupBy("branch", "lookback_days", "cutoff_ymd")
        .agg(
            expr("sum(if(invoice_ymd >= cutoff_ymd, miscoded, 0)) AS reported"),
            expr("sum(if(invoice_ymd >= cutoff_ymd, 0, miscoded)) AS missed"),
        )
    )


def invoiced_bookings(ledger: Ledger, by: Sequence[str]) -> DataFrame:
    """Count invoiced pairs booked to a well-formed account, with or without a rule, and add their ``booked_prefix``."""
    return (
        count_pairs(ledger, by, judged_only=False)
        .where(isnotnull("has_unit") & is_well_formed("current_over_acc"))
        .join(
            rtrim_columns(ledger.headers.where(col("status_code") == INVOICED_CODE)),
            INVOICE_KEY,
            "left_semi",
        )
        .withColumn("booked_prefix", account_prefix("current_over_acc"))
    )


def mine_account_rules(ledger: Ledger) -> DataFrame:
    """Find the most frequently booked prefix per rule key and label it ``proposed``, ``confirmed`` or ``disputed``."""
    rules = rtrim_columns(ledger.rules).selectExpr("rule_id AS rule_key", "acct_prefix")
    return (
        invoiced_bookings(ledger, ["rule_key"])
        .where("length(rule_key) = 2")
        .groupBy("rule_key", "booked_prefix")
        .agg(expr("sum(pairs) AS votes"))
        .groupBy("rule_key")
        .agg(
            expr("sum(votes) AS pairs"),
            expr(
                "min_by(booked_prefix, struct(-votes, booked_prefix)) AS learned_prefix"
            ),
            expr("max(votes) AS support"),
            expr("max(votes) / sum(votes) AS confidence"),
        )
        .join(broadcast_if_small(rules), "rule_key", "left")
        .selectExpr(
            "*",
            """CASE
                WHEN acct_prefix IS NULL THEN 'proposed'
                WHEN acct_prefix = learned_prefix THEN 'confirmed'
                ELSE 'disputed'
            END AS state""",
        )
    )
