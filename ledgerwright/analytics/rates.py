"""Miscoding rates across the whole ledger, by location, time period and salesperson.

Each report first aggregates the ledger to one row per branch and day, month or salesperson. Window functions
run on those aggregates, so partition size depends on the date range and headcount, never on a branch's volume.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    datediff,
    desc,
    expr,
    grouping_id,
    isnotnull,
    lit,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
)

from ledgerwright.functions.dates import ymd_to_date
from ledgerwright.functions.statuses import STATUS_LABELS
from ledgerwright.operators.audit import in_scope
from ledgerwright.operators.ordering import histogram_quantiles
from ledgerwright.operators.pairs import (
    TRADE_GROUP_KEY,
    count_auditable_pairs,
    sum_pair_counts,
)
from ledgerwright.schemas import BRANCH_KEY
from ledgerwright.settings import AuditRun
from ledgerwright.sources.extracts import Ledger
from ledgerwright.sources.workspace import materialize


def aggregate_daily_counts(pair_counts: DataFrame, *by: str) -> DataFrame:
    """Sum ``pairs`` and ``miscoded`` per group and ``invoice_date``, excluding undated invoices."""
    return (
        sum_pair_counts(pair_counts, *by, "invoice_ymd")
        .select(
            *by, ymd_to_date("invoice_ymd").alias("invoice_date"), "pairs", "miscoded"
        )
        .where("invoice_date IS NOT NULL")
    )


def miscoding_rollup(ledger: Ledger, run: AuditRun) -> DataFrame:
    """Roll up miscoding rates by company, division, branch and sold unit type, with subtotals at each ``depth``."""
    rollup_cols = [*BRANCH_KEY, "sold_type"]
    # Null out the invoice of correctly coded pairs so the rollup expands one row per miscoded invoice, not per pair.
    counts = (
        count_auditable_pairs(ledger, by=["sold_type"])
        .groupBy(*rollup_cols, expr("if(miscoded > 0, invoice, NULL) AS invoice"))
        .agg(
            expr("sum(pairs) AS pairs"),
            expr("sum(miscoded) AS miscoded"),
            F.sum(when(in_scope(run), col("miscoded")).otherwise(0)).alias("issues"),
        )
        .withColumn(
            "invoice_key", when(isnotnull("invoice"), struct(*BRANCH_KEY, "invoice"))
        )
    )
    return (
        counts.rollup(rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            expr("sum(pairs) AS pairs"),
            expr("sum(miscoded) AS miscoded"),
            expr("count(DISTINCT invoice_key) AS miscoded_invoices"),
            expr("sum(issues) AS issues"),
        )
        .selectExpr(
            "depth",
            *rollup_cols,
            "pairs",
            "miscoded",
            "miscoded / pairs AS miscoded_rate",
            "miscoded_invoices",
            "issues",
        )
    )


def monthly_miscoding_trend(ledger: Ledger) -> DataFrame:
    """Compute the monthly, previous-month and trailing three-month rates and a running total per branch code."""
    daily = aggregate_daily_counts(count_auditable_pairs(ledger), "branch")
    monthly = sum_pair_counts(
        daily, "branch", trunc("invoice_date", "month").alias("month_start")
    )
    month_window = Window.partitionBy("branch").orderBy(
        expr("year(month_start) * 12 + month(month_start)")
    )
    previous_window = month_window.rangeBetween(-1, -1)
    trailing_window = month_window.rangeBetween(-2, 0)
    return monthly.select(
        "*",
        expr("miscoded / pairs AS miscoded_rate"),
        (
            F.sum("miscoded").over(previous_window)
            / F.sum("pairs").over(previous_window)
        ).alias("previous_rate"),
        (
            F.sum("miscoded").over(trailing_window)
            / F.sum("pairs").over(trailing_window)
        ).alias("trailing_rate"),
        F.sum("miscoded").over(month_window).alias("miscoded_to_date"),
    )


def miscoding_spikes(ledger: Ledger, baseline_days: int = 28) -> DataFrame:
    """Compute the z-score of each branch code's daily miscodings against its rate in the preceding ``baseline_days``."""
    baseline_window = (
        Window.partitionBy("branch")
        .orderBy(unix_date("invoice_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_cols = {
        f"base_{name}": coalesce(F.sum(name).over(baseline_window), lit(0))
        for name in ("pairs", "miscoded")
    }
    # Cast to double, since the product of three counts overflows a bigint on a large ledger.
    excess = "double(miscoded) * base_pairs - double(pairs) * base_miscoded"
    variance = "double(pairs) * base_miscoded * (base_pairs - base_miscoded)"
    return (
        aggregate_daily_counts(count_auditable_pairs(ledger), "branch")
        .withColumns(baseline_cols)
        .withColumn("score", expr(f"try_divide({excess}, sqrt({variance}))"))
    )


def top_miscoding_salespeople(ledger: Ledger, top_n: int = 3) -> DataFrame:
    """Return each branch's ``top_n`` salespeople by miscoded trade-ins, breaking ties by fewest total trade-ins."""
    rank_window = Window.partitionBy(BRANCH_KEY).orderBy(
        desc("miscoded_lines"), "trade_lines", "salesperson"
    )
    return (
        count_auditable_pairs(ledger, by=["salesperson"])
        .where("salesperson <> ''")
        .groupBy(*TRADE_GROUP_KEY, "trade_lines", "salesperson")
        .agg(expr("bool_or(miscoded > 0) AS is_miscoded"))
        .groupBy(*BRANCH_KEY, "salesperson")
        .agg(
            expr("sum(trade_lines) AS trade_lines"),
            expr("sum(if(is_miscoded, trade_lines, 0)) miscoded_lines"),
        )
        .where("miscoded_lines > 0")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .selectExpr(
            *BRANCH_KEY,
            "bigint(place) AS position",
            "salesperson",
            "trade_lines",
            "miscoded_lines",
            "miscoded_lines / trade_lines AS miscoded_rate",
        )
    )


def issue_age_quantiles(ledger: Ledger, run_date: date) -> DataFrame:
    """Compute the median, 90th and 99th percentile age in days of miscoded pairs, per branch code and status.

    Ages are whole days, so an exact histogram is as compact and mergeable as a quantile sketch would be.
    """
    group_cols = ["branch", "status_code"]
    miscoded = count_auditable_pairs(ledger, status_codes=list(STATUS_LABELS)).where(
        "miscoded > 0"
    )
    ages = aggregate_daily_counts(miscoded, *group_cols).select(
        *group_cols,
        datediff(lit(run_date), "invoice_date").alias("value"),
        expr("miscoded AS weight"),
    )
    percentiles = {"p50_days": 50, "p90_days": 90, "p99_days": 99}
    return histogram_quantiles(
        materialize(ages, "ages"), group_cols, percentiles
    ).withColumnRenamed("total", "pairs")
