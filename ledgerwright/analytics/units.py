"""Lifecycle of traded-in units: resales, repeated trade-ins and approximate distinct counts.

A catch-all stock number can be a heavily skewed key, so a unit's lines are never self-joined.
Instead they are sorted once, and each row looks up its previous or next match (lag/lead).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from ledgerwright.functions.dates import accounting_period, ymd_to_date
from ledgerwright.functions.statuses import INVOICED_CODE, STATUS_LABELS
from ledgerwright.operators.audit import distinct_headers
from ledgerwright.operators.ordering import OrderedGroups
from ledgerwright.schemas import INVOICE_KEY, LINE_KEY, UNIT_KEY
from ledgerwright.sources.conform import rtrim_columns

# 2**14 registers per sketch: a standard error of 0.8% in at most 16 kB.
SKETCH_PRECISION = 14


def filter_unit_lines(lines: DataFrame) -> DataFrame:
    """Return the line key and stock number of sold and trade-in lines with a non-blank stock number."""
    return rtrim_columns(
        lines.where("line_type IN ('L', 'T')").select(*LINE_KEY, "stock_no")
    ).where("stock_no <> ''")


def _unit_movements(
    lines: DataFrame, headers: DataFrame, status_codes: Sequence[str]
) -> OrderedGroups:
    """Return each unit's dated sales and trade-ins in chronological order. Within a day, sales sort first."""
    invoice_dates = (
        distinct_headers(headers, status_codes)
        .select(*INVOICE_KEY, ymd_to_date("invoice_ymd").alias("day"))
        .where("day IS NOT NULL")
    )
    unit_lines = filter_unit_lines(lines)
    order_cols = ["day", "line_type", "branch", "invoice", "segment", "seq"]
    return OrderedGroups.of(
        unit_lines.distinct().join(invoice_dates, INVOICE_KEY),
        UNIT_KEY,
        order_cols,
        gauge=unit_lines,
    )


def trade_in_resales(
    lines: DataFrame, headers: DataFrame, units: DataFrame
) -> DataFrame:
    """Match each invoiced trade-in to its unit's next sale on a later day, flagging resold units still typed as new."""
    new_units = rtrim_columns(
        units.where("unit_type = 'N'").select(*UNIT_KEY, "unit_type")
    ).distinct()
    return (
        _unit_movements(lines, headers, [INVOICED_CODE])
        .with_next("resale", "if(line_type = 'L', struct(day, branch, invoice), NULL)")
        .rows.where("line_type = 'T'")
        .join(new_units, UNIT_KEY, "left")
        .selectExpr(
            *LINE_KEY,
            "stock_no",
            "day AS traded_on",
            "resale.day AS resold_on",
            "resale.branch AS resale_branch",
            "resale.invoice AS resale_invoice",
            "datediff(resale.day, day) AS days_in_stock",
            "resale IS NOT NULL AND unit_type IS NOT NULL AS resold_as_new",
        )
    )


def repeated_trade_ins(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Find trade-ins of a unit with no sale since its previous trade-in, where the allowance may be booked twice."""
    return (
        _unit_movements(lines, headers, list(STATUS_LABELS))
        .with_previous("previous", "struct(line_type, branch, invoice, day)")
        .rows.where("line_type = 'T' AND previous.line_type = 'T'")
        .selectExpr(
            *LINE_KEY,
            "stock_no",
            "day AS traded_on",
            "previous.branch AS previous_branch",
            "previous.invoice AS previous_invoice",
            "previous.day AS previous_on",
            "datediff(day, previous.day) AS days_between",
        )
    )


def sketch_trade_ins(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of invoices with a trade-in and of traded-in units, per branch code and period."""
    invoice_periods = distinct_headers(headers).withColumn(
        "period", accounting_period(ymd_to_date("invoice_ymd"))
    )
    unit_hash = when(col("stock_no") != "", xxhash64(*UNIT_KEY))
    return (
        rtrim_columns(lines.where("line_type = 'T'"))
        .join(invoice_periods, INVOICE_KEY)
        .groupBy("branch", "period")
        .agg(
            hll_sketch_agg(xxhash64(*INVOICE_KEY), SKETCH_PRECISION).alias("invoices"),
            hll_sketch_agg(unit_hash, SKETCH_PRECISION).alias("units"),
        )
    )


def estimate_from_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per branch code and period, plus each branch code's total under period ``all``."""
    sketch_cols = ("invoices", "units")
    branch_sketches = monthly_sketches.groupBy(
        "branch", lit("all").alias("period")
    ).agg(*(hll_union_agg(name).alias(name) for name in sketch_cols))
    estimates = (hll_sketch_estimate(name).alias(name) for name in sketch_cols)
    return monthly_sketches.unionByName(branch_sketches).select(
        "branch", "period", *estimates
    )
