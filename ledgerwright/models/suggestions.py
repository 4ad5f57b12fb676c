"""Suggest values for the audit's coverage gaps, learned from invoiced deals. The ledger is never modified."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when

from ledgerwright.analytics.coverage import invoiced_bookings
from ledgerwright.functions.accounts import account_prefix, is_well_formed
from ledgerwright.functions.statuses import INVOICED_CODE, OPEN_CODES
from ledgerwright.models.majority import MajorityModel
from ledgerwright.operators.audit import (
    distinct_headers,
    filter_sale_lines,
    join_unit_master,
)
from ledgerwright.operators.pairs import build_pairs_for_invoices, verdict
from ledgerwright.schemas import INVOICE_KEY, ISSUE_KEY, LINE_KEY
from ledgerwright.sources.extracts import Ledger
from ledgerwright.sources.task_sizes import bounded_tasks
from ledgerwright.sources.workspace import materialize

# New, used and rental.
UNIT_TYPES = ["N", "U", "R"]

_ACCOUNT_LEVELS = [
    ["sale_acct", "unit_type"],
    ["sale_acct"],
    ["product_class", "unit_type"],
    ["product_class"],
]
_UNIT_TYPE_LEVELS = [["sale_acct"], ["account_group"]]


def _with_sale_features(sales: DataFrame) -> DataFrame:
    return sales.selectExpr(
        "*", "left(sale_cc, 1) AS product_class", "left(sale_acct, 2) AS account_group"
    )


def suggest_accounts(ledger: Ledger) -> DataFrame:
    """Suggest an account prefix for each open pair with no matching unit or rule, training on invoiced pairs."""
    training = _with_sale_features(
        invoiced_bookings(ledger, by=["sale_acct", "sale_cc", "unit_type"])
    )
    pairs = build_pairs_for_invoices(
        ledger, distinct_headers(ledger.headers, OPEN_CODES), "left"
    )
    unauditable_pairs = pairs.where(
        isnull("correct_over_acc") & is_well_formed("current_over_acc")
    )
    with bounded_tasks(ledger.lines):
        model = MajorityModel.fit(
            training, _ACCOUNT_LEVELS, "booked_prefix", weight=col("pairs")
        )
        unauditable_pairs = materialize(unauditable_pairs, "unjudged-pairs")
    return model.predict(_with_sale_features(unauditable_pairs)).select(
        *ISSUE_KEY,
        verdict().alias("verdict"),
        account_prefix("current_over_acc").alias("booked_prefix"),
        col("prediction").alias("suggested_prefix"),
        "confidence",
    )


def infer_unit_type(
    lines: DataFrame, headers: DataFrame, units: DataFrame
) -> DataFrame:
    """Predict each sale line's unit type from its sales account, training on invoiced lines with a known type.

    Returns only lines outside the training set. Those with a ``known_type`` serve as a holdout to measure accuracy.
    """
    invoiced = distinct_headers(headers.drop("invoice_ymd"), [INVOICED_CODE])
    sales = (
        join_unit_master(
            filter_sale_lines(lines).distinct(), units, attributes=["unit_type"]
        )
        .withColumn(
            "known_type", when(col("unit_type").isin(UNIT_TYPES), col("unit_type"))
        )
        .join(invoiced, INVOICE_KEY, "left")
        .withColumn(
            "is_training", expr("status_code IS NOT NULL AND known_type IS NOT NULL")
        )
        .select(
            *LINE_KEY, "stock_no", "sale_acct", "sale_cc", "known_type", "is_training"
        )
    )
    sales = _with_sale_features(materialize(sales, "typed-sales"))
    model = MajorityModel.fit(
        sales.where("is_training"), _UNIT_TYPE_LEVELS, "known_type", weight=lit(1)
    )
    return model.predict(sales.where("NOT is_training")).selectExpr(
        *LINE_KEY, "stock_no", "known_type", "prediction AS predicted_type"
    )
