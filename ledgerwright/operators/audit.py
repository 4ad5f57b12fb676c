"""Find trade-ins whose allowance account does not match the unit sold in the same segment.

Lines are first filtered to the in-scope invoices, so history is shuffled at most once, and are deduplicated
immediately afterwards. Both sides of every join come directly from a shuffle, which adaptive query execution (AQE)
requires to split a skewed key, such as a catch-all stock number or a heavily duplicated record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, inline, lit, struct, xxhash64

from ledgerwright.functions.accounts import (
    compose_account,
    composite_key,
    expected_account,
    rule_key,
)
from ledgerwright.functions.dates import lookback_cutoff, ymd_to_date
from ledgerwright.functions.statuses import INVOICED_CODE, OPEN_CODES, decode_status
from ledgerwright.operators.joins import (
    broadcast_if_small,
    join_summary,
    will_be_broadcast,
)
from ledgerwright.operators.key_filters import prefilter_by_keys, should_prefilter
from ledgerwright.schemas import (
    INVOICE_KEY,
    ISSUE_COLUMNS,
    LINE_KEY,
    SEGMENT_KEY,
    UNIT_KEY,
)
from ledgerwright.settings import AuditRun
from ledgerwright.sources.conform import rtrim_columns
from ledgerwright.sources.extracts import Ledger

UNIT_ATTRIBUTES = ("unit_type", "salesperson")

_SOLD_COLUMN_RENAMES = {"seq": "sold_seq", "stock_no": "sold_unit"}
_SOLD_DETAIL_COLUMNS = (
    "sold_seq",
    "sold_unit",
    "sale_acct",
    "sale_cc",
    "sold_type",
    "salesperson",
)
_MAX_SALES_PER_BUNDLE = 16_384


def in_scope(run: AuditRun) -> Column:
    """Return a predicate for headers that are open or invoiced within the lookback window. Null means out of scope."""
    status_code = col("status_code")
    is_recent = col("invoice_ymd") >= lookback_cutoff(
        lit(run.run_date), run.lookback_days
    )
    return status_code.isin(OPEN_CODES) | ((status_code == INVOICED_CODE) & is_recent)


def distinct_headers(
    headers: DataFrame, status_codes: Sequence[str] | None = None
) -> DataFrame:
    """Right-trim and deduplicate headers to one row per invoice, optionally filtering by status."""
    if status_codes is not None:
        headers = headers.where(col("status_code").isin(list(status_codes)))
    return rtrim_columns(headers).distinct()


def filter_audit_scope(headers: DataFrame, run: AuditRun) -> DataFrame:
    """Return one row per invoice in the run's scope."""
    return distinct_headers(headers.where(in_scope(run)))


def decode_headers(headers: DataFrame) -> DataFrame:
    """Add ``status`` and ``invoice_date``, decoded from the stored values."""
    return headers.withColumns(
        {
            "status": decode_status("status_code"),
            "invoice_date": ymd_to_date("invoice_ymd"),
        }
    )


def filter_records_by_invoices(records: DataFrame, invoices: DataFrame) -> DataFrame:
    """Semi-join already trimmed records to ``invoices``, prefiltering so that few non-matching rows are shuffled."""
    return join_summary(
        prefilter_by_keys(records, invoices, INVOICE_KEY),
        invoices,
        INVOICE_KEY,
        "left_semi",
    )


def prefilter_records_by_invoices(records: DataFrame, invoices: DataFrame) -> DataFrame:
    """Filter already trimmed records to ``invoices``, allowing false positives to avoid shuffling a large table.

    Use this when the records are later joined to the same invoices, making an exact join here a redundant shuffle.
    """
    if should_prefilter(records, invoices, INVOICE_KEY):
        return prefilter_by_keys(records, invoices, INVOICE_KEY)
    return filter_records_by_invoices(records, invoices)


def distinct_records(
    records: DataFrame, invoices: DataFrame | None = None
) -> DataFrame:
    """Deduplicate already trimmed records, optionally filtering to ``invoices``."""
    return (
        records if invoices is None else filter_records_by_invoices(records, invoices)
    ).distinct()


def filter_table_by_invoices(table: DataFrame, invoices: DataFrame) -> DataFrame:
    """Filter a stored table to ``invoices`` and deduplicate it. Only the invoice key columns are trimmed."""
    return distinct_records(rtrim_columns(table, only=INVOICE_KEY), invoices)


def prefilter_units(units: DataFrame, sales: DataFrame) -> DataFrame:
    """Filter the unit master to the units in ``sales``, if their keys are small enough to broadcast.

    False positives are harmless, so units are matched by key hash, which is far cheaper to look up than the key.
    """
    unit_hashes = sales.select(xxhash64(*UNIT_KEY).alias("unit_hash")).distinct()
    if not will_be_broadcast(unit_hashes):
        return units
    return rtrim_columns(units).join(
        unit_hashes, xxhash64(*UNIT_KEY) == col("unit_hash"), "left_semi"
    )


def filter_sale_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that record a unit sale."""
    return rtrim_columns(
        lines.where("line_type = 'L'").select(
            *LINE_KEY, "stock_no", "sale_acct", "sale_cc"
        )
    )


def filter_trade_lines(lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Return trade-in lines, excluding those without an allowance account unless ``keep_blank`` is set."""
    trades = rtrim_columns(
        lines.where("line_type = 'T'").select(
            *LINE_KEY, "stock_no", "over_acct", "over_cc"
        )
    )
    return trades if keep_blank else trades.where("over_acct <> ''")


def join_invoice_header(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Inner-join lines to ``invoices``, which must have one row per invoice."""
    return lines.join(invoices, INVOICE_KEY)


def join_unit_master(
    sales: DataFrame,
    units: DataFrame,
    how: str = "left",
    attributes: Sequence[str] = UNIT_ATTRIBUTES,
) -> DataFrame:
    """Join sale lines to the unit master, adding ``has_unit`` and the requested ``attributes``."""
    unit_master = (
        rtrim_columns(units.select(*UNIT_KEY, *attributes))
        .distinct()
        .withColumn("has_unit", lit(True))
    )
    return sales.join(unit_master, UNIT_KEY, how).withColumn(
        "has_unit", expr("has_unit IS NOT NULL")
    )


def join_account_rule(
    sales: DataFrame, rules: DataFrame, how: str = "left"
) -> DataFrame:
    """Join sale lines to account rules, adding ``rule_key``, the rule columns and the derived ``correct_over_acc``."""
    lookup = broadcast_if_small(
        rtrim_columns(rules).withColumnRenamed("rule_id", "rule_key")
    )
    return (
        sales.withColumn("rule_key", rule_key("sale_cc", "unit_type"))
        .join(lookup, "rule_key", how)
        .withColumn("correct_over_acc", expected_account("acct_prefix", "sale_cc"))
    )


def join_trade_to_sale(
    trades: DataFrame, sales: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each trade-in to every sale line in its segment, adding ``current_over_acc``."""
    renamed_sales = sales.drop("line_type").withColumnsRenamed(_SOLD_COLUMN_RENAMES)
    return (
        trades.withColumnRenamed("stock_no", "trade_in")
        .withColumn("current_over_acc", compose_account("over_acct", "over_cc"))
        .join(renamed_sales, SEGMENT_KEY, how)
    )


def filter_mismatch(pairs: DataFrame) -> DataFrame:
    """Return pairs whose current and correct accounts differ. Pairs with a null on either side are excluded."""
    return pairs.where("current_over_acc <> correct_over_acc")


def project_issues(
    mismatches: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Project mismatches to the issues table schema, followed by ``extra_columns``."""
    derived_columns = {
        "trade_key": composite_key(LINE_KEY),
        "sale_acc": compose_account("sale_acct", "sale_cc"),
    }
    return (
        decode_headers(mismatches)
        .withColumns(derived_columns)
        .select(*ISSUE_COLUMNS, *extra_columns)
    )


def get_enriched_sales(
    ledger: Ledger, invoices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return the sale lines of ``invoices`` joined to their unit and rule. ``how="left"`` keeps unmatched lines."""
    sales = filter_sale_lines(ledger.lines)
    units = prefilter_by_keys(
        rtrim_columns(ledger.units, only=UNIT_KEY),
        prefilter_records_by_invoices(sales, invoices),
        UNIT_KEY,
    )
    return join_account_rule(
        join_unit_master(distinct_records(sales, invoices), units, how),
        ledger.rules,
        how,
    )


def bundle_sales(sales: DataFrame, detail_columns: Sequence[str]) -> DataFrame:
    """Collect distinct sale ``detail_columns`` into bounded-size arrays (bundles) by segment and correct account."""
    return (
        sales.withColumnsRenamed(_SOLD_COLUMN_RENAMES)
        .groupBy(
            *SEGMENT_KEY,
            "correct_over_acc",
            expr(f"sold_seq DIV {_MAX_SALES_PER_BUNDLE} AS part"),
        )
        .agg(
            collect_set(struct(*dict.fromkeys(["sold_seq", *detail_columns]))).alias(
                "bundle"
            )
        )
        .drop("part")
    )


def explode_mismatches(trades: DataFrame, bundles: DataFrame) -> DataFrame:
    """Join trade-ins to their segment's bundles and explode the mismatched bundles to one row per sale line."""
    return (
        filter_mismatch(join_trade_to_sale(trades, bundles, "inner"))
        .select("*", inline("bundle"))
        .drop("bundle")
    )


def find_mismatches(
    ledger: Ledger,
    invoices: DataFrame,
    detail_columns: Sequence[str] = _SOLD_DETAIL_COLUMNS,
) -> DataFrame:
    """Return the trade-in/sale pairs of ``invoices`` whose accounts differ, with the sale's ``detail_columns``.

    ``invoices`` must have one row per invoice. It replaces the ledger's headers, and its columns are included.

    Sale lines with the same segment and correct account are collected into bounded-size bundles. Trade-ins are
    compared with bundles, and only mismatched bundles are exploded. The cost of a large fleet deal therefore
    scales with its lines and issues, rather than with the cross product of trade-ins and sale lines.
    """
    sales = prefilter_records_by_invoices(filter_sale_lines(ledger.lines), invoices)
    candidate_trades = prefilter_by_keys(
        filter_trade_lines(ledger.lines), invoices, INVOICE_KEY
    )
    units = prefilter_by_keys(
        rtrim_columns(ledger.units, only=UNIT_KEY), sales, UNIT_KEY
    )
    enriched_sales = join_account_rule(
        join_unit_master(sales, units, "inner"), ledger.rules, "inner"
    )
    trades = join_summary(candidate_trades, invoices, INVOICE_KEY).distinct()
    return explode_mismatches(trades, bundle_sales(enriched_sales, detail_columns))


def audit_accounts(ledger: Ledger, run: AuditRun) -> DataFrame:
    """Return one issue per in-scope trade-in/sale pair with mismatched accounts."""
    return project_issues(
        find_mismatches(ledger, filter_audit_scope(ledger.headers, run))
    )
