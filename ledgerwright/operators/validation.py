"""Data quality checks for source table defects that cause the audit to miss or misreport lines."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct

from ledgerwright.functions.accounts import (
    compose_account,
    composite_key,
    is_well_formed,
)
from ledgerwright.functions.dates import ymd_to_date
from ledgerwright.functions.statuses import INVOICED_CODE, decode_status
from ledgerwright.operators.audit import filter_sale_lines, filter_table_by_invoices
from ledgerwright.operators.joins import join_summary
from ledgerwright.operators.key_filters import prefilter_by_keys
from ledgerwright.operators.repeats import one_row_per_key
from ledgerwright.schemas import (
    HEADER_VALUES,
    INVOICE_KEY,
    LINE_KEY,
    LINE_VALUES,
    SEGMENT_KEY,
    TABLE_SCHEMAS,
    UNIT_KEY,
)
from ledgerwright.sources.conform import rtrim_columns, verify_schema
from ledgerwright.sources.workspace import materialize

CHECKS = [
    "repeated_line",
    "repeated_header",
    "repeated_unit",
    "line_without_header",
    "header_without_lines",
    "unknown_status",
    "invalid_date",
    "invoiced_undated",
    "sold_without_unit",
    "malformed_account",
]


def _count_duplicates(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct records with their count in ``copies``. For unique records, only a hash is shuffled."""
    records = rtrim_columns(table.select(*columns)).withColumn("copies", expr("1L"))
    return one_row_per_key(
        records,
        columns,
        lambda df: df.groupBy(*columns).agg(expr("count(*) AS copies")),
    )


def _with_null_safe_key(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Right-trim the records and add their key as a ``_key`` struct for null-safe comparison."""
    return rtrim_columns(table).withColumn("_key", struct(*key))


def _find_unmatched_keys(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return each ``_key`` that is in only one table or cannot match because of a null, with a flag for each side."""
    tagged_keys = _with_null_safe_key(left, key).selectExpr("_key", "true AS is_left")
    tagged_keys = tagged_keys.union(
        _with_null_safe_key(right, key).selectExpr("_key", "false")
    )
    return (
        tagged_keys.select("_key.*", "is_left")
        .groupBy(*key)
        .agg(
            expr("bool_or(is_left) AS in_left"),
            expr("bool_or(NOT is_left) AS in_right"),
        )
        .where(
            " OR ".join(["in_left <> in_right", *(f"{name} IS NULL" for name in key)])
        )
        .select(struct(*key).alias("_key"), "in_left", "in_right")
    )


def _filter_by_keys(table: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct records whose ``_key`` is in the materialized ``keys``."""
    candidates = prefilter_by_keys(_with_null_safe_key(table, key), keys, ["_key"])
    return join_summary(candidates, keys, ["_key"], "left_semi").drop("_key").distinct()


def _find_failed_checks(
    records: DataFrame, key: Sequence[str], checks: Mapping[str, Column]
) -> DataFrame:
    """Return one row per record and failed check. Each check is a failure condition or a count of failing rows."""
    failure_counts = records.select(
        *key, *(check.cast("bigint").alias(name) for name, check in checks.items())
    )
    return failure_counts.unpivot(
        list(key), list(checks), "check_name", "failed"
    ).where("failed > 0")


def find_defects(lines: DataFrame, headers: DataFrame, units: DataFrame) -> DataFrame:
    """Return the key and ``check_name`` of every failing record. Raises if a table has an unexpected schema."""
    for name, table in {
        "invoice_lines": lines,
        "invoice_headers": headers,
        "units": units,
    }.items():
        verify_schema(table, TABLE_SCHEMAS[name], name)

    unmatched_invoices = materialize(
        _find_unmatched_keys(lines, headers, INVOICE_KEY), "unmatched-invoices"
    )
    sales = filter_sale_lines(lines).select(*LINE_KEY, "stock_no")
    unknown_units = materialize(
        _find_unmatched_keys(sales, units, UNIT_KEY).where("in_left"), "unknown-units"
    )
    lines = lines.select(*LINE_KEY, "over_acct", "over_cc")
    headers = headers.select(*INVOICE_KEY, *HEADER_VALUES)

    duplicate_count = expr("copies - 1")
    one_failure = lit(1)
    has_date = expr("coalesce(invoice_ymd, 0) <> 0")
    is_booked = expr("line_type = 'T' AND over_acct <> ''")
    header_checks = {
        "repeated_header": duplicate_count,
        "unknown_status": decode_status("status_code").isNull(),
        "invalid_date": has_date & ymd_to_date("invoice_ymd").isNull(),
        "invoiced_undated": (col("status_code") == INVOICED_CODE) & ~has_date,
    }
    malformed = (
        rtrim_columns(lines)
        .where(is_booked & ~is_well_formed(compose_account("over_acct", "over_cc")))
        .distinct()
    )
    orphan_lines = _filter_by_keys(
        lines, unmatched_invoices.where("in_left"), INVOICE_KEY
    )
    orphan_headers = _filter_by_keys(
        headers, unmatched_invoices.where("in_right"), INVOICE_KEY
    )
    check_results = [
        _find_failed_checks(
            _count_duplicates(lines, lines.columns),
            LINE_KEY,
            {"repeated_line": duplicate_count},
        ),
        _find_failed_checks(
            _count_duplicates(headers, headers.columns), INVOICE_KEY, header_checks
        ),
        _find_failed_checks(
            _count_duplicates(units, UNIT_KEY),
            UNIT_KEY,
            {"repeated_unit": duplicate_count},
        ),
        _find_failed_checks(malformed, LINE_KEY, {"malformed_account": one_failure}),
        _find_failed_checks(
            orphan_lines, LINE_KEY, {"line_without_header": one_failure}
        ),
        _find_failed_checks(
            orphan_headers, INVOICE_KEY, {"header_without_lines": one_failure}
        ),
        _find_failed_checks(
            _filter_by_keys(sales, unknown_units, UNIT_KEY),
            LINE_KEY,
            {"sold_without_unit": one_failure},
        ),
    ]
    defects = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), check_results
    )
    return defects.select("check_name", *LINE_KEY, "stock_no", "failed")


def summarize_defects(defects: DataFrame) -> DataFrame:
    """Return the ``failed`` row count for each check, including checks with no failures."""
    totals = defects.selectExpr(
        *(
            f"coalesce(sum(failed) FILTER (WHERE check_name = '{name}'), 0) AS {name}"
            for name in CHECKS
        )
    )
    return totals.unpivot([], CHECKS, "check_name", "failed")


def _find_collisions(
    line_keys: DataFrame, key_kind: str, key: Sequence[str]
) -> DataFrame:
    """Find distinct keys that concatenate to the same string. A string has few possible splits, so groups are small."""
    concatenated = line_keys.withColumn("joined_key", composite_key(key))
    # Keys with the same concatenation differ if and only if the lengths of their parts differ.
    lengths = [f"length(string({part}))" for part in key[:-1]]
    colliding_keys = (
        concatenated.groupBy("joined_key")
        .agg(
            expr(
                " OR ".join(f"min({length}) < max({length})" for length in lengths)
            ).alias("collides")
        )
        .where("collides")
    )
    return (
        concatenated.join(colliding_keys, "joined_key", "left_semi")
        .groupBy("joined_key", *key)
        .agg(expr("count(DISTINCT line_type, seq) AS lines"))
        .groupBy(lit(key_kind).alias("key_kind"), "joined_key")
        .agg(
            expr("count(*) AS distinct_keys"),
            expr("sum(lines) AS lines"),
            expr("sort_array(collect_set(invoice)) AS invoices"),
        )
    )


def find_key_collisions(lines: DataFrame) -> DataFrame:
    """Find distinct segments or lines whose keys collide when concatenated, as they are in ``trade_key``."""
    line_keys = rtrim_columns(lines.select(LINE_KEY))
    return _find_collisions(line_keys, "segment", SEGMENT_KEY).union(
        _find_collisions(line_keys, "line", LINE_KEY)
    )


def reconcile_exports(accepted_records: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare the latest exported record of each line with the ledger, for exported invoices only."""
    values = struct(*LINE_VALUES)
    latest_exports = accepted_records.groupBy(LINE_KEY).agg(
        expr("max(record_id) AS record_id"),
        max_by(values, "record_id").alias("exported"),
    )
    ledger_lines = (
        rtrim_columns(filter_table_by_invoices(lines, accepted_records))
        .distinct()
        .select(*LINE_KEY, values.alias("stored"))
    )
    diff_sql = ", ".join(
        f"if(exported.{name} <=> stored.{name}, NULL, '{name}')" for name in LINE_VALUES
    )
    return latest_exports.join(ledger_lines, LINE_KEY, "full").selectExpr(
        *LINE_KEY,
        "record_id",
        """CASE
            WHEN stored IS NULL THEN 'only_export'
            WHEN exported IS NULL THEN 'only_ledger'
            WHEN exported = stored THEN 'same'
            ELSE 'different'
        END AS state""",
        f"if(exported <> stored, array_compact(array({diff_sql})), array()) AS differing",
    )
