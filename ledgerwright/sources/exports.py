"""Parse text exports of invoice lines: one record per line, with unquoted ``|``-delimited fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, split, when

from ledgerwright.functions.accounts import ACCOUNT_WIDTH, COST_CENTRE_WIDTH
from ledgerwright.schemas import LINE_KEY, TABLE_SCHEMAS

LINE_SCHEMA = TABLE_SCHEMAS["invoice_lines"]
_NUMERIC_COLUMNS = ("segment", "seq")
_COLUMN_WIDTHS = {
    "sale_acct": ACCOUNT_WIDTH,
    "sale_cc": COST_CENTRE_WIDTH,
    "over_acct": ACCOUNT_WIDTH,
    "over_cc": COST_CENTRE_WIDTH,
}


def _rejection_reason() -> Column:
    missing_key = " OR ".join(f"coalesce({name}, '') = ''" for name in LINE_KEY)
    bad_number = " OR ".join(
        rf"{name} NOT RLIKE r'\A[0-9]{{1,9}}\z'" for name in _NUMERIC_COLUMNS
    )
    too_long = " OR ".join(
        f"length({name}) > {width}" for name, width in _COLUMN_WIDTHS.items()
    )
    return (
        when(~col("field_count").eqNullSafe(len(LINE_SCHEMA)), "field_count")
        .when(expr(missing_key), "missing_key")
        .when(expr(bad_number), "bad_number")
        .when(expr(too_long), "too_long")
    )


def parse_exports(exports_df: DataFrame) -> DataFrame:
    """Parse records into typed columns. Invalid records get nulls and a rejection ``reason`` instead of raising."""
    # Explode a single-element array so downstream filters do not re-evaluate the split for every field they test.
    split_df = exports_df.select(
        "*", explode(array(split("record_text", r"\|"))).alias("fields")
    )
    raw_fields_df = split_df.selectExpr(
        *exports_df.columns,
        "array_size(fields) AS field_count",
        *(
            f"rtrim(nullif(get(fields, {index}), '')) AS {name}"
            for index, name in enumerate(LINE_SCHEMA.names)
        ),
    )
    cast_exprs = [
        f"if(reason IS NULL, try_cast({field.name} AS {field.dataType.simpleString()}), NULL) AS {field.name}"
        for field in LINE_SCHEMA
    ]
    return raw_fields_df.withColumn("reason", _rejection_reason()).selectExpr(
        *exports_df.columns, "reason", *cast_exprs
    )


def filter_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records as typed invoice lines, with their ``record_id``."""
    return parsed_df.where("reason IS NULL").select("record_id", *LINE_SCHEMA.names)


def filter_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected records with the details needed to fix them in the source system."""
    return parsed_df.where("reason IS NOT NULL").select(
        "record_id", "file_name", "record_text", "reason"
    )
