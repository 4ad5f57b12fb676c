"""Schemas, keys and column lists for the ledger and its derived tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BRANCH_KEY = ["company", "division", "branch"]
INVOICE_KEY = [*BRANCH_KEY, "invoice"]
SEGMENT_KEY = [*INVOICE_KEY, "segment"]
LINE_KEY = [*SEGMENT_KEY, "line_type", "seq"]
ISSUE_KEY = [*LINE_KEY, "sold_seq"]
UNIT_KEY = ["company", "division", "stock_no"]

LINE_VALUES = ["stock_no", "sale_acct", "sale_cc", "over_acct", "over_cc"]
HEADER_VALUES = ["status_code", "invoice_ymd"]

REPORT_COLUMNS = [
    "status",
    "branch",
    "invoice",
    "invoice_date",
    "segment",
    "trade_in",
    "sold_unit",
    "sale_acc",
    "sold_type",
    "salesperson",
    "current_over_acc",
    "correct_over_acc",
]
ISSUE_COLUMNS = [
    "trade_key",
    *REPORT_COLUMNS,
    "company",
    "division",
    "line_type",
    "seq",
    "sold_seq",
]

_TEXT = StringType()
_INT = IntegerType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_INVOICE_FIELDS = dict.fromkeys(INVOICE_KEY, _TEXT)
_LINE_FIELDS = {
    **_INVOICE_FIELDS,
    "segment": _INT,
    "line_type": _TEXT,
    "seq": _INT,
    **dict.fromkeys(LINE_VALUES, _TEXT),
}
_HEADER_FIELDS = {**_INVOICE_FIELDS, "status_code": _TEXT, "invoice_ymd": _INT}
_CHANGE_FIELDS = {
    "change_id": LongType(),
    "changed_at": TimestampNTZType(),
    "captured_at": TimestampNTZType(),
    "change_type": _TEXT,
    "changed_by": _TEXT,
}

TABLE_SCHEMAS = {
    "invoice_lines": _schema(**_LINE_FIELDS),
    "invoice_headers": _schema(**_HEADER_FIELDS),
    "units": _schema(
        **dict.fromkeys(UNIT_KEY, _TEXT), unit_type=_TEXT, salesperson=_TEXT
    ),
    "line_changes": _schema(**_CHANGE_FIELDS, **_LINE_FIELDS, remark=_TEXT),
    "header_changes": _schema(**_CHANGE_FIELDS, **_HEADER_FIELDS),
    "line_exports": _schema(record_id=LongType(), file_name=_TEXT, record_text=_TEXT),
    "account_rules": _schema(rule_id=_TEXT, sold_type=_TEXT, acct_prefix=_TEXT),
    "routes": _schema(route_key=_TEXT, name=_TEXT, email=_TEXT),
    "route_overrides": _schema(salesperson=_TEXT),
    "report_settings": _schema(
        profile=_TEXT,
        wanted_columns=ArrayType(_TEXT),
        status_order=ArrayType(_TEXT),
        status_colors=ArrayType(_schema(status=_TEXT, color=_TEXT)),
        cc=ArrayType(_TEXT),
    ),
}
