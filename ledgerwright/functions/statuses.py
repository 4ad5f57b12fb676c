"""Invoice statuses and the priority and colour assigned to them in report settings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    create_map,
    lit,
    size,
    transform,
    try_element_at,
    when,
)

from ledgerwright.functions.text import ColumnOrName, as_column, normalize_status

# Invoice header status codes covered by the audit.
STATUS_LABELS = {"P": "Pending", "R": "Released", "I": "Invoiced"}
OPEN_CODES = ["P", "R"]
INVOICED_CODE = "I"


def decode_status(status_code: ColumnOrName) -> Column:
    """Map a status code to its label, returning null for void invoices, quotes and any other code."""
    labels = create_map(
        *(lit(text) for entry in STATUS_LABELS.items() for text in entry)
    )
    return try_element_at(labels, status_code)


def is_open(status: ColumnOrName = "status") -> Column:
    """Check whether the status label marks an open invoice, which can still be updated in place."""
    return as_column(status).isin([STATUS_LABELS[code] for code in OPEN_CODES])


def is_invoiced(status: ColumnOrName = "status") -> Column:
    """Check whether the status label marks a posted invoice, which can only be corrected by a journal entry."""
    return as_column(status) == STATUS_LABELS[INVOICED_CODE]


def status_rank(status: ColumnOrName, status_order: ColumnOrName) -> Column:
    """Rank a status by its position in ``status_order``: n for the first of n, 1 for the last and 0 if unlisted."""
    normalized_order = transform(
        array_compact(status_order), lambda entry: normalize_status(entry)
    )
    position = array_position(normalized_order, normalize_status(status))
    return (
        when(position > 0, size(normalized_order) - position + 1)
        .otherwise(0)
        .cast("int")
    )


def status_color(status: ColumnOrName, status_colors: ColumnOrName) -> Column:
    """Return the colour of the last matching entry in an array of ``(status, color)``, or null if none matches."""
    normalized = normalize_status(status)
    matches = F.filter(
        status_colors,
        lambda entry: entry["status"].isNotNull()
        & (normalize_status(entry["status"]) == normalized),
    )
    return try_element_at(matches, lit(-1))["color"]
