"""Cleaning and normalization of manually entered email addresses, names and status labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    lower,
    regexp_replace,
    replace,
    transform,
    translate,
    when,
)

ColumnOrName = Column | str

_SURROUNDING_WHITE_SPACE = r"(?U)\A\s+|\s+\z"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column`` if needed, as ``pyspark.sql`` functions do."""
    return col(column) if isinstance(column, str) else column


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(text, _SURROUNDING_WHITE_SPACE, "")


def is_not_blank(text: ColumnOrName) -> Column:
    """Return true unless the text is null, empty or only whitespace."""
    return strip(null_to_empty(text)) != ""


def normalize_address(text: ColumnOrName) -> Column:
    """Strip and lowercase an address for comparison."""
    return lower(strip(text))


def clean_email(email: ColumnOrName) -> Column:
    """Normalize an email address, returning null if it is missing or has no ``@``."""
    return when(as_column(email).contains("@"), normalize_address(email))


def clean_name(name: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Return the stripped name, or ``fallback`` if it is null or blank."""
    return when(is_not_blank(name), strip(name)).otherwise(as_column(fallback))


def clean_address_list(addresses: ColumnOrName) -> Column:
    """Strip each address and drop null or blank ones, preserving order, case and duplicates."""
    stripped = transform(coalesce(addresses, array()), lambda address: strip(address))
    return F.filter(stripped, lambda address: address != "")


def normalize_status(status: ColumnOrName) -> Column:
    """Normalize a status label for matching issue statuses against those in report settings."""
    hyphenated = translate(normalize_address(null_to_empty(status)), "_", "-")
    return replace(hyphenated, lit("  "), lit(" "))
