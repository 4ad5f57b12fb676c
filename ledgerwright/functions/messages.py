"""Column expressions for digest email headings and mail service JSON payloads."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    format_string,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)

from ledgerwright.functions.text import ColumnOrName, as_column

# Heading templates for the owner and journal digests.
OWNER_SUBJECT = "Account Errors for %s (%d records; %d auto-fixed)"
OWNER_TITLE = "Pending and Released fixed / Invoiced requires journal"
OWNER_SUBTITLE = "Auto-fixed (Pending+Released): %d • Total: %d"
JOURNAL_SUBJECT = "%d invoiced issues requiring journal"
JOURNAL_TITLE = "Invoiced requires journal"
JOURNAL_SUBTITLE = "Total Invoiced records: %d"


def owner_headings(
    name: ColumnOrName,
    total: ColumnOrName,
    auto_fixed: ColumnOrName,
    subject: str = OWNER_SUBJECT,
) -> dict[str, Column]:
    """Build an owner digest's subject, title and subtitle. ``subject`` is a printf format for the three values."""
    return {
        "subject": format_string(subject, name, total, auto_fixed),
        "title": lit(OWNER_TITLE),
        "subtitle": format_string(OWNER_SUBTITLE, auto_fixed, total),
    }


def journal_headings(
    total: ColumnOrName, subject: str = JOURNAL_SUBJECT
) -> dict[str, Column]:
    """Build the invoiced-issue digest's subject, title and subtitle. ``subject`` is a printf format for the total."""
    return {
        "subject": format_string(subject, total),
        "title": lit(JOURNAL_TITLE),
        "subtitle": format_string(JOURNAL_SUBTITLE, total),
    }


def _recipients(addresses: ColumnOrName) -> Column:
    return transform(
        addresses,
        lambda address: struct(struct(address.alias("address")).alias("emailAddress")),
    )


def message_json(
    to_addr: ColumnOrName,
    cc: ColumnOrName,
    subject: ColumnOrName,
    html_body: ColumnOrName,
) -> Column:
    """Build the JSON request body for one email. ``ccRecipients`` is omitted when ``cc`` is null or empty."""
    message = struct(
        as_column(subject).alias("subject"),
        struct(
            lit("HTML").alias("contentType"), as_column(html_body).alias("content")
        ).alias("body"),
        _recipients(array(to_addr)).alias("toRecipients"),
        when(size(cc) > 0, _recipients(cc)).alias("ccRecipients"),
    )
    payload = struct(message.alias("message"), lit(True).alias("saveToSentItems"))
    return to_json(payload, {"ignoreNullFields": "true"})
