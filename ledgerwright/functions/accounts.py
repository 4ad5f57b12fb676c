"""Ledger account codes. A full account is a five-character account followed by a three-character cost centre."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, rpad, rtrim, substring

from ledgerwright.functions.text import ColumnOrName, as_column

ACCOUNT_WIDTH = 5
COST_CENTRE_WIDTH = 3
PREFIX_WIDTH = 6


def composite_key(parts: Sequence[ColumnOrName]) -> Column:
    """Concatenate the key parts, returning null if any is null. For display only: distinct keys can collide."""
    return concat(*(as_column(part).cast("string") for part in parts))


def compose_account(account: ColumnOrName, cost_centre: ColumnOrName) -> Column:
    """Build the full account, right-padding short accounts so that the cost centre stays at a fixed offset."""
    return rtrim(concat(rpad(account, ACCOUNT_WIDTH, " "), cost_centre))


def split_account(full_account: ColumnOrName) -> tuple[Column, Column]:
    """Split a full account into account and cost centre. Inverse of :func:`compose_account`."""
    return (
        rtrim(substring(full_account, 1, ACCOUNT_WIDTH)),
        substring(full_account, ACCOUNT_WIDTH + 1, COST_CENTRE_WIDTH),
    )


def rule_key(sale_cc: ColumnOrName, unit_type: ColumnOrName) -> Column:
    """Build a sale's rule lookup key: the product class digit of its cost centre followed by its unit type."""
    return rtrim(concat(substring(sale_cc, 1, 1), unit_type))


def expected_account(prefix: ColumnOrName, sale_cc: ColumnOrName) -> Column:
    """Build a sale's expected allowance account from the rule prefix and the branch digits of its cost centre."""
    return concat(prefix, substring(sale_cc, 2, COST_CENTRE_WIDTH - 1))


def account_prefix(full_account: ColumnOrName) -> Column:
    """Extract the rule-defined prefix of a full account, which excludes the branch digits."""
    return rtrim(substring(full_account, 1, PREFIX_WIDTH))


def is_well_formed(full_account: ColumnOrName) -> Column:
    """Check whether the account is exactly eight ASCII digits. Never returns null."""
    return coalesce(as_column(full_account).rlike(r"\A[0-9]{8}\z"), lit(False))
