"""Audit trail for trade-in lines: each allowance account, its validity period and the user who set it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerwright.operators.audit import filter_trade_lines
from ledgerwright.operators.ordering import OrderedGroups
from ledgerwright.schemas import LINE_KEY
from ledgerwright.sources.conform import rtrim_columns

_BOOKING_STRUCT = "named_struct('over_acct', over_acct, 'over_cc', over_cc)"


def _snapshot_events(lines: DataFrame) -> DataFrame:
    """Convert snapshot trade-ins to events with a null timestamp, so they sort before all changes."""
    trades = filter_trade_lines(lines, keep_blank=True).drop("stock_no").distinct()
    return trades.selectExpr(
        *LINE_KEY,
        "CAST(NULL AS TIMESTAMP_NTZ) AS valid_from",
        f"{_BOOKING_STRUCT} AS booking",
        "string(NULL) AS changed_by",
    )


def _trade_changes(line_changes: DataFrame) -> DataFrame:
    return rtrim_columns(line_changes.where("line_type = 'T'"))


def _booking_change_points(lines: DataFrame, line_changes: DataFrame) -> OrderedGroups:
    """Return the events at which each edited line's ``booking`` changed. A null booking marks a deletion."""
    changes = _trade_changes(line_changes)
    edit_expr = f"named_struct('booking', if(change_type = 'D', NULL, {_BOOKING_STRUCT}), 'changed_by', changed_by)"
    edits = (
        changes.groupBy(*LINE_KEY, expr("changed_at AS valid_from"))
        .agg(expr(f"max_by({edit_expr}, change_id) AS edit"))
        .select(*LINE_KEY, "valid_from", "edit.*")
    )
    events = (
        _snapshot_events(lines)
        .join(changes.select(LINE_KEY).distinct(), LINE_KEY, "left_semi")
        .unionByName(edits)
    )
    return (
        OrderedGroups.of(events, LINE_KEY, ["valid_from"], gauge=changes)
        .with_previous("before", "struct(booking)")
        .where("NOT booking <=> before.booking")
        .with_running_sum("version", "int(booking IS NOT NULL)")
    )


def line_account_history(lines: DataFrame, line_changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each trade-in's account. A null ``valid_from`` or ``valid_to`` is unbounded."""
    edited = (
        _booking_change_points(lines, line_changes)
        .with_next("valid_to", "valid_from")
        .rows
    )
    unchanged = (
        _snapshot_events(lines)
        .join(
            _trade_changes(line_changes).select(LINE_KEY).distinct(),
            LINE_KEY,
            "left_anti",
        )
        .selectExpr(
            *LINE_KEY,
            "1L AS version",
            "booking.*",
            "valid_from",
            "valid_from AS valid_to",
            "changed_by",
        )
    )
    return unchanged.unionByName(
        edited.where("booking IS NOT NULL")
        .select("*", "booking.*")
        .select(unchanged.columns)
    )


def reverted_edits(lines: DataFrame, line_changes: DataFrame) -> DataFrame:
    """Find account changes reverted by the next change, which suggests that users disagree on the coding."""
    return (
        _booking_change_points(lines, line_changes)
        .with_previous("undone", "struct(booking, valid_from, changed_by, before)")
        .rows.where("undone.booking IS NOT NULL AND booking = undone.before.booking")
        .selectExpr(
            *LINE_KEY,
            "version",
            "booking.*",
            "valid_from AS reverted_at",
            "changed_by AS reverted_by",
            "undone.booking.over_acct AS undone_acct",
            "undone.booking.over_cc AS undone_cc",
            "undone.valid_from AS edited_at",
            "undone.changed_by AS edited_by",
        )
    )
