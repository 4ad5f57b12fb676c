"""Miscoding lifecycle: when each one started, who introduced it, whether it was invoiced, and how it ended.

Trade-ins, sold lines and headers are each converted to versions valid from ``since`` to ``until``. A pair is miscoded
wherever qualifying versions of all three overlap, and adjacent intervals are merged into one episode.

State deduplication, ordering, bundling and pairing are all local to a segment (or an invoice, for headers), so they
share one shuffle on that key. Hot keys are processed separately: each step shuffles on its own finer-grained key, which
collapses duplicates early and lets a frequently changed line or a very large deal be split across partitions.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, struct, when

from ledgerwright.functions.accounts import compose_account
from ledgerwright.functions.statuses import INVOICED_CODE, STATUS_LABELS
from ledgerwright.operators.audit import (
    bundle_sales,
    join_account_rule,
    join_unit_master,
    explode_mismatches,
)
from ledgerwright.operators.changes import HEADER_LAYOUT, LINE_LAYOUT, TableLayout
from ledgerwright.operators.ordering import OrderedGroups, in_hot_group
from ledgerwright.schemas import INVOICE_KEY, ISSUE_KEY, LINE_KEY, SEGMENT_KEY
from ledgerwright.sources.conform import rtrim_columns
from ledgerwright.sources.extracts import Journals, Ledger
from ledgerwright.sources.workspace import materialize

_PARTIES = ("trade", "sale", "header")
_SALES = TableLayout(LINE_KEY, ["stock_no", "sale_acct", "sale_cc"])


def _apply_with_skew_isolation(
    snapshot: DataFrame, changes: DataFrame, key: list[str], transform: Callable
) -> DataFrame:
    """Union ``transform(snapshot, changes, by)`` over non-hot keys (``by=key``) and hot keys (``by=None``)."""
    snapshot = rtrim_columns(snapshot, only=key)
    changes = rtrim_columns(changes, only=key)
    is_hot = in_hot_group(snapshot.select(key).union(changes.select(key)), key)
    if is_hot is None:
        return transform(snapshot, changes, key)
    non_skewed = transform(snapshot.where(~is_hot), changes.where(~is_hot), key)
    return non_skewed.unionByName(
        transform(snapshot.where(is_hot), changes.where(is_hot), None)
    )


def _repartition_by(rows: DataFrame, by: list[str] | None) -> DataFrame:
    return rows.repartition(*by) if by else rows


def _build_row_states(
    snapshot: DataFrame,
    changes: DataFrame,
    layout: TableLayout,
    by: list[str] | None = None,
) -> DataFrame:
    """Return each row's state per change timestamp ``since`` (null for the initial state). Deletes have null values."""
    value_exprs = [
        f"if(change_type = 'D', NULL, {name}) AS {name}" for name in layout.values
    ]
    change_rows = changes.selectExpr(
        *layout.key, *value_exprs, "changed_at AS since", "change_id", "changed_by"
    )
    rows = _repartition_by(
        rtrim_columns(
            change_rows.unionByName(
                snapshot.select(layout.columns), allowMissingColumns=True
            )
        ),
        by,
    )
    latest_state = F.max(struct("change_id", "changed_by", *layout.values))
    return (
        rows.groupBy(*layout.key, "since")
        .agg(latest_state.alias("state"))
        .select(*layout.key, "since", "state.*")
    )


def _add_version_struct(
    states: DataFrame,
    changes: DataFrame,
    layout: TableLayout,
    by: list[str] | None,
    output_col: str,
    value: str,
) -> DataFrame:
    """Add a struct ``output_col`` with each state's start time, editor and ``value``, plus those of any ``next`` state.

    If ``by`` is set, the states are already partitioned by that part of their key and are known to have no hot keys.
    """
    if by:
        ordered = OrderedGroups(states, layout.key, ["since"], is_sliced=False)
    else:
        ordered = OrderedGroups.of(states, layout.key, ["since"], gauge=changes)
    fields = f"since, changed_by, {value} AS value"
    return ordered.with_next("next", f"struct({fields})").rows.withColumn(
        output_col, expr(f"struct({fields}, next)")
    )


def _mismatched_versions(
    ledger: Ledger, lines: DataFrame, changes: DataFrame, by: list[str] | None
) -> DataFrame:
    """Pair each trade-in version with the sold line versions in its segment that map to a different account."""
    trade_changes, sale_changes = (
        changes.where(col("line_type") == line_type) for line_type in "TL"
    )
    trades = _build_row_states(
        lines.where("line_type = 'T'"), trade_changes, LINE_LAYOUT, by
    )
    trades = trades.withColumn(
        "booked", when(col("over_acct") != "", compose_account("over_acct", "over_cc"))
    )
    trades = _add_version_struct(
        trades, trade_changes, LINE_LAYOUT, by, "trade", "booked"
    ).where("booked IS NOT NULL")

    # Repartition sold lines only after the unit master join, which would otherwise undo the partitioning.
    sales = _build_row_states(lines.where("line_type = 'L'"), sale_changes, _SALES)
    sales = join_account_rule(
        join_unit_master(sales, ledger.units, attributes=["unit_type"]), ledger.rules
    )
    sales = _add_version_struct(
        _repartition_by(sales, by), sale_changes, _SALES, by, "sale", "correct_over_acc"
    )
    return explode_mismatches(
        trades.select(*LINE_KEY, "over_acct", "over_cc", "trade"),
        bundle_sales(sales, ["sale"]),
    )


def _audited_versions(
    headers: DataFrame, changes: DataFrame, by: list[str] | None
) -> DataFrame:
    """Return the header versions whose status is covered by the audit."""
    layout = TableLayout(HEADER_LAYOUT.key, ["status_code", "present"])
    states = _build_row_states(
        *(df.withColumn("present", lit(True)) for df in (headers, changes)), layout, by
    )
    versions = _add_version_struct(states, changes, layout, by, "header", "present")
    return versions.where(col("status_code").isin(list(STATUS_LABELS))).select(
        *INVOICE_KEY, "status_code", "header"
    )


def _miscoded_intervals(ledger: Ledger, journals: Journals) -> DataFrame:
    lines, changes = (
        df.where("line_type IN ('L', 'T')") for df in (ledger.lines, journals.lines)
    )
    return (
        _apply_with_skew_isolation(
            lines, changes, SEGMENT_KEY, partial(_mismatched_versions, ledger)
        )
        .join(
            _apply_with_skew_isolation(
                ledger.headers, journals.headers, INVOICE_KEY, _audited_versions
            ),
            INVOICE_KEY,
        )
        .withColumn("since", greatest(*(f"{entity}.since" for entity in _PARTIES)))
        .withColumn("until", least(*(f"{entity}.next.since" for entity in _PARTIES)))
        .where("coalesce(since < until, true)")
    )


def miscoding_episodes(ledger: Ledger, journals: Journals) -> DataFrame:
    """Return one row per trade-in, sold line and contiguous interval in which an audit with no lookback would flag them.

    A null ``opened_at`` or ``closed_at`` means that end is unbounded. Simultaneous changes are attributed to the editor
    of the trade-in first, then the sold line, then the header. The outcome is ``mended`` if the two accounts match when
    the episode closes, and ``withdrawn`` if the pair is no longer auditable or its invoice is no longer audited.
    """

    def editor_expr(timestamp_col: str, field_path: str) -> str:
        cases = (
            f"WHEN {entity}{field_path}.since = {timestamp_col} THEN {entity}{field_path}.changed_by"
            for entity in _PARTIES
        )
        return f"CASE {' '.join(cases)} END"

    booked_account, correct_account, has_header = (
        f"if({e}.next.since = until, {e}.next.value, {e}.value)" for e in _PARTIES
    )
    intervals = _miscoded_intervals(ledger, journals).selectExpr(
        *ISSUE_KEY,
        "since",
        "until",
        f"status_code = '{INVOICED_CODE}' AS invoiced",
        f"{editor_expr('since', '')} AS opened_by",
        f"{editor_expr('until', '.next')} AS closed_by",
        f"""CASE
            WHEN until IS NULL THEN 'open' WHEN {has_header} AND {booked_account} = {correct_account} THEN 'mended' ELSE 'withdrawn'
        END AS outcome""",
    )
    return (
        OrderedGroups.of(materialize(intervals, "stretches"), ISSUE_KEY, ["since"])
        .with_previous("reached", "until")
        .with_running_sum("episode", "if(since = reached, 0, 1)")
        .rows.groupBy(*ISSUE_KEY, "episode")
        .agg(
            expr("min(struct(since AS opened_at, opened_by)) AS first"),
            expr("max(struct(since, until AS closed_at, closed_by, outcome)) AS last"),
            expr("bool_or(invoiced) AS invoiced"),
        )
        .select(
            *ISSUE_KEY,
            "episode",
            "first.*",
            "last.closed_at",
            "last.closed_by",
            "invoiced",
            "last.outcome",
        )
    )
