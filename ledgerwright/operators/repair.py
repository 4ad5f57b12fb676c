"""Repair miscoded trade-ins by writing the correct account to invoices that are still open.

A trade-in paired with several sold lines can have several issues. Issues are always reduced to one row per
line before they are joined to the ledger, so a repair never duplicates a line.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when

from ledgerwright.functions.accounts import compose_account, rule_key, split_account
from ledgerwright.functions.statuses import OPEN_CODES, is_invoiced, is_open
from ledgerwright.operators.audit import (
    audit_accounts,
    distinct_headers,
    distinct_records,
    filter_sale_lines,
    filter_trade_lines,
    join_unit_master,
    filter_table_by_invoices,
    get_enriched_sales,
    prefilter_units,
)
from ledgerwright.operators.changes import merge_journals
from ledgerwright.operators.joins import join_summary, will_be_broadcast
from ledgerwright.operators.key_filters import (
    transform_matching_rows,
    prefilter_by_keys,
)
from ledgerwright.operators.repeats import one_row_per_key
from ledgerwright.schemas import INVOICE_KEY, ISSUE_KEY, LINE_KEY, SEGMENT_KEY, UNIT_KEY
from ledgerwright.settings import AuditRun
from ledgerwright.sources.conform import rtrim_columns
from ledgerwright.sources.extracts import Journals, Ledger
from ledgerwright.sources.task_sizes import bounded_tasks
from ledgerwright.sources.workspace import materialize


def _split_account_columns(full_account: Column | str, prefix: str) -> list[Column]:
    account, cost_centre = split_account(full_account)
    return [account.alias(f"{prefix}_acct"), cost_centre.alias(f"{prefix}_cc")]


def filter_repairable(issues: DataFrame) -> DataFrame:
    """Return the issues on open invoices, which can still be updated in place."""
    return issues.where(is_open())


def aggregate_issues_by_line(issues: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return one row per trade-in with its ``issues`` count and ``agreed_acc``, which is null if they conflict."""
    return issues.groupBy(*LINE_KEY, "current_over_acc", *also).agg(
        expr("count(*) AS issues"),
        expr(
            "if(min(correct_over_acc) = max(correct_over_acc), min(correct_over_acc), NULL) AS agreed_acc"
        ),
    )


def build_correction_change_set(issues: DataFrame) -> DataFrame:
    """Return old and new values for each open line with an issue, and an outcome of ``apply`` or ``conflict``."""
    return aggregate_issues_by_line(filter_repairable(issues)).select(
        *LINE_KEY,
        "issues",
        *_split_account_columns("current_over_acc", "old"),
        *_split_account_columns("agreed_acc", "new"),
        expr("if(agreed_acc IS NULL, 'conflict', 'apply') AS outcome"),
    )


def corrections(issues: DataFrame) -> DataFrame:
    """Return the non-conflicting rows of the change set."""
    return (
        build_correction_change_set(issues).where("outcome = 'apply'").drop("outcome")
    )


def find_blocking_lines(issues: DataFrame) -> DataFrame:
    """Return open lines with more than one issue. Any such line blocks an all-or-nothing repair."""
    return (
        filter_repairable(issues)
        .groupBy(LINE_KEY)
        .agg(
            expr("count(*) AS issues"),
            expr("count(DISTINCT correct_over_acc) AS accounts"),
        )
        .where("issues > 1")
    )


def semi_join_repair_targets(lines: DataFrame, issues: DataFrame) -> DataFrame:
    """Return the distinct ledger lines that have a repairable issue."""
    return (
        rtrim_columns(lines.where("line_type = 'T'"))
        .join(filter_repairable(issues), LINE_KEY, "left_semi")
        .distinct()
    )


def lookup_correction(
    lines: DataFrame, updates: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``new_acct`` and ``new_cc`` to the lines from ``updates``, which must be unique by line key."""
    return rtrim_columns(lines).join(
        updates.select(*LINE_KEY, "new_acct", "new_cc"), LINE_KEY, how
    )


def join_distinct_corrections(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Return distinct :func:`lookup_correction` rows, shuffling only lines that may have a duplicate or an update."""
    with bounded_tasks(lines):
        unique_updates = materialize(
            updates.select(*LINE_KEY, "new_acct", "new_cc").distinct(), "corrections"
        )
        unique_lines = one_row_per_key(rtrim_columns(lines), lines.columns)
    uncorrected = unique_lines.selectExpr(
        "*", "string(NULL) AS new_acct", "string(NULL) AS new_cc"
    )
    return transform_matching_rows(
        uncorrected,
        unique_updates,
        LINE_KEY,
        lambda df: lookup_correction(df[lines.columns], unique_updates),
    )


def update_lines(lines: DataFrame, updates: DataFrame, how: str = "left") -> DataFrame:
    """Apply ``updates`` to the lines. With ``how="inner"``, return only the matched lines."""
    new_values = {
        "over_acct": coalesce("new_acct", "over_acct"),
        "over_cc": coalesce("new_cc", "over_cc"),
    }
    return (
        lookup_correction(lines, updates, how)
        .withColumns(new_values)
        .select(lines.columns)
    )


def apply_account_updates(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Return all lines with ``updates`` applied: in one scan if they can be broadcast, else by shuffling trade-ins."""
    if will_be_broadcast(updates):
        return update_lines(lines, updates)
    trades = rtrim_columns(lines.where("line_type = 'T'"))
    updated = transform_matching_rows(
        trades, updates, LINE_KEY, lambda df: update_lines(df, updates)
    )
    return rtrim_columns(lines.where("line_type <> 'T'")).unionByName(updated)


def apply_corrections(lines: DataFrame, issues: DataFrame) -> DataFrame:
    """Deduplicate the lines and correct those whose open issues agree on an account, leaving the rest unchanged."""
    return apply_account_updates(
        one_row_per_key(rtrim_columns(lines), LINE_KEY), corrections(issues)
    )


def verify_repair(
    corrected: Ledger, original_issues: DataFrame, run: AuditRun
) -> DataFrame:
    """Re-audit a corrected ledger and label each remaining issue with its ``cause``.

    ``invoiced`` and ``conflict`` issues were skipped intentionally. A ``flipped`` line was corrected to
    match one sold line and now conflicts with another.
    """
    outcomes = build_correction_change_set(original_issues).select(*LINE_KEY, "outcome")
    cause = (
        when(is_invoiced(), "invoiced")
        .when(expr("outcome = 'conflict'"), "conflict")
        .otherwise("flipped")
    )
    return (
        audit_accounts(corrected, run)
        .join(outcomes, LINE_KEY, "left")
        .select(
            *ISSUE_KEY,
            "status",
            "current_over_acc",
            "correct_over_acc",
            cause.alias("cause"),
        )
    )


def revalidate_corrections(
    updates: DataFrame, ledger: Ledger, journals: Journals
) -> DataFrame:
    """Check which corrections are still valid after merging the changes in ``journals`` into the ledger.

    Returns every correction with its ``outcome`` and the line's resulting account. Any outcome other
    than ``applied`` leaves the line unchanged.
    """
    trades = prefilter_by_keys(
        rtrim_columns(ledger.lines.where("line_type = 'T'")), updates, LINE_KEY
    )
    lines = trades.distinct().join(updates, LINE_KEY, "left_semi")
    journals = Journals(
        *(
            prefilter_by_keys(rtrim_columns(feed), updates, INVOICE_KEY)
            for feed in (journals.lines, journals.headers)
        )
    )
    current_ledger = merge_journals(
        replace(
            ledger,
            lines=lines,
            headers=filter_table_by_invoices(ledger.headers, updates),
        ),
        journals,
    )
    targets = filter_trade_lines(current_ledger.lines, keep_blank=True)
    open_invoices = distinct_headers(current_ledger.headers, OPEN_CODES).selectExpr(
        *INVOICE_KEY, "true AS is_open"
    )
    edited_segments = rtrim_columns(
        journals.lines.where("line_type = 'L'").select(SEGMENT_KEY)
    ).distinct()
    outcome = expr("""CASE
            WHEN has_line IS NULL THEN 'line_gone'
            WHEN is_open IS NULL THEN 'not_open'
            WHEN NOT (over_acct <=> old_acct AND over_cc <=> old_cc) THEN 'line_edited'
            WHEN sale_edited THEN 'sale_edited'
            ELSE 'applied'
        END""")
    return (
        join_summary(
            updates,
            edited_segments.withColumn("sale_edited", lit(True)),
            SEGMENT_KEY,
            "left",
        )
        .join(targets.withColumn("has_line", lit(True)), LINE_KEY, "left")
        .join(open_invoices, INVOICE_KEY, "left")
        .withColumn("outcome", outcome)
        .selectExpr(
            *LINE_KEY,
            "outcome",
            "if(outcome = 'applied', new_acct, over_acct) AS over_acct",
            "if(outcome = 'applied', new_cc, over_cc) AS over_cc",
        )
    )


def plan_rollback(
    issues: DataFrame, ledger: Ledger, rule_ids: Sequence[str]
) -> DataFrame:
    """Return every line corrected for ``issues``, flagged ``restored`` if any of its issues came from ``rule_ids``.

    ``new_acct`` and ``new_cc`` are the line's values after the rollback. The rule is derived from the sold line,
    because two rules may share a label or a prefix and a faulty rule may have been deleted since.
    """
    sold_key = [*SEGMENT_KEY, "sold_seq"]
    repairable = filter_repairable(issues).selectExpr(
        *ISSUE_KEY, "sold_unit AS stock_no"
    )
    sales = filter_sale_lines(ledger.lines).withColumnRenamed("seq", "sold_seq")
    candidate_sales = (
        prefilter_by_keys(sales, repairable, sold_key)
        .select(*sold_key, "stock_no", "sale_cc")
        .distinct()
    )
    issue_sales = materialize(
        repairable.select(ISSUE_KEY).join(candidate_sales, sold_key), "causes"
    )
    units = prefilter_by_keys(
        rtrim_columns(prefilter_units(ledger.units, repairable), only=UNIT_KEY),
        issue_sales,
        UNIT_KEY,
    )
    with_unit_type = join_unit_master(issue_sales, units, "inner", ["unit_type"])
    affected_issues = with_unit_type.where(
        rule_key("sale_cc", "unit_type").isin(list(rule_ids))
    )
    lines_to_restore = affected_issues.selectExpr(
        *LINE_KEY, "true AS mistaken"
    ).distinct()
    return (
        corrections(issues)
        .join(lines_to_restore, LINE_KEY, "left")
        .selectExpr(
            *LINE_KEY,
            "mistaken IS NOT NULL AS restored",
            "if(mistaken, old_acct, new_acct) AS new_acct",
            "if(mistaken, old_cc, new_cc) AS new_cc",
        )
    )


def _next_repaired_account_sql(account_col: str) -> str:
    """Build SQL for one repair iteration: switch accounts if exactly one expected account differs from the current."""
    return f"""CASE
        WHEN accounts = 1 OR (accounts = 2 AND {account_col} = last_acc) THEN first_acc
        WHEN accounts = 2 AND {account_col} = first_acc THEN last_acc
        ELSE {account_col}
    END"""


def repair_until_stable(ledger: Ledger) -> DataFrame:
    """Iterate audit and repair until the ledger reaches a fixed point or a cycle, and return each line's outcome.

    A repair changes neither sold lines nor statuses, so each segment's expected accounts are computed only
    once. Each further iteration is a projection over the lines that had an open issue and needs no shuffle.
    """
    open_invoices = distinct_headers(ledger.headers, OPEN_CODES)
    expected_accounts = (
        get_enriched_sales(ledger, open_invoices)
        .groupBy(SEGMENT_KEY)
        .agg(
            expr("count(DISTINCT correct_over_acc) AS accounts"),
            expr("min(correct_over_acc) AS first_acc"),
            expr("max(correct_over_acc) AS last_acc"),
        )
    )
    trades = distinct_records(filter_trade_lines(ledger.lines), open_invoices)
    booked = trades.select(
        *LINE_KEY, compose_account("over_acct", "over_cc").alias("acc_0")
    )
    mismatched = join_summary(booked, expected_accounts, SEGMENT_KEY).where(
        "acc_0 <> first_acc OR acc_0 <> last_acc"
    )
    lines = materialize(mismatched, "disputed-lines")

    state_cols, diff_counts = ["acc_0"], []
    while 0 not in diff_counts:
        next_col = f"acc_{len(state_cols)}"
        lines = lines.withColumn(
            next_col, expr(_next_repaired_account_sql(state_cols[-1]))
        )
        diff_counts = list(
            lines.selectExpr(
                *(f"count_if({next_col} <> {col})" for col in state_cols)
            ).first()
        )
        state_cols.append(next_col)

    changed = [f"{after} <> {before}" for before, after in pairwise(state_cols)]
    return lines.select(
        *LINE_KEY,
        lit(len(changed)).cast("bigint").alias("rounds"),
        expr(" + ".join(f"bigint({condition})" for condition in changed)).alias(
            "repairs"
        ),
        *_split_account_columns(state_cols[-1], "over"),
        expr(
            f"CASE WHEN {changed[-1]} THEN 'flipping' WHEN accounts > 1 THEN 'blocked' ELSE 'settled' END outcome"
        ),
    )
