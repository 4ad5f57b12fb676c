"""Workload analytics: journal transfers, backlog aging, changes between runs, and repair windows."""

from datetime import date, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    datediff,
    expr,
    lit,
    make_dt_interval,
    next_day,
    when,
)

from ledgerwright.functions.dates import seconds_between
from ledgerwright.functions.statuses import INVOICED_CODE
from ledgerwright.functions.text import clean_email
from ledgerwright.operators.audit import (
    decode_headers,
    distinct_headers,
    find_mismatches,
    in_scope,
)
from ledgerwright.operators.changes import IS_POSTING
from ledgerwright.operators.ordering import histogram_quantiles
from ledgerwright.operators.repair import aggregate_issues_by_line
from ledgerwright.operators.worklists import filter_invoiced
from ledgerwright.schemas import INVOICE_KEY, ISSUE_KEY
from ledgerwright.settings import RUN_TIME, AuditRun
from ledgerwright.sources.conform import rtrim_columns
from ledgerwright.sources.extracts import Ledger
from ledgerwright.sources.workspace import materialize

AGE_BUCKETS = {
    "undated": "age IS NULL",
    "future": "age < 0",
    "days_0_30": "age BETWEEN 0 AND 30",
    "days_31_90": "age BETWEEN 31 AND 90",
    "days_over_90": "age > 90",
}


def journal_transfers(issues: DataFrame) -> DataFrame:
    """Aggregate invoiced issues into account transfers; the target is ``undecided`` if a line's issues conflict."""
    return (
        aggregate_issues_by_line(filter_invoiced(issues), also=["invoice_date"])
        .groupBy(
            "company",
            "division",
            expr("current_over_acc AS from_account"),
            expr("coalesce(agreed_acc, 'undecided') AS to_account"),
        )
        .agg(
            expr("count(*) AS lines"),
            expr("count(DISTINCT branch, invoice) AS invoices"),
            expr("min(invoice_date) AS first_date"),
            expr("max(invoice_date) AS last_date"),
        )
    )


def owner_backlog_aging(routed_issues: DataFrame, run_date: date) -> DataFrame:
    """Count issues by owner, status and age bucket. Issues without a valid email are grouped under ``unrouted``."""
    return (
        routed_issues.withColumn("age", datediff(lit(run_date), "invoice_date"))
        .groupBy(
            coalesce(clean_email("email"), lit("unrouted")).alias("owner"), "status"
        )
        .agg(
            expr("count(*) AS issues"),
            count_distinct(*INVOICE_KEY).alias("invoices"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in AGE_BUCKETS.items()
            ),
            expr("min(invoice_date) AS oldest_date"),
        )
    )


def _select_side_columns(
    issues: DataFrame, side: str, *extra_cols: Column
) -> DataFrame:
    renames = {
        "status": f"{side}_status",
        "current_over_acc": f"{side}_current",
        "correct_over_acc": f"{side}_correct",
    }
    return issues.select(*ISSUE_KEY, *renames, *extra_cols).withColumnsRenamed(renames)


def snapshot_diff(old_issues: DataFrame, ledger: Ledger, run: AuditRun) -> DataFrame:
    """Compare an earlier issue snapshot with an audit of the current ledger.

    Each issue is classified as ``new``, ``unchanged``, ``changed``, ``resolved``, or ``aged_out`` (still incorrect
    but outside the lookback window). To detect aged-out issues, previously reported invoices are audited
    regardless of date.
    """
    reported_keys = (
        old_issues.select(INVOICE_KEY).distinct().withColumn("was_reported", lit(True))
    )
    headers = rtrim_columns(ledger.headers, only=INVOICE_KEY).join(
        reported_keys, INVOICE_KEY, "left"
    )
    should_audit = in_scope(run) | (
        (col("status_code") == INVOICED_CODE) & col("was_reported")
    )
    mismatches = find_mismatches(
        ledger,
        distinct_headers(headers.where(should_audit).drop("was_reported")),
        ["sold_seq"],
    )
    new_issues = _select_side_columns(
        decode_headers(mismatches),
        "new",
        coalesce(in_scope(run), lit(False)).alias("reported"),
    )
    return (
        _select_side_columns(old_issues, "old")
        .join(new_issues, ISSUE_KEY, "full")
        .where("reported OR old_status IS NOT NULL")
        .selectExpr(
            *ISSUE_KEY,
            "old_status",
            "old_current",
            "old_correct",
            *(
                f"if(reported, {name}, NULL) AS {name}"
                for name in ("new_status", "new_current", "new_correct")
            ),
            """CASE
                WHEN old_status IS NULL THEN 'new'
                WHEN reported IS NULL THEN 'resolved'
                WHEN NOT reported THEN 'aged_out'
                WHEN (old_status, old_current, old_correct) = (new_status, new_current, new_correct) THEN 'unchanged'
                ELSE 'changed'
            END AS state""",
        )
    )


def _next_weekday_run(timestamp_col: str, run_time: time) -> Column:
    """Return the first scheduled Monday-to-Friday run at or after a ``timestamp_ntz`` value."""
    time_of_day = make_dt_interval(
        lit(0), lit(run_time.hour), lit(run_time.minute), lit(run_time.second)
    )
    day = date_add(
        (col(timestamp_col) - time_of_day - expr("INTERVAL 1 MICROSECOND")).cast(
            "date"
        ),
        1,
    )
    weekday = when(F.weekday(day) < 5, day).otherwise(next_day(day, "Monday"))
    return weekday.cast("timestamp_ntz") + time_of_day


def repair_window(header_changes: DataFrame, run_time: time = RUN_TIME) -> DataFrame:
    """Compute, per branch code, how long invoices stay open and how many close before a run can repair them."""
    open_intervals = (
        rtrim_columns(header_changes)
        .groupBy(INVOICE_KEY)
        .agg(
            expr("min(changed_at) FILTER (WHERE change_type = 'I') AS opened_at"),
            expr(f"min(changed_at) FILTER (WHERE {IS_POSTING}) AS closed_at"),
        )
        .where("opened_at <= closed_at")
    )
    is_missed = _next_weekday_run("opened_at", run_time) >= col("closed_at")
    durations = materialize(
        open_intervals.groupBy(
            "branch", seconds_between("opened_at", "closed_at").alias("value")
        ).agg(expr("count(*) AS weight"), count_if(is_missed).alias("missed")),
        "durations",
    )
    return (
        histogram_quantiles(
            durations, ["branch"], {"median_seconds": 50, "p90_seconds": 90}
        )
        .withColumnRenamed("total", "invoices")
        .join(durations.groupBy("branch").agg(expr("sum(missed) AS missed")), "branch")
    )
