"""Streaming alerts that check individual changes against the stored ledger or against other changes.

A stream-static join would scan and shuffle the entire static side for every micro-batch. Instead, each job precomputes
the ledger data it needs once and stores it under its folder, clustered into blocks of invoices and reused on restart.
Each deduplicated micro-batch is then joined with only the blocks that contain its invoices.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    unix_seconds,
    window,
)
from pyspark.sql.types import StructType

from ledgerwright.functions.accounts import compose_account
from ledgerwright.functions.dates import utc_to_ntz
from ledgerwright.functions.text import clean_email
from ledgerwright.operators.audit import (
    bundle_sales,
    decode_headers,
    filter_audit_scope,
    join_invoice_header,
    get_enriched_sales,
    explode_mismatches,
)
from ledgerwright.operators.changes import IS_POSTING
from ledgerwright.operators.pairs import TRADE_GROUP_KEY, count_pairs, sum_pair_counts
from ledgerwright.operators.routing import route_issues
from ledgerwright.schemas import INVOICE_KEY, ISSUE_KEY, LINE_KEY, SEGMENT_KEY
from ledgerwright.settings import AuditRun
from ledgerwright.sources.blocks import (
    BLOCK_COLUMN,
    build_block_filter,
    cluster_by_block,
)
from ledgerwright.sources.conform import rtrim_columns
from ledgerwright.sources.extracts import Ledger, Routing
from ledgerwright.sources.tables import StoredTable
from ledgerwright.sources.task_sizes import bounded_tasks
from ledgerwright.sources.workspace import discarding_intermediates, materialize
from ledgerwright.streaming.feeds import EVENT_TIME, deduplicate_changes
from ledgerwright.streaming.memory import ChangeLog
from ledgerwright.streaming.sinks import (
    StreamJob,
    append_to_table,
    for_each_deduplicated_batch,
    for_each_materialized_batch,
)


def _get_or_create_snapshot(
    df: DataFrame, key: Sequence[str], folder: str, tag: str
) -> DataFrame:
    """Return the snapshot of ``df`` from the job's first run. Sorting scans it twice, so it is materialized first."""
    table = StoredTable(df.sparkSession, f"{folder}/ledger")
    with discarding_intermediates(df.sparkSession), bounded_tasks(df):
        return table.replace_once(
            lambda: cluster_by_block(materialize(df, "prepared"), INVOICE_KEY, key), tag
        )


def _near(snapshot_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    return snapshot_df.where(build_block_filter(batch_df, INVOICE_KEY)).drop(
        BLOCK_COLUMN
    )


def _select_trade_edits(line_feed: DataFrame) -> DataFrame:
    edits_df = line_feed.where("line_type = 'T' AND change_type <> 'D'")
    columns = ["change_id", "changed_at", EVENT_TIME, *LINE_KEY, "over_acct", "over_cc"]
    return rtrim_columns(edits_df.select(columns)).withColumn(
        "current_over_acc", compose_account("over_acct", "over_cc")
    )


def _select_postings(header_feed: DataFrame) -> DataFrame:
    return rtrim_columns(
        header_feed.where(IS_POSTING).select(
            "change_id", "changed_at", EVENT_TIME, *INVOICE_KEY
        )
    )


def audit_changes(
    line_feed: DataFrame, ledger: Ledger, routing: Routing, run: AuditRun, folder: str
) -> StreamJob:
    """Emit an alert, with the owner's email, for each trade-in edit whose account does not match a sold line.

    Alerts are upserted by ``change_id``, so a duplicate change replaces its own alerts and the stream needs no state.
    """
    scope_df = filter_audit_scope(ledger.headers, run)
    sales_df = route_issues(
        decode_headers(
            join_invoice_header(get_enriched_sales(ledger, scope_df), scope_df)
        ),
        routing,
    )
    snapshot_df = _get_or_create_snapshot(
        bundle_sales(sales_df, ["status", "sold_unit", "email"]),
        SEGMENT_KEY,
        folder,
        run.tag,
    )
    coded_edits_df = _select_trade_edits(line_feed).where("over_acct <> ''")

    def build_alerts(edits_df: DataFrame, grouped_sales_df: DataFrame) -> DataFrame:
        detail_cols = [
            "status",
            "sold_unit",
            "current_over_acc",
            "correct_over_acc",
            clean_email("email").alias("email"),
        ]
        return explode_mismatches(edits_df, grouped_sales_df).select(
            "change_id", "changed_at", *ISSUE_KEY, *detail_cols
        )

    alerts_table = StoredTable(
        snapshot_df.sparkSession,
        f"{folder}/result",
        ["change_id"],
        schema=build_alerts(coded_edits_df, snapshot_df).schema,
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        alerts_table.upsert(
            build_alerts(batch_df.distinct(), _near(snapshot_df, batch_df)), tag
        )

    return StreamJob(
        for_each_materialized_batch(coded_edits_df, process_batch),
        folder,
        alerts_table.read_or_empty,
    )


def miscoding_windows(
    line_feed: DataFrame,
    ledger: Ledger,
    run: AuditRun,
    folder: str,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamJob:
    """Count total and miscoded trade-in edits per branch code and sliding window."""
    expected_df = (
        get_enriched_sales(ledger, filter_audit_scope(ledger.headers, run))
        .groupBy(SEGMENT_KEY)
        .agg(
            expr("min(correct_over_acc) AS first_acc"),
            expr("max(correct_over_acc) AS last_acc"),
        )
    )
    expected_df, key = _get_or_create_snapshot(
        expected_df, SEGMENT_KEY, folder, run.tag
    ), ["window_start", "branch"]
    schema = StructType.fromDDL(
        "window_start timestamp_ntz, branch string, changes bigint, flagged bigint"
    )
    windows_table = StoredTable(
        expected_df.sparkSession, f"{folder}/result", key, schema=schema
    )
    is_flagged = "over_acct <> '' AND (current_over_acc <> first_acc OR current_over_acc <> last_acc)"

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        counts_df = (
            batch_df.join(_near(expected_df, batch_df), SEGMENT_KEY, "left")
            .withColumn("is_flagged", expr(is_flagged))
            .groupBy(window(EVENT_TIME, length, slide), "branch")
            .agg(
                expr("count(*) AS new_changes"),
                expr("count_if(is_flagged) AS new_flagged"),
            )
            .withColumn("window_start", utc_to_ntz("window.start"))
        )
        totals = [
            f"new_{name} + coalesce({name}, 0) AS {name}"
            for name in ("changes", "flagged")
        ]
        windows_table.upsert(
            counts_df.join(windows_table.read_or_empty(), key, "left").selectExpr(
                *key, *totals
            ),
            tag,
        )

    def read_result() -> DataFrame:
        return windows_table.read_or_empty().withColumn(
            "flagged_rate", expr("flagged / changes")
        )

    return StreamJob(
        for_each_deduplicated_batch(
            _select_trade_edits(line_feed), folder, process_batch
        ),
        folder,
        read_result,
    )


def build_posting_alerts(
    header_feed: DataFrame, ledger: Ledger, folder: str
) -> StreamJob:
    """Maintain one alert per invoice that is posted with a known miscoding and needs a correcting journal entry.

    Postings of these invoices are written to a change log and alerts are recomputed from it, without streaming state.
    """
    miscoded_df = (
        sum_pair_counts(
            count_pairs(ledger).where("miscoded > 0"), *TRADE_GROUP_KEY, "trade_lines"
        )
        .groupBy(INVOICE_KEY)
        .agg(
            expr("sum(miscoded) AS mismatches"), expr("sum(trade_lines) AS trade_lines")
        )
    )
    miscoded_df, postings_df = _get_or_create_snapshot(
        miscoded_df, INVOICE_KEY, folder, "extract"
    ), _select_postings(header_feed)

    def aggregate_postings(flagged_df: DataFrame) -> DataFrame:
        return flagged_df.groupBy(INVOICE_KEY).agg(
            expr("min(changed_at) AS posted_at"),
            expr("count(*) AS postings"),
            expr("max(mismatches) AS mismatches"),
            expr("max(trade_lines) AS trade_lines"),
        )

    spark = miscoded_df.sparkSession
    schema = aggregate_postings(postings_df.join(miscoded_df, INVOICE_KEY)).schema
    posting_log = ChangeLog(spark, f"{folder}/postings", INVOICE_KEY)
    alerts_table = StoredTable(spark, f"{folder}/result", INVOICE_KEY, schema=schema)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        flagged_df = batch_df.distinct().join(_near(miscoded_df, batch_df), INVOICE_KEY)
        with bounded_tasks(flagged_df):
            posting_log.add(flagged_df, tag)
            alerts_table.upsert(
                aggregate_postings(posting_log.history(batch_df, INVOICE_KEY)), tag
            )

    return StreamJob(
        for_each_materialized_batch(postings_df, process_batch),
        folder,
        alerts_table.read_or_empty,
    )


def edits_after_posting(
    line_feed: DataFrame,
    header_feed: DataFrame,
    folder: str,
    within: timedelta = timedelta(hours=24),
    lanes: int = 4,
) -> StreamJob:
    """Detect sold and trade-in lines that are edited shortly after their invoice was posted.

    The join key includes a time bucket, so each edit is compared only with postings close in time. To reduce skew,
    edits are salted with one of ``lanes`` values and the far less frequent postings are replicated for each salt.
    """

    def get_time_bucket(timestamp_col: str) -> Column:
        return floor(unix_seconds(timestamp_col) / within.total_seconds())

    postings_df = (
        deduplicate_changes(_select_postings(header_feed))
        .withColumnsRenamed(
            {
                "change_id": "posting_id",
                "changed_at": "posted_at",
                EVENT_TIME: "posting_time",
            }
        )
        .withColumn(
            "slot",
            explode(
                array(
                    get_time_bucket("posting_time"), get_time_bucket("posting_time") + 1
                )
            ),
        )
        .withColumn("lane", explode(lit(list(range(lanes)))))
    )
    detail_cols = [
        "changed_at",
        "change_type",
        "changed_by",
        *LINE_KEY,
        "over_acct",
        "over_cc",
    ]
    edits_df = rtrim_columns(
        line_feed.where("line_type IN ('L', 'T')").select(
            "change_id", EVENT_TIME, *detail_cols
        )
    )
    edit_time = col(EVENT_TIME)
    posting_time = col("posting_time")
    flagged_edits_df = (
        deduplicate_changes(edits_df)
        .withColumns(
            {
                "slot": get_time_bucket(EVENT_TIME),
                "lane": pmod(F.hash("change_id"), lit(lanes)),
            }
        )
        .join(postings_df, [*INVOICE_KEY, "slot", "lane"])
        .where((edit_time > posting_time) & (edit_time <= posting_time + lit(within)))
    )
    return append_to_table(
        flagged_edits_df.select("posting_id", "change_id", "posted_at", *detail_cols),
        folder,
    )
