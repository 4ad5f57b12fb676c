"""Track invoice activity: edit sessions and stalled releases.

A late change can merge two sessions or resolve a release that looked stalled. Spark's session windows and
stream-stream outer joins would have to drop late data to emit any rows, so these jobs upsert their stored
results instead. Each micro-batch reads only the stored rows for its own invoices and time range.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor, lit, to_date, unix_seconds

from ledgerwright.functions.dates import ntz_to_utc, timestamp_ntz_literal
from ledgerwright.operators.joins import join_summary
from ledgerwright.operators.ordering import OrderedGroups
from ledgerwright.schemas import INVOICE_KEY
from ledgerwright.sources.conform import rtrim_columns
from ledgerwright.sources.tables import StoredTable
from ledgerwright.sources.workspace import materialize
from ledgerwright.streaming.sinks import (
    StreamJob,
    for_each_deduplicated_batch,
    for_each_materialized_batch,
    get_time_range,
)


def _aggregate_sessions(df: DataFrame, group_col: Column | str) -> DataFrame:
    """Aggregate partial sessions into one row per invoice and ``group_col`` value."""
    totals = [
        f"sum({name}) AS {name}" for name in ("changes", "trade_changes", "deletes")
    ]
    time_bounds = ["min(started_at) AS started_at", "max(ended_at) AS ended_at"]
    return (
        df.groupBy(*INVOICE_KEY, group_col)
        .agg(*map(expr, time_bounds + totals))
        .select(df.columns)
    )


def _merge_sessions(df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each invoice's sessions that overlap or are at most ``gap`` apart."""
    invoice_window = Window.partitionBy(INVOICE_KEY).orderBy("started_at")
    previous_end = F.max("ended_at").over(
        invoice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = df.withColumn(
        "opens", col("started_at") > previous_end + lit(gap)
    ).withColumn("session", count_if("opens").over(invoice_window))
    return _aggregate_sessions(numbered_df.drop("opens"), "session").drop("session")


def edit_sessions(
    line_feed: DataFrame, folder: str, gap: timedelta = timedelta(minutes=30)
) -> StreamJob:
    """Group each invoice's line edits into sessions, which end after more than ``gap`` of inactivity."""
    edits_df = rtrim_columns(
        line_feed.select(
            "change_id", "changed_at", *INVOICE_KEY, "line_type", "change_type"
        )
    )
    events_df = edits_df.selectExpr(
        "change_id",
        *INVOICE_KEY,
        "changed_at AS started_at",
        "changed_at AS ended_at",
        "1L AS changes",
        "bigint(line_type = 'T') AS trade_changes",
        "bigint(change_type = 'D') AS deletes",
    )
    schema = events_df.drop("change_id").schema
    sessions_table = StoredTable(
        events_df.sparkSession,
        f"{folder}/result",
        [*INVOICE_KEY, "started_at"],
        schema=schema,
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        # Edits in one gap-sized time bucket share a session, so pre-aggregating leaves few rows even for a hot key.
        time_bucket = floor(
            unix_seconds(ntz_to_utc("started_at")) / (gap // timedelta(seconds=1))
        )
        new_sessions_df = materialize(
            _aggregate_sessions(batch_df.drop("change_id"), time_bucket), "bursts"
        )
        if not (
            time_range := get_time_range(new_sessions_df, "started_at", "ended_at")
        ):
            return
        is_in_range = (
            col("ended_at") >= timestamp_ntz_literal(time_range[0] - gap)
        ) & (col("started_at") <= timestamp_ntz_literal(time_range[1] + gap))
        affected_df = (
            sessions_table.read_or_empty()
            .where(is_in_range)
            .join(new_sessions_df, INVOICE_KEY, "left_semi")
        )
        sessions_table.upsert(
            _merge_sessions(new_sessions_df.unionByName(affected_df), gap),
            tag,
            touched=affected_df,
        )

    return StreamJob(
        for_each_deduplicated_batch(events_df, folder, process_batch),
        folder,
        sessions_table.read_or_empty,
    )


def stalled_releases(
    header_feed: DataFrame,
    folder: str,
    as_of: datetime,
    timeout: timedelta = timedelta(hours=72),
) -> StreamJob:
    """Flag releases that are not followed by a non-release change to the same invoice within ``timeout``.

    Every release is stored with an ``answered`` flag. ``as_of`` is applied at read time, so a release
    is reported once its deadline has passed, even if the feed is idle.
    """
    spark = header_feed.sparkSession
    log_path = f"{folder}/changes"
    changes_df = rtrim_columns(header_feed).select(
        "change_id",
        *INVOICE_KEY,
        "changed_at",
        (col("changed_at") + lit(timeout)).alias("deadline"),
        expr("status_code <=> 'R' AND change_type <> 'D' AS is_release"),
    )
    schema = changes_df.withColumn("answered", lit(False)).schema
    releases_table = StoredTable(
        spark, f"{folder}/result", ["change_id"], schema=schema
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if not (time_range := get_time_range(batch_df, "changed_at", "changed_at")):
            return
        dated_df = batch_df.withColumn("day", to_date("changed_at"))
        start = time_range[0] - timeout
        end = time_range[1] + timeout
        dated_df.hint("rebalance", "day").write.parquet(
            log_path, mode="append", partitionBy="day"
        )
        pruned_df = (
            spark.read.schema(dated_df.schema)
            .parquet(log_path)
            .where(col("day").between(start.date(), end.date()))
        )
        in_range_df = pruned_df.where(
            col("changed_at").between(
                timestamp_ntz_literal(start), timestamp_ntz_literal(end)
            )
        )
        history_df = join_summary(
            in_range_df,
            batch_df.select(INVOICE_KEY).distinct(),
            INVOICE_KEY,
            "left_semi",
        ).distinct()
        releases_df = (
            OrderedGroups.of(history_df, INVOICE_KEY, ["changed_at", "change_id"])
            .with_next("moved_at", "if(is_release, NULL, changed_at)")
            .rows.where(
                col("is_release")
                & (col("changed_at") <= timestamp_ntz_literal(time_range[1]))
            )
            .withColumn("answered", expr("coalesce(moved_at <= deadline, false)"))
        )
        releases_table.upsert(releases_df.select(schema.names), tag)

    def read_result() -> DataFrame:
        overdue_df = releases_table.read_or_empty().where(
            ~col("answered") & (col("deadline") < timestamp_ntz_literal(as_of))
        )
        return overdue_df.selectExpr(
            "change_id", *INVOICE_KEY, "changed_at AS released_at", "deadline"
        )

    return StreamJob(
        for_each_materialized_batch(changes_df, process_batch), folder, read_result
    )
