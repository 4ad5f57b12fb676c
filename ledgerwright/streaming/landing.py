"""Persist the line change feed, either as full history or as the latest state of each line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerwright.operators.changes import (
    LINE_LAYOUT,
    get_latest_rows,
    changes_to_tracked_rows,
)
from ledgerwright.schemas import INVOICE_KEY, LINE_KEY
from ledgerwright.sources.conform import rtrim_columns
from ledgerwright.sources.files import glob_paths
from ledgerwright.sources.lookups import create_empty_df
from ledgerwright.sources.tables import StoredTable
from ledgerwright.streaming.feeds import EVENT_TIME
from ledgerwright.streaming.memory import ChangeLog
from ledgerwright.streaming.sinks import (
    StreamJob,
    for_each_batch,
    for_each_materialized_batch,
)


def land_changes(feed: DataFrame, folder: str) -> StreamJob:
    """Write each change exactly once to a table partitioned by ``change_date``, flagging ``late`` arrivals.

    A duplicate has the same date as its original, so each batch is deduplicated against the partitions it writes to.
    This catches duplicates after any delay without streaming state, and makes batch replays idempotent.
    """
    spark = feed.sparkSession
    path = f"{folder}/result"
    padded_cols = [name for name in feed.columns if name != "remark"]
    changes_df = rtrim_columns(feed.drop(EVENT_TIME), only=padded_cols).selectExpr(
        "*",
        "date(changed_at) AS change_date",
        "captured_at > changed_at + INTERVAL 1 HOUR AS late",
    )

    def read_partitions(date_pattern: str = "*") -> DataFrame:
        folders = glob_paths(spark, f"{path}/change_date={{{date_pattern}}}")
        if not folders:
            return create_empty_df(spark, changes_df.schema)
        return (
            spark.read.schema(changes_df.schema)
            .option("basePath", path)
            .parquet(*folders)
            .select(changes_df.columns)
        )

    def process_batch(batch_df: DataFrame, _tag: str) -> None:
        dates = [
            str(row.change_date)
            for row in batch_df.select("change_date").distinct().collect()
        ]
        if dates:
            new_df = batch_df.distinct().join(
                read_partitions(",".join(dates)), "change_id", "left_anti"
            )
            new_df.hint("rebalance", "change_date").write.parquet(
                path, mode="append", partitionBy="change_date"
            )

    return StreamJob(for_each_batch(changes_df, process_batch), folder, read_partitions)


def upsert_ledger(line_feed: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest change for each changed line, with its change count in ``changes``.

    The lines affected by a batch are recomputed from a change log, without streaming state.
    """

    def compute_latest_state(history_df: DataFrame) -> DataFrame:
        latest_df = get_latest_rows(
            history_df, LINE_LAYOUT, expr("count(*) AS changes")
        )
        return latest_df.select(
            *LINE_LAYOUT.columns, "deleted", "change_id", "changed_at", "changes"
        )

    spark = line_feed.sparkSession
    changes_df = changes_to_tracked_rows(line_feed, LINE_LAYOUT)
    change_log = ChangeLog(spark, f"{folder}/changes", INVOICE_KEY)
    lines_table = StoredTable(
        spark,
        f"{folder}/result",
        LINE_KEY,
        schema=compute_latest_state(changes_df).schema,
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        change_log.add(batch_df.distinct(), tag)
        lines_table.upsert(
            compute_latest_state(change_log.history(batch_df, LINE_KEY)), tag
        )

    return StreamJob(
        for_each_materialized_batch(changes_df, process_batch),
        folder,
        lines_table.read_or_empty,
    )
