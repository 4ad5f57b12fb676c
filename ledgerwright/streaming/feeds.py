"""Read the change feeds as streaming DataFrames."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwright.functions.dates import ntz_to_utc
from ledgerwright.schemas import TABLE_SCHEMAS

EVENT_TIME = "event_time"


def read_feed(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
    horizon: str | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``line_changes`` or ``header_changes`` from an extract folder.

    By default there is no watermark, so a stream-stream join keeps a small state entry for every change it has seen.
    If the source guarantees a maximum delay, pass it as ``horizon`` (e.g. ``"30 days"``) to set a watermark: state
    for older changes is then evicted, and the join drops changes that arrive later than that.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern so the path can match either a single file or a directory.
    feed = reader.parquet(f"{folder}/{{{table_name}.parquet}}").withColumn(
        EVENT_TIME, ntz_to_utc("changed_at")
    )
    return feed.withWatermark(EVENT_TIME, horizon) if horizon else feed


def deduplicate_changes(changes_df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of a change before they reach downstream stateful operators."""
    return changes_df.dropDuplicates(["change_id", EVENT_TIME])
