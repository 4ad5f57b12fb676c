"""Idempotent streaming sinks: replaying a micro-batch after a failure does not change the result."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerwright.sources.workspace import discarding_intermediates, materialize
from ledgerwright.streaming.memory import ChangeLog


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its checkpoint and output under ``folder`` and resumes from there on restart."""

    writer: DataStreamWriter
    folder: str
    result: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that processes new files at the given trigger interval."""
        return self._start(processingTime=every)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the stored result."""
        self._start(availableNow=True).awaitTermination()
        return self.result()

    def _start(self, **trigger_options: str | bool) -> StreamingQuery:
        return (
            self.writer.option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger_options)
            .start()
        )


def append_to_table(stream_df: DataFrame, output_dir: str) -> StreamJob:
    """Append every row of the stream to a Parquet table exactly once."""
    path = f"{output_dir}/result"
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        writer,
        output_dir,
        lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(path),
    )


def for_each_batch(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call ``write_batch`` with each micro-batch and a tag that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with discarding_intermediates(batch_df.sparkSession):
            write_batch(batch_df, f"batch-{batch_id}")

    return stream_df.writeStream.foreachBatch(process_batch)


def for_each_materialized_batch(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Like :func:`for_each_batch`, but materialize each batch and read it back in the session that defined the stream.

    This allows the batch to be reused and its joins to be planned using its actual size.
    """
    return for_each_batch(
        stream_df,
        lambda batch_df, tag: write_batch(
            materialize(batch_df, "batch", stream_df.sparkSession), tag
        ),
    )


def for_each_deduplicated_batch(
    changes: DataFrame, output_dir: str, write_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Like :func:`for_each_materialized_batch`, but deduplicate changes across batches, keeping the first delivery.

    Change IDs are logged under ``output_dir`` after ``write_batch`` returns, so a replayed batch is either identical
    to the original, or empty if the original was fully written.
    """
    processed_log = ChangeLog(
        changes.sparkSession, f"{output_dir}/taken", ["change_id"]
    )

    def write_new_changes(batch_df: DataFrame, tag: str) -> None:
        new_changes = materialize(processed_log.unseen(batch_df), "fresh-changes")
        write_batch(new_changes, tag)
        processed_log.add(new_changes.select("change_id"), tag)

    return for_each_materialized_batch(changes, write_new_changes)


def get_time_range(
    batch_df: DataFrame, start: str, end: str
) -> tuple[datetime, datetime] | None:
    """Return the batch's minimum ``start`` and maximum ``end`` for pruning stored rows, or None if it is empty."""
    min_start, max_end = batch_df.agg(F.min(start), F.max(end)).first()
    return None if min_start is None else (min_start, max_end)
