"""Change history from earlier micro-batches, stored in a Parquet log instead of the streaming state store.

Late changes are never dropped, so state could never be evicted. A log uses no executor resources between batches,
and is queried with regular batch joins and aggregations, which handle the skew from a heavily duplicated change.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerwright.sources.blocks import (
    BLOCK_COLUMN,
    build_block_filter,
    cluster_by_block,
)
from ledgerwright.sources.tables import StoredTable


class ChangeLog:
    """A log of rows with a ``change_id``, stored at ``path`` and clustered by ``key`` so batches can prune blocks."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]) -> None:
        self._table = StoredTable(spark, path)
        self._key = list(key)

    def add(self, changes: DataFrame, tag: str) -> None:
        """Append a batch of changes, first compacting the log if many small writes have fragmented it."""
        if self._table.is_fragmented():
            self._table.supersede(
                cluster_by_block(
                    self._table.read(), self._key, spread_by=["change_id"]
                ),
                f"before-{tag}",
            )
        self._table.append(cluster_by_block(changes, self._key), tag)

    def history(self, batch_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the distinct logged changes that match the batch on ``key``, which must include the log's key."""
        return (
            self._near(batch_df)
            .join(batch_df.select(*key).distinct(), list(key), "left_semi")
            .distinct()
        )

    def unseen(self, batch_df: DataFrame) -> DataFrame:
        """Return the distinct changes in the batch that have not been logged yet."""
        changes = batch_df.distinct()
        return (
            changes.join(self._near(batch_df), "change_id", "left_anti")
            if self._table.exists()
            else changes
        )

    def _near(self, batch_df: DataFrame) -> DataFrame:
        return (
            self._table.read()
            .where(build_block_filter(batch_df, self._key))
            .drop(BLOCK_COLUMN)
        )
