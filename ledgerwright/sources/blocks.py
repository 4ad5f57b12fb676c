"""Clustering and data skipping for large tables where a batch reads only a few keys.

Each row stores a *block* ID: the hash of its key without the last two characters. About a hundred consecutive invoice
or stock numbers, which tend to be accessed together, therefore share a block. Rows are written sorted by block ID, so
readers can use Parquet statistics to skip the files, row groups and pages of all other blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

BLOCK_COLUMN = "_block"
MAX_FILTER_BLOCKS = 10_000


def _compute_block_id(key: Sequence[str]) -> Column:
    *leading_cols, last_col = key
    return F.hash(
        *leading_cols, expr(f"left({last_col}, length({last_col}) - 2)")
    ).alias(BLOCK_COLUMN)


def cluster_by_block(
    df: DataFrame, key: Sequence[str], spread_by: Sequence[str] | None = None
) -> DataFrame:
    """Add the block ID of ``key`` and sort each partition by it. Key values must already be trimmed of padding.

    When writing a full table, pass its unique key columns as ``spread_by``. Range partitioning then gives each file
    its own range of blocks while still splitting a skewed block across several files.
    """
    with_block_id = df.withColumn(BLOCK_COLUMN, _compute_block_id(key))
    return (
        with_block_id
        if spread_by is None
        else with_block_id.repartitionByRange(BLOCK_COLUMN, *spread_by)
    ).sortWithinPartitions(BLOCK_COLUMN)


def build_block_filter(keys_df: DataFrame, key: Sequence[str]) -> Column:
    """Build a pushdown predicate that matches every block containing a key from ``keys_df``.

    The predicate only reduces I/O: other keys in the same blocks also match, so a join is still needed to select the
    exact rows. With more than ``MAX_FILTER_BLOCKS`` blocks, it matches all rows.
    """
    block_ids = (
        keys_df.select(_compute_block_id(key))
        .distinct()
        .limit(MAX_FILTER_BLOCKS + 1)
        .toArrow()[BLOCK_COLUMN]
        .to_pylist()
    )
    if len(block_ids) > MAX_FILTER_BLOCKS:
        return lit(True)
    return (
        expr(f"{BLOCK_COLUMN} IN ({', '.join(map(str, block_ids))})")
        if block_ids
        else lit(False)
    )
