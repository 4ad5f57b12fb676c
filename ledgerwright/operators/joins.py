"""Join helpers for size-based broadcasting and skew handling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

LOOKUP_LIMIT_BYTES = 8 * 1024 * 1024

_UNKNOWN_SIZE = 2**63 - 1


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for a DataFrame, which is derived from its input files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def largest_source_bytes(df: DataFrame) -> int:
    """Return the size of a DataFrame's largest source, ignoring those of unknown size such as database tables."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    return max((size for size in sizes if size < _UNKNOWN_SIZE), default=0)


def broadcast_if_small(
    lookup: DataFrame, limit_bytes: int = LOOKUP_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to a lookup table within ``limit_bytes``; larger ones fall back to a shuffle join.

    Lookup keys have low cardinality, so shuffling a large table on them would leave most of the cluster idle.
    """
    return (
        broadcast(lookup) if estimate_size_in_bytes(lookup) <= limit_bytes else lookup
    )


def will_be_broadcast(df: DataFrame) -> bool:
    """Whether a frame that grows with the ledger is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_in_bytes(df) <= threshold


def join_summary(
    df: DataFrame, summary: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``summary`` just aggregated by ``join_keys``, keeping the join eligible for AQE skew handling.

    Spark would normally reuse the aggregation's partitioning, but AQE splits a skewed partition only if
    both sides come directly from a shuffle. Adding the key hash to the join keys forces that shuffle.
    """
    left, right = (
        side.withColumn("_key_hash", F.hash(*join_keys)) for side in (df, summary)
    )
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")
