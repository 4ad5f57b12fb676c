"""Tune Spark settings to bound the number of rows per task, regardless of ledger size.

Ledger rows consist of short codes: about 10 bytes in Parquet but 200 in a hash table or a sort, so Spark's default
128 MB split expands to gigabytes per task. Reading a large table therefore lowers the split and shuffle partition sizes
and raises the shuffle partition count, without overriding user-provided settings. Steps that hold all of a task's rows
in memory cannot rely on that alone, and enforce their own limits while they run: see :func:`bounded_tasks`.

More partitions do not help with a skewed join key, such as a catch-all stock number. By default Spark splits a skewed
partition only above 256 MB, which is millions of lines, so the skew threshold is lowered to the target partition size.
"""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from ledgerwright.operators.joins import largest_source_bytes, estimate_size_in_bytes

SPLIT_BYTES = 6 * 1024 * 1024
PARTITION_BYTES = 16 * 1024 * 1024
SKEW_FACTOR = 2

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
PARTITION_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SKEW_SETTING = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
SKEW_FACTOR_SETTING = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
_OWN_PARTITIONS = "spark.ledgerwright.chosenPartitionNum"

_settings_lock = Lock()
_active_scope_counts: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, dict[str, str | None]] = {}


def _get_byte_limits() -> dict[str, int]:
    return {
        SPLIT_SETTING: SPLIT_BYTES,
        PARTITION_SETTING: PARTITION_BYTES,
        SKEW_SETTING: PARTITION_BYTES,
    }


def tune_task_sizes(table: DataFrame) -> None:
    """Tune the session for a ledger table that is about to be read. No-op if the table fits in one split."""
    conf = table.sparkSession.conf
    splits = 1 + estimate_size_in_bytes(table) // SPLIT_BYTES
    if splits == 1:
        return
    with _settings_lock:
        for name, value in {
            **_get_byte_limits(),
            SKEW_FACTOR_SETTING: SKEW_FACTOR,
        }.items():
            if conf.get(name, None) is None:
                conf.set(name, value)
        num_partitions = conf.get(PARTITIONS_SETTING, None)
        can_override = num_partitions is None or num_partitions == conf.get(
            _OWN_PARTITIONS, None
        )
        if can_override and splits > int(
            num_partitions or conf.get("spark.sql.shuffle.partitions")
        ):
            conf.set(PARTITIONS_SETTING, splits)
            conf.set(_OWN_PARTITIONS, splits)


def _compute_size_overrides(spark: SparkSession, splits: int) -> dict[str, int]:
    """Return overrides for the session settings that would produce oversized tasks for the given split count."""
    if splits == 1:
        return {}
    conf = spark.conf
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        name: limit
        for name, limit in _get_byte_limits().items()
        if parse_bytes(conf.get(name)) > limit
    }
    if float(conf.get(SKEW_FACTOR_SETTING)) > SKEW_FACTOR:
        overrides[SKEW_FACTOR_SETTING] = SKEW_FACTOR
    if splits > int(
        conf.get(PARTITIONS_SETTING, None) or conf.get("spark.sql.shuffle.partitions")
    ):
        overrides[PARTITIONS_SETTING] = splits
    return overrides


def _restore_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@contextmanager
def bounded_tasks(table: DataFrame) -> Iterator[None]:
    """Temporarily limit task sizes for actions on a large table, regardless of its source or the session's settings.

    The original settings are restored when the session's last active context exits, in any thread. The limits
    therefore do not apply to a DataFrame that is defined inside the context but executed outside it.
    """
    spark = table.sparkSession
    conf = table.sparkSession.conf
    splits = 1 + largest_source_bytes(table) // SPLIT_BYTES
    with _settings_lock:
        overrides = _compute_size_overrides(spark, splits)
        original_settings = _saved_settings.setdefault(spark, {})
        _active_scope_counts[spark] += 1
        for name, value in overrides.items():
            original_settings.setdefault(name, conf.get(name, None))
            conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                _restore_settings(spark, _saved_settings.pop(spark))
