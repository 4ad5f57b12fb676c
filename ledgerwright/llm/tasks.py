"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches.

The Arrow batch size is set here unless the session already configures it. With Spark's default of 64 MB, each running
task holds three times that amount outside the executor's heap.
"""

import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 * 1024 * 1024

_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark only closes a batch after a row exceeds the limit, so leave headroom for one extra row.
_ARROW_BYTES = BATCH_BYTES - 256 * 1024

Columns = Mapping[str, Any]


@cache
def _ship_library(context: SparkContext) -> None:
    """Make the library importable on executors that do not have it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    zip_path = Path(
        SparkFiles.getRootDirectory(),
        "outgoing",
        f"{package_dir.name}-{uuid.uuid4().hex}.zip",
    )
    zip_path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(zip_path, "x", strict_timestamps=False) as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.write(module, module.relative_to(package_dir.parent))
    context.addPyFile(str(zip_path))


def _prepare_arrow_schema(df: DataFrame, schema: str | StructType) -> pa.Schema:
    spark = df.sparkSession
    _ship_library(spark.sparkContext)
    if spark.conf.get(_ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BYTES_SETTING, _ARROW_BYTES)
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def slice_by_bytes(strings: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes`` bytes each. An oversized string gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(strings).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, "right")),
        )
        yield slice(start, stop)
        start = stop


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It yields output batches as mappings of column name to values."""
    arrow_schema = _prepare_arrow_schema(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller is responsible for bounding group size."""
    arrow_schema = _prepare_arrow_schema(df, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_pydict(func(group), arrow_schema), schema
    )


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str | StructType,
    size_func: Callable[[dict], int] = lambda row: 0,
) -> DataFrame:
    """Stream each partition's rows through ``func``. ``size_func`` returns an output row's bytes in large values."""
    arrow_schema = _prepare_arrow_schema(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        buffer, buffer_bytes = [], 0
        for row in func(row for rows in slices for row in rows.to_pylist()):
            buffer.append(row)
            buffer_bytes += 512 + size_func(row)
            if buffer_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array, pa.RecordBatch], Columns],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Call ``func(texts, rows)`` on batches of rows, balanced by the byte size of the ``text`` column.

    Nulls become empty strings in ``texts``. Invalid UTF-8 bytes become replacement characters.
    """

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row_slice in slice_by_bytes(batch["text"], batch_bytes):
            rows = batch[row_slice]
            yield func(rows["text"].fill_null("").cast(pa.string()), rows)

    return map_batches(
        df.withColumn("text", make_valid_utf8(col("text").cast("string"))),
        process_batch,
        schema,
    )


def annotate_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    fields: str,
    keep: Sequence[str],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns plus the ``fields`` computed from the text, which take precedence on name clashes."""
    computed_schema = StructType.fromDDL(fields)
    passthrough_cols = [
        name for name in keep if name.lower() not in computed_schema.names
    ]
    input_df = docs.select(*dict.fromkeys([*passthrough_cols, "text"]))
    schema = StructType(
        [*(input_df.schema[name] for name in passthrough_cols), *computed_schema]
    ).toNullable()

    def annotate_batch(texts: pa.Array, batch: pa.RecordBatch) -> Columns:
        return {name: batch[name] for name in passthrough_cols} | func(texts)

    return map_texts(input_df, annotate_batch, schema, batch_bytes)


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, preserving all columns."""

    def filter_batch(texts: pa.Array, rows: pa.RecordBatch) -> Columns:
        return dict(
            zip(rows.column_names, rows.filter(predicate(texts)).columns, strict=True)
        )

    # Rename columns temporarily: mapInArrow cannot handle some names, such as those containing a dot.
    renamed_df = docs.toDF(
        *(
            "text" if name.lower() == "text" else f"_{i}"
            for i, name in enumerate(docs.columns)
        )
    )
    return map_texts(renamed_df, filter_batch, renamed_df.schema.toNullable()).toDF(
        *docs.columns
    )
