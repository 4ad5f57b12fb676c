"""Small, manually maintained lookup tables, such as the account rules and the routes."""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def inline_lookup(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Build a lookup from literal rows, keyed by its first column. Rejects duplicate keys to prevent join fan-out."""
    duplicate_keys = sorted(
        str(key) for key, count in Counter(row[0] for row in rows).items() if count > 1
    )
    if duplicate_keys:
        raise ValueError(f"repeated {schema.names[0]}: {', '.join(duplicate_keys)}")
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    # Arrow input is embedded in the query plan, so its size is known and no Python worker is started.
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from any query plan."""
    return inline_lookup(spark, [], schema)
