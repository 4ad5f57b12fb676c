"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_own_folders: set[str] = set()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create a zero-byte file. This is atomic because there is no content to write partially."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def write_new_folder(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet to a folder that must not exist yet, and register the folder as managed by this process."""
    df.write.parquet(
        folder, mode="errorifexists", partitionBy=list(partition_by) or None
    )
    _own_folders.add(folder)


def remove_managed_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder created by :func:`write_new_folder` in this process. Other paths raise ``PermissionError``."""
    if folder not in _own_folders:
        raise PermissionError(f"{folder} was not made by this program")
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)
    _own_folders.remove(folder)
