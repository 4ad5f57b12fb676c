"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ledgerwright.sources.files import remove_managed_folder, write_new_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized: ContextVar[list[str]] = ContextVar("materialized")


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(
        prefix="ledgerwright-", ignore_cleanup_errors=True
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may go without it."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return _get_local_temp_dir().name
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(
    frame: DataFrame, purpose: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back, so that it is computed only once.

    Unlike caching, this survives executor loss, and downstream joins are planned using its actual size.
    ``reader`` is the session that reads it back and defaults to the DataFrame's session.
    """
    spark = frame.sparkSession
    folder = make_unique_path(spark, purpose)
    write_new_folder(frame, folder)
    _materialized.get([]).append(folder)
    return (reader or spark).read.schema(frame.schema).parquet(folder)


@contextmanager
def discarding_intermediates(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """On exit, delete the folders that :func:`materialize` created inside the context.

    Use this for work that writes its own output; a DataFrame cannot be read once its intermediates are deleted.
    Yields a variant of :func:`materialize` for results that must outlive the context.
    """
    outer_context = copy_context()
    folders: list[str] = []
    token = _materialized.set(folders)
    try:
        yield lambda frame, purpose: outer_context.copy().run(
            materialize, frame, purpose
        )
    finally:
        _materialized.reset(token)
        for folder in folders:
            remove_managed_folder(spark, folder)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up shuffle files after each action instead of waiting for garbage collection."""
    original_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if original_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_value)
