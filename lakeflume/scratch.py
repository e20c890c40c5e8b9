"""Storage for intermediate data, in scratch folders shared by all executors or in the cache."""

import posixpath
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_step_folders: ContextVar[list[str]] = ContextVar("made_in_step")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage, deleted when the ``step`` or application ends."""
    folder = _generate_unique_path(spark, label)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _step_folders.get([]).append(folder)
    return folder


@contextmanager
def step(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders and tables that this thread created in the block.

    A multi-step job then needs scratch space for only one step at a time. The block must write
    its output to a location chosen outside it.
    """
    token = _step_folders.set(created_folders := [])
    try:
        yield
    finally:
        _step_folders.reset(token)
        for folder in created_folders:
            _delete_folder(spark, folder)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage in a way that survives executor loss, and gives the planner size
    statistics. The table is read lazily, so it is kept until the ``step`` or application ends.
    """
    return _write_and_reload(
        df, f"{create_scratch_folder(df.sparkSession, label)}/rows"
    )


@contextmanager
def staged(df: DataFrame, label: str, parent: str | None = None) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the staging table once the block succeeds.

    The table is kept on failure, as it may be the only complete copy of the data. It is created
    under ``parent`` if given.
    """
    folder = _generate_unique_path(df.sparkSession, label, parent)
    staged_df = _write_and_reload(df, folder)
    try:
        yield staged_df
    except Exception as error:
        error.add_note(f"The staged rows are kept in {folder}")
        raise
    _delete_folder(df.sparkSession, folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the block exits. Partitions lost with an executor are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists on the file system it refers to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def entries(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the entry names in a folder, skipping hidden ones left by Spark's writers."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        listing = fs.listStatusIterator(hadoop_path)
        while listing.hasNext():
            if not (name := listing.next().getPath().getName()).startswith(("_", ".")):
                yield name


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Set a file's modification time to be later than that of any previously touched file."""
    time.sleep(0.001)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.setTimes(hadoop_path, time.time_ns() // 1_000_000, -1)


def commit_staged_folder(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename this run's staging folder to a new path so all its files become visible at once."""
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    if exists(spark, path) or not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, path)[1]
    ):
        raise OSError(f"{staging_path} could not be renamed to {path}")


def publish(df: DataFrame, path: str) -> None:
    """Write a new table that becomes visible at ``path`` only once the write is complete."""
    parent, name = posixpath.split(path.rstrip("/"))
    staging_path = posixpath.join(parent, f"_{name}-{uuid.uuid4().hex}")
    df.write.parquet(staging_path, mode="errorifexists")
    commit_staged_folder(df.sparkSession, staging_path, path)


def _generate_unique_path(
    spark: SparkSession, label: str, parent: str | None = None
) -> str:
    return f"{(parent or _get_shared_folder(spark)).rstrip('/')}/lakeflume-{label}-{uuid.uuid4().hex}"


def _get_shared_folder(spark: SparkSession) -> str:
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _delete_folder(spark: SparkSession, scratch_folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_folder)
    fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
