"""Materialize intermediate results on shared storage so they survive executor loss.

All data is written under the folder configured in ``spark.checkpoint.dir``. The setting is
required except in local mode, which falls back to a temporary folder.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local
from tallyhouse.storage.filesystem import FileSystem, literal_path

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_staged_in_scope: ContextVar[list[str] | None] = ContextVar(
    "staged_in_scope", default=None
)
_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 32
_unsorted_writes: Counter[SparkSession] = Counter()
_unsorted_lock = threading.Lock()


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch folder, and use it as the checkpoint directory if none is set."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or checkpoint_dir
        or _temporary_root(sc.master)
    )
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root


def _temporary_root(master: str) -> str:
    if not is_local(master):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    root = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return f"file:{root}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch folder."""
    return f"{scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def stage(
    rows: DataFrame, folders_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back.

    This enables column pruning downstream and gives Spark accurate sizes for join planning.
    ``folders_by`` lists partition columns, for steps that read one partition at a time. The files
    are deleted when the enclosing ``scratch_scope`` exits, or at process exit if there is none.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "staged")
    if (staged_paths := _staged_in_scope.get()) is not None:
        staged_paths.append(path)
    rows.write.parquet(path, partitionBy=list(folders_by), compression=compression)
    if staged_paths is None:
        FileSystem(spark, path).remove_at_exit(path)
    return spark.read.schema(rows.schema).parquet(literal_path(path))


@contextmanager
def staged_briefly(
    rows: DataFrame, compression: str | None = None
) -> Iterator[DataFrame]:
    """Like ``stage``, but delete the files on exit. Other data staged inside the block is kept."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "staged")
    try:
        rows.write.parquet(path, compression=compression)
        yield spark.read.schema(rows.schema).parquet(literal_path(path))
    finally:
        FileSystem(spark, path).remove(path)


def checkpoint_result(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint. Prefer this to ``stage`` for small data."""
    scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files that ``stage`` wrote inside the block.

    The staged DataFrames must not be used afterwards.
    """
    staged_paths: list[str] = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for path in staged_paths:
            FileSystem(spark, path).remove(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action inside the block finishes.

    Otherwise they remain until garbage collection, and a job with several large steps needs disk
    space for all of their shuffle files at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def writing_unsorted(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so tasks that write to a few partitions skip the sort.

    The sort would buffer a whole split in memory or spill it to disk. Writes may overlap, so the
    setting stays in effect until the last one finishes. An existing session value is preserved.
    """
    with _unsorted_lock:
        if (
            owns_conf := spark in _unsorted_writes
            or spark.conf.get(_CONCURRENT_WRITERS_KEY, None) is None
        ):
            spark.conf.set(_CONCURRENT_WRITERS_KEY, _MAX_CONCURRENT_WRITERS)
            _unsorted_writes[spark] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _unsorted_lock:
                _unsorted_writes[spark] -= 1
                if not _unsorted_writes[spark]:
                    del _unsorted_writes[spark]
                    spark.conf.unset(_CONCURRENT_WRITERS_KEY)
