"""Executor-side access to the drop folder through PyArrow file systems."""

import sys
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "is_unlisted": pa.bool_(),
    }
)


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path prefix for a Hadoop-qualified folder URI."""
    scheme, _, location = folder.partition(":")
    if scheme == "file":
        store, path = fs.LocalFileSystem(), location
    else:
        uri = f"{_SCHEME_ALIASES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
        store, path = fs.FileSystem.from_uri(uri)
    return store, f"{path.rstrip('/')}/"


def list_further(
    batches: Iterable[pa.RecordBatch], folder: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each unlisted subfolder in the ``ENTRY_SCHEMA`` batches with its contents."""
    store, prefix = open_store(folder)
    for batch in batches:
        is_unlisted = batch["is_unlisted"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_unlisted).cast(ENTRY_SCHEMA)
        for subfolder in batch["file_path"].filter(is_unlisted).to_pylist():
            selector = fs.FileSelector(
                prefix + subfolder, allow_not_found=True, recursive=recursive
            )
            entries = [
                (
                    file_info.path.removeprefix(prefix),
                    (file_info.mtime_ns or 0) // 10**6 * 1000,
                    is_folder,
                )
                for file_info in store.get_file_info(selector)
                if not (is_folder := file_info.type == fs.FileType.Directory)
                or not recursive
            ]
            if entries:
                yield pa.record_batch(list(zip(*entries)), schema=ENTRY_SCHEMA)
