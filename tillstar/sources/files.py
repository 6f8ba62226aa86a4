"""Helpers for small control files on Hadoop-compatible storage (HDFS, object store or local)."""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

STATUS_FILE = "_status.json"

_TEMPORARY_FOLDERS: set[str] = set()


class IncompleteOutputError(RuntimeError):
    """Raised when an output folder was never written or its last write did not finish."""


def _get_hadoop_fs_package(spark: SparkSession):
    return spark.sparkContext._jvm.org.apache.hadoop.fs


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_fs_package(spark).Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark resolves it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        match.getPath().toString() for match in fs.globStatus(hadoop_path) or []
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


@contextmanager
def _open_atomic_writer(spark: SparkSession, path: str) -> Iterator[Any]:
    """Yield a stream to a temp file, then rename it to `path` so readers never see partial writes."""
    hadoop = _get_hadoop_fs_package(spark)
    fs, target_path = _get_fs_and_path(spark, path)
    temp_path = hadoop.Path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        yield stream
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(temp_path, target_path, options)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    with _open_atomic_writer(spark, path) as stream:
        stream.write(bytearray(content))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    write_bytes(spark, path, text.encode("utf-8"))


def merge_part_files(spark: SparkSession, folder: str, path: str) -> None:
    """Overwrite `path` with the concatenated part files in `folder`, streamed one at a time."""
    with _open_atomic_writer(spark, path) as output_stream:
        for part_file in glob_paths(spark, f"{folder}/part-*"):
            fs, hadoop_path = _get_fs_and_path(spark, part_file)
            input_stream = fs.open(hadoop_path)
            try:
                input_stream.transferTo(output_stream)
            finally:
                input_stream.close()


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _TEMPORARY_FOLDERS.add(folder)
    return folder


def remove_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder created by `make_temporary_folder` in this run. Raise for any other path."""
    if folder not in _TEMPORARY_FOLDERS:
        raise ValueError(f"{folder} is not a temporary folder of this run")
    _TEMPORARY_FOLDERS.remove(folder)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def read_status(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Return a folder's parsed status file, or an empty dict if it does not exist."""
    return json.loads(read_text(spark, f"{folder}/{STATUS_FILE}") or "{}")


def mark_complete(spark: SparkSession, folder: str, **metadata: Any) -> None:
    """Write a status file that marks `folder` as complete, with optional metadata."""
    write_text(
        spark, f"{folder}/{STATUS_FILE}", json.dumps({"complete": True, **metadata})
    )
    log.info("finished %s", folder)


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[None]:
    """Mark `folder` as incomplete on entry and as complete when the block succeeds.

    Spark commits each table independently, so a job that fails between commits leaves a mix of
    old and new tables. Readers call `require_complete` to reject such a folder.
    """
    write_text(spark, f"{folder}/{STATUS_FILE}", json.dumps({"complete": False}))
    yield
    mark_complete(spark, folder)


def require_complete(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Return the status metadata for `folder`, or raise if it is not marked complete."""
    status = read_status(spark, folder)
    if not status.get("complete"):
        raise IncompleteOutputError(
            f"{folder} is not complete; run the job that writes it again"
        )
    return status
