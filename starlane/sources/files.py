"""Marker file and directory listing helpers for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Expected contents of a Spark output directory: data files, markers and partition directories.
_OUTPUT_ENTRY = re.compile(r"part-.*|_.*|\.spark-staging.*")
_PARTITION = re.compile(r"\w+=.*")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def iter_file_sizes(spark: SparkSession, pattern: str) -> Iterator[int]:
    """Yield the size in bytes of each file matching a path or glob, recursing into directories."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    entries = list(fs.globStatus(hadoop_path) or [])
    while entries:
        entry = entries.pop()
        if entry.isDirectory():
            entries.extend(fs.listStatus(entry.getPath()))
        else:
            yield entry.getLen()


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory created by the current application."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def get_safe_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path for `name` in `folder`, raising if it contains anything but Spark output.

    This prevents a mistyped path from overwriting unrelated files.
    """
    if not re.fullmatch(r"\w[^/]*", name):
        raise ValueError(f"{name!r} is not a plain name for an output")
    path = f"{folder}/{name}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) and not _contains_only_output_files(fs, hadoop_path):
        raise FileExistsError(f"{path} holds something other than an earlier output")
    return path


def _contains_only_output_files(fs, folder) -> bool:
    def is_output(entry) -> bool:
        name = entry.getPath().getName()
        if _PARTITION.fullmatch(name) and entry.isDirectory():
            return _contains_only_output_files(fs, entry.getPath())
        return bool(_OUTPUT_ENTRY.fullmatch(name))

    return all(map(is_output, fs.listStatus(folder)))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file, so readers never see a partial write."""
    write_text(spark, f"{path}.draft", text)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path.suffix(".draft"), hadoop_path):
        raise OSError(f"Could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
