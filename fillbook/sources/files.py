"""File utilities for any Hadoop-compatible file system (local, HDFS, object stores)."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def uri_to_path(uri: str) -> str:
    """Decode a percent-encoded file URI reported by Spark."""
    return unquote(uri)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` from the start of a file, decompressing it if needed."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(file_system.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    stream = file_system.open(hadoop_path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a folder."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/fillbook-{uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent`` that is deleted when the context exits."""
    folder = f"{parent.rstrip('/')}/scope-{uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


class Manifest:
    """A small JSON document, stored as one numbered file per version so that updates are atomic.

    Each version is written to a hidden temporary file and then renamed, so readers never see a
    partial write. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._seen = 0

    def version(self) -> int:
        """Return the current version number, or 0 if nothing has been written.

        Versions are contiguous, so the latest is found by exponential search. This avoids listing
        a folder that grows by one file with every streaming micro-batch.
        """
        step = 1
        while exists(self._spark, self._file(self._seen + step)):
            self._seen += step
            step *= 2
        while step := step // 2:
            if exists(self._spark, self._file(self._seen + step)):
                self._seen += step
        return self._seen

    def read(self) -> dict:
        """Return the current document, or an empty dict if nothing has been written."""
        version = self.version()
        if version == 0:
            return {}
        file_system, hadoop_path = _get_fs_and_path(self._spark, self._file(version))
        stream = file_system.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write(self, document: dict) -> None:
        """Commit ``document`` as the next version."""
        file_system, temp_path = _get_fs_and_path(
            self._spark, f"{self._folder}/_draft-{uuid4().hex}"
        )
        _, target_path = _get_fs_and_path(self._spark, self._file(self.version() + 1))
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        if file_system.exists(target_path) or not file_system.rename(
            temp_path, target_path
        ):
            raise OSError(
                f"could not publish a new version in {self._folder}; is another job writing there?"
            )

    def _file(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
