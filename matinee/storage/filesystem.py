"""File system utilities not covered by the DataFrame API, for any Hadoop-compatible file system."""

import re
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches any file or directory."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains the ``_SUCCESS`` marker of a completed Spark write."""
    filesystem, marker_path = _get_filesystem_and_path(spark, f"{directory}/_SUCCESS")
    return filesystem.exists(marker_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def read_first_bytes(spark: SparkSession, uri: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` from the start of an ``inputFiles`` URI, decompressing based on the file extension."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, unquote(uri))
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    raw_stream = filesystem.open(hadoop_path)
    codec = codec_factory.getCodec(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(stream.readNBytes(num_bytes))


class OwnedFolder:
    """A directory created by this process. The library only ever deletes directories it owns.

    If ``private`` is set, the directory gets owner-only permissions.
    """

    def __init__(self, spark: SparkSession, path: str, private: bool = False):
        self.path = path
        self._filesystem, self._location = _get_filesystem_and_path(spark, path)
        if self._filesystem.exists(self._location):
            raise FileExistsError(path)
        self._filesystem.mkdirs(self._location)
        if private:
            owner_only = spark._jvm.org.apache.hadoop.fs.permission.FsPermission("700")
            self._filesystem.setPermission(self._location, owner_only)

    def remove_at_exit(self) -> None:
        """Register the directory for deletion when the application exits."""
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._filesystem.cancelDeleteOnExit(self._location)
        self._filesystem.delete(self._location, True)
