"""Versioned output folders and file utilities for any file system that Spark supports.

Output is replaced by adding a version rather than deleting files. A version is committed once it has Spark's
``_SUCCESS`` marker, so a job that fails mid-write leaves the previous version current, even on object stores.
"""

import posixpath
import re
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

_VERSION_FOLDER_PATTERN = re.compile(r"/version=(\d+)/load=([^/]+)(?:/_SUCCESS)?$")
_VERSION_BATCH_SIZE = 16

# Version folders created by this run, which are the only ones it may delete.
_made_in_this_run: set[str] = set()


class Version(NamedTuple):
    """A single write to a `VersionedFolder`, with the name of the load that produced it."""

    number: int
    load: str
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of ``version=<number>/load=<name>`` subfolders. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    def next_path(self, load: str = "run") -> str:
        """Return the path for the next version. Version numbers held by incomplete writes are not reused."""
        if not re.fullmatch(r"[\w.-]+", load, re.ASCII):
            raise ValueError(
                f"a load name holds only letters, digits, '_', '.' and '-', not {load!r}"
            )
        path = self.version(1 + max(self._numbers(), default=0), load).path
        _made_in_this_run.add(path)
        return path

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return self._find("/_SUCCESS")

    def newest_first(self) -> Iterator[Version]:
        """Yield the committed versions, newest first. Older folders are listed lazily."""
        numbers = sorted(self._numbers(), reverse=True)
        for start in range(0, len(numbers), _VERSION_BATCH_SIZE):
            batch_numbers = ",".join(
                map(str, numbers[start : start + _VERSION_BATCH_SIZE])
            )
            yield from reversed(self._find("/_SUCCESS", f"{{{batch_numbers}}}"))

    def current_path(self) -> str:
        """Return the path of the latest committed version."""
        current = next(self.newest_first(), None)
        if current is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return current.path

    def discard_except(self, in_use: Iterable[Version]) -> list[str]:
        """Delete this run's unused versions, committed or not. Return the paths of unused versions from other runs."""
        skipped_paths = []
        for version in sorted(set(self._find("")) - set(in_use)):
            if version.path in _made_in_this_run:
                fs, hadoop_path = _get_fs_and_path(self.spark, version.path)
                fs.delete(hadoop_path, True)
            else:
                skipped_paths.append(version.path)
        return skipped_paths

    def version(self, number: int, load: str) -> Version:
        """Return the `Version` for a number and load name, whether or not it has been written."""
        return Version(number, load, f"{self.path}/version={number}/load={load}")

    def _numbers(self) -> list[int]:
        return [
            int(path.rpartition("=")[2])
            for path in glob_paths(self.spark, f"{self.path}/version=*")
        ]

    def _find(self, suffix: str, version_glob: str = "*") -> list[Version]:
        paths = glob_paths(
            self.spark, f"{self.path}/version={version_glob}/load=*{suffix}"
        )
        return sorted(
            self.version(int(match[1]), match[2])
            for match in map(_VERSION_FOLDER_PATTERN.search, paths)
        )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of the files and folders that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [str(status.getPath()) for status in fs.globStatus(hadoop_path)]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at this exact path, without glob expansion."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_files_recursive(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, int, int]]:
    """Yield (relative path, size, mtime in ms) for every file under a folder, including empty and hidden files."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        name = status.getPath().getName()
        if status.isDirectory():
            yield from (
                (f"{name}/{path}", *stats)
                for path, *stats in list_files_recursive(spark, f"{folder}/{name}")
            )
        else:
            yield name, status.getLen(), status.getModificationTime()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file. The target must not already exist."""
    delete_source = overwrite = False
    copy_args = (
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        delete_source,
        overwrite,
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, spark._jsc.hadoopConfiguration()
    )


def name_part_file(spark: SparkSession, path: str) -> None:
    """Rename the single Spark part file in the same folder to ``path``, or create an empty file if there is none."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    part_files = glob_paths(spark, f"{posixpath.dirname(path)}/part-*")
    if not part_files:
        write_text(spark, path, "")
    elif len(part_files) > 1 or not fs.rename(
        _get_fs_and_path(spark, part_files[0])[1], hadoop_path
    ):
        raise OSError(f"{part_files} cannot become {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. The path must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a text file written by `write_text`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def check_no_path_overlap(
    spark: SparkSession, output: str, inputs: Iterable[str]
) -> None:
    """Raise if the output folder equals, is inside or contains an input path."""
    output_path = qualify_path(spark, output)
    for path in inputs:
        input_path = qualify_path(spark, path)
        if output_path.startswith(input_path) or input_path.startswith(output_path):
            raise ValueError(
                f"refusing to write to {output}, which overlaps the input {path}"
            )


def supports_non_ascii_paths(spark: SparkSession, path: str) -> bool:
    """Return whether non-ASCII names are supported under the path. On a local disk, the JVM needs a UTF-8 locale."""
    is_local = qualify_path(spark, path).startswith("file:")
    return not is_local or spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path of a folder on a local or mounted disk, or None for other file systems."""
    uri = qualify_path(spark, path)
    return (
        _get_fs_and_path(spark, uri)[1].toUri().getPath()
        if uri.startswith("file:")
        else None
    )


def mark_complete(spark: SparkSession, version: str) -> None:
    """Commit a version by writing a ``_SUCCESS`` marker, as Spark's own writers do."""
    write_text(spark, f"{version}/_SUCCESS", "")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a folder's fully qualified path, including the scheme and a trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return str(fs.makeQualified(hadoop_path)).rstrip("/") + "/"


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
