"""Atomically committed output folders on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession


def list_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the non-hidden names in a folder in descending order, or nothing if the folder does not exist."""
    fs, pattern = _get_filesystem_and_path(spark, f"{folder}/[^.]*")
    for status in reversed(fs.globStatus(pattern) or []):
        yield status.getPath().getName()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a hidden temporary file and renaming it."""
    folder, _, name = path.rpartition("/")
    (fs, target_path), (_, temp_path) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, f"{folder}/.{name}")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, target_path):
        raise OSError(f"Could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, source_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(source_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class CommittedWrite(NamedTuple):
    """A committed write. Names sort in write order; `kind` and `tag` are caller-defined labels."""

    name: str
    kind: str
    tag: str


@dataclass(frozen=True)
class WriteFolders:
    """Assigns each write a new folder, `<root>/write=<name>`, and commits it with a marker in `<root>/_finished`.

    Nothing is overwritten. An interrupted job leaves an uncommitted folder that readers ignore, and a DataFrame that
    was read earlier remains valid during later writes.
    """

    spark: SparkSession
    root: str

    def newest_first(self) -> Iterator[CommittedWrite]:
        """Iterate over the committed writes, newest first."""
        return (
            CommittedWrite(*marker.split("+"))
            for marker in list_names_descending(self.spark, f"{self.root}/_finished")
        )

    def folder(self, commit: CommittedWrite) -> str:
        """Return the path of a write's data folder."""
        return f"{self.root}/write={commit.name}"

    def note(self, commit: CommittedWrite) -> str:
        """Read the note stored in a write's commit marker."""
        return read_text(self.spark, self._marker(commit))

    @contextmanager
    def begin(
        self, kind: str, tag: str = "", note: str = ""
    ) -> Iterator[CommittedWrite]:
        """Begin a write and commit it if the block exits without an error. `note` is stored in the commit marker."""
        latest_commit = next(self.newest_first(), None)
        sequence_number = (
            int(latest_commit.name.partition("_")[0]) + 1 if latest_commit else 1
        )
        commit = CommittedWrite(
            f"{sequence_number:09d}_{uuid.uuid4().hex[:8]}", kind, tag
        )
        yield commit
        write_text(self.spark, self._marker(commit), note)

    def _marker(self, commit: CommittedWrite) -> str:
        return f"{self.root}/_finished/{'+'.join(commit)}"
