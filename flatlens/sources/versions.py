"""Versioned outputs that can be replaced safely on any file system Spark can write to.

An output is a folder of numbered versions. A version is committed once its completion marker
exists, and readers use the latest committed version. An interrupted job therefore leaves the
previous version current, and a job can read the output it is replacing. Versions are never renamed
or deleted.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

COMPLETION_MARKER = "_COMPLETE"

_VERSION_NAME_PATTERN = re.compile(r"v(\d+)(?:-(.+))?")


@dataclass(frozen=True)
class Folder:
    """A Hadoop path wrapper with the file system operations that the DataFrame API lacks."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the scheme, as shown in Spark's file listings."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).isFile()

    def is_folder(self) -> bool:
        return self.exists() and not self.is_file()

    def modified_at(self) -> int:
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).getModificationTime()

    def names(self) -> list[str]:
        file_system, path = self._resolve()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        return [entry.getPath().getName() for entry in entries]

    def files(self) -> DataFrame:
        """Recursively list data files with their ``path``, ``length`` and ``modificationTime``."""
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        # Coalesce because Spark plans a task for every large file, even though none is opened.
        return files_df.drop("content").coalesce(
            self.spark.sparkContext.defaultParallelism
        )

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes, renew: bool = False) -> None:
        """Write a small file to this folder. If it exists, overwrite when ``renew``, else fail."""
        file_system, path = (self / name)._resolve()
        stream = file_system.create(path, renew)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        file_system, path = (self / name)._resolve()
        stream = file_system.open(path)
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Move this file or folder to ``target``, overwriting any existing file."""
        (file_system, source), (_, destination) = self._resolve(), target._resolve()
        if file_system.exists(destination):
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            file_context = hadoop.FileContext.getFileContext(
                file_system.getUri(), file_system.getConf()
            )
            file_context.rename(source, destination, options)
            return
        if not file_system.exists(destination.getParent()):
            file_system.mkdirs(destination.getParent())
        if not file_system.rename(source, destination):
            raise OSError(f"Could not move {self.path} to {target.path}")


@dataclass(frozen=True)
class Version:
    """A single attempt to write an output, whether committed or not."""

    number: int
    tag: str | None
    folder: Folder

    def is_complete(self) -> bool:
        return (self.folder / COMPLETION_MARKER).exists()


class VersionedOutput:
    """The versions of one output. Supports a single writer and any number of concurrent readers.

    A version can be tagged with the unit of work that produced it, such as a month or a
    micro-batch, so that a restarted job can tell what has already been committed.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def _attempts(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self.folder.names())
        )
        versions = [
            Version(int(match[1]), match[2], self.folder / match[0])
            for match in matches
        ]
        return sorted(versions, key=lambda version: version.number, reverse=True)

    def newest_first(self) -> Iterator[Version]:
        return filter(Version.is_complete, self._attempts())

    def has(self, tag: str) -> bool:
        return any(
            version.tag == tag and version.is_complete() for version in self._attempts()
        )

    def current_tag(self) -> str | None:
        return next((version.tag for version in self.newest_first()), None)

    def current(self) -> Folder:
        for version in self.newest_first():
            return version.folder
        raise FileNotFoundError(f"{self.folder.path} holds no complete version")

    @contextmanager
    def publish(self, tag: str | None = None) -> Iterator[Folder]:
        """Yield a new version folder to write to, and commit it if the block exits without error."""
        number = max((version.number for version in self._attempts()), default=0) + 1
        folder = self.folder / (f"v{number:06d}-{tag}" if tag else f"v{number:06d}")
        yield folder
        folder.write_text(COMPLETION_MARKER, "")


def resolve_current_version(folder: Folder) -> Folder:
    """Return the folder's current version, or the folder itself if it has none.

    This allows job outputs to be used as inputs.
    """
    return next(
        (version.folder for version in VersionedOutput(folder).newest_first()), folder
    )
