"""Exports at fixed paths, for consumers that are not version-aware.

Each release is fully staged next to the export. The first release is published with a directory
rename. Later releases replace the existing ``part-*`` files in parallel, each in a single step.
No path is ever deleted and files with other names are untouched: when a release has fewer part
files, the surplus ones are overwritten with zero-row files.

While files are being swapped, the export's ``_STATUS`` is "unfinished". Readers reject such an
export without modifying it. After an interruption, the next job to write it completes the swap.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, substr

from flatlens.operators.ranking import add_row_number
from flatlens.sources.file_moves import MOVE_SCHEMA, move_files
from flatlens.sources.versions import Folder, VersionedOutput

STATUS = "_STATUS"
UNFINISHED = "unfinished\n"
FINISHED = "finished\n"

_FILES = "files"
_MOVES = "moves"
_NO_ROWS = "no_rows"
_PUBLISHED = "_PUBLISHED"
# Directory renames are not atomic on object stores: they copy file by file and can fail midway.
_ATOMIC_RENAMES = ("file:", "hdfs:")


class IncompleteExportError(RuntimeError):
    """Raised when an export is partially replaced and may mix files from two releases."""


class Export:
    """A folder of data files, optionally partitioned, that is overwritten by each release."""

    def __init__(self, folder: Folder):
        self.folder = Folder(folder.spark, folder.path.rstrip("/"))
        parent, separator, name = self.folder.path.rpartition("/")
        self._parent = Folder(folder.spark, f"{parent}{separator}" or ".")
        self._releases = VersionedOutput(
            Folder(folder.spark, f"{parent}{separator}_{name}_releases")
        )

    def finished(self) -> Folder:
        """Return the folder to read, raising if the export is incomplete.

        The folder may also be a single partition of an export, or externally written data.
        """
        root = self._parent if "=" in self.folder.name else self.folder
        if (
            root.is_folder()
            and (root / STATUS).exists()
            and root.read_text(STATUS) != FINISHED
        ):
            raise IncompleteExportError(
                f"{root.path} is being replaced. If the job that writes it stopped, run it again."
            )
        return self.folder

    def current_tag(self) -> str | None:
        """Complete any pending swap and return the current release's tag. For the writer only."""
        self.complete()
        return self._releases.current_tag()

    def replace(
        self,
        write_fn: Callable[[str], None],
        suffix: str,
        empty_content: bytes,
        tag: str | None = None,
        keep_others: bool = False,
    ) -> None:
        """Call ``write_fn`` with a staging path and publish its output.

        ``empty_content`` is the content of a zero-row file. With ``keep_others``, partitions that
        are absent from the release are left unchanged, as in a dynamic partition overwrite.
        """
        self.complete()
        with self._releases.publish(tag) as release:
            write_fn((release / _FILES).path)
            if self.folder.exists() or not self.folder.qualified.startswith(
                _ATOMIC_RENAMES
            ):
                moves_df = _plan_moves(
                    release / _FILES, self.folder, suffix, keep_others
                )
                moves_df.write.parquet((release / _MOVES).path)
                (release / _FILES).write_bytes(_NO_ROWS, empty_content)
        self.complete()

    def complete(self) -> None:
        """Move any remaining files of the latest fully staged release into the export."""
        release = next(
            (version.folder for version in self._releases.newest_first()), None
        )
        if release is None or (release / _PUBLISHED).exists():
            return
        if (release / _MOVES).exists():
            moves_df = self.folder.spark.read.schema(MOVE_SCHEMA).parquet(
                (release / _MOVES).path
            )
            self.folder.write_bytes(STATUS, UNFINISHED.encode(), renew=True)
            move_files(moves_df, release / _FILES, self.folder, _NO_ROWS)
            self.folder.write_bytes(STATUS, FINISHED.encode(), renew=True)
        elif (release / _FILES).exists():
            (release / _FILES).move_to(self.folder)
        release.write_text(_PUBLISHED, "")


def _plan_moves(
    release: Folder, export: Folder, suffix: str, keep_others: bool
) -> DataFrame:
    """Pair new and existing part files by partition. Unmatched new files keep their names."""
    new_df = _list_part_files(release, suffix, "source")
    if not export.exists():
        return new_df.select("source", col("source").alias("target"))
    existing_df = _list_part_files(export, suffix, "target")
    if keep_others:
        existing_df = existing_df.join(
            new_df.filter(col("rank") == 1), "place", "left_semi"
        )
    paired_df = new_df.join(existing_df, ["place", "rank"], "full")
    return paired_df.select("source", coalesce("target", "source").alias("target"))


def _list_part_files(folder: Folder, suffix: str, name: str) -> DataFrame:
    """List each part file's relative path, partition (``place``, if any) and ``rank`` within it."""
    relative_path = substr("path", lit(len(folder.qualified) + 2))
    pattern = rf"\A((?:[^/]*=[^/]*/)?)part-[^/]*\.{suffix}\z"
    partition_dir = regexp_extract(relative_path, pattern, 1).alias("place")
    parts_df = (
        folder.files()
        .filter(relative_path.rlike(pattern))
        .select(partition_dir, relative_path.alias(name))
    )
    return add_row_number(parts_df, ["place"], [name])
