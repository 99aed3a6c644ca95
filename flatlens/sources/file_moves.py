"""Move the files of a large output in parallel, skipping moves that have already completed."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from posixpath import basename, dirname
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row

from flatlens.operators.staging import spread, stage
from flatlens.sources.versions import Folder

MOVE_SCHEMA = "source string, target string"
HADOOP_THREADS = 32

Batches = Iterator[pa.RecordBatch]


def move_files(
    moves: DataFrame, origin: Folder, destination: Folder, blank: str
) -> None:
    """Move each ``source`` in ``origin`` to ``target`` in ``destination``, overwriting if needed.

    A target with a null source gets a copy of the ``blank`` file in ``origin``. Moves run on the
    executors when Arrow can access the storage. Files accessible only through Spark's Hadoop file
    systems fall back to a thread pool on the driver, in batches of 1,000.
    """
    remaining = stage(
        spread(moves).mapInArrow(
            _make_arrow_move_task(origin, destination, blank), MOVE_SCHEMA
        )
    )
    if not remaining.count:
        return
    empty_content = origin.read_bytes(blank)

    def move_file(row: Row) -> None:
        if row.source is None:
            destination.write_bytes(row.target, empty_content, renew=True)
        elif (origin / row.source).exists():
            (origin / row.source).move_to(destination / row.target)

    with ThreadPoolExecutor(HADOOP_THREADS) as pool:
        for batch in batched(remaining.rows.toLocalIterator(), 1000):
            list(pool.map(move_file, batch))


def _make_arrow_move_task(
    origin: Folder, destination: Folder, blank: str
) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that attempts each move and yields the ones that failed."""
    uris = [quote(folder.qualified, safe="/:@") for folder in (origin, destination)]

    def with_checksum(path: str) -> list[str]:
        """Return the checksum and data paths. Hadoop verifies a hidden CRC file on local disks."""
        return [f"{dirname(path)}/.{basename(path)}.crc", path]

    def move_batches(batches: Batches) -> Batches:
        try:
            (file_system, source_dir), (_, target_dir) = map(FileSystem.from_uri, uris)
            is_reachable = file_system.get_file_info(f"{source_dir}/{blank}").is_file
        except (OSError, pa.ArrowException):
            is_reachable = False

        def try_move(source: str | None, target: str) -> bool:
            paths = with_checksum(f"{source_dir}/{source or blank}"), with_checksum(
                f"{target_dir}/{target}"
            )
            try:
                file_system.create_dir(dirname(f"{target_dir}/{target}"))
                for source_path, target_path in zip(*paths):
                    if file_system.get_file_info(source_path).is_file:
                        (file_system.move if source else file_system.copy_file)(
                            source_path, target_path
                        )
            except OSError:
                return False
            return True

        for batch in batches:
            results = [is_reachable and try_move(**row) for row in batch.to_pylist()]
            yield batch.filter([not succeeded for succeeded in results])

    return move_batches
