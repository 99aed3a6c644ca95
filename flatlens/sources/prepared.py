"""A persisted index of cleaned listings for nearest-neighbor search.

Each version is tagged with a fingerprint of the listing table's files and the cleaning rules, so it
is built once per table state, reused across sessions, and never served for a different state.

If the only change is appended files with later rows, as in an incremental load, the new version is
a delta *layer* containing just those rows, and is searched together with its base versions. The
search is exact even when tiles overlap, so results match those of a full rebuild.
"""

import json
from functools import reduce
from typing import NamedTuple
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_micros

from flatlens.operators import cleaning, merging, nearest
from flatlens.operators.nearest import TileIndex
from flatlens.schemas import MERGED_LISTING
from flatlens.sources.output import Output
from flatlens.sources.tables import TableState, get_table_state
from flatlens.sources.versions import Folder

PREPARED = "prepared_listings"
# Each layer adds tiles to search, so the index is fully rebuilt after this many layers.
MAX_LAYERS = 8

_CONTENTS = "_CONTENTS"
# Included in the tag so that indexes stored in a different tile format are rebuilt.
_TILE_FORMAT_VERSION = 2


class StaleListingsError(RuntimeError):
    """Raised when no prepared index matches the current state of the listing table."""


class _Layer(NamedTuple):
    """Cleaned rows, with ``[origin, ingest_seq, arrival]`` for the first and last row."""

    rows: DataFrame
    first: list | None
    last: list | None
    below: tuple[str, ...] = ()


class PreparedListings:
    """The prepared listings in an output folder. ``source_path`` points to a listing table.

    Incrementally loaded tables have an ``origin`` for each row; otherwise it defaults to existing.
    """

    def __init__(self, output: Output):
        self._spark = output.spark
        self._versions = output[PREPARED]

    def load(self, source_path: str) -> TileIndex:
        """Load the index for the table's current state without writing anything."""
        index = self._find(
            _build_version_tag(get_table_state(self._spark, source_path))
        )
        if index is None:
            raise StaleListingsError(
                f"{self._versions.folder.path} was not prepared from {source_path} as it is now."
                " Run prepare_listings."
            )
        return index

    def renewed(self, source_path: str) -> TileIndex:
        """Return the index for the table's current state, building it first if it is missing."""
        state = get_table_state(self._spark, source_path)
        if not self._versions.has(_build_version_tag(state)):
            layer = self._added(source_path, state) or self._read(
                source_path, -(2**63), state.newest
            )
            manifest = {
                "below": layer.below,
                "last": layer.last,
                "newest": state.newest,
            }
            with self._versions.publish(_build_version_tag(state)) as version:
                nearest.write_index(layer.rows, version.path)
                version.write_text(_CONTENTS, json.dumps(manifest))
        return self._find(_build_version_tag(state))

    def _added(self, source_path: str, state: TableState) -> _Layer | None:
        """Return the delta layer since the current version, or None if a full rebuild is needed."""
        current = next(self._versions.newest_first(), None)
        manifest = _read_manifest(current.folder) if current else {}
        if not manifest.get("last") or len(manifest["below"]) + 1 >= MAX_LAYERS:
            return None
        if (
            _build_version_tag(
                get_table_state(self._spark, source_path, until=manifest["newest"])
            )
            != current.tag
        ):
            return None
        delta_df, first, last, _ = self._read(
            source_path, manifest["newest"] + 1, state.newest
        )
        base_versions = (*manifest["below"], current.folder.name)
        if first is None:
            return _Layer(delta_df, None, manifest["last"], base_versions)
        offset = max(manifest["last"][2] + 1 - first[2], 0)
        # Ties are broken by arrival order, so a layer's rows must sort after all existing rows.
        if first[:2] <= manifest["last"][:2] or max(last[2], 0) + offset >= 2**63:
            return None
        first, last = (
            [origin, seq, arrival + offset] for origin, seq, arrival in (first, last)
        )
        return _Layer(
            delta_df.withColumn("arrival", col("arrival") + offset),
            first,
            last,
            base_versions,
        )

    def _read(self, source_path: str, since: int, until: int) -> _Layer:
        """Read and clean rows from files modified in the given range. Other files are not opened."""
        modified_in_range = unix_micros("_metadata.file_modification_time").between(
            since, until
        )
        df = (
            self._spark.read.schema(MERGED_LISTING)
            .parquet(source_path)
            .filter(modified_in_range)
        )
        df = df.withColumn("origin", coalesce("origin", lit(merging.EXISTING)))
        clean_df = cleaning.clean_for_serving(df)
        seq_stats = merging.compute_ingest_seq_stats(clean_df)
        with_arrival_df = merging.with_arrival_order(clean_df, seq_stats)
        return _Layer(
            with_arrival_df, *merging.get_arrival_bounds(with_arrival_df, seq_stats)
        )

    def _find(self, tag: str) -> TileIndex | None:
        for version in self._versions.newest_first():
            if version.tag == tag:
                names = [
                    *_read_manifest(version.folder).get("below", []),
                    version.folder.name,
                ]
                paths = ((self._versions.folder / name).path for name in names)
                layers = (
                    nearest.read_index(self._spark, path, MERGED_LISTING)
                    for path in paths
                )
                return reduce(TileIndex.union, layers)
        return None


def _build_version_tag(state: TableState) -> str:
    return (
        f"{state.tag}-{crc32(repr(cleaning.RULES).encode()):X}-{_TILE_FORMAT_VERSION}"
    )


def _read_manifest(version: Folder) -> dict:
    """Read the base versions (``below``), ``last`` row and ``newest`` file time of a version."""
    return (
        json.loads(version.read_text(_CONTENTS))
        if (version / _CONTENTS).exists()
        else {}
    )
