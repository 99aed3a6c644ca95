"""A persisted table with keyed upserts and deletes, applied exactly once per micro-batch."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, desc_nulls_last, lit, pmod
from pyspark.sql.types import StructType

from flatlens.operators.joins import join_null_safe
from flatlens.operators.ranking import first_row_per_group
from flatlens.operators.staging import StagedTable
from flatlens.sources.versions import Version, VersionedOutput

# Hash bucket count. Small enough for Parquet to dictionary-encode slots and prune row groups.
SLOTS = 2**16
# Lookups with more keys than this prune almost no row groups.
MAX_LOOKUP_KEYS = 4096

_SNAPSHOT_SUFFIX = "-whole"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: micro-batches write deltas, and readers take the latest row per key.

    A full snapshot is written every ``compact_every`` micro-batches, which bounds the number of
    versions that readers merge. If ``is_searched`` is set, rows are clustered by a hash bucket of
    their keys (the ``slot`` column), so that ``find`` can skip most of the data.
    """

    versions: VersionedOutput
    schema: StructType
    keys: Sequence[str]
    compact_every: int = 16
    is_searched: bool = False

    def apply(self, changes: DataFrame, micro_batch_id: int) -> None:
        """Upsert rows, and delete those whose optional ``removed`` column is true.

        This is idempotent: a micro-batch that Spark retries after a failure writes the same rows.
        """
        if "removed" not in changes.columns:
            changes = changes.withColumn("removed", lit(False))
        increment_col = lit(micro_batch_id).cast("long").alias("increment")
        df = changes.select(*self.schema.names, "removed", increment_col)
        tag = f"increment-{micro_batch_id}"
        snapshot, deltas = self._live_versions()
        if len(snapshot + deltas) >= self.compact_every:
            df = self._merge(self._read(snapshot), self._read(deltas).unionByName(df))
            tag += _SNAPSHOT_SUFFIX
        if self.is_searched:
            with_slot = df.withColumn("slot", self._slot)
            df = with_slot.hint("rebalance", "slot").sortWithinPartitions("slot")
        with self.versions.publish(tag) as version:
            df.write.parquet(version.path)

    def read(self) -> DataFrame:
        """Return the table as of the last committed micro-batch."""
        return self._merge(*map(self._read, self._live_versions()))

    def find(self, lookup_keys: StagedTable) -> DataFrame:
        """Return the current rows matching ``lookup_keys``, without merging other keys.

        Small lookups read only the row groups that contain a matching or null slot.
        """
        df = self._read([*chain(*self._live_versions())], "slot int")
        if 0 < lookup_keys.count <= MAX_LOOKUP_KEYS:
            slots = lookup_keys.rows.agg(collect_set(self._slot)).first()[0]
            slot_filter = f"slot IN ({', '.join(map(str, slots))})"
            # Parquet can prune row groups on each predicate, but not on the two combined with OR.
            df = df.filter(slot_filter).union(df.filter("slot IS NULL"))
        matched = join_null_safe(
            df, lookup_keys.for_join.select(*self.keys), self.keys, "left_semi"
        )
        # Snapshot rows have null ``increment`` and ``removed`` values.
        latest = first_row_per_group(matched, self.keys, [desc_nulls_last("increment")])
        return latest.filter("removed IS NOT TRUE").select(self.schema.names)

    @property
    def _slot(self) -> Column:
        return pmod(F.hash(*self.keys), lit(SLOTS))

    def _live_versions(self) -> tuple[list[Version], list[Version]]:
        """Return the latest snapshot version, if any, and the delta versions written after it."""
        deltas = []
        for version in self.versions.newest_first():
            if version.tag.endswith(_SNAPSHOT_SUFFIX):
                return [version], deltas
            deltas.append(version)
        return [], deltas

    def _read(self, versions: list[Version], *extra_fields: str) -> DataFrame:
        ddl_fields = [
            self.schema.toDDL(),
            "removed boolean",
            "increment long",
            *extra_fields,
        ]
        reader = self.versions.folder.spark.read.schema(", ".join(ddl_fields))
        return reader.parquet(*(version.folder.path for version in versions))

    def _merge(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = join_null_safe(
            snapshot, changes.select(*self.keys), self.keys, "left_anti"
        )
        upserts = first_row_per_group(changes, self.keys, [desc("increment")]).filter(
            ~col("removed")
        )
        return unchanged.unionByName(upserts).select(self.schema.names)
