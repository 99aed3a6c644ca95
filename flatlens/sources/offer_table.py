"""A table with one row per offer, bucketed by URL so that merging a batch never shuffles it.

The table is a plain Parquet folder. During each operation it is registered in the Spark catalog as
an external table, which gives Spark the bucketing metadata. An incoming batch is deduplicated by
URL and repartitioned to match the buckets, so each task joins one bucket.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, struct
from pyspark.sql.types import StructType

from flatlens.operators.joins import isin_numbers
from flatlens.operators.staging import stage
from flatlens.sources.tables import get_table_state
from flatlens.sources.versions import Folder, VersionedOutput

BUCKET_BYTES = 128 * 2**20
# Rewrite the table when its buckets exceed this multiple of the target size, or this file count.
MAX_GROWTH, MAX_FILES_PER_BUCKET = 4, 32

# Matches the grouping keys in ``merging``, so its output is already partitioned by bucket.
_KEY = ["url_hash", "url"]
_BUCKETS = "_BUCKETS"
# Spark only prunes single-column buckets, so parse the bucket ID from the file name suffix.
_BUCKET_OF_FILE = (
    "try_cast(regexp_extract(_metadata.file_name, '_([0-9]+)[.][^_]*$') AS int)"
)


class OfferTable:
    """A versioned, bucketed table with the given ``schema``, which must include ``url``."""

    def __init__(self, versions: VersionedOutput, schema: StructType):
        self._versions = versions
        self._schema = schema.toNullable()
        self._spark = versions.folder.spark

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            self._versions.current().path
        )

    def start(self, offers: DataFrame, size_bytes: int, tag: str | None = None) -> None:
        """Write offers already merged by URL as a new version, bucketed for about ``size_bytes``."""
        n_buckets = self._buckets_for(size_bytes)
        if n_buckets % self._shuffle_partitions:
            offers = _bucket_by_url_hash(offers, n_buckets)
        self._publish(offers, n_buckets, tag)

    def with_stored(self, offers: DataFrame) -> DataFrame:
        """Add a ``stored`` struct with the matching table row, or null, to offers unique by URL.

        Only the offers are shuffled, and only the files in their buckets are read. Null URLs never
        match.
        """
        with self._opened() as (name, n_buckets):
            bucket_id = pmod(F.hash(F.hash("url"), "url"), lit(n_buckets))
            staged_offers = stage(offers, buckets=collect_set(bucket_id))
            bucket_filter = isin_numbers(
                _BUCKET_OF_FILE, staged_offers.metrics["buckets"]
            )
            stored_struct = struct(*self._schema.names).alias("stored")
            existing_df = (
                self._spark.table(name)
                .filter(bucket_filter)
                .select(*_KEY, stored_struct)
            )
        joined_df = _bucket_by_url_hash(staged_offers.rows, n_buckets).join(
            existing_df.hint("merge"), _KEY, "left"
        )
        return joined_df.select(*offers.columns, "stored")

    def add_unknown(self, offers: DataFrame) -> None:
        """Append offers that are not yet in the table. ``offers`` must be unique by URL.

        Only the URLs of existing rows are read. An interrupted call may insert all, some or none
        of the offers, but never a duplicate, so retrying safely completes it.
        """
        with self._opened() as (name, n_buckets):
            existing_df = self._spark.table(name).select(_KEY)
            # All null-URL rows count as one offer, but a bucketed join cannot match null keys.
            if not existing_df.filter(col("url").isNull()).isEmpty():
                offers = offers.filter(col("url").isNotNull())
            # Avoid an anti join: Spark would push it below the repartition and defeat the bucketing.
            known_keys_df = existing_df.withColumn("is_known", lit(True)).hint("merge")
            joined_df = _bucket_by_url_hash(offers, n_buckets).join(
                known_keys_df, _KEY, "left"
            )
            self._insert(joined_df.filter(col("is_known").isNull()), name)
        self._rewrite_if_outgrown(n_buckets)

    def revise(self, batch_df: DataFrame, merge: Callable[..., DataFrame]) -> None:
        """Upsert into a new version, replacing affected rows with ``merge(those rows, batch_df)``.

        All other rows are copied within their bucket.
        """
        with self._opened() as (name, n_buckets):
            existing_df = self._spark.table(name)
            with_url_df = existing_df.filter("url IS NOT NULL")
            null_url_df = existing_df.filter("url IS NULL")
            urls_df = _bucket_by_url_hash(
                batch_df.select("url").distinct(), n_buckets
            ).hint("merge")
            matched_df, unmatched_df = (
                with_url_df.join(urls_df, _KEY, how) for how in ("semi", "anti")
            )
            merged_df = merge(
                matched_df.unionByName(null_url_df).select(self._schema.names), batch_df
            )
            self._publish(
                unmatched_df.unionByName(_bucket_by_url_hash(merged_df, n_buckets)),
                n_buckets,
                None,
            )
        self._rewrite_if_outgrown(n_buckets)

    @property
    def _shuffle_partitions(self) -> int:
        return int(self._spark.conf.get("spark.sql.shuffle.partitions"))

    def _buckets_for(self, size_bytes: int) -> int:
        """Choose a bucket count for the given size, with at least one bucket per core.

        Using a multiple of the shuffle partition count avoids a shuffle.
        """
        min_buckets = max(
            ceil(size_bytes / BUCKET_BYTES), self._spark.sparkContext.defaultParallelism
        )
        step = min(min_buckets, self._shuffle_partitions)
        max_buckets = int(
            self._spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        return min(ceil(min_buckets / step) * step, max_buckets)

    def _rewrite_if_outgrown(self, n_buckets: int) -> None:
        state = get_table_state(self._spark, self._versions.current().path)
        target_buckets = self._buckets_for(state.size_bytes)
        is_oversized = state.size_bytes > MAX_GROWTH * BUCKET_BYTES * n_buckets
        needs_compaction = state.n_files > MAX_FILES_PER_BUCKET * n_buckets
        if (is_oversized and target_buckets > n_buckets) or needs_compaction:
            self._publish(
                _bucket_by_url_hash(self.read(), target_buckets),
                target_buckets,
                self._versions.current_tag(),
            )

    def _publish(self, offers: DataFrame, n_buckets: int, tag: str | None) -> None:
        with self._versions.publish(tag) as version:
            version.write_text(_BUCKETS, str(n_buckets))
            with self._opened(version) as (name, _):
                self._insert(offers, name)

    def _insert(self, offers: DataFrame, name: str) -> None:
        offers.select(*self._schema.names, F.hash("url")).write.insertInto(name)

    @contextmanager
    def _opened(self, version: Folder | None = None) -> Iterator[tuple[str, int]]:
        """Register a version as an external table and yield its name and bucket count.

        The catalog entry is dropped on exit; the data files remain.
        """
        version = version or self._versions.current()
        name = f"flatlens_offers_{uuid.uuid4().hex}"
        n_buckets = int(version.read_text(_BUCKETS))
        # Reusing an attempt ID would make Hadoop also commit leftover task output from a killed job.
        attempt_id = uuid.uuid4().int % 2**31
        self._spark.sql(
            f"""CREATE TABLE {name} ({self._schema.toDDL()}, url_hash int) USING parquet
            OPTIONS ('mapreduce.job.application.attempt.id' '{attempt_id}')
            CLUSTERED BY ({", ".join(_KEY)}) INTO {n_buckets} BUCKETS LOCATION :location""",
            {"location": version.qualified},
        )
        try:
            yield name, n_buckets
        finally:
            self._spark.sql(f"DROP TABLE {name}")


def _bucket_by_url_hash(offers: DataFrame, n_buckets: int) -> DataFrame:
    return offers.withColumn("url_hash", F.hash("url")).repartition(n_buckets, *_KEY)
