"""Incrementally update the listing table from pages that may arrive out of order.

A late fetch can fill a gap, supersede a page's selected fetch or end a crawl early, so a stored
listing may have to be updated or deleted. Each page is decoded once. Its fetch and its flats are
appended to two logs whose files are sorted by crawl run. A micro-batch ranks only the affected
crawls. It looks up the crawl position of the existing rows for its URLs, and writes only the rows
that outrank them. Flats from later runs are read only to find a replacement for an existing row
whose page is no longer accepted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, posexplode_outer, size, when
from pyspark.sql.types import StructType

from flatlens.functions.items import is_flat
from flatlens.operators import extraction
from flatlens.operators.crawl import (
    CRAWL_KEYS,
    CRAWL_ORDER,
    accepted_page_prefix,
    select_fetch_per_page,
)
from flatlens.operators.joins import join_null_safe, broadcast_if_small
from flatlens.operators.merging import dedup_by_url, union_batches
from flatlens.operators.staging import StagedTable, run_concurrently, stage
from flatlens.schemas import RECORD, RECORD_COLUMNS
from flatlens.sources.output import Output
from flatlens.streaming.keyed_table import KeyedTable

_FETCH_COLUMNS = ["fetch_id", *CRAWL_KEYS, "page", "status", "n_flats"]
_ORIGIN_SCHEMA = "fetch_id long, batch_id long, target_ord long, page int, item_pos int"


class LiveListings:
    """Maintains the listing table, the accepted fetches and the logs they are derived from."""

    def __init__(self, output: Output):
        self._output = output
        schema = StructType([*StructType.fromDDL(_ORIGIN_SCHEMA), *RECORD])
        self._table = KeyedTable(
            output["live_listings"], schema, ["url"], is_searched=True
        )
        self._accepted = KeyedTable(
            output["accepted_fetches"], schema[:1], ["fetch_id"]
        )

    def read(self) -> DataFrame:
        return self._table.read().select("fetch_id", "item_pos", *RECORD_COLUMNS)

    def apply(self, decoded_fetches: DataFrame, micro_batch_id: int) -> None:
        """Ingest a micro-batch of decoded fetches. A retry only adds duplicate rows to the logs."""
        entries = stage(
            _build_log_entries(select_fetch_per_page(decoded_fetches)),
            first=F.min("batch_id"),
            last=F.max("batch_id"),
        )
        if not entries.count:
            return
        new_fetches = entries.rows.select(
            *_FETCH_COLUMNS, lit(micro_batch_id).alias("increment")
        ).distinct()
        new_flats = entries.rows.dropna(subset="item_pos").select(
            self._table.schema.names
        )
        fetches, flats, crawls = run_concurrently(
            decoded_fetches.sparkSession,
            lambda: self._logged("fetch_log", new_fetches),
            lambda: self._logged("flat_log", new_flats),
            lambda: broadcast_if_small(entries.rows.select(*CRAWL_KEYS).distinct()),
        )
        in_run_range = col("batch_id").between(
            entries.metrics["first"], entries.metrics["last"]
        )
        acceptance_changes = _stage_acceptance_changes(
            fetches.filter(in_run_range).join(crawls, list(CRAWL_KEYS), "left_semi"),
            micro_batch_id,
        )
        if not acceptance_changes.count:
            return
        self._accepted.apply(acceptance_changes.rows, micro_batch_id)

        changed_flats = flats.filter(in_run_range).join(
            acceptance_changes.for_join, "fetch_id"
        )
        incoming = stage(_get_first_sightings(changed_flats))
        matched = self._table.find(incoming).select("url", "fetch_id", *CRAWL_ORDER)
        existing = stage(
            matched.join(acceptance_changes.for_join, "fetch_id", "left").fillna(
                {"removed": False}
            ),
            first_withdrawn=F.min(when(col("removed"), col("batch_id"))),
        )
        candidates = [incoming.rows, existing.rows.withColumn("stays", ~col("removed"))]
        if (first_run := existing.metrics["first_withdrawn"]) is not None:
            removed_urls = existing.for_join.filter("removed").select("url")
            # An existing row was its URL's first occurrence, so no earlier run has a replacement.
            later_flats = flats.filter(col("batch_id") >= first_run)
            matching_flats = join_null_safe(
                later_flats, removed_urls, ["url"], "left_semi"
            )
            replacements = matching_flats.join(
                self._accepted.read(), "fetch_id", "left_semi"
            )
            candidates.append(replacements.withColumn("removed", lit(False)))
        deduplicated = _get_first_sightings(union_batches(*candidates))
        self._table.apply(deduplicated.filter("stays IS NOT TRUE"), micro_batch_id)

    def _logged(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a log and return the full log.

        Parquet statistics let readers skip other runs. Partitioning by run would create one file
        per run and task; existing data in that legacy layout is still read.
        """
        log_dir = self._output.folder / f"sorted_{name}"
        legacy_dir = self._output.folder / name
        df.sortWithinPartitions("batch_id").write.parquet(log_dir.path, "append")
        reader = df.sparkSession.read.schema(df.schema)
        return union_batches(
            *(reader.parquet(x.path) for x in (log_dir, legacy_dir) if x.exists())
        )


def _stage_acceptance_changes(fetches: DataFrame, micro_batch_id: int) -> StagedTable:
    """Stage the fetches that this micro-batch newly accepts or retracts (flagged ``removed``)."""
    prior_fetches = fetches.filter(col("increment") < micro_batch_id)
    accepted_now, accepted_before = (
        accepted_page_prefix(df).select("fetch_id", lit(removed).alias("removed"))
        for df, removed in [(fetches, False), (prior_fetches, True)]
    )
    flags = (
        accepted_now.union(accepted_before)
        .groupBy("fetch_id")
        .agg(collect_set("removed").alias("both"))
    )
    changed = flags.filter(size("both") == 1)
    return stage(changed.select("fetch_id", col("both")[0].alias("removed")))


def _get_first_sightings(flats: DataFrame) -> DataFrame:
    """Deduplicate by URL in crawl order, preferring accepted flats over ``removed`` ones."""
    return dedup_by_url(flats, ["removed", *CRAWL_ORDER])


def _build_log_entries(fetches: DataFrame) -> DataFrame:
    """Explode fetches into one row per flat.

    A fetch with no flats, which ends its crawl, yields one row with a null ``item_pos``.
    """
    items = posexplode_outer(when(col("n_flats") > 0, col("items")))
    exploded = fetches.select(
        *_FETCH_COLUMNS, "target_ord", "city", items.alias("item_pos", "item")
    )
    filtered = exploded.filter(col("item_pos").isNull() | is_flat(col("item")))
    return extraction.project_listings(filtered)
