"""Deduplication, insert-only merges and upserts that produce one row per offer.

An offer is identified by its exact URL, and all rows with a null URL count as one offer. Merges use
a union and an aggregation rather than a join: partial aggregation first reduces each task's rows to
one per URL, so a promoted offer with millions of sightings does not cause skew.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DoubleType

from flatlens.functions.numbers import nan_to_null
from flatlens.operators.joins import join_lookup, join_null_safe, split_by_bloom_filter
from flatlens.operators.ranking import Order
from flatlens.operators.staging import StagedTable, checkpointed, stage
from flatlens.schemas import RECORD, RECORD_COLUMNS

EXISTING, NEW = "existing", "new"
ARRIVAL = ("ingest_seq",)
MERGE_COUNTERS = ("n_existing", "n_new")


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def deduplicate_deliveries(scraped: DataFrame) -> DataFrame:
    """Deduplicate by ``ingest_seq`` so that redelivered rows count only once."""
    return scraped.dropDuplicates(["ingest_seq"])


def _group_by_url(df: DataFrame, *extra_keys: str) -> GroupedData:
    """Group by URL with a leading hash key, since all URLs share Spark's 8-byte sort prefix."""
    return df.groupBy(F.hash("url").alias("_url_hash"), "url", *extra_keys)


def dedup_by_url(
    listings: DataFrame,
    order: Order = ARRIVAL,
    within: Sequence[str] = (),
    **totals: Column,
) -> DataFrame:
    """Keep the first row per URL by ``order``, adding ``totals`` aggregated over all its rows.

    If ``within`` is given, each combination of those columns is deduplicated separately.
    """
    keys = [*within, "url"]
    payload = struct(*(name for name in listings.columns if name not in keys))
    return (
        _group_by_url(listings, *within)
        .agg(
            min_by(payload, struct(*order)).alias("_first"),
            *(expr.alias(name) for name, expr in totals.items()),
        )
        .select(*keys, "_first.*", *totals)
        .select(*listings.columns, *totals)
    )


def deduplicate_by_url(scraped: DataFrame) -> DataFrame:
    """Keep the first row per URL, with counts of distinct ``sightings`` and total ``deliveries``.

    Duplicate deliveries are detected from their keys alone and weighted so that they sum to one
    sighting. This avoids the second shuffle of wide rows that a distinct count would require.
    """
    delivery_counts = scraped.groupBy("ingest_seq").agg(count("*").alias("_copies"))
    weighted = join_lookup(
        scraped, delivery_counts.filter("_copies > 1"), ARRIVAL, "url", "left"
    )
    sightings = F.round(F.sum(1 / coalesce("_copies", lit(1)))).cast("long")
    return dedup_by_url(weighted, sightings=sightings, deliveries=count("*")).drop(
        "_copies"
    )


def union_with_origin(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Union both tables, tagging rows with an ``origin`` value that sorts existing rows first."""
    return union_batches(
        existing.withColumn("origin", lit(EXISTING)), new.withColumn("origin", lit(NEW))
    )


class IngestSeqStats(NamedTuple):
    """Min and max ``ingest_seq`` per origin, and the count of duplicate or null values."""

    first_existing: int | None
    last_existing: int | None
    first_new: int | None
    last_new: int | None
    n_repeats: int

    @property
    def shift(self) -> int:
        """Offset that moves the new rows' ``ingest_seq`` past that of the existing rows."""
        if None in (self.last_existing, self.first_new):
            return 0
        return max(self.last_existing + 1 - self.first_new, 0)

    @property
    def need_sorting(self) -> bool:
        return bool(self.n_repeats) or max(self.last_new or 0, 0) + self.shift >= 2**63


def compute_ingest_seq_stats(merged: DataFrame) -> IngestSeqStats:
    """Compute the statistics for ``with_arrival_order`` and ``get_arrival_bounds`` in one pass."""
    seq = col("ingest_seq")
    is_new = col("origin") == NEW
    bounds = (
        agg_fn(when(cond, seq))
        for cond in (~is_new, is_new)
        for agg_fn in (F.min, F.max)
    )
    n_duplicates = zeroifnull(F.sum("count")) - count_if(
        is_new.isNotNull() & seq.isNotNull()
    )
    return IngestSeqStats(
        *merged.groupBy("origin", seq).count().agg(*bounds, n_duplicates).first()
    )


def with_arrival_order(
    merged: DataFrame, seq_stats: IngestSeqStats | None = None
) -> DataFrame:
    """Add ``arrival``, a numeric sort key that orders rows by ``origin``, then ``ingest_seq``.

    The new rows' sequence numbers are offset past the existing ones. Rows are only sorted and
    renumbered if that would overflow 64 bits, or if deliveries have reused a sequence number. Ties
    are broken by URL.
    """
    seq = col("ingest_seq")
    is_new = col("origin") == NEW
    seq_stats = seq_stats or compute_ingest_seq_stats(merged)
    if not seq_stats.need_sorting:
        return merged.withColumn(
            "arrival", seq + when(is_new, seq_stats.shift).otherwise(0)
        )
    ordered = merged.orderBy("origin", seq, *({"url"} & set(merged.columns)))
    return checkpointed(ordered.withColumn("arrival", monotonically_increasing_id()))


def get_arrival_bounds(df: DataFrame, seq_stats: IngestSeqStats) -> list[list | None]:
    """Return the ``origin``, ``ingest_seq`` and ``arrival`` of the first and last rows.

    ``df`` is the output of ``with_arrival_order``. It is only scanned if it had to be sorted;
    otherwise the bounds are derived from ``seq_stats``.
    """
    if seq_stats.need_sorting:
        sort_key = struct("origin", "ingest_seq", "arrival")
        return [
            bound and list(bound)
            for bound in df.agg(F.min(sort_key), F.max(sort_key)).first()
        ]
    bounds = [
        [origin, seq, seq + (seq_stats.shift if origin == NEW else 0)]
        for origin, seq in zip((EXISTING, EXISTING, NEW, NEW), seq_stats)
        if seq is not None
    ]
    return [min(bounds, default=None), max(bounds, default=None)]


def merge_insert_only(
    existing: DataFrame, new: DataFrame, order: Order = ARRIVAL, is_stored: bool = False
) -> DataFrame:
    """Merge both tables into one row per URL, keeping existing rows even if the price has changed.

    ``n_existing`` and ``n_new`` count the input rows for each URL. If ``is_stored`` is set, the
    input is cheap to reread, so a first pass finds duplicate URL hashes. Rows known to be unique
    then skip the shuffle.
    """
    combined = union_with_origin(existing, new)
    conditions = {
        name: col("origin") == x for name, x in zip(MERGE_COUNTERS, (EXISTING, NEW))
    }
    totals = {name: count_if(cond) for name, cond in conditions.items()}
    if not is_stored:
        return dedup_by_url(combined, ["origin", *order], **totals)
    hash_counts = combined.groupBy(xxhash64("url").alias("hash")).count()
    possible_duplicates, unique = split_by_bloom_filter(
        combined, "url", stage(hash_counts.filter(col("count") > 1).select("hash"))
    )
    unique = unique.withColumns(
        {name: cond.cast("long") for name, cond in conditions.items()}
    )
    return dedup_by_url(possible_duplicates, ["origin", *order], **totals).unionByName(
        unique
    )


def merge_totals() -> dict[str, Column]:
    """Return aggregates over ``merge_insert_only`` output that reconcile the input row counts."""
    existing, new = (coalesce(F.sum(name), lit(0)) for name in MERGE_COUNTERS)
    n_kept = count("*")
    return {
        "existing": existing,
        "new": new,
        "kept": n_kept,
        "removed": existing + new - n_kept,
    }


def find_new_offers(candidates: StagedTable, stored: DataFrame) -> DataFrame:
    """Return one row per candidate URL that is not in the stored table.

    A small candidate set is broadcast to filter the stored URLs, so the large table is scanned but
    not shuffled.
    """
    stored_urls = stored.select("url")
    if candidates.is_small:
        stored_urls = join_null_safe(
            stored_urls, candidates.for_join.select("url"), ["url"], "left_semi"
        )
    merged = dedup_by_url(union_with_origin(stored_urls, candidates.rows), ["origin"])
    return merged.filter(col("origin") == NEW).select(candidates.rows.columns)


def init_upsert_table(listings: DataFrame) -> DataFrame:
    """Build the initial ``upsert_latest`` table: each offer's first row, with no last sighting."""
    return dedup_by_url(listings).select(
        *RECORD_COLUMNS,
        lit("kept").alias("outcome"),
        lit(None).cast("timestamp").alias("last_seen"),
        lit(None).cast("long").alias("last_seq"),
    )


def upsert_latest(stored: DataFrame, scraped: DataFrame) -> DataFrame:
    """Upsert the latest sighting of each offer into the stored table.

    ``outcome`` is relative to the initial table. Each row records which sighting it came from, so
    the upsert is idempotent and sightings can be applied in any order.
    """
    sightings = scraped.select(
        *RECORD_COLUMNS,
        col("scraped_at").alias("last_seen"),
        col("ingest_seq").alias("last_seq"),
    )
    payload = struct(*(name for name in sightings.columns if name != "url"))
    outcome = (
        when(col("newest.last_seen").isNull(), "kept")
        .when(col("from_start"), "updated")
        .otherwise("inserted")
    )
    return (
        _group_by_url(union_batches(stored, sightings))
        .agg(
            max_by(payload, struct("last_seen", "last_seq")).alias("newest"),
            bool_or(col("outcome") != "inserted").alias("from_start"),
        )
        .select("url", "newest.*", outcome.alias("outcome"))
        .select(*stored.columns)
    )


def get_latest_sightings(scraped: DataFrame) -> DataFrame:
    """Return the latest row per non-null URL, by ``scraped_at`` and then by ``ingest_seq``."""
    latest_first = (bitwise_not(x) for x in (unix_micros("scraped_at"), "ingest_seq"))
    return dedup_by_url(scraped.filter(col("url").isNotNull()), list(latest_first))


def detect_offer_changes(sightings: DataFrame) -> DataFrame:
    """Compare each sighting with the record in its nullable ``stored`` struct.

    ``status`` is ``new``, ``unchanged`` or ``changed``. Three columns hold comma-separated field
    names: ``revised`` for changed values, ``filled`` for previously missing values and ``cleared``
    for newly missing values. NaN counts as missing, and strings are compared exactly.
    """
    is_existing = col("stored").isNotNull()

    def get_field(name: str, prefix: str = "") -> Column:
        is_double = isinstance(RECORD[name].dataType, DoubleType)
        return nan_to_null(col(prefix + name)) if is_double else col(prefix + name)

    def list_fields_where(predicate: Callable[[Column, Column], Column]) -> Column:
        conditions = {
            name: predicate(get_field(name, "stored."), get_field(name))
            for name in RECORD_COLUMNS
        }
        return concat_ws(
            ",", *(when(is_existing & cond, name) for name, cond in conditions.items())
        )

    changes = {
        "revised": list_fields_where(lambda old, new: old != new),
        "filled": list_fields_where(lambda old, new: old.isNull() & new.isNotNull()),
        "cleared": list_fields_where(lambda old, new: old.isNotNull() & new.isNull()),
    }
    status = (
        when(~is_existing, NEW)
        .when(concat(*changes) == "", "unchanged")
        .otherwise("changed")
    )
    last_seen = col("scraped_at").alias("last_seen")
    return sightings.withColumns(changes).select(
        "url", last_seen, status.alias("status"), *changes
    )


def ignored_price_changes(existing: DataFrame, scraped: DataFrame) -> DataFrame:
    """Return offers whose latest asking price differs from the one ``merge_insert_only`` keeps."""
    stored_price = col("stored.price")
    latest_price = col("newest.price")
    change = 100 * (latest_price.cast("double") - stored_price)
    sighting = when(col("origin") == NEW, struct("scraped_at", "ingest_seq", "price"))
    return (
        _group_by_url(
            union_with_origin(existing, scraped).filter(col("url").isNotNull())
        )
        .agg(
            F.min(struct("origin", "ingest_seq", "city", "price")).alias("stored"),
            F.max(sighting).alias("newest"),
        )
        .filter(stored_price != latest_price)
        .select(
            "url",
            "stored.city",
            stored_price.alias("stored_price"),
            latest_price.alias("latest_price"),
            col("newest.scraped_at").alias("last_seen"),
            try_divide(change, stored_price).alias("change_pct"),
        )
    )


def city_label_conflicts(existing: DataFrame, scraped: DataFrame) -> DataFrame:
    """Return offers listed under multiple cities, with the retained and the most frequent city."""
    min_seqs = (
        F.min(when(col("origin") == origin, col("ingest_seq"))).alias(origin)
        for origin in (EXISTING, NEW)
    )
    per_city = (
        union_with_origin(existing, deduplicate_deliveries(scraped))
        .filter(col("url").isNotNull())
        .groupBy("url", "city")
        .agg(count("*").alias("n"), *min_seqs)
    )
    return (
        _group_by_url(per_city)
        .agg(
            count("*").cast("int").alias("n_cities"),
            F.sum("n").alias("sightings"),
            min_by("city", struct(isnull(EXISTING), EXISTING, NEW)).alias("kept_city"),
            min_by("city", struct(-col("n"), "city")).alias("majority_city"),
            F.max("n").alias("majority_sightings"),
        )
        .filter(col("n_cities") > 1)
        .drop("_url_hash")
    )


def compute_offer_lifetimes(scraped: DataFrame) -> DataFrame:
    """Return the first and last scrape times and non-null prices for each offer with a URL."""
    order_cols = ("scraped_at", "ingest_seq")
    priced_sighting = when(col("price").isNotNull(), struct(*order_cols, "price"))
    seconds_listed = unix_seconds("last_seen") - unix_seconds("first.scraped_at")
    return (
        _group_by_url(scraped.filter(col("url").isNotNull()))
        .agg(
            F.min(struct(*order_cols, "city")).alias("first"),
            F.max("scraped_at").alias("last_seen"),
            F.min(priced_sighting)["price"].alias("first_price"),
            F.max(priced_sighting)["price"].alias("last_price"),
        )
        .select(
            "url",
            "first.city",
            col("first.scraped_at").alias("first_seen"),
            "last_seen",
            (seconds_listed / 86_400).alias("days_listed"),
            "first_price",
            "last_price",
        )
    )
