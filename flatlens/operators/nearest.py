"""An exact nearest-neighbour join that avoids a per-city cross join of probes and listings.

A narrow projection of the listings is sorted once and split into tiles of bounded size, so a large
city or many identical flats only produce more tiles. Each probe first searches its most promising
tile, which gives an upper bound on the distance. That resolves most probes; the rest search the few
tiles whose bounding boxes could still hold a better match. The same steps run at every data size.

An index can be persisted, partitioned by city and *shelf* (a range partition of the sorted
listings). Searching it requires no sort. It reads the bounding boxes of the requested cities, and
prunes tiles and listings to the shelves that the probes are routed to.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatlens.operators import block_search, tiles
from flatlens.operators.joins import (
    SALT,
    isin_numbers,
    salted_join,
    split_by_bloom_filter,
    salt_skewed_keys,
)
from flatlens.operators.ranking import first_k_per_group
from flatlens.operators.staging import checkpointed, run_concurrently, spread, stage
from flatlens.operators.tiles import EXTENTS, SearchConfig

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(block_search)
cloudpickle.register_pickle_by_value(tiles)

# A city or tile with more probes than this is salted across several tasks.
PROBES_PER_TASK = 100_000
# Cities are partitioned by a hash of their name, which is a valid path on any file system.
CITY_KEYS = 2**16
# The listing columns that a search returns directly. With the city, they form the lookup key.
ADDRESS = ["shelf", "arrival"]

_ORDER = ["city", *EXTENTS, "arrival"]
_FOLDERS = ["city_key", "shelf"]


@dataclass(frozen=True)
class TileIndex:
    """A table with one row per tile, and the listings that the tiles reference by ``arrival``."""

    tiles: DataFrame
    listings: DataFrame
    is_stored: bool = False

    def only(self, folder: str, values: Sequence[int]) -> "TileIndex":
        """Prune a stored index to the given values of the partition column ``folder``."""
        if not self.is_stored:
            return self
        in_scope = isin_numbers(folder, values)
        return replace(
            self,
            tiles=self.tiles.where(in_scope),
            listings=self.listings.where(in_scope),
        )

    def union(self, other: "TileIndex") -> "TileIndex":
        """Combine two indexes. Their listings must not share an ``arrival`` value."""
        listings = self.listings.unionByName(other.listings)
        return replace(
            self, tiles=self.tiles.unionByName(other.tiles), listings=listings
        )


def build_tile_index(listings: DataFrame) -> TileIndex:
    """Build a temporary index, shuffling only the index columns. ``ingest_seq`` must be unique."""
    with_arrival = listings.withColumn("arrival", col("ingest_seq"))
    projected = _select_index_columns(with_arrival.withColumn("shelf", lit(0)))
    sorted_df = projected.repartitionByRange(*_ORDER).sortWithinPartitions(_ORDER)
    return TileIndex(
        checkpointed(sorted_df.mapInArrow(tiles.cut_tiles, tiles.TILE)), with_arrival
    )


def filter_to_requested_cities(listings: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep the listings whose city key appears in ``requests``; the rest need not be indexed."""
    city_keys = requests.agg(collect_set(_city_key())).first()[0]
    with_city_key = listings.withColumn("city_key", _city_key())
    return with_city_key.where(isin_numbers("city_key", city_keys)).drop("city_key")


def write_index(listings: DataFrame, path: str) -> None:
    """Write an index to ``path``. ``arrival`` must be unique; ties go to the lower value."""
    partition_cols = {"city_key": _city_key(), "shelf": spark_partition_id()}
    partitioned = listings.repartitionByRange(*_ORDER).withColumns(partition_cols)
    sorted_df = partitioned.sortWithinPartitions(*_FOLDERS, *_ORDER)
    sorted_df.write.partitionBy(_FOLDERS).parquet(f"{path}/listings")
    stored = listings.sparkSession.read.schema(partitioned.schema).parquet(
        f"{path}/listings"
    )
    tile_df = _select_index_columns(stored).mapInArrow(tiles.cut_tiles, tiles.TILE)
    tile_df.withColumn("city_key", _city_key()).write.partitionBy(_FOLDERS).parquet(
        f"{path}/tiles"
    )


def read_index(spark: SparkSession, path: str, schema: StructType) -> TileIndex:
    """Read an index written by ``write_index``, whose listings have ``schema`` plus ``arrival``."""
    listing_ddl = f"{schema.toDDL()}, arrival long, city_key int, shelf int"
    return TileIndex(
        spark.read.schema(f"{tiles.TILE}, city_key int").parquet(f"{path}/tiles"),
        spark.read.schema(listing_ddl).parquet(f"{path}/listings"),
        is_stored=True,
    )


def find_nearest_listings(
    probes: DataFrame,
    listings: DataFrame | TileIndex,
    config: SearchConfig,
    columns: Sequence[str],
) -> DataFrame:
    """Join each probe to its ``config.k`` nearest listings in the same city, adding a ``rank``.

    Probes should be distinct. The listing ``columns`` must not exist in ``probes`` and are fetched
    only for the top-k matches. If ``columns`` is exactly ``ADDRESS``, the listing lookup is
    skipped, so several searches can share one ``fetch_listings`` call.
    """
    with_id = probes.withColumn("probe_id", monotonically_increasing_id())
    staged_probes, index = run_concurrently(
        probes.sparkSession,
        lambda: stage(with_id, cities=collect_set(_city_key())),
        lambda: (
            listings if isinstance(listings, TileIndex) else build_tile_index(listings)
        ),
    )
    index = index.only("city_key", staged_probes.metrics["cities"])
    candidate_df = candidates(staged_probes.rows, staged_probes.count, index, config)
    nearest = first_k_per_group(
        candidate_df, ["probe_id"], ["distance", "arrival"], config.k
    ).drop("distance")
    matches = nearest.join(staged_probes.for_join, "probe_id")
    if list(columns) != ADDRESS:
        matches = fetch_listings(matches, index, columns)
    return matches.select(*probes.columns, "rank", *columns)


def fetch_listings(
    matches: DataFrame, index: TileIndex, columns: Sequence[str]
) -> DataFrame:
    """Add the listing ``columns`` to each row, looked up by city and ``ADDRESS`` in one scan.

    Rows with a null address get nulls in those columns.
    """
    is_unmatched = col("arrival").isNull()
    partition_metrics = {
        "cities": collect_set(_city_key()),
        "shelves": collect_set("shelf"),
    }
    staged = stage(matches, **partition_metrics, blanks=count_if(is_unmatched))
    index = index.only("city_key", staged.metrics["cities"])
    details = index.only("shelf", staged.metrics["shelves"]).listings.select(
        "arrival", *columns
    )
    if staged.is_small:
        joined = details.join(staged.for_join, "arrival")
    else:
        details, _ = split_by_bloom_filter(
            details, "arrival", stage(staged.rows.select(xxhash64("arrival")))
        )
        joined = salted_join(
            staged.rows, details, ["arrival"], struct(*matches.columns)
        )
    if staged.metrics["blanks"]:
        joined = joined.unionByName(
            staged.rows.where(is_unmatched), allowMissingColumns=True
        )
    return joined.select(*matches.columns, *columns)


def candidates(
    probes: DataFrame, n_probes: int, index: TileIndex, config: SearchConfig
) -> DataFrame:
    """Return a small superset of the nearest listings per ``probe_id``, with their ``distance``."""
    size = col("n_linked" if config.linked_only else "n")
    boxes = index.tiles.where(size > 0).select(
        "city", "shelf", "tile", size.alias("n"), "lo", "hi"
    )

    def apply_cogrouped(
        probe_df: DataFrame, tile_df: DataFrame, key: str, func: Callable, schema: str
    ) -> DataFrame:
        sides = [
            side.toDF(*side.columns).withColumn(SALT, lit(0))
            for side in (probe_df, tile_df)
        ]
        if n_probes > PROBES_PER_TASK:
            sides = salt_skewed_keys(*sides, [key], "probe_id", PROBES_PER_TASK)
        empty = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
        salt_col = SALT

        def process_group(probe_table: pa.Table, tile_table: pa.Table) -> pa.Table:
            if not len(probe_table) or not len(tile_table):
                return empty
            return func(config, probe_table.drop_columns(salt_col), tile_table).cast(
                empty.schema
            )

        left, right = (spread(side, key, SALT).groupBy(key, SALT) for side in sides)
        return left.cogroup(right).applyInArrow(process_group, schema)

    def route_and_search(probe_df: DataFrame, route: Callable) -> DataFrame:
        routed = apply_cogrouped(probe_df, boxes, "city", route, tiles.PROBE)
        tile_df = index.tiles
        if index.is_stored:
            staged = stage(routed, shelves=collect_set("shelf"))
            routed = staged.rows
            tile_df = index.only("shelf", staged.metrics["shelves"]).tiles
            if staged.is_small:
                tile_df = tile_df.join(staged.for_join, "tile", "left_semi")
        members = tile_df.select("tile", "members")
        return apply_cogrouped(
            routed, members, "tile", tiles.search_tile, tiles.ANSWERED_PROBE
        )

    no_bound = struct(
        lit(float("inf")).alias("distance"), lit(-(2**63)).alias("arrival")
    )

    def with_bound(df: DataFrame, bound: Column) -> DataFrame:
        bounded = df.withColumn("bound", bound)
        return bounded.select("city", "probe_id", "wanted", "bound.*", "tile")

    query_vector = array(*(col(name).cast("double") for name in config.wanted))
    initial = probes.withColumns({"wanted": query_vector, "tile": lit(0).cast("long")})
    first_pass = checkpointed(
        route_and_search(with_bound(initial, no_bound), tiles.to_likeliest_tile)
    )
    kth_nearest = coalesce(get("found", config.k - 1), no_bound)
    second_pass = route_and_search(
        with_bound(first_pass, kth_nearest), tiles.to_remaining_tiles
    )
    return first_pass.union(second_pass).select("probe_id", "shelf", inline("found"))


def _city_key() -> Column:
    return pmod(F.hash("city"), lit(CITY_KEYS))


def _select_index_columns(listings: DataFrame) -> DataFrame:
    has_url = col("url").isNotNull() if "url" in listings.columns else lit(False)
    with_city = listings.where(col("city").isNotNull())
    return with_city.select(*_ORDER, "shelf", has_url.alias("linked"))
