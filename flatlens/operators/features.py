"""Feature engineering: convert clean listings into the price model's numeric features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    log,
    percentile,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from flatlens.functions.numbers import deterministic_uniform
from flatlens.operators.cleaning import coerce_owner_flag, fill_neighborhood
from flatlens.operators.joins import join_lookup
from flatlens.operators.ranking import add_sorted_position
from flatlens.operators.staging import StagedTable, stage
from flatlens.schemas import FEATURES

LABEL_KINDS = ("city", "neighborhood")
IMPUTED_COLUMNS = ("rooms", "floor")
SEED = 17


def aggregate_listings(listings: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute ``count``, min/max ``areas`` and ``aggregates`` per location, room count and floor.

    Label codes, medians, the catalog and feature ranges can all be derived from this small table,
    so they share one scan.
    """
    return (
        fill_neighborhood(listings)
        .groupBy(*LABEL_KINDS, *IMPUTED_COLUMNS)
        .agg(
            count("*").alias("count"),
            array(F.min("area_m2"), F.max("area_m2")).alias("areas"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
    )


def impute_city_median(
    listings: DataFrame, listing_counts: DataFrame | None = None
) -> DataFrame:
    """Fill null room counts and floors with the city's median, flagging them in ``*_imputed``.

    Nulls remain if a city has no known values. Medians are computed from value counts, which have
    only a few rows per city regardless of the number of listings. Pass ``listing_counts`` to reuse
    precomputed counts.
    """
    counts = (
        listings.groupBy("city", *IMPUTED_COLUMNS).count()
        if listing_counts is None
        else listing_counts
    )
    medians = counts.groupBy("city").agg(
        *(
            percentile(name, 0.5, col("count")).alias(f"_{name}")
            for name in IMPUTED_COLUMNS
        )
    )
    imputed = {}
    for name in IMPUTED_COLUMNS:
        imputed[f"{name}_imputed"] = col(name).isNull() & col(f"_{name}").isNotNull()
        imputed[name] = coalesce(col(name).cast("double"), f"_{name}")
    with_medians = join_lookup(listings, medians, ["city"], _row_id(listings), "left")
    return with_medians.withColumns(imputed).drop(
        *(f"_{name}" for name in IMPUTED_COLUMNS)
    )


def locations(listings: DataFrame) -> DataFrame:
    """Count the listings for each distinct city and neighborhood."""
    return (
        fill_neighborhood(listings)
        .groupBy(*LABEL_KINDS)
        .agg(count("*").alias("listings"))
    )


def fit_label_codes(listings: DataFrame) -> DataFrame:
    """Assign zero-based codes to city names and to neighborhood names in code-point order.

    Neighborhood codes are shared across cities. Only the names are used, so the output of
    ``aggregate_listings`` is also a valid input.
    """
    names = (
        locations(listings)
        .unpivot([], list(LABEL_KINDS), "label_kind", "label_text")
        .distinct()
    )
    return add_sorted_position(names, "label_kind", "label_text", "code")


def encode_labels(df: DataFrame, labels: DataFrame | StagedTable) -> DataFrame:
    """Add ``city_enc`` and ``neighborhood_enc``, which are null for names missing from ``labels``.

    If the vocabularies are too large to broadcast together, each gets its own size check.
    """
    staged = labels if isinstance(labels, StagedTable) else stage(labels)
    for kind in LABEL_KINDS:
        codes = staged.for_join.filter(col("label_kind") == kind).select(
            col("label_text").alias(kind), col("code").alias(f"{kind}_enc")
        )
        if staged.is_small:
            df = df.join(codes, kind, "left")
        else:
            df = join_lookup(df, codes, [kind], _row_id(df), "left")
    return df


def assemble_features(
    listings: DataFrame,
    labels: DataFrame | StagedTable,
    listing_counts: DataFrame | None = None,
) -> DataFrame:
    """Add model features to clean listings, dropping rows without a city or neighborhood code."""
    imputed = impute_city_median(
        coerce_owner_flag(fill_neighborhood(listings)), listing_counts
    )
    return (
        encode_labels(imputed, labels)
        .dropna(subset=["city_enc", "neighborhood_enc"])
        .withColumn("is_private_owner", col("is_private_owner").cast("int"))
        .drop("rooms_imputed", "floor_imputed")
    )


def target_encode_locations(
    df: DataFrame, fold: Column, prior_rows: int = 10, out_of_fold: bool = True
) -> DataFrame:
    """Target-encode locations as 100 times their mean log unit price.

    Adds ``city_level`` and ``neighborhood_level``. ``fold`` assigns training rows to a few folds
    and is null for all other rows. Use ``out_of_fold`` for training to prevent target leakage, and
    all folds for prediction. Each neighborhood's mean is smoothed towards its city's mean, with a
    prior weight of ``prior_rows`` listings. Encodings are computed once per location and fold, then
    joined back to the rows.
    """
    target = when(col("fold").isNotNull(), 100 * log(col("price") / col("area_m2")))
    grouped = df.withColumn("fold", fold).groupBy(*LABEL_KINDS, "fold")
    stats = stage(grouped.agg(count("*").alias("n"), F.sum(target).alias("total"))).rows
    train_stats = stats.dropna(subset="fold")
    encoded = stats.drop("n", "total")
    for name, keys in {"in_city": ["city"], "in_neighborhood": LABEL_KINDS}.items():
        per_fold = train_stats.groupBy(*keys, "fold").agg(
            *(F.sum(x).alias(x) for x in ("n", "total"))
        )
        fold_stats = per_fold.groupBy(*keys).agg(
            collect_list(struct("fold", "n", "total")).alias(name)
        )
        encoded = join_lookup(
            encoded, fold_stats, keys, struct(*LABEL_KINDS, "fold"), "left"
        )

    excluded_fold = col("fold") if out_of_fold else lit(None)

    def sum_included_folds(stats_col: str, field: str) -> Column:
        included = F.filter(
            sort_array(stats_col), lambda x: ~x["fold"].eqNullSafe(excluded_fold)
        )
        return coalesce(
            aggregate(included[field], lit(0.0), lambda a, b: a + b), lit(0.0)
        )

    city_mean = try_divide(
        sum_included_folds("in_city", "total"), sum_included_folds("in_city", "n")
    )
    total, n = (
        sum_included_folds("in_neighborhood", field) for field in ("total", "n")
    )
    smoothed = (total + prior_rows * city_mean) / (n + prior_rows)
    # Use a struct as the join key so that null fields compare equal.
    join_key = struct(*LABEL_KINDS, "fold").alias("_place")
    encodings = encoded.select(
        join_key, city_mean.alias("city_level"), smoothed.alias("neighborhood_level")
    )
    keyed = df.withColumn("_place", struct(*LABEL_KINDS, fold.alias("fold")))
    return join_lookup(keyed, encodings, ["_place"], _row_id(df), "left").drop("_place")


def split_train_test(
    df: DataFrame, key: str = "ingest_seq", test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``is_test`` based on each row's key, independent of row order and partitioning."""
    return df.withColumn(
        "is_test", deterministic_uniform(col(key), seed, "hold-out") < test_fraction
    )


def location_catalog(listings: DataFrame) -> DataFrame:
    """Return each city's neighborhoods, indexed by ``list_pos`` in code-point order."""
    return add_sorted_position(
        locations(listings).drop("listings"), "city", "neighborhood", "list_pos"
    )


def nest_catalog(distinct_locations: DataFrame) -> DataFrame:
    """Group distinct locations into one row per city, the format stored in a model bundle."""
    return distinct_locations.groupBy("city").agg(
        sort_array(collect_list("neighborhood")).alias("neighborhoods")
    )


def flatten_catalog(catalog: DataFrame) -> DataFrame:
    """Explode a bundle's catalog into one row per city and neighborhood, with its ``list_pos``."""
    return catalog.select(
        "city", posexplode("neighborhoods").alias("list_pos", "neighborhood")
    )


def feature_ranges(listings: DataFrame) -> DataFrame:
    """Return one row with the feature order and the min and max of rooms, floor and area."""
    columns = {"rooms": "rooms", "floor": "floor", "area": "area_m2"}
    bounds = (
        agg_fn(column).alias(f"{name}_{suffix}")
        for name, column in columns.items()
        for suffix, agg_fn in (("min", F.min), ("max", F.max))
    )
    return listings.agg(lit(",".join(FEATURES)).alias("features"), *bounds)


def unseen_locations(
    listings: DataFrame, labels: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return locations found only in the listings or only in a model's catalog, with the reason."""
    status = (
        when(col("listings").isNull(), "no_listings")
        .when(col("city_enc").isNull(), "unknown_city")
        .when(col("neighborhood_enc").isNull(), "unknown_neighborhood")
        .otherwise("not_in_catalog")
    )
    unmatched = (
        locations(listings)
        .join(flatten_catalog(catalog), list(LABEL_KINDS), "full")
        .filter(col("listings").isNull() | col("list_pos").isNull())
    )
    return encode_labels(unmatched, labels).select(
        *LABEL_KINDS,
        status.alias("status"),
        coalesce("listings", lit(0)).alias("listings"),
    )


def _row_id(df: DataFrame) -> Column:
    """Build a row identifier for salting from the key columns, falling back to all columns."""
    keys = [name for name in ("ingest_seq", "request_id") if name in df.columns]
    return struct(*(keys or df.columns))
