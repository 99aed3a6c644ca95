"""Extract listing rows from stored search pages.

Pages are decoded in the task that reads them, so HTML is never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    inline,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from flatlens.functions import items, markup
from flatlens.session import PAGE_DECODING_SETTINGS, require_settings

# Location of the search results in a page: the script element's id and the JSON path within it.
PAYLOAD_ELEMENT_ID = "__NEXT_DATA__"
ITEMS_PATH = "props.pageProps.data.searchAds.items"


def extract_page_payload(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the page's ``items``, ``n_items``, ``n_flats`` and ``status``.

    The status is the first of ``failed``, ``no_payload``, ``bad_json``, ``no_path`` and
    ``no_flats`` that applies, otherwise ``ok``. Malformed pages never raise an error.
    The session must be configured with ``session.PAGE_DECODING_SETTINGS``.
    """
    require_settings(pages.sparkSession, PAGE_DECODING_SETTINGS, "Decoding pages")
    payload = col("_payload")
    document = col("_document")
    page_items = col("items")
    status = (
        when(payload.isNull(), "failed")
        .when(payload == "", "no_payload")
        .when(~markup.is_valid_document(document), "bad_json")
        .when(page_items.isNull(), "no_path")
        .when(col("n_flats") == 0, "no_flats")
        .otherwise("ok")
    )
    return (
        pages.withColumn(
            "_payload", markup.extract_script_text(col("html"), PAYLOAD_ELEMENT_ID)
        )
        .withColumn("_document", markup.parse_document(payload))
        .withColumn(
            "items",
            markup.document_field(document, ITEMS_PATH, f"array<{items.ITEM_TYPE}>"),
        )
        .withColumns(
            {
                "n_items": _size(page_items),
                "n_flats": _size(F.filter(page_items, items.is_flat)),
            }
        )
        .withColumn("status", status)
        .drop("html", "_payload", "_document")
    )


def deduplicate_fetches(fetches: DataFrame) -> DataFrame:
    """Deduplicate by ``fetch_id``, since a fetch may be delivered more than once."""
    return fetches.dropDuplicates(["fetch_id"])


def explode_listing_items(fetches: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per ``item`` with its ``item_pos``. Non-objects are null."""
    # For a plain explode Spark adds an "is not empty" filter that would decode each page again.
    return (
        fetches.select("*", posexplode_outer("items").alias("item_pos", "item"))
        .filter(col("item_pos").isNotNull())
        .drop("items")
    )


def filter_flats(exploded: DataFrame) -> DataFrame:
    """Keep only individual flats, dropping houses, investment bundles and other item types."""
    return exploded.filter(items.is_flat(col("item")))


def project_listings(
    flats: DataFrame, url_prefix: str = items.OFFER_URL_PREFIX
) -> DataFrame:
    """Replace ``item`` with the typed columns of the listing record."""
    return flats.withColumns(items.listing_fields(col("item"), url_prefix)).drop("item")


def extract_listings(
    fetches: DataFrame, url_prefix: str = items.OFFER_URL_PREFIX
) -> DataFrame:
    """Extract one typed row per flat from the decoded pages, keeping the page-level columns."""
    return project_listings(filter_flats(explode_listing_items(fetches)), url_prefix)


def describe_items(fetches: DataFrame) -> DataFrame:
    """Return each search result in the decoded pages and whether it passes the flat filter."""
    item = col("item")

    def prune_fields(raw_item: Column) -> Column:
        return when(
            raw_item.isNotNull(),
            struct(*(raw_item[f].alias(f) for f in ("estate", "slug"))),
        )

    pruned = fetches.select("fetch_id", transform("items", prune_fields).alias("items"))
    return explode_listing_items(deduplicate_fetches(pruned)).select(
        "fetch_id",
        "item_pos",
        item.isNotNull().alias("is_object"),
        items.json_string(item["estate"]).alias("estate"),
        items.json_string(item["slug"]).alias("offer_slug"),
        items.is_flat(item).alias("is_flat"),
    )


def count_extraction_outcomes(fetches: DataFrame) -> DataFrame:
    """Count flats with a missing, unparseable or parsed value per crawler run and numeric field.

    Each page is reduced to its counts before the shuffle.
    """

    def count_field_outcomes(field_name: str) -> Column:
        get_field, parse = items.NUMERIC_FIELDS[field_name]
        present = F.filter(
            "flats", lambda item: get_field(item).try_cast("string").isNotNull()
        )
        parseable = F.filter("flats", lambda item: parse(get_field(item)).isNotNull())
        return struct(
            lit(field_name).alias("field_name"),
            _size(col("flats")).alias("flats"),
            _size(present).alias("present"),
            _size(parseable).alias("readable"),
        )

    counts_per_page = fetches.withColumn(
        "flats", F.filter("items", items.is_flat)
    ).select(
        "fetch_id",
        "batch_id",
        F.array(*map(count_field_outcomes, items.NUMERIC_FIELDS)).alias("tallies"),
    )
    return (
        deduplicate_fetches(counts_per_page)
        .select("batch_id", inline("tallies"))
        .filter(col("flats") > 0)
        .groupBy("batch_id", "field_name")
        .agg(
            F.sum(col("flats") - col("present")).alias("n_absent"),
            F.sum(col("present") - col("readable")).alias("n_unreadable"),
            F.sum("readable").alias("n_read"),
        )
    )


def _size(array: Column) -> Column:
    return coalesce(array_size(array), lit(0))
