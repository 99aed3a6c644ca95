"""Extract listing fields from a loosely typed search result.

Parsers never raise on bad data: missing, malformed or wrongly typed fields return null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    lit,
    nullif,
    nullifzero,
    schema_of_variant,
    translate,
    when,
)

from flatlens.functions.numbers import parse_decimal

# Search result schema. Leaf fields are variants where parsing depends on the JSON type.
ITEM_TYPE = """struct<
    estate: variant,
    slug: variant,
    totalPrice: struct<value: variant>,
    pricePerSquareMeter: struct<value: variant>,
    areaInSquareMeters: variant,
    roomsNumber: string,
    floorNumber: string,
    isPrivateOwner: variant,
    location: struct<reverseGeocoding: struct<
        locations: array<struct<locationLevel: string, name: variant>>>>
>"""

# The portal's enum values for room counts 1-6 and floors 0-10.
ROOM_TOKENS = ("ONE", "TWO", "THREE", "FOUR", "FIVE", "SIX_OR_MORE")
FLOOR_TOKENS = (
    "GROUND",
    "FIRST",
    "SECOND",
    "THIRD",
    "FOURTH",
    "FIFTH",
    "SIXTH",
    "SEVENTH",
    "EIGHTH",
    "NINTH",
    "TENTH_OR_ABOVE",
)

OFFER_URL_PREFIX = "https://listings.example/offer/"


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_boolean(value: Column) -> Column:
    """Return a JSON boolean's value, or null for other types, including the string ``"true"``."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def lenient_int(value: Column) -> Column:
    """Truncate a number or parse an integer string. ``"12.0"`` and ``"450 000"`` return null."""
    return when(schema_of_variant(value) != "BOOLEAN", value.try_cast("long"))


def lenient_float(value: Column) -> Column:
    """Convert a number or string to a double, allowing a decimal comma and spaces (``"12 345,6"``)."""
    variant_type = schema_of_variant(value)
    parsed = parse_decimal(translate(value.try_cast("string"), ", ", "."))
    return when(variant_type == "STRING", parsed).when(
        variant_type != "BOOLEAN", value.try_cast("double")
    )


def _position(token: Column, tokens: tuple[str, ...]) -> Column:
    return nullifzero(array_position(lit(list(tokens)), token)).cast("int")


def decode_rooms(token: Column) -> Column:
    """Map a room token to a count from 1 to 6, where 6 means six or more."""
    return _position(token, ROOM_TOKENS)


def decode_floor(token: Column) -> Column:
    """Map a floor token to a number from 0 (ground floor) to 10 (tenth or above)."""
    return _position(token, FLOOR_TOKENS) - 1


def location_at_level(item: Column, level: str) -> Column:
    """Return the name of the item's first location at ``level``, even if that name is null."""
    locations = item["location"]["reverseGeocoding"]["locations"]
    first_index = array_position(locations["locationLevel"], level).cast("int") - 1
    return json_string(get(locations, first_index)["name"])


def listing_url(item: Column, prefix: str = OFFER_URL_PREFIX) -> Column:
    """Build the offer URL, or return null if the item has no slug."""
    return concat(lit(prefix), nullif(json_string(item["slug"]), lit("")))


def is_flat(item: Column) -> Column:
    """Check whether the item is a single flat. Never returns null."""
    return item["estate"].try_cast("string").eqNullSafe("FLAT")


# Maps each numeric listing column to its (extractor, parser) pair.
NUMERIC_FIELDS = {
    "price": (lambda item: item["totalPrice"]["value"], lenient_int),
    "price_per_m2": (lambda item: item["pricePerSquareMeter"]["value"], lenient_float),
    "area_m2": (lambda item: item["areaInSquareMeters"], lenient_float),
    "rooms": (lambda item: item["roomsNumber"], decode_rooms),
    "floor": (lambda item: item["floorNumber"], decode_floor),
}


def listing_fields(
    item: Column, url_prefix: str = OFFER_URL_PREFIX
) -> dict[str, Column]:
    """Return all listing columns except ``city``, which comes from the crawl target."""
    return {
        **{
            name: parse(extract(item))
            for name, (extract, parse) in NUMERIC_FIELDS.items()
        },
        "neighborhood": location_at_level(item, "district"),
        "sub_neighborhood": location_at_level(item, "residential"),
        "is_private_owner": json_boolean(item["isPrivateOwner"]),
        "url": listing_url(item, url_prefix),
    }
