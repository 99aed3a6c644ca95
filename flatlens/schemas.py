"""Declared schemas of every table that the library reads."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_RECORD_TYPES = {
    "city": STRING,
    "price": LONG,
    "price_per_m2": DOUBLE,
    "area_m2": DOUBLE,
    "rooms": INT,
    "floor": INT,
    "neighborhood": STRING,
    "sub_neighborhood": STRING,
    "is_private_owner": BOOLEAN,
    "url": STRING,
}
RECORD = _struct(**_RECORD_TYPES)
RECORD_COLUMNS = tuple(_RECORD_TYPES)
MERGED_LISTING = _struct(origin=STRING, ingest_seq=LONG, **_RECORD_TYPES)

# Input features of the price model, in the order it expects.
FEATURES = (
    "area_m2",
    "rooms",
    "floor",
    "city_enc",
    "neighborhood_enc",
    "is_private_owner",
)

TREE_NODE = _struct(
    feature=STRING,
    threshold=DOUBLE,
    left_pos=INT,
    right_pos=INT,
    leaf_value=DOUBLE,
    cover=LONG,
)
FEATURE_RANGES = _struct(
    features=STRING,
    rooms_min=INT,
    rooms_max=INT,
    floor_min=INT,
    floor_max=INT,
    area_min=DOUBLE,
    area_max=DOUBLE,
)

TABLES = {
    "listings": _struct(ingest_seq=LONG, **_RECORD_TYPES),
    "topup_listings": _struct(
        ingest_seq=LONG, batch_id=LONG, scraped_at=TIMESTAMP, **_RECORD_TYPES
    ),
    "listing_csv_lines": _struct(line_id=LONG, file_name=STRING, line_text=STRING),
    "listing_pages": _struct(
        fetch_id=LONG,
        batch_id=LONG,
        run_kind=STRING,
        slug=STRING,
        page=INT,
        fetched_at=TIMESTAMP,
        html=STRING,
    ),
    "valuation_requests": _struct(
        request_id=LONG,
        requested_at=TIMESTAMP,
        city=STRING,
        neighborhood=STRING,
        area_m2=DOUBLE,
        rooms=INT,
        floor=INT,
    ),
    "budget_requests": _struct(
        request_id=LONG, requested_at=TIMESTAMP, budget=LONG, rooms=INT
    ),
    "price_lookups": _struct(lookup_id=LONG, url=STRING, as_of=TIMESTAMP),
    "crawl_targets": _struct(
        target_ord=LONG, slug=STRING, city=STRING, in_topup=BOOLEAN
    ),
    "city_slugs": _struct(city=STRING, file_slug=STRING),
    "model_catalog": _struct(city=STRING, neighborhoods=ArrayType(STRING)),
    "model_labels": _struct(label_kind=STRING, label_text=STRING, code=INT),
    "model_trees": _struct(tree_id=LONG, nodes=ArrayType(TREE_NODE)),
}


def require_columns(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Raise ``ValueError`` listing every ``schema`` column that is missing or of the wrong type."""
    dtypes = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {dtypes.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in schema
        if dtypes.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"Table {table_name} does not match its schema: {'; '.join(mismatches)}"
        )
