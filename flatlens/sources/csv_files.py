"""Read and write listing CSVs: UTF-8, a header in each file, and quotes escaped by doubling."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    expr,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, DoubleType, StructField

from flatlens.functions.numbers import format_decimal, nan_to_null
from flatlens.functions.once import expand_struct_once
from flatlens.operators.joins import join_lookup
from flatlens.operators.staging import run_concurrently
from flatlens.schemas import RECORD, RECORD_COLUMNS
from flatlens.session import set_if_unset
from flatlens.sources.csv_splits import Header, read_record_texts_with_headers
from flatlens.sources.exports import Export
from flatlens.sources.output import Output
from flatlens.sources.versions import Folder

DIALECT = {
    "escape": '"',
    # If unset, this defaults to the NUL character, which would then be dropped from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
TEXT_RECORD = ", ".join(f"{name} string" for name in RECORD_COLUMNS)

FIELD = r'(?>"(?:[^"]+|"")*+"|(?!")[^,]*)'
WHOLE_RECORD = rf"\A{FIELD}(?:,{FIELD}){{{len(RECORD_COLUMNS) - 1}}}\z"

COMBINED_CSV = "listings_csv"
CITY_CSVS = "listings_by_city"

# Limit the file size, because most readers cannot split a CSV file with multiline records.
RECORDS_PER_FILE = 1_000_000
# A city is large if it averages at least this many records per task.
LARGE_CITY_RECORDS = 1_000
# Each task keeps one file open per large city, which avoids sorting its rows.
MAX_LARGE_CITIES = 64

# High enough that a small city rarely shares a partition with a large one and gets split with it.
# Spark coalesces the empty partitions.
_CITY_PARTITIONS = 1024
_HEADER = f"{','.join(RECORD_COLUMNS)}\n".encode()
_ANY_RECORD = rf"\A{FIELD}(?:,{FIELD})*+\z"
# Required listing columns. A file's first line is treated as a header if it contains all of them.
_NEEDED = ("area_m2", "city", "price")
_LAYOUT = "file_name string, header_id long, width int, places array<int>"


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSVs from any source as strings, for ``csv_lines.parse_records`` to validate and cast.

    Quoted fields may contain line breaks. A record without exactly ten fields has its raw text in
    ``damaged``. ``line_id`` numbers all records from 0, including headers, in file name order.
    Large files are read in parallel. Reading an export that is being replaced raises an error.

    Each file's header may reorder the columns, add extra ones such as an index, and omit any
    except city, price and area. Its records must then match the header's field count.
    Missing columns are null, and the first occurrence of a duplicate column name is used.
    """
    source = Export(Folder(spark, path)).finished().path
    records, headers = read_record_texts_with_headers(
        spark, source, _NEEDED[0].encode()
    )
    field_count, positions = len(RECORD_COLUMNS), range(len(RECORD_COLUMNS))
    if layouts := list(filter(None, map(_parse_custom_layout, headers))):
        layouts_df = spark.createDataFrame(layouts, _LAYOUT)
        records = join_lookup(records, layouts_df, ["file_name"], "line_id", "left")
        records = records.filter(~col("line_id").eqNullSafe(col("header_id")))
        positions = [coalesce(get("places", pos), lit(pos)) for pos in positions]
        field_count = coalesce("width", lit(field_count))
    text = col("text")
    raw_fields = regexp_extract_all(concat(text, lit(",")), lit(f"({FIELD}),"))
    unquoted = transform(raw_fields, _unquote)
    tokens = when(~text.contains('"'), split(text, ",")).when(
        text.rlike(_ANY_RECORD), unquoted
    )
    is_well_formed = size("fields").eqNullSafe(field_count)
    values = (get("fields", pos) for pos in positions)
    fields = (when(is_well_formed & (value != ""), value) for value in values)
    return (
        records.select("*", expand_struct_once(struct(tokens.alias("fields"))))
        .select("line_id", "file_name", *fields, when(~is_well_formed, text))
        .toDF("line_id", "file_name", *RECORD_COLUMNS, "damaged")
    )


def write_combined_csv(
    listings: DataFrame, target: Export, tag: str | None = None
) -> DataFrame:
    """Overwrite the combined CSV export of all listings and read it back."""
    target.replace(_build_csv_writer(listings).csv, "csv", _HEADER, tag)
    return read_combined_csv(target)


def read_combined_csv(source: Export) -> DataFrame:
    """Read listings from a combined CSV export. Empty fields are read as null."""
    return _read_export(source, [source.finished()], TEXT_RECORD)


def with_file_slug(listings: DataFrame, city_slugs: DataFrame) -> DataFrame:
    """Add the ``file_slug`` partition column: the configured slug, or the lowercased city."""
    joined_df = listings.join(city_slugs, "city", "left")
    return joined_df.withColumn("file_slug", coalesce("file_slug", lower("city")))


def write_city_csvs(
    listings: DataFrame,
    city_slugs: DataFrame,
    target: Export,
    tag: str | None = None,
    keep_others: bool = False,
    large: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the exports of the cities in ``listings`` and read back only those cities.

    Other cities' exports are emptied unless ``keep_others`` is set. Rows are rebalanced by city to
    Spark's advisory partition size, so a small city gets one file, while a large one is split
    across tasks and files according to its size. Cities listed in ``large`` skip the shuffle and
    are written directly from their existing partitions.
    """
    spark = listings.sparkSession
    with_slug_df = with_file_slug(listings, city_slugs)
    is_large = col("city").isin(*large).eqNullSafe(True) if large else lit(False)
    rebalanced_df = with_slug_df.filter(~is_large).hint(
        "rebalance", _CITY_PARTITIONS, "file_slug"
    )
    export_df = (
        rebalanced_df.union(with_slug_df.filter(is_large)) if large else rebalanced_df
    )
    writer_settings = {
        "spark.sql.maxConcurrentOutputFileWriters": str(MAX_LARGE_CITIES + 1)
    }
    partition_dirs = []

    def write_partitions(path: str) -> None:
        applied_keys = set_if_unset(spark, writer_settings if large else {})
        try:
            _build_csv_writer(export_df, "file_slug").csv(path)
        finally:
            for key in applied_keys:
                spark.conf.unset(key)
        partition_dirs.extend(
            name for name in Folder(spark, path).names() if "=" in name
        )

    target.replace(write_partitions, "csv", _HEADER, tag, keep_others)
    return read_city_csvs(target, [target.folder / name for name in partition_dirs])


def read_city_csvs(source: Export, cities: list[Folder] | None = None) -> DataFrame:
    """Read listings and their ``file_slug`` from the given city folders (all by default)."""
    folders = [source.finished()] if cities is None else cities
    return _read_export(source, folders, f"{TEXT_RECORD}, file_slug string")


def export_csvs(
    listings: DataFrame,
    city_slugs: DataFrame,
    output: Output,
    city_counts: list[Row] | None = None,
) -> list[DataFrame]:
    """Overwrite the combined and all per-city CSVs with staged listings and read both back.

    Pass the ``city_sizes`` result collected during staging as ``city_counts`` to avoid a scan.
    """
    city_export = output.export(CITY_CSVS)
    return run_concurrently(
        output.spark,
        lambda: write_combined_csv(listings, output.export(COMBINED_CSV)),
        lambda: write_city_csvs(
            listings,
            city_slugs,
            city_export,
            large=find_large_cities(listings, city_counts),
        ),
    )


def city_sizes() -> Column:
    """Return a bounded-memory aggregate of the largest cities and their row counts.

    With many thousands of cities the counts are approximate. They only affect which task writes a
    row, never which export contains it.
    """
    return expr(f"approx_top_k(city, {MAX_LARGE_CITIES})")


def find_large_cities(
    listings: DataFrame, city_counts: list[Row] | None = None
) -> list[str]:
    """Return the cities in staged or stored listings large enough to write without a shuffle."""
    min_records = LARGE_CITY_RECORDS * listings.rdd.getNumPartitions()
    if city_counts is None:
        counts_df = listings.groupBy("city").count().dropna()
        city_counts = counts_df.orderBy(desc("count"), "city").take(MAX_LARGE_CITIES)
    return [
        city for city, count in city_counts if city is not None and count >= min_records
    ]


def recover_csv_exports(output: Output) -> None:
    """Finish publishing any exports left incomplete by an interrupted ``export_csvs``."""
    for name in (COMBINED_CSV, CITY_CSVS):
        output.export(name).complete()


def _parse_custom_layout(header: Header) -> tuple | None:
    """Return the ``_LAYOUT`` row for a non-standard header. Missing columns get position -1."""
    names = [
        name.strip('"')
        for name in re.findall(f"({FIELD}),", f"{header.text.rstrip()},")
    ]
    if tuple(names) == RECORD_COLUMNS or not set(_NEEDED) <= set(names):
        return None
    positions = [names.index(name) if name in names else -1 for name in RECORD_COLUMNS]
    return header.file_name, header.line_id, len(names), positions


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def _read_export(source: Export, folders: list[Folder], schema: str) -> DataFrame:
    reader = source.folder.spark.read.schema(schema).options(**DIALECT)
    if paths := [folder.path for folder in folders]:
        reader = reader.option("basePath", source.folder.path)
    raw_df = reader.csv(paths, header=True, multiLine=True, lineSep="\n")
    return raw_df.withColumns(
        {f.name: col(f.name).try_cast(f.dataType) for f in RECORD}
    )


def _build_csv_writer(listings: DataFrame, *partition_cols: str) -> DataFrameWriter:
    formatted_df = listings.select(
        *(_to_text(field).alias(field.name) for field in RECORD), *partition_cols
    )
    return formatted_df.write.partitionBy(*partition_cols).options(
        **DIALECT,
        header=True,
        lineSep="\n",
        emptyValue="",
        maxRecordsPerFile=RECORDS_PER_FILE,
    )


def _to_text(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, DoubleType):
        return format_decimal(nan_to_null(value))
    if isinstance(field.dataType, BooleanType):
        return when(value, "True").when(~value, "False")
    return value
