"""Validate and cast listing CSV data, given as raw lines or as records read from files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    from_csv,
    lit,
    struct,
    to_csv,
    when,
)

from flatlens.functions.numbers import parse_decimal, parse_integer
from flatlens.functions.once import expand_struct_once
from flatlens.schemas import RECORD, RECORD_COLUMNS
from flatlens.sources.csv_files import DIALECT, TEXT_RECORD, WHOLE_RECORD

_HEADER_PATTERN = (
    r"\A\x{FEFF}?" + ",".join(f'(?:{name}|"{name}")' for name in RECORD_COLUMNS) + r"\z"
)
# Matches nearly all lines: no quotes, and numbers too short to overflow.
_SIMPLE_VALID_LINE_PATTERN = (
    r'\A[^",]+,\d{0,18}(?:\.0)?(?:,\d*(?:\.\d+)?){2}(?:,\d{0,9}(?:\.0)?){2}'
    r'(?:,[^",]*){2},(?:True|False)?,[^",]*\z'
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed columns and a rejection ``reason``, dropping empty lines and headers.

    The reason is the first of ``field_count``, ``no_city``, ``bad_number`` and ``bad_flag`` that
    applies, or null for a valid line. ``is_suspect`` is a cheap prefilter with no false negatives.
    """
    line = col("line_text")
    # Prepend a marker field so the parser cannot mistake the start of a city for a byte-order mark.
    prefixed_line = when(line.rlike(WHOLE_RECORD), concat(lit("whole,"), line))
    fields = from_csv(prefixed_line, f"_marker string, {TEXT_RECORD}", DIALECT)
    fields_df = lines.where((line != "") & ~line.rlike(_HEADER_PATTERN)).select(
        "*", expand_struct_once(fields)
    )
    validated_df = _validate_and_cast(fields_df, col("_marker").isNotNull())
    is_suspect = (~line.rlike(_SIMPLE_VALID_LINE_PATTERN)).alias("is_suspect")
    return validated_df.select(*lines.columns, "_record.*", "reason", is_suspect)


def parse_records(records: DataFrame, any_double: bool = False) -> DataFrame:
    """Validate and cast the fields from ``csv_files.read_csv_records``, as in ``parse_lines``.

    ``line_text`` is only populated for rejected records. With ``any_double``, the unit price and
    area also accept values such as ``1e-05`` or ``inf``, as written by pandas.
    """
    malformed_text = col("damaged")
    joined_text = concat_ws(",", *RECORD_COLUMNS)
    is_header = col("price").eqNullSafe("price") & joined_text.rlike(_HEADER_PATTERN)
    data_records = records.where(coalesce(malformed_text != "", ~is_header))
    validated_df = _validate_and_cast(data_records, malformed_text.isNull(), any_double)
    text = coalesce(malformed_text, to_csv(struct(*RECORD_COLUMNS), DIALECT))
    is_suspect = col("reason").isNotNull()
    line_text = when(is_suspect, text).alias("line_text")
    parsed = validated_df.select(
        "line_id", "file_name", line_text, "_record.*", "reason"
    )
    return parsed.withColumn("is_suspect", is_suspect)


def _validate_and_cast(
    fields_df: DataFrame, is_well_formed: Column, any_double: bool = False
) -> DataFrame:
    """Add the typed ``_record`` and rejection ``reason`` to rows with the ten string fields."""
    flag = col("is_private_owner")
    numeric_cols = {
        **{
            n: parse_integer(col(n), RECORD[n].dataType)
            for n in ("price", "rooms", "floor")
        },
        **{
            n: col(n).try_cast("double") if any_double else parse_decimal(col(n))
            for n in ("price_per_m2", "area_m2")
        },
    }
    typed_cols = numeric_cols | {
        "is_private_owner": when(flag.isin("True", "False"), flag == "True")
    }

    def cast_failed(name: str) -> Column:
        return col(name).isNotNull() & col(f"_{name}").isNull()

    reason = coalesce(
        when(~is_well_formed, "field_count"),
        when(col("city").isNull(), "no_city"),
        *(when(cast_failed(name), "bad_number") for name in numeric_cols),
        when(cast_failed("is_private_owner"), "bad_flag"),
    )
    record_cols = (
        col(f"_{name}" if name in typed_cols else name).alias(name)
        for name in RECORD_COLUMNS
    )
    typed_struct = struct(
        *(value.alias(f"_{name}") for name, value in typed_cols.items())
    )
    output_cols = {"_record": struct(*record_cols), "reason": reason}
    return fields_df.select("*", expand_struct_once(typed_struct)).withColumns(
        output_cols
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid records with their ``line_id``."""
    return parsed.where(col("reason").isNull()).select("line_id", *RECORD_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines. A regex prefilter skips simple valid lines before parsing."""
    rejected_df = parsed.where(col("is_suspect") & col("reason").isNotNull())
    return rejected_df.select("line_id", "file_name", "line_text", "reason")


def lines_per_file(parsed: DataFrame) -> DataFrame:
    """Count the accepted and rejected lines in each file."""
    return parsed.groupBy("file_name").agg(
        count_if(col("reason").isNull()).alias("accepted"),
        count("reason").alias("rejected"),
    )
