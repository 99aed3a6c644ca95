"""Column expressions for parsing, rounding and formatting numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    format_number,
    format_string,
    isnan,
    lit,
    regexp_replace,
    rint,
    shiftrightunsigned,
    translate,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

NARROW_SPACE = "\N{NARROW NO-BREAK SPACE}"

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"
_INTEGER_PATTERN = r"\A[+-]?(?:\d++\.?0*+|\.0++)\z"


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal as a double. Exponents, ``NaN`` and any other input return null."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column, data_type: DataType | str) -> Column:
    """Parse ``3`` or ``3.0`` as an exact ``data_type`` integer; null if fractional or out of range."""
    return when(
        text.rlike(_INTEGER_PATTERN),
        text.try_cast("decimal(19, 0)").try_cast(data_type),
    )


def format_decimal(value: Column) -> Column:
    """Format a double without scientific notation, so it round-trips through ``parse_decimal``."""
    text = value.cast("string")
    fixed_point = regexp_replace(format_string("%.325f", value), r"(?<!\.)0++\z", "")
    return when(text.contains("E"), fixed_point).otherwise(text)


def nan_to_null(value: Column) -> Column:
    """Replace NaN, which pandas uses for missing numbers, with null."""
    return when(~isnan(value), value)


def round_down(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return floor(value / step) * step


def percent(part: Column, total: Column) -> Column:
    """Return 100 * part / total, rounded half to even to one decimal, or null if ``total`` is 0."""
    return rint(try_divide(part * 1000.0, total)) / 10


def format_amount(amount: Column) -> Column:
    """Format an amount truncated to whole units, with a narrow space as the thousands separator."""
    return translate(format_number(amount.cast("long"), 0), ",", NARROW_SPACE)


def deterministic_uniform(key: Column, seed: int, salt: str) -> Column:
    """Hash the key, seed and salt to a deterministic pseudorandom number in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries. Different salts
    produce independent samples from the same seed.
    """
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), key), 11) / float(2**53)
