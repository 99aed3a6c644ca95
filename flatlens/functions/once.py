"""Prevent Spark from evaluating an expensive expression more than once."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct's fields into columns in a ``select``, evaluating the struct only once.

    Predicate pushdown copies projected expressions into the filter, regardless of their cost.
    Spark does not push filters below a generator, even one that yields a single row.
    """
    return inline(array(struct))
