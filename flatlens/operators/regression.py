"""Single-pass fixed-effects least squares regression for any number of groups.

Demeaning all columns by group (the within transformation) gives the same slopes and residuals as
one dummy variable per group. Only the within-group cross-products are needed, and they sum to a
small matrix whose size depends only on the number of terms.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    covar_pop,
    log,
    zeroifnull,
)

# Terms are collinear unless the smallest eigenvalue of their correlation matrix exceeds this.
COLLINEARITY_TOLERANCE = 1e-11

TOP_FLOOR = 10


def fit_hedonic_regression(features: DataFrame) -> DataFrame:
    """Regress log price on each flat's attributes, with location fixed effects."""
    terms = {
        "log_area": log("area_m2"),
        "rooms": col("rooms"),
        "ground_floor": col("floor") == 0,
        "top_floor": col("floor") >= TOP_FLOOR,
        "is_private_owner": col("is_private_owner"),
    }
    fitted = fit_fixed_effects(
        features, col("log_price"), terms, ["city_enc", "neighborhood_enc"]
    )
    return fitted.withColumnRenamed("n_groups", "n_locations")


def fit_fixed_effects(
    df: DataFrame, target: Column, terms: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """Estimate the ``coefficient`` and classical ``std_error`` of each ``term``.

    The result also includes ``n`` and ``n_groups``. Rows with a null term or target are dropped.
    Terms with no within-group variation get null estimates, as do all terms if the remaining ones
    are collinear. Standard errors are also null if there are no residual degrees of freedom.
    """
    n, n_groups, products, has_variance = _compute_within_cross_products(
        df, [*terms.values(), target], by
    )
    active = np.flatnonzero(has_variance[:-1])
    coefficients, std_errors = np.full((2, len(terms)), np.nan)
    scales = np.outer(*[np.sqrt(products.diagonal()[active])] * 2)
    correlations = products[np.ix_(active, active)] / scales
    if len(active) and np.linalg.eigvalsh(correlations)[0] > COLLINEARITY_TOLERANCE:
        inverse = np.linalg.inv(correlations) / scales
        coefficients[active] = inverse @ products[active, -1]
        residual_ss = max(
            products[-1, -1] - coefficients[active] @ products[active, -1], 0
        )
        if (residual_dof := n - n_groups - len(active)) > 0:
            std_errors[active] = np.sqrt(
                inverse.diagonal() * residual_ss / residual_dof
            )
    result = {
        "term": list(terms),
        "coefficient": pa.array(coefficients, from_pandas=True),
        "std_error": pa.array(std_errors, from_pandas=True),
        "n": [n] * len(terms),
        "n_groups": [n_groups] * len(terms),
    }
    return df.sparkSession.createDataFrame(pa.table(result))


def _compute_within_cross_products(
    df: DataFrame, columns: Sequence[Column], by: Sequence[str]
) -> tuple[int, int, np.ndarray, list[bool]]:
    """Return row and group counts, demeaned cross-products and which columns vary within groups."""
    names = [f"_x{i}" for i in range(len(columns))]
    pairs = list(combinations_with_replacement(names, 2))
    numeric_cols = (
        column.cast("double").alias(name) for column, name in zip(columns, names)
    )
    n, n_groups, sums, has_variance = (
        df.select(*by, *numeric_cols)
        .dropna(subset=names)
        .groupBy(*by)
        .agg(
            count("*").alias("_n"),
            *((covar_pop(a, b) * count("*")).alias(a + b) for a, b in pairs),
            *((F.min(name) < F.max(name)).alias(name) for name in names),
        )
        .agg(
            zeroifnull(F.sum("_n")),
            count("*"),
            array(*(zeroifnull(F.sum(a + b)) for a, b in pairs)),
            array(*(count_if(name) > 0 for name in names)),
        )
        .first()
    )
    products, (row_idx, col_idx) = np.zeros((len(names),) * 2), np.triu_indices(
        len(names)
    )
    products[row_idx, col_idx] = products[col_idx, row_idx] = sums
    return n, n_groups, products, has_variance
