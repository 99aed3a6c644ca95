"""Score DataFrames with a tree ensemble model."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expm1,
    lit,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type

from flatlens.operators import leaf_index
from flatlens.operators.features import encode_labels, flatten_catalog
from flatlens.operators.leaf_index import MAX_LEAVES, LeafIndex, index_trees
from flatlens.operators.staging import StagedTable, stage
from flatlens.schemas import FEATURES, TREE_NODE

# Pickle the module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(leaf_index)

# Model size depends on the hyperparameters, not on the data volume. This limit guards against
# collecting and broadcasting the wrong table.
MAX_TREES = 10_000

Tree = Sequence[dict]


def feature_columns(**overrides: Column | float) -> list[Column]:
    """Return the six feature columns as doubles, substituting any ``overrides`` by name."""
    return [
        (lit(overrides[name]) if name in overrides else col(name)).cast("double")
        for name in FEATURES
    ]


class Forest:
    """An additive regression tree ensemble, broadcast once and usable as a column expression."""

    def __init__(self, spark: SparkSession, trees: Sequence[Tree] | pa.ListArray):
        if not 0 < len(trees) <= MAX_TREES:
            raise ValueError(f"A model must have between 1 and {MAX_TREES} trees")
        self.index = index_trees(
            pa.array(trees, pa.list_(to_arrow_type(TREE_NODE))), FEATURES
        )
        self.shared = spark.sparkContext.broadcast(tuple(self.index))

    @classmethod
    def from_table(cls, trees: DataFrame) -> "Forest":
        """Load the model table, collecting only enough of an oversized one to reject it."""
        truncated = trees.select(
            "tree_id", F.slice("nodes", 1, 2 * MAX_LEAVES).alias("nodes")
        )
        table = truncated.orderBy("tree_id").limit(MAX_TREES + 1).toArrow()
        return cls(trees.sparkSession, table["nodes"].combine_chunks())

    def output(self, **overrides: Column | float) -> Column:
        """Return the raw prediction (sum of leaf values). See ``feature_columns`` for inputs."""
        broadcast_index = self.shared

        @arrow_udf("double")
        def tree_sum(*features: pa.Array) -> pa.Array:
            index = LeafIndex(*broadcast_index.value)
            return pa.array(
                index.outputs(index.cells([np.asarray(x) for x in features]))
            )

        return tree_sum(*feature_columns(**overrides))

    def price(self, **overrides: Column | float) -> Column:
        """Predict the price, assuming the model was fitted to ln(1 + price)."""
        return expm1(self.output(**overrides))

    def prices_at(self, locations: Column, **overrides: Column | float) -> Column:
        """Predict ``price`` at each of ``locations``, a struct array with both location codes."""
        broadcast_index = self.shared

        @arrow_udf("array<double>")
        def tree_sums(*columns: pa.Array) -> pa.Array:
            index = LeafIndex(*broadcast_index.value)
            lengths = next(
                np.diff(x.offsets) for x in columns if pa.types.is_list(x.type)
            )
            features = [
                (
                    np.asarray(x.flatten())
                    if pa.types.is_list(x.type)
                    else np.repeat(x, lengths)
                )
                for x in columns
            ]
            sums = index.outputs(index.cells(features))
            return pa.ListArray.from_arrays(np.append(0, lengths.cumsum()), sums)

        codes = {name: locations[name] for name in ("city_enc", "neighborhood_enc")}
        inputs = dict(zip(FEATURES, feature_columns(**overrides))) | codes
        return transform(tree_sums(*inputs.values()), lambda output: expm1(output))


@dataclass(frozen=True)
class PriceModel:
    """The tables of one trained model: trees, label encodings and location catalog."""

    trees: DataFrame | None
    labels: DataFrame
    catalog: DataFrame | None = None

    @cached_property
    def forest(self) -> Forest:
        return Forest.from_table(self.trees)

    @cached_property
    def places(self) -> StagedTable:
        """One row per catalog location, with its ``list_pos`` and both location codes."""
        return stage(encode_labels(flatten_catalog(self.catalog), self.labels))

    def one_place_per_city(self) -> Column:
        """Return an array of each city's first location in ``places``, as a scalar subquery."""
        first_per_city = self.places.rows.where(col("list_pos") == 0)
        return first_per_city.agg(
            collect_list(struct(*first_per_city.columns))
        ).scalar()
