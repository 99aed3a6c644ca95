"""Fixed-point PCA whitening, with a covariance that is exact until it is passed to ``eigh``.

Products of two dimensions are never computed. Tasks sum the squared centered values of every
dimension and every pairwise sum of dimensions, and the polarization identity gives the covariance:

    cov(x, y) = (var(x + y) - var(x) - var(y)) / 2

In floating point this would cause catastrophic cancellation, so all sums use arbitrary-precision
integers. The fit is therefore independent of the cluster and the row order. Adding the ``Moments``
of two tables gives exactly those of their union, and subtraction is exact too, so a changing corpus
can be refitted incrementally from its inserted and deleted rows.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType

from flatlens.llm.arrays import (
    to_list_array,
    to_padded_matrix,
    lengths_to_offsets,
    segment_sums,
)
from flatlens.llm.frames import broadcast_with_code
from flatlens.sources.versions import Folder, VersionedOutput

BLOCK_ROWS = 1024

# Below this magnitude, a block's sums of squares fit in 64 bits. Larger values use Python integers.
_SMALL = 2**24
_WIDE = pa.decimal128(38, 0)
_MOMENTS_FILE = "moments.json"
_NO_PART = "Only the moments of rows that were counted can be taken away"


@dataclass(frozen=True)
class FixedPoint:
    """Encodes a fractional component c as the integer floor(``scale`` * c) + ``zero``."""

    scale: int = 2**16
    zero: int = 0

    def points(self, vectors: pa.Array, width: int) -> np.ndarray:
        """Encode each vector as a row of integers. Integer components are left unchanged."""
        if pc.max(pc.list_value_length(vectors)).as_py() > width:
            raise ValueError(
                f"A vector has more than the {width} dimensions that were fitted"
            )
        values = to_padded_matrix(vectors, width)
        if values.dtype.kind == "i":
            return values
        if (
            np.abs(values).max(initial=0)
            >= (2**63 - abs(self.zero) - 2048) / self.scale
        ):
            raise ValueError(f"A component times {self.scale} does not fit 64 bits")
        return np.floor(values * self.scale).astype(np.int64) + self.zero


@dataclass(frozen=True)
class Center:
    """The mean of ``n`` vectors, stored as ``whole + remainder / n`` to keep centering exact."""

    n: int
    whole: np.ndarray
    remainder: np.ndarray
    reading: FixedPoint

    @classmethod
    def of(cls, n: int, sums: Sequence[int], reading: FixedPoint) -> "Center":
        """Build the mean of ``n`` vectors from their per-dimension ``sums``."""
        quotient = np.array([total // n for total in sums], np.int64)
        return cls(
            n, quotient, np.array([total % n for total in sums], np.int64), reading
        )

    @property
    def sums(self) -> np.ndarray:
        return self.n * self.whole.astype(object) + self.remainder.astype(object)

    def offsets(self, vectors: pa.Array, max_magnitude: float = _SMALL) -> np.ndarray:
        """Subtract ``whole`` from the vectors, in int64 if all results are below ``max_magnitude``."""
        points = self.reading.points(vectors, len(self.whole))
        if (
            np.abs(points.astype(float) - self.whole).max(initial=0) + 2048
            < max_magnitude
        ):
            return points - self.whole
        return points.astype(object) - self.whole.astype(object)


@dataclass(frozen=True)
class Whitening:
    """A fitted model: the mean and unit ``directions`` (columns), by descending ``variances``."""

    center: Center
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / self.total_variance).tolist()

    def project(self, offsets: np.ndarray) -> np.ndarray:
        centered = offsets.astype(float) - self.center.remainder / self.center.n
        return centered @ self.directions / np.sqrt(self.variances)


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for fitting a whitening model.

    ``spreads`` holds n^2 times the variance of each dimension, then of each pairwise sum.
    """

    center: Center
    spreads: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two tables. Their encodings must match unless one is empty."""
        return self._changed_by(other, 1) if self.center.n else other

    def __sub__(self, other: "Moments") -> "Moments":
        """Subtract the moments of a subset of rows, such as those dropped by deduplication.

        The result is exact even for extreme outliers. Moments that cannot come from a subset are
        rejected, but rows that were never counted cannot always be detected.
        """
        if other.center.n > self.center.n:
            raise ValueError(_NO_PART)
        return self._changed_by(other, -1)

    def covariance(self) -> np.ndarray:
        """Return the covariance matrix, rounding each entry only once."""
        width = len(self.center.whole)
        left, right = np.triu_indices(width, 1)
        dim_spreads = self.spreads[:width]
        pair_spreads = self.spreads[width:]
        scaled_cov = np.diag(2 * dim_spreads)
        scaled_cov[left, right] = scaled_cov[right, left] = (
            pair_spreads - dim_spreads[left] - dim_spreads[right]
        )
        return (scaled_cov / (2 * self.center.n**2)).astype(float)

    def whitening(self, components: int) -> Whitening:
        """Build a model from the leading principal components. See ``fit_whitening``."""
        if components < 1:
            raise ValueError("At least one component is needed")
        if not len(self.spreads):
            return Whitening(self.center, np.zeros((0, 0)), np.zeros(0), 0.0)
        cov = self.covariance()
        variances, directions = (values[..., ::-1] for values in np.linalg.eigh(cov))
        rank = np.sum(variances > variances[0] * len(variances) * np.finfo(float).eps)
        top_idx = np.arange(min(components, rank, self.center.n - 1))
        signs = np.sign(
            directions[np.abs(directions[:, top_idx]).argmax(axis=0), top_idx]
        )
        return Whitening(
            self.center, directions[:, top_idx] * signs, variances[top_idx], cov.trace()
        )

    def _changed_by(self, other: "Moments", sign: int) -> "Moments":
        center, other_center = self.center, other.center
        if not other_center.n:
            return self
        if (len(center.whole), center.reading) != (
            len(other_center.whole),
            other_center.reading,
        ):
            raise ValueError(
                "Only moments of the same dimensions and fixed point add up"
            )
        n = center.n + sign * other_center.n
        sums = center.sums + sign * other_center.sums
        squares = self._squares() + sign * other._squares()
        spreads = n * squares - _with_pair_sums(sums) ** 2
        if (spreads < 0).any() or (not n and squares.any()):
            raise ValueError(_NO_PART)
        selection = slice(None if n else 0)
        return Moments(
            Center.of(n, sums[selection], center.reading), spreads[selection]
        )

    def _squares(self) -> np.ndarray:
        """Return the uncentered sums of squares, which are additive regardless of the means."""
        return (self.spreads + _with_pair_sums(self.center.sums) ** 2) // self.center.n


def fit_whitening(
    vectors: DataFrame,
    components: int,
    reading: FixedPoint = FixedPoint(),
    vector_col: str = "embedding",
) -> Whitening:
    """Fit the leading principal components in two passes, using the population covariance.

    Vectors that are null or contain null or non-finite components are skipped, and a component
    that overflows 64 bits raises an error. Duplicate rows all count, and shorter vectors are
    zero-padded. Zero-variance directions cannot be whitened and are dropped, so a single vector or
    an empty input yields no components. Each direction's largest-magnitude entry is positive, and
    directions of equal variance form an arbitrary orthogonal basis. Each task emits only one number
    per pair of dimensions.
    """
    return measure(vectors, reading, vector_col).whitening(components)


def measure(
    vectors: DataFrame,
    reading: FixedPoint = FixedPoint(),
    vector_col: str = "embedding",
) -> Moments:
    """Compute exact moments in two passes: one for the mean and one for the sums of squares.

    Rows are handled as in ``fit_whitening``.
    """
    non_null_df = _select_non_null_vectors(vectors, vector_col)
    zero_point = (
        0 if dict(non_null_df.dtypes)["vector"] == "array<bigint>" else reading.zero
    )

    def count_and_sum(block: pa.Array) -> list[int]:
        origin = np.full(pc.max(pc.list_value_length(block)).as_py(), zero_point)
        return [
            len(block),
            *Center(1, origin, 0 * origin, reading).offsets(block).sum(0).tolist(),
        ]

    n, *sums = _exact_totals(non_null_df, count_and_sum) or [0]
    width = len(sums)
    center = Center.of(n, [total + n * zero_point for total in sums], reading)

    def sum_squares(block: pa.Array) -> list[int]:
        offsets = np.ascontiguousarray(center.offsets(block).T)
        pair_squares = (
            ((offsets[dim] + offsets[dim + 1 :]) ** 2).sum(1) for dim in range(width)
        )
        return np.concatenate([(offsets**2).sum(1), *pair_squares]).tolist()

    # The squares are centered on the mean's integer part, so correct for the remainders.
    totals = np.array(_exact_totals(non_null_df, sum_squares) if width else [], object)
    return Moments(
        center, n * totals - _with_pair_sums(center.remainder.astype(object)) ** 2
    )


def save_moments(spark: SparkSession, moments: Moments, path: str) -> None:
    """Save moments losslessly as a new version. If interrupted, the previous one stays current."""
    center = moments.center
    payload = {
        "n": center.n,
        "sums": center.sums.tolist(),
        "spreads": moments.spreads.tolist(),
    }
    with VersionedOutput(Folder(spark, path)).publish() as version:
        version.write_text(
            _MOMENTS_FILE, json.dumps(payload | {"reading": asdict(center.reading)})
        )


def load_moments(spark: SparkSession, path: str) -> Moments:
    """Load the most recently saved moments from ``path``."""
    payload = json.loads(
        VersionedOutput(Folder(spark, path)).current().read_text(_MOMENTS_FILE)
    )
    center = Center.of(payload["n"], payload["sums"], FixedPoint(**payload["reading"]))
    return Moments(center, np.array(payload["spreads"], object))


def whiten(
    vectors: DataFrame,
    model: Whitening,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the id, ``deviation`` and ``whitened`` vector of each valid row, without a shuffle.

    ``deviation`` is the squared distance from the mean times n^2, as an exact integer of up to 38
    digits, or null on overflow. Null ids and duplicate rows are preserved. Other columns are
    ignored, and an empty input gives an empty result.
    """
    non_null_df = _select_non_null_vectors(vectors, vector_col, col(id_col).alias("id"))
    broadcast_model = broadcast_with_code(vectors.sparkSession, model)

    def whiten_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        n = local_model.center.n
        remainder = local_model.center.remainder
        max_term = 2**62 / max(len(remainder), 1)
        for block in _iter_finite_blocks(batches):
            offsets = local_model.center.offsets(
                block["vector"], min(max_term**0.5, max_term / max(n, 1))
            )
            squared_norm, cross_term = (
                x.astype(object)
                for x in ((offsets**2).sum(1), (offsets * remainder).sum(1))
            )
            exact_deviation = (
                n * n * squared_norm
                - 2 * n * cross_term
                + (remainder.astype(object) ** 2).sum()
            )
            deviation = pa.array(
                [x if x < 10**38 else None for x in exact_deviation], _WIDE
            )
            list_offsets = np.arange(len(block) + 1) * len(local_model.variances)
            whitened = to_list_array(local_model.project(offsets).ravel(), list_offsets)
            yield pa.record_batch(
                {"id": block["id"], "deviation": deviation, "whitened": whitened}
            )

    schema = f"id {dict(non_null_df.dtypes)['id']}, deviation decimal(38, 0), whitened array<double>"
    return non_null_df.mapInArrow(whiten_partition, schema).withColumnRenamed(
        "id", id_col
    )


def identity_error(
    vectors: DataFrame, model: Whitening, vector_col: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    It is measured on the data, not derived from the fit. Returns 0 without rows or components.
    """
    size = len(model.variances) + 1

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size))
        for block in _iter_finite_blocks(batches):
            points = np.insert(
                model.project(model.center.offsets(block["vector"])), 0, 1, axis=1
            )
            sums += points.T @ points
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    partial_sums = _select_non_null_vectors(vectors, vector_col).mapInArrow(
        accumulate_moments, "cell bigint, total double"
    )
    cells, totals = map(
        np.asarray, partial_sums.groupBy("cell").sum("total").toArrow().columns
    )
    sums = np.bincount(cells, totals, size * size).reshape(size, size)
    if not sums[0, 0]:
        return 0.0
    mean = sums[0, 1:] / sums[0, 0]
    second_moments = sums[1:, 1:] / sums[0, 0]
    return float(
        np.abs(second_moments - np.outer(mean, mean) - np.eye(size - 1)).max(initial=0)
    )


def _with_pair_sums(values: np.ndarray) -> np.ndarray:
    left, right = np.triu_indices(len(values), 1)
    return np.append(values, values[left] + values[right])


def _select_non_null_vectors(
    vectors: DataFrame, vector_col: str, *others: Column
) -> DataFrame:
    is_integral = isinstance(
        vectors.select(vector_col).schema[0].dataType.elementType, IntegralType
    )
    vector = col(vector_col).cast("array<long>" if is_integral else "array<double>")
    return vectors.select(*others, vector.alias("vector")).filter(
        col("vector").isNotNull()
    )


def _iter_finite_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield rows whose vectors contain only finite values, in blocks of up to ``BLOCK_ROWS``."""
    for batch in batches:
        is_finite = pc.is_finite(pc.list_flatten(batch["vector"])).fill_null(False)
        offsets = lengths_to_offsets(pc.list_value_length(batch["vector"]).to_numpy())
        valid_rows = batch.filter(
            segment_sums(~np.asarray(is_finite), offsets, np.int64) == 0
        )
        yield from (
            valid_rows[i : i + BLOCK_ROWS]
            for i in range(0, len(valid_rows), BLOCK_ROWS)
        )


def _exact_totals(
    df: DataFrame, terms_fn: Callable[[pa.Array], list[int]]
) -> list[int]:
    """Sum ``terms_fn`` over all blocks, splitting sums into high and low parts to avoid overflow."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = []
        for block in _iter_finite_blocks(batches):
            totals = [
                a + b
                for a, b in zip_longest(totals, terms_fn(block["vector"]), fillvalue=0)
            ]
        high = [x >> 64 for x in totals]
        low = [x % 2**64 for x in totals]
        parts = {"high": pa.array(high, _WIDE), "low": pa.array(low, _WIDE)}
        yield pa.record_batch({"cell": np.arange(len(totals)), **parts})

    partial_sums = df.mapInArrow(
        sum_partition, "cell bigint, high decimal(38, 0), low decimal(38, 0)"
    )
    _, high, low = (
        partial_sums.groupBy("cell")
        .sum("high", "low")
        .toArrow()
        .sort_by("cell")
        .columns
    )
    return [(int(a) << 64) + int(b) for a, b in zip(high.to_pylist(), low.to_pylist())]
