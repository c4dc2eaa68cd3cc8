"""PCA whitening of embeddings: decorrelate the dimensions and scale them to unit variance.

Vectors are deduplicated first. Each distinct vector contributes to the covariance once, weighted
by its row count or by one, and is whitened once. The result is then joined back to the input rows.
"""

import json
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    forall,
    lit,
    posexplode,
    size,
    struct,
    try_add,
    try_multiply,
    try_subtract,
    xxhash64,
    zip_with,
)

from auditframe.functions.values import literal_array
from auditframe.llm.chunks import (
    matrix_to_lists,
    lists_to_matrix,
    map_chunks,
    sum_over_batches,
)
from auditframe.llm.expressions import unused_column_name
from auditframe.operators.grouping import count_by_group
from auditframe.operators.joins import lookup
from auditframe.sources.files import Folder
from auditframe.sources.scratch import write_through

# Use two 64-bit hashes as the join key, since they are much cheaper to sort than the vector.
_FINGERPRINT_COLUMNS = ("high", "low")
_WHITENED_SCHEMA = "high bigint, low bigint, weight bigint, vector array<double>"
_MODEL_FILE = "whitening.json"

# Variances below these fractions of the largest variance or the squared mean are rounding error.
_MIN_SHARE_OF_VARIANCE = 1e-10
_MIN_SHARE_OF_MEAN = 1e-24


class Whitening(NamedTuple):
    """A fitted whitening transform. Its size depends only on the number of dimensions.

    Attributes:
        weight: Number of vectors used in the fit.
        sums: Per-dimension sums of those vectors, exact for integers up to 2**53.
        components: Unit eigenvectors of the covariance matrix as columns, signed so that each one's
            largest-magnitude entry is positive. The covariance is normalized by ``weight``.
        variances: The corresponding eigenvalues, in descending order.
        total_variance: Trace of the covariance matrix.
    """

    weight: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def transform(self, vectors: np.ndarray) -> np.ndarray:
        """Center the rows of a matrix, project them, and scale each component to unit variance."""
        centered = vectors - self.sums / max(self.weight, 1)
        return centered @ (self.components / np.sqrt(self.variances))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the transform at full precision so that later batches are whitened consistently.

        The write is atomic. Vectors from different fits are not comparable, so this raises
        ``FileExistsError`` if the folder already contains a model.
        """
        fields = {
            name: np.asarray(value).tolist() for name, value in self._asdict().items()
        }
        Folder(spark, folder).create_text(_MODEL_FILE, json.dumps(fields))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Whitening":
        """Load a transform written by :meth:`save`."""
        fields = json.loads(Folder(spark, folder).read_text(_MODEL_FILE))
        sums = np.array(fields["sums"])
        variances = np.array(fields["variances"])
        components = np.reshape(fields["components"], (len(sums), len(variances)))
        return cls(
            fields["weight"], sums, components, variances, fields["total_variance"]
        )


class Whitener:
    """Fits and applies whitening transforms to a vector ``column`` of a DataFrame.

    If ``count_copies`` is true, every row has equal weight. Otherwise every distinct vector does,
    so that repeated boilerplate embeddings cannot dominate a component.

    A vector is *valid* if it has exactly ``dimensions`` entries, all finite. ``dimensions``
    defaults to the most common length, with ties going to the larger one. Null, empty and
    wrong-length vectors, and those with a null or non-finite entry, are excluded from the fit and
    whitened to null. IDs are ignored, and duplicate rows count as copies. The input is read twice.
    """

    def __init__(
        self,
        rows: DataFrame,
        column: str = "embedding",
        count_copies: bool = True,
        dimensions: int | None = None,
    ):
        self._rows, self._column = rows, column
        vectors = rows.select(col(column).alias("vector"))
        is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < np.inf)
        vector_counts = count_by_group(
            vectors.filter(is_finite & (size("vector") > 0)), ["vector"], "weight"
        )
        distinct = write_through(vector_counts.withColumn("length", size("vector")))
        if dimensions is None:
            length_counts = distinct.groupBy("length").agg(
                F.sum("weight").alias("rows")
            )
            dimensions = (
                length_counts.agg(F.max(struct("rows", "length"))["length"]).first()[0]
                or 0
            )
        self.dimensions: int = dimensions
        weight = (
            col("weight") if count_copies else lit(1).cast("bigint").alias("weight")
        )
        self._distinct = distinct.filter(col("length") == dimensions).select(
            "vector", weight
        )

    def fit(self, components: int | None = None) -> Whitening:
        """Fit a transform using the top ``components`` principal components (all by default).

        Zero-variance directions cannot be whitened and are dropped, so an input with fewer than
        two distinct valid vectors yields no components. Among components of equal variance, the
        selection and order are arbitrary but consistent across rows.
        """
        if components is not None and components < 1:
            raise ValueError("ask for at least one component")
        weight, sums, covariance = _compute_moments(self._distinct, self.dimensions)
        if not np.isfinite(covariance).all():
            raise OverflowError(
                "the entries are too large for their squares to be doubles"
            )
        variances, eigvecs = np.linalg.eigh(covariance)
        noise_floor = max(
            _MIN_SHARE_OF_VARIANCE * variances.max(initial=0),
            _MIN_SHARE_OF_MEAN * np.square(sums / max(weight, 1)).max(initial=0),
        )
        top_indices = np.flatnonzero(variances > noise_floor)[::-1][:components]
        eigvecs = eigvecs[:, top_indices]
        eigvecs *= np.where(
            eigvecs.max(axis=0, initial=0) >= -eigvecs.min(axis=0, initial=0), 1, -1
        )
        return Whitening(
            weight, sums, eigvecs, variances[top_indices], float(np.trace(covariance))
        )

    def apply(
        self, whitening: Whitening, name: str = "whitened"
    ) -> tuple[DataFrame, float]:
        """Add or replace the column ``name`` with each row's whitened vector.

        Also returns the *identity error*: the maximum absolute difference between the empirical
        covariance of the whitened vectors and the identity matrix. It is only rounding error on
        the training data, and measures drift on other data. Empty input gives empty output.
        """
        if len(whitening.sums) != self.dimensions:
            raise ValueError(
                f"fitted on {len(whitening.sums)} dimensions, not {self.dimensions}"
            )
        hashed = self._distinct.withColumns(
            dict(zip(_FINGERPRINT_COLUMNS, _fingerprint("vector")))
        )
        whitened = write_through(
            map_chunks(hashed, partial(_whiten_chunk, whitening), _WHITENED_SCHEMA)
        )
        width = len(whitening.variances)
        identity_error = np.abs(
            _compute_moments(whitened, width)[2] - np.eye(width)
        ).max(initial=0)

        *join_keys, result_col = (
            unused_column_name(self._rows, base_name)
            for base_name in (*_FINGERPRINT_COLUMNS, "whitened")
        )
        rows = self._rows.withColumns(dict(zip(join_keys, _fingerprint(self._column))))
        joined = lookup(
            rows,
            whitened.drop("weight").toDF(*join_keys, result_col),
            join_keys,
            "left",
        )
        return joined.withColumn(name, col(result_col)).drop(
            *join_keys, result_col
        ), float(identity_error)


def whitening_report(rows: DataFrame, components: int = 32) -> DataFrame:
    """Whiten a quantized ``embedding``, returning one row per valid ``vec_id`` and ``component``.

    Components are numbered from 1. Each row has the ``whitened`` value, the component's
    ``explained`` variance ratio, the ``identity_error``, the vector count ``n``, and the vector's
    ``deviation``: its squared distance from the mean, multiplied by n squared. The deviation is an
    exact integer for integer entries, and null on bigint overflow.
    """
    whitener = Whitener(rows.select("vec_id", "embedding"))
    model = whitener.fit(components)
    whitened, identity_error = whitener.apply(model)

    n = lit(model.weight).cast("bigint")
    sums = literal_array(map(int, model.sums), "bigint")
    scaled_diffs = zip_with(
        "embedding", sums, lambda x, s: try_subtract(try_multiply(x, n), s)
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("bigint"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
    variance_ratios = literal_array(
        (model.variances / model.total_variance).tolist(), "double"
    )
    return (
        whitened.select("vec_id", deviation.alias("deviation"), "whitened")
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            variance_ratios[col("place")].alias("explained"),
            lit(identity_error).alias("identity_error"),
        )
    )


def _fingerprint(vector_col: str) -> list[Column]:
    # xxhash64 skips nulls, so hash the length too or vectors with nulls could match valid ones.
    return [
        xxhash64(lit(salt), array_size(vector_col), vector_col)
        for salt in _FINGERPRINT_COLUMNS
    ]


def _compute_moments(
    weighted_vectors: DataFrame, width: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the total weight, sums and covariance, centering first for numerical stability."""
    if not width:
        return 0, np.zeros(0), np.zeros((0, 0))
    weighted_vectors = weighted_vectors.select("vector", "weight")
    totals = sum_over_batches(
        weighted_vectors, partial(_weighted_sums, width), width + 1
    )
    weight, sums = round(totals[0]), totals[1:]
    scatter = sum_over_batches(
        weighted_vectors,
        partial(_centred_products, sums / max(weight, 1)),
        width * width,
    )
    return weight, sums, scatter.reshape(width, width) / max(weight, 1)


def _weighted_sums(width: int, batch: pa.RecordBatch) -> np.ndarray:
    weights = batch["weight"].to_numpy()
    return np.append(weights.sum(), weights @ lists_to_matrix(batch["vector"], width))


def _centred_products(mean: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    centered = lists_to_matrix(batch["vector"], len(mean)) - mean
    return (centered.T * batch["weight"].to_numpy()) @ centered


def _whiten_chunk(whitening: Whitening, chunk: pa.RecordBatch) -> dict:
    vectors = whitening.transform(lists_to_matrix(chunk["vector"], len(whitening.sums)))
    return {name: chunk[name] for name in (*_FINGERPRINT_COLUMNS, "weight")} | {
        "vector": matrix_to_lists(vectors)
    }
