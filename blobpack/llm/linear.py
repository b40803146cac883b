"""Hashed byte n-grams, and linear support vector machines fitted on bounded samples."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blobpack.llm import arrays
from blobpack.llm.corpus import map_groups, apply_text_udf
from blobpack.operators.joins import broadcast_if_small
from blobpack.session import parallelism

_BYTES_AT_ONCE = 1 << 20
_MAX_EPOCHS = 30
_TOLERANCE = 0.05
# Every fifth example is held out of the initial fit for probability calibration.
_CALIBRATION_STRIDE = 5
_SLOPES = np.linspace(2, 12, 41)


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def unit_rows(self, values: np.ndarray) -> "SparseRows":
        """Return ``values`` in this sparsity pattern, L2-normalised by row. Zero rows stay zero."""
        values = values.astype(np.float32)
        norms = np.sqrt(arrays.sum_lists(values * values, self.bounds)).clip(1e-20)
        values /= np.repeat(norms, np.diff(self.bounds))
        return SparseRows(self.features, values, self.bounds)

    def where(self, row_mask: np.ndarray) -> "SparseRows":
        sizes = np.diff(self.bounds)
        mask = np.repeat(row_mask, sizes)
        return SparseRows(
            self.features[mask],
            self.values[mask],
            arrays.lengths_to_offsets(sizes[row_mask]),
        )


@dataclass(frozen=True)
class LinearSVM:
    """A separating hyperplane and the sigmoid slope that converts margins to probabilities."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0

    def margins(self, rows: SparseRows) -> np.ndarray:
        products = self.weights.take(rows.features) * rows.values
        return arrays.sum_lists(products, rows.bounds).astype(float) + self.bias

    def chances(self, rows: SparseRows) -> np.ndarray:
        """Return the positive-class probability of each row."""
        return 0.5 + 0.5 * np.tanh(0.5 * self.slope * self.margins(rows))


def count_ngrams(
    data: np.ndarray, offsets: np.ndarray, orders: Sequence[int], bits: int
) -> SparseRows:
    """Count each text's n-grams of up to four bytes, hashed to ``bits`` bits."""
    dtype = np.uint32 if len(offsets) << bits < 1 << 32 else np.uint64
    row_keys = np.arange(len(offsets), dtype=dtype) << bits
    byte_row_keys = np.repeat(row_keys[:-1], np.diff(offsets))
    windows = arrays.sliding_int_view(data, "<u4")
    keys = np.zeros(0, dtype)
    counts = np.zeros(0, np.int64)
    for start in range(0, len(data), _BYTES_AT_ONCE):
        ngrams = windows[start : start + _BYTES_AT_ONCE].copy()
        batch_keys = []
        for order in orders:
            end_rows = byte_row_keys[start + order - 1 :][: len(ngrams)]
            start_rows = byte_row_keys[start : start + len(end_rows)]
            # Multiplicative hashing by the golden ratio.
            hashes = ((ngrams[: len(end_rows)] << 32 - 8 * order) + order) * 0x9E3779B1
            hashes = (hashes ^ (hashes >> 15)) * 0x9E3779B1 >> 32 - bits
            batch_keys.append((start_rows | hashes)[start_rows == end_rows])
        batch_keys = np.sort(np.concatenate(batch_keys))
        runs = arrays.run_offsets(batch_keys)
        if start == 0:
            keys = batch_keys[runs[:-1]]
            counts = np.diff(runs)
        else:
            keys, inverse = np.unique(
                np.append(keys, batch_keys[runs[:-1]]), return_inverse=True
            )
            counts = np.bincount(inverse, np.append(counts, np.diff(runs)))
    features = (keys & (1 << bits) - 1).astype(np.int32)
    return SparseRows(features, counts, np.searchsorted(keys, row_keys))


def sample_examples(
    examples: DataFrame,
    max_per_label: int,
    extract_features: Callable[[pa.Array], SparseRows],
) -> DataFrame:
    """Sample up to ``max_per_label`` distinct texts per ``label``, deterministically by text hash.

    Returns ``label``, the 1-based sample rank ``draw``, and the ``features`` and ``values`` from
    ``extract_features``. Frequent labels are downsampled map-side, so only about as many rows as
    the sample needs are shuffled.
    """
    label_counts = broadcast_if_small(examples.groupBy("label").count())
    sample_key = F.pmod(F.xxhash64("text"), 1 << 52) / (1 << 52)
    sampled_df = (
        examples.join(label_counts, "label")
        .where(sample_key * F.col("count") < 1.25 * max_per_label)
        .select("label", "text")
        .distinct()
        .withColumn(
            "draw",
            F.row_number().over(
                Window.partitionBy("label").orderBy(sample_key, "text")
            ),
        )
        .where(F.col("draw") <= max_per_label)
    )

    def to_feature_arrays(texts: pa.Array) -> list[pa.Array]:
        rows = extract_features(texts)
        return [
            arrays.list_array(entries, rows.bounds)
            for entries in (rows.features, rows.values)
        ]

    row = apply_text_udf(
        to_feature_arrays, "features array<int>, values array<float>", "text"
    )
    repartitioned_df = sampled_df.repartition(parallelism(examples.sparkSession))
    return repartitioned_df.select("label", "draw", row.alias("row")).select(
        "label", "draw", "row.*"
    )


def fit_classifiers(sample: DataFrame, bits: int, cost: float) -> dict[int, LinearSVM]:
    """Fit one SVM per ``machine`` id in parallel tasks, using ``positive`` as the target."""
    models_df = map_groups(
        sample,
        ["machine"],
        partial(_fit, bits, cost),
        "machine int, weights binary, bias double, slope double",
        parallelism(sample.sparkSession),
    )
    return {
        svm_id: LinearSVM(np.frombuffer(weights, np.float32), bias, slope)
        for svm_id, weights, bias, slope in models_df.collect()
    }


def _fit(bits: int, cost: float, sample: pa.Table) -> list[list]:
    features, offsets = arrays.list_view(sample["features"])
    rows = SparseRows(features, arrays.list_view(sample["values"])[0], offsets)
    targets = np.where(sample["positive"].to_numpy(), 1.0, -1.0)
    sample_ranks = sample["draw"].to_numpy()
    order = np.lexsort((sample["label"].to_numpy(), sample_ranks))
    is_holdout = sample_ranks % _CALIBRATION_STRIDE == 0

    initial_svm = dual_coordinate_descent(
        rows, targets, order[~is_holdout[order]], 1 << bits, cost
    )
    holdout_margins = np.sort((targets * initial_svm.margins(rows))[is_holdout])
    slope = _SLOPES[
        np.logaddexp(0, -np.outer(_SLOPES, holdout_margins)).sum(axis=1).argmin()
    ]
    svm = dual_coordinate_descent(rows, targets, order, 1 << bits, cost)
    return [sample["machine"][:1], [svm.weights.tobytes()], [svm.bias], [slope]]


def dual_coordinate_descent(
    rows: SparseRows,
    targets: np.ndarray,
    chosen: np.ndarray,
    n_features: int,
    cost: float,
) -> LinearSVM:
    """Minimise the L2-regularised hinge loss on the ``chosen`` rows by dual coordinate descent.

    Each step solves for one row's dual variable, clipped to [0, cost] (Hsieh et al., 2008). The
    bias is the weight of a constant feature.
    """
    weights = np.zeros(n_features, np.float32)
    bias = 0.0
    alphas = [0.0] * len(rows)
    hessian_diag = (
        arrays.sum_lists(rows.values * rows.values, rows.bounds) + 1
    ).tolist()
    shuffle = np.random.default_rng(0).permutation
    targets = targets.tolist()
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for row in shuffle(chosen):
            row_slice = slice(rows.bounds[row], rows.bounds[row + 1])
            features = rows.features[row_slice]
            values = rows.values[row_slice]
            gradient = (
                targets[row] * (float(weights.take(features) @ values) + bias) - 1
            )
            new_alpha = min(max(alphas[row] - gradient / hessian_diag[row], 0.0), cost)
            if step := (new_alpha - alphas[row]) * targets[row]:
                weights[features] += step * values
                bias, alphas[row] = bias + step, new_alpha
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return LinearSVM(weights, bias)
