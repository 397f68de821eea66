"""Minimum covariance determinant estimates per group (Rousseeuw and Van Driessen, 1999).

A concentration step selects the rows of a group that are closest to its current estimate and
computes their mean and covariance, which lowers the determinant until it converges. A final
reweighting step uses all inliers to improve statistical efficiency.

Each step is one aggregation over all groups: rows are summed into bins by distance, and a group's
next estimate is computed from its few hundred bins. This handles skew, such as one source holding a
third of the corpus, and scales to millions of groups because the estimates stay in a DataFrame. As
in the paper, few full passes are needed because several initializations are tried on a sample first.

Input rows have `group` and `vector` columns. Estimates have a `size`, a `center`, a `scatter`
matrix, its inverse `precision` (both flattened in row-major order) and its `log_determinant`.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    log2,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from mailframe.algorithms.joins import join_lookup
from mailframe.llm.distributions import chi_squared_critical_value, chi_squared_tail
from mailframe.sources.scratch import materialize

_BINS_PER_OCTAVE = 16
_OCTAVES = 12
_CONVERGENCE_TOLERANCE = 0.01
_REWEIGHT_QUANTILE = 0.975
_RIDGE = 1e-3
_INITIAL_SAMPLE_SIZE = 2_000
_GROUPS_PER_TASK = 25
# The interquartile range of a standard normal distribution.
_NORMAL_IQR = 1.349

_FLOAT_LIST = pa.list_(pa.float64())
_ESTIMATE = pa.schema(
    {
        "group": pa.string(),
        "size": pa.float64(),
        "center": _FLOAT_LIST,
        "scatter": _FLOAT_LIST,
        "precision": _FLOAT_LIST,
        "log_determinant": pa.float64(),
        "settled": pa.bool_(),
    }
)


def compute_robust_estimates(
    vectors: DataFrame, min_stddevs: Sequence[float], support: float = 0.5
) -> DataFrame:
    """Estimate each group's center and scatter from its most concentrated `support` fraction.

    To keep the scatter invertible, each variance is increased by 0.1% and standard deviations are
    floored at `min_stddevs`. This also bounds the determinant from below, so every group converges.
    `vectors` is read once per step, so pass a materialized DataFrame.
    """
    floor = np.square(min_stddevs)
    group_sizes = vectors.groupBy("group").count()
    initialize, step = (
        partial(func, floor=floor, support=support)
        for func in (_compute_initial_estimate, _concentration_step)
    )

    def materialize_estimates(
        groups: DataFrame, count: int, estimator: Callable[[dict], tuple]
    ) -> DataFrame:
        return materialize(
            _apply_estimator(groups.coalesce(count // _GROUPS_PER_TASK + 1), estimator)
        )

    n_groups = group_sizes.count()
    active = materialize_estimates(
        _sample_groups(vectors, group_sizes), n_groups, initialize
    )
    active, converged = active.withColumn("log_determinant", lit(np.inf)), active.limit(
        0
    )
    while n_active := active.count():
        updated = materialize_estimates(
            _compute_binned_moments(vectors, active, len(floor)), n_active, step
        )
        converged = converged.union(updated.where("settled"))
        active = updated.where("NOT settled")
    moments = _compute_binned_moments(vectors, converged, len(floor))
    return materialize_estimates(
        moments, n_groups, partial(_reweighting_step, floor=floor)
    )


def shrink_estimates(estimates: DataFrame, prior_size: float) -> DataFrame:
    """Shrink each estimate toward `prior_center` and `prior_scatter`, weighted as `prior_size` rows.

    Scatter is underestimated in small samples, so it is inflated when the prior itself is based on
    only a few `prior_rows`.
    """
    return _apply_estimator(
        estimates, partial(_blend_with_prior, prior_size=prior_size)
    )


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of `vector` from `center` under `precision`."""
    deltas = [f"(vector[{i}] - center[{i}])" for i in range(dimensions)]
    terms = (
        f"{1 if i == j else 2} * precision[{i * dimensions + j}] * {deltas[i]} * {deltas[j]}"
        for i, j in zip(*np.triu_indices(dimensions))
    )
    return expr(f"abs({' + '.join(terms)})")


def _sample_groups(vectors: DataFrame, group_sizes: DataFrame) -> DataFrame:
    """Sample about _INITIAL_SAMPLE_SIZE distinct vectors per group, with sampling `weights`."""
    distinct = vectors.groupBy("group", "vector").agg(F.count("*").alias("copies"))
    rows_per_sample = col("count") / _INITIAL_SAMPLE_SIZE
    uniform_hash = shiftrightunsigned(xxhash64("vector"), 11) / 2**53
    point = struct("vector", greatest("copies", rows_per_sample).alias("weights"))
    return (
        join_lookup(distinct, group_sizes, ["group"])
        .where(uniform_hash * rows_per_sample < col("copies"))
        .groupBy("group")
        .agg(sort_array(collect_list(point)).alias("points"))
        .select("group", "points.vector", "points.weights")
    )


def _compute_binned_moments(
    vectors: DataFrame, estimates: DataFrame, dimensions: int
) -> DataFrame:
    """Aggregate counts, sums and cross-products per group and distance bin, nearest bin first."""
    factors = ["1D", *(f"vector[{i}]" for i in range(dimensions))]
    sums = (
        f"sum({factors[i]} * {factors[j]})"
        for i, j in zip(*np.triu_indices(len(factors)))
    )
    log_distance = least(
        log2(squared_mahalanobis_distance(dimensions) + 2.0**-_OCTAVES), lit(_OCTAVES)
    )
    return (
        vectors.join(
            estimates.select("group", "center", "precision", "log_determinant"), "group"
        )
        .groupBy(
            "group",
            "log_determinant",
            F.floor(log_distance * _BINS_PER_OCTAVE).alias("bin"),
        )
        .agg(expr(f"array({', '.join(sums)})").alias("moments"))
        .groupBy("group", "log_determinant")
        .agg(sort_array(collect_list(struct("bin", "moments"))).alias("bins"))
        .select("group", "log_determinant", "bins.bin", "bins.moments")
    )


def _apply_estimator(
    groups: DataFrame, estimator: Callable[[dict], tuple]
) -> DataFrame:
    def estimate_group(group: dict) -> dict:
        size, center, scatter = estimator(group)
        log_determinant = np.linalg.slogdet(scatter).logabsdet
        improvement = group.get("log_determinant", np.inf) - log_determinant
        values = scatter.ravel(), np.linalg.inv(scatter).ravel(), log_determinant
        converged = not improvement >= _CONVERGENCE_TOLERANCE
        return dict(
            zip(_ESTIMATE.names, (group["group"], size, center, *values, converged))
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch)))
            yield pa.RecordBatch.from_pylist(
                [estimate_group(row) for row in rows], _ESTIMATE
            )

    return groups.mapInArrow(process_batches, from_arrow_schema(_ESTIMATE))


def _estimate_from_median(percentiles: np.ndarray) -> tuple[float, float]:
    """Return the median and an IQR based on the nearer quartile, as outliers may skew the other."""
    q1, median, q3 = percentiles[[25, 50, 75]]
    return median, 2 * min(median - q1, q3 - median)


def _estimate_from_shortest_half(percentiles: np.ndarray) -> tuple[float, float]:
    widths = percentiles[50:] - percentiles[:51]
    return percentiles[widths.argmin()] + widths.min() / 2, widths.min()


def _compute_initial_estimate(group: dict, floor: np.ndarray, support: float) -> tuple:
    """Fit a group's sample from two initializations and keep the fit with the lower determinant."""
    points = np.array(group["vector"])
    weights = np.array(group["weights"])
    factors = np.column_stack([np.ones(len(points)), points])
    triu_rows, triu_cols = np.triu_indices(factors.shape[1])
    moments = weights[:, None] * factors[:, triu_rows] * factors[:, triu_cols]
    percentiles = np.percentile(
        points, range(101), 0, weights=weights, method="inverted_cdf"
    ).T

    def run_to_convergence(initializer: Callable) -> tuple[float, tuple]:
        center, iqr = np.transpose(list(map(initializer, percentiles)))
        scatter = _regularize_scatter(np.diag((iqr / _NORMAL_IQR) ** 2), floor)
        prev_log_det = np.inf
        while True:
            deltas = points - center
            sorted_moments = moments[
                np.argsort((deltas @ np.linalg.inv(scatter) * deltas).sum(axis=1))
            ]
            size, center, scatter = _concentration_step(
                {"moments": sorted_moments}, floor, support
            )
            log_det = np.linalg.slogdet(scatter).logabsdet
            if not prev_log_det - log_det >= _CONVERGENCE_TOLERANCE / 10:
                return log_det, (size, center, scatter)
            prev_log_det = log_det

    return min(
        map(run_to_convergence, (_estimate_from_median, _estimate_from_shortest_half)),
        key=lambda fit: fit[0],
    )[1]


def _regularize_scatter(scatter: np.ndarray, floor: np.ndarray) -> np.ndarray:
    variances = scatter.diagonal()
    return scatter + np.diag(np.maximum(_RIDGE * variances, floor - variances))


def _concentration_step(group: dict, floor: np.ndarray, support: float) -> tuple:
    counts = np.array(group["moments"])[:, 0]
    support_size = np.ceil(support * counts.sum())
    # The bin at the support cutoff gets a fractional weight, so tied rows are treated equally.
    bin_weights = np.clip((support_size - (np.cumsum(counts) - counts)) / counts, 0, 1)
    return _estimate_from_bins(group, bin_weights, support, floor)


def _reweighting_step(group: dict, floor: np.ndarray) -> tuple:
    cutoff_bin = _BINS_PER_OCTAVE * np.log2(
        chi_squared_critical_value(1 - _REWEIGHT_QUANTILE, len(floor))
    )
    bins = np.array(group["bin"])
    return _estimate_from_bins(
        group, bins <= max(cutoff_bin, bins[0]), _REWEIGHT_QUANTILE, floor
    )


def _estimate_from_bins(
    group: dict, bin_weights: np.ndarray, fraction: float, floor: np.ndarray
) -> tuple:
    """Return the group size, and the center and scatter of the weighted bins.

    The weighted bins are assumed to hold the central `fraction` of a normal distribution.
    """
    bins = np.array(group["moments"])
    dimensions = len(floor)
    moments = np.zeros((dimensions + 1, dimensions + 1))
    moments[np.triu_indices(dimensions + 1)] = bin_weights @ bins
    moments = (moments + np.triu(moments, 1).T) / moments[0, 0]

    # Truncating a normal distribution reduces its covariance, so apply a consistency correction.
    cutoff = chi_squared_critical_value(1 - fraction, dimensions)
    consistency_factor = (1 - chi_squared_tail(cutoff, dimensions + 2)) / fraction
    center = moments[0, 1:]
    scatter = (moments[1:, 1:] - np.outer(center, center)) / consistency_factor
    return bins[:, 0].sum(), center, _regularize_scatter(scatter, floor)


def _blend_with_prior(group: dict, prior_size: float) -> tuple:
    """Shrink a group's center and scatter toward its prior.

    The center is shrunk only for groups smaller than `prior_size`: it needs fewer rows than the
    scatter, and any bias in it could make the whole group look like outliers.
    """
    size = group["size"]
    group_weights = {
        "center": size / max(size, prior_size),
        "scatter": size / (size + prior_size),
    }
    center, scatter = (
        weight * np.array(group[name]) + (1 - weight) * np.array(group[f"prior_{name}"])
        for name, weight in group_weights.items()
    )
    return (
        size,
        center,
        scatter.reshape(len(center), -1) * (1 + prior_size / group["prior_rows"]),
    )
