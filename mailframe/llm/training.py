"""Bounded sampling of labelled texts, and optimization routines for model training."""

import ctypes
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    create_map,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from mailframe.llm.batches import sanitize_text
from mailframe.sources.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a classifier's training sample, which is held in a single process."""

    documents: int = 8_000
    text_bytes: int = 24 * 2**20
    classes: int = 500

    @property
    def bytes_per_text(self) -> int:
        """Size cap that stops one text from dominating the sample. Longer texts are still scored."""
        return self.text_bytes // 16


@dataclass(frozen=True)
class Sample:
    """Untruncated texts, with labels encoded as indices into the sorted `classes`."""

    texts: pa.StringArray
    labels: np.ndarray
    classes: list
    class_sizes: np.ndarray

    def balanced_weights(self) -> np.ndarray:
        """Return sample weights that sum to 1 and weight all classes equally."""
        return 1 / (len(self.classes) * np.bincount(self.labels)[self.labels])

    def natural_weights(self) -> np.ndarray:
        """Return sample weights that sum to 1 and restore the original class distribution."""
        class_priors = self.class_sizes / self.class_sizes.sum()
        return (class_priors / np.bincount(self.labels))[self.labels]


def in_fold(num_folds: int, fold: int) -> Column:
    """Test fold membership by the CRC-32 of `doc_id` as a string, which other tools can reproduce."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def draw_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> Sample:
    """Draw a roughly class-balanced sample by hashing `doc_id`. Rare classes are kept in full.

    Rows with a null id or label are dropped, and texts are deduplicated per label. Only the
    sampled ids are broadcast, so the corpus is scanned but not shuffled.
    """
    labels = labels.select("doc_id", col(label_col).alias("label")).dropna()
    label_counts = dict(
        labels.groupBy("label").count().limit(limits.classes + 1).collect()
    )
    if len(label_counts) > limits.classes:
        raise ValueError(
            f"`{label_col}` has more than {limits.classes} different values."
        )
    if not label_counts:
        return Sample(pa.array([], pa.string()), np.zeros(0, int), [], np.zeros(0))

    # `turn` is the row's expected rank in a random ordering of its class.
    class_size = create_map(
        *(lit(item) for pair in label_counts.items() for item in pair)
    )
    expected_rank = (
        shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53 * class_size[col("label")]
    )
    sampled_ids = (
        labels.withColumn("turn", expected_rank)
        .filter(col("turn") <= limits.documents)
        .orderBy("turn", "doc_id", "label")
        .limit(limits.documents)
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    candidates = materialize(
        texts.join(broadcast(sampled_ids), "doc_id")
        .groupBy("text", "label")
        .agg(F.min("turn").alias("turn"))
        .withColumn("size", octet_length("text"))
        .filter(col("size") <= limits.bytes_per_text)
    )

    table = candidates.filter(
        col("turn") < _find_sample_cutoff(candidates, limits)
    ).toArrow()
    table = table.sort_by(
        [(column, "ascending") for column in ("turn", "label", "text")]
    )
    classes, indices = np.unique(table["label"].to_numpy(), return_inverse=True)
    class_sizes = np.array([label_counts[name] for name in classes.tolist()])
    texts = table["text"].cast(pa.string()).combine_chunks()
    del table
    release_memory()
    return Sample(texts, indices, classes.tolist(), class_sizes)


def release_memory() -> None:
    """Release freed memory to the OS, so a long job does not stay at its peak training usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def _find_sample_cutoff(candidates: DataFrame, limits: SampleLimits) -> float:
    ranked_rows = (
        candidates.select("turn", "size")
        .orderBy("turn")
        .limit(limits.documents + 1)
        .collect()
    )
    total_bytes = 0
    for count, (rank, size) in enumerate(ranked_rows, 1):
        total_bytes += size
        if count > limits.documents or total_bytes > limits.text_bytes:
            return rank
    return float("inf")


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product. `@` starts threads, which is slower on a busy machine."""
    return np.einsum("i,i", left, right)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. `objective` returns its value and gradient."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history = deque(maxlen=6)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while (expected_decrease := -dot(gradient, step)) > 1e-7 * value:
            new_value, new_gradient = objective(point + step)
            if new_value <= value - 1e-4 * expected_decrease:
                break
            step /= 4
        else:
            break
        grad_diff = new_gradient - gradient
        if (curvature := dot(step, grad_diff)) > 0:
            history.append((step, grad_diff, curvature))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / (dot(gradient, gradient) ** 0.5 or 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_diff
    _, grad_diff, curvature = history[-1]
    direction *= curvature / dot(grad_diff, grad_diff)
    for step, grad_diff, curvature in history:
        direction += (alphas.pop() - dot(grad_diff, direction) / curvature) * step
    return direction
