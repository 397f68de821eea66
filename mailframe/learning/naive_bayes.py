"""Multinomial naive Bayes, using one aggregation to train and one broadcast join to predict."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    exp,
    lit,
    log,
    posexplode,
    sqrt,
    transform,
    when,
)

from mailframe.learning.terms import ANY_MESSAGE
from mailframe.sources.scratch import materialize


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model: priors for the observed labels and per-term log-likelihood ratios (`evidence`)."""

    priors: dict[object, float]
    terms: DataFrame

    @classmethod
    def fit(
        cls, training_df: DataFrame, labels: Sequence, smoothing: float
    ) -> "NaiveBayes":
        """Fit a model on rows of `label`, `term` and `weight`.

        `smoothing` is a label-neutral pseudocount added to each term, so rare terms have little
        effect and unseen terms have none.
        """
        label_weights = [
            F.sum(when(col("label") == label, col("weight")).otherwise(0))
            for label in labels
        ]
        term_counts = materialize(
            training_df.groupBy("term").agg(array(*label_weights).alias("mass"))
        )
        label_totals = (
            term_counts.select("term", posexplode("mass").alias("position", "mass"))
            .groupBy("position")
            .agg(
                F.sum("mass").alias("mass"),
                F.sum(when(col("term") == ANY_MESSAGE, col("mass"))).alias("examples"),
            )
        )
        observed_labels = sorted(label_totals.filter(col("examples") > 0).collect())
        total_weight = sum(row.mass for row in observed_labels)
        total_examples = sum(row.examples for row in observed_labels)

        term_weight = sum(col("mass")[row.position] for row in observed_labels)
        log_ratios = [
            log(
                (col("mass")[row.position] * (total_weight / row.mass) + smoothing)
                / (term_weight + smoothing)
            )
            for row in observed_labels
        ]
        return cls(
            {
                labels[row.position]: row.examples / total_examples
                for row in observed_labels
            },
            term_counts.select(
                "term", array(*log_ratios).cast("array<double>").alias("evidence")
            ),
        )

    def predict(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Return each key's class probabilities as `chances`, in the order of `priors`.

        Expects the `keys`, `term` and `weight` columns. Words in a text are not independent, so
        their summed `evidence` is divided by the square root of their total weight. Otherwise,
        probabilities for long texts would saturate at 0 or 1.
        """
        damping = sqrt(F.sum("weight"))
        scores = [
            math.log(prior)
            + F.sum(col("weight") * col("evidence")[label_index]) / damping
            for label_index, prior in enumerate(self.priors.values())
        ]
        # Safe to broadcast: the model has at most NUM_TERMS + 1 rows.
        scored = (
            df.join(broadcast(self.terms), "term", "left")
            .groupBy(*keys)
            .agg(array(*scores).cast("array<double>").alias("scores"))
        )
        return scored.select(*keys, _softmax(col("scores")).alias("chances"))


def _softmax(scores: Column) -> Column:
    def to_probability(class_score: Column) -> Column:
        return 1 / aggregate(
            scores, lit(0.0), lambda acc, score: acc + exp(score - class_score)
        )

    return transform(scores, to_probability)
