"""Classifiers for junk mail scoring and host category suggestions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat,
    explode,
    get,
    isnull,
    length,
    lit,
    when,
)

from mailframe.functions.categories import COMMON_CATEGORIES, is_undecided
from mailframe.functions.mailboxes import (
    JUNK_MAILBOX,
    SENT_MAILBOX,
    is_in_mailbox,
    unquote_mailbox,
)
from mailframe.functions.times import time_literal
from mailframe.learning.naive_bayes import NaiveBayes
from mailframe.learning.terms import (
    count_host_terms,
    origin_features,
    terms,
    text_features,
)
from mailframe.schemas import MESSAGE_KEY
from mailframe.sources.scratch import materialize

# The last digits of floating-point sums depend on summation order, so round for reproducibility.
_DECIMALS = 9


def predict_junk_scores(
    messages: DataFrame, cutoff: date, junk_mailbox: str = JUNK_MAILBOX
) -> DataFrame:
    """Train on mail received before `cutoff` and score all other received mail from 0 to 1.

    Features are the subject, body, sender and relay. `is_junk` is the actual label, from the mailbox.
    """
    received = messages.filter(~is_in_mailbox(SENT_MAILBOX)).withColumn(
        "weight", lit(1)
    )
    is_training = (col("internal_date") < time_literal(cutoff)).eqNullSafe(True)
    term = explode(terms(text_features(), origin_features())).alias("term")

    training_df = received.filter(is_training).select(
        is_in_mailbox(junk_mailbox).alias("label"), term, "weight"
    )
    model = NaiveBayes.fit(training_df, labels=[True, False], smoothing=10.0)
    predictions = model.predict(
        received.filter(~is_training).select(*MESSAGE_KEY, term, "weight"), MESSAGE_KEY
    )
    score = F.round(col("chances")[0], _DECIMALS) if True in model.priors else lit(0.0)
    return predictions.select(
        *MESSAGE_KEY,
        is_in_mailbox(junk_mailbox).alias("is_junk"),
        score.alias("junk_score")
    )


def suggest_categories(
    messages: DataFrame,
    addresses: DataFrame,
    hosts: DataFrame,
    categories: Sequence[str] = COMMON_CATEGORIES,
) -> DataFrame:
    """Predict a category for each undecided sender host from its messages and their mailboxes.

    Labelled hosts whose name length is a multiple of three form a holdout set, which is also
    predicted so that accuracy can be measured. All hosts have equal weight in training.
    `confidence` ranks the suggestions but tends to underestimate the true probability.
    """
    is_labelled = col("category").isin(*categories).eqNullSafe(True)
    is_held_out = is_labelled & (length("host_name") % 3 == 0)
    host_splits = hosts.filter(is_labelled | is_undecided()).select(
        "host_name",
        is_held_out.alias("is_held_out"),
        when(is_labelled & ~is_held_out, col("category")).alias("label"),
    )
    mailbox_feature = array(concat(lit("filed in "), unquote_mailbox("mailbox")))
    message_terms = terms(text_features(), origin_features(), mailbox_feature)
    term_counts = count_host_terms(messages, addresses, message_terms)
    # Counts are already aggregated, so each window partition has at most NUM_TERMS rows.
    share_of_messages = col("count") / F.max("count").over(
        Window.partitionBy("host_name")
    )
    host_features = materialize(
        term_counts.join(host_splits, "host_name").withColumn(
            "weight", share_of_messages
        )
    )

    model = NaiveBayes.fit(
        host_features.dropna(subset="label"), categories, smoothing=1.0
    )
    predictions = model.predict(
        host_features.filter(isnull("label")), ["host_name", "is_held_out"]
    )
    best_index = array_position("chances", array_max("chances")) - 1
    return predictions.select(
        "host_name",
        "is_held_out",
        get(lit([*model.priors]).cast("array<string>"), best_index).alias(
            "predicted_category"
        ),
        F.round(array_max("chances"), _DECIMALS).alias("confidence"),
    )
