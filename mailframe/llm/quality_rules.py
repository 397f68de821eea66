"""Quality filtering that rejects statistical outliers within each language and source.

Each group is profiled with a minimum covariance determinant (MCD) estimate, which is robust to
outliers as long as they make up less than half of the group. No labels are needed.
"""

from dataclasses import dataclass
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    lit,
    size,
    struct,
    to_json,
)

from mailframe.llm.covariance import (
    compute_robust_estimates,
    shrink_estimates,
    squared_mahalanobis_distance,
)
from mailframe.llm.distributions import chi_squared_critical_value
from mailframe.llm.text_statistics import with_text_statistics
from mailframe.sources.scratch import materialize


def _arcsine_ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL for the arcsine square root of a proportion, which stabilizes its variance."""
    return f"asin(sqrt({numerator} / greatest({denominator}, 1)))"


# Feature expressions mapped to their minimum scale. In prose, the first five are correlated and
# vary by more than this floor. The last three are 0 in most texts.
MIN_FEATURE_SCALES = {
    "1 / sqrt(n_words + 1)": 0.015,
    "ln((word_chars + 1) / (n_words + 1))": 0.015,
    _arcsine_ratio_sql("n_short_words", "n_words"): 0.015,
    _arcsine_ratio_sql("n_capital_words", "n_words"): 0.015,
    _arcsine_ratio_sql("n_marked_words", "n_words"): 0.015,
    _arcsine_ratio_sql("n_symbols", "word_chars"): 0.04,
    _arcsine_ratio_sql("n_dup_lines", "n_lines"): 0.18,
    _arcsine_ratio_sql("n_repeat_words", "n_words"): 0.18,
}


@dataclass(frozen=True)
class OutlierSettings:
    """Settings for fitting profiles and detecting outliers.

    `support` is the fraction of a group used for its estimate. `tail` is the fraction of a normal
    distribution that would be rejected. Each source's estimate is shrunk towards its language's,
    which is weighted as `prior_size` documents, so small sources need no special handling.
    """

    support: float = 0.5
    tail: float = 1e-5
    prior_size: float = 50.0

    @property
    def max_distance(self) -> float:
        return sqrt(chi_squared_critical_value(self.tail, len(MIN_FEATURE_SCALES)))


def judge_quality(
    docs: DataFrame, settings: OutlierSettings = OutlierSettings()
) -> DataFrame:
    """Return the id, language, source, text statistics, `distance` and `kept` for each input row.

    A document is kept if it passes the base rules and its Mahalanobis distance is within the limit.
    Null and empty texts fail the base rules. A null language or source forms its own group. The
    distance is null if no document in the group passes the base rules. Duplicate rows are counted
    separately, and other columns are dropped.
    """
    statistics = _materialize_statistics(docs)
    return with_verdict(statistics, fit_profiles(statistics, settings), settings)


def drop_low_quality(
    docs: DataFrame, settings: OutlierSettings = OutlierSettings()
) -> DataFrame:
    """Return the rows that `judge_quality` keeps, with all their columns.

    The statistics are recomputed, which is cheaper than joining the results back to the texts.
    """
    profiles = fit_profiles(_materialize_statistics(docs), settings)
    with_original_row = docs.select("text", "lang", "source", struct("*").alias("row"))
    scored = with_verdict(with_text_statistics(with_original_row), profiles, settings)
    return scored.filter("kept").select("row.*")


def fit_profiles(statistics: DataFrame, settings: OutlierSettings) -> DataFrame:
    """Fit a profile per language and source, using all documents that pass the base rules."""
    group_keys = array(
        _null_safe_group_key("lang", "source"), _null_safe_group_key("lang")
    )
    vectors = statistics.filter("NOT base_failed").select(
        _feature_vector(), group_keys.alias("groups")
    )
    vectors = vectors.select("vector", explode("groups").alias("group"))
    estimates = compute_robust_estimates(
        vectors, list(MIN_FEATURE_SCALES.values()), settings.support
    )

    key = from_json("group", "array<string>")
    language_priors = estimates.filter(size(key) == 1).select(
        col("group").alias("language"),
        col("size").alias("prior_rows"),
        col("center").alias("prior_center"),
        col("scatter").alias("prior_scatter"),
    )
    source_estimates = estimates.filter(size(key) == 2).withColumn(
        "language", _null_safe_group_key(key[0])
    )
    profiles = shrink_estimates(
        source_estimates.join(language_priors, "language"), settings.prior_size
    )
    return materialize(
        profiles.select("group", "center", "precision").hint("rebalance")
    )


def with_verdict(
    statistics: DataFrame, profiles: DataFrame, settings: OutlierSettings
) -> DataFrame:
    """Add `distance` and `kept`. Only the base rules apply to a group without a profile.

    Ratios have higher sampling variance in short texts, so the covariance is scaled up
    proportionally for texts with fewer words than is typical for their group.

    Spark broadcasts the profiles if their stored size allows, and otherwise splits skewed groups.
    """
    features = statistics.select(
        "*", _feature_vector(), _null_safe_group_key("lang", "source").alias("group")
    )
    length_correction = expr("greatest(vector[0] / center[0], 1)")
    distance = (
        F.sqrt(squared_mahalanobis_distance(len(MIN_FEATURE_SCALES)))
        / length_correction
    ).alias("distance")
    is_inlier = coalesce(col("distance") <= settings.max_distance, lit(True))
    return (
        features.join(profiles, "group", "left")
        .select(*statistics.columns, distance)
        .withColumn("kept", ~col("base_failed") & is_inlier)
    )


def _materialize_statistics(docs: DataFrame) -> DataFrame:
    statistics = with_text_statistics(docs.select("doc_id", "text", "lang", "source"))
    return materialize(statistics.drop("text"))


def _feature_vector() -> Column:
    return expr(f"array({', '.join(MIN_FEATURE_SCALES)})").alias("vector")


def _null_safe_group_key(*keys: Column | str) -> Column:
    """Build a non-null join key that distinguishes null from every string value."""
    return to_json(array(*keys))
