"""Forecast monthly message volume per account.

Per-account volumes are too noisy to show a trend, so the trend is fitted to the total across
accounts and allocated by each account's recent share. Both steps weight recent months more heavily.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
)

from mailframe.functions.columns import zero_if_null
from mailframe.functions.times import month_index
from mailframe.operators.listings import with_clean_mailbox
from mailframe.schemas import MESSAGE_KEY
from mailframe.sources.scratch import materialize


def forecast_volume(
    manifest: DataFrame, start: date, months: int = 12, half_life_months: float = 12.0
) -> DataFrame:
    """Forecast `months` months beginning with the month of `start`, using only earlier data.

    Returns forecast and actual message counts per month for every account with earlier mail.
    """
    first_month = lit(start.replace(day=1))
    # Offsets are relative to the first forecast month, so historical months are negative.
    month_offset = (month_index("internal_date") - month_index(first_month)).alias(
        "month"
    )
    volumes = materialize(
        with_clean_mailbox(manifest)
        .select(*MESSAGE_KEY, month_offset)
        .distinct()
        .groupBy("account", "month")
        .agg(count("*").alias("actual_messages"))
    )
    history = volumes.filter(col("month") < 0)
    monthly_totals = dict(history.groupBy("month").sum("actual_messages").collect())
    decay = 0.5 ** (1 / half_life_months)

    intercept, slope = _fit_trend(monthly_totals, decay)
    expected_total = greatest(intercept + slope * col("month"), lit(0.0))
    return (
        _compute_account_shares(history, monthly_totals, decay)
        .withColumn("month", explode(sequence(lit(0), lit(months - 1))))
        .join(volumes.filter(col("month") >= 0), ["account", "month"], "left")
        .select(
            "account",
            add_months(first_month, col("month")).alias("month_start"),
            zero_if_null("actual_messages"),
            F.round(col("share") * expected_total, 6).alias("forecast_messages"),
        )
    )


def _fit_trend(monthly_totals: dict[int, int], decay: float) -> tuple[float, float]:
    """Fit a weighted least-squares line with slope shrinkage and return its intercept and slope.

    The slope is multiplied by t^2 / (t^2 + 1), where t is its t-statistic. This preserves a clear
    trend but keeps the forecast flat when the history is too short or noisy to show one.
    """
    if not monthly_totals:
        return 0.0, 0.0
    months = np.arange(min(monthly_totals), 0)
    volumes = np.array([monthly_totals.get(month, 0) for month in months])
    weights = decay**-months
    mean_month, mean_volume = np.average([months, volumes], axis=1, weights=weights)
    month_sum_squares = weights @ (months - mean_month) ** 2
    slope = (
        weights
        @ ((months - mean_month) * (volumes - mean_volume))
        / (month_sum_squares or 1)
    )
    signal = slope**2 * month_sum_squares * max(len(months) - 2, 0)
    noise = weights @ (volumes - mean_volume - slope * (months - mean_month)) ** 2
    slope *= signal / (signal + noise or 1)
    return float(mean_volume - slope * mean_month), float(slope)


def _compute_account_shares(
    history: DataFrame, monthly_totals: dict[int, int], decay: float
) -> DataFrame:
    """Return each account's weighted share of mail since its first month, normalized to sum to 1."""
    months = sorted(monthly_totals, reverse=True)
    cumulative_totals = pa.table(
        {
            "joined": pa.array(months, pa.int32()),
            "all_mail": np.cumsum(
                [monthly_totals[month] * decay**-month for month in months], dtype=float
            ),
        }
    )
    shares = (
        history.groupBy("account")
        .agg(
            F.min("month").alias("joined"),
            F.sum(col("actual_messages") * F.pow(decay, -col("month"))).alias(
                "own_mail"
            ),
        )
        .join(history.sparkSession.createDataFrame(cumulative_totals), "joined")
        .select("account", try_divide("own_mail", "all_mail").alias("share"))
        .fillna({"share": 0.0})
    )
    return shares.withColumn(
        "share", col("share") / (shares.agg(F.sum("share")).first()[0] or 1.0)
    )
