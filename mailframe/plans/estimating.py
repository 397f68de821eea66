"""Plans for approximate aggregations and machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mailframe.functions.categories import RECRUITER
from mailframe.learning import classifiers, clusters, forecast, topics
from mailframe.operators import estimates
from mailframe.plans.workspace import read_table, read_tables, read_stored_mail
from mailframe.schemas import ADDRESSES, DOWNLOADS, JOB_MAIL, MANIFEST, MESSAGES


def approx_host_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sender addresses and recipient accounts per host."""
    return estimates.host_reach(read_table(spark, data_dir, ADDRESSES))


def approx_rolling_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sender counts per month and over a trailing 12-month window."""
    return estimates.rolling_senders(*read_tables(spark, data_dir, MESSAGES, ADDRESSES))


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent addresses (heavy hitters) in the mail headers."""
    return estimates.heavy_hitter_addresses(read_table(spark, data_dir, ADDRESSES))


def approx_message_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message size quantiles per folder name, for planning storage and downloads."""
    return estimates.message_size_quantiles(read_table(spark, data_dir, DOWNLOADS))


def junk_message_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = date(2018, 1, 1)
) -> DataFrame:
    """Train a junk classifier on messages from before `cutoff` and score later messages."""
    return classifiers.predict_junk_scores(
        read_table(spark, data_dir, MESSAGES), cutoff
    )


def host_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on mail from labelled hosts and predict a category for each uncategorized sender."""
    return classifiers.suggest_categories(*read_stored_mail(spark, data_dir))


def sender_host_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sender hosts by message content so that similar hosts can be labelled together."""
    return clusters.cluster_hosts(*read_tables(spark, data_dir, MESSAGES, ADDRESSES))


def recruiter_mail_topics(
    spark: SparkSession, data_dir: str, category: str = RECRUITER
) -> DataFrame:
    """Extract topics from recruiter mail and compute each topic's monthly share."""
    return topics.compute_monthly_topics(*read_stored_mail(spark, data_dir), category)


def job_mail_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster job-related mail into occupation topics and compute each topic's monthly share."""
    return topics.cluster_topics_by_month(
        read_table(spark, data_dir, JOB_MAIL), ["mail_id"], topics=9
    )


def account_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2019, 1, 1)
) -> DataFrame:
    """Return forecast and actual monthly message volume per account for the year from `start`."""
    return forecast.forecast_volume(read_table(spark, data_dir, MANIFEST), start)
