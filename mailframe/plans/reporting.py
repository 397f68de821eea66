"""Plans for reporting on stored mail."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mailframe.functions.categories import RECRUITER
from mailframe.jobs import export, search_index
from mailframe.operators import delivery, forgeries, reports, search, volumes
from mailframe.plans.workspace import (
    read_table,
    read_tables,
    read_stored_mail,
    create_scratch_store,
)
from mailframe.schemas import ADDRESSES, MESSAGES
from mailframe.sources.scratch import scratch_path
from mailframe.sources.tables import Period


def messages_with_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join messages to their To recipients, keeping messages that have none."""
    return reports.messages_with_recipients(
        *read_tables(spark, data_dir, MESSAGES, ADDRESSES)
    )


def sender_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each From address to its message and host category."""
    return reports.sender_details(*read_stored_mail(spark, data_dir))


def uncategorized_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per uncategorized sender host."""
    return reports.uncategorized_host_counts(*read_stored_mail(spark, data_dir))


def uncategorized_sender_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages from uncategorized hosts, including bodies, for manual labelling."""
    return reports.uncategorized_sender_messages(*read_stored_mail(spark, data_dir))


def category_messages(
    spark: SparkSession, data_dir: str, category: str = RECRUITER
) -> DataFrame:
    """Return messages with a sender or recipient host in `category`, latest month first."""
    return reports.category_messages(*read_stored_mail(spark, data_dir), category)


def category_monthly_counts(
    spark: SparkSession, data_dir: str, category: str = RECRUITER
) -> DataFrame:
    """Count messages per sender host and month for hosts in `category`."""
    return volumes.monthly_counts(*read_stored_mail(spark, data_dir), category)


def recruiter_address_monthly_counts(
    spark: SparkSession, data_dir: str, category: str = RECRUITER
) -> DataFrame:
    """Count messages per sender address and month for hosts in `category`."""
    return volumes.monthly_counts(
        *read_stored_mail(spark, data_dir), category, by="email_address"
    )


def recruiter_monthly_trend(
    spark: SparkSession, data_dir: str, category: str = RECRUITER
) -> DataFrame:
    """Return gap-filled monthly counts per recruiter host, with deltas and running totals."""
    return volumes.monthly_trend(*read_stored_mail(spark, data_dir), category)


def category_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and sender hosts by category, year and month, with subtotals and a total."""
    return volumes.category_rollup(*read_stored_mail(spark, data_dir))


def relay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize message volume, junk and sender hosts per delivering relay."""
    return delivery.relay_profile(*read_tables(spark, data_dir, MESSAGES, ADDRESSES))


def delivery_delay_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure Date-header-to-arrival delay per sender host, to find slow senders and clock skew."""
    return delivery.delivery_delays(*read_tables(spark, data_dir, MESSAGES, ADDRESSES))


def mail_keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search messages for job-offer keywords and score the matches by relevance."""
    return search.keyword_search(read_table(spark, data_dir, MESSAGES))


def mail_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index pre-2018 messages, add the rest incrementally, and return per-term statistics."""
    store = create_scratch_store(spark, data_dir, MESSAGES)
    index_root = scratch_path(spark, "index")
    search_index.update_index(store, index_root, Period(end=date(2018, 1, 1)))
    return search_index.compute_term_statistics(
        search_index.update_index(store, index_root)
    )


def forged_sender_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose sender name spoofs an address at another host, with their junk status."""
    return forgeries.find_spoofed_names(*read_stored_mail(spark, data_dir))


def report_export(
    spark: SparkSession,
    data_dir: str,
    category: str = "newsletter",
    as_of: date = date(2018, 6, 30),
) -> DataFrame:
    """Export the standard reports as CSV, then read them back and profile each column."""
    mail_dfs = read_stored_mail(spark, data_dir)
    output_dir = scratch_path(spark, "reports")
    return export.profile_columns(
        export.export_reports(*mail_dfs, output_dir, category, as_of)
    )
