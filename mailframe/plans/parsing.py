"""Plans for parsing raw messages and stored headers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mailframe.operators import addresses, downloads, reports
from mailframe.plans.workspace import read_table, read_tables
from mailframe.schemas import ADDRESSES, DOWNLOADS, MESSAGE_KEY, MESSAGES


def header_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract To, From, Subject, CC, Date and the first Received header from downloaded mail."""
    return _read_parsed_messages(spark, data_dir).select(
        *MESSAGE_KEY, *downloads.STORED_HEADERS
    )


def body_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each downloaded message's body from its MIME tree and decode it to text."""
    return _read_parsed_messages(spark, data_dir).select(*MESSAGE_KEY, "body")


def body_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MIME part selected as each downloaded message's body, or null if there is none."""
    return downloads.body_sources(read_table(spark, data_dir, DOWNLOADS)).select(
        *MESSAGE_KEY, "part_number", "content_type"
    )


def body_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bodies and lossy decodes per declared charset and transfer encoding."""
    return downloads.decoding_losses(read_table(spark, data_dir, DOWNLOADS))


def mime_part_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all MIME parts, including the attachments and HTML omitted from the message table."""
    return downloads.part_inventory(read_table(spark, data_dir, DOWNLOADS))


def address_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract names, addresses and hosts from the To, From and CC headers of downloaded mail."""
    return addresses.rebuild_addresses(_read_parsed_messages(spark, data_dir))


def address_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the non-empty To, From and CC headers of stored messages into one row per header."""
    return addresses.address_fields(read_table(spark, data_dir, MESSAGES))


def pending_address_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty To, From and CC headers that have no address rows yet."""
    return addresses.pending_fields(*read_tables(spark, data_dir, MESSAGES, ADDRESSES))


def extraction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per field, the pending headers and the addresses that an extraction would add."""
    return addresses.extraction_stats(pending_address_fields(spark, data_dir))


def addresses_with_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored address with its derived host."""
    return addresses.with_host(read_table(spark, data_dir, ADDRESSES))


def to_addresses_with_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored To recipient with the host derived from its address."""
    return addresses.to_recipients(addresses_with_host(spark, data_dir))


def sent_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored Date header into a UTC timestamp."""
    messages = read_table(spark, data_dir, MESSAGES)
    return reports.with_sent_time(messages).select(*MESSAGE_KEY, "sent", "sent_ts")


def sent_date_parts(
    spark: SparkSession, data_dir: str, as_of: date = date(2020, 1, 15)
) -> DataFrame:
    """Return each Date header with its year and the `as_of` year (fixed for reproducibility)."""
    return reports.sent_years(read_table(spark, data_dir, MESSAGES), as_of)


def subject_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfold stored Subject headers and decode their MIME encoded words."""
    return reports.readable_subjects(read_table(spark, data_dir, MESSAGES))


def _read_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return downloads.parse_messages(read_table(spark, data_dir, DOWNLOADS))
