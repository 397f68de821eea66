"""Parse and deduplicate the log of download attempts into messages.

A message may be downloaded several times, and later copies can be truncated, so the successful
attempt with the lowest `fetch_id` is kept. Parsing runs before deduplication, so only the requested
columns are shuffled instead of the raw message with its attachments.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    posexplode,
    row_number,
    sha2,
)

from mailframe.algorithms.joins import split_by_bloom_filter
from mailframe.functions.headers import (
    header_block,
    header_value,
    truncate_at_blank_line,
)
from mailframe.functions.mime import body_source, message_body, mime_parts
from mailframe.functions.times import month_start
from mailframe.operators.listings import with_clean_mailbox
from mailframe.schemas import MESSAGE_KEY, MESSAGES
from mailframe.sources.scratch import materialize

# Maps each stored column to its source header.
STORED_HEADERS = {
    "to_header": "To",
    "from_header": "From",
    "subject": "Subject",
    "cc_header": "CC",
    "sent": "Date",
    "received": "Received",
}

NO_CONTENT_ERROR = "no download attempt returned the message"


def header(name: str) -> Column:
    """Extract a header from the raw message, for use in `first_downloads`."""
    return header_value("header_block", name)


def stored_header(column: str) -> Column:
    """Extract the source header of a message table column, aliased to that column's name."""
    return header(STORED_HEADERS[column]).alias(column)


def size_and_checksum(column: str = "raw") -> list[Column]:
    """Return `num_bytes` and `sha256` for a binary column, by default the raw message."""
    size = octet_length(column).cast("long")
    return [size.alias("num_bytes"), sha2(column, 256).alias("sha256")]


def without_bodies(attempts: DataFrame) -> DataFrame:
    """Strip message bodies for jobs that read only headers. `raw` stays null for failed attempts."""
    return attempts.withColumn("raw", truncate_at_blank_line(col("raw")))


def first_downloads(attempts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the normalized key and `columns` of each message's first successful attempt."""
    return keep_first_attempts(project_attempts(attempts, *columns))


def project_attempts(attempts: DataFrame, *columns: Column | str) -> DataFrame:
    """Apply the stateless projection step of `first_downloads`. Also works on a stream."""
    return (
        with_clean_mailbox(attempts)
        .filter(col("raw").isNotNull())
        .withColumn("header_block", header_block(col("raw")))
        .select(*MESSAGE_KEY, col("fetch_id").alias("attempt"), *columns)
    )


def keep_first_attempts(attempts: DataFrame) -> DataFrame:
    """Deduplicate projected attempts by message key, keeping the lowest `attempt`.

    Spark applies the rank limit in every task before the shuffle, so even a heavily skewed key
    shuffles only one row per task.
    """
    rank = row_number().over(Window.partitionBy(*MESSAGE_KEY).orderBy("attempt"))
    return (
        attempts.withColumn("rank", rank)
        .filter(col("rank") == 1)
        .drop("rank", "attempt")
    )


def first_raw_downloads(attempts: DataFrame) -> DataFrame:
    """Return the key, `internal_date` and `raw` of each message's first successful attempt.

    Most keys have a single attempt and need no ranking, so their payloads are not shuffled.
    """
    attempts = with_clean_mailbox(attempts)
    duplicate_keys = materialize(
        attempts.groupBy(*MESSAGE_KEY).count().filter("count > 1")
    )
    possible_duplicates, unique = split_by_bloom_filter(
        project_attempts(attempts, "internal_date", "raw"), duplicate_keys, MESSAGE_KEY
    )
    return keep_first_attempts(possible_duplicates).unionByName(unique.drop("attempt"))


def message_contents() -> list[Column]:
    """Extract the six stored headers and the body from the `header_block` and `raw` columns."""
    headers = {column: header(name) for column, name in STORED_HEADERS.items()}
    headers["to_header"] = coalesce(headers["to_header"], lit(""))
    return [
        value.alias(name)
        for name, value in (headers | {"body": message_body("raw")}).items()
    ]


def parse_attempts(attempts: DataFrame) -> DataFrame:
    """Parse every successful `attempt` into the message table's columns, without a shuffle."""
    return project_attempts(attempts, "internal_date", *message_contents())


def parse_messages(attempts: DataFrame) -> DataFrame:
    """Parse and deduplicate downloads into message table rows. Unused columns are pruned."""
    return keep_first_attempts(parse_attempts(attempts)).select(*MESSAGES.columns)


def part_inventory(attempts: DataFrame) -> DataFrame:
    """Return one row per leaf MIME part of each message, numbered from 1 in depth-first order."""
    messages = first_downloads(attempts, mime_parts("raw").alias("parts"))
    return messages.select(
        *MESSAGE_KEY, posexplode("parts").alias("position", "part")
    ).select(*MESSAGE_KEY, (col("position") + 1).alias("part_number"), "part.*")


def body_sources(attempts: DataFrame) -> DataFrame:
    """Return the MIME part that each message's body comes from, with its encoding."""
    return first_downloads(attempts, body_source("raw").alias("source")).select(
        *MESSAGE_KEY, "source.*"
    )


def decoding_losses(attempts: DataFrame) -> DataFrame:
    """Count bodies per charset and transfer encoding, and how many lost bytes during decoding."""
    return (
        body_sources(attempts)
        .dropna(subset="part_number")
        .groupBy("charset", "transfer_encoding")
        .agg(count("*").alias("num_messages"), count_if("is_lossy").alias("num_lossy"))
    )


def archive_volume(attempts: DataFrame, archive: DataFrame) -> DataFrame:
    """Count logged attempts, archived messages and archived bytes per account and arrival month."""
    month = month_start("internal_date").alias("month_start")
    logged = attempts.select("account", month)
    archived = archive.select("account", month, octet_length("raw").alias("size"))
    return (
        logged.unionByName(archived, allowMissingColumns=True)
        .groupBy("account", "month_start")
        .agg(
            count_if(col("size").isNull()).alias("num_input_rows"),
            count("size").alias("num_messages"),
            coalesce(F.sum("size"), lit(0)).alias("num_bytes"),
        )
    )
