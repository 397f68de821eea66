"""Archive the attachments omitted from the message table, deduplicated by content hash.

The archive is a separate store. Content is hashed in the task that reads the message and then
selected by row position, so it is never shuffled, even under heavy skew (such as a logo attached to
a third of all messages).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, inline_outer, rank

from mailframe.algorithms.joins import anti_join_history
from mailframe.algorithms.positions import rows_at, with_row_position
from mailframe.functions.mime import attachments
from mailframe.jobs.intake import find_new_attempts
from mailframe.operators.downloads import project_attempts, size_and_checksum
from mailframe.schemas import (
    BYTES,
    INT,
    MESSAGE_KEY,
    MESSAGE_KEY_TYPES,
    LONG,
    TEXT,
    TIME,
    Table,
)
from mailframe.sources.key_index import KeyIndex
from mailframe.sources.scratch import materialize, short_lived_scratch
from mailframe.sources.store import MailStore

ATTACHMENT_CONTENTS = Table.of(
    "attachment_contents", sha256=TEXT, num_bytes=LONG, content=BYTES
)
ATTACHMENT_LINKS = Table.of(
    "attachment_links",
    **MESSAGE_KEY_TYPES,
    internal_date=TIME,
    part_number=INT,
    file_name=TEXT,
    content_type=TEXT,
    sha256=TEXT,
)
# Includes messages without attachments, so that no message is parsed twice.
EXAMINED_MESSAGES = Table.of("examined_messages", **MESSAGE_KEY_TYPES)


def archive_attachments(attempts: DataFrame, root: str) -> MailStore:
    """Append attachments from unprocessed messages to the archive at `root` in a single commit.

    Any part with an attachment disposition or a file name is included, regardless of type or size.
    """
    archive = MailStore.open_or_create(attempts.sparkSession, root)
    with short_lived_scratch(archive.spark), archive.transaction():
        archive.declare(ATTACHMENT_CONTENTS, ATTACHMENT_LINKS, EXAMINED_MESSAGES)
        if unprocessed := find_new_attempts(
            attempts, KeyIndex(archive, EXAMINED_MESSAGES)
        ):
            _append_attachments(archive, *unprocessed)
    return archive


def summarize_contents(archive: MailStore) -> DataFrame:
    """Return the size, reference and account counts, first arrival and a file name per hash."""
    usage_stats = (
        archive.read(ATTACHMENT_LINKS)
        .groupBy("sha256")
        .agg(
            count("*").alias("num_references"),
            count_distinct("account").alias("num_accounts"),
            F.min("internal_date").alias("first_arrival"),
            F.min("file_name").alias("file_name"),
        )
    )
    return archive.read(ATTACHMENT_CONTENTS).drop("content").join(usage_stats, "sha256")


def _append_attachments(
    archive: MailStore, new_keys: DataFrame, attempts: DataFrame
) -> None:
    exploded = project_attempts(
        attempts, "internal_date", inline_outer(attachments("raw"))
    )
    parts = with_row_position(
        materialize(exploded.select("*", *size_and_checksum("content")))
    )
    first_attempt_parts = materialize(
        parts.drop("content")
        .withColumn(
            "rank", rank().over(Window.partitionBy(*MESSAGE_KEY).orderBy("attempt"))
        )
        .filter("rank = 1")
        .dropDuplicates([*MESSAGE_KEY, "part_number"])
        .join(new_keys, MESSAGE_KEY, "left_semi")
    )
    links = first_attempt_parts.dropna(subset="sha256")
    archive.append(
        EXAMINED_MESSAGES, first_attempt_parts.select(*MESSAGE_KEY).distinct()
    )
    archive.append(ATTACHMENT_LINKS, links)

    deduplicated = materialize(links.dropDuplicates(["sha256"]))
    for contents in rows_at(
        parts,
        anti_join_history(deduplicated, archive.read(ATTACHMENT_CONTENTS), ["sha256"]),
    ):
        archive.append(ATTACHMENT_CONTENTS, contents)
