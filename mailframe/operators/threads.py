"""Conversation threads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, coalesce, col, concat, explode, lit

from mailframe.algorithms.components import connected_components, build_star_edges
from mailframe.functions.headers import message_ids
from mailframe.operators.downloads import first_downloads, header
from mailframe.schemas import MESSAGE_KEY
from mailframe.sources.scratch import materialize

THREAD_HEADERS = ("Message-ID", "In-Reply-To", "References")


def message_threads(attempts: DataFrame) -> DataFrame:
    """Assign each downloaded message to a thread, identified by the thread's lowest `fetch_id`.

    Threads are connected components of messages linked by shared message IDs within an account.
    Replies to a missing parent therefore stay in one thread, and reference cycles are safe.
    """
    ids = array_distinct(
        concat(*(message_ids(header(name)) for name in THREAD_HEADERS))
    )
    messages = materialize(first_downloads(attempts, "fetch_id", ids.alias("ids")))
    references = messages.select("fetch_id", "account", explode("ids").alias("id"))
    threads = connected_components(
        build_star_edges(references, "fetch_id", ["account", "id"])
    )
    return messages.join(threads, col("fetch_id") == col("node"), "left").select(
        *MESSAGE_KEY,
        coalesce("component", "fetch_id").alias("thread_id"),
        coalesce("size", lit(1)).alias("thread_size"),
    )
