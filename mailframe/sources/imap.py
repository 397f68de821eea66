"""Live IMAP accounts as a distributed source.

Each step maps a DataFrame of requests to a DataFrame of responses. An account's requests are
partitioned into `max_connections` slots, and each slot is processed by a single task. This limits
connections per account while still searching and fetching large folders in parallel. Keep
speculative execution disabled, since a duplicate task can open an extra connection.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import partial, reduce
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    format_string,
    get,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from mailframe.functions.times import MONTHS, parse_date_header
from mailframe.operators.downloads import NO_CONTENT_ERROR
from mailframe.operators.listings import selectable_folders
from mailframe.schemas import (
    BYTES,
    DAY,
    EPOCH_KEY,
    FOLDER_KEY,
    MESSAGE_KEY,
    LONG,
    REJECTS,
    TEXT,
    Table,
)
from mailframe.session import task_count
from mailframe.sources.imap_session import Command, Login, Record, Session
from mailframe.sources.scratch import materialize
from mailframe.sources.tables import read_parquet

# Per folder: every message below `next_uid` that arrived on or after `since` is stored or rejected.
CURSORS = Table.of(
    "folder_cursors",
    account=TEXT,
    mailbox=TEXT,
    uidvalidity=LONG,
    next_uid=LONG,
    since=DAY,
)

# Splits one folder's requests into batches, each handled by a single command.
RequestBatcher = Callable[[Session, Iterator[Record]], Iterator[Sequence[Record]]]

_MAX_UID = 2**32 - 1


@dataclass
class ImapServers:
    """A `MailServers` implementation that connects by calling `login` on the executors.

    Each fetch is limited to `messages_per_fetch` messages and `bytes_per_fetch` bytes, based on
    server-reported sizes. Oversized messages and those of unknown size are fetched individually.
    """

    login: Login
    max_connections: int = 4
    messages_per_search: int = 20_000
    messages_per_fetch: int = 500
    bytes_per_fetch: int = 2**23
    retry_waits: Sequence[float] = (1.0, 5.0, 30.0)
    _faults: list[DataFrame] = field(default_factory=list, init=False, repr=False)
    _resumed: tuple[DataFrame, ...] = field(default=(), init=False, repr=False)
    _retries: DataFrame | None = field(default=None, init=False, repr=False)
    _reached: DataFrame | None = field(default=None, init=False, repr=False)

    def resume(self, cursors: DataFrame, retries: DataFrame) -> None:
        """Make the next run skip UIDs below the cursors, except for the keys in `retries`."""
        self._resumed = cursors, retries

    def folders(self, accounts: DataFrame) -> DataFrame:
        """List selectable folders. This starts a new run and clears the previous run's errors."""
        self._faults.clear()
        empty_state = (
            read_parquet(accounts.sparkSession, table) for table in (CURSORS, REJECTS)
        )
        (cursors, self._retries), self._resumed = self._resumed or empty_state, ()

        requests = accounts.select("account", lit(None).cast(TEXT).alias("mailbox"))
        responses = self._ask(accounts, requests, Session.list_folders, list_reply=TEXT)
        names = selectable_folders(
            self._answered(responses).withColumn("uidvalidity", lit(0))
        )
        saved_cursors = cursors.selectExpr(
            *FOLDER_KEY, "uidvalidity AS known_epoch", "next_uid AS known_up_to"
        )
        requests = names.select(
            *FOLDER_KEY, lit(self.messages_per_search).alias("page_size")
        )
        requests = requests.join(saved_cursors, FOLDER_KEY, "left")
        response_types = {
            "uidvalidity": LONG,
            "next_uid": LONG,
            "page_starts": ArrayType(LONG),
        }
        return self._answered(
            self._ask(accounts, requests, Session.describe_folder, **response_types)
        )

    def search(self, accounts: DataFrame, folders: DataFrame, since: date) -> DataFrame:
        # SINCE uses the server's local date, so start the search one day earlier.
        start = since - timedelta(days=1)
        imap_date = f"{start.day:02}-{MONTHS[start.month - 1].title()}-{start.year}"
        pages = self._pages(folders).withColumn("since", lit(imap_date))
        partition_key = col("page")
        results = self._ask(
            accounts, pages, Session.search_page, partition_key, uid=LONG, arrival=TEXT
        )
        arrival = parse_date_header(
            regexp_replace("arrival", r"-(\p{Alpha}{3})-", " $1 ")
        )
        parse_error = format_string(
            "uid %s has the unreadable arrival time %s", "uid", "arrival"
        )
        error = coalesce("error", when(col("internal_date").isNull(), parse_error))
        parsed = results.withColumn("internal_date", arrival).withColumn("error", error)

        completed_folders = folders.join(
            parsed.dropna(subset="error"), FOLDER_KEY, "left_anti"
        )
        self._reached = completed_folders.dropna(subset="next_uid").withColumn(
            "since", lit(since)
        )
        return self._answered(parsed).select(*MESSAGE_KEY, "internal_date")

    def download(self, accounts: DataFrame, requested_keys: DataFrame) -> DataFrame:
        requests = requested_keys.select(
            *MESSAGE_KEY, "internal_date", lit(0).cast(LONG).alias("fetch_id")
        )
        partition_key = xxhash64(floor(col("uid") / self.messages_per_fetch))
        batcher = partial(
            _batch_requests_by_size, self.messages_per_fetch, self.bytes_per_fetch
        )
        fetched = self._ask(
            accounts, requests, Session.fetch, partition_key, batcher, raw=BYTES
        )
        self._note_faults(
            fetched.where(col("raw").isNull()).fillna({"error": NO_CONTENT_ERROR})
        )
        return fetched

    def cursors(self) -> DataFrame:
        """Return CURSORS rows for the folders that this run searched without errors.

        Save them only after every message found has been stored or rejected.
        """
        return self._reached.select(*CURSORS.columns)

    def faults(self) -> DataFrame:
        """Return this run's listing, date and download errors: `account`, `mailbox`, `error`."""
        return reduce(DataFrame.unionByName, self._faults).distinct()

    def _pages(self, folders: DataFrame) -> DataFrame:
        """Build UID ranges (`first` to `last`) covering unsearched messages and retries."""
        next_start = get("page_starts", col("page") + 1)
        new_pages = folders.select(
            "*", posexplode("page_starts").alias("page", "first")
        ).select(
            *EPOCH_KEY,
            "page",
            "first",
            coalesce(next_start - 1, lit(_MAX_UID)).alias("last"),
        )
        resumed_folders = folders.where("uidvalidity = known_epoch").select(
            *EPOCH_KEY, "known_up_to"
        )
        return new_pages.union(
            self._retries.join(resumed_folders, EPOCH_KEY)
            .where("uid < known_up_to")
            .groupBy(*EPOCH_KEY, floor(col("uid") / self.messages_per_search))
            .agg(F.min("uid"), F.max("uid"))
        )

    def _note_faults(self, responses: DataFrame) -> None:
        self._faults.append(
            responses.select(*FOLDER_KEY, "error").dropna(subset="error")
        )

    def _answered(self, responses: DataFrame) -> DataFrame:
        self._note_faults(responses)
        return responses.where(col("error").isNull()).drop("error")

    def _ask(
        self,
        accounts: DataFrame,
        requests: DataFrame,
        command: Command,
        partition_key: Column | None = None,
        calls: RequestBatcher = lambda _session, requests: batched(requests, 1),
        **response_types: DataType,
    ) -> DataFrame:
        """Run the requests and materialize the responses so later steps never resend them."""
        response_fields = [
            StructField(*column) for column in {**response_types, "error": TEXT}.items()
        ]
        schema = StructType([*requests.schema, *response_fields]).toNullable()
        process_partition = partial(
            _execute_requests,
            new_session=partial(Session, self.login, tuple(self.retry_waits)),
            command=command,
            calls=calls,
            schema=to_arrow_schema(schema),
        )
        slot_columns = (
            []
            if partition_key is None
            else [pmod(partition_key, lit(self.max_connections))]
        )
        return materialize(
            requests.join(accounts, "account")
            .repartition(task_count(requests.sparkSession), "account", *slot_columns)
            .sortWithinPartitions(*requests.columns)
            .mapInArrow(process_partition, schema)
        )


def _execute_requests(
    batches: Iterator[pa.RecordBatch],
    new_session: Callable[[], Session],
    command: Command,
    calls: RequestBatcher,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    requests = (request for batch in batches for request in batch.to_pylist())
    for _, account_requests in groupby(requests, lambda request: request["account"]):
        with closing(new_session()) as session:
            for _, epoch_requests in groupby(
                account_requests, lambda request: [*map(request.get, EPOCH_KEY)]
            ):
                for request_batch in calls(session, epoch_requests):
                    yield pa.RecordBatch.from_pylist(
                        session.answer(command, request_batch), schema
                    )


def _batch_requests_by_size(
    max_messages: int, max_bytes: int, session: Session, requests: Iterator[Record]
) -> Iterator[list[Record]]:
    for chunk in batched(requests, max_messages):
        sizes = session.sizes(chunk)
        batch = []
        batch_bytes = 0
        for request in chunk:
            size = sizes.get(request["uid"], max_bytes)
            if batch and batch_bytes + size > max_bytes:
                yield batch
                batch, batch_bytes = [], 0
            batch.append(request)
            batch_bytes += size
        yield batch
