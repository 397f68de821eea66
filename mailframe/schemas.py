"""Names and declared schemas of the mail tables. All timestamps are timezone-naive UTC."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BYTES = BinaryType()
DAY = DateType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()

# A UID is unique only within a given account, folder and UIDVALIDITY epoch.
FOLDER_KEY = ["account", "mailbox"]
EPOCH_KEY = [*FOLDER_KEY, "uidvalidity"]
MESSAGE_KEY = [*EPOCH_KEY, "uid"]
MESSAGE_KEY_TYPES = {"account": TEXT, "mailbox": TEXT, "uidvalidity": LONG, "uid": LONG}


@dataclass(frozen=True)
class Table:
    """A table's name and the schema it is always read with."""

    name: str
    schema: StructType

    @classmethod
    def of(cls, name: str, /, **column_types: DataType) -> "Table":
        return cls(
            name, StructType([StructField(*column) for column in column_types.items()])
        )

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


# Source tables from the mail servers.
ACCOUNTS = Table.of(
    "mail_accounts", account=TEXT, imap_host=TEXT, imap_port=INT, username=TEXT
)
LISTINGS = Table.of("mailbox_listings", account=TEXT, list_reply=TEXT, uidvalidity=LONG)
MANIFEST = Table.of("mail_manifest", **MESSAGE_KEY_TYPES, internal_date=TIME)
DOWNLOADS = Table.of(
    "raw_messages",
    fetch_id=LONG,
    **MESSAGE_KEY_TYPES,
    internal_date=TIME,
    fetched_at=TIME,
    raw=BYTES,
)
ARCHIVE = Table.of("raw_archive", **MESSAGE_KEY_TYPES, internal_date=TIME, raw=BYTES)

# Tables persisted in a store.
MESSAGES = Table.of(
    "stored_messages",
    **MESSAGE_KEY_TYPES,
    internal_date=TIME,
    to_header=TEXT,
    from_header=TEXT,
    subject=TEXT,
    cc_header=TEXT,
    sent=TEXT,
    received=TEXT,
    body=TEXT,
)
ADDRESSES = Table.of(
    "stored_addresses",
    **MESSAGE_KEY_TYPES,
    source_field=TEXT,
    email_address=TEXT,
    name=TEXT,
    host_name=TEXT,
)
HOSTS = Table.of("stored_hosts", host_name=TEXT, category=TEXT)
REJECTS = Table.of("rejects", **MESSAGE_KEY_TYPES, error=TEXT)
# An mbox file has no UIDs, so messages are keyed by their position in the file.
MBOX_MESSAGES = Table.of(
    "mbox_messages",
    **{name: MESSAGE_KEY_TYPES[name] for name in EPOCH_KEY},
    position=LONG,
    sha256=TEXT,
    **{
        field.name: field.dataType
        for field in MESSAGES.schema
        if field.name not in MESSAGE_KEY
    },
)

# Extracts of externally stored mail.
JOB_MAIL = Table.of(
    "job_mail",
    mail_id=LONG,
    account=TEXT,
    host_name=TEXT,
    internal_date=TIME,
    subject=TEXT,
    body=TEXT,
)
MENTIONS = Table.of(
    "contact_mentions", mention_id=LONG, account=TEXT, email_address=TEXT, name=TEXT
)

# Manual label edits from curators.
LABEL_EDITS = Table.of(
    "host_label_edits", edit_id=LONG, host_name=TEXT, category=TEXT, edited_at=TIME
)

INPUT_TABLES = (
    ACCOUNTS,
    LISTINGS,
    MANIFEST,
    DOWNLOADS,
    MESSAGES,
    ADDRESSES,
    HOSTS,
    LABEL_EDITS,
    JOB_MAIL,
    MENTIONS,
)
