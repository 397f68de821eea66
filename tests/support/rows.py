"""Helpers for building and comparing small tables. All test mail is synthetic."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from mailframe.schemas import INPUT_TABLES, MESSAGES, Table

NOON = datetime(2016, 6, 1, 12)


def key(uid, mailbox="Inbox", account="ann", uidvalidity=1, **others) -> dict:
    return dict(
        account=account, mailbox=mailbox, uidvalidity=uidvalidity, uid=uid, **others
    )


def manifest_entry(uid, mailbox="Inbox", **others) -> dict:
    return key(uid, mailbox, **{"internal_date": NOON, **others})


def message(uid, mailbox="Inbox", **others) -> dict:
    return manifest_entry(uid, mailbox, **{"to_header": "", "body": "", **others})


def address(uid, source_field, email_address, mailbox="Inbox", **others) -> dict:
    fields = {"source_field": source_field, "email_address": email_address}
    return key(
        uid,
        mailbox,
        **{**fields, "host_name": email_address.rpartition("@")[2], **others},
    )


def download(fetch_id, uid, raw, mailbox="Inbox", **others) -> dict:
    return manifest_entry(
        uid, mailbox, **{"fetch_id": fetch_id, "fetched_at": NOON, "raw": raw, **others}
    )


def host(host_name, category=None) -> dict:
    return {"host_name": host_name, "category": category}


def label_edit(edit_id, host_name, category, edited_at=NOON) -> dict:
    return {"edit_id": edit_id, "edited_at": edited_at, **host(host_name, category)}


def account(name, username=None) -> dict:
    login = {
        "imap_host": "imap.example",
        "imap_port": 993,
        "username": username or name,
    }
    return {"account": name, **login}


def mail(body: bytes = b"", **headers: str) -> bytes:
    """Build a raw message, replacing underscores in header names with hyphens."""
    lines = [
        f"{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items()
    ]
    return "".join(lines).encode() + b"\r\n" + body


def multipart(
    *parts: bytes, boundary: str = "cut", closed: bool = True, **headers: str
) -> bytes:
    delimiter = f"--{boundary}".encode()
    body = b"".join(delimiter + b"\r\n" + part + b"\r\n" for part in parts)
    close_delimiter = delimiter + b"--\r\n" if closed else b""
    return mail(
        body + close_delimiter,
        Content_Type=f'multipart/mixed; boundary="{boundary}"',
        **headers,
    )


def arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def create_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), table.schema)


def generate_messages(spark: SparkSession, count: int, accounts: int) -> DataFrame:
    """Generate messages with one sender each, assigned round-robin to accounts '0', '1', etc."""
    df = spark.range(count).selectExpr(
        f"string(id % {accounts}) AS account",
        "'Inbox' AS mailbox",
        "1L AS uidvalidity",
        f"id div {accounts} AS uid",
        "'Al <al@x.example>' AS from_header",
    )
    return df.to(MESSAGES.schema)


def write_tables(data_dir: Path, rows_by_table: Mapping[Table, list[dict]]) -> str:
    """Write every input table to `data_dir` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        rows = arrow_table(table, rows_by_table.get(table, []))
        pq.write_table(rows, data_dir / f"{table.name}.parquet")
    return str(data_dir)


def load(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def to_multiset(
    rows: DataFrame | Iterable, columns: list[str] | None = None
) -> Counter:
    """Convert rows to a multiset of tuples, optionally selecting only `columns`.

    Floats are rounded to nine decimal places.
    """
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    if columns:
        rows = ([row[column] for column in columns] for row in rows)
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_rows_equal(actual: DataFrame, expected: Iterable[dict]) -> None:
    assert to_multiset(actual) == to_multiset(expected, actual.columns)
