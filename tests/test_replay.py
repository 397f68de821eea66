"""Tests for backfills: which tables are streamed in place and what data is copied from the rest."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnull

from mailframe.functions.headers import header_block
from mailframe.operators.downloads import without_bodies
from mailframe.plans.workspace import read_table
from mailframe.schemas import DOWNLOADS
from tests.support.rows import to_multiset, download

HEADERS = b"Subject: Hello\r\n"
MAIL = HEADERS + b"\r\nA body.\r\n"


def test_stripping_bodies_preserves_headers_and_failure_status(spark, data_dir):
    attempts = read_table(spark, data_dir, DOWNLOADS)
    columns = (
        "fetch_id",
        isnull("raw").alias("failed"),
        header_block(col("raw")).alias("block"),
    )
    assert to_multiset(without_bodies(attempts).select(*columns)) == to_multiset(
        attempts.select(*columns)
    )
