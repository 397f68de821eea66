"""Tests for streaming jobs that read one file at a time, with crashes before and after a commit."""

import os
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from mailframe.jobs.curation import merge_label_edits
from mailframe.jobs.sync import sync
from mailframe.streaming import listings
from tests.support.rows import (
    NOON,
    to_multiset,
    download,
    create_df,
    mail,
)

OFFER_MAIL = mail(From="Rae <rae@jobs.example>", Date="1 Jun 2016 12:00 +0000")


def make_offer_downloads(*minutes, account="ann"):
    timestamps = {minute: NOON + timedelta(minutes=minute) for minute in minutes}
    return [
        download(m, m, OFFER_MAIL, internal_date=ts, account=account)
        for m, ts in timestamps.items()
    ]


def test_upsert_compacts_superseded_revisions(spark, store):
    volume = replace(listings.DAILY_VOLUME, max_appends=2)
    for account, count in [("ann", 1), ("bob", 1), ("ann", 2), ("ann", 3)]:
        row = {"account": account, "num_messages": count}
        volume.upsert(store, create_df(spark, volume.table, [row]))
    assert to_multiset(volume.read(store), ["account", "num_messages"]) == to_multiset(
        [("ann", 3), ("bob", 1)]
    )
    assert store.read(volume.table).count() == 3
