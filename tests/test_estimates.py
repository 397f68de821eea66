from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from mailframe.operators.estimates import host_reach
from mailframe.plans import estimating
from mailframe.plans.workspace import read_table
from mailframe.schemas import ADDRESSES, DOWNLOADS, MESSAGES
from tests.support.plain_mail import first_downloads, stored_key
from tests.support.rows import (
    NOON,
    address,
    to_multiset,
    download,
    load,
    message,
    write_tables,
)


@pytest.fixture(scope="module", params=["large", "awkward", "crowded"])
def data_dir(request, data_dirs, tmp_path_factory) -> str:
    """'crowded' has cardinalities far above the sketches' exact range and is skewed to one host."""
    if request.param != "crowded":
        return data_dirs[request.param]
    uids = range(40_000)
    senders = [
        f"u{uid if uid % 500 else 0}@h{uid % 3 and uid % 7}.example" for uid in uids
    ]
    tables = {
        MESSAGES: [
            message(uid, internal_date=NOON + timedelta(hours=uid)) for uid in uids
        ],
        ADDRESSES: [address(uid, "from", sender) for uid, sender in enumerate(senders)]
        + [address(uid, "to", "heavy@x.example") for uid in range(81)],
        DOWNLOADS: [download(uid, uid, b"x" * (uid * uid % 701)) for uid in uids],
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


def load_sender_addresses(data_dir) -> list[dict]:
    return [row for row in load(data_dir, ADDRESSES) if row["source_field"] == "from"]


def approx_len(values: set):
    return pytest.approx(len(values), rel=0.05, abs=1)


def test_host_reach(spark, data_dir):
    rows_by_host = defaultdict(list)
    for row in load_sender_addresses(data_dir):
        rows_by_host[row["host_name"].lower()].append(row)
    assert {
        row[0]: row[1:]
        for row in estimating.approx_host_reach(spark, data_dir).collect()
    } == {
        host_name: (
            len(rows),
            approx_len({row["email_address"].lower() for row in rows}),
            approx_len({row["account"] for row in rows}),
        )
        for host_name, rows in rows_by_host.items()
    }


def test_host_reach_ignores_row_order_and_duplicates(spark, data_dir):
    addresses_df = read_table(spark, data_dir, ADDRESSES)
    shuffled_df = addresses_df.union(addresses_df).repartition(7)
    expected_df, actual_df = (
        host_reach(df).drop("num_emails") for df in (addresses_df, shuffled_df)
    )
    assert to_multiset(expected_df) == to_multiset(actual_df)


def test_rolling_senders(spark, data_dir):
    arrivals = {
        stored_key(row): row["internal_date"] for row in load(data_dir, MESSAGES)
    }
    senders_by_month = defaultdict(set)
    for row in load_sender_addresses(data_dir):
        if arrival := arrivals.get(stored_key(row)):
            senders_by_month[arrival.year * 12 + arrival.month - 1].add(
                row["email_address"].lower()
            )
    actual = estimating.approx_rolling_senders(spark, data_dir).collect()
    assert {row[0]: row[1:] for row in actual} == {
        date(month // 12, month % 12 + 1, 1): (
            approx_len(senders),
            approx_len(
                set().union(
                    *(senders_by_month.get(month - lag, ()) for lag in range(12))
                )
            ),
        )
        for month, senders in senders_by_month.items()
    }


def test_heavy_hitter_addresses(spark, data_dir):
    counts = Counter(row["email_address"].lower() for row in load(data_dir, ADDRESSES))
    total = counts.total()
    expected = {email: count for email, count in counts.items() if count * 500 >= total}
    assert expected
    assert (
        dict(estimating.approx_heavy_addresses(spark, data_dir).collect()) == expected
    )


def test_size_quantiles(spark, data_dir):
    sizes_by_mailbox = defaultdict(list)
    for row in first_downloads(load(data_dir, DOWNLOADS)):
        sizes_by_mailbox[row["mailbox"]].append(len(row["raw"]))
    rows = estimating.approx_message_size_quantiles(spark, data_dir).collect()
    assert sorted(row.mailbox for row in rows) == sorted(sizes_by_mailbox)
    for mailbox, count, total, *estimates in rows:
        sizes = sorted(sizes_by_mailbox[mailbox])
        assert (count, total) == (len(sizes), sum(sizes))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            rank_tolerance = 0.005 * count + 1
            valid_sizes = [
                size
                for rank, size in enumerate(sizes, 1)
                if abs(rank - quantile * count) <= rank_tolerance
            ]
            assert valid_sizes[0] <= estimate <= valid_sizes[-1]
