"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from mailframe.algorithms.joins import build_pruning_filter, join_lookup
from mailframe.operators.addresses import ADDRESS_HEADERS, pending_keys
from mailframe.operators.reports import sender_details
from mailframe.operators.volumes import category_rollup, monthly_counts, monthly_trend
from mailframe.plans.catalog import PLANS
from mailframe.plans.workspace import read_stored_mail
from mailframe.schemas import ADDRESSES, MESSAGES
from tests.support.plans import physical_plan, shuffled_columns

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture
def plan_of(spark, data_dirs):
    return lambda name: physical_plan(PLANS[name](spark, data_dirs["small"]))


def test_joining_hot_key_to_its_aggregate_uses_skew_join(spark):
    skewed = spark.range(0, 60_000, 1, 8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    joined = join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
    total = joined.agg(F.sum(col("id") * col("count")))
    total.collect()
    assert "skew=true" in physical_plan(total)


@pytest.mark.parametrize(
    "report", [monthly_counts, monthly_trend, category_rollup, sender_details]
)
def test_report_uses_skew_join_for_high_volume_host(spark, report):
    keys = spark.range(0, 30_000, 1, 8).selectExpr(
        "'ann' AS account", "'Inbox' AS mailbox", "1L AS uidvalidity", "id AS uid"
    )
    messages = keys.selectExpr("*", "localtimestamp() AS internal_date").to(
        MESSAGES.schema
    )
    sender_host = "concat('h', if(uid % 3 = 0, 0, uid % 500)) AS host_name"
    addresses = keys.selectExpr("*", "'from' AS source_field", sender_host).to(
        ADDRESSES.schema
    )
    hosts = spark.range(500).selectExpr(
        "concat('h', id) AS host_name", "'recruiter' AS category"
    )
    result = report(messages, addresses, hosts)
    result.collect()
    assert "skew=true" in physical_plan(result)


@pytest.mark.parametrize(
    "name", ["header_extract", "address_extract", "extraction_stats", "sent_timestamp"]
)
def test_header_address_and_date_parsing_uses_no_python_udfs(plan_of, name):
    assert not re.search("Python|Arrow", plan_of(name))


def test_bodies_are_parsed_once_and_before_the_shuffle(plan_of):
    assert re.findall("Exchange|ArrowEvalPython", plan_of("body_extract")) == [
        "Exchange",
        "ArrowEvalPython",
    ]


def test_fetch_does_not_shuffle_raw_mail(spark, data_dirs):
    shuffled = shuffled_columns(PLANS["imap_fetch"](spark, data_dirs["small"]))
    assert "sha256" in shuffled and "raw" not in shuffled


@pytest.mark.parametrize(
    "name", ["message_append", "imap_copy_messages", "attachment_archive"]
)
def test_storing_mail_shuffles_only_keys(spark, data_dirs, writes, name):
    PLANS[name](spark, data_dirs["small"])
    shuffled = set().union(*(write.shuffled for write in writes))
    assert "at_row" in shuffled and shuffled.isdisjoint(
        ["raw", "body", "subject", "content"]
    )


def test_pending_keys_does_not_shuffle_headers(spark, data_dirs):
    messages, addresses, _ = read_stored_mail(spark, data_dirs["small"])
    shuffled = shuffled_columns(pending_keys(messages, addresses))
    assert "uid" in shuffled and shuffled.isdisjoint(
        ["field", *ADDRESS_HEADERS.values()]
    )


@pytest.mark.parametrize(
    "name", ["category_messages", "category_at_arrival", "recruiter_reply_delays"]
)
def test_joined_inputs_are_computed_once(plan_of, name):
    assert plan_of(name).count("SortMergeJoin") == 1


def test_account_filter_is_pushed_down_for_small_batch(spark, data_dirs):
    messages = read_stored_mail(spark, data_dirs["small"])[0]
    under_limit, over_limit = (
        build_pruning_filter(messages, "account", limit) for limit in (100, 2)
    )
    assert "In(account" in physical_plan(messages.filter(under_limit))
    assert (
        messages.filter(under_limit).count()
        == messages.filter(over_limit).count()
        == messages.count()
    )


def test_start_date_filter_is_pushed_down(plan_of):
    assert "GreaterThanOrEqual(internal_date,2015-04-01" in plan_of("new_messages")


@pytest.mark.parametrize(
    "name",
    [
        "uncategorized_host_counts",
        "sender_details",
        "category_volume_rollup",
        "category_at_arrival",
        "recruiter_reply_delays",
        "fetch_uid_ranges",
        "address_book",
        "store_integrity_audit",
        "uidvalidity_remap",
    ],
)
def test_reports_avoid_body_scans_broadcasts_cross_joins_and_single_partitions(
    plan_of, name
):
    assert not re.search(
        "body:string|Broadcast|Cartesian|SinglePartition", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_senders_per_account",
        "header_extract",
        "body_extract",
        "address_extract",
        "mime_part_inventory",
        "approx_message_size_quantiles",
    ],
)
def test_window_group_limit_is_applied_before_the_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(name))
