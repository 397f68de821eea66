"""Plans for registering and labelling hosts."""

from pyspark.sql import DataFrame, SparkSession

from mailframe.jobs import curation
from mailframe.operators import hosts, labels, triage, volumes
from mailframe.plans.workspace import (
    read_table,
    read_tables,
    read_stored_mail,
    create_scratch_store,
)
from mailframe.schemas import ADDRESSES, HOSTS, LABEL_EDITS, MESSAGES


def distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct hosts in the address table."""
    return hosts.distinct_hosts(read_table(spark, data_dir, ADDRESSES))


def new_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hosts that appear in the address table but not in the host table."""
    return hosts.unregistered_hosts(*read_tables(spark, data_dir, ADDRESSES, HOSTS))


def host_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unregistered hosts as uncategorized and return the full host table."""
    store = create_scratch_store(spark, data_dir, ADDRESSES, HOSTS)
    curation.append_new_hosts(store)
    return store.read(HOSTS)


def bulk_sender_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered hosts that sent mail filed as junk, with their current category."""
    messages, addresses, registered_hosts = read_stored_mail(spark, data_dir)
    return registered_hosts.join(
        hosts.junk_senders(messages, addresses), "host_name", "left_semi"
    )


def spam_host_labeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the spam rule to the host table, labelling uncategorized junk senders as spam."""
    messages, addresses, registered_hosts = read_stored_mail(spark, data_dir)
    return hosts.label_uncategorized_hosts(
        registered_hosts, hosts.junk_senders(messages, addresses)
    )


def host_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register new hosts and apply the spam rule, preserving curated labels."""
    return curation.maintain_hosts(
        create_scratch_store(spark, data_dir, MESSAGES, ADDRESSES, HOSTS)
    )


def host_label_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each host's latest manual label edit into the host table."""
    edits = read_table(spark, data_dir, LABEL_EDITS)
    return curation.merge_label_edits(
        create_scratch_store(spark, data_dir, HOSTS), edits
    )


def curation_cycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register hosts, apply the spam rule and merge label edits, then report category coverage."""
    store = create_scratch_store(spark, data_dir, MESSAGES, ADDRESSES, HOSTS)
    curated_hosts = curation.curate(store, read_table(spark, data_dir, LABEL_EDITS))
    return volumes.category_coverage(
        store.read(MESSAGES), store.read(ADDRESSES), curated_hosts
    )


def host_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's manual label history as validity intervals."""
    return labels.label_periods(read_table(spark, data_dir, LABEL_EDITS))


def category_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sender host's manual label as of each message's arrival time."""
    return labels.labels_at_arrival(
        *read_tables(spark, data_dir, MESSAGES, ADDRESSES, LABEL_EDITS)
    )


def host_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 uncategorized sender hosts by volume, with context for labelling."""
    return triage.review_queue(*read_stored_mail(spark, data_dir))


def spam_rule_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hosts the spam rule would label, with any evidence of false positives."""
    return triage.spam_rule_evidence(*read_stored_mail(spark, data_dir))


def subdomain_label_inherit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest categories for uncategorized hosts from their nearest labelled parent domain."""
    return triage.labels_from_parent_domains(read_table(spark, data_dir, HOSTS))


def host_label_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest categories for uncategorized hosts from hosts that share their relays."""
    return triage.labels_from_shared_relays(*read_stored_mail(spark, data_dir))
