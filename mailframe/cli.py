"""Sync, label and analyse large mail collections."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from mailframe.functions.addresses import all_addresses_lowered, spaced_addresses
from mailframe.functions.categories import RECRUITER
from mailframe.functions.mailboxes import JUNK_MAILBOX
from mailframe.jobs import (
    archives,
    attachments,
    copy,
    curation,
    export,
    extraction,
    retention,
    search_index,
    sync,
)
from mailframe.operators.listings import DEFAULT_SINCE
from mailframe.operators.views import derived_views
from mailframe.plans.catalog import PLANS
from mailframe.plans.workspace import input_paths, read_stored_mail
from mailframe.schemas import (
    ACCOUNTS,
    ADDRESSES,
    ARCHIVE,
    DOWNLOADS,
    HOSTS,
    LABEL_EDITS,
    MESSAGES,
)
from mailframe.session import build_session
from mailframe.sources.file_trees import UnrecognizedPathError
from mailframe.sources.imap import ImapServers
from mailframe.sources.imap_session import (
    DEFAULT_PASSWORD_FOLDER,
    PasswordFiles,
    TlsLogin,
)
from mailframe.sources.scratch import scratch_path
from mailframe.sources.store import MailStore, StoreError
from mailframe.sources.tables import Period, read_parquet
from mailframe.streaming.runner import read_arrivals
from mailframe.streaming.sync import sync_job

Arguments = argparse.Namespace

log = logging.getLogger(__name__)


def init(spark: SparkSession, arguments: Arguments) -> None:
    """Create a store, either empty or backed by existing message, address and host tables."""
    tables = (MESSAGES, ADDRESSES, HOSTS)
    existing_paths = (
        input_paths(spark, arguments.tables, *tables) if arguments.tables else {}
    )
    MailStore.create(spark, arguments.store, existing_paths)


def sync_files(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest new messages and their addresses from a download log, an archive or an .eml tree."""
    store = MailStore.open(spark, arguments.store)
    options = arguments.since, arguments.portions, arguments.matcher
    if arguments.eml:
        report = archives.sync_eml_tree(
            arguments.eml, store, *options, arguments.strict
        )
        log.info("Added %d messages and %d addresses", *astuple(report))
    else:
        sync.sync(_read_raw_mail(spark, arguments), store, *options)


def import_mbox(spark: SparkSession, arguments: Arguments) -> None:
    """Import a directory tree of mbox files into the mbox_messages table."""
    store = MailStore.open(spark, arguments.store)
    added = archives.import_mbox_tree(
        arguments.tree, store, arguments.account, arguments.strict
    )
    log.info("Added %d messages", added.count())


def sync_imap(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest new messages and their addresses from live IMAP accounts."""
    store = MailStore.open(spark, arguments.store)
    servers = ImapServers(
        TlsLogin(PasswordFiles(arguments.passwords)),
        arguments.max_connections,
        bytes_per_fetch=arguments.max_fetch_mb * 2**20,
    )
    accounts = read_parquet(spark, ACCOUNTS, arguments.accounts)
    options = arguments.since, arguments.portions, arguments.matcher, arguments.rescan
    results = copy.sync_accounts(accounts, store, servers, *options)
    _output_result(results, arguments)


def follow(spark: SparkSession, arguments: Arguments) -> None:
    """Stream new files from a downloads directory into a store, resuming from the last run."""
    store = MailStore.open(spark, arguments.store)
    max_bytes = str(arguments.max_batch_mb * 2**20)
    attempts = read_arrivals(
        spark, DOWNLOADS, arguments.downloads, maxBytesPerTrigger=max_bytes
    )
    job = sync_job(attempts, store, arguments.since, arguments.matcher)
    if arguments.every:
        job.start(processingTime=arguments.every).awaitTermination()
    else:
        job.catch_up()


def extract(spark: SparkSession, arguments: Arguments) -> None:
    """Extract addresses from all stored headers that have no address rows yet."""
    store = MailStore.open(spark, arguments.store)
    extraction.extract_pending(store, arguments.matcher, arguments.rescan)


def save_attachments(spark: SparkSession, arguments: Arguments) -> None:
    """Save attachments from new raw messages to a store, creating the store if needed."""
    attachments.archive_attachments(_read_raw_mail(spark, arguments), arguments.store)


def index(spark: SparkSession, arguments: Arguments) -> None:
    """Build or update a full-text index of the stored messages."""
    search_index.update_index(MailStore.open(spark, arguments.store), arguments.index)


def search(spark: SparkSession, arguments: Arguments) -> None:
    """List messages containing a word or phrase. Requires a store built by `index`."""
    _output_result(
        search_index.find(MailStore.open(spark, arguments.store), arguments.phrase),
        arguments,
    )


def curate(spark: SparkSession, arguments: Arguments) -> None:
    """Register new hosts, label junk senders, and merge manual label edits."""
    store = MailStore.open(spark, arguments.store)
    edits = read_parquet(spark, LABEL_EDITS, *arguments.edits)
    curation.curate(store, edits, arguments.junk_mailbox)


def compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact the small directories left by frequent syncs and cluster messages by month."""
    store = MailStore.open(spark, arguments.store)
    for table in store.crowded_tables(arguments.max_folders):
        store.compact(table)


def purge(spark: SparkSession, arguments: Arguments) -> None:
    """Delete messages before a cutoff date, their addresses and any hosts left orphaned."""
    store = MailStore.open(spark, arguments.store)
    if arguments.into:
        _output_result(
            retention.purge_into(store, arguments.into, arguments.keep_from), arguments
        )
    else:
        _output_result(retention.purge_before(store, arguments.keep_from), arguments)
        log.warning(
            "The files of earlier versions still hold the deleted mail; see --into."
        )


def export_reports(spark: SparkSession, arguments: Arguments) -> None:
    """Export the standard reports as CSV files, superseding the directory's previous export."""
    mail_tables = read_stored_mail(spark, arguments.store)
    export.export_reports(
        *mail_tables, arguments.folder, arguments.category, arguments.as_of
    )
    print(export.find_latest_export(spark, arguments.folder))


def sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run a Spark SQL query against a store's tables and derived views."""
    store = MailStore.open(spark, arguments.store)
    period = Period(arguments.arrived_from, arguments.arrived_before)
    store.register_views(period)
    for name, view in derived_views(
        store.read(MESSAGES, period), store.read(ADDRESSES)
    ).items():
        view.createOrReplaceTempView(name)
    _output_result(spark.sql(arguments.query), arguments)


def run(spark: SparkSession, arguments: Arguments) -> None:
    """Run a named plan against a store or a directory of tables without modifying it."""
    plan = PLANS[arguments.plan]
    supported_params = inspect.signature(plan).parameters.keys() & {"category", "as_of"}
    options = {name: getattr(arguments, name) for name in supported_params}
    _output_result(plan(spark, arguments.store, **options), arguments)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("mailframe").setLevel(logging.INFO)
    try:
        arguments.command(SparkSession.getActiveSession() or build_session(), arguments)
    except StoreError as error:
        parser.exit(1, f"{error}\n")
    except UnrecognizedPathError as error:
        parser.exit(
            1, f"{error}. Give plain mbox files an --account, or use --skip-unplaced.\n"
        )


def _read_raw_mail(spark: SparkSession, arguments: Arguments) -> DataFrame:
    if arguments.downloads:
        return read_parquet(spark, DOWNLOADS, arguments.downloads)
    if arguments.archive:
        return archives.as_attempts(read_parquet(spark, ARCHIVE, arguments.archive))
    path = scratch_path(spark, "archive")
    archive_df = archives.pack_eml_tree(spark, arguments.eml, path, arguments.strict)
    return archives.as_attempts(archive_df)


def _output_result(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    since = argparse.ArgumentParser(add_help=False)
    since.add_argument(
        "--since",
        type=date.fromisoformat,
        default=DEFAULT_SINCE,
        help="first day of arrival",
    )
    matcher = argparse.ArgumentParser(add_help=False)
    matcher.add_argument(
        "--all-addresses",
        dest="matcher",
        action="store_const",
        const=all_addresses_lowered,
        default=spaced_addresses,
        help="use the wider address pattern and store addresses in lower case",
    )
    portions = argparse.ArgumentParser(add_help=False)
    portions.add_argument(
        "--portions", type=int, default=1, help="commits to spread the load over"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="new folder for the whole result; else a preview is shown"
    )
    report = argparse.ArgumentParser(add_help=False)
    report.add_argument(
        "--category", default=RECRUITER, help="for the reports on one category"
    )
    report.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="else today",
    )
    rescan = argparse.ArgumentParser(add_help=False)
    rescan.add_argument(
        "--rescan", action="store_true", help="ignore how far earlier runs came"
    )
    tree = argparse.ArgumentParser(add_help=False)
    tree.add_argument(
        "--skip-unplaced",
        dest="strict",
        action="store_false",
        help="go on although the paths of some files in the tree give them no key",
    )
    raw_mail = argparse.ArgumentParser(add_help=False, parents=[tree])
    source_group = raw_mail.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--downloads", help="Parquet log of download attempts")
    source_group.add_argument(
        "--archive", help="Parquet archive with one row per message"
    )
    source_group.add_argument("--eml", help="root of a tree of .eml files")

    parser = argparse.ArgumentParser(prog="mailframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=parents,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("store", help="root folder of the store")
        subparser.set_defaults(command=handler)
        return subparser

    add_command("init", init).add_argument(
        "--tables", help="folder of NAME.parquet tables to start from"
    )

    add_command("sync", sync_files, raw_mail, since, portions, matcher)

    subparser = add_command("import-mbox", import_mbox, tree)
    subparser.add_argument("tree", help="root of a tree of .mbox files")
    subparser.add_argument("--account", help="owner of plain files, such as Inbox.mbox")

    subparser = add_command(
        "sync-imap", sync_imap, since, portions, matcher, rescan, output
    )
    subparser.add_argument(
        "--accounts", required=True, help="Parquet table of accounts"
    )
    subparser.add_argument(
        "--passwords",
        default=DEFAULT_PASSWORD_FOLDER,
        help="folder of password files on executors",
    )
    subparser.add_argument("--max-connections", type=int, default=4, help="per account")
    subparser.add_argument(
        "--max-fetch-mb", type=int, default=8, help="mail asked for at once"
    )

    subparser = add_command("follow", follow, since, matcher)
    subparser.add_argument(
        "--downloads", required=True, help="folder in which Parquet files arrive"
    )
    subparser.add_argument(
        "--every", help="keep running with this interval, such as '5 minutes'"
    )
    subparser.add_argument(
        "--max-batch-mb", type=int, default=100_000, help="input per commit"
    )

    add_command("extract", extract, matcher, rescan)
    add_command("attachments", save_attachments, raw_mail)
    add_command("index", index).add_argument("index", help="root folder of the index")
    add_command("search", search, output).add_argument("phrase")

    subparser = add_command("curate", curate)
    subparser.add_argument(
        "--edits", nargs="*", default=[], help="Parquet tables of label edits"
    )
    subparser.add_argument(
        "--junk-mailbox", default=JUNK_MAILBOX, help="name of the junk folder"
    )

    subparser = add_command("compact", compact)
    subparser.add_argument(
        "--max-folders", type=int, default=100, help="leave smaller tables alone"
    )

    subparser = add_command("purge", purge, output)
    subparser.add_argument("--keep-from", type=date.fromisoformat, required=True)
    subparser.add_argument(
        "--into", help="write a new store, whose files hold no deleted mail"
    )

    add_command("export", export_reports, report).add_argument(
        "folder", help="folder of the deliveries"
    )

    subparser = add_command("sql", sql, output)
    subparser.add_argument("query")
    subparser.add_argument(
        "--arrived-from", type=date.fromisoformat, help="hide earlier messages"
    )
    subparser.add_argument(
        "--arrived-before", type=date.fromisoformat, help="hide the others"
    )

    subparser = add_command("run", run, report, output)
    subparser.add_argument(
        "plan", choices=PLANS, metavar="plan", help="one of the plans below"
    )
    subparser.epilog = "\n".join(
        f"{name}\n    {plan.__doc__.splitlines()[0]}" for name, plan in PLANS.items()
    )
    return parser
