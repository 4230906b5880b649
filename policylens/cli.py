"""Run the jobs and queries from a shell or through spark-submit.

A warehouse is a directory in which the jobs store their layers. A data directory is a read-only
input with one Parquet file or directory per table.
"""

import argparse
import inspect
import json
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from policylens.catalog import discover_queries
from policylens.cdc.raw_layer import RawLayer, merge_and_report
from policylens.dashboards.publish import publish_dashboards
from policylens.investigation.documents import parse_documents, read_documents
from policylens.investigation.search import rank_documents, search_case_texts
from policylens.loading.bulk_load import RowCountError, load_csv_folder
from policylens.loading.chain import run_pipeline
from policylens.loading.export import export_csv
from policylens.loading.snapshot import take_snapshot
from policylens.models import approval, fraud, severity
from policylens.models.linear import load_model, load_metrics
from policylens.plans import layers
from policylens.quality.replica import compare_with_source
from policylens.quality.suite import run_checks
from policylens.runtime import build_session
from policylens.schema import CHANGE_LOG_SCHEMA, STATEMENT_SCHEMA
from policylens.sources.csv_files import numbered_lines
from policylens.sources.database import catalog_database, jdbc_database
from policylens.sources.landed import Tables
from policylens.sources.store import Store
from policylens.statements.batch import (
    RenumberedBatchError,
    run_batch,
    save_highest_ids,
)
from policylens.streaming import claim_states, lag
from policylens.streaming.feed import ChangeFeed
from policylens.streaming.replication import Refresher, start_replication

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

MODELS = {"fraud": fraud, "approval": approval, "severity": severity}
MONITORS = {"claim-states": claim_states, "lag": lag}
PASSWORD_ENV_VAR = "POLICYLENS_JDBC_PASSWORD"
MAX_DISPLAY_ROWS = 50

_EXPECTED_ERRORS = (
    FileNotFoundError,
    RowCountError,
    RenumberedBatchError,
    layers.LayerExistsError,
    layers.LayerBuildError,
)


def _open_raw_layer(spark: SparkSession, args: Arguments) -> RawLayer:
    raw = RawLayer(spark, args.warehouse)
    if not raw:
        raise FileNotFoundError(
            f"{args.warehouse} has no raw layer; run adopt or snapshot first"
        )
    return raw


def _open_source(spark: SparkSession, args: Arguments) -> Tables:
    if not args.url:
        return catalog_database(spark, args.schema)
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    options = {name: value for name, value in credentials.items() if value}
    return jdbc_database(spark, args.url, args.schema, args.connections, **options)


def load_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Overwrite the eight source tables from a directory of CSV files."""
    return load_csv_folder(spark, args.csv_folder, args.target, args.quoted_line_breaks)


def export(spark: SparkSession, args: Arguments) -> None:
    """Export the non-deleted rows of all tables as CSV files."""
    store = Store(spark, args.target)
    export_csv(_open_raw_layer(spark, args), store)
    _print_folders(store)


def chain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the full warehouse pipeline, from a directory of CSV files to the dashboard datasets."""
    as_of = args.as_of or date.today()
    with numbered_lines(spark, args.csv_folder, args.quoted_line_breaks) as lines:
        return run_pipeline(lines, args.warehouse, as_of, args.prefix)["home_page_kpis"]


def adopt(spark: SparkSession, args: Arguments) -> None:
    """Initialize the raw layer from the tables in a data directory, without copying them."""
    _print_folders(RawLayer(spark, args.warehouse).adopt(args.data_dir).store)


def snapshot(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy the tables of a source database into the raw layer."""
    raw = RawLayer(spark, args.warehouse)
    now = datetime.now(UTC)
    return take_snapshot(
        _open_source(spark, args), raw, now, args.tables, args.again, args.position
    )


def compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare the raw layer with a source database, then save and count the mismatched rows."""
    store = Store(spark, f"{args.warehouse}/quality")
    return compare_with_source(
        _open_source(spark, args), _open_raw_layer(spark, args), store
    )


def merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a change log into the raw layer."""
    change_log = spark.read.schema(CHANGE_LOG_SCHEMA).parquet(args.change_log)
    return merge_and_report(_open_raw_layer(spark, args), change_log)


def highest_ids(spark: SparkSession, args: Arguments) -> DataFrame:
    """Save only each table's max ID, the high-water mark for the next statement batch."""
    return save_highest_ids(_open_raw_layer(spark, args))


def run_statements(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a batch of inserts, updates and deletes."""
    statements = spark.read.schema(STATEMENT_SCHEMA).parquet(args.statements)
    return run_batch(_open_raw_layer(spark, args), statements)


def replicate(spark: SparkSession, args: Arguments) -> None:
    """Start or resume merging the change stream into the raw layer."""
    raw = _open_raw_layer(spark, args)
    feed = ChangeFeed(args.inbox, args.every, args.files_per_batch)
    refresher = (
        Refresher(raw, args.as_of, args.refresh, args.prefix) if args.refresh else None
    )
    start_replication(feed, raw, refresher).awaitTermination()


def monitor(spark: SparkSession, args: Arguments) -> DataFrame:
    """Start or resume tracking claim states or hourly lag metrics from the change stream."""
    feed = ChangeFeed(args.inbox, args.every, args.files_per_batch)
    store = Store(spark, f"{args.warehouse}/monitors/{args.subject}")
    MONITORS[args.subject].start(feed, store).awaitTermination()
    return MONITORS[args.subject].published(store)


def build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the curated layer, or the analytics layer and its upstream curated layer."""
    curated = layers.curated_layer(
        spark, args.warehouse, _open_raw_layer(spark, args), args.as_of, args.prefix
    )
    layer = curated
    if args.layer == "analytics":
        if args.force or curated.mode is None:
            curated.build(args.mode, args.force)
        layer = layers.analytics_layer(args.warehouse, curated)
    layer.build(args.mode, args.force)
    curated.require_built()
    return layer.row_counts()


def drop(spark: SparkSession, args: Arguments) -> None:
    """Drop the views of the curated or analytics layer."""
    curated = layers.curated_layer(
        spark, args.warehouse, _open_raw_layer(spark, args), prefix=args.prefix
    )
    (
        curated
        if args.layer == "curated"
        else layers.analytics_layer(args.warehouse, curated)
    ).drop()


def dashboards(spark: SparkSession, args: Arguments) -> None:
    """Write the datasets for all dashboard pages."""
    curated = layers.curated_layer(
        spark, args.warehouse, _open_raw_layer(spark, args), args.as_of
    )
    analytics = layers.analytics_layer(args.warehouse, curated)
    store = Store(spark, f"{args.warehouse}/dashboards")
    publish_dashboards(analytics, store)
    _print_folders(store)


def check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the data quality checks on the raw layer, save the results and count the violations."""
    store = Store(spark, f"{args.warehouse}/quality")
    return run_checks(_open_raw_layer(spark, args), store, datetime.now(UTC))


def search(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find the claims, decisions and payments whose text matches any search term."""
    return search_case_texts(_open_raw_layer(spark, args), args.terms)


def documents(spark: SparkSession, args: Arguments) -> DataFrame:
    """Parse a directory of documents into searchable text and fields."""
    return parse_documents(read_documents(spark, args.folder))


def search_documents(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank the documents in a directory that match any search term."""
    matches = rank_documents(documents(spark, args), args.terms, "searchable_text")
    return matches.orderBy(matches["score"].desc(), "doc_id")


def train(spark: SparkSession, args: Arguments) -> None:
    """Train and save a model on the rows before the cutoff date, and evaluate it on the rest."""
    store = Store(spark, f"{args.warehouse}/models/{args.model}")
    MODELS[args.model].train_and_score(_open_raw_layer(spark, args), args.cutoff, store)
    print(json.dumps(load_metrics(store), indent=2))


def score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score the rows on or after the cutoff date with a saved model."""
    model_module = MODELS[args.model]
    store = Store(spark, f"{args.warehouse}/models/{args.model}")
    return model_module.score(
        load_model(store),
        model_module.context(_open_raw_layer(spark, args)),
        args.cutoff,
    )


def superseded(spark: SparkSession, args: Arguments) -> None:
    """List the superseded table versions in a layer's directory."""
    print("\n".join(Store(spark, args.folder).superseded_folders()))


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a query against a data directory."""
    query_fn = discover_queries()[args.name]
    if args.as_of and "as_of" not in inspect.signature(query_fn).parameters:
        raise SystemExit(f"policylens: {args.name} does not depend on a date")
    return query_fn(
        spark, args.data_dir, **({"as_of": args.as_of} if args.as_of else {})
    )


def _print_folders(store: Store) -> None:
    for name, entry in store.entries.items():
        print(name, *entry.folders, sep="\t")


def _print_queries() -> None:
    for name, query_fn in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(query_fn).splitlines()[0]}")


_FLAG = {"action": "store_true"}
_ARGUMENTS = {
    "warehouse": {"help": "the folder that holds the layers"},
    "data_dir": {"help": "a folder with one <table>.parquet per table"},
    "csv_folder": {
        "help": "a folder with <table>.csv or a folder <table> for every table"
    },
    "target": {"help": "the folder to write to"},
    "folder": {},
    "change_log": {"help": "Parquet files of row changes"},
    "statements": {"help": "Parquet files of statements"},
    "inbox": {"help": "the folder in which change files arrive"},
    "schema": {
        "help": "the source schema, in the JDBC database or else in Spark's catalog"
    },
    "layer": {"choices": ["curated", "analytics"]},
    "subject": {"choices": list(MONITORS)},
    "model": {"choices": list(MODELS)},
    "cutoff": {"type": date.fromisoformat, "help": "the first day to score"},
    "terms": {"nargs": "+"},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "name",
        "help": "as shown by `list`",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day that ages and tenures refer to",
    },
    "--prefix": {
        "default": "",
        "help": "text to put before the catalog's schema names",
    },
    "--mode": {
        "choices": ["table", "view"],
        "default": "table",
        "help": "write the rows, or keep only views that follow the raw layer",
    },
    "--force": _FLAG | {"help": "replace a layer that is already published"},
    "--quoted-line-breaks": _FLAG
    | {"help": "let quoted text span lines, as it does in exports"},
    "--url": {"help": f"a JDBC URL; the password is taken from {PASSWORD_ENV_VAR}"},
    "--user": {},
    "--connections": {"type": int, "default": 8, "help": "parallel reads per table"},
    "--tables": {
        "default": ".*",
        "help": "a regular expression for the tables to replicate",
    },
    "--again": _FLAG | {"help": "also copy the tables that were copied before"},
    "--position": {
        "type": int,
        "help": "the change log position that the source's rows reflect",
    },
    "--every": {
        "help": "keep running and look for files this often, such as '30 seconds'"
    },
    "--files-per-batch": {"type": int},
    "--refresh": {
        "choices": ["table", "view"],
        "help": "keep layers and dashboards current; a new curated layer gets this mode",
    },
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing some"
    },
}
_COMMANDS: dict[Command, str] = {
    load_csv: "csv_folder target --quoted-line-breaks",
    export: "warehouse target",
    chain: "warehouse csv_folder --as-of --prefix --quoted-line-breaks",
    adopt: "warehouse data_dir",
    snapshot: "warehouse schema --url --user --connections --tables --again --position",
    compare: "warehouse schema --url --user --connections",
    merge: "warehouse change_log",
    highest_ids: "warehouse",
    run_statements: "warehouse statements",
    replicate: "warehouse inbox --every --files-per-batch --refresh --as-of --prefix",
    monitor: "warehouse inbox subject --every --files-per-batch",
    build: "warehouse layer --mode --force --as-of --prefix",
    drop: "warehouse layer --prefix",
    dashboards: "warehouse --as-of",
    check: "warehouse",
    search: "warehouse terms --output",
    documents: "folder --output",
    search_documents: "folder terms --output",
    train: "warehouse model cutoff",
    score: "warehouse model cutoff --output",
    superseded: "folder",
    query: "name data_dir --as-of --output",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="policylens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries.").set_defaults(run=None)
    for handler, arg_names in _COMMANDS.items():
        command_name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            command_name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, output=None)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.run is None:
        _print_queries()
        return
    try:
        result = args.run(build_session(), args)
    except _EXPECTED_ERRORS as error:
        raise SystemExit(f"policylens: {error}") from error
    if args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=40)
