"""Load dated snapshot files into a versioned table, and ask the table about its past."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapledger import settings
from snapledger.functions.compare import Comparison
from snapledger.functions.sql import quoted
from snapledger.layout import CUSTOMER, CUSTOMER_SCHEMA
from snapledger.operators.history import UnknownVersion, Version
from snapledger.plans.catalogue import JOBS
from snapledger.quality.ingest import ingest_files
from snapledger.quality.spec import FeedSpec
from snapledger.tables import loading, reports
from snapledger.tables.catalog import CatalogEntry
from snapledger.tables.versioned import VersionedTable

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_VERSION_HELP = "a tag, a snapshot id, or a time such as 2024-03-01T12:00 (UTC unless it has an offset)"


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the dated files that the table lacks, one tagged version each, and show what changed."""
    if VersionedTable.exists(spark, args.table):
        table = VersionedTable(spark, args.table)
    else:
        schema = StructType.fromDDL(args.schema) if args.schema else CUSTOMER_SCHEMA
        table = VersionedTable.create(
            spark, args.table, schema, args.keys, unique_keys=True
        )
    first_new = len(table.history.commits)
    if args.publish:
        CatalogEntry(spark, *args.publish).publish(table)
    options = {
        name: getattr(args, name)
        for name in ("dates", "pattern", "delimiter", "quoting")
    }
    loading.load_files(table, args.files, Comparison(args.comparison), **options)
    table.compact_if_due()
    return loading.change_reports(table, first_new)


def read(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the table as it is, or as it was at a version."""
    return VersionedTable(spark, args.table).read(args.version)


def history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the versions with their tags."""
    return reports.versions(VersionedTable(spark, args.table))


def details(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count what each version inserted, updated and deleted."""
    return VersionedTable(spark, args.table).log().details()


def changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the rows deleted and inserted after one version up to another; by default all."""
    table = VersionedTable(spark, args.table)
    first = 0 if args.after is None else table.history.resolve(args.after) + 1
    return table.changes(first, table.history.resolve(args.until))


def files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the data files with their size, rows and column bounds."""
    return reports.data_files(VersionedTable(spark, args.table))


def tag(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Give a version, by default the latest, a name that never moves."""
    table = VersionedTable(spark, args.table)
    table.create_tags({args.name: args.version})
    return reports.versions(table)


def rollback(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bring a version back with a new commit, and show that commit."""
    table = VersionedTable(spark, args.table)
    table.roll_back(args.version)
    return table.changes(table.history.latest)


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check and publish dated deliveries as a JSON spec says, and show the verdicts."""
    spec = FeedSpec.from_json(Path(args.spec).read_text(encoding="utf-8"))
    secret = (
        settings.get_masking_secret(spark, lasting=True)
        if any(f.masked for f in spec.fields)
        else ""
    )
    return ingest_files(
        spark, args.files, spec, args.root, secret, pattern=args.pattern
    ).verdicts.read()


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made job on a folder of input tables."""
    return JOBS[args.job](spark, args.data_dir)


def parse_day(text: str) -> date:
    return date.fromisoformat(text.replace("_", "-"))


def parse_version(text: str) -> Version:
    if text.isascii() and text.isdigit():
        return int(text)
    if ":" not in text:
        return text.replace("-", "_")
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="snapledger", description=__doc__)
    commands = parser.add_subparsers(metavar="COMMAND", required=True)
    commands.add_parser("jobs", help="List the ready-made jobs.").set_defaults(
        command=None
    )

    def add(command: Command, **paths: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for name, meaning in paths.items():
            sub.add_argument(name, help=meaning)
        result = sub.add_argument_group("result")
        result.add_argument("--order-by", nargs="+", default=[], metavar="COLUMN")
        result.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        result.add_argument(
            "--output", help="write all rows to this new Parquet folder instead"
        )
        return sub

    table = "the table's folder"
    sub = add(
        load,
        table=table,
        files="a folder of files or folders named by date, as in 2024_03_01.csv",
    )
    sub.add_argument(
        "--schema", help="the columns of a new table, as in 'id STRING, name STRING'"
    )
    sub.add_argument(
        "--keys", nargs="+", default=CUSTOMER.keys, help="the key of a new table"
    )
    sub.add_argument("--dates", nargs="+", type=parse_day, help="load only these dates")
    sub.add_argument(
        "--pattern", default="*.csv", help="load only files named like this"
    )
    sub.add_argument("--delimiter", default="|")
    sub.add_argument(
        "--quoting", action="store_true", help="values may stand in double quotes"
    )
    sub.add_argument(
        "--comparison",
        choices=[comparison.value for comparison in Comparison],
        default=Comparison.EXACT.value,
        help="plain misses changes that are only to or from null",
    )
    sub.add_argument(
        "--publish",
        nargs=2,
        metavar=("NAMESPACE", "TABLE"),
        help="a name for SQL users",
    )

    add(read, table=table).add_argument(
        "--version", type=parse_version, help=_VERSION_HELP
    )
    for report in (history, details, files):
        add(report, table=table)
    sub = add(changes, table=table)
    sub.add_argument("--after", type=parse_version, help=_VERSION_HELP)
    sub.add_argument("--until", type=parse_version, help=_VERSION_HELP)
    sub = add(tag, table=table, name="letters, digits and underscores")
    sub.add_argument("--version", type=parse_version, help=_VERSION_HELP)
    add(rollback, table=table).add_argument(
        "version", type=parse_version, help=_VERSION_HELP
    )
    sub = add(
        ingest,
        spec="a local JSON file",
        files="a folder of dated files",
        root="where the tables go",
    )
    sub.add_argument("--pattern", default="*", help="ingest only files named like this")
    sub = add(run)
    sub.add_argument("job", choices=JOBS, metavar="JOB")
    sub.add_argument(
        "data_dir", help="a folder with one <name>.parquet per input table"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        for name, job in JOBS.items():
            print(f"{name:35} {job.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("snapledger").setLevel(logging.INFO)
    try:
        result = args.command(
            SparkSession.getActiveSession() or settings.build_session(), args
        )
    except (UnknownVersion, AnalysisException, ValueError, OSError) as error:
        parser.exit(1, f"snapledger: {error}\n")
    if args.order_by:
        result = result.orderBy(*map(quoted, args.order_by))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
