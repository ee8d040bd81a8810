"""The command line. Every command ends in a DataFrame, which is printed or written as Parquet."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lapstrata.errors import LoadError
from lapstrata.frames import create_report_df
from lapstrata.functions.stamps import parse_stamp
from lapstrata.marts.dashboards import poles_dashboard, wins_dashboard
from lapstrata.plans.marts import MARTS, POLES, WINS
from lapstrata.plans.medallion import LAYERS, run_load
from lapstrata.plans.rollback import (
    apply_primary_key_changes,
    preview_restore,
    get_existing_loads,
    roll_back_delivery,
)
from lapstrata.plans.silver import LOAD_STRATEGIES
from lapstrata.quality.files import dry_run
from lapstrata.registry import QUERIES
from lapstrata.sources.control import read_control
from lapstrata.sources.csv_files import CsvSource, FolderSource, Uploads
from lapstrata.streaming.jobs import JOBS
from lapstrata.streaming.runner import StreamRunner
from lapstrata.tables.lake import Lake
from lapstrata.tables.table import Table

_DASHBOARDS = {"wins": (WINS, wins_dashboard), "poles": (POLES, poles_dashboard)}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = args.run(_build_spark_session(args), args)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.rows, truncate=False)
    except (LoadError, AnalysisException) as refusal:
        print(f"lapstrata: {refusal}", file=sys.stderr)
        return 1
    return 0


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the tables of a control file through bronze, silver and gold, or some of them."""
    control = read_control(spark, args.control)
    source = _resolve_source(spark, args)
    layers = args.layer or LAYERS
    marts = MARTS if args.all_marts else args.mart
    return run_load(_lake(spark, args), control, source, layers, args.batches, marts)


def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Judge every CSV file of a source by a control file, without loading anything."""
    specs = [
        spec
        for spec in read_control(spark, args.control).values()
        if not spec.is_parquet
    ]
    if not specs:
        raise LoadError("the control file lists no CSV file")
    return dry_run(_resolve_source(spark, args), specs)


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a table as it is now, at an earlier version, or at a past moment."""
    table = _lake(spark, args).table(args.table)
    return table.read(table.version_at(args.as_of) if args.as_of else args.version)


def history(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the versions of a table."""
    return _lake(spark, args).table(args.table).history()


def restore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Make an earlier version of a table current again, or preview what that would change."""
    table = _lake(spark, args).table(args.table)
    if args.preview:
        return preview_restore(table, args.version)
    table.restore(args.version)
    table.publish()
    return table.history()


def undo(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take one delivery out of all silver tables and rebuild the gold tables that used it."""
    lake = _lake(spark, args)
    control = read_control(spark, args.control)
    return _summarize_tables(
        spark,
        roll_back_delivery(lake, get_existing_loads(lake, control), args.delivery),
    )


def rekey(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the silver tables whose key the control file has changed, and their gold tables."""
    lake = _lake(spark, args)
    control = read_control(spark, args.control)
    return _summarize_tables(spark, apply_primary_key_changes(lake, control))


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query in which the tables have names such as silver.drivers."""
    _lake(spark, args).publish()
    return spark.sql(args.statement)


def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Serve a leaderboard from its gold table, best first."""
    mart, serve = _DASHBOARDS[args.board]
    _lake(spark, args).table(f"gold.{mart}").publish()
    return serve(spark)


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a table up to date from the files that land in a folder of exports."""
    runner = StreamRunner(_lake(spark, args), args.every)
    return _summarize_tables(spark, [JOBS[args.job](runner, args.exports)])


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of exports."""
    return QUERIES[args.name](spark, args.exports)


def _build_spark_session(args: Namespace) -> SparkSession:
    settings = {"spark.ui.enabled": "false"}
    if args.run is query:
        # The tables of a temporary lake mustn't take over real tables' names in a metastore.
        settings["spark.sql.catalogImplementation"] = "in-memory"
    builder = SparkSession.builder.appName(f"lapstrata {args.command}")
    return builder.config(map=settings).getOrCreate()


def _resolve_source(spark: SparkSession, args: Namespace) -> CsvSource | None:
    if args.source:
        return FolderSource(spark, args.source, args.stamp, args.multiline)
    if args.uploads:
        return Uploads(spark.read.parquet(args.uploads), args.multiline)
    return None


def _lake(spark: SparkSession, args: Namespace) -> Lake:
    roots = {
        layer: root for layer in LAYERS if (root := getattr(args, f"{layer}_root"))
    }
    return Lake(spark, args.lake, roots)


def _summarize_tables(spark: SparkSession, tables: Sequence[Table]) -> DataFrame:
    rows = (
        (table.full_name, table.head.version, table.head.row_count) for table in tables
    )
    return create_report_df(
        spark, rows, "table_name string, version bigint, row_count bigint"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="lapstrata", description="Layered loads of motor racing exports."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, on_lake: bool = True) -> ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        _add_shared_options(options, on_lake)
        return options

    marts = "gold table to build instead of the two leaderboards; one of %(choices)s"
    options = command(load)
    _add_source_options(options, required=False)
    options.add_argument(
        "--layer", action="append", choices=LAYERS, help="default: all"
    )
    options.add_argument(
        "--mart", action="append", choices=MARTS, metavar="NAME", help=marts
    )
    options.add_argument(
        "--all-marts", action="store_true", help="build every gold table"
    )
    options.add_argument(
        "--batches", choices=LOAD_STRATEGIES, default="each", help="what silver merges"
    )

    _add_source_options(command(check, on_lake=False), required=True)

    options = command(show)
    options.add_argument("table")
    when = options.add_mutually_exclusive_group()
    when.add_argument("--version", type=int)
    when.add_argument("--as-of", type=parse_stamp, metavar="TIME")

    command(history).add_argument("table")

    options = command(restore)
    options.add_argument("table")
    options.add_argument("--version", type=int, required=True)
    options.add_argument(
        "--preview", action="store_true", help="only list the rows affected"
    )

    options = command(undo)
    options.add_argument(
        "--control", required=True, help="YAML file that lists the tables"
    )
    options.add_argument("--delivery", type=parse_stamp, required=True, metavar="TIME")

    options = command(rekey)
    options.add_argument(
        "--control", required=True, help="YAML file with the corrected keys"
    )

    command(sql).add_argument("statement")
    command(dashboard).add_argument("board", choices=_DASHBOARDS)

    options = command(stream)
    options.add_argument("job", choices=JOBS)
    options.add_argument(
        "--exports", required=True, help="folder in which the exports land"
    )
    options.add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )

    options = command(query, on_lake=False)
    options.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of %(choices)s"
    )
    options.add_argument(
        "--exports", required=True, help="folder that holds the exports"
    )
    return parser


def _add_shared_options(options: ArgumentParser, on_lake: bool) -> None:
    if on_lake:
        options.add_argument("--lake", required=True, help="root folder of all layers")
        for layer in LAYERS:
            options.add_argument(
                f"--{layer}-root", help=f"another folder for {layer} tables"
            )
    options.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    options.add_argument(
        "--rows", type=int, default=50, help="rows to print without --output"
    )


def _add_source_options(options: ArgumentParser, required: bool) -> None:
    options.add_argument(
        "--control", required=True, help="YAML file that lists the tables"
    )
    source = options.add_mutually_exclusive_group(required=required)
    source.add_argument("--source", help="folder of CSV files and Parquet feeds")
    source.add_argument("--uploads", help="Parquet table with one CSV text per row")
    options.add_argument(
        "--multiline", action="store_true", help="allow line breaks in cells"
    )
    options.add_argument(
        "--stamp",
        type=parse_stamp,
        metavar="TIME",
        help="delivery time of the CSV files directly in the source folder; default: last change",
    )
