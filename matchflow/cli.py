"""Collect tennis feeds, load them into a warehouse, and report on it."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.catalog import discover_jobs
from matchflow.errors import MissingInputError
from matchflow.plans.analytics import form, measures, ratings, summaries
from matchflow.plans.feeds.monitoring import compute_ingestion_status
from matchflow.plans.feeds.snapshots import build_snapshot_files, write_snapshot_files
from matchflow.plans.warehouse.audit import integrity_problems
from matchflow.session import build_session
from matchflow.sinks.csv_export import CsvExport
from matchflow.sinks.database import DEFAULT_SCHEMA, Database
from matchflow.sinks.warehouse import LoadMode
from matchflow.sources.api import FeedClient, HttpTransport
from matchflow.sources.days import BACKFILL_DAYS, DayRange
from matchflow.sources.tables import read_stream
from matchflow.streaming.feeds import FeedHealth, FeedLanding
from matchflow.streaming.fixtures import MatchState, WarehouseUpdater
from matchflow.streaming.odds import OddsBars, QuoteSettlement
from matchflow.workspace import Workspace

# Connection settings come from the environment, so that they show in no process list or shell history.
JDBC_URL_VARIABLE = "MATCHFLOW_JDBC_URL"
JDBC_PROPERTY_VARIABLES = {
    "user": "MATCHFLOW_JDBC_USER",
    "password": "MATCHFLOW_JDBC_PASSWORD",
}

REPORTS = {
    "integrity": integrity_problems,
    "seasons": summaries.seasons,
    "head-to-head": summaries.rivalries,
    "tournaments": summaries.tournaments,
    "profiles": summaries.profile_cube,
    "form": form.form,
    "streaks": form.streaks,
    "leaderboards": measures.leaderboards,
    "ranges": measures.typical_ranges,
    "elo": ratings.monthly_elo,
}

# Each stream with the tables that it reads.
STREAMS = {
    "landing": (FeedLanding, "api_responses"),
    "feed-health": (FeedHealth, "api_responses"),
    "warehouse": (WarehouseUpdater, "fixtures"),
    "match-state": (MatchState, "fixtures"),
    "odds-bars": (OddsBars, "odds_quotes"),
    "settlement": (QuoteSettlement, "odds_quotes", "fixtures"),
}

OPTIONS = {
    "--root": {"required": True, "help": "the workspace folder"},
    "--database": {
        "action": "store_true",
        "help": f"keep the five tables in the database at ${JDBC_URL_VARIABLE}",
    },
    "--schema": {
        "default": DEFAULT_SCHEMA,
        "help": "the database schema of the tables (default: %(default)s)",
    },
    "--date": {
        "required": True,
        "type": dt.date.fromisoformat,
        "help": "the request date, or the last of a range",
    },
    "--days": {
        "type": int,
        "default": 1,
        "help": "the length of the range (default: %(default)s)",
    },
    "--tournament-key": {"help": "only this tournament's fixtures and odds"},
    "--player-key": {"help": "this player's profile"},
    "--feed-url": {"help": "the feed's address, without parameters"},
    "--callers": {
        "type": int,
        "default": FeedClient.callers,
        "help": "parallel callers (default: %(default)s)",
    },
    "--timeout": {
        "type": float,
        "default": FeedClient.timeout,
        "help": "seconds per call (default: %(default)s)",
    },
    "--pause": {
        "type": float,
        "default": FeedClient.pause,
        "help": "seconds after a call (default: %(default)s)",
    },
    "--scope": {
        "choices": ["days", "gaps", "results", "stored"],
        "default": "days",
        "help": "every day (default), only unanswered requests, only missing results, or all stored keys",
    },
    "--load": {
        "action": "store_true",
        "help": "load the warehouse after the export; --database implies it",
    },
    "--load-mode": {
        "type": LoadMode,
        "choices": list(LoadMode),
        "default": LoadMode.REPLACE_MATCHES,
    },
    "--folder": {"required": True, "help": "the folder of the CSV files"},
    "--registry": {
        "required": True,
        "help": "the registry's CSV: a file, a folder, a pattern or a URL",
    },
    "--newest-only": {
        "action": "store_true",
        "help": "only the file that was written last",
    },
    "--data-dir": {
        "required": True,
        "help": "a folder of input tables, each called <name>.parquet",
    },
    "--inputs": {
        "required": True,
        "nargs": "+",
        "help": "the folder to watch; for settlement, quotes and fixtures",
    },
    "--interval": {
        "help": "such as '1 minute'; without it the stream stops when its input is used up"
    },
    "--output": {
        "help": "a new Parquet folder for the result; without it the first rows are shown"
    },
}


def fetch(args: argparse.Namespace) -> None:
    """Call the feed, record its answers, and show how complete the days then are."""
    if args.scope != "days" and (args.tournament_key or args.player_key):
        raise SystemExit("--tournament-key and --player-key only go with --scope days.")
    client = _build_client(args)
    workspace = _build_workspace(args)
    days = _build_day_range(args)
    match args.scope:
        case "days":
            workspace.fetch(client, days, args.tournament_key, args.player_key)
        case "gaps":
            workspace.fetch_gaps(client, days)
        case "results":
            workspace.fetch_results(client, days)
        case "stored":
            workspace.fetch_stored(client, days)
    states = compute_ingestion_status(workspace.response_log().responses(), days)
    states.groupBy("endpoint", "state").agg(F.count("*").alias("days")).orderBy(
        "endpoint", "state"
    ).show()


def ingest(args: argparse.Namespace) -> None:
    """Land recorded answers as raw snapshots, and set failed calls aside."""
    _build_workspace(args).ingest(
        _build_day_range(args), args.tournament_key, args.player_key
    )


def snapshots(args: argparse.Namespace) -> None:
    """Write recorded answers as raw CSV snapshots."""
    responses = _build_day_range(args).select(
        _build_workspace(args).response_log().responses()
    )
    write_snapshot_files(build_snapshot_files(responses), args.folder)


def daily(args: argparse.Namespace) -> None:
    """Fetch one date if given --feed-url, land and normalise it, export it as CSV, and optionally load it."""
    workspace = _build_workspace(args)
    load = args.load or args.database
    if args.feed_url:
        _print_export_paths(
            workspace.run(
                _build_client(args), DayRange(args.date), load, args.load_mode
            )
        )
    else:
        _print_export_paths(workspace.daily(args.date, load, args.load_mode))
    if load:
        _print_row_counts(workspace)


def backfill(args: argparse.Namespace) -> None:
    """Land and load a range of dates as one batch. Given --feed-url, also fetch it first and export it."""
    workspace = _build_workspace(args)
    if args.feed_url:
        _print_export_paths(
            workspace.run(
                _build_client(args), _build_day_range(args), mode=args.load_mode
            )
        )
    else:
        workspace.backfill(_build_day_range(args), args.load_mode)
    _print_row_counts(workspace)


def refresh(args: argparse.Namespace) -> None:
    """Fetch and load the results of matches that were stored without a winner."""
    outcomes = _build_workspace(args).refresh(
        _build_client(args), _build_day_range(args)
    )
    outcomes.groupBy("outcome").agg(F.count("*").alias("matches")).orderBy(
        "outcome"
    ).show()


def load_csv(args: argparse.Namespace) -> None:
    """Load old fixtures_*.csv snapshots."""
    workspace = _build_workspace(args)
    workspace.load_csv(args.folder, args.newest_only, args.load_mode)
    _print_row_counts(workspace)


def enrich(args: argparse.Namespace) -> None:
    """Link players to the published registry and fill their missing attributes."""
    print(f"Linked {_build_workspace(args).enrich(args.registry)} players.")


def apply_profiles(args: argparse.Namespace) -> None:
    """Fill players' missing attributes from their recorded profiles."""
    _build_workspace(args).apply_profiles()


def link_history(args: argparse.Namespace) -> None:
    """Link tournaments to the matches_*.csv files of a public match history."""
    _write_or_show(_build_workspace(args).link_history(args.folder), args.output)


def export(args: argparse.Namespace) -> None:
    """Export the whole warehouse as CSV."""
    _print_export_paths(_build_workspace(args).export())


def stream(args: argparse.Namespace) -> None:
    """Process the Parquet files that arrive in a folder, resuming where the last run stopped."""
    spark = _get_session(args)
    job, *tables = STREAMS[args.name]
    streams = [
        read_stream(spark, folder, table)
        for folder, table in zip(args.inputs, tables, strict=True)
    ]
    job(spark, f"{args.root}/streams/{args.name}").start(
        *streams, interval=args.interval
    ).awaitTermination()


def report(args: argparse.Namespace) -> None:
    """Compute a report on the warehouse."""
    _write_or_show(REPORTS[args.name](_build_workspace(args).tables()), args.output)


def run(args: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of input tables."""
    _write_or_show(
        discover_jobs()[args.name](_get_session(args), args.data_dir), args.output
    )


def jobs(args: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("matchflow", description=__doc__)
    parser.add_argument(
        "--master", help="such as 'local[*]'; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[argparse.Namespace], None], options: str = ""
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        added.set_defaults(action=action)
        for option in options.replace("--database", "--database --schema").split():
            added.add_argument(option, **OPTIONS[option])
        return added

    request_options = "--root --date --days --tournament-key --player-key"
    feed_options = "--feed-url --callers --timeout --pause"
    command(fetch, f"{request_options} --scope --database {feed_options}")
    command(ingest, request_options)
    command(snapshots, "--root --date --days --folder")
    command(daily, f"--root --database --date --load --load-mode {feed_options}")
    command(
        backfill, f"--root --database --date --days --load-mode {feed_options}"
    ).set_defaults(days=BACKFILL_DAYS)
    command(refresh, f"--root --database --date --days {feed_options}").set_defaults(
        days=BACKFILL_DAYS
    )
    command(load_csv, "--root --database --folder --newest-only --load-mode")
    command(enrich, "--root --database --registry")
    command(apply_profiles, "--root --database")
    command(link_history, "--root --database --folder --output")
    command(export, "--root --database")
    command(stream, "--root --inputs --interval").add_argument("name", choices=STREAMS)
    command(report, "--root --database --output").add_argument("name", choices=REPORTS)
    command(run, "--data-dir --output").add_argument(
        "name", choices=discover_jobs(), metavar="JOB"
    )
    command(jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    try:
        args.action(args)
    except MissingInputError as error:
        raise SystemExit(f"{error} Nothing was loaded.") from error


def _get_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(master=args.master)


def _build_client(args: argparse.Namespace) -> FeedClient:
    if not args.feed_url:
        raise SystemExit("This command needs --feed-url.")
    return FeedClient(
        HttpTransport(args.feed_url), args.callers, args.timeout, args.pause
    )


def _build_day_range(args: argparse.Namespace) -> DayRange:
    return DayRange(args.date, args.days)


def _build_workspace(args: argparse.Namespace) -> Workspace:
    spark = _get_session(args)
    return Workspace(
        spark,
        args.root,
        (
            _build_database(spark, args.schema)
            if getattr(args, "database", False)
            else None
        ),
    )


def _build_database(spark: SparkSession, schema: str) -> Database:
    if JDBC_URL_VARIABLE not in os.environ:
        raise SystemExit(f"Set {JDBC_URL_VARIABLE} to use --database.")
    properties = {
        name: os.getenv(variable) for name, variable in JDBC_PROPERTY_VARIABLES.items()
    }
    given = {name: text for name, text in properties.items() if text}
    return Database(spark, os.environ[JDBC_URL_VARIABLE], given, schema=schema)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=40)


def _print_export_paths(export: CsvExport) -> None:
    for name in export.schemas:
        print(name, export.path(name))


def _print_row_counts(workspace: Workspace) -> None:
    for name, rows in workspace.tables().items():
        print(f"{name} now has {rows.count():,} rows.")
