"""CLI for the nightly jobs and individual queries. Exits with a non-zero status on failure."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from ledgerlight.config import load_config
from ledgerlight.jobs.refresh import refresh_published_summary
from ledgerlight.jobs.reload import reload_published_summary
from ledgerlight.jobs.report_run import run_reports
from ledgerlight.queries import Query, get_all_queries
from ledgerlight.session import session_scope
from ledgerlight.sources.snapshot import take_snapshot
from ledgerlight.storage.tables import open_table

_PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerlight").setLevel(logging.INFO)
    options.action(options)


def _run(options: argparse.Namespace) -> None:
    """Replace the AML table and the branch summary."""
    run_reports(load_config(options.config), run_id=options.run_id)


def _refresh(options: argparse.Namespace) -> None:
    """Update region and audit date in the branch summary, without reading the ledger."""
    refresh_published_summary(load_config(options.config))


def _reload(options: argparse.Namespace) -> None:
    """Reload the branch summary with its declared schema, quarantining invalid rows."""
    reload_published_summary(load_config(options.config))


def _snapshot(options: argparse.Namespace) -> None:
    """Snapshot the five source tables and print the folder to use as query input."""
    config = load_config(options.config)
    with config.session() as spark:
        print(take_snapshot(spark, config.source, options.folder).folder)


def _obsolete(options: argparse.Namespace) -> None:
    """List the files of a stored table that later writes have replaced. Nothing is deleted."""
    with session_scope() as spark:
        for path in open_table(spark, options.table).obsolete_files():
            print(path)


def _query(options: argparse.Namespace) -> None:
    """Run one report, check or feed; query --help lists them."""
    query_kwargs = {
        name: getattr(options, name) for name in _get_query_params(options.query)
    }
    with session_scope(app_name=options.query.__name__) as spark:
        result = options.query(spark, options.tables, **query_kwargs)
        if options.save:
            result.write.parquet(options.save)
        else:
            result.show(_PREVIEW_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerlight", description="Branch and AML reporting."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    jobs = {"run": _run, "refresh": _refresh, "reload": _reload, "snapshot": _snapshot}
    commands = {}
    for name, action in {**jobs, "query": _query, "obsolete": _obsolete}.items():
        commands[name] = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        commands[name].set_defaults(action=action)

    for name in jobs:
        commands[name].add_argument(
            "config", help="a TOML file that names source and target"
        )
    commands["run"].add_argument(
        "--run-id", help="a name under which a stopped run is finished"
    )
    commands["snapshot"].add_argument("folder", help="where to keep the snapshot")
    commands["obsolete"].add_argument("table", help="the folder of the stored table")

    query_subparsers = commands["query"].add_subparsers(required=True, metavar="NAME")
    for name, query in get_all_queries().items():
        help_text = query.__doc__
        query_parser = query_subparsers.add_parser(
            name, help=help_text.replace("%", "%%"), description=help_text
        )
        _add_query_options(query_parser, query)
    return parser


def _add_query_options(parser: argparse.ArgumentParser, query: Query) -> None:
    parser.add_argument(
        "tables", help="the folder that holds the bank's tables as NAME.parquet"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    for name, default in _get_query_params(query).items():
        if name == "output":
            help_text = "where the job keeps its tables; give the same folder to carry on from them"
            parser.add_argument(
                "--output", metavar="FOLDER", required=True, help=help_text
            )
        else:
            arg_type = (
                date.fromisoformat if isinstance(default, date) else type(default)
            )
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )
    parser.set_defaults(query=query)


def _get_query_params(query: Query) -> dict:
    """Map a query's parameter names to their defaults, skipping the session and folder."""
    _, _, *parameters = inspect.signature(query).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}
