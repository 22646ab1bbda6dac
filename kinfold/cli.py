"""Command-line interface. See `python -m kinfold --help`."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kinfold.errors import InvalidCall, VerificationError
from kinfold.jobs.cascade import archive_schema
from kinfold.jobs.erasure import erase_everywhere
from kinfold.jobs.requests import apply_requests, apply_table_requests, store_requests
from kinfold.jobs.restore import restore_run
from kinfold.jobs.run import Run
from kinfold.jobs.upkeep import compact_archive
from kinfold.operators.reports import impact_report
from kinfold.operators.requests import (
    validate_cascade_requests,
    validate_table_requests,
)
from kinfold.operators.selection import cascade
from kinfold.plans.relations import Catalogue, Tables, resolve_table_name
from kinfold.plans.seeds import Seed
from kinfold.session import build_session
from kinfold.sources.base import open_source
from kinfold.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, print its result as JSON lines and return the exit status."""
    options = _build_parser().parse_args(argv)
    try:
        source = open_source(spark or build_session(), options.source)
        warehouse = Warehouse(source, options.warehouse)
        catalogue = Catalogue.load(
            source[resolve_table_name(source, options.relations)], warehouse.live
        )
        for record in options.action(warehouse, catalogue, options):
            print(json.dumps(record))
    except (InvalidCall, VerificationError) as error:
        print(f"kinfold: {error}", file=sys.stderr)
        return 2
    return 0


def _cmd_move(
    warehouse: Warehouse, catalogue: Catalogue, options: argparse.Namespace
) -> list[dict]:
    archive_schema(
        warehouse,
        catalogue,
        options.command,
        options.table,
        options.column,
        options.value,
        options.archive,
        run_id=options.run_id,
        paths=options.paths,
        prefix=options.prefix,
        changed_files_only=not options.whole_tables,
    )
    return _format_outcomes(_create_run(warehouse, options))


def _cmd_dry_run(
    warehouse: Warehouse, catalogue: Catalogue, options: argparse.Namespace
) -> list[dict]:
    seed = Seed.equals(warehouse.live, options.table, options.column, options.value)
    tables = _live_tables(warehouse, [seed.table, *catalogue.named_tables])
    report = impact_report(cascade(tables, catalogue.relations, seed, options.paths))
    return [row.asDict() for row in sorted(report.collect())]


def _cmd_queue(
    warehouse: Warehouse, catalogue: Catalogue, options: argparse.Namespace
) -> list[dict]:
    run = _create_run(warehouse, options)
    relations = catalogue.relations
    requests = warehouse.source[resolve_table_name(warehouse.source, options.queue)]
    # Requests are untrusted input, so restrict them to the tables in the catalogue.
    tables = _live_tables(warehouse, catalogue.named_tables)
    if options.entrypoint == "schema":
        queue = store_requests(run, validate_cascade_requests(requests, tables))
        apply_requests(run, relations, queue.accepted)
    else:
        queue = store_requests(
            run, validate_table_requests(requests, tables, relations), "table_requests"
        )
        apply_table_requests(run, relations, queue.accepted)
    return _format_outcomes(run)


def _cmd_restore(
    warehouse: Warehouse, catalogue: Catalogue, options: argparse.Namespace
) -> list[dict]:
    restored_counts = restore_run(
        _create_run(warehouse, options), catalogue.relations, options.prefix
    )
    return [
        {"table_name": table, "n_restored": n_rows}
        for table, n_rows in restored_counts.items()
    ]


def _cmd_erase(
    warehouse: Warehouse, catalogue: Catalogue, options: argparse.Namespace
) -> list[dict]:
    seed = Seed.equals(warehouse.live, options.table, options.column, options.value)
    return [
        result._asdict()
        for result in erase_everywhere(
            _create_run(warehouse, options), catalogue.relations, seed
        )
    ]


def _cmd_compact(
    warehouse: Warehouse, _: Catalogue, options: argparse.Namespace
) -> list[dict]:
    archive = warehouse.archive(options.archive)
    return [
        {"table_name": name, **compact_archive(archive, name)._asdict()}
        for name in archive
    ]


def _cmd_abandon(
    warehouse: Warehouse, _: Catalogue, options: argparse.Namespace
) -> list[dict]:
    _create_run(warehouse, options).abandon()
    return []


def _cmd_superseded(
    warehouse: Warehouse, _: Catalogue, options: argparse.Namespace
) -> list[dict]:
    return [{"path": path} for path in warehouse.superseded()]


def _live_tables(warehouse: Warehouse, table_names: Sequence[str]) -> Tables:
    return {
        name: warehouse.live[name] for name in table_names if name in warehouse.live
    }


def _create_run(warehouse: Warehouse, options: argparse.Namespace) -> Run:
    return Run(
        warehouse,
        options.run_id,
        options.archive,
        changed_files_only=not options.whole_tables,
    )


def _format_outcomes(run: Run) -> list[dict]:
    return [
        {"table_name": table, **outcome._asdict()}
        for table, outcome in run.outcomes().items()
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "kinfold", description="Move related rows out of many tables."
    )
    parser.add_argument(
        "--source", help="a folder of tables or a schema (default: current schema)"
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder for all that runs write"
    )
    parser.add_argument(
        "--relations", default="table_relations", help="the catalogue's table"
    )

    seed_parser = argparse.ArgumentParser(add_help=False)
    seed_parser.add_argument("table", help="the master table")
    seed_parser.add_argument("column", help="the master's column")
    seed_parser.add_argument(
        "value", help="the value that selects master rows, without quotes"
    )
    seed_parser.add_argument("--paths", choices=("all", "shortest"), default="all")
    archive_parser = argparse.ArgumentParser(add_help=False)
    archive_parser.add_argument(
        "--archive", default="archive", help="the archive schema"
    )
    run_parser = argparse.ArgumentParser(add_help=False, parents=[archive_parser])
    run_parser.add_argument(
        "--run-id", type=int, required=True, help="give it again to resume the run"
    )
    run_parser.add_argument(
        "--prefix", default="", help="what the archive tables' names begin with"
    )
    run_parser.add_argument(
        "--whole-tables",
        action="store_true",
        help="rewrite tables, not just changed files",
    )
    queue_parser = argparse.ArgumentParser(add_help=False)
    queue_parser.add_argument("queue", help="the table of JSON requests")
    queue_parser.add_argument(
        "--entrypoint", choices=("schema", "table"), default="schema"
    )

    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, handler, parents, help_text in (
        (
            "dry-run",
            _cmd_dry_run,
            [seed_parser],
            "count the rows that a call would move",
        ),
        (
            "archive",
            _cmd_move,
            [seed_parser, run_parser],
            "move a seed and its dependants to an archive",
        ),
        (
            "delete",
            _cmd_move,
            [seed_parser, run_parser],
            "delete a seed and its dependants",
        ),
        (
            "erase",
            _cmd_erase,
            [seed_parser, run_parser],
            "erase a seed and its dependants from all tables and archives",
        ),
        (
            "requests",
            _cmd_queue,
            [queue_parser, run_parser],
            "carry out a queue of requests as one run",
        ),
        ("restore", _cmd_restore, [run_parser], "put a run's rows back"),
        (
            "abandon",
            _cmd_abandon,
            [run_parser],
            "withdraw the copies of an unfinished run",
        ),
        (
            "compact",
            _cmd_compact,
            [archive_parser],
            "merge the run folders of every table of an archive",
        ),
        (
            "superseded",
            _cmd_superseded,
            [],
            "list the paths that no table reads any more",
        ),
    ):
        subparsers.add_parser(name, parents=parents, help=help_text).set_defaults(
            action=handler
        )
    return parser
