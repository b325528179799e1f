"""Command-line interface for ingestion and other streams, table maintenance, load generation and built-in jobs."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence

from wakeline.cli import jobs, load, streams, upkeep

# Maps each command name to its handler and the function that registers its options.
COMMANDS = {
    "ingest": (streams.ingest, streams.ingest_options),
    "route": (streams.route, streams.route_options),
    "status": (streams.status, streams.status_options),
    "follow": (streams.follow, streams.follow_options),
    "show": (streams.show, streams.show_options),
    "compact": (upkeep.compact_table, upkeep.rewrite_options),
    "erase-deleted": (upkeep.erase_from_table, upkeep.rewrite_options),
    "count-days": (upkeep.count_days, upkeep.count_options),
    "cyclic-load": (load.cyclic, load.cyclic_options),
    "sequential-load": (load.sequential, load.sequential_options),
    "run": (jobs.run, jobs.run_options),
    "jobs": (jobs.list_jobs, jobs.list_options),
}


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run a command in the active Spark session, creating a session if needed."""
    options = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    options.command(options)


def build_parser(
    program: str = "wakeline",
    description: str = __doc__,
    commands: Mapping[str, tuple[Callable, Callable]] = COMMANDS,
) -> argparse.ArgumentParser:
    """Build an argument parser with each command's options and defaults."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, add_options) in commands.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(command=handler)
        add_options(subparser)
    return parser
