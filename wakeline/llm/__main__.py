"""The command line of the corpus jobs: list them, or run one over a corpus folder."""

from collections.abc import Sequence
from functools import partial

from wakeline import cli
from wakeline.cli.jobs import list_jobs, list_options, run, run_options
from wakeline.jobs import discover_jobs
from wakeline.llm import jobs

COMMANDS = {
    "run": (run, partial(run_options, jobs=discover_jobs(jobs))),
    "jobs": (list_jobs, partial(list_options, jobs=discover_jobs(jobs))),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    cli.main(argv, cli.build_parser("wakeline.llm", __doc__, COMMANDS))


if __name__ == "__main__":
    main()
