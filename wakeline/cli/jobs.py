"""Commands for listing and running the built-in jobs."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Mapping
from contextlib import suppress
from datetime import datetime

from wakeline.cli import shared
from wakeline.jobs import Job, all_jobs
from wakeline.plans.scratch import scratch_scope


def run(options: Namespace) -> None:
    """Run a built-in job on a data directory."""
    job = options.jobs[options.job]
    settings = dict(options.set)
    unknown_settings = settings.keys() - _get_setting_names(job)
    if unknown_settings:
        raise SystemExit(
            f"{options.job} has no setting {', '.join(sorted(unknown_settings))}"
        )
    with scratch_scope():
        shared.write_or_show(
            job(shared.get_or_create_session(options), options.data_dir, **settings),
            options,
        )


def run_options(parser: ArgumentParser, jobs: Mapping[str, Job] | None = None) -> None:
    """Add the options for ``run``."""
    list_options(parser, jobs)
    add = parser.add_argument
    add(
        "job",
        choices=parser.get_default("jobs"),
        metavar="job",
        help="a name that the command `jobs` lists",
    )
    add("data_dir", help="folder with the Parquet tables")
    add(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="job setting; repeatable",
    )
    shared.add_output_options(parser)


def list_jobs(options: Namespace) -> None:
    """List the built-in jobs and their settings."""
    for name, job in options.jobs.items():
        settings = "".join(f" [{setting}]" for setting in _get_setting_names(job))
        print(f"{name}{settings}\n    {inspect.getdoc(job).splitlines()[0]}")


def list_options(parser: ArgumentParser, jobs: Mapping[str, Job] | None = None) -> None:
    """Register the jobs available to a command, defaulting to the CDC jobs."""
    parser.set_defaults(jobs=jobs or all_jobs())


def _get_setting_names(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)[2:]


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse ``name=value``, where the value is JSON or plain text. ISO 8601 strings are converted to datetimes."""

    def parse_datetimes(value: object) -> object:
        if isinstance(value, list):
            return [parse_datetimes(element) for element in value]
        with suppress(TypeError, ValueError):
            return datetime.fromisoformat(value)
        return value

    name, value = text.split("=", 1)
    with suppress(ValueError):
        value = json.loads(value)
    return name, parse_datetimes(value)
