"""Commands that generate and publish load test traffic."""

import uuid
from argparse import ArgumentParser, Namespace

from wakeline.cli import shared
from wakeline.functions.descriptors import ENVELOPE_SCHEMA_ID
from wakeline.functions.times import utc_now
from wakeline.operators.generators import CYCLIC_SOURCE, Generator
from wakeline.operators.wire import DEFAULT_TARGET_BYTES
from wakeline.operators.workloads import job_workers, validate_jobs
from wakeline.plans.scratch import scratch_path
from wakeline.schemas import LOAD_RUN, to_ddl
from wakeline.sources.specs import read_job_spec
from wakeline.streaming.live_load import LiveLoad


def cyclic(options: Namespace) -> None:
    """Publish padded update events for a recurring set of customers."""
    if options.rate_per_thread <= 0 and not options.live:
        raise SystemExit("unthrottled load has no fixed size; add --live")
    spark = shared.get_or_create_session(options)
    run_config = {name: vars(options).get(name) for name in LOAD_RUN} | {
        "run_id": 1,
        "started_at": utc_now(),
    }
    source_metadata = {**CYCLIC_SOURCE, "name": options.connector_name}
    generator = Generator(
        options.seed, shared.build_codec(spark, options), cyclic_source=source_metadata
    )
    log = shared.open_log(spark, options)
    runs_df = spark.createDataFrame([run_config], to_ddl(LOAD_RUN))
    if options.live:
        checkpoint = scratch_path(spark, "live-load")
        print(
            LiveLoad(
                log,
                checkpoint,
                runs=runs_df,
                generator=generator,
                keep_going=options.keep_going,
            ).wait()
        )
    else:
        print(generator.publish_runs(log, runs_df, uuid.uuid4().hex))


def cyclic_options(parser: ArgumentParser) -> None:
    """Add the options for ``cyclic``."""
    shared.add_log_options(parser)
    _add_load_options(parser)
    add = parser.add_argument
    add("--topic", required=True, help="topic to publish to")
    add(
        "--thread-count",
        type=int,
        default=4,
        help="senders that share the event counter",
    )
    add(
        "--rate-per-thread",
        type=int,
        default=100,
        help="messages per second; 0 for unthrottled",
    )
    add("--duration-seconds", type=int, default=300, help="length of the test")
    add(
        "--target-bytes",
        type=int,
        default=DEFAULT_TARGET_BYTES,
        help="size that messages are padded to",
    )
    add(
        "--connector-name",
        default=CYCLIC_SOURCE["name"],
        help="name in the source metadata",
    )
    for name in ("db", "schema", "table"):
        add(
            f"--source-{name}",
            default=CYCLIC_SOURCE[name],
            help=f"{name} in the source metadata",
        )


def sequential(options: Namespace) -> None:
    """Publish framed update events for new customers according to a job specification."""
    spark = shared.get_or_create_session(options)
    job_df = read_job_spec(spark, options.spec)
    validation = validate_jobs(job_df).first()
    if not validation.is_valid:
        raise SystemExit(f"{options.spec} is invalid: {validation.problem}")
    if validation.planned_records is None and not options.live:
        raise SystemExit("an endless job has no fixed size; add --live")
    generator = Generator(
        options.seed, shared.build_codec(spark, options), schema_id=options.schema_id
    )
    log = shared.open_log(spark, options, job_df.first().bootstrap_servers)
    if options.live:
        checkpoint = scratch_path(spark, "live-load")
        print(
            LiveLoad(
                log,
                checkpoint,
                job_workers(job_df),
                generator=generator,
                keep_going=options.keep_going,
            ).wait()
        )
    else:
        print(generator.publish_workers(log, job_workers(job_df), uuid.uuid4().hex))


def sequential_options(parser: ArgumentParser) -> None:
    """Add the options for ``sequential``."""
    parser.add_argument("spec", help="job specification, a YAML or JSON file")
    shared.add_log_options(parser, required=False)
    _add_load_options(parser)
    parser.add_argument(
        "--schema-id",
        type=int,
        default=ENVELOPE_SCHEMA_ID,
        help="the envelope's id in the registry",
    )


def _add_load_options(parser: ArgumentParser) -> None:
    parser.add_argument("--seed", type=int, default=0, help="decides the random values")
    parser.add_argument(
        "--live", action="store_true", help="send in real time instead of all at once"
    )
    parser.add_argument(
        "--keep-going",
        action="store_true",
        help="with --live, count failed sends and go on",
    )
