"""Built-in jobs that run against a data directory.

Each job takes ``(spark, data_dir)``, reads its input tables from that directory and returns a DataFrame.
Jobs that write output use a new scratch directory under ``spark.checkpoint.dir`` and return the data read back from it.
Jobs with a ``path`` parameter write to that directory instead when it is set.
"""

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    "ingest",
    "live",
    "wire",
    "offsets",
    "audit",
    "monitoring",
    "traffic",
    "table",
    "quality",
    "customers",
    "load",
    "learning",
)


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name. Jobs are the public functions of the packages in ``JOB_MODULES``."""
    return discover_jobs(
        *(
            importlib.import_module(f"{__name__}.{module_name}")
            for module_name in JOB_MODULES
        )
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
