"""Scratch storage for intermediate results on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# The current thread's active scopes, outermost first.
_SCOPES: ContextVar[tuple[ExitStack, ...]] = ContextVar("scratch_scopes", default=())


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under ``spark.checkpoint.dir``.

    All paths of one application lie in one folder, ``wakeline-<application id>``, which can be
    expired once the application has ended.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wakeline-")
        sc.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/wakeline-{sc.applicationId}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str, is_result: bool = False) -> DataFrame:
    """Write the rows to shared scratch storage and read them back.

    This computes them once, truncates their lineage in a way that survives executor loss, and gives
    the planner accurate size statistics. A join then broadcasts them only if their size is below
    ``spark.sql.autoBroadcastJoinThreshold``, and shuffles otherwise.

    Args:
        is_result: Keep the table beyond the innermost ``scratch_scope``, leaving cleanup to its parent scope, if any.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, purpose)
    if scopes := _SCOPES.get()[: -1 if is_result else None]:
        scopes[-1].callback(_delete_scratch_table, spark, path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables that this thread materializes inside the block when it exits, even on error.

    Nothing else is deleted, including outputs and workspaces. Write or collect results before the block exits.
    """
    with ExitStack() as scope:
        scope.callback(_SCOPES.reset, _SCOPES.set((*_SCOPES.get(), scope)))
        yield


def _delete_scratch_table(spark: SparkSession, own_table: str) -> None:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(own_table)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
