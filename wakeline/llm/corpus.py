"""Helpers to read a corpus, persist its models, and filter and rank its rows without shuffling document text."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.sql import comma_separated
from wakeline.plans.ordered import ChunkedOrdering, RunningAggregate
from wakeline.plans.scratch import materialize
from wakeline.sources.files import Folder
from wakeline.sources.tables import table_path

# Maximum number of ids to broadcast (32 MB).
BROADCAST_IDS = 4_000_000

# Ranking splits each group into 2 ** 12 chunks.
_CHUNK_BITS = 12

_MODEL_FILE = "model.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``embeddings`` or ``pages`` table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def save_model(spark: SparkSession, path: str, parameters: dict) -> None:
    """Atomically write model parameters to a directory. Fails if the directory already contains a model."""
    folder = Folder(spark, path)
    with folder.publishing(_MODEL_FILE) as staging_file:
        folder.write_bytes(staging_file, json.dumps(parameters).encode())


def load_model(spark: SparkSession, path: str) -> dict:
    """Load the model parameters written by ``save_model``."""
    return json.loads(Folder(spark, path).read_bytes(_MODEL_FILE))


def materialize_doc_ids(rows: DataFrame) -> DataFrame:
    """Materialize the ``doc_id`` column for a semi or anti join with documents.

    Up to ``BROADCAST_IDS`` ids are broadcast to avoid shuffling the document text. Larger inputs use a
    shuffle join.
    """
    ids_df = materialize(rows.select("doc_id"), "ids")
    return ids_df.hint("broadcast") if ids_df.count() <= BROADCAST_IDS else ids_df


def with_shuffled_rank(
    rows: DataFrame, group: str, key_columns: Sequence[str], name: str
) -> DataFrame:
    """Add a consecutive, zero-based row number within each group, ordered by a hash of ``key_columns``.

    The order is deterministic and independent of the input order. Each group is ranked across many tasks,
    whatever its size. The input is scanned twice, so it should be materialized.
    """
    hashed_df = rows.selectExpr(
        "*", f"xxhash64({comma_separated(key_columns)}) AS _hash"
    )
    ordering = ChunkedOrdering(
        [group], ["_hash", *key_columns], chunk=f"shiftright(_hash, {64 - _CHUNK_BITS})"
    )
    return ordering.scan(
        hashed_df, **{name: RunningAggregate("sum", "1", inclusive=False)}
    ).drop("_hash")
