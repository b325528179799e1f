"""Read and write JSON audit snapshots, with one record per offset commit."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.schemas import OFFSET_SNAPSHOT, to_ddl
from wakeline.sources.files import Folder
from wakeline.sources.tables import append_once


def append_snapshots(snapshots: DataFrame, path: str, load_id: str) -> None:
    """Append snapshots as compact JSON Lines. The write is idempotent per load ID."""
    append_once(
        snapshots, Folder(snapshots.sparkSession, path), load_id, file_format="json"
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read all snapshots under a directory. A missing ``file_name`` defaults to the source file's name."""
    df = (
        spark.read.schema(to_ddl(OFFSET_SNAPSHOT))
        .option("recursiveFileLookup", True)
        .json(path)
    )
    return df.selectExpr(
        "coalesce(file_name, _metadata.file_name) AS file_name", "* EXCEPT (file_name)"
    )
