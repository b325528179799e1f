"""Topic filtering and starting offsets for file-based logs, since the file source supports neither."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.documents import build_offsets_documents, read_offsets
from wakeline.schemas import PARTITION
from wakeline.sources.files import Folder
from wakeline.sources.log import Log, Subscription


def subscribe(
    records: DataFrame, log: Log, subscription: Subscription, checkpoint: str
) -> DataFrame:
    """Filter streaming or batch records by a subscription. Missing starting offsets are not an error."""
    spark = records.sparkSession
    records = filter_subscribed_topics(records, subscription)
    offsets_json = resolve_start_offsets(
        spark, log, subscription.starting_offsets, Folder(spark, checkpoint)
    )
    if offsets_json is None:
        return records
    # The starting offsets come from a single config value, so they are small enough to broadcast.
    return (
        records.join(
            F.broadcast(read_offsets(spark, offsets_json)), list(PARTITION), "left"
        )
        .filter("next_offset IS NULL OR log_offset >= next_offset")
        .selectExpr(*records.columns)
    )


def filter_subscribed_topics(
    records: DataFrame, subscription: Subscription
) -> DataFrame:
    """Filter records to the subscribed topics."""
    return (
        records.filter(F.col("topic").isin(list(subscription.topics)))
        if subscription.topics
        else records
    )


def parse_start_offsets(spark: SparkSession, offsets_json: str) -> DataFrame:
    """Parse starting offsets JSON into a ``next_offset`` per partition. Raise ``ValueError`` if it is invalid."""
    offsets = read_offsets(spark, offsets_json)
    if not offsets.filter("NOT is_valid").isEmpty():
        raise ValueError(f"not earliest, latest or an offsets document: {offsets_json}")
    return offsets


def resolve_start_offsets(
    spark: SparkSession, log: Log, starting_offsets: str, checkpoint: Folder
) -> str | None:
    """Return starting offsets as JSON, or None for earliest. A new checkpoint pins them; restarts cannot override them."""
    is_new_checkpoint = not checkpoint.exists("metadata") and not checkpoint.exists(
        "start"
    )
    if is_new_checkpoint and starting_offsets != "earliest":
        offsets_json = starting_offsets
        if starting_offsets == "latest":
            offsets_json = (
                build_offsets_documents(log.end_offsets(), [], "end_offset")
                .first()
                .offsets_json
            )
        else:
            parse_start_offsets(spark, offsets_json)
        with checkpoint.publishing("start") as staging_dir:
            checkpoint.write_bytes(f"{staging_dir}/offsets.json", offsets_json.encode())
    return (
        checkpoint.read_bytes("start/offsets.json").decode()
        if checkpoint.exists("start")
        else None
    )
