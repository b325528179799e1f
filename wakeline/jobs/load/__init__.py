"""Jobs that plan, generate and evaluate load tests."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.frames import header_text
from wakeline.functions.images import with_image
from wakeline.functions.sql import named_columns
from wakeline.jobs.workspace import REPLAY_RECORDS, Workspace
from wakeline.operators.landing import decode_records
from wakeline.sources.file_log import FileLog
from wakeline.sources.log import Subscription
from wakeline.sources.segments import batch_cap
from wakeline.sources.tables import read_table
from wakeline.streaming.ingest import IngestPipeline
from wakeline.streaming.progress import ProgressStore
from wakeline.streaming.runner import DRAIN

_TOPIC_PARTITIONS = 8


def _create_log(workspace: Workspace, num_records: int) -> tuple[FileLog, Subscription]:
    return workspace.new_log(
        min(batch_cap(num_records, batches=1), REPLAY_RECORDS), _TOPIC_PARTITIONS
    )
