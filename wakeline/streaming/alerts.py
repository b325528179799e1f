"""Streaming consumer lag alerts with hysteresis.

Each batch detects state transitions by comparing consecutive samples in time chunks, so a series of any length is
distributed across tasks. The only state kept per series is its latest sample timestamp and its latest transition.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.sql import named_columns
from wakeline.functions.times import HOUR, period_number
from wakeline.operators.incidents import ALERT_LAG_THRESHOLD
from wakeline.operators.monitoring import MAIN_EXPORTER, filter_by_exporter
from wakeline.plans.groups import join_totals
from wakeline.plans.ordered import ChunkedOrdering, RunningAggregate
from wakeline.schemas import SERIES_KEYS
from wakeline.sources.merged_table import MergedTable
from wakeline.streaming.runner import TRIGGER_SECONDS, Batch, BatchStream
from wakeline.streaming.sinks import cached

_SERIES_SCHEMA = "consumer_group string, topic string, log_partition int"
_STATE_SCHEMA = f"{_SERIES_SCHEMA}, seen_through timestamp, fired_at timestamp, resolved_at timestamp"
_TIME_ORDERING = ChunkedOrdering(
    SERIES_KEYS, ["sample_ts"], period_number("sample_ts", HOUR)
)


def open_notices_table(spark: SparkSession, path: str) -> MergedTable:
    """Open the append-only table of alert notices."""
    schema = f"{_SERIES_SCHEMA}, sample_ts timestamp, notice string, consumer_lag bigint, firing_since timestamp"
    return MergedTable(spark, path, schema)


def filter_alert_samples(
    group_samples: DataFrame,
    fire_threshold: int = ALERT_LAG_THRESHOLD,
    resolve_threshold: int = 2,
    exporter: str = MAIN_EXPORTER,
) -> DataFrame:
    """Keep the batch or streaming samples that can fire or resolve an alert, with the resulting ``is_firing`` state."""
    if resolve_threshold > fire_threshold:
        raise ValueError("an alert must resolve at a lower lag than it fires at")
    return (
        filter_by_exporter(group_samples, exporter)
        .filter(
            f"consumer_lag > {fire_threshold} OR consumer_lag <= {resolve_threshold}"
        )
        .selectExpr(
            *SERIES_KEYS,
            "sample_ts",
            "consumer_lag",
            f"consumer_lag > {fire_threshold} AS is_firing",
        )
    )


def start_alerts(
    samples: DataFrame,
    notices: MergedTable,
    checkpoint: str,
    trigger_seconds: float | None = TRIGGER_SECONDS,
) -> BatchStream:
    """Consume a time-ordered ``filter_alert_samples`` stream and append each notice to ``notices`` exactly once.

    A sample is ignored unless it is newer than all samples of its series in earlier batches.
    """
    state_table = MergedTable(
        samples.sparkSession, f"{checkpoint}/alerts", _STATE_SCHEMA, _get_latest_states
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(
            _find_state_transitions(batch_df, state_table.read())
        ) as transitions:
            # Write notices first: once the state is updated, a replay would skip all of this batch's samples.
            notices.merge(_build_notices(transitions), batch.label)
            seen_df = batch_df.selectExpr(*SERIES_KEYS, "sample_ts AS seen_through")
            ts_exprs = (
                "if(is_firing, sample_ts, NULL) AS fired_at",
                "if(is_firing, NULL, sample_ts) AS resolved_at",
            )
            state_table.merge(
                seen_df.unionByName(
                    transitions.selectExpr(*SERIES_KEYS, *ts_exprs),
                    allowMissingColumns=True,
                ),
                batch.label,
            )

    return BatchStream(samples, checkpoint, process_batch, trigger_seconds)


def _find_state_transitions(samples: DataFrame, states: DataFrame) -> DataFrame:
    """Return new samples that change the alert state, plus each open alert's firing event with a null lag."""
    open_alerts = states.filter(
        "fired_at IS NOT NULL AND coalesce(fired_at > resolved_at, true)"
    )
    events_df = (
        join_totals(samples, states, SERIES_KEYS, "left")
        .filter("coalesce(sample_ts > seen_through, true)")
        .select(*SERIES_KEYS, "sample_ts", "consumer_lag", "is_firing")
        .union(open_alerts.selectExpr(*SERIES_KEYS, "fired_at", "NULL", "true"))
    )
    with_previous_df = _TIME_ORDERING.scan(
        events_df, before=_TIME_ORDERING.previous("is_firing")
    )
    return with_previous_df.filter(
        "is_firing != coalesce(before.is_firing, false)"
    ).drop("before")


def _build_notices(transitions: DataFrame) -> DataFrame:
    df = _TIME_ORDERING.scan(
        transitions,
        firing_since=RunningAggregate("max", "if(is_firing, sample_ts, NULL)"),
    )
    return df.filter("consumer_lag IS NOT NULL").selectExpr(
        *SERIES_KEYS,
        "sample_ts",
        "if(is_firing, 'firing', 'resolved') AS notice",
        "consumer_lag",
        "firing_since",
    )


def _get_latest_states(states: DataFrame) -> DataFrame:
    ts_columns = ("seen_through", "fired_at", "resolved_at")
    return states.groupBy(*SERIES_KEYS).agg(
        *named_columns(**{name: f"max({name})" for name in ts_columns})
    )
