"""Jobs that derive customer state and transactions from change events."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import customers, transactions
from wakeline.operators.changes import find_unlanded_records
from wakeline.plans.scratch import materialize, scratch_path
from wakeline.sources.tables import read_table, write_table
from wakeline.streaming.replica import customer_table


def current_state(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write a table with the current state of each customer.

    Returns one row per customer whose latest change in source order is not a delete, with that change's row image and
    its main fields.
    """
    states_df = customers.newest_states(
        customers.states_from_table(read_table(spark, data_dir, "landed_changes"))
    )
    return write_table(
        customers.live_customers(states_df),
        path or scratch_path(spark, "current-state"),
    )


def merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a customer table from the landed changes, merge the log into it, and report the outcome per customer.

    ``action`` is ``inserted``, ``updated`` or ``deleted``, or ``kept`` if the log has no newer change. Deleted
    customers are retained as tombstones, so the merge is idempotent and older changes have no effect.
    """
    landed_df = read_table(spark, data_dir, "landed_changes")
    table = customer_table(spark, scratch_path(spark, "customers"))
    table.merge(customers.states_from_table(landed_df), "history")
    pre_merge_df = table.read()

    unlanded_df = find_unlanded_records(
        read_table(spark, data_dir, "log_records"), landed_df
    )
    incoming_df = materialize(
        customers.get_latest_states_with_count(customers.states_from_log(unlanded_df)),
        "incoming",
    )
    table.merge(incoming_df.drop("changes"), "log", is_combined=True)
    return customers.classify_merge_outcomes(pre_merge_df, table.read(), incoming_df)


def customer_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write each customer's full SCD Type 2 history, for audits and point-in-time queries.

    Returns one row per version, valid from its own change until the next change that modified or deleted the customer.
    The current version is open-ended.
    """
    history_df = customers.build_scd2_history(
        read_table(spark, data_dir, "landed_changes")
    )
    return write_table(history_df, path or scratch_path(spark, "customer-history"))


def daily_net_changes(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write daily net changes, one insert, update or delete per customer, partitioned by write date.

    A downstream replica can stay current by applying the partitions in order, without reading every change. Replays,
    stale changes and changes that cancel out within a day produce no rows.
    """
    net_changes_df = customers.compute_daily_net_changes(
        read_table(spark, data_dir, "landed_changes")
    )
    path = path or scratch_path(spark, "net-changes")
    return write_table(
        net_changes_df.hint("rebalance", "write_date"), path, ["write_date"]
    ).select(*net_changes_df.columns)


def state_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2025, 3, 6, tzinfo=timezone.utc),
) -> DataFrame:
    """Return the customer table as of ``moment``, including late-arriving changes.

    The cutoff is applied to event time. ``landed_later`` flags customers whose state had not yet landed at
    ``moment``.
    """
    return customers.get_customers_as_of(
        read_table(spark, data_dir, "landed_changes"), moment
    )


def daily_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day customer counts and credit by status, both restated and as known on the day.

    Returns one row per write date and status. The difference between ``customers`` and ``known_customers`` is the error
    that late-arriving changes caused in that day's report.
    """
    return customers.compute_daily_totals(read_table(spark, data_dir, "landed_changes"))


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level audit trail with the old and new values of each updated field.

    Returns one row per update and changed field, with both values as strings. Fields are discovered from the row
    images, so fields added by newer schemas are included.
    """
    return customers.get_changed_fields(read_table(spark, data_dir, "landed_changes"))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that belong to the same person, based on any email or tax id they have ever shared.

    Returns one row per id, with its cluster's lowest id and size. Matching is transitive, with no depth limit. Email
    comparison ignores surrounding spaces and ASCII case, and blank values never match.
    """
    return customers.cluster_identities(read_table(spark, data_dir, "landed_changes"))


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct source transactions and identify those that were partially visible to readers.

    Returns one row per transaction. ``partial_ms`` is the time between its first and last batch, during which the table
    contained only part of the transaction.
    """
    return transactions.summarise_transactions(
        read_table(spark, data_dir, "landed_changes")
    )


def transaction_apply_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each day's transactions into groups that share no customers and can be replayed in parallel.

    Returns one row per write date and transaction. A group is identified by its transaction with the lowest commit
    number. Transactions within a group must be applied in order.
    """
    return transactions.group_dependent_transactions(
        read_table(spark, data_dir, "landed_changes")
    )
