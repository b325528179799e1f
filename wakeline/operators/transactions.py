"""Source transactions reconstructed from their change events."""

from pyspark.sql import DataFrame

from wakeline.functions.images import with_customer
from wakeline.functions.sql import named_columns
from wakeline.functions.times import millis_between
from wakeline.operators.changes import IS_DELETE, deduplicate_by_position
from wakeline.operators.ingest_health import WRITE_DATE
from wakeline.plans.components import group_connected_nodes
from wakeline.plans.groups import with_group_totals
from wakeline.plans.scratch import materialize


def summarise_transactions(landed: DataFrame) -> DataFrame:
    """Summarise each transaction's size, the partitions and batches it spans, and how long it was partially visible.

    Transaction ids are reused, so the grouping key also includes the database and the commit SCN.
    """
    return (
        deduplicate_by_position(with_customer(landed))
        .filter("transaction_id IS NOT NULL")
        .groupBy("source_db", "transaction_id", "source_commit_scn")
        .agg(
            *named_columns(
                changes="count(*)",
                deletes=f"count_if({IS_DELETE})",
                customers="count(DISTINCT customer_id)",
                partitions="count(DISTINCT kafka_topic, kafka_partition)",
                batches="count(DISTINCT iceberg_written_at)",
                complete_at="max(iceberg_written_at)",
                partial_ms=millis_between(
                    "min(iceberg_written_at)", "max(iceberg_written_at)"
                ),
            )
        )
    )


def group_dependent_transactions(landed: DataFrame) -> DataFrame:
    """Split each write date's transactions into groups that share no customer, identified by their earliest transaction.

    Customers are the graph's nodes, connected by multi-customer transactions. This is far smaller than
    a graph of transactions, because a single-customer transaction adds no edge, even for a hot key.
    """
    transaction_keys = ["write_date", "transaction_id", "source_commit_scn"]
    transaction_customers = materialize(
        deduplicate_by_position(with_customer(landed))
        .filter(
            "transaction_id IS NOT NULL AND source_commit_scn IS NOT NULL AND customer_id IS NOT NULL"
        )
        .selectExpr("*", WRITE_DATE)
        .selectExpr(
            *transaction_keys,
            "unix_date(write_date) || ' ' || customer_id AS daily_customer",
        ),
        "touches",
    )
    representative_customers = transaction_customers.groupBy(*transaction_keys).agg(
        *named_columns(daily_customer="min(daily_customer)")
    )
    transaction_components = representative_customers.join(
        group_connected_nodes(
            transaction_customers, "daily_customer", transaction_keys
        ),
        "daily_customer",
        "left",
    )
    grouped = with_group_totals(
        transaction_components.selectExpr(
            *transaction_keys, "coalesce(component, daily_customer) AS component"
        ),
        ["component"],
        leader="min(struct(source_commit_scn, transaction_id))",
        group_size="count(*)",
    )
    return grouped.selectExpr(
        *transaction_keys,
        "leader.source_commit_scn AS leader_commit_scn",
        "leader.transaction_id AS leader_transaction_id",
        "group_size",
    )
