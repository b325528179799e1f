"""Helpers for building small test corpora. All text is synthetic."""

import random
from string import ascii_lowercase

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for output or internal columns.
CONFLICTING_COLUMNS = (
    "bucket",
    "component",
    "count",
    "digest",
    "fingerprint",
    "is_toxic",
    "kept",
    "n_shingles",
    "pair",
    "row",
    "score",
    "seed",
    "shard",
    "spans",
    "token_ids",
    "total",
    "toxicity",
    "_place",
    "odd.name",
)


def create_df(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame from tuples, coalesced to at most two partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(2)


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def collect_sorted_tuples(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    rows = (tuple(row) for row in (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def generate_vocabulary(size, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 11))) for _ in range(size)
    ]


def sample_zipf_words(rng, words, length):
    """Sample ``length`` words from a Zipf distribution."""
    return rng.choices(words, [1 / rank for rank in range(1, len(words) + 1)], k=length)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(corpus_dir, query):
    """Run a DuckDB query against the tables in ``corpus_dir`` and return the sorted rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return sorted(connection.sql(query).fetchall())
