"""Exact top-k maximum inner product search using dual cover trees.

The top level of both trees is distributed: queries and data are partitioned into *cells* by nearest centre. Each query
first searches its own cell, which gives a minimum k-th score per query cell. Other cell pairs are then searched only
if their covering radii allow a better result. Cells of any size are split into blocks. Each task holds one query block
and one data block, over which it builds and searches the lower tree levels.

Pruning depends on the data distribution. Clustered vectors are mostly compared within their own cluster. Uniformly
distributed high-dimensional vectors cannot be pruned by any exact method, and cost as much as a blocked matrix product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.sql import named_columns
from wakeline.llm.cover_tree import (
    NO_SCORE,
    CoverTree,
    DualTreeSearch,
    greedy_net,
    inner_product_bounds,
)
from wakeline.llm.texts import ranges
from wakeline.plans.groups import first_per_group
from wakeline.plans.scratch import materialize, scratch_scope

# Limits the broadcast table of cell pairs to MAX_CELLS**2 rows.
MAX_CELLS = 512

# Maximum number of vectors sampled to select centres. The centres affect search speed, never the result.
CENTRE_SAMPLE_SIZE = 4_096


@dataclass(frozen=True)
class _CellIndex:
    """Materialized rows with their assigned ``cell``, plus each cell's row count and covering radius."""

    rows: DataFrame
    sizes: np.ndarray
    radii: np.ndarray


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``. Non-finite components become null."""
    return F.transform(
        embedding,
        lambda x: F.when(F.abs(x) < math.inf, F.floor(scale * x.cast("double"))),
    )


@scratch_scope()
def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, block_rows: int = 16_384
) -> DataFrame:
    """Find each query's top ``k`` data rows by inner product, excluding its own id and breaking ties by smaller id.

    Both inputs need ``vec_id`` and ``vector``, an integer array; other columns are ignored. Rows with a null id, vector
    or component are dropped. Rows are deduplicated by id, keeping the vector that sorts first. Shorter vectors are
    zero-padded, and scores saturate at the 64-bit limit. A query gets fewer than ``k`` rows only if there are not
    enough candidates. Each task holds about ``block_rows`` rows of each input. The result is materialized, and
    intermediate copies of the vectors are deleted.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and the block size must be positive")
    queries = _filter_valid_vectors(queries)
    data = _filter_valid_vectors(data)
    centres = data.sparkSession.sparkContext.broadcast(
        _select_centres(data, block_rows)
    )
    query_index = _assign_cells(queries, centres)
    data_index = _assign_cells(data, centres)

    def search(query_df: DataFrame, search_mask: np.ndarray) -> DataFrame:
        return _search_cells(
            _CellIndex(query_df, query_index.sizes, query_index.radii),
            data_index,
            search_mask,
            k,
            block_rows,
        )

    same_cell = np.eye(len(centres.value), dtype=bool)
    local_matches = search(
        query_index.rows.withColumn("floor", F.lit(NO_SCORE)), same_cell
    )
    local_matches = materialize(_rank_top_k(local_matches, k), "nearest")

    kth_scores = local_matches.filter(f"rank = {k}").selectExpr(
        "query_id AS vec_id", "score"
    )
    bounded_queries = query_index.rows.join(kth_scores, "vec_id", "left").withColumn(
        "floor", F.coalesce("score", F.lit(NO_SCORE))
    )
    bounded_queries = materialize(bounded_queries.drop("score"), "floors")
    may_improve = np.zeros_like(same_cell)
    for cell, lower_bound in bounded_queries.groupBy("cell").min("floor").collect():
        upper_bounds = inner_product_bounds(
            centres.value[cell],
            query_index.radii[cell],
            centres.value,
            data_index.radii,
        )[1]
        may_improve[cell] = upper_bounds >= lower_bound
    candidates = local_matches.drop("rank").unionByName(
        search(bounded_queries, may_improve & ~same_cell)
    )
    return materialize(_rank_top_k(candidates, k), "top-products", is_result=True)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _to_matrix(
    vectors: pa.ListArray | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix.ravel()[
        ranges(np.arange(len(vectors)) * matrix.shape[1], lengths)
    ] = vectors.flatten().to_numpy()
    return matrix


def _select_centres(data: DataFrame, block_rows: int) -> np.ndarray:
    """Select about one centre per block by building a greedy net over a sample of the data."""
    n_rows = data.count()
    sample = data.filter(
        F.pmod(F.xxhash64("vec_id"), F.lit(n_rows + 1)) < CENTRE_SAMPLE_SIZE
    ).limit(CENTRE_SAMPLE_SIZE)
    points = _to_matrix(sample.toArrow()["vector"]).astype(np.float64)
    if not len(points):
        return np.zeros((1, 1))
    return points[
        greedy_net(points, 0, 0.0, min(math.ceil(n_rows / block_rows), MAX_CELLS))[0]
    ]


def _assign_cells(df: DataFrame, centres: Broadcast) -> _CellIndex:
    """Deduplicate by id, assign each row to the cell of its nearest centre, and materialize the result."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre_matrix = centres.value
        for batch in batches:
            points = _to_matrix(batch["vector"], centre_matrix.shape[1]).astype(
                np.float64
            )
            shared_dims = points[:, : centre_matrix.shape[1]]
            cells = np.argmax(
                2 * shared_dims @ centre_matrix.T
                - np.square(centre_matrix).sum(axis=1),
                axis=1,
            )
            shared_dims -= centre_matrix[cells]
            columns = [*batch.columns, cells, np.linalg.norm(points, axis=1)]
            yield pa.record_batch(columns, [*batch.column_names, "cell", "distance"])

    schema = "vec_id bigint, vector array<bigint>, cell bigint, distance double"
    assigned_df = materialize(
        first_per_group(df, ["vec_id"], ["vector"]).mapInArrow(assign_batches, schema),
        "cells",
    )
    sizes = np.zeros(len(centres.value), np.int64)
    radii = np.zeros(len(centres.value))
    for cell, size, radius in (
        assigned_df.groupBy("cell")
        .agg(*named_columns(size="count(*)", radius="max(distance)"))
        .collect()
    ):
        sizes[cell], radii[cell] = size, radius
    return _CellIndex(assigned_df.drop("distance"), sizes, radii)


def _search_cells(
    queries: _CellIndex,
    data: _CellIndex,
    search_mask: np.ndarray,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Search data cell ``b`` for the queries in cell ``a`` wherever ``search_mask[a, b]`` is true, block by block."""
    spark = data.rows.sparkSession
    n_query_blocks = np.ceil(queries.sizes @ search_mask / block_rows).astype(np.int64)
    n_data_blocks = np.ceil(data.sizes / block_rows).astype(np.int64)
    is_searched = n_query_blocks * n_data_blocks > 0

    def route_to_blocks(
        df: DataFrame, route_mask: np.ndarray, hash_col: str, explode_col: str
    ) -> DataFrame:
        cells, targets = np.nonzero(route_mask & is_searched)
        block_counts = {
            "query_blocks": n_query_blocks[targets],
            "data_blocks": n_data_blocks[targets],
        }
        routing_df = spark.createDataFrame(
            pa.table({"cell": cells, "target": targets, **block_counts})
        )
        return df.join(routing_df.hint("broadcast"), "cell").selectExpr(
            "vec_id",
            "vector",
            "floor",
            "target",
            f"pmod(hash(vec_id), {hash_col}s) AS {hash_col}",
            f"explode(sequence(0, {explode_col}s - 1)) AS {explode_col}",
        )

    routed_queries = route_to_blocks(
        queries.rows, search_mask, "query_block", "data_block"
    )
    same_cell = np.eye(len(search_mask), dtype=bool)
    routed_data = route_to_blocks(
        data.rows.withColumn("floor", F.lit(None)),
        same_cell,
        "data_block",
        "query_block",
    )
    block_pairs = routed_queries.unionByName(routed_data).groupBy(
        "target", "query_block", "data_block"
    )
    return block_pairs.applyInArrow(
        lambda table: _search_blocks(table, k),
        "query_id bigint, vec_id bigint, score bigint",
    )


def _search_blocks(table: pa.Table, k: int) -> pa.Table:
    """Search one data block for one block of queries. Query rows are those with a non-null ``floor``."""
    is_query = table["floor"].is_valid().to_numpy()
    queries = table.filter(is_query)
    data = table.filter(~is_query).sort_by("vec_id")
    if not len(queries) or not len(data):
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "score"], pa.array([], pa.int64()))
        )
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    vectors = _to_matrix(pa.concat_tables([queries, data])["vector"])
    query_tree, data_tree = map(CoverTree, np.split(vectors, [len(queries)]))
    result = DualTreeSearch(
        query_tree, query_ids, queries["floor"].to_numpy(), data_tree, data_ids, k
    )
    hits = np.nonzero(result.scores != NO_SCORE)
    return pa.table(
        {
            "query_id": query_ids[hits[0]],
            "vec_id": data_ids[result.rows[hits]],
            "score": result.scores[hits],
        }
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )
