"""Near-duplicate clustering: SuperMinHash LSH candidates, exact Jaccard verification and union-find.

Candidate pairs are never materialized. Candidates are grouped into *tiles* of bounded size, within which a task only
compares documents that it has not already connected:

1. Documents with identical shingle sets are linked directly and deduplicated to one representative.
2. Each candidate is assigned to the *hub* of its largest bucket, the member that shares the most buckets with others.
   A hub's candidates are partitioned into blocks, and each block forms a tile with the hub. This resolves a cluster of
   copies in linear time.
3. Documents in buckets that still span several components are re-bucketed by each of their rarest shingles. Two sets
   can only reach the threshold if they share one of those (the prefix and position filters of Xiao et al.,
   "Efficient Similarity Joins for Near Duplicate Detection", 2008). This rules out documents outside a cluster without
   comparing them with its members.
4. In a new bucket with several components, the *outliers* (documents outside the hub's component) are compared with
   every block in the bucket that has sets of a compatible size. No edge between two documents that share a band is
   lost, and bucket sizes are not capped.

The last step costs O(outliers * blocks). It is only expensive if many unlinked texts share even their rarest shingles.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wakeline.functions.sql import named_columns
from wakeline.llm.corpus import materialize_doc_ids
from wakeline.llm.superminhash import choose_rows_per_band, hash_shingles, sketch
from wakeline.llm.texts import (
    sizes_to_bounds,
    ranges,
    segment_sums,
    iter_slices,
    sanitize_text,
)
from wakeline.plans.components import connected_components
from wakeline.plans.groups import first_per_group, join_totals, with_group_totals
from wakeline.plans.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity criteria and search settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle.
        threshold: Minimum Jaccard similarity of two shingle sets for their documents to be linked, compared exactly.
        max_miss: Probability that two documents exactly at the threshold share no band. It falls steeply above it.
        block_documents: Approximate maximum documents per block. Every 1,000 shingles count as one extra document.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    max_miss: float = 1e-5
    block_documents: int = 1_000

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.block_documents < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "shingles and blocks need a positive size, and the threshold must lie in (0, 1]"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a ratio of integers."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


@scratch_scope()
def duplicate_groups(
    docs: DataFrame, nearness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Assign each document to its near-duplicate group, a connected component of the similarity graph.

    Rows with a null text, no words or a null ``doc_id`` are never linked. Rows that share a ``doc_id`` count as one
    document, linked through any of its texts, and each produces an output row. Other columns are ignored. The result is
    materialized; the intermediate signatures and copies of candidate texts are cleaned up.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` (the document has that id).
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    rows_per_band = choose_rows_per_band(nearness.threshold, nearness.max_miss)
    sketches = docs.select(
        "doc_id", sketch("text", nearness.shingle_words, rows_per_band).alias("sketch")
    )
    sketches = materialize(sketches.select("doc_id", "sketch.*"), "sketches")

    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = materialize(
        first_per_group(valid_sketches, ["digest"], ["doc_id"]), "distinct-sets"
    )
    exact_matches = valid_sketches.selectExpr("digest", "doc_id AS one").join(
        distinct_sets.selectExpr("digest", "doc_id AS other"), "digest"
    )
    edges = exact_matches.drop("digest").union(
        _find_similarity_edges(docs, distinct_sets, nearness)
    )
    groups = _with_components(
        sketches.select("doc_id", "n_shingles"), edges
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )
    return materialize(groups, "groups", is_result=True)


def drop_near_duplicates(
    docs: DataFrame, nearness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each group, with all its columns.

    If several rows share that id, the one whose text sorts first is kept. All unlinked rows are kept, including
    those with no words or a null ``doc_id``.
    """
    doc_counts = duplicate_groups(docs, nearness).groupBy("doc_id", "kept").count()
    duplicates = materialize(doc_counts.filter("NOT kept OR count > 1"), "duplicates")
    repeated_id_rows = docs.join(
        materialize_doc_ids(duplicates.filter("kept")), "doc_id", "left_semi"
    ).selectExpr("struct(*) AS row")
    deduplicated = first_per_group(
        repeated_id_rows, ["row.doc_id"], ["row.text NULLS LAST", "string(row)"]
    ).select("row.*")
    return (
        docs.join(materialize_doc_ids(duplicates), "doc_id", "left_anti")
        .union(deduplicated)
        .to(docs.schema)
    )


def _find_similarity_edges(
    docs: DataFrame, distinct_sets: DataFrame, nearness: NearDuplicateConfig
) -> DataFrame:
    members = _get_shared_bucket_members(distinct_sets)
    hubs = members.groupBy("bucket").agg(
        *named_columns(hub="max(struct(reach, doc_id)).doc_id")
    )
    candidates = join_totals(members.filter("is_home"), hubs, ["bucket"]).select(
        "doc_id", "n_shingles", "hub"
    )
    candidates = materialize(_assign_blocks(candidates, "block", nearness), "followers")
    texts = materialize(
        docs.join(materialize_doc_ids(candidates), "doc_id", "left_semi"), "candidates"
    )

    tile_assignments = candidates.selectExpr(
        "block AS tile", "explode(array(doc_id, hub)) AS doc_id"
    ).distinct()
    tile_assignments = tile_assignments.selectExpr(
        "*", "doc_id AS component", "true AS is_probe"
    )
    initial_edges = materialize(
        _confirmed_links(tile_assignments, texts, nearness), "links"
    )

    clustered = _with_components(candidates.drop("n_shingles"), initial_edges)
    unresolved = _filter_unresolved_buckets(members.join(clustered, "doc_id")).select(
        *clustered.columns, "reach"
    )
    unresolved = materialize(unresolved.distinct(), "unsettled")
    if unresolved.isEmpty():
        return initial_edges

    blocks = unresolved.join(texts, "doc_id").select(
        "block", "doc_id", sanitize_text("text").alias("text")
    )
    prefixes = materialize(
        _build_prefix_filter_buckets(blocks, nearness).join(unresolved, "doc_id"),
        "prefixes",
    )
    tile_assignments = _assign_comparison_tiles(
        materialize(_filter_unresolved_buckets(prefixes), "rivals"), nearness
    )
    return initial_edges.union(_confirmed_links(tile_assignments, texts, nearness))


def _get_shared_bucket_members(distinct_sets: DataFrame) -> DataFrame:
    """Return one row per document and bucket, for buckets with at least two members.

    ``reach`` is the total size of the document's buckets, and ``is_home`` flags the largest of them.
    """
    members = distinct_sets.selectExpr(
        "doc_id", "n_shingles", "explode(bands) AS bucket"
    )
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    members = members.join(shared_buckets, "bucket").selectExpr(
        *members.columns,
        "sum(count) OVER (PARTITION BY doc_id) AS reach",
        "row_number() OVER (PARTITION BY doc_id ORDER BY count DESC, bucket) = 1 AS is_home",
    )
    return materialize(members, "members")


def _assign_blocks(
    candidates: DataFrame, name: str, nearness: NearDuplicateConfig
) -> DataFrame:
    """Add a block id that hash-partitions each hub's candidates into blocks of bounded weight."""
    weighted = with_group_totals(candidates, ["hub"], weight="sum(n_shingles + 1000)")
    num_blocks_expr = f"weight DIV {1000 * nearness.block_documents} + 1"
    return weighted.selectExpr(
        *candidates.columns,
        f"xxhash64(hub, pmod(xxhash64(doc_id), {num_blocks_expr})) AS {name}",
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components and blocks, with each bucket's ``main`` component.

    Single-block buckets are skipped because their members have already been compared.
    """
    bucket_stats = members.groupBy("bucket").agg(
        *named_columns(
            main="max(struct(reach, doc_id, component)).component",
            is_unsettled="min(component) != max(component) AND min(block) != max(block)",
        )
    )
    return join_totals(members, bucket_stats.filter("is_unsettled"), ["bucket"])


def _build_prefix_filter_buckets(
    blocks: DataFrame, nearness: NearDuplicateConfig
) -> DataFrame:
    """Emit a ``bucket`` for each shingle that could be the rarest one a text shares with a near duplicate.

    In that case no rarer shingle is shared, which bounds the overlap and hence the other set's size (``max_partner``).
    """
    shingle_words = nearness.shingle_words
    threshold = nearness.exact_threshold

    def compute_shingle_sets(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        texts = block["text"].combine_chunks()
        shingles, bounds = zip(
            *(hash_shingles(texts[rows], shingle_words) for rows in iter_slices(texts))
        )
        return np.concatenate(shingles).view(np.int64), np.concatenate(
            [np.diff(slice_bounds) for slice_bounds in bounds]
        )

    def count_shingles(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(compute_shingle_sets(block)[0], return_counts=True)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(counts)),
                "shingle": shingles,
                "count": counts,
            }
        )

    def select_prefix_shingles(block: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        shingles, sizes = compute_shingle_sets(block)
        doc_freqs = (
            shared_shingles["total"]
            .take(pc.index_in(shingles, shared_shingles["shingle"]))
            .fill_null(1)
            .to_numpy()
        )
        doc_indices = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((shingles, doc_freqs, doc_indices))
        max_overlaps = sizes[doc_indices] - ranges(0, sizes)
        max_partner_sizes = (
            max_overlaps * threshold.denominator // max(threshold.numerator, 1)
            + max_overlaps
            - sizes[doc_indices]
        )
        columns = {
            "doc_id": block["doc_id"].take(doc_indices),
            "n_shingles": sizes[doc_indices],
            "bucket": shingles[order],
            "max_partner": max_partner_sizes,
        }
        return pa.table(columns).filter(
            (max_partner_sizes >= max_overlaps) & (doc_freqs[order] > 1)
        )

    counts = blocks.groupBy("block").applyInArrow(
        count_shingles, "block bigint, shingle bigint, count bigint"
    )
    counts = materialize(counts, "shingle-counts")
    totals = (
        counts.groupBy("shingle")
        .agg(*named_columns(total="sum(count)"))
        .filter("total > 1")
    )
    cogrouped = blocks.groupBy("block").cogroup(
        join_totals(counts, totals, ["shingle"]).groupBy("block")
    )
    return cogrouped.applyInArrow(
        select_prefix_shingles,
        "doc_id bigint, n_shingles bigint, bucket bigint, max_partner bigint",
    )


def _assign_comparison_tiles(
    members: DataFrame, nearness: NearDuplicateConfig
) -> DataFrame:
    """Assign documents to tiles so that each outlier is compared with all size-compatible members of its buckets."""
    outliers = members.filter("component != main").groupBy("doc_id", "component", "hub")
    buckets_expr = "collect_set(struct(bucket, n_shingles, max_partner))"
    outliers = outliers.agg(
        *named_columns(n_shingles="max(n_shingles)", buckets=buckets_expr)
    )
    outliers = materialize(_assign_blocks(outliers, "stray_block", nearness), "strays")
    outliers = outliers.selectExpr(
        "doc_id", "component", "stray_block", "inline(buckets)"
    )

    def join_compatible_blocks(
        rows: DataFrame, other_rows: DataFrame, block_col: str
    ) -> DataFrame:
        block_stats = other_rows.groupBy("bucket", block_col).agg(
            *named_columns(smallest="min(n_shingles)", room="max(max_partner)")
        )
        return join_totals(rows, block_stats, ["bucket"]).filter(
            "smallest <= max_partner AND n_shingles <= room"
        )

    tile_exprs = "xxhash64(stray_block, block) AS tile", "doc_id", "component"
    probes = join_compatible_blocks(outliers, members, "block")
    partners = join_compatible_blocks(members, outliers, "stray_block")
    tile_assignments = probes.selectExpr(*tile_exprs, "true AS is_probe").union(
        partners.selectExpr(*tile_exprs, "false")
    )
    return tile_assignments.groupBy("tile", "doc_id", "component").agg(
        *named_columns(is_probe="bool_or(is_probe)")
    )


def _with_components(rows: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges, "one", "other").selectExpr(
        "node AS doc_id", "component"
    )
    return rows.join(components, "doc_id", "left").selectExpr(
        *rows.columns, "coalesce(component, doc_id) AS component"
    )


def _confirmed_links(
    seats: DataFrame, texts: DataFrame, nearness: NearDuplicateConfig
) -> DataFrame:
    """Return verified edges between the components in each tile, given the tile assignments in ``seats``.

    Texts are shuffled instead of their shingle sets because they are smaller.
    """
    shingle_words = nearness.shingle_words
    threshold = nearness.exact_threshold

    def iter_shingled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                *metadata_columns, slice_texts = batch[rows].columns
                shingles, bounds = hash_shingles(slice_texts, shingle_words)
                yield from zip(
                    *(column.to_pylist() for column in metadata_columns),
                    np.split(shingles, bounds[1:-1]),
                )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = []
        for _, rows in groupby(iter_shingled_rows(batches), key=itemgetter(0)):
            _, components, is_probe, shingle_sets = zip(*rows)
            edges += _union_similar_components(
                np.array(components), np.flatnonzero(is_probe), shingle_sets, threshold
            )
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"one": src, "other": dst})

    tiles = seats.join(texts, "doc_id").select(
        "tile", "component", "is_probe", sanitize_text("text").alias("text")
    )
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_candidates, "one bigint, other bigint")
    )


def _union_similar_components(
    components: np.ndarray,
    probes: np.ndarray,
    shingle_sets: Sequence[np.ndarray],
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Run union-find on one tile: compare each probe with the sets outside its component and yield each merged pair."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, codes, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    # Only shingles that occur more than once in the tile can be shared, so their count is an upper bound on overlap.
    is_shared = counts[codes] > 1
    codes = codes[is_shared]
    shared_counts = segment_sums(is_shared, sizes_to_bounds(sizes), np.int64)
    bounds = sizes_to_bounds(shared_counts)

    def meets_threshold(overlap: np.ndarray, combined_sizes: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (combined_sizes - overlap) * threshold.numerator
        )

    is_pending = shared_counts > 0
    in_probe = np.zeros(len(counts), bool)
    for probe in probes:
        is_pending[probe] = False
        may_match = meets_threshold(
            np.minimum(shared_counts, shared_counts[probe]), sizes + sizes[probe]
        )
        candidates = np.flatnonzero(
            is_pending & may_match & (components != components[probe])
        )
        if not len(candidates):
            continue
        probe_codes = codes[bounds[probe] : bounds[probe + 1]]
        in_probe[probe_codes] = True
        is_common = in_probe[
            codes[ranges(bounds[candidates], shared_counts[candidates])]
        ]
        in_probe[probe_codes] = False
        overlaps = segment_sums(
            is_common, sizes_to_bounds(shared_counts[candidates]), np.int64
        )
        for matched_component in set(
            components[
                candidates[meets_threshold(overlaps, sizes[candidates] + sizes[probe])]
            ].tolist()
        ):
            yield components[probe], matched_component
            components[components == matched_component] = components[probe]
