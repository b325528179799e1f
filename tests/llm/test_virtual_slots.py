import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    documents,
    create_df,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from wakeline.llm.virtual_slots import (
    SlotMap,
    SlotMapHistory,
    manifest,
    find_reassigned_documents,
    rebalance_slots,
    write_shards,
)


def generate_texts(count, seed=1):
    rng = random.Random(seed)
    return [f"{seed}-{n} " + "x" * int(rng.lognormvariate(4, 1)) for n in range(count)]


def compute_shard_imbalance(docs_df, slot_map):
    shard_sizes = Counter()
    for row in slot_map.place(docs_df).collect():
        shard_sizes[row.shard] += len((row.text or "").encode()) + 1
    assert sorted(shard_sizes) == list(range(slot_map.shards))
    return (
        (max(shard_sizes.values()) - min(shard_sizes.values()))
        * slot_map.shards
        / shard_sizes.total()
    )


def test_resharding_keeps_data_movement_near_minimum(spark):
    docs_df = documents(spark, generate_texts(8_000))
    base_map = rebalance_slots(docs_df, SlotMap.blank(), 8)
    scaled_out_map = rebalance_slots(docs_df, base_map, 9)
    scaled_in_map = rebalance_slots(docs_df, base_map, 7)
    assert [
        slot_map.version for slot_map in (base_map, scaled_out_map, scaled_in_map)
    ] == [1, 2, 2]
    assert (
        max(
            compute_shard_imbalance(docs_df, slot_map)
            for slot_map in (base_map, scaled_out_map, scaled_in_map)
        )
        <= 0.002
    )
    assert rebalance_slots(docs_df, base_map, 8).owners == base_map.owners

    reassigned_df = find_reassigned_documents(docs_df, base_map, scaled_out_map).join(
        docs_df, "doc_id"
    )
    size_expr = "sum(length(text) + 1)"
    assert reassigned_df.selectExpr(size_expr).first()[0] == pytest.approx(
        docs_df.selectExpr(size_expr).first()[0] / 9, rel=0.02
    )
    assert {
        row.from_shard
        for row in find_reassigned_documents(docs_df, base_map, scaled_in_map).collect()
    } == {7}


def test_duplicates_are_colocated_unless_they_would_overload_a_shard(spark):
    docs_df = documents(
        spark,
        generate_texts(4_000)
        + ["a few copies"] * 30
        + ["a third of all rows " * 5] * 2_000,
    )
    slot_map = rebalance_slots(docs_df, SlotMap.blank(), 8)
    shard_count_by_text = dict(
        slot_map.place(docs_df)
        .select("text", "shard")
        .distinct()
        .groupBy("text")
        .count()
        .collect()
    )
    assert (
        len(slot_map.spread) == 1
        and compute_shard_imbalance(docs_df, slot_map) <= 0.002
    )
    assert (
        shard_count_by_text["a few copies"],
        shard_count_by_text["a third of all rows " * 5],
    ) == (1, 8)


def test_history_retains_versions_and_rejects_overwrite(spark, tmp_path):
    history = SlotMapHistory(spark, str(tmp_path / "maps"))
    assert history.load() == SlotMap.blank()
    first_map = SlotMap(9, 1, (0, 0))
    second_map = SlotMap(10, 2, (0, 1), spread=(1,))
    history.save(first_map)
    history.save(second_map)
    with pytest.raises(FileExistsError):
        history.save(SlotMap(10, 2, (1, 0)))
    with pytest.raises(FileNotFoundError):
        history.load(3)
    assert (history.load(9), history.load()) == (first_map, second_map)


@pytest.mark.parametrize("few_files", [False, True])
def test_write_shards_preserves_edge_case_rows(spark, tmp_path, few_files):
    rows = [(None, None), (1, ""), (2, "é😀"), (2, "é😀"), (3, "long " * 500_000)]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    sharded_df = write_shards(
        docs_df,
        rebalance_slots(docs_df, SlotMap.blank(64), 3),
        str(tmp_path / "shards"),
        few_files,
    )
    assert collect_sorted_tuples(sharded_df, "doc_id", "text") == rows and set(
        docs_df.columns
    ) < set(sharded_df.columns)
    assert collect_sorted_tuples(
        manifest(sharded_df), "doc_id", "size", "text_crc32"
    ) == [
        (doc_id, len(content := (text or "").encode()) + 1, zlib.crc32(content))
        for doc_id, text in rows
    ]


def test_empty_input_produces_balanced_map_and_empty_manifest(spark, tmp_path):
    empty_df = documents(spark, [])
    slot_map = rebalance_slots(empty_df, SlotMap.blank(), 8)
    assert set(Counter(slot_map.owners).values()) == {512}
    assert (
        manifest(write_shards(empty_df, slot_map, str(tmp_path / "shards"))).collect()
        == []
    )
