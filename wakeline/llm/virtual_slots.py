"""Shard documents using a fixed set of virtual slots.

Each document's text is hashed to one of a few thousand slots, and a small, versioned map assigns each slot to a
shard. Rebalancing or changing the number of shards updates the map, so only the reassigned slots move.

Identical texts hash to the same slot and therefore the same shard. A skewed slot, such as one with many duplicates,
is marked as *spread*: its documents are salted with their ids and rehashed across all slots.
"""

import json
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.corpus import with_shuffled_rank
from wakeline.plans.scratch import materialize
from wakeline.sources.files import Folder
from wakeline.sources.tables import write_table

_UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    """A versioned assignment of slots to ``shards`` shards, with the salted slots listed in ``spread``."""

    version: int
    shards: int
    owners: tuple[int, ...]
    spread: tuple[int, ...] = ()

    @classmethod
    def blank(cls, slots: int = 4_096) -> "SlotMap":
        """Create version 0, with no shards. The slot count cannot change later, so allow dozens per shard."""
        return cls(0, 0, (_UNASSIGNED,) * slots)

    def slot(self) -> Column:
        """Return an expression for each document's slot. Null text is treated as an empty string."""
        num_slots = F.lit(len(self.owners))
        text = F.coalesce("text", F.lit(""))
        base_slot = F.pmod(F.xxhash64(text), num_slots)
        return (
            F.when(
                base_slot.isin(*self.spread),
                F.pmod(F.xxhash64("doc_id", text), num_slots),
            )
            .otherwise(base_slot)
            .cast("int")
        )

    def place(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``virtual_slot`` and ``shard``. All rows are kept, including duplicate and all-null rows."""
        shard_by_slot = F.split(F.lit(",".join(map(str, self.owners))), ",").cast(
            "array<int>"
        )
        return docs.withColumn("virtual_slot", self.slot()).withColumn(
            "shard", F.get(shard_by_slot, "virtual_slot")
        )


class SlotMapHistory:
    """An append-only store of slot maps, with one immutable JSON file per version."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def save(self, slot_map: SlotMap) -> None:
        """Publish a version atomically. Fails if it already exists, e.g. when two jobs rebalance concurrently."""
        with self._folder.publishing(self._name(slot_map.version)) as staging_name:
            self._folder.write_bytes(
                staging_name, json.dumps(asdict(slot_map)).encode()
            )

    def load(self, version: int | None = None) -> SlotMap:
        """Load the given version. Defaults to the latest, or to a blank map if none has been saved."""
        file_names = self._folder.glob(
            "version-*.json" if version is None else self._name(version)
        )
        if not file_names:
            if version is not None:
                raise FileNotFoundError(f"{self._folder.path} has no version {version}")
            return SlotMap.blank()
        payload = json.loads(self._folder.read_bytes(file_names[-1]))
        return SlotMap(
            payload["version"],
            payload["shards"],
            tuple(payload["owners"]),
            tuple(payload["spread"]),
        )

    @staticmethod
    def _name(version: int) -> str:
        return f"version-{version:09d}.json"


def record_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text (0 if null) plus one byte for the record delimiter."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def rebalance_slots(
    docs: DataFrame, slot_map: SlotMap, num_shards: int, tolerance: float = 0.002
) -> SlotMap:
    """Return the next map version, balancing bytes across ``num_shards`` shards while moving few slots.

    Slots are reassigned until shard sizes differ by at most ``tolerance`` times their mean, or no move helps. Each
    task shuffles, and the driver collects, at most one row per slot. Empty slots are distributed evenly, so the map
    also suits future documents.
    """
    if not 1 <= num_shards <= len(slot_map.owners):
        raise ValueError(
            "the number of shards must be between 1 and the number of slots"
        )
    slot_sizes = _compute_slot_sizes(docs, slot_map)
    if oversized_slots := _find_oversized_slots(slot_sizes, num_shards):
        slot_map = replace(
            slot_map, spread=tuple(sorted({*slot_map.spread, *oversized_slots}))
        )
        slot_sizes = _compute_slot_sizes(docs, slot_map)
    owners = _balance_shards(
        _assign_slots_greedily(np.array(slot_map.owners), slot_sizes, num_shards),
        slot_sizes,
        num_shards,
        tolerance,
    )
    return SlotMap(
        slot_map.version + 1, num_shards, tuple(owners.tolist()), slot_map.spread
    )


def find_reassigned_documents(
    docs: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return ``doc_id``, ``from_shard`` and ``to_shard`` for documents whose shard differs between two versions."""
    old_assignments = old_map.place(docs.select("doc_id", "text")).withColumnRenamed(
        "shard", "from_shard"
    )
    return (
        new_map.place(old_assignments)
        .filter("from_shard != shard")
        .selectExpr("doc_id", "from_shard", "shard AS to_shard")
    )


def write_shards(
    docs: DataFrame, slot_map: SlotMap, path: str, few_files: bool = False
) -> DataFrame:
    """Write the documents to a new Parquet table partitioned by shard, and return the stored table.

    By default each task writes one file per shard, which avoids a shuffle but produces small files with hundreds of
    shards. ``few_files`` adds a shuffle to write larger files; a large shard is still split across many tasks.
    """
    sharded_docs = slot_map.place(docs)
    return write_table(
        sharded_docs.hint("rebalance", "shard") if few_files else sharded_docs,
        path,
        ["shard"],
    )


def manifest(sharded_docs: DataFrame) -> DataFrame:
    """Build a manifest of the written shards that readers can use to validate their input.

    Returns:
        ``doc_id``, ``size``, ``text_crc32`` (0 for null text), ``virtual_slot``, ``shard`` and ``position``, a
        contiguous zero-based index within each shard, in a deterministic pseudorandom order.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    entries = sharded_docs.select(
        "doc_id", record_size().alias("size"), checksum, "virtual_slot", "shard"
    )
    return with_shuffled_rank(
        materialize(entries, "manifest"), "shard", ["doc_id", "text_crc32"], "position"
    )


def _compute_slot_sizes(docs: DataFrame, slot_map: SlotMap) -> np.ndarray:
    slot_sizes = np.zeros(len(slot_map.owners), np.int64)
    for slot, size in docs.groupBy(slot_map.slot()).agg(F.sum(record_size())).collect():
        slot_sizes[slot] = size
    return slot_sizes


def _find_oversized_slots(slot_sizes: np.ndarray, num_shards: int) -> list[int]:
    """Return the slots that, assigned largest first, would put even the smallest shard over 5% above the mean size."""
    shard_sizes = np.zeros(num_shards)
    max_shard_size = 1.05 * slot_sizes.sum() / num_shards
    oversized_slots = []
    for slot in np.argsort(-slot_sizes, kind="stable").tolist():
        if shard_sizes.min() + slot_sizes[slot] > max_shard_size:
            oversized_slots.append(slot)
        else:
            shard_sizes[shard_sizes.argmin()] += slot_sizes[slot]
    return oversized_slots


def _assign_slots_greedily(
    owners: np.ndarray, slot_sizes: np.ndarray, num_shards: int
) -> np.ndarray:
    """Assign slots without a valid shard, largest first, to the smallest shard. Empty slots are assigned by modulo."""
    is_assigned = (owners != _UNASSIGNED) & (owners < num_shards)
    shard_sizes = np.bincount(
        owners[is_assigned], slot_sizes[is_assigned], num_shards
    ).astype(np.float64)
    for slot in sorted(
        np.flatnonzero(~is_assigned), key=lambda slot_id: -slot_sizes[slot_id]
    ):
        owners[slot] = shard_sizes.argmin() if slot_sizes[slot] else slot % num_shards
        shard_sizes[owners[slot]] += slot_sizes[slot]
    return owners


def _balance_shards(
    owners: np.ndarray, slot_sizes: np.ndarray, num_shards: int, tolerance: float
) -> np.ndarray:
    """Move slots from large shards to the smallest. Each move narrows the gap between two shards, so this terminates."""
    shard_sizes = np.bincount(owners, slot_sizes, num_shards)
    mean_size = slot_sizes.sum() / num_shards
    is_eligible_source = np.ones(num_shards, bool)
    while is_eligible_source.any():
        source_shard = np.where(is_eligible_source, shard_sizes, -1).argmax()
        target_shard = shard_sizes.argmin()
        gap = shard_sizes[source_shard] - shard_sizes[target_shard]
        if gap <= tolerance * mean_size:
            break
        candidate_slots = np.flatnonzero(
            (owners == source_shard) & (slot_sizes > 0) & (slot_sizes < gap)
        )
        if not len(candidate_slots):
            is_eligible_source[source_shard] = False
            continue
        ideal_slot_size = min(
            shard_sizes[source_shard] - mean_size, mean_size - shard_sizes[target_shard]
        )
        slot = candidate_slots[
            np.abs(slot_sizes[candidate_slots] - ideal_slot_size).argmin()
        ]
        owners[slot] = target_shard
        shard_sizes[[source_shard, target_shard]] += -slot_sizes[slot], slot_sizes[slot]
    return owners
