"""Sharding with a fixed number of virtual slots and a versioned slot-to-shard map.

Each record is hashed into one of thousands of slots. Balancing needs only the byte count per slot, and
rebalancing updates the map, so that only the records in reassigned slots move.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.llm.columns import unique_column_name, with_struct_fields
from parcelbook.operators.ordered import OrderedGroups
from parcelbook.storage.files import VersionedDocument
from parcelbook.storage.scratch import materialize


def text_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of the text (0 for null), plus one byte for its separator."""
    return F.zeroifnull(F.octet_length(text)).cast("bigint") + 1


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot map: the shard that owns each slot, and the hashes of the groups split across slots."""

    version: int
    shards: int
    owners: list[int]
    split_groups: list[int]


@dataclass(frozen=True)
class Sharder:
    """Shards records by ``key``, ``group`` and ``size``, using the slot maps stored at ``location``.

    Records in the same group (by default, identical texts) share a slot and therefore a shard. A skewed
    group larger than half a shard is distributed across all slots by key. Nulls hash like any other value,
    a null size counts as 0, and rows with the same key and group are always co-located.
    """

    spark: SparkSession
    location: str
    key: str = "doc_id"
    group: str = "text"
    size: Column = field(default_factory=lambda: text_size("text"))
    slots: int = 4096

    def slot_map(self, version: int | None = None) -> SlotMap | None:
        """Load a slot map version (the latest by default), or return None before the first ``rebalance``."""
        entry = self._journal().read(version)
        return SlotMap(**entry) if entry else None

    def rebalance(self, records: DataFrame, num_shards: int) -> SlotMap:
        """Write a new slot map version that balances ``records`` by bytes across ``num_shards`` shards.

        No shard exceeds the mean size by more than the largest slot. Slots stay on their current shard if they fit.
        """
        old_map = self.slot_map() or SlotMap(0, 0, [-1] * self.slots, [])
        if not 0 < num_shards <= len(old_map.owners):
            raise ValueError(
                f"the number of shards must be from 1 to {len(old_map.owners)}"
            )
        group_hash, key_hash = self._hashes()
        sizes_df = materialize(
            records.select(
                group_hash.alias("group"),
                key_hash.alias("key"),
                self.size.alias("size"),
            ).fillna(0)
        )

        # Safe to collect: fewer than 2 * num_shards groups can each exceed half a shard.
        skew_threshold = (sizes_df.agg(F.sum("size")).first()[0] or 0) / num_shards / 2
        skewed_groups = (
            sizes_df.groupBy("group")
            .agg(F.sum("size").alias("size"))
            .where(F.col("size") > skew_threshold)
        )
        split_groups = sorted(row.group for row in skewed_groups.collect())

        slot = _virtual_slot(
            F.col("group"), F.col("key"), split_groups, len(old_map.owners)
        )
        slot_bytes = np.zeros(len(old_map.owners), np.int64)
        for slot_id, size in sizes_df.groupBy(slot).sum("size").collect():
            slot_bytes[slot_id] = size
        new_map = SlotMap(
            old_map.version + 1,
            num_shards,
            rebalance_slots(old_map.owners, slot_bytes, num_shards),
            split_groups,
        )
        self._journal().write(asdict(new_map), after=old_map.version)
        return new_map

    def assign(self, records: DataFrame, version: int | None = None) -> DataFrame:
        """Add each record's ``virtual_slot`` and ``shard`` without a shuffle. New records do not require a new map."""
        slot, shard = self._placement(version)
        return with_struct_fields(
            records, F.struct(slot.alias("virtual_slot"), shard.alias("shard"))
        )

    def moves(self, records: DataFrame, since: int) -> DataFrame:
        """Return the records whose shard changed after version ``since``, with ``old_shard`` and ``shard``."""
        shards = F.struct(
            self._placement(since)[1].alias("old_shard"),
            self._placement(None)[1].alias("shard"),
        )
        return with_struct_fields(records, shards).where("old_shard <> shard")

    def write(self, records: DataFrame, path: str) -> None:
        """Write Parquet partitioned by shard. Spark splits large shards into files of its advisory partition size."""
        self.assign(records).hint("rebalance", "shard").write.partitionBy(
            "shard"
        ).parquet(path)

    def _journal(self) -> VersionedDocument:
        return VersionedDocument(self.spark, self.location)

    def _hashes(self) -> tuple[Column, Column]:
        return F.xxhash64(self.group), F.xxhash64(self.key)

    def _placement(self, version: int | None) -> tuple[Column, Column]:
        slot_map = self.slot_map(version)
        if slot_map is None:
            raise LookupError(f"{self.location} holds no slot map yet; rebalance first")
        slot = _virtual_slot(
            *self._hashes(), slot_map.split_groups, len(slot_map.owners)
        )
        return slot, F.get(
            F.from_json(F.lit(json.dumps(slot_map.owners)), "array<int>"), slot
        )


def with_shard_positions(
    sharded_df: DataFrame, order_by: list[str], output_column: str = "position"
) -> DataFrame:
    """Add a consecutive 0-based row number within each ``shard``, sorted by ``order_by``. Ties are broken arbitrarily.

    Large shards are split into ranges and offset by cumulative row counts, so no task holds one in full.
    """
    # Break ties by partition id so that even a long run of equal sort keys can be split.
    sort_key = F.struct(
        F.struct(*order_by).alias("given"), F.spark_partition_id().alias("partition")
    )
    packed = sharded_df.select(
        "shard", sort_key.alias("sort_key"), F.struct("*").alias("record")
    )
    numbered = OrderedGroups.of(
        materialize(packed), ["shard"], ["sort_key"]
    ).with_sum_before("before", F.lit(1))
    temp_column = unique_column_name(sharded_df, "position")
    unpacked = numbered.rows().select("record.*", F.col("before").alias(temp_column))
    return unpacked.drop(output_column).withColumnRenamed(temp_column, output_column)


def rebalance_slots(
    owners: list[int], slot_bytes: np.ndarray, num_shards: int
) -> list[int]:
    """Keep slots on their shard while they fit within the mean load, and assign the rest to the least loaded shards.

    Both passes process the largest slots first. Empty slots are balanced too, to spread future records evenly.
    """
    new_owners = np.full(len(owners), -1)
    mean_load = slot_bytes.sum() / num_shards
    loads = np.zeros(num_shards, np.int64)
    counts = np.zeros(num_shards, np.int64)

    def assign_slot(slot: int, shard: int) -> None:
        new_owners[slot] = shard
        loads[shard] += slot_bytes[slot]
        counts[shard] += 1

    sorted_slots = np.argsort(-slot_bytes, kind="stable")
    for slot in sorted_slots:
        if 0 <= (shard := owners[slot]) < num_shards:
            if (
                loads[shard] + slot_bytes[slot] <= mean_load
                if slot_bytes[slot]
                else counts[shard] < len(owners) / num_shards
            ):
                assign_slot(slot, shard)
    for slot in sorted_slots[new_owners[sorted_slots] < 0]:
        assign_slot(slot, (loads if slot_bytes[slot] else counts).argmin())
    return new_owners.tolist()


def _virtual_slot(
    group_hash: Column, key_hash: Column, split_groups: list[int], num_slots: int
) -> Column:
    return F.pmod(
        F.when(group_hash.isin(split_groups), key_hash).otherwise(group_hash),
        F.lit(num_slots),
    ).cast("int")
