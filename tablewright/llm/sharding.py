"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

Rows are hashed to slots, so slot assignments are stable and only the map changes. Rebalancing or changing the
shard count reassigns a few slots and leaves all other rows in place. Rows with the same group key (the text, by
default) share a slot unless the group is too large for one shard. Everything runs in Spark SQL, and only one
total per slot is collected to the driver.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tablewright.operators.ordering import with_row_number
from tablewright.roles import InputError
from tablewright.sources.files import list_folder, read_json, write_json

NUM_SLOTS = 4096


@dataclass(frozen=True)
class ShardMap:
    """Maps slot ``i`` to shard ``owners[i]``. Groups whose hash is in ``scattered`` are salted with ``doc_id``."""

    version: int
    shards: int
    group: str
    owners: list[int]
    scattered: list[int]

    @staticmethod
    def load(
        spark: SparkSession, folder: str, version: int | None = None
    ) -> ShardMap | None:
        """Load the given version, or the latest by default. Return None if the folder has no matching map."""
        matches = (
            re.fullmatch(r"map-(\d+)\.json", entry.name)
            for entry in list_folder(spark, folder)
        )
        versions = [
            int(match[1])
            for match in matches
            if match and version in (None, int(match[1]))
        ]
        return (
            ShardMap(**read_json(spark, f"{folder}/map-{max(versions)}.json"))
            if versions
            else None
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this version alongside the earlier ones."""
        write_json(spark, f"{folder}/map-{self.version}.json", asdict(self))

    def slot(self) -> Column:
        """Return the expression for each row's virtual slot."""
        group_slot, salted_slot = (
            pmod(xxhash64(*columns), lit(len(self.owners))).cast("int")
            for columns in ([self.group], [self.group, "doc_id"])
        )
        is_salted = xxhash64(self.group).isin(self.scattered)
        return (
            when(is_salted, salted_slot).otherwise(group_slot)
            if self.scattered
            else group_slot
        )


def text_size() -> Column:
    """Return the text's UTF-8 byte length plus one for its separator, so null or empty text has size 1."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def plan_shards(
    docs: DataFrame,
    folder: str,
    num_shards: int,
    *,
    slots: int = NUM_SLOTS,
    group: str = "text",
    size: Column | None = None,
    tolerance: float = 0.02,
) -> ShardMap:
    """Compute the load of every slot and save the next version of the shard map in ``folder``.

    The first version fixes ``slots`` (aim for a few hundred per shard) and the ``group`` column. Later versions only
    move slots out of shards that were removed or that exceed the mean load by more than ``tolerance``.
    A group that would overload a shard on its own is permanently salted; all other groups stay co-located. Ties are
    broken by the lowest slot and shard number. For an empty table, slots are assigned round-robin.
    """
    spark = docs.sparkSession
    size = text_size() if size is None else size
    current_map = ShardMap.load(spark, folder) or ShardMap(
        0, 0, group, [-1] * slots, []
    )
    if not 0 < num_shards <= len(current_map.owners):
        raise InputError(
            f"The number of shards must be between 1 and the {len(current_map.owners)} slots."
        )
    loads = _sum_bytes_by_slot(docs, current_map, size)
    if oversized_groups := _find_oversized_groups(
        docs, current_map, size, loads, (1 + tolerance) * sum(loads) / num_shards
    ):
        current_map = replace(
            current_map, scattered=sorted({*current_map.scattered, *oversized_groups})
        )
        loads = _sum_bytes_by_slot(docs, current_map, size)
    owners = _rebalance_slots(current_map.owners, loads, num_shards, tolerance)
    new_map = replace(
        current_map, version=current_map.version + 1, shards=num_shards, owners=owners
    )
    new_map.save(spark, folder)
    return new_map


def assign_shards(docs: DataFrame, shard_map: ShardMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` to every row without a shuffle. Null group keys form a single group."""
    with_slots = docs.withColumn("virtual_slot", shard_map.slot())
    return with_slots.withColumn(
        "shard", _array_literal(shard_map.owners, "int")[col("virtual_slot")]
    )


def number_within_shards(sharded_docs: DataFrame) -> DataFrame:
    """Add a contiguous zero-based ``position`` per shard, ordered by slot and id. Duplicates get distinct positions."""
    sort_columns = ["shard", "virtual_slot", "doc_id"]
    numbered = with_row_number(
        sharded_docs.select(*sort_columns, struct("*").alias("row")),
        sort_columns,
        "number",
    )
    offsets = dict(numbered.groupBy("shard").agg(F.min("number")).collect())
    shard_offset = _array_literal(
        [offsets.get(shard, 0) for shard in range(max(offsets, default=0) + 1)],
        "bigint",
    )[col("shard")]
    return numbered.select(
        col("row").withField("position", col("number") - shard_offset).alias("row")
    ).select("row.*")


def write_shards(docs: DataFrame, shard_map: ShardMap, path: str) -> None:
    """Write Parquet files partitioned as ``shard=<n>``. Large shards are split across several tasks."""
    assign_shards(docs, shard_map).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def _sum_bytes_by_slot(docs: DataFrame, shard_map: ShardMap, size: Column) -> list[int]:
    totals = dict(
        docs.select(shard_map.slot(), size)
        .toDF("slot", "size")
        .groupBy("slot")
        .sum("size")
        .collect()
    )
    return [totals.get(slot) or 0 for slot in range(len(shard_map.owners))]


def _find_oversized_groups(
    docs: DataFrame,
    shard_map: ShardMap,
    size: Column,
    loads: Sequence[int],
    capacity: float,
) -> set[int]:
    """Return the hashes of unsalted groups that exceed the shard ``capacity``. There are fewer of these than shards."""
    oversized_slots = [slot for slot, load in enumerate(loads) if load > capacity]
    if not oversized_slots:
        return set()
    candidates = (
        docs.where(shard_map.slot().isin(oversized_slots))
        .select(xxhash64(shard_map.group), size)
        .toDF("group", "size")
    )
    oversized_groups = (
        candidates.groupBy("group")
        .agg(F.sum("size").alias("size"))
        .where(col("size") > capacity)
    )
    return {row.group for row in oversized_groups.collect()} - set(shard_map.scattered)


def _rebalance_slots(
    owners: Sequence[int], loads: Sequence[int], num_shards: int, tolerance: float
) -> list[int]:
    """Release excess slots from overloaded shards, then assign free slots, largest first, to the least-loaded shard."""
    owners = list(owners)
    mean_load = sum(loads) / num_shards
    shard_loads = [0] * num_shards
    for owner, load in zip(owners, loads):
        if 0 <= owner < num_shards:
            shard_loads[owner] += load
    overloaded_shards = {
        shard
        for shard, total in enumerate(shard_loads)
        if total > mean_load * (1 + tolerance)
    }
    free_slots = []
    for slot in sorted(range(len(owners)), key=lambda slot: -loads[slot]):
        owner = owners[slot]
        if (
            owner in overloaded_shards
            and 0 < loads[slot] <= shard_loads[owner] - mean_load
        ):
            shard_loads[owner] -= loads[slot]
            free_slots.append(slot)
        elif not 0 <= owner < num_shards:
            free_slots.append(slot)
    load_heap = sorted((total, shard) for shard, total in enumerate(shard_loads))
    for slot in free_slots:
        total, shard = load_heap[0]
        owners[slot] = shard if loads[slot] else slot % num_shards
        heapq.heapreplace(load_heap, (total + loads[slot], shard))
    return owners


def _array_literal(values: list[int], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call."""
    return from_json(lit(str(values)), f"array<{element_type}>")
