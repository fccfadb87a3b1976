"""Sharded document tables, with resharding that minimises data movement.

A minimum-cost flow from the old shard sizes to the new capacities gives the bytes to transfer
between each pair of shards. Each old shard fills its transfers with whole blocks (hash buckets of
its texts), so identical texts stay colocated. Only shards that send data are rewritten; shards that
only receive data keep their files. No text is shuffled, and no file is modified or deleted.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from reelscope.llm.frames import map_groups
from reelscope.llm.min_cost_flow import solve_min_cost_flow
from reelscope.operators.lineage import materialize_to_storage
from reelscope.operators.ordered import number_within
from reelscope.operators.skew import LookupTable
from reelscope.operators.small import create_small_frame

BLOCKS_PER_SHARD = 4096
# A block is split by row if it overflows a transfer by more than both this fraction of the largest
# capacity and the size of the largest row.
TOLERANCE = 0.02

_LAYOUT_SCHEMA = (
    "schema string, count int, folders array<struct<path: string, shards: array<int>>>,"
    " moved_bytes long"
)


def _write(df: DataFrame, folder: str) -> None:
    df.write.partitionBy("shard").parquet(f"{folder}/rows", compression="zstd")


def _assign_blocks_to_transfers(flow: np.ndarray, blocks: pa.Table) -> list[np.ndarray]:
    """Assign one old shard's blocks, largest first, to the transfer with the most free capacity.

    Returns each block, its target shard, and the bytes by which it overflows the transfer.
    """
    blocks = blocks.sort_by([("bytes", "descending"), ("block", "ascending")])
    transfer_bytes = flow[blocks["shard"][0].as_py()]
    transfer_heap = sorted(
        (-int(transfer_bytes[target]), int(target))
        for target in np.flatnonzero(transfer_bytes)
    )
    assignments = []
    for size in blocks["bytes"].to_pylist():
        assignments.append((transfer_heap[0][0] + size, transfer_heap[0][1]))
        heapq.heapreplace(transfer_heap, assignments[-1])
    excess, targets = np.array(assignments).T
    return [
        *(blocks[name].to_numpy() for name in ("shard", "block", "bytes")),
        targets,
        excess,
    ]


def even_capacities(total_bytes: int, n_shards: int) -> list[int]:
    """Split ``total_bytes`` into ``n_shards`` capacities that differ by at most one byte."""
    return [(total_bytes + shard) // n_shards for shard in range(n_shards)]


@dataclass(frozen=True)
class ShardedTable:
    """The storage layout of a sharded table: its folders and the active shards in each.

    Each folder has one ``rows/shard=<n>`` partition per shard. In addition to the document columns,
    rows have ``size``, ``text_hash`` and ``row_id``, so planning never has to read the text.
    ``moved_bytes`` counts the bytes moved between shards by the operation that created this layout.
    """

    spark: SparkSession
    schema: StructType
    count: int
    folders: tuple[tuple[str, frozenset[int]], ...]
    moved_bytes: int = 0

    @classmethod
    def write(cls, docs: DataFrame, folder: str, count: int) -> ShardedTable:
        """Write ``docs`` to a new folder as ``count`` shards, hash-partitioned by ``text``.

        A row's size is its text's UTF-8 byte length plus one, so null or empty text has size 1.
        Rows are not deduplicated. Input columns are kept unless they share an added column's name.
        """
        if count < 1:
            raise ValueError(f"a table needs at least one shard, not {count}")
        sharded_df = docs.drop("size", "text_hash", "row_id", "shard").select(
            "*",
            (zeroifnull(octet_length("text")).cast("long") + 1).alias("size"),
            xxhash64("text").alias("text_hash"),
            monotonically_increasing_id().alias("row_id"),
            pmod(xxhash64("text"), lit(count)).cast("int").alias("shard"),
        )
        _write(sharded_df, folder)
        folders = ((folder, frozenset(range(count))),)
        return cls(docs.sparkSession, sharded_df.schema, count, folders)._committed()

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> ShardedTable:
        """Load the layout committed to ``folder`` by ``write`` or ``reshard``."""
        schema, n_shards, folders, moved_bytes = spark.read.parquet(
            f"{folder}/layout"
        ).first()
        folder_shards = tuple((path, frozenset(shards)) for path, shards in folders)
        return cls(
            spark,
            StructType.fromJson(json.loads(schema)),
            n_shards,
            folder_shards,
            moved_bytes,
        )

    def read(self) -> DataFrame:
        """Read all rows, including the ``shard`` column."""
        reader = self.spark.read.schema(self.schema)
        scans = (
            reader.parquet(f"{folder}/rows").filter(col("shard").isin(*shards))
            for folder, shards in self.folders
        )
        return reduce(DataFrame.union, scans)

    def sizes(self) -> np.ndarray:
        """Return the size of each shard in bytes."""
        bytes_by_shard = dict(self.read().groupBy("shard").sum("size").collect())
        return np.array(
            [bytes_by_shard.get(shard, 0) for shard in range(self.count)], np.int64
        )

    def reshard(
        self,
        folder: str,
        capacities: int | Sequence[int],
        costs: np.ndarray | None = None,
    ) -> ShardedTable:
        """Reshard to the given byte capacities, or to that many equal shards if given an integer.

        New files are written to a new ``folder``, and this layout stays readable.
        ``costs[old, new]`` is the integer cost per byte, by default 0 within a shard and 1 otherwise.
        Since whole blocks are moved, a shard can deviate from its capacity by about one block or
        row per transfer. A group of identical texts is split only if it fits no transfer.
        """
        sizes = self.sizes()
        if isinstance(capacities, int):
            capacities = even_capacities(int(sizes.sum()), capacities)
        n_shards = len(capacities)
        cost_matrix = (
            1 - np.eye(self.count, n_shards, dtype=int)
            if costs is None
            else np.asarray(costs)
        )
        flow = solve_min_cost_flow(sizes, np.asarray(capacities), cost_matrix)
        block_id, moves = self._plan(flow, TOLERANCE * max(capacities))
        sent_bytes_by_shard = dict(moves.groupBy("shard").sum("bytes").collect())

        source_df = self.read().filter(col("shard").isin(*sent_bytes_by_shard))
        keyed_df = source_df.select(struct("*").alias("row"), block_id.alias("block"))
        target_lookup = LookupTable(
            moves.select("block", col("target").cast("int")), "block"
        )
        updated_row = col("row").withField(
            "shard", coalesce("move.target", "row.shard")
        )
        _write(
            target_lookup.join(keyed_df, "block", "left", "move").select(
                inline(array(updated_row))
            ),
            folder,
        )
        retained_folders = [
            (path, shards.difference(sent_bytes_by_shard))
            for path, shards in self.folders
        ]
        folders = (*retained_folders, (folder, frozenset(range(n_shards))))
        moved_bytes = sum(sent_bytes_by_shard.values())
        return ShardedTable(
            self.spark, self.schema, n_shards, folders, moved_bytes
        )._committed()

    def _committed(self) -> ShardedTable:
        """Commit the layout to the newest folder, making its rows visible to ``open``."""
        folders = [(path, sorted(shards)) for path, shards in self.folders]
        layout = [(self.schema.json(), self.count, folders, self.moved_bytes)]
        create_small_frame(self.spark, layout, _LAYOUT_SCHEMA).write.parquet(
            f"{folders[-1][0]}/layout"
        )
        return self

    def _block(self, split_blocks: Sequence[int]) -> Column:
        """Return the block id column. Split blocks use negative ids, hashed by row instead of text."""
        seed = lit(len(self.folders))
        first_block_id = col("shard").cast("long") * BLOCKS_PER_SHARD
        text_block_id, row_block_id = (
            first_block_id + pmod(xxhash64(seed, key), lit(BLOCKS_PER_SHARD))
            for key in ("text_hash", "row_id")
        )
        return when(text_block_id.isin(*split_blocks), -1 - row_block_id).otherwise(
            text_block_id
        )

    def _plan(self, flow: np.ndarray, tolerance: float) -> tuple[Column, DataFrame]:
        """Return the block id expression and the blocks that move to another shard.

        Only blocks larger than the tolerance can be split, which bounds the number of split blocks.
        """
        df, split_blocks = self.read(), []
        tolerance = max(tolerance, df.agg(F.max("size")).first()[0] or 0)
        schema = "shard int, block long, bytes long, target long, excess long"
        while True:
            block_id = self._block(split_blocks)
            blocks = df.groupBy("shard", block_id.alias("block")).agg(
                F.sum("size").alias("bytes")
            )
            plan = materialize_to_storage(
                map_groups(
                    blocks,
                    ["shard"],
                    partial(_assign_blocks_to_transfers, flow),
                    schema,
                )
            )
            oversized_blocks = plan.filter(
                (col("excess") > tolerance) & (col("block") >= 0)
            ).collect()
            if not oversized_blocks:
                return block_id, plan.filter("target != shard")
            split_blocks += [row.block for row in oversized_blocks]


def with_shard_positions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``slot``, the zero-based row index within ``shard``, without sending a shard to one task."""
    numbered = number_within(df.drop("slot"), ["shard"], [*order_by, "row_id"], "slot")
    return numbered.withColumn("slot", col("slot") - 1)
