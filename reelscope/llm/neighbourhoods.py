"""Groups hash buckets into neighbourhoods, the unit of work for candidate verification.

Similar items share many buckets, so each bucket is keyed by its smallest member id (the pivot), and
buckets with the same pivot form a neighbourhood. Each item is then shuffled once per neighbourhood
instead of once per bucket, and is still grouped with every item it shares a bucket with.
Neighbourhoods too large for one task are split into blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from reelscope.operators.lineage import materialize_to_storage
from reelscope.operators.skew import LookupTable


def join_lookup_table(df: DataFrame, lookup: LookupTable, how: str) -> DataFrame:
    """Add the lookup table's columns, using a broadcast join if it is small, else a salted join."""
    return lookup.join(df, lookup.key, how, "entry").select(*df.columns, "entry.*")


def pivots(df: DataFrame, key_col: str, id_col: str) -> LookupTable:
    """Map each key shared by multiple distinct ids to its smallest id, as ``pivot``."""
    id_bounds = df.groupBy(key_col).agg(
        F.min(id_col).alias("pivot"), F.max(id_col).alias("last")
    )
    return LookupTable(
        materialize_to_storage(id_bounds.filter("pivot < last").drop("last")), key_col
    )


def build_neighbourhoods(items: DataFrame, id_col: str) -> DataFrame:
    """Return one row per ``pivot`` and member, with its ``load`` and the number of ``blocks``.

    ``items`` must contain ``id_col``, ``buckets`` and ``load``, the fraction of a block that the
    item occupies. Items that share no bucket with another item are omitted.
    """
    entries = items.select(id_col, "load", explode("buckets").alias("bucket"))
    collisions = join_lookup_table(entries, pivots(entries, "bucket", id_col), "inner")
    members = materialize_to_storage(
        collisions.select("pivot", id_col, "load").distinct()
    )
    block_counts = members.groupBy("pivot").agg(ceil(F.sum("load")).alias("blocks"))
    multi_block = LookupTable(
        materialize_to_storage(block_counts.filter("blocks > 1")), "pivot"
    )
    return join_lookup_table(members, multi_block, "left").fillna({"blocks": 1})


def assign_block(id_col: str, block_count_col: str = "blocks", seed: int = 0) -> Column:
    """Hash each member to a block index within its neighbourhood."""
    return pmod(xxhash64(lit(seed), "pivot", id_col), col(block_count_col))


def explode_blocks(block_count_col: str = "blocks") -> Column:
    """Explode each row into one row per block index in its neighbourhood."""
    return explode(sequence(lit(0).cast("long"), col(block_count_col) - 1))
