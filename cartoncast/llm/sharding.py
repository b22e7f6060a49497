"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al. 2016).

Slot counts differ by at most one between shards, and adding or removing a shard reassigns few unrelated rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    posexplode,
    split,
    struct,
    xxhash64,
)

from cartoncast.errors import SettingsError

# Limits the size of the broadcast lookup table, which stores two integers per slot.
MAX_TABLE_SIZE = 2_000_003


def assign_shards(
    df: DataFrame,
    shards: int | Sequence[int] = 64,
    key_columns: Sequence[str] = ("doc_id",),
    table_size: int = 65_537,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns using one hash and a broadcast join, without a shuffle.

    ``shards`` is a shard count or a sequence of shard ids. Rows with equal keys, including null keys, go to the
    same shard; add key columns to reduce skew. All rows are preserved and the text is not inspected. Existing
    ``slot`` or ``shard`` columns are replaced. Empty input produces empty output.
    """
    slot = pmod(xxhash64(*key_columns), lit(table_size)).cast("int")
    sharded_df = df.select(struct("*").alias("row"), slot.alias("slot"))
    sharded_df = sharded_df.join(
        broadcast(build_lookup_table(df.sparkSession, shards, table_size)),
        "slot",
        "left",
    )
    input_columns = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("slot", "shard")
    ]
    return sharded_df.select(*input_columns, "slot", "shard")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned by shard. Large shards are split across tasks."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def build_lookup_table(
    spark: SparkSession, shards: int | Sequence[int], table_size: int = 65_537
) -> DataFrame:
    """Build the deterministic mapping from ``slot`` to ``shard``. Allow at least 100 slots per shard."""
    shard_ids_csv = ",".join(map(str, fill_slots(shards, table_size)))
    slots = posexplode(split(lit(shard_ids_csv), ",").cast("array<int>")).alias(
        "slot", "shard"
    )
    return spark.range(1, numPartitions=1).select(slots)


def fill_slots(shards: int | Sequence[int], table_size: int) -> list[int]:
    """Fill the lookup table round-robin, assigning each shard its most preferred free slot."""
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    is_prime = table_size > 1 and all(
        table_size % factor for factor in range(2, math.isqrt(table_size) + 1)
    )
    if not is_prime or not 0 < len(shard_ids) <= table_size <= MAX_TABLE_SIZE:
        raise SettingsError(
            f"table_size must be a prime from the number of shards (1 or more) to {MAX_TABLE_SIZE}"
        )
    slot_to_shard: list[int | None] = [None] * table_size
    round_robin = cycle(
        [(shard, _iter_slot_preferences(shard, table_size)) for shard in shard_ids]
    )
    for shard, preferences in islice(round_robin, table_size):
        slot_to_shard[
            next(slot for slot in preferences if slot_to_shard[slot] is None)
        ] = shard
    return slot_to_shard


def _iter_slot_preferences(shard: int, table_size: int) -> Iterator[int]:
    """Iterate over slots in a shard's preference order. The table size is prime, so any stride visits every slot."""
    digest = hashlib.sha256(f"shard {shard}".encode()).digest()
    offset = int.from_bytes(digest[:8]) % table_size
    stride = int.from_bytes(digest[8:16]) % (table_size - 1) + 1
    return (position % table_size for position in count(offset, stride))
