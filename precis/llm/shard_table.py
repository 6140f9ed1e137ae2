"""Place documents on shards through a lookup table that shards fill in turns.

Every shard has an order of its own over the slots of a table of prime size.
The shards take turns, and each claims the first slot of its order that is
still free, until the table is full.  So shards hold equally many slots, give
or take one, and when a shard comes or goes, few slots change hands.  A row's
key is hashed to a slot, and a broadcast of the table names the shard: no
shuffle, and no shard depends on how often a key or source occurs.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precis.llm.frames import free_name, read_rows

SHARDS = 64
#: Slots for each shard; the more, the more even the shards.
SLOTS_EACH = 100


def prime_from(n: int) -> int:
    """The smallest prime that is at least ``n``."""
    n = max(2, n)
    while any(n % d == 0 for d in range(2, int(n ** 0.5) + 1)):
        n += 1
    return n


def slot_owners(shards: list[str], size: int) -> list[int]:
    """For each of ``size`` slots (a prime) the index of the shard that claimed it."""
    starts = [crc32(f"start {s}".encode()) % size for s in shards]
    steps = [crc32(f"step {s}".encode()) % (size - 1) + 1 for s in shards]
    owners, left = [-1] * size, size
    at = starts
    while True:
        for k, step in enumerate(steps):
            while owners[at[k]] >= 0:
                at[k] = (at[k] + step) % size
            owners[at[k]] = k
            left -= 1
            if not left:
                return owners


def slot_table(spark: SparkSession, shards: list[str], size: int) -> DataFrame:
    """(slot, shard) as rows; it has ``size`` rows whatever the data."""
    owners = F.split(F.lit(" ".join(map(str, slot_owners(shards, size)))), " ")
    names = F.split(F.lit("\n".join(shards)), "\n")
    slots = spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
    return slots.select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))


def with_shards(rows: DataFrame, key: Column | str = "doc_id", shards: list[str] | int = SHARDS,
                slots_each: int = SLOTS_EACH) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard`` (longer names where ``rows`` has these).

    ``shards`` are distinct names or their number.  Equal keys share a shard,
    and so do all rows whose key is null.
    """
    names = [f"shard-{k:05d}" for k in range(shards)] if isinstance(shards, int) else list(shards)
    size = prime_from(max(slots_each * len(names), len(names) + 1))
    slot, shard = free_name(rows, "slot"), free_name(rows, "shard")
    table = slot_table(rows.sparkSession, names, size).toDF(slot, shard)
    key = F.col(key) if isinstance(key, str) else key
    return (rows.withColumn(slot, F.pmod(F.xxhash64(key), F.lit(size)).cast("int"))
            .join(F.broadcast(table), slot).select(*[F.col(f"`{c}`") for c in rows.columns], slot, shard))


def write_shards(placed: DataFrame, path: str, shard: str = "shard") -> None:
    """Write one folder of Parquet files for each shard; each task adds its own files, so none holds a whole shard."""
    placed.write.partitionBy(shard).parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document below ``root`` with its shard."""
    return with_shards(read_rows(spark, root, "documents"))
