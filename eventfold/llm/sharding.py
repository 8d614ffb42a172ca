"""Shuffling documents into shards that training jobs read in order.

Two passes, as for data that no single machine can hold. The first scatters
records by seeded hashes into buckets small enough for one task's memory. The
second loads one bucket at a time, gives it a Fisher-Yates shuffle and passes
it on. A shard is a run of whole buckets, so its order is a random order.

The shard of a record depends on its id and the number of shards alone: every
shard draws a hash for the id and the highest draw wins. With one more shard,
records therefore move only into the new one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Records of one bucket, in bytes, on average.
BUCKET_BYTES = 16 << 20
#: Most buckets whose offsets, 16 bytes each, every task may hold.
BROADCAST_BUCKETS = 1_000_000
SEED = 20_260_302


def shard_of(record_id: str, shards: int, seed: int = SEED) -> Column:
    """The shard, from 0, of a record id; a null id counts as one id of its own."""
    draws = [F.struct(F.xxhash64(F.lit(seed), F.col(record_id), F.lit(s)).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)]
    return F.array_max(F.array(*draws))["shard"]


def shuffle_into_shards(
    docs: DataFrame, shards: int, id_col: str = "doc_id", bucket_bytes: int = BUCKET_BYTES, seed: int = SEED
) -> DataFrame:
    """All rows of ``docs``, with all their columns, dealt into ``shards`` shards in random order.

    Returns a struct ``row`` with the columns of ``docs``, the ``shard``, and the
    ``slot`` within it, without gaps from 0. Nulls, empty texts and repeated
    rows are records like any others; an empty table gives no rows.
    """
    plain = [f.name for f in docs.schema.fields if not any(t in f.dataType.simpleString() for t in ("map<", "variant"))]
    texts = [f.name for f in docs.schema.fields if f.dataType.simpleString() in ("string", "binary")]
    def quoted(names: list[str]) -> list[Column]:
        return [F.col(f"`{n}`") for n in names]

    sizes = [F.coalesce(F.octet_length(c), F.lit(0)).cast("long") for c in quoted(texts)]
    total = docs.agg(F.sum(sum(sizes, F.lit(16 * len(docs.columns)).cast("long")))).first()[0] or 0
    per_shard = max(1, math.ceil(total / (bucket_bytes * shards)))

    placed = docs.select(
        F.struct(*quoted(docs.columns)).alias("row"),
        shard_of(f"`{id_col}`", shards, seed).alias("shard"),
        F.xxhash64(F.lit(seed + 1), *quoted(plain)).alias("place"),
    ).withColumn("bucket", (F.col("shard") * per_shard + F.pmod("place", F.lit(per_shard))).cast("int"))

    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "bucket")
        .agg(F.count("*").alias("records"))
        .select("shard", "bucket", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("offset"))
    )
    buckets = (
        placed.repartitionById(shards * per_shard, F.col("bucket"))
        .sortWithinPartitions("bucket", "place")
        .groupBy("bucket")
        .agg(F.shuffle(F.collect_list("row"), F.lit(seed)).alias("rows"))
    )
    # One row a bucket: sent to all tasks while that is little, so that records are not moved again to meet it.
    if shards * per_shard <= BROADCAST_BUCKETS:
        offsets = F.broadcast(offsets)
    return (
        buckets.join(offsets, "bucket")
        .select("shard", "offset", F.posexplode("rows").alias("pos", "row"))
        .select("row", "shard", (F.col("offset") + F.col("pos")).alias("slot"))
    )


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id") -> None:
    """Write shuffled documents to ``<path>/shard=<n>/``, each file in slot order."""
    shuffle_into_shards(docs, shards, id_col).select("row.*", "shard", "slot").write.partitionBy("shard").parquet(path)


def shard_report(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Where each document goes: size, checksum, shard, slot, and its shard if there were one more.

    Whole documents are shuffled; size and checksum are those of the texts as they stand in their shards.
    """
    text = F.col("row.text")
    return shuffle_into_shards(docs, shards).select(
        "row.doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of("row.doc_id", shards + 1).alias("grown_shard"),
    )
