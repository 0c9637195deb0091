"""Shards of documents in random order, by a two-pass external shuffle.

The first pass scatters rows into buckets that fit in memory, by a seeded hash
of each row.  The second pass puts each bucket into a random order with a
Fisher-Yates shuffle.  Buckets laid end to end give every row its place in one
random order of the whole table, and shards are equal stretches of it, so a
bucket is written straight to its shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.llm.staging import staged, table

#: Text that one task shuffles in memory.
BUCKET_BYTES = 32 << 20


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal all rows to ``shards`` shards whose row counts differ by one at most.

    Returns every row with all its columns, its ``shard`` and its ``slot``
    there (both from 0, without gaps); columns of these names are replaced.
    Rows with null ids, null or empty texts are dealt like any other, and each
    repeated row has its own slot.  The same rows, seed and bucket size give
    the same buckets in any order of input.  Rows equal in id and text share a
    bucket, so rows that repeat without bound belong removed before.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")])
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + 1
    code = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    rows, total = docs.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    buckets = total // bucket_bytes + 1
    coded = docs.select(code.alias("code"), row.alias("row")).withColumn("bucket", F.pmod("code", F.lit(buckets)))

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = coded.groupBy("bucket").agg(F.count("*").alias("rows"))
    starts = staged(sizes.select("bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")), "buckets")

    scattered = coded.repartition(buckets, "bucket").sortWithinPartitions("bucket", "code", f"row.{id_col}")
    mixed = scattered.groupBy("bucket").agg(F.collect_list("row").alias("rows")).join(starts, "bucket").select(
        "start", F.posexplode(F.shuffle("rows", seed)).alias("at", "row"))
    place = F.col("start") + F.col("at")
    shard = F.call_function("div", (place + 1) * shards - 1, F.lit(max(rows, 1)))
    slot = place - F.call_function("div", shard * F.lit(rows), F.lit(shards))
    return mixed.select("row.*", shard.cast("int").alias("shard"), slot.alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=N`` under the new folder ``path``; ``slot`` gives the order."""
    sharded.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of the text that was dealt."""
    text = F.coalesce("text", F.lit(""))
    return shuffled_shards(table(spark, root, "documents"), shards).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
