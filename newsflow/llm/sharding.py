"""Even shards of documents whose equal texts stay together.

Longest-processing-time scheduling: the largest group goes first, each to the shard that
has least so far, which a heap names. Only a bounded number of items is scheduled,
whatever the size of the data: every group larger than a small part of a shard by itself
(there can only be so many), all others gathered into that many parcels by hash.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.llm.storage import stored

#: Items scheduled for each shard, at most twice: large groups, and parcels of small ones.
ITEMS = 1_000
#: Parts of all rows: no more rows than one part are numbered together.
NUMBERED_PARTS = 1_000


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", items: int = ITEMS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, size, text_crc32, shard`` and its ``slot`` there, gapless from 0.

    A row's size is the UTF-8 bytes of its text plus 8. Rows of equal text share a shard, so
    shards are as even in size as the largest group allows. Null texts are one group of size 8
    each and have the checksum of an empty text; repeated rows and null ids take slots of their own.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = stored(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(F.col(text_col).isNull(), text).alias("same")), "sizes")
    groups = rows.groupBy("same").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    parcels = shards * items
    large = F.col("size") * parcels >= total
    groups = groups.select("same", "size", "rows", large.alias("large"))
    own = groups.filter("large").select("same", F.col("same").alias("parcel"), F.lit(True).alias("alone"))
    gathered = (groups.withColumn("parcel", F.when(F.col("large"), F.col("same")).otherwise(F.pmod("same", F.lit(parcels))))
                .groupBy("large", "parcel").agg(F.sum("size").alias("size"), F.sum("rows").alias("rows")))
    placed = docs.sparkSession.createDataFrame(_schedule(gathered.collect(), shards),
                                               "alone boolean, parcel long, shard int, cells long")
    # At most `parcels` large groups exist, and as many parcels of small ones.
    rows = (rows.join(F.broadcast(own), "same", "left")
            .withColumn("alone", F.coalesce("alone", F.lit(False)))
            .withColumn("parcel", F.coalesce("parcel", F.pmod("same", F.lit(parcels))))
            .join(F.broadcast(placed), ["alone", "parcel"])
            .withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.col("cells")))
            .select("doc_id", "size", "text_crc32", "shard", "alone", "parcel", "cell"))
    cell = ["shard", "alone", "parcel", "cell"]
    before = Window.partitionBy("shard").orderBy("alone", "parcel", "cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*cell).agg(F.count(F.lit(1)).alias("rows"))
              .select(*cell, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy(*cell).orderBy("doc_id", "text_crc32", "size"))
    return (rows.withColumn("place", place).join(starts, cell)
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).cast("long").alias("slot")))


def document_shards(spark, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def _schedule(items: list, shards: int) -> list[tuple]:
    """(large, parcel, shard, cells to number its rows in) for each item, the largest first."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    part = 1 + sum(item["rows"] for item in items) // NUMBERED_PARTS
    for item in sorted(items, key=lambda r: (-r["size"], r["parcel"], r["large"])):
        load, shard = heapq.heappop(loads)
        heapq.heappush(loads, (load + item["size"], shard))
        placed.append((item["large"], item["parcel"], shard, 1 + item["rows"] // part))
    return placed
