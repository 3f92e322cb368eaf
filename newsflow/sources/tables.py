"""Reading the stored tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow import schemas

# What a micro-batch takes at most from files or from a Kafka topic.
BATCH_BYTES = 4 << 30
BATCH_MESSAGES = 1_000_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (no inference)."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Read a stored table as an unbounded stream of its files, with a fixed schema.

    A batch takes files up to ``batch_bytes``, at least one. The glob form lets the file
    source treat a single dataset file as a folder.
    """
    return (spark.readStream.schema(schemas.TABLES[name]).option("maxBytesPerTrigger", batch_bytes)
            .parquet(table_path(root, name)[:-1] + "[t]"))


def message_stream(spark: SparkSession, fmt: str = "kafka", options: dict | None = None,
                   path: str | None = None, batch_messages: int = BATCH_MESSAGES, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The topic as a stream with the stored topic table's columns.

    ``fmt="kafka"`` reads a Kafka topic (``options`` carry the servers and the
    subscription), for which Spark keeps an offset per partition and takes at most
    ``batch_messages`` into a batch, shared out over the partitions. Any other format reads
    files with the fixed schema from ``path``, up to ``batch_bytes`` a batch. A backlog of
    any size is therefore worked off in batches that fit the cluster.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        return topic_columns(reader.options(**{"maxOffsetsPerTrigger": batch_messages, **(options or {})}).load())
    return reader.schema(schemas.NEWS_MESSAGES).options(**{"maxBytesPerTrigger": batch_bytes, **(options or {})}).load(path)


def topic_columns(raw: DataFrame) -> DataFrame:
    """Kafka's columns as those of the stored topic table.

    ``msg_id`` has the partition in the high bits and the offset in the low bits, so it is
    unique and increases in arrival order within a partition.
    """
    return raw.select(
        ((F.col("partition").cast("long") * (1 << 40)) + F.col("offset")).alias("msg_id"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
        F.col("value").cast("string").alias("value"))
