"""A search index that follows the message stream: new articles enter, edited ones replace their old terms.

The stored index consists of parts. Every batch adds one with the postings of its own
articles and the versions they belong to, so a batch costs as much as what it brings, however large
the index is. Readers take for each URL only the part that holds its newest version. When the parts
since the last merge have grown to a share of the merged one, all are merged into a new one.

A part counts once its commit record exists. What a crash leaves behind is never read,
and a batch that was committed before is not added again.
"""

from __future__ import annotations

import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from newsflow.functions.text import term_counts, terms
from newsflow.operators import validate

FIELDS = ("title", "writer", "content")
ORDER = ("received_at", "topic_partition", "msg_offset", "msg_id")
_PART = "batch long, part string"
VERSIONS = f"url string, received_at timestamp_ntz, topic_partition int, msg_offset long, msg_id long, {_PART}"
POSTINGS = f"url string, field string, term string, tf long, msg_id long, {_PART}"
COMMITS = f"{_PART}, merged boolean, postings long"

#: Parts are merged when there are this many since the last merge and they hold this share of its postings.
MERGE_PARTS = 8
MERGE_SHARE = 0.25

#: A task sorts and writes about so many postings, however large a part is.
POSTINGS_PER_TASK = 1_000_000


def follow_messages(messages: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Starts the query that keeps the index in ``root`` in step with the stream ``messages``.

    With ``available_now`` it works off what is there, in batches as large as the source allows, and stops.
    """
    checked = validate.reject_reason_with_limits(validate.check_messages(messages)).where(F.col("reason").isNull())
    writer = (checked.select("url", *ORDER, *FIELDS).writeStream.option("checkpointLocation", f"{root}/_checkpoint")
              .foreachBatch(lambda batch, number: add_batch(batch, number, root)))
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def add_batch(valid: DataFrame, number: int, root: str) -> None:
    """Adds the articles of one batch of valid messages; does nothing for a batch that was added before."""
    spark = valid.sparkSession
    if _commits(spark, root).where(F.col("batch") >= number).count():
        return
    newest = valid.groupBy("url").agg(F.max(F.struct(*ORDER, *FIELDS)).alias("m")).select("url", "m.*")
    # Kept while the part is written, so that each message is parsed and counted once.
    counted = newest.select("url", *ORDER, F.array(*[
        F.struct(F.lit(f).alias("field"), term_counts(terms(F.col(f))).alias("counts")) for f in FIELDS]).alias("fields")).persist()
    size = counted.agg(F.sum(F.aggregate("fields", F.lit(0), lambda n, f: n + F.size(f["counts"])))).first()[0] or 0
    postings = counted.select("url", "msg_id", F.inline("fields")).select("url", "msg_id", "field", F.inline("counts"))
    _add_part(counted, postings, size, number, root, merged=False)
    counted.unpersist()
    _merge_when_due(spark, root)


def live_postings(spark: SparkSession, root: str) -> DataFrame:
    """``(url, field, term, tf, msg_id)`` of every article's newest version. A filter on ``term`` reaches the files."""
    return _newest(spark, root)[1].select("url", "field", "term", "tf", "msg_id")


def merge_parts(spark: SparkSession, root: str) -> None:
    """Writes the index as one part that takes the place of all others. Only the stream's own process may call this."""
    versions, postings = _newest(spark, root)
    last = _commits(spark, root).agg(F.max("batch")).first()[0]
    if last is not None:
        size = _live_parts(spark, root).agg(F.sum("postings")).first()[0]
        _add_part(versions, postings, size, last, root, merged=True)


def _merge_when_due(spark: SparkSession, root: str) -> None:
    size = _live_parts(spark, root).agg(
        F.count_if(~F.col("merged")), F.sum(F.when(~F.col("merged"), F.col("postings"))), F.sum(F.when(F.col("merged"), F.col("postings")))).first()
    if size[0] >= MERGE_PARTS and size[1] >= MERGE_SHARE * (size[2] or 0):
        merge_parts(spark, root)


def _add_part(versions: DataFrame, postings: DataFrame, size: int, number: int, root: str, merged: bool) -> None:
    """Writes a part of at most ``size`` postings, sorted by term so that a search skips most of it, and then its commit record."""
    spark, part = versions.sparkSession, uuid.uuid4().hex
    folder = f"batch={number}/part={part}"
    versions.select("url", *ORDER).write.parquet(f"{root}/versions/{folder}")
    # The URL in the range splits terms that most articles have.
    tasks = max(1, math.ceil(size / POSTINGS_PER_TASK))
    (postings.select("url", "field", "term", "tf", "msg_id").repartitionByRange(tasks, "term", "url").sortWithinPartitions("term", "url")
     .write.parquet(f"{root}/postings/{folder}"))
    rows = _load(spark, f"{root}/postings", POSTINGS).where((F.col("batch") == number) & (F.col("part") == part)).count()
    spark.createDataFrame([(number, part, merged, rows)], COMMITS).coalesce(1).write.mode("append").parquet(f"{root}/commits")


def _load(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _commits(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, f"{root}/commits", COMMITS)


def _live_parts(spark: SparkSession, root: str) -> DataFrame:
    """The last merged part and those added since."""
    commits = _commits(spark, root)
    last = commits.where("merged").agg(F.max("batch")).first()[0]
    return commits if last is None else commits.where((F.col("batch") > last) | (F.col("merged") & (F.col("batch") == last)))


def _newest(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The newest version of each URL, and the postings of the part that holds it."""
    parts = F.broadcast(_live_parts(spark, root).select("batch", "part"))  # a row for each batch since the last merge
    versions = _load(spark, f"{root}/versions", VERSIONS).join(parts, ["batch", "part"], "left_semi")
    newest = versions.groupBy("url").agg(F.max(F.struct(*ORDER, "batch", "part")).alias("v")).select("url", "v.*")
    postings = _load(spark, f"{root}/postings", POSTINGS).join(parts, ["batch", "part"], "left_semi")
    return newest, postings.join(newest.select("url", "batch", "part"), ["url", "batch", "part"], "left_semi")
