"""The article table: first-write-wins acceptance, lookups, pages and appends.

The table's natural key is the exact URL string. A URL is accepted once for
all time: the first valid message of a URL that is not yet stored wins, and
nothing is ever updated in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow import config
from newsflow.functions import dates
from newsflow.operators import validate
from newsflow.session import shared_dir

# Arrival order of topic messages.
ARRIVAL_ORDER = ("received_at", "topic_partition", "msg_offset")


def first_per_key(df: DataFrame, key: str, order: tuple[str, ...], payload: list[str]) -> DataFrame:
    """The first row per key by ``order``, carrying ``payload`` columns.

    A ``min`` over a struct led by the ordering columns is a partial aggregate:
    each task keeps one candidate per key before the shuffle, so a key holding a
    large share of the rows costs no more than any other.
    """
    fields = [*order, *[c for c in payload if c not in order and c != key]]
    agg = df.groupBy(key).agg(F.min(F.struct(*fields)).alias("_first"))
    return agg.select(key, *[F.col(f"_first.{c}").alias(c) for c in fields])


def acceptable_messages(messages: DataFrame) -> DataFrame:
    """Checked messages that are valid and within the table's length limits."""
    checked = validate.check_messages(messages)
    return checked.where(F.col("reject_reason").isNull() & ~F.col("too_long"))


def new_articles(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates whose URL was never stored (left anti join on the exact URL)."""
    return candidates.join(stored.select("url").where(F.col("url").isNotNull()), "url", "left_anti")


def accepted_articles(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Per URL absent from the store, its first acceptable message.

    Invalid messages are removed first, so they never shadow a later valid
    copy. Columns: url, msg_id, arrival columns, the parsed fields, the sent
    category and keywords.
    """
    ok = acceptable_messages(messages)
    payload = ["msg_id", "title", "writer", "write_date", "content", "category", "keywords"]
    first = first_per_key(ok, "url", ARRIVAL_ORDER, payload)
    return new_articles(first, stored)


def message_outcomes(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Every message with its outcome: a reject reason, already_stored, duplicate or accepted."""
    checked = validate.reject_reason_with_limits(validate.check_messages(messages))
    ok = checked.where(F.col("reason").isNull())
    stored_urls = stored.select("url").where(F.col("url").isNotNull()).distinct().withColumn(
        "_stored", F.lit(True))
    first = first_per_key(ok, "url", ARRIVAL_ORDER, ["msg_id"]).select(
        "url", F.col("msg_id").alias("_first_msg"))
    labelled = (ok.join(stored_urls, "url", "left").join(first, "url", "left")
                .withColumn("outcome",
                            F.when(F.col("_stored"), "already_stored")
                            .when(F.col("msg_id") == F.col("_first_msg"), "accepted")
                            .otherwise("duplicate")))
    rejected = checked.where(F.col("reason").isNotNull()).withColumn("outcome", F.col("reason"))
    cols = ["msg_id", "received_at", "url", "outcome"]
    return labelled.select(*cols).unionByName(rejected.select(*cols))


def lookup_urls(urls: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored id of every distinct URL, null when none."""
    return urls.select("url").distinct().join(stored.select("url", "id"), "url", "left")


def find_by_url(articles: DataFrame, url: str) -> DataFrame:
    """Exact lookup by URL; zero or one row."""
    return articles.where(F.col("url") == F.lit(url)).limit(1)


def list_articles(articles: DataFrame, skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of articles in id order."""
    return articles.orderBy("id").offset(skip).limit(limit)


def changed_since(articles: DataFrame, now: dt.datetime | str,
                  lookback_minutes: int = config.SYNC_LOOKBACK_MINUTES) -> DataFrame:
    """Rows updated strictly after ``now`` minus the look-back; no upper bound."""
    bound = F.lit(str(now)).cast("timestamp_ntz") - F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(lookback_minutes), F.lit(0))
    return articles.where(F.col("updated_at") > bound)


def assign_ids(accepted: DataFrame, base_id: int, order: tuple[str, ...]) -> DataFrame:
    """Give accepted rows unique ids above ``base_id`` that increase with ``order``.

    The rows are range-partitioned on the order; each partition numbers its rows
    locally and adds the row count of all earlier partitions, so no single task
    sees every row (no global window). The numbered rows are checkpointed before
    the partition counts are taken: adaptive execution may coalesce a shuffle
    differently each time a plan runs, so both must read one materialisation.
    An id is the base plus the row's rank in ``order``, whatever the partition
    boundaries, so a replay assigns the same ids.
    """
    ranged = accepted.repartitionByRange(*order).sortWithinPartitions(*order)
    with_pos = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id())
    shared_dir(accepted.sparkSession)
    with_pos = with_pos.checkpoint(eager=True)
    # Local position: the monotonically increasing id restarts at part << 33.
    with_pos = with_pos.withColumn("_local", F.col("_pos") - (F.col("_part").cast("long") * (1 << 33)))
    counts = with_pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    joined = with_pos.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return joined.withColumn("id", F.lit(base_id) + F.col("_offset") + F.col("_local") + 1).drop(
        "_part", "_pos", "_local", "_offset")


def append_articles(spark: SparkSession, accepted: DataFrame, store_root: str, batch_id: str,
                    base_id: int, now: dt.datetime | str) -> DataFrame:
    """Write accepted articles as one batch directory of the article table.

    A batch directory ``<store>/batch=<batch_id>`` is written once (the write
    commits atomically); a replay of the same batch finds it and returns it, so
    it assigns no second id and nothing is overwritten. Returns the batch rows.
    """
    path = f"{store_root.rstrip('/')}/batch={batch_id}"
    try:
        existing = spark.read.parquet(path)
        if existing.limit(1).count() > 0:
            return existing
    except AnalysisException:
        pass
    rows = assign_ids(accepted, base_id, ARRIVAL_ORDER).withColumn(
        "updated_at", F.lit(str(now)).cast("timestamp_ntz"))
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def landing_records(articles: DataFrame) -> DataFrame:
    """Six-field landing record of each article plus its file and day."""
    day = dates.day_key(F.col("write_date"))
    return articles.select(
        "id",
        F.concat(F.lit("/realtime/news_"), day, F.lit(".json")).alias("file_name"),
        "title",
        dates.landing_form(F.col("write_date")).alias("write_date"),
        "category", "content", "keywords", "url",
        day.alias("day"))
