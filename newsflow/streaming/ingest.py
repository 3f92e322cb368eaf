"""Streaming ingest of topic messages with Structured Streaming.

Two queries read the topic, each with a checkpoint of its own:

- rejects: messages that break a rule go to a table with their reason; a bad message
  never stops the stream;
- articles: Spark keeps one small state per URL, the arrival and date of the message that
  holds it, in the state store. A batch looks up its own URLs there, so its cost doesn't grow
  with the number of stored articles. URLs stored before the stream started are its initial
  state. With a user model, the state also decides which messages the model sees. URLs go to
  the Python workers in groups, as each group that is sent has a cost of its own.

The articles of each batch then feed every sink (``foreachBatch``): the article table, one
folder per batch with fresh increasing ids; search-index changes keyed by URL (applied as a
partial upsert); landing records under their publication day, late or not; and running
article counts per publication day and hour. A deployment that only needs acceptance can
switch enrichment off; index and landing sinks are then skipped.

Each run of a batch writes to folders of its own, and one commit record at the end
makes them count: every reader goes by these records. Whatever a crash leaves behind is
therefore never seen, and a replayed batch that was committed does nothing. Nothing is
overwritten or deleted.

A URL's article is its message that arrived first; should that one come in a later batch
than another, its row takes the other's place under the same id, so batch boundaries don't
matter.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, GroupedData, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from newsflow import config, schemas
from newsflow.functions import dates
from newsflow.functions.text import coerce_category, split_keywords
from newsflow.operators import enrich, search, store, validate
from newsflow.session import ship_package

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class IngestSinks:
    """Folders of one ingest deployment (all on shared storage)."""

    root: str
    base_store: DataFrame | None = None  # articles stored before the stream started
    lexicon: DataFrame | None = None
    stop_terms: DataFrame | None = None
    frequencies: tuple[DataFrame, DataFrame] | None = None
    now: str | None = None  # fixed update stamp; the wall clock when None
    dim: int = config.EMBEDDING_DIM
    model: Callable[[], object] | None = None  # makes clients of a user model that enriches instead
    enrich: bool = True  # False: accept and count only (no enrichment, index or landing sinks)

    @property
    def articles(self) -> str:
        return f"{self.root}/articles"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def index_changes(self) -> str:
        return f"{self.root}/index_changes"

    @property
    def landing(self) -> str:
        return f"{self.root}/lake/realtime"

    @property
    def hourly(self) -> str:
        return f"{self.root}/hourly_counts"

    @property
    def commits(self) -> str:
        return f"{self.root}/commits"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


ATTEMPT = "batch long, attempt string"
REJECT_SCHEMA = "msg_id long, reason string, value string"
COMMIT_SCHEMA = f"{ATTEMPT}, last_id long"
HOURLY_SCHEMA = f"day date, hour int, articles long, {ATTEMPT}"
STORED_SCHEMA = ("url string, msg_id long, received_at timestamp_ntz, topic_partition int, msg_offset long, title string, "
                 "writer string, write_date timestamp_ntz, content string, category string, keywords array<string>, "
                 f"embedding array<float>, id long, updated_at timestamp_ntz, {ATTEMPT}")
INDEX_SCHEMA = ("doc_key string, " + ", ".join(
    f"{c} {'array<string>' if c == 'keywords' else 'string'}" for c in search.SUPPLIED) + f", {ATTEMPT}")
LANDING_SCHEMA = ("title string, write_date string, category string, content string, keywords array<string>, url string, "
                  f"day date, {ATTEMPT}")


def _load(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """All rows of a sink, committed or not; none when it was never written."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _committed(spark: SparkSession, sinks: IngestSinks, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """The rows of a sink that belong to committed batches."""
    return _load(spark, path, schema, fmt).join(_load(spark, sinks.commits, ATTEMPT), ["batch", "attempt"], "left_semi")


def stored_articles(spark: SparkSession, sinks: IngestSinks) -> DataFrame:
    """Articles stored by the stream: for each URL the message that arrived first, under the id given first."""
    rows = _committed(spark, sinks, sinks.articles, STORED_SCHEMA)
    fields = [c for c in rows.columns if c not in (*store.ARRIVAL_ORDER, "url", "id")]
    first = rows.groupBy("url").agg(F.min(F.struct(*store.ARRIVAL_ORDER, *fields)).alias("first"), F.min("id").alias("id"))
    return first.select("url", "first.*", "id").select(rows.columns)


URL_GROUPS = 4096  # part of the checkpoint: a stream keeps the number that it started with
HELD = "received_at timestamp_ntz, topic_partition int, msg_offset long, write_date timestamp_ntz"
ACCEPTED = ("url string, msg_id long, received_at timestamp_ntz, topic_partition int, msg_offset long, title string, writer string, "
            "write_date timestamp_ntz, content string, replaces boolean, held_date timestamp_ntz, category string, reply string, "
            "embedding array<float>, failed_step string")


def first_per_url(model: Callable[[], object] | None, dim: int) -> StatefulProcessor:
    """What decides which message of a URL is its article.

    The class is made here so that it is sent whole to Spark's streaming worker, which
    starts before the package reaches it.
    """
    class FirstPerUrl(StatefulProcessor):
        """Accepts a URL's first message, or one that arrived before the message that holds the URL.

        A user model enriches a message before it is accepted; one that it fails on is returned
        with the failed step, and the next message of the URL gets its turn.
        """

        def init(self, handle: StatefulProcessorHandle) -> None:
            self.held = handle.getMapState("held_urls", "url string", HELD)
            self.client = model() if model else None

        def handleInitialState(self, key, initialState, timerValues) -> None:
            """A URL stored before the stream started is held for good."""
            self.held.updateValue((initialState.url,), (None, None, None, None))

        def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
            waiting = {}
            for row in rows:
                others = waiting.setdefault(row.url, [])
                if self.client or not others:
                    others.append(row)
                elif self._arrival(row) < self._arrival(others[0]):
                    others[0] = row
            for url, messages in waiting.items():
                yield from self._accepted(url, sorted(messages, key=self._arrival))

        @staticmethod
        def _arrival(row: Row) -> tuple:
            return row.received_at, row.topic_partition, row.msg_offset

        def _accepted(self, url: str, messages: list[Row]) -> Iterator[Row]:
            """The article among a URL's messages, given in the order they arrived, after those that the model fails on."""
            held = self.held.getValue((url,))
            if held and held[0] is None:
                return
            for row in messages:
                if held and self._arrival(row) >= tuple(held[:3]):
                    return
                found = self._enriched(row)
                yield Row(url=url, msg_id=row.msg_id, received_at=row.received_at, topic_partition=row.topic_partition,
                          msg_offset=row.msg_offset, title=row.title, writer=row.writer, write_date=row.write_date, content=row.content,
                          replaces=held is not None, held_date=held[3] if held else None, **found)
                if found["failed_step"] is None:
                    self.held.updateValue((url,), (*self._arrival(row), row.write_date))
                    return

        def _enriched(self, row: Row) -> dict:
            found = {"category": None, "reply": None, "embedding": None, "failed_step": None}
            if self.client:
                steps = {"category": self.client.classify, "reply": self.client.keywords, "embedding": self.client.embed}
                for name, call in steps.items():
                    try:
                        found[name] = call(row.text)
                    except Exception:
                        pass  # a null field marks the failed step
                    if found[name] is None or (name == "embedding" and len(found[name]) != dim):
                        return {**dict.fromkeys(found), "failed_step": "keywords" if name == "reply" else name}
                found["embedding"] = tuple(found["embedding"])  # Spark copies a list value by value
            return found

        def close(self) -> None:
            pass

    return FirstPerUrl()


def accepted_stream(messages: DataFrame, sinks: IngestSinks) -> DataFrame:
    """The stream's new articles, and those that take another's place."""
    ship_package(messages.sparkSession)
    checked = validate.reject_reason_with_limits(validate.check_messages(messages)).where(F.col("reason").isNull())
    columns = ["url", "msg_id", *store.ARRIVAL_ORDER, "title", "writer", "write_date", "content"]
    ok = checked.select(*columns)
    if sinks.model:
        ok = enrich.truncated_in_place(ok)
    before = sinks.base_store.where(F.col("url").isNotNull()).select("url") if sinks.base_store is not None else None

    def grouped(rows: DataFrame) -> GroupedData:
        return rows.withColumn("url_group", F.pmod(F.xxhash64("url"), F.lit(URL_GROUPS)).cast("int")).groupBy("url_group")

    return grouped(ok).transformWithState(
        first_per_url(sinks.model, sinks.dim), ACCEPTED, "Append", "None", initialState=grouped(before) if before is not None else None)


def process_batch(accepted: DataFrame, batch_id: int, sinks: IngestSinks) -> None:
    """Feeds every sink with the accepted articles of one batch; safe to run again for the same batch id."""
    spark = accepted.sparkSession
    commits = _load(spark, sinks.commits, COMMIT_SCHEMA)
    last = commits.agg(F.max("last_id"), F.max("batch")).first()
    if last[1] is not None and last[1] >= batch_id:
        return
    attempt = uuid.uuid4().hex

    def write(rows: DataFrame, path: str, fmt: str = "parquet", by: tuple[str, ...] = ()) -> None:
        (rows.withColumn("batch", F.lit(batch_id).cast("long")).withColumn("attempt", F.lit(attempt))
         .write.mode("append").partitionBy(*by, "batch", "attempt").format(fmt)
         .options(**({"ignoreNullFields": "false"} if fmt == "json" else {})).save(path))

    base_id = last[0]
    if base_id is None:
        base_id = (sinks.base_store.agg(F.max("id")).first()[0] if sinks.base_store is not None else None) or 0
    accepted = accepted.persist()  # numbering reads it twice; the state is asked once
    numbered = store.assign_ids(accepted, base_id, store.ARRIVAL_ORDER).persist()
    last_id = numbered.agg(F.max("id")).first()[0] or base_id
    failed = numbered.where(F.col("failed_step").isNotNull()).select(
        "msg_id", F.col("failed_step").alias("reason"), F.lit(None).cast("string").alias("value"))
    new = numbered.where(F.col("failed_step").isNull())

    now = sinks.now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S")
    if sinks.model:
        rows = new.withColumn("category", coerce_category(F.col("category"))).withColumn("keywords", split_keywords(F.col("reply")))
    elif sinks.enrich:
        enriched, _ = enrich.enrich_articles(new.select("id", "content"), sinks.lexicon, sinks.stop_terms, dim=sinks.dim,
                                             frequencies=sinks.frequencies)
        rows = new.drop("category", "embedding").join(enriched, "id")
    else:
        rows = new.withColumn("keywords", F.lit(None).cast("array<string>"))
    write(failed, f"{sinks.rejects}_enrichment")
    # A row that takes another's place goes by the id which its URL already has.
    write(rows.select("url", "msg_id", *store.ARRIVAL_ORDER, "title", "writer", "write_date", "content", "category", "keywords",
                      "embedding", F.when(~F.col("replaces"), F.col("id")).alias("id"), F.lit(now).cast("timestamp_ntz").alias("updated_at")),
          sinks.articles)

    written = _load(spark, sinks.articles, STORED_SCHEMA).where(
        (F.col("batch") == batch_id) & (F.col("attempt") == attempt)).drop("batch", "attempt")
    if sinks.enrich:
        write(search.rebuilt_index(written).select("doc_key", *search.SUPPLIED), sinks.index_changes)
        write(written.select("title", dates.landing_form(F.col("write_date")).alias("write_date"), "category", "content",
                             "keywords", "url", dates.day_key(F.col("write_date")).alias("day")),
              sinks.landing, "json", ("day",))

    # An article that takes another's place is counted in its own hour and no longer in the other's.
    changes = new.select("write_date", F.lit(1).alias("n")).unionByName(
        new.where("replaces").select(F.col("held_date").alias("write_date"), F.lit(-1).alias("n")))
    counts = changes.groupBy(F.to_date("write_date").alias("day"), F.hour("write_date").alias("hour")).agg(
        F.sum("n").alias("articles"))
    total = counts.unionByName(hourly_counts(spark, sinks)).groupBy("day", "hour").agg(F.sum("articles").alias("articles"))
    write(total, sinks.hourly)

    spark.createDataFrame([(batch_id, attempt, last_id)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(sinks.commits)
    numbered.unpersist()
    accepted.unpersist()


def ingest_articles(messages: DataFrame, sinks: IngestSinks, available_now: bool = True) -> StreamingQuery:
    """Starts the query that stores articles; with ``available_now`` it processes what is there and stops."""
    spark = messages.sparkSession
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return _started(accepted_stream(messages, sinks).writeStream.option("checkpointLocation", sinks.checkpoint)
                        .foreachBatch(lambda df, batch: process_batch(df, batch, sinks)), available_now)
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def quarantine_rejects(messages: DataFrame, sinks: IngestSinks, available_now: bool = True) -> StreamingQuery:
    """Starts the query that writes every message that breaks a rule to the rejects table, once."""
    checked = validate.reject_reason_with_limits(validate.check_messages(messages))
    rejected = checked.where(F.col("reason").isNotNull()).select("msg_id", "reason", "value")
    return _started(rejected.writeStream.format("parquet").option("path", sinks.rejects)
                    .option("checkpointLocation", f"{sinks.checkpoint}_rejects"), available_now)


def _started(writer, available_now: bool) -> StreamingQuery:
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_ingest(messages: DataFrame, sinks: IngestSinks, available_now: bool = True) -> list[StreamingQuery]:
    """Starts both queries of the ingest."""
    return [ingest_articles(messages, sinks, available_now), quarantine_rejects(messages, sinks, available_now)]


def accepted_urls(spark: SparkSession, sinks: IngestSinks) -> DataFrame:
    """``(url, msg_id)`` of every URL the stream accepted."""
    return stored_articles(spark, sinks).select("url", "msg_id")


def hourly_counts(spark: SparkSession, sinks: IngestSinks) -> DataFrame:
    """The latest running counts per publication day and hour."""
    rows = _committed(spark, sinks, sinks.hourly, HOURLY_SCHEMA)
    last = rows.agg(F.max("batch")).first()[0]
    return rows.where((F.col("batch") == last) & (F.col("articles") > 0)).select("day", "hour", "articles")


def all_rejects(spark: SparkSession, sinks: IngestSinks) -> DataFrame:
    """Messages that broke a rule."""
    return _load(spark, sinks.rejects, REJECT_SCHEMA)


def failed_enrichments(spark: SparkSession, sinks: IngestSinks) -> DataFrame:
    """Messages that the user model failed on, with the failed step as the reason."""
    return _committed(spark, sinks, f"{sinks.rejects}_enrichment", f"{REJECT_SCHEMA}, {ATTEMPT}").select("msg_id", "reason")


def landing_records(spark: SparkSession, sinks: IngestSinks) -> DataFrame:
    """Landing records of the stored articles with their publication day."""
    rows = _committed(spark, sinks, sinks.landing, LANDING_SCHEMA, "json")
    current = _committed(spark, sinks, sinks.articles, STORED_SCHEMA)
    current = store.first_per_key(current, "url", store.ARRIVAL_ORDER, ["batch"]).select("url", "batch")
    return rows.join(current, ["url", "batch"], "left_semi").drop("batch", "attempt")


def search_index(spark: SparkSession, sinks: IngestSinks, base_index: DataFrame) -> DataFrame:
    """The base index with every batch's changes applied, later batches winning."""
    changes = _committed(spark, sinks, sinks.index_changes, INDEX_SCHEMA)
    latest = changes.groupBy("doc_key").agg(F.max(F.struct("batch", *search.SUPPLIED)).alias("_c"))
    latest = latest.select("doc_key", *[F.col(f"_c.{c}").alias(c) for c in search.SUPPLIED])
    return search.upsert_documents(base_index, latest)


def message_schema():
    return schemas.NEWS_MESSAGES
