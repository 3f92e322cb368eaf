"""The service's jobs: each reads the stored tables of a data folder and returns
its result as a DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds one Parquet dataset per
table, plus keyword parameters with the service's defaults. Jobs that write
(report, archive, index, topic, article table, landing files) take the folder ``out``,
by default a new one below the session's shared folder, and return what they wrote, read
back where the written form is the result. Give a job the same folder again to continue
or replace what it wrote before.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from newsflow import config
from newsflow.config import CIRCUITNEWS, ECONHERALD, TECHDAILY
from newsflow.functions import dates
from newsflow.functions import json_fields as J
from newsflow.functions import text as text_fns
from newsflow.operators import audit, collect, enrich, learn, monitor, report, search, similarity, store, topics, validate
from newsflow.operators.html import extract_paragraphs
from newsflow.session import run_dir, shared_dir
from newsflow.sources import closing, feeds, lake, landing
from newsflow.sources.tables import read_table, stream_table
from newsflow.streaming import ingest, postings

log = logging.getLogger(__name__)

DEFAULT_REPORT_DAY = "2025-05-14"
DEFAULT_ARCHIVE_DAY = "2025-05-05"
DEFAULT_CUTOFF = "2025-05-21"
DEFAULT_NOW = "2025-06-01 00:00:00"
DEFAULT_SYNC_NOW = "2025-05-12 12:00:00"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _kept(df: DataFrame) -> DataFrame:
    """The rows worked out once and kept in the shared folder, for jobs that both write and return them."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# --- feeds and pages ------------------------------------------------------------------

def feed_entries(spark: SparkSession, root: str, observation: Observation | None = None) -> DataFrame:
    """Items of the stored RSS fetches. While they are read, ``observation`` counts as ``malformed``
    the documents that do not parse."""
    parsed = feeds.parse_documents(_t(spark, root, "feed_docs")).observe(
        observation or Observation("feed documents"), F.count_if(~F.col("well_formed")).alias("malformed"))
    return parsed.where(F.col("pos").isNotNull()).select(
        "feed_id", "pos", "source", "link", "title", "author", "published")


def dedupe_links(spark: SparkSession, root: str) -> DataFrame:
    """First feed entry per (source, link) in feed order."""
    entries = feeds.feed_entries(_t(spark, root, "feed_docs"))
    return collect.dedupe_links(entries).select(
        "source", "link", "feed_id", "pos", "title", "author", "published")


def attach_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct feed link with its latest successful page."""
    entries = feeds.feed_entries(_t(spark, root, "feed_docs"))
    links = entries.select("source", "link").distinct()
    return collect.attach_pages(links, _t(spark, root, "article_pages")).select(
        "source", "link", "page_id", "html")


def _publisher_pages(spark: SparkSession, root: str, host_prefix: str) -> DataFrame:
    pages = _t(spark, root, "article_pages")
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull()
                       & F.col("url").startswith(host_prefix))


def extract_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Paragraphs of the block-shaped publisher's successful pages."""
    pages = _publisher_pages(spark, root, "https://www.techdaily.example/")
    return extract_paragraphs(pages, TECHDAILY).select("page_id", "url", "paragraphs")


def extract_structured(spark: SparkSession, root: str) -> DataFrame:
    """Paragraphs of the structured publisher's successful pages."""
    pages = _publisher_pages(spark, root, "https://www.econherald.example/")
    return extract_paragraphs(pages, ECONHERALD).select("page_id", "url", "paragraphs")


def extract_lines(spark: SparkSession, root: str) -> DataFrame:
    """Paragraphs of the line-shaped publisher's successful pages."""
    pages = _publisher_pages(spark, root, "https://www.circuitnews.example/")
    return extract_paragraphs(pages, CIRCUITNEWS).select("page_id", "url", "paragraphs")


def _stored_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "article_store").select("id", collect.split_paragraphs(F.col("content")).alias("p"))


def drop_boilerplate(spark: SparkSession, root: str, phrases: tuple[str, ...] = config.DEFAULT_PHRASES,
                     fold_case: bool = False) -> DataFrame:
    """Stored bodies as paragraphs without boilerplate paragraphs."""
    return _stored_paragraphs(spark, root).select(
        "id", collect.drop_boilerplate(F.col("p"), phrases, fold_case).alias("paragraphs"))


def drop_short_paragraphs(spark: SparkSession, root: str, min_chars: int = 20) -> DataFrame:
    """Stored bodies as paragraphs longer than ``min_chars``."""
    return _stored_paragraphs(spark, root).select(
        "id", collect.drop_short_paragraphs(F.col("p"), min_chars).alias("paragraphs"))


def assemble_body(spark: SparkSession, root: str, min_chars: int = 100) -> DataFrame:
    """Bodies re-assembled from paragraphs longer than 20 characters, at least ``min_chars`` long."""
    body = collect.assemble_body(collect.drop_short_paragraphs(F.col("p"), 20))
    return (_stored_paragraphs(spark, root).select("id", body.alias("body"))
            .where(F.length("body") >= min_chars))


def build_messages(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Messages of first feed entries, with stored bodies standing in for page bodies."""
    entries = collect.dedupe_links(feeds.feed_entries(_t(spark, root, "feed_docs")))
    bodies = _t(spark, root, "article_store").select(F.col("url").alias("link"), "content")
    return collect.build_messages(entries, bodies, now)


def collect_feed_messages(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """The hourly collection job: feeds and pages to messages, published to a text topic folder."""
    entries = feeds.feed_entries(_t(spark, root, "feed_docs"))
    messages = _kept(collect.collect_articles(entries, _t(spark, root, "article_pages"), now))
    collect.publish_messages(messages, f"{run_dir(spark, 'collect')}/topic")
    return messages


def publish_messages(spark: SparkSession, root: str) -> DataFrame:
    """Stored articles as topic messages, written to a text folder and read back."""
    arts = _t(spark, root, "article_store").select(
        "title", "writer", dates.landing_form(F.col("write_date")).alias("write_date"), "content", "url",
        F.array().cast("array<string>").alias("keywords"))
    out = f"{run_dir(spark, 'publish')}/topic"
    collect.publish_messages(arts, out)
    values = spark.read.text(out)
    return values.select(F.get_json_object("value", "$.url").alias("url"), "value")


def parse_published(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Feed publication dates under each publisher's date mode."""
    entries = feeds.feed_entries(_t(spark, root, "feed_docs"))
    return entries.select("feed_id", "pos", "source", "published",
                          collect.message_date(F.col("published"), F.col("source"), now).alias("write_date"))


def feed_lag(spark: SparkSession, root: str) -> DataFrame:
    """Minutes from stated publication to first appearance in a feed, per publisher."""
    return audit.feed_lag(feeds.feed_entries(_t(spark, root, "feed_docs")))


def page_fetch_stats(spark: SparkSession, root: str) -> DataFrame:
    """Fetch outcomes per host and HTTP status."""
    return audit.page_fetch_stats(_t(spark, root, "article_pages"))


# --- messages ---------------------------------------------------------------------------

def validate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every topic message with its reject reason or parsed fields."""
    return validate.validate_messages(_t(spark, root, "news_messages"))


def enforce_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages with too_long where a table length limit is broken."""
    return validate.enforce_constraints(_t(spark, root, "news_messages"))


def fill_defaults(spark: SparkSession, root: str, dim: int = config.EMBEDDING_DIM) -> DataFrame:
    """Valid messages with the table's defaults."""
    return validate.fill_defaults(_t(spark, root, "news_messages"), dim)


def normalize_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Message titles with white-space runs collapsed."""
    m = audit.object_messages(_t(spark, root, "news_messages"), "title").where(F.col("title").isNotNull())
    return m.select("msg_id", text_fns.normalize_whitespace(F.col("title")).alias("title"))


def coerce_category(spark: SparkSession, root: str) -> DataFrame:
    """Message categories forced onto the closed label set."""
    m = audit.object_messages(_t(spark, root, "news_messages"), "category").where(
        F.col("category").isNotNull())
    return m.select("msg_id", F.col("category").alias("raw"), text_fns.coerce_category(F.col("category")).alias("category"))


def lookup_urls(spark: SparkSession, root: str) -> DataFrame:
    """Stored id of every URL seen on the topic."""
    m = audit.object_messages(_t(spark, root, "news_messages"), "url").where(F.col("url").isNotNull())
    return store.lookup_urls(m, _t(spark, root, "article_store"))


def message_resend_stats(spark: SparkSession, root: str) -> DataFrame:
    """URLs sent more than once."""
    return audit.message_resend_stats(_t(spark, root, "news_messages"))


def duplicate_content_groups(spark: SparkSession, root: str) -> DataFrame:
    """URLs carrying the same body as another URL."""
    return audit.duplicate_content_groups(_t(spark, root, "news_messages"))


def ingest_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per received day and outcome."""
    return audit.ingest_outcome_counts(_t(spark, root, "news_messages"), _t(spark, root, "article_store"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and late articles per landing day."""
    return audit.late_arrival_report(_t(spark, root, "news_messages"), _t(spark, root, "article_store"))


def publisher_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Newly accepted articles per host and publication day."""
    return audit.publisher_daily_volume(_t(spark, root, "news_messages"), _t(spark, root, "article_store"))


def append_articles(spark: SparkSession, root: str, now: str = DEFAULT_NOW, batch_id: str = "0",
                    out: str | None = None) -> DataFrame:
    """Accepted articles appended to the article table with new ids; a batch that ``out`` has keeps its ids."""
    stored = _t(spark, root, "article_store")
    accepted = store.accepted_articles(_t(spark, root, "news_messages"), stored)
    base_id = stored.agg(F.max("id")).first()[0] or 0
    written = store.append_articles(spark, accepted, out or run_dir(spark, "articles"), batch_id,
                                    int(base_id), now)
    return written.select("url", "id", "updated_at")


def route_late_articles(spark: SparkSession, root: str) -> DataFrame:
    """Accepted articles with landing and received days; landing records appended by landing day."""
    messages = _t(spark, root, "news_messages")
    stored = _t(spark, root, "article_store")
    acc = _kept(store.accepted_articles(messages, stored))
    recs = acc.select(
        "title", dates.landing_form(F.col("write_date")).alias("write_date"),
        F.coalesce("category", F.lit(config.OTHER_LABEL)).alias("category"), "content",
        F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"), "url",
        dates.day_key(F.col("write_date")).alias("day"))
    lake.append_daily(recs, f"{run_dir(spark, 'landing')}")
    return acc.select(
        "url", F.to_date("write_date").alias("landing_day"), F.to_date("received_at").alias("received_day"),
        (F.to_date("received_at") > F.to_date("write_date")).alias("late"))


# --- reports along the way of an article -------------------------------------------------

def article_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Editing history of every article on the topic."""
    return monitor.article_revisions(_t(spark, root, "news_messages"))


def collection_losses(spark: SparkSession, root: str) -> DataFrame:
    """Where feed links get lost between page, message, article table and index."""
    return monitor.collection_losses(
        feeds.feed_entries(_t(spark, root, "feed_docs")), _t(spark, root, "article_pages"),
        _t(spark, root, "news_messages"), _t(spark, root, "article_store"), _t(spark, root, "index_docs"))


def archive_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Records lost or doubled by the archiving runs of each day."""
    return monitor.archive_integrity_report(_t(spark, root, "archive_runs"), _t(spark, root, "archive_run_lines"))


def index_sync_lag(spark: SparkSession, root: str, lookback_minutes: int = config.SYNC_LOOKBACK_MINUTES) -> DataFrame:
    """Waiting times and missed changes of every index sync."""
    return monitor.index_sync_lag(_t(spark, root, "article_store"), _t(spark, root, "sync_runs"), lookback_minutes)


def search_click_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Opened search results per query and article, corrected for their positions."""
    return monitor.search_click_feedback(_t(spark, root, "result_log"), _t(spark, root, "search_requests"))


# --- streaming ingest -------------------------------------------------------------------

def _ingest_sinks(spark: SparkSession, root: str, out: str | None, **settings) -> ingest.IngestSinks:
    """Sinks in ``out`` of an ingest that follows on the stored articles."""
    shared_dir(spark)
    return ingest.IngestSinks(root=out or run_dir(spark, "ingest"), base_store=_t(spark, root, "article_store"), now=DEFAULT_NOW, **settings)


def _topic(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, root, "news_messages")


def ingest_messages(spark: SparkSession, root: str, model: Callable[[], object] | None = None,
                    out: str | None = None) -> DataFrame:
    """The streaming ingest, run until the topic is drained; returns the articles it stored.

    ``model`` makes clients of a user model for enrichment. Without it, keywords are scored
    against a document-frequency table frozen from the stored articles.
    """
    sinks = _ingest_sinks(spark, root, out, model=model)
    if model is None:
        sinks.lexicon = _t(spark, root, "category_lexicon")
        sinks.stop_terms = _t(spark, root, "stop_terms")
        corpus = enrich.truncated_text(sinks.base_store.select("id", "content")).select("id", "text")
        freqs = enrich.document_frequencies(corpus, sinks.stop_terms)
        sinks.frequencies = (freqs[0].checkpoint(eager=True), freqs[1].checkpoint(eager=True))
    ingest.run_ingest(_topic(spark, root), sinks)
    return ingest.stored_articles(spark, sinks).select(
        "url", "msg_id", "title", "writer", "write_date", "content", "category", "keywords", "embedding")


def stream_dedupe(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """URLs accepted by the streaming ingest with the message that won."""
    sinks = _ingest_sinks(spark, root, out, enrich=False)
    ingest.ingest_articles(_topic(spark, root), sinks)
    return ingest.accepted_urls(spark, sinks)


def route_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Messages quarantined by the streaming ingest, with reasons."""
    sinks = _ingest_sinks(spark, root, out)
    ingest.quarantine_rejects(_topic(spark, root), sinks)
    return ingest.all_rejects(spark, sinks)


def stream_hourly_article_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running counts of accepted articles per publication day and hour."""
    sinks = _ingest_sinks(spark, root, out, enrich=False)
    ingest.ingest_articles(_topic(spark, root), sinks)
    return ingest.hourly_counts(spark, sinks)


# --- article table ----------------------------------------------------------------------

def scan_articles(spark: SparkSession, root: str) -> DataFrame:
    """The whole article table."""
    return _t(spark, root, "article_store")


def list_articles(spark: SparkSession, root: str, skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of articles in id order."""
    return store.list_articles(_t(spark, root, "article_store"), skip, limit).select(
        "id", "title", "url", "write_date")


def changed_since(spark: SparkSession, root: str, now: str = DEFAULT_SYNC_NOW,
                  lookback_minutes: int = config.SYNC_LOOKBACK_MINUTES) -> DataFrame:
    """Articles updated within the look-back window."""
    return store.changed_since(_t(spark, root, "article_store"), now, lookback_minutes).select(
        "id", "url", "updated_at")


def format_dates(spark: SparkSession, root: str) -> DataFrame:
    """Search, landing and day renderings of each article's date."""
    wd = F.col("write_date")
    return _t(spark, root, "article_store").select(
        "id", dates.search_form(wd).alias("search_form"), dates.landing_form(wd).alias("landing_form"),
        dates.day_key(wd).alias("day"))


def encode_json(spark: SparkSession, root: str) -> DataFrame:
    """Each article's landing record as JSON text."""
    a = _t(spark, root, "article_store")
    return a.select("id", text_fns.to_json_text(
        F.col("title"), dates.landing_form(F.col("write_date")).alias("write_date"), F.col("category"),
        F.col("content"), F.col("keywords"), F.col("url")).alias("json"))


def split_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Stored keyword lists re-read from a comma-separated reply."""
    a = _t(spark, root, "article_store").where(F.col("keywords").isNotNull())
    return a.select("id", text_fns.split_keywords(F.array_join("keywords", ", ")).alias("keywords"))


def stored_category_counts(spark: SparkSession, root: str) -> DataFrame:
    return report.stored_category_counts(_t(spark, root, "article_store"))


def writer_activity(spark: SparkSession, root: str) -> DataFrame:
    return report.writer_activity(_t(spark, root, "article_store"))


def store_constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.store_constraint_audit(_t(spark, root, "article_store"))


def append_daily(spark: SparkSession, root: str) -> DataFrame:
    """Every stored article appended to the landing file of its publication day."""
    recs = _kept(store.landing_records(_t(spark, root, "article_store")))
    lake.append_daily(recs, run_dir(spark, "landing"))
    return recs.drop("day")


# --- enrichment -------------------------------------------------------------------------

def _truncated(spark: SparkSession, root: str) -> DataFrame:
    return enrich.truncated_text(_t(spark, root, "article_store").select("id", "content"))


def truncate_tokens(spark: SparkSession, root: str, max_tokens: int = config.MAX_TOKENS) -> DataFrame:
    """Contents within the token budget, with token counts."""
    a = _t(spark, root, "article_store").select("id", "content")
    return enrich.truncate_tokens(a, "content", max_tokens).select("id", "text", "n_tokens")


def classify_category(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon category of each article's truncated content."""
    return enrich.classify_category(_truncated(spark, root), _t(spark, root, "category_lexicon")).select(
        "id", "category")


def category_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Per article and label, the score and its share of the article's total."""
    return enrich.category_confidence(_truncated(spark, root), _t(spark, root, "category_lexicon"))


def extract_keywords(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top-k TF-IDF keywords of each article."""
    return enrich.extract_keywords(_truncated(spark, root), _t(spark, root, "stop_terms"), k=k)


def embed_text(spark: SparkSession, root: str, dim: int = config.EMBEDDING_DIM) -> DataFrame:
    """Hashed unit-length embedding of each article's content."""
    return enrich.embed_text(_t(spark, root, "article_store"), dim=dim)


def enrich_articles(spark: SparkSession, root: str, model: Callable[[], object] | None = None) -> DataFrame:
    """Re-enrichment of stored articles, by a user model when given; failed articles are written as rejects."""
    enriched, rejects = enrich.enrich_articles(
        _t(spark, root, "article_store"), _t(spark, root, "category_lexicon"), _t(spark, root, "stop_terms"), model=model)
    rejects.write.mode("errorifexists").parquet(f"{run_dir(spark, 'enrich')}/rejects")
    return enriched


def learned_category_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on stored labels and predict the held-out tenth (ids that leave 1 when divided by 10).

    The fitted pipeline is saved and the held-out accuracy written next to it.
    """
    a = _t(spark, root, "article_store")
    held = (F.col("id") % 10) == 1
    model = learn.train_category_model(a.where(~held))
    out = run_dir(spark, "category_model")
    model.write().save(f"{out}/model")
    predictions = learn.predict_categories(model, a.where(held))
    learn.held_out_accuracy(predictions, a).write.mode("errorifexists").json(f"{out}/accuracy")
    return predictions


def discover_topics(spark: SparkSession, root: str, k: int = 20, out: str | None = None) -> DataFrame:
    """Strongest of ``k`` themes of each article; saves the model and the terms of each theme in ``out``."""
    out = out or run_dir(spark, "topics")
    articles = topics.with_terms(_t(spark, root, "article_store").select("id", "title", "content"), _t(spark, root, "stop_terms"))
    model = topics.learn_topics(articles, k)
    model.save(f"{out}/models/{lake.run_stamp()}")
    lake.replace_dataset(topics.topic_terms(model), f"{out}/terms")
    return topics.assign_topics(model, articles)


# --- landing and archive ----------------------------------------------------------------

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "landing_lines")


def scan_day(spark: SparkSession, root: str, day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """One day's landing file with the fixed schema."""
    return landing.scan_day(_lines(spark, root), day)


def scan_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every realtime landing file with file names."""
    return landing.scan_landing(_lines(spark, root))


def daily_report(spark: SparkSession, root: str, day: str = DEFAULT_REPORT_DAY, out: str | None = None) -> DataFrame:
    """The day's report, written to the reports zone in place of an earlier one of that day, and read back."""
    records = landing.scan_day(_lines(spark, root), day)
    rep = report.daily_report(records, day).select("day", "section", "label", "count")
    return lake.replace_dataset(rep, f"{out or run_dir(spark, 'reports')}/{day}")


def keyword_counts(spark: SparkSession, root: str, day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """Keyword occurrences in one day's landing records."""
    return report.keyword_counts(landing.scan_day(_lines(spark, root), day)).orderBy(
        F.desc("count"), F.asc("keyword"))


def keyword_trend(spark: SparkSession, root: str) -> DataFrame:
    """Keyword occurrences per day over archive and landing files."""
    return report.keyword_trend(landing.day_records(_lines(spark, root), keep_unparsed=False))


def category_keyword_top(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top keywords of each category over all realtime records."""
    lines = _lines(spark, root).where(F.col("file_name").startswith("/realtime/"))
    records = landing.parse_records(lines, keep_unparsed=False)
    return report.top_keywords_per_group(records, "category", k)


def day_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    """Realtime records per file day and hour."""
    records = landing.day_records(_lines(spark, root), zones=("realtime",), keep_unparsed=True)
    return report.day_hour_counts(records)


def hour_of(spark: SparkSession, root: str) -> DataFrame:
    """Hour characters of every landing line's date string."""
    lines = J.computed_once(_lines(spark, root).withColumn("_obj", J.parse_object(F.col("line")))).where(
        F.col("_obj").isNotNull())
    wd = J.string_field(F.col("_obj"), "write_date")
    return lines.select("file_name", wd.alias("write_date"), dates.hour_of(wd).alias("hour"))


def landing_category_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Processed records and per-category counts of all realtime files, both replaced."""
    lines = _lines(spark, root).where(F.col("file_name").startswith("/realtime/"))
    out = out or run_dir(spark, "processed")
    records = lake.replace_dataset(landing.parse_records(lines, keep_unparsed=True).select(
        "title", "content", "write_date", "category", "keywords", "url"), f"{out}/records", "json")
    return lake.replace_dataset(records.groupBy("category").agg(F.count(F.lit(1)).alias("count")),
                                f"{out}/category_stats", "json")


def merge_archive(spark: SparkSession, root: str) -> DataFrame:
    """All archived records with all realtime records of day files, wrapped lines unwrapped."""
    recs = landing.day_records(_lines(spark, root), keep_unparsed=False)
    return recs.select("day", *landing.schemas.LANDING_FIELDS)


def archive_day(spark: SparkSession, root: str, day: str = DEFAULT_ARCHIVE_DAY, out: str | None = None) -> DataFrame:
    """Archive one day; returns the archive as written.

    ``out`` names a lake whose own landing files are archived. Without it, the day's stored
    landing lines are laid out as a new lake first.
    """
    if out is None:
        out = run_dir(spark, "lake")
        files = [landing.realtime_file(day), landing.archive_file(day)]
        lake.import_lines(_lines(spark, root).where(F.col("file_name").isin(files)), out)
    result = lake.archive_day(spark, out, day, lake.run_stamp())
    log.info("archived %s", result)
    return spark.read.schema(landing.schemas.LANDING_RECORD).json(result["archive"])


def close_lake_days(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF, out: str | None = None) -> DataFrame:
    """Take in waiting files, report and archive every day before ``cutoff``; returns what each zone and day then holds.

    ``out`` names a lake to bring up to date. Without it, the stored lines are laid out as a new lake first.
    """
    if out is None:
        out = run_dir(spark, "lake")
        lake.import_lines(_lines(spark, root), out)
    closing.close_days(spark, out, cutoff, lake.run_stamp())
    return closing.zone_counts(spark, out)


def migrate_landing_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Incoming JSON files loaded into their zones of the lake ``out``; invalid lines reported."""
    run_ts = lake.run_stamp()
    loaded, rejected = map(_kept, lake.migrate_jsonl(_lines(spark, root)))
    lake.write_migration(loaded, rejected, out or run_dir(spark, "lake"), run_ts)
    return loaded


# --- search -----------------------------------------------------------------------------

def search_documents(spark: SparkSession, root: str) -> DataFrame:
    return search.search_documents(_t(spark, root, "article_store"))


def reindex_all(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A new index from the whole table, which takes the place of the one in ``out``."""
    return lake.replace_dataset(search.rebuilt_index(_t(spark, root, "article_store")), out or run_dir(spark, "index"))


def upsert_search_docs(spark: SparkSession, root: str) -> DataFrame:
    """The index after a partial upsert of every stored article."""
    changes = search.changes_from_articles(_t(spark, root, "article_store"))
    return search.upsert_documents(_t(spark, root, "index_docs"), changes)


def sync_search_index(spark: SparkSession, root: str, now: str = DEFAULT_SYNC_NOW,
                      lookback_minutes: int = config.SYNC_LOOKBACK_MINUTES, out: str | None = None) -> DataFrame:
    """Incremental sync: upsert recently changed articles into the index in ``out``, or into the
    stored index where ``out`` has none; the new index is written whole, then takes the old one's place."""
    out = out or run_dir(spark, "index")
    stored = _t(spark, root, "index_docs")
    changed = store.changed_since(_t(spark, root, "article_store"), now, lookback_minutes)
    index = lake.current_dataset(spark, out, stored.schema)
    return lake.replace_dataset(search.upsert_documents(stored if index is None else index,
                                                        search.changes_from_articles(changed)), out)


def index_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return search.index_status(_t(spark, root, "article_store"), _t(spark, root, "index_docs"))


def build_postings(spark: SparkSession, root: str) -> DataFrame:
    return search.build_postings(_t(spark, root, "article_store"))


def live_search_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Postings that follow the topic as a stream, run until it is drained; the index lies in ``out``."""
    out = out or run_dir(spark, "live_index")
    postings.follow_messages(_topic(spark, root), out)
    return postings.live_postings(spark, out)


def keyword_ngrams(spark: SparkSession, root: str) -> DataFrame:
    return search.keyword_ngrams(_t(spark, root, "article_store"))


def search_articles(spark: SparkSession, root: str) -> DataFrame:
    return search.bm25_search(_t(spark, root, "article_store"), _t(spark, root, "search_requests"))


def keyword_partial_search(spark: SparkSession, root: str) -> DataFrame:
    return search.keyword_partial_search(_t(spark, root, "article_store"), _t(spark, root, "search_requests"))


def similar_articles(spark: SparkSession, root: str) -> DataFrame:
    return similarity.similar_articles(_t(spark, root, "article_store"), _t(spark, root, "search_requests"))


def similar_pairs_approx(spark: SparkSession, root: str) -> DataFrame:
    return similarity.similar_pairs_approx(_t(spark, root, "article_store"))


def reader_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten unread articles for every reader, closest to what the reader has opened."""
    return similarity.reader_recommendations(_t(spark, root, "result_log"), _t(spark, root, "article_store"))


def related_by_keywords(spark: SparkSession, root: str) -> DataFrame:
    return similarity.related_by_keywords(_t(spark, root, "article_store"))


def keyword_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return similarity.keyword_cooccurrence(_t(spark, root, "article_store"))
