"""Reports that follow articles through the service: revisions, losses, archive and index runs, reader clicks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow import config, schemas
from newsflow.functions import json_fields as J
from newsflow.functions.text import normalize_whitespace, strip_unicode
from newsflow.operators.audit import object_messages
from newsflow.sources import landing


def article_revisions(messages: DataFrame) -> DataFrame:
    """Which title and text of each URL were current from when to when.

    A URL that is sent all the time can hold a large share of the topic, so its messages are
    compared within one hour at a time; only each hour's last text goes on to the next hour.
    """
    order = ["received_at", "topic_partition", "msg_offset", "msg_id"]
    sent = (object_messages(messages, "url", "title", "content")
            .where(F.col("url").isNotNull() & F.col("title").isNotNull() & F.col("content").isNotNull())
            .select("url", *order, F.struct("title", "content").alias("text"),
                    F.date_trunc("hour", F.col("received_at")).alias("hour")))
    in_hour = Window.partitionBy("url", "hour").orderBy(*order)
    by_hour = Window.partitionBy("url").orderBy("hour")
    # Runs of equal texts within an hour; the first one may go on from the hour before.
    runs = (sent.withColumn("before", F.lag("text").over(in_hour))
            .withColumn("changed", (F.col("before").isNotNull() & (F.col("before") != F.col("text"))).cast("int"))
            .withColumn("run", F.sum("changed").over(in_hour))
            .groupBy("url", "hour", "run")
            .agg(F.first("text").alias("text"), F.min("received_at").alias("since"), F.count(F.lit(1)).alias("messages")))
    hours = (runs.groupBy("url", "hour").agg(
        F.min(F.struct("run", "text")).alias("first"), F.max(F.struct("run", "text")).alias("last"))
        .withColumn("goes_on", F.coalesce(F.lag("last.text").over(by_hour) == F.col("first.text"), F.lit(False)))
        .withColumn("started", F.col("last.run") + F.when(F.col("goes_on"), 0).otherwise(1))
        .withColumn("offset", F.sum("started").over(by_hour) - F.col("last.run"))
        .select("url", "hour", "offset"))
    revisions = (runs.join(hours, ["url", "hour"])
                 .groupBy("url", (F.col("offset") + F.col("run")).cast("int").alias("revision"))
                 .agg(F.first("text").alias("text"), F.min("since").alias("valid_from"), F.sum("messages").alias("messages")))
    following = revisions.select("url", (F.col("revision") - 1).alias("revision"), F.col("valid_from").alias("valid_to"))
    return revisions.join(following, ["url", "revision"], "left").select(
        "url", "revision", "text.title", "text.content", "valid_from", "valid_to", "messages")


def search_click_feedback(log: DataFrame, requests: DataFrame) -> DataFrame:
    """How often readers open each result of a query, against what its positions lead one to expect."""
    shown = (log.groupBy("view_id", "request_id", "article_id", "position")
             .agg(F.max(F.col("opened_at").isNotNull().cast("int")).alias("opened")))
    rates = shown.groupBy("position").agg(F.avg("opened").alias("rate"))
    query = normalize_whitespace(F.lower("query_text"))
    queries = requests.select("request_id", query.alias("query")).where(F.col("query") != "").distinct()
    counts = (shown.join(queries, "request_id").groupBy("query", "article_id", "position")
              .agg(F.count(F.lit(1)).alias("shown"), F.sum("opened").alias("opened")))
    return (counts.join(rates, "position").groupBy("query", "article_id")
            .agg(F.sum("shown").alias("shown"), F.sum("opened").alias("opened"),
                 F.sum(F.col("shown") * F.col("rate")).alias("expected"))
            .withColumn("lift", F.col("opened") / F.nullif(F.col("expected"), F.lit(0.0))))


def index_sync_lag(articles: DataFrame, runs: DataFrame,
                   lookback_minutes: int = config.SYNC_LOOKBACK_MINUTES) -> DataFrame:
    """Per finished index sync, how long its changed articles waited and how many changes no sync saw.

    Whether it covers an article or not, the first run started at or after the change is
    the one that counts it. Runs and changes meet by the hour.
    """
    # All runs in one order: one row per ten minutes, whatever the number of articles.
    order = Window.orderBy("started_at", "run_id")
    done = (runs.where(F.col("finished_at").isNotNull()).select("run_id", "started_at", "finished_at")
            .withColumn("after", F.lag("started_at").over(order)))
    earliest = done.agg(F.min("started_at")).first()[0]
    start = F.lit(earliest).cast("timestamp_ntz")
    hours = done.select("*", F.explode(F.sequence(
        F.date_trunc("hour", F.coalesce("after", "started_at")), F.date_trunc("hour", "started_at"),
        F.expr("interval 1 hour"))).alias("hour"))
    changed = articles.where(F.col("updated_at").isNotNull()).select(
        "updated_at", F.date_trunc("hour", F.greatest("updated_at", start)).alias("hour"))
    due = changed.join(hours, "hour").where(
        (F.col("updated_at") <= F.col("started_at"))
        & (F.col("after").isNull() | (F.col("updated_at") > F.col("after"))))
    covered = F.timestamp_diff("MICROSECOND", F.col("updated_at"), F.col("started_at")) < lookback_minutes * 60_000_000
    wait = F.when(covered, F.timestamp_diff("MICROSECOND", F.col("updated_at"), F.col("finished_at")) / 1e6)
    counted = due.groupBy("run_id").agg(
        F.count(F.when(covered, 1)).alias("articles"), F.avg(wait).alias("avg_wait_seconds"),
        F.max(wait).alias("max_wait_seconds"), F.count(F.when(~covered, 1)).alias("missed"))
    return done.join(counted, "run_id", "left").select(
        "run_id", "started_at", F.coalesce("articles", F.lit(0)).alias("articles"), "avg_wait_seconds",
        "max_wait_seconds", F.coalesce("missed", F.lit(0)).alias("missed"))


def archive_integrity_report(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Per archived day, records lost or doubled between the landing lines read and the newest archive.

    Equal records are counted before they are compared, so repeats cost nothing.
    """
    committed = runs.where(F.col("committed_at").isNotNull())
    newest = committed.groupBy("day").agg(F.max(F.struct("version", "run_id")).alias("newest"))
    days = committed.select("run_id", "day").join(newest, "day")
    written = F.col("kind") == "written"
    kept = (lines.join(days, "run_id").where(~written | (F.col("run_id") == F.col("newest.run_id")))
            .where(~landing.is_blank(F.col("line"))))
    zone = F.when(written, F.lit("/news_archive/")).otherwise(F.lit("/realtime/"))
    parsed = J.computed_once(kept.select("day", written.alias("written"), landing.record_object(F.col("line"), zone).alias("obj")))
    records = parsed.select("day", "written", F.col("obj").isNotNull().alias("readable"),
                            *J.record_fields(F.col("obj"), schemas.LANDING_FIELDS))
    counts = records.groupBy("day", "readable", *schemas.LANDING_FIELDS).agg(
        F.count(F.when(~F.col("written"), 1)).alias("read"), F.count(F.when(F.col("written"), 1)).alias("stored"))

    def total(amount: Column, readable: bool = True) -> Column:
        return F.coalesce(F.sum(F.when(F.col("readable") == readable, amount)), F.lit(0))

    missing = F.col("read") - F.col("stored")
    report = counts.groupBy("day").agg(
        total(F.col("read")).alias("consumed"), total(F.col("stored")).alias("archived"),
        total(F.greatest(missing, F.lit(0))).alias("lost"), total(F.greatest(-missing, F.lit(0))).alias("surplus"),
        total(F.col("read"), readable=False).alias("unreadable"))
    return newest.select("day", "newest.version").join(report, "day", "left").na.fill(0)


def collection_losses(entries: DataFrame, pages: DataFrame, messages: DataFrame, articles: DataFrame,
                      index: DataFrame) -> DataFrame:
    """Per publisher and day, at which stage the links of the feeds get lost on their way to the index."""
    links = (entries.select("source", strip_unicode(F.col("link")).alias("url"), "fetched_at").where(F.col("url") != "")
             .groupBy("source", "url").agg(F.to_date(F.min("fetched_at")).alias("day")))
    fetched = pages.where((F.col("status") == 200) & F.col("html").isNotNull()).select("url")
    sent = object_messages(messages, "url").select("url")
    keys = index.select(F.col("doc_key").alias("key")).distinct()
    stored = articles.select("url", F.explode(F.array("url", F.col("id").cast("string"))).alias("key"))
    indexed = stored.join(keys, "key", "left_semi").select("url")
    stages = [("no_page", fetched), ("no_message", sent), ("not_stored", articles.select("url")), ("not_indexed", indexed)]
    lost = F.lit("complete")
    for name, urls in reversed(stages):
        links = links.join(urls.distinct().withColumn(name, F.lit(True)), "url", "left")
        lost = F.when(F.col(name).isNull(), F.lit(name)).otherwise(lost)
    return links.withColumn("lost", lost).groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("links"),
        *[F.count(F.when(F.col("lost") == name, 1)).alias(name) for name in [*dict(stages), "complete"]])
