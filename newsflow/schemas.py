"""Schemas of the stored tables and of the shapes the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

FEED_DOCS = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("xml", T.StringType()),
])

ARTICLE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

NEWS_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

ARTICLE_STORE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("writer", T.StringType()),
    T.StructField("write_date", T.TimestampNTZType()),
    T.StructField("category", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("updated_at", T.TimestampNTZType()),
])

INDEX_DOCS = T.StructType([
    T.StructField("doc_key", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("writer", T.StringType()),
    T.StructField("write_date", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("indexed_at", T.TimestampNTZType()),
])

LANDING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

CATEGORY_LEXICON = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

STOP_TERMS = T.StructType([T.StructField("term", T.StringType())])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("like_article_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("date_from", T.DateType()),
    T.StructField("date_to", T.DateType()),
    T.StructField("k", T.IntegerType()),
])

RESULT_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("view_id", T.LongType()),
    T.StructField("reader_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("article_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("shown_at", T.TimestampNTZType()),
    T.StructField("opened_at", T.TimestampNTZType()),
])

ARCHIVE_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])

ARCHIVE_RUN_LINES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("line", T.StringType()),
])

SYNC_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])

TABLES = {
    "feed_docs": FEED_DOCS,
    "article_pages": ARTICLE_PAGES,
    "news_messages": NEWS_MESSAGES,
    "article_store": ARTICLE_STORE,
    "index_docs": INDEX_DOCS,
    "landing_lines": LANDING_LINES,
    "category_lexicon": CATEGORY_LEXICON,
    "stop_terms": STOP_TERMS,
    "search_requests": SEARCH_REQUESTS,
    "result_log": RESULT_LOG,
    "archive_runs": ARCHIVE_RUNS,
    "archive_run_lines": ARCHIVE_RUN_LINES,
    "sync_runs": SYNC_RUNS,
}

# The six fields of a landing record, in file order.
LANDING_RECORD = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("write_date", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("url", T.StringType()),
])
LANDING_FIELDS = [f.name for f in LANDING_RECORD.fields]

# Search document fields, keyed by doc_key in the index.
SEARCH_FIELDS = ["title", "writer", "write_date", "category", "content", "url", "keywords"]
