"""Replays and reruns: streaming sinks and archive versions never double a row."""

import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row
from pyspark.sql import functions as F

from newsflow.plans import jobs
from newsflow.schemas import NEWS_MESSAGES
from newsflow.session import run_dir
from newsflow.sources import lake
from newsflow.sources.tables import message_stream, topic_columns
from newsflow.streaming import ingest


def _msg(i, url, received, partition=0):
    # Made-up topic message for the test.
    value = json.dumps({"title": f"t{i}", "writer": "w", "write_date": "2025-05-03 10:00:00",
                        "content": f"본문 {i}", "url": url}, ensure_ascii=False)
    return (i, partition, i, received, value)


class Topic:
    """A topic folder whose files become one batch each, and its ingest."""

    def __init__(self, spark, **settings):
        self.spark, self.folder = spark, run_dir(spark, "test-topic")
        self.sinks = ingest.IngestSinks(root=run_dir(spark, "test-ingest"), now="2025-06-01 00:00:00", **settings)

    def send(self, *rows):
        self.spark.createDataFrame(rows, NEWS_MESSAGES).coalesce(1).write.mode("append").parquet(self.folder)

    def drain(self):
        return ingest.run_ingest(message_stream(self.spark, "parquet", path=self.folder, batch_bytes=1), self.sinks)


def test_replayed_batch_adds_nothing_and_batches_do_not_matter(spark, sf01):
    stored = jobs._t(spark, sf01, "article_store")
    rows = [_msg(1, "https://n.example/a", dt.datetime(2025, 5, 3, 11)),
            _msg(2, "https://n.example/b", dt.datetime(2025, 5, 3, 12)),
            _msg(3, "https://n.example/a", dt.datetime(2025, 5, 3, 13)),
            _msg(5, stored.first().url, dt.datetime(2025, 5, 3, 13)),
            (4, 0, 4, dt.datetime(2025, 5, 3, 14), "{broken")]
    topic = Topic(spark, base_store=stored, enrich=False)
    topic.send(*rows[:2])
    topic.send(*rows[2:])
    assert [q.lastProgress["batchId"] for q in topic.drain()] == [1, 1]  # one file a batch
    topic.drain()  # a restart without new messages
    got = sorted((r.url, r.msg_id) for r in ingest.accepted_urls(spark, topic.sinks).collect())
    assert got == [("https://n.example/a", 1), ("https://n.example/b", 2)]
    ids = [r.id for r in ingest.stored_articles(spark, topic.sinks).collect()]
    assert len(ids) == len(set(ids)) == 2 and min(ids) > stored.agg(F.max("id")).first()[0]
    assert [(r.msg_id, r.reason) for r in ingest.all_rejects(spark, topic.sinks).collect()] == [(4, "bad_json")]
    counts = [(r.day, r.hour, r.articles) for r in ingest.hourly_counts(spark, topic.sinks).collect()]
    assert counts == [(dt.date(2025, 5, 3), 10, 2)]

    single = Topic(spark, base_store=stored, enrich=False)
    single.send(*rows)
    single.drain()
    assert sorted((r.url, r.msg_id) for r in ingest.accepted_urls(spark, single.sinks).collect()) == got


def test_crash_and_batch_order_do_not_matter(spark, sf01, monkeypatch):
    """The message that arrived first comes in the second batch, whose first run dies before its commit."""
    topic = Topic(spark, base_store=jobs._t(spark, sf01, "article_store"), enrich=False)
    topic.send(_msg(2, "https://n.example/a", dt.datetime(2025, 5, 3, 12)), _msg(3, "https://n.example/b", dt.datetime(2025, 5, 3, 13)))
    topic.drain()
    before = {r.url: r.id for r in ingest.stored_articles(spark, topic.sinks).collect()}
    topic.send(_msg(1, "https://n.example/a", dt.datetime(2025, 5, 3, 11)), (4, 0, 4, dt.datetime(2025, 5, 3, 14), "{broken"))
    with monkeypatch.context() as patched:
        patched.setattr(ingest, "hourly_counts", lambda *_: 1 / 0)  # after the articles are written
        with pytest.raises(StreamingQueryException):
            topic.drain()
    assert {r.url: r.msg_id for r in ingest.stored_articles(spark, topic.sinks).collect()}["https://n.example/a"] == 2
    assert ingest.all_rejects(spark, topic.sinks).count() == 0
    topic.drain()
    rows = ingest.stored_articles(spark, topic.sinks).collect()
    assert {r.url: r.msg_id for r in rows} == {"https://n.example/a": 1, "https://n.example/b": 3}
    assert {r.url: r.id for r in rows} == before
    assert ingest.all_rejects(spark, topic.sinks).count() == 1
    assert [r.articles for r in ingest.hourly_counts(spark, topic.sinks).collect()] == [2]


def test_full_ingest_feeds_every_sink(spark, sf01):
    topic = Topic(spark, base_store=jobs._t(spark, sf01, "article_store"), lexicon=jobs._t(spark, sf01, "category_lexicon"),
                  stop_terms=jobs._t(spark, sf01, "stop_terms"))
    topic.send(_msg(1, "https://n.example/a", dt.datetime(2025, 5, 9, 11)))
    topic.drain()
    topic.drain()
    art = ingest.stored_articles(spark, topic.sinks).collect()
    assert len(art) == 1 and art[0].category is not None and len(art[0].embedding) == 1536
    index = ingest.search_index(spark, topic.sinks, jobs._t(spark, sf01, "index_docs"))
    assert index.where(F.col("doc_key") == "https://n.example/a").count() == 1
    landing = ingest.landing_records(spark, topic.sinks)
    assert landing.count() == 1 and landing.first().day.isoformat() == "2025-05-03"


def test_user_model_gets_the_next_message_where_it_fails(spark, scratch):
    class Model:
        # Stands in for a hosted model; notes each call in a file and fails on the first two texts.
        def classify(self, text):
            with open(f"{scratch}/calls", "a") as calls:
                calls.write(text.split()[-1] + "\n")
            if text.split()[-1] in "12":
                raise TimeoutError
            return " AI\n"

        def keywords(self, text):
            return "x, ,y"

        def embed(self, text):
            return [1.0] * 4

    topic = Topic(spark, model=Model, dim=4)
    for first in (1, 4):
        topic.send(*[_msg(i, "https://n.example/a", dt.datetime(2025, 5, 3, i)) for i in range(first, first + 3)])
    topic.drain()
    article = ingest.stored_articles(spark, topic.sinks).first()
    assert (article.msg_id, article.category, article.keywords, article.embedding) == (3, "AI", ["x", "y"], [1.0] * 4)
    assert sorted(map(tuple, ingest.failed_enrichments(spark, topic.sinks).collect())) == [(1, "category"), (2, "category")]
    with open(f"{scratch}/calls") as calls:
        assert calls.read().split() == ["1", "2", "3"]


def test_one_group_holds_many_urls():
    class Held(dict):
        # Stands in for the state of one group.
        getValue, updateValue = dict.get, dict.__setitem__

    class Handle:
        def getMapState(self, *schema):
            return held

    def row(i, url, hour):
        # Made-up message for the test.
        return Row(url=url, msg_id=i, received_at=dt.datetime(2025, 5, 3, hour), topic_partition=0, msg_offset=i, title="t", writer="w",
                   write_date=dt.datetime(2025, 5, 3, hour), content="c")

    held = Held()
    processor = ingest.first_per_url(None, 4)
    processor.init(Handle())
    processor.handleInitialState((0,), Row(url="stored"), None)

    def accepted(*rows):
        return [(r.url, r.msg_id, r.replaces) for r in processor.handleInputRows((0,), iter(rows), None)]

    assert accepted(row(1, "a", 5), row(2, "b", 4), row(3, "a", 3), row(4, "stored", 1), row(5, "b", 6)) == [("a", 3, False), ("b", 2, False)]
    assert accepted(row(6, "b", 3), row(7, "a", 9), row(8, "c", 9)) == [("b", 6, True), ("c", 8, False)]


def test_kafka_columns(spark):
    raw = spark.createDataFrame([(None, bytearray("가".encode()), 3, 7, dt.datetime(2025, 5, 3, 11))],
                                "key binary, value binary, partition int, offset long, timestamp timestamp")
    row = topic_columns(raw).first()
    assert (row.msg_id, row.topic_partition, row.msg_offset, row.value) == (3 * 2**40 + 7, 3, 7, "가")
    assert topic_columns(raw).schema.names == [f.name for f in spark.createDataFrame([], NEWS_MESSAGES).schema]


def test_archive_rerun_and_late_record(spark, scratch):
    # Made-up landing and archive lines for the test.
    rec = {"title": "t", "write_date": "2025-05-05 10:00:00", "category": "AI", "content": "c",
           "keywords": ["a"], "url": "u1"}
    lines = spark.createDataFrame([
        ("/realtime/news_2025-05-05.json", json.dumps(rec)),
        ("/realtime/news_2025-05-05.json", "   "),
        ("/realtime/news_2025-05-05.json", "{broken"),
        ("/news_archive/news_2025-05-05.json", json.dumps({"value": json.dumps({**rec, "url": "u0", "hour": "10"})})),
    ], "file_name string, line string")
    root = f"{scratch}/lake"
    lake.import_lines(lines, root)
    first = lake.archive_day(spark, root, "2025-05-05", "v1")
    assert first["unparsable"] == 1
    rows = spark.read.json(first["archive"]).collect()
    assert sorted(r.url for r in rows) == ["u0", "u1"] and "hour" not in rows[0].asDict()
    assert lake.read_realtime(spark, root).count() == 0
    again = lake.archive_day(spark, root, "2025-05-05", "v2")
    assert sorted(r.url for r in spark.read.json(again["archive"]).collect()) == ["u0", "u1"]
    late = spark.createDataFrame([("/realtime/news_2025-05-05.json", json.dumps({**rec, "url": "u2"}))],
                                 "file_name string, line string")
    lake.import_lines(late, root, batch="late")
    third = lake.archive_day(spark, root, "2025-05-05", "v3")
    assert sorted(r.url for r in spark.read.json(third["archive"]).collect()) == ["u0", "u1", "u2"]


def test_migration_keeps_every_valid_line(spark, scratch):
    # Made-up incoming files for the test.
    lines = spark.createDataFrame([
        ("/incoming/realtime/news_20250519_17.json", '  {"title": "a", "url": "u"}  '),
        ("/incoming/realtime/news_20250519_17.json", '  {"title": "a", "url": "u"}  '),
        ("/incoming/realtime/news_20250519_17.json", "not json"),
        ("/incoming/news_archive/news_20250517_13.json", '{"title": 5}'),
        ("/incoming/realtime/notes_01.txt", '{"title": "skip"}'),
    ], "file_name string, line string")
    loaded, rejected = lake.migrate_jsonl(lines)
    got = sorted((r.zone, r.title) for r in loaded.collect())
    assert got == [("archive", None), ("realtime", "a"), ("realtime", "a")]
    assert [r.line for r in rejected.collect()] == ["not json"]
    lake.write_migration(loaded, rejected, scratch, "r1")
    assert lake.read_realtime(spark, scratch, "2025-05-19").count() == 2
    assert lake.read_archive(spark, scratch, "2025-05-17").count() == 1
    for version in ("v1", "v2"):
        assert spark.read.json(lake.archive_day(spark, scratch, "2025-05-17", version)["archive"]).count() == 1


def test_scan_json_reads_lines_and_whole_files(spark, scratch):
    # Made-up JSON files for the test.
    with open(f"{scratch}/lines.json", "w", encoding="utf-8") as fh:
        fh.write('{"a": 1, "b": "x"}\n{"a": 2}\n')
    with open(f"{scratch}/doc.json", "w", encoding="utf-8") as fh:
        fh.write('{\n  "a": 3,\n  "b": "가"\n}\n')
    assert sorted(r.a for r in lake.scan_json(spark, f"{scratch}/lines.json").collect()) == [1, 2]
    assert [(r.a, r.b) for r in lake.scan_json(spark, f"{scratch}/doc.json", whole_file=True).collect()] == [(3, "가")]


def test_file_message_stream_has_the_topic_schema(spark, sf01):
    from newsflow.sources.tables import message_stream, table_path
    stream = message_stream(spark, fmt="parquet", path=table_path(sf01, "news_messages")[:-1] + "[t]")
    assert stream.isStreaming and stream.columns == ["msg_id", "topic_partition", "msg_offset", "received_at", "value"]


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_jobs_run_twice_on_one_folder(spark, sf01, scratch):
    for job in (jobs.append_articles, jobs.daily_report, jobs.landing_category_stats, jobs.reindex_all,
                jobs.sync_search_index, jobs.stream_dedupe):
        out = f"{scratch}/{job.__name__}"
        first = _rows(job(spark, sf01, out=out))
        assert first and _rows(job(spark, sf01, out=out)) == first, job.__name__
    index = lake.current_dataset(spark, f"{scratch}/reindex_all", jobs.search_documents(spark, sf01).schema)
    assert index.count() == jobs.scan_articles(spark, sf01).count()
