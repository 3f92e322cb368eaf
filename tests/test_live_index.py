"""The search index that follows the stream, against the written rules, for any split into batches."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import rules as R
from newsflow.plans import jobs
from newsflow.sources.tables import message_stream, read_table
from newsflow.streaming import postings


def _expected(messages):
    newest = {}
    for m in messages:
        reason, f = R.check(m.value)
        order = tuple((x is not None, x) for x in (m.received_at, m.topic_partition, m.msg_offset, m.msg_id))
        if not reason and not R.too_long(f) and (f["url"] not in newest or order > newest[f["url"]][0]):
            newest[f["url"]] = order, m.msg_id, f
    return sorted((url, field, term, tf, msg_id) for url, (_, msg_id, f) in newest.items() for field in ("title", "writer", "content")
                  for term, tf in Counter(re.findall(r"[^\W_]+", f[field].lower())).items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_rules(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = sorted(map(tuple, jobs.live_search_index(spark, root).collect()))
    assert got and got == _expected(read_table(spark, root, "news_messages").collect())


def test_order_of_batches_restarts_and_merges_do_not_matter(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(postings, "MERGE_PARTS", 2)
    topic, index = f"{scratch}/topic", f"{scratch}/index"
    messages = read_table(spark, odd, "news_messages")
    first, *rest = messages.randomSplit([1.0] * 4, seed=7)
    first.coalesce(1).write.parquet(topic)
    postings.follow_messages(message_stream(spark, "parquet", path=topic, batch_bytes=1), index)
    for part in rest:
        part.coalesce(1).write.mode("append").parquet(topic)
    before = sorted(map(tuple, postings.live_postings(spark, index).collect()))
    assert before  # searchable between batches
    query = postings.follow_messages(message_stream(spark, "parquet", path=topic, batch_bytes=1), index)
    assert query.lastProgress["batchId"] == 3  # one file a batch
    commits = postings._commits(spark, index)
    assert commits.where("merged").count() >= 1
    want = _expected(messages.collect())
    assert sorted(map(tuple, postings.live_postings(spark, index).collect())) == want
    # A replayed batch and a merge without need change nothing.
    postings.add_batch(spark.createDataFrame([], "url string, " + ", ".join(f"{c} long" for c in postings.ORDER)
                                             + ", title string, writer string, content string"), 3, index)
    postings.merge_parts(spark, index)
    postings.merge_parts(spark, index)
    assert sorted(map(tuple, postings.live_postings(spark, index).collect())) == want


def test_a_large_batch_is_sorted_in_many_tasks(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(postings, "POSTINGS_PER_TASK", 500, raising=False)
    messages = read_table(spark, odd, "news_messages")
    messages.coalesce(1).write.parquet(f"{scratch}/topic")
    postings.follow_messages(message_stream(spark, "parquet", path=f"{scratch}/topic"), f"{scratch}/index")
    want = _expected(messages.collect())
    sizes = [pq.read_metadata(f).num_rows for f in Path(f"{scratch}/index/postings").rglob("*.parquet")]
    assert sum(sizes) == len(want) and max(sizes) <= 1000
    assert sorted(map(tuple, postings.live_postings(spark, f"{scratch}/index").collect())) == want
