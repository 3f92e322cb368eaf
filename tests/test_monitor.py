"""Reports that follow articles through the service, against plain-Python statements of their rules."""

import datetime as dt
import json
from collections import Counter
from itertools import groupby

import pytest

from newsflow.operators import monitor
from newsflow.plans import jobs
from rules import parse_object


def _objects(spark, root):
    rows = jobs._t(spark, root, "news_messages").collect()
    rows.sort(key=lambda r: (r.received_at, r.topic_partition, r.msg_offset, r.msg_id))
    return [(r, obj) for r in rows if (obj := parse_object(r.value)) is not None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_article_revisions(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    by_url = {}
    for r, o in _objects(spark, root):
        if all(isinstance(o.get(f), str) for f in ("url", "title", "content")):
            by_url.setdefault(o["url"], []).append(((o["title"], o["content"]), r.received_at))
    want = set()
    for url, sent in by_url.items():
        runs = [(text, list(run)) for text, run in groupby(sent, key=lambda s: s[0])]
        for n, (text, run) in enumerate(runs):
            until = runs[n + 1][1][0][1] if n + 1 < len(runs) else None
            want.add((url, n + 1, *text, run[0][1], until, len(run)))
    got = [tuple(r) for r in jobs.article_revisions(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collection_losses(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    seen = {}
    for e in jobs.feeds.feed_entries(jobs._t(spark, root, "feed_docs")).collect():
        if e.link and e.link.strip():
            key = (e.source, e.link.strip())
            seen[key] = min(seen.get(key, e.fetched_at), e.fetched_at)
    pages = {r.url for r in jobs._t(spark, root, "article_pages").collect() if r.status == 200 and r.html is not None}
    sent = {o["url"] for _, o in _objects(spark, root) if isinstance(o.get("url"), str)}
    ids = {r.url: str(r.id) for r in jobs._t(spark, root, "article_store").select("url", "id").collect()}
    keys = {r.doc_key for r in jobs._t(spark, root, "index_docs").select("doc_key").collect()}
    want = Counter()
    for (source, url), at in seen.items():
        lost = ("no_page" if url not in pages else "no_message" if url not in sent else "not_stored" if url not in ids
                else "complete" if url in keys or ids[url] in keys else "not_indexed")
        want[source, at.date(), "links"] += 1
        want[source, at.date(), lost] += 1
    got = Counter()
    for r in jobs.collection_losses(spark, root).collect():
        got.update({(r.source, r.day, name): r[name] for name in r.asDict() if name not in ("source", "day")})
    assert +got == want


def test_archive_integrity_counts_lost_doubled_and_unreadable(spark):
    """Made-up runs: the second version of the day lacks record b and holds a twice; the failed run is void."""
    day, at = dt.date(2025, 5, 5), dt.datetime(2025, 5, 6)
    runs = spark.createDataFrame([(1, day, 1, at, at), (2, day, 2, at, at), (3, day, 3, at, None),
                                  (4, dt.date(2025, 5, 6), 1, at, at)], jobs.landing.schemas.ARCHIVE_RUNS)
    a, b, c = (json.dumps({"title": t, "keywords": [t]}) for t in "abc")
    wrapped = json.dumps({"value": json.dumps({"title": "a", "keywords": ["a"], "hour": "10"})})
    lines = spark.createDataFrame([
        (1, "consumed", a), (1, "consumed", "  "), (1, "consumed", "{cut"), (1, "written", a), (2, "consumed", b),
        (2, "consumed", c), (2, "written", a), (2, "written", wrapped), (2, "written", c), (3, "consumed", b),
        (3, "written", b)], "run_id long, kind string, line string")
    got = sorted(tuple(r) for r in monitor.archive_integrity_report(runs, lines).collect())
    assert got == [(day, 2, 3, 3, 1, 1, 1), (dt.date(2025, 5, 6), 1, 0, 0, 0, 0, 0)]


def test_archive_integrity_adds_up(spark, sf01):
    rows = jobs.archive_integrity_report(spark, sf01).collect()
    assert rows and all(r.archived == r.consumed - r.lost + r.surplus for r in rows)
