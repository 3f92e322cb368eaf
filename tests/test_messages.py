"""Message validation, acceptance and topic accounting, checked against plain-Python rules."""

import datetime as dt
import json
from collections import Counter, defaultdict

import duckdb
import pytest

import rules as R
from newsflow.operators import store
from newsflow.plans import jobs
from newsflow.schemas import NEWS_MESSAGES


def _messages(root):
    con = duckdb.connect()
    res = con.execute(f"SELECT * FROM '{root}/news_messages.parquet'")
    names = [d[0] for d in res.description]
    return [dict(zip(names, r)) for r in res.fetchall()]


def _stored_urls(root):
    return {r[0] for r in duckdb.connect().execute(f"SELECT url FROM '{root}/article_store.parquet'").fetchall()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, _messages(root), _stored_urls(root)


def test_validate_messages_matches_rules(spark, folder):
    root, msgs, _ = folder
    got = {r.msg_id: (r.reject_reason, r.title, r.writer, r.content, r.url, r.write_date)
           for r in jobs.validate_messages(spark, root).collect()}
    assert len(got) == len(msgs)
    for m in msgs:
        reason, f = R.check(m["value"])
        want = (reason, *(f[k] if f else None for k in ("title", "writer", "content", "url", "write_date")))
        assert got[m["msg_id"]] == want, (m["msg_id"], m["value"])


def test_enforce_constraints_and_defaults(spark, folder):
    root, msgs, _ = folder
    got = {r.msg_id: r.reject_reason for r in jobs.enforce_constraints(spark, root).collect()}
    defaults = {r.msg_id: r for r in jobs.fill_defaults(spark, root, dim=4).collect()}
    want, want_defaults = {}, {}
    for m in msgs:
        reason, f = R.check(m["value"])
        if reason is None:
            want[m["msg_id"]] = "too_long" if R.too_long(f, include_category=True) else None
            want_defaults[m["msg_id"]] = (f["category"] if f["category"] is not None else "기타",
                                          f["keywords"] if f["keywords"] is not None else [])
    assert got == want
    assert {k: (v.category, list(v.keywords)) for k, v in defaults.items()} == want_defaults
    assert all(list(v.embedding) == [0.0] * 4 for v in defaults.values())


def test_accepted_articles_batch_and_stream_agree_with_rules(spark, folder):
    root, msgs, stored = folder
    want = {u: v[0] for u, v in R.accepted(msgs, stored).items()}
    assert {r.url: r.msg_id for r in jobs.stream_dedupe(spark, root).collect()} == want
    appended = jobs.append_articles(spark, root).collect()
    assert {r.url for r in appended} == set(want)
    max_stored = duckdb.connect().execute(f"SELECT max(id) FROM '{root}/article_store.parquet'").fetchone()[0]
    ids = [r.id for r in appended]
    assert len(set(ids)) == len(ids) and min(ids) > max_stored
    # ids increase with acceptance order
    order = {u: i for i, u in enumerate(sorted(want, key=lambda u: next(
        (m["received_at"], m["topic_partition"], m["msg_offset"]) for m in msgs if m["msg_id"] == want[u])))}
    by_id = sorted(appended, key=lambda r: r.id)
    assert [order[r.url] for r in by_id] == sorted(order[r.url] for r in by_id)


def test_route_rejects_and_outcomes(spark, folder):
    root, msgs, stored = folder
    want = {}
    for m in msgs:
        reason, f = R.check(m["value"])
        if reason:
            want[m["msg_id"]] = reason
        elif R.too_long(f):
            want[m["msg_id"]] = "too_long"
    got = {r.msg_id: r.reason for r in jobs.route_rejects(spark, root).collect()}
    assert got == want
    accepted = R.accepted(msgs, stored)
    first_ids = {v[0] for v in accepted.values()}
    outcomes = Counter()
    for m in msgs:
        reason, f = R.check(m["value"])
        if reason is None and R.too_long(f):
            reason = "too_long"
        if reason is None:
            reason = ("already_stored" if f["url"] in stored else
                      "accepted" if m["msg_id"] in first_ids else "duplicate")
        outcomes[(m["received_at"].date(), reason)] += 1
    got_counts = {(r.received_day, r.outcome): r.messages for r in jobs.ingest_outcome_counts(spark, root).collect()}
    assert got_counts == dict(outcomes)
    assert sum(got_counts.values()) == len(msgs)


def test_lateness_volume_and_hourly(spark, folder):
    root, msgs, stored = folder
    accepted = R.accepted(msgs, stored)
    per_day = defaultdict(lambda: [0, 0, 0])
    volume = Counter()
    hourly = Counter()
    routed = {}
    for url, (_, f, received) in accepted.items():
        day, rday = f["write_date"].date(), received.date()
        late = rday > day
        routed[url] = (day, rday, late)
        per_day[day][0] += 1
        if late:
            per_day[day][1] += 1
            per_day[day][2] = max(per_day[day][2], (rday - day).days)
        host = url.split("://", 1)[1].split("/", 1)[0].split(":")[0].lower() if "://" in url else None
        volume[(host or None, day)] += 1
        hourly[(day, f["write_date"].hour)] += 1
    got = {r.landing_day: [r.articles, r.late, r.max_days_late] for r in jobs.late_arrival_report(spark, root).collect()}
    assert got == {k: v for k, v in per_day.items()}
    assert {(r.host, r.day): r.articles for r in jobs.publisher_daily_volume(spark, root).collect()} == dict(volume)
    assert {r.url: (r.landing_day, r.received_day, r.late)
            for r in jobs.route_late_articles(spark, root).collect()} == routed
    assert {(r.day, r.hour): r.articles
            for r in jobs.stream_hourly_article_counts(spark, root).collect()} == dict(hourly)


def test_object_message_jobs(spark, folder):
    root, msgs, stored = folder
    objs = [(m, R.parse_object(m["value"])) for m in msgs]
    objs = [(m, o) for m, o in objs if o is not None]
    cats = {m["msg_id"]: o["category"] for m, o in objs if isinstance(o.get("category"), str)}
    got = {r.msg_id: (r.raw, r.category) for r in jobs.coerce_category(spark, root).collect()}
    labels = ("AI", "빅데이터", "블록체인", "사물인터넷", "클라우드", "로봇", "자율주행", "반도체",
              "스타트업", "핀테크", "보안", "메타버스", "양자컴퓨팅", "AR/VR", "기타")
    assert got == {k: (v, v.strip() if v.strip() in labels else "기타") for k, v in cats.items()}
    titles = {m["msg_id"]: " ".join(o["title"].split()) for m, o in objs if isinstance(o.get("title"), str)}
    assert {r.msg_id: r.title for r in jobs.normalize_whitespace(spark, root).collect()} == titles
    urls = {o["url"] for _, o in objs if isinstance(o.get("url"), str)}
    store_ids = dict(duckdb.connect().execute(f"SELECT url, id FROM '{root}/article_store.parquet'").fetchall())
    assert {r.url: r.id for r in jobs.lookup_urls(spark, root).collect()} == {u: store_ids.get(u) for u in urls}
    per_url = defaultdict(list)
    for m, o in objs:
        if isinstance(o.get("url"), str):
            per_url[o["url"]].append((m["received_at"], o.get("content") if isinstance(o.get("content"), str) else None))
    want = {u: (len(v), len({c for _, c in v if c is not None}), min(t for t, _ in v), max(t for t, _ in v))
            for u, v in per_url.items() if len(v) >= 2}
    got = {r.url: (r.messages, r.bodies, r.first_received, r.last_received)
           for r in jobs.message_resend_stats(spark, root).collect()}
    assert got == want
    groups = defaultdict(set)
    for _, o in objs:
        if isinstance(o.get("url"), str) and isinstance(o.get("content"), str):
            groups[o["content"]].add(o["url"])
    want_groups = {(u, min(us), len(us)) for us in groups.values() if len(us) >= 2 for u in us}
    got_groups = {(r.url, r.group_url, r.n_urls) for r in jobs.duplicate_content_groups(spark, root).collect()}
    assert got_groups == want_groups


# Made-up messages for the test: each exercises one validation rule.
ODD_MESSAGES = [
    (1, None, "null_value"),
    (2, '{"title": "a", "title": "b", "writer": "w", "write_date": "2025-05-01 10:00:00", "content": "c", "url": "u"}',
     "bad_json"),
    (3, '﻿{"title": "a", "writer": "w", "write_date": "2025-05-01 10:00:00", "content": "c", "url": "u"}',
     "bad_json"),
    (4, '{"title": "a", "writer": "w", "write_date": "2025-05-01 10:00:00", "content": "c", "url": "u"} {"x": 1}',
     "bad_json"),
    (5, '["not", "an", "object"]', "bad_json"),
    (6, '{"title": "a", "write_date": "2025-05-01 10:00:00", "content": "c", "url": "u"}', "missing_field"),
    (7, '{"title": 5, "writer": "w", "write_date": "2025-05-01 10:00:00", "content": "c", "url": "u"}', "wrong_type"),
    (8, '{"title": "a", "writer": "w", "write_date": "2025-05-01 10:00:00", "content": "c", "url": "u", '
        '"keywords": null}', "wrong_type"),
    (9, '{"title": "a", "writer": "w", "write_date": "2025-05-01 10:00:00", "content": "c", "url": "u", '
        '"keywords": ["a", 1]}', "wrong_type"),
    (10, '{"title": "a", "writer": "w", "write_date": "2025-02-30 10:00:00", "content": "c", "url": "u"}', "bad_date"),
    (11, '{"title": "a", "writer": "w", "write_date": 1746000000, "content": "c", "url": "u"}', "wrong_type"),
    (12, '{"title": "", "writer": "w", "write_date": "2025-05-01T10:00:00+09:00", "content": "c", "url": "u", '
         '"extra": {"k": 1}, "category": null}', None),
    (13, '{"title": "a", "writer": "w", "write_date": "2025-05-01 10:00", "content": "c", "url": "u"}', "bad_date"),
    (14, '{"title": "a", "writer": "w", "write_date": "2025-05-01T23:59:59Z", "content": "c", "url": "u", '
         '"category": 3}', "wrong_type"),
]


def test_first_valid_copy_wins_and_hot_url(spark):
    good = '{{"title": "t{0}", "writer": "w", "write_date": "2025-05-01 10:00:00", "content": "c", "url": "{1}"}}'
    rows = [(0, 0, 0, dt.datetime(2025, 5, 1, 1), '{"title": 1}'),
            (1, 0, 1, dt.datetime(2025, 5, 1, 2), good.format(1, "https://a.example/x")),
            (2, 1, 0, dt.datetime(2025, 5, 1, 2), good.format(2, "https://a.example/x")),
            (3, 0, 2, dt.datetime(2025, 5, 1, 3), good.format(3, "https://a.example/x#top"))]
    # a hot URL: many copies after the first
    rows += [(100 + i, 1, 1 + i, dt.datetime(2025, 5, 2), good.format(100 + i, "https://a.example/hot"))
             for i in range(300)]
    df = spark.createDataFrame(rows, NEWS_MESSAGES)
    stored = spark.createDataFrame([("https://a.example/old",)], "url string")
    got = {r.url: r.msg_id for r in store.accepted_articles(df, stored).collect()}
    assert got == {"https://a.example/x": 1, "https://a.example/x#top": 3, "https://a.example/hot": 100}
    outcomes = Counter(r.outcome for r in store.message_outcomes(df, stored).collect())
    assert outcomes == {"accepted": 3, "duplicate": 300, "missing_field": 1}
