"""Article table rules, JSON renderings and index upserts on hand-built rows."""

import datetime as dt
import json
import math
import re

import duckdb

from newsflow.operators import  store
from newsflow.plans import jobs
from newsflow.schemas import ARTICLE_STORE


def _article(i, url, **kw):
    # Made-up stored article for the test.
    row = dict(id=i, title="제목", writer="기자", write_date=dt.datetime(2025, 5, 2, 1, 51, 53, 120000),
               category="AI", content="본문", url=url, keywords=["a"], embedding=[0.5, 0.0],
               updated_at=dt.datetime(2025, 5, 12, 11, 50))
    row.update(kw)
    return tuple(row[f.name] for f in ARTICLE_STORE.fields)


def test_json_renderings_round_trip(spark, sf01):
    arts = {r[0]: r for r in duckdb.connect().execute(
        f"SELECT id, title, write_date, category, content, keywords, url FROM '{sf01}/article_store.parquet'").fetchall()}
    for r in jobs.encode_json(spark, sf01).collect():
        obj = json.loads(r.json)
        a = arts[r.id]
        assert set(obj) == {"title", "write_date", "category", "content", "keywords", "url"}
        assert (obj["title"], obj["category"], obj["content"], obj["keywords"], obj["url"]) == (
            a[1], a[3], a[4], a[5], a[6])
        assert obj["write_date"] == a[2].strftime("%Y-%m-%d %H:%M:%S")
        assert "\\u" not in r.json
    for r in jobs.publish_messages(spark, sf01).collect():
        obj = json.loads(r.value)
        assert set(obj) == {"title", "writer", "write_date", "content", "url", "keywords"}
        assert obj["url"] == r.url and obj["keywords"] == []


def test_look_back_is_strict(spark):
    rows = [_article(1, "u1", updated_at=dt.datetime(2025, 5, 12, 11, 50)),
            _article(2, "u2", updated_at=dt.datetime(2025, 5, 12, 11, 50, 0, 1)),
            _article(3, "u3", updated_at=dt.datetime(2025, 5, 13)),
            _article(4, "u4", updated_at=None)]
    got = [r.id for r in store.changed_since(spark.createDataFrame(rows, ARTICLE_STORE), "2025-05-12 12:00:00").collect()]
    assert sorted(got) == [2, 3]
