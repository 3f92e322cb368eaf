"""Feeds, page extraction, paragraph filters and dates on small hand-built inputs."""

import datetime as dt
import xml.etree.ElementTree as ET

import duckdb
from pyspark.sql import functions as F

from newsflow.config import CIRCUITNEWS, ECONHERALD, TECHDAILY
from newsflow.functions import dates
from newsflow.operators import html
from newsflow.plans import jobs

# Made-up feed documents for the test (one well-formed, one cut off mid-transfer).
FEED = """<?xml version="1.0" encoding="UTF-8"?>
<rss version="2.0" xmlns:dc="http://purl.org/dc/elements/1.1/"><channel><title>t</title>
<item><title><![CDATA[ 첫 기사 &amp; ]]></title><link> https://x.example/1 </link><author>김 기자</author>
<pubDate>2025-05-01 05:38:24</pubDate></item>
<item><title>둘</title><link>https://x.example/2</link><dc:creator></dc:creator></item>
<item><title>셋</title><link>https://x.example/1</link><pubDate>Mon, 26 May 2025 08:30:00 +0900</pubDate></item>
</channel></rss>"""
BROKEN = FEED[:200]


def test_feed_entries_match_elementtree_on_tables(spark, sf01):
    got = {(r.feed_id, r.pos): (r.link, r.title, r.author, r.published)
           for r in jobs.feed_entries(spark, sf01).collect()}
    want = {}
    for fid, xml in duckdb.connect().execute(f"SELECT feed_id, xml FROM '{sf01}/feed_docs.parquet'").fetchall():
        try:
            root = ET.fromstring(xml)
        except ET.ParseError:
            continue
        for pos, item in enumerate(root.find("channel").findall("item")):
            def text(tag):
                el = item.find(tag)
                return None if el is None else "".join(el.itertext()).strip()
            author = text("author")
            if author is None:
                author = text("{http://purl.org/dc/elements/1.1/}creator")
            want[(fid, pos)] = (text("link"), text("title"), author, text("pubDate"))
    assert got == want


def test_first_entry_per_link_and_latest_page(spark, sf01):
    entries = jobs.feed_entries(spark, sf01).collect()
    fetched = dict(duckdb.connect().execute(f"SELECT feed_id, fetched_at FROM '{sf01}/feed_docs.parquet'").fetchall())
    first = {}
    for e in sorted(entries, key=lambda e: (fetched[e.feed_id], e.feed_id, e.pos)):
        first.setdefault((e.source, e.link), (e.feed_id, e.pos))
    got = {(r.source, r.link): (r.feed_id, r.pos) for r in jobs.dedupe_links(spark, sf01).collect()}
    assert got == first
    pages = duckdb.connect().execute(
        f"SELECT url, page_id, fetched_at FROM '{sf01}/article_pages.parquet' WHERE status = 200 AND html IS NOT NULL"
    ).fetchall()
    best = {}
    for url, pid, ts in pages:
        if url not in best or (ts, pid) > best[url][1]:
            best[url] = (pid, (ts, pid))
    want = {k: best[k[1]][0] for k in first if k[1] in best}
    assert {(r.source, r.link): r.page_id for r in jobs.attach_pages(spark, sf01).collect()} == want


def test_block_extraction_rules():
    prof = TECHDAILY
    page = ('<div id="article-view-content-div"><div><p>T</p></div>'
            '<p>a <b>b</b> c</p><div class="article_ad">ad</div><script>var s = "</p>";</script></div>')
    assert html.extract(page, prof.mode, prof.containers, prof.noise, prof.paragraphs) == ["T", "T", "abc"]
    unclosed = '<div id="article-view-content-div"><p>one<p>two</div>'
    assert html.extract(unclosed, prof.mode, prof.containers, prof.noise, prof.paragraphs) == ["onetwo", "two"]
    assert html.extract("<p>no container</p>", prof.mode, prof.containers, prof.noise, prof.paragraphs) is None


def test_structured_extraction_rules():
    prof = ECONHERALD
    page = '<div id="newsView"><p>box</p></div><div class="article-body"><p>body</p><p></p></div>'
    assert html.extract(page, prof.mode, prof.containers, prof.noise, prof.paragraphs) == ["body"]
    loose = '<div class="article-body"><p></p>line one<br>line two</div>'
    assert html.extract(loose, prof.mode, prof.containers, prof.noise, prof.paragraphs) == []
    lines = '<div class="article-text">line one<br/>line &amp; two</div>'
    assert html.extract(lines, prof.mode, prof.containers, prof.noise, prof.paragraphs) == ["line one", "line & two"]


def test_line_extraction_rules():
    prof = CIRCUITNEWS
    page = ('<div class="article_body" id="articleBody">a<br>b <b>c</b>\n d&nbsp;'
            '<div class="ad_newsroom1234">ad</div><style>x</style></div>')
    assert html.extract(page, prof.mode, prof.containers, prof.noise, prof.paragraphs) == ["a", "b", "c", "d"]


def test_publication_dates(spark):
    df = spark.createDataFrame(
        [(None, "strict"), ("2025-05-26 08:30:00", "strict"), ("Mon, 26 May 2025 08:30:00 +0900", "strict"),
         ("Mon, 26 May 2025 08:30:00 +0900", "lenient"), ("2025-05-26T23:10:00+09:00", "lenient"),
         ("junk", "lenient")], "p string, mode string")
    got = [r.d for r in df.select(dates.parse_published(F.col("p"), F.col("mode"), "2025-06-01 00:00:00")
                                  .alias("d")).collect()]
    assert got == [dt.datetime(2025, 1, 1), dt.datetime(2025, 5, 26, 8, 30), dt.datetime(2025, 6, 1),
                   dt.datetime(2025, 5, 26, 8, 30), dt.datetime(2025, 5, 26, 23, 10), None]
    hours = spark.createDataFrame([("2025-05-26 08:30:00",), ("2025-05-26",), (None,)], "w string")
    assert [r.h for r in hours.select(dates.hour_of(F.col("w")).alias("h")).collect()] == ["08", "", None]


def test_collection_job_messages(spark, sf01):
    msgs = jobs.collect_feed_messages(spark, sf01).collect()
    assert msgs, "collection produced no messages"
    for m in msgs:
        assert m.keywords == [] and m.content and m.url and m.write_date
        assert len(m.content) >= 50


def _python_published(source, text, now=dt.datetime(2025, 6, 1)):
    import email.utils
    if text is None:
        return dt.datetime(2025, 1, 1)
    if source == "techdaily":
        try:
            if len(text) != 19:
                raise ValueError(text)
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return now
    try:
        return email.utils.parsedate_to_datetime(text).replace(tzinfo=None)
    except (TypeError, ValueError):
        pass
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).replace(tzinfo=None)
    except ValueError:
        return None


def test_publication_dates_and_feed_lag_match_python(spark, sf01):
    entries = jobs.feed_entries(spark, sf01).collect()
    got = {(r.feed_id, r.pos): r.write_date for r in jobs.parse_published(spark, sf01).collect()}
    assert got == {(e.feed_id, e.pos): _python_published(e.source, e.published) for e in entries}
    fetched = dict(duckdb.connect().execute(f"SELECT feed_id, fetched_at FROM '{sf01}/feed_docs.parquet'").fetchall())
    first = {}
    for e in sorted(entries, key=lambda e: (fetched[e.feed_id], e.feed_id, e.pos)):
        pub = None if e.published is None else _python_published(e.source, e.published, now=None)
        if pub is not None:
            first.setdefault((e.source, e.link), (fetched[e.feed_id] - pub).total_seconds() / 60)
    want = {}
    for (source, _), lag in first.items():
        want.setdefault(source, []).append(lag)
    rows = {r.source: r for r in jobs.feed_lag(spark, sf01).collect()}
    assert set(rows) == set(want)
    for source, lags in want.items():
        assert rows[source].items == len(lags)
        assert abs(rows[source].avg_lag_minutes - sum(lags) / len(lags)) < 1e-6
        assert abs(rows[source].max_lag_minutes - max(lags)) < 1e-6


def test_bare_less_than_and_deep_pages():
    """Made-up pages: text with a bare "<", and more unclosed paragraphs than Python can recurse into."""
    from newsflow.operators.html import extract
    page = "<div id='a'>3 < 5 &amp; 7<br>next<!-- x -->part</div>"
    assert extract(page, "lines", ("#a",), (), ()) == ["3 < 5 & 7", "next", "part"]
    deep = "<div id='a'>" + "<p>x" * 3000 + "</div>"
    assert extract(deep, "lines", ("#a",), (), ()) == ["x"] * 3000
