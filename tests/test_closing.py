"""Closing the finished days of a lake: reports, unreadable lines, late records and interrupted runs."""

import json

import pytest

from newsflow.plans import jobs
from newsflow.sources import closing, lake

CUTOFF = "2025-05-10"


def _line(url):
    return json.dumps({"title": "t", "write_date": "2025-05-05 10:00:00", "category": "AI", "content": "c", "keywords": ["a", "b"], "url": url})


def _add(spark, root, batch, *lines):
    lake.import_lines(spark.createDataFrame(list(lines), "file_name string, line string"), root, batch)


def _held(spark, root):
    return sorted((r.zone, str(r.day), r.records, r.urls) for r in closing.zone_counts(spark, root).collect())


@pytest.fixture
def root(spark, scratch):
    # Made-up lake files: two finished days, an open one, and waiting hours of each zone.
    _add(spark, scratch, "first",
         ("/realtime/news_2025-05-05.json", _line("u1")), ("/realtime/news_2025-05-05.json", _line("u1")),
         ("/realtime/news_2025-05-05.json", "{broken"), ("/realtime/news_2025-05-12.json", _line("u2")),
         ("/news_archive/news_2025-05-05.json", json.dumps({"value": _line("u3")})),
         ("/incoming/realtime/news_20250506_10.json", _line("u4")), ("/incoming/realtime/news_20250512_10.json", _line("u5")),
         ("/incoming/news_archive/news_20250513_10.json", json.dumps({"value": _line("u6")})),
         ("/incoming/realtime/notes_1.txt", _line("u7")))
    return scratch


CLOSED = [("archive", "2025-05-05", 3, 2), ("archive", "2025-05-06", 1, 1), ("archive", "2025-05-13", 1, 1), ("realtime", "2025-05-12", 2, 2)]


def test_finished_days_move_once(spark, root):
    assert closing.close_days(spark, root, CUTOFF, "r1")
    assert _held(spark, root) == CLOSED
    assert not closing.close_days(spark, root, CUTOFF, "r2")
    rejects = spark.read.json(f"{root}/_rejects/closing/run=r1").collect()
    assert [r.line for r in rejects] == ["{broken"] and "2025-05-05" in rejects[0].path
    reports = {(str(r.day), r.section, r.label): r["count"] for r in closing.stored_reports(spark, root).collect()}
    assert {k[0] for k in reports} == {"2025-05-05", "2025-05-06"}
    assert reports["2025-05-05", "total", None] == 3 and reports["2025-05-05", "keyword", "a"] == 3 and reports["2025-05-05", "hour", "10"] == 3


def test_late_records_join_their_archived_day(spark, root):
    closing.close_days(spark, root, CUTOFF, "r1")
    _add(spark, root, "late", ("/realtime/news_2025-05-05.json", _line("u8")))
    assert closing.close_days(spark, root, CUTOFF, "r2")
    assert _held(spark, root) == [("archive", "2025-05-05", 4, 3), *CLOSED[1:]]
    totals = {str(r.day): r["count"] for r in closing.stored_reports(spark, root).where("section = 'total'").collect()}
    assert totals == {"2025-05-05": 4, "2025-05-06": 1}
    merged = lake.archive_day(spark, root, "2025-05-05", "v1")
    assert spark.read.json(merged["archive"]).count() == 4 and _held(spark, root)[0] == ("archive", "2025-05-05", 4, 3)


def test_an_interrupted_run_leaves_the_lake_as_it_was(spark, root, monkeypatch):
    before = _held(spark, root)

    def fail(*_):
        raise OSError("storage is gone")

    with monkeypatch.context() as patched:
        patched.setattr(lake, "complete_run", fail)
        with pytest.raises(OSError):
            closing.close_days(spark, root, CUTOFF, "r1")
    assert _held(spark, root) == before
    closing.close_days(spark, root, CUTOFF, "r2")
    assert _held(spark, root) == CLOSED


def test_the_job_closes_a_lake_again_without_change(spark, sf01, scratch):
    lake.import_lines(jobs.read_table(spark, sf01, "landing_lines"), scratch)
    first = sorted(map(repr, jobs.close_lake_days(spark, sf01, out=scratch).collect()))
    assert first == sorted(map(repr, jobs.close_lake_days(spark, sf01, out=scratch).collect()))
