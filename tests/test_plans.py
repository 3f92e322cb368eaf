"""Physical plans: filters and projections reach the scan, built-in paths stay in the JVM,
hot groups are limited before the shuffle."""

from newsflow.operators import report
from newsflow.plans import jobs
from newsflow.sources import landing

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_and_pruning_reach_the_scan(spark, sf01):
    records = landing.scan_day(jobs._t(spark, sf01, "landing_lines"), "2025-05-14")
    plan = _plan(report.daily_report(records, "2025-05-14"))
    assert "PushedFilters: [IsNotNull(file_name), EqualTo(file_name,/realtime/news_2025-05-14.json)]" in plan
    listing = _plan(jobs.list_articles(spark, sf01))
    assert "ReadSchema: struct<id:bigint,title:string,write_date:timestamp_ntz,url:string>" in listing


def test_built_in_paths_have_no_python(spark, sf01):
    for name in ("daily_report", "validate_messages", "search_articles", "keyword_counts",
                 "ingest_outcome_counts", "similar_articles", "build_postings"):
        df = getattr(jobs, name)(spark, sf01)
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), name


def test_no_cartesian_products(spark, sf01):
    for name in ("similar_articles", "search_articles", "related_by_keywords", "keyword_partial_search",
                 "similar_pairs_approx", "index_consistency_check", "extract_keywords"):
        plan = _plan(getattr(jobs, name)(spark, sf01))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
