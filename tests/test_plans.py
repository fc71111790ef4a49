"""Physical-plan properties that matter at scale."""

import os

import pytest

from pageforge import jobs


def plan_of(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["dedup_keep_first", "duplicate_audit", "union_sources", "source_funnel",
                                  "csv_sink"])
def test_no_single_partition_funnel(spark, store, name):
    plan = plan_of(getattr(jobs, name)(spark, store))
    assert "SinglePartition" not in plan


def test_reports_read_only_what_they_need(spark, store):
    for name, unread in (("top_categories", "description_raw"), ("price_stats", "availability_raw"), ("top_tags", "description_raw")):
        assert unread not in plan_of(getattr(jobs, name)(spark, store))


def test_book_conform_stays_in_the_jvm(spark, store):
    plan = plan_of(jobs.conform_books_job(spark, store))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_crawl_lookup_reads_html_only_for_extraction(spark, store):
    from pageforge.plans.crawl import CrawlRun
    from pageforge.sources.tables import Tables

    run = CrawlRun(Tables(spark, store))
    run.items.count()
    plan = run.lookup._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "crawl_pages" in line]
    narrow = [line for line in scans if "fetched_at" in line and "html" not in line]
    with_html = [line for line in scans if "html" in line]
    # every HTML scan is the cached extraction (printed once per use); the fetch choice is narrow
    assert narrow
    assert all("isnotnull(html" in line for line in with_html)
    assert os.path.isdir(store)
