"""Jobs against their reference SQL run by DuckDB over the same stored tables."""

import math
import os
from datetime import datetime, timezone

import duckdb
import pytest

from pageforge import jobs

CASES = {
    "clean_text": (jobs.clean_text, jobs.CLEANED_BOOK_TEXT_SQL),
    "clean_price": (jobs.clean_price, jobs.PARSED_PRICE_SQL),
    "clean_rating": (jobs.clean_rating, jobs.RATING_WORD_SQL),
    "clean_tags": (jobs.clean_tags, jobs.NORMALISED_TAGS_SQL),
    "state_scan": (jobs.state_scan, jobs.NEWEST_COMMITTED_STATE_SQL),
    "host_fetch_status": (jobs.host_fetch_status, jobs.FETCHES_BY_HOST_STATUS_SQL),
    "select_sources": (jobs.select_sources, jobs.SELECTED_SOURCE_ROWS_SQL),
}

TABLES = ["crawl_sources", "robots_files", "crawl_pages", "raw_books", "raw_quotes", "fingerprint_state", "record_history"]


def norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def rows_of(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    store = os.path.join(data_root, folder)
    job, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{store}/{t}.parquet')")
    expected = rows_of(con.execute(sql).fetchall())
    got = rows_of(tuple(r) for r in job(spark, store).collect())
    assert got == expected
