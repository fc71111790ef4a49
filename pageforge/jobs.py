"""Named jobs over a store folder: each takes ``(spark, tables_dir)`` and
returns the DataFrame of one report or dataset.

These are the entry points a scheduler or notebook calls.  They read the
stored tables lazily, so Catalyst prunes every scan to the columns the job
needs.  Parameters that a deployment would set (run time, robots agent,
selected kinds, page cap) have defaults matching the documented examples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageforge import RUN_TS_DEFAULT
from pageforge.functions import text as tx
from pageforge.functions.times import stamp_time, utc_text
from pageforge.functions.urls import normalize_url, normalize_url_with_base
from pageforge.operators import funnel as fn
from pageforge.operators import incremental as inc
from pageforge.operators import profile as pf
from pageforge.operators import requests as rq
from pageforge.operators.conform import conform_books, conform_quotes
from pageforge.operators.dedup import ORD_COLUMNS, first_order, later_occurrences
from pageforge.operators.sinks import read_csv_lines, write_records_csv
from pageforge.plans import records as R
from pageforge.plans.custom import CustomRun
from pageforge.schema import RECORD_COLUMNS
from pageforge.session import session_tz, stored
from pageforge.sources.specs import ALBUMS
from pageforge.sources.tables import Tables

AGENT_DEFAULT = "archivist/2.1"
POS = ["seed_url", "page_no", "pos"]


# --- column cleaners over raw rows ------------------------------------------


# Reference SQL (DuckDB) for clean_text: whitespace-cleaned book text columns.
CLEANED_BOOK_TEXT_SQL = r"""
SELECT seed_url, page_no, pos,
       nullif(trim(regexp_replace(title, '[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), ' '), '') AS title,
       nullif(trim(regexp_replace(category_raw, '[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), ' '), '') AS category,
       nullif(trim(regexp_replace(availability_raw, '[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), ' '), '') AS availability,
       nullif(trim(regexp_replace(description_raw, '[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), ' '), '') AS description
FROM raw_books
"""


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace-cleaned text columns of raw book rows."""
    b = Tables(spark, tables_dir).raw_books
    return b.select(
        *POS,
        tx.clean_text("title").alias("title"),
        tx.clean_text("category_raw").alias("category"),
        tx.clean_text("availability_raw").alias("availability"),
        tx.clean_text("description_raw").alias("description"),
    )


def strip_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote text with outer quote marks removed."""
    q = Tables(spark, tables_dir).raw_quotes
    return q.select(*POS, tx.strip_quotes("quote_raw").alias("text"))


# Reference SQL (DuckDB) for clean_price: first unsigned decimal, half-even to cents.
PARSED_PRICE_SQL = r"""
SELECT seed_url, page_no, pos,
       CAST(round_even(TRY_CAST(nullif(regexp_extract(replace(price_raw, ',', ''), '([0-9]+(\.[0-9]+)?)', 1), '')
                                AS DECIMAL(38, 18)), 2) AS DOUBLE) AS price
FROM raw_books
"""


def clean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed book prices."""
    b = Tables(spark, tables_dir).raw_books
    return b.select(*POS, tx.clean_price("price_raw").alias("price"))


# Reference SQL (DuckDB) for clean_rating: the first letter run that names 1..5.
RATING_WORD_SQL = r"""
SELECT seed_url, page_no, pos,
       CAST(list_position(['one', 'two', 'three', 'four', 'five'],
            list_filter(regexp_extract_all(lower(rating_raw), '[a-z]+'),
                        lambda x: x IN ('one', 'two', 'three', 'four', 'five'))[1]) AS INTEGER) AS rating
FROM raw_books
"""


def clean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed book ratings 1..5."""
    b = Tables(spark, tables_dir).raw_books
    return b.select(*POS, tx.clean_rating("rating_raw").alias("rating"))


# Reference SQL (DuckDB) for clean_tags: cleaned, lower-cased, distinct, sorted, joined.
NORMALISED_TAGS_SQL = r"""
SELECT seed_url, page_no, pos,
       nullif(array_to_string(list_sort(list_distinct(list_filter(
           list_transform(tags_raw, lambda x: lower(nullif(trim(regexp_replace(x, '[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), ' '), ''))),
           lambda x: x IS NOT NULL))), ';'), '') AS tags
FROM raw_quotes
"""


def clean_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised quote tag strings."""
    q = Tables(spark, tables_dir).raw_quotes
    return q.select(*POS, tx.clean_tags("tags_raw").alias("tags"))


def normalize_url_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book product URLs (no base) and quote author URLs resolved against their page."""
    t = Tables(spark, tables_dir)
    books = t.raw_books.select(
        F.lit("books").alias("table"), *POS, normalize_url("source_url").alias("url"), F.lit(False).alias("error")
    )
    resolved = normalize_url_with_base("author_url", "source_url")
    quotes = t.raw_quotes.select(
        F.lit("quotes").alias("table"), *POS, resolved.url.alias("url"), resolved.error.alias("error")
    )
    return books.unionByName(quotes)


def stamp_time_job(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """The run stamp on every raw row, as timestamp and as text."""
    t = Tables(spark, tables_dir)
    tz = session_tz(spark)
    ts = stamp_time(run_ts)

    def stamped(df, name):
        return df.select(F.lit(name).alias("table"), *POS, ts.alias("scraped_at")).withColumn(
            "scraped_at_text", utc_text("scraped_at", tz)
        )

    return stamped(t.raw_books, "books").unionByName(stamped(t.raw_quotes, "quotes"))


def normalize_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate-key text of book titles."""
    b = Tables(spark, tables_dir).raw_books
    return b.select(*POS, tx.normalize_key("title").alias("key"))


# --- conformed and validated records ----------------------------------------


def _annotated(spark, tables_dir, run_ts=RUN_TS_DEFAULT):
    return R.annotated_raw(Tables(spark, tables_dir), run_ts)


def fingerprint(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Duplicate key of every conformed raw row."""
    a = _annotated(spark, tables_dir, run_ts)
    return a.select("table", *POS, "source", "fingerprint")


def conform_books_job(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Raw book rows as canonical records."""
    df = conform_books(Tables(spark, tables_dir).raw_books, run_ts)
    return df.select(*POS, *RECORD_COLUMNS)


def conform_quotes_job(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Raw quote rows as canonical records, with the cleaning error flag."""
    df = conform_quotes(Tables(spark, tables_dir).raw_quotes, run_ts)
    return df.select(*POS, "cleaning_error", *RECORD_COLUMNS)


def validate_job(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Ordered reason codes of every conformed record."""
    a = _annotated(spark, tables_dir, run_ts)
    return a.select("table", *POS, "source", "reasons")


def quarantine_job(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Every conformed record with its reasons and valid flag."""
    a = _annotated(spark, tables_dir, run_ts)
    return a.select("table", *POS, "reasons", (F.size("reasons") == 0).alias("valid"), *RECORD_COLUMNS)


def _kept(spark, tables_dir, run_ts=RUN_TS_DEFAULT, columns=RECORD_COLUMNS):
    return R.kept_records(_annotated(spark, tables_dir, run_ts), columns=columns)


def dedup_keep_first(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """First valid record per fingerprint in record order."""
    k = _kept(spark, tables_dir, run_ts)
    return k.select("fingerprint", *POS, *RECORD_COLUMNS)


def duplicate_audit(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Every later occurrence of a fingerprint among valid records."""
    v = R.valid(_annotated(spark, tables_dir, run_ts))
    columns = dict.fromkeys(["fingerprint", *ORD_COLUMNS, *RECORD_COLUMNS])
    return later_occurrences(stored(v.select(*columns))).select(
        "fingerprint", *POS, F.col("occurrence").cast("int").alias("occurrence"), *RECORD_COLUMNS
    )


def duplicate_groups(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Per repeated fingerprint: copies, distinct spellings and the kept row's position."""
    v = R.valid(_annotated(spark, tables_dir, run_ts))
    firsts = first_order(v)
    spellings = v.groupBy("fingerprint").agg(
        F.count_distinct("name_or_title").alias("spellings"), F.min("source").alias("source")
    )
    g = firsts.where(F.col("copies") > 1).join(spellings, "fingerprint")
    return g.select(
        "fingerprint",
        "source",
        F.col("copies").cast("long"),
        F.col("spellings").cast("long"),
        F.col("_first.seed_url").alias("kept_seed_url"),
        F.col("_first.page_no").alias("kept_page_no"),
        F.col("_first.pos").alias("kept_pos"),
    )


def union_sources(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """All conformed records numbered in declared source order."""
    a = _annotated(spark, tables_dir, run_ts)
    return fn.union_sources(a)


# --- funnel ------------------------------------------------------------------


def source_funnel(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Per-source funnel counts."""
    t = Tables(spark, tables_dir)
    return fn.source_funnel(R.annotated_raw(t, run_ts), t.crawl_sources)


def reject_reasons(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Rejected-row counts per source and reason."""
    return fn.reject_reasons(_annotated(spark, tables_dir, run_ts))


def reconcile_totals(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Grand totals of the funnel and whether they reconcile."""
    return fn.reconcile_totals(source_funnel(spark, tables_dir, run_ts))


# Reference SQL (DuckDB) for select_sources with the books kind selected.
SELECTED_SOURCE_ROWS_SQL = r"""
WITH labels AS (SELECT source FROM raw_books UNION ALL SELECT source FROM raw_quotes),
counted AS (SELECT source, count(*) AS n FROM labels WHERE source IS NOT NULL GROUP BY source)
SELECT c.source, c.kind, c.kind IN ('books') AS selected,
       CAST(CASE WHEN c.kind IN ('books') THEN coalesce(counted.n, 0) ELSE 0 END AS BIGINT) AS rows
FROM crawl_sources c LEFT JOIN counted ON counted.source = c.source
"""


def select_sources(spark: SparkSession, tables_dir: str, kinds=("books",)) -> DataFrame:
    """Which catalogue sources a run restricted to ``kinds`` covers, and their rows."""
    t = Tables(spark, tables_dir)
    labels = t.raw_books.select("source").unionByName(t.raw_quotes.select("source"))
    return fn.select_sources(labels, t.crawl_sources, kinds)


# --- profile of kept records -------------------------------------------------


def _kind(df, kind):
    return df.where(F.col("source_kind") == kind)


def null_profile(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Null-or-empty counts per canonical column of kept records."""
    return pf.null_profile(_kept(spark, tables_dir, run_ts))


def null_profile_by_source(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Null-or-empty counts per source and canonical column."""
    return pf.null_profile(_kept(spark, tables_dir, run_ts), group_cols=["source"])


def price_stats(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Price statistics of kept books."""
    books = _kind(_kept(spark, tables_dir, run_ts, ["price"]), "books").where(F.col("price").isNotNull())
    return pf.price_stats(books)


def category_price_summary(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Per source and category: counts and price statistics of kept books."""
    return pf.category_price_summary(_kind(_kept(spark, tables_dir, run_ts, ["source", "category", "price"]), "books"))


def rating_histogram(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Kept books per rating 1..5."""
    return pf.rating_histogram(_kind(_kept(spark, tables_dir, run_ts, ["rating"]), "books"))


def distinct_counts(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Record counts per kind and distinct categories, authors and tags."""
    return pf.distinct_counts(_kept(spark, tables_dir, run_ts, ["category", "author", "tags"]))


def top_categories(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT, k: int = 10) -> DataFrame:
    """Most frequent categories of kept books."""
    books = _kind(_kept(spark, tables_dir, run_ts, ["category"]), "books")
    return pf.top_k(pf.category_values(books), "category", k)


def top_authors(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT, k: int = 10) -> DataFrame:
    """Most frequent authors of kept quotes."""
    quotes = _kind(_kept(spark, tables_dir, run_ts, ["author"]), "quotes")
    return pf.top_k(pf.author_values(quotes), "author", k)


def top_tags(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT, k: int = 10) -> DataFrame:
    """Most frequent tags of kept quotes."""
    quotes = _kind(_kept(spark, tables_dir, run_ts, ["tags"]), "quotes")
    return pf.top_k(pf.tag_values(quotes), "tag", k)


def approx_distinct_counts(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Sketch-based distinct counts of kept records."""
    return pf.approx_distinct_counts(_kept(spark, tables_dir, run_ts, ["category", "author", "tags"]))


def approx_price_quantiles(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Approximate price quantiles of kept books."""
    return pf.approx_price_quantiles(_kind(_kept(spark, tables_dir, run_ts, ["price"]), "books"))


def approx_top_tags(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Top tags of kept quotes with bounded count error."""
    return pf.approx_top_tags(_kind(_kept(spark, tables_dir, run_ts, ["tags"]), "quotes"))


def quality_report(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Missing values, prices, ratings, categories, authors and tags of kept records in one row."""
    path = _scratch(spark, "kept")
    _kept(spark, tables_dir, run_ts).select("source_kind", "fingerprint", *RECORD_COLUMNS).write.parquet(path)
    return pf.quality_report(spark.read.parquet(path))


# --- comparison with earlier runs -------------------------------------------


# Reference SQL (DuckDB) for state_scan: fingerprints of each source's newest committed run.
NEWEST_COMMITTED_STATE_SQL = r"""
WITH committed AS (SELECT * FROM fingerprint_state WHERE committed),
newest AS (
    SELECT source, run_id FROM (
        SELECT source, run_id,
               row_number() OVER (PARTITION BY source ORDER BY saved_at DESC, run_id DESC) AS rn
        FROM committed) WHERE rn = 1)
SELECT DISTINCT c.source, c.fingerprint, c.run_id
FROM committed c JOIN newest n ON c.source = n.source AND c.run_id = n.run_id
"""


def state_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each source's newest committed run."""
    return inc.state_scan(Tables(spark, tables_dir).fingerprint_state)


def new_records(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Kept records not in their source's last committed state."""
    kept = _kept(spark, tables_dir, run_ts)
    prev = state_scan(spark, tables_dir)
    return inc.new_records(kept, prev).select("fingerprint", *RECORD_COLUMNS)


def snapshot_diff(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """New, unchanged and vanished fingerprint counts against the last state."""
    kept = _kept(spark, tables_dir, run_ts)
    return inc.snapshot_diff(kept, state_scan(spark, tables_dir))


def upsert_history(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """The history table after merging this run's kept records."""
    t = Tables(spark, tables_dir)
    merged = inc.upsert_history(t.record_history, _kept(spark, tables_dir, run_ts), run_ts)
    return inc.history_columns(merged)


def price_changes(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Kept books whose price moved since the history table was written."""
    return inc.price_changes(_kept(spark, tables_dir, run_ts), Tables(spark, tables_dir).record_history)


def history_gone(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """History records missing from this run."""
    return inc.history_gone(Tables(spark, tables_dir).record_history, _kept(spark, tables_dir, run_ts), run_ts)


# --- sinks ---------------------------------------------------------------------


def csv_sink(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Write the dataset CSV in record order and read its data lines back, numbered."""
    path = _scratch(spark, "dataset")
    write_records_csv(_kept(spark, tables_dir, run_ts), path, session_tz(spark), ORD_COLUMNS)
    return read_csv_lines(spark, path)


# --- stored pages: lookup, robots, extraction, walks ---------------------------


def _crawl(spark, tables_dir, user_agent=AGENT_DEFAULT, page_cap=None):
    from pageforge.plans.crawl import CrawlRun

    return CrawlRun(Tables(spark, tables_dir), user_agent, page_cap_override=page_cap)


def page_lookup(spark: SparkSession, tables_dir: str, user_agent=AGENT_DEFAULT) -> DataFrame:
    """Outcome of every stored URL and every source seed: ok, missing, failed or blocked."""
    from pageforge.operators.crawl import page_lookup as lookup

    t = Tables(spark, tables_dir)
    wanted = t.crawl_pages.select("url").unionByName(t.crawl_sources.select(F.col("seed_url").alias("url")))
    return lookup(wanted, t.crawl_pages, t.robots_files, user_agent)


def robots_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule rows of every fetched robots file."""
    from pageforge.operators.robots import robots_rules as rules

    return rules(Tables(spark, tables_dir).robots_files)


def robots_filter(spark: SparkSession, tables_dir: str, user_agent=AGENT_DEFAULT) -> DataFrame:
    """Allowed or blocked, per distinct stored URL."""
    from pageforge.operators.robots import robots_filter as rf

    t = Tables(spark, tables_dir)
    return rf(t.crawl_pages.select("url"), t.robots_files, user_agent)


def _good_items(run, item):
    from pageforge.sources.extract import items_of

    good = run.lookup.where(F.col("outcome") == "ok").select("page_id")
    return items_of(run.items, item).join(good, "page_id", "left_semi")


def extract_books(spark: SparkSession, tables_dir: str, user_agent=AGENT_DEFAULT) -> DataFrame:
    """Book containers of every good stored page."""
    run = _crawl(spark, tables_dir, user_agent)
    return _good_items(run, "book").select(
        "page_id", "pos", "title", "source_url", "price_raw", "rating_raw", "availability_raw"
    )


def extract_quotes(spark: SparkSession, tables_dir: str, user_agent=AGENT_DEFAULT) -> DataFrame:
    """Quote containers of every good stored page."""
    run = _crawl(spark, tables_dir, user_agent)
    return _good_items(run, "quote").select(
        "page_id", "pos", "quote_raw", "author_raw", "tags_raw", "author_url", "source_url"
    )


def extract_links(spark: SparkSession, tables_dir: str, user_agent=AGENT_DEFAULT) -> DataFrame:
    """Next and category links of every good stored page."""
    run = _crawl(spark, tables_dir, user_agent)
    nxt = _good_items(run, "next").select("page_id", F.lit("next").alias("kind"), F.lit(0).alias("link_pos"), "anchor", "target")
    cat = _good_items(run, "category").select("page_id", F.lit("category").alias("kind"), F.col("pos").alias("link_pos"), "anchor", "target")
    return nxt.unionByName(cat)


def extract_detail(spark: SparkSession, tables_dir: str, user_agent=AGENT_DEFAULT) -> DataFrame:
    """Product description of every good stored page (null when it has none)."""
    from pageforge.sources.extract import items_of

    run = _crawl(spark, tables_dir, user_agent)
    good = run.lookup.where(F.col("outcome") == "ok").select("page_id", "url")
    details = items_of(run.items, "detail").select("page_id", "description")
    return good.join(details, "page_id", "left").select("page_id", "url", "description")


def guess_next_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted successor of every stored URL on a catalogued host."""
    from pageforge.functions.urls import url_host
    from pageforge.operators.crawl import guess_next_url as guess

    t = Tables(spark, tables_dir)
    hosts = t.crawl_sources.select(F.lower("host").alias("_host"), "kind").distinct()
    urls = t.crawl_pages.select("url").distinct().withColumn("_host", url_host("url"))
    return urls.join(hosts, "_host").select("url", "kind", guess("url", "kind").alias("guess"))


def pagination_walk(spark: SparkSession, tables_dir: str, user_agent=AGENT_DEFAULT) -> DataFrame:
    """Visited pages of every pages-delivered source's listing chain."""
    run = _crawl(spark, tables_dir, user_agent)
    return run.listing_walk.select("source", "page_no", "url", "page_id", "ok")


def page_limit(spark: SparkSession, tables_dir: str, user_agent=AGENT_DEFAULT, n: int = 2) -> DataFrame:
    """Listing walks capped at ``n`` pages, with whether each source hit the cap."""
    run = _crawl(spark, tables_dir, user_agent, page_cap=n)
    w = run.listing_walk
    capped = w.groupBy("source").agg(F.bool_or(F.coalesce(F.col("capped"), F.lit(False))).alias("capped"))
    return w.select("source", "page_no", "url", "page_id", "ok").join(capped, "source")


def category_map(spark: SparkSession, tables_dir: str, user_agent=AGENT_DEFAULT) -> DataFrame:
    """Product URL to category, from every books source's sidebar category chains."""
    return _crawl(spark, tables_dir, user_agent).category_map.select("source", "product_url", "category")


def enrich_category(spark: SparkSession, tables_dir: str, user_agent=AGENT_DEFAULT) -> DataFrame:
    """Listing book rows with the category their product URL maps to."""
    run = _crawl(spark, tables_dir, user_agent)
    cm = run.category_map.withColumnRenamed("product_url", "source_url")
    rows = run.listing_books.select("source", "page_id", "pos", "source_url")
    return rows.join(cm, ["source", "source_url"], "left").select(
        "page_id", "pos", "source_url", F.col("category").alias("category_raw")
    )


def enrich_description(spark: SparkSession, tables_dir: str, user_agent=AGENT_DEFAULT) -> DataFrame:
    """Listing book rows of detail-wanting sources with their detail page description."""
    run = _crawl(spark, tables_dir, user_agent)
    wanting = run.sources.where(F.col("fetch_details")).select("source")
    rows = run.listing_books.join(wanting, "source", "left_semi").select("source", "page_id", "pos", "source_url")
    det = run.detail_lookup.select("source", "source_url", "description_raw", "detail_failed")
    joined = rows.join(det, ["source", "source_url"], "left")
    return joined.select(
        "page_id",
        "pos",
        "source_url",
        "description_raw",
        F.coalesce(F.col("detail_failed"), F.lit(False)).alias("detail_failed"),
    )


def scrape_books(spark: SparkSession, tables_dir: str, user_agent=AGENT_DEFAULT) -> DataFrame:
    """Raw book rows of every pages-delivered books source."""
    run = _crawl(spark, tables_dir, user_agent)
    return run.scraped_books.drop("page_id")


def scrape_quotes(spark: SparkSession, tables_dir: str, user_agent=AGENT_DEFAULT) -> DataFrame:
    """Raw quote rows of every pages-delivered quotes source."""
    run = _crawl(spark, tables_dir, user_agent)
    return run.scraped_quotes.drop("page_id")


def failed_urls(spark: SparkSession, tables_dir: str, user_agent=AGENT_DEFAULT) -> DataFrame:
    """Visited URLs that could not be used, per source, with why."""
    return _crawl(spark, tables_dir, user_agent).failed_urls


def crawl_health(spark: SparkSession, tables_dir: str, user_agent=AGENT_DEFAULT) -> DataFrame:
    """Failed pages, parse errors and completeness per pages-delivered source."""
    return _crawl(spark, tables_dir, user_agent).health


# Reference SQL (DuckDB) for host_fetch_status: fetch counts per host and status.
FETCHES_BY_HOST_STATUS_SQL = r"""
SELECT nullif(lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1)), '') AS host,
       CAST(coalesce(status, 200) AS INTEGER) AS status,
       count(*) AS fetches, count(DISTINCT url) AS urls,
       count(*) FILTER (WHERE html IS NULL) AS empty_bodies,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM crawl_pages
GROUP BY ALL
"""


def host_fetch_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch counts and time range per host and HTTP status."""
    from pageforge.functions.urls import url_host

    p = Tables(spark, tables_dir).crawl_pages
    keyed = p.select(
        url_host("url").alias("host"),
        F.coalesce(F.col("status"), F.lit(200)).cast("int").alias("status"),
        "url",
        "html",
        "fetched_at",
    )
    return keyed.groupBy("host", "status").agg(
        F.count(F.lit(1)).cast("long").alias("fetches"),
        F.count_distinct("url").cast("long").alias("urls"),
        F.count_if(F.col("html").isNull()).cast("long").alias("empty_bodies"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )


# --- the whole run ------------------------------------------------------------------


def consolidated(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT, user_agent=AGENT_DEFAULT):
    """(CrawlRun, annotated rows of scraped and delivered raw rows)."""
    from pageforge.plans.consolidate import annotated_all

    run = _crawl(spark, tables_dir, user_agent)
    return run, annotated_all(run, run_ts)


def consolidate(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT, user_agent=AGENT_DEFAULT) -> DataFrame:
    """The consolidated record table over every source."""
    _run, annotated = consolidated(spark, tables_dir, run_ts, user_agent)
    return R.kept(annotated).select("fingerprint", *RECORD_COLUMNS)


def run_report(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT, user_agent=AGENT_DEFAULT) -> DataFrame:
    """Run a whole consolidation with all its outputs and return its report, one row."""
    from pageforge.plans.consolidate import run_consolidation

    return run_consolidation(spark, tables_dir, _scratch(spark, "run"), run_ts, user_agent)["report_table"]


def state_commit(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT, user_agent=AGENT_DEFAULT) -> DataFrame:
    """The fingerprint state a commit of this run leaves for the next run to read."""
    from pageforge.plans.consolidate import next_state

    run, annotated = consolidated(spark, tables_dir, run_ts, user_agent)
    kept = R.kept(annotated).select("source", "fingerprint")
    return next_state(run, kept, state_scan(spark, tables_dir))


def incremental_refresh(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Per-source comparison with the last committed state and the history table."""
    t = Tables(spark, tables_dir)
    kept = _kept(spark, tables_dir, run_ts)
    return inc.per_source_diff(kept, state_scan(spark, tables_dir), t.record_history)


# --- streaming jobs over the store, run once to completion ---------------------------


def _scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs inside the shared checkpoint folder."""
    import uuid

    from pageforge.session import checkpoint_dir

    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def resumable_ingest(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Valid records of streamed listing pages (a fresh stream over the whole store)."""
    from pageforge.streaming import ingest as S

    t = Tables(spark, tables_dir)
    out = _scratch(spark, "ingest")
    S.resumable_ingest(spark, tables_dir, t.crawl_sources, out, f"{out}/_checkpoint", run_ts)
    if not S._exists(spark, f"{out}/records"):
        from pyspark.sql import types as T

        from pageforge.schema import RECORD_TYPES

        schema = T.StructType(
            [T.StructField("page_id", T.LongType()), T.StructField("pos", T.IntegerType())]
            + [T.StructField(c, RECORD_TYPES[c]) for c in RECORD_COLUMNS]
        )
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{out}/records").select("page_id", "pos", *RECORD_COLUMNS)


def resumed_dedup(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Keep-first records of streamed listing pages across restarts."""
    from pageforge.streaming import ingest as S

    t = Tables(spark, tables_dir)
    out = _scratch(spark, "dedup")
    S.resumed_dedup(spark, tables_dir, t.crawl_sources, out, f"{out}/_checkpoint", run_ts)
    return spark.read.parquet(f"{out}/dedup").select("fingerprint", "page_id", "pos", *RECORD_COLUMNS)


def streaming_source_funnel(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """The per-source funnel maintained over streamed raw rows."""
    from pageforge.streaming import ingest as S

    t = Tables(spark, tables_dir)
    out = _scratch(spark, "funnel")
    return S.streaming_source_funnel(spark, tables_dir, t.crawl_sources, out, f"{out}/_checkpoint", run_ts)


def streaming_new_records(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """New kept records emitted from streamed raw rows."""
    from pageforge.streaming import ingest as S

    t = Tables(spark, tables_dir)
    out = _scratch(spark, "newrec")
    S.streaming_new_records(spark, tables_dir, t.crawl_sources, state_scan(spark, tables_dir), out, f"{out}/_checkpoint", run_ts)
    return spark.read.parquet(f"{out}/emitted").select("fingerprint", *RECORD_COLUMNS)


def orphan_pages(spark: SparkSession, tables_dir: str, user_agent=AGENT_DEFAULT) -> DataFrame:
    """Good stored pages that no link walk from the seeds reaches."""
    return _crawl(spark, tables_dir, user_agent).orphan_pages


def history_rejects(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Kept records whose price is too large for the history table."""
    return inc.history_rejects(_kept(spark, tables_dir, run_ts))


def run_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records added, returned and removed in every saved run of each source."""
    return inc.run_churn(Tables(spark, tables_dir).fingerprint_state)


def fetch_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What fetching costs per host in requests, bytes and time."""
    return rq.fetch_cost(Tables(spark, tables_dir).fetch_log)


def politeness_audit(spark: SparkSession, tables_dir: str, user_agent=AGENT_DEFAULT) -> DataFrame:
    """Whether the crawler kept its pace, retry limit and the robots rules, per host."""
    t = Tables(spark, tables_dir)
    return rq.politeness_audit(t.fetch_log, t.robots_files, user_agent)


def crawl_chain_stats(spark: SparkSession, tables_dir: str, user_agent=AGENT_DEFAULT) -> DataFrame:
    """Length, failures and guesses of every source's whole listing chain, to tune page caps."""
    return _crawl(spark, tables_dir, user_agent).chain_stats


def recrawl_plan(spark: SparkSession, tables_dir: str, user_agent=AGENT_DEFAULT) -> DataFrame:
    """Pages that sites link to but the store lacks, and failed ones worth another try."""
    return _crawl(spark, tables_dir, user_agent).recrawl_plan


def _albums(spark: SparkSession, tables_dir: str, run_ts) -> CustomRun:
    t = Tables(spark, tables_dir)
    return CustomRun(t.custom_sites, t.custom_pages, ALBUMS, run_ts)


def custom_source(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Kept records of the record shops, a layout with its own next link, cleaning and key."""
    return _albums(spark, tables_dir, run_ts).kept


def custom_source_rejects(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Rejected records of the record shops, with reason codes."""
    return _albums(spark, tables_dir, run_ts).rejected


def custom_source_failed_urls(spark: SparkSession, tables_dir: str, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Pages of the record shops that a walk reached but could not use."""
    return _albums(spark, tables_dir, run_ts).failed_pages
