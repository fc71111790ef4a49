"""From stored pages to raw rows: the crawl side of a consolidation run.

``CrawlRun`` wires the crawl operators for every source delivered as pages:
it parses pages once into item rows, decides page outcomes (robots, fetch
status, missing pages), walks listing and category chains for all sources
together, builds the category map, enriches books with categories and
detail descriptions, and reports failed URLs and completeness.  Results are
cached per run object so a run with many outputs parses HTML only once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageforge.functions.urls import url_host
from pageforge.operators import crawl as C
from pageforge.schema import RAW_BOOK_FIELDS
from pageforge.sources.extract import extract_items, items_of
from pageforge.sources.tables import Tables

AGENT_DEFAULT = "archivist/2.1"


class CrawlRun:
    def __init__(self, tables: Tables, user_agent: str = AGENT_DEFAULT, page_cap_override: int | None = None,
                 specs=None, selected=None):
        """``specs``: page layouts to extract (default: the books and quotes
        layouts); ``selected``: optional list of source labels to restrict the
        run to (unselected sources are neither walked nor extracted)."""
        self.t = tables
        self.user_agent = user_agent
        self.page_cap_override = page_cap_override
        self.specs = specs
        self.selected = selected

    # --- inputs -------------------------------------------------------------

    @cached_property
    def sources(self) -> DataFrame:
        """Sources delivered as stored pages."""
        src = self.t.crawl_sources.where(F.col("delivery") == "pages")
        if self.selected is not None:
            src = src.where(F.col("source").isin(list(self.selected)))
        return src.select("source", "kind", "host", "seed_url", "rank", "max_pages", "fetch_details")

    @cached_property
    def items(self) -> DataFrame:
        """Item rows of every fetched page with a usable status and a body."""
        pages = self.t.crawl_pages.where(
            (F.col("status").isNull() | (F.col("status") < 400)) & F.col("html").isNotNull()
        )
        if self.selected is not None:
            # No more hosts than selected labels, so the pages stay where they are.
            hosts = F.broadcast(self.sources.select(F.lower("host").alias("of_host")).distinct())
            pages = pages.join(hosts, url_host("url") == F.col("of_host"), "left_semi")
        if self.specs is None:
            return extract_items(pages).persist(StorageLevel.MEMORY_AND_DISK)
        return extract_items(pages, self.specs).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def next_links(self) -> DataFrame:
        return items_of(self.items, "next").select("page_id", "target")

    # --- outcomes -----------------------------------------------------------

    @cached_property
    def listing_starts(self) -> DataFrame:
        cap = F.col("max_pages") if self.page_cap_override is None else F.lit(self.page_cap_override)
        return self.sources.select(
            "source",
            "kind",
            F.col("seed_url").alias("chain"),
            F.lit(None).cast("int").alias("link_pos"),
            F.lit(None).cast("string").alias("anchor"),
            F.lit(True).alias("guessing"),
            cap.cast("int").alias("cap"),
            F.col("seed_url").alias("url"),
        )

    @cached_property
    def chain_starts(self) -> DataFrame:
        """(url, kind) where chains start: seeds and every sidebar category target."""
        cats = items_of(self.items, "category").select(F.col("target").alias("url"), F.lit("books").alias("kind"))
        return self.listing_starts.select("url", "kind").unionByName(cats)

    @cached_property
    def universe(self) -> DataFrame:
        """Every URL a chain walk can visit, by kind."""
        return C.url_universe(self.chain_starts, self.next_links).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def lookup(self) -> DataFrame:
        """page_lookup over stored URLs, walkable URLs and product URLs."""
        products = items_of(self.items, "book").select(F.col("source_url").alias("url"))
        wanted = (
            self.t.crawl_pages.select("url")
            .unionByName(self.universe.select("url"))
            .unionByName(products)
        )
        # Extraction already knows which fetches have a body: its page markers
        # stand in for a second read of the HTML column.
        bodies = items_of(self.items, "page").select("page_id")
        lk = C.page_lookup(wanted, self.t.crawl_pages, self.t.robots_files, self.user_agent, bodies=bodies)
        return lk.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def transitions(self) -> DataFrame:
        return C.transitions(self.universe, self.lookup, self.next_links)

    # --- walks ----------------------------------------------------------------

    @cached_property
    def category_starts(self) -> DataFrame:
        """Each books source's seed-page sidebar links (none if the seed failed)."""
        seeds = self.sources.where(F.col("kind") == "books").join(
            self.lookup.where(F.col("outcome") == "ok").select(F.col("url").alias("seed_url"), "page_id"),
            "seed_url",
        )
        links = items_of(self.items, "category").select("page_id", "pos", "anchor", "target")
        return seeds.join(links, "page_id").select(
            "source",
            "kind",
            F.col("target").alias("chain"),
            F.col("pos").alias("link_pos"),
            "anchor",
            F.lit(False).alias("guessing"),
            F.lit(None).cast("int").alias("cap"),
            F.col("target").alias("url"),
        )

    @cached_property
    def walks(self) -> DataFrame:
        """Visited pages of listing chains and category chains, walked together.

        Listing chains guess past failures; category chains do not, which is
        also how their rows are told apart (chain_type).
        """
        starts = self.listing_starts.unionByName(self.category_starts)
        walked = C.walk_chains(starts, self.transitions)
        walked = walked.withColumn(
            "chain_type", F.when(F.col("guessing"), F.lit("listing")).otherwise(F.lit("category"))
        )
        return walked.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def listing_walk(self) -> DataFrame:
        return self.walks.where(F.col("chain_type") == "listing")

    @cached_property
    def category_walk(self) -> DataFrame:
        return self.walks.where(F.col("chain_type") == "category")

    # --- records ----------------------------------------------------------------

    @cached_property
    def category_map(self) -> DataFrame:
        """(source, product_url, category): the latest assignment by (link_pos, page_no, pos)."""
        good = self.category_walk.where("ok").select("source", "link_pos", "anchor", "page_no", "page_id")
        books = items_of(self.items, "book").where(F.col("source_url").isNotNull()).select(
            "page_id", "pos", "source_url"
        )
        assigned = good.join(books, "page_id")
        return assigned.groupBy("source", F.col("source_url").alias("product_url")).agg(
            F.max_by("anchor", F.struct("link_pos", "page_no", "pos")).alias("category")
        )

    @cached_property
    def listing_books(self) -> DataFrame:
        """Book rows of good listing pages: source, seed_url, page_no, pos, page fields."""
        pages = self.listing_walk.where("ok AND kind = 'books'").select(
            "source", F.col("chain").alias("seed_url"), "page_no", "page_id"
        )
        books = items_of(self.items, "book").select(
            "page_id", "pos", "title", "source_url", "price_raw", "rating_raw", "availability_raw"
        )
        return pages.join(books, "page_id")

    @cached_property
    def detail_lookup(self) -> DataFrame:
        """(source, source_url, description_raw, detail_failed) for fetch_details sources."""
        wanting = self.sources.where(F.col("fetch_details")).select("source")
        urls = (
            self.listing_books.join(wanting, "source", "left_semi")
            .where(F.col("source_url").isNotNull())
            .select("source", "source_url")
            .distinct()
        )
        details = items_of(self.items, "detail").select("page_id", "description")
        looked = urls.join(self.lookup.withColumnRenamed("url", "source_url"), "source_url", "left")
        looked = looked.join(details, "page_id", "left")
        return looked.select(
            "source",
            "source_url",
            F.when(F.col("outcome") == "ok", F.col("description")).alias("description_raw"),
            (F.coalesce(F.col("outcome"), F.lit("missing")) != "ok").alias("detail_failed"),
            "outcome",
            "status",
        )

    @cached_property
    def scraped_books(self) -> DataFrame:
        """Raw book rows of pages-delivered sources, with category and description."""
        b = self.listing_books.join(
            self.category_map.withColumnRenamed("product_url", "source_url"), ["source", "source_url"], "left"
        ).withColumnRenamed("category", "category_raw")
        b = b.join(
            self.detail_lookup.select("source", "source_url", "description_raw"), ["source", "source_url"], "left"
        )
        return b.select("source", "seed_url", "page_no", "pos", "page_id", *RAW_BOOK_FIELDS)

    @cached_property
    def scraped_quotes(self) -> DataFrame:
        pages = self.listing_walk.where("ok AND kind = 'quotes'").select(
            "source", F.col("chain").alias("seed_url"), "page_no", "page_id"
        )
        quotes = items_of(self.items, "quote").select(
            "page_id", "pos", "quote_raw", "author_raw", "tags_raw", "author_url", "source_url"
        )
        return pages.join(quotes, "page_id").select(
            "source", "seed_url", "page_no", "pos", "page_id",
            "quote_raw", "author_raw", "tags_raw", "author_url", "source_url",
        )

    # --- planning the next crawl ----------------------------------------------------

    @cached_property
    def chain_stats(self) -> DataFrame:
        """Per source, its whole listing chain: length, good and guessed pages, longest failure streak.

        Caps are ignored, so ``beyond_cap`` tells what the source's cap leaves out.
        """
        walked = C.walk_chains(self.listing_starts.withColumn("cap", F.lit(None).cast("int")), self.transitions)
        chain = Window.partitionBy("source").orderBy("page_no")
        failed = (~F.col("ok")).cast("int")
        before, earlier = (F.coalesce(F.lag(failed, n).over(chain), F.lit(0)) for n in (1, 2))
        # A chain ends at its third failure in a row, and only a failed page is left by guessing.
        pages = walked.select("source", "page_no", "ok", (failed * (1 + before * (1 + earlier))).alias("streak"), before.alias("guessed"))
        pages = pages.join(self.sources.select("source", "max_pages"), "source")
        stats = pages.groupBy("source", "max_pages").agg(
            F.count("*").alias("pages"),
            F.count_if("ok").alias("good_pages"),
            F.max("streak").alias("longest_failure_streak"),
            F.sum("guessed").alias("guessed_pages"),
            F.count_if(F.col("page_no") > F.col("max_pages")).alias("beyond_cap"),
        )
        return stats

    @cached_property
    def recrawl_plan(self) -> DataFrame:
        """(source, url, reason, status, linked_from): what the next crawl should fetch.

        A source knows its seed, the next pages of its listings, the
        categories of its seed page and, if it wants details, its products.
        Known URLs that were never fetched, or failed in a way that may pass,
        are listed with the number of pages that link to them.
        """
        good = self.lookup.where("outcome = 'ok'").select("page_id", F.col("url").alias("page"))
        links = self.items.where("item IN ('next', 'category', 'book')").select("page_id", "item", F.coalesce("target", "source_url").alias("url"))
        links = good.join(links.where("url IS NOT NULL"), "page_id").withColumn("host", url_host("page")).where(F.col("host") == url_host("url"))
        sites = self.sources.select("source", F.lower("host").alias("host"), "seed_url", "fetch_details")
        wanted = "item = 'next' OR item = 'category' AND page = seed_url OR item = 'book' AND fetch_details"
        linked = links.join(sites, "host").where(wanted).select("source", "url", "page")
        seeds = sites.where(url_host("seed_url") == F.col("host")).select("source", F.col("seed_url").alias("url"), F.lit(None).cast("string").alias("page"))
        known = linked.union(seeds).distinct().groupBy("source", "url").agg(F.count("page").alias("linked_from"))
        passing = (F.col("status") < 400) | F.col("status").isin(429, 500, 502, 503, 504)
        reason = F.when(F.col("outcome") == "missing", "never_fetched").when((F.col("outcome") == "failed") & passing, "retry")
        plan = known.join(self.lookup.select("url", "outcome", "status"), "url").withColumn("reason", reason)
        return plan.where("reason IS NOT NULL").select("source", "url", "reason", "status", "linked_from")

    def release(self) -> None:
        """Drop the cached tables of this run."""
        for name in ("items", "universe", "lookup", "walks"):
            if name in self.__dict__:
                self.__dict__[name].unpersist()

    # --- health -------------------------------------------------------------------

    @cached_property
    def failed_urls(self) -> DataFrame:
        """(source, url, outcome, status) of visited URLs that were not usable."""
        walked = self.walks.where(~F.col("ok")).select("source", "url", "outcome", "status")
        details = self.detail_lookup.where("detail_failed").select(
            "source", F.col("source_url").alias("url"), "outcome", "status"
        )
        return walked.unionByName(details).distinct()

    @cached_property
    def parse_errors(self) -> DataFrame:
        pages = self.listing_walk.where("ok").select("source", "page_id")
        errs = items_of(self.items, "page").where("error").select("page_id")
        return pages.join(errs, "page_id").groupBy("source").agg(F.count(F.lit(1)).alias("parse_errors"))

    @cached_property
    def health(self) -> DataFrame:
        """Per pages-delivered source: failed pages, parse errors, completeness."""
        failed = self.failed_urls.groupBy("source").agg(F.count_distinct("url").alias("failed_pages"))
        cap = F.col("max_pages") if self.page_cap_override is None else F.lit(self.page_cap_override)
        out = (
            self.sources.select("source", cap.alias("_cap"))
            .join(failed, "source", "left")
            .join(self.parse_errors, "source", "left")
        )
        fp = F.coalesce(F.col("failed_pages"), F.lit(0)).cast("long")
        pe = F.coalesce(F.col("parse_errors"), F.lit(0)).cast("long")
        return out.select(
            "source",
            fp.alias("failed_pages"),
            pe.alias("parse_errors"),
            ((fp == 0) & (pe == 0) & F.col("_cap").isNull()).alias("complete"),
        )

    # --- reachability -------------------------------------------------------------

    @cached_property
    def orphan_pages(self) -> DataFrame:
        """(host, url) of good stored pages on pages-delivered hosts that no walk
        from the seeds reaches over next, category and product links."""
        good = self.lookup.where(F.col("outcome") == "ok").select("url", "page_id")
        links = (
            items_of(self.items, "next").select("page_id", F.col("target").alias("dst"))
            .unionByName(items_of(self.items, "category").select("page_id", F.col("target").alias("dst")))
            .unionByName(items_of(self.items, "book").select("page_id", F.col("source_url").alias("dst")))
        )
        edges = (
            good.join(links, "page_id")
            .select(F.col("url").alias("src"), "dst")
            .where(F.col("dst").isNotNull() & (url_host("src") == url_host("dst")))
            .distinct()
        )
        next_edges = (
            good.join(items_of(self.items, "next").select("page_id", F.col("target").alias("dst")), "page_id")
            .select(F.col("url").alias("src"), "dst")
            .where(F.col("dst").isNotNull() & (url_host("src") == url_host("dst")))
        )
        reached = C.reachable_urls(self.sources.select(F.col("seed_url").alias("url")), edges, next_edges)
        hosts = self.sources.select(F.lower("host").alias("host")).distinct()
        stored_good = (
            self.t.crawl_pages.select("url").distinct()
            .join(good.select("url"), "url", "left_semi")
            .withColumn("host", url_host("url"))
            .join(hosts, "host", "left_semi")
        )
        return stored_good.join(reached, "url", "left_anti").select("host", "url")
