"""Crawl operators over stored fetches: which fetch answers a URL, whether
it is usable, how listing chains are walked, and what a walk failed on.

All chains of all sources are followed together over a narrow transition
table (URL -> outcome, page id, next link); HTML is never touched by the walk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageforge.operators.robots import robots_filter
from pageforge.session import checkpoint_dir

ABS = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)"
MAX_FAILURES = 3


def fetch_choice(crawl_pages: DataFrame, bodies: DataFrame | None = None) -> DataFrame:
    """Per URL the chosen fetch: latest fetched_at, ties by larger page_id.

    Combined map-side per URL.  ``bodies`` (page_id of every fetch with a
    body), when a caller already has it from extraction, replaces reading
    the HTML column just to test it for null.
    """
    if bodies is None:
        pages = crawl_pages.select("url", "page_id", "status", "fetched_at", F.col("html").isNotNull().alias("_body"))
    else:
        marked = bodies.select("page_id").distinct().withColumn("_body", F.lit(True))
        pages = crawl_pages.select("url", "page_id", "status", "fetched_at").join(marked, "page_id", "left")
    packed = F.struct(
        "fetched_at",
        "page_id",
        F.coalesce(F.col("status"), F.lit(200)).alias("status"),
        F.coalesce(F.col("_body"), F.lit(False)).alias("has_html"),
    )
    best = pages.groupBy("url").agg(F.max(packed).alias("_c"))
    return best.select(
        "url",
        F.col("_c.page_id").alias("page_id"),
        F.col("_c.status").cast("int").alias("status"),
        F.col("_c.has_html").alias("has_html"),
        F.col("_c.fetched_at").alias("fetched_at"),
    )


def page_lookup(wanted: DataFrame, crawl_pages: DataFrame, robots_files: DataFrame, user_agent: str,
                bodies: DataFrame | None = None) -> DataFrame:
    """(url, page_id, status, outcome) for every distinct wanted URL.

    outcome: blocked (robots disallows), missing (never fetched), failed
    (status >= 400 or no body) or ok.
    """
    urls = wanted.select("url").where(F.col("url").isNotNull()).distinct()
    allowed = robots_filter(urls, robots_files, user_agent)
    choice = fetch_choice(crawl_pages, bodies)
    joined = urls.join(allowed.select("url", "allowed"), "url", "left").join(choice, "url", "left")
    outcome = (
        F.when(~F.coalesce(F.col("allowed"), F.lit(True)), F.lit("blocked"))
        .when(F.col("page_id").isNull(), F.lit("missing"))
        .when((F.col("status") >= 400) | ~F.col("has_html"), F.lit("failed"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("url", "page_id", "status", outcome.alias("outcome"))


def _next_number(digits: F.Column) -> F.Column:
    """The number after a run of digits, as text, however long it is."""
    plain = F.regexp_replace(digits, "^0+(?=[0-9])", "")
    head, nines = (F.regexp_extract(plain, "^([0-9]*?)(9*)$", k) for k in (1, 2))
    raised = F.concat(F.regexp_replace(head, "[0-9]$", ""), (F.right(head, F.lit(1)).try_cast("int") + 1).cast("string"))
    return F.concat(F.coalesce(raised, F.lit("1")), F.translate(nines, "9", "0"))


def guess_next_url(url_col, kind_col) -> F.Column:
    """Predicted successor of a listing page, from its URL alone.

    books: ``page-N.html`` at the end becomes ``page-(N+1).html``; a
    trailing ``index.html`` becomes ``page-2.html``; otherwise
    ``catalogue/page-2.html`` resolved against the URL.  quotes: ``/page/N``
    in the path gives root-relative ``/page/(N+1)/``; otherwise ``/page/2/``.
    """
    url = F.col(url_col) if isinstance(url_col, str) else url_col
    kind = F.col(kind_col) if isinstance(kind_col, str) else kind_col
    origin = F.regexp_extract(url, ABS, 1)
    path = F.regexp_extract(url, ABS + r"([^?#]*)", 2)
    directory = F.coalesce(F.nullif(F.regexp_extract(path, r"^(.*/)", 1), F.lit("")), F.lit("/"))
    absolute = url.rlike(ABS)

    page_n = F.regexp_extract(url, r"page-([0-9]+)\.html$", 1)
    book_next = _next_number(page_n)
    books = (
        F.when(page_n != "", F.regexp_replace(url, r"page-[0-9]+\.html$", F.concat(F.lit("page-"), book_next, F.lit(".html"))))
        .when(url.endswith("index.html"), F.regexp_replace(url, r"index\.html$", "page-2.html"))
        .when(absolute, F.concat(origin, directory, F.lit("catalogue/page-2.html")))
    )
    quote_n = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*[^?#]*?/page/([0-9]+)", 1)
    quote_next = _next_number(quote_n)
    quotes = F.when(
        absolute,
        F.when(quote_n != "", F.concat(origin, F.lit("/page/"), quote_next, F.lit("/"))).otherwise(
            F.concat(origin, F.lit("/page/2/"))
        ),
    )
    return F.when(kind == "books", books).when(kind == "quotes", quotes)


# --- chain walk ---------------------------------------------------------------

def url_universe(starts: DataFrame, next_links: DataFrame, kinds=("books", "quotes")) -> DataFrame:
    """(url, kind) of every URL a chain walk can visit: chain starts, next-link
    targets, and the guesses up to three failures past any of them.

    Product and other pages outside chains are not part of it.  The guess
    chain is built with one higher-order ``aggregate`` per URL, so the guess
    expression appears once in the plan however deep the chain.
    """
    base = starts.select("url", "kind")
    targets = next_links.select(F.col("target").alias("url"))
    for kind in kinds:
        base = base.unionByName(targets.select("url", F.lit(kind).alias("kind")))
    base = base.where(F.col("url").isNotNull()).distinct()
    chain = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_FAILURES)),
        F.array(F.col("url")),
        lambda acc, _i: F.array_append(acc, guess_next_url(F.element_at(acc, -1), F.col("kind"))),
    )
    expanded = base.select(F.explode(chain).alias("url"), "kind")
    return expanded.where(F.col("url").isNotNull()).distinct()


def transitions(universe: DataFrame, lookup: DataFrame, next_links: DataFrame) -> DataFrame:
    """(url, kind, page_id, status, outcome, next_url, guess) for every reachable URL."""
    nxt = next_links.select("page_id", F.col("target").alias("next_url"))
    t = universe.join(lookup, "url", "left").join(nxt, "page_id", "left")
    return t.select(
        "url",
        "kind",
        "page_id",
        "status",
        F.coalesce(F.col("outcome"), F.lit("missing")).alias("outcome"),
        F.when(F.col("outcome") == "ok", F.col("next_url")).alias("next_url"),
        guess_next_url("url", "kind").alias("guess"),
    )


def _steps(trans: DataFrame) -> DataFrame:
    """(url, mode, to_url, to_mode): where a walk goes from each page.

    A mode holds what the next step depends on besides the page: the kind of
    the chain, whether it guesses past failures, and the failures in a row
    before this page.  A good page leads to its next link and resets the
    count; a failed one leads to the guess until the third failure in a row,
    or ends a chain that does not guess.
    """
    modes = F.array(*(F.struct(F.lit(g).alias("guessing"), F.lit(n).alias("failures")) for g, n in ((False, 0), (True, 0), (True, 1), (True, 2))))
    pages = trans.select("url", "kind", "outcome", "next_url", "guess", F.explode(modes).alias("m"))
    ok, failures = F.col("outcome") == "ok", F.col("m.failures") + 1
    target = F.when(ok, F.col("next_url")).when(F.col("m.guessing") & (failures < MAX_FAILURES), F.col("guess"))
    return pages.select(
        "url", walk_mode("kind", "m.guessing", "m.failures").alias("mode"),
        target.alias("to_url"), walk_mode("kind", "m.guessing", F.when(ok, 0).otherwise(failures)).alias("to_mode"),
    ).where("to_url IS NOT NULL")


def walk_mode(kind, guessing, failures) -> F.Column:
    return F.concat_ws(":", kind, F.col(guessing).cast("string"), (F.col(failures) if isinstance(failures, str) else failures).cast("string"))


START = ["source", "kind", "chain", "link_pos", "anchor", "guessing", "cap"]


def walk_chains(starts: DataFrame, trans: DataFrame) -> DataFrame:
    """Walk every chain in ``starts`` to its end; one row per visited page.

    ``starts`` columns: source, kind, chain, link_pos, anchor, guessing (bool),
    cap (int or null), url.  Rules: stop past the cap or on a URL this chain
    already visited; a failed page counts a failure and, when guessing,
    moves to the guessed successor until three failures in a row; a good
    page resets the count and follows its next link, or ends the chain.

    Chains grow by pointer jumping: a table of jumps leads from each page to
    the one 2^k steps on, so round k doubles all chains and the table at
    once, and a chain of 10,000 pages takes 14 rounds.  Chains that ended,
    reached their cap or closed a cycle drop out.  Every round is written to
    the shared checkpoint folder, so plans stay short and a lost executor
    costs one round.

    Output: the start columns plus page_no, url, page_id, status, outcome, ok
    and ``capped`` (true on the last row of a chain stopped by its cap).
    """
    spark = starts.sparkSession
    base = f"{checkpoint_dir(spark).rstrip('/')}/walk-{uuid.uuid4().hex}"

    def settle(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    walks = settle(starts.where("cap IS NULL OR cap >= 1").select(F.monotonically_increasing_id().alias("walk"), *START, "url"), "starts")
    jumps = settle(_steps(trans), "jumps/0")
    first = walks.select("walk", "cap", F.lit(1).alias("page_no"), "url", walk_mode("kind", "guessing", F.lit(0)).alias("mode"))
    settle(first, "pages/round=0")
    length, k = 1, 0
    while True:
        # A chain goes on if it still has a page for every step so far and none twice.
        pages = spark.read.schema(first.schema).parquet(f"{base}/pages/round=*")
        per_url = pages.groupBy("walk", "url").agg(F.count("*").alias("visits"), F.max("cap").alias("cap"))
        going = per_url.groupBy("walk").agg(F.sum("visits").alias("pages"), F.max("visits").alias("most"), F.max("cap").alias("cap"))
        going = going.where((F.col("pages") == length) & (F.col("most") == 1) & (F.col("cap").isNull() | (F.col("cap") >= length))).select("walk")
        onward = pages.join(going, "walk", "left_semi").join(jumps, ["url", "mode"])
        onward = onward.select("walk", "cap", (F.col("page_no") + length).alias("page_no"), F.col("to_url").alias("url"), F.col("to_mode").alias("mode"))
        k += 1
        # The page after a cap is kept for now: it tells whether the cap cut the chain.
        if settle(onward.where("cap IS NULL OR page_no <= cap + 1"), f"pages/round={k}").isEmpty():
            break
        after = jumps.select(F.col("url").alias("to_url"), F.col("mode").alias("to_mode"), F.col("to_url").alias("end_url"), F.col("to_mode").alias("end_mode"))
        jumps = settle(jumps.join(after, ["to_url", "to_mode"]).select("url", "mode", F.col("end_url").alias("to_url"), F.col("end_mode").alias("to_mode")), f"jumps/{k}")
        length *= 2

    pages = spark.read.schema(first.schema).parquet(f"{base}/pages/round=*").select("walk", "page_no", "url")
    again = pages.withColumn("visit", F.row_number().over(Window.partitionBy("walk", "url").orderBy("page_no")))
    ends = again.groupBy("walk").agg(F.min(F.when(F.col("visit") == 2, F.col("page_no"))).alias("closed_at"), F.max("page_no").alias("reached"))
    visited = pages.join(walks.drop("url"), "walk").join(ends, "walk")
    visited = visited.where("(closed_at IS NULL OR page_no < closed_at) AND (cap IS NULL OR page_no <= cap)")
    rows = visited.join(trans.select("url", "kind", "page_id", "status", "outcome"), ["url", "kind"], "left")
    outcome = F.coalesce("outcome", F.lit("missing"))
    return rows.select(
        *START, "page_no", "url", "page_id", "status", outcome.alias("outcome"), (outcome == "ok").alias("ok"),
        F.coalesce((F.col("page_no") == F.col("cap")) & (F.col("reached") > F.col("cap")), F.lit(False)).alias("capped"),
    )


def next_hops(next_edges: DataFrame, hops: int = 8, folder: str | None = None) -> DataFrame:
    """(src, path): the next ``hops`` URLs along next links from every page.

    Next links give each page at most one successor, so the paths are built
    by doubling: the 2h-path is the h-path followed by the h-path of its last
    URL.  Levels are written to ``folder`` when given.
    """
    spark = next_edges.sparkSession
    table = next_edges.select("src", F.array("dst").alias("path"))
    length = 1
    while length < hops:
        b = table.select(F.col("src").alias("b_src"), F.col("path").alias("b_path"))
        joined = table.join(b, F.element_at("path", -1) == F.col("b_src"), "left")
        full = F.size("path") == length
        table = joined.select(
            "src",
            F.when(full & F.col("b_path").isNotNull(), F.concat("path", "b_path")).otherwise(F.col("path")).alias("path"),
        )
        length *= 2
        if folder is not None:
            path = f"{folder}/level={length}"
            table.write.mode("error").parquet(path)
            table = spark.read.parquet(path)
    return table


def reachable_urls(seeds: DataFrame, edges: DataFrame, next_edges: DataFrame | None = None,
                   hops: int = 8) -> DataFrame:
    """Every URL reachable from ``seeds`` (url) over ``edges`` (src, dst).

    Breadth-first: each round joins only the newly reached URLs with the
    edge table and keeps what was not reached before.  When ``next_edges``
    (a subset of ``edges`` with at most one successor per page) is given,
    each round also follows up to ``hops`` next links at once, so listing
    chains cost one round per ``hops`` pages instead of one per page.
    Rounds are written to the shared checkpoint folder, so each round's plan
    is a scan and the reached set is one partitioned table.
    """
    spark = seeds.sparkSession
    base = f"{checkpoint_dir(spark).rstrip('/')}/reach-{uuid.uuid4().hex}"
    jumps = None
    if next_edges is not None:
        jumps = next_hops(next_edges.select("src", "dst").distinct(), hops, folder=f"{base}_hops")
    first = seeds.select("url").where(F.col("url").isNotNull()).distinct()
    first.write.mode("error").parquet(f"{base}/round=0")
    frontier = spark.read.parquet(f"{base}/round=0")
    rounds = 0
    while True:
        rounds += 1
        reached = spark.read.parquet(base).select("url")
        targets = frontier.join(edges, frontier["url"] == edges["src"]).select(F.col("dst").alias("url"))
        if jumps is not None:
            jumped = frontier.join(jumps, frontier["url"] == jumps["src"]).select(F.explode("path").alias("url"))
            targets = targets.unionByName(jumped)
        new = targets.where(F.col("url").isNotNull()).distinct().join(reached, "url", "left_anti")
        path = f"{base}/round={rounds}"
        new.write.mode("error").parquet(path)
        frontier = spark.read.parquet(path)
        if frontier.isEmpty():
            break
    return spark.read.parquet(base).select("url")
