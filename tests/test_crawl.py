"""Chain walks, robots rules, page outcomes and the category map over small stores
(every host and page here is made up for the tests)."""

from pyspark.sql import functions as F

from pageforge.operators.crawl import guess_next_url
from pageforge.operators.robots import robots_filter, robots_rules
from pageforge.plans.crawl import CrawlRun

from helpers import books_source, listing_html, quotes_source, store

H = "shop.example"


def walk(run):
    return [
        (r["page_no"], r["url"].split(H)[-1], r["ok"])
        for r in run.listing_walk.orderBy("page_no").collect()
    ]


def test_two_pages_in_order(spark):
    pages = [
        (1, f"https://{H}/index.html", 200, listing_html(next_href="catalogue/page-2.html")),
        (2, f"https://{H}/catalogue/page-2.html", None, listing_html()),
    ]
    run = CrawlRun(store(spark, [books_source(H)], pages))
    assert walk(run) == [(1, "/index.html", True), (2, "/catalogue/page-2.html", True)]
    assert run.health.first()["complete"] is True


def test_gap_is_guessed_past(spark):
    pages = [
        (1, f"https://{H}/catalogue/page-1.html", 200, listing_html(next_href="page-2.html")),
        (3, f"https://{H}/catalogue/page-3.html", 200, listing_html()),
    ]
    src = list(books_source(H))
    src[5] = f"https://{H}/catalogue/page-1.html"
    run = CrawlRun(store(spark, [tuple(src)], pages))
    assert walk(run) == [
        (1, "/catalogue/page-1.html", True),
        (2, "/catalogue/page-2.html", False),
        (3, "/catalogue/page-3.html", True),
    ]
    failed = run.failed_urls.collect()
    assert [(r["url"].split(H)[-1], r["outcome"]) for r in failed] == [("/catalogue/page-2.html", "missing")]
    assert run.health.first()["complete"] is False


def test_no_page_exists_gives_three_attempts(spark):
    run = CrawlRun(store(spark, [quotes_source("q.example")], [(9, "https://other.example/", 200, "<p>x</p>")]))
    rows = run.listing_walk.orderBy("page_no").collect()
    assert [(r["page_no"], r["url"], r["ok"]) for r in rows] == [
        (1, "https://q.example/", False),
        (2, "https://q.example/page/2/", False),
        (3, "https://q.example/page/3/", False),
    ]


def test_cycle_visits_each_page_once(spark):
    pages = [
        (1, f"https://{H}/index.html", 200, listing_html(next_href="catalogue/page-2.html")),
        (2, f"https://{H}/catalogue/page-2.html", 200, listing_html(next_href="/index.html")),
    ]
    run = CrawlRun(store(spark, [books_source(H)], pages))
    assert walk(run) == [(1, "/index.html", True), (2, "/catalogue/page-2.html", True)]
    assert run.health.first()["failed_pages"] == 0


def test_page_cap_stops_and_marks_incomplete(spark):
    pages = [
        (1, f"https://{H}/index.html", 200, listing_html(next_href="catalogue/page-2.html")),
        (2, f"https://{H}/catalogue/page-2.html", 200, listing_html(next_href="page-3.html")),
        (3, f"https://{H}/catalogue/page-3.html", 200, listing_html()),
    ]
    run = CrawlRun(store(spark, [books_source(H, max_pages=2)], pages))
    assert [p for p, _, _ in walk(run)] == [1, 2]
    assert run.listing_walk.where("capped").count() == 1
    assert run.health.first()["complete"] is False


def test_long_chain_spans_several_hop_rounds(spark):
    n = 21
    pages = [(1, f"https://{H}/index.html", 200, listing_html(next_href="catalogue/page-2.html"))]
    for i in range(2, n + 1):
        nxt = f"page-{i + 1}.html" if i < n else None
        status = 500 if i in (7, 8) else 200
        pages.append((i, f"https://{H}/catalogue/page-{i}.html", status, None if status == 500 else listing_html(next_href=nxt)))
    run = CrawlRun(store(spark, [books_source(H)], pages))
    got = walk(run)
    assert [p for p, _, _ in got] == list(range(1, n + 1))
    assert [p for p, _, ok in got if not ok] == [7, 8]


def test_robots_first_match_and_named_group(spark):
    body = "User-agent: *\nDisallow: /a\nAllow: /a/b\n\nUser-agent: FolioBot\nDisallow: /\n"
    robots = spark.createDataFrame(
        [(H, 200, body), ("x.example", 404, None), ("y.example", 200, "User-agent: *\r\ndisallow: /p\r\n\r\nUser-agent: archivist\r\nDisallow: /q\r\n")],
        "host string, status int, body string",
    )
    urls = spark.createDataFrame(
        [(f"https://{H}/a/b",), (f"https://{H}/c",), ("https://x.example/a",), ("https://y.example/p",), ("https://y.example/q?z",)],
        "url string",
    )
    got = {r["url"]: r["allowed"] for r in robots_filter(urls, robots, "archivist/2.1").collect()}
    assert got == {
        f"https://{H}/a/b": False,
        f"https://{H}/c": True,
        "https://x.example/a": True,
        "https://y.example/p": True,
        "https://y.example/q?z": False,
    }
    rules = robots_rules(robots).orderBy("host", "group_no", "rule_no").collect()
    assert [(r["host"], r["group_no"], r["agent"], r["rule_no"], r["allow"], r["path"]) for r in rules][:3] == [
        (H, 1, "*", 1, False, "/a"),
        (H, 1, "*", 2, True, "/a/b"),
        (H, 2, "FolioBot", 1, False, "/"),
    ]


def test_robots_groups_end_as_their_lines_say(spark):
    bodies = {
        # A group with only a delay still governs its agent.
        "delay.example": "User-agent: archivist\nCrawl-delay: 5\nUser-agent: *\nDisallow: /",
        "named.example": "User-agent: *\nDisallow: /\n\nUser-agent: archivist",
        # The first named group applies, also if it has no rules.
        "twice.example": "User-agent: archivist\n\nUser-agent: archivist\nDisallow: /",
        "repeated.example": "User-agent: Archivist\nUser-agent: Archivist\nUser-agent: x\nRequest-rate: 1/5\nDisallow: /a\nAllow: /a",
    }
    robots = spark.createDataFrame([(h, 200, b) for h, b in bodies.items()], "host string, status int, body string")
    urls = spark.createDataFrame([(f"https://{h}/a",) for h in bodies], "url string")
    allowed = {r["host"]: r["allowed"] for r in robots_filter(urls, robots, "archivist/2.1").collect()}
    assert allowed == {"delay.example": True, "named.example": True, "twice.example": True, "repeated.example": False}
    rules = sorted((r["host"], r["group_no"], r["agent"], r["rule_no"], r["path"]) for r in robots_rules(robots).collect())
    assert rules == [
        ("delay.example", 2, "*", 1, "/"),
        ("named.example", 1, "*", 1, "/"),
        *(("repeated.example", 1, agent, n, "/a") for agent in ("Archivist", "x") for n in (1, 2)),
        ("twice.example", 2, "archivist", 1, "/"),
    ]


def test_long_chains_take_few_rounds(spark, monkeypatch):
    from pageforge.operators import crawl

    def url(site, n):
        return f"https://{site}.example/{n}"

    # One chain of 1,000 pages, one that closes a cycle, and one with a cap.
    nexts = [(url("long", n), url("long", n + 1) if n < 1000 else None) for n in range(1, 1001)]
    nexts += [(url("ring", n), url("ring", n + 1) if n < 5 else url("ring", 3)) for n in range(1, 6)]
    steps = spark.createDataFrame([(u, "k", i, 200, "ok", to, None) for i, (u, to) in enumerate(nexts)], "url string, kind string, page_id long, status int, outcome string, next_url string, guess string")
    starts = [("long", None, 1), ("ring", None, 1), ("capped", 4, 1), ("whole", 1000, 1), ("lost", None, 0)]
    rows = [(s, "k", s, None, None, False, cap, url(s if s in ("ring", "lost") else "long", n)) for s, cap, n in starts]
    starts = spark.createDataFrame(rows, "source string, kind string, chain string, link_pos int, anchor string, guessing boolean, cap int, url string")
    checks = []
    is_empty = type(steps).isEmpty
    monkeypatch.setattr(type(steps), "isEmpty", lambda self: checks.append(1) or is_empty(self))
    pages = {}
    for r in crawl.walk_chains(starts, steps).orderBy("source", "page_no").collect():
        pages.setdefault(r.source, []).append((r.page_no, r.url.rsplit("/", 1)[1], r.ok, r.capped))
    assert len(checks) <= 11
    assert pages["long"] == pages["whole"] == [(n, str(n), True, False) for n in range(1, 1001)]
    assert pages["ring"] == [(n, str(n), True, False) for n in range(1, 6)]
    assert pages["capped"] == [(n, str(n), True, n == 4) for n in range(1, 5)]
    assert pages["lost"] == [(1, "0", False, False)]


def test_page_numbers_of_any_length(spark):
    numbers = {"9" * 50: "1" + "0" * 50, "1" * 45 + "99": "1" * 44 + "200", "007": "8", "0": "1", "19": "20"}
    df = spark.createDataFrame([(f"https://q.example/page/{n}/", "quotes") for n in numbers], "url string, kind string")
    assert [r[0] for r in df.select(guess_next_url("url", "kind")).collect()] == [f"https://q.example/page/{n}/" for n in numbers.values()]


def test_chain_stats_and_recrawl_plan(spark):
    pages = [
        (1, f"https://{H}/index.html", 200, listing_html(next_href="catalogue/page-2.html", books=[("Sea", "catalogue/sea_1/index.html", "£1", "One")])),
        (2, f"https://{H}/catalogue/page-2.html", 503, None),
        (4, f"https://{H}/catalogue/page-4.html", 200, listing_html(next_href="page-5.html", books=[("Sea", "sea_1/index.html", "£1", "One"), ("Fog", "https://other.example/fog", "£1", "One")])),
        (5, f"https://{H}/catalogue/page-5.html", 404, None),
    ]
    run = CrawlRun(store(spark, [books_source(H, max_pages=2, details=True), quotes_source("q.example")], pages))
    stats = {r.source: tuple(r)[1:] for r in run.chain_stats.collect()}
    # Pages 2 and 3 fail, page 4 was guessed, and pages 5 to 7 fail.
    assert stats == {f"Shop {H}": (2, 7, 2, 3, 4, 5), "Sayings q.example": (None, 3, 0, 3, 2, 0)}
    plan = sorted(((r.url.split(".example")[1], r.reason, r.status, r.linked_from) for r in run.recrawl_plan.collect()))
    assert plan == [("/", "never_fetched", None, 0), ("/catalogue/page-2.html", "retry", 503, 1), ("/catalogue/sea_1/index.html", "never_fetched", None, 2)]


def test_blocked_seed_is_a_failed_visit(spark):
    pages = [(1, f"https://{H}/index.html", 200, listing_html())]
    robots = [(H, 200, "User-agent: *\nDisallow: /index")]
    run = CrawlRun(store(spark, [books_source(H)], pages, robots))
    outcomes = [r["outcome"] for r in run.listing_walk.orderBy("page_no").collect()]
    assert outcomes[0] == "blocked"


def test_category_map_later_link_wins_and_enriches_books(spark):
    cats = [("Travel", "catalogue/category/travel_1/index.html"), ("Poetry", "catalogue/category/poetry_2/index.html")]
    book = ("Sea", "../../sea_1/index.html", "£1.00", "One")
    pages = [
        (1, f"https://{H}/index.html", 200,
         listing_html(books=[("Sea", "catalogue/sea_1/index.html", "£1.00", "One")], categories=cats)),
        (2, f"https://{H}/catalogue/category/travel_1/index.html", 200, listing_html(books=[book])),
        (3, f"https://{H}/catalogue/category/poetry_2/index.html", 200, listing_html(books=[book])),
    ]
    run = CrawlRun(store(spark, [books_source(H)], pages))
    cm = run.category_map.collect()
    assert [(r["product_url"], r["category"]) for r in cm] == [(f"https://{H}/catalogue/sea_1/index.html", "Poetry")]
    (b,) = run.scraped_books.collect()
    assert b["category_raw"] == "Poetry" and b["seed_url"] == f"https://{H}/index.html" and b["pos"] == 0


def test_guess_next_url_rules(spark):
    df = spark.createDataFrame(
        [
            ("https://h.example/catalogue/page-9.html", "books"),
            ("https://h.example/catalogue/category/x_1/index.html", "books"),
            ("https://h.example/", "books"),
            ("https://h.example/a/b?q=1", "books"),
            ("https://h.example/page/4/?x#y", "quotes"),
            ("https://h.example/tag/love/", "quotes"),
        ],
        "url string, kind string",
    )
    got = [r[0] for r in df.select(guess_next_url("url", "kind")).collect()]
    assert got == [
        "https://h.example/catalogue/page-10.html",
        "https://h.example/catalogue/category/x_1/page-2.html",
        "https://h.example/catalogue/page-2.html",
        "https://h.example/a/catalogue/page-2.html",
        "https://h.example/page/5/",
        "https://h.example/page/2/",
    ]


def test_page_number_in_the_query_is_not_followed(spark):
    urls = [("https://q.example/tag/x?from=/page/3", "https://q.example/page/2/"), ("https://q.example/tag/x/page/3/?a=/page/9", "https://q.example/page/4/")]
    df = spark.createDataFrame([(u, "quotes") for u, _ in urls], "url string, kind string")
    assert [r[0] for r in df.select(guess_next_url("url", "kind")).collect()] == [g for _, g in urls]
