"""Small in-memory stores for tests (all hosts and text are made up for the tests)."""

from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

SOURCES_DDL = (
    "source_id long, source string, kind string, delivery string, host string, seed_url string, "
    "rank int, max_pages int, fetch_details boolean"
)
PAGES_DDL = "page_id long, url string, status int, fetched_at timestamp, html string"
ROBOTS_DDL = "host string, status int, fetched_at timestamp, body string"

T0 = datetime(2026, 2, 1, tzinfo=timezone.utc)


def listing_html(books=(), next_href=None, categories=(), quotes=()):
    """A catalogue or quote listing page in the stored-page markup."""
    parts = ["<html><head><script>var x = \"</p>\";</script></head><body>"]
    if categories:
        parts.append('<div class="side_categories"><ul><li><a href="/c">Books</a><ul>')
        for name, href in categories:
            parts.append(f'<li><a href="{href}">\n   {name}\n  </a></li>')
        parts.append("</ul></li></ul></div>")
    for title, href, price, rating in books:
        parts.append(
            '<article class="product_pod">'
            f'<h3><a href="{href}" title="{title}">{title[:5]}...</a></h3>'
            f'<p class="price_color">{price}</p><p class="star-rating {rating}"></p>'
            '<p class="instock availability"> In stock </p></article>'
        )
    for text, author, tags in quotes:
        tag_html = "".join(f'<a class="tag" href="/tag/{t}/">{t}</a>' for t in tags)
        parts.append(
            f'<div class="quote"><span class="text">{text}</span>'
            f'<span>by <small class="author">{author}</small> <a href="/author/{author.replace(" ", "-")}">(about)</a></span>'
            f'<div class="tags">Tags: {tag_html}</div></div>'
        )
    if next_href:
        parts.append(f'<ul class="pager"><li class="next"><a href="{next_href}">next</a></li></ul>')
    parts.append("</body></html>")
    return "".join(parts)


def store(spark, sources, pages, robots=(), raw_books=None, raw_quotes=None):
    """A namespace with the tables a crawl run reads."""
    pages_rows = [
        (pid, url, status, T0 + timedelta(minutes=pid), html) for pid, url, status, html in pages
    ]
    ns = SimpleNamespace(
        crawl_sources=spark.createDataFrame(list(sources), SOURCES_DDL),
        crawl_pages=spark.createDataFrame(pages_rows, PAGES_DDL),
        robots_files=spark.createDataFrame([(h, s, T0, b) for h, s, b in robots], ROBOTS_DDL),
    )
    return ns


def books_source(host, rank=10, max_pages=None, details=False, name=None):
    return (rank, name or f"Shop {host}", "books", "pages", host, f"https://{host}/index.html", rank, max_pages, details)


def quotes_source(host, rank=20, max_pages=None, name=None):
    return (rank, name or f"Sayings {host}", "quotes", "pages", host, f"https://{host}/", rank, max_pages, None)
