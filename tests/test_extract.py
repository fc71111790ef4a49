"""HTML extraction of containers, links and details (pages made up for the tests)."""

import gc

import pyarrow as pa

from pageforge.sources import html as H
from pageforge.sources.extract import _Compiled, _extract_batches, page_items
from pageforge.sources.specs import BOOKS, QUOTES

SPECS = [_Compiled(BOOKS), _Compiled(QUOTES)]

BOOK_PAGE = """
<article class="product_pod">
  <h3><a href="catalogue/tides_7/index.html" title="Tides of the North Sea">Tides of...</a></h3>
  <p class="price_color">£18.40</p><p class="star-rating Four"></p>
  <p class="instock availability"> In stock </p>
</article>
<li class="next"><a href="catalogue/page-2.html">next</a></li>
"""

QUOTE_PAGE = """
<div class="quote">
  <span class="text">“Measure twice.”</span>
  <span><small class="author">R. Vale</small> <a href="/author/R-Vale">(about)</a></span>
  <div class="tags"><a class="tag">Work</a><a class="tag">care</a></div>
</div>
<div class="quote"></div>
"""


def items(url, html, kind):
    return [r for r in page_items(1, url, html, SPECS) if r["item"] == kind]


def test_book_container_fields():
    (book,) = items("https://shop.example/index.html", BOOK_PAGE, "book")
    assert book["title"] == "Tides of the North Sea"
    assert book["source_url"] == "https://shop.example/catalogue/tides_7/index.html"
    assert book["price_raw"] == "£18.40"
    assert book["rating_raw"] == "star-rating Four"
    assert book["availability_raw"] == " In stock "
    (nxt,) = items("https://shop.example/index.html", BOOK_PAGE, "next")
    assert nxt["target"] == "https://shop.example/catalogue/page-2.html"


def test_quote_containers_including_empty_one():
    q = items("https://sayings.example/page/1/", QUOTE_PAGE, "quote")
    assert [r["pos"] for r in q] == [0, 1]
    assert q[0]["quote_raw"] == "“Measure twice.”"
    assert q[0]["author_raw"] == "R. Vale"
    assert q[0]["tags_raw"] == ["Work", "care"]
    assert q[0]["author_url"] == "https://sayings.example/author/R-Vale"
    assert q[0]["source_url"] == "https://sayings.example/page/1/"
    assert q[1]["quote_raw"] is None and q[1]["author_raw"] is None
    assert q[1]["tags_raw"] == [] and q[1]["author_url"] is None


def test_truncated_page_keeps_containers_begun_before_cut():
    page = BOOK_PAGE + '<article class="product_pod"><h3><a href="x.html" title="Cut">C</a></h3><p class="price_co'
    books = items("https://shop.example/index.html", page, "book")
    assert [b["title"] for b in books] == ["Tides of the North Sea", "Cut"]
    assert books[1]["price_raw"] is None


def test_description_after_header_with_unclosed_paragraphs():
    page = (
        '<article><div id="product_description"><h2>Product Description</h2></div>'
        "<p>long text &amp; more&nbsp;...more<p>\n<table><tr><td>UPC</td></tr></table></article>"
    )
    (d,) = items("https://shop.example/catalogue/a/index.html", page, "detail")
    assert d["description"] == "long text & more\xa0...more"


def test_script_end_tag_inside_string_is_text():
    root = H.parse('<script>var x = "</p>";</script><p class="price_color">£1.00</p>')
    steps = H.compile_selector("p.price_color")
    assert H.select_one(root, steps).text() == "£1.00"


def test_category_links_collapse_anchor_and_skip_missing_href():
    page = (
        '<div class="side_categories"><ul><li><a href="/all">Books</a><ul>'
        '<li><a href="cat/travel_2/index.html">\n  Travel\n </a></li><li><a>No link</a></li>'
        '<li><a href="cat/travel_2/index.html">Travel</a></li></ul></li></ul></div>'
    )
    cats = items("https://shop.example/index.html", page, "category")
    assert [(c["pos"], c["anchor"], c["target"]) for c in cats] == [
        (0, "Travel", "https://shop.example/cat/travel_2/index.html"),
        (1, "Travel", "https://shop.example/cat/travel_2/index.html"),
    ]


def test_selector_combinators():
    root = H.parse('<div class="a"><p id="x">1</p><p>2</p><span><p>3</p></span></div>')
    assert [n.text() for n in H.select(root, H.compile_selector("div.a > p"))] == ["1", "2"]
    assert [n.text() for n in H.select(root, H.compile_selector("#x + p"))] == ["2"]
    assert [n.text() for n in H.select(root, H.compile_selector("div p"))] == ["1", "2", "3"]


def test_custom_layout_spec_extracts_same_kind():
    from pageforge.sources.specs import FieldSpec, SourceSpec

    alt = SourceSpec(
        kind="books",
        container="li.book",
        fields=(
            FieldSpec("title", "span.name", "text"),
            FieldSpec("source_url", "a.more", "href"),
            FieldSpec("price_raw", "b.cost", "text"),
            FieldSpec("rating_raw", "i.stars", "classes"),
            FieldSpec("availability_raw", "em", "text"),
        ),
    )
    # a made-up alternative catalogue layout
    page = '<ul><li class="book"><span class="name">Moss</span><a class="more" href="/m/1">more</a>' \
           '<b class="cost">€2,50</b><i class="stars two"></i></li></ul>'
    rows = [r for r in page_items(5, "https://alt.example/list", page, [_Compiled(alt)]) if r["item"] == "book"]
    assert [(r["title"], r["source_url"], r["price_raw"], r["rating_raw"], r["availability_raw"]) for r in rows] == [
        ("Moss", "https://alt.example/m/1", "€2,50", "stars two", None)
    ]


def test_parsed_pages_are_freed_without_the_garbage_collector():
    gc.collect()
    gc.disable()
    try:
        for page in (BOOK_PAGE, QUOTE_PAGE):
            assert items("https://shop.example/index.html", page, "page")
        assert not [o for o in gc.get_objects() if isinstance(o, H.Node)]
    finally:
        gc.enable()


def test_items_leave_before_all_pages_are_parsed():
    columns = [[1] * 3000, ["https://shop.example/index.html"] * 3000, [BOOK_PAGE] * 3000]
    pages = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["page_id", "url", "html"])
    sizes = [batch.num_rows for batch in _extract_batches([BOOKS, QUOTES])(iter([pages]))]
    assert sum(sizes) == 9000  # a book, a next link and a page marker each
    assert max(sizes) < 1100
