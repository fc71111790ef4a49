"""Source specs: which containers and fields to extract from a site's pages.

A spec is data, so a new site layout is a new spec rather than new code.
``BOOKS`` and ``QUOTES`` are the two catalogue layouts the store holds.  A
``CustomSource`` adds what becomes of the extracted fields: its own cleaning,
required columns and duplicate key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from pageforge.functions.text import clean_price, clean_text


@dataclass(frozen=True)
class FieldSpec:
    """One field of a container: a selector and what to take from the match.

    ``take`` is ``text`` (descendant text), ``attr:<name>``, ``href`` (the
    href resolved against the page URL), ``classes`` (class names joined by
    one space) or ``all_text`` (texts of every match, as a list).
    """

    name: str
    selector: str
    take: str = "text"


@dataclass(frozen=True)
class SourceSpec:
    kind: str
    container: str
    fields: tuple
    next_link: str = "li.next > a"
    category_links: str | None = None
    detail_text: str | None = None
    page_url_field: str | None = None
    extra: dict = field(default_factory=dict)


BOOKS = SourceSpec(
    kind="books",
    container="article.product_pod",
    fields=(
        FieldSpec("title", "h3 > a", "attr:title"),
        FieldSpec("source_url", "h3 > a", "href"),
        FieldSpec("price_raw", "p.price_color", "text"),
        FieldSpec("rating_raw", "p.star-rating", "classes"),
        FieldSpec("availability_raw", "p.availability", "text"),
    ),
    category_links="div.side_categories ul li ul li a",
    detail_text="#product_description + p",
)

QUOTES = SourceSpec(
    kind="quotes",
    container="div.quote",
    fields=(
        FieldSpec("quote_raw", "span.text", "text"),
        FieldSpec("author_raw", "small.author", "text"),
        FieldSpec("tags_raw", "div.tags a.tag", "all_text"),
        FieldSpec("author_url", 'a[href^="/author/"]', "href"),
    ),
    page_url_field="source_url",
)

SPECS = {"books": BOOKS, "quotes": QUOTES}


@dataclass(frozen=True)
class CustomSource:
    """A further site layout with everything that a run needs to know about it.

    ``record`` maps columns of the canonical record to expressions over the
    extracted fields; others are null.  Records that lack one of ``required``
    are rejected with its reason code.  ``key`` names the columns of the
    duplicate key.
    """

    spec: SourceSpec
    record: Mapping[str, Callable[[], Column]]
    required: Mapping[str, str]
    key: tuple[str, ...]


ALBUMS = CustomSource(
    spec=SourceSpec(
        kind="albums",
        container="li.album",
        fields=(
            FieldSpec("title", "a.name", "text"),
            FieldSpec("source_url", "a.name", "href"),
            FieldSpec("author_raw", "span.artist", "text"),
            FieldSpec("category_raw", "span.genre", "text"),
            FieldSpec("price_raw", "b.cost", "text"),
        ),
        next_link="div.more > a.older",
    ),
    record={
        "name_or_title": lambda: clean_text("title"),
        "author": lambda: clean_text("author_raw"),
        "category": lambda: clean_text("category_raw"),
        "price": lambda: clean_price("price_raw"),
        "source_url": lambda: F.col("source_url"),
    },
    required={"name_or_title": "missing_name_or_title", "source_url": "invalid_source_url"},
    key=("source", "author", "name_or_title"),
)
