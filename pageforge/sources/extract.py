"""Extraction of records and links from stored pages, as one Spark job.

Every page is parsed once, in the task that reads it: ``mapInArrow`` turns
each HTML body into narrow "item" rows (product and quote containers, the
next link, sidebar category links, the detail description, a page marker).
HTML never crosses a shuffle; only these items do.  All later operators -
pagination, category map, enrichment, conformance - read the items.
"""

from __future__ import annotations

from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pageforge.functions.urls import resolve_href_py
from pageforge.sources import html as H
from pageforge.sources.specs import BOOKS, QUOTES, SourceSpec

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("item", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("price_raw", T.StringType()),
        T.StructField("rating_raw", T.StringType()),
        T.StructField("availability_raw", T.StringType()),
        T.StructField("category_raw", T.StringType()),
        T.StructField("quote_raw", T.StringType()),
        T.StructField("author_raw", T.StringType()),
        T.StructField("tags_raw", T.ArrayType(T.StringType())),
        T.StructField("author_url", T.StringType()),
        T.StructField("anchor", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("error", T.BooleanType()),
    ]
)

ITEM_FIELDS = [f.name for f in ITEM_SCHEMA.fields]
ITEMS_PER_BATCH = 1000


class _Compiled:
    def __init__(self, spec: SourceSpec):
        self.spec = spec
        self.container = H.compile_selector(spec.container)
        self.fields = [(f.name, H.compile_selector(f.selector), f.take) for f in spec.fields]


def _field_value(node, steps, take, page_url):
    if take == "all_text":
        return [m.text() for m in H.select(node, steps)]
    match = H.select_one(node, steps)
    if match is None:
        return None
    if take == "text":
        return match.text()
    if take == "classes":
        return " ".join(match.classes())
    if take == "href":
        href = match.attrs.get("href")
        return resolve_href_py(page_url, href) if href else None
    if take.startswith("attr:"):
        return match.attrs.get(take[5:])
    raise ValueError(f"unknown field take: {take}")


def _collapse(text):
    if text is None:
        return None
    return " ".join(text.split())


def page_items(page_id: int, url: str, html: str, specs) -> list:
    """Items of one page for every layout in ``specs`` (document order within each)."""
    rows = []

    def row(item, pos, **kw):
        r = dict.fromkeys(ITEM_FIELDS)
        r.update(page_id=page_id, item=item, pos=pos, **kw)
        rows.append(r)

    try:
        root = H.parse(html)
    except Exception:
        row("page", 0, error=True)
        return rows
    error = False
    for selector in dict.fromkeys(spec.spec.next_link for spec in specs):
        linked = (link for link in H.select(root, H.compile_selector(selector)) if link.attrs.get("href"))
        if link := next(linked, None):
            row("next", 0, anchor=_collapse(link.text()), target=resolve_href_py(url, link.attrs["href"]))
            break
    for spec in specs:
        try:
            for pos, node in enumerate(H.select(root, spec.container)):
                values = {name: _field_value(node, steps, take, url) for name, steps, take in spec.fields}
                if spec.spec.page_url_field:
                    values[spec.spec.page_url_field] = url
                if spec.spec.kind == "quotes" and values.get("tags_raw") is None:
                    values["tags_raw"] = []
                row(spec.spec.kind[:-1], pos, **values)
            if spec.spec.category_links:
                link_pos = 0
                for link in H.select(root, H.compile_selector(spec.spec.category_links)):
                    href = link.attrs.get("href")
                    if not href:
                        continue
                    row("category", link_pos, anchor=_collapse(link.text()), target=resolve_href_py(url, href))
                    link_pos += 1
            if spec.spec.detail_text:
                found = H.select_one(root, H.compile_selector(spec.spec.detail_text))
                if found is not None:
                    row("detail", 0, description=found.text())
        except Exception:
            error = True
    row("page", 0, error=error)
    H.detach(root)
    return rows


def _extract_batches(specs):
    """Pages are decoded one at a time and items leave in small batches, so a
    worker's memory does not depend on how many pages its task has."""
    compiled = [_Compiled(s) for s in specs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(ITEM_SCHEMA)
        rows = []
        for batch in batches:
            for page_id, url, html in zip(*batch.columns):
                rows += page_items(page_id.as_py(), url.as_py(), html.as_py(), compiled)
                if len(rows) >= ITEMS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def extract_items(pages: DataFrame, specs=(BOOKS, QUOTES)) -> DataFrame:
    """Item rows of every page in ``pages`` (page_id, url, html).

    Pages are parsed in the tasks that read them and never shuffled here.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract_batches(list(specs)), ITEM_SCHEMA)


def items_of(items: DataFrame, kind: str) -> DataFrame:
    return items.where(F.col("item") == kind)
