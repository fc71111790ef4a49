"""Column cleaners against fixed vectors and plain-Python models."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageforge.functions import text as tx
from pageforge.functions.urls import normalize_url, normalize_url_with_base


def one_col(spark, values, fn, dtype=T.StringType()):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype)]))
    return [r[0] for r in df.select(fn("v")).collect()]


def test_clean_text(spark):
    vals = ["  a \t b\n\nc ", " x  y ", "", "   ", None, "a b\u001fc", "a​b"]
    assert one_col(spark, vals, tx.clean_text) == ["a b c", "x y", None, None, None, "a b c", "a​b"]


def test_strip_quotes(spark):
    vals = ['"Hello"', "“ curly ”", "«a “b” c»", "dogs'", '""', None, "  'x'  "]
    assert one_col(spark, vals, tx.strip_quotes) == ["Hello", "curly", "a “b” c", "dogs", None, None, "x"]


def test_clean_price(spark):
    vals = ["£51.77", "Â£51.77", "$19.99", "1,250.50", "Free", "-5", "12,50", ".99", None, "", "€3,5", "2.675"]
    got = one_col(spark, vals, tx.clean_price)
    assert got[:10] == [51.77, 51.77, 19.99, 1250.5, None, 5.0, 1250.0, 99.0, None, None]
    assert got[10] == 35.0
    assert got[11] == 2.68  # half-even on the exact decimal value


def test_clean_rating(spark):
    vals = ["star-rating Three", "FIVE", "Rating: Two stars", "Zero", "Ten", "unknown",
            "someone two", "one_2", "3", None]
    assert one_col(spark, vals, tx.clean_rating) == [3, 5, 2, None, None, None, 2, 1, None, None]


def test_clean_tags(spark):
    schema = T.StructType([T.StructField("v", T.ArrayType(T.StringType()))])
    rows = [(["banana", " apple", "Cherry ", "apple"],), ([],), (["  ", ""],), (["B", None, "a", "b"],), (None,),
            (["x;y"],)]
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(tx.clean_tags("v")).collect()]
    assert got == ["apple;banana;cherry", None, None, "a;b", None, "x;y"]


def test_normalize_key_and_fingerprint(spark):
    vals = ["Hello, World!", "Don't   panic...", None, "", "a-b", "a - b", "Café_1", "!!!"]
    assert one_col(spark, vals, tx.normalize_key) == [
        "hello world", "dont panic", "", "", "ab", "a b", "café_1", ""]
    df = spark.createDataFrame([("Meridian Stacks", "Don't Look Back!")], "s string, t string")
    fp = df.select(tx.fingerprint("s", "t")).first()[0]
    assert fp == hashlib.sha256(b"meridian stacks|dont look back").hexdigest()


def test_normalize_url_without_base(spark):
    vals = ["https://shop.example/a/b?x=1", "/relative/path", "ftp://x.example/f", "javascript:void(0)",
            "HTTP://A.com/x?#", "http://[bad/x", " https://h.example/p#frag ", "http://h.example/x;", None]
    assert one_col(spark, vals, normalize_url) == [
        "https://shop.example/a/b?x=1", None, None, None, "http://A.com/x", None,
        "https://h.example/p#frag", "http://h.example/x;", None]


def test_normalize_url_with_base(spark):
    df = spark.createDataFrame(
        [("/author/R-Vale", "https://sayings.example/page/1/"),
         ("http://[bad", "https://sayings.example/"),
         (None, "https://sayings.example/"),
         ("mailto:x@y.example", "https://sayings.example/"),
         ("//other.example/a", "https://sayings.example/"),
         ("/author/X", "sayings.example/page/2/")],
        "u string, b string",
    )
    got = [tuple(r[0]) for r in df.select(normalize_url_with_base("u", "b")).collect()]
    assert got == [
        ("https://sayings.example/author/R-Vale", False),
        (None, True),
        (None, False),
        (None, False),
        ("https://other.example/a", False),
        (None, False),
    ]


TEXT = st.text(alphabet=st.sampled_from(list("aZé_ -!.,'\"“”«»\t\n  ​0123456789x;")), max_size=30)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_text_cleaners_keep_their_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select("v", tx.clean_text("v").alias("text"), tx.strip_quotes("v").alias("bare"), tx.normalize_key("v").alias("key"), tx.normalize_key(F.upper("v")).alias("loud"))
    rows = once.select("*", tx.clean_text("text").alias("text2"), tx.normalize_key("key").alias("key2")).collect()
    for r in rows:
        assert (r.text, r.key) == (r.text2, r.key2)
        assert r.key == r.loud
        for out in (r.text, r.bare, r.key):
            assert out is None or "  " not in out and out == out.strip()
        # Cleaning removes and replaces white space only.
        assert "".join(r.v.split()) == (r.text or "").replace(" ", "")
        assert r.bare is None or r.bare in r.text


PAGE = "https://Site.example/list/page/2/"
# Link, the page it is on, the URL to keep and whether the link could not be parsed.
LINKS = [
    ("https://a.example/p?q=1#f", None, "https://a.example/p?q=1#f", False),
    ("  HTTPS://B.Example:80/x;y ", None, "https://B.Example:80/x;y", False),
    ("http://a.example/?#", None, "http://a.example/", False),
    ("http://[::1]:8080/x", None, "http://[::1]:8080/x", False),
    ("http://[broken/x", None, None, False),
    ("ftp://a.example/x", None, None, False),
    ("http:///x", None, None, False),
    ("/author/Ann", None, None, False),
    (" \u00a0 ", PAGE, None, False),
    (None, PAGE, None, False),
    ("/author/Ann", PAGE, "https://Site.example/author/Ann", False),
    ("../../Ann?x=1", PAGE, "https://Site.example/list/Ann?x=1", False),
    ("//other.example/Ann", PAGE, "https://other.example/Ann", False),
    ("http://c.example/a b", PAGE, "http://c.example/a b", False),
    ("x;", PAGE, "https://Site.example/list/page/2/x;", False),
    ("a;b/../c;d=1?e;f", PAGE, "https://Site.example/list/page/2/c;d=1?e;f", False),
    ("mailto:ann@a.example", PAGE, None, False),
    ("http://[broken", PAGE, None, True),
]


def test_links_become_clean_urls(spark):
    df = spark.createDataFrame([(i, link, page) for i, (link, page, _, _) in enumerate(LINKS)], "i int, link string, page string")
    rows = df.select("link", "page", normalize_url_with_base("link", "page").alias("r"), normalize_url("link").alias("alone")).orderBy("i").collect()
    assert [(r["link"], r["page"], r["r"]["url"], r["r"]["error"]) for r in rows] == LINKS
    assert [r["alone"] for r in rows if r["page"] is None] == [url for _, page, url, _ in LINKS if page is None]


def test_scalar_cleaners_need_no_python_worker(spark):
    df = spark.createDataFrame([("x",)], "v string")
    plan = df.select(tx.clean_text("v"), tx.clean_price("v"), tx.clean_rating("v"), tx.normalize_key("v"),
                     normalize_url("v"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_fingerprint_uses_column_order_of_kind(spark):
    from pageforge.operators.dedup import fingerprint_column

    df = spark.createDataFrame(
        [("S", "quotes", "Tom", "Hi!"), ("S", "books", "Tom", "Hi!"), ("S", None, None, "Hi")],
        "source string, source_kind string, author string, name_or_title string",
    )
    got = [r[0] for r in df.select(fingerprint_column()).collect()]
    assert got[0] == hashlib.sha256(b"s|tom|hi").hexdigest()
    assert got[1] == got[2] == hashlib.sha256(b"s|hi").hexdigest()
