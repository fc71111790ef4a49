"""Validation, deduplication, funnel and quality reports on rows built here
(titles, authors and hosts are made up for the tests)."""

from pyspark.sql import functions as F

from pageforge.operators import dedup
from pageforge.operators.dedup import keep_first, occurrence_rank
from pageforge.plans import records as R
from pageforge.schema import RAW_BOOKS_SCHEMA, RAW_QUOTES_SCHEMA

RUN_TS = "2026-02-15T00:00:00Z"
SOURCES = [
    (1, "Shop", "books", "rows", "shop.example", "https://shop.example/", 1, None, False),
    (2, "Says", "quotes", "rows", "says.example", "https://says.example/", 2, None, None),
]
SOURCES_DDL = (
    "source_id long, source string, kind string, delivery string, host string, seed_url string, "
    "rank int, max_pages int, fetch_details boolean"
)


def book(pos, title, price="£10.00", rating="star-rating Three", cat="Art", url=None, source="Shop"):
    url = url if url is not None else f"https://shop.example/b{pos}.html"
    return (source, "https://shop.example/", 1, pos, title, url, price, rating, " In stock ", cat, None)


def quote(pos, text, author="Ann Lee", tags=("life",), author_url="/author/Ann", source="Says"):
    return (source, "https://says.example/", 1, pos, text, author, list(tags) if tags is not None else None,
            author_url, "https://says.example/page/1/")


def annotated(spark, books=(), quotes=()):
    b = spark.createDataFrame(list(books), RAW_BOOKS_SCHEMA)
    q = spark.createDataFrame(list(quotes), RAW_QUOTES_SCHEMA)
    cs = spark.createDataFrame(SOURCES, SOURCES_DDL)
    return R.annotate(R.conformed(b, q, RUN_TS), cs), cs


def test_validation_reasons_in_order(spark):
    a, _ = annotated(
        spark,
        books=[book(0, "Fine"), book(1, "Bad", price="-1", rating="Six", cat="  "), book(2, "x", source="shop")],
        quotes=[quote(0, "“Hi”"), quote(1, None, author=" ", author_url="http://[bad")],
    )
    got = {(r["table"], r["pos"]): r["reasons"] for r in a.collect()}
    assert got[("books", 0)] == []
    # "-1" parses as 1.0 (the sign is dropped on purpose), so only rating and category fail
    assert got[("books", 1)] == ["invalid_rating", "missing_category"]
    assert got[("books", 2)] == ["invalid_source"]
    assert got[("quotes", 0)] == []
    assert got[("quotes", 1)] == ["cleaning_error"]


def test_keep_first_and_audit(spark):
    titles = ["A", "B", "a!", "C", "b "]
    a, _ = annotated(spark, books=[book(i, t) for i, t in enumerate(titles)])
    valid = R.valid(a)
    kept = sorted(r["pos"] for r in R.kept(a).collect())
    assert kept == [0, 1, 3]
    ranked = occurrence_rank(valid).where("occurrence > 1").collect()
    assert sorted((r["pos"], r["occurrence"]) for r in ranked) == [(2, 2), (4, 2)]


def test_same_quote_two_authors_kept_apart(spark):
    a, _ = annotated(spark, quotes=[quote(0, "Same words", author="Ann"), quote(1, "Same words", author="Bob")])
    assert R.kept(a).count() == 2


def test_occurrence_rank_is_exact_for_a_hot_key(spark):
    df = spark.range(0, 5000).select(F.lit("hot").alias("k"), (F.col("id") % 997).alias("o"), "id")
    df = df.unionByName(spark.range(0, 50).select(F.col("id").cast("string").alias("k"), F.lit(0).alias("o"), "id"))
    ranked = occurrence_rank(df.repartition(16), key="k", order=["o", "id"]).where("k = 'hot'")
    got = sorted((r["o"], r["id"], r["occurrence"]) for r in ranked.collect())
    assert [g[2] for g in got] == list(range(1, 5001))
    first = keep_first(df, key="k", order=["o", "id"]).where("k = 'hot'").first()
    assert (first["o"], first["id"]) == (0, 0)


def kept_frame(spark, rows, ddl):
    return spark.createDataFrame(rows, ddl)


def test_later_occurrences_rank_only_repeated_keys(spark, monkeypatch):
    ranked = []

    def watched(df, *args):
        ranked.append(df.count())
        return occurrence_rank(df, *args)

    monkeypatch.setattr(dedup, "occurrence_rank", watched)
    rows = [("hot", n // 2) for n in range(40)] + [("twice", 5), ("twice", 1)] + [(f"single {n}", n) for n in range(100)]
    later = dedup.later_occurrences(spark.createDataFrame(rows, "fingerprint string, pos int"), order=["pos"])
    got = sorted((r.fingerprint, r.occurrence, r.pos) for r in later.collect())
    assert got == [("hot", n + 1, n // 2) for n in range(1, 40)] + [("twice", 2, 5)]
    assert ranked == [42]
