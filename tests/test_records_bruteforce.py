"""Kept records, duplicates and record order, compared with plain passes over collected rows."""

import os

import pyarrow.parquet as pq
import pytest

from pageforge import jobs
from pageforge.functions import text as tx
from pageforge.schema import RECORD_COLUMNS

# What a shop or a quote site may deliver, and what becomes of it.
PRICES = [("£51.77", 51.77), ("Â£1,051.775", 1051.78), ("2.665", 2.66), ("-5", 5.0), ("12,50", 1250.0), (".99", 99.0), ("Free", None), ("", None), (None, None)]
RATINGS = [("star-rating Three", 3), ("FIVE", 5), ("someone two", 2), ("one_2", 1), ("Zero", None), ("3", None), ("", None), (None, None)]
TAGS = [(["B", None, "a", "b"], "a;b"), (["  Deep\u00a0 sea ", ""], "deep sea"), ([" ; "], ";"), ([None, " "], None), ([], None), (None, None)]


def load(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("cleaner, kind, cases", [(tx.clean_price, "string", PRICES), (tx.clean_rating, "string", RATINGS), (tx.clean_tags, "array<string>", TAGS)])
def test_raw_values(spark, cleaner, kind, cases):
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(cases)], f"i int, raw {kind}")
    assert [r[0] for r in df.orderBy("i").select(cleaner("raw")).collect()] == [value for _, value in cases]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_first_valid_record_of_each_key_is_kept(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    ranks = {s["source"]: s["rank"] for s in load(path, "crawl_sources")}
    place = ["table", "seed_url", "page_no", "pos"]
    keys = {tuple(r[c] for c in place): r["fingerprint"] for r in jobs.fingerprint(spark, path).collect()}
    values = {}
    for table, conform in (("books", jobs.conform_books_job), ("quotes", jobs.conform_quotes_job)):
        values |= {(table, *(r[c] for c in place[1:])): tuple(r[c] for c in RECORD_COLUMNS) for r in conform(spark, path).collect()}
    first = {}
    for r in jobs.validate_job(spark, path).collect():
        if not r["reasons"]:
            at = tuple(r[c] for c in place)
            order = (ranks[r["source"]], *at[1:])
            if keys[at] not in first or order < first[keys[at]][0]:
                first[keys[at]] = order, values[at]
    kept = {r["fingerprint"]: tuple(r[c] for c in RECORD_COLUMNS) for r in jobs.dedup_keep_first(spark, path).collect()}
    assert kept == {key: values for key, (_, values) in first.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_audit_law(spark, data_root, folder):
    from pyspark.sql import functions as F

    path = os.path.join(data_root, folder)
    valid = jobs.validate_job(spark, path).where(F.size("reasons") == 0).count()
    kept = jobs.dedup_keep_first(spark, path).count()
    audit = jobs.duplicate_audit(spark, path)
    assert audit.count() + kept == valid
    per_fp = audit.groupBy("fingerprint").agg(F.min("occurrence").alias("lo"), F.max("occurrence").alias("hi"),
                                               F.count(F.lit(1)).alias("n"))
    assert per_fp.where("lo != 2 OR hi != n + 1").count() == 0
    groups = jobs.duplicate_groups(spark, path)
    assert groups.agg(F.sum(F.col("copies") - 1)).first()[0] == audit.count()


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_global_sequences_follow_record_order(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    u = [r.asDict() for r in jobs.union_sources(spark, path).collect()]
    assert sorted(r["seq"] for r in u) == list(range(1, len(u) + 1))
    big = 2**31

    def order_key(r):
        return (r["source_rank"] is None, r["source_rank"] if r["source_rank"] is not None else big)

    by_seq = sorted(u, key=lambda r: r["seq"])
    keys = [order_key(r) for r in by_seq]
    assert keys == sorted(keys)
    lines = sorted((r["line_no"], r["source"], r["name_or_title"]) for r in jobs.csv_sink(spark, path).collect())
    assert [n for n, _s, _t in lines] == list(range(1, len(lines) + 1))
    kept = jobs.dedup_keep_first(spark, path).collect()
    ranks = {s["source"]: s["rank"] for s in load(path, "crawl_sources")}
    ordered = sorted(kept, key=lambda r: (ranks[r["source"]], r["seed_url"], r["page_no"], r["pos"]))
    assert [(r["source"], r["name_or_title"] or "") for r in ordered] == [(s, t) for _n, s, t in lines]
