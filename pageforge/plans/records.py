"""From raw rows to annotated, validated and deduplicated records.

``annotate`` is the one wide table every report reads: the conformed record,
its table (books or quotes), source kind and rank, reasons and fingerprint.
It needs no shuffle except the small source-catalogue lookup.  ``kept`` is
the consolidated dataset: the first valid row per fingerprint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageforge.operators.conform import conform_books, conform_quotes
from pageforge.operators.dedup import ORD_COLUMNS, fingerprint_column, keep_first
from pageforge.operators.validate import validate
from pageforge.schema import RECORD_COLUMNS

POSITION = ("seed_url", "page_no", "pos")


def conformed(raw_books: DataFrame, raw_quotes: DataFrame, run_ts, keep=POSITION) -> DataFrame:
    """All raw rows conformed, tagged with ``table`` ('books' or 'quotes')."""
    books = conform_books(raw_books, run_ts, keep=keep).withColumn("table", F.lit("books"))
    quotes = conform_quotes(raw_quotes, run_ts, keep=keep).withColumn("table", F.lit("quotes"))
    return books.unionByName(quotes)


def annotate(records: DataFrame, crawl_sources: DataFrame) -> DataFrame:
    """Adds source_kind, source_rank, reasons and fingerprint."""
    validated = validate(records, crawl_sources)
    return validated.withColumn("fingerprint", fingerprint_column())


def annotated_raw(t, run_ts) -> DataFrame:
    """Annotated records of every raw_books and raw_quotes row."""
    return annotate(conformed(t.raw_books, t.raw_quotes, run_ts), t.crawl_sources)


def valid(annotated: DataFrame) -> DataFrame:
    return annotated.where(F.size("reasons") == 0)


def kept(annotated: DataFrame, order=ORD_COLUMNS) -> DataFrame:
    """First valid row per fingerprint by ``order``; all annotated columns kept."""
    return keep_first(valid(annotated), key="fingerprint", order=order)


def kept_records(annotated: DataFrame, order=ORD_COLUMNS, columns=RECORD_COLUMNS) -> DataFrame:
    """The consolidated dataset: fingerprint, the canonical columns, source_kind and the order.

    A caller that needs few ``columns`` names them: only those are read and
    pass through the deduplication.
    """
    chosen = [c for c in columns if c not in ("fingerprint", "source_kind", *order)]
    return kept(annotated.select("fingerprint", *chosen, "source_kind", *order, "reasons"), order).drop("reasons")
