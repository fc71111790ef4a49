"""Map raw book and quote rows onto the 12-column canonical record.

Both are single projections: no shuffle, fully inside whole-stage codegen,
except the author-URL resolution of quotes, which needs RFC 3986 resolution
and runs as an Arrow-batched UDF only for rows that carry an author URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageforge.functions import text as tx
from pageforge.functions.times import stamp_time
from pageforge.functions.urls import normalize_url, normalize_url_with_base
from pageforge.schema import RECORD_COLUMNS, RECORD_TYPES


def _null(name: str):
    return F.lit(None).cast(RECORD_TYPES[name]).alias(name)


def _passthrough(df: DataFrame, keep) -> list:
    return [F.col(c) for c in keep if c in df.columns]


def conform_books(raw: DataFrame, run_ts, keep=("seed_url", "page_no", "pos")) -> DataFrame:
    """Raw book rows to canonical records; ``keep`` columns are carried in front."""
    return raw.select(
        *_passthrough(raw, keep),
        F.lit(False).alias("cleaning_error"),
        F.col("source"),
        tx.clean_text("title").alias("name_or_title"),
        tx.clean_text("category_raw").alias("category"),
        tx.clean_price("price_raw").alias("price"),
        tx.clean_rating("rating_raw").alias("rating"),
        _null("author"),
        _null("tags"),
        normalize_url("source_url").alias("source_url"),
        stamp_time(run_ts).alias("scraped_at"),
        tx.clean_text("description_raw").alias("description"),
        tx.clean_text("availability_raw").alias("availability"),
        _null("author_url"),
    )


def conform_quotes(raw: DataFrame, run_ts, keep=("seed_url", "page_no", "pos")) -> DataFrame:
    """Raw quote rows to canonical records.

    ``cleaning_error`` is true when the author URL cannot be resolved against
    the page URL; such rows are later rejected with that reason only.
    """
    resolved = normalize_url_with_base("author_url", "source_url")
    staged = raw.withColumn("_author", resolved)
    return staged.select(
        *_passthrough(raw, keep),
        F.col("_author.error").alias("cleaning_error"),
        F.col("source"),
        tx.strip_quotes("quote_raw").alias("name_or_title"),
        _null("category"),
        _null("price"),
        _null("rating"),
        tx.clean_text("author_raw").alias("author"),
        tx.clean_tags("tags_raw").alias("tags"),
        normalize_url("source_url").alias("source_url"),
        stamp_time(run_ts).alias("scraped_at"),
        _null("description"),
        _null("availability"),
        F.col("_author.url").alias("author_url"),
    )


def record_columns():
    return list(RECORD_COLUMNS)
