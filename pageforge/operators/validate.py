"""Validation rules, quarantine split and the source catalogue lookup.

Every rule is a null-safe predicate; the reasons column lists every failing
rule in a fixed order, so one pass over the records yields both the valid
rows and the quarantine with its reason codes.  No shuffle is needed beyond
the lookup of the (small, site-sized) source catalogue, which Spark
broadcasts only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageforge.functions.text import is_blank

REASON_CODES = [
    "invalid_source",
    "missing_name_or_title",
    "invalid_source_url",
    "invalid_scraped_at",
    "invalid_price",
    "invalid_rating",
    "missing_category",
    "missing_author",
    "invalid_author_url",
]


def source_catalogue(crawl_sources: DataFrame) -> DataFrame:
    """(source, source_kind, source_rank) per declared source label."""
    return crawl_sources.select(
        F.col("source"),
        F.col("kind").alias("source_kind"),
        F.col("rank").alias("source_rank"),
    )


def with_source_info(records: DataFrame, crawl_sources: DataFrame) -> DataFrame:
    """Attach source_kind and source_rank by exact label; unknown labels get nulls."""
    return records.join(source_catalogue(crawl_sources), on="source", how="left")


def _http(c):
    col = F.col(c)
    return col.startswith("http://") | col.startswith("https://")


def reasons_column() -> F.Column:
    """Ordered list of failing rule codes; expects source_kind and cleaning_error."""
    kind = F.col("source_kind")
    books = kind == "books"
    quotes = kind == "quotes"
    checks = [
        ("invalid_source", kind.isNull()),
        ("missing_name_or_title", is_blank("name_or_title")),
        ("invalid_source_url", ~F.coalesce(_http("source_url"), F.lit(False))),
        ("invalid_scraped_at", F.col("scraped_at").isNull()),
        (
            "invalid_price",
            books & (F.col("price").isNull() | (F.col("price") < 0)),
        ),
        (
            "invalid_rating",
            books & ~F.coalesce(F.col("rating").between(1, 5), F.lit(False)),
        ),
        ("missing_category", books & is_blank("category")),
        ("missing_author", quotes & is_blank("author")),
        (
            "invalid_author_url",
            quotes & F.col("author_url").isNotNull() & ~F.coalesce(_http("author_url"), F.lit(False)),
        ),
    ]
    listed = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks])
    )
    return F.when(
        F.coalesce(F.col("cleaning_error"), F.lit(False)), F.array(F.lit("cleaning_error"))
    ).otherwise(listed)


def validate(records: DataFrame, crawl_sources: DataFrame) -> DataFrame:
    """Records with source_kind, source_rank and the ordered ``reasons`` list."""
    enriched = records if "source_kind" in records.columns else with_source_info(records, crawl_sources)
    return enriched.withColumn("reasons", reasons_column())


def quarantine(validated: DataFrame) -> DataFrame:
    """Adds ``valid`` (no reason) to validated records."""
    return validated.withColumn("valid", F.size("reasons") == 0)


def valid_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.size("reasons") == 0)


def rejected_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.size("reasons") > 0)
