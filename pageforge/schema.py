"""Schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

# Canonical record columns, in output order.
RECORD_COLUMNS = [
    "source",
    "name_or_title",
    "category",
    "price",
    "rating",
    "author",
    "tags",
    "source_url",
    "scraped_at",
    "description",
    "availability",
    "author_url",
]

RECORD_TYPES = {
    "source": T.StringType(),
    "name_or_title": T.StringType(),
    "category": T.StringType(),
    "price": T.DoubleType(),
    "rating": T.IntegerType(),
    "author": T.StringType(),
    "tags": T.StringType(),
    "source_url": T.StringType(),
    "scraped_at": T.TimestampType(),
    "description": T.StringType(),
    "availability": T.StringType(),
    "author_url": T.StringType(),
}

# Columns that locate a raw row in document order inside its listing chain.
POSITION_COLUMNS = ["seed_url", "page_no", "pos"]

RAW_BOOK_FIELDS = [
    "title",
    "source_url",
    "price_raw",
    "rating_raw",
    "availability_raw",
    "category_raw",
    "description_raw",
]

RAW_QUOTE_FIELDS = ["quote_raw", "author_raw", "tags_raw", "author_url", "source_url"]

RAW_BOOKS_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("seed_url", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
    ]
    + [T.StructField(f, T.StringType()) for f in RAW_BOOK_FIELDS]
)

RAW_QUOTES_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("seed_url", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("quote_raw", T.StringType()),
        T.StructField("author_raw", T.StringType()),
        T.StructField("tags_raw", T.ArrayType(T.StringType())),
        T.StructField("author_url", T.StringType()),
        T.StructField("source_url", T.StringType()),
    ]
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("committed", T.BooleanType()),
    ]
)

HISTORY_TYPES = dict(RECORD_TYPES, price=T.DecimalType(10, 2), rating=T.ShortType())

HISTORY_SCHEMA = T.StructType(
    [T.StructField("fingerprint", T.StringType())]
    + [T.StructField(c, HISTORY_TYPES[c]) for c in RECORD_COLUMNS]
    + [
        T.StructField("first_seen_at", T.TimestampType()),
        T.StructField("last_seen_at", T.TimestampType()),
    ]
)
