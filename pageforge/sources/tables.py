"""Readers for the stored crawl tables.

Every table is one Parquet dataset under a caller-given folder.  Reads are
lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageforge.session import ship_package

TABLES = (
    "crawl_sources",
    "robots_files",
    "crawl_pages",
    "raw_books",
    "raw_quotes",
    "fingerprint_state",
    "record_history",
    "fetch_log",
    "custom_sites",
    "custom_pages",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Session setting: how many tasks to deal every scanned table to.  For stores that
# were written as a few large row groups, which a scan cannot split.
SCAN_TASKS = "spark.pageforge.scan.tasks"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table as a DataFrame."""
    table = spark.read.parquet(table_path(tables_dir, name))
    tasks = spark.conf.get(SCAN_TASKS, None)
    return table.repartition(int(tasks)) if tasks else table


class Tables:
    """Lazy accessors for the tables of one store folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir
        ship_package(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)
