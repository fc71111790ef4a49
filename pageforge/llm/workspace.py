"""Table access and intermediate tables for the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pageforge.session import checkpoint_dir, ship_package


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of a corpus folder."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Workspace:
    """Writes intermediate tables to the cluster's shared checkpoint folder.

    A written table cuts the lineage: if an executor is lost, its tasks read
    the table again instead of repeating all earlier steps, and they see the
    same rows.  Every workspace has a folder of its own; the owner of the
    checkpoint folder decides how long finished runs are kept.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
        self._count = 0

    def write(self, df: DataFrame) -> DataFrame:
        self._count += 1
        path = f"{self._folder}/{self._count}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
