"""Global row numbers without sending all rows through one task."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageforge.session import checkpoint_dir


def number_rows(df: DataFrame, *order: Column | str, name: str = "row_number") -> DataFrame:
    """Add the position of every row (from 0, ``long``) in a global order.

    Rows are range-partitioned once and sorted inside their partitions.  The
    sorted rows are written to the shared checkpoint folder, because range
    bounds are drawn from a sample: a task repeated after the loss of an
    executor must see the same partitions.  A small table of partition sizes
    then turns local positions into global ones.
    """
    spark = df.sparkSession
    part, place = f"{name}_part", f"{name}_place"
    placed = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(part, F.spark_partition_id())
        .withColumn(place, F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    )
    path = f"{checkpoint_dir(spark)}/ordered-{uuid.uuid4().hex}"
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)
    sizes = placed.groupBy(F.col(part).alias("of_part")).agg(F.count("*").alias("part_rows"))
    before = Window.orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("of_part", F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("part_start"))
    numbered = placed.join(starts, F.col(part) == F.col("of_part"))
    return numbered.withColumn(name, F.col("part_start") + F.col(place)).drop(part, place, "of_part", "part_start")
