"""What a crawler's request log says: cost per host, and whether the crawler was polite."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageforge.functions.urls import url_host
from pageforge.operators.ordering import number_rows
from pageforge.operators.robots import robots_filter

PERCENTILES = {"median_ms": 50, "p95_ms": 95}


def _duration_percentiles(log: DataFrame) -> DataFrame:
    """Per host, the least duration that a share of its requests do not exceed.

    Durations are whole milliseconds, so a host has far fewer values than
    requests: they are counted per value first, and no task holds more than
    one row per value of a host.
    """
    counts = log.where(F.col("duration_ms").isNotNull()).groupBy("host", "duration_ms").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("host").orderBy("duration_ms").rowsBetween(Window.unboundedPreceding, 0))
    every = F.sum("n").over(Window.partitionBy("host"))
    ranked = counts.select("host", "duration_ms", upto.alias("upto"), every.alias("every"))
    return ranked.groupBy("host").agg(
        *(F.min(F.when(F.col("upto") * 100 >= F.col("every") * share, F.col("duration_ms"))).alias(name) for name, share in PERCENTILES.items())
    )


def fetch_cost(fetch_log: DataFrame) -> DataFrame:
    """Per host: requests, retries, failures, pages, bytes and time, and the time lost on failures.

    A request failed without a response or with a status from 400.  Pages are
    distinct URLs with a request that did not fail.  Null sizes and durations
    count as zero in sums and are left out of the percentiles.
    """
    log = fetch_log.withColumn("host", url_host("url")).withColumn("bad", F.col("status").isNull() | (F.col("status") >= 400))

    def total(column, where=F.lit(True)):
        return F.coalesce(F.sum(F.when(where, F.col(column).cast("long"))), F.lit(0))

    sums = log.groupBy("host").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.count_if("bad").alias("failed"),
        total("response_bytes").alias("response_bytes"),
        total("duration_ms").alias("duration_ms"),
        total("duration_ms", F.col("bad")).alias("failed_duration_ms"),
    )
    pages = log.where(~F.col("bad")).select("host", "url").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    joined = sums
    for part in (pages, _duration_percentiles(log)):
        part = part.withColumnRenamed("host", "of_host")
        joined = joined.join(part, F.col("host").eqNullSafe(F.col("of_host")), "left").drop("of_host")
    pages = F.coalesce("pages", F.lit(0))
    return joined.select(
        "host", "requests", "retries", "failed", pages.alias("pages"), "response_bytes", "duration_ms", "failed_duration_ms",
        "median_ms", "p95_ms", F.try_divide(F.col("duration_ms").cast("double"), pages).alias("ms_per_page"),
    )


def first_attempt_gaps(log: DataFrame) -> DataFrame:
    """(host, gap): microseconds between neighbouring first attempts of a host.

    The requests are numbered in one global order of host and time, and each
    meets the one before it by number, so a host with most of the requests is
    spread over many tasks.
    """
    first = log.where("attempt = 1").select("host", F.unix_micros("requested_at").alias("at"))
    placed = number_rows(first, "host", "at", name="place")
    before = placed.select((F.col("place") + 1).alias("place"), F.col("host").alias("host_before"), F.col("at").alias("at_before"))
    near = placed.join(before, "place").where(F.col("host").eqNullSafe(F.col("host_before")))
    return near.select("host", (F.col("at") - F.col("at_before")).alias("gap"))


def politeness_audit(fetch_log: DataFrame, robots_files: DataFrame, user_agent: str, pace_ms: int = 500, most_retries: int = 3) -> DataFrame:
    """Per host: did the crawler keep its pace, its retry limit and the host's robots rules?

    ``too_soon`` counts first attempts within ``pace_ms`` of the host's one
    before; retries do not count for the pace.  ``blocked_requests`` are
    requests of any kind that the robots rules disallow.
    """
    log = fetch_log.withColumn("host", url_host("url"))
    gaps = first_attempt_gaps(log).groupBy("host").agg(F.floor(F.min("gap") / 1000).alias("shortest_gap_ms"), F.count_if(F.col("gap") < pace_ms * 1000).alias("too_soon"))
    per_url = log.groupBy("host", "url").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("attempt") == 1).alias("first_attempts"),
        F.count_if(F.col("attempt") > 1 + most_retries).alias("over_retry_limit"),
    )
    rules = robots_filter(per_url, robots_files, user_agent).select("url", "allowed")
    sums = per_url.join(rules, "url", "left").groupBy("host").agg(
        *(F.sum(c).alias(c) for c in ("requests", "first_attempts", "over_retry_limit")),
        F.sum(F.when(F.col("allowed"), 0).otherwise(F.col("requests"))).alias("blocked_requests"),
    )
    joined = sums.join(gaps.withColumnRenamed("host", "of_host"), F.col("host").eqNullSafe(F.col("of_host")), "left")
    return joined.select(
        "host", "requests", "first_attempts", "shortest_gap_ms", F.coalesce("too_soon", F.lit(0)).alias("too_soon"), "over_retry_limit", "blocked_requests"
    )
