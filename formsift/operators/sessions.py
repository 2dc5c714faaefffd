"""Sessionising client activity when one address may send a large share of
all requests.

A session ends after a gap of more than ``gap`` seconds. Rows are ordered
inside (ip, time bucket) chunks only, so a busy address is spread over many
tasks; what crosses a bucket boundary (the previous request's time and the
open session's start) comes from a per-bucket summary table, which is small
because it has one row per (ip, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, gap_seconds: int = 1800, bucket: str = "hour") -> DataFrame:
    """``events`` has ``ip``, ``received_at``, ``request_id``. Returns the
    rows with ``session_start`` (time) and ``session_key`` (start time and
    request id of the session's first request)."""
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")
    ev = events.withColumn("_b", F.date_trunc(bucket, F.col("received_at")))
    order = F.struct("received_at", "request_id")
    chunk = Window.partitionBy("ip", "_b").orderBy("received_at", "request_id")
    ev = ev.withColumn("_prev", F.lag("received_at").over(chunk))
    summary = (ev.groupBy("ip", "_b").agg(F.max("received_at").alias("_last")))
    by_ip = Window.partitionBy("ip").orderBy("_b")
    summary = summary.withColumn("_prev_last", F.lag("_last").over(by_ip))
    ev = ev.join(summary.select("ip", "_b", "_prev_last"), ["ip", "_b"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    ev = ev.withColumn("_new", prev.isNull() | (F.col("received_at") > prev + gap))
    start_here = F.last(F.when(F.col("_new"), order), ignorenulls=True).over(
        chunk.rowsBetween(Window.unboundedPreceding, 0))
    ev = ev.withColumn("_start", start_here)
    starts = (ev.filter("_new").groupBy("ip", "_b").agg(F.max(order).alias("_bucket_last_start")))
    carried = (summary.select("ip", "_b").join(starts, ["ip", "_b"], "left")
               .withColumn("_carry", F.last("_bucket_last_start", ignorenulls=True).over(
                   by_ip.rowsBetween(Window.unboundedPreceding, -1))))
    ev = ev.join(carried.select("ip", "_b", "_carry"), ["ip", "_b"])
    key = F.coalesce(F.col("_start"), F.col("_carry"))
    return (ev.withColumn("session_key", key)
              .withColumn("session_start", key["received_at"])
              .drop("_b", "_prev", "_prev_last", "_new", "_start", "_carry"))


def ip_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per session: bounds, size and requests per endpoint."""
    s = sessionize(events, gap_seconds)
    return (s.groupBy("ip", "session_key")
            .agg(F.min("received_at").alias("session_start"), F.max("received_at").alias("session_end"),
                 F.count("*").alias("requests"),
                 F.count(F.when(F.col("endpoint") == "signup", 1)).alias("signups"),
                 F.count(F.when(F.col("endpoint") == "submit", 1)).alias("submits"),
                 F.count(F.when(F.col("endpoint") == "download", 1)).alias("downloads"))
            .drop("session_key"))
