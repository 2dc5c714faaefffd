"""Streaming traffic counters: hourly request rates per endpoint and
per-address bursts, with late rows counted into the window they belong to.

The stream only remembers which requests arrived lately, to drop repeats. Each
micro-batch writes its own counts, with a row for every client or address it
saw, and a reader adds them up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formsift.operators.signups import parse_signups
from formsift.streaming.common import distinct_requests, read_log_stream, start, with_arrival

LOGS = (("signup", "signup_requests"), ("submit", "submit_requests"), ("download", "download_requests"))


def hourly_rates_stream(spark: SparkSession, sources: dict[str, str], out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """``sources`` maps endpoint ('signup', 'submit', 'download') to a log folder.

    Repeats are dropped from all logs together, so there is one state to open and save
    a micro-batch. The watermark is that of the log that is furthest behind."""
    logs = [with_arrival(read_log_stream(spark, sources[endpoint], name))
            .select(F.lit(endpoint).alias("endpoint"), "request_id", "ip", "arrived",
                    F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("hour"))
            for endpoint, name in LOGS]
    requests = reduce(DataFrame.unionByName, logs).dropDuplicatesWithinWatermark(["endpoint", "request_id"])

    def build(batch: DataFrame, batch_id: int) -> Iterator[tuple[str, DataFrame]]:
        yield "counts", batch.groupBy("endpoint", "hour", "ip").agg(F.count(F.lit(1)).alias("requests"))
    return start(requests, checkpoint, out, build, available_now)


def hourly_rates_result(spark: SparkSession, out: str) -> DataFrame:
    return (spark.read.parquet(f"{out}/counts").groupBy("endpoint", "hour")
            .agg(F.sum("requests").alias("requests"), F.count_distinct(F.nullif("ip", F.lit(""))).alias("clients")))


def bot_burst_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Per client address, 10-minute window and e-mail address: requests and decoy hits."""
    log = distinct_requests(read_log_stream(spark, source, "signup_requests")).filter("ip != ''")

    def build(batch: DataFrame, batch_id: int) -> Iterator[tuple[str, DataFrame]]:
        window = F.window("received_at", "10 minutes")["start"].cast("timestamp_ntz")
        yield "counts", (parse_signups(batch).groupBy("ip", window.alias("window_start"), F.nullif("email", F.lit("")).alias("email"))
                         .agg(F.count(F.lit(1)).alias("requests"), F.count_if("company_truthy").alias("honeypots")))
    return start(log, checkpoint, out, build, available_now)


def bot_burst_result(spark: SparkSession, out: str, threshold: int = 20) -> DataFrame:
    return (spark.read.parquet(f"{out}/counts").groupBy("ip", "window_start")
            .agg(F.sum("requests").alias("requests"), F.sum("honeypots").alias("honeypots"),
                 F.count_distinct("email").alias("emails"))
            .filter(F.col("requests") >= threshold))
