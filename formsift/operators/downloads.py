"""Token-gated attachment downloads: parse the access log, authorise each
request, resolve it against the store and derive the response headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.config import STORAGE_PREFIX, Settings
from formsift.functions import base_name, query_param
from formsift.functions.rules import first_match
from formsift.operators.objects import current_versions, latest_objects
from formsift.operators.screening import method_ok

OUTCOME_COLUMNS = ["request_id", "key", "reason", "status", "content_type", "size", "etag", "filename"]


def parse_downloads(requests: DataFrame) -> DataFrame:
    """The decoded ``key`` and ``token`` of each access-log URL ('' when absent)."""
    return requests.select("request_id", "received_at", "http_method", "ip",
                           query_param(F.col("url"), "key").alias("key"),
                           query_param(F.col("url"), "token").alias("token"))


def resolve_downloads(downloads: DataFrame, versions: DataFrame, settings: Settings,
                      with_content: bool = False) -> DataFrame:
    """Authorise, then look up. Refused requests get a join key of their own, so they
    are spread out and carry no object data; the store side is reduced to one row per
    key before the join (AQE splits hot keys). With ``with_content`` served requests
    carry the object's bytes."""
    token_ok = F.lit(bool(settings.file_token)) & (F.col("token") == F.lit(settings.file_token or ""))
    pre = [
        (~method_ok("download"), "method_not_allowed", 405),
        (~token_ok, "forbidden", 403),
        (~F.col("key").startswith(STORAGE_PREFIX), "bad_prefix", 404),
        (F.lit(not settings.storage), "storage_not_configured", 500),
    ]
    reason, status = first_match(pre)
    df = downloads.withColumn("pre_reason", reason).withColumn("pre_status", status)
    content = ["content"] if with_content else []
    cur = (latest_objects(versions) if with_content else current_versions(versions)).select(
        F.col("key").alias("lookup_key"), F.lit(True).alias("found"), "content_type", "size", "etag", *content)
    df = df.withColumn("lookup_key", F.when(F.col("pre_reason").isNull(), F.col("key"))
                       .otherwise(F.concat(F.lit("refused/"), F.col("request_id").cast("string"))))
    df = df.join(cur, "lookup_key", "left")
    found = F.coalesce(F.col("found"), F.lit(False))
    served = F.col("pre_reason").isNull() & found
    return df.select(
        "request_id", "received_at", "ip", "key", "token",
        F.coalesce(F.col("pre_reason"), F.when(found, F.lit("served")).otherwise(F.lit("not_found"))).alias("reason"),
        F.coalesce(F.col("pre_status"), F.when(found, F.lit(200)).otherwise(F.lit(404))).cast("int").alias("status"),
        F.when(served, F.col("content_type")).alias("content_type"),
        F.when(served, F.col("size")).alias("size"),
        F.when(served, F.concat(F.lit('"'), F.col("etag"), F.lit('"'))).alias("etag"),
        F.when(served, base_name(F.col("key"))).alias("filename"),
        *[F.when(served, F.col(c)).alias(c) for c in content])


REFUSALS = {405: "Method not allowed.", 403: "Not authorized.", 404: "Not found.", 500: "Storage not configured."}


def download_responses(downloads: DataFrame, versions: DataFrame, settings: Settings) -> DataFrame:
    """The answer to every request: status, headers and body. A refusal has a short
    text and no headers, and doesn't tell whether an object exists."""
    df = resolve_downloads(downloads, versions, settings, with_content=True)
    served = F.col("reason") == "served"
    refusal = F.coalesce(*[F.when(F.col("status") == status, F.lit(text)) for status, text in REFUSALS.items()])
    return df.select(
        "request_id", "status", "content_type", "etag",
        F.when(served, F.concat(F.lit('attachment; filename="'), "filename", F.lit('"'))).alias("content_disposition"),
        F.when(served, F.lit("private, no-store")).alias("cache_control"),
        F.when(served, F.col("content")).otherwise(refusal.cast("binary")).alias("body"))
