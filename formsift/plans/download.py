"""Download and object-store jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.config import ARCHIVE, Settings
from formsift.operators import downloads as ops
from formsift.operators import objects as objs
from formsift.session import output_dir, write_table
from formsift.sources import read, read_distinct
from formsift.sources.upserts import current_rows, merge_batches


def resolved(spark: SparkSession, tables: str, settings: Settings = ARCHIVE) -> DataFrame:
    """Every distinct download request with its outcome and header columns."""
    return ops.resolve_downloads(ops.parse_downloads(read_distinct(spark, tables, "download_requests")),
                                 read(spark, tables, "object_versions"), settings)


def parse_downloads(spark: SparkSession, tables: str) -> DataFrame:
    return ops.parse_downloads(read_distinct(spark, tables, "download_requests"))


def download_intake(spark: SparkSession, tables: str, out: str | None = None,
                    settings: Settings = ARCHIVE) -> DataFrame:
    """End-to-end download job: writes the download outcomes table."""
    path = output_dir(spark, "download_intake", out)
    return write_table(resolved(spark, tables, settings).select(*ops.OUTCOME_COLUMNS), f"{path}/outcomes")


def latest_objects(spark: SparkSession, tables: str, out: str | None = None, batch: str = "export") -> DataFrame:
    """Merge an export of object versions into the current-object table and return
    the table. ``out`` may hold one already; ``batch`` names the export, and one that
    has been merged before changes nothing."""
    table = f"{output_dir(spark, 'latest_objects', out)}/current_objects"
    merge_batches(spark, table, [(batch, read(spark, tables, "object_versions"))], objs.object_part(), objs.CURRENT_OBJECTS,
                  objs.merge_current)
    return current_rows(spark, table, objs.CURRENT_OBJECTS)


def overwritten_objects(spark: SparkSession, tables: str) -> DataFrame:
    return objs.overwritten_objects(read(spark, tables, "object_versions"))


def download_popularity(spark: SparkSession, tables: str) -> DataFrame:
    """Per served key: downloads, distinct clients, first and last time."""
    return (resolved(spark, tables).filter(F.col("reason") == "served")
            .groupBy("key")
            .agg(F.count("*").alias("downloads"),
                 F.count_distinct(F.nullif(F.col("ip"), F.lit(""))).alias("clients"),
                 F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")))


def broken_download_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Authorised keys the store does not hold."""
    return (resolved(spark, tables).filter(F.col("reason") == "not_found")
            .groupBy("key")
            .agg(F.count("*").alias("requests"),
                 F.count_distinct(F.nullif(F.col("ip"), F.lit(""))).alias("ips"),
                 F.max("received_at").alias("last_seen")))


def token_abuse_report(spark: SparkSession, tables: str) -> DataFrame:
    """Clients refused for a wrong or missing token."""
    return (resolved(spark, tables).filter(F.col("reason") == "forbidden")
            .groupBy("ip")
            .agg(F.count("*").alias("refused"), F.count_distinct("key").alias("keys"),
                 F.count(F.when(F.col("token") == "", 1)).alias("empty_token"),
                 F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")))


# Reference SQL (DuckDB, tables as views) for overwritten_objects.
OVERWRITTEN_OBJECTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY written_at DESC, version_id DESC) AS rn
  FROM object_versions)
SELECT v.key, v.version_id, v.written_at, v.size, c.version_id AS replaced_by
FROM ranked v JOIN ranked c ON v.key = c.key AND c.rn = 1
WHERE v.rn > 1
"""
