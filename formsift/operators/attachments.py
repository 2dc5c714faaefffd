"""Attachments: which files the submission handler writes, under which keys,
their download links, and the stored objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.config import STORAGE_PREFIX, TYPES_WITH_FILES, Settings
from formsift.functions import kilobytes, safe_name, uri_encode, url_origin
from formsift.functions.text import content_type

# Reasons whose requests wrote files: ready ones, and those rejected midway
# through the file loop (their earlier files stay behind as orphans).
WRITES_FILES = ("ready", "file_too_large", "file_type")
ORPHANING = ("file_too_large", "file_type")

MANIFEST_COLUMNS = ["request_id", "pos", "submission_id", "safe_name", "key", "name", "size",
                    "content_type", "orphaned"]


def stored_files(reason: str = "reason") -> Column:
    """The row's files that the handler wrote, in pos order: non-empty ones
    before the first bad file, for method and variation requests that got
    that far. Each element gains its safe name and storage key."""
    writes = F.col(reason).isin(*WRITES_FILES) & F.col("type").isin(*TYPES_WITH_FILES)
    kept = F.filter(F.col("files"), lambda f: (f["size"] > 0) &
                    (F.col("bad_pos").isNull() | (f["pos"] < F.col("bad_pos"))))
    keyed = F.transform(kept, lambda f: F.struct(
        f["pos"].alias("pos"), f["name"].alias("name"), f["mime"].alias("mime"), f["size"].alias("size"),
        safe_name(f["name"]).alias("safe_name"),
        F.concat(F.lit(STORAGE_PREFIX), F.col("submission_id"), F.lit("/"), safe_name(f["name"])).alias("key")))
    return F.when(writes, keyed).otherwise(F.array())


def attachment_manifest(triaged: DataFrame) -> DataFrame:
    """One row per written file, exploded from each request's own row (no
    shuffle). Files of requests rejected after they were written are marked
    ``orphaned``. Names that sanitise alike share one key."""
    return (triaged.select("request_id", "received_at", "submission_id", "reason",
                           F.explode(stored_files()).alias("f"))
            .select("request_id", "received_at", F.col("f.pos").alias("pos"), "submission_id",
                    F.col("f.safe_name").alias("safe_name"), F.col("f.key").alias("key"),
                    F.col("f.name").alias("name"), F.col("f.size").alias("size"),
                    content_type(F.col("f.mime")).alias("content_type"),
                    F.col("reason").isin(*ORPHANING).alias("orphaned"), "reason"))


def link_origin(settings: Settings, url: Column) -> Column:
    """Configured site origin, else the request URL's origin; one trailing
    '/' removed."""
    if settings.site_origin:
        origin = F.lit(settings.site_origin)
    else:
        origin = url_origin(url)
    return F.regexp_replace(origin, r"/\z", "")


def file_link(settings: Settings, key: Column, url: Column) -> Column:
    """Token-gated download link of one stored key."""
    return F.concat(link_origin(settings, url), F.lit("/api/file?key="), uri_encode(key),
                    F.lit("&token="), uri_encode(F.lit(settings.file_token or "")))


def download_links(triaged: DataFrame, settings: Settings) -> DataFrame:
    """Link and rounded kilobyte size of every file stored for a ready request."""
    return (triaged.filter(F.col("reason") == "ready")
            .select("request_id", "url", F.explode(stored_files()).alias("f"))
            .select("request_id", F.col("f.pos").alias("pos"), F.col("f.key").alias("key"),
                    file_link(settings, F.col("f.key"), F.col("url")).alias("link"),
                    kilobytes(F.col("f.size")).alias("size_kb")))


def store_attachments(manifest: DataFrame, parts: DataFrame) -> DataFrame:
    """The object each key ends up holding: the highest-pos file written to it,
    with its bytes from the form part. Keys are unique per request, so the
    choice is an aggregation by key; the bytes are joined last, from file
    parts only, and repeat deliveries are dropped on the join keys (already
    the partitioning of the join, so no further shuffle)."""
    winners = (manifest.groupBy("key")
               .agg(F.max_by(F.struct("request_id", "pos", "received_at", "size", "content_type"),
                             F.col("pos")).alias("w"))
               .select("key", "w.*"))
    content = (parts.filter((F.col("field") == "files") & (F.col("size") > 0))
               .select("request_id", "pos", "content"))
    return (winners.join(content, ["request_id", "pos"], "left")
            .dropDuplicates(["request_id", "pos"])
            .select("key", "request_id", "pos", "received_at", "size", "content_type", "content"))
