"""The versioned attachment store: which version each key serves, and which
versions were silently replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

META = ["version_id", "written_at", "size", "content_type", "etag"]
CURRENT_OBJECTS = ("key string, version_id string, written_at timestamp_ntz, size bigint, content_type string, "
                   "etag string, content binary, versions bigint")
CURRENT_COLUMNS = ["key", "version_id", "written_at", "size", "content_type", "etag", "content", "versions"]


def current_versions(versions: DataFrame) -> DataFrame:
    """Per key, the metadata of the version it serves (latest ``written_at``,
    ties to the greater ``version_id``) and how many versions it has. Chosen
    on metadata alone, so no file bytes enter the aggregation; partial
    aggregation keeps one candidate per key per task before the shuffle."""
    return (versions.groupBy("key")
            .agg(F.max_by(F.struct(*META), F.struct("written_at", "version_id")).alias("cur"),
                 F.count("*").alias("versions"))
            .select("key", "cur.*", "versions"))


def latest_objects(versions: DataFrame) -> DataFrame:
    """The object each key currently serves, bytes included (joined last, by
    version id)."""
    cur = current_versions(versions)
    content = versions.select("version_id", "content").dropDuplicates(["version_id"])
    return cur.join(content, "version_id", "left").select(*CURRENT_COLUMNS)


def object_part() -> Column:
    """Objects lie by the day in their submission's id, so new uploads touch few
    parts; other keys are spread over sixteen."""
    day = F.regexp_extract("key", r"^submissions/(\d{4}-\d{2}-\d{2})-", 1)
    return F.when(day != "", day).otherwise(F.concat(F.lit("other-"), F.pmod(F.xxhash64("key"), F.lit(16)).cast("string")))


def merge_current(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert a batch of new versions into a current-object table by key: a
    key's row changes only when an incoming version is later; version counts
    add up. The winner is chosen on metadata alone and its bytes are joined
    by version id afterwards. ``incoming`` has the ``object_versions``
    columns; ``current`` those of ``latest_objects``."""
    meta = (current.select("key", *META, "versions")
            .unionByName(current_versions(incoming)))
    winners = (meta.groupBy("key")
               .agg(F.max_by(F.struct(*META), F.struct("written_at", "version_id")).alias("cur"),
                    F.sum("versions").alias("versions"))
               .select("key", "cur.*", "versions"))
    content = (current.select("version_id", "content")
               .unionByName(incoming.select("version_id", "content"))
               .dropDuplicates(["version_id"]))
    return winners.join(content, "version_id", "left").select(*CURRENT_COLUMNS)


def overwritten_objects(versions: DataFrame) -> DataFrame:
    """Every version that is not its key's current one, with the version that
    replaced it. Row count = versions - distinct keys."""
    cur = current_versions(versions).select("key", F.col("version_id").alias("replaced_by"))
    return (versions.select("key", "version_id", "written_at", "size")
            .join(cur, "key")
            .filter(F.col("version_id") != F.col("replaced_by")))
