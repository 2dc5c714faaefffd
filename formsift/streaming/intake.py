"""Streaming intake of signups, submissions and downloads, and a clean
de-duplicated signup log."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formsift.config import ARCHIVE, Settings
from formsift.operators import attachments as att
from formsift.operators import notifications as note
from formsift.operators import signups as sops
from formsift.operators import submissions as subops
from formsift.operators.audit import signup_failures
from formsift.operators.downloads import OUTCOME_COLUMNS as DOWNLOAD_COLUMNS
from formsift.operators.downloads import parse_downloads, resolve_downloads
from formsift.session import read_or_empty
from formsift.sources import read
from formsift.sources.tables import SCHEMAS
from formsift.streaming.common import FILES_PER_TRIGGER, distinct_requests, kept, read_log_stream, start, start_writer

SIGNUP_COLUMNS = ["request_id", "received_at", "email", "reason", "status"]
SUBMIT_COLUMNS = ["request_id", "received_at", "reason", "status", "submission_id"]
REPLY_HORIZON = "7 DAYS"
LOG_COLUMNS = ["request_id", "received_at", "http_method", "ip", "body"]


def signup_stream(spark: SparkSession, source: str, tables: str, out: str, checkpoint: str,
                  settings: Settings = ARCHIVE, available_now: bool = True) -> StreamingQuery:
    """Triage signups as they arrive; verdicts and replies are static lookups.
    Each micro-batch writes its outcomes, subscriber outbox and failure log.

    Requests are settled in the stream itself, by the shuffle on their id that drops
    repeats, so the rules are planned once and a micro-batch only has to be written."""
    verdicts = read(spark, tables, "challenge_verdicts")
    replies = read(spark, tables, "provider_replies")
    requests = distinct_requests(read_log_stream(spark, source, "signup_requests"))
    stream = sops.settle_signups(sops.triage_signups(sops.parse_signups(requests), verdicts, settings), replies)

    def build(settled: DataFrame, batch_id: int) -> Iterator[tuple[str, DataFrame]]:
        yield "outcomes", settled.select(*SIGNUP_COLUMNS)
        yield "failure_log", signup_failures(settled)
        yield "subscriber_outbox", sops.subscriber_outbox(
            settled.filter(F.col("reason").isin(*sops.READY_OUTCOMES)).withColumn("reason", F.lit("ready")))
    return start(stream.select(*SIGNUP_COLUMNS, "ip", "reply_status", "reply_body"), checkpoint, out, build, available_now)


def signup_log_dedupe_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Append each first delivery of a signup request to a clean table (the
    file sink commits each batch exactly once)."""
    stream = distinct_requests(read_log_stream(spark, source, "signup_requests")).select(*LOG_COLUMNS)
    w = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return start_writer(spark, w.outputMode("append"), available_now)


def download_stream(spark: SparkSession, source: str, tables: str, out: str, checkpoint: str,
                    settings: Settings = ARCHIVE, available_now: bool = True) -> StreamingQuery:
    """Resolve downloads as they arrive against the static object store."""
    versions = read(spark, tables, "object_versions")
    stream = distinct_requests(read_log_stream(spark, source, "download_requests"))

    def build(batch: DataFrame, batch_id: int) -> Iterator[tuple[str, DataFrame]]:
        yield "outcomes", resolve_downloads(parse_downloads(batch), versions, settings).select(*DOWNLOAD_COLUMNS)
    return start(stream, checkpoint, out, build, available_now)


NESTED_PART = ("struct<pos:int,field:string,value:string,file_name:string,mime:string,size:bigint,"
               "content:binary>")
NESTED_SUBMISSION = f"{SCHEMAS['submit_requests']}, parts array<{NESTED_PART}>"


def nest_submissions(requests: DataFrame, parts: DataFrame) -> DataFrame:
    """One record per distinct request carrying all its parts, so a request
    and its parts always arrive in the same micro-batch."""
    nested = (parts.dropDuplicates(["request_id", "pos"])
              .groupBy("request_id")
              .agg(F.array_sort(F.collect_list(F.struct("pos", "field", "value", "file_name", "mime", "size",
                                                        "content"))).alias("parts")))
    return (requests.dropDuplicates(["request_id"]).join(nested, "request_id", "left")
            .withColumn("parts", F.coalesce("parts", F.array().cast(f"array<{NESTED_PART}>"))))


def submission_stream(spark: SparkSession, source: str, tables: str, out: str, checkpoint: str,
                      settings: Settings = ARCHIVE, available_now: bool = True,
                      id_digits: int = subops.ID_DIGITS) -> StreamingQuery:
    """Triage nested submission records per micro-batch and write outcomes,
    manifest, stored objects and the notification outbox for the batch.

    Every batch also writes how many submission ids it took. The next ones go on
    from there, and a replayed batch counts only what came before it, so ids are
    never used twice and don't change."""
    verdicts = read(spark, tables, "challenge_verdicts")
    replies = read(spark, tables, "provider_replies")
    configure_stream = (spark.readStream.schema(NESTED_SUBMISSION).option("maxFilesPerTrigger", FILES_PER_TRIGGER)
                        .parquet(source))
    stream = distinct_requests(configure_stream)

    def build(batch: DataFrame, batch_id: int) -> Iterator[tuple[str, DataFrame]]:
        reqs = batch.drop("parts")
        parts = batch.select("request_id", F.explode("parts").alias("p")).select("request_id", "p.*")
        triaged = subops.triage_submissions(subops.assemble_submissions(reqs, parts), verdicts, settings)
        issued = read_or_empty(spark, f"{out}/issued_ids", f"{subops.ISSUED_COLUMNS}, batch_id bigint")
        numbered = subops.assign_ids(note.settle_submissions(triaged, replies),
                                     issued.filter(F.col("batch_id") < batch_id), id_digits)
        with kept(numbered) as settled:
            sent = F.col("reason").isin("pending", "accepted", "notify_failed")
            as_written = settled.withColumn("reason", F.when(sent, F.lit("ready")).otherwise(F.col("reason")))
            manifest = att.attachment_manifest(as_written)
            yield "outcomes", settled.select(*SUBMIT_COLUMNS)
            yield "issued_ids", subops.issued_counts(settled, id_digits)
            yield "manifest", manifest.select(*att.MANIFEST_COLUMNS, F.to_date("received_at").alias("day"))
            yield "objects", att.store_attachments(manifest, parts).withColumn("day", F.to_date("received_at"))
            ready = settled.filter(sent).withColumn("reason", F.lit("ready"))
            yield "notification_outbox", note.notification_outbox(ready, settings)
    return start(stream, checkpoint, out, build, available_now)


def signup_reply_stream(spark: SparkSession, signup_source: str, reply_source: str, tables: str, out: str,
                        checkpoint: str, settings: Settings = ARCHIVE, available_now: bool = True) -> StreamingQuery:
    """Join forwarded signups with list replies that arrive later. A signup
    and its reply meet if they arrive within ``REPLY_HORIZON`` of each other,
    whatever times they carry, so the state is bounded. Later replies are left to
    the outcome merge. Each match is emitted once to an exactly-once file sink."""
    verdicts = read(spark, tables, "challenge_verdicts")
    reqs = distinct_requests(read_log_stream(spark, signup_source, "signup_requests"))
    ready = (sops.triage_signups(sops.parse_signups(reqs), verdicts, settings)
             .filter(F.col("reason") == "ready").select("request_id", "arrived"))
    replies = (distinct_requests(read_log_stream(spark, reply_source, "provider_replies").filter("provider = 'list'"))
               .select(F.col("request_id").alias("reply_request_id"), F.col("arrived").alias("reply_arrived"),
                       F.col("status").alias("reply_status"), F.col("body").alias("reply_body")))
    joined = ready.join(replies, F.expr(
        f"request_id = reply_request_id AND reply_arrived BETWEEN arrived - INTERVAL {REPLY_HORIZON} "
        f"AND arrived + INTERVAL {REPLY_HORIZON}"))
    reason, status = sops.classify_list_reply()
    result = joined.select("request_id", reason.alias("reason"), status.alias("status"))
    w = result.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return start_writer(spark, w.outputMode("append"), available_now)
