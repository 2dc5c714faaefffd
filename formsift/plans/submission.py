"""Submission jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.config import ARCHIVE, Settings
from formsift.operators import attachments as att
from formsift.operators import notifications as note
from formsift.operators import submissions as ops
from formsift.operators.audit import submission_failures
from formsift.session import output_dir, write_table
from formsift.sources import read, read_distinct

OUTCOME_COLUMNS = ["request_id", "received_at", "reason", "status", "submission_id"]
READY_OUTCOMES = ("pending", "accepted", "notify_failed")


def assembled(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct submission requests with their parts pivoted onto the row."""
    return ops.assemble_submissions(read_distinct(spark, tables, "submit_requests"),
                                    read(spark, tables, "form_parts"))


def triaged(spark: SparkSession, tables: str, settings: Settings = ARCHIVE) -> DataFrame:
    """Assembled, triaged submissions with their ids."""
    return ops.assign_ids(ops.triage_submissions(assembled(spark, tables),
                                                 read(spark, tables, "challenge_verdicts"), settings))


def settled(spark: SparkSession, tables: str, settings: Settings = ARCHIVE,
            replies: DataFrame | None = None) -> DataFrame:
    """Triaged submissions settled by their mail replies, with ids. The
    reply join comes before the id assignment so it reuses the request-id
    partitioning of the log, verdict and parts joins."""
    if replies is None:
        replies = read(spark, tables, "provider_replies")
    t = ops.triage_submissions(assembled(spark, tables), read(spark, tables, "challenge_verdicts"), settings)
    return ops.assign_ids(note.settle_submissions(t, replies))


def manifest(spark: SparkSession, tables: str, settings: Settings = ARCHIVE) -> DataFrame:
    return att.attachment_manifest(triaged(spark, tables, settings))


def assemble_submissions(spark: SparkSession, tables: str) -> DataFrame:
    cols = ["request_id", "received_at", "malformed", *ops.TEXT_FIELDS[:5], "challenge_token",
            *ops.TEXT_FIELDS[5:], "files"]
    return assembled(spark, tables).select(*cols)


def triage_submissions(spark: SparkSession, tables: str) -> DataFrame:
    return triaged(spark, tables).select("request_id", "reason", "status", "bad_pos")


def validate_attachments(spark: SparkSession, tables: str) -> DataFrame:
    return ops.validate_attachments(assembled(spark, tables))


def assign_ids(spark: SparkSession, tables: str) -> DataFrame:
    return (triaged(spark, tables).filter(F.col("submission_id").isNotNull())
            .select("request_id", F.to_date("received_at").alias("day"), "submission_id"))


def attachment_manifest(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the manifest partitioned by UTC date and return it."""
    path = output_dir(spark, "attachment_manifest", out)
    m = manifest(spark, tables).withColumn("day", F.to_date("received_at"))
    return write_table(m.select(*att.MANIFEST_COLUMNS, "day"), f"{path}/manifest",
                       partition_by=["day"]).select(*att.MANIFEST_COLUMNS)


def store_attachments(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the stored objects partitioned by UTC date and read them back."""
    path = output_dir(spark, "store_attachments", out)
    objs = att.store_attachments(manifest(spark, tables), read(spark, tables, "form_parts"))
    cols = objs.columns
    return write_table(objs.withColumn("day", F.to_date("received_at")), f"{path}/objects",
                       partition_by=["day"]).select(*cols)


def download_links(spark: SparkSession, tables: str, settings: Settings = ARCHIVE) -> DataFrame:
    return att.download_links(triaged(spark, tables, settings), settings)


def summary_fields(spark: SparkSession, tables: str) -> DataFrame:
    return note.summary_fields(triaged(spark, tables).filter(F.col("reason") == "ready"))


def notification_outbox(spark: SparkSession, tables: str, out: str | None = None,
                        settings: Settings = ARCHIVE) -> DataFrame:
    """Write the mail-provider outbox and return it."""
    path = output_dir(spark, "notification_outbox", out)
    ready = triaged(spark, tables, settings).filter(F.col("reason") == "ready")
    return write_table(note.notification_outbox(ready, settings), f"{path}/outbox")


def reconcile_notifications(spark: SparkSession, tables: str) -> DataFrame:
    return (settled(spark, tables).filter(F.col("reason").isin(*READY_OUTCOMES))
            .select("request_id", "reply_status", "reason", "status", "returns_id"))


def orphaned_attachments(spark: SparkSession, tables: str) -> DataFrame:
    return (manifest(spark, tables).filter("orphaned")
            .select("request_id", "pos", "reason", "key", "safe_name", "size"))


def key_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Requests where several uploaded names sanitise to one storage key."""
    return (manifest(spark, tables)
            .groupBy("request_id", "safe_name")
            .agg(F.count("*").alias("files"),
                 F.transform(F.array_sort(F.collect_list(F.struct("pos", "name"))), lambda x: x["name"]).alias("names"),
                 F.max("pos").alias("kept_pos"))
            .filter(F.col("files") > 1))


def submission_intake(spark: SparkSession, tables: str, out: str | None = None,
                      settings: Settings = ARCHIVE) -> DataFrame:
    """End-to-end submission job. The settled requests are written once; the
    manifest, stored objects (both partitioned by UTC date), notification
    outbox, outcomes and failure rows are derived from that table."""
    path = output_dir(spark, "submission_intake", out)
    s = settled(spark, tables, settings)
    base = write_table(s.drop("challenge_ok"), f"{path}/settled")
    outcomes = write_table(base.select(*OUTCOME_COLUMNS), f"{path}/outcomes")
    m = att.attachment_manifest(base.withColumn("reason", F.when(F.col("reason").isin(*READY_OUTCOMES),
                                                                 F.lit("ready")).otherwise(F.col("reason"))))
    m = write_table(m.withColumn("day", F.to_date("received_at")), f"{path}/manifest", partition_by=["day"])
    objs = att.store_attachments(m, read(spark, tables, "form_parts"))
    write_table(objs.withColumn("day", F.to_date("received_at")), f"{path}/objects", partition_by=["day"])
    ready = base.filter(F.col("reason").isin(*READY_OUTCOMES)).withColumn("reason", F.lit("ready"))
    write_table(note.notification_outbox(ready, settings), f"{path}/notification_outbox")
    write_table(submission_failures(base, settings), f"{path}/failure_log/form=submission")
    return outcomes


# JavaScript white space as an RE2 character-class body (for the SQL below).
_W = r"\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"

# Reference SQL (DuckDB, tables as views) for triage_submissions: parts are
# pivoted with first-by-pos aggregates, the declared length is read as a
# JavaScript number, and the rules run in the handler's order.
TRIAGE_SUBMISSIONS_SQL = r"""
WITH r AS (
  SELECT request_id, any_value(http_method) AS http_method, any_value(content_length) AS cl,
         any_value(malformed) AS malformed, any_value(ip) AS ip, any_value(received_at) AS received_at
  FROM submit_requests GROUP BY request_id),
parts AS (SELECT DISTINCT request_id, pos, field, value, file_name, mime, size FROM form_parts),
f AS (
  SELECT request_id,
    arg_min(value, pos) FILTER (WHERE field = 'type' AND size IS NULL) AS type_raw,
    arg_min(value, pos) FILTER (WHERE field = 'name' AND size IS NULL) AS name,
    arg_min(value, pos) FILTER (WHERE field = 'email' AND size IS NULL) AS email,
    arg_min(value, pos) FILTER (WHERE field = 'company' AND size IS NULL) AS company,
    arg_min(value, pos) FILTER (WHERE field = 'turnstile' AND size IS NULL) AS token,
    list(struct_pack(pos := pos, name := file_name, mime := mime, size := size) ORDER BY pos)
      FILTER (WHERE field = 'files' AND size IS NOT NULL) AS files
  FROM parts GROUP BY request_id),
v AS (SELECT request_id, bool_or(success) AS ok FROM challenge_verdicts GROUP BY request_id),
a AS (
  SELECT r.*, v.ok,
    CASE WHEN f.type_raw IS NULL OR f.type_raw = '' THEN 'method' ELSE f.type_raw END AS type,
    regexp_replace(coalesce(f.name, ''), '^[<W>]+|[<W>]+$', '', 'g') AS tname,
    regexp_replace(coalesce(f.email, ''), '^[<W>]+|[<W>]+$', '', 'g') AS temail,
    regexp_replace(coalesce(f.company, ''), '^[<W>]+|[<W>]+$', '', 'g') AS tcompany,
    coalesce(f.token, '') AS token, coalesce(f.files, []) AS files,
    regexp_replace(coalesce(r.cl, ''), '^[<W>]+|[<W>]+$', '', 'g') AS len_text
  FROM r LEFT JOIN f USING (request_id) LEFT JOIN v USING (request_id)),
n AS (
  SELECT *,
    CASE WHEN len_text = '' THEN 0
         WHEN regexp_full_match(len_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(len_text AS DOUBLE)
         WHEN regexp_full_match(len_text, '0[xX][0-9a-fA-F]+') THEN TRY_CAST(len_text AS DOUBLE)
         WHEN len_text IN ('Infinity', '+Infinity') THEN 'inf'::DOUBLE
         ELSE 'nan'::DOUBLE END AS declared,
    list_filter(files, lambda x: x.size > 0) AS nonempty
  FROM a),
b AS (
  SELECT *, list_filter(nonempty, lambda x: x.size > 8388608 OR NOT (
      coalesce(starts_with(x.mime, 'image/'), false) OR coalesce(x.mime = 'application/pdf', false)
      OR coalesce(regexp_matches(x.name, '(?i)\.pdf$'), false)))[1] AS bad
  FROM n),
t AS (
  SELECT request_id, bad, ip, type, files, nonempty, malformed, received_at, declared, tcompany, tname, temail,
         http_method,
         token, ok,
    CASE WHEN http_method IS DISTINCT FROM 'POST' THEN 'method_not_allowed'
         WHEN NOT isnan(declared) AND declared <> 'inf'::DOUBLE AND declared > 57671680 THEN 'request_too_large'
         WHEN malformed THEN 'malformed'
         WHEN tcompany <> '' THEN 'honeypot'
         WHEN NOT (token <> '' AND coalesce(ok, false)) THEN 'challenge_failed'
         WHEN tname = '' OR NOT regexp_full_match(temail, '[^<W>@]+@[^<W>@][^<W>@.]*\.[^<W>@]+') THEN 'invalid_contact'
         WHEN type NOT IN ('method', 'variation', 'reference') THEN 'unknown_type'
         WHEN type IN ('method', 'variation') AND len(files) > 6 THEN 'too_many_files'
         WHEN type IN ('method', 'variation') AND bad.size > 8388608 THEN 'file_too_large'
         WHEN type IN ('method', 'variation') AND bad IS NOT NULL THEN 'file_type'
         ELSE 'ready' END AS reason
  FROM b)
SELECT request_id, reason,
  CASE reason WHEN 'ready' THEN NULL WHEN 'method_not_allowed' THEN 405 WHEN 'request_too_large' THEN 413
              WHEN 'honeypot' THEN 200 ELSE 400 END AS status,
  CASE WHEN reason IN ('file_too_large', 'file_type') THEN bad.pos END AS bad_pos
FROM t
""".replace("<W>", _W)

# The triage reference SQL with the address, type and file verdict kept.
SUBMISSION_TRIAGED_SQL = TRIAGE_SUBMISSIONS_SQL.replace(
    "SELECT request_id, reason,",
    "SELECT request_id, ip, type, files, nonempty, malformed, bad, received_at, declared, tcompany, tname, "
    "temail, token, ok, http_method, reason,")

VALIDATE_ATTACHMENTS_SQL = """
SELECT request_id, CAST(len(files) AS INTEGER) AS files_sent, CAST(len(nonempty) AS INTEGER) AS nonempty,
       CASE WHEN len(files) > 6 THEN 'too_many_files' WHEN bad.size > 8388608 THEN 'file_too_large'
            WHEN bad IS NOT NULL THEN 'file_type' END AS file_reason,
       CASE WHEN len(files) <= 6 THEN bad.pos END AS bad_pos,
       CASE WHEN len(files) <= 6 THEN bad.name END AS bad_name
FROM (""" + SUBMISSION_TRIAGED_SQL + """) s
WHERE NOT malformed AND type IN ('method', 'variation')
"""
