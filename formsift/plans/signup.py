"""Newsletter signup jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.config import ARCHIVE, Settings
from formsift.operators import signups as ops
from formsift.operators.audit import signup_failures
from formsift.session import output_dir, write_table
from formsift.sources import read, read_distinct

OUTCOME_COLUMNS = ["request_id", "received_at", "email", "reason", "status"]


def parsed_signups(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct signup requests with typed body fields."""
    return ops.parse_signups(read_distinct(spark, tables, "signup_requests"))


def triaged_signups(spark: SparkSession, tables: str, settings: Settings = ARCHIVE) -> DataFrame:
    return ops.triage_signups(parsed_signups(spark, tables), read(spark, tables, "challenge_verdicts"),
                              settings)


def settled_signups(spark: SparkSession, tables: str, settings: Settings = ARCHIVE,
                    replies: DataFrame | None = None) -> DataFrame:
    """Every distinct signup with its final reason and status. The request log,
    verdicts and replies are each shuffled once on request_id, and the two
    joins reuse that partitioning."""
    if replies is None:
        replies = read(spark, tables, "provider_replies")
    return ops.settle_signups(triaged_signups(spark, tables, settings), replies)


PARSED_COLUMNS = ["request_id", "received_at", "http_method", "ip", "malformed", "email", "company_truthy",
                  "challenge_token"]


def parse_signups(spark: SparkSession, tables: str) -> DataFrame:
    return parsed_signups(spark, tables).select(*PARSED_COLUMNS)


def triage_signups(spark: SparkSession, tables: str) -> DataFrame:
    return triaged_signups(spark, tables).select("request_id", "email", "reason", "status")


def subscriber_outbox(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the list-provider outbox and return it."""
    path = output_dir(spark, "subscriber_outbox", out)
    return write_table(ops.subscriber_outbox(triaged_signups(spark, tables)), f"{path}/outbox")


def classify_signup_replies(spark: SparkSession, tables: str) -> DataFrame:
    return (settled_signups(spark, tables)
            .filter(F.col("reason").isin(*ops.READY_OUTCOMES))
            .select("request_id", "reply_status", "reason", "status"))


def browser_precheck(spark: SparkSession, tables: str) -> DataFrame:
    return ops.browser_precheck(ops.parse_signup_bodies(read_distinct(spark, tables, "signup_requests")))


def signup_intake(spark: SparkSession, tables: str, out: str | None = None,
                  settings: Settings = ARCHIVE) -> DataFrame:
    """End-to-end signup job. Writes the settled requests once (cutting the
    lineage), then derives from that table the outcomes table, the subscriber
    outbox and the list-failure rows of the failure log. Returns the outcomes."""
    path = output_dir(spark, "signup_intake", out)
    settled = write_table(settled_signups(spark, tables, settings)
                          .select(*OUTCOME_COLUMNS, "ip", "reply_status", "reply_body"),
                          f"{path}/settled")
    outcomes = write_table(settled.select(*OUTCOME_COLUMNS), f"{path}/outcomes")
    write_table(settled.filter(F.col("reason").isin(*ops.READY_OUTCOMES))
                .withColumn("reason", F.lit("ready")).transform(ops.subscriber_outbox),
                f"{path}/subscriber_outbox")
    write_table(signup_failures(settled), f"{path}/failure_log/form=signup")
    return outcomes


# Reference SQL (DuckDB, tables as views) for signup_intake: the same rules
# written against DuckDB's JSON functions. A member's value is the last one
# of that name (keys and values listed in order); JavaScript coercions are
# spelled out per JSON type.
SIGNUP_INTAKE_SQL = r"""
WITH r AS (
  SELECT request_id, any_value(received_at) AS received_at, any_value(http_method) AS http_method,
         any_value(ip) AS ip, any_value(body) AS body
  FROM signup_requests GROUP BY request_id),
p AS (
  SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS doc FROM r),
q AS (
  SELECT *, doc IS NULL OR json_type(doc) = 'NULL' AS malformed,
         CASE WHEN json_type(doc) = 'OBJECT' THEN json_keys(doc) END AS ks,
         CASE WHEN json_type(doc) = 'OBJECT' THEN CAST(json_extract(doc, '$.*') AS VARCHAR[]) END AS vs
  FROM p),
m AS (
  SELECT *,
    CASE WHEN list_contains(ks, 'email') THEN vs[len(ks) - list_position(list_reverse(ks), 'email') + 1] END AS e,
    CASE WHEN list_contains(ks, 'company') THEN vs[len(ks) - list_position(list_reverse(ks), 'company') + 1] END AS c,
    CASE WHEN list_contains(ks, 'turnstile') THEN vs[len(ks) - list_position(list_reverse(ks), 'turnstile') + 1] END AS t
  FROM q),
typed AS (
  SELECT *, json_type(e) AS et, json_type(c) AS ct, json_type(t) AS tt FROM m),
truth AS (
  SELECT *,
    CASE WHEN e IS NULL OR et = 'NULL' THEN false WHEN et = 'BOOLEAN' THEN e = 'true'
         WHEN et = 'VARCHAR' THEN json_extract_string(e, '$') <> ''
         WHEN et IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(e AS DOUBLE) <> 0 ELSE true END AS e_true,
    CASE WHEN c IS NULL OR ct = 'NULL' THEN false WHEN ct = 'BOOLEAN' THEN c = 'true'
         WHEN ct = 'VARCHAR' THEN json_extract_string(c, '$') <> ''
         WHEN ct IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(c AS DOUBLE) <> 0 ELSE true END AS c_true,
    CASE WHEN t IS NULL OR tt = 'NULL' THEN false WHEN tt = 'BOOLEAN' THEN t = 'true'
         WHEN tt = 'VARCHAR' THEN json_extract_string(t, '$') <> ''
         WHEN tt IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(t AS DOUBLE) <> 0 ELSE true END AS t_true
  FROM typed),
texts AS (
  SELECT *,
    CASE WHEN NOT e_true THEN '' WHEN et = 'VARCHAR' THEN json_extract_string(e, '$')
         WHEN et = 'OBJECT' THEN '[object Object]'
         WHEN et = 'ARRAY' THEN array_to_string(list_transform(CAST(json_extract(e, '$[*]') AS VARCHAR[]), lambda x:
              CASE WHEN json_type(x) = 'NULL' THEN '' WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$')
                   WHEN json_type(x) = 'OBJECT' THEN '[object Object]'
                   WHEN json_type(x) = 'ARRAY' THEN regexp_replace(x, '[\[\]"]|null', '', 'g') ELSE x END), ',')
         ELSE e END AS email_text,
    CASE WHEN NOT t_true THEN '' WHEN tt = 'VARCHAR' THEN json_extract_string(t, '$')
         WHEN tt = 'OBJECT' THEN '[object Object]' ELSE t END AS token
  FROM truth),
parsed AS (
  SELECT request_id, received_at, http_method, ip, malformed, c_true AS company_truthy, token,
         CASE WHEN NOT malformed THEN lower(regexp_replace(email_text,
           '^[\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$',
           '', 'g')) END AS email
  FROM texts),
v AS (SELECT request_id, bool_or(success) AS ok FROM challenge_verdicts GROUP BY request_id),
tri AS (
  SELECT parsed.*, v.ok AS verdict_ok,
    CASE WHEN http_method IS DISTINCT FROM 'POST' THEN 'method_not_allowed'
         WHEN malformed THEN 'malformed'
         WHEN company_truthy THEN 'honeypot'
         WHEN NOT coalesce(regexp_full_match(email,
              '[^\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}@]+@[^\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}@][^\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}@.]*\.[^\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}@]+'), false)
              THEN 'invalid_email'
         WHEN NOT (token <> '' AND coalesce(v.ok, false)) THEN 'challenge_failed'
         ELSE 'ready' END AS triage
  FROM parsed LEFT JOIN v USING (request_id)),
rep AS (
  SELECT request_id, any_value(status) AS st, any_value(body) AS rb FROM provider_replies
  WHERE provider = 'list' GROUP BY request_id),
rdoc AS (
  SELECT *, CASE WHEN coalesce(json_valid(rb), false) THEN rb END AS rd FROM rep),
rk AS (
  SELECT *, CASE WHEN json_type(rd) = 'OBJECT' THEN json_keys(rd) END AS rks,
         CASE WHEN json_type(rd) = 'OBJECT' THEN CAST(json_extract(rd, '$.*') AS VARCHAR[]) END AS rvs
  FROM rdoc),
code AS (
  SELECT request_id, st,
    CASE WHEN list_contains(rks, 'code') THEN rvs[len(rks) - list_position(list_reverse(rks), 'code') + 1] END AS cj
  FROM rk)
SELECT tri.request_id, tri.received_at, tri.email,
  CASE WHEN triage <> 'ready' THEN triage
       WHEN code.st IS NULL THEN 'pending'
       WHEN code.st BETWEEN 200 AND 299 THEN 'accepted'
       WHEN json_type(code.cj) = 'VARCHAR' AND json_extract_string(code.cj, '$') = 'subscriber_suppressed' THEN 'suppressed'
       WHEN code.st IN (400, 409) THEN 'collision'
       ELSE 'provider_error' END AS reason,
  CASE WHEN triage = 'method_not_allowed' THEN 405 WHEN triage = 'honeypot' THEN 200
       WHEN triage <> 'ready' THEN 400
       WHEN code.st IS NULL THEN NULL
       WHEN code.st BETWEEN 200 AND 299 THEN 200
       WHEN json_type(code.cj) = 'VARCHAR' AND json_extract_string(code.cj, '$') = 'subscriber_suppressed' THEN 400
       WHEN code.st IN (400, 409) THEN 400
       ELSE 502 END AS status
FROM tri LEFT JOIN code USING (request_id)
"""

# The same reference SQL with the parsed fields, the triage reason and the
# reply status kept, for the reports derived from it.
SIGNUP_SETTLED_SQL = SIGNUP_INTAKE_SQL.replace(
    "SELECT tri.request_id, tri.received_at, tri.email,",
    "SELECT tri.request_id, tri.received_at, tri.email, tri.ip, tri.http_method, tri.malformed, "
    "tri.company_truthy, tri.token, tri.verdict_ok, tri.triage, code.st AS reply_status,")

PARSE_SIGNUPS_SQL = """
SELECT request_id, received_at, http_method, ip, malformed, email,
       CASE WHEN NOT malformed THEN company_truthy END AS company_truthy,
       CASE WHEN NOT malformed THEN token END AS challenge_token
FROM (""" + SIGNUP_SETTLED_SQL + """) s
"""

TRIAGE_SIGNUPS_SQL = """
SELECT request_id, email, triage AS reason,
       CASE triage WHEN 'ready' THEN NULL WHEN 'method_not_allowed' THEN 405 WHEN 'honeypot' THEN 200
                   ELSE 400 END AS status
FROM (""" + SIGNUP_SETTLED_SQL + """) s
"""

CLASSIFY_SIGNUP_REPLIES_SQL = """
SELECT request_id, reply_status, reason, status FROM (""" + SIGNUP_SETTLED_SQL + """) s WHERE triage = 'ready'
"""

SUBSCRIBER_OUTBOX_SQL = """
SELECT request_id,
       CASE WHEN ip IS NULL OR ip = '' THEN json_object('email_address', email)
            ELSE json_object('email_address', email, 'ip_address', ip) END::VARCHAR AS payload
FROM (""" + SIGNUP_SETTLED_SQL + """) s WHERE triage = 'ready'
"""
