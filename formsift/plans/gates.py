"""Per-gate views across endpoints: screening, decoy field, contacts and the
bot challenge, and the verifier outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.config import ARCHIVE
from formsift.operators.screening import screen_requests as screen, submit_honeypot, token_given
from formsift.operators.screening import verify_challenges as verify_rows
from formsift.operators.signups import parse_signups as parse_signup_rows
from formsift.operators.signups import triage_signups as triage_signup_rows
from formsift.operators.submissions import tokens_given
from formsift.plans.signup import SIGNUP_SETTLED_SQL, parsed_signups
from formsift.plans.submission import SUBMISSION_TRIAGED_SQL, assembled
from formsift.session import output_dir, write_table
from formsift.sources import read, read_distinct
from formsift.sources.tables import distinct_deliveries
from formsift.operators.screening import submit_contact
from formsift.functions import email_ok


def screen_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Method and declared-length gate of all three endpoints."""
    out = None
    for endpoint, name in (("signup", "signup_requests"), ("submit", "submit_requests"),
                           ("download", "download_requests")):
        df = screen(read_distinct(spark, tables, name), endpoint).select(
            "request_id", F.lit(endpoint).alias("endpoint"), "reason", "status")
        out = df if out is None else out.unionByName(df)
    return out


def flag_honeypots(spark: SparkSession, tables: str) -> DataFrame:
    s = parsed_signups(spark, tables).select(
        "request_id", F.lit("signup").alias("endpoint"),
        F.coalesce(F.col("company_truthy"), F.lit(False)).alias("is_bot"))
    m = assembled(spark, tables).select(
        "request_id", F.lit("submit").alias("endpoint"),
        (~F.col("malformed") & submit_honeypot(F.col("company"))).alias("is_bot"))
    return s.unionByName(m)


def validate_contacts(spark: SparkSession, tables: str) -> DataFrame:
    s = parsed_signups(spark, tables).select(
        "request_id", F.lit("signup").alias("endpoint"), "email", F.lit(None).cast("string").alias("name"),
        F.when(~F.col("malformed"), email_ok(F.col("email"))).alias("contact_ok"))
    m = submit_contact(assembled(spark, tables))
    nm = ~F.col("malformed")
    m = m.select("request_id", F.lit("submit").alias("endpoint"),
                 F.when(nm, F.col("contact_email")).alias("email"), F.when(nm, F.col("contact_name")).alias("name"),
                 F.when(nm, F.col("contact_ok")).alias("contact_ok"))
    return s.unionByName(m)


def verify_challenges(spark: SparkSession, tables: str, settings=ARCHIVE) -> DataFrame:
    """Challenge verdict per signup and submission.

    Repeats are dropped after a row is reduced to what the check needs. Without texts
    Spark drops them by hash, so no task sorts whole requests in memory."""
    verdicts = read(spark, tables, "challenge_verdicts")
    given = F.coalesce("token_given", F.lit(False))
    signups = (parse_signup_rows(read(spark, tables, "signup_requests"))
               .select("request_id", "malformed", token_given("challenge_token").alias("token_given")))
    submits = read(spark, tables, "submit_requests").select("request_id", "malformed")
    s = verify_rows(distinct_deliveries(signups, "signup_requests"), verdicts, settings, given)
    m = verify_rows(distinct_deliveries(submits, "submit_requests").join(tokens_given(read(spark, tables, "form_parts")), "request_id", "left"),
                    verdicts, settings, given)
    return (s.select("request_id", F.lit("signup").alias("endpoint"), "challenge_ok")
            .unionByName(m.select("request_id", F.lit("submit").alias("endpoint"), "challenge_ok")))


def challenge_outbox_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Verifier requests: signups and submissions that reach the bot check
    with a non-empty token. Submissions are sent before their contact check.
    The verifier secret is a setting and never written to the table."""
    s = triage_signup_rows(parsed_signups(spark, tables), read(spark, tables, "challenge_verdicts"), ARCHIVE)
    s = s.filter(~F.col("reason").isin("method_not_allowed", "malformed", "honeypot", "invalid_email")).select(
        "request_id", F.lit("signup").alias("endpoint"), F.col("challenge_token").alias("response"), "ip")
    a = screen(assembled(spark, tables), "submit")
    a = a.filter(F.col("reason").isNull() & ~F.col("malformed") & ~submit_honeypot(F.col("company"))).select(
        "request_id", F.lit("submit").alias("endpoint"),
        F.coalesce(F.col("challenge_token"), F.lit("")).alias("response"), "ip")
    both = s.unionByName(a).filter(F.col("response") != "")
    return both.select("request_id", "endpoint", "response", F.nullif(F.col("ip"), F.lit("")).alias("remoteip"))


def challenge_outbox(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the verifier outbox and return it."""
    path = output_dir(spark, "challenge_outbox", out)
    return write_table(challenge_outbox_rows(spark, tables), f"{path}/outbox")


# Reference SQL (DuckDB, tables as views) for the gate views, built on the
# signup and submission reference SQL.
_W = r"\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"
_SIGNUPS = "(" + SIGNUP_SETTLED_SQL + ")"
_SUBMITS = "(" + SUBMISSION_TRIAGED_SQL + ")"

FLAG_HONEYPOTS_SQL = f"""
SELECT request_id, 'signup' AS endpoint, coalesce(NOT malformed AND company_truthy, false) AS is_bot FROM {_SIGNUPS} s
UNION ALL
SELECT request_id, 'submit', NOT malformed AND tcompany <> '' FROM {_SUBMITS} m
"""

VALIDATE_CONTACTS_SQL = f"""
SELECT request_id, 'signup' AS endpoint, email, NULL::VARCHAR AS name,
       CASE WHEN NOT malformed THEN regexp_full_match(email, '[^<W>@]+@[^<W>@][^<W>@.]*\\.[^<W>@]+') END
         AS contact_ok
FROM {_SIGNUPS} s
UNION ALL
SELECT request_id, 'submit', CASE WHEN NOT malformed THEN temail END, CASE WHEN NOT malformed THEN tname END,
       CASE WHEN NOT malformed THEN tname <> '' AND regexp_full_match(temail, '[^<W>@]+@[^<W>@][^<W>@.]*\\.[^<W>@]+') END
FROM {_SUBMITS} m
""".replace("<W>", _W)

VERIFY_CHALLENGES_SQL = f"""
SELECT request_id, 'signup' AS endpoint,
       CASE WHEN NOT malformed THEN token <> '' AND coalesce(verdict_ok, false) END AS challenge_ok FROM {_SIGNUPS} s
UNION ALL
SELECT request_id, 'submit', CASE WHEN NOT malformed THEN token <> '' AND coalesce(ok, false) END FROM {_SUBMITS} m
"""

SCREEN_REQUESTS_SQL = f"""
SELECT request_id, 'signup' AS endpoint,
       CASE WHEN http_method IS DISTINCT FROM 'POST' THEN 'method_not_allowed' END AS reason,
       CASE WHEN http_method IS DISTINCT FROM 'POST' THEN 405 END AS status FROM {_SIGNUPS} s
UNION ALL
SELECT request_id, 'submit',
       CASE WHEN http_method IS DISTINCT FROM 'POST' THEN 'method_not_allowed'
            WHEN NOT isnan(declared) AND declared <> 'inf'::DOUBLE AND declared > 57671680 THEN 'request_too_large' END,
       CASE WHEN http_method IS DISTINCT FROM 'POST' THEN 405
            WHEN NOT isnan(declared) AND declared <> 'inf'::DOUBLE AND declared > 57671680 THEN 413 END
FROM {_SUBMITS} m
UNION ALL
SELECT request_id, 'download', CASE WHEN any_value(http_method) IS DISTINCT FROM 'GET' THEN 'method_not_allowed' END,
       CASE WHEN any_value(http_method) IS DISTINCT FROM 'GET' THEN 405 END
FROM download_requests GROUP BY request_id
"""

CHALLENGE_OUTBOX_SQL = f"""
SELECT request_id, 'signup' AS endpoint, token AS response, nullif(ip, '') AS remoteip FROM {_SIGNUPS} s
WHERE triage IN ('challenge_failed', 'ready', 'not_configured') AND token <> ''
UNION ALL
SELECT request_id, 'submit', token, nullif(ip, '') FROM {_SUBMITS} m
WHERE reason NOT IN ('method_not_allowed', 'request_too_large', 'malformed', 'honeypot') AND token <> ''
"""
