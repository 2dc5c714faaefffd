"""Newsletter signups: parse the raw log, triage, build the list-provider
outbox and classify the provider's recorded replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.config import MAX_LOGGED_ERROR, Settings
from formsift.functions import email_ok, js_text, js_trim, js_truthy, parse_json_strict
from formsift.functions.rules import first_match
from formsift.operators.screening import method_ok, verify_challenges

READY_OUTCOMES = ("pending", "accepted", "suppressed", "collision", "provider_error")


def parse_signup_bodies(requests: DataFrame) -> DataFrame:
    """Add ``malformed`` and ``doc`` (the body as a VARIANT). A body is
    malformed when it is null, empty, not exactly one JSON value, or JSON null."""
    doc, ok = parse_json_strict(F.col("body"))
    malformed = ~ok | (F.schema_of_variant(doc) == "VOID")
    return requests.withColumn("doc", F.when(~malformed, doc)).withColumn("malformed", malformed)


def _member(name: str) -> Column:
    return F.try_variant_get(F.col("doc"), f"$.{name}", "variant")


def signup_members(parsed_bodies: DataFrame) -> DataFrame:
    """Add each body member the handlers read as a variant (``*_v``) and its
    runtime type (``*_k``), computed once per row."""
    df = parsed_bodies
    for name in ("email", "company", "turnstile"):
        df = df.withColumn(f"{name}_v", _member(name))
    for name in ("email", "company", "turnstile"):
        df = df.withColumn(f"{name}_k", F.schema_of_variant(F.col(f"{name}_v")))
    return df


def parse_signups(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per request: the lower-cased, trimmed address, the decoy
    flag (JavaScript truthiness of ``company``) and the challenge token.
    Malformed bodies are kept and flagged; their fields are null. ``keep`` names further
    columns to return: the ``body`` or its members as ``signup_members`` adds them."""
    p = signup_members(parse_signup_bodies(requests))
    m = F.col("malformed")
    carried = [c for c in requests.columns if c not in ("body", "malformed")]
    return p.select(
        *carried, *keep, "malformed",
        F.when(~m, F.lower(js_trim(js_text("email_v", "email_k")))).alias("email"),
        F.when(~m, js_truthy("company_v", "company_k")).alias("company_truthy"),
        F.when(~m, js_text("turnstile_v", "turnstile_k")).alias("challenge_token"),
    )


def triage_signups(parsed: DataFrame, verdicts: DataFrame, settings: Settings) -> DataFrame:
    """Add ``challenge_ok``, ``reason`` and ``status``: the first failing rule
    in the handler's order, or ``ready`` (null status)."""
    df = verify_challenges(parsed, verdicts, settings)
    rules = [
        (~method_ok("signup"), "method_not_allowed", 405),
        (F.col("malformed"), "malformed", 400),
        (F.col("company_truthy"), "honeypot", 200),
        (~email_ok(F.col("email")), "invalid_email", 400),
        (~F.col("challenge_ok"), "challenge_failed", 400),
        (F.lit(not settings.list_key), "not_configured", 503),
    ]
    reason, status = first_match(rules, "ready")
    return df.withColumn("reason", reason).withColumn("status", status)


def browser_precheck(parsed_bodies: DataFrame) -> DataFrame:
    """The signup page's own checks on the values a request carried:
    honeypot, email_required, invalid_email, challenge_missing or sent."""
    df = signup_members(parsed_bodies.filter(~F.col("malformed")))
    company = js_text("company_v", "company_k")
    email = js_trim(js_text("email_v", "email_k", falsy_empty=False))
    token = js_text("turnstile_v", "turnstile_k", falsy_empty=False)
    reason = (F.when(company != "", F.lit("honeypot"))
              .when(email == "", F.lit("email_required"))
              .when(~email_ok(email), F.lit("invalid_email"))
              .when(token == "", F.lit("challenge_missing"))
              .otherwise(F.lit("sent")))
    return df.select("request_id", reason.alias("reason"))


def subscriber_outbox(triaged: DataFrame) -> DataFrame:
    """List-provider payload per ready signup: the address and, when known,
    the client IP. No subscriber type is ever sent, so double opt-in holds."""
    payload = F.to_json(F.struct(F.col("email").alias("email_address"),
                                 F.nullif(F.col("ip"), F.lit("")).alias("ip_address")))
    return triaged.filter(F.col("reason") == "ready").select("request_id", payload.alias("payload"))


def provider_replies_for(replies: DataFrame, provider: str) -> DataFrame:
    """One recorded reply per request from one provider (repeats are copies)."""
    return (replies.filter(F.col("provider") == provider)
            .select("request_id", F.col("status").alias("reply_status"), F.col("body").alias("reply_body"))
            .dropDuplicates(["request_id"]))


def reply_member(body, name: str) -> Column:
    """The string member ``name`` of a body that is exactly one JSON object."""
    doc, ok = parse_json_strict(body)
    value = F.try_variant_get(doc, f"$.{name}", "variant")
    is_obj = F.schema_of_variant(doc).startswith("OBJECT")
    return F.when(ok & is_obj & (F.schema_of_variant(value) == "STRING"),
                  F.try_variant_get(value, "$", "string"))


def reply_code(body) -> Column:
    """The provider's error code in a reply."""
    return reply_member(body, "code")


def classify_list_reply() -> tuple[Column, Column]:
    """(reason, status) of a forwarded signup from its list reply columns."""
    st = F.col("reply_status")
    suppressed = F.coalesce(reply_code(F.col("reply_body")) == "subscriber_suppressed", F.lit(False))
    reason = (F.when(st.isNull(), F.lit("pending"))
              .when(st.between(200, 299), F.lit("accepted"))
              .when(suppressed, F.lit("suppressed"))
              .when(st.isin(400, 409), F.lit("collision"))
              .otherwise(F.lit("provider_error")))
    status = (F.when(st.isNull(), F.lit(None))
              .when(st.between(200, 299), F.lit(200))
              .when(suppressed | st.isin(400, 409), F.lit(400))
              .otherwise(F.lit(502)))
    return reason, status.cast("int")


def settle_signups(triaged: DataFrame, replies: DataFrame) -> DataFrame:
    """Final outcome per signup: ready rows take their recorded list reply;
    replies for rows that were never forwarded are ignored."""
    df = triaged.join(provider_replies_for(replies, "list"), "request_id", "left")
    ready = F.col("reason") == "ready"
    reason, status = classify_list_reply()
    return (df.withColumn("reply_status", F.when(ready, F.col("reply_status")))
              .withColumn("reply_body", F.when(ready, F.col("reply_body")))
              .withColumn("status", F.when(ready, status).otherwise(F.col("status")))
              .withColumn("reason", F.when(ready, reason).otherwise(F.col("reason"))))


def list_failure_detail(body) -> Column:
    """How a list-provider error body is logged: whole when it is JSON, else
    its first 1,000 characters ('' when null)."""
    b = F.col(body) if isinstance(body, str) else body
    _, ok = parse_json_strict(b)
    return F.when(ok, b).otherwise(F.left(F.coalesce(b, F.lit("")), F.lit(MAX_LOGGED_ERROR)))
