"""Gates shared by the three endpoints: method and size screening, the decoy
field, contact checks and the bot challenge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.config import Settings
from formsift.functions import email_ok, js_trim, too_large

# HTTP method each endpoint accepts.
ENDPOINT_METHOD = {"signup": "POST", "submit": "POST", "download": "GET"}


def method_ok(endpoint: str) -> Column:
    return F.coalesce(F.col("http_method") == ENDPOINT_METHOD[endpoint], F.lit(False))


def screen_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    """Add ``reason``/``status`` for the first gate: wrong method (405) and,
    for submissions, a declared length over the request limit (413)."""
    reason = F.when(~method_ok(endpoint), F.lit("method_not_allowed"))
    status = F.when(~method_ok(endpoint), F.lit(405))
    if endpoint == "submit":
        big = too_large(F.col("content_length"))
        reason = reason.when(big, F.lit("request_too_large"))
        status = status.when(big, F.lit(413))
    return requests.withColumn("reason", reason).withColumn("status", status.cast("int"))


def submit_honeypot(company) -> Column:
    """Submission decoy rule: the field trimmed of white space is not empty."""
    c = F.col(company) if isinstance(company, str) else company
    return F.coalesce(js_trim(c) != "", F.lit(False))


def submit_contact(df: DataFrame) -> DataFrame:
    """Trim the submission name and address (case kept) and check them."""
    name = js_trim(F.coalesce(F.col("name"), F.lit("")))
    email = js_trim(F.coalesce(F.col("email"), F.lit("")))
    return (df.withColumn("contact_name", name)
              .withColumn("contact_email", email)
              .withColumn("contact_ok", (name != "") & email_ok(email)))


def distinct_verdicts(verdicts: DataFrame) -> DataFrame:
    """One verdict per request: repeated rows are copies, so any success counts."""
    return (verdicts.groupBy("request_id")
            .agg(F.bool_or(F.col("success")).alias("verdict_success")))


def token_given(token) -> Column:
    """Whether a request carries a challenge token at all."""
    return F.coalesce(F.col(token) if isinstance(token, str) else token, F.lit("")) != ""


def verify_challenges(df: DataFrame, verdicts: DataFrame, settings: Settings, given: Column | None = None) -> DataFrame:
    """Add ``challenge_ok``: with the check on, the token must be non-empty and
    the recorded verdict a success (missing or unreadable verdicts fail).
    With the check off there is no join at all. Malformed rows get null.
    ``given`` says whether a row has a token, if not by its ``challenge_token``."""
    if not settings.challenge_enabled:
        return df.withColumn("challenge_ok", F.when(~F.col("malformed"), F.lit(True)))
    joined = df.join(distinct_verdicts(verdicts), "request_id", "left")
    ok = (token_given("challenge_token") if given is None else given) & F.coalesce(F.col("verdict_success"), F.lit(False))
    return joined.withColumn("challenge_ok", F.when(~F.col("malformed"), ok)).drop("verdict_success")
