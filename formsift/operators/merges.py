"""What merging a batch does to the outcomes table and to the subscriber roster.

The functions map the current rows of the touched parts and a batch to the new
rows; ``formsift.sources.upserts`` keeps the tables and sees to it that a batch is
merged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.functions.text import ingest_time
from formsift.operators.roster import normalised_confirmations
from formsift.operators.signups import classify_list_reply, provider_replies_for

OUTCOMES = "request_id bigint, endpoint string, received_at timestamp_ntz, reason string, status int"
OUTCOME_COLUMNS = ["request_id", "endpoint", "received_at", "reason", "status"]


def outcome_part() -> Column:
    """Outcomes lie by the day a request was logged, which its id tells. Replies
    come soon after, so a day of them touches few days of outcomes."""
    return F.date_format(ingest_time("request_id"), "yyyy-MM-dd")


def merge_replies(outcomes: DataFrame, replies: DataFrame) -> DataFrame:
    """Settle pending rows that a batch of provider replies answers: list
    replies settle signups, mail replies settle submissions. Rows that are
    not pending never change, so a repeated or second reply is a no-op."""
    lst = provider_replies_for(replies, "list").withColumn("endpoint", F.lit("signup"))
    mail = provider_replies_for(replies, "mail").withColumn("endpoint", F.lit("submit"))
    batch = lst.unionByName(mail)
    df = outcomes.join(batch, ["request_id", "endpoint"], "left")
    pending = (F.col("reason") == "pending") & F.col("reply_status").isNotNull()
    list_reason, list_status = classify_list_reply()
    st = F.col("reply_status")
    mail_reason = F.when(st.between(200, 299), F.lit("accepted")).otherwise(F.lit("notify_failed"))
    mail_status = F.when(st.between(200, 299), F.lit(200)).otherwise(F.lit(502))
    is_signup = F.col("endpoint") == "signup"
    new_reason = F.when(is_signup, list_reason).otherwise(mail_reason)
    new_status = F.when(is_signup, list_status).otherwise(mail_status)
    return df.select("request_id", "endpoint", "received_at",
                     F.when(pending, new_reason).otherwise(F.col("reason")).alias("reason"),
                     F.when(pending, new_status).otherwise(F.col("status")).cast("int").alias("status"))


# What later batches can still change: the first request by time, how many there
# were, and the last click. An address is active if that click isn't before its
# first request, which may yet turn out to be an earlier one.
ROSTER_STATE = "email string, first_request_id bigint, first_seen timestamp_ntz, requests bigint, last_click timestamp_ntz"
ROSTER_PARTS = 8


def roster_part(parts: int = ROSTER_PARTS) -> Column:
    """Addresses are spread by hash. The more parts, the less of a large roster a
    small batch rewrites."""
    return F.pmod(F.xxhash64("email"), F.lit(parts)).cast("string")


def roster_changes(ready: DataFrame, clicks: DataFrame) -> DataFrame:
    """Ready signups and confirmation clicks as rows of the roster's state."""
    signups = ready.select("email", F.col("request_id").alias("first_request_id"), F.col("received_at").alias("first_seen"),
                           F.lit(1).cast("bigint").alias("requests"), F.lit(None).cast("timestamp_ntz").alias("last_click"))
    return signups.unionByName(normalised_confirmations(clicks).select(
        "email", F.lit(0).cast("bigint").alias("requests"), F.col("confirmed_at").alias("last_click")), allowMissingColumns=True)


def merge_roster(state: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per address. A click of an address that hasn't signed up is kept for
    the day it does."""
    first = F.min(F.when(F.col("first_seen").isNotNull(), F.struct("first_seen", "first_request_id")))
    return (state.unionByName(changes).groupBy("email")
            .agg(first.alias("first"), F.sum("requests").alias("requests"), F.max("last_click").alias("last_click"))
            .select("email", "first.first_request_id", "first.first_seen", "requests", "last_click"))


def roster_of(state: DataFrame) -> DataFrame:
    """The roster table of a merged state."""
    active = F.coalesce(F.col("last_click") >= F.col("first_seen"), F.lit(False))
    return state.filter("first_seen is not null").select(
        "email", "first_request_id", "first_seen", (F.col("requests") - 1).alias("repeats"),
        F.when(active, F.lit("active")).otherwise(F.lit("unactivated")).alias("state"))
