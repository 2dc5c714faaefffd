"""Subscriber roster: one row per normalised address among ready signups,
and its growth and confirmation latency over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formsift.functions import js_trim
from formsift.functions.text import seconds_between
from formsift.operators.quantiles import nearest_rank

ROSTER_COLUMNS = ["email", "first_request_id", "first_seen", "repeats", "state"]


def roster_firsts(ready: DataFrame) -> DataFrame:
    """Per address: the first ready request by (received_at, request_id) and
    the number of later ones. A plain aggregation, so a very frequent address
    is combined map-side and never gathered in one task."""
    return (ready.groupBy("email")
            .agg(F.min_by(F.struct("request_id", "received_at"), F.struct("received_at", "request_id")).alias("f"),
                 (F.count("*") - 1).alias("repeats"))
            .select("email", F.col("f.request_id").alias("first_request_id"),
                    F.col("f.received_at").alias("first_seen"), "repeats"))


def normalised_confirmations(confirmations: DataFrame) -> DataFrame:
    return confirmations.select(F.lower(js_trim(F.col("email"))).alias("email"), "confirmed_at")


def subscriber_roster(ready: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Roster with ``activated_at``: the earliest confirmation at or after the
    first signup; ``state`` is active when there is one. The join to the
    clicks reuses the roster's partitioning by email."""
    firsts = roster_firsts(ready)
    clicks = normalised_confirmations(confirmations)
    act = (firsts.select("email", "first_seen").join(clicks, "email")
           .filter(F.col("confirmed_at") >= F.col("first_seen"))
           .groupBy("email").agg(F.min("confirmed_at").alias("activated_at")))
    return (firsts.join(act, "email", "left")
            .withColumn("state", F.when(F.col("activated_at").isNotNull(), F.lit("active"))
                        .otherwise(F.lit("unactivated"))))


def roster_growth_daily(roster: DataFrame) -> DataFrame:
    """Every day from the first signup to the last signup or activation:
    new addresses, activations and running totals. Per-day tables have one
    row per calendar day, so the running sum runs over a bounded table."""
    new = roster.groupBy(F.to_date("first_seen").alias("day")).agg(F.count("*").alias("new_addresses"))
    acts = (roster.filter(F.col("activated_at").isNotNull())
            .groupBy(F.to_date("activated_at").alias("day")).agg(F.count("*").alias("activations")))
    span = roster.agg(F.min(F.to_date("first_seen")).alias("lo"),
                      F.greatest(F.max(F.to_date("first_seen")), F.max(F.to_date("activated_at"))).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("day"))
    daily = (days.join(new, "day", "left").join(acts, "day", "left")
             .fillna(0, ["new_addresses", "activations"]))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("day", "new_addresses", "activations",
                        F.sum("new_addresses").over(upto).alias("total"),
                        F.sum("activations").over(upto).alias("active"))


def confirmation_latency(roster: DataFrame) -> DataFrame:
    """Per ISO week of first signup: sign-ups, confirmations and exact
    nearest-rank latency percentiles (seconds) of the confirmed ones."""
    r = roster.withColumn("week", F.to_date(F.date_trunc("week", F.col("first_seen"))))
    r = r.withColumn("latency", seconds_between("first_seen", "activated_at"))
    weeks = r.groupBy("week").agg(F.count("*").alias("signed_up"),
                                  F.count("latency").alias("confirmed"))
    pct = nearest_rank(r, ["week"], "latency", {"p50_seconds": 0.5, "p90_seconds": 0.9, "max_seconds": 1.0})
    return (weeks.join(pct.drop("n"), "week", "left")
            .select("week", "signed_up", "confirmed", "p50_seconds", "p90_seconds", "max_seconds"))
