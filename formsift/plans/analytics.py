"""Approximate, sampled, graph and model jobs over the signup log and the
attachment manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formsift.functions import email_ok
from formsift.operators import graph, model, sketches
from formsift.operators import signups as sops
from formsift.plans import signup, submission
from formsift.session import output_dir, write_table
from formsift.sources import read, read_distinct

# Held-out share of the model's evaluation: request ids divisible by this.
HOLD_OUT_MOD = 5


def valid_signups(spark: SparkSession, tables: str) -> DataFrame:
    p = signup.parsed_signups(spark, tables)
    return p.filter(~F.col("malformed") & email_ok(F.col("email")))


def approx_distinct_signups_daily(spark: SparkSession, tables: str) -> DataFrame:
    v = valid_signups(spark, tables).withColumn("day", F.to_date("received_at"))
    return sketches.approx_distinct_by(v, ["day"], "email").select(
        "day", "requests", F.col("distinct").alias("distinct_emails"))


def approx_top_ips(spark: SparkSession, tables: str) -> DataFrame:
    return sketches.heavy_hitters(read_distinct(spark, tables, "signup_requests"), "ip", share=0.01)


def approx_file_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return sketches.approx_quantiles(submission.manifest(spark, tables), ["content_type"], "size",
                                     {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def sampled_outcome_shares(spark: SparkSession, tables: str, fraction: float = 0.02, seed: int = 17) -> DataFrame:
    """Outcome shares from a 2% sample of requests. The sample is drawn by
    request id before de-duplication, so only the sample is shuffled and
    joined to verdicts and replies."""
    log = sketches.hash_sample(read(spark, tables, "signup_requests"), "request_id", fraction, seed)
    parsed = sops.parse_signups(log.dropDuplicates(["request_id"]))
    settled = sops.settle_signups(sops.triage_signups(parsed, read(spark, tables, "challenge_verdicts"),
                                                      signup.ARCHIVE), read(spark, tables, "provider_replies"))
    per_reason = settled.groupBy("reason").agg(F.count("*").alias("sampled"))
    # One row per reason, so the total over all rows is a window over a tiny table.
    m = F.sum("sampled").over(Window.partitionBy())
    return per_reason.select("reason", "sampled", (F.col("sampled") / m).alias("share"))


def bot_ring_components(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    reqs = valid_signups(spark, tables).select("request_id", "email", "ip")
    return graph.ring_components(reqs, graph.ring_work_dir(spark, out))


def bot_signup_model(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the features of every signup, train on four fifths and score the rest.

    Training reads its rows many times, so what it reads is computed once."""
    log = read_distinct(spark, tables, "signup_requests").filter(F.col("http_method") == "POST")
    feats = model.signup_features(sops.parse_signups(log, keep=("body", "email_v")).filter(~F.col("malformed")))
    feats = write_table(feats, f"{output_dir(spark, 'bot_signup_model', out)}/features")
    held = (F.col("request_id") % HOLD_OUT_MOD) == 0
    return model.train_and_score(feats, ~held, held)
