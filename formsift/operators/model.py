"""Scoring signups for automation from request metadata.

Trained on the decoy-field flag, which real visitors never fill; features
never use the decoy field itself. Per-address traffic features are joins of
aggregates (partial aggregation absorbs busy addresses), and the model is a
gradient-boosted tree ensemble trained with Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.functions import email_ok

FEATURES = ["ip_log_requests", "ip_log_burst", "ip_email_ratio", "net_log_requests", "net_log_ips", "token_len", "email_valid", "email_upper",
            "email_padded", "ip_missing", "ip_v6", "hour", "compact_json", "extra_keys"]


def signup_features(parsed: DataFrame) -> DataFrame:
    """``parsed``: signup rows with the body member ``email_v``, raw ``body``, ``email``,
    ``challenge_token``, ``company_truthy``, ``ip`` and ``received_at``.

    What a row says of itself is reduced to numbers first, so the joins with the traffic
    of its address and network move no bodies."""
    ip = F.coalesce(F.col("ip"), F.lit(""))
    raw_email = F.coalesce(F.try_variant_get(F.col("email_v"), "$", "string"), F.lit(""))
    # Keys other than the decoy field, from the body's own key list.
    keys = F.coalesce(F.size(F.filter(F.json_object_keys(F.col("body")),
                                      lambda k: ~k.isin("email", "turnstile", "company"))), F.lit(0))
    # Network of the address: first three IPv4 octets or first three IPv6 groups.
    net = F.regexp_extract(ip, r"\A([^.:]*[.:][^.:]*[.:][^.:]*)", 1)
    df = parsed.select(
        "request_id", "company_truthy", "email", ip.alias("_ip"), net.alias("_net"), F.date_trunc("minute", F.col("received_at")).alias("_bucket"),
        F.length(F.coalesce(F.col("challenge_token"), F.lit(""))).cast("double").alias("token_len"),
        email_ok(F.col("email")).cast("double").alias("email_valid"),
        (raw_email != F.lower(raw_email)).cast("double").alias("email_upper"),
        (F.length(raw_email) != F.length(F.trim(raw_email))).cast("double").alias("email_padded"),
        (ip == "").cast("double").alias("ip_missing"),
        ip.contains(":").cast("double").alias("ip_v6"),
        F.hour("received_at").cast("double").alias("hour"),
        F.col("body").startswith('{"email":"').cast("double").alias("compact_json"),
        keys.cast("double").alias("extra_keys"))
    per_ip = df.groupBy("_ip").agg(F.count("*").alias("_ipn"), F.count_distinct("email").alias("_ipe"))
    per_burst = df.groupBy("_ip", "_bucket").agg(F.count("*").alias("_burst"))
    per_net = df.groupBy("_net").agg(F.count("*").alias("_netn"), F.count_distinct("_ip").alias("_neti"))
    return (df.drop("email").join(per_ip, "_ip").join(per_burst, ["_ip", "_bucket"]).join(per_net, "_net")
            .withColumn("net_log_requests", F.log1p("_netn"))
            .withColumn("net_log_ips", F.log1p("_neti"))
            .withColumn("ip_log_requests", F.log1p("_ipn"))
            .withColumn("ip_log_burst", F.log1p("_burst"))
            .withColumn("ip_email_ratio", F.col("_ipe") / F.col("_ipn"))
            .select("request_id", "company_truthy", *FEATURES))


def train_and_score(features: DataFrame, train_filter, test_filter, seed: int = 7) -> DataFrame:
    """Fit on the training rows, score the held-out ones: (request_id,
    bot_score, label)."""
    data = features.withColumn("label_d", F.col("company_truthy").cast("double"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label_d", maxIter=30, maxDepth=3, minInstancesPerNode=20, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(data.filter(train_filter))
    scored = model.transform(data.filter(test_filter))
    return scored.select("request_id", vector_to_array("probability")[1].alias("bot_score"),
                         F.col("company_truthy").alias("label"))
