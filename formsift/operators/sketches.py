"""Approximate and sampled answers that stay cheap at any scale: mergeable
sketches built map-side, so no task ever holds a group's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14          # 16,384 buckets: ~0.8% relative standard error
TOP_K_TRACKED = 10000  # frequent-items sketch size: error below 0.1% of the rows


def approx_distinct_by(df: DataFrame, keys: list[str], value: str, exact_below: int = 100) -> DataFrame:
    """Exact row count and approximate distinct ``value`` count per group
    (HyperLogLog sketches, merged across tasks). Small groups are counted
    exactly: a sketch estimate under ``2 * exact_below`` is replaced by an
    exact distinct count over those groups only, whose size is bounded."""
    est = (df.groupBy(*keys)
           .agg(F.count("*").alias("requests"),
                F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), HLL_LG_K)).alias("estimate")))
    small = est.filter(F.col("estimate") < 2 * exact_below).select(*keys)
    exact = (df.join(small, keys, "left_semi").groupBy(*keys)
             .agg(F.count_distinct(value).alias("exact")))
    return (est.join(exact, keys, "left")
            .withColumn("distinct", F.coalesce(F.col("exact"), F.col("estimate")).cast("long"))
            .drop("estimate", "exact"))


def heavy_hitters(df: DataFrame, item: str, share: float = 0.01, slack: float = 0.0005) -> DataFrame:
    """Items (non-null, non-empty) making up at least ``share`` of all rows,
    in one pass: the row count and a bounded-memory frequent-items sketch
    (mergeable across tasks) come from the same aggregation. Items whose
    estimate reaches ``share - slack`` are reported, so a true heavy hitter
    is kept even when its estimate is a little low."""
    one = df.agg(F.count("*").alias("n"),
                 F.expr(f"approx_top_k(nullif({item}, ''), 1000, {TOP_K_TRACKED})").alias("top"))
    rows = one.select("n", F.explode("top").alias("t")).select(
        F.col("t.item").alias(item), F.col("t.count").cast("long").alias("est_requests"), "n")
    return (rows.filter(F.col(item).isNotNull())
            .withColumn("share", F.col("est_requests") / F.col("n"))
            .filter(F.col("share") >= share - slack)
            .drop("n"))


def approx_quantiles(df: DataFrame, keys: list[str], value: str, ps: dict[str, float],
                     accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate percentiles per group (Greenwald-Khanna
    summaries; rank error at most 1/accuracy of the group)."""
    aggs = [F.percentile_approx(value, p, accuracy).alias(name) for name, p in ps.items()]
    return df.groupBy(*keys).agg(F.count("*").alias("files"), *aggs)


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int = 17) -> DataFrame:
    """Keep each key with probability ``fraction``, independently, decided by
    a seeded hash of the key: repeat deliveries of a key are kept or dropped
    together (so sampling can precede de-duplication), and a retried task
    keeps the same rows."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.filter(u < fraction)
