"""Connected components by contraction, and the signup graph's components:
e-mail addresses linked to the client IPs they were sent from.

Each round every node finds the lowest node within two links, in an order drawn
anew by hash, and all nodes that found the same one are merged. The merged
graph is at most a fraction of the last, chains included, so the rounds grow
with the logarithm of the longest chain and there is no limit on them. The
mappings of the rounds are then applied backwards.

Every step is an aggregation (partial on busy nodes) or a join (AQE splits busy
keys), and every round is written, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.session import output_dir, write_table


def connected_components(edges: DataFrame, work: str) -> DataFrame:
    """``edges`` (a, b): links between nodes of any one orderable type, in any
    direction, repeats and loops allowed. Returns (node, component) for every
    node with a link to another; the component is its lowest node. Links with a
    null end are ignored."""
    links = write_table(edges.select("a", "b").filter("a != b").distinct(), f"{work}/links-0")
    merges = []
    while not links.isEmpty():
        r = len(merges) + 1

        def rank(c: str) -> Column:
            return F.struct(F.xxhash64(F.lit(r), F.col(c)).alias("rank"), F.col(c).alias("id"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min(rank("b")).alias("low")).select("a", F.least("low", rank("a")).alias("low"))
        lowest = (both.join(near.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("low").alias("low"))
                  .select("a", F.col("low.id").alias("into")))
        merge = write_table(lowest, f"{work}/merge-{r}")
        merges.append(merge)
        links = write_table(
            links.join(merge.withColumnRenamed("into", "new_a"), "a")
            .join(merge.select(F.col("a").alias("b"), F.col("into").alias("new_b")), "b")
            .filter("new_a != new_b").select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct(), f"{work}/links-{r}")
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = merges[-1]
    for merge in reversed(merges[:-1]):
        later = found.select(F.col("a").alias("into"), F.col("into").alias("last"))
        found = merge.join(later, "into", "left").select("a", F.coalesce("last", "into").alias("into"))
    found = write_table(found, f"{work}/found")
    lowest = found.groupBy("into").agg(F.min("a").alias("component"))
    return found.join(lowest, "into").select(F.col("a").alias("node"), "component")


def ring_components(requests: DataFrame, work: str) -> DataFrame:
    """Components with at least two addresses: size in addresses, IPs and
    requests. ``requests``: distinct (request_id, email, ip) with a valid email."""
    has_ip = F.col("ip").isNotNull() & (F.col("ip") != "")
    requests = write_table(requests.select("request_id", "email", "ip"), f"{work}/requests")
    edges = write_table(requests.filter(has_ip).select("email", "ip").distinct(), f"{work}/edges")
    # "e" sorts before "i", so the lowest node of a component is an address.
    linked = connected_components(edges.select(F.concat(F.lit("e"), "email").alias("a"),
                                               F.concat(F.lit("i"), "ip").alias("b")), f"{work}/components")
    linked = write_table(linked.select(F.left("node", F.lit(1)).alias("kind"), F.expr("substr(node, 2)").alias("name"),
                                       F.expr("substr(component, 2)").alias("component")), f"{work}/linked")
    emails = linked.filter("kind = 'e'")
    per_email = requests.groupBy("email").agg(F.count_distinct("request_id").alias("requests"))
    sizes = (emails.join(per_email, emails["name"] == per_email["email"])
             .groupBy("component").agg(F.count(F.lit(1)).alias("emails"), F.sum("requests").alias("requests")))
    ips = linked.filter("kind = 'i'").groupBy("component").agg(F.count(F.lit(1)).alias("ips"))
    return sizes.filter("emails >= 2").join(ips, "component").select("component", "emails", "ips", "requests")


def ring_work_dir(spark, out: str | None = None) -> str:
    return output_dir(spark, "bot_ring_components", out)
