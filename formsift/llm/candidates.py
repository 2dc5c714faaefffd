"""Links between texts that share a bucket and pass an exact check.

First every text is compared with one of its bucket, drawn anew for each, and
what is alike is joined into groups. Copies then nearly always sit in one group,
at one comparison a bucket each. Texts that were unlike the one drawn are then
compared with all texts of their buckets outside their own group, so no pair that
could still join two groups is left out.

Sets need less: two similar sets share one of the few elements that are rarest in
them, so texts with a passage in common and little else are never paired up.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.llm.space import release_shuffles, step_tables
from formsift.operators.graph import connected_components
from formsift.session import write_table

SIZE_STEP = 1.05  # from one class of set sizes to the next


def similar_groups(keyed: DataFrame, sketches: DataFrame, near: Callable[[Column, Column], Column],
                   content: Callable[[DataFrame, str], DataFrame], alike: Column, work: str) -> DataFrame:
    """(node, component) of every text that is alike to another, directly or over
    others; the component is the lowest id of its group.

    ``keyed`` has (id, key), a row for each bucket of a text, and ``sketches`` has
    (id, sketch), a row for each text. Only pairs whose sketches are ``near`` are
    checked, which must hold for all that are alike. ``content`` takes the ids of such pairs
    and a folder to work in, and adds ``content``; ``alike`` decides on a_content and
    b_content.
    """
    spark = keyed.sparkSession

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        with step_tables(spark) as steps:
            pairs = write_table(pairs.distinct(), f"{steps}/pairs")
            ids = write_table(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), f"{steps}/ids")
            contents = write_table(content(ids, steps), f"{steps}/contents")
            release_shuffles(spark)
            checked = write_table(pairs.join(contents.select(F.col("id").alias("a"), F.col("content").alias("a_content")), "a")
                                  .join(contents.select(F.col("id").alias("b"), F.col("content").alias("b_content")), "b")
                                  .select("a", "b", alike.alias("alike")), f"{work}/{name}")
        release_shuffles(spark)
        return checked

    with step_tables(spark) as steps:
        order = F.xxhash64("id", "key")
        keyed = keyed.filter("id is not null").repartition("key")  # one shuffle for both the heads and their members
        heads = keyed.groupBy("key").agg(F.min_by("id", order).alias("head"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
        heads = heads.join(sketches.select(F.col("id").alias("head"), F.col("sketch").alias("head_sketch")), "head")
        members = write_table(keyed.join(heads, "key").join(sketches, "id"), f"{steps}/members")
        release_shuffles(spark)
        first = verified(members.filter((F.col("id") != F.col("head")) & near(F.col("sketch"), F.col("head_sketch")))
                         .select(F.col("head").alias("a"), F.col("id").alias("b")), "first")
        links = first.filter("alike").select("a", "b")
        groups = write_table(connected_components(links, f"{steps}/near"), f"{work}/groups")
        grouped = (members.join(groups, F.col("id") == F.col("node"), "left")
                   .select("key", "head", "id", "sketch", F.coalesce("component", "id").alias("group")))
        met = links.select(F.col("a").alias("head"), F.col("b").alias("id"))
        odd = (grouped.filter("id != head").join(met, ["head", "id"], "left_anti")
               .select("key", F.col("id").alias("odd"), F.col("group").alias("odd_group"), F.col("sketch").alias("odd_sketch")))
        others = grouped.filter("id != head").select(F.col("key").alias("k"), "id", "group", "sketch")
        apart = ((F.col("key") == F.col("k")) & (F.col("group") != F.col("odd_group")) & near(F.col("sketch"), F.col("odd_sketch")))
        rest = odd.join(others, apart).select(F.least("odd", "id").alias("a"), F.greatest("odd", "id").alias("b"))
        more = verified(rest, "more").filter("alike").select("a", "b")
    if more.isEmpty():
        return groups
    return connected_components(links.unionByName(more), f"{work}/all")


def rare_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """(a, b) of all sets from different groups whose Jaccard similarity can reach
    the limit, and a few others.

    ``sets`` has (id, group, content). Elements are ordered by how many sets hold
    them, those that one group has to itself first. Of a set's elements all but a few
    must be in a similar one, so two similar sets share one of these few or the next.
    How many these are depends on both sizes; sets are matched by classes of size.
    """
    held = sets.select("id", "group", F.size("content").alias("size"), F.explode("content").alias("element"))
    spread = (held.groupBy("element").agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
              .filter("low < high").select("element", "n"))
    ordered = (held.join(spread, "element").groupBy("id").agg(F.min("group").alias("group"), F.min("size").alias("size"),
                                                              F.sort_array(F.collect_list(F.struct("n", "element"))).alias("at"))
               .withColumn("class", F.floor(F.log("size") / math.log(SIZE_STEP)))
               .withColumn("apart", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(-math.log(similarity) / math.log(SIZE_STEP)))))))
    part = similarity / (1 + similarity)  # of both sizes together, that similar sets share

    def keys(short_class: Column, other_size: Column, role: str) -> DataFrame:
        """The elements to meet on with sets of at least ``other_size`` elements."""
        shared = F.ceil(part * (F.col("size") + other_size) - 1e-6)
        met = F.slice("at", F.lit(1), F.greatest(F.size("at") - shared + 1, F.lit(0)).cast("int"))
        return (ordered.select(short_class.alias("class"), "apart", *[F.col(c).alias(f"{role}_{c}") for c in ("id", "group", "size")],
                               F.size("at").alias(f"{role}_common"), F.explode(met).alias("met"))
                .withColumn("element", F.col("met.element")).drop("met"))

    def least_size(c: Column) -> Column:
        return F.pow(F.lit(SIZE_STEP), c) * (1 - 1e-9)

    below = F.col("class") - F.col("apart")
    long = keys(below, F.greatest(similarity * F.col("size"), least_size(below)), "long")
    short = keys(F.col("class"), F.greatest(F.col("size"), least_size(F.col("class") + F.col("apart"))), "short")
    possible = F.least("long_common", "short_common") >= part * (F.col("long_size") + F.col("short_size")) - 1e-6
    return (long.join(short, ["element", "class", "apart"]).filter("long_group != short_group and short_size <= long_size").filter(possible)
            .select(F.least("long_id", "short_id").alias("a"), F.greatest("long_id", "short_id").alias("b")).distinct())


def similar_sets(keyed: DataFrame, content: Callable[[DataFrame, str], DataFrame], similarity: float, work: str) -> DataFrame:
    """(node, component) of every set that is similar to another, directly or over
    others, by Jaccard similarity.

    ``keyed`` has (id, key), a row for each bucket of a set; ids must be hashes.
    ``content`` is as in ``similar_groups`` and gives arrays without repeats. Each set
    is compared with the lowest of its buckets, then by its rarest elements with the
    sets outside its group.
    """
    spark = keyed.sparkSession
    heads = write_table(keyed.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("last")).filter("a < last")
                        .select("key", "a"), f"{work}/heads")
    release_shuffles(spark)
    pairs = write_table(keyed.join(heads, "key").filter("a < id").select("a", F.col("id").alias("b")).distinct(), f"{work}/pairs")
    release_shuffles(spark)
    ids = write_table(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), f"{work}/ids")
    contents = write_table(content(ids, work), f"{work}/contents")
    release_shuffles(spark)
    shared = F.size(F.array_intersect("a_content", "b_content"))
    alike = shared >= similarity * (F.size("a_content") + F.size("b_content") - shared) - 1e-9

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        checked = write_table(pairs.join(contents.select(F.col("id").alias("a"), F.col("content").alias("a_content")), "a")
                              .join(contents.select(F.col("id").alias("b"), F.col("content").alias("b_content")), "b")
                              .select("a", "b", alike.alias("alike")), f"{work}/{name}")
        release_shuffles(spark)
        return checked

    first = verified(pairs, "first")
    links = first.filter("alike").select("a", "b")
    groups = write_table(connected_components(links, f"{work}/near"), f"{work}/groups")

    def group_of(c: str) -> DataFrame:
        return groups.select(F.col("node").alias(c), F.col("component").alias(f"{c}_group"))

    # Links can be missing only between groups that met in a bucket without a match.
    unlike = first.filter("not alike").join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
    unlike = unlike.select(F.coalesce("a_group", "a").alias("a"), F.coalesce("b_group", "b").alias("b")).filter("a != b")
    met = write_table(unlike.select(F.explode(F.array("a", "b")).alias("group")).distinct(), f"{work}/met")
    sets = (contents.join(groups, F.col("id") == F.col("node"), "left")
            .select("id", F.coalesce("component", "id").alias("group"), "content").join(met, "group", "left_semi"))
    more = write_table(rare_pairs(write_table(sets, f"{work}/sets"), similarity), f"{work}/rare")
    release_shuffles(spark)
    more = verified(more, "more").filter("alike").select("a", "b")
    if more.isEmpty():
        return groups
    return connected_components(links.unionByName(more), f"{work}/all")
