"""Mix the sources of a corpus to target weights with nested hash thresholds.

Every document gets a hash, uniform and independent of its size. Summing sizes
by source and leading hash bits gives a histogram from which the threshold for
any budget can be read: all buckets below it are taken, and only the bucket at
the boundary is split again by the next bits. Selection is then a comparison of
a document's hash with its source's threshold; nothing is sorted.

A source whose target exceeds its size is repeated: every document is taken
``floor(target / size)`` times, and those below the threshold once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formsift.llm.text import word_count
from formsift.session import output_dir, write_table

BUCKET_BITS = 12
LEVELS = 3  # 36 hash bits: about one document a bucket for up to 10^10 documents a source


def document_hash(doc_id: Column, text: Column) -> Column:
    """Uniform bits of a document, from its id and text."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - BUCKET_BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Targets per source from ``sizes`` (source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the whole corpus size. No target exceeds ``max_repeats`` times its source;
    what is cut off goes to the others by weight. With cap c and weight w that
    is min(c, level * w) for one common level, found by passing the sources in
    order of c / w: all before the level's place are capped. One row a source
    is all that meets in the window.
    """
    one = F.lit(1)
    by_name = Window.partitionBy(one).orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.partitionBy(one).orderBy("ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy(one)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ranked = (sizes.withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
              .withColumn("ratio", F.col("cap") / F.col("weight"))
              .withColumn("capped", F.sum("cap").over(by_ratio) - F.col("cap"))
              .withColumn("sharing", F.sum("weight").over(everything) - F.sum("weight").over(by_ratio) + F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everything) - F.col("capped")) / F.col("sharing")))
    level = F.coalesce(F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"],
                       F.max("ratio").over(everything))
    return (ranked.withColumn("common", level)
            .select("source", "source_size", F.least("cap", F.col("common") * F.col("weight")).alias("target")))


def _fill(rows: DataFrame, budgets: DataFrame, work: str) -> DataFrame:
    """Per source the hash below which ``rows`` fit its budget.

    ``rows`` holds source, size and hash, ``budgets`` source and left. Returns
    source, threshold, the budget left and the size of the bucket at the edge.
    Each level reads only the edge bucket of the level before.
    """
    found = write_table(budgets.select("source", "left", F.lit(0).cast("long").alias("threshold"),
                                       F.lit(0).cast("long").alias("edge_size")), f"{work}-0")
    for level in range(1, LEVELS + 1):
        below = BUCKET_BITS * (LEVELS - level)
        edge = found.select(F.col("source").alias("edge_source"), "threshold", "left")
        inside = (F.col("source").eqNullSafe(F.col("edge_source"))
                  & (F.shiftright("hash", below + BUCKET_BITS) == F.shiftright("threshold", below + BUCKET_BITS)))
        buckets = (rows.join(edge, inside)
                   .groupBy("source", F.shiftright("hash", below).alias("bucket"))
                   .agg(F.sum("size").alias("bucket_size"), F.first("left").alias("left")))
        upto = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket"))
        first = (buckets.withColumn("upto", upto)
                 .groupBy("source")
                 .agg(F.min(F.when(F.col("upto") > F.col("left"), F.struct("bucket", "upto", "bucket_size"))).alias("edge"),
                      F.sum("bucket_size").alias("all"))
                 .withColumnRenamed("source", "edge_source"))
        everything = F.lit(1 << (BUCKET_BITS * LEVELS))
        # No edge: all rows fit, or there are none.
        found = (found.join(first, F.col("source").eqNullSafe(F.col("edge_source")), "left")
                 .select("source",
                         F.coalesce(F.col("left") - F.col("edge.upto") + F.col("edge.bucket_size"),
                                    F.col("left") - F.coalesce("all", F.lit(0))).alias("left"),
                         F.coalesce(F.shiftleft("edge.bucket", below), everything).alias("threshold"),
                         F.coalesce("edge.bucket_size", F.lit(0).cast("long")).alias("edge_size")))
        found = write_table(found, f"{work}-{level}")
    return found


def mixing_plan(sized: DataFrame, work: str, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """One row a source: its size, target, number of full passes and what is
    taken once more: documents below ``threshold``, then those of at most
    ``room`` words below ``second``.

    The second threshold fills the gap left where the document at the first
    one was too long to fit. ``sized`` holds source, size and hash.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = write_table(source_targets(sizes, weights, max_repeats).withColumn("passes", passes.cast("int")), f"{work}/targets")
    budgets = plan.select("source", (F.col("target") - F.col("passes") * F.col("source_size")).alias("left"))
    first = (_fill(sized, budgets, f"{work}/first")
             .select(F.col("source").alias("a_source"), "threshold", F.col("left").alias("room")))
    rest = (sized.join(first, F.col("source").eqNullSafe(F.col("a_source")) & (F.col("hash") >= F.col("threshold"))
                       & (F.col("size") <= F.col("room"))).select("source", "size", "hash"))
    nearer = (F.col("edge_size") > 0) & (2 * F.col("left") >= F.col("edge_size"))
    second = (_fill(rest, first.select(F.col("a_source").alias("source"), F.col("room").alias("left")), f"{work}/second")
              .select(F.col("source").alias("b_source"), (F.col("threshold") + F.when(nearer, 1).otherwise(0)).alias("second")))
    return write_table(plan.join(first, F.col("source").eqNullSafe(F.col("a_source")))
                       .join(second, F.col("source").eqNullSafe(F.col("b_source")))
                       .drop("a_source", "b_source"), f"{work}/plan")


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``repeats`` (times a document is taken) to rows with source, size
    and hash.

    The plan is a written table of one row a source, so Spark knows its size
    and broadcasts it only where it is small.
    """
    plan = plan.withColumnRenamed("source", "plan_source")
    once_more = ((F.col("hash") < F.col("threshold"))
                 | ((F.col("size") <= F.col("room")) & (F.col("hash") < F.col("second"))))
    repeats = F.col("passes") + F.when(once_more, 1).otherwise(0)
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")), "left")
            .withColumn("repeats", repeats).drop("plan_source", "passes", "threshold", "room", "second"))


def _sized(docs: DataFrame, work: str) -> DataFrame:
    return write_table(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                   document_hash(F.col("doc_id"), F.col("text")).alias("hash")), f"{work}/sized")


def mix_report(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """What the mix takes of every document: doc_id, size (words), source_size,
    target and taken (words, repeats counted). A source's taken words are off its
    target by less than one document. A null text has size 0; a null
    source is a source of its own; repeated rows are taken alike; an empty
    table gives no rows."""
    work = output_dir(docs.sparkSession, "mix")
    sized = _sized(docs, work)
    plan = mixing_plan(sized, work, weights, max_repeats)
    return (with_plan(sized, plan)
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the
    columns of ``docs``."""
    work = output_dir(docs.sparkSession, "mix")
    plan = mixing_plan(_sized(docs, work), work, weights, max_repeats)
    keys = docs.select(F.struct(*docs.columns).alias("doc"), "source", word_count(F.col("text")).alias("size"),
                       document_hash(F.col("doc_id"), F.col("text")).alias("hash"))
    taken = with_plan(keys, plan).filter("repeats > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("repeats")))).select("doc.*")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words taken of each document when sources weigh 1, 2, 3 in turn."""
    return mix_report(spark.read.parquet(f"{tables}/documents.parquet"))
