"""How corpus filters interact, from posting lists of the documents they fail.

Each filter has a sorted list of failing ids per part of the corpus. What a filter
removes after some others is the union of all their lists less the union of the
others', so the sizes of the unions (32 for five filters) answer every question
about every order of the filters.

Ids are dealt out by range and sorted, and unions are taken one stretch of ids at
a time. Stretches hold different ids, so the sizes simply add up; no list is ever
whole in one place. Lists are merged by galloping: the shorter list is searched in
the longer one by bisection, instead of stepping through both.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formsift.llm.text import words
from formsift.session import output_dir, write_table


def found(ids: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` the sorted list ``among`` holds."""
    if not len(among):
        return np.zeros(len(ids), bool)
    if len(ids) <= len(among):
        return among[np.minimum(np.searchsorted(among, ids), len(among) - 1)] == ids
    at = np.searchsorted(ids, among)
    hit = at[(at < len(ids)) & (ids[np.minimum(at, len(ids) - 1)] == among)]
    out = np.zeros(len(ids), bool)
    out[hit] = True
    return out


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of two sorted lists of distinct ids."""
    long, short = (a, b) if len(a) >= len(b) else (b, a)
    new = short[~found(short, long)]
    return np.insert(long, np.searchsorted(long, new), new)


def union_sizes(lists: list[np.ndarray], marks: list[np.ndarray]) -> list[tuple[int, ...]]:
    """For every choice of lists, as a bit set: the size of their union and how
    many of its ids each list in ``marks`` holds."""
    unions = [np.empty(0, np.int64)]
    for chosen in range(1, 1 << len(lists)):
        last = chosen.bit_length() - 1
        unions.append(union(unions[chosen ^ (1 << last)], lists[last]))
    return [(len(u), *[int(found(u, m).sum()) for m in marks]) for u in unions]


def _distinct(ids: np.ndarray) -> np.ndarray:
    """``ids``, already sorted, without repeats."""
    return ids[np.append(True, ids[1:] != ids[:-1])] if len(ids) else ids


def failure_unions(rows: DataFrame, filters: int) -> DataFrame:
    """Sizes of the unions of failing ids per part.

    ``rows`` has doc_id, part and bits: bit i says that the document fails filter
    i, the last three that it is the first with its text, good and toxic. Rows with
    a null part only carry marks. Returns part, chosen (a bit set of filters; the
    last filter is failed by every document that isn't marked as first), failed,
    good and toxic, and documents, the part's size.
    """
    first, good, toxic = (1 << filters + i for i in range(3))
    schema = "part string, chosen int, documents long, failed long, good long, toxic long"

    def stretch(b: pa.Table) -> pa.RecordBatch:
        ids, bits = b["doc_id"].to_numpy(), b["bits"].to_numpy()
        parts = b["part"].combine_chunks().dictionary_encode()
        code = parts.indices.fill_null(-1).to_numpy(zero_copy_only=False)
        marked = {m: _distinct(ids[bits & m != 0]) for m in (first, good, toxic)}
        out = []
        for c, part in enumerate(parts.dictionary.to_pylist()):
            own = code == c
            documents = _distinct(ids[own])
            lists = [_distinct(ids[own & (bits >> i & 1 == 1)]) for i in range(filters - 1)]
            lists.append(documents[~found(documents, marked[first])])
            sizes = union_sizes(lists, [marked[good], marked[toxic]])
            out += [(part, chosen, len(documents), *s) for chosen, s in enumerate(sizes)]
        kinds = [pa.string(), pa.int32(), *[pa.int64()] * 4]
        columns = list(zip(*out)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(columns, kinds)],
                                          ["part", "chosen", "documents", "failed", "good", "toxic"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for b in batches:
            table = pa.Table.from_batches([b]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([b])])
            ids = table["doc_id"].to_numpy()
            end = int(np.searchsorted(ids, ids[-1])) if len(ids) else 0   # the last id may go on in the next batch
            rest = table.slice(end)
            if end:
                yield stretch(table.slice(0, end))
        if rest is not None and rest.num_rows:
            yield stretch(rest)

    ranged = rows.select("doc_id", "part", "bits").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return (ranged.mapInArrow(merge, schema).groupBy("part", "chosen")
            .agg(*[F.sum(c).alias(c) for c in ("documents", "failed", "good", "toxic")]))


def order_report(unions: DataFrame, names: str) -> DataFrame:
    """What each filter does at each step of every order of the filters, whose
    one-letter ``names`` stand in the order of their bits."""
    everything = (1 << len(names)) - 1
    sizes = F.map_from_entries(F.collect_list(F.struct("chosen", F.struct("failed", "good", "toxic"))))
    parts = unions.groupBy("part").agg(F.max("documents").alias("documents"), sizes.alias("sizes"))

    def chosen(letters: Column) -> Column:
        return reduce(lambda a, b: a + b, [F.when(F.contains(letters, F.lit(n)), 1 << i).otherwise(0) for i, n in enumerate(names)])

    def failed(bits: Column, what: str = "failed") -> Column:
        return F.col("sizes")[bits][what]

    orders = F.array(*[F.lit("".join(p)) for p in permutations(names)])
    steps = (parts.select("*", F.explode(orders).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(names)))).alias("step"))
             .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
             .withColumn("before", chosen(F.left("filter_order", F.col("step") - 1)))
             .withColumn("own", chosen(F.col("filter"))).withColumn("after", F.col("before") + F.col("own")))
    removed = failed(F.col("after")) - failed(F.col("before"))
    return (steps.withColumn("removed", removed)
            .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))
            .select("part", "filter_order", "step", (F.col("documents") - failed(F.col("after"))).alias("kept"), "removed",
                    (failed(F.col("own")) - F.col("removed")).alias("redundant"),
                    (failed(F.lit(everything)) - failed(F.lit(everything) - F.col("own"))).alias("unique_fails"),
                    *[(failed(F.col("after"), m) - failed(F.col("before"), m)).alias(f"{m}_lost") for m in ("good", "toxic")],
                    "shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column], repeats: str = "E") -> DataFrame:
    """Effect of every order of ``filters`` and of the removal of repeated texts.

    ``filters`` maps one-letter names to conditions on ``docs`` under which a
    document fails; the filter named ``repeats`` fails documents whose text equals
    that of any smaller doc_id. ``labels`` has doc_id, quality and toxic. Returns
    one row per part (the language), order and step, with the documents kept after
    it and removed by it (also of good quality, and toxic), those it fails that went
    earlier (redundant) or that no other filter fails, and the filter's removals
    summed over all orders (shapley).

    A null text is empty and a null language is the part ''. Rows of a part with the
    same doc_id are one document, which fails what any of them fails (as a repeat: if
    none of its texts is the first); rows without an id are left out. A null condition doesn't fail a document. Documents without
    a label are neither good nor toxic. An empty table gives no rows.
    """
    work = output_dir(docs.sparkSession, "audit")
    text = F.coalesce("text", F.lit(""))
    fails = reduce(lambda a, b: a + b, [F.when(f, 1 << i).otherwise(0) for i, f in enumerate(filters.values())])
    count = len(filters) + 1
    rows = write_table(docs.filter("doc_id is not null").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), fails.alias("bits"), F.unhex(F.sha2(text, 256)).alias("digest")),
        f"{work}/failures")

    def marks(ids: DataFrame, bits: Column) -> DataFrame:
        return ids.select("doc_id", F.lit(None).cast("string").alias("part"), bits.cast("int").alias("bits"))

    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    judged = (F.when(F.col("quality") == 1, 1 << count + 1).otherwise(0) + F.when(F.col("toxic") == 1, 1 << count + 2).otherwise(0))
    postings = (rows.select("doc_id", "part", "bits").unionByName(marks(firsts, F.lit(1 << count)))
                .unionByName(marks(labels.filter("doc_id is not null and (quality = 1 or toxic = 1)"), judged)))
    unions = write_table(failure_unions(postings, count), f"{work}/unions")
    return order_report(unions, "".join(filters) + repeats)


def failing_conditions() -> dict[str, Column]:
    """Too few words, too few different words, too many capitals, code symbols."""
    text, parts = F.coalesce("text", F.lit("")), words(F.col("text"))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    return {"A": F.size(parts) < 200,
            "B": F.lit(100).cast("long") * F.size(F.array_distinct(parts)) < 50 * F.size(parts),
            "C": F.lit(100).cast("long") * capitals > 3 * F.length(text),
            "D": F.rlike(text, F.lit("[#$%&*|]"))}


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """Every order of five corpus filters over all documents, by language."""
    return audit_filters(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"),
                         failing_conditions())
