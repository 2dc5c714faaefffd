"""Find every passage of at least a given length that repeats word for word.

A passage can start and end anywhere in a text and run over line breaks. Every
window of that length names an anchor: of the short word runs inside it, the one
with the lowest hash. Equal windows name equal anchors, so only texts around
anchors that occur twice are looked at. Neighbouring windows mostly share their
anchor, and the stretch of text that they cover together is compared first.
Only where an anchor stands in different stretches are single windows compared,
one set for each different stretch. No step pairs up the copies of a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsift.llm.space import release_shuffles
from formsift.session import output_dir, write_table

ANCHOR = 16  # words; fewer make fewer anchors, but more that meet by chance
BASE = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any run of a text's words, from running sums."""

    def __init__(self, found: list[bytes]) -> None:
        n = len(found)
        power = np.full(n + 1, BASE, np.uint64)
        back = np.full(n + 1, pow(BASE, -1, 1 << 64), np.uint64)
        power[0] = back[0] = 1
        self.back = np.cumprod(back, dtype=np.uint64)
        words = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, n)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(power, dtype=np.uint64)[:n], dtype=np.uint64)])

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))

    def all_runs(self, length: int) -> np.ndarray:
        start = np.arange(max(0, len(self.sums) - length))
        return self.runs(start, start + length)


def anchored_stretches(hashes: Hashes, length: int) -> tuple[np.ndarray, ...]:
    """(anchor, stretch, start, windows) for each run of windows with one anchor."""
    short = min(ANCHOR, length)
    g = hashes.all_runs(short)
    span, width = length - short + 1, 1
    if len(g) < span:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(len(g))
    while width < span:  # place of the lowest hash, the first of equals, over ever wider windows
        step = min(width, span - width)
        a, b = at[:-step], at[step:]
        at = np.where(g[b] < g[a], b, a)
        width += step
    start = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    end = np.append(start[1:], len(at))
    return g[at[start]], hashes.runs(start, end - 1 + length), start, end - start


def _marked(docs: DataFrame, length: int) -> DataFrame:
    """Each text's stretches, and the number of its words before each line."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    mark = pa.struct([("anchor", pa.int64()), ("stretch", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lines, marks, sizes = [], [], [0]
            for text in b.column(1):
                parts = [line.split() for line in text.as_py().encode("utf-8", "surrogatepass").split(b"\n")]
                lines.append(np.cumsum([0, *map(len, parts[:-1])]))
                marks.append(anchored_stretches(Hashes([w for p in parts for w in p]), length))
                sizes.append(sizes[-1] + len(marks[-1][0]))
            columns = [np.concatenate(c) for c in zip(*marks)] if marks else [np.zeros(0, np.int64)] * 4
            fields = [pa.array(columns[0].view(np.int64)), pa.array(columns[1].view(np.int64)),
                      pa.array(columns[2].astype(np.int32)), pa.array(columns[3].astype(np.int32))]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(lines, pa.list_(pa.int32())),
                 pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(mark)))],
                names=["doc_id", "lines", "marks"])

    return docs.mapInArrow(run, f"doc_id {kind}, lines array<int>, marks array<struct<anchor:long,stretch:long,start:int,windows:int>>")


def _windows(texts: DataFrame, length: int) -> DataFrame:
    """(hash, stretch, k, doc_id, start, again) of every window in the stretches ``at``."""
    kind = texts.schema["doc_id"].dataType.simpleString()
    names = ["hash", "stretch", "k", "doc_id", "start", "again"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row, (text, at) in enumerate(zip(b.column(1), b.column(2))):
                windows = Hashes(text.as_py().encode("utf-8", "surrogatepass").split()).all_runs(length).view(np.int64)
                for i in range(0, len(at), 4096):
                    part = at.as_py()[i:i + 4096] if len(at) > 4096 else at.as_py()
                    count = [max(0, min(x["windows"], len(windows) - x["start"])) for x in part]
                    k = np.concatenate([np.arange(n) for n in count])
                    start = np.repeat([x["start"] for x in part], count) + k
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(windows[start]), pa.array(np.repeat(np.array([x["stretch"] for x in part], np.int64), count)),
                         pa.array(k.astype(np.int32)), b.column(0).take(pa.array(np.full(len(k), row))),
                         pa.array(start.astype(np.int32)), pa.array(np.repeat([x["again"] for x in part], count))], names=names)

    return texts.select("doc_id", "text", "at").mapInArrow(
        run, f"hash long, stretch long, k int, doc_id {kind}, start int, again boolean")


def repeated_word_runs(docs: DataFrame, length: int = 50) -> DataFrame:
    """Every passage of at least ``length`` words that occurs word for word more
    than once, in other documents or in its own.

    Returns doc_id, paragraph (line number from 0) and word (from 0 in that line)
    where the passage starts, n_words, the same three for its first occurrence
    (first_doc_id, first_paragraph, first_word), and removed, which is false for
    that one only. Adjacent passages with their first occurrence in the same
    document are one. Rows without a doc_id or text have none; rows with the same
    doc_id count as one document; an empty table gives no rows.
    """
    spark = docs.sparkSession
    work = output_dir(spark, "passages")
    docs = docs.filter("doc_id is not null and text is not null").select("doc_id", "text")
    marked = write_table(_marked(docs, length), f"{work}/marked")
    marks = marked.select("doc_id", F.inline("marks"))
    place = F.struct("doc_id", "start")
    ends = [F.min(place).alias("place"), F.max(place).alias("last")]
    twice = write_table(marks.groupBy("anchor").agg(*ends).filter("place < last").select("anchor"), f"{work}/anchors")
    release_shuffles(spark)
    found = write_table(marks.join(twice, "anchor"), f"{work}/found")
    release_shuffles(spark)
    stretches = write_table(found.groupBy("anchor", "stretch").agg(*ends, F.first("windows").alias("windows"))
                            .select("anchor", "stretch", "place", "windows", (F.col("place") < F.col("last")).alias("again")),
                            f"{work}/stretches")
    mixed = write_table(stretches.groupBy("anchor").count().filter("count > 1").select("anchor"), f"{work}/mixed")

    at = stretches.join(mixed, "anchor", "left_semi").groupBy(F.col("place.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("place.start", "windows", "stretch", "again")).alias("at"))
    windows = write_table(_windows(docs.join(write_table(at, f"{work}/at"), "doc_id"), length), f"{work}/windows")
    release_shuffles(spark)
    firsts = write_table(windows.groupBy("hash").agg(*ends, F.max("again").alias("again")).filter("again or place < last")
                         .select("hash", F.col("place").alias("first")), f"{work}/firsts")
    met = write_table(windows.select("hash", "stretch", "k").join(firsts, "hash").select("stretch", "k", "first"), f"{work}/met")
    release_shuffles(spark)
    # Windows of a stretch that first occur side by side are one run.
    placed = met.select("stretch", "k", F.col("first.doc_id").alias("first_doc_id"), (F.col("first.start") - F.col("k")).alias("origin"))
    same = ["stretch", "first_doc_id", "origin"]
    shared = (placed.withColumn("gap", F.col("k") - F.row_number().over(Window.partitionBy(*same).orderBy("k")))
              .groupBy(*same, "gap").agg(F.min("k").alias("low"), F.max("k").alias("high")).drop("gap"))
    whole = stretches.join(mixed, "anchor", "left_anti").select(
        "stretch", F.col("place.doc_id").alias("first_doc_id"), F.col("place.start").alias("origin"),
        F.lit(0).alias("low"), (F.col("windows") - 1).alias("high"))
    runs = write_table(shared.unionByName(whole), f"{work}/runs")
    copies = write_table(found.select("stretch", "doc_id", "start").join(runs, "stretch").select(
        "doc_id", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"),
        "first_doc_id", (F.col("origin") + F.col("low")).alias("first_start")), f"{work}/copies")
    release_shuffles(spark)

    removed = (F.col("doc_id") != F.col("first_doc_id")) | (F.col("low") != F.col("first_start"))
    side = Window.partitionBy("doc_id", "first_doc_id", "removed").orderBy("low", "high", "first_start")
    before = F.max("high").over(side.rowsBetween(Window.unboundedPreceding, -1))
    numbered = (copies.withColumn("removed", removed).withColumn("new", F.coalesce(F.col("low") > before + 1, F.lit(True)).cast("int"))
                .withColumn("number", F.sum("new").over(side.rowsBetween(Window.unboundedPreceding, 0))))
    joined = write_table(numbered.groupBy("doc_id", "first_doc_id", "removed", "number").agg(
        F.min("low").alias("start"), (F.max("high") - F.min("low") + length).alias("n_words"),
        F.min(F.struct("low", "first_start")).getField("first_start").alias("first_start")), f"{work}/joined")
    release_shuffles(spark)

    lines = marked.groupBy("doc_id").agg(F.min("lines").alias("lines"))

    def located(rows: DataFrame, prefix: str) -> DataFrame:
        """Turn a place in the text into a line and a place in it."""
        own = lines.select(F.col("doc_id").alias("lines_id"), "lines")
        start: Column = F.col(f"{prefix}start")
        line = F.size(F.filter("lines", lambda x: x <= start)) - 1
        return (rows.join(own, F.col(f"{prefix}doc_id") == F.col("lines_id")).withColumn(f"{prefix}paragraph", line)
                .withColumn(f"{prefix}word", start - F.get("lines", F.col(f"{prefix}paragraph"))).drop("lines_id", "lines"))

    return located(located(joined, ""), "first_").select(
        "doc_id", "paragraph", "word", "n_words", "first_doc_id", "first_paragraph", "first_word", "removed")
