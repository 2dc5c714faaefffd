"""Near-duplicate documents by SimHash and a binary trie self-join.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
text's word shingles, so similar texts differ in few bits. Fingerprints within
the error budget are found by walking a binary trie against itself: a pair of
nodes carries the number of bits in which their paths differ, and is dropped
once that exceeds the budget.

To spread the walk over the cluster, the trie is built for several orders of
the bits. Fingerprints are cut into blocks, more than the budget, so any pair
within it agrees on the remaining number of blocks; in the order that puts those
blocks first, the pair shares its first levels. Each subtree below them is
walked in one task. A subtree with many fingerprints is dealt out in parts, and
the parts are walked in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.operators.graph import connected_components
from formsift.session import output_dir, write_table

BITS = 64
SEED = 42
PART = 4096  # fingerprints of one subtree walked together
TASK_ROWS = 65536  # rows a walking task is meant to hold
LEAF = 64  # pairs compared directly rather than walked further


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text's word shingles, A-Z lower-cased; 0 without words. A
    text shorter than a shingle counts as one."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    n = max(1, len(found) - shingle + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        hashes = [xxhash.xxh64_intdigest(b" ".join(found[i:i + shingle]), SEED) for i in range(at, min(n, at + (1 << 16)))]
        ones += np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every document, the fingerprint as a signed long."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in b.column(1)], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints)], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def bit_orders(budget: int, prints: int) -> list[list[tuple[int, int]]]:
    """Orders of the bits as lists of (offset from the top, width), the shared
    blocks first. The more fingerprints, the more blocks must agree, so that
    subtrees stay about the size of a part."""
    for blocks in range(budget + 1, BITS // 2):
        edges = [BITS * i // blocks for i in range(blocks + 1)]
        shared = blocks - budget
        if prints <= PART << (BITS // blocks * shared) or shared == 4:
            break
    cut = [(edges[i], edges[i + 1] - edges[i]) for i in range(blocks)]
    return [[cut[i] for i in first] + [cut[i] for i in range(blocks) if i not in first]
            for first in combinations(range(blocks), shared)]


def shared_bits(orders: list[list[tuple[int, int]]], budget: int) -> int:
    """Leading bits that a pair within the budget shares in one of the orders.
    Blocks differ in width, so the narrowest choice decides."""
    return min(sum(w for _, w in order[:len(order) - budget]) for order in orders)


def _reordered(value: Column, order: list[tuple[int, int]]) -> Column:
    out, at = F.lit(0).cast("long"), 0
    for start, width in order:
        block = F.shiftrightunsigned(value, BITS - start - width).bitwiseAND(F.lit((1 << width) - 1))
        at += width
        out = out.bitwiseOR(F.shiftleft(block, BITS - at))
    return out


def trie_pairs(v: np.ndarray, starts: np.ndarray, ends: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within ``budget`` bits inside each range of ``v``
    (unsigned, sorted within the ranges)."""
    a0, a1, b0, b1 = starts, ends, starts, ends
    off = np.zeros(len(starts), dtype=np.int64)
    left, right = [], []
    for depth in range(BITS + 1):
        few = (a1 - a0) * (b1 - b0) <= LEAF if depth < BITS else np.ones(len(a0), dtype=bool)
        if few.any():
            x0, x1, y0, y1 = a0[few], a1[few], b0[few], b1[few]
            width = y1 - y0
            count = (x1 - x0) * width
            pair = np.repeat(np.arange(len(x0)), count)
            k = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            i, j = x0[pair] + k // width[pair], y0[pair] + k % width[pair]
            near = (i < j) & (np.bitwise_count(v[i] ^ v[j]) <= budget)
            left.append(i[near])
            right.append(j[near])
            a0, a1, b0, b1, off = (x[~few] for x in (a0, a1, b0, b1, off))
        if depth == BITS or not len(a0):
            break
        ones = np.concatenate([[0], np.cumsum((v >> np.uint64(BITS - 1 - depth)) & np.uint64(1), dtype=np.int64)])
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        crossed = a0 != b0  # a node met with itself needs only one of its two mixed pairs
        a0, a1, b0, b1, off = (np.concatenate(x) for x in (
            (a0, am, a0, am[crossed]), (am, a1, am, a1[crossed]), (b0, bm, bm, b0[crossed]), (bm, b1, b1, bm[crossed]),
            (off, off, off + 1, off[crossed] + 1)))
        alive = (off <= budget) & (a0 < a1) & (b0 < b1)
        a0, a1, b0, b1, off = (x[alive] for x in (a0, a1, b0, b1, off))
    return np.concatenate(left or [np.zeros(0, np.int64)]), np.concatenate(right or [np.zeros(0, np.int64)])


def local_roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Lowest position linked with each of ``n`` positions by the pairs (i, j)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def fingerprint_links(prints: DataFrame, work: str, budget: int = 4) -> DataFrame:
    """Links (a, b) that join all distinct ``prints`` (column fingerprint)
    within ``budget`` bits of each other, directly or over others. What is
    returned is a forest a task, not all pairs."""
    total = prints.count()
    orders = bit_orders(budget, total)
    head = shared_bits(orders, budget)
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[_reordered(F.col("fingerprint"), o) for o in orders]))
                          .alias("tree", "value")).withColumn("top", F.shiftrightunsigned("value", BITS - head))
    crowded = write_table(keyed.groupBy("tree", "top").count().filter(F.col("count") > PART)
                          .select("tree", "top", F.ceil(F.col("count") / PART).cast("int").alias("parts")), f"{work}/crowded")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.struct(F.least("part", other).alias("x"), F.greatest("part", other).alias("y")))
    dealt = (keyed.join(crowded, ["tree", "top"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", part).select("fingerprint", "value", F.explode(pairs).alias("pair"), "tree", "top")
             .select("fingerprint", "value", F.xxhash64("tree", "top", "pair").alias("subtree")))
    tasks = max(1, total * len(orders) // TASK_ROWS)

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        value = rows["value"].to_numpy().view(np.uint64)
        subtree = rows["subtree"].to_numpy()
        order = np.lexsort((value, subtree))
        value, subtree = value[order], subtree[order]
        starts = np.flatnonzero(np.concatenate([[True], subtree[1:] != subtree[:-1]]))
        i, j = trie_pairs(value, starts, np.append(starts[1:], len(value)), budget)
        names, at = np.unique(rows["fingerprint"].to_numpy()[order], return_inverse=True)
        root = local_roots(len(names), at[i], at[j])
        moved = root != np.arange(len(names))
        return pd.DataFrame({"a": names[moved], "b": names[root[moved]]})

    return (dealt.withColumn("task", F.pmod("subtree", F.lit(tasks)))
            .groupBy("task").applyInPandas(walk, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, budget: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most ``budget`` bits are linked,
    and component_id is the smallest doc_id reachable over links. Null and blank
    texts share the fingerprint 0. Rows without a doc_id take part, but never
    name a component unless all its rows are so. Repeated rows are returned
    each; an empty table gives no rows.
    """
    work = output_dir(docs.sparkSession, "simhash")
    marked = write_table(fingerprints(docs, shingle), f"{work}/fingerprints")
    prints = write_table(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), f"{work}/distinct")
    found = connected_components(fingerprint_links(prints, work, budget), f"{work}/components")
    grouped = prints.join(found, prints["fingerprint"] == found["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    ids = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = write_table(grouped.join(ids, "group").select("fingerprint", "component_id"), f"{work}/named")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, budget: int = 4) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest
    doc_id, with the columns of ``docs``. Rows without a doc_id can't be told
    apart and stay."""
    first = near_duplicates(docs, shingle, budget).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.filter("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and group of every document: 4-word shingles, 4 bits."""
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
