"""Exact top-k search by inner product as a Voronoi join.

Pivots cut the space into cells, and every vector belongs to its nearest pivot.
A summary of each cell, its size and radius, bounds the score of any query in one
cell with any vector in another from below and from above. The best lower bounds
that cover k vectors give a score which each query of a cell is sure to reach,
and only cells whose upper bound reaches it are sent to that cell's queries.

Cells are split into blocks, and each pair of a query block with a data block is
solved in one task, so neither a crowded cell nor data without any clusters puts
more than a block pair into memory.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formsift.session import output_dir, write_table

QUERY_BLOCK = 1024
DATA_BLOCK = 8192


def whole_numbers(vector: Column, scale: float = 64.0) -> Column:
    """floor(scale * x) of every component; null if the vector is null or holds
    a null or non-finite component."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.when(sound, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _top(queries: np.ndarray, data: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and data rows of each query's ``k`` best, ties to the earlier row."""
    exact = max(np.abs(queries).max(), 1) * max(np.abs(data).max(), 1) * queries.shape[1] * len(data) < 2 ** 52
    scores = queries @ data.T if exact else queries.astype(np.int64) @ data.astype(np.int64).T
    if exact:  # score and row in one number, so that one partition finds the best
        ranked = scores * len(data) - np.arange(len(data))
        best = np.argpartition(-ranked, min(k, len(data)) - 1, axis=1)[:, :k]
    else:
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(scores, best, axis=1).astype(np.int64), best


def needed_cells(pivots: np.ndarray, cells: pd.DataFrame, k: int) -> list[tuple[int, int]]:
    """(query cell, data cell) pairs that may hold one of the queries' ``k`` best.

    ``cells`` has per cell the number of queries and rows and their radii.
    """
    norms = np.linalg.norm(pivots, axis=1)
    out = []
    data = cells[cells["rows"] > 0]
    at, radius, rows = data["cell"].to_numpy(), data["radius"].to_numpy(), data["rows"].to_numpy()
    for q in cells[cells["queries"] > 0].itertuples():
        middle = pivots[at] @ pivots[q.cell]
        slack = norms[q.cell] * radius + norms[at] * q.query_radius + q.query_radius * radius + 1e-6 * (1 + np.abs(middle))
        order = np.argsort(-(middle - slack), kind="stable")
        covered = np.searchsorted(np.cumsum(rows[order]), k + 1)  # one may be the query itself
        sure = (middle - slack)[order[covered]] if covered < len(order) else -math.inf
        out += [(int(q.cell), int(g)) for g in at[middle + slack >= sure]]
    return out


def top_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    ``vectors`` has vec_id (long) and vector (whole numbers); ``is_query`` marks
    the queries by vec_id. Returns query_id, rank, vec_id and score, ties to the
    smaller vec_id. Null ids and vectors take no part, and of rows with the same
    id one counts. Vectors of different lengths are compared as if the shorter
    ended in zeros. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    work = output_dir(spark, "vectors")
    rows = write_table(vectors.filter("vec_id is not null and vector is not null")
                       .groupBy("vec_id").agg(F.min("vector").alias("vector"))
                       .withColumn("is_query", is_query), f"{work}/vectors")
    size = rows.agg(F.count_if("is_query").alias("queries"), F.max(F.size("vector")).alias("width")).first()
    width = size["width"] or 0
    count = math.ceil(math.sqrt(size["queries"]) / 4) or 1
    drawn = rows.select("vector").orderBy(F.xxhash64("vec_id")).limit(count).toPandas()
    pivots = np.unique(_matrix(drawn["vector"], width), axis=0) if len(drawn) else np.zeros((1, width))

    def assign(batches):
        half = (pivots ** 2).sum(axis=1) / 2
        for b in batches:
            m = _matrix(b["vector"], width)
            cell = np.argmax(m @ pivots.T - half, axis=1)
            yield b.assign(cell=cell.astype(np.int32), distance=np.linalg.norm(m - pivots[cell], axis=1))

    placed = write_table(rows.mapInPandas(
        assign, "vec_id long, vector array<long>, is_query boolean, cell int, distance double"), f"{work}/cells")
    cells = placed.groupBy("cell").agg(
        F.count(F.lit(1)).alias("rows"), F.max("distance").alias("radius"), F.count_if("is_query").alias("queries"),
        F.coalesce(F.max(F.when(F.col("is_query"), F.col("distance"))), F.lit(0.0)).alias("query_radius")).toPandas()
    blocks = {int(c.cell): (-(-int(c.queries) // QUERY_BLOCK), -(-int(c.rows) // DATA_BLOCK)) for c in cells.itertuples()}
    pairs = spark.createDataFrame([(q, blocks[q][0], d, blocks[d][1]) for q, d in needed_cells(pivots, cells, k)],
                                  "q int, q_blocks int, d int, d_blocks int")

    def block(count: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    data = (placed.join(pairs, F.col("cell") == F.col("d"))
            .select("q", every("q_blocks").alias("qb"), "d", block("d_blocks").alias("db"), F.lit(False).alias("asks"), "vec_id", "vector"))
    queries = (placed.filter("is_query").join(pairs, F.col("cell") == F.col("q"))
               .select("q", block("q_blocks").alias("qb"), "d", every("d_blocks").alias("db"), F.lit(True).alias("asks"), "vec_id", "vector"))

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        asks = group["asks"].to_numpy()
        ids, m = group["vec_id"].to_numpy(), _matrix(group["vector"], width)
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": ids[:0], "vec_id": ids[:0], "score": ids[:0]})
        score, best = _top(m[asks], m[~asks], k + 1)
        query = np.repeat(ids[asks], best.shape[1])
        found = ids[~asks][best.ravel()]
        other = query != found
        return pd.DataFrame({"query_id": query[other], "vec_id": found[other], "score": score.ravel()[other]})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (data.unionByName(queries).groupBy("q", "qb", "d", "db")
            .applyInPandas(solve, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet")
    return top_by_inner_product(rows.select("vec_id", whole_numbers(F.col("embedding")).alias("vector")),
                                F.col("vec_id") % 20 == 0)
