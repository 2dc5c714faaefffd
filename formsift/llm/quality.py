"""Quality rules: fixed base limits, then robust multivariate outliers.

Every document gets a vector of transformed text statistics. For each language
and source the centre and scatter of the ordinary documents are estimated by
minimum covariance determinant, which fits the tightest share of the documents
and so isn't pulled by the junk it is meant to find. Documents far from that
centre in Mahalanobis distance are rejected.

All steps are Spark expressions and sums. Statistics are kept as small whole
numbers, so that sums are exact and a rerun gives the same verdicts whatever the
partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.llm.text import SPACES, words
from formsift.session import output_dir, write_table

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


POSITION_BITS = 28
POSITION = (1 << POSITION_BITS) - 1
HASH = ((1 << 63) - 1) & ~POSITION


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in 3-word windows found at least twice).

    To find repeated windows without leaving the row, each becomes one long,
    its hash above its position: sorting brings equal windows together. The
    few whose leading hash bits agree with a neighbour's are compared by full
    hash before they count.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    counted = docs.select(
        "*", words(F.col("text")).alias("_w"), F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.when(F.contains(text, F.lit("\n")), lines).alias("_lines"))
    counted = counted.select(
        "*", F.size("_w").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "_w")).cast("long").alias("word_chars"),
        F.coalesce(F.size("_lines") - F.size(F.array_distinct("_lines")), F.lit(0)).cast("long").alias("n_dup_lines"),
        F.expr("transform(_w, (x, i) -> xxhash64(x, get(_w, i + 1), get(_w, i + 2)))").alias("_h")).drop("_lines", "_w")
    keyed = counted.withColumn("_s", F.expr(
        f"sort_array(transform(slice(_h, 1, greatest(size(_h) - 2, 0)), (x, i) -> (x & {HASH}L) | i))"))
    alike = keyed.withColumn("_s", F.expr(
        f"filter(_s, (x, i) -> least(x ^ get(_s, i - 1), x ^ get(_s, i + 1)) <= {POSITION}L)"))
    full = "get(_h, cast({} & %dL as int))" % POSITION
    equal = alike.withColumn("_s", F.expr(
        f"filter(_s, (x, i) -> {full.format('x')} <=> {full.format('get(_s, i - 1)')}"
        f" or {full.format('x')} <=> {full.format('get(_s, i + 1)')})"))
    placed = equal.withColumn("_s", F.expr(f"sort_array(transform(_s, x -> x & {POSITION}L))"))
    covered = F.expr("aggregate(transform(_s, (x, i) -> least(3L, coalesce(get(_s, i + 1) - x, 3L))), 0L, (a, b) -> a + b)")
    return placed.withColumn("n_repeat_words", covered).drop("_s", "_h")


def _chi_square(x: float, dims: int) -> float:
    """Share of a chi-square distribution below ``x``; ``dims`` is even."""
    terms = [1.0]
    for k in range(1, dims // 2):
        terms.append(terms[-1] * x / 2 / k)
    return 1 - math.exp(-x / 2) * sum(terms)


def _chi_square_quantile(share: float, dims: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if _chi_square(mid, dims) < share else (low, mid)
    return high


# The vector of a document. Each entry is a whole number in which 10 is a
# difference too small to matter: 6 % of the mean word length, 0.05 symbols a
# word, 2 repeated lines a hundred words, 8 % of words in repeated windows.
TOLERANCE = 10
VECTOR = {
    "word_length": "160 * ln(word_chars / n_words)",
    "symbols": "200 * ln(1 + n_symbols / n_words)",
    "line_repeats": "500 * n_dup_lines / n_words",
    "word_repeats": "125 * n_repeat_words / n_words",
}
GROUP = ["lang", "source"]
DIMS = len(VECTOR)


def _fit(rows: DataFrame, spread: float, path: str) -> DataFrame:
    """Centre and scatter of each group's rows as one row: means ``m_i`` and the
    lower triangle ``l_i_j`` of the scatter's Cholesky factor. The tolerance is
    added to the diagonal, so the factor always exists."""
    x = list(VECTOR)
    sums = [F.sum(c).alias(f"m_{i}") for i, c in enumerate(x)]
    sums += [F.sum(F.col(x[i]) * F.col(x[j])).alias(f"s_{i}_{j}") for i in range(DIMS) for j in range(i + 1)]
    g = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), *sums)
    for i in range(DIMS):
        g = g.withColumn(f"m_{i}", F.col(f"m_{i}") / F.col("n"))
    for i in range(DIMS):
        for j in range(i + 1):
            scatter = spread * (F.col(f"s_{i}_{j}") / F.col("n") - F.col(f"m_{i}") * F.col(f"m_{j}"))
            rest = scatter + (TOLERANCE ** 2 if i == j else 0)
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            g = g.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    kept = [c for c in g.columns if c[:2] in ("m_", "l_")]
    return write_table(g.select(*[F.col(c).alias(f"g_{c}") for c in GROUP], *kept), path)


def _distance() -> Column:
    """Squared Mahalanobis distance of a row joined with its group's fit."""
    z: list[Column] = []
    for i, c in enumerate(VECTOR):
        rest = F.col(c) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * z[j]
        z.append(rest / F.col(f"l_{i}_{i}"))
    return sum((v * v for v in z[1:]), z[0] * z[0])


def _measured(rows: DataFrame, fit: DataFrame) -> DataFrame:
    same = F.lit(True)
    for c in GROUP:
        same = same & F.col(c).eqNullSafe(F.col(f"g_{c}"))
    return rows.join(fit, same, "left").withColumn("distance", _distance()).drop(*fit.columns)


def robust_fit(rows: DataFrame, work: str, share: float = 0.55, steps: int = 5) -> DataFrame:
    """Minimum covariance determinant estimate for each language and source.

    Concentration steps: fit the ``share`` of rows nearest to the last fit, and
    again; each step can only shrink the determinant. The first fit takes the
    rows nearest to the medians. Distances enter the choice as whole steps on a
    log scale, so the exact percentile needs a bounded number of counters.
    """
    x = list(VECTOR)
    spread = share / _chi_square(_chi_square_quantile(share, DIMS), DIMS + 2)
    closeness = F.round(F.log1p("distance") * 50).cast("int")
    medians = rows.groupBy(*[F.col(c).alias(f"g_{c}") for c in GROUP]).agg(
        *[F.percentile(c, F.lit(0.5)).alias(f"m_{i}") for i, c in enumerate(x)])
    fit = write_table(medians.select("*", *[F.lit(float(TOLERANCE) if i == j else 0.0).alias(f"l_{i}_{j}")
                                            for i in range(DIMS) for j in range(i + 1)]), f"{work}/fit-0")
    for step in range(1, steps + 1):
        near = _measured(rows, fit).withColumn("near", closeness)
        edge = write_table(near.groupBy(*[F.col(c).alias(f"e_{c}") for c in GROUP])
                           .agg(F.percentile("near", F.lit(share)).alias("edge")), f"{work}/edge-{step}")
        same = F.col("near") <= F.col("edge")
        for c in GROUP:
            same = same & F.col(c).eqNullSafe(F.col(f"e_{c}"))
        fit = _fit(near.join(edge, same), spread, f"{work}/fit-{step}")
    return fit


def judge_documents(docs: DataFrame, keep: list[str], outliers: float = 1e-5) -> DataFrame:
    """Statistics and verdict of every document.

    Returns ``doc`` (a struct of the columns ``keep``), the five statistics,
    ``base_failed``, ``distance`` and ``kept``. ``outliers`` is the share of
    normally distributed documents that the distance limit would reject. A null
    text has no words and fails; null languages and sources form groups of
    their own; equal rows get equal verdicts; no rows give no rows.
    """
    work = output_dir(docs.sparkSession, "quality")
    source = docs.select(F.struct(*keep).alias("doc"), "text", *GROUP)
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    vector = [F.when(~F.col("base_failed"), F.round(F.expr(v))).cast("long").alias(c) for c, v in VECTOR.items()]
    table = write_table(text_statistics(source).drop("text").withColumn("base_failed", failed)
                        .select("*", *vector), f"{work}/statistics")
    passed = table.filter("not base_failed").select(*GROUP, *VECTOR)
    limit = _chi_square_quantile(1 - outliers, DIMS)
    fit = robust_fit(passed, f"{work}/mcd")
    return (_measured(table, fit)
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= limit))
            .select("doc", *BASE, "base_failed", "distance", "kept"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with the columns of ``docs``."""
    return judge_documents(docs, docs.columns).filter("kept").select("doc.*")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics and verdict of every document."""
    judged = judge_documents(spark.read.parquet(f"{tables}/documents.parquet"), ["doc_id"])
    return judged.select("doc.doc_id", *BASE, "base_failed", "kept", "distance")
