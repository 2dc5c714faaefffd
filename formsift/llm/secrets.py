"""Find secrets in texts: fixed patterns, and strings that look random.

A password, key or token is drawn at random, an identifier is made to be read. Two
character Markov models, of random strings and of ordinary identifiers, give every
long string two likelihoods, and their ratio decides. Both are counts of character
pairs over labelled samples, so the trained model is one small table of weights.

Everything is done within a document's row by Spark's own functions, without a
shuffle. Spark finds matches but not their places, so these come from the lengths
of the pieces that a text falls into when it is split at the matches.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.llm.text import words

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {
    "assign": (ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 8),
    "access": ("AKIA[A-Z0-9]{12,}", None),
    "hex": ("[0-9a-f]{32,}", None),
}
# Long strings with a letter; plain numbers are no keys.
LONG = r"(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}"

LOWEST, CODES = ord("+"), 80  # the codes from + to z hold all characters of such strings
SMOOTHING = 0.5
UNIT = 100                    # weights are whole hundredths of a natural logarithm
SAMPLED_DOCUMENTS = 10_000
STRETCH = 256


def _pair(first: Column, second: Column) -> Column:
    """Index of a character pair in the table of weights."""
    return (F.ascii(first) - LOWEST) * CODES + F.ascii(second) - LOWEST


def _pairs(string: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of the index of each character pair in a string, in order."""
    return F.zip_with(F.split(string, ""), F.split(F.substr(string, F.lit(2)), ""), lambda a, b: use(_pair(a, b)))


def train_weights(samples: DataFrame) -> list[int]:
    """Weights of all character pairs from ``samples`` (string, is_random).

    A weight is the logarithm of how much likelier the second character follows the
    first in a random string than in an identifier. Characters outside the alphabet
    and null strings are ignored; without samples all weights are 0. The driver gets
    at most one count for each pair and label.
    """
    sound = samples.filter(F.rlike("string", F.lit("^[A-Za-z0-9+/_=.-]{2,}$")))
    pairs = sound.select("is_random", F.explode(F.slice(_pairs(F.col("string"), lambda i: i), 1, F.length("string") - 1)).alias("pair"))
    counts = {True: [0] * CODES ** 2, False: [0] * CODES ** 2}
    for r in pairs.groupBy("is_random", "pair").count().collect():
        counts[r["is_random"]][r["pair"]] = r["count"]

    def likelihood(table: list[int], i: int) -> float:
        row = i // CODES * CODES
        return math.log((table[i] + SMOOTHING) / (sum(table[row:row + CODES]) + SMOOTHING * CODES))

    return [round(UNIT * (likelihood(counts[True], i) - likelihood(counts[False], i))) for i in range(CODES ** 2)]


def randomness(string: Column, weights: list[int]) -> Column:
    """Log-likelihood ratio of a string, in hundredths: above 0 if it looks random."""
    table = F.split(F.lit(",".join(map(str, weights))), ",").cast("array<int>")
    return F.aggregate(_pairs(string, lambda i: F.get(table, i)), F.lit(0).cast("long"), lambda a, b: a + F.coalesce(b, F.lit(0)))


def _with_spans(rows: DataFrame, text: str, name: str, pattern: str, counts: Callable[[Column], Column] | None) -> DataFrame:
    """Add ``name``, an array of (start, end) of all matches of ``pattern`` in the
    column ``text`` for which ``counts`` holds, in code points, and ``pieces``, the
    text's parts: what lies before each match, the match and whether it counts.

    Starts are sums of the lengths before them. They are taken by stretches, so that
    a text with very many matches takes little more than linear time.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    rows = (rows.withColumn("found", matches)
            .withColumn("pieces", F.zip_with(F.when(F.size("found") > 0, F.split(text, pattern)).otherwise(F.array(text)), "found",
                                             lambda gap, m: F.struct(gap.alias("gap"), m.alias("match"),
                                                                     (counts(m) if counts else m.isNotNull()).alias("counts"))))
            .withColumn("lengths", F.transform("pieces", lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["match"]), F.lit(0)))))
    zero = F.lit(0)
    stretches = F.sequence(zero, F.floor((F.size("lengths") - 1) / STRETCH).cast("int"))
    rows = rows.withColumn("sums", F.transform(stretches, lambda s: F.aggregate(
        F.slice("lengths", s * STRETCH + 1, F.lit(STRETCH)), zero, lambda a, b: a + b)))

    def place(p: Column, i: Column) -> Column:
        s = F.floor(i / STRETCH).cast("int")
        before = (F.aggregate(F.slice("sums", F.lit(1), s), zero, lambda a, b: a + b)
                  + F.aggregate(F.slice("lengths", s * STRETCH + 1, i - s * STRETCH), zero, lambda a, b: a + b))
        start = before + F.length(p["gap"])
        return F.when(p["counts"], F.struct(start.alias("start"), (start + F.length(p["match"])).alias("end")))

    return rows.withColumn(name, F.filter(F.transform("pieces", place), lambda s: s.isNotNull())).drop("found", "lengths", "sums")


def _blanked() -> Column:
    """The text of ``pieces`` with spaces for the matches that count."""
    return F.array_join(F.transform("pieces", lambda p: F.concat(
        p["gap"], F.when(p["counts"], F.repeat(F.lit(" "), F.length(p["match"]))).otherwise(F.coalesce(p["match"], F.lit(""))))), "")


def find_secrets(docs: DataFrame, weights: list[int], keep: list[str], rate: float = 1e-6) -> DataFrame:
    """All secrets of every document.

    Returns ``doc`` (a struct of the columns ``keep``) and ``secrets``, an array of
    (start, kind, end) by start and kind, in code points. Kinds 0 to 2 are the fixed
    patterns: assigned values, access keys and long hexadecimal numbers. Kind 3 are
    other strings of 16 characters or more whose likelihood ratio outweighs ``rate``,
    the expected share of secrets among such strings, in what the patterns leave.

    A null text has no secrets; equal rows get equal results; no rows give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct(*keep).alias("doc"), text.alias("text"), text.alias("rest"))
    for name, (pattern, counts) in KINDS.items():
        rows = _with_spans(rows, "text", name, pattern, counts)
        # A match that an earlier pattern has blanked is gone or cut short here.
        rows = _with_spans(rows.withColumn("hit", F.size(name) > 0).drop("pieces"), "rest", "again", pattern, counts)
        rows = rows.withColumn("rest", F.when(F.col("hit"), _blanked()).otherwise(F.col("rest"))).drop("pieces", "again", "hit")
    limit = round(-UNIT * math.log(rate))
    rows = _with_spans(rows, "rest", "random", LONG, lambda m: randomness(m, weights) > limit)

    def of_kind(name: str, kind: int) -> Column:
        return F.transform(name, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    every = [of_kind(name, kind) for kind, name in enumerate([*KINDS, "random"])]
    return rows.select("doc", F.array_sort(F.concat(*every)).alias("secrets"))


def labelled_strings(docs: DataFrame, sampled: int = SAMPLED_DOCUMENTS) -> DataFrame:
    """Samples to train on, from about ``sampled`` documents chosen by hash.

    Digests of a text, written in the usual alphabets, are random. Its words, alone
    and joined the way programs and urls do, are identifiers.
    """
    share = min(1.0, sampled / max(docs.count(), 1))
    chosen = docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < math.ceil(share * (1 << 30)))
    digest = F.sha2(F.concat(F.coalesce("text", F.lit("")), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 512)
    encoded = F.base64(F.unhex(digest))
    drawn = F.array(digest, encoded, F.translate(encoded, "+/", "-_"), F.translate(F.upper(encoded), "+/=", ""))
    plain = F.filter(words(F.col("text")), lambda w: F.rlike(w, F.lit("^[A-Za-z]+$")))
    joined = F.concat(
        F.col("plain"),
        F.transform("plain", lambda w, i: F.concat_ws("_", w, F.get("plain", i + 1), F.pmod(i, F.lit(100)).cast("string"))),
        F.transform("plain", lambda w, i: F.concat(F.lower(w), F.initcap(F.coalesce(F.get("plain", i + 1), F.lit(""))))),
        F.transform("plain", lambda w, i: F.concat_ws("-", w, F.get("plain", i + 1))),
        F.transform("plain", lambda w, i: F.upper(F.concat_ws("_", w, F.get("plain", i + 1)))))
    identifiers = chosen.select(plain.alias("plain")).select(F.explode(joined).alias("string"), F.lit(False).alias("is_random"))
    return chosen.select(F.explode(drawn).alias("string"), F.lit(True).alias("is_random")).unionByName(identifiers)


def _written(secrets: Column, kinds: int) -> Column:
    names = F.array(*[F.lit(k) for k in [*KINDS, "random"]])
    return F.concat_ws(",", F.transform(F.filter(secrets, lambda s: s["kind"] < kinds),
                                        lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = find_secrets(docs, train_weights(labelled_strings(docs)), ["doc_id"])

    def count(name: str, kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{name}")

    counts = [count(name, kind) for kind, name in enumerate([*KINDS, "random"])]
    return found.select("doc.doc_id", *counts[:3], F.sha2(_written(F.col("secrets"), len(KINDS)), 256).alias("base_sha256"),
                        _written(F.col("secrets"), len(KINDS) + 1).alias("spans"), counts[3])
