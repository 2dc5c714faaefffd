"""Judge urls by a rule list that is encoded as a cascade of Bloom filters.

A rule is a host with a path prefix that ends in ``/``, such as ``net/es/``. It
fits its host and all subdomains, on paths that start with its own. A url can
therefore match only a few keys: each of its host's suffixes with each of its
path's leading folders, no longer than those of the longest rule. The keys of all
urls are the universe, which is known in full before any url is judged.

One filter over the listed keys lets some others through. A second filter holds
those false positives, a third the listed keys that the second wrongly holds, and
so on until a level errs on no key of the universe. The first level that lacks a
key then settles it, exactly, by bit tests alone: no url is joined with the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.session import output_dir, write_table

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block")]
BITS_PER_KEY = 12
PROBES = 5


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path between the host and ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def candidate_keys(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Keys that could fit a url, longest first: up to ``labels`` last host labels
    with up to ``folders`` leading folders of the path."""
    parts = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.least(F.size(parts), F.lit(labels)), F.lit(1), F.lit(-1)),
                        lambda n: F.array_join(F.slice(parts, -n, n), "."))
    steps = F.split(path, "/", folders + 2)
    paths = F.transform(F.sequence(F.least(F.size(steps) - 1, F.lit(folders + 1)), F.lit(1), F.lit(-1)),
                        lambda n: F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/")))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    by_length = F.array_sort(keys, lambda a, b: F.length(b) - F.length(a))
    return F.when(F.startswith(path, F.lit("/")), by_length).otherwise(F.array().cast("array<string>"))


def _bits(key: Column, level: int, size: Column) -> list[Column]:
    """Positions of a key in the filter of one level."""
    return [F.pmod(F.xxhash64(F.lit(PROBES * level + i), key), size) for i in range(PROBES)]


class Cascade:
    """Exact membership in a key list, for keys of a known universe.

    Each level is one literal, an array of 64-bit words. They pass through the
    driver, at 12 bits a key: the first holds the listed keys, the second under a
    hundredth of the universe's others. A million keys take 1.5 MB.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame, work: str):
        """``listed`` and ``universe`` have one string column, key."""
        self.levels: list[tuple[Column, int]] = []  # words and number of bits
        inside = write_table(listed.select("key").distinct(), f"{work}/level-0")
        outside = universe.select("key")
        holds = inside
        while not holds.isEmpty():
            level = len(self.levels)
            self.levels.append(self._filter(holds, level))
            passing = (outside if level % 2 == 0 else inside).filter(self._test(F.col("key"), level))
            if level == 0:
                passing = passing.distinct().join(inside, "key", "left_anti")
            passing = write_table(passing, f"{work}/level-{level + 1}")
            if level % 2 == 0:
                outside = passing
            else:
                inside = passing
            holds = passing

    @staticmethod
    def _filter(keys: DataFrame, level: int) -> tuple[Column, int]:
        size = 64 * (keys.count() * BITS_PER_KEY // 64 + 1)
        bit = keys.select(F.explode(F.array(*_bits(F.col("key"), level, F.lit(size)))).alias("bit"))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("bit", F.lit(64)).cast("int"))
        words = {r["at"]: r["word"] for r in bit.groupBy(F.floor(F.col("bit") / 64).alias("at"))
                 .agg(F.bit_or(mask).alias("word")).collect()}
        text = ",".join(str(words.get(i, 0)) for i in range(size // 64))
        return F.split(F.lit(text), ",").cast("array<long>"), size  # Spark folds this into one value

    def _test(self, key: Column, level: int) -> Column:
        words, size = self.levels[level]

        def is_set(bit: Column) -> Column:
            word = F.get(words, F.floor(bit / 64).cast("int"))
            return F.call_function("getbit", word, F.pmod(bit, F.lit(64)).cast("int")) == 1

        return F.forall(F.array(*_bits(key, level, F.lit(size).cast("long"))), is_set)

    def contains(self, key: Column) -> Column:
        """True for listed keys. A key held by all levels up to an odd one, but
        not by the next, is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._test(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` (columns page_id, url).

    ``rules`` has rule and action (allow or block). The longest rule that fits
    decides; a url that none fits isn't listed and is allowed. Null urls and
    those without ``://`` have an empty host and path and fit no rule. Repeated
    rows are judged each; an empty table gives no rows.
    """
    work = output_dir(pages.sparkSession, "urls")
    host = F.substring_index("rule", "/", 1)
    depth = rules.agg(F.max(F.size(F.split(host, r"\."))).alias("labels"),
                      F.max(F.size(F.split("rule", "/")) - 2).alias("folders")).first()
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keyed = split.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), depth["labels"] or 1, depth["folders"] or 0))
    listed = Cascade(rules.select(F.col("rule").alias("key")), keyed.select(F.explode("keys").alias("key")), f"{work}/listed")
    blocked = Cascade(rules.filter("action = 'block'").select(F.col("rule").alias("key")),
                      rules.select(F.col("rule").alias("key")), f"{work}/blocked")
    return (keyed.withColumn("rule", F.get(F.filter("keys", listed.contains), F.lit(0)))
            .withColumn("verdict", F.when(F.col("rule").isNotNull() & blocked.contains(F.col("rule")), "block").otherwise("allow"))
            .drop("keys"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on every page's url."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"), spark.createDataFrame(RULES, "rule string, action string"))
