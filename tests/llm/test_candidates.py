"""Pairs of similar sets against every pair of made-up sets."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from formsift.llm.candidates import rare_pairs, similar_sets


def similar(a, b, limit):
    return len(a & b) >= limit * len(a | b) - 1e-9


def test_rare_pairs_lose_no_similar_pair(spark):
    rnd, sets = random.Random(5), []
    for passage in range(12):
        common = [1000 * passage + i for i in range(rnd.randint(1, 60))]
        for _ in range(12):
            kept = [x for x in common if rnd.random() < rnd.choice([1, 0.95, 0.8])] or common
            sets.append({*kept, *(rnd.randrange(10 ** 6, 10 ** 9) for _ in range(rnd.choice([0, 1, 3, 10, 60])))})
    rows = [(i, i // 2 * 2, sorted(s)) for i, s in enumerate(sets)]
    table = spark.createDataFrame(rows, "id long, group long, content array<long>")
    for limit in (0.5, 0.8, 1.0):
        got = {tuple(r) for r in rare_pairs(table, limit).collect()}
        want = {(i, j) for i, j in combinations(range(len(sets)), 2) if i // 2 != j // 2 and similar(sets[i], sets[j], limit)}
        assert want and want <= got


def test_sets_that_share_only_a_passage_are_not_paired(spark):
    rows = [(i, i, [*range(80), *range(1000 * i + 1000, 1000 * i + 1040)]) for i in range(200)]
    assert rare_pairs(spark.createDataFrame(rows, "id long, group long, content array<long>"), 0.8).count() == 0


def test_similar_sets_join_over_others(spark, tmp_path):
    """A chain in one bucket, where each set is similar only to its neighbours."""
    rows = [(i * 7919 % 101, 1, list(range(5 * i, 5 * i + 50))) for i in range(30)] + [(500, 1, [9999]), (501, 2, [9999])]
    table = spark.createDataFrame(rows, "id long, key long, content array<long>")
    got = similar_sets(table.select("id", "key"), lambda ids, folder: table.join(ids, "id").select("id", "content"), 0.8, str(tmp_path))
    assert {tuple(r) for r in got.select(F.col("node"), "component").collect()} == {(r[0], 0) for r in rows[:30]}
