"""The filter audit against removing documents one filter at a time."""

import random
import re
from itertools import permutations

import numpy as np

from formsift.llm import audit

SCHEMA = "doc_id long, text string, lang string, part string, bits string, quality string"


def fails(text, first):
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": not first}


def plain_audit(rows, labels):
    firsts = {}
    for i, t, _ in sorted(rows, key=lambda r: r[0]):
        firsts.setdefault(t or "", i)
    docs = {i: (lang or "", fails(t or "", firsts[t or ""] == i)) for i, t, lang in rows}
    out, shapley = {}, {}
    for part in {p for p, _ in docs.values()}:
        own = {i: f for i, (p, f) in docs.items() if p == part}
        for order in permutations("ABCDE"):
            left = set(own)
            for step, f in enumerate(order, 1):
                failing = {i for i in own if own[i][f]}
                gone = failing & left
                left -= gone
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), len(failing - gone), sum(sum(own[i].values()) == 1 for i in failing),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone))
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_equals_removal_in_turn(spark):
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(600)]

    def text():
        t = " ".join(rnd.choices(vocabulary[:rnd.choice([30, 600])], k=rnd.choice([20, 199, 200, 260])))
        return (t.upper() if rnd.random() < .2 else t) + rnd.choice(["", "", " #", " É"])

    texts = [text() for _ in range(120)]
    rows = [(i * 7, rnd.choice(texts), rnd.choice(["en", "de", None, ""])) for i in range(260)]
    rows += [(5000, None, "en"), (5001, "", "en"), (5002, " \n", "fr"), (5003, "a " * 50000, "fr"), (-3, texts[0], "en")]
    labels = {i: (rnd.choice([0, 1, None]), rnd.choice([0, 1, None])) for i, _, _ in rows if rnd.random() < .6}
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in [*rows, rows[4], (None, "no id", "en")]], SCHEMA).repartition(7)
    marks = spark.createDataFrame([(i, *v, "en") for i, v in labels.items()] + [(None, 1, 1, ""), (99999, 1, 1, "")],
                                  "doc_id long, quality int, toxic int, lang string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")   # many stretches of ids
    try:
        got = audit.audit_filters(docs, marks, audit.failing_conditions()).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[n] for n in names) for r in got} == plain_audit(rows, labels)
    assert len(got) == 600 * 4


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert audit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"), audit.failing_conditions()).count() == 0


def test_unions_by_galloping():
    rnd = np.random.default_rng(3)
    for size in (0, 1, 40, 400):
        a, b = np.unique(rnd.integers(0, 500, size)), np.unique(rnd.integers(0, 500, 60))
        for x, y in ((a, b), (b, a)):
            assert (audit.union(x, y) == np.union1d(x, y)).all()
            assert (audit.found(x, y) == np.isin(x, y)).all()
