"""Secrets in texts against Python's regular expressions. All credentials here are
made up for the test."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from formsift.llm import secrets

SCHEMA = "doc_id long, text string, rest string, doc string, pieces string"
PLAIN = {"assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
         "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}


def plain_spans(text):
    out = []
    for k, (name, pattern) in enumerate(PLAIN.items()):
        for m in pattern.finditer(text or ""):
            if len(m[2] if name == "assign" else m[0]) >= (8, 16, 32)[k]:
                out.append((m.start(), k, m.end()))
    return sorted(out)


@pytest.fixture(scope="module")
def weights(spark, tables):
    return secrets.train_weights(secrets.labelled_strings(spark.read.parquet(f"{tables}/documents.parquet")))


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_places_equal_plain_search(spark, weights):
    rnd = random.Random(6)
    pieces = ["password=", "token : '", "API_KEY=", "apikey\"=\"", "Secret", "=", ":", "AKIA", " ", "\n", "é", "😀", "deadbeef", "0123456789abcdef",
              "ABCDEF123456", "short", "hunter2hunter2", ".", "'", "TOKEN=secret:abcdefgh", "ſecret=abcdefghij"]
    texts = ["".join(rnd.choices(pieces, k=rnd.choice([5, 40, 200]))) for _ in range(300)]
    texts += [None, "", " ", "password=hunter2hunter2 \n" * 3000, "ab" * 200000, "x" * 300000 + " token=" + "y" * 9]
    df = spark.createDataFrame([(i, t, "a", "b", "c") for i, t in enumerate([*texts, texts[0]])], SCHEMA)
    for r in secrets.find_secrets(df, weights, ["doc_id", "text", "rest"]).collect():
        assert [tuple(s) for s in r["secrets"] if s["kind"] < 3] == plain_spans(r["doc"]["text"])
    assert secrets.find_secrets(df.limit(0), weights, ["doc_id"]).count() == 0


def test_random_strings_are_told_from_identifiers(spark, weights):
    rnd = random.Random(7)
    alphabets = [string.ascii_letters + string.digits + "+/", string.ascii_uppercase + string.digits, "0123456789abcdef", string.ascii_letters + string.digits]
    drawn = ["".join(rnd.choices(a, k=rnd.randint(22, 40))) for a in alphabets for _ in range(100)]
    names = [f"{a}{j}{b}{j}{c}" for a in ("maximum", "request", "Document", "session", "default", "render")
             for b in ("connection", "template", "response", "Position") for c in ("counter", "handler", "number_12", "Settings") for j in ("", "_", "-")]
    df = spark.createDataFrame([(s,) for s in drawn + names], "s string").select("s", secrets.randomness(F.col("s"), weights).alias("ratio"))
    high = {r["s"] for r in df.collect() if r["ratio"] > 1381}
    assert len(high & set(drawn)) >= 0.95 * len(drawn) and len(high & set(names)) <= 0.01 * len(names)


def test_random_strings_add_to_the_patterns(spark, weights):
    key, more = "ghp_x7Kq92LmZt4VbN8sYc3RwE6uJ1pD", "q8Zr5Xw2Kv9Jt4Lm7Nb3"
    text = f"é {key}, token={more} and international_conference_program 4119338660236658 {more}"
    [r] = secrets.find_secrets(spark.createDataFrame([(1, text, "", "", "")], SCHEMA), weights, ["doc_id"]).collect()
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in r["secrets"]] == [(3, key), (0, f"token={more}"), (3, more)]


def test_no_samples_no_weights(spark):
    assert set(secrets.train_weights(spark.createDataFrame([(None, True), ("é", False)], "string string, is_random boolean"))) == {0}
