"""Scalar rules, checked on hand-written cases."""

import pytest
from pyspark.sql import functions as F

from formsift.functions import (email_ok, html_escape, initials, js_trim, kilobytes, pdf_name, query_param,
                                safe_name, too_large, uri_encode)


def evaluate(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_js_trim(spark):
    got = evaluate(spark, js_trim, ["\t a \n", " b﻿", "　c", "​d​", "\u0085e"])
    assert got == ["a", "b", "c", "​d​", "\u0085e"]


def test_email_shape(spark):
    good = ["a@b.c", "a@b..c", "a@...", "é@ü.example"]
    bad = ["a@b", "a@.c", "a@b.", "a@@b.c", "a b@c.d", "", "a@b.c "]
    assert evaluate(spark, email_ok, good) == [True] * len(good)
    assert evaluate(spark, email_ok, bad) == [False] * len(bad)


def test_declared_length(spark):
    big = ["57671681", "1e9", " 57671681 ", "0x4000000"]
    small = ["57671680", "abc", "NaN", "Infinity", "", None, "-1e9", "99999999d"]
    assert evaluate(spark, too_large, big) == [True] * len(big)
    assert evaluate(spark, too_large, small) == [False] * len(small)


def test_pdf_name(spark):
    assert evaluate(spark, pdf_name, ["A.PDF", "a.pdf.exe", "a.pdf\n", None]) == [True, False, False, False]


def test_safe_name(spark):
    got = evaluate(spark, safe_name, ["my fig (1).png", "../../x.pdf", "图表.png", "???", "", None,
                                      "a" * 130 + ".pdf"])
    assert got == ["my fig _1_.png", ".._.._x.pdf", "_.png", "_", "file", "file", "a" * 120]


def test_uri_encode(spark):
    assert evaluate(spark, uri_encode, ["a b/c+d", "!'()*~", "é%21"]) == ["a%20b%2Fc%2Bd", "!'()*~", "%C3%A9%2521"]


@pytest.mark.parametrize("url,key", [
    ("/api/file?key=a%2Fb+c&key=z", "a/b c"),
    ("/api/file?monkey=1", ""),
    ("/api/file?key&key=z", ""),
    ("/api/file?key=a#b", "a"),
    ("/api/file?token=t&key=x%zzy", "x%zzy"),
    ("/api/file?k%65y=v", "v"),
    ("/api/file?Key=v", ""),
    ("/api/file", ""),
    ("/api/file?key=%E9", "�"),
])
def test_query_param(spark, url, key):
    assert evaluate(spark, lambda c: query_param(c, "key"), [url]) == [key]


def test_html_escape(spark):
    assert evaluate(spark, html_escape, ['<a b="c">&\'', "&amp;"]) == \
        ["&lt;a b=&quot;c&quot;&gt;&amp;&#39;", "&amp;amp;"]


def test_initials(spark):
    assert evaluate(spark, initials, ["ada  b. cole", "émile", "jo-an li", "ßa x", ""]) == \
        ["AB", "É", "JL", "SSX", ""]


def test_kilobytes(spark):
    df = spark.createDataFrame([(v,) for v in [511, 512, 1536, 2560, 8388608]], "s long")
    assert [r[0] for r in df.select(kilobytes("s")).collect()] == [0, 1, 2, 3, 8192]


def test_nested_array_text_keeps_null_inside_words(spark):
    from formsift.functions.jsonish import js_text
    v = spark.range(1).select(js_text(F.parse_json(F.lit('[["annullen@b.example", null], "x"]'))).alias("t")).first()
    assert v["t"] == "annullen@b.example,,x"


def test_empty_partitioned_table_reads_back(spark, tmp_path):
    from formsift.session import write_table
    none = spark.createDataFrame([], "key string, day date")
    assert write_table(none, f"{tmp_path}/t", partition_by=["day"]).collect() == []
