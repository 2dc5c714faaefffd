"""Follow-up jobs against reference SQL on the given tables, and their edges on
made-up rows. People, addresses and replies are invented for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from formsift.config import ARCHIVE
from formsift.functions import url_origin
from formsift.operators.downloads import download_responses, parse_downloads
from formsift.sources.tables import SCHEMAS
from tests.test_tables import norm

T0 = dt.datetime(2025, 1, 1)
DAY = dt.timedelta(days=1)
SECOND = dt.timedelta(seconds=1)


def submissions(spark, *rows):
    """(request_id, reason, submission_id, files) with files as (pos, name, mime, size)."""
    schema = ("request_id bigint, reason string, submission_id string, files array<struct<pos:int,name:string,mime:string,size:bigint>>, "
              "received_at timestamp_ntz, url string, type string, bad_pos int")
    return spark.createDataFrame([(i, r, s, f, T0 + i * DAY, "https://site.example/x", "method", None) for i, r, s, f in rows], schema)


def test_responses_serve_bytes_only_when_authorised(spark):
    versions = [("submissions/a/x.pdf", "1", T0, 3, "application/pdf", "e1", b"old"), ("submissions/a/x.pdf", "2", T0 + DAY, 3, None, "e2", b"\x00\xff"),
                ("submissions/a/none", "3", T0, 3, None, "e3", None), ("refused/3", "4", T0, 1, None, "e4", b"no")]
    token = ARCHIVE.file_token
    urls = [f"/api/file?key=submissions/a/x.pdf&token={token}", "/api/file?key=submissions/a/x.pdf&token=no", f"/api/file?key=private/x&token={token}",
            f"/api/file?key=submissions/b&token={token}", f"/api/file?key=submissions/a/none&token={token}"]
    log = [(i, T0, "GET", "", u) for i, u in enumerate(urls)] + [(9, T0, "POST", "", urls[0])]
    df = download_responses(parse_downloads(spark.createDataFrame(log, SCHEMAS["download_requests"])), spark.createDataFrame(versions, SCHEMAS["object_versions"]), ARCHIVE)
    got = {r["request_id"]: tuple(r)[1:] for r in df.collect()}
    assert got[0] == (200, None, '"e2"', 'attachment; filename="x.pdf"', "private, no-store", b"\x00\xff")
    assert got[4][0] == 200 and got[4][5] is None
    assert [(got[i][0], bytes(got[i][5])) for i in (1, 2, 3, 9)] == [(403, b"Not authorized."), (404, b"Not found."), (404, b"Not found."), (405, b"Method not allowed.")]
    assert all(set(got[i][1:5]) == {None} for i in (1, 2, 3, 9))


def test_origins_as_a_browser_sees_them(spark):
    cases = {"HTTPS://Site.Example:443/a?b": "https://site.example", "http://site.example:443": "http://site.example:443", "https://me:pw@x.example:8443/": "https://x.example:8443",
             "https://bücher.example/x": "https://xn--bcher-kva.example", " http:\\\\x.example\\y": "http://x.example", "http://x.example:0080#@z": "http://x.example",
             "http://[2001:DB8::1]:8080/": "http://[2001:db8::1]:8080", "/api/submit": None, "ftp://x.example": None, "https://": None, "http://x.example:99999/": None,
             "http://a b/": None, "": None, None: None, "https://x.example:/": "https://x.example"}
    df = spark.createDataFrame(list(cases.items()), "url string, want string").withColumn("got", url_origin("url"))
    assert [tuple(r) for r in df.filter(~F.col("got").eqNullSafe(F.col("want"))).collect()] == []
