"""Download authorisation and the object store, on hand-built rows. The
token is made up for the test."""

import datetime as dt

from formsift.config import ARCHIVE
from formsift.operators import downloads as ops
from formsift.operators import objects

T0 = dt.datetime(2025, 1, 6)
VERSIONS = ("key string, version_id string, written_at timestamp_ntz, size bigint, content_type string, "
            "etag string, content binary")
LOG = "request_id bigint, received_at timestamp_ntz, http_method string, ip string, url string"
TOK = ARCHIVE.file_token


def versions(spark):
    rows = [("submissions/a/x.png", "v1", T0, 1, "image/png", "e1", b"1"),
            ("submissions/a/x.png", "v3", T0 + dt.timedelta(1), 3, None, "e3", b"3"),
            ("submissions/a/x.png", "v2", T0 + dt.timedelta(1), 2, "image/png", "e2", b"2"),
            ("private/x", "v9", T0, 9, "image/png", "e9", b"9")]
    return spark.createDataFrame(rows, VERSIONS)


def test_latest_and_overwritten(spark):
    cur = {r["key"]: r for r in objects.latest_objects(versions(spark)).collect()}
    assert cur["submissions/a/x.png"]["version_id"] == "v3" and cur["submissions/a/x.png"]["versions"] == 3
    over = {r["version_id"]: r["replaced_by"] for r in objects.overwritten_objects(versions(spark)).collect()}
    assert over == {"v1": "v3", "v2": "v3"}


def test_resolution(spark):
    urls = [f"/api/file?key=submissions%2Fa%2Fx.png&token={TOK}",
            f"/api/file?token={TOK}&key=submissions/a/x.png#frag",
            "/api/file?key=submissions%2Fa%2Fx.png&token=wrong",
            f"/api/file?key=private%2Fx&token={TOK}",
            f"/api/file?key=submissions%2Fmissing&token={TOK}",
            f"/api/file?key=Submissions%2Fa%2Fx.png&token={TOK}",
            "/api/file?key=private%2Fx"]
    rows = [(i, T0, "GET", "192.0.2.1", u) for i, u in enumerate(urls)] + [(9, T0, "HEAD", "", urls[0])]
    df = ops.resolve_downloads(ops.parse_downloads(spark.createDataFrame(rows, LOG)), versions(spark), ARCHIVE)
    got = {r["request_id"]: r for r in df.collect()}
    assert [got[i]["reason"] for i in range(7)] == ["served", "served", "forbidden", "bad_prefix", "not_found",
                                                    "bad_prefix", "forbidden"]
    assert got[9]["status"] == 405
    s = got[0]
    assert (s["content_type"], s["size"], s["etag"], s["filename"]) == (None, 3, '"e3"', "x.png")
    assert all(got[i]["etag"] is None and got[i]["size"] is None for i in (2, 3, 4, 5, 6, 9))


def test_no_token_configured(spark):
    rows = [(1, T0, "GET", "", "/api/file?key=submissions%2Fa%2Fx.png&token=")]
    df = ops.resolve_downloads(ops.parse_downloads(spark.createDataFrame(rows, LOG)), versions(spark),
                               ARCHIVE.with_(file_token=None))
    assert df.collect()[0]["reason"] == "forbidden"


def test_upsert_in_batches_equals_one_pass(spark):
    v = versions(spark)
    first = v.filter("version_id in ('v1', 'v9')")
    second = v.filter("version_id in ('v2', 'v3')")
    empty = objects.latest_objects(v.limit(0))
    step1 = objects.merge_current(empty, first)
    step2 = objects.merge_current(step1, second)
    got = {r["key"]: (r["version_id"], r["versions"], bytes(r["content"])) for r in step2.collect()}
    want = {r["key"]: (r["version_id"], r["versions"], bytes(r["content"]))
            for r in objects.latest_objects(v).collect()}
    assert got == want == {"submissions/a/x.png": ("v3", 3, b"3"), "private/x": ("v9", 1, b"9")}
