"""Submission rules on hand-built multipart parts. People, addresses and
tokens are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from formsift.config import ARCHIVE
from formsift.operators import attachments as att
from formsift.operators import submissions as ops
from formsift.sources.tables import SCHEMAS
from formsift.streaming import intake

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)
REQ = ("request_id bigint, received_at timestamp_ntz, http_method string, ip string, url string, "
       "content_length string, malformed boolean")
PARTS = ("request_id bigint, pos int, field string, value string, file_name string, mime string, size bigint, "
         "content binary")
VERDICTS = "request_id bigint, success boolean, error_codes array<string>, verified_at timestamp_ntz"
GOOD = {"name": "Ada Cole", "email": "ada@example.com", "turnstile": "tok"}


def request(rid, fields=None, files=(), method="POST", length="1000", malformed=False):
    fields = {**GOOD, **(fields or {})}
    parts = [(rid, i, f, v, None, None, None, None) for i, (f, v) in enumerate(fields.items())]
    for j, (name, mime, size) in enumerate(files):
        parts.append((rid, 100 + j, "files", None, name, mime, size, f"{rid}:{j}".encode()))
    req = (rid, T0, method, "192.0.2.1", "https://site.example/api/submit", length, malformed)
    return req, parts


def triage(spark, reqs, settings=ARCHIVE):
    rs = [r for r, _ in reqs]
    ps = [p for _, parts in reqs for p in parts]
    assembled = ops.assemble_submissions(spark.createDataFrame(rs, REQ), spark.createDataFrame(ps, PARTS))
    v = spark.createDataFrame([(r[0], True, [], T0) for r in rs], VERDICTS)
    return ops.assign_ids(ops.triage_submissions(assembled, v, settings)), spark.createDataFrame(ps, PARTS)


def reasons(df):
    return {r["request_id"]: r["reason"] for r in df.collect()}


IMG = ("fig.png", "image/png", 1000)
BIG = ("big.png", "image/png", 8388609)


def test_precedence(spark):
    reqs = [
        request(1, {"company": " "}),                                   # submission decoy trims: not a bot
        request(2, {"company": "acme"}),
        request(3, {"type": ""}),                                       # empty type becomes method
        request(4, {"type": " method"}),
        request(5, {"name": " "}),
        request(6, files=[("", "", 0)] * 7),                            # empty files count
        request(7, {"type": "reference"}, files=[BIG] * 7),             # reference files are not checked
        request(8, files=[("x.png", "image/png", 8388608)]),            # exactly the limit passes
        request(9, files=[IMG, ("notes.txt", "text/plain", 10), BIG]),  # first bad file decides
        request(10, files=[BIG, ("notes.txt", "text/plain", 10)]),
        request(11, length="57671681"),
        request(12, method="PUT"),
        request(13, malformed=True),
        request(14, files=[("x.PDF", "", 10)]),
    ]
    df, _ = triage(spark, reqs)
    assert reasons(df) == {1: "ready", 2: "honeypot", 3: "ready", 4: "unknown_type", 5: "invalid_contact",
                           6: "too_many_files", 7: "ready", 8: "ready", 9: "file_type", 10: "file_too_large",
                           11: "request_too_large", 12: "method_not_allowed", 13: "malformed", 14: "ready"}
    ids = {r["request_id"]: r["submission_id"] for r in df.collect()}
    assert ids[2] is None and ids[6].startswith("2024-01-01-") and len(ids[6]) == 19


def test_storage_gate(spark):
    df, _ = triage(spark, [request(1, files=[("", "", 0)]), request(2, files=[IMG])],
                   ARCHIVE.with_(storage=False))
    assert reasons(df) == {1: "ready", 2: "storage_not_configured"}


def test_manifest_orphans_and_shared_keys(spark):
    reqs = [request(1, files=[IMG, ("notes.txt", "text/plain", 10), IMG]),
            request(2, files=[("a?.png", "image/png", 5), ("a*.png", "image/png", 6), ("x.PDF", "", 7)])]
    df, parts = triage(spark, reqs)
    m = {(r["request_id"], r["pos"]): r for r in att.attachment_manifest(df).collect()}
    assert set(m) == {(1, 100), (2, 100), (2, 101), (2, 102)}
    assert m[(1, 100)]["orphaned"] and not m[(2, 100)]["orphaned"]
    assert m[(2, 100)]["key"] == m[(2, 101)]["key"] and m[(2, 100)]["safe_name"] == "a_.png"
    assert m[(2, 102)]["content_type"] == "application/octet-stream"
    objs = {r["key"]: r for r in att.store_attachments(att.attachment_manifest(df), parts).collect()}
    assert len(objs) == 3
    shared = objs[m[(2, 100)]["key"]]
    assert shared["pos"] == 101 and bytes(shared["content"]) == b"2:1"


def with_ids(spark, ids, **how):
    rows = spark.createDataFrame([(i, T0 + dt.timedelta(days=i % 2), "ready" if i % 5 else "honeypot") for i in ids],
                                 "request_id bigint, received_at timestamp_ntz, reason string")
    return ops.assign_ids(rows, **how)


def test_ids_run_out_before_they_repeat(spark):
    got = with_ids(spark, range(640), digits=2).collect()           # 256 ids a day, each of them needed
    ids = [r["submission_id"] for r in got if r["submission_id"]]
    assert len(ids) == 512 == len(set(ids)) and all(len(i) == 13 for i in ids)
    assert all((r["submission_id"] is None) == (r["reason"] == "honeypot") for r in got)
    with pytest.raises(Exception, match="no submission ids left on 2024-01-01"):
        with_ids(spark, range(660), digits=2).collect()


def test_later_requests_leave_ids_as_they_are(spark):
    few, all_ = ({r["request_id"]: r["submission_id"] for r in with_ids(spark, range(n)).collect()} for n in (100, 400))
    assert few == {i: s for i, s in all_.items() if i < 100}


def test_batches_continue_the_ids(spark):
    first = with_ids(spark, range(0, 640, 2), digits=2)
    second = with_ids(spark, range(1, 640, 2), issued=ops.issued_counts(first, 2), digits=2)
    ids = [r["submission_id"] for r in first.unionByName(second).collect() if r["submission_id"]]
    assert len(ids) == 512 == len(set(ids))


def test_stream_never_repeats_an_id(spark, tmp_path):
    """Micro-batches share 256 ids; a restart from the checkpoint goes on with the rest."""
    reqs = [request(i) for i in range(240)]
    parts = spark.createDataFrame([p for _, ps in reqs for p in ps], PARTS)
    nested = intake.nest_submissions(spark.createDataFrame([r for r, _ in reqs], REQ), parts).cache()
    spark.createDataFrame([(i, True, [], T0) for i in range(240)], VERDICTS).write.parquet(f"{tmp_path}/challenge_verdicts.parquet")
    spark.createDataFrame([], SCHEMAS["provider_replies"]).write.parquet(f"{tmp_path}/provider_replies.parquet")
    for k in range(3):
        nested.filter(F.col("request_id") % 3 == k).coalesce(1).write.mode("append").parquet(f"{tmp_path}/source")
        if k:
            intake.submission_stream(spark, f"{tmp_path}/source", str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/checkpoint",
                                     id_digits=2).awaitTermination()
    ids = [r["submission_id"] for r in spark.read.parquet(f"{tmp_path}/out/outcomes").collect()]
    assert len(ids) == 240 == len(set(ids)) and None not in ids
