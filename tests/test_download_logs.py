"""Download parsing and resolution over the whole access logs, against a
plain-Python version of the rules (no reference SQL: DuckDB's URL decoder
rejects the invalid UTF-8 the logs contain)."""

import re

import pyarrow.parquet as pq
import pytest

from formsift.config import ARCHIVE
from formsift.plans import download

HEX2 = re.compile(r"[0-9A-Fa-f]{2}")


def decode(text):
    text = text.replace("+", " ")
    out = bytearray()
    i = 0
    while i < len(text):
        if text[i] == "%" and HEX2.fullmatch(text[i + 1:i + 3]):
            out.append(int(text[i + 1:i + 3], 16))
            i += 3
        else:
            out.extend(text[i].encode("utf-8"))
            i += 1
    return out.decode("utf-8", errors="replace")


def param(url, name):
    if "?" not in url:
        return ""
    query = url.split("?", 1)[1].split("#", 1)[0]
    for part in query.split("&"):
        key, _, value = part.partition("=")
        if decode(key) == name:
            return decode(value)
    return ""


def brute_force(tables):
    reqs = {}
    for r in pq.read_table(f"{tables}/download_requests.parquet").to_pylist():
        reqs.setdefault(r["request_id"], r)
    current = {}
    for v in pq.read_table(f"{tables}/object_versions.parquet").to_pylist():
        best = current.get(v["key"])
        if best is None or (v["written_at"], v["version_id"]) > (best["written_at"], best["version_id"]):
            current[v["key"]] = v
    out = {}
    for rid, r in reqs.items():
        key, token = param(r["url"], "key"), param(r["url"], "token")
        if r["http_method"] != "GET":
            row = (key, "method_not_allowed", 405, None, None, None, None)
        elif token != ARCHIVE.file_token:
            row = (key, "forbidden", 403, None, None, None, None)
        elif not key.startswith("submissions/"):
            row = (key, "bad_prefix", 404, None, None, None, None)
        elif key not in current:
            row = (key, "not_found", 404, None, None, None, None)
        else:
            v = current[key]
            row = (key, "served", 200, v["content_type"], v["size"], f'"{v["etag"]}"', key.rsplit("/", 1)[-1])
        out[rid] = row
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_download_intake_matches_brute_force(spark, data_root, which):
    tables = f"{data_root}/{which}"
    want = brute_force(tables)
    cols = ["key", "reason", "status", "content_type", "size", "etag", "filename"]
    got = {r["request_id"]: tuple(r[c] for c in cols) for r in download.download_intake(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_latest_objects_match_brute_force(spark, data_root, which):
    tables = f"{data_root}/{which}"
    versions = pq.read_table(f"{tables}/object_versions.parquet").to_pylist()
    best, counts = {}, {}
    for v in versions:
        counts[v["key"]] = counts.get(v["key"], 0) + 1
        b = best.get(v["key"])
        if b is None or (v["written_at"], v["version_id"]) > (b["written_at"], b["version_id"]):
            best[v["key"]] = v
    want = {k: (v["version_id"], v["size"], v["etag"], v["content"], counts[k]) for k, v in best.items()}
    got = {r["key"]: (r["version_id"], r["size"], r["etag"], bytes(r["content"]) if r["content"] is not None else None,
                      r["versions"])
           for r in download.latest_objects(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_download_reports_match_brute_force(spark, data_root, which):
    tables = f"{data_root}/{which}"
    reqs = {}
    for r in pq.read_table(f"{tables}/download_requests.parquet").to_pylist():
        reqs.setdefault(r["request_id"], r)
    groups = {"served": {}, "not_found": {}, "forbidden": {}}
    for rid, (key, reason, *_) in brute_force(tables).items():
        if reason in groups:
            r = reqs[rid]
            row = (r["ip"], key, r["received_at"], param(r["url"], "token"))
            groups[reason].setdefault(r["ip"] if reason == "forbidden" else key, []).append(row)

    def clients(rows):
        return len({ip for ip, *_ in rows if ip})

    def report(job):
        return {r[0]: tuple(r)[1:] for r in job(spark, tables).collect()}

    assert report(download.download_popularity) == {
        k: (len(x), clients(x), min(r[2] for r in x), max(r[2] for r in x)) for k, x in groups["served"].items()}
    assert report(download.broken_download_keys) == {
        k: (len(x), clients(x), max(r[2] for r in x)) for k, x in groups["not_found"].items()}
    assert report(download.token_abuse_report) == {
        ip: (len(x), len({r[1] for r in x}), sum(r[3] == "" for r in x), min(r[2] for r in x), max(r[2] for r in x))
        for ip, x in groups["forbidden"].items()}
