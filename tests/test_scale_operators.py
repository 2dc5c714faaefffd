"""Skew-safe operators against brute-force answers on small made-up rows
with one dominant group."""

import datetime as dt
import math
import random

from formsift.operators.graph import connected_components, ring_components
from formsift.operators.sessions import ip_sessions


def brute_sessions(rows, gap):
    out = {}
    by_ip = {}
    for rid, ip, t, ep in rows:
        by_ip.setdefault(ip, []).append((t, rid, ep))
    for ip, evs in by_ip.items():
        evs.sort()
        cur = None
        for t, rid, ep in evs:
            if cur is None or (t - cur["end"]).total_seconds() > gap:
                cur = {"start": t, "end": t, "n": 0}
                out[(ip, t)] = cur
            cur["end"] = t
            cur["n"] += 1
    return {k: (v["end"], v["n"]) for k, v in out.items()}


def test_sessions_cross_bucket_boundaries(spark):
    rnd = random.Random(5)
    t0 = dt.datetime(2025, 1, 6)
    rows = []
    rid = 0
    for ip, n in (("hot", 2000), ("a", 30), ("b", 3)):
        t = t0
        for _ in range(n):
            t += dt.timedelta(seconds=rnd.choice([5, 60, 1799, 1800, 1801, 5000]))
            rows.append((rid, ip, t, "signup"))
            rid += 1
    df = spark.createDataFrame(rows, "request_id bigint, ip string, received_at timestamp_ntz, endpoint string")
    got = {(r["ip"], r["session_start"]): (r["session_end"], r["requests"]) for r in ip_sessions(df).collect()}
    assert got == brute_sessions(rows, 1800)


def test_components_match_union_find(spark, tmp_path):
    rnd = random.Random(9)
    emails = [f"u{i}@x.example" for i in range(300)]
    edges = {(rnd.choice(emails), f"10.0.0.{rnd.randint(0, 120)}") for _ in range(250)}
    edges |= {(e, "hub") for e in emails[:100]}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for e, ip in edges:
        a, b = find(e), find("ip:" + ip)
        if a != b:
            parent[max(a, b)] = min(a, b)
    comp = {}
    for e in emails:
        comp.setdefault(find(e), []).append(e)
    want = {e: min(members) for members in comp.values() for e in members}
    linked = {e for e, _ in edges}
    edf = spark.createDataFrame([(e, "ip:" + ip) for e, ip in sorted(edges)], "a string, b string")
    found = {r["node"]: r["component"] for r in connected_components(edf, str(tmp_path)).collect()}
    groups = {}
    for e in linked:
        groups.setdefault(found[e], set()).add(e)
    assert {e: min(g) for g in groups.values() for e in g} == {e: want[e] for e in linked}


def test_long_chain_is_one_component(spark, tmp_path):
    chain = spark.range(1000).selectExpr("id as a", "id + 1 as b")
    found = connected_components(chain, str(tmp_path)).collect()
    assert len(found) == 1001 and {r["component"] for r in found} == {0}


def test_ring_sizes(spark, tmp_path):
    rows = [(1, "a@x.example", "1"), (2, "b@x.example", "1"), (3, "b@x.example", "2"), (4, "c@x.example", "2"),
            (5, "c@x.example", None), (6, "d@x.example", "3"), (7, "e@x.example", "")]
    requests = spark.createDataFrame(rows, "request_id bigint, email string, ip string")
    assert [tuple(r) for r in ring_components(requests, str(tmp_path)).collect()] == [("a@x.example", 3, 2, 5)]
