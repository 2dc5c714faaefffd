"""Jobs over the given tables: reference SQL where the result can be stated
in SQL, and laws that must hold on any input (also on the odd tables with
nulls, repeated rows and repeated keys)."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from formsift.plans import analytics, catalog, download, gates, merges, roster, signup, submission
from formsift.sources.tables import SCHEMAS

ORACLES = [
    ("overwritten_objects", download.overwritten_objects, download.OVERWRITTEN_OBJECTS_SQL),
    ("catalog_listing", catalog.catalog_listing, catalog.CATALOG_LISTING_SQL),
    ("people_directory", catalog.people_directory, catalog.PEOPLE_DIRECTORY_SQL),
    ("signup_intake", signup.signup_intake, signup.SIGNUP_INTAKE_SQL),
    ("triage_submissions", submission.triage_submissions, submission.TRIAGE_SUBMISSIONS_SQL),
    ("subscriber_roster", roster.subscriber_roster, roster.SUBSCRIBER_ROSTER_SQL),
    ("roster_growth_daily", roster.roster_growth_daily, roster.ROSTER_GROWTH_DAILY_SQL),
    ("confirmation_latency", roster.confirmation_latency, roster.CONFIRMATION_LATENCY_SQL),
    ("parse_signups", signup.parse_signups, signup.PARSE_SIGNUPS_SQL),
    ("triage_signups", signup.triage_signups, signup.TRIAGE_SIGNUPS_SQL),
    ("classify_signup_replies", signup.classify_signup_replies, signup.CLASSIFY_SIGNUP_REPLIES_SQL),
    ("subscriber_outbox", signup.subscriber_outbox, signup.SUBSCRIBER_OUTBOX_SQL),
    ("validate_attachments", submission.validate_attachments, submission.VALIDATE_ATTACHMENTS_SQL),
    ("flag_honeypots", gates.flag_honeypots, gates.FLAG_HONEYPOTS_SQL),
    ("validate_contacts", gates.validate_contacts, gates.VALIDATE_CONTACTS_SQL),
    ("verify_challenges", gates.verify_challenges, gates.VERIFY_CHALLENGES_SQL),
    ("screen_requests", gates.screen_requests, gates.SCREEN_REQUESTS_SQL),
    ("challenge_outbox", gates.challenge_outbox, gates.CHALLENGE_OUTBOX_SQL),
]


def duck(tables, sql):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of(df, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name,query,sql", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_reference_sql(spark, data_root, which, name, query, sql):
    tables = f"{data_root}/{which}"
    cols, want = duck(tables, sql)
    got = rows_of(query(spark, tables), cols)
    assert got == sorted((tuple(norm(v) for v in r) for r in want), key=repr)


def test_outbox_and_failures_laws(spark, tables):
    t = signup.triaged_signups(spark, tables)
    from formsift.operators.signups import subscriber_outbox
    out = subscriber_outbox(t).join(t.select("request_id", "reason", "email"), "request_id")
    assert out.filter(F.col("reason") != "ready").count() == 0
    assert out.filter(F.col("email") != F.lower(F.trim(F.col("email")))).count() == 0


def test_links_decode_to_keys(spark, tables):
    links = submission.download_links(spark, tables)
    back = links.select("key", F.url_decode(F.regexp_extract("link", r"key=([^&]*)", 1)).alias("k"))
    assert back.filter(F.col("key") != F.col("k")).count() == 0
    objs = submission.store_attachments(spark, tables)
    assert objs.count() == objs.select("key").distinct().count()


def test_ids_unique_and_shaped(spark, tables):
    ids = submission.assign_ids(spark, tables)
    assert ids.count() == ids.select("submission_id").distinct().count()
    assert ids.filter(~F.col("submission_id").rlike(r"^\d{4}-\d{2}-\d{2}-[0-9a-f]{8}$")).count() == 0


def test_overwritten_count_law(spark, tables):
    v = spark.read.parquet(f"{tables}/object_versions.parquet")
    assert download.overwritten_objects(spark, tables).count() == v.count() - v.select("key").distinct().count()


def test_merges_end_equal_to_batch(spark, tables):
    merged = merges.outcome_merge(spark, tables)
    cols, want_sql = duck(tables, merges.OUTCOME_MERGE_SQL)
    assert rows_of(merged, cols) == sorted((tuple(norm(v) for v in r) for r in want_sql), key=repr)
    s = signup.settled_signups(spark, tables).select("request_id", "reason", "status")
    m = submission.settled(spark, tables).select("request_id", "reason", "status")
    want = s.unionByName(m)
    cols = ["request_id", "reason", "status"]
    assert rows_of(merged, cols) == rows_of(want, cols)
    r1 = merges.roster_merge(spark, tables)
    r2 = roster.subscriber_roster(spark, tables)
    cols = ["email", "first_request_id", "first_seen", "repeats", "state"]
    assert rows_of(r1, cols) == rows_of(r2, cols)


def test_approximations(spark, tables):
    reqs = spark.read.parquet(f"{tables}/signup_requests.parquet").dropDuplicates(["request_id"])
    n = reqs.count()
    exact = {r["ip"]: r["c"] for r in reqs.filter("ip is not null and ip != ''").groupBy("ip")
             .agg(F.count("*").alias("c")).collect()}
    got = {r["ip"]: r["est_requests"] for r in analytics.approx_top_ips(spark, tables).collect()}
    assert {ip for ip, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[ip] >= 0.009 * n and abs(est - exact[ip]) <= 0.001 * n for ip, est in got.items())
    daily = analytics.approx_distinct_signups_daily(spark, tables).collect()
    valid = analytics.valid_signups(spark, tables)
    want = {r["d"]: r["c"] for r in valid.groupBy(F.to_date("received_at").alias("d"))
            .agg(F.count_distinct("email").alias("c")).collect()}
    for r in daily:
        w = want[r["day"]]
        assert (r["distinct_emails"] == w) if w < 100 else abs(r["distinct_emails"] - w) <= 0.05 * w


def test_bot_model_quality(spark, data_root):
    rows = analytics.bot_signup_model(spark, f"{data_root}/sf0.01").collect()
    pos = [r["bot_score"] for r in rows if r["label"]]
    neg = [r["bot_score"] for r in rows if not r["label"]]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) >= 0.8
    assert all(0 <= r["bot_score"] <= 1 for r in rows)
    assert all(r["request_id"] % 5 == 0 for r in rows)
