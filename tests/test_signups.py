"""Signup rules on hand-built requests. Addresses and tokens are made up for the test."""

import datetime as dt
import json
import tempfile

from formsift.config import ARCHIVE
from formsift.operators import model
from formsift.operators import signups as ops
from formsift.plans import gates
from formsift.sources import SCHEMAS

T0 = dt.datetime(2025, 1, 6, 12, 0, 0)
LOG = "request_id bigint, received_at timestamp_ntz, http_method string, ip string, body string"
VERDICTS = "request_id bigint, success boolean, error_codes array<string>, verified_at timestamp_ntz"
REPLIES = "request_id bigint, provider string, status int, body string, replied_at timestamp_ntz"


def log(spark, bodies, method="POST", ip="192.0.2.1"):
    rows = [(i, T0, method, ip, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, LOG)


def verdicts(spark, ids, success=True):
    return spark.createDataFrame([(i, success, [], T0) for i in ids], VERDICTS)


def body(**kw):
    return json.dumps(kw)


def by_id(df, col):
    return {r["request_id"]: r[col] for r in df.collect()}


def test_malformed_bodies(spark):
    bodies = [None, "", "{", "null", '{"email":"a@b.example"} extra', "1],[2", '{"email":"a@b.example"}',
              '  {"email":"a@b.example"}  ', "[]", '"text"', "email=a%40b.example"]
    got = by_id(ops.parse_signups(log(spark, bodies)), "malformed")
    assert [got[i] for i in range(len(bodies))] == [True, True, True, True, True, True, False, False, False,
                                                     False, True]


def test_duplicate_keys_keep_last(spark):
    got = ops.parse_signups(log(spark, ['{"email":"a@b.example","email":"c@d.example"}'])).collect()[0]
    assert not got["malformed"] and got["email"] == "c@d.example"


def test_email_coercion_and_case(spark):
    bodies = [body(email=" A@Example.COM\t"), body(email=["x@y.example"]), body(email={}), body(email=0),
              body(email=None), body(email=False), '{"email": 12}', body(email="ΣΑΣ@x.example")]
    got = by_id(ops.parse_signups(log(spark, bodies)), "email")
    assert [got[i] for i in range(len(bodies))] == ["a@example.com", "x@y.example", "[object object]", "", "",
                                                    "", "12", "σας@x.example"]


def test_company_truthiness(spark):
    truthy = [" ", "0", [], {}, True, 1, "acme"]
    falsy = [False, 0, None, ""]
    bodies = [json.dumps({"email": "a@b.example", "company": c}) for c in truthy + falsy]
    bodies.append(body(email="a@b.example"))
    got = by_id(ops.parse_signups(log(spark, bodies)), "company_truthy")
    assert [got[i] for i in range(len(bodies))] == [True] * len(truthy) + [False] * (len(falsy) + 1)


def test_rule_order(spark):
    bodies = [body(email="bad", company="x", turnstile="t"),      # honeypot beats bad address
              body(email="bad", turnstile=""),                      # bad address beats failed challenge
              body(email="a@b.example", turnstile=""),              # empty token fails the challenge
              body(email="a@b.example", turnstile="t"),             # no verdict fails
              body(email="a@b.example", turnstile="t"),             # ready
              "{"]
    df = ops.triage_signups(ops.parse_signups(log(spark, bodies)), verdicts(spark, [0, 1, 2, 4]), ARCHIVE)
    got = {r["request_id"]: (r["reason"], r["status"]) for r in df.collect()}
    assert got == {0: ("honeypot", 200), 1: ("invalid_email", 400), 2: ("challenge_failed", 400),
                   3: ("challenge_failed", 400), 4: ("ready", None), 5: ("malformed", 400)}
    wrong = ops.triage_signups(ops.parse_signups(log(spark, ["{"], method="GET")), verdicts(spark, []), ARCHIVE)
    assert wrong.collect()[0]["reason"] == "method_not_allowed"


def test_check_off_and_unconfigured(spark):
    df = ops.triage_signups(ops.parse_signups(log(spark, [body(email="a@b.example")])), verdicts(spark, []),
                            ARCHIVE.with_(challenge_enabled=False, list_key=None))
    assert df.collect()[0]["reason"] == "not_configured"


def test_reply_classes(spark):
    replies = [(0, "list", 201, "{}", T0), (1, "list", 500, '{"code":"subscriber_suppressed"}', T0),
               (2, "list", 409, "", T0), (3, "list", 429, None, T0), (4, "mail", 200, "", T0),
               (5, "list", 400, '{"code":"subscriber_suppressed"} trailing', T0), (6, "list", 400, None, T0),
               (6, "list", 400, None, T0)]
    bodies = [body(email=f"u{i}@b.example", turnstile="t") for i in range(8)]
    tri = ops.triage_signups(ops.parse_signups(log(spark, bodies)), verdicts(spark, range(8)), ARCHIVE)
    got = {r["request_id"]: (r["reason"], r["status"])
           for r in ops.settle_signups(tri, spark.createDataFrame(replies, REPLIES)).collect()}
    assert got == {0: ("accepted", 200), 1: ("suppressed", 400), 2: ("collision", 400),
                   3: ("provider_error", 502), 4: ("pending", None), 5: ("collision", 400),
                   6: ("collision", 400), 7: ("pending", None)}


def test_outbox_payload(spark):
    rows = [(0, T0, "POST", "", body(email="A@b.example", turnstile="t")),
            (1, T0, "POST", "192.0.2.9", body(email="c@d.example", turnstile="t")),
            (2, T0, "POST", None, body(email="e@f.example", company=" ", turnstile="t"))]
    tri = ops.triage_signups(ops.parse_signups(spark.createDataFrame(rows, LOG)), verdicts(spark, [0, 1, 2]),
                             ARCHIVE)
    out = {r["request_id"]: json.loads(r["payload"]) for r in ops.subscriber_outbox(tri).collect()}
    assert out == {0: {"email_address": "a@b.example"},
                   1: {"email_address": "c@d.example", "ip_address": "192.0.2.9"}}


def test_browser_precheck(spark):
    bodies = [body(email="a@b.example", company="x"), body(turnstile="t"), body(email=" A@B ", turnstile="t"),
              body(email=" A@b.example ", turnstile=""), body(email=" A@b.example ", turnstile="t")]
    got = by_id(ops.browser_precheck(ops.parse_signup_bodies(log(spark, bodies))), "reason")
    assert [got[i] for i in range(5)] == ["honeypot", "email_required", "invalid_email", "challenge_missing", "sent"]


def test_challenge_checks_never_sort_whole_requests(spark):
    """Repeats of requests and tokens are dropped by hash. The tokens are made up for the test."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    made = {
        "signup_requests": [(1, None, "POST", None, '{"turnstile": "made up"}'), (1, None, "POST", None, '{"turnstile": "made up"}'),
                            (2, None, "POST", None, "{}"), (3, None, "POST", None, "no JSON")],
        "submit_requests": [(i, None, "POST", None, "", None, i == 7) for i in (4, 5, 6, 7, 4)],
        "form_parts": [(4, 2, "turnstile", "", None, None, None, None), (4, 1, "turnstile", "made up", None, None, None, None),
                       (5, 1, "turnstile", "", None, None, None, None), (5, 2, "turnstile", "made up", None, None, None, None)],
        "challenge_verdicts": [(i, True, None, None) for i in range(1, 8)],
    }
    for name, rows in made.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    checked = gates.verify_challenges(spark, folder)
    assert "SortAggregate" not in checked._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, checked.collect())) == [
        (1, "signup", True), (2, "signup", False), (3, "signup", None),
        (4, "submit", True), (5, "submit", False), (6, "submit", False), (7, "submit", None)]


def test_model_features_leave_the_bodies_behind(spark):
    """What the model is trained on is numbers, so its joins move no request bodies."""
    rows = log(spark, ['{"email": "a@example.com", "extra": 1}'])
    features = model.signup_features(ops.parse_signups(rows, keep=("body", "email_v")))
    assert features.columns == ["request_id", "company_truthy", *model.FEATURES]
    assert features.first()["extra_keys"] == 1
