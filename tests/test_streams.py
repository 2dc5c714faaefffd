"""How the streaming jobs cut their work into micro-batches and state."""

import tempfile

from formsift.sources.tables import SCHEMAS
from formsift.streaming import intake, rates


def test_batches_take_several_files_and_open_little_state(spark):
    """Ten files are two micro-batches, and each opens as many state parts as there
    are cores to work on them, not one for every shuffle partition."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    requests = spark.createDataFrame([(i % 70, None, "POST", "192.0.2.1", "{}") for i in range(100)], SCHEMAS["signup_requests"])
    requests.repartition(10).write.parquet(f"{folder}/log")
    assert len(spark.read.parquet(f"{folder}/log").inputFiles()) == 10
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        query = intake.signup_log_dedupe_stream(spark, f"{folder}/log", f"{folder}/out", f"{folder}/checkpoint")
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    batches = query.recentProgress
    assert [b["numInputRows"] > 0 for b in batches] == [True, True]
    assert {s["numShufflePartitions"] for b in batches for s in b["stateOperators"]} == {12}
    assert spark.read.parquet(f"{folder}/out").count() == 70


def test_hourly_rates_keep_one_state_for_all_logs(spark):
    """Repeats are dropped within each log: the same id in two logs is two requests, also
    when the repeat comes after a restart."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    logs = {endpoint: f"{folder}/{endpoint}" for endpoint, _ in rates.LOGS}

    def run():
        for endpoint, name in rates.LOGS:
            rows = spark.sql("SELECT id % 5 AS request_id, timestamp_ntz'2025-01-06 10:20:00' AS received_at, 'POST' AS http_method, "
                             "concat('192.0.2.', id % 2) AS ip FROM range(10)")
            rows.write.mode("append").parquet(logs[endpoint])
        query = rates.hourly_rates_stream(spark, logs, f"{folder}/out", f"{folder}/checkpoint")
        query.awaitTermination()
        return query.recentProgress

    assert {len(batch["stateOperators"]) for batch in [*run(), *run()]} == {1}
    got = rates.hourly_rates_result(spark, f"{folder}/out").collect()
    assert sorted((r["endpoint"], r["requests"], r["clients"]) for r in got) == [("download", 5, 2), ("signup", 5, 2), ("submit", 5, 2)]


def test_signup_rules_are_planned_once_for_all_batches(spark, monkeypatch):
    """Settling belongs to the stream; a micro-batch only writes what came of it."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    requests = spark.createDataFrame([(i % 15, None, "POST", "192.0.2.1", '{"email": "a@example.com", "turnstile": "made up"}') for i in range(20)],
                                     SCHEMAS["signup_requests"])
    requests.repartition(10).write.parquet(f"{folder}/log")
    spark.sql("SELECT id AS request_id, true AS success FROM range(10)").write.parquet(f"{folder}/challenge_verdicts.parquet")
    spark.sql("SELECT id AS request_id, 'list' AS provider, 200 AS status FROM range(5)").write.parquet(f"{folder}/provider_replies.parquet")
    calls, triage = [], intake.sops.triage_signups
    monkeypatch.setattr(intake.sops, "triage_signups", lambda *args: calls.append(args) or triage(*args))
    query = intake.signup_stream(spark, f"{folder}/log", folder, f"{folder}/out", f"{folder}/checkpoint")
    query.awaitTermination()
    assert len(query.recentProgress) == 2
    assert len(calls) == 1
    outcomes = spark.read.parquet(f"{folder}/out/outcomes").groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in outcomes} == {"accepted": 5, "pending": 5, "challenge_failed": 5}
    assert spark.read.parquet(f"{folder}/out/subscriber_outbox").count() == 10
