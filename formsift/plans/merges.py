"""Incremental jobs: outcomes settled by late replies, and the roster built day by
day. Every day is a named batch, so a job that is run again on the same folder
merges only what is new."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.operators import merges as ops
from formsift.plans import signup, submission
from formsift.session import output_dir, write_table
from formsift.sources import read
from formsift.sources.upserts import current_rows, merge_batches


def _days(df: DataFrame, col: str) -> list[dt.date]:
    """Calendar days present in ``col``: one small row per day."""
    return [r[0] for r in df.select(F.to_date(col).alias("d")).distinct().orderBy("d").collect()]


def _on(df: DataFrame, col: str, day: dt.date) -> DataFrame:
    """Rows of one day, by a range that Parquet files can be skipped with."""
    start = dt.datetime.combine(day, dt.time())
    return df.filter((F.col(col) >= F.lit(start).cast("timestamp_ntz"))
                     & (F.col(col) < F.lit(start + dt.timedelta(days=1)).cast("timestamp_ntz")))


def outcome_merge(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Start from outcomes computed with no replies (forwarded rows pending),
    then merge each day's provider replies in order."""
    table = f"{output_dir(spark, 'outcome_merge', out)}/outcomes"
    replies = read(spark, tables, "provider_replies")
    none = replies.limit(0)
    s = signup.settled_signups(spark, tables, replies=none).withColumn("endpoint", F.lit("signup"))
    m = submission.settled(spark, tables, replies=none).withColumn("endpoint", F.lit("submit"))
    first = s.select(*ops.OUTCOME_COLUMNS).unionByName(m.select(*ops.OUTCOME_COLUMNS))
    merge_batches(spark, table, [("requests", first)], ops.outcome_part(), ops.OUTCOMES, lambda _, rows: rows)
    daily = ((f"replies-{day}", _on(replies, "replied_at", day)) for day in _days(replies, "replied_at"))
    merge_batches(spark, table, daily, ops.outcome_part(), ops.OUTCOMES, ops.merge_replies)
    return current_rows(spark, table, ops.OUTCOMES).select("request_id", "endpoint", "reason", "status")


def roster_merge(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Merge ready signups and confirmation clicks into the roster day by day."""
    path = output_dir(spark, "roster_merge", out)
    ready = signup.triaged_signups(spark, tables).filter(F.col("reason") == "ready") \
        .select("request_id", "received_at", "email")
    ready = write_table(ready, f"{path}/ready")
    clicks = read(spark, tables, "confirmations")
    days = sorted(set(_days(ready, "received_at")) | set(_days(clicks, "confirmed_at")))
    daily = ((str(day), ops.roster_changes(_on(ready, "received_at", day), _on(clicks, "confirmed_at", day))) for day in days)
    merge_batches(spark, f"{path}/roster", daily, ops.roster_part(), ops.ROSTER_STATE, ops.merge_roster)
    return ops.roster_of(current_rows(spark, f"{path}/roster", ops.ROSTER_STATE))


# Reference SQL (DuckDB, tables as views): the merged tables end equal to the
# one-pass outcomes and roster.
OUTCOME_MERGE_SQL = """
WITH s AS (SELECT request_id, 'signup' AS endpoint, reason, status FROM (""" + signup.SIGNUP_INTAKE_SQL + """) x),
t AS (SELECT * FROM (""" + submission.TRIAGE_SUBMISSIONS_SQL + """) y),
m AS (SELECT request_id, any_value(status) AS st FROM provider_replies WHERE provider = 'mail' GROUP BY request_id)
SELECT * FROM s
UNION ALL
SELECT t.request_id, 'submit',
       CASE WHEN t.reason <> 'ready' THEN t.reason WHEN m.st IS NULL THEN 'pending'
            WHEN m.st BETWEEN 200 AND 299 THEN 'accepted' ELSE 'notify_failed' END,
       CASE WHEN t.reason <> 'ready' THEN t.status WHEN m.st IS NULL THEN NULL
            WHEN m.st BETWEEN 200 AND 299 THEN 200 ELSE 502 END
FROM t LEFT JOIN m USING (request_id)
"""
