"""Subscriber roster jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.operators import roster as ops
from formsift.plans.signup import SIGNUP_INTAKE_SQL, triaged_signups
from formsift.session import checkpoint_root
from formsift.sources import read


def roster(spark: SparkSession, tables: str) -> DataFrame:
    """Roster with ``activated_at``, from ready signups and confirmation clicks."""
    ready = triaged_signups(spark, tables).filter(F.col("reason") == "ready")
    return ops.subscriber_roster(ready, read(spark, tables, "confirmations"))


def subscriber_roster(spark: SparkSession, tables: str) -> DataFrame:
    return roster(spark, tables).select(*ops.ROSTER_COLUMNS)


def roster_growth_daily(spark: SparkSession, tables: str) -> DataFrame:
    # The roster feeds three aggregations; checkpoint it so it is built once.
    checkpoint_root(spark)
    return ops.roster_growth_daily(roster(spark, tables).checkpoint(eager=True))


def confirmation_latency(spark: SparkSession, tables: str) -> DataFrame:
    checkpoint_root(spark)
    return ops.confirmation_latency(roster(spark, tables).checkpoint(eager=True))


# Reference SQL (DuckDB, tables as views) for the roster and its reports,
# built on the signup job's reference SQL (forwarded signups are the ready ones).
_READY = ("SELECT request_id, received_at, email FROM ({intake}) s "
          "WHERE reason IN ('pending', 'accepted', 'suppressed', 'collision', 'provider_error')")
_ROSTER = """
WITH ready AS ({ready}),
firsts AS (
  SELECT email, arg_min(request_id, (received_at, request_id)) AS first_request_id,
         min(received_at) AS first_seen, count(*) - 1 AS repeats
  FROM ready GROUP BY email),
clicks AS (
  SELECT lower(regexp_replace(email, '^[<W>]+|[<W>]+$', '', 'g')) AS email, confirmed_at FROM confirmations),
act AS (
  SELECT f.email, min(c.confirmed_at) AS activated_at
  FROM firsts f JOIN clicks c ON c.email = f.email AND c.confirmed_at >= f.first_seen GROUP BY f.email)
SELECT f.*, act.activated_at,
       CASE WHEN act.activated_at IS NULL THEN 'unactivated' ELSE 'active' END AS state
FROM firsts f LEFT JOIN act USING (email)
"""
_W = r"\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"
ROSTER_BASE_SQL = _ROSTER.format(ready=_READY.format(intake=SIGNUP_INTAKE_SQL)).replace("<W>", _W)

SUBSCRIBER_ROSTER_SQL = ("SELECT email, first_request_id, first_seen, repeats, state FROM ("
                         + ROSTER_BASE_SQL + ") r")

ROSTER_GROWTH_DAILY_SQL = """
WITH r AS (""" + ROSTER_BASE_SQL + """),
span AS (SELECT min(CAST(first_seen AS DATE)) AS lo,
                greatest(max(CAST(first_seen AS DATE)), max(CAST(activated_at AS DATE))) AS hi FROM r),
days AS (SELECT CAST(d AS DATE) AS day FROM span, generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)),
n AS (SELECT CAST(first_seen AS DATE) AS day, count(*) AS c FROM r GROUP BY 1),
a AS (SELECT CAST(activated_at AS DATE) AS day, count(*) AS c FROM r WHERE activated_at IS NOT NULL GROUP BY 1),
d AS (SELECT days.day, coalesce(n.c, 0) AS new_addresses, coalesce(a.c, 0) AS activations
      FROM days LEFT JOIN n USING (day) LEFT JOIN a USING (day))
SELECT day, new_addresses, activations,
       sum(new_addresses) OVER (ORDER BY day) AS total, sum(activations) OVER (ORDER BY day) AS active
FROM d
"""

CONFIRMATION_LATENCY_SQL = """
WITH r AS (""" + ROSTER_BASE_SQL + """),
l AS (SELECT CAST(date_trunc('week', first_seen) AS DATE) AS week,
             CASE WHEN activated_at IS NOT NULL THEN (epoch_us(activated_at) - epoch_us(first_seen)) / 1e6 END AS lat
      FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY lat) AS rk,
             count(lat) OVER (PARTITION BY week) AS n FROM l)
SELECT week, count(*) AS signed_up, count(lat) AS confirmed,
       max(lat) FILTER (WHERE rk = greatest(1, ceil(0.5 * n - 1e-9)) AND lat IS NOT NULL) AS p50_seconds,
       max(lat) FILTER (WHERE rk = greatest(1, ceil(0.9 * n - 1e-9)) AND lat IS NOT NULL) AS p90_seconds,
       max(lat) AS max_seconds
FROM k GROUP BY week
"""
