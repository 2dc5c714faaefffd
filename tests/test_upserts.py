"""Merged tables: batches merged twice, in part, and against one pass."""

import datetime as dt
import os

import pytest

from formsift.operators import merges, objects
from formsift.plans import download
from formsift.sources.upserts import current_rows, merge_batches

VERSIONS = "key string, version_id string, written_at timestamp_ntz, size bigint, content_type string, etag string, content binary"
T0 = dt.datetime(2025, 1, 1)


def version(key, number, hour):
    return (key, f"v{number}", T0 + dt.timedelta(hours=hour), number, None, "e", str(number).encode())


def contents(df):
    return sorted((r["key"], r["version_id"], r["versions"], bytes(r["content"])) for r in df.collect())


def test_objects_merge_into_an_existing_table(spark, tmp_path):
    first = [version("submissions/2025-01-01-a/x", 1, 1), version("submissions/2025-01-02-a/x", 2, 5), version("private/x", 3, 1)]
    second = [version("submissions/2025-01-02-a/x", 4, 3), version("private/x", 5, 2), version("submissions/2025-01-03-a/x", 6, 9)]
    for folder, rows in (("a", first), ("b", second)):
        spark.createDataFrame(rows, VERSIONS).write.parquet(f"{tmp_path}/{folder}/object_versions.parquet")
    out = f"{tmp_path}/out"
    for folder in ("a", "b", "a", "b"):
        got = download.latest_objects(spark, f"{tmp_path}/{folder}", out, batch=folder)
    assert contents(got) == contents(objects.latest_objects(spark.createDataFrame(first + second, VERSIONS)))
    versions = os.listdir(f"{out}/current_objects/rows")
    assert len(versions) == 2   # batches merged again write nothing
    parts = [{p for p in os.listdir(f"{out}/current_objects/rows/{v}") if p.startswith("part=")} for v in versions]
    assert min(len(p) for p in parts) == 3 and "part=2025-01-01" not in min(parts, key=lambda p: "part=2025-01-01" in p)


def roster_batch(spark, signups, clicks):
    return merges.roster_changes(spark.createDataFrame(signups, "request_id bigint, received_at timestamp_ntz, email string"),
                                 spark.createDataFrame(clicks, "email string, confirmed_at timestamp_ntz"))


def merge_roster(spark, table, batch, *rows, merge=merges.merge_roster):
    return merge_batches(spark, table, [(batch, roster_batch(spark, *rows))], merges.roster_part(), merges.ROSTER_STATE, merge)


def test_roster_batches_count_once(spark, tmp_path):
    """A late signup moves the first request back, which makes an earlier click count."""
    at, table = [T0 + dt.timedelta(hours=h) for h in range(10)], f"{tmp_path}/roster"
    monday = ([(5, at[5], "a@x.example"), (6, at[6], "a@x.example"), (7, at[7], "b@x.example")],
              [("A@x.example ", at[4]), ("nobody@x.example", at[4])])
    tuesday = ([(9, at[3], "a@x.example")], [("b@x.example", at[7])])
    assert merge_roster(spark, table, "mon", *monday) and merge_roster(spark, table, "tue", *tuesday)
    assert not merge_roster(spark, table, "mon", *monday) and not merge_roster(spark, table, "tue", *tuesday)
    got = merges.roster_of(current_rows(spark, table, merges.ROSTER_STATE)).collect()
    assert sorted(tuple(r) for r in got) == [("a@x.example", 9, at[3], 2, "active"), ("b@x.example", 7, at[7], 0, "active")]


def test_a_failed_batch_changes_nothing(spark, tmp_path):
    table, rows = f"{tmp_path}/roster", ([(1, T0, "a@x.example")], [])
    merge_roster(spark, table, "1", *rows)

    def broken(state, changes):
        return merges.merge_roster(state, changes).selectExpr(
            "email", "first_request_id", "first_seen", "cast(raise_error('lost') as bigint) as requests", "last_click")

    with pytest.raises(Exception, match="lost"):
        merge_roster(spark, table, "2", *rows, merge=broken)
    assert current_rows(spark, table, merges.ROSTER_STATE).collect()[0]["requests"] == 1
    assert merge_roster(spark, table, "2", *rows)
    assert current_rows(spark, table, merges.ROSTER_STATE).collect()[0]["requests"] == 2


def test_no_rows_and_no_table(spark, tmp_path):
    assert merge_roster(spark, f"{tmp_path}/roster", "empty", [], [])
    assert current_rows(spark, f"{tmp_path}/roster", merges.ROSTER_STATE).count() == 0
    assert current_rows(spark, f"{tmp_path}/none", merges.ROSTER_STATE).count() == 0
