"""Tables that are kept current by merging batches into them.

A table is cut into parts by a column expression over its key. Merging a batch
writes new versions of the parts that the batch touches, into a folder of their
own, and then one commit row that names the batch and these parts. Readers take
the last committed version of each part.

So a batch rewrites only what it changes, one that is merged again changes
nothing, and one that failed half-way leaves the table as it was. Replaced
versions stay on disk until their folders are removed. One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formsift.session import read_or_empty

COMMITS = "number bigint, batch string, version string, parts array<string>"


def _latest(commits: list) -> dict[str, str]:
    """The version of each part, from all commits."""
    return {part: c["version"] for c in sorted(commits, key=lambda c: c["number"]) for part in c["parts"] if part}


def _read(spark: SparkSession, table: str, schema: str, versions: dict[str, str]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], schema)
    folders = [f"{table}/rows/version={v}/part={part}" for part, v in sorted(versions.items())]
    return spark.read.schema(schema).parquet(*folders).select(*StructType.fromDDL(schema).names)


def current_rows(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The table's rows after all merged batches; none if there was no batch."""
    return _read(spark, table, schema, _latest(read_or_empty(spark, f"{table}/commits", COMMITS).collect()))


def merge_batches(spark: SparkSession, table: str, batches: Iterable[tuple[str, DataFrame]], part: Column, schema: str,
                  merge: Callable[[DataFrame, DataFrame], DataFrame]) -> list[str]:
    """Merge named batches of changes into the table folder, in turn. Returns the
    names of those merged; the others had been merged before and aren't read.

    ``part`` gives the part of a row, for the changes and for the table's rows alike:
    letters, digits and hyphens, of a number of values that fits the driver. ``merge``
    maps the current rows of the touched parts and the changes to these parts' new
    rows, with the columns of ``schema``.
    """
    commits = read_or_empty(spark, f"{table}/commits", COMMITS).collect()
    done, latest, merged = {c["batch"] for c in commits}, _latest(commits), []
    for batch, changes in batches:
        if batch in done:
            continue
        current = latest
        if latest:
            touched = {r["part"] for r in changes.select(part.alias("part")).distinct().collect()}
            current = {p: v for p, v in latest.items() if p in touched}
        version = uuid.uuid4().hex
        folder = f"{table}/rows/version={version}"
        rows = merge(_read(spark, table, schema, current), changes).withColumn("part", part)
        rows.hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        files = spark.read.schema(schema).parquet(folder).inputFiles()
        parts = sorted({f.split("/part=")[1].split("/")[0] for f in files if "/part=" in f})
        commit = spark.range(1, numPartitions=1).select(
            F.lit(len(done)).cast("bigint").alias("number"), F.lit(batch).alias("batch"), F.lit(version).alias("version"),
            F.split(F.lit(",".join(parts)), ",").alias("parts"))
        commit.write.mode("append").parquet(f"{table}/commits")
        latest = latest | dict.fromkeys(parts, version)
        done.add(batch)
        merged.append(batch)
    return merged
