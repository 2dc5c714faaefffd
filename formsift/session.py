"""Spark session helpers and durable output locations.

Every job writes its tables under a shared folder. By default that is a
subfolder of the cluster's ``spark.checkpoint.dir`` (which must be a shared
file system on a cluster), so written tables survive executor loss and cut
lineage for later stages.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs rely on.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # The JSON request bodies may repeat a key; the last one wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Case mapping through the JVM (full Unicode rules, final sigma included)
    # instead of ICU tables, whose one-time start-up costs half a minute.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Parquet timestamps without a zone are read as TIMESTAMP_NTZ.
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app: str = "formsift") -> SparkSession:
    """A session for local runs and tests; clusters bring their own."""
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in JOB_CONF.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return configure(spark)


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by the session's checkpoint setting."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise ValueError("set spark.checkpoint.dir to a shared folder, or pass an output folder")
    return root


def output_dir(spark: SparkSession, job: str, out: str | None = None) -> str:
    """Folder for one run of a job: ``out`` when given, else a fresh folder
    under the checkpoint root (never reused, so reruns never collide)."""
    if out:
        return out.rstrip("/")
    return f"{checkpoint_root(spark).rstrip('/')}/formsift/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back, which cuts
    the lineage: later stages recompute nothing if an executor is lost."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or no rows if nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
