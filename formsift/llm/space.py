"""Disk space between the steps of a long job."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from formsift.session import output_dir


@contextmanager
def step_tables(spark: SparkSession) -> Iterator[str]:
    """A new shared folder for tables that only the steps inside need.

    It is deleted with them at the end, so what the steps return must be written
    elsewhere before.
    """
    folder = output_dir(spark, "steps")
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are written.

    It does so once the driver has collected the plans that made them, which a
    driver with much memory may otherwise put off until the job is over.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
