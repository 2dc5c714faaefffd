"""From raw documents to packed training sequences.

Rejects poor documents, drops repeated lines and near-duplicate documents, mixes
the sources to their target weights and packs what is left. Each stage is written
as Parquet in the session's shared folder and read again by the next, so a lost
executor costs no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formsift.llm.lines import drop_repeated_lines
from formsift.llm.mixing import mix_documents
from formsift.llm.packing import pack_documents
from formsift.llm.quality import keep_good_documents
from formsift.llm.simhash import drop_near_duplicates
from formsift.llm.tokens import rank_file
from formsift.session import output_dir, write_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return drop_near_duplicates(docs, shingle=4, budget=4)


def source_mixing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return pack_documents(docs, rank_file())


STAGES = [("quality rules", quality_rules), ("line dedup", line_dedup), ("near-duplicates", near_dedup),
          ("source mixing", source_mixing), ("packing", packing)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    work = output_dir(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, tables), f"{work}/stage-{i}")
    return docs
