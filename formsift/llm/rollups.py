"""Token totals of a corpus, kept current by signed changes.

Totals by source, language and tokenizer version only ever add up, so a batch of
changes needs no look at the corpus: an inserted document adds its count, a
deleted one takes it off, and a revised one does both. Each batch is summed to a
few rows, which are appended to the ledger together with its id.

A commit is one more row, appended last, that names the batch and the attempt
whose rows count. A batch that failed half-way has no such row and changes
nothing; one that is sent again, even at the same time, counts once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.llm.tokens import rank_file, tokenizer
from formsift.session import output_dir

GROUP = ["source", "lang", "tokenizer"]
DELTAS = "batch string, attempt string, source string, lang string, tokenizer string, n_docs long, n_tokens long"


def token_counts(docs: DataFrame, ranks: bytes, version: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer, n_tokens) of every document. A null text
    has no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(shared.value)
        for b in batches:
            n = pa.array([len(encode(t.as_py() or "")) for t in b.column(3)], pa.int64())
            yield pa.RecordBatch.from_arrays([*b.columns[:3], n], names=["doc_id", "source", "lang", "n_tokens"])

    return (docs.select("doc_id", "source", "lang", "text")
            .mapInArrow(run, f"doc_id {kind}, source string, lang string, n_tokens long")
            .select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "n_tokens"))


def signed_changes(old: DataFrame | None, new: DataFrame | None) -> DataFrame:
    """Changes between the counts that documents had and those they have now.

    Deleted documents are only in ``old``, inserted ones only in ``new``, revised
    ones in both, whatever changed: their count, source, language or tokenizer.
    """
    sides = [side.select(*GROUP, F.lit(sign).alias("sign"), (sign * F.col("n_tokens")).alias("n_tokens"))
             for side, sign in ((old, -1), (new, 1)) if side is not None]
    return sides[0] if len(sides) == 1 else sides[0].unionByName(sides[1])


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def commit_batch(ledger: str, batch: str, changes: DataFrame) -> bool:
    """Add a batch of signed changes to the ledger folder; False, without
    reading the changes, if it has been committed before."""
    spark = changes.sparkSession
    if not _read(spark, f"{ledger}/commits", "batch string, attempt string").filter(F.col("batch") == batch).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    (changes.groupBy(*GROUP).agg(F.sum("sign").cast("long").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
     .select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), *GROUP, "n_docs", "n_tokens")
     .write.mode("append").parquet(f"{ledger}/deltas"))
    (spark.createDataFrame([(batch, attempt)], "batch string, attempt string").coalesce(1)
     .write.mode("append").parquet(f"{ledger}/commits"))
    return True


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version. Groups
    without any document left are gone; an unused ledger has no rows."""
    counted = (_read(spark, f"{ledger}/commits", "batch string, attempt string")
               .groupBy("batch").agg(F.min("attempt").alias("attempt")))
    return (_read(spark, f"{ledger}/deltas", DELTAS).join(counted, ["batch", "attempt"])
            .groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
            .filter("n_docs != 0 or n_tokens != 0"))


def corpus_token_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Token totals after a first load of all documents into a new ledger."""
    ledger = output_dir(spark, "tokens")
    counts = token_counts(spark.read.parquet(f"{tables}/documents.parquet"), rank_file(), "byte_bpe_50k")
    commit_batch(ledger, "first-load", signed_changes(None, counts))
    return totals(spark, ledger)
