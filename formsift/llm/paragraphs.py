"""Find passages that repeat across documents, by MinHash of their paragraphs.

A paragraph is a line of text. Its MinHash signature is cut into bands, and
paragraphs that agree on a whole band are compared by the exact Jaccard similarity
of their word shingles: each with one of its band, and where these differ, with those
that share its rarest shingles. The removals are clustered: of each connected group
of similar paragraphs the first occurrence may stay, and all others can go.

Passages inside longer lines or over several short ones are no paragraphs. They
are found word for word, wherever they start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.llm.candidates import similar_sets
from formsift.llm.passages import repeated_word_runs
from formsift.llm.text import words
from formsift.session import output_dir, write_table

HASHES = 100
BLOCK = 4096  # shingles hashed at once


def band_rows(similarity: float, recall: float, hashes: int = HASHES) -> int:
    """Rows a band: the most, so the fewest chance candidates, with which a pair
    at the limit still meets in some band with probability ``recall``."""
    good = [r for r in range(1, hashes + 1) if 1 - (1 - similarity ** r) ** (hashes // r) >= recall]
    return max(good, default=1)


def signature(found: list[bytes], shingle: int, mix: np.ndarray) -> np.ndarray:
    """MinHash values of a paragraph's word shingles."""
    n = max(1, len(found) - shingle + 1)
    low = np.full(len(mix), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, n, BLOCK):
        h = np.array([xxhash.xxh64_intdigest(b" ".join(found[i:i + shingle])) for i in range(at, min(n, at + BLOCK))], np.uint64)
        low = np.minimum(low, ((h[:, None] ^ (h[:, None] >> np.uint64(32))) * mix).min(axis=0))
    return low


def paragraph_bands(docs: DataFrame, min_words: int, shingle: int, rows: int, hashes: int = HASHES) -> DataFrame:
    """(doc_id, paragraph, n_words, same, bands) of every paragraph of at least
    ``min_words`` words; ``same`` is a hash of its words."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    mix = np.random.default_rng(1).integers(1, 2 ** 63, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    used = hashes // rows * rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out: list[list] = [[], [], [], [], []]
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                for number, line in enumerate((text.as_py() or "").split("\n")):
                    found = line.encode().split()
                    if len(found) < min_words:
                        continue
                    low = signature(found, shingle, mix)[:used].reshape(-1, rows)
                    bands = [xxhash.xxh64_intdigest(band.tobytes(), seed) for seed, band in enumerate(low)]
                    values = (doc_id, number, len(found), np.uint64(xxhash.xxh64_intdigest(b" ".join(found))).view(np.int64), np.array(bands, np.uint64).view(np.int64))
                    for column, value in zip(out, values):
                        column.append(value)
            types = [b.schema.field(0).type, pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)],
                                             names=["doc_id", "paragraph", "n_words", "same", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, paragraph int, n_words int, same long, bands array<long>")


def repeated_paragraphs(docs: DataFrame, min_words: int = 40, shingle: int = 5, similarity: float = 0.8,
                        recall: float = 0.999) -> DataFrame:
    """Every paragraph that repeats, equal or similar, anywhere in the corpus.

    Returns doc_id, paragraph (line number from 0), n_words, first_doc_id and
    first_paragraph, the first occurrence in its group, and removed, which is
    false for that one only. Paragraphs below ``min_words`` words are too short to
    be passages. Rows without a doc_id or text have none; rows with the same
    doc_id count as one document; an empty table gives no rows.
    """
    work = output_dir(docs.sparkSession, "paragraphs")
    docs = docs.filter("doc_id is not null").select("doc_id", "text")
    found = write_table(paragraph_bands(docs, min_words, shingle, band_rows(similarity, recall)), f"{work}/paragraphs")
    place = F.struct("doc_id", "paragraph")
    firsts = write_table(found.groupBy("same").agg(F.min(place).alias("place"), F.count_distinct(place).alias("n"),
                                                   F.first("bands").alias("bands")), f"{work}/distinct")

    def shingles(ids: DataFrame, folder: str) -> DataFrame:
        """Distinct shingle hashes of the paragraphs ``ids``."""
        at = write_table(firsts.join(ids, firsts["same"] == ids["id"]).select("id", "place.doc_id", "place.paragraph"), f"{folder}/at")
        lines = (docs.join(at.groupBy("doc_id").agg(F.collect_set(F.struct("paragraph", "id")).alias("at")), "doc_id")
                 .withColumn("lines", F.split("text", "\n")).select("lines", F.explode("at").alias("at"))
                 .select("at.id", words(F.get("lines", F.col("at.paragraph"))).alias("w")))
        window = F.transform(F.sequence(F.lit(1), F.greatest(F.size("w") - shingle + 1, F.lit(1))),
                             lambda i: F.xxhash64(F.slice("w", i, shingle)))
        return lines.groupBy("id").agg(F.min(F.array_distinct(window)).alias("content"))

    keyed = firsts.select(F.col("same").alias("id"), F.explode("bands").alias("key"))
    groups = similar_sets(keyed, shingles, similarity, work)
    joined = write_table(firsts.join(groups, firsts["same"] == groups["node"], "left").filter("n > 1 or component is not null")
                         .select("same", "place", F.coalesce("component", "same").alias("group")), f"{work}/joined")
    named = joined.join(joined.groupBy("group").agg(F.min("place").alias("first")), "group").select("same", "first")
    return (found.select("doc_id", "paragraph", "n_words", "same").distinct().join(write_table(named, f"{work}/named"), "same")
            .select("doc_id", "paragraph", "n_words", F.col("first.doc_id").alias("first_doc_id"),
                    F.col("first.paragraph").alias("first_paragraph"), (place != F.col("first")).alias("removed")))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated paragraphs of all documents, equal or similar, and every passage of
    50 words or more that repeats word for word. A copied line can be both."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    lines = repeated_paragraphs(docs).withColumns({"word": F.lit(0), "first_word": F.lit(0)})
    return lines.unionByName(repeated_word_runs(docs))
