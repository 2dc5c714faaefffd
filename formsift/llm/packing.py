"""Pack tokenised documents into sequences of a fixed length.

Only documents longer than a sequence are cut. Each task packs its own pieces:
every piece, longest first, goes where it leaves the least room, and a local
search then works on the sequences that aren't full. Any two of them exchange one
piece for one, two for one, or move one or two, whenever that raises the sum of
squared fills, which drains the emptier of the two until it is gone. The emptiest are
pooled over the tasks and packed once more. Where a search leaves a sequence's
worth of room or more, its pieces don't suit each other, as when documents come
sorted by length; then all that is underfull goes to the pool.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.llm.tokens import rank_file, tokenizer
from formsift.session import output_dir

SEQUENCE = 1024
WINDOW = 16384  # pieces packed together; their ids take at most 64 MB
OPEN = 64  # underfull sequences that a well-filled window hands on

Bin = list[int]


def best_fit(lengths: list[int], size: int) -> list[Bin]:
    """Pieces (by position), longest first, each into the fullest bin that has
    room."""
    bins: list[Bin] = []
    room: list[list[int]] = [[] for _ in range(size + 1)]
    some = 0  # bit r is set if a bin has room r
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        n = lengths[i]
        fits = some >> n
        if fits:
            r = n + (fits & -fits).bit_length() - 1
            b = room[r].pop()
            if not room[r]:
                some &= ~(1 << r)
        else:
            r, b = size, len(bins)
            bins.append([])
        bins[b].append(i)
        room[r - n].append(b)
        some |= 1 << (r - n)
    return bins


class _Offers:
    """What the underfull bins could give away, by total length: one piece, or two.

    The emptiest bin with an offer of some length comes first. Offers of a bin that
    has changed since are skipped when they come up.
    """

    def __init__(self, size: int):
        self.by_length: dict[int, list[tuple[int, int, int, Bin]]] = {}
        self.some = 0  # bit n is set if there may be an offer of length n
        self.size = size
        self.version: dict[int, int] = {}

    def replace(self, b: int, items: Bin, fill: int, lengths: list[int]) -> None:
        """Make the offers of bin ``b`` those of its present pieces; none once it is full."""
        self.version[b] = version = self.version.get(b, 0) + 1
        if fill == self.size:
            return
        one = {lengths[i]: [i] for i in items}
        two = {lengths[i] + lengths[j]: [i, j] for i, j in combinations(_few_of_each(items, lengths), 2)}
        for n, given in [*one.items(), *two.items()]:
            heappush(self.by_length.setdefault(n, []), (fill, b, version, given))
            self.some |= 1 << n

    def longest(self, least: int, most: int, asking: int, below: int, pieces: int) -> tuple[int, int, Bin] | None:
        """The longest offer from ``least`` to ``most`` of at most so many pieces, from
        another bin whose fill is below the offer's length plus ``below``."""
        fits = self.some & ((1 << (most + 1)) - 1)
        while (n := fits.bit_length() - 1) >= least:
            fits ^= 1 << n
            offers = self.by_length[n]
            while offers and self.version[offers[0][1]] != offers[0][2]:
                heappop(offers)
            if not offers:
                self.some &= ~(1 << n)
            for fill, b, version, given in offers[:3]:  # the emptiest may be the one that asks
                if self.version[b] == version and b != asking and len(given) <= pieces and fill < below + n:
                    return n, b, given
        return None


def _few_of_each(items: Bin, lengths: list[int]) -> Bin:
    """Two pieces of each length at most: more make no other sums of two."""
    seen: Counter[int] = Counter()
    return [i for i in items if (seen.update([lengths[i]]) or seen[lengths[i]]) <= 2]


def local_search(bins: list[Bin], lengths: list[int], size: int) -> list[Bin]:
    """Exchange pieces between underfull bins until bins are empty.

    A bin takes one piece or two from an emptier one and gives one back or none, so
    that it gets as full as it can. Each exchange raises the sum of squared fills.
    Stops when the room left everywhere is less than a bin, as no bin can go then,
    or when there is no such exchange.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    short = [b for b in range(len(bins)) if fill[b] < size]
    room = sum(size - fill[b] for b in short)
    if room < size:
        return bins
    offers = _Offers(size)
    for b in short:
        offers.replace(b, bins[b], fill[b], lengths)
    changed = True
    while changed and room >= size:
        changed = False
        for high in sorted((b for b in short if 0 < fill[b] < size), key=lambda b: (-fill[b], b)):
            while 0 < fill[high] < size and room >= size:
                best: tuple[int, int, Bin, Bin] | None = None
                for n, back in {0: [], **{lengths[i]: [i] for i in bins[high]}}.items():
                    least = n + (best[0] if best else 0) + 1
                    found = offers.longest(least, n + size - fill[high], high, fill[high] - n, 2 if back else 1)
                    if found:
                        best = found[0] - n, found[1], found[2], back
                if best is None:
                    break
                gain, low, given, back = best
                bins[high] = [i for i in bins[high] if i not in back] + given
                bins[low] = [i for i in bins[low] if i not in given] + back
                for b, change in ((high, gain), (low, -gain)):
                    fill[b] += change
                    offers.replace(b, bins[b], fill[b], lengths)
                room -= 0 if bins[low] else size
                changed = True
    return [b for b in bins if b]


def pack(lengths: list[int], size: int = SEQUENCE) -> list[Bin]:
    """Pieces of at most ``size`` in as few bins as the search finds."""
    return local_search(best_fit(lengths, size), lengths, size)


def _placed(bins: list[Bin], lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each piece."""
    at, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for b, items in enumerate(bins):
        used = 0
        for i in items:
            at[i], offset[i] = b, used
            used += lengths[i]
    return at, offset


def pack_documents(docs: DataFrame, ranks: bytes, size: int = SEQUENCE) -> DataFrame:
    """Pieces of all documents with their place in the sequences.

    Returns doc_id, piece (from 0), start (ids of the document before it),
    length, ids (little-endian unsigned 32-bit), sequence_id and offset. A
    document is its ids and a closing 2; a null text has only that. Of a long
    document's pieces the first may be shorter, the rest fill a sequence each.
    Repeated rows are packed each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    work = output_dir(spark, "packing")
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = spark.sparkContext.broadcast(ranks)
    layout = pa.schema([("doc_id", pa.null()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_())])
    columns = f"doc_id {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(shared.value)
        first = TaskContext.get().partitionId() << 36
        waiting: list[tuple] = []  # doc_id, piece, start, length, ids

        def emit(rows: list[tuple], at: np.ndarray, offset: np.ndarray, is_open: np.ndarray) -> pa.RecordBatch:
            data = [list(c) for c in zip(*rows)]
            return pa.RecordBatch.from_arrays(
                [pa.array(data[0], doc_type), *(pa.array(c, layout.field(k + 1).type) for k, c in enumerate(data[1:])),
                 pa.array(at), pa.array(offset), pa.array(is_open)], names=layout.names)

        def packed() -> pa.RecordBatch:
            nonlocal first
            lengths = [r[3] for r in waiting]
            bins = pack(lengths, size)
            at, offset = _placed(bins, lengths)
            fill = np.bincount(at, weights=lengths).astype(np.int64)
            short = np.argsort(fill, kind="stable")
            if size * len(bins) - sum(lengths) < size:
                short = short[:OPEN]
            is_open = np.isin(at, short[fill[short] < size])
            out = emit(waiting, first + at, offset, is_open)
            first += len(bins)
            waiting.clear()
            return out

        doc_type = pa.null()
        for batch in batches:
            doc_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "")
                ids.append(2)
                data, cut = ids.tobytes(), len(ids) % size or size
                edges = [0, *range(cut, len(ids) + 1, size)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    waiting.append((doc_id, piece, a, b - a, data[4 * a:4 * b]))
                    if len(waiting) == WINDOW:
                        yield packed()
        if waiting:
            yield packed()

    (docs.select("doc_id", "text").mapInArrow(run, f"{columns}, open boolean")
     .write.option("compression", "zstd").parquet(f"{work}/pieces"))
    pieces = spark.read.parquet(f"{work}/pieces")
    rest = pieces.filter("open")
    groups = max(1, -(-rest.count() // WINDOW))

    def pool(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "ids"], kind="stable").reset_index(drop=True)
        lengths = rows["length"].tolist()
        at, offset = _placed(pack(lengths, size), lengths)
        return rows.assign(sequence_id=-1 - ((int(key[0]) << 36) + at), offset=offset)

    # A pooled sequence keeps its pieces together: groups are drawn by sequence.
    pooled = (rest.drop("open").withColumn("pool", F.pmod(F.xxhash64("sequence_id"), F.lit(groups)))
              .groupBy("pool").applyInPandas(lambda k, r: pool(k, r.drop(columns="pool")), columns))
    return pieces.filter("not open").drop("open").unionByName(pooled)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens."""
    packed = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), rank_file())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
