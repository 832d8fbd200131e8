"""Packs documents of different lengths into sequences of one size, by minimum bin slack.

How a sequence is filled depends only on the lengths at hand. So the plan is made on the histogram
of lengths, which has at most as many rows as a sequence has tokens, and one planned filling is
used as often as the counts allow. Documents then take their places by their rank among those of
the same length. No list of documents leaves the cluster, and any number of them can share a length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm import pieces
from paddock.llm.texts import small_batches
from paddock.session import shared_root

VOCABULARY = "word_bpe_49k.json"
CAPACITY = 2048
#: Id written after each document.
SEPARATOR = 0
#: Rows of one length that are ranked in one task.
ROWS_PER_RANKING = 50_000


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Each document's ids and a separator, in pieces of at most ``capacity`` ids.

    Gives ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length``, ``ids_crc32`` (of the
    ids as little-endian unsigned 32-bit integers) and, if asked for, ``ids``. Only documents longer than
    ``capacity`` are cut. A null or empty text is the separator alone; repeated rows are all kept.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pieces.word_level(vocabulary)
        for batch in small_batches(batches):
            rows: list[tuple] = []
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for row, ids in enumerate(encoder.encode(texts)):
                ids = np.append(ids, SEPARATOR).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start : start + capacity]
                    rows.append((row, piece, start, len(own), zlib.crc32(own.tobytes()), own.astype(np.int32) if with_ids else None))
            row, *columns, ids = zip(*rows, strict=True) if rows else ((),) * 6
            arrays = [batch.column("doc_id").take(pa.array(row, pa.int64())),
                      *(pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                arrays, names = [*arrays, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The largest length at hand, with those others that leave the least room: how many of each length.

    Bit s of an integer says whether some of the lengths looked at so far add up to s.
    """
    largest = max(counts)
    room, sums, steps = capacity - largest, 1, []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == largest), room // length)
        take = 1
        while left > 0 and not sums >> room & 1:
            take = min(take, left)
            steps.append((length, take, sums))
            sums |= sums << length * take
            left, take = left - take, take * 2
    total = (sums & (1 << room + 1) - 1).bit_length() - 1
    chosen = {largest: 1}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, as rows (length, rank, rows, sequence, per_sequence, offset).

    The ``rows`` pieces from rank ``rank`` on fill sequences from number ``sequence`` on, ``per_sequence``
    in each, from ``offset`` on. Each filling uses up a length or leaves fewer than it takes, so the
    number of rows depends on ``capacity`` and not on the number of pieces.
    """
    counts = {length: n for length, n in counts.items() if n}
    used, rows, sequence = dict.fromkeys(counts, 0), [], 0
    while counts:
        chosen = fullest(counts, capacity)
        times = min(counts[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            rows.append((length, used[length], n * times, sequence, n, offset))
            used[length] += n * times
            offset += n * length
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return rows


def place(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``.

    Pieces fill each sequence without gaps from offset 0. Equal rows each get a place; an empty table
    stays empty.
    """
    shared_root(cut.sparkSession)
    cut = cut.checkpoint()  # encoded once, read for the histogram and for the places
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    share = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(1 + sum(counts.values()) // ROWS_PER_RANKING)).alias("share")
    shares = cut.groupBy("length", share).count()
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "share").orderBy("doc_id", "piece", *[c for c in ("start", "ids_crc32") if c in cut.columns])
    ranked = cut.select("*", share).withColumn("rank", F.row_number().over(order) - 1).join(shares, ["length", "share"])
    ranked = ranked.select(*cut.columns, (F.col("rank") + F.col("before")).alias("rank"))

    columns = cut.columns
    rows = np.array(sorted(plan(counts, capacity)), np.int64).reshape(-1, 6)
    first = {int(length): i for i, length in reversed(list(enumerate(rows[:, 0])))}
    last = {int(length): i + 1 for i, length in enumerate(rows[:, 0])}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = np.zeros(len(length), np.int64)
            for value in np.unique(length):
                own = length == value
                a, b = first[int(value)], last[int(value)]
                row[own] = a + np.searchsorted(rows[a:b, 1], rank[own], "right") - 1
            _, start, _, sequence, each, offset = rows[row].T
            nth = rank - start
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence + nth // each), pa.array(offset + nth % each * length)],
                                             [*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema) + ", sequence_id long, offset long"
    return ranked.mapInArrow(run, schema)


def sequences(placed: DataFrame) -> DataFrame:
    """The packed training sequences: ``sequence_id`` and its ``ids``, from placed pieces that carry ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's pieces with their places in as few sequences as minimum bin slack finds."""
    return place(cut_pieces(docs, vocabulary, capacity), capacity)


def packed_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``pack_documents`` for all documents under the lower-case word vocabulary."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), pieces.read_vocabulary(VOCABULARY))
