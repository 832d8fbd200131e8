"""Helpers to run a function over every batch of a table's rows inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Fewest and most bits of the table that says which ids may be in a list: 1 to 32 megabytes.
HINT_BITS = 1 << 23, 1 << 28


def unused_name(table: DataFrame, name: str) -> str:
    """The name, with underscores before it until no column of the table is called so in any case of letters."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def split_by_id(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents that may be listed in ``ids`` (one column, ``doc_id``), and those that surely are not.

    Each id sets a bit of a table, which is sent to the documents, so that their texts need not be shuffled
    to find the few that matter. It has 16 bits an id up to its largest size; longer lists only leave more
    documents in doubt.
    """
    size = min(HINT_BITS[1], max(HINT_BITS[0], 1 << (16 * ids.count()).bit_length()))
    slot, bit = (f"pmod(xxhash64(doc_id), {size}L) {x}" for x in ("div 64", "% 64"))
    name, bits = unused_name(docs, "slot"), unused_name(docs, "bits")
    table = ids.groupBy(F.expr(slot).alias(name)).agg(F.expr(f"bit_or(shiftleft(1L, CAST({bit} AS INT)))").alias(bits))
    marked = docs.withColumn(name, F.expr(slot)).join(F.broadcast(table), name, "left")
    listed = F.expr(f"coalesce(shiftright({bits}, CAST({bit} AS INT)) & 1L, 0L) = 1L")
    return marked.where(listed).drop(name, bits), marked.where(~listed).drop(name, bits)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that few texts are held as Python strings at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def map_texts(docs: DataFrame, make: Callable[[dict[str, list]], dict[str, object]], schema: str, *columns: str,
              text: str = "text") -> DataFrame:
    """Apply ``make`` to batches of ``columns`` and the text, a null text counting as empty.

    ``make`` gets a dict of lists and returns a dict of equally long arrays or lists named as in
    ``schema``. Only the named columns are read, so further columns of the table never clash.
    """

    kinds = {f.name: f.type for f in to_arrow_schema(StructType.fromDDL(schema))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = {c: batch.column(c).to_pylist() for c in columns} | {"text": [t or "" for t in batch.column(text).to_pylist()]}
            made = make(rows)
            yield pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array(v, kinds[k]) for k, v in made.items()], list(made))

    return docs.select(*columns, text).mapInArrow(run, schema)


def filter_texts(docs: DataFrame, keep: Callable[[list[str]], object], text: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text ``keep`` marks true; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(pa.array(keep([t or "" for t in batch.column(text).to_pylist()]), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
