"""Least squares with two sets of effects, for rows that each belong to one unit of either set."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Largest change that further steps may still make to an effect, relative to the largest effect.
TOLERANCE = 1e-11


def two_way_effects(rows: DataFrame, many: str, few: str, value: str, penalty: float) -> DataFrame:
    """The effect of every ``many``: columns ``many``, ``entries`` (its rows) and ``effect``.

    Each row's value is explained as an effect of its ``many`` plus one of its ``few``; squared errors plus
    ``penalty`` times all squared effects are least. Both columns must be filled. ``few`` is the smaller set: its
    effects are a vector of 8 bytes each that every step sends to the tasks, as the weights of a linear model
    are. The effects of ``many`` stay in Spark: given those of ``few`` each follows from its own rows, which
    leaves one equation per ``few``, solved by conjugate gradients with one pass over the counts per step.
    """
    cells = rows.groupBy(many, few).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
    units = rows.groupBy(few).agg(F.count(F.lit(1)).alias("rows"), F.sum(value).alias("sum")).checkpoint()
    # Numbers 0, 1, 2 ... for the smaller set, in order of its own values.
    units = units.withColumn("number", F.row_number().over(Window.orderBy(few)) - 1).checkpoint()
    packed = (cells.join(units.select(few, "number"), few).groupBy(many)
              .agg(F.sum("n").alias("entries"), F.sum("total").alias("total"),
                   F.sort_array(F.collect_list(F.struct("number", "n"))).alias("cells"))
              .select(many, "entries", "total", F.col("cells.number").alias("numbers"), F.col("cells.n").alias("counts")).checkpoint())
    listed = units.orderBy("number").select("rows", "sum").toPandas()
    size, weight = len(listed), listed["rows"].to_numpy(np.float64) + penalty

    def passed_on(vector: np.ndarray, totals: bool) -> np.ndarray:
        """What reaches each ``few`` from the rows of every ``many`` it meets, weighted by how often they meet."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros(size)
            for batch in batches:
                unit, number, count = _cells(batch)
                entries = batch.column("entries").to_numpy().astype(np.float64)
                own = batch.column("total").to_numpy() if totals else np.bincount(unit, count * vector[number], minlength=len(entries))
                out += np.bincount(number, count * (own / (entries + penalty))[unit], minlength=size)
            met = np.flatnonzero(out)
            yield pa.RecordBatch.from_arrays([pa.array(met, pa.int64()), pa.array(out[met])], ["number", "part"])

        found = packed.drop(many).mapInArrow(run, "number long, part double").groupBy("number").agg(F.sum("part").alias("part")).toPandas()
        full = np.zeros(size)
        full[found["number"].to_numpy()] = found["part"].to_numpy()
        return full

    effects = np.zeros(size)
    rest = listed["sum"].to_numpy(np.float64) - passed_on(effects, totals=True) if size else effects
    step = rest / weight
    power = rest @ step
    while np.abs(rest / weight).max(initial=0) > TOLERANCE * np.abs(effects).max(initial=0):
        turned = weight * step - passed_on(step, totals=False)
        far = power / (step @ turned)
        effects, rest = effects + far * step, rest - far * turned
        before, power = power, rest @ (rest / weight)
        step = rest / weight + power / before * step

    def explained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, number, count = _cells(batch)
            other = np.bincount(unit, count * effects[number], minlength=batch.num_rows)
            effect = (batch.column("total").to_numpy() - other) / (batch.column("entries").to_numpy() + penalty)
            yield pa.RecordBatch.from_arrays([batch.column(many), batch.column("entries"), pa.array(effect)], [many, "entries", "effect"])

    return packed.mapInArrow(explained, f"{many} {packed.schema[many].dataType.simpleString()}, entries long, effect double")


def _cells(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every pair of units that meet: the row of the one, the number of the other, and how often."""
    numbers, counts = batch.column("numbers"), batch.column("counts")
    unit = np.repeat(np.arange(batch.num_rows), numbers.value_lengths().to_numpy())
    return unit, numbers.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.float64)
