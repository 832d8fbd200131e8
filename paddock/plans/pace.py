"""Where the pace of a car changed during a race."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.laps import CAR, laps_by_car
from paddock.operators.segments import cheapest_cuts
from paddock.sources.readers import RawTables

#: Cars handled together in a task; their laps are laid side by side.
CARS_AT_ONCE = 256


def pace_changes(lap_times: DataFrame, penalty: float = 3_000_000) -> DataFrame:
    """Each car's race as segments of steady pace, with their laps and mean lap time.

    Of all ways to cut a car's laps the cheapest counts: squared distance of each lap from its segment's mean,
    plus ``penalty`` per segment. A car's laps travel as one row of arrays, as a race bounds their number.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, CARS_AT_ONCE):
                part = batch.slice(first, CARS_AT_ONCE)
                lengths = part.column("laps").value_lengths().to_numpy().astype(np.int64)
                lap, ms = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("laps", "times"))
                starts = np.cumsum(lengths) - lengths
                values = np.zeros((len(lengths), lengths.max()), np.int64)
                car = np.repeat(np.arange(len(lengths)), lengths)
                values[car, np.arange(len(ms)) - starts[car]] = ms
                end, at, made = cheapest_cuts(values, lengths, penalty), np.zeros(len(lengths), np.int64), []
                sums = np.concatenate([[0], np.cumsum(ms)])
                segment = 0
                while len(left := np.flatnonzero(at < lengths)):
                    segment += 1
                    a, b = starts[left] + at[left], starts[left] + end[left, at[left]]
                    made.append((left, np.full(len(left), segment), lap[a], lap[b - 1], b - a, (sums[b] - sums[a]) / (b - a)))
                    at[left] = end[left, at[left]]
                who, *columns = (np.concatenate(x) for x in zip(*made, strict=True))
                kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(who)), part.column(1).take(pa.array(who)), *(pa.array(x).cast(k) for x, k in zip(columns, kinds, strict=True))],
                    ["race_id", "driver_id", "segment", "first_lap", "last_lap", "laps", "mean_ms"])

    cars = (laps_by_car(lap_times).groupBy(*CAR).agg(F.sort_array(F.collect_list(F.struct("lap", "milliseconds"))).alias("run"))
            .select(*CAR, F.col("run.lap").alias("laps"), F.col("run.milliseconds").alias("times")))
    return cars.mapInArrow(run, "race_id long, driver_id long, segment int, first_lap int, last_lap int, laps long, mean_ms double")


def pace_segments(spark: SparkSession, root: str) -> DataFrame:
    return pace_changes(RawTables(spark, root).lap_times)
