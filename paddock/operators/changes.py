"""What changed between two deliveries of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per key that differs: the key, ``change`` (added, removed or changed) and ``fields``.

    ``fields`` names the columns that differ, in alphabetical order; it is empty for added and removed
    rows. Two NULLs are equal. Repeated rows count once. Both tables have the same columns; each is
    shuffled once, by the key.
    """
    fields = sorted(c for c in new.columns if c != key)
    before, after = (df.dropDuplicates([key]).select(key, F.struct(*fields).alias(name)) for df, name in ((old, "_old"), (new, "_new")))
    both = before.join(after, key, "full")
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in fields]))
    return (both.where(~F.col("_old").eqNullSafe(F.col("_new")))
            .select(key, change.alias("change"), F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("fields")))
