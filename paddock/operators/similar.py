"""Joins texts that few edits turn into each other, without comparing all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(text: Column, edits: int) -> Column:
    """The text and all that is left of it after taking out up to ``edits`` characters."""
    def without_one(t: Column) -> Column:
        places = F.when(F.char_length(t) > 0, F.sequence(F.lit(1), F.char_length(t))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(t))))

    found = F.array(text)
    for _ in range(edits):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, without_one))))
    return found


def similar_texts(left: DataFrame, right: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of ``left`` and ``right`` texts at most ``edits`` apart, with the fewest ``edits`` needed.

    Both tables have one column, ``text``; NULLs match nothing. An edit inserts, deletes or replaces one
    character (code point). Texts that close together share one of their shortened forms, as a replaced character is taken
    out on both sides; so only texts with a common form meet, and their distance is then measured.

    A text has over a hundred forms, which Spark's estimates leave out; the merge join keeps it from
    sending them all to every task.
    """
    def forms(texts: DataFrame, name: str) -> DataFrame:
        return texts.distinct().select(F.col("text").alias(name), F.explode(_shortened(F.col("text"), edits)).alias("form")).select(name, F.xxhash64("form").alias("form"))

    pairs = forms(left, "left").join(forms(right, "right").hint("merge"), "form").select("left", "right").distinct()
    return pairs.withColumn("edits", F.levenshtein("left", "right", edits)).where(F.col("edits") >= 0)
