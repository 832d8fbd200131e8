"""Rearranges texts for training on filling gaps: the middle goes to the end, behind what surrounds it.

One match of ``(unit)*`` over the whole text keeps the end of every repetition of the unit, so the
number of units and both cuts are read off the match.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from paddock.llm.texts import map_texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of a hundred texts, how many stay as they are; of a hundred others, how many put the suffix first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
#: Any one code point.
CHARACTER = "."


class Infill(NamedTuple):
    """A rearranged text, its form (plain, psm or spm), and how it was cut."""

    text: str
    form: str
    units: int
    prefix: int | None  # code points
    middle: int | None


def draws(seed: int, doc_id: object) -> list[int]:
    """Four numbers below 2**32 that depend on nothing but the seed and the id."""
    found = hashlib.sha256(f"{seed}:{'null' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(found[i : i + 4], "big") for i in range(0, 16, 4)]


def rearrange(text: str, numbers: list[int], pattern: regex.Pattern) -> Infill:
    """Cut a text at two unit ends chosen by the first two numbers; the others choose the form."""
    match = pattern.fullmatch(text)
    if match is None:
        raise ValueError("the unit must be able to cover any text")
    ends = match.ends(1)
    n = len(ends)
    if not text or PREFIX in text or SUFFIX in text or MIDDLE in text or numbers[2] % 100 >= 100 - PLAIN_PERCENT:
        return Infill(text, "plain", n, None, None)
    first, last = (ends[k - 1] if k else 0 for k in sorted(x % (n + 1) for x in numbers[:2]))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if numbers[3] % 100 < SUFFIX_FIRST_PERCENT:
        return Infill(f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", "spm", n, first, last - first)
    return Infill(f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", "psm", n, first, last - first)


def restore(text: str, form: str) -> str:
    """The text that was rearranged, from what came out and its form."""
    if form == "plain":
        return text
    head, middle = text.split(MIDDLE, 1)
    first, second = head[len(PREFIX) :].split(SUFFIX if form == "psm" else PREFIX, 1)
    return first + middle + second if form == "psm" else second + middle + first


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str = CHARACTER) -> DataFrame:
    """Rearranged documents: ``doc_id, text, form, n, prefix_chars, middle_chars``.

    ``unit`` is a pattern for what may not be cut apart, a code point by default; units must be able to cover
    any text. ``n`` counts units. Texts that are empty (or null), that contain a marker, or that the seed
    leaves alone come back as they are, in the form plain with null lengths. The result depends only on the
    seed, the id and the text, so repeated rows give equal results; an empty table gives no rows. A text
    needs about 60 bytes of a worker's memory for each of its units.
    """
    def make(rows: dict) -> dict:
        pattern = regex.compile(f"({unit})*", regex.DOTALL)
        made = [rearrange(text, draws(seed, i), pattern) for i, text in zip(rows["doc_id"], rows["text"], strict=True)]
        return {"doc_id": rows["doc_id"], "text": [m.text for m in made], "form": [m.form for m in made], "n": np.array([m.units for m in made], np.int64),
                "prefix_chars": [m.prefix for m in made], "middle_chars": [m.middle for m in made]}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, make, f"doc_id {kind}, text string, form string, n long, prefix_chars long, middle_chars long", "doc_id")


def rearranged_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``fill_in_middle`` for all documents, with digests of each new text and of the one restored from it."""
    def digests(rows: dict) -> dict:
        def digest(texts: list[str]) -> list[str]:
            return [hashlib.sha256(t.encode()).hexdigest() for t in texts]

        back = [restore(t, form) for t, form in zip(rows["text"], rows["form"], strict=True)]
        return {c: rows[c] for c in kept} | {"output_sha256": digest(rows["text"]), "restored_sha256": digest(back)}

    made = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    kept = ("doc_id", "n", "form", "prefix_chars", "middle_chars")
    kind = made.schema["doc_id"].dataType.simpleString()
    return map_texts(made, digests, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string", *kept)
