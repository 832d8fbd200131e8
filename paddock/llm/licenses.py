"""Finds license notices in texts by patience alignment with template notices.

Words that occur once in the template and once in a stretch of the text are anchors. The longest
run of anchors in the same order on both sides is kept, and the gaps between them are aligned the
same way. Coverage is the share of the template's words that found their place. Licenses share most
of their wording, so the words that name a license and its version must be there besides.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import cache, lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from paddock.llm.segments import HashIndex, Words, plain_words, slices
from paddock.llm.texts import map_texts

#: Notices as their licenses' publishers suggest them, and common short forms.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "MIT": "Released under the MIT License.",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
#: Phrases that tell a template's license from others; each must stand in the notice without gaps.
NAMING = {
    "Apache-2.0": ("Apache", "2.0"),
    "Apache-2.0-header": ("Apache", "2.0"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0",),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0",),
    "GPL-3.0": ("GNU General Public License", "3"),
    "GPL-header": ("GNU General Public License",),
    "MIT": ("MIT",),
    "MIT-permission": ("this software and associated documentation files",),
    "MPL-2.0": ("Mozilla Public License", "2.0"),
}
LEAST_COVERAGE = 0.8


class Match(NamedTuple):
    license: str
    coverage: float
    first_word: int
    last_word: int


def anchors(text: list, template: list) -> list[tuple[int, int]]:
    """Places of words that are unique on both sides, as the longest run that rises on both."""
    def unique(words: list) -> dict:
        places: dict = {}
        for i, w in enumerate(words):
            places[w] = -1 if w in places else i
        return {w: i for w, i in places.items() if i >= 0}

    there = unique(template)
    pairs = [(i, there[w]) for w, i in unique(text).items() if w in there]
    tails: list[int] = []
    piles: list[int] = []
    back: list[int] = []
    for n, (_, j) in enumerate(pairs):  # patience: each card on the leftmost pile whose top is no smaller
        pile = bisect_left(tails, j)
        back.append(piles[pile - 1] if pile else -1)
        tails[pile:pile + 1], piles[pile:pile + 1] = [j], [n]
    chain, n = [], piles[-1] if piles else -1
    while n >= 0:
        chain.append(pairs[n])
        n = back[n]
    return chain[::-1]


def align(text: list, template: list) -> list[tuple[int, int]]:
    """Pairs of places with equal words, rising on both sides."""
    found = anchors(text, template)
    if not found:
        return []
    pairs, i, j = [], 0, 0
    for a, b in [*found, (len(text), len(template))]:
        pairs += [(i + x, j + y) for x, y in align(text[i:a], template[j:b])] if a > i and b > j else []
        pairs += [(a, b)] if a < len(text) else []
        i, j = a + 1, b + 1
    return pairs


@cache
def _versions() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ways to write a whole version number (3, 3.0, v3, v3.0), sorted, and of the plain number."""
    ways = [(f"{v}{n}{zero}", str(n)) for n in range(1, 10) for v in ("", "v") for zero in ("", ".0")]
    written, plain = (plain_words([" ".join(x)])[2].hash for x in zip(*ways, strict=True))
    order = np.argsort(written)
    return written[order], plain[order]


def _words_of(texts: list[str]) -> Words:
    """The words of each text without punctuation, all ways to write a version number having the same hash."""
    _, _, words = plain_words([_words_only(t) for t in texts])
    written, plain = _versions()
    at = np.minimum(np.searchsorted(written, words.hash), len(written) - 1)
    return words._replace(hash=np.where(written[at] == words.hash, plain[at], words.hash))


class Template(NamedTuple):
    name: str
    words: np.ndarray
    naming: list[range]  # places of the phrases that name the license


@lru_cache(maxsize=4)
def _prepared(templates: tuple[tuple[str, str], ...]) -> tuple[list[Template], HashIndex, np.ndarray]:
    """The templates' words and naming phrases, an index of all words, and which template has which word."""
    words = _words_of([t for _, t in templates])
    own = []
    for i, (name, _) in enumerate(templates):
        mine, phrases = words.hash[words.text == i], [_words_of([p]).hash for p in NAMING.get(name, ())]
        own.append(Template(name, mine, [range(j, j + len(p)) for p in phrases for j in range(len(mine)) if np.array_equal(mine[j : j + len(p)], p)]))
    index = HashIndex()
    index.add(np.unique(words.hash))
    has = np.zeros((len(templates), index.size), np.int32)
    has[words.text, index.find(words.hash)] = 1
    return own, index, has


def _named(pairs: list[tuple[int, int]], naming: list[range]) -> bool:
    """Whether every naming phrase is aligned, to words that follow one another."""
    place = {j: i for i, j in pairs}
    return all(place.get(j) is not None and place[j] - j == place.get(phrase[0], -1) - phrase[0] for phrase in naming for j in phrase)


def _words_only(text: str) -> str:
    """Punctuation at the borders of words becomes spaces, character by character."""
    return regex.sub(r"(?<![\p{L}\p{N}])[^\s\p{L}\p{N}]|[^\s\p{L}\p{N}](?![\p{L}\p{N}])", " ", text)


def find_licenses(texts: list[str], templates: dict[str, str] = TEMPLATES, least: float = LEAST_COVERAGE) -> list[list[Match]]:
    """Each text's notices, template by template: all places that cover it far enough and name its license."""
    own, index, has = _prepared(tuple(templates.items()))
    found: list[list[Match]] = []
    enough = has.sum(1) - [_may_miss(len(t.words), least) for t in own]  # each missing word may be the only one of its kind
    for _, group in slices(texts):
        words = _words_of(group)
        known = index.find(words.hash)
        at = np.flatnonzero(known >= 0)
        seen = np.zeros((len(group), index.size), np.int32)
        seen[words.text[at], known[at]] = 1
        likely = seen @ has.T >= enough
        ends = np.searchsorted(words.text, np.arange(len(group) + 1))
        for i, row in enumerate(likely):
            text = words.hash[ends[i] : ends[i + 1]]
            found.append([m for t in np.flatnonzero(row).tolist() for m in _matches(text, own[t], least)])
    return found


def _may_miss(size: int, least: float) -> int:
    """How many words of a template of ``size`` words a notice may lack."""
    return int((1 - least) * size + 1e-9)


def _matches(text: np.ndarray, template: Template, least: float) -> list[Match]:
    """All alignments that cover enough of the template, without overlaps, in reading order.

    They are looked for around the places of words that every such alignment has: the rarest naming word,
    or else one template word more than may be missing, the rarest. The fullest alignment comes first; one
    that overlaps it is aligned anew with the words left on either side.
    """
    size, words = len(template.words), template.words.tolist()
    missing = _may_miss(size, least)
    naming = [j for phrase in template.naming for j in phrase]
    places = sorted(((np.flatnonzero(text == template.words[j]), j) for j in naming or {words.index(w) for w in words}), key=lambda x: len(x[0]))
    starts = np.unique(np.concatenate([p - j for p, j in places[: 1 if naming else missing + 1]]))
    found: list[tuple] = []

    def look(first: int, end: int) -> bool:
        """Note what is found there; says whether it is the whole template."""
        if end - first < size - missing:
            return False
        pairs = align(text[first:end].tolist(), words)
        if not pairs or len(pairs) < size - missing or not _named(pairs, template.naming):
            return False
        a, b = first + pairs[0][0], first + pairs[-1][0]
        heappush(found, (-len(pairs), b - a, a, first, end))
        return len(pairs) == size

    for start in starts.tolist():
        for slack in (size // 4 + 1, 0):  # close copies repeat each other's words, which then are no anchors
            if look(max(0, start - slack), min(len(text), start + size + slack)):
                break
    taken: list[tuple[int, int, int]] = []
    while found:
        covered, length, a, first, end = heappop(found)
        at = bisect_left(taken, (a + length + 1,)) - 1
        if at >= 0 and taken[at][1] >= a:
            look(first, taken[at][0])
            look(taken[at][1] + 1, end)
        else:
            taken.insert(at + 1, (a, a + length, -covered))
    return [Match(template.name, n / size, a, b) for a, b, n in taken]


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, least: float = LEAST_COVERAGE) -> DataFrame:
    """``doc_id`` and its ``licenses``: name, coverage, first and last word of every notice found.

    Every document has a row; null, empty and other texts without a notice have an empty list. Repeated
    rows are each scanned.
    """
    def make(rows: dict) -> dict:
        return {"doc_id": rows["doc_id"], "licenses": [[m._asdict() for m in found] for found in find_licenses(rows["text"], templates, least)]}

    kind = docs.schema["doc_id"].dataType.simpleString()
    item = "struct<license: string, coverage: double, first_word: int, last_word: int>"
    return map_texts(docs, make, f"doc_id {kind}, licenses array<{item}>", "doc_id")


def licensed_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``scan_licenses`` of all documents."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
