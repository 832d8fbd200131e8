"""Cuts many texts at once into words or tokenizer pieces, with NumPy, inside a Spark task.

Texts are laid end to end as one array of code points. Word boundaries come from comparing
neighbouring characters' classes, and each word's 64-bit hash from running sums, so nothing is
done per word in Python. The texts of a slice hold about ``SLICE_CHARS`` characters; a longer text
is a slice of its own and is still processed whole.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import regex

SLICE_CHARS = 400_000
SPACE, LETTER, NUMBER, OTHER = range(4)
#: Code points of Unicode's White_Space property.
WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_BASE = 0x9E3779B97F4A7C13
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class Words(NamedTuple):
    """Words of several texts in reading order."""

    text: np.ndarray  # index of the text that each word belongs to
    start: np.ndarray  # first character in the joined texts
    end: np.ndarray  # character after the last
    hash: np.ndarray  # unsigned 64-bit, never 0


def slices(texts: Iterable[str]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive groups of texts of bounded total length, each with the index of its first text."""
    first, group, size = 0, [], 0
    for i, text in enumerate(texts):
        if group and size + len(text) > SLICE_CHARS:
            yield first, group
            first, group, size = i, [], 0
        group.append(text)
        size += len(text)
    if group:
        yield first, group


def code_points(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The joined texts, their code points, and where each text starts (with the total at the end)."""
    joined = "".join(texts)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=starts[1:])
    return joined, np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.int32), starts


@cache
def character_classes() -> np.ndarray:
    """The class of every code point: white space, letter, number or other."""
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    everything = "".join(map(chr, range(sys.maxunicode + 1)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, everything):
            table[found.start() : found.end()] = kind
    table[WHITE_SPACE] = SPACE
    return table


@cache
def _character_codes() -> np.ndarray:
    codes = np.arange(1, sys.maxunicode + 2, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return mix(codes)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the others."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def span_hashes(points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of characters; equal spans have equal hashes wherever they stand."""
    ahead, back = _powers(1 << max(18, int(len(points)).bit_length()))
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(_character_codes()[points] * ahead[: len(points)], out=sums[1:])
    h = mix((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))
    h[h == 0] = 1
    return h


def lower_ascii(points: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all else as it is."""
    return points + (((points >= 65) & (points <= 90)) << 5).astype(np.int32)


def plain_words(texts: list[str], lower: bool = True) -> tuple[str, np.ndarray, Words]:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    joined, points, starts = code_points(texts)
    inside = np.ones(len(points) + 2, bool)
    inside[[0, -1]] = False
    inside[1:-1] = (points != 32) & ((points < 9) | (points > 13))
    opens = inside[1:-1] & ~inside[:-2]
    firsts = starts[:-1][starts[:-1] < starts[1:]]
    opens[firsts] = inside[firsts + 1]
    closes = inside[1:-1] & ~inside[2:]
    closes[firsts[1:] - 1] = inside[firsts[1:]]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = span_hashes(lower_ascii(points) if lower else points, start, end)
    return joined, points, Words(np.searchsorted(starts, start, "right") - 1, start, end, hashes)


def _split_contractions(points: np.ndarray, opens: np.ndarray, parts: np.ndarray) -> None:
    """Keep 's 't 'm 'd 're 've 'll together where an apostrophe opens a piece; later letters start anew."""
    at = np.flatnonzero((points == 39) & opens)
    padded = np.concatenate([points, np.zeros(3, points.dtype)])
    fresh = np.concatenate([parts, np.ones(3, bool)])
    one, two = padded[at + 1], padded[at + 2]
    size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
    pair = ~fresh[at + 2] & (((one == ord("r")) & (two == ord("e"))) | ((one == ord("v")) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l"))))
    size = np.where(pair, 2, size) * ~fresh[at + 1]
    at, size = at[size > 0], size[size > 0]
    opens[at + 1] = False
    after = at + 1 + size
    opens[after[after < len(points)]] = True


def _marks(starts: np.ndarray, size: int) -> np.ndarray:
    parts = np.zeros(size, bool)
    parts[starts[:-1][starts[:-1] < starts[1:]]] = True
    return parts


def spaced_pieces(texts: list[str]) -> tuple[str, np.ndarray, Words]:
    """Pieces of a byte-level tokenizer: runs of letters, of numbers or of other characters, each with one
    leading space if there is one; other white space in pieces of its own; contractions split off."""
    joined, points, starts = code_points(texts)
    kind, parts = character_classes()[points], _marks(starts, len(points))
    opens = parts.copy()
    opens[1:] |= kind[1:] != kind[:-1]
    after = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~parts[1:]) + 1
    opens[after - 1] = True
    opens[after] = points[after - 1] != 32
    _split_contractions(points, opens, parts)
    start = np.flatnonzero(opens)
    end = np.append(start[1:], len(points)) if len(start) else start
    return joined, points, Words(np.searchsorted(starts, start, "right") - 1, start, end, span_hashes(points, start, end))


def spaceless_pieces(texts: list[str]) -> tuple[str, np.ndarray, Words]:
    """Pieces of a word tokenizer: runs of letters, single numbers, runs of other characters;
    contractions split off, white space dropped."""
    joined, points, starts = code_points(texts)
    kind, parts = character_classes()[points], _marks(starts, len(points))
    opens = parts | (kind == NUMBER)
    opens[1:] |= kind[1:] != kind[:-1]
    _split_contractions(points, opens, parts)
    start = np.flatnonzero(opens)
    end = np.append(start[1:], len(points)) if len(start) else start
    kept = kind[start] != SPACE
    start, end = start[kept], end[kept]
    return joined, points, Words(np.searchsorted(starts, start, "right") - 1, start, end, span_hashes(points, start, end))


class HashIndex:
    """Numbers 64-bit hashes 0, 1, 2 ... in order of arrival; looks up whole arrays at once."""

    def __init__(self, bits: int = 16) -> None:
        self._clear(bits)
        self.size = 0

    def _clear(self, bits: int) -> None:
        self.bits = bits
        self.keys, self.numbers = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 for those not added."""
        at = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        keys = self.keys[at]
        out = np.where(keys == hashes, self.numbers[at], -1)
        rest = np.flatnonzero((keys != hashes) & (keys != 0))
        while len(rest):
            at[rest] = (at[rest] + 1) & (len(self.keys) - 1)
            keys = self.keys[at[rest]]
            same = keys == hashes[rest]
            out[rest[same]] = self.numbers[at[rest[same]]]
            rest = rest[~same & (keys != 0)]
        return out

    def add(self, hashes: np.ndarray) -> None:
        """Number new hashes, which must be distinct and not yet known."""
        if 2 * (self.size + len(hashes)) > len(self.keys):
            used = self.keys != 0
            keys, numbers = self.keys[used], self.numbers[used]
            self._clear(int(4 * (self.size + len(hashes))).bit_length())
            self._place(keys, numbers)
        self._place(hashes, np.arange(self.size, self.size + len(hashes), dtype=np.int32))
        self.size += len(hashes)

    def _place(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        at = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        while len(hashes):
            free = self.keys[at] == 0
            self.keys[at[free]] = hashes[free]
            done = self.keys[at] == hashes
            self.numbers[at[done]] = numbers[done]
            hashes, numbers, at = hashes[~done], numbers[~done], (at[~done] + 1) & (len(self.keys) - 1)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[0], starts[0]+1, ... for sizes[0] numbers, then the same for the next start."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
