"""Finds stretches of text that repeat a passage over and over, and cuts each to its first repetition.

Every run of a period holds a Lyndon word of that length (a passage smaller than all its own endings)
under one of the two orders of words. The first phase of Baier's suffix sorter gives the longest Lyndon
word at every place; one pass for each order, and each word found is extended as far as words one period
apart stay equal. Only passages in which three-word windows keep coming back are sorted, as no run
that counts can lie elsewhere.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.segments import Words, mix, plain_words, slices
from paddock.llm.texts import map_texts

#: A run counts from this many repetitions of its period, and from this many words on.
LEAST_REPEATS = 4
LEAST_WORDS = 6
_ODD = np.uint64(0x9E3779B97F4A7C15)


def lyndon_lengths(letters: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place.

    Places are grouped by the Lyndon word known to start there, groups being kept in the order of their
    words. From the highest group down, a group is final, and the nearest place before it that is not yet
    final takes the word on at its end; places that take it more often come later in the order.
    """
    n = len(letters)
    length, left = [1] * n, list(range(n + 1))  # left: a way to the nearest earlier place not yet final, counted from 1
    members: list[list[int]] = [[]]
    group = [0] * n
    known: dict[int, int] = {}
    for letter in sorted(set(letters)):
        known[letter] = len(members)
        members.append([])
    for i, letter in enumerate(letters):
        group[i] = known[letter]
        members[group[i]].append(i)
    above, below = list(range(1, len(members) + 1)), list(range(-1, len(members) - 1))
    top = len(members) - 1
    while top > 0:
        final = [i for i in members[top] if group[i] == top]
        for i in final:
            left[i + 1] = i
        taken: dict[int, int] = {}
        for i in final:
            j = i
            while left[j] != j:
                left[j] = left[left[j]]
                j = left[j]
            if j:
                taken[j - 1] = taken.get(j - 1, 0) + 1
        size = length[final[0]] if final else 0
        grown: dict[tuple[int, int], list[int]] = {}
        for j, times in taken.items():
            length[j] += times * size
            grown.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(grown, reverse=True):
            new, over = len(members), above[old]
            members.append(grown[times, old])
            above.append(over)
            below.append(old)
            above[old] = new
            if over < new:
                below[over] = new
            for j in members[new]:
                group[j] = new
        top = below[top]
    return length


def _passages(words: Words, starts: np.ndarray, repeats: int, least: int) -> list[tuple[int, int]]:
    """Stretches of words that hold every run, found by how near each three-word window stood before.

    All windows of a run but those of its first period have an equal one at most a period earlier.
    """
    h, text = words.hash, words.text
    whole = np.flatnonzero(text[:-2] == text[2:])
    window = mix(mix(mix(h[whole] + text[whole].astype(np.uint64) * _ODD) + h[whole + 1]) + h[whole + 2])
    order = np.argsort(window, kind="stable")
    again = np.flatnonzero(window[order][1:] == window[order][:-1]) + 1
    at, back = whole[order[again]], whole[order[again]] - whole[order[again - 1]]
    by = np.argsort(at)
    at, back = at[by], back[by]
    spans, reach = [], 1
    while len(at) and (repeats - 1) * (reach // 2 + 1) <= len(at) + 2:
        near = at[back <= reach]
        first = np.flatnonzero(np.diff(near, prepend=-2) != 1)
        size = np.diff(first, append=len(near))
        # Periods of this round are over half of the reach.
        long = size >= max(least - reach, (repeats - 1) * (reach // 2 + 1)) - 2
        begin = near[first[long]]
        spans.extend(zip(np.maximum(begin - reach, starts[text[begin]]).tolist(), (begin + size[long] + 2).tolist(), strict=True))
        reach *= 2
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1] and text[a] == text[merged[-1][0]]:
            merged[-1] = merged[-1][0], max(b, merged[-1][1])
        else:
            merged.append((a, b))
    return merged


def _common(letters: np.ndarray, early: np.ndarray, late: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many letters from each early place on equal those from the late one on, up to the room there is."""
    powers = np.full(len(letters) + 1, _ODD, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(letters * powers[:-1], out=sums[1:])
    same, shift = np.zeros(len(early), np.int64), powers[late - early]
    step = 1 << int(room.max(initial=0)).bit_length()
    while step := step >> 1:
        fits = np.flatnonzero(same + step <= room)
        i, j = early[fits] + same[fits], late[fits] + same[fits]
        same[fits[(sums[i + step] - sums[i]) * shift[fits] == sums[j + step] - sums[j]]] += step
    return same


def find_runs(words: Words, texts: int, repeats: int = LEAST_REPEATS, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs, a row for each: text, number of its first word, smallest period and length, sorted in this order.

    A run is as long as it can be: no neighbouring word continues it.
    """
    if repeats < 3 or least < 4:
        raise ValueError("runs must have three repetitions and four words at least")
    starts = np.searchsorted(words.text, np.arange(texts + 1))
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in _passages(words, starts, repeats, least) if len(words.hash) > 2 else ():
        letters = np.unique(words.hash[a:b], return_inverse=True)[1]
        for order in (letters, letters.max() - letters):
            places.append(np.arange(a, b))
            periods.append(np.array(lyndon_lengths(order.tolist()), np.int64))
    place, period = np.concatenate(places), np.concatenate(periods)
    text, n = words.text[place], len(words.hash)
    ahead = _common(words.hash, place, place + period, starts[text + 1] - place - period)
    behind = _common(words.hash[::-1], n - place - period, n - place, place - starts[text])
    length = behind + period + ahead
    found = np.stack([text, place - behind - starts[text], period, length], 1)
    return np.unique(found[length >= np.maximum(least, repeats * period)], axis=0)


def collapse_runs(docs: DataFrame, repeats: int = LEAST_REPEATS, least: int = LEAST_WORDS) -> DataFrame:
    """Each document's runs and its text without their repetitions: ``doc_id, n_words, runs, text``.

    Words are separated by space, tab, line feed, vertical tab, form feed or carriage return. A run is a
    stretch of words in which words one period apart are equal, of ``repeats`` periods and ``least`` words or
    more; ``runs`` gives the number of its first word, its length and its smallest period, in order of start and
    period. The text keeps the words that no run holds beyond its first period, with one space between them.
    A null or empty text has no runs and no words. Repeated rows are each handled; an empty table gives no rows.
    """
    def make(rows: dict) -> dict:
        sizes, runs, kept = [], [], []
        for _, group in slices(rows["text"]):
            _, _, words = plain_words(group, lower=False)
            found = find_runs(words, len(group), repeats, least)
            ends = np.searchsorted(found[:, 0], np.arange(len(group) + 1)).tolist()
            for text, a, b in zip(group, ends, ends[1:], strict=False):
                own = text.encode().split()
                sizes.append(len(own))
                runs.append([{"start": s, "length": n, "period": p} for _, s, p, n in found[a:b].tolist()])
                if a < b:
                    change = np.zeros(len(own) + 1, np.int64)
                    np.add.at(change, found[a:b, 1] + found[a:b, 2], 1)
                    np.add.at(change, found[a:b, 1] + found[a:b, 3], -1)
                    own = [own[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                kept.append(b" ".join(own).decode())
        return {"doc_id": rows["doc_id"], "n_words": np.array(sizes, np.int64), "runs": runs, "text": kept}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, make, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string", "doc_id")


def run_digests(docs: DataFrame) -> DataFrame:
    """``collapse_runs`` with the number of runs, the longest one, and digests of all runs and of the text.

    Of equally long runs the first one counts, then that with the shorter period; without runs its columns are null.
    """
    made = collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return made.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
