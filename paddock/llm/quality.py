"""Quality rules for whole texts: simple counts, and how much of a text repeats itself.

Repetition is found with a suffix array over words: neighbours in the array share the longest
prefixes, and a prefix that two suffixes of one text share is a repeated passage. Texts are handled
in slices, all of a slice's suffixes in the same NumPy operations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from paddock.llm.segments import Words, mix, plain_words, slices, span_hashes
from paddock.llm.texts import filter_texts, map_texts

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Shortest repeated passage that counts, in words.
LEAST_REPEAT = 10
#: Largest share of a text's words inside repeated passages, and longest repeated passage in words. Such words
#: also lie in repeated three-word windows, so the share only matters well below ``MOST_REPEATED_PERCENT``.
MOST_COVERED = 0.3
LONGEST_REPEAT = 100
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _group_sizes(keys: np.ndarray) -> np.ndarray:
    """For each key, how often it occurs."""
    order = np.argsort(keys)
    new = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]])) if len(keys) else order
    sizes = np.empty(len(keys), np.int64)
    sizes[order] = np.repeat(np.diff(new, append=len(keys)), np.diff(new, append=len(keys)))
    return sizes


def suffix_array(letters: np.ndarray) -> np.ndarray:
    """Order of all suffixes of an array of hashes, by prefix doubling.

    Only suffixes that are still tied are sorted again, with twice as long prefixes each time.
    """
    n = len(letters)
    order = np.argsort(letters, kind="stable")
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    new = np.concatenate([[True], letters[order][1:] != letters[order][:-1]])
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    size = 1
    while True:
        ends = np.append(new[1:], True)
        tied = np.flatnonzero(~(new & ends))  # places in the order that share their rank
        if not len(tied):
            return order
        who = order[tied]
        by = np.lexsort((rank[np.minimum(who + size, n)], rank[who]))
        who = who[by]
        first, second = rank[who], rank[np.minimum(who + size, n)]
        order[tied] = who
        fresh = np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
        new[tied] = fresh
        rank[who] = np.maximum.accumulate(np.where(fresh, tied, 0))
        size *= 2


def shared_prefixes(letters: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, the longest prefix that it shares with another suffix (its neighbours in the order)."""
    n = len(letters)
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    powers, ahead = _powers(n + 1), np.zeros(n + 1, np.uint64)
    np.cumsum(letters * powers[:n], out=ahead[1:])
    a, b = order[:-1], order[1:]
    shared = np.zeros(max(n - 1, 0), np.int64)
    step = 1 << max(n, 1).bit_length()
    late, early = np.maximum(a, b), np.minimum(a, b)
    shift = powers[late - early]
    while step := step >> 1:
        fits = np.flatnonzero(late + shared + step <= n)
        i, j, k = early[fits] + shared[fits], late[fits] + shared[fits], shift[fits]
        same = (ahead[i + step] - ahead[i]) * k == ahead[j + step] - ahead[j]
        shared[fits[same]] += step
    both = np.zeros(n + 1, np.int64)
    both[1:n] = shared
    return np.maximum(both[:-1], both[1:])[rank]


def _powers(n: int) -> np.ndarray:
    powers = np.full(max(n, 1), _ODD, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in any of the spans."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def repetition(words: Words, texts: int, often: np.ndarray, least: int = LEAST_REPEAT) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text inside repeated passages of ``least`` words or more, and the longest such passage.

    ``often`` marks the words that open a repeated three-word window. A repeated passage opens many in
    a row, so texts without such a row need no suffix array.
    """
    covered, longest = np.zeros(texts, np.int64), np.zeros(texts, np.int64)
    run = np.cumsum(np.concatenate([[0], often]))
    full = np.flatnonzero(run[least - 2 :] - run[: len(run) - least + 2] == least - 2) if len(run) > least - 2 else np.zeros(0, int)
    chosen = np.zeros(texts, bool)
    chosen[words.text[full]] = True
    own = np.flatnonzero(chosen[words.text])
    if len(own):
        text = words.text[own]
        letters = mix(words.hash[own] + (text.astype(np.uint64) + np.uint64(1)) * _ODD)  # no passage spans two texts
        length = shared_prefixes(letters, suffix_array(letters))
        at = np.flatnonzero(length >= least)
        covered += np.bincount(text[_covered(at, length[at], len(own))], minlength=texts)
        np.maximum.at(longest, text[at], length[at])
    return covered, longest


def text_measures(texts: list[str]) -> dict[str, np.ndarray]:
    """All counts of ``quality_rules`` for a list of texts."""
    parts = [_measure(group) for _, group in slices(texts)]
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeat_covered", "repeat_longest")
    return {name: np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i, name in enumerate(names)}


def _measure(texts: list[str]) -> list[np.ndarray]:
    n = len(texts)
    _, points, words = plain_words(texts, lower=False)
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    n_words = np.bincount(words.text, minlength=n)
    chars = np.bincount(words.text, words.end - words.start, minlength=n).astype(np.int64)
    symbol = np.zeros(128, bool)
    symbol[[ord(c) for c in SYMBOLS]] = True
    where = np.flatnonzero((points < 128) & symbol[np.minimum(points, 127)])
    symbols = np.diff(np.searchsorted(where, starts))

    breaks = np.unique(np.concatenate([starts[:-1], np.flatnonzero(points == 10) + 1]))
    breaks = breaks[breaks < len(points)]
    ends = np.append(breaks[1:], len(points))[: len(breaks)]
    ends = ends - (points[ends - 1] == 10)
    filled = np.searchsorted(words.start, ends) > np.searchsorted(words.start, breaks)
    breaks, ends = breaks[filled], ends[filled]
    owner = np.searchsorted(starts, breaks, "right") - 1
    lines = mix(span_hashes(points, breaks, ends) + (owner.astype(np.uint64) + np.uint64(1)) * _ODD)
    _, first = np.unique(lines, return_index=True)
    repeated = np.bincount(owner, minlength=n) - np.bincount(owner[first], minlength=n)

    often, inside = np.zeros(len(words.hash), bool), np.zeros(len(words.hash), bool)
    if len(words.hash) > 2:
        h = words.hash
        window = mix(mix(mix(h[:-2] + words.text[:-2].astype(np.uint64) * _ODD) + h[1:-1]) + h[2:])
        whole = np.flatnonzero(words.text[:-2] == words.text[2:])
        often[whole] = _group_sizes(window[whole]) > 1
        inside = often.copy()
        inside[1:] |= often[:-1]
        inside[2:] |= often[:-2]
    covered, longest = repetition(words, n, often)
    return [n_words, chars, symbols, repeated, np.bincount(words.text[inside], minlength=n), covered, longest]


def verdicts(m: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which texts fail the simple counts, and which are worth keeping."""
    failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])
    good = (m["repeat_covered"] <= MOST_COVERED * m["n_words"]) & (m["repeat_longest"] <= LONGEST_REPEAT)
    return failed, ~failed & good


def good_texts(docs: DataFrame) -> DataFrame:
    """The documents that ``quality_rules`` keeps, with all their columns."""
    return filter_texts(docs, lambda texts: verdicts(text_measures(texts))[1])


def quality_rules(docs: DataFrame) -> DataFrame:
    """Counts per text and whether it is worth keeping.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated three-word windows.
    ``kept``: not so, at most ``MOST_COVERED`` of the words in repeated passages, and none of those longer
    than ``LONGEST_REPEAT`` words. A null text counts as empty and fails. Repeated rows are each judged; an
    empty table gives no rows.
    """
    def make(rows: dict) -> dict:
        m = text_measures(rows["text"])
        failed, kept = verdicts(m)
        return {"doc_id": rows["doc_id"], **{k: m[k] for k in list(m)[:5]}, "base_failed": failed, "kept": kept,
                "repeat_covered": m["repeat_covered"], "repeat_longest": m["repeat_longest"]}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, make, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                     "base_failed boolean, kept boolean, repeat_covered long, repeat_longest long", "doc_id")


def judged_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``quality_rules`` for all documents."""
    return quality_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"))
