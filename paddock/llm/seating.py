"""Seating of words in Chinese restaurants, the state of a hierarchical Pitman-Yor model.

The words that followed a word sit in that word's restaurant. Each table there sends one customer to the
restaurant of all words with the same last letter, and each table there one to the root. A previous word
that is rare has no restaurant of its own; what followed it sits in its letter's. Contexts are numbered:
letters first, then words.

All customers of one dish in one restaurant are reseated together, given all other dishes: the chance of
``t`` tables is proportional to ``S(n, t) * weight ** t``, with generalised Stirling numbers ``S`` and the
weight of a new table. Random numbers come from hashes of word, context and sweep, so that neither a
repeated task nor another split of the words changes a draw.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

from paddock.llm.segments import mix

LETTERS = 64
DISCOUNT, STRENGTH = 0.75, 5.0
SWEEPS, SAMPLES = 5, 2
#: Up to this many customers the number of tables is drawn from its exact distribution.
EXACT = 64


class Totals(NamedTuple):
    """What all tasks must know of the whole corpus."""

    words: np.ndarray  # hashes of the previous words that have a restaurant, ascending
    letters: np.ndarray  # and the last letter of each
    direct: np.ndarray  # tokens seated in each context
    tables: np.ndarray  # tables of each context, by sample
    sent: np.ndarray  # tables of all words with the same last letter, by sample
    root_tables: np.ndarray  # by sample
    size: int  # tokens
    distinct: int  # different words


class Level(NamedTuple):
    """Number of customers with strength in every letter's context and in the root, and weight of new tables."""

    tables: np.ndarray
    customers: np.ndarray
    root_weight: float  # times the base probability of a word
    root_customers: float

    def weight(self, context: np.ndarray) -> np.ndarray:
        return STRENGTH + DISCOUNT * self.tables[context]


def level(totals: Totals, sample: int) -> Level:
    """One sample's level, without a pass over all contexts: a task asks for it once for every group of texts."""
    tables = totals.tables[sample]
    return Level(tables, STRENGTH + (totals.direct[:LETTERS] + totals.sent[sample]),
                 (STRENGTH + DISCOUNT * totals.root_tables[sample]) / (totals.distinct + 1), STRENGTH + tables[:LETTERS].sum())


def _sent(letters: np.ndarray, tables: np.ndarray) -> np.ndarray:
    return np.bincount(letters, tables[LETTERS:], minlength=LETTERS)


def next_totals(totals: Totals, tables: np.ndarray, root_tables: np.ndarray) -> Totals:
    """The totals with the tables that a round of seating gave, by sample."""
    return totals._replace(tables=tables, sent=np.array([_sent(totals.letters, t) for t in tables]), root_tables=root_tables)


def first_totals(words: np.ndarray, letters: np.ndarray, direct: np.ndarray, size: int, distinct: int) -> Totals:
    """Totals to begin with: tables grow as a power of the customers."""
    tables = direct.astype(np.float64) ** DISCOUNT
    sent = _sent(letters, tables)
    tables[:LETTERS] = (direct[:LETTERS] + sent) ** DISCOUNT
    return Totals(words, letters, direct, tables[None], sent[None], np.array([tables[:LETTERS].sum() ** DISCOUNT]), size, distinct)


@cache
def _stirling() -> np.ndarray:
    """Logarithms of the generalised Stirling numbers, by customers and tables."""
    table = np.full((EXACT + 1, EXACT + 1), -np.inf)
    table[0, 0] = 0
    for n in range(1, EXACT + 1):
        t = np.arange(1, n + 1)
        with np.errstate(divide="ignore"):
            table[n, 1 : n + 1] = np.logaddexp(table[n - 1, :n], np.log(np.maximum(n - 1 - DISCOUNT * t, 0)) + table[n - 1, 1 : n + 1])
    return table


def mean_tables(customers: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Expected tables of many customers.

    Tables are a Poisson number of groups whose sizes add up to the customers; tilting the sizes by a
    power of ``1 - y`` gives that sum on average.
    """
    low, high = np.full(len(customers), -700.0), np.zeros(len(customers))  # logarithm of y
    log_weight, log_customers = np.log(weight), np.log(customers)
    for _ in range(50):
        middle = (low + high) / 2
        more = log_weight + np.log(-np.expm1(middle)) + (DISCOUNT - 1) * middle > log_customers
        low, high = np.where(more, middle, low), np.where(more, high, middle)
    return np.minimum(customers, 1 - weight / DISCOUNT * np.expm1(DISCOUNT * low))


def draw_tables(customers: np.ndarray, weight: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Tables taken by each dish's customers, for a uniform random number each."""
    tables = np.minimum(customers, 1).astype(np.float64)
    many = np.flatnonzero(customers > EXACT)
    tables[many] = np.floor(mean_tables(customers[many], weight[many]) + chance[many])
    some = np.flatnonzero((customers > 1) & (customers <= EXACT))
    some = some[np.argsort(customers[some].astype(np.int8), kind="stable")]
    ends = np.searchsorted(customers[some], np.arange(2, EXACT + 2))
    logs, wanted, drawn = np.log(weight[some]), chance[some], np.ones(len(some))
    for n, a, b in zip(range(2, EXACT + 1), ends, ends[1:], strict=False):
        if a < b:  # a row for each number of tables, so that every step runs along many dishes
            share = _stirling()[n, 1 : n + 1, None] + logs[a:b] * np.arange(1, n + 1)[:, None]
            share -= share.max(0)
            np.exp(share, out=share)
            for t in range(1, n):
                share[t] += share[t - 1]
            drawn[a:b] += (share[:-1] < wanted[a:b] * share[-1]).sum(0, dtype=np.uint8)
    tables[some] = drawn
    return tables


def _uniform(key: np.ndarray, sweep: int) -> np.ndarray:
    return ((mix(key + np.uint64(0x9E3779B97F4A7C15 * (sweep + 1) % 2**64)) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


class Seating:
    """Some words with all their customers, seated given the totals of an earlier round.

    ``code``, ``context`` and ``n`` say how often each word followed each context, every pair once and in order.
    """

    def __init__(self, code: np.ndarray, context: np.ndarray, n: np.ndarray, totals: Totals) -> None:
        self.words, word = np.unique(code, return_inverse=True)
        self.count = np.bincount(word, n, minlength=len(self.words)).astype(np.int64)
        self.contexts = LETTERS + len(totals.words)
        own = context >= LETTERS
        letter = context.astype(np.int64)
        letter[own] = totals.letters[context[own] - LETTERS]
        self.middle, up = np.unique(word * LETTERS + letter, return_inverse=True)
        direct = np.bincount(up[~own], n[~own], minlength=len(self.middle))
        self.pairs, self.context, n, up = (word * self.contexts + context)[own], context[own], n[own].astype(np.int64), up[own]
        word, letter = self.middle // LETTERS, self.middle % LETTERS
        keys = [mix(code[own] ^ mix(self.context.astype(np.uint64))), mix(self.words[word] + letter.astype(np.uint64)), self.words]
        now = level(totals, -1)
        root = self.count / max(1, totals.size)
        near = root[word]
        self.samples, self.tables = [], []
        for sweep in range(SWEEPS):
            chance = [_uniform(k, sweep) for k in keys]
            tables = draw_tables(n, now.weight(self.context) * near[up], chance[0])
            sent = direct + np.bincount(up, tables, minlength=len(self.middle))
            middle_tables = draw_tables(sent.astype(np.int64), now.weight(letter) * root[word], chance[1])
            arrived = np.bincount(word, middle_tables, minlength=len(self.words))
            root_tables = draw_tables(arrived.astype(np.int64), np.full(len(self.words), now.root_weight), chance[2])
            left = [n - DISCOUNT * tables, sent - DISCOUNT * middle_tables, arrived - DISCOUNT * root_tables]
            root = (left[2] + now.root_weight) / now.root_customers
            near = (left[1] + now.weight(letter) * root[word]) / now.customers[letter]
            if sweep >= SWEEPS - SAMPLES:
                self.samples.append([x.astype(np.float32) for x in left])
                self.tables.append((np.bincount(letter, middle_tables, minlength=self.contexts)
                                    + np.bincount(self.context, tables, minlength=self.contexts), root_tables.sum()))

    def look_up(self, code: np.ndarray, context: np.ndarray, totals: Totals) -> tuple[np.ndarray, np.ndarray]:
        """Training count and probability of each word in its context, averaged over the samples.

        ``totals`` are those that this round's seating added up to.
        """
        def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
            return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)

        own = context >= LETTERS
        letter = context.astype(np.int64)
        letter[own] = totals.letters[context[own] - LETTERS]
        word, known = find(self.words, code)
        middle, near = find(self.middle, np.where(known, word * LETTERS + letter, -1))
        pair, met = find(self.pairs, np.where(known & own, word * self.contexts + context, -1))
        chance = np.zeros(len(code))
        for sample, left in enumerate(self.samples):
            now = level(totals, sample)
            found = [np.zeros(len(code)) for _ in left]
            for to, x, at, there in zip(found, left, (pair, middle, word), (met, near, known), strict=True):
                to[there] = x[at[there]]
            root = (found[2] + now.root_weight) / now.root_customers
            up = (found[1] + now.weight(letter) * root) / now.customers[letter]
            chance += np.where(own, (found[0] + now.weight(context) * up) / (STRENGTH + totals.direct[context]), up)
        count = np.zeros(len(code), np.int64)
        count[known] = self.count[word[known]]
        return count, chance / len(self.samples)
