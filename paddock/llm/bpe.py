"""Byte-pair encoding by guess and check, for many words at once.

Greedy longest match proposes tokens. A proposal is the true encoding exactly if every two
neighbouring tokens are compatible: no merge across their border would have come before the
merges that built them. That is checked for all pairs of a batch in NumPy; only words with a pair
that fails are merged step by step.
"""

from __future__ import annotations

import heapq

import ahocorasick
import numpy as np

from paddock.llm.segments import HashIndex, mix, spread

NEVER = np.int64(1 << 40)
_GAP = "Ā"  # no byte, so no token spans two words


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix((left.astype(np.uint64) << np.uint64(32)) + right.astype(np.uint64) + np.uint64(1))


class Merges:
    """A byte-level vocabulary with its merges in order of rank."""

    def __init__(self, vocab: dict[str, int], merges: list, specials: dict[str, int]) -> None:
        alphabet = byte_alphabet()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        size = max([*vocab.values(), *specials.values()]) + 1
        self.bytes = [b""] * size
        for token, i in vocab.items():
            self.bytes[i] = bytes(alphabet[c] for c in token)
        self.single = {self.bytes[i][0]: i for i in vocab.values() if len(self.bytes[i]) == 1}
        self.rank = {(vocab[a], vocab[b]): (r, vocab[a + b]) for r, (a, b) in enumerate(pairs)}
        self.longest = ahocorasick.Automaton()
        for i in vocab.values():
            self.longest.add_word(self.bytes[i].decode("latin-1"), i)
        self.longest.make_automaton()
        for text, i in specials.items():
            self.bytes[i] = text.encode()
        self.length = np.fromiter(map(len, self.bytes), np.int64, size)
        self.flat = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.offset = np.cumsum(self.length) - self.length

        self.made, self.left, self.right = np.full(size, -1, np.int64), np.arange(size), np.arange(size)
        a, b = np.array([vocab[p[0]] for p in pairs]), np.array([vocab[p[1]] for p in pairs])
        new = np.array([vocab[p[0] + p[1]] for p in pairs])
        self.made[new], self.left[new], self.right[new] = np.arange(len(pairs)), a, b
        self.pairs = HashIndex()
        self.pairs.add(_pair_keys(a, b))
        sound = np.ones(size, bool)
        sound[new] = self._compatible(a, b, np.arange(len(pairs)))
        while True:  # a token is sound if its parts are and nothing merges across their border first
            both = sound & sound[self.left] & sound[self.right]
            if (both == sound).all():
                break
            sound = both
        self.sound = sound

    def _compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether tokens a and b stay apart when side by side, up to the merge of rank ``until``."""
        ok = np.ones(len(a), bool)
        rows, u, v = np.arange(len(a)), a.copy(), b.copy()
        ends_u = np.full(len(a), NEVER) if until is None else until.copy()
        ends_v = ends_u.copy()
        first = until is not None
        while len(rows):
            if not first:
                rank = self.pairs.find(_pair_keys(u, v)).astype(np.int64)
                rank[rank < 0] = NEVER
                clash = (rank < ends_u) & (rank <= ends_v) & (rank < NEVER)
                ok[rows[clash]] = False
            else:
                clash, first = np.zeros(len(rows), bool), False
            more = ~clash & ((self.made[u] >= 0) | (self.made[v] >= 0))
            rows, u, v, ends_u, ends_v = (x[more] for x in (rows, u, v, ends_u, ends_v))
            split = self.made[u] > self.made[v]  # undo the later of the two merges
            ends_u, ends_v = np.where(split, self.made[u], ends_u), np.where(split, ends_v, self.made[v])
            u, v = np.where(split, self.right[u], u), np.where(split, v, self.left[v])
        return ok

    def merge(self, word: bytes) -> list[int]:
        """Exact merging: the lowest-ranked pair first, the leftmost of equals."""
        ids = [self.single[b] for b in word]
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        queue = [(*self.rank[p], i, p) for i, p in enumerate(zip(ids, ids[1:], strict=False)) if p in self.rank]
        heapq.heapify(queue)
        while queue:
            _, new, i, pair = heapq.heappop(queue)
            j = after[i]
            if j < 0 or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (p := (ids[x], ids[y])) in self.rank:
                    heapq.heappush(queue, (*self.rank[p], x, p))
        return [i for i in ids if i >= 0]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and how many belong to each."""
        raw = [w.encode("utf-8") for w in words]
        ids = np.fromiter((i for _, i in self.longest.iter_long(_GAP.join(w.decode("latin-1") for w in raw))), np.int64)
        ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)))
        word = np.searchsorted(ends, np.cumsum(self.length[ids]))
        inner = np.flatnonzero(word[1:] == word[:-1])
        keys, back = np.unique((ids[inner] << 32) + ids[inner + 1], return_inverse=True)
        failed = np.zeros(len(words), bool)
        failed[word[inner[~self._compatible(keys >> 32, keys & 0xFFFFFFFF)[back]]]] = True
        failed[word[~self.sound[ids]]] = True
        exact = [self.merge(raw[w]) for w in np.flatnonzero(failed).tolist()]
        sizes = np.bincount(word, minlength=len(words))
        sizes[failed] = [len(x) for x in exact]
        redone = np.repeat(failed, sizes)
        out = np.zeros(len(redone), np.int32)
        out[~redone], out[redone] = ids[~failed[word]], [i for x in exact for i in x]
        return out, sizes

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; byte sequences that are no UTF-8 become replacement characters."""
        return self.flat[spread(self.offset[ids], self.length[ids])].tobytes().decode("utf-8", "replace")
