"""Token ids of whole texts by vocabulary file, with every distinct piece of text encoded once per worker."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

from paddock.llm import bpe, segments

#: Pieces remembered by a worker; beyond this number it starts afresh, which changes no result.
REMEMBERED = 600_000


class PieceEncoder:
    """Encodes texts: ``cut`` splits them into pieces, ``encode`` turns new pieces into ids.

    ``specials`` maps strings that stand for one id wherever they occur in a text.
    """

    def __init__(self, cut: Callable, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], specials: dict[str, int]) -> None:
        self.cut, self.encode_pieces, self.specials = cut, encode, specials
        self.split = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None
        self._forget()

    def _forget(self) -> None:
        self.known, self.used = segments.HashIndex(), 0
        self.offset, self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1 << 16, np.int32)

    def _learn(self, joined: str, words: segments.Words) -> np.ndarray:
        """The number of each piece, after encoding those not seen before."""
        number = self.known.find(words.hash)
        new = np.flatnonzero(number < 0)
        if len(new):
            hashes, first = np.unique(words.hash[new], return_index=True)
            spans = zip(words.start[new[first]].tolist(), words.end[new[first]].tolist(), strict=True)
            ids, sizes = self.encode_pieces([joined[a:b] for a, b in spans])
            while self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.used : self.used + len(ids)] = ids
            self.offset = np.concatenate([self.offset, self.used + np.cumsum(sizes) - sizes])
            self.size = np.concatenate([self.size, sizes])
            self.used += len(ids)
            self.known.add(hashes)
            number[new] = self.known.find(words.hash[new])
        return number

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self.known.size > REMEMBERED:
            self._forget()
        joined, _, words = self.cut(texts)
        number = self._learn(joined, words)
        sizes = self.size[number]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[segments.spread(self.offset[number], sizes)], total[np.searchsorted(words.text, np.arange(len(texts) + 1))]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for _, group in segments.slices(texts):
            marked = self.split is not None and any(s in t for s in self.specials for t in group)
            parts = [self.split.split(t) if marked else [t] for t in group]
            ids, ends = self._plain([p for text in parts for p in text[::2]])
            at = 0
            for text in parts:
                own = [ids[ends[at + i] : ends[at + i + 1]] for i in range(len(text[::2]))]
                at += len(own)
                yield own[0] if len(own) == 1 else np.concatenate([x for i, ids_ in enumerate(own) for x in (ids_, [self.specials[s] for s in text[2 * i + 1 : 2 * i + 2]])]).astype(np.int32)


@lru_cache(maxsize=2)
def byte_level(vocabulary: str) -> tuple[PieceEncoder, bpe.Merges]:
    """Encoder for a byte-level BPE file, with its merges for decoding."""
    spec = json.loads(vocabulary)
    specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
    merges = bpe.Merges(spec["model"]["vocab"], spec["model"]["merges"], specials)
    return PieceEncoder(segments.spaced_pieces, merges.encode, specials), merges


@lru_cache(maxsize=2)
def word_level(vocabulary: str) -> PieceEncoder:
    """Encoder for a lower-case word BPE file; the tokenizers library encodes each distinct piece."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    specials = {t["content"]: t["id"] for t in json.loads(vocabulary)["added_tokens"]}

    def normal(text: str) -> str:
        try:
            text.encode("latin-1")  # these characters are composed and have plain lower-case forms
            return text.lower()
        except UnicodeEncodeError:
            return tokenizer.normalizer.normalize_str(text)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.fromiter((i for x in ids for i in x), np.int32), np.fromiter(map(len, ids), np.int64, len(ids))

    return PieceEncoder(lambda texts: segments.spaceless_pieces([normal(t) for t in texts]), encode, specials)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Text of a vocabulary file; the folder defaults to the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
