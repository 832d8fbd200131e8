"""Encoding, token counts and packing against the tokenizers library and plain arithmetic."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from paddock.llm import encode, packing, pieces

ODD = [None, "", " ", "\n\n x  y\t z ", "it's  he'll we've 'snow ''s", "<|endoftext|>", "a<|endoftext|> b<|startoftext|>", "ÀÉ ΣΑΣ İi ẞ",
       "a" * 3000, "日本語 👍🏽 हिन्दी", "12345 678", "the end", "the end", "word " * 9000]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("ab 's\n'trevl<>|1é") for _ in range(60)) for _ in range(300)]
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], "doc_id long, text string, ids string, length int").repartition(3)


def _expected(docs, name):
    tokenizer = Tokenizer.from_str(pieces.read_vocabulary(name))
    rows = docs.collect()
    found = tokenizer.encode_batch([r.text or "" for r in rows], add_special_tokens=False)
    return tokenizer, {r.doc_id: e.ids for r, e in zip(rows, found, strict=True)}


def test_ids_equal_the_librarys_and_decode_to_the_text(spark, docs):
    vocabulary = pieces.read_vocabulary(encode.VOCABULARY)
    tokenizer, expected = _expected(docs, encode.VOCABULARY)
    ids = encode.encode_texts(docs, vocabulary)
    assert {r.doc_id: r.ids for r in ids.collect()} == expected
    assert {r.doc_id: r.text for r in encode.decode_ids(ids, vocabulary).collect()} == {r.doc_id: r.text or "" for r in docs.collect()}
    for r in encode.encoding_digests(docs, vocabulary).collect():
        own = expected[r.doc_id]
        assert (r.n_tokens, r.ids_sha256) == (len(own), hashlib.sha256(np.array(own, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(tokenizer.decode(own, skip_special_tokens=False).encode()).hexdigest()


def test_histogram_answers_every_limit(spark):
    lengths = [0, 3, 3, 5, 1023, 1024, 5000, 5000]
    table = encode.length_histogram(spark.createDataFrame([(n, 1) for n in [*lengths, None]], "n_tokens long, documents long"))
    for r in table.collect():
        assert r.documents == lengths.count(r.n_tokens) and r.tokens == r.documents * r.n_tokens
        assert r.documents_within == sum(n <= r.n_tokens for n in lengths) == len(lengths) - r.documents_over
        assert r.tokens_truncated == sum(min(n, r.n_tokens) for n in lengths)
        assert r.share_within == r.documents_within / len(lengths)
    assert encode.truncated_total(table, 100).first()[0] == sum(min(n, 100) for n in lengths)
    assert encode.length_histogram(spark.createDataFrame([], "n_tokens long")).count() == 0


def test_packed_pieces_fill_sequences_without_gaps(spark, docs):
    vocabulary = pieces.read_vocabulary(packing.VOCABULARY)
    _, expected = _expected(docs, packing.VOCABULARY)
    placed = packing.pack_documents(docs, vocabulary, 128).collect()
    for doc, ids in expected.items():
        ids = [*ids, 0]
        own = sorted((r for r in placed if r.doc_id == doc), key=lambda r: r.piece)
        assert [(r.start, r.length, r.ids_crc32) for r in own] == [
            (a, len(ids[a:a + 128]), zlib.crc32(np.array(ids[a:a + 128], "<u4").tobytes())) for a in range(0, len(ids), 128)]
    sequences = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()
        assert sum(n for _, n in parts) <= 128
    assert len(sequences) <= 1 + sum(r.length for r in placed) / 128 * 1.02


def test_sequences_hold_the_ids_of_their_pieces(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "one two three"), (3, None)], "doc_id long, text string")
    placed = packing.place(packing.cut_pieces(docs, pieces.read_vocabulary(packing.VOCABULARY), 16, with_ids=True), 16)
    (row,) = packing.sequences(placed).collect()
    assert len(row.ids) == 9 and row.ids.count(0) == 3


def test_fullest_filling_is_the_best_of_all():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(5)}
        items = [n for n, k in counts.items() for _ in range(k)]
        items.remove(max(counts))
        best = max(s for m in range(1 << len(items)) if (s := sum(n for i, n in enumerate(items) if m >> i & 1)) <= 40 - max(counts))
        chosen = packing.fullest(counts, 40)
        assert sum(n * k for n, k in chosen.items()) == best + max(counts)
        assert all(k <= counts[n] for n, k in chosen.items())


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, pieces.read_vocabulary(packing.VOCABULARY)).count() == 0
    assert encode.encoding_digests(empty, pieces.read_vocabulary(encode.VOCABULARY)).count() == 0
