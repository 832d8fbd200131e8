"""Log-probabilities of texts under a hierarchical Pitman-Yor model of words.

Every word is drawn in the context of the word before; behind that stand the words that follow any word
with the same last letter, and behind those all words (see ``seating``). Previous words that make up less
than a millionth of the corpus share their letter's context, so there are never more than a million.

Words are dealt to ranges by hash. Each range is seated in its own task, given the tables of every context
in the whole corpus; these are summed by Spark after each round. Texts then ask the ranges for the words
that they hold. Ranges with very frequent words are copied, and the questions spread over the copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from paddock.llm.seating import LETTERS, SAMPLES, Seating, Totals, first_totals, next_totals
from paddock.llm.segments import mix, plain_words, slices
from paddock.llm.texts import small_batches
from paddock.session import scratch_path

#: Share of all tokens from which on a previous word is a context of its own.
OWN_CONTEXT = 1e-6
#: Share of all tokens from which on a range may be copied; there are at most ten thousand such ranges.
FREQUENT = 1e-4
ROUNDS = 3
#: Sets the size of a range: a task holds all its counts, and all questions to it, at once.
DOCUMENTS_PER_RANGE = 2000
TOKENS_AT_ONCE = 500_000
PAIRS_AT_ONCE = 250_000
#: Stored in one row, a word's pairs together: rows of many megabytes would fill Spark's memory with large blocks.
PAIRS_PER_ROW = 5000
END = np.uint64(0x5851F42D4C957F2D)

#: What a range finds for one text.
FOUND = np.dtype([("place", "<i4"), ("known", "<u4"), ("base", "<f8"), ("score", "<f4")])


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text and hash of every token, hash of the token before (0 at the start) and that one's last letter.

    Each text ends with one end token. Letters are numbers below ``LETTERS``, 0 at the start.
    """
    parts = []
    for first, group in slices(texts):
        _, points, words = plain_words(group)
        ends = np.searchsorted(words.text, np.arange(1, len(group) + 1))
        text = np.insert(words.text, ends, np.arange(len(group)))
        code = np.insert(words.hash, ends, END)
        last = np.insert(points[words.end - 1] if len(points) else points, ends, 0)
        before, letter = np.zeros(len(code), np.uint64), np.zeros(len(code), np.int32)
        before[1:] = code[:-1]
        letter[1:] = mix(last[:-1].astype(np.uint64) + np.uint64(1)) % np.uint64(LETTERS - 1) + np.uint64(1)
        starts = np.concatenate([[0], ends[:-1] + np.arange(1, len(group))])
        before[starts], letter[starts] = 0, 0
        parts.append((text + first, code, before, letter))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _range_of(code: np.ndarray, ranges: int) -> np.ndarray:
    return ((code >> np.uint64(40)) * np.uint64(ranges) >> np.uint64(24)).astype(np.int64)


def _contexts(before: np.ndarray, letter: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Numbers of the contexts: the previous word's own, if it has one, else its letter's."""
    if not len(words):
        return letter
    which, before = _numbered(before)
    at = np.minimum(np.searchsorted(words, before), len(words) - 1)
    own = np.where(words[at] == before, at + LETTERS, -1)[which]
    return np.where(own < 0, letter, own).astype(np.int32)


def _numbered(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each hash among the distinct ones, and these; texts repeat most words, so few remain to sort or search."""
    found = pa.array(code).dictionary_encode()
    return found.indices.to_numpy(), found.dictionary.to_numpy()


def _pairs(code: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One number for each pair of word and context, which sort like the pairs, and the distinct words in order."""
    which, words = _numbered(code)
    order = np.argsort(words)
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    return rank[which] << 32 | context, words[order]


def _begins(pair: np.ndarray) -> np.ndarray:
    """Where each distinct pair begins among sorted ones."""
    return np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]]))


def _distinct(code: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts pairs of word and context, and where in it each distinct pair begins."""
    pair, _ = _pairs(code, context)
    order = np.argsort(pair)
    return order, _begins(pair[order])


def _tally(code: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of word and context in order, and how often each occurs."""
    pair, words = _pairs(code, context)
    pair.sort()  # several times faster than finding an order
    at = _begins(pair)
    n = np.diff(at, append=len(pair))
    pair = pair[at]
    return words[pair >> 32], (pair & 0xFFFFFFFF).astype(np.int32), n


def _gathered(batches: Iterator[pa.RecordBatch], words: np.ndarray | None) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Text, word and context of about ``TOKENS_AT_ONCE`` tokens at a time, after the first column's values of their texts.

    Without ``words`` that have a context, the previous word and its last letter come instead.
    """
    ids, parts, size = [], [], 0
    for batch in small_batches(batches):
        own = batch.column(0).to_pylist()
        for first, group in slices([t or "" for t in batch.column("text").to_pylist()]):
            text, code, before, letter = tokens(group)
            parts.append(((text + len(ids)).astype(np.int32), *((before, letter) if words is None else (code, _contexts(before, letter, words)))))
            ids += own[first : first + len(group)]
            size += len(text)
            if size > TOKENS_AT_ONCE:
                yield ids, *_joined(parts)
                ids, parts, size = [], [], 0
    if parts:
        yield ids, *_joined(parts)


def _joined(parts: list[tuple]) -> list[np.ndarray]:
    """The columns of all parts end to end; empties the list."""
    columns = list(zip(*parts, strict=True))
    parts.clear()
    return [np.concatenate(columns.pop(0)) for _ in range(len(columns))]


def _pieces(code: np.ndarray, *others: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Consecutive parts of about ``PAIRS_PER_ROW`` pairs, with all pairs of a word in the same part; at least one."""
    a = 0
    while True:
        b = a + PAIRS_PER_ROW
        b = int(np.searchsorted(code, code[b], "right")) if b < len(code) else len(code)
        yield code[a:b], *(x[a:b] for x in others)
        a = b
        if a == len(code):
            return


def _together(pieces: Iterable[list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
    """The pieces, joined end to end until they hold ``PAIRS_AT_ONCE`` pairs."""
    parts, size = [], 0
    for piece in pieces:
        parts.append(piece)
        size += len(piece[0])
        if size >= PAIRS_AT_ONCE:
            yield _joined(parts)
            size = 0
    if parts:
        yield _joined(parts)


def _count(docs: DataFrame, ranges: int, words: np.ndarray | None = None) -> DataFrame:
    """How often each word follows each context; without ``words``, a row for each previous word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, code, context in _gathered(batches, words):
            code, context, n = _tally(code, context)
            part, ends = _held(_range_of(code, ranges))
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), _cut(code, ends), _cut(context, ends), _cut(n.astype("<u4"), ends)],
                                             ["part", "code", "context", "n"])

    def summed(table: pa.Table) -> pa.Table:
        code, context, n = _columns(table)
        order, at = _distinct(code, context)
        n = np.add.reduceat(n[order].astype("<i8"), at)
        code, context = code[order[at]], context[order[at]]
        if words is None:
            return pa.table({"word": code.view("<i8"), "letter": context, "n": n})
        pieces = list(_pieces(code, context, n))
        return pa.table({"part": pa.array([table["part"][0].as_py()] * len(pieces), pa.int32()), "size": [int(p[2].sum()) for p in pieces]}
                        | {name: [p[i].tobytes() for p in pieces] for i, name in enumerate(("code", "context", "n"))})

    counted = docs.select("text").mapInArrow(run, "part int, code binary, context binary, n binary")
    return counted.groupBy("part").applyInArrow(
        summed, "word long, letter int, n long" if words is None else "part int, code binary, context binary, n binary, size long")


def _held(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges that hold words, and where each one's words begin, with the end; ``part`` ascends."""
    at = np.flatnonzero(np.diff(part, prepend=-1))
    return part[at], np.append(at, len(part))


def _cut(x: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array([x[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)], pa.binary())


def _columns(table: pa.Table | pa.RecordBatch, n: str = "<u4") -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("code", "<u8"), ("context", "<i4"), ("n", n))]


def _stored(table: DataFrame, name: str) -> DataFrame:
    """The table, written and read again; in small row groups, as Spark may hold all of a group at once."""
    path = scratch_path(table.sparkSession, name)
    table.write.option("parquet.block.size", 8 << 20).parquet(path)
    return table.sparkSession.read.parquet(path)


def _begin(docs: DataFrame, ranges: int) -> Totals:
    """The contexts, with the number of tokens in each, and the size of the corpus."""
    counted = _stored(_count(docs, ranges), "words")
    size, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = (F.col("n") >= OWN_CONTEXT * size) & (F.col("word") != 0)
    own = counted.where(frequent).toArrow()
    words, letters, n = (own[c].to_numpy() for c in ("word", "letter", "n"))
    order = np.argsort(words.view("<u8"))
    direct = np.zeros(LETTERS + len(words), np.int64)
    direct[LETTERS:] = n[order]
    for letter, rest in counted.where(~frequent).groupBy("letter").agg(F.sum("n")).collect():
        direct[letter] = rest
    return first_totals(words.view("<u8")[order], letters[order], direct, size, distinct)


def _next_round(counts: DataFrame, totals: Totals) -> Totals:
    """Seat all words given ``totals`` and sum up the tables that this gives; one row per context comes back."""
    names = [f"tables_{i}" for i in range(SAMPLES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros((SAMPLES, len(totals.direct) + 1))  # the root comes last
        for piece in _together(_columns(batch.slice(i, 1), "<i8") for batch in batches for i in range(batch.num_rows)):
            for to, (own, root) in zip(tables, Seating(*piece, totals).tables, strict=True):
                to[:-1] += own
                to[-1] += root
        at = np.flatnonzero(tables.any(0))
        yield pa.RecordBatch.from_pydict({"context": pa.array(at, pa.int32())} | dict(zip(names, tables[:, at], strict=True)))

    seated = counts.select("code", "context", "n").mapInArrow(run, ", ".join(["context int", *(f"{n} double" for n in names)]))
    sums = seated.groupBy("context").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    tables = np.zeros((SAMPLES, len(totals.direct) + 1))
    tables[:, sums["context"].to_numpy()] = [sums[n].to_numpy() for n in names]
    return next_totals(totals, tables[:, :-1], tables[:, -1])


def fit(docs: DataFrame, ranges: int) -> tuple[DataFrame, Totals, Totals]:
    """Learn from all texts: the counts of each range of words, in pieces of whole words, and the totals
    before and after the last round of seating. A null text counts as empty."""
    before = _begin(docs, ranges)
    counts = _stored(_count(docs, ranges, before.words), "counts")
    after = _next_round(counts, before)
    for _ in range(ROUNDS - 1):
        before, after = after, _next_round(counts, after)
    return counts, before, after


def score(docs: DataFrame, model: tuple[DataFrame, Totals, Totals], ranges: int) -> DataFrame:
    """Each text's number of tokens, how many of them training knew, and its log10 probabilities.

    Columns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. A null or empty text is one end
    token. Repeated rows are each scored; an empty table gives no rows. ``ranges`` is that of ``fit``.
    """
    counts, before, totals = model
    kind, words = docs.schema["doc_id"].dataType.simpleString(), totals.words
    usual = max(totals.size / ranges, FREQUENT * totals.size, 1)
    hot = counts.groupBy("part").agg(F.sum("size").alias("size")).where(F.col("size") > 2 * usual).select("part", F.ceil(F.col("size") / usual).cast("int").alias("copies"))
    copies = dict(sorted(map(tuple, hot.collect())))
    hot_parts, hot_copies = np.array([*copies, ranges]), np.array([*copies.values(), 1])
    schema = f"part long, flush long, ids array<{kind}>, sizes array<long>, code binary, context binary, n binary, place binary"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row with the ids of some texts, and one with their words in each range; both carry a number that a repeated task gives again."""
        for flush, (ids, text, code, context) in enumerate(_gathered(batches, words), TaskContext.get().partitionId() << 32):
            sizes = np.bincount(text, minlength=len(ids))
            yield pa.RecordBatch.from_arrays([pa.array([-1 - flush]), pa.array([flush]), pa.array([ids], ids_type), pa.array([sizes]),
                                              *[pa.nulls(1, pa.binary())] * 4], names)
            order, at = _distinct(code, context)
            first = np.append(at, len(order))
            code, context, place = code[order[at]], context[order[at]], text[order]
            part, ends = _held(_range_of(code, ranges))
            near = np.searchsorted(hot_parts, part)
            copy = (flush + (flush >> 32)) % np.where(hot_parts[near] == part, hot_copies[near], 1)
            yield pa.RecordBatch.from_arrays([
                pa.array(part + ranges * copy), pa.array(np.full(len(part), flush)), pa.nulls(len(part), ids_type), pa.nulls(len(part), pa.list_(pa.int64())),
                _cut(code, ends), _cut(context, ends), _cut(np.diff(first).astype("<u4"), ends), _cut(place, first[ends])], names)

    names = ["part", "flush", "ids", "sizes", "code", "context", "n", "place"]
    ids_type = pa.list_(to_arrow_type(docs.schema["doc_id"].dataType))

    def answer(asked: pa.Table, counted: pa.Table) -> pa.Table:
        """Sums over the tokens of each text that lie in this range."""
        if asked.num_rows == 0 or asked["part"][0].as_py() < 0:
            return asked.select(["flush", "ids", "sizes"]).append_column("found", pa.nulls(asked.num_rows, pa.binary()))
        questions = [_columns(asked.slice(i, 1)) for i in range(asked.num_rows)]
        answers = [(np.zeros(len(code), np.int64), np.zeros(len(code))) for code, _, _ in questions]
        done = [0] * len(questions)
        pieces = sorted((_columns(counted.slice(i, 1), "<i8") for i in range(counted.num_rows)), key=lambda piece: piece[0][0])
        seated = Seating(*_columns(counted.slice(0, 0), "<i8"), before)
        for piece in _together(pieces):
            seated = Seating(*piece, before)
            for i, (code, context, _) in enumerate(questions):
                a, b = done[i], np.searchsorted(code, piece[0][-1], "right")
                answers[i][0][a:b], answers[i][1][a:b] = seated.look_up(code[a:b], context[a:b], totals)
                done[i] = b
        made = []
        for i, ((code, context, n), (count, chance)) in enumerate(zip(questions, answers, strict=True)):
            a = done[i]  # words after the last known one
            count[a:], chance[a:] = seated.look_up(code[a:], context[a:], totals)
            at = np.frombuffer(asked["place"][i].as_py(), "<i4")
            place = np.flatnonzero(np.bincount(at))
            base = np.log10((count + 0.1) / (totals.size + 0.1 * (totals.distinct + 1)))
            sums = np.zeros(len(place), FOUND)
            sums["place"] = place
            for name, x in (("score", np.log10(chance)), ("base", base), ("known", count > 0)):
                sums[name] = np.bincount(at, np.repeat(x, n))[place]
            made.append(sums.tobytes())
        return asked.select(["flush", "ids", "sizes"]).append_column("found", pa.array(made, pa.binary()))

    def added(table: pa.Table) -> pa.Table:
        head = table.filter(table["ids"].is_valid())
        ids, sizes = head["ids"].combine_chunks().flatten(), head["sizes"].combine_chunks().flatten()
        found = np.frombuffer(b"".join(x for x in table["found"].to_pylist() if x), FOUND)
        total, base, known = (np.bincount(found["place"], found[c], minlength=len(ids)) for c in ("score", "base", "known"))
        return pa.table({"doc_id": ids, "n_tokens": sizes, "n_known": np.rint(known).astype(np.int64),
                         "train_tokens": np.full(len(ids), totals.size), "base_score": base, "score": total})

    copied = (counts.join(F.broadcast(hot), "part", "left")
              .select("*", F.explode(F.sequence(F.lit(0), F.coalesce("copies", F.lit(1)) - 1)).alias("copy"))
              .select((F.col("part").cast("long") + ranges * F.col("copy")).alias("part"), "code", "context", "n"))
    answers = (docs.select("doc_id", "text").mapInArrow(ask, schema).groupBy("part").cogroup(copied.groupBy("part"))
               .applyInArrow(answer, f"flush long, ids array<{kind}>, sizes array<long>, found binary"))
    return answers.groupBy("flush").applyInArrow(
        added, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def held_out() -> Column:
    """The tenth of the documents that the model does not learn from, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True))


def scored_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``score`` for all documents under a model of those that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    ranges = max(12, docs.count() // DOCUMENTS_PER_RANGE)
    scored = score(docs, fit(docs.where(~held_out()), ranges), ranges)
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
