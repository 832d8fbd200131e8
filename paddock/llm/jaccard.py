"""Exact similarity join of texts by their shingles (runs of five words), for groups of linked texts.

Two sets link when their Jaccard similarity is 0.8 or more. The work narrows in three steps:

1. Equal sets become one node. Half of each set's shingles (those with the smallest hashes) go to
   ranges by hash, and a set stays in play only if enough of that half occurs in other sets.
2. Any two linked sets share one of their first shingles. These alone, and a short table of bits for the whole
   set, go to groups named by the smallest node with the shingle, where they bound what two sets can share.
   Large groups are split into blocks that meet pair by pair.
3. Texts follow only to the groups where they may still link to another, and not to groups whose sets have all
   met before.
4. Within a group, index lists are read only as far as size and position still allow a link, and the
   overlaps of a set much like the one before are derived from that one's: lists of shingles that came
   are added and lists of shingles that went are taken off.

Groups report which sets belong together, never pairs.
"""

from __future__ import annotations

import secrets
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.segments import mix, plain_words, slices, spread
from paddock.llm.texts import HINT_BITS, small_batches, split_by_id, unused_name
from paddock.operators.graph import min_label_components
from paddock.session import scratch_path, shared_root

SHINGLE_WORDS = 5
#: Documents whose shingles share one range of hashes, on average.
DOCUMENTS_PER_RANGE = 4000
#: Shingles that a task gathers before it passes them on.
SHINGLES_AT_ONCE = 1_000_000
#: Stands for the owners of a shingle that several documents of a task have; so many documents a task gathers at most.
SHARED = (1 << 16) - 1
#: Sets of a group that are compared in one task with as many others.
BLOCK = 4096
#: Positions that a block of an index list covers.
POSITIONS = 8
_TURN = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: Iterable[str]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in lower case (A-Z); one for a text of 1 to 4 words."""
    for _, group in slices(texts):
        _, _, words = plain_words(group)
        ends = np.searchsorted(words.text, np.arange(len(group) + 1))
        code, h = np.zeros(len(words.hash), np.uint64), words.hash
        for k in range(SHINGLE_WORDS):
            code[: len(h) - k] = mix(code[: len(h) - k] * _TURN + h[k:]) if len(h) > k else 0
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            if b - a >= SHINGLE_WORDS:
                own = np.sort(code[a : b - SHINGLE_WORDS + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif b > a:
                short = np.full(1, b - a, np.uint64)
                for i in range(a, b):
                    short = mix(short * _TURN + h[i : i + 1])
                yield short
            else:
                yield np.zeros(0, np.uint64)


def digest(own: np.ndarray) -> int:
    """A signed 64-bit name for a set, the same for equal sets."""
    sums = [mix(own ^ _TURN).sum(keepdims=True), mix(own + _TURN).sum(keepdims=True) * _TURN]
    return int((sums[0] ^ sums[1]).view(np.int64)[0]) if len(own) else 0


def _profile(docs: DataFrame, ranges: int) -> DataFrame:
    """A row for each document (range null), and rows of shingles by range of hashes."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def gathered(rows: list) -> Iterator[pa.RecordBatch]:
        ids, nodes, sizes, halves = zip(*rows, strict=True)
        flush = secrets.randbits(39) << 24
        tokens = np.concatenate(halves)
        owner = np.repeat(np.arange(len(rows)), [len(x) for x in halves])
        order = np.argsort(tokens)
        tokens, owner = tokens[order], owner[order]
        first = np.concatenate([[True], tokens[1:] != tokens[:-1]]) if len(tokens) else np.zeros(0, bool)
        alone = first & np.append(first[1:], True)[: len(first)]
        here = np.bincount(owner[~alone], minlength=len(rows))
        owner = np.where(alone, owner, SHARED)[first]  # shared in this task already: one row stands for all
        tokens = tokens[first]
        part = ((tokens >> np.uint64(32)) & np.uint64(0xFFFFFF)) * np.uint64(ranges) >> np.uint64(24)
        order = np.argsort(part, kind="stable")
        tokens, owner = (tokens[order] & np.uint64(0xFFFFFFFF)).astype("<u4"), owner[order].astype("<u2")
        ends = np.searchsorted(part[order], np.arange(ranges + 1))
        full = np.flatnonzero(np.diff(ends)).tolist()
        n, m = len(rows), len(full)

        def pad(values: object, kind: pa.DataType) -> pa.Array:
            return pa.concat_arrays([pa.array(values, kind), pa.nulls(m, kind)])

        def tail(values: object, kind: pa.DataType) -> pa.Array:
            return pa.concat_arrays([pa.nulls(n, kind), pa.array(values, kind)])

        yield pa.RecordBatch.from_arrays([
            pa.concat_arrays([pa.array(ids), pa.nulls(m, pa.array(ids).type)]), pad(nodes, pa.int64()), pad(sizes, pa.int64()),
            pa.array([*range(flush, flush + n), *[flush] * m], pa.int64()), pad(here, pa.int64()), tail(full, pa.int32()),
            tail([tokens[ends[i] : ends[i + 1]].tobytes() for i in full], pa.binary()),
            tail([owner[ends[i] : ends[i + 1]].tobytes() for i in full], pa.binary())],
            ["doc_id", "node", "n_shingles", "ref", "here", "part", "tokens", "owners"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, seen = [], 0, set()
        for batch in small_batches(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc, own in zip(batch.column("doc_id").to_pylist(), shingle_sets(texts), strict=True):
                node = digest(own)
                half = own[: len(own) // 2 + 1] if node not in seen else own[:0]
                seen.add(node)
                rows.append((doc, node, len(own), half))
                size += len(half) + 1
                if size > SHINGLES_AT_ONCE or len(rows) == SHARED:
                    yield from gathered(rows)
                    rows, size, seen = [], 0, set()
        if rows:
            yield from gathered(rows)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, node long, n_shingles long, ref long, here long, part int, tokens binary, owners binary")


def _seen_elsewhere(table: pa.Table) -> pa.Table:
    """For each task, its documents once for every shingle of this range that another task's documents have too."""
    tokens = np.frombuffer(b"".join(table["tokens"].to_pylist()), "<u4")
    owners = [np.frombuffer(x, "<u2").astype(np.int64) for x in table["owners"].to_pylist()]
    refs = np.concatenate([np.where(x < SHARED, x + flush, -1) for x, flush in zip(owners, table["ref"].to_pylist(), strict=True)])
    order = np.argsort(tokens)
    tokens, refs = tokens[order], refs[order]
    new = np.concatenate([[True], tokens[1:] != tokens[:-1], [True]])
    refs = np.sort(refs[~(new[:-1] & new[1:]) & (refs >= 0)])
    ends = np.searchsorted(refs, (flushes := np.unique(refs >> 24 << 24)) + (1 << 24))
    own = [refs[a:b] - flush for flush, a, b in zip(flushes.tolist(), [0, *ends[:-1]], ends, strict=True)] if len(flushes) else []
    return pa.table({"flush": pa.array(flushes, pa.int64()), "seen": pa.array([x.astype("<i4").tobytes() for x in own], pa.binary())})


def _in_play(docs: pa.Table, elsewhere: pa.Table) -> pa.Table:
    """The sets of one task of which enough shingles also occur in other sets for a link to be possible."""
    place = docs["ref"].to_numpy() & ((1 << 24) - 1)
    there = sum((np.bincount(np.frombuffer(x, "<i4"), minlength=1 + place.max(initial=0)) for x in elsewhere["seen"].to_pylist()), np.zeros(1 + place.max(initial=0), np.int64))
    enough = docs["here"].to_numpy() + there[place] >= np.maximum(1, 0.24 * docs["n_shingles"].to_numpy())
    return pa.table({"node": docs["node"].filter(pa.array(enough))})


def _first_shingles(docs: DataFrame) -> DataFrame:
    """``node``, its size, packed text and parity bits, and the shingles among which it shares one with each set it links to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = [(digest(own), len(own), zlib.compress(text.encode()), parity_bits(own), own[: len(own) // 5 + 1].view(np.int64))
                    for text, own in zip(texts, shingle_sets(texts), strict=True) if len(own)]
            node, n, text, bits, first = zip(*rows, strict=True) if rows else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(n, pa.int64()), pa.array(text, pa.binary()), pa.array(bits, pa.binary()),
                                              pa.array(first, pa.list_(pa.int64()))], ["node", "n", "text", "bits", "first"])

    return docs.select("text").mapInArrow(run, "node long, n long, text binary, bits binary, first array<long>")


def parity_bits(own: np.ndarray) -> bytes:
    """Whether an odd number of a set's shingles falls on each of 64 or more places, two to four a shingle.

    A shingle that only one of two sets has changes one place, so the sets differ in at least as many shingles as
    their tables do in places.
    """
    size = 1 << max(6, (2 * len(own) - 1).bit_length())
    return np.packbits(np.bincount((own & np.uint64(size - 1)).astype(np.int64), minlength=size).astype(np.uint8) & 1).tobytes()


def _folded(bits: np.ndarray, width: int) -> np.ndarray:
    """Tables of parity bits as they would be with fewer places."""
    while bits.shape[1] > width:
        half = bits.shape[1] // 2
        bits = bits[:, :half] ^ bits[:, half:]
    return bits


def may_link(sizes: np.ndarray, firsts: list[np.ndarray], bits: list[bytes]) -> np.ndarray:
    """Which sets may link to another, judged by their sizes, first shingles (sorted) and parity bits.

    Common shingles up to where the first of two lists ends stand in both lists; beyond it there can only be as many
    as the set of that list has left. Linked sets differ in at most a ninth of their shingles together.
    """
    m = len(firsts)
    widths = np.array([len(b) for b in bits])
    place, tables = np.zeros(m, np.int64), {}
    for width in np.unique(widths).tolist():
        alike = np.flatnonzero(widths == width)
        place[alike] = np.arange(len(alike))
        tables[width] = np.frombuffer(b"".join(bits[i] for i in alike), np.uint8).reshape(-1, width)
    listed = np.array([len(f) for f in firsts])
    ends = np.array([f[-1] for f in firsts])
    token = np.unique(np.concatenate(firsts), return_inverse=True)[1]
    holder = np.repeat(np.arange(m), listed)[np.argsort(token, kind="stable")]
    count = np.bincount(token)
    begin, starts = np.cumsum(count) - count, np.cumsum(listed) - listed
    found = np.zeros(m, bool)
    for i in range(m):
        if found[i]:
            continue  # sets that may link only to this one find it themselves
        own = token[starts[i] : starts[i] + listed[i]]
        near, shared = np.unique(holder[spread(begin[own], count[own])], return_counts=True)
        beyond = np.where(ends[i] <= ends[near], sizes[i] - listed[i], sizes[near] - listed[near])
        near = near[(near != i) & (9 * (shared + beyond) >= 4 * (sizes[i] + sizes[near]))]
        close = []
        for width in np.unique(widths[near]).tolist():
            some = near[widths[near] == width]
            short = min(width, int(widths[i]))
            apart = np.bitwise_count(_folded(tables[width][place[some]], short) ^ _folded(tables[int(widths[i])][place[i] : place[i] + 1], short)).sum(1, dtype=np.int64)
            close.append(some[9 * apart <= sizes[i] + sizes[some]])
        near = np.concatenate(close) if close else near
        if len(near):
            found[near] = found[i] = True
    return found


def _arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The lists of a column as arrays that share its memory, without a Python object for every value."""
    return np.split(pc.list_flatten(column).to_numpy(), np.cumsum(pc.list_value_length(column).to_numpy())[:-1])


def _relatives(table: pa.Table) -> pa.Table:
    """The sets of one group that may link to another one there."""
    _, order = np.unique(table["node"].to_numpy(), return_index=True)
    chosen = table.take(pa.array(order))
    firsts = [x.view(np.uint64) for x in _arrays(chosen["first"])]
    return chosen.select(["node", "head", "a", "b"]).filter(pa.array(may_link(chosen["n"].to_numpy(), firsts, chosen["bits"].to_pylist())))


def linked_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the smallest index of the sets that it reaches through links."""
    m = len(sets)
    label = np.arange(m)
    by_size = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in by_size])
    values, token, count = np.unique(np.concatenate([sets[i] for i in by_size]), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(values))
    del values, count  # the lists of a large group take most of a worker's memory
    owner = np.repeat(np.arange(m, dtype=np.int32), sizes)
    order = np.lexsort((rank[token], owner))
    token = rank[token][order]  # each set's shingles, the rarest first
    starts = np.concatenate([[0], np.cumsum(sizes)])
    place = (np.arange(len(token)) - starts[owner]).astype(np.int32)
    index = np.argsort(token * m + owner)
    keys, holder = (token * m + owner)[index], owner[index]
    del index, order
    # The same lists once more in blocks of positions, so that entries too far back are never read.
    width = int(place.max(initial=0)) // POSITIONS + 1
    by_place = np.argsort(token * width + place // POSITIONS, kind="stable")
    blocks, block_holder, place = (token * width + place // POSITIONS)[by_place], owner[by_place], place[by_place]
    del by_place, owner

    def holders(tokens: np.ndarray) -> np.ndarray:
        """The sets on the tokens' lists."""
        a, b = np.searchsorted(keys, tokens * m), np.searchsorted(keys, tokens * m + m)
        return holder[spread(a, b - a)]

    base, overlaps = np.zeros(0, np.int64), np.zeros(m, np.int64)
    for i in range(1, m):
        n, own = sizes[i], token[starts[i] : starts[i + 1]]
        low = int(np.searchsorted(sizes, -(-4 * n // 5)))
        ahead = own[: n // 5 + 1]
        # A smaller set that links has its first common shingle in its first ninth.
        a, b = np.searchsorted(blocks, ahead * width), np.searchsorted(blocks, ahead * width + min(n // 9 // POSITIONS + 1, width))
        entry = spread(a, b - a)
        other = block_holder[entry]
        rest = np.minimum(np.repeat(n - np.arange(len(ahead)), b - a), sizes[other] - place[entry])
        if not ((other >= low) & (other < i) & (9 * rest >= 4 * (n + sizes[other]))).any():
            continue  # at these positions no list holds a set that could still overlap enough
        came, went = np.setdiff1d(own, base, assume_unique=True), np.setdiff1d(base, own, assume_unique=True)
        if len(came) + len(went) >= n:
            came, went, overlaps = own, own[:0], np.zeros(m, np.int64)
        overlaps = overlaps + np.bincount(holders(came), minlength=m) - np.bincount(holders(went), minlength=m)
        base = own
        common = overlaps[low:i]
        found = np.unique(label[by_size[low + np.flatnonzero(100 * common >= 80 * (n + sizes[low:i] - common))]])
        if len(found):
            found = np.append(found, label[by_size[i]])
            label[np.isin(label, found)] = found.min()
    return label


def _linked(table: pa.Table) -> pa.Table:
    """The sets of one group that link to others in it, each with the smallest node it reaches there."""
    nodes, order = np.unique(table["node"].to_numpy(), return_index=True)
    packed = table["text"].to_pylist()
    label = linked_sets(list(shingle_sets(zlib.decompress(packed[i]).decode() for i in order)))
    kept = np.bincount(label, minlength=len(label))[label] > 1
    return pa.table({"node": nodes[kept], "bunch": nodes[label[kept]]})


def _in_blocks(members: DataFrame) -> DataFrame:
    """Members (``head``, ``node``) of groups dealt to blocks, once for each pair of blocks (``a``, ``b``) they are in."""
    blocks = members.groupBy("head").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (members.join(blocks, "head").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("node", "head", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")))


def similar_groups(docs: DataFrame) -> DataFrame:
    """For every document its number of shingles and the smallest ``doc_id`` reachable by links.

    Texts without words (null, empty, white space) have no shingles and link to nothing. Rows with equal
    texts always belong together, repeated rows included. An empty table gives no rows. Sets are named by
    64-bit digests.
    """
    spark = docs.sparkSession
    shared_root(spark)
    path = scratch_path(spark, "shingles")
    _profile(docs, max(16, docs.count() // DOCUMENTS_PER_RANGE)).write.parquet(path)
    rows = spark.read.parquet(path)
    each = rows.where("part is null and n_shingles > 0").select("doc_id", "node", "n_shingles", "ref", "here")
    seen = rows.where("part is not null").select("part", "ref", "tokens", "owners").groupBy("part").applyInArrow(_seen_elsewhere, "flush long, seen binary")
    own = each.select(F.shiftleft(F.shiftright("ref", 24), 24).alias("flush"), "ref", "node", "n_shingles", "here")
    in_play = own.groupBy("flush").cogroup(seen.groupBy("flush")).applyInArrow(_in_play, "node long").distinct()
    nodes = each.groupBy("node").agg(F.min("doc_id").alias("first_doc")).checkpoint()

    wanted = nodes.join(in_play, "node").select("node", F.col("first_doc").alias("doc_id")).checkpoint()
    # A few documents in doubt do no harm here; only lists too long for the table of bits are joined.
    near, _ = split_by_id(docs.select("doc_id", "text"), wanted.select("doc_id"))
    if 16 * wanted.count() > HINT_BITS[1]:
        near = near.join(wanted, near["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi")
    sets = _first_shingles(near).checkpoint()
    first = sets.select("node", "n", F.posexplode("first").alias("place", "shingle"))
    # The smaller of two linked sets has their first common shingle in its first ninth.
    heads = (first.groupBy("shingle").agg(F.min("node").alias("head"), F.max("node").alias("last"), F.min(9 * F.col("place") - F.col("n")).alias("early"))
             .where("last > head and early <= 0").select("shingle", "head"))
    groups = _in_blocks(first.join(heads, "shingle").select("head", "node").distinct())
    related = (groups.join(sets.select("node", "n", "bits", "first"), "node").groupBy("head", "a", "b")
               .applyInArrow(_relatives, "node long, head long, a int, b int").checkpoint())
    # Sets that may link have met in every group they share. One where all of them come from the same other group is spared.
    home = related.groupBy("node").agg(F.min("head").alias("home"))
    needed = (related.join(home, "node").groupBy("head").agg(F.min("home").alias("home"), F.max("home").alias("other"))
              .where("home <> other or home = head").select("head"))
    bunches = (related.join(needed, "head").join(sets.select("node", "text"), "node").groupBy("head", "a", "b")
               .applyInArrow(_linked, "node long, bunch long").distinct())
    labels = min_label_components(bunches, "node", ["bunch"])
    named = nodes.join(labels, "node").groupBy("component").agg(F.min("first_doc").alias("component_id"))
    placed = nodes.join(labels, "node", "left").join(named, "component", "left").select("node", F.coalesce("component_id", "first_doc").alias("component_id"))
    full = each.join(placed, "node").select("doc_id", "n_shingles", "component_id")
    empty = rows.where("part is null and n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return full.unionByName(empty)


def similar_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``similar_groups`` of all documents."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that link, directly or not, to one with a smaller ``doc_id``.

    Of rows repeated with their id and text one stays. A null id counts as an id like others.
    """
    groups = similar_groups(docs).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("stays")).checkpoint()
    doubtful, sure = split_by_id(docs, groups.where("rows > 1 or not stays").select("doc_id"))
    name = unused_name(docs, "id")
    staying = groups.where("stays").select(F.col("doc_id").alias(name))
    chosen = doubtful.join(staying, doubtful["doc_id"].eqNullSafe(staying[name]), "left_semi").dropDuplicates(["doc_id", "text"])
    return sure.unionByName(chosen)
