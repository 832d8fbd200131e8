"""Similarity join, quality rules, scoring, licenses and languages against brute-force versions."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paddock.llm import jaccard, language, licenses, quality, scoring, seating

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def near_copies():
    """Made-up texts in groups of edited copies, with nulls, blanks and repeated texts."""
    rng, texts = random.Random(5), [None, "", " \n", "A b", "a B", "a b c"]
    vocabulary = [f"w{i}" for i in range(300)]
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 5, 8, 30, 120]))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy[rng.randint(0, 2):] if len(copy) > 5 else copy))
    return texts


def test_groups_are_the_components_of_all_pairs(spark):
    rows = [(i * 3, t) for i, t in enumerate(near_copies())]
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for i, t in rows}
    reach = {i: i for i in sets}
    for _ in range(10):
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    reach[a] = reach[b] = min(reach[a], reach[b])
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, node int, ref int").repartition(4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs).collect()} == {i: (len(sets[i]), reach[i]) for i in sets}
    kept = jaccard.one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(reach.values())


def test_near_copies_without_an_id_are_linked(spark):
    base = [f"w{i}" for i in range(90)]
    docs = spark.createDataFrame([(None, " ".join([*base, "end"])), (7, " ".join(base)), (8, "another text")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in jaccard.similar_groups(docs).collect()} == {(None, 7), (7, 7), (8, 8)}
    assert {r.doc_id for r in jaccard.one_of_each(docs).collect()} == {7, 8}


def test_shingle_lists_are_read_in_place():
    lists = pa.array([[1, 2], [3]], pa.list_(pa.int64()))
    held = np.frombuffer(lists.values.buffers()[1], np.int64)
    assert all(np.shares_memory(x, held) for x in jaccard._arrays(pa.chunked_array([lists])))
    more = pa.chunked_array([lists, pa.array([[], [-1]], pa.list_(pa.int64()))])
    assert [x.tolist() for x in jaccard._arrays(more.slice(1))] == [[3], [], [-1]]


def test_sets_of_a_group_that_may_link_are_found_once_each_though_rows_repeat():
    sets = [np.sort(np.random.default_rng(i).integers(0, 2**64, 40, dtype=np.uint64)) for i in (1, 1, 2)]
    sets[1] = np.sort(np.append(sets[1][:-1], np.uint64(5)))  # one shingle differs
    rows = [(node, 40, jaccard.parity_bits(own), own.view(np.int64), 7, 0, 0) for node, own in ((30, sets[0]), (10, sets[1]), (20, sets[2]), (30, sets[0]))]
    names = ["node", "n", "bits", "first", "head", "a", "b"]
    assert jaccard._relatives(pa.table(dict(zip(names, map(list, zip(*rows)))))).to_pydict() == {"node": [10, 30], "head": [7, 7], "a": [0, 0], "b": [0, 0]}


def test_parity_bits_never_overstate_a_difference():
    rng = np.random.default_rng(3)
    for n in (1, 20, 400):
        a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        b = np.unique(np.concatenate([a[n // 9 :], rng.integers(0, 2**63, n // 3).astype(np.uint64)]))
        x, y = (np.frombuffer(jaccard.parity_bits(s), np.uint8)[None] for s in (a, b))
        width = min(x.shape[1], y.shape[1])
        apart = int(np.bitwise_count(jaccard._folded(x, width) ^ jaccard._folded(y, width)).sum())
        assert 0 <= apart <= len(np.setxor1d(a, b)) and (n < 20 or apart > 0)


def test_group_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 8)
    base = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join([*base, f"x{i}"])) for i in range(40)], "doc_id long, text string")
    assert {r.component_id for r in jaccard.similar_groups(docs).collect()} == {0}


def _measures(text):
    w = WORD.findall(text)
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    windows = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)}
    starts, covered, longest = defaultdict(list), set(), 0
    for i in range(len(w) - quality.LEAST_REPEAT + 1):
        for j in starts[tuple(w[i:i + quality.LEAST_REPEAT])]:
            n = quality.LEAST_REPEAT
            while i + n < len(w) and w[i + n] == w[j + n]:
                n += 1
            longest = max(longest, n)
            covered |= {*range(i, i + n), *range(j, j + n)}
        starts[tuple(w[i:i + quality.LEAST_REPEAT])].append(i)
    return [len(w), sum(map(len, w)), sum(c in quality.SYMBOLS for c in text), again, len(repeated), len(covered), longest]


def test_quality_measures():
    rng = random.Random(3)
    texts = ["", "\n", " \n x\n x\n x", "a\r\na\r\na", "a b c" * 50, "q " * 300]
    texts += ["".join(rng.choice(["a", "b", "c", "dd", " ", " ", "\n", "\x0b", "#", "é"]) for _ in range(rng.randint(0, 400))) for _ in range(150)]
    found = quality.text_measures(texts)
    assert [[int(v[i]) for v in found.values()] for i in range(len(texts))] == [_measures(t) for t in texts]


def test_quality_verdicts(spark):
    clean = " ".join(f"word{i}" for i in range(400))
    passage = " ".join(f"p{i}" for i in range(250))
    rows = [(1, None), (2, clean), (3, "a b " * 100), (4, f"{passage} {clean} {clean[:900]} {passage}"), (5, clean)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.base_failed, r.kept) for r in quality.quality_rules(docs).collect()} == {
        1: (True, False), 2: (False, True), 3: (True, False), 4: quality_of_four(rows[3][1]), 5: (False, True)}
    assert quality.good_texts(docs).columns == docs.columns


def quality_of_four(text):
    n, *_, repeat_words, covered, longest = _measures(text)
    failed = 100 * repeat_words > 50 * n
    return failed, not failed and covered <= quality.MOST_COVERED * n and longest <= quality.LONGEST_REPEAT


def test_each_limit_on_repeated_passages_rejects_texts_that_pass_the_simple_counts():
    def fresh(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    thrice = " ".join(f"{fresh('p', 150)} {fresh(x, 183)}" for x in "abc")
    many_short = " ".join(f"{fresh(x, 40)} {fresh(x + 'own', 120)} {fresh(x, 40)}" for x in "abcde")
    one_long = f"{fresh('p', 120)} {fresh('a', 2000)} {fresh('p', 120)}"
    heading = f"{fresh('p', 20)} {fresh('a', 400)} {fresh('p', 20)}"
    m = quality.text_measures([thrice, many_short, one_long, heading, fresh("a", 400)])
    failed, kept = quality.verdicts(m)
    assert not failed.any()
    assert m["repeat_longest"][1] <= quality.LONGEST_REPEAT and m["repeat_covered"][2] <= quality.MOST_COVERED * m["n_words"][2]
    assert kept.tolist() == [False, False, False, True, True]


def test_scores_count_every_token_and_beat_single_words(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    tokens = {r.doc_id: [*words(r.text), None] for r in rows}
    train = Counter(w for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in own)
    size, distinct = sum(train.values()), len(train)
    found = scoring.scored_corpus(spark, sf).collect()
    assert len(found) == len(rows)
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in train for w in own), size)
        assert r.base_score == pytest.approx(sum(math.log10((train[w] + 0.1) / (size + 0.1 * (distinct + 1))) for w in own))
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_model_probabilities_add_up_to_one(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["a b a c", "b a b", None, "c a b a"])], "doc_id long, text string")
    counts, before, totals = scoring.fit(docs, 1)
    row = counts.first()
    own = seating.Seating(*(np.frombuffer(row[c], t) for c, t in (("code", "<u8"), ("context", "<i4"), ("n", "<i8"))), before)
    codes = np.append(own.words, np.uint64(12345))  # all known words and an unknown one
    assert len(totals.words) == 3
    for context in range(len(totals.direct)):
        assert own.look_up(codes, np.full(len(codes), context), totals)[1].sum() == pytest.approx(1, abs=1e-4)


def seated_one_by_one(customers: int, weight: float, moves: int) -> float:
    """Mean number of tables when single customers leave and are seated again, many times over."""
    rng, tables, seen = np.random.default_rng(7), [1] * customers, 0
    for move in range(-moves // 5, moves):  # the first fifth only leads away from the start
        at = rng.choice(len(tables), p=np.array(tables) / customers)
        tables[at] -= 1
        tables = [t for t in tables if t]
        pull = np.array([*(t - seating.DISCOUNT for t in tables), weight])
        at = rng.choice(len(pull), p=pull / pull.sum())
        tables = [*tables, 1] if at == len(tables) else [t + (i == at) for i, t in enumerate(tables)]
        seen += len(tables) * (move >= 0)
    return seen / moves


def test_tables_of_many_dishes_are_drawn_as_for_each_alone():
    rng = np.random.default_rng(4)
    customers, weight, chance = rng.integers(0, 100, 500), 10 ** rng.uniform(-6, 4, 500), rng.random(500)
    alone = [seating.draw_tables(customers[i : i + 1], weight[i : i + 1], chance[i : i + 1])[0] for i in range(500)]
    assert seating.draw_tables(customers, weight, chance).tolist() == alone


@pytest.mark.parametrize(("customers", "weight", "mean"), [(2, 1.0, 0), (8, 0.3, 0), (30, 1.0, 2.44), (90, 6.0, 0)])
def test_tables_are_as_many_as_when_reseating_single_customers(customers, weight, mean):
    chance = (np.arange(5000) + 0.5) / 5000
    drawn = seating.draw_tables(np.full(5000, customers), np.full(5000, weight), chance).mean()
    assert drawn == pytest.approx(seated_one_by_one(customers, weight, 30000), rel=0.06)
    assert not mean or drawn == pytest.approx(mean, abs=0.01)


def test_looking_up_words_prepares_no_table_of_all_contexts():
    words, letters = np.arange(1, 1001, dtype=np.uint64), np.arange(1000) % (seating.LETTERS - 1) + 1
    begun = seating.first_totals(words, letters, np.arange(seating.LETTERS + 1000), 600_000, 5000)
    totals = seating.next_totals(begun, np.stack([begun.tables[0], begun.tables[0] / 2]), np.array([40.0, 20.0]))
    for sample, tables in enumerate(totals.tables):
        now = seating.level(totals, sample)
        assert np.shares_memory(now.tables, tables) and len(now.customers) == seating.LETTERS
        arrived = [totals.direct[i] + tables[seating.LETTERS:][letters == i].sum() for i in range(seating.LETTERS)]
        assert now.customers == pytest.approx(seating.STRENGTH + np.array(arrived))


def test_only_distinct_words_are_sorted_and_searched(monkeypatch):
    rng = np.random.default_rng(2)
    words = np.sort(rng.integers(1, 2**64, 300, dtype=np.uint64))  # more than half of them beyond the signed numbers
    code, letter = words[rng.integers(0, 300, 20_000)], rng.integers(0, seating.LETTERS, 20_000).astype(np.int32)
    searched, search = [], np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda a, v, *rest: searched.append(len(v)) or search(a, v, *rest))
    own = scoring._contexts(code, letter, words[::2])
    assert searched == [300]
    place = {w: i + seating.LETTERS for i, w in enumerate(words[::2].tolist())}
    assert own.tolist() == [place.get(w, x) for w, x in zip(code.tolist(), letter.tolist(), strict=True)]
    assert scoring._contexts(code, letter, words[:0]).tolist() == letter.tolist()

    counted = sorted(Counter(zip(code.tolist(), own.tolist(), strict=True)).items())
    assert [((w, c), n) for w, c, n in zip(*(x.tolist() for x in scoring._tally(code, own)), strict=True)] == counted
    order, at = scoring._distinct(code, own)
    assert list(zip(code[order[at]].tolist(), own[order[at]].tolist(), strict=True)) == [pair for pair, _ in counted]


def test_counts_are_stored_in_small_rows_and_seated_together(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 60), i -> concat('w', i * (id + 1) % 9973))) AS text")
    model = scoring.fit(docs, 1)
    sizes = [len(r["context"]) // 4 for r in model[0].collect()]
    assert sum(sizes) > 10_000 and max(sizes) < 6000  # all pairs of a word, here at most 300, stay together
    found = {r.doc_id: r.score for r in scoring.score(docs, model, 1).collect()}
    split = {r.doc_id: r.score for r in scoring.score(docs, scoring.fit(docs, 7), 7).collect()}
    assert split == pytest.approx(found, rel=1e-5)


def test_scores_equal_those_of_plain_formulas_for_any_number_of_ranges(spark, monkeypatch):
    monkeypatch.setattr(scoring, "FREQUENT", 0.01)
    texts = ["the cat sat on the mat", "the cat ate the rat " * 30, None, "", "a rat sat", "on the mat the cat sat", "unseen words here"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    model = scoring.fit(docs.where("doc_id < 6"), 1)
    found = {r.doc_id: r.score for r in scoring.score(docs, model, 1).collect()}
    monkeypatch.setattr(scoring, "PAIRS_AT_ONCE", 3)
    split = {r.doc_id: r.score for r in scoring.score(docs.repartition(3), scoring.fit(docs.where("doc_id < 6"), 7), 7).collect()}
    assert split == pytest.approx(found, rel=1e-5)

    row, totals = model[0].first(), model[2]
    own = seating.Seating(*(np.frombuffer(row[c], t) for c, t in (("code", "<u8"), ("context", "<i4"), ("n", "<i8"))), model[1])
    d, strength = seating.DISCOUNT, seating.STRENGTH
    for i, text in enumerate(texts):
        _, codes, before, letters = (x.tolist() for x in scoring.tokens([text or ""]))
        total = 0
        for code, last, letter in zip(codes, before, letters, strict=True):
            chances = []
            for s, (pairs, middle, root) in enumerate(own.samples):
                tables = totals.tables[s]
                word = own.words.tolist().index(code) if code in own.words else None
                left = root[word] if word is not None else 0
                p = (left + (strength + d * totals.root_tables[s]) / (totals.distinct + 1)) / (strength + tables[:seating.LETTERS].sum())
                sent = totals.direct[letter] + sum(t for t, x in zip(tables[seating.LETTERS:], totals.letters, strict=True) if x == letter)
                left = dict(zip(own.middle.tolist(), middle, strict=True)).get(word * seating.LETTERS + letter, 0) if word is not None else 0
                p = (left + (strength + d * tables[letter]) * p) / (strength + sent)
                if last in totals.words:
                    context = seating.LETTERS + totals.words.tolist().index(last)
                    left = dict(zip(own.pairs.tolist(), pairs, strict=True)).get(word * own.contexts + context, 0) if word is not None else 0
                    p = (left + (strength + d * tables[context]) * p) / (strength + totals.direct[context])
                chances.append(p)
            total += math.log10(sum(chances) / len(chances))
        assert found[i] == pytest.approx(total, rel=1e-4)


def test_scoring_of_empty_tables_and_long_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    docs = spark.createDataFrame([(1, "a b"), (2, None), (2, None), (None, "word " * 300_000)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_tokens) for r in scoring.score(docs, scoring.fit(empty, 2), 2).collect())
    assert found == [(0, 300_001), (1, 3), (2, 1), (2, 1)]
    assert scoring.score(empty, scoring.fit(docs, 2), 2).count() == 0


def test_licenses(spark):
    notice = licenses.TEMPLATES["Apache-2.0"]
    texts = [None, "", "plain words " * 50, f"x y. {notice} The end of the version", "released under the MIT license! " * 2,
             "Licensed under the Apache Software License, version 2.0", "version license apache the under licensed"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: {x.license for x in r.licenses} for r in licenses.scan_licenses(docs).collect()}
    assert found == {0: set(), 1: set(), 2: set(), 3: {"Apache-2.0"}, 4: {"MIT"}, 5: {"Apache-2.0"}, 6: set()}


def test_notices_of_other_licenses_are_not_taken_for_a_similar_one():
    permission = "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation"
    others = ["Released under the BSD License.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC 3.0.", permission,
              "This work is licensed under the GNU General Public License, version 2.",
              "This work is licensed under the GNU Lesser General Public License, version 3.",
              "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
              "Licensed under the Apache License, Version 1.1.", licenses.TEMPLATES["GPL-header"].replace("GNU", "GNU Affero")]
    assert licenses.find_licenses(others) == [[] for _ in others]
    same = ["This work is licensed under the GNU General Public License, version 3.0.", "This work is licensed under the GNU General Public License v3",
            *licenses.TEMPLATES.values()]
    found = [{m.license for m in x} for x in licenses.find_licenses(same)]
    assert found[:2] == [{"GPL-3.0"}] * 2
    assert all(name in x for name, x in zip(licenses.TEMPLATES, found[2:], strict=True))


def test_every_notice_of_a_license_is_found_with_its_place():
    for name in ("MIT", "MIT-permission", "Apache-2.0-header", "BSD"):
        notice = licenses.TEMPLATES[name]
        n = len(notice.split())
        for gap in (0, 1, 300):
            code = " ".join(f"code{i}" for i in range(gap))
            (found,) = licenses.find_licenses([f"{notice} {code} " * 4], {name: notice})
            assert found == [(name, 1.0, k * (n + gap), k * (n + gap) + n - 1) for k in range(4)]
    close = "released under MIT license " * 3
    assert [m[2:] for m in licenses.find_licenses([close])[0]] == [(0, 3), (4, 7), (8, 11)]


def test_notice_with_as_many_changed_words_as_the_coverage_allows():
    changed = {"program", "redistribute", "modify", "under", "published"}  # each stands once in the template
    notice = " ".join("other" if w in changed else w for w in licenses.TEMPLATES["GPL-header"].split())
    (found,) = licenses.find_licenses([notice])
    assert [(m.license, m.coverage) for m in found] == [("GPL-header", pytest.approx(23 / 28))]


def test_patience_alignment_rises_on_both_sides():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.randrange(12) for _ in range(rng.randint(0, 14))] for _ in range(2))
        pairs = licenses.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:], strict=False))
    assert licenses.align(list("abcdef"), list("abcdef")) == [(i, i) for i in range(6)]


def test_languages_of_documents_not_learned_from(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    found = language.identified_corpus(spark, sf).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_training_sees_passages_from_all_over_a_long_text(spark):
    long = "".join(chr(97 + i * i % 26) + "é😀"[i % 2] for i in range(2503))
    rows = spark.createDataFrame([(0, "short text"), (1, long)], "i int, text string").select("i", language.example_passages().alias("cut"))
    starts = [(len(long) - language.EXAMPLE_CHARS) * k // (language.EXAMPLES - 1) for k in range(language.EXAMPLES)]
    assert dict(map(tuple, rows.collect())) == {0: "short text", 1: "".join(long[a : a + language.EXAMPLE_CHARS] for a in starts)}


def test_training_counts_repeated_rows_once_and_keeps_to_its_bound(spark, monkeypatch):
    monkeypatch.setattr(language, "DOCUMENTS_PER_LANGUAGE", 40)
    monkeypatch.setattr(language, "train", lambda texts, labels: Counter(labels))
    docs = spark.createDataFrame([(1, "the same row", "en")] * 300 + [(i, f"und die {i}", "de") for i in range(2, 2000)] + [(None, "no id", "fr")],
                                 "doc_id long, text string, lang string")
    assert language.fit(docs, F.lit(True)) == {"en": 1, "de": 40}


def test_text_without_letters_has_no_language(spark):
    model = language.train(["the of and to"] * 20 + ["der die das und"] * 20, ["en"] * 20 + ["de"] * 20)
    docs = spark.createDataFrame([(1, None), (2, "12 %"), (3, "of the and"), (4, "und die")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()} == {1: "und", 2: "und", 3: "en", 4: "de"}
    assert language.fit(docs.limit(0).selectExpr("*", "'en' AS lang"), docs.doc_id > 0).predict(["x"])[0] == ["und"]


def test_text_in_an_untaught_language_goes_when_two_are_taught(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet").where("length(text) > 300 AND lang IN ('en', 'fr', 'de')").select("doc_id", "text", "lang")
    rng = random.Random(6)
    junk = [(-i, " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(80)), None) for i in range(1, 21)]  # made up for the test
    table = docs.withColumn("lang", F.expr("nullif(lang, 'de')")).union(spark.createDataFrame(junk, docs.schema))
    kept = {r.doc_id for r in language.recognised(table).collect()}
    ids = {name: {r.doc_id for r in docs.where(F.col("lang") == name).collect()} for name in ("en", "fr", "de")}
    assert all(len(ids[name] & kept) > 0.97 * len(ids[name]) for name in ("en", "fr"))
    assert len(ids["de"] & kept) < 0.05 * len(ids["de"])
    assert min(kept) >= 0


def test_one_row_stays_of_repeated_ones(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(2, text, "a"), (2, text, "b"), (5, text, "c"), (7, "other words here", "d"), (None, "no id on this row", "e")],
                                 "doc_id long, text string, slot string")
    kept = jaccard.one_of_each(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "no id on this row"), (2, text), (7, "other words here")]


def test_words_are_dealt_to_ranges_of_few_documents(spark, tmp_path, monkeypatch):
    """A task holds all counts of a range and all questions to it, so a range must not stand for many documents."""
    spark.range(24_000).selectExpr("id AS doc_id", "concat('made up ', id % 7) AS text").write.parquet(f"{tmp_path}/documents.parquet")
    dealt, fit = [], scoring.fit
    monkeypatch.setattr(scoring, "fit", lambda docs, ranges: dealt.append(ranges) or fit(docs, ranges))
    found = scoring.scored_corpus(spark, str(tmp_path))
    assert 24_000 / dealt[0] <= 2000 and found.count() == 24_000
