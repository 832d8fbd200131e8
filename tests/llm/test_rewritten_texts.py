"""Shared lines, repeated passages and moved middles against plain versions, all texts made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from paddock.llm import infill, lines, periods
from paddock.llm.segments import plain_words

BLANK = " \t\n\v\f\r"
COLUMNS = "doc_id long, text string, version int, dropped string, line string, key string, runs int"


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "a", "b", "c", 2) for r in rows], COLUMNS).repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


# -- lines of many documents ---------------------------------------------------------------

def kept_lines(rows, least=20, documents=3):
    """Each row's text without shared lines, found with plain dictionaries."""
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[lower(line.strip(BLANK))].add(-1 if doc is None else doc)
    out = []
    for doc, text in rows:
        own = (text or "").split("\n")
        stay = []
        for line in own:
            key = lower(line.strip(BLANK))
            shared = len(key) >= least and len(holders[key]) >= documents
            if not shared or max(holders[key]) == (-1 if doc is None else doc):
                stay.append(line)
        out.append((doc, "\n".join(stay), len(own), len(own) - len(stay)))
    return out


def shared_line_rows():
    menu, notice = "Home | News | Contact | About us", "\tÜber uns und alle anderen Seiten \r"
    rng = random.Random(3)
    rows = [(None, menu), (None, ""), (0, None), (1, ""), (2, "\n\n"), (3, "short line\nshort line"), (4, f"{menu}\n{menu}"), (5, "short line\nx"), (6, "short line")]
    rows += [(i, "\n".join(rng.choice([menu, menu.upper(), f"  {menu} ", notice, notice.upper(), "exactly 20 characters", "nineteen characters", f"only here {i} and nowhere else"])
                           for _ in range(rng.randrange(1, 9)))) for i in range(7, 40)]
    return [*rows, rows[9], (50, "\n".join([menu, *(f"line number {i} of a very long text" for i in range(30_000)), menu]))]


def test_shared_lines_stay_only_in_the_last_document(spark):
    rows = shared_line_rows()
    found = lines.drop_common_lines(table(spark, rows)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(kept_lines(rows), key=str)
    assert any(r.n_dropped for r in found)


def test_a_line_of_most_documents_and_rare_ones_are_found_alike(spark, monkeypatch):
    rows = shared_line_rows()
    monkeypatch.setattr(lines, "FREQUENT", 1.0)
    found = lines.drop_common_lines(table(spark, rows), 10, 2).collect()
    assert sorted(map(tuple, found), key=str) == sorted(kept_lines(rows, 10, 2), key=str)


# -- repeated passages -----------------------------------------------------------------------

def smaller_endings(letters):
    """Distance from each place to the next smaller ending of the list."""
    n = len(letters)
    return [next((j for j in range(i + 1, n) if letters[j:] < letters[i:]), n) - i for i in range(n)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=30))
def test_longest_lyndon_words(letters):
    assert periods.lyndon_lengths(letters) == smaller_endings(letters)


def all_runs(words, repeats=4, least=6):
    """Runs by trying every period from the shortest on."""
    found = {}
    for q in range(1, len(words)):
        start = None
        for i in range(len(words) - q + 1):
            same = i < len(words) - q and words[i] == words[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i - start + q >= max(least, repeats * q):
                    found.setdefault((start, i - start + q), q)
                start = None
    return sorted((s, q, n) for (s, n), q in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.sampled_from("abcD"), max_size=12), st.integers(1, 9)), max_size=5), st.sampled_from([(4, 6), (3, 4)]))
def test_runs_are_those_of_every_period(parts, limits):
    texts = [" ".join(w for own, n in parts[i:] for w in own * n) for i in range(len(parts) + 1)]
    _, _, words = plain_words(texts, lower=False)
    found = periods.find_runs(words, len(texts), *limits).tolist()
    assert [tuple(r) for r in found] == [(i, *r) for i, t in enumerate(texts) for r in all_runs(t.split(), *limits)]


def test_fewer_than_three_repetitions_are_refused():
    with pytest.raises(ValueError):
        periods.find_runs(plain_words(["a a"], lower=False)[2], 1, 2, 6)


def test_repetitions_go_and_runs_are_reported(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "x y z"), (5, "go on " * 4), (6, "Go on go on go on go on\tgo\n\non end"), (7, "ha " * 5), (8, "ha " * 6 + "end"),
            (9, "one two three " * 40_000 + "end"), (None, "ha " * 7), (5, "go on " * 4)]
    found = {r.doc_id: r for r in periods.collapse_runs(table(spark, rows)).collect()}
    assert {i: r.text for i, r in found.items()} == {
        1: "", 2: "", 3: "", 4: "x y z", 5: "go on", 6: "Go on go end", 7: "ha ha ha ha ha", 8: "ha end", 9: "one two three end", None: "ha"}
    assert [tuple(x) for x in found[6].runs] == [(1, 9, 2)] and [tuple(x) for x in found[9].runs] == [(0, 120_000, 3)]


def test_digests_of_runs(spark):
    text = "a a a a a a b " * 4 + "end"
    found = periods.run_digests(table(spark, [(1, text), (2, None)])).collect()
    one, none = sorted(found, key=lambda r: r.doc_id)
    runs = all_runs(text.split())
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (5, 0, 28, 7, 4000) and len(runs) == 5
    assert one.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, q, n in runs).encode()).hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b end").hexdigest()
    assert tuple(none)[:6] == (2, 0, None, None, None, None) and none.runs_sha256 == none.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


# -- moved middles -----------------------------------------------------------------------------

@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("<>PSM aé\n\U0001f600"), max_size=12), st.lists(st.integers(0, 2**32 - 1), min_size=4, max_size=4))
def test_the_text_comes_back(text, numbers):
    made = infill.rearrange(text, numbers, regex.compile("(.)*", regex.DOTALL))
    assert infill.restore(made.text, made.form) == text and made.units == len(text)
    marked = any(m in text for m in ("<P>", "<S>", "<M>"))
    assert (made.form == "plain") == (not text or marked or numbers[2] % 100 >= 90)
    if made.form != "plain":
        first, last = sorted(x % (len(text) + 1) for x in numbers[:2])
        assert (made.prefix, made.middle) == (first, last - first)
        assert made.text.endswith(f"<M>{text[first:last]}")
        assert made.text.startswith(f"<S>{text[last:]}<P>" if made.form == "spm" else f"<P>{text[:first]}<S>")


def test_documents_are_rearranged_alike_however_dealt(spark):
    rows = [(None, "no id"), (1, None), (2, ""), (3, "a <S> b"), (4, "x" * 500_000), *((i, f"text {i}\nends") for i in range(5, 300))]
    one, two = ({r.doc_id: tuple(r) for r in infill.fill_in_middle(t).collect()} for t in (table(spark, rows), table(spark, rows).repartition(7)))
    assert one == two and len(one) == len(rows)
    assert {r[2] for r in one.values()} == {"plain", "psm", "spm"}
    assert all(infill.restore(r[1], r[2]) == (dict(rows)[i] or "") for i, r in one.items())


def test_cuts_keep_larger_units_whole(spark):
    docs = table(spark, [(i, "one  two three\nfour ") for i in range(60)])
    for r in infill.fill_in_middle(docs, unit=r"\S+\s*|\s+").where("form <> 'plain'").collect():
        assert r.n == 4 and r.prefix_chars in (0, 5, 9, 15, 20) and r.prefix_chars + r.middle_chars in (0, 5, 9, 15, 20)


def test_units_that_miss_characters_are_refused():
    with pytest.raises(ValueError):
        infill.rearrange("a b", [0, 0, 0, 0], regex.compile("([a-z])*"))


@pytest.mark.parametrize("rewrite", [lines.drop_common_lines, periods.collapse_runs, infill.fill_in_middle])
def test_an_empty_table_gives_no_rows(spark, rewrite):
    assert rewrite(spark.createDataFrame([], COLUMNS)).count() == 0
