"""Every stage of the corpus pipeline on empty tables, on nulls in any column and on clashing column names."""

import pytest

import corpus_pipeline

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars int, "
           "node long, ref int, rows int, part string, score double, kept boolean, __slot string, __id long")
FILTERS = [s for s in corpus_pipeline.STAGES if s[0] != "packed"]


def _rows():
    """Made-up documents: clean ones in one language, nulls, blanks, a very long text and repeated rows."""
    clean = [" ".join(f"{w}{chr(97 + i)}{chr(97 + k)}" for k in range(20) for w in ("stone", "river", "field")) for i in range(12)]
    long = " ".join(f"word{i}" for i in range(200_000))
    texts = [*clean, clean[3], None, "", " \n\t", "12 %", long]
    rows = [(i, t, "en" if t else None, None, None, *[None] * 8) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, clean[5], None, "x", 1, 1, 1, 1, "p", 0.5, True, "s", 2)]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_an_empty_table_gives_no_rows(spark, name, stage):
    assert stage(spark, spark.createDataFrame([], COLUMNS), "").count() == 0


@pytest.mark.parametrize("name,stage", FILTERS)
def test_filters_return_whole_rows_of_their_input(spark, name, stage):
    docs = spark.createDataFrame(_rows(), COLUMNS)
    kept = stage(spark, docs, "")
    assert kept.schema.simpleString() == docs.schema.simpleString()
    found = [tuple(r) for r in kept.collect()]
    assert found and set(found) <= set(_rows())
    assert {1, 2, 4} <= {r[0] for r in found}  # clean and without copies


def test_every_row_is_packed(spark):
    rows = _rows()
    packed = corpus_pipeline.packed(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert {r.doc_id for r in packed} == {r[0] for r in rows}
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)
