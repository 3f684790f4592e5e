"""Fill-in-the-middle examples against slices of plain strings, and back to the text."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sortiekit.llm.fill_in_middle import fill_in_middle, restored_text

TEXTS = [None, "", "a", "é𝒳\n\r\n b", "costs $1 \\ or \\$2", "has a <P> mark", "x<S", "P>y<", "ab " * 70_000 + "𝒳", "same", "same"]


@pytest.fixture(scope="module")
def made(spark):
    rows = [(i // 2 if i < 300 else None, TEXTS[i % len(TEXTS)], "a column named like an inner one", 1) for i in range(330)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string, row int")
    return rows, fill_in_middle(docs).withColumn("back", restored_text(F.col("example.text"), F.col("example.form"))).collect()


def test_parts_are_slices_in_the_order_of_the_form(made):
    rows, found = made
    assert found[0].__fields__ == ["doc_id", "text", "n", "row", "example", "back"] and len(found) == len(rows)
    for row in found:
        text, (n, form, a, m, new) = row.text or "", row.example
        assert n == len(text) and row.back == text and row.n.startswith("a column")
        if form == "plain":
            assert new == text and a is None and m is None
            continue
        prefix, middle, suffix = text[:a], text[a : a + m], text[a + m :]
        assert new == (f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
    forms = Counter(row.example.form for row in found if row.text and "<P>" not in row.text)
    assert forms["psm"] > 3 * forms["spm"] > 0 < forms["plain"] < 60
    assert all(row.example.form == "plain" for row in found if not row.text or "<P>" in row.text)
    assert len({str(row) for row in found if row.text == "same" and row.doc_id is None}) == 1


def test_words_as_units_and_an_empty_table(spark):
    docs = spark.createDataFrame([(i, "  one two\nthree four") for i in range(50)], "doc_id long, text string")
    for row in fill_in_middle(docs, unit=r"\s*\S++", plain_percent=0).collect():
        words = ["  one", " two", "\nthree", " four"]
        assert row.example.n == 4 and f"<P>{''.join(words[: row.example.prefix_units])}<" in row.example.text
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("marks", [("<P>", "<P>", "<M>"), ("aba", "S", "M"), ("<P>", "x<P>x", "M"), ("", "S", "M")])
def test_marks_that_a_text_could_hide_are_refused(spark, marks):
    with pytest.raises(ValueError):
        fill_in_middle(spark.createDataFrame([(1, "text")], "doc_id long, text string"), marks=marks)
