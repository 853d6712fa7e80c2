"""Fill-in-the-middle texts against a plain cut, and back to the original."""

import re
from hashlib import sha256

from tallyfit.llm import fill_in_middle as fim


def plain_cut(doc_id, text, suffix_first=50, rate=100):
    text, digest = text or "", sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(units), "plain", text, None, None
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < suffix_first:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_equals_a_plain_cut_and_is_restored(spark):
    # Made up: empty and one-line texts, blank lines, other line ends, halves of marks, whole marks and a very long text.
    texts = [None, "", "\n", "one", "one\n", "a\n\n\nb", "a\r\nb\rc\x0b\x85d e\n", "<", "x<S\n<P\nS>\n>", "has <M> inside\nb", "é😀\nß\n", "line\n" * 200_000]
    rows = [(i, text, "mine") for i, text in enumerate(texts * 5)] + [(None, "a\nb\nc", ""), (3, "one", "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fim_form string").withColumnRenamed("fim_form", "row")
    for rate in (100, 40):
        made = fim.fill_in_middle(docs, fim.Settings(rate=rate))
        assert made.columns[:3] == docs.columns
        got = made.withColumn("again", fim.restore(fim.F.col("fim_text"), fim.F.col("fim_form"))).collect()
        assert len(got) == len(rows)
        for r in got:
            assert (r.fim_units, r.fim_form, r.fim_text, r.fim_prefix_chars, r.fim_middle_chars) == plain_cut(r.doc_id, r.text, rate=rate)
            assert r.again == (r.text or "")


def test_clashing_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a\nb", "old", 5)], "doc_id long, text string, fim_text string, fim_draws int")
    row = fim.fill_in_middle(docs).first()
    assert row.fim_text != "old" and row.fim_draws == 5 and row.text == "a\nb"
    assert fim.fill_in_middle(docs.where("doc_id > 1")).count() == 0


def test_units_of_another_kind(spark):
    docs = spark.createDataFrame([(i, "one two  three") for i in range(20)], "doc_id long, text string")
    got = fim.fill_in_middle(docs, fim.Settings(unit=r"\S+\s*")).collect()
    assert {r.fim_units for r in got} == {3} and {r.fim_prefix_chars for r in got} <= {0, 4, 9, 14}
