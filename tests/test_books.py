import pytest

from tallyfit.functions import words as W
from tallyfit.operators import text
from tallyfit.plans import books, books_sql
from tests.oracle import assert_matches

EXACT = [
    ("word_tokens", books.word_tokens, books_sql.WORD_TOKENS),
    ("word_counts", books.word_counts, books_sql.WORD_COUNTS),
    ("top_words", books.top_words, books_sql.TOP_WORDS),
    ("word_counts_unicode", books.word_counts_unicode, books_sql.WORD_COUNTS_UNICODE),
    ("top_words_unicode", books.top_words_unicode, books_sql.TOP_WORDS_UNICODE),
    ("word_counts_per_book", books.word_counts_per_book, books_sql.WORD_COUNTS_PER_BOOK),
    ("top_words_per_book", books.top_words_per_book, books_sql.TOP_WORDS_PER_BOOK),
    ("vocabulary_size_per_book", books.vocabulary_size_per_book, books_sql.VOCABULARY_SIZE_PER_BOOK),
    ("word_document_frequency", books.word_document_frequency, books_sql.WORD_DOCUMENT_FREQUENCY),
    ("word_length_histogram", books.word_length_histogram, books_sql.WORD_LENGTH_HISTOGRAM),
    ("bigram_counts", books.bigram_counts, books_sql.BIGRAM_COUNTS),
    ("word_counts_distinct_lines", books.word_counts_distinct_lines, books_sql.WORD_COUNTS_DISTINCT_LINES),
    ("truncated_words", books.truncated_words, books_sql.TRUNCATED_WORDS),
    ("book_line_profile", books.book_line_profile, books_sql.BOOK_LINE_PROFILE),
    ("book_glob_scan", books.book_glob_scan, books_sql.BOOK_GLOB_SCAN),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_independent_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_word_rules_on_hand_made_tokens(spark):
    # A made-up line holding one token of each kind the word rules treat specially.
    rows = [("Hello, don't well-known (aside) café élan 42nd a\tb  „tak ŻÓŁW",)]
    df = spark.createDataFrame(rows, "value string")
    got = df.select(W.ascii_prefix_words("value").alias("a"), W.unicode_words("value").alias("u")).first()
    assert got.a == ["hello", "don", "well", "caf", "a"]
    assert got.u == ["hello", "don", "t", "well", "known", "aside", "café", "élan", "nd", "a", "b", "tak", "żółw"]


def test_token_positions_count_empty_tokens(spark):
    df = spark.createDataFrame([("p", 1, " a  B c1 ,x"), ("p", 2, "")], "book_path string, line_no long, value string")
    got = [(r.token_no, r.word) for r in text.word_tokens(df).orderBy("token_no").collect()]
    assert got == [(1, "a"), (3, "b"), (4, "c")]


def test_bigrams_stay_within_a_line(spark):
    df = spark.createDataFrame([("a b 1 c",), ("d",), ("e f",)], "value string")
    got = sorted(tuple(r) for r in text.bigram_counts(df).collect())
    assert got == [("a", "b", 1), ("b", "c", 1), ("e", "f", 1)]


def test_glob_matches_whole_path_without_crossing_slash():
    rx = text.glob_to_regex("books/*.txt")
    import re
    assert re.match(rx.replace("\\Q", "").replace("\\E", ""), "books/a b.txt")
    assert not re.match(rx.replace("\\Q", "").replace("\\E", ""), "books/copies/a.txt")


def test_word_count_export_writes_one_headerless_file(spark, sf001, scratch):
    import glob
    import os
    out = os.path.join(scratch, "counts")
    exported = books.word_count_export(spark, sf001, out_dir=out)
    parts = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(parts) == 1
    first = open(parts[0], encoding="utf-8").readline().strip()
    assert first.count(",") == 1 and first.split(",")[1].isdigit()
    assert_matches(exported, sf001, books_sql.WORD_COUNTS)
    with pytest.raises(Exception):
        books.word_count_export(spark, sf001, out_dir=out)


def test_approx_distinct_words_within_bound(spark, sf001):
    from tests.oracle import duck
    _, exact = duck(sf001, f"SELECT count(*), sum(count) FROM ({books_sql.WORD_COUNTS})")
    got = books.approx_distinct_words(spark, sf001).first()
    assert got.words == exact[0][1]
    assert abs(got.distinct_words - exact[0][0]) <= 0.05 * exact[0][0]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_top_words_bounds(spark, request, which):
    from tests.oracle import duck
    data_dir = request.getfixturevalue(which)
    _, exact = duck(data_dir, books_sql.WORD_COUNTS)
    counts = dict(exact)
    n = sum(counts.values())
    got = {r.word: r.est_count for r in books.approx_top_words(spark, data_dir).collect()}
    for w, c in counts.items():
        if c >= 0.005 * n:
            assert w in got
    for w, est in got.items():
        assert counts[w] >= 0.004 * n
        assert abs(est - counts[w]) <= 0.0005 * n


def test_word_counts_nfc_against_brute_force(spark, odd):
    import collections
    import unicodedata

    import regex

    from tests.oracle import duck
    counts, forms = collections.Counter(), collections.defaultdict(set)
    for (value,) in duck(odd, "SELECT value FROM book_lines")[1]:
        for w in regex.findall(r"\p{L}[\p{L}\p{M}]*", value.lower()):
            counts[unicodedata.normalize("NFC", w)] += 1
            forms[unicodedata.normalize("NFC", w)].add(w)
    got = {r.word: (r["count"], r.spellings) for r in books.word_counts_nfc(spark, odd).collect()}
    mismatched = [w for w in counts if got.get(w) != (counts[w], len(forms[w]))]
    assert len(got) == len(counts) and not mismatched[:5]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_word_counts_nfc_matches_independent_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches(books.word_counts_nfc(spark, data_dir), data_dir, books_sql.WORD_COUNTS_NFC)
