"""Keywords, similar books and likely typos against plain Python."""

import math
from collections import Counter, defaultdict

import pytest

from tallyfit.operators import text
from tallyfit.operators.similarity import similar_sets
from tallyfit.operators.spelling import likely_typos
from tallyfit.plans import books
from tests.oracle import duck



def book_words(data_dir):
    """Per book, its lower-cased Unicode words in order, every line once."""
    import regex
    found = defaultdict(list)
    for path, _, value in sorted(duck(data_dir, "SELECT DISTINCT book_path, line_no, value FROM book_lines")[1]):
        found[path] += regex.findall(r"\p{L}[\p{L}\p{M}]*", value.lower())
    return found


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_keywords(spark, request, which):
    data_dir = request.getfixturevalue(which)
    counts = {path: Counter(words) for path, words in book_words(data_dir).items()}
    holders = Counter(word for count in counts.values() for word in count)
    wanted = set()
    for path, count in counts.items():
        scored = [(-round(n * math.log((len(counts) + 1) / (holders[word] + 1)), 6), word, n) for word, n in count.items()]
        for rank, (score, word, n) in enumerate(sorted(s for s in scored if s[0] < 0)[:40], 1):
            wanted.add((path, rank, word, n, holders[word], -score))
    assert {tuple(r) for r in books.book_keywords(spark, data_dir).collect()} == wanted


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_similar_books(spark, request, which):
    data_dir = request.getfixturevalue(which)
    phrases = {path: {tuple(w[i:i + 5]) for i in range(len(w) - 4)} for path, w in book_words(data_dir).items()}
    wanted = {(a, b, len(phrases[a] & phrases[b]), len(phrases[a] & phrases[b]) / len(phrases[a] | phrases[b]))
              for a in phrases for b in phrases if a < b and 2 * len(phrases[a] & phrases[b]) >= len(phrases[a] | phrases[b]) > 0}
    assert wanted and {tuple(r) for r in books.similar_books(spark, data_dir).collect()} == wanted


def test_phrases_run_across_lines_and_blocks(spark):
    # Made up: a book of short and wordless lines, cut into blocks of three lines.
    lines = [("a", i, value) for i, value in enumerate(["One two", "", "three", "--", "four", "five six seven", "eight", "nine", "ten", "eleven"])] + [("b", 1, "one two three four"), ("c", 1, "")]
    got = text.phrase_hashes(spark.createDataFrame(lines, "book string, line long, value string"), "book", "line", block=4)
    words = "one two three four five six seven eight nine ten eleven".split()
    wanted = spark.createDataFrame([(words[i:i + 5],) for i in range(7)], "words array<string>").selectExpr("xxhash64(words) AS phrase")
    assert sorted(r.phrase for r in got.where("book = 'a'").collect()) == sorted(r.phrase for r in wanted.collect())
    assert got.where("book <> 'a'").count() == 0


def test_phrases_of_lines_sent_twice(spark):
    # Made up: one word a line, wordless lines that fill whole blocks, and every line twice.
    words = "one two three four five six seven".split()
    lines = [("a", 7 * i, word) for i, word in enumerate(words)] + [("a", 7 * i + 3, "--") for i in range(7)]
    got = text.phrase_hashes(spark.createDataFrame(lines * 2, "book string, line long, value string"), "book", "line", block=2)
    wanted = spark.createDataFrame([(words[i:i + 5],) for i in range(3)], "words array<string>").selectExpr("xxhash64(words) AS phrase")
    assert sorted(r.phrase for r in got.collect()) == sorted(r.phrase for r in wanted.collect())


def test_phrases_beside_missing_values(spark):
    # Made up: a line without text, one without a number (it comes first), and lines of no book.
    words = "one two three four five six".split()
    lines = [(book, i, word) for book in ("a", None) for i, word in enumerate(words)] + [("a", 9, None), ("a", None, "zero")]
    got = text.phrase_hashes(spark.createDataFrame(lines, "book string, line long, value string"), "book", "line")
    runs = [("a", ["zero"] + words[:4])] + [(book, words[i:i + 5]) for book in ("a", None) for i in range(2)]
    wanted = spark.createDataFrame(runs, "book string, words array<string>").selectExpr("book", "xxhash64(words) AS phrase")
    assert got.count() == 5 and set(got.collect()) == set(wanted.collect())


@pytest.mark.parametrize("least", [0.3, 0.5, 0.8, 1.0])
def test_similar_sets_equal_all_pairs(spark, least):
    # Made up: sets that share very common items and some that repeat each other in part.
    sets = {f"s{i}": {x for x in range(40) if (x * (i + 3)) % 7 < 4 or x < 5} | {100 + i} for i in range(20)}
    sets |= {"copy": set(sets["s1"]), "half": set(sorted(sets["s2"])[::2]), "one": {1}, "other": {1}}
    rows = [(name, item) for name, items in sets.items() for item in items]
    got = {tuple(r) for r in similar_sets(spark.createDataFrame(rows, "s string, item int"), "s", "item", least).collect()}
    wanted = {(a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a in sets for b in sets
              if a < b and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= least}
    assert wanted and got == wanted


def one_slip(a, b):
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        return len(at) == 1 or (len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_typos(counts, times):
    found = set()
    often = [(word, n) for word, n in counts.items() if n >= times]
    for word, n in counts.items():
        near = [(-m, other) for other, m in often if m >= times * n and abs(len(other) - len(word)) < 2 and one_slip(word, other)] if len(word) > 3 else []
        if near:
            found.add((word, n, min(near)[1], -min(near)[0]))
    return found


def test_likely_typos(spark, odd):
    counts = Counter(word for words in book_words(odd).values() for word in words)
    wanted = plain_typos(counts, 100)
    assert wanted and {tuple(r) for r in books.book_likely_typos(spark, odd).collect()} == wanted


def test_all_kinds_of_slips(spark):
    # Made up: slips at the start, inside and at the end of a word, with repeated and accented letters.
    counts = {w: 1 for w in ["hose", "housee", "ohuse", "huose", "housé", "mouse", "hous", "uose", "hoouse", "ouse", "hosue", "esuoh", "use", "aabb", "abba"]}
    counts |= {"house": 50, "abab": 50, "hause": 60, "hou": 90}
    got = {tuple(r) for r in likely_typos(spark.createDataFrame(list(counts.items()), "word string, count long"), times=20).collect()}
    assert got == plain_typos(counts, 20)
