"""Collocations against a plain count of all word sequences."""

import re
from collections import Counter, defaultdict

import numpy as np

from tallyfit.llm import collocations, grams

SCHEMA = "doc_id long, text string, lang string, score int"


def plain_collocations(rows, longest, least, inside, top):
    """All counts in dictionaries, then the same rules."""
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        covered = Counter()
        for phrase, a in count.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    covered[phrase[i:i + size]] = max(covered[phrase[i:i + size]], a if a >= least else 0)
        rows = []
        for phrase, a in count.items():
            if len(phrase) > 1 and a >= least and 100 * covered[phrase] < inside * a:
                score, _, left, right = min((10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), a, left, right, score))
        found += [(lang, i, phrase.decode(), a, left, right, sizes[lang], score) for i, (_, _, phrase, a, left, right, score) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def test_equals_a_plain_count(spark):
    # Made up: phrases in two languages, some inside longer ones, some cut by punctuation or line breaks, and ties.
    draw = np.random.default_rng(3)
    texts = [" ".join(draw.choice(["New", "york", "city", "é", "of", "the", "x,", "end.\nof", "\tthe"], 40)) for _ in range(60)]
    rows = [(i, text, ["en", "pl", None][i % 3], i) for i, text in enumerate(texts)]
    rows += [(90, None, "en", 0), (91, "", "xx", 0), (92, " \n,; ", None, 0), (93, "in und " * 30, "und", 0), (0, texts[0], "en", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for options in ({"longest": 3, "least": 10, "inside": 50, "top": 2000}, {"longest": 4, "least": 3, "inside": 80, "top": 7}):
        got = sorted(tuple(r) for r in collocations.collocations(docs, **options).collect())
        assert got and got == plain_collocations(rows, **options)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    # Made up: counts as a very large corpus would give them.
    counts = [("en", "a b", 2, 3_000_000_019), ("en", "a", 1, 3_000_000_037), ("en", "b", 1, 9_000_000_001), ("en", "", 0, 10**12)]
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: spark.createDataFrame(counts, "lang string, phrase string, length int, n long"))
    row = collocations.collocations(None).first()
    assert row.score == 10**6 * 3_000_000_019**2 // (3_000_000_037 * 9_000_000_001)


def test_summaries_keep_every_frequent_key():
    draw = np.random.default_rng(5)
    stream = np.concatenate([draw.integers(0, 5000, 40_000), np.repeat(np.arange(9000, 9100), 60)]).astype(np.uint64)
    draw.shuffle(stream)
    least, keys, counts, lowered = 50, np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
    for part in np.array_split(stream, 37):
        keys, counts, less = collocations.merge_summaries(np.append(keys, part), np.append(counts, np.ones(len(part), np.int64)), len(stream) // least + 1)
        lowered += less
        assert len(keys) <= len(stream) // least + 1 < 5100
    found = dict(zip(keys.tolist(), counts.tolist()))
    assert 0 < lowered < least and all(found[k] <= 60 <= found[k] + lowered for k in range(9000, 9100))


def test_packed_keys_are_read_back():
    keys = np.unique(np.random.default_rng(7).integers(0, 2**63, 5000).astype(np.uint64))
    parts, first = grams.cut(keys, 10)
    rest = np.concatenate([grams.unpack_keys(data) for data in grams.pack_keys(keys, 10, first)])
    assert (rest == keys << np.uint64(10) >> np.uint64(24)).all()
    assert (np.repeat(parts, np.diff(first)) == (keys >> np.uint64(54)).astype(np.int64)).all()
