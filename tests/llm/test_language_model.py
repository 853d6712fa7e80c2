"""The n-gram model against plain dictionaries of counts."""

import re
from collections import Counter
from math import isclose, log10

import numpy as np
import pytest

from tallyfit.llm import language_model

SCHEMA = "doc_id long, text string, learn boolean, block int"


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def plain_model(rows, order):
    """Counts of all n-grams of the training texts, and the probability of a token after others."""
    counts = Counter()
    for _, text, learn, _ in rows:
        if learn:
            own = tokens(text)
            counts.update(tuple(own[i:i + n]) for n in range(1, order + 1) for i in range(len(own) - n + 1))
    total, distinct = sum(n for gram, n in counts.items() if len(gram) == 1), sum(len(gram) == 1 for gram in counts)

    def chance(token, before):
        result = (counts[(token,)] + 1) / (total + distinct + 1)
        for n in range(1, min(order, len(before) + 1)):
            context = tuple(before[-n:])
            result = (counts[(*context, token)] + language_model.PRIOR * result) / (counts[context] + language_model.PRIOR)
        return result
    return counts, total, chance


def made_up_rows():
    # Made up: texts of few words, some unseen in training, with null and empty texts and repeated rows.
    draw = np.random.default_rng(11)
    rows = [(i, " ".join(draw.choice(["The", "the", "cat", "sat,", "é", "on", f"w{i}"], int(draw.integers(1, 60)))), i % 4 != 0, i) for i in range(80)]
    return [*rows, (100, None, True, 0), (101, "", False, 0), (102, " \n ", None, 0), (0, rows[0][1], False, 0), (None, "the cat", True, 0), (None, "the cat", True, 0)]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_a_plain_model(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1000)  # several blocks
    rows = made_up_rows()
    counts, total, chance = plain_model(rows, order)
    wanted = []
    for doc_id, text, _, _ in rows:
        own = tokens(text)
        score = sum(log10(chance(token, own[:i])) for i, token in enumerate(own))
        base = sum(log10(chance(token, [])) for token in own)
        wanted.append((doc_id or -1, len(own), sum((token,) in counts for token in own), total, base, score))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted((r[0] or -1, *r[1:]) for r in language_model.score_texts(docs, docs.learn, order).collect())
    assert len(got) == len(wanted)
    for found, expected in zip(got, sorted(wanted), strict=True):
        assert found[:4] == expected[:4] and all(isclose(a, b, rel_tol=1e-9) for a, b in zip(found[4:], expected[4:], strict=True))


def test_probabilities_add_up_to_one(spark):
    counts, _, chance = plain_model(made_up_rows(), 3)
    known = [gram[0] for gram in counts if len(gram) == 1]
    for before in ([], ["the"], ["the", "cat"], ["unseen", "on"]):
        assert isclose(sum(chance(token, before) for token in [*known, "never seen"]), 1)


def test_more_text_never_hides_an_ngram(spark):
    # Made up: one pair of words that occurs once, in a corpus that grows a hundredfold.
    for copies in (1, 100):
        rows = [(0, "rare pair", True, 0), (1, "rare other", False, 0), (2, "rare pair", False, 0)] + [(9 + i, f"much more text {i}", True, 0) for i in range(20 * copies)]
        docs = spark.createDataFrame(rows, SCHEMA)
        got = {r.doc_id: r for r in language_model.score_texts(docs, docs.learn).where("doc_id < 3").collect()}
        assert got[2].score - got[2].base_score > got[1].score - got[1].base_score


def test_without_training_texts_and_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b", False, 0)], SCHEMA)
    row = language_model.score_texts(docs, docs.learn).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0)
    assert language_model.score_texts(docs.where("doc_id > 1"), docs.learn).count() == 0
