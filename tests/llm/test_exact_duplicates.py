"""Exact duplicates against a plain grouping of texts."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tallyfit.llm import exact_duplicates
from tallyfit.llm.grams import cut

SCHEMA = "doc_id long, text string, n int, keep_id string"


def plain_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    largest = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    return [(doc_id, largest[text or ""], len(groups[text or ""]), sha256((text or "").encode()).hexdigest()) for doc_id, text, *_ in rows]


@pytest.mark.parametrize("large", [1, 1000])  # groups joined by shuffle, and by broadcast
def test_equals_a_plain_grouping(spark, monkeypatch, large):
    monkeypatch.setattr(exact_duplicates, "LARGE", large)
    # Made up: a large group, near-equal texts that must stay apart, null and empty texts, ids that repeat or are missing.
    texts = ["copy"] * 300 + [f"text {i % 90}" for i in range(200)] + [None, "", "", " ", "copy ", "Copy", "é", "é", "long " * 200_000, "long " * 200_000]
    rows = [(i, text, 1, "x") for i, text in enumerate(texts)] + [(None, "copy", 2, None), (None, "alone", 2, None), (7, "copy", 3, None)]
    got = exact_duplicates.exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    order = lambda row: str(tuple(row))
    assert sorted(map(tuple, got), key=order) == sorted(plain_groups(rows), key=order)


def test_empty_table(spark):
    assert exact_duplicates.exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_fingerprints_do_not_join_texts(spark, monkeypatch):
    rows = [(1, "a", 1, ""), (2, "b", 1, ""), (3, "b", 1, "")]
    monkeypatch.setattr(exact_duplicates.F, "xxhash64", lambda *_: exact_duplicates.F.lit(5).cast("long"))
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates.exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (1, 1), 2: (3, 2), 3: (3, 2)}


def test_filters_are_read_back_without_loss():
    draw = np.random.default_rng(1)
    for size in (1, 2, 3, 1000, 4096):
        keys = np.unique(draw.integers(0, 2**64, size, dtype=np.uint64))
        counts = draw.integers(1, 4, len(keys))
        parts, first = cut(keys, 8)
        for part, a, b in zip(parts.tolist(), first[:-1], first[1:]):
            again, number = exact_duplicates.read_filter(part, 8, *exact_duplicates.build_filter(keys[a:b], counts[a:b], 8))
            assert (again == keys[a:b]).all() and (number == counts[a:b]).all()
