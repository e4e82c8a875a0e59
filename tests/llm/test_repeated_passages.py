"""Removal of repeated passages against a search of all windows."""

from __future__ import annotations

import random

import pytest

from gridcarbon.llm import repeated_passages as passages


def expected(rows):
    """(words, removed, kept) by looking every window up among all earlier ones."""
    first = {}
    for doc_id, text in rows:
        words = (text or "").split()
        for i in range(len(words) - passages.WINDOW + 1):
            window = tuple(words[i:i + passages.WINDOW])
            if doc_id is not None:
                first[window] = min(doc_id, first.get(window, doc_id))
    for doc_id, text in rows:
        words, gone = (text or "").split(), set()
        for i in range(len(words) - passages.WINDOW + 1):
            if doc_id is not None and first[tuple(words[i:i + passages.WINDOW])] < doc_id:
                gone.update(range(i, i + passages.WINDOW))
        yield len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(rng):
    def prose(n, vocabulary=10**6):
        return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]

    shared = [prose(n) for n in (12, 13, 14, 60, 300)]
    texts = [None, "", " \n", "one", " ".join(shared[1]), " ".join(shared[1]), "ha " * 40, "ha " * 30]
    for _ in range(60):
        words = prose(rng.randrange(40), rng.choice([3, 10**6]))
        for _ in range(rng.randrange(4)):
            passage = rng.choice(shared)
            at = rng.randrange(len(passage))
            words += passage[at:at + rng.randrange(10, 90)] + prose(rng.randrange(3))
        texts.append(" ".join(words))
    return texts + texts[20:25]


@pytest.mark.parametrize("small", [False, True])
def test_removed_words_equal_brute_force(spark, make_docs, monkeypatch, small):
    if small:  # many shards, several tasks for each, cut stretches
        for name, value in (("SHARD_WORDS", 40), ("VISITING_WORDS", 60), ("STRETCH_WINDOWS", 7)):
            monkeypatch.setattr(passages, name, value)
    texts = made_up_texts(random.Random(8))
    rows = passages.without_repeats(make_docs(texts)).orderBy("doc_id").collect()
    assert [tuple(r["passages"]) for r in rows] == list(expected(list(enumerate(texts))))
    assert rows[0]["component"] == "x"


def test_repeated_and_missing_ids(spark):
    run = " ".join(f"w{i}" for i in range(20))
    rows = [(None, run), (None, run), (3, run), (3, run + " end"), (5, "start " + run)]
    got = passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["passages"]["n_removed"]) for r in got) == [(0, 0), (0, 0), (3, 0), (3, 0), (5, 20)]


def test_no_documents(make_docs):
    assert passages.without_repeats(make_docs([])).count() == 0
