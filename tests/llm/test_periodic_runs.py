"""Periodic runs against a search of all periods at all places."""

from __future__ import annotations

import random

from gridcarbon.llm import periodic_runs


def every_run(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i + q < len(words) and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                length, block = i - start + q, words[start:start + q]
                shorter = any(q % d == 0 and block == block[:d] * (q // d) for d in range(1, q))
                if length >= max(6, 4 * q) and not shorter:
                    found.append((start, length, q))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_text(rng):
    words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(250))]
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(words) + 1)
        block, room = words[at:at + rng.randrange(1, 40)], rng.randrange(200)
        words[at:at + room] = (block * room)[:room]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(7)
    texts = [made_up_text(rng) for _ in range(600)]
    found = periodic_runs.runs_by_text(texts)
    assert found == [every_run(words) for words in texts]
    assert {q for runs in found for _, _, q in runs} >= {1, 2, 3, 4, 5, 8, 16, 17}


def test_a_very_long_text(monkeypatch):
    block = [b"%d" % i for i in range(30_000)]
    text = [b"a", b"b", *block * 4, b"c"]
    assert periodic_runs.runs_by_text([text, [b"x"] * 6, []]) == [[(2, 120_000, 30_000)], [(0, 6, 1)], []]
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 10)
    assert periodic_runs.runs_by_text([[b"x"] * 6] * 5) == [[(0, 6, 1)]] * 5


def test_collapsed_texts(spark, make_docs):
    docs = make_docs([None, "", " \n", "no run here", "go a b\ta b a  b a b a b stop", "ha ha ha ha ha ha", "ha ha ha ha ha ha"])
    rows = [r["periodicity"] for r in periodic_runs.with_runs(docs).orderBy("doc_id").collect()]
    assert [r["collapsed"] for r in rows] == ["", "", "", "no run here", "go a b stop", "ha", "ha"]
    assert [r["n_words"] for r in rows] == [0, 0, 0, 3, 12, 6, 6]
    assert [tuple(run) for run in rows[4]["runs"]] == [(1, 10, 2)]
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
    digests = periodic_runs.run_digests(docs).orderBy("doc_id").collect()
    assert tuple(digests[4])[:6] == (4, 1, 1, 10, 2, 5000) and tuple(digests[0])[1:6] == (0, None, None, None, None)
