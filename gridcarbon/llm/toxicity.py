"""Toxicity by nearest labelled examples under exact TF-IDF cosine.

The labelled examples say which words tell toxic from other texts (a
likelihood-ratio test per word); these words span the vector space. Document
frequencies for the weights are counted over all documents. Examples with
equal vectors are one entry of the index with their labels added up, so ties
never depend on order.

The index keeps, for every word, its examples and their weights. A query adds
up the whole list of each of its words at once, which gives the cosine with
every example. Only examples that reach the ``NEIGHBOURS``-th largest maximum
of a block of examples can be among the nearest, so few are sorted, and the
result is exact. Similarities weigh the neighbours' labels, and the examples'
ids are returned as evidence.

The fit uses at most about ``MAX_PER_CLASS`` examples of each label, drawn by
id hash and weighted back to their true share.

Defined results: texts without any telling word, empty and NULL ones too,
get the share of toxic examples among such texts; NULL labels are ignored;
without examples every score is 0.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcarbon.llm.corpus import as_bytes, batch_udf, checkpointed, fold, read_text_table, words_of

MAX_PER_CLASS = 10_000
MAX_WORDS = 2000
MIN_EVIDENCE = 25.0  # of the likelihood-ratio test, about one in a million by chance
NEIGHBOURS = 32
BLOCK = 64
FOLDS, HELD_OUT_FOLD = 4, 2
THRESHOLD = 0.3


def draw_examples(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, toxic, weight) of a bounded sample of each class."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("toxic")).where("toxic IN (0, 1) AND doc_id IS NOT NULL")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    steps = 1_000_000
    share = {c: min(1.0, MAX_PER_CLASS / max(1, sizes.get(c, 0))) for c in (0, 1)}
    of_class = F.when(F.col("toxic") == 1, F.lit(share[1])).otherwise(F.lit(share[0]))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < of_class * steps).withColumn("weight", 1 / of_class)


def first_run(words: list[bytes]) -> int:
    """Smallest hash of any five words in a row: the same for most near copies."""
    return min(map(crc32, map(b" ".join, zip(*(words[i:] for i in range(5))))), default=crc32(b" ".join(words)))


def telling_words(docs: DataFrame, examples: DataFrame) -> list[bytes]:
    """Words whose presence depends on the label, strongest first. Copies of
    one text count once, or words of a text with many copies would tell."""
    def copies(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([first_run(words_of(t)) for t in texts], dtype="int64")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        having = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                having[toxic].update(set(words_of(text)))
        words = list(having[0] | having[1])
        yield pd.DataFrame({"word": words, "other": [having[0][w] for w in words], "toxic": [having[1][w] for w in words]})

    labelled = docs.select("doc_id", as_bytes("text").alias("text")).join(F.broadcast(examples), "doc_id")
    labelled = checkpointed(labelled.select("doc_id", "text", "toxic", batch_udf(copies, "bigint")("text").alias("run")))
    examples = labelled.groupBy("run", "toxic").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "run", "toxic")
    labelled = labelled.join(F.broadcast(examples), ["doc_id", "run", "toxic"])
    counts = labelled.select("text", "toxic").mapInPandas(count, "word binary, other bigint, toxic bigint")
    sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    n0, n1 = sizes.get(0, 0), sizes.get(1, 0)
    if not n0 or not n1:
        return []
    a, b = F.col("toxic"), F.col("other")

    def term(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    both = a + b
    strength = 2 * (term(a, both * n1 / (n0 + n1)) + term(b, both * n0 / (n0 + n1))
                    + term(n1 - a, (n0 + n1 - both) * n1 / (n0 + n1)) + term(n0 - b, (n0 + n1 - both) * n0 / (n0 + n1)))
    ranked = (counts.groupBy("word").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
              .where("other + toxic >= 3").withColumn("strength", strength).where(F.col("strength") >= MIN_EVIDENCE))
    return [bytes(r["word"]) for r in ranked.orderBy(F.desc("strength"), "word").limit(MAX_WORDS).collect()]


def word_vectors(docs: DataFrame, words: list[bytes]) -> DataFrame:
    """(doc_id, terms, counts): how often each telling word occurs in a text."""
    number = {w: i for i, w in enumerate(words)}

    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [sorted(Counter(filter(None.__ne__, map(number.get, words_of(t)))).items()) for t in texts]
            yield pd.DataFrame({"terms": [[t for t, _ in f] for f in found], "counts": [[n for _, n in f] for f in found]})

    vectors = batch_udf(look_up, "terms array<int>, counts array<int>")
    return docs.select("doc_id", vectors(as_bytes("text")).alias("v")).select("doc_id", "v.terms", "v.counts")


def document_frequencies(vectors: DataFrame, words: int) -> list[int]:
    """In how many texts each telling word occurs, added up within tasks first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(words, np.int64)
        for batch in batches:
            seen += np.bincount(np.concatenate([np.zeros(0, np.int64), *batch["terms"]]).astype(np.int64), minlength=words)
        yield pd.DataFrame({"term": np.flatnonzero(seen), "texts": seen[seen > 0]})

    counts = vectors.select("terms").mapInPandas(count, "term int, texts bigint").groupBy("term").agg(F.sum("texts"))
    found = dict(counts.collect())
    return [found.get(t, 0) for t in range(words)]


class BlockMaxIndex:
    """Labelled vectors by word; block maxima of the cosines find the nearest."""

    def __init__(self, idf: np.ndarray, examples: list[tuple[tuple, tuple, int, float, int]]):
        """``examples``: (terms, counts, toxic, weight, doc_id)."""
        self.idf = idf
        groups: dict[tuple, list] = {}
        for terms, counts, toxic, weight, doc_id in sorted(examples, key=lambda e: (e[0], e[1], e[4])):
            group = groups.setdefault((terms, counts), [0.0, 0.0, doc_id])
            group[0] += weight
            group[1] += weight * toxic
        empty = groups.pop(((), ()), [0.0, 0.0, None])
        self.total, self.toxic = (np.array([g[i] for g in groups.values()]) for i in (0, 1))
        self.doc_ids = [g[2] for g in groups.values()]
        everything = empty[0] + self.total.sum()
        self.prior = float((empty[1] + self.toxic.sum()) / everything) if everything else 0.0
        self.without_words = float(empty[1] / empty[0]) if empty[0] else self.prior
        self.blocks = -(-len(groups) // BLOCK)
        postings: list[list[tuple[int, float]]] = [[] for _ in idf]
        for number, (terms, counts) in enumerate(groups):
            for term, value in zip(terms, self.vector(terms, counts)):
                postings[term].append((number, value))
        self.members = [np.array([n for n, _ in p], np.int64) for p in postings]
        self.values = [np.array([v for _, v in p]) for p in postings]
        for term, members in enumerate(self.members):
            if 4 * len(members) > len(groups):  # a frequent word: adding a whole row is faster
                row = np.zeros(len(groups))
                row[members] = self.values[term]
                self.members[term], self.values[term] = slice(len(groups)), row

    def vector(self, terms, counts) -> np.ndarray:
        values = (1 + np.log(np.asarray(counts, float))) * self.idf[list(terms)]
        return values / np.linalg.norm(values)

    def nearest(self, terms, counts) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entries and their cosines, best first, ties by entry."""
        cosines = np.zeros(self.blocks * BLOCK)
        for term, value in zip(terms, self.vector(terms, counts)):
            cosines[self.members[term]] += value * self.values[term]
        least = 0.0
        if self.blocks > NEIGHBOURS:
            largest = cosines.reshape(-1, BLOCK).max(axis=1)
            least = np.partition(largest, -NEIGHBOURS)[-NEIGHBOURS] - 1e-11  # keeps entries that tie after rounding
        found = np.flatnonzero(cosines >= least if least > 0 else cosines)
        best = found[np.lexsort((found, -np.round(cosines[found], 12)))[:NEIGHBOURS]]
        return best, cosines[best]

    def score(self, terms, counts) -> tuple[float, list[int]]:
        """Share of toxic labels, weighted by how near they are, and evidence."""
        if not len(terms):
            return self.without_words, []
        found, cosines = self.nearest(terms, counts)
        near = cosines ** 4
        total = float(near @ np.minimum(self.total[found], 100))
        toxic = float(near @ (self.toxic[found] / self.total[found] * np.minimum(self.total[found], 100)))
        return (toxic + 0.5 * self.prior) / (total + 0.5), [self.doc_ids[i] for i in found[:5]]


def score_documents(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> DataFrame:
    """(doc_id, score, evidence) for every document, learned from ``labels``."""
    examples = checkpointed(draw_examples(labels, label))
    words = telling_words(docs, examples)
    vectors = checkpointed(word_vectors(docs, words))
    frequency = document_frequencies(vectors, len(words))
    total = vectors.count()
    idf = np.array([math.log((1 + total) / (1 + n)) + 1 for n in frequency])
    known = vectors.join(F.broadcast(examples), "doc_id").collect()
    index = BlockMaxIndex(idf, [(tuple(r["terms"]), tuple(r["counts"]), r["toxic"], r["weight"], r["doc_id"]) for r in known])
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def vote(terms: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.score(*pair) for pair in zip(terms, counts)], columns=["score", "evidence"])

    vote.__annotations__ = {"terms": pd.Series, "counts": pd.Series, "return": pd.DataFrame}
    voted = vectors.withColumn("vote", batch_udf(vote, "score double, evidence array<bigint>")("terms", "counts"))
    return voted.select("doc_id", "vote.score", "vote.evidence")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one fold of four is never learned from."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_text_table(spark, data_dir, "labels").where(fold("doc_id", FOLDS) != HELD_OUT_FOLD)
    return score_documents(docs, labels).select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
