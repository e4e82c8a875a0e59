"""Benchmark decontamination: finds and removes test items inside documents.

Words are runs of ASCII letters and digits and of all characters outside
ASCII, with A-Z in lower case. A generalised suffix automaton of the items'
words follows each document and reports the longest match ending at every
word. A run of ``WINDOW`` words of an item, or a whole item of fewer words,
marks its words in the document as hit.

Most documents share no such run. Only stretches in which every two
neighbouring words are also neighbours in some item go through the
automaton: no match of two words or more can leave such a stretch.

A test set of any size works: it is taken in blocks of ``BLOCK_BYTES`` of
text, each small enough for every executor, and the marks are merged.

Defined results: NULL and empty texts have no words and are clean; items
without words match nothing; an item without an id marks words but is not
listed; repeated items are listed once; no items at all leave every document clean.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcarbon.llm.automaton import SuffixAutomaton
from gridcarbon.llm.corpus import as_bytes, batch_udf, checkpointed, read_text_table, words_of

WINDOW = 10
BLOCK_BYTES = 1 << 20
# A document of which more than this share is test material is dropped whole.
MAX_COVERAGE = 0.5

MARK = "n_words int, starts array<int>, ends array<int>, items array<string>, longest int, cuts array<struct<start: int, end: int>>"
MARK_TYPE = "struct<" + re.sub(r"(\w+) (?=\w)", r"\1: ", MARK) + ">"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")  # before lower-casing


class Matcher:
    """The items of one block, ready to be looked for."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        split = [(name, words_of(text)) for name, text in items]
        split = [(name, words) for name, words in split if words]
        self.names = [name for name, _ in split]
        self.vocabulary: dict[bytes, int] = {}
        ids = [[self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words] for _, words in split]
        self.shortest = min([window, *map(len, ids)])
        self.pairs = np.unique(np.array([a * len(self.vocabulary) + b for i in ids for a, b in zip(i, i[1:])] or [-1], np.int64))
        self.automaton = SuffixAutomaton(ids, window)

    def stretches(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Parts of a document that may hold a match, as word positions."""
        known = ids >= 0
        joined = known[1:] & known[:-1]
        at = np.flatnonzero(joined)
        key = ids[at].astype(np.int64) * len(self.vocabulary) + ids[at + 1]
        place = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        joined[at[self.pairs[place] != key]] = False
        breaks = np.flatnonzero(np.concatenate(([True], ~joined, [True])))
        long = np.flatnonzero(np.diff(breaks) >= self.shortest)
        for start, end in zip(breaks[long], breaks[long + 1]):
            if known[start]:
                yield int(start), int(end)

    def mark(self, words: list[bytes], hit: np.ndarray, found: set[str]) -> int:
        """Set ``hit`` for the words of any match, add the items' names to
        ``found`` and return the length of the longest match."""
        if not words or not self.names:
            return 0
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int32, len(words))
        longest = 0
        for start, end in self.stretches(ids):
            for at, matched, back, states in self.automaton.matches(ids[start:end].tolist()):
                hit[start + at - back:start + at] = True
                longest = max(longest, matched)
                for state in states:
                    found.update(self.names[i] for i in self.automaton.owners[state] if self.names[i] is not None)
        return longest


def characters(text: bytes, starts: np.ndarray, ends: np.ndarray) -> list[dict[str, int]]:
    """Spans of words as spans of characters."""
    places = [m.span() for m in WORD.finditer(text.decode())] if len(starts) else []
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(starts, ends)]


def _marker(shared, window):
    def mark(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        matcher = shared.value
        for texts, before in batches:
            rows = []
            for text, starts, ends, items, longest in zip(texts, before["starts"], before["ends"], before["items"], before["longest"]):
                words = words_of(text)
                hit = np.zeros(len(words), bool)
                for start, end in zip(starts, ends):
                    hit[start:end] = True
                found = set(items)
                longest = max(int(longest), matcher.mark(words, hit, found))
                edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
                rows.append((len(words), edges[::2], edges[1::2], sorted(found), longest, characters(text, edges[::2], edges[1::2])))
            yield pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items", "longest", "cuts"])
    return mark


def with_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       window: int = WINDOW, into: str = "contamination") -> DataFrame:
    """``docs`` with a struct column ``into`` (replacing one of that name):
    number of words, hit spans as word positions (end exclusive), the ids of
    the items found, sorted as strings, the longest match in words, and the
    hit spans as positions of characters."""
    items = benchmark.select(F.col(item_id).cast("string").alias("name"), as_bytes("text").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    empty = F.expr("named_struct('n_words', 0, 'starts', array(), 'ends', array(), 'items', array(), 'longest', 0, 'cuts', array())").cast(MARK_TYPE)
    out = docs.withColumn(into, empty)
    for block in range(blocks):
        if block:
            out = checkpointed(out)
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(Matcher([(r["name"], bytes(r["text"])) for r in rows], window))
        out = out.withColumn(into, batch_udf(_annotated(_marker(shared, window)), MARK)(as_bytes(text), F.col(into)))
    return out


def _annotated(function):
    """Give a closure the type hints by which Spark knows the UDF's kind."""
    function.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.DataFrame]], "return": Iterator[pd.DataFrame]}
    return function


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW,
                      max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` without test material: hit spans are cut out of the text, and
    documents of which more than ``max_coverage`` is hit are dropped."""
    marked = with_contamination(docs, benchmark, text, window=window, into="contamination__")
    hit = F.aggregate(F.zip_with("contamination__.starts", "contamination__.ends", lambda a, b: b - a), F.lit(0), lambda a, b: a + b)
    kept = marked.where(hit <= F.col("contamination__.n_words") * max_coverage)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))

    def before(state, cut):
        return F.struct(cut["end"].alias("at"), F.concat(state["kept"], F.col(text).substr(state["at"] + 1, cut["start"] - state["at"])).alias("kept"))

    rest = F.aggregate("contamination__.cuts", start, before, lambda s: F.concat(s["kept"], F.col(text).substr(s["at"] + 1, F.char_length(text))))
    return kept.withColumn(text, F.when(hit > 0, rest).otherwise(F.col(text))).drop("contamination__")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words hit by benchmark windows, and the items found."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = with_contamination(docs, read_text_table(spark, data_dir, "benchmark"))
    found = F.col("contamination")
    n_hit = F.aggregate(F.zip_with(found["starts"], found["ends"], lambda a, b: b - a), F.lit(0), lambda a, b: a + b)
    return marked.select(
        "doc_id", found["n_words"].cast("long").alias("n_words"), n_hit.cast("long").alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", found["items"]).cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"), found["longest"].alias("longest_match"))
