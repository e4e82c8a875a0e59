"""Periodic runs of words: stretches that repeat a block of words over and over.

A run is a longest possible stretch of words in which words ``q`` apart are
equal, with ``q`` the smallest such distance and ``EXPONENT`` blocks or more.

Runs are found scale by scale. At scale ``t`` (4, 8, 16, ...) a synchronising
set keeps few positions, chosen by hashes of the ``t`` words that follow, so
that equal surroundings are chosen alike. A run whose period lies in [t, 2t)
then holds two chosen positions one period apart with the same 2t words behind
them; the distance between such neighbours is a period worth trying, and the
words themselves confirm it and give the run's ends. Inside highly periodic
regions hashes repeat too often to choose by, so positions there are left
out; what they hide are runs of small periods, which were found at smaller
scales or, for the smallest, by comparing neighbours directly.

Texts of similar length are searched together, set apart by words that occur
nowhere else, so short texts cost no more per word than long ones.

Defined results: words are cut at white space and compared exactly; NULL,
empty and blank texts have no words, no runs and an empty collapsed text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcarbon.llm.corpus import as_bytes, batch_udf

EXPONENT = 4  # blocks a run has at least
LEAST_LENGTH = 6  # words a run has at least
DIRECT = 3  # periods up to here are found by comparing neighbours
WORDS_AT_ONCE = 1 << 19
NEVER = np.uint64(2**64 - 1)

PERIODICITY = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash of each pair."""
    h = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def agreeing(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step``, equal the word one period later."""
    done, size = 0, 16
    while True:
        near = at + step * done
        room = min(size, len(words) - period - near if step > 0 else near + 1)
        if room <= 0:
            return done
        here = slice(near, near + room) if step > 0 else slice(near - room + 1, near + 1)
        differ = words[here] != words[here.start + period:here.stop + period]
        if differ.any():
            return done + int(differ.argmax() if step > 0 else differ[::-1].argmax())
        done, size = done + room, 2 * size


def short_period_runs(words: np.ndarray, period: int) -> Iterator[tuple[int, int, int]]:
    """Runs of one of the smallest periods, from all positions."""
    equal = words[:-period] == words[period:]
    edges = np.flatnonzero(np.diff(equal, prepend=False, append=False))
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if end - start + period >= EXPONENT * period and (period == 1 or len(set(words[start:start + period].tolist())) > 1):
            yield start, end - start + period, period


def periodic_positions(runs: list[tuple[int, int, int]], scale: int, size: int) -> np.ndarray:
    """Where the next ``scale`` words lie in a run of at most a quarter of their number."""
    change = np.zeros(size + 1, np.int64)
    for start, length, period in runs:
        if period * EXPONENT <= scale <= length:
            change[start] += 1
            change[start + length - scale + 1] -= 1
    return np.cumsum(change[:size]) > 0


def synchronising_set(ids: np.ndarray, periodic: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose hash, or the one ``scale`` later, is the least in between."""
    ids = np.where(periodic, NEVER, ids)
    least, width = ids, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])
    first, last = ids[:len(least)], ids[scale:scale + len(least)]
    return np.flatnonzero((least != NEVER) & ((first == least) | (last == least)))


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of ``EXPONENT`` blocks or more.
    ``longest`` is the number of words between two set apart positions."""
    runs = [run for period in range(1, min(DIRECT, longest // EXPONENT) + 1) for run in short_period_runs(words, period)]
    ids, scale = words.astype(np.uint64), 1
    while scale * EXPONENT <= longest:
        double = mixed(ids[:-scale], ids[scale:]) if len(ids) > scale else ids[:0]
        if scale > DIRECT:
            chosen = synchronising_set(ids, periodic_positions(runs, scale, len(ids)), scale)
            chosen = chosen[chosen < len(double)]
            order = np.argsort(double[chosen], kind="stable")
            at, context = chosen[order], double[chosen[order]]
            period = np.diff(at)
            near = np.flatnonzero((context[1:] == context[:-1]) & (period >= scale) & (period < 2 * scale))
            ends: dict[int, int] = {}
            for start, q in sorted(zip(at[near].tolist(), period[near].tolist())):
                if start < ends.get(q, 0):
                    continue
                before, after = agreeing(words, start - 1, q, -1), agreeing(words, start, q, 1)
                ends[q] = start + after
                if before + after + q >= EXPONENT * q:
                    runs.append((start - before, before + after + q, q))
        ids, scale = double, 2 * scale
    return runs


def runs_by_text(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, by start, then period."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    groups = defaultdict(list)
    for number, words in enumerate(texts):
        if len(words) >= LEAST_LENGTH:
            groups[len(words).bit_length()].append(number)
    for members in groups.values():
        while members:
            taken, total = [], 0
            while members and total < WORDS_AT_ONCE:
                taken.append(members.pop())
                total += len(texts[taken[-1]]) + 1
            number_of = defaultdict(count().__next__)
            ids, starts = [], []
            for number in taken:
                starts.append(len(ids))
                ids.extend(map(number_of.__getitem__, texts[number]))
                ids.append(number_of[number])  # a number, not a word: it occurs once
            longest = max(len(texts[number]) for number in taken)
            for start, length, period in find_runs(np.array(ids, np.int64), longest):
                if length >= LEAST_LENGTH:
                    place = int(np.searchsorted(starts, start, "right")) - 1
                    found[taken[place]].append((start - starts[place], length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words that stay when every run keeps only its first block."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [word for word, cuts in zip(words, np.cumsum(change).tolist()) if not cuts]
    return b" ".join(words).decode("utf-8", "replace")


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``periodicity``: the number of words, all runs, and the
    text with every run cut down to its first block."""
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [value.split() for value in batch]
            runs = runs_by_text(texts)
            yield pd.DataFrame({
                "n_words": [len(words) for words in texts],
                "runs": [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs],
                "collapsed": [collapsed(words, found) for words, found in zip(texts, runs)]})

    return docs.withColumn("periodicity", batch_udf(search, PERIODICITY)(as_bytes(text)))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one (ties: the first, then
    the smallest period) and digests of all runs and of the collapsed text."""
    runs = F.col("periodicity.runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("shortness"))))
    lines = F.array_join(F.transform(runs, lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    found = with_runs(docs).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), longest.alias("top"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("periodicity.collapsed").cast("binary"), 256).alias("collapsed_sha256"))
    period = -F.col("top.shortness")
    return found.select(
        "doc_id", "n_runs", (-F.col("top.back")).alias("start"), F.col("top.length").alias("length"), period.alias("period"),
        F.expr("1000 * top.length div -top.shortness").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
