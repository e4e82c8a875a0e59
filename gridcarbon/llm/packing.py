"""Packing of documents into training sequences by minimum bin slack.

Documents become token ids with an end token; only those longer than a
sequence are cut, into full pieces after a first one that takes the rest.
Sequences are then planned from the *number of pieces of each length*, a
summary of ``capacity`` numbers however large the corpus is: take the
longest piece left, find by subset sums over the lengths left (a bit set of
reachable sums) the fullest combination that fits beside it, and use that
combination as often as its lengths allow. Each use removes its pieces.

Spark then gives the pieces of each length their places in the plan. Pieces
are numbered within salted groups, so that one very common length does not
meet in one task.

Defined results: a NULL or empty text is its end token alone; repeated rows
are packed as often as they occur; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcarbon.llm.corpus import batch_udf, checkpointed, read_text_table, tokenizer_path

CAPACITY = 1024
END_TOKEN = 2
PIECES_PER_GROUP = 10_000
# How the vocabulary's byte-pair encoding splits a text first.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


class ByteTokenizer:
    """Token ids of a byte-level BPE file ``<name>.json``.

    Its ranks in ``<name>.tiktoken`` give the same ids several times faster;
    texts that contain one of the file's special strings use the file itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(os.path.splitext(path)[0] + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.exact = Tokenizer.from_file(path)
        self.special = [token.content for token in self.exact.get_added_tokens_decoder().values()]

    def ids(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4")
        return np.frombuffer(array("I", self.fast.encode_ordinary(text)), np.uint32)


@lru_cache(maxsize=2)
def tokenizer_of(path: str) -> ByteTokenizer:
    """Loaded once per Python worker, which serves many tasks."""
    return ByteTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """Pieces (doc_id, piece, start, length, ids_crc32) of all documents."""
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = tokenizer_of(tokenizer)
        for texts in batches:
            rows = []
            for text in texts:
                ids = np.append(encoder.ids(text or ""), np.uint32(end_token)).astype("<u4", copy=False)
                first = len(ids) % capacity or capacity
                starts = [0, *range(first, len(ids), capacity)]
                rows.append([{"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b].tobytes())}
                             for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))])
            yield pd.Series(rows, dtype=object)

    pieces = batch_udf(cut, "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>")
    return docs.select("doc_id", F.explode(pieces("text")).alias("p")).select("doc_id", "p.*")


@dataclass
class Placement:
    """Where the pieces of one length go: from rank ``first`` on, ``uses`` of
    them per sequence, side by side from ``offset``."""
    first: int
    uses: int
    sequence: int
    offset: int


def fullest(left: np.ndarray, space: int) -> list[tuple[int, int]]:
    """The (length, number) pairs that fill ``space`` best, long pieces first."""
    reach, steps, full = 1, [], 1 << space
    lengths = np.flatnonzero(left[:space + 1])[::-1].tolist()
    for length in lengths:
        steps.append((length, reach))
        number, copies = min(int(left[length]), space // length), 1
        while number:
            copies = min(copies, number)
            reach |= reach << copies * length
            number -= copies
            copies *= 2
        reach &= 2 * full - 1
        if reach & full:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        number = 0
        while not before >> total & 1:
            total -= length
            number += 1
        if number:
            chosen.append((length, number))
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> dict[int, list[Placement]]:
    """Placements by length for the given number of pieces of each length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, number in counts.items():
        left[length] = number
    placed, plan, sequence = np.zeros(capacity + 1, np.int64), {length: [] for length in counts}, 0
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        uses = dict(fullest(left, capacity - longest))
        left[longest] += 1
        uses[longest] = uses.get(longest, 0) + 1
        times, offset = min(int(left[k]) // n for k, n in uses.items()), 0
        for length, number in sorted(uses.items(), reverse=True):
            plan[length].append(Placement(int(placed[length]), number, sequence, offset))
            placed[length] += number * times
            left[length] -= number * times
            offset += number * length
        sequence += times
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with ``sequence_id`` and ``offset``.
    The input is read three times and should be a stored table."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    groups = 1 + sum(counts.values()) // PIECES_PER_GROUP
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = salted.groupBy("length", "salt").count().select(
        "length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    ranked = (salted.withColumn("row", F.row_number().over(within) - 1).join(firsts, ["length", "salt"])
              .withColumn("rank", F.col("first") + F.col("row")))
    tables = {length: np.array([(p.first, p.uses, p.sequence, p.offset) for p in places]) for length, places in plan.items()}
    shared = pieces.sparkSession.sparkContext.broadcast(tables)

    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), np.int64)
        for length, rows in lengths.groupby(lengths).indices.items():
            table, rank = shared.value[length], ranks.to_numpy()[rows]
            first, uses, sequence, offset = table[np.searchsorted(table[:, 0], rank, "right") - 1].T
            out[rows, 0] = sequence + (rank - first) // uses
            out[rows, 1] = offset + (rank - first) % uses * length
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    place.__annotations__ = {"lengths": pd.Series, "ranks": pd.Series, "return": pd.DataFrame}
    placed = ranked.withColumn("at", batch_udf(place, "sequence_id bigint, offset bigint")("length", "rank"))
    return placed.select(*pieces.columns, "at.sequence_id", "at.offset")


def pack_texts(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its sequence and its place there."""
    return pack(checkpointed(token_pieces(docs, tokenizer, capacity)), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    return pack_texts(docs, tokenizer_path("byte_bpe_50k.json"))
