"""Exact token counts of documents of any length.

A sentencepiece model merges symbols over the whole text, so its time and
memory grow with the text. Long documents are therefore encoded in
overlapping chunks with token offsets. Two neighbouring chunks are spliced
where both have a token boundary in their overlap and no piece of the
vocabulary holds the two characters on either side next to each other. No merge
can cross such a place, so the tokens behind it do not depend on what
stands before it: the spliced count equals that of the whole text. If an
overlap has no such place it is doubled, up to the rest of the text.

Models must leave the characters of a text as they are (an identity
normaliser); others are encoded whole.

Defined results: NULL and empty texts have no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcarbon.llm.corpus import batch_udf, read_text_table, tokenizer_path

CHUNK = 50_000
OVERLAP = 500
LIMIT = 4096
SPACE = "▁"  # stands for a space inside pieces


class ChunkedCounter:
    def __init__(self, model: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.joined = {piece[i:i + 2] for piece in pieces for i in range(len(piece) - 1)}
        probe = "\ufb01  \u3000 \u2460 x "  # a ligature, wide and repeated spaces, a circled digit
        self.identity = self.model.normalize(probe).replace(SPACE, " ").removeprefix(" ") == probe

    def starts(self, text: bytes, at: int, end: int) -> np.ndarray:
        """Where the tokens of one chunk begin, as byte positions in the text."""
        tokens = self.model.encode(text[at:end].decode(), return_type="proto").pieces
        return np.fromiter((t.begin for t in tokens), np.int64, len(tokens)) + at

    def splice(self, text: bytes, left: np.ndarray, right: np.ndarray, low: int, high: int) -> int | None:
        """A place between ``low`` and ``high`` that no merge of either chunk can cross."""
        shared = np.intersect1d(left, right)
        for at in shared[(shared > low) & (shared < high)].tolist():
            sides = text[at - 4:at].decode(errors="ignore")[-1:] + text[at:at + 4].decode(errors="ignore")[:1]
            if sides.replace(" ", SPACE) not in self.joined:
                return at
        return None

    def count(self, text: str) -> int:
        data = text.encode()
        if len(data) <= self.chunk + self.overlap or not self.identity:
            return len(self.model.encode(text, return_type="numpy"))

        def until(end: int) -> int:
            """The end of a chunk, moved on to the end of a character."""
            while end < len(data) and data[end] & 0xC0 == 0x80:
                end += 1
            return min(end, len(data))

        total, counted, overlap = 0, 0, self.overlap
        begin, following = 0, until(self.chunk)
        end = until(following + overlap)
        current = self.starts(data, begin, end)
        while end < len(data):
            next_end = until(end + self.chunk)
            after = self.starts(data, following, next_end)
            at = self.splice(data, current, after, following, end)
            if at is None:
                overlap *= 2
                end = until(following + overlap)
                current = self.starts(data, begin, end)
                continue
            total += int(((current >= counted) & (current < at)).sum())
            begin, counted, current, overlap = following, at, after, self.overlap
            following, end = until(next_end - overlap), next_end
        return total + int((current >= counted).sum())


@lru_cache(maxsize=2)
def counter_of(model: str, chunk: int, overlap: int) -> ChunkedCounter:
    """Loaded once per Python worker, which serves many tasks."""
    return ChunkedCounter(model, chunk, overlap)


def token_counts(docs: DataFrame, model: str, text: str = "text", into: str = "n_tokens",
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with the number of tokens of column ``text`` in ``into``."""
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = counter_of(model, chunk, overlap)
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn(into, batch_udf(count, "bigint")(F.col(text)))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds a context of ``LIMIT``."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts(docs, tokenizer_path("piece_bpe_32k.model"))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
