"""Removal of passages that an earlier document already holds.

A window is ``WINDOW`` consecutive words. Every word is removed that lies in a
window whose words also stand, in this order, in a document with a smaller id.

1. Each window is named by the least hash among its runs of ``RUN`` words, so
   equal windows have equal names and neighbours mostly share one. Names that
   occur once can't belong to a repeated window. The others are marked in a
   table of bits of fixed size that every executor gets; marks that fall
   together only let a few more windows through.
2. Stretches of text under marked names are written out, and for each name the
   first document that has it. Its stretches are the references.
3. References are cut into shards of limited size. A suffix automaton of each
   shard follows the stretches of other documents and reports every match of a
   whole window. A stretch visits only the shard of its names' first documents,
   so work grows with the repeated text and not with documents times shards. A
   shard that very many stretches visit is dealt to several tasks.
4. A few windows share a name with an earlier document that does not hold them.
   What no automaton matched goes through steps 2 and 3 once more, with the
   hash of all its words as a window's name.

Defined results: words are cut at white space and compared exactly; NULL,
empty and shorter texts have no window and lose nothing; rows that repeat a
doc_id are one document, whose texts take nothing from each other; rows
without a doc_id stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gridcarbon.llm.automaton import SuffixAutomaton
from gridcarbon.llm.corpus import as_bytes, batch_udf, read_text_table, send_package
from gridcarbon.sources.store import write_once

WINDOW = 13
RUN = 5
MARK_BITS = 28  # 2**28 bits are 32 MB
BITS_PER_ROW = 1 << 15  # as Spark's bitmap functions have them
STRETCH_WINDOWS = 4000  # longer stretches are cut, each window staying whole
NAMES = "struct<place: array<int>, length: array<int>, name: array<bigint>>"
SHARD_WORDS = 200_000  # of references in one automaton
VISITING_WORDS = 4_000_000  # that one task lets follow an automaton
FACTORS = np.random.default_rng(13).integers(1, 2**63, WINDOW, np.uint64) | np.uint64(1)


def hashes_of(words: list[bytes], length: int) -> np.ndarray:
    """64-bit hashes of all runs of ``length`` words."""
    last = len(words) - length + 1
    if last <= 0:
        return np.zeros(0, np.uint64)
    single = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    total = np.zeros(last, np.uint64)
    for i in range(length):
        total += single[i:i + last] * FACTORS[i]
    total = (total ^ (total >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    return total ^ (total >> np.uint64(28))


def window_names(words: list[bytes]) -> np.ndarray:
    """For each window the least hash of its runs."""
    runs = hashes_of(words, RUN)
    last = len(words) - WINDOW + 1
    if last <= 0:
        return runs[:0]
    least = runs[:last]
    for i in range(1, WINDOW - RUN + 1):
        least = np.minimum(least, runs[i:i + last])
    return least


def spans_of(hit: np.ndarray) -> np.ndarray:
    """(start, end) of each unbroken row of set entries."""
    return np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2)


def rows_of_names(named: np.ndarray) -> dict[str, np.ndarray]:
    """Neighbouring windows with one name: their places, numbers and names."""
    place = np.flatnonzero(np.diff(named, prepend=~named[:1])).astype(np.int32)
    return {"place": place, "length": np.diff(place, append=np.int32(len(named))), "name": named[place].view(np.int64)}


def marks_of(hashes: DataFrame) -> np.ndarray:
    """Bits that are set for the values of the column ``hash``."""
    bit = F.shiftrightunsigned("hash", 64 - MARK_BITS)
    rows = (hashes.groupBy(F.floor(bit / BITS_PER_ROW).alias("row"))
            .agg(F.bitmap_construct_agg(bit % BITS_PER_ROW).alias("bits")).collect())
    marks = np.zeros((1 << MARK_BITS) // 8, np.uint8).reshape(-1, BITS_PER_ROW // 8)
    for row in rows:
        marks[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return marks.reshape(-1)


def is_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - MARK_BITS)
    return (marks[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


def shared_names(docs: DataFrame) -> DataFrame:
    """Names (column ``hash``) of windows in two documents or more."""
    def names(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([np.unique(window_names(text.split())).view(np.int64) for text in batch])

    return docs.select(F.explode(batch_udf(names, "array<bigint>")(as_bytes("text"))).alias("hash")).groupBy("hash").count().where("count > 1")


def marked_stretches(docs: DataFrame, marks: np.ndarray) -> DataFrame:
    """(doc_id, text_hash, start, stretch, names, stretch_id): the words under
    marked names. Cut stretches overlap, so that each of their windows is in one."""
    sent = docs.sparkSession.sparkContext.broadcast(marks)

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = []
            for text in batch:
                words = text.split()
                named = window_names(words)
                parts = [(at, min(at + STRETCH_WINDOWS, end)) for start, end in spans_of(is_marked(sent.value, named)).tolist()
                         for at in range(start, end, STRETCH_WINDOWS)]
                found.append([{"start": a, "stretch": b" ".join(words[a:b + WINDOW - 1]), "names": rows_of_names(named[a:b])}
                              for a, b in parts])
            yield pd.Series(found)

    stretches = batch_udf(cut, f"array<struct<start: int, stretch: binary, names: {NAMES}>>")(as_bytes("text"))
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.inline(stretches))
            .withColumn("stretch_id", F.monotonically_increasing_id()))


def with_window_hashes(stretches: DataFrame) -> DataFrame:
    """``stretches`` in which every window is named by the hash of its words."""
    def names(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([rows_of_names(hashes_of(stretch.split(), WINDOW)) for stretch in batch], columns=["place", "length", "name"])

    return stretches.withColumn("names", batch_udf(names, NAMES)("stretch"))


def first_documents(stretches: DataFrame) -> DataFrame:
    """(stretch_id, owners): for each row of windows with one name that occurs
    elsewhere too, its place and length and the smallest id that has the name."""
    each = F.inline(F.arrays_zip("place", "length", "name"))
    named = stretches.select("doc_id", "stretch_id", "names.*")
    owners = (named.select("doc_id", each).groupBy("name").agg(F.min("doc_id").alias("owner"), F.count("*").alias("times"))
              .where("times > 1").select("name", "owner"))
    return (named.select("stretch_id", each).join(owners, "name")
            .groupBy("stretch_id").agg(F.collect_list(F.struct("place", "length", "owner")).alias("owners")))


def pieces_by_owner(stretches: DataFrame) -> DataFrame:
    """(doc_id, text_hash, owner, start, piece, n_words): neighbouring windows
    whose names have the same first document, as text."""
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, owners in batches:
            found = []
            for text, rows in zip(texts, owners):
                words = text.split()
                place, length, owner = np.array(sorted((r["place"], r["length"], r["owner"]) for r in rows)).T
                end = place + length
                breaks = np.flatnonzero((place[1:] != end[:-1]) | (owner[1:] != owner[:-1])) + 1
                found.append([{"owner": int(owner[a]), "from": int(place[a]), "piece": b" ".join(words[place[a]:end[b - 1] + WINDOW - 1]),
                               "n_words": int(end[b - 1] - place[a]) + WINDOW - 1}
                              for a, b in zip([0, *breaks.tolist()], [*breaks.tolist(), len(place)])])
            yield pd.Series(found)

    cut.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.Series]}
    pieces = batch_udf(cut, "array<struct<owner: bigint, `from`: int, piece: binary, n_words: int>>")("stretch", "owners")
    return (stretches.join(first_documents(stretches), "stretch_id").select("doc_id", "text_hash", "start", F.inline(pieces))
            .select("doc_id", "text_hash", "owner", (F.col("start") + F.col("from")).alias("start"), "piece", "n_words"))


def matched_pieces(pieces: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, end, stretch): words in windows that the
    automaton of a shard of references finds in an earlier document. Rows with
    a ``stretch`` hold windows that it doesn't find, as text."""
    is_reference = F.col("doc_id") == F.col("owner")
    words = pieces.agg(F.sum(F.when(is_reference, F.col("n_words")))).first()[0] or 0
    sharded = pieces.withColumn("shard", F.pmod(F.xxhash64("owner"), F.lit(1 + words // SHARD_WORDS)))
    tasks = sharded.groupBy("shard").agg((1 + F.floor(F.sum("n_words") / VISITING_WORDS)).cast("int").alias("tasks"))
    task = F.pmod(F.xxhash64("doc_id", "start"), F.col("tasks")).cast("int")
    seats = F.when(is_reference, F.sequence(F.lit(0), F.col("tasks") - 1)).otherwise(F.array(task))
    seated = (sharded.join(tasks, "shard").select("shard", F.explode(seats).alias("task"), (~is_reference).alias("visits"),
                                                  "doc_id", "text_hash", "start", "piece")
              .repartition("shard", "task").sortWithinPartitions("shard", "task", "visits"))

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, references, vocabulary, automaton, first = None, [], {}, None, {}
        for batch in batches:
            found = []
            for shard, task, visits, doc_id, text_hash, start, piece in batch.itertuples(index=False):
                if at != (shard, task):
                    at, references, vocabulary, automaton = (shard, task), [], {}, None
                words = piece.split()
                if not visits:
                    references.append((doc_id, [vocabulary.setdefault(w, len(vocabulary)) for w in words]))
                    continue
                if automaton is None:
                    automaton = SuffixAutomaton([ids for _, ids in references], WINDOW)
                    first = {state: min(references[i][0] for i in owners) for state, owners in automaton.owners.items()}
                known = np.zeros(len(words) - WINDOW + 1, bool)
                for end, _, _, states in automaton.matches([vocabulary.get(w, -1) for w in words]):
                    known[end - WINDOW] = first[states[0]] < doc_id
                found += [(doc_id, text_hash, start + a, start + b + WINDOW - 1, None) for a, b in spans_of(known).tolist()]
                found += [(doc_id, text_hash, start + a, start + b + WINDOW - 1, b" ".join(words[a:b + WINDOW - 1]))
                          for a, b in spans_of(~known).tolist()]
            yield pd.DataFrame(found, columns=["doc_id", "text_hash", "start", "end", "stretch"])

    send_package()
    return seated.mapInPandas(follow, "doc_id bigint, text_hash bigint, start int, end int, stretch binary")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, removed_spans) of the texts that lose words."""
    spark = docs.sparkSession
    stretches = write_once(spark, marked_stretches(docs, marks_of(shared_names(docs))), "marked-stretches")
    found = []
    for left_over in (False, True):
        if left_over:
            left = matched.where("stretch IS NOT NULL").withColumn("stretch_id", F.monotonically_increasing_id())
            stretches = write_once(spark, with_window_hashes(left), "unmatched-stretches")
        pieces = write_once(spark, pieces_by_owner(stretches), "repeated-pieces")
        matched = write_once(spark, matched_pieces(pieces), "matched-pieces")
        found.append(matched.where("stretch IS NULL"))
    both = found[0].union(found[1]).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("removed_spans"))
    return write_once(spark, both, "repeated-spans")


def without_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``passages`` in the place of ``removed_spans``."""
    def remove(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, removed in batches:
            counts, cuts, kept = [], [], []
            for text, spans in zip(texts, removed):
                words = text.split()
                counts.append(len(words))
                if spans is not None:
                    stays = np.ones(len(words), bool)
                    for span in spans:
                        stays[span["start"]:span["end"]] = False
                    words = [word for word, stay in zip(words, stays.tolist()) if stay]
                cuts.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode("utf-8", "replace"))
            yield pd.DataFrame({"n_words": counts, "n_removed": cuts, "kept": kept})

    remove.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.DataFrame]}
    passages = batch_udf(remove, "n_words bigint, n_removed bigint, kept string")(as_bytes("text"), "removed_spans")
    return docs.withColumn("passages", passages).drop("removed_spans")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``passages``: the number of words, how many are removed,
    and the text that stays, its words joined by single spaces. Only texts
    that lose something are shuffled, and few others."""
    spark = docs.sparkSession
    spans = repeated_spans(docs.where("doc_id IS NOT NULL").select("doc_id", "text")).withColumnsRenamed(
        {"doc_id": "span_doc", "text_hash": "span_text"})
    sent = spark.sparkContext.broadcast(marks_of(spans.select(F.col("span_text").alias("hash"))))

    def changes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(is_marked(sent.value, batch.to_numpy(np.int64).view(np.uint64)))

    split = docs.drop("passages").withColumn("loses_words", batch_udf(changes, "boolean")(F.xxhash64("text")))
    whole = split.where("NOT loses_words").withColumn("removed_spans", F.lit(None).cast(spans.schema["removed_spans"].dataType))
    cut = split.where("loses_words").join(
        spans, (F.col("doc_id") == F.col("span_doc")) & (F.xxhash64("text") == F.col("span_text")), "left").drop("span_doc", "span_text")
    return without_spans(whole.unionByName(cut).drop("loses_words"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = without_repeats(read_text_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "passages.n_words", "passages.n_removed",
                       F.sha2(F.col("passages.kept").cast("binary"), 256).alias("kept_sha256"))
