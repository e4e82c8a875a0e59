"""Near-duplicate documents by one-permutation MinHash and star candidates.

A document's set holds its distinct runs of ``RUN`` words. One hash per
member fills ``BANDS * ROWS`` bins with their smallest member; an empty bin
borrows from the first filled bin in an order of its own (optimal
densification), so short texts have full signatures too. Documents that
agree in a whole band share a bucket.

Documents with equal sets are one class and take part once. Every bucket has
a centre: the member that shares most buckets with others, which in a family
of copies is the text they stem from. Each document joins the star of one
centre only, so candidates grow with the documents and not with the pairs of a
bucket. All members of a star are compared on their full sets. Buckets that
still hold members of several components and stars are compared after that, so
every two documents that share a bucket are compared or are in one component.

Large stars and buckets are dealt into blocks, and each task compares two
blocks. It returns only links that join two components, fewer than its members.

Defined results: words are cut at white space, A-Z in lower case; a text of
fewer than ``RUN`` words is one run; NULL and empty texts have an empty set
and are linked with nothing, also not with each other; rows that repeat a
doc_id belong to one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gridcarbon.llm.corpus import as_bytes, batch_udf, checkpointed, read_text_table, send_package
from gridcarbon.sources.store import write_once

RUN = 5
SIMILARITY_PERCENT = 85  # of the members of two sets, unless a caller asks for another
BANDS, ROWS = 32, 8
BINS = BANDS * ROWS
BLOCK_RUNS = 1 << 20  # of the members of one block, 8 MB of hashes
MULTIPLIERS = np.random.default_rng(11).integers(1, 2**63, max(RUN, ROWS), np.uint64) | np.uint64(1)
BORROW_ORDER = np.array([np.random.default_rng(i).permutation(BINS) for i in range(BINS)])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def runs_of(text: bytes) -> np.ndarray:
    """The document's set: sorted distinct hashes of its runs of words."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(RUN, len(h))
    last = len(h) - length + 1
    total = np.full(last, length, np.uint64)
    for i in range(length):
        total += h[i:i + last] * MULTIPLIERS[i]
    return np.unique(mixed(total))


def buckets_of(runs: np.ndarray) -> np.ndarray:
    """One bucket per band from the densified one-permutation signature."""
    bins = (runs >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    signature, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    signature[bins[first]], filled[bins[first]] = runs[first], True
    empty = np.flatnonzero(~filled)
    order = BORROW_ORDER[empty]
    signature[empty] = signature[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    bands = (signature.reshape(BANDS, ROWS) * MULTIPLIERS[:ROWS]).sum(axis=1, dtype=np.uint64)
    return mixed(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_hash, buckets) of every document."""
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [runs_of(t) for t in texts]
            yield pd.DataFrame({
                "n_shingles": [len(s) for s in sets],
                "set_hash": [xxh3_64_intdigest(s.tobytes()) - 2**63 for s in sets],
                "buckets": [buckets_of(s) if len(s) else [] for s in sets]})

    signed = batch_udf(sign, "n_shingles bigint, set_hash bigint, buckets array<bigint>")
    return docs.select("doc_id", signed(as_bytes("text")).alias("s")).select("doc_id", "s.*")


def shared_buckets(classes: DataFrame) -> DataFrame:
    """(bucket, doc_id, n_shingles, star) of all members of buckets that hold
    several. ``star`` is the centre that a document joins."""
    members = classes.select(F.explode("buckets").alias("bucket"), F.col("class_id").alias("doc_id"), "n_shingles")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = checkpointed(members.join(sizes, "bucket"))
    degrees = shared.groupBy("doc_id").agg(F.sum("size").alias("degree"))
    rank = F.struct("degree", (-F.col("doc_id")).alias("order"))
    centres = shared.join(degrees, "doc_id").groupBy("bucket").agg(F.max(rank).alias("centre"))
    stars = shared.join(centres, "bucket").groupBy("doc_id").agg((-F.max("centre")["order"]).alias("star"))
    return checkpointed(shared.select("bucket", "doc_id", "n_shingles").join(stars, "doc_id"))


def joining_links(texts: list[bytes], labels: list[int], apart: list[tuple], percent: int) -> Iterator[tuple[int, int]]:
    """Positions of similar texts that join different labels, each join once.
    Texts are compared only if both entries of ``apart`` differ."""
    sets = [runs_of(t) for t in texts]
    sizes = np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    label, apart = np.unique(labels, return_inverse=True)[1], np.array(apart)
    held = np.zeros(len(numbers), bool)
    for a in range(len(texts) - 1):
        later = slice(a + 1, None)
        open_to = (label[later] != label[a]) & (apart[later] != apart[a]).all(axis=1)
        if not open_to.any():
            continue
        own = numbers[starts[a]:starts[a + 1]]
        held[own] = True
        common = np.diff(np.concatenate([[0], np.cumsum(held[numbers])])[starts[a + 1:]])
        held[own] = False
        similar = open_to & (common > 0) & (100 * common >= percent * (sizes[a] + sizes[later] - common))
        for b in np.flatnonzero(similar) + a + 1:
            if label[a] != label[b]:
                label[label == label[b]] = label[a]
                yield a, b


def links_within(groups: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the components of each group's members.
    ``groups``: (group, doc_id, n_shingles, component, seen); members that have
    the same ``seen`` have been compared before."""
    blocks = F.ceil(F.sum("n_shingles") / BLOCK_RUNS).cast("int")
    dealt = groups.join(groups.groupBy("group").agg(blocks.alias("blocks")), "group")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                         "doc_id", "component", "seen", "block")
    task = ["group", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for (_, low, high), members in groupby(rows, key=lambda r: (r.group, r.low, r.high)):
            members = list(members)
            ids = [m.doc_id for m in members]
            # Two members of one block meet in the task of that block alone.
            apart = [(m.seen, m.block if low < high else i) for i, m in enumerate(members)]
            found = list(joining_links([m.text for m in members], [m.component for m in members], apart, percent))
            if found:
                yield pd.DataFrame({"a": [ids[i] for i, _ in found], "b": [ids[i] for _, i in found]})

    send_package()
    return (dealt.join(texts, "doc_id").repartition(*task).sortWithinPartitions(*task, "doc_id")
            .mapInPandas(compare, "a bigint, b bigint"))


def components(edges: DataFrame) -> DataFrame:
    """(doc_id, component) for every end of an edge (a, b): the smallest id it
    can reach. Each round takes the smallest label of the neighbours and then
    that label's own label, so long chains shorten quickly. Labels are written
    and read again, so that Spark knows their size: its estimates for
    checkpoints multiply with every join, until planning never ends."""
    spark = edges.sparkSession
    both = checkpointed(edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
                        .select("e.a", "e.b").distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.col("doc_id")).alias("component")))
    while True:
        reached = (both.join(labels, both["b"] == labels["doc_id"]).groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(reached, labels["doc_id"] == reached["a"]).select(
            "doc_id", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("doc_id").alias("component"), F.col("component").alias("further"))
        after = write_once(spark, lower.join(jump, "component", "left").select(
            "doc_id", "before", F.least("component", "further").alias("component")), "labels")
        changed = not after.where("before != component").isEmpty()
        labels = after.select("doc_id", "component")
        if not changed:
            return labels


def linked_components(classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """(doc_id, component) of the documents that are linked with another."""
    shared = shared_buckets(classes)
    texts = checkpointed(docs.select("doc_id", as_bytes("text").alias("text"))
                         .join(shared.select("doc_id").distinct(), "doc_id").distinct())
    stars = shared.select(F.col("star").alias("group"), "doc_id", "n_shingles", F.col("doc_id").alias("component"),
                          F.col("doc_id").alias("seen")).distinct()
    found = checkpointed(links_within(stars, texts, percent))
    labelled = shared.join(components(found), "doc_id", "left").select(
        F.col("bucket").alias("group"), "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"), F.col("star").alias("seen"))
    several = labelled.groupBy("group").agg(
        F.min("component").alias("c"), F.max("component").alias("d"), F.min("seen").alias("s"), F.max("seen").alias("t")).where("c < d AND s < t")
    return components(found.union(links_within(checkpointed(labelled.join(several.select("group"), "group")), texts, percent)))


def group_near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document. Two are linked
    if they share at least ``percent`` of the members of both sets."""
    signed = checkpointed(signatures(docs.where("doc_id IS NOT NULL")))
    classes = checkpointed(signed.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(
        F.min("doc_id").alias("class_id"), F.min_by("buckets", "doc_id").alias("buckets")))
    labels = linked_components(classes, docs, percent)
    grouped = signed.join(classes.select("set_hash", "n_shingles", "class_id"), ["set_hash", "n_shingles"], "left")
    return (grouped.join(labels.withColumnRenamed("doc_id", "class_id"), "class_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    return group_near_duplicates(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))
