"""Secrets in texts, judged by who holds them, in DataFrame functions only.

Patterns find assignments, access keys, long hex strings and other long
tokens that mix letters and digits. Every found value is hashed, and over
the whole corpus the distinct repositories and owners of each hash are
counted. A value that many owners share, or that very many repositories hold,
is a copied example; any other looks like a live credential.

Assignments, access keys and hex strings are always reported. Other tokens
(kind ``token``) are added only if they look live.

Positions are code points, end exclusive. They follow from splitting a text
at a pattern: the lengths of the parts and matches before a match add up to
its start.

Defined results: NULL and empty texts hold no secrets; a NULL owner or
repository is not counted; repeated rows count once per owner; rows that
share a doc_id, or have none, keep the findings of their own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcarbon.llm.corpus import checkpointed, read_text_table

# Kind, pattern, group that holds the value, least length of the value.
PATTERNS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
    ("token", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])[A-Za-z0-9+/_=-]{32,}", 0, 32),
]
# The same patterns, quick to rule a text out.
HINTS = {
    "assign": PATTERNS[0][1],
    "access": r"AKIA[A-Z0-9]{16}",
    "hex": r"[0-9a-f]{24}",
    "token": r"[A-Za-z0-9+/_=-]{32}",
}
REPORTED = ["assign", "access", "hex"]
# A value held by at least this many owners is a copied example.
EXAMPLE_OWNERS = 4
# So is one in at least this many repositories, even of a single owner.
EXAMPLE_REPOSITORIES = 1000
REDACTED = "<secret>"

FINDING = "array<struct<start: int, kind_order: int, kind: string, end: int, value: string, value_start: int>>"


def matches(text: str, kind: str) -> Column:
    """All matches of one kind in a text, in order."""
    order = [k for k, *_ in PATTERNS].index(kind)
    _, pattern, group, least = PATTERNS[order]
    column = F.col(text)
    whole = F.regexp_extract_all(column, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(column, F.lit(pattern), F.lit(group))
    between = F.split(column, pattern, -1)
    pieces = F.arrays_zip(between.alias("gap"), whole.alias("match"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(FINDING).alias("found"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.char_length(piece["gap"])
        end = begin + F.coalesce(F.char_length(piece["match"]), F.lit(0))
        finding = F.struct(begin.alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"), end.alias("end"),
                           piece["value"].alias("value"), (end - F.char_length(piece["value"])).alias("value_start"))
        keep = F.coalesce(F.char_length(piece["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["found"], F.array(finding))).otherwise(state["found"]).alias("found"))

    found = F.aggregate(pieces, start.cast(f"struct<at: int, found: {FINDING}>"), lambda s, p: step(s, p).cast(f"struct<at: int, found: {FINDING}>"), lambda s: s["found"])
    return F.when(column.rlike(HINTS[kind]), found).otherwise(F.array().cast(FINDING))


def with_candidates(docs: DataFrame, text: str, into: str) -> DataFrame:
    """``docs`` with all matches of all kinds in ``into``, by start, then kind."""
    return docs.withColumn(into, F.array_sort(F.concat(*[matches(text, kind) for kind, *_ in PATTERNS])))


def ownership(candidates: DataFrame) -> DataFrame:
    """Per value hash: distinct repositories and owners, and whether it looks
    live. ``candidates``: (value_hash, repository, owner)."""
    once = candidates.distinct()
    per_owner = once.groupBy("value_hash", "owner").agg(F.count("repository").alias("repositories"))
    return (per_owner.groupBy("value_hash").agg(F.count("owner").alias("owners"), F.sum("repositories").alias("repositories"))
            .withColumn("live", (F.col("owners") < EXAMPLE_OWNERS) & (F.col("repositories") < EXAMPLE_REPOSITORIES)))


def find_secrets(docs: DataFrame, repository: str, owner: str, text: str = "text") -> DataFrame:
    """(doc_id, text_hash, findings) of the documents that hold secrets: each
    finding has its span, kind, owners, repositories and whether it looks live."""
    found = with_candidates(docs.select("doc_id", F.col(repository).cast("string").alias("repository"),
                                        F.col(owner).cast("string").alias("owner"), F.coalesce(text, F.lit("")).alias("text")), "text", "found")
    rows = checkpointed(found.select("doc_id", F.xxhash64("text").alias("text_hash"), "repository", "owner", F.explode("found").alias("f"))
                        .withColumn("value_hash", F.sha2(F.col("f.value").cast("binary"), 256)))
    judged = rows.join(ownership(rows.select("value_hash", "repository", "owner")), "value_hash")
    reported = judged.where(F.col("f.kind").isin(REPORTED) | F.col("live"))
    return reported.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(F.struct(
        "f.start", "f.kind_order", "f.kind", "f.end", "f.value_start", "owners", "repositories", "live"))).alias("findings"))


def with_findings(docs: DataFrame, text_hash: str, secrets: DataFrame, into: str) -> DataFrame:
    """``docs`` with the findings of each row's own id and text, or NULL.
    Column ``text_hash`` holds the XXH64 of the text and is dropped."""
    found = secrets.select(F.col("doc_id").alias("secret__id"), F.col("text_hash").alias("secret__text"), F.col("findings").alias(into))
    same = docs["doc_id"].eqNullSafe(found["secret__id"]) & (docs[text_hash] == found["secret__text"])
    return docs.join(found, same, "left").drop("secret__id", "secret__text", text_hash)


def without_secrets(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """``docs`` with every live-looking value in ``text`` replaced by
    ``REDACTED``; copied examples stay."""
    live = (find_secrets(docs, repository, owner).withColumn("findings", F.filter("findings", lambda f: f["live"]))
            .where(F.size("findings") > 0))
    joined = with_findings(docs.withColumn("secret__hash", F.xxhash64("text")), "secret__hash", live, "secret__found")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))

    def step(state: Column, f: Column) -> Column:
        gap = F.col("text").substr(state["at"] + 1, F.greatest(f["value_start"] - state["at"], F.lit(0)))
        covered = f["value_start"] < state["at"]
        return F.struct(F.greatest(state["at"], f["end"]).alias("at"),
                        F.concat(state["kept"], F.when(covered, F.lit("")).otherwise(F.concat(gap, F.lit(REDACTED)))).alias("kept"))

    by_value = F.array_sort(F.transform("secret__found", lambda f: F.struct(f["value_start"].alias("value_start"), f["end"].alias("end"))))
    cut = F.aggregate(by_value, start, step, lambda s: F.concat(s["kept"], F.col("text").substr(s["at"] + 1, F.char_length("text"))))
    return joined.withColumn("text", F.when(F.col("secret__found").isNull(), F.col("text")).otherwise(cut)).drop("secret__found")


def as_spans(findings: Column) -> Column:
    """``kind:start:end`` of each finding, comma-joined."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets by kind, their spans, and how many look live. A
    document stands for a repository, its source for the owner."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    found = with_findings(docs.select("doc_id", F.xxhash64("text").alias("text_hash")), "text_hash",
                          find_secrets(docs, "doc_id", "source"), "findings")
    base = F.filter("findings", lambda f: f["kind"].isin(REPORTED))

    def number(kind: str) -> Column:
        return F.coalesce(F.size(F.filter("findings", lambda f: f["kind"] == kind)), F.lit(0)).cast("long").alias(f"n_{kind}")

    found = found.withColumn("findings", F.coalesce("findings", F.array().cast(dict(found.dtypes)["findings"])))
    return found.select(
        "doc_id", *map(number, REPORTED), F.sha2(as_spans(base).cast("binary"), 256).alias("base_sha256"),
        as_spans(F.col("findings")).alias("spans"),
        F.size(F.filter("findings", lambda f: f["live"])).cast("long").alias("n_live"))
