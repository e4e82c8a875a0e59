"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it wrote, so a failed run resumes from
whole tables and no stage recomputes another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcarbon.llm.corpus import read_text_table, tokenizer_path
from gridcarbon.llm.decontamination import without_benchmark
from gridcarbon.llm.languages import in_known_language
from gridcarbon.llm.near_duplicates import group_near_duplicates
from gridcarbon.llm.packing import pack_texts
from gridcarbon.llm.secrets import without_secrets
from gridcarbon.sources.store import write_once

NEAR_COPY_PERCENT = 80  # of the runs of words that two texts have together


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``n_chars`` of the text as it now is."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    return docs.select(*columns)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in known languages, mixed ones included."""
    return in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the smallest doc_id."""
    others = group_near_duplicates(docs, NEAR_COPY_PERCENT).where("doc_id != component_id").select("doc_id")
    by_id = docs.repartition("doc_id").dropDuplicates(["doc_id", "text"])
    return by_id.join(others, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut test items out of the texts; drop documents that are mostly such."""
    return _measured(without_benchmark(docs, read_text_table(spark, data_dir, "benchmark")), docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials that look live; copied examples stay."""
    return _measured(without_secrets(docs, "doc_id", "source"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack_texts(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("remove_benchmarks", remove_benchmarks),
    ("redact_secrets", redact_secrets),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_text_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_once(spark, stage(spark, docs, data_dir), name.replace("_", "-"))
    return docs
