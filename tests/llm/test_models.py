"""Language, toxicity and quality models: held-out accuracy and odd rows."""

from __future__ import annotations


import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcarbon.llm import languages, quality, toxicity
from gridcarbon.llm.corpus import read_text_table


def held_out_accuracy(scored, truth, column):
    rows = scored.where("held_out").join(truth, "doc_id").where(F.col(column).isNotNull())
    return rows.agg(F.avg((F.col("predicted") == F.col(column)).cast("double"))).first()[0]


def test_quality_on_held_out_rows(spark, sf001):
    assert held_out_accuracy(quality.document_quality(spark, sf001), read_text_table(spark, sf001, "labels"), "quality") > 0.95


def test_toxicity_on_held_out_rows(spark, sf001):
    assert held_out_accuracy(toxicity.document_toxicity(spark, sf001), read_text_table(spark, sf001, "labels"), "toxic") > 0.9


def test_language_on_held_out_rows(spark, sf001):
    scored = languages.document_languages(spark, sf001).withColumnRenamed("lang_pred", "predicted")
    assert held_out_accuracy(scored, read_text_table(spark, sf001, "documents").select("doc_id", "lang"), "lang") > 0.98


def test_rows_with_nulls_are_scored(spark, odd):
    for job in (quality.document_quality, toxicity.document_toxicity, languages.document_languages):
        rows = job(spark, odd).collect()
        assert len(rows) == read_text_table(spark, odd, "documents").count()
        assert all(0 <= r["score"] <= 1 for r in rows)


def test_without_labels_or_texts(spark, make_docs):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id bigint, y int")
    docs = make_docs([None, "", "some words here"])
    measured = quality.document_statistics(docs)
    assert {r["score"] for r in quality.with_scores(measured, quality.fit(measured, labels, "y")).collect()} == {0.5}
    assert {r["score"] for r in toxicity.score_documents(docs, labels, "y").collect()} == {0.0}
    model = languages.learn(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r["language"]["lang_pred"] for r in languages.with_language(docs, model).collect()} == {"und"}


def test_block_max_search_equals_brute_force():
    rng = np.random.default_rng(1)
    idf = rng.uniform(1, 5, 40)

    def draw():
        return tuple(sorted(set(rng.integers(0, 40, rng.integers(1, 6)).tolist())))

    examples = [(t := draw(), tuple(rng.integers(1, 4, len(t)).tolist()), int(i % 2), 1.0, i) for i in range(900)]
    index = toxicity.BlockMaxIndex(idf, examples)
    dense = np.zeros((len(index.doc_ids), 40))
    place = {d: i for i, d in enumerate(index.doc_ids)}
    for terms, counts, _, _, doc_id in examples:
        if doc_id in place:
            dense[place[doc_id], list(terms)] = index.vector(terms, counts)
    for terms, counts, *_ in examples[:100]:
        query = np.zeros(40)
        query[list(terms)] = index.vector(terms, counts)
        _, cosines = index.nearest(terms, counts)
        np.testing.assert_allclose(cosines, np.sort(dense @ query)[::-1][:len(cosines)], atol=1e-9)


def test_search_among_many_alike_examples_takes_a_few_array_steps(monkeypatch):
    """Where every example shares words with the query, no block can be left
    out, so the work of a search must not consist of steps per block."""
    examples = [((0, 1 + i % 39), (1, 1 + i // 39), int(i % 2), 1.0, i) for i in range(20_000)]
    index = toxicity.BlockMaxIndex(np.ones(40), examples)
    sorts, lexsort = [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: sorts.append(len(keys[0])) or lexsort(keys))
    found, cosines = index.nearest((0, 5), (1, 40))
    assert len(found) == toxicity.NEIGHBOURS and cosines[0] == pytest.approx(1)
    assert len(sorts) == 1


def test_mixed_text_is_split_into_spans(spark, sf001):
    docs = read_text_table(spark, sf001, "documents")
    model = languages.learn(docs.select("doc_id", "text", "lang"))
    parts = {lang: " ".join(r["text"] for r in docs.where(F.col("lang") == lang).orderBy("doc_id").limit(3).collect()).split()[:60] for lang in ("en", "de")}
    (main, share, spans), = model.identify([" ".join(parts["en"] + parts["de"])])
    assert main in ("en", "de") and 0.3 < share < 0.8
    assert {s["lang"] for s in spans if s["end"] - s["start"] > 20} == {"en", "de"}


def test_every_summing_of_statistics_reads_whole_texts():
    assert quality.statistics(b"a b\n" * 1000)[6] > quality.statistics(b"a b\n" * 10)[6]
    assert quality.statistics(b"") == [0.0] * 13


def test_texts_in_known_languages_stay(spark, sf001):
    docs = read_text_table(spark, sf001, "documents").where("doc_id < 60")
    odd = spark.createDataFrame([(900, "123 !!", None, "s", 6), (901, None, None, "s", None), (902, "привет всем людям", None, "s", 17)], docs.schema)
    mixed = docs.groupBy().agg(F.concat_ws(" ", F.collect_list("text")).alias("text")).select(
        F.lit(903).cast("long").alias("doc_id"), "text", F.lit(None).cast("string").alias("lang"), F.lit("s").alias("source"), F.lit(0).cast("long").alias("n_chars"))
    kept = {r["doc_id"] for r in languages.in_known_language(docs.union(odd).union(mixed)).select("doc_id").collect()}
    assert kept == {*range(60), 903}


def test_one_known_word_does_not_make_a_text_known(spark, sf001):
    docs = read_text_table(spark, sf001, "documents").where("doc_id < 60")
    foreign = "привет всем людям " * 50 + "example"  # made up for the test
    odd = spark.createDataFrame([(900, foreign, None, "s", len(foreign))], docs.schema)
    assert languages.in_known_language(docs.union(odd)).where("doc_id = 900").isEmpty()
    (_, share, _), = languages.learn(docs).identify([foreign])
    assert 0 < share < 0.1


def test_a_language_with_very_many_texts_is_still_learned(spark, sf001, monkeypatch):
    """As if each language had far more labelled texts than are drawn."""
    docs = read_text_table(spark, sf001, "documents").select("doc_id", "text", "lang")
    monkeypatch.setattr(languages, "MAX_PER_LANGUAGE", 12)
    model = languages.learn(docs)
    monkeypatch.setattr(languages, "CHARACTERS_AT_ONCE", 500)
    found = languages.with_language(docs.where("lang IS NOT NULL AND length(text) > 300"), model)
    assert found.agg(F.avg((F.col("lang") == F.col("language.lang_pred")).cast("double"))).first()[0] > 0.9
