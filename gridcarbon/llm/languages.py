"""Language identification with spans for mixed-language text.

Every word is scored for each language by its character n-grams. The script
of its letters first narrows the candidates to languages that use it. A
Viterbi pass over the words then finds the best labelling when every change
of language costs a fixed penalty, so that one odd word does not split a
text but a passage in another language does.

The n-gram weights are learned from at most about ``MAX_PER_LANGUAGE``
documents of each language, drawn by id hash.

Defined results: a NULL text and a text without any letter are ``und`` with
score 0; a text in a script no learned language uses gets the most common
language with score 0; NULL labels are ignored; without labelled rows every
text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcarbon.llm.corpus import batch_udf, fold, read_text_table, send_package

MAX_PER_LANGUAGE = 1000
CHARACTERS_AT_ONCE = 1 << 20  # of texts that are labelled together
BUCKETS = 1 << 16  # of hashed n-grams
SWITCH_PENALTY = 8.0
IMPOSSIBLE = -50.0  # score of a language that does not use the word's script
UNKNOWN = "und"
LEAST_KNOWN = 0.3  # of a text's letters, for it to count as in known languages
FOLDS, HELD_OUT_FOLD = 3, 1

# First code points of letter ranges and their scripts, in ascending order.
SCRIPTS = [
    (0x0041, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"), (0x0E00, "Thai"),
    (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"),
    (0x1200, "Ethiopic"), (0x1780, "Khmer"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x3040, "Kana"),
    (0x3400, "Han"), (0xAC00, "Hangul"), (0xF900, "Han"), (0xFF21, "Latin"), (0xFF66, "Kana"), (0x20000, "Han"),
]
STARTS = np.array([start for start, _ in SCRIPTS])
NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_NUMBER = np.array([NAMES.index(name) for _, name in SCRIPTS])
LETTER = np.array([chr(c).isalpha() for c in range(0x30000)])


def letter_grams(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a text as letter n-grams: hash buckets of every letter
    and of every three neighbours (word ends count as one), where each word
    begins in these arrays, the number of its letters, and its script."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(LETTER[np.minimum(codes, len(LETTER) - 1)], codes, 0).astype(np.uint64)
    after = codes[1:]
    at = np.flatnonzero(codes[:-1] | after) + 1  # letters, and the end of each word
    one, two, three = codes[at - 2], codes[at - 1], codes[at]
    one = np.where(two == 0, 0, one)
    mixed = (three * np.uint64(0x9E3779B97F4A7C15) + two * np.uint64(0xC2B2AE3D27D4EB4F)
             + one * np.uint64(0x165667B19E3779F9))
    triples = (mixed >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)
    letters = ((three * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)
    begins = np.flatnonzero(two == 0)
    sizes = np.diff(np.append(begins, len(at))) - 1
    scripts = SCRIPT_NUMBER[np.maximum(0, np.searchsorted(STARTS, three[begins], "right") - 1)]
    return np.stack([letters, triples]), begins, sizes, scripts


class LanguageModel:
    def __init__(self, languages: list[str], counts: np.ndarray, documents: np.ndarray, scripts: np.ndarray):
        """``counts``: n-grams by language and bucket; ``scripts``: words by
        script and language; ``documents``: labelled rows by language."""
        self.languages = languages
        shares = (counts + 0.1) / (counts.sum(axis=1, keepdims=True) + 0.1 * BUCKETS)
        self.weights = np.log(shares).T.astype(np.float32)
        self.main = int(np.argmax(documents)) if len(documents) else 0
        used = scripts >= 0.01 * np.maximum(1, scripts.sum(axis=0))
        self.candidates = np.where(used, 0.0, IMPOSSIBLE)
        self.known = used.any(axis=1)

    def score_words(self, text: str | None) -> np.ndarray:
        """Per word: a score for each language, then the number of letters in
        scripts that a language uses, and in others."""
        grams, begins, sizes, scripts = letter_grams(text or "")
        out = np.zeros((len(begins), len(self.languages) + 2))
        if len(begins) and self.languages:
            scores = np.add.reduceat(self.weights[grams[0]] + self.weights[grams[1]], begins, axis=0) / 2
            known = self.known[scripts]
            scores = scores - scores.max(axis=1, keepdims=True) + self.candidates[scripts]
            out[:, :-2] = np.where(known[:, None], scores, 0)
            out[:, -2], out[:, -1] = np.where(known, sizes, 0), np.where(known, 0, sizes)
        return out

    def label(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray], list[bool]]:
        """Per text: the language of each word, its letters in scripts that a
        language uses and in others, and whether it has letters. All texts of a batch take each Viterbi step together."""
        rows = [self.score_words(t) for t in texts]
        order = np.argsort([-len(r) for r in rows], kind="stable")
        lengths = np.array([len(rows[i]) for i in order])
        longest, states = (int(lengths[0]) if len(lengths) else 0), len(self.languages)
        starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
        words = np.concatenate([rows[i] for i in order]) if longest else np.zeros((0, states + 2))
        came_from = np.zeros((len(words), states), np.int16)
        best = np.zeros((len(rows), states))
        running = np.searchsorted(-lengths, -np.arange(1, longest + 1), "right")
        for step, number in enumerate(running):
            at, now = starts[:number] + step, best[:number]
            top = now.argmax(axis=1)
            jump = now[np.arange(number), top] - SWITCH_PENALTY
            stay = now >= jump[:, None]
            came_from[at] = np.where(stay, np.arange(states), top[:, None])
            best[:number] = np.where(stay, now, jump[:, None]) + words[at, :-2]
        path = np.zeros(len(words), np.int16)
        state = best.argmax(axis=1)
        for step in range(longest - 1, -1, -1):
            number = running[step]
            at = starts[:number] + step
            path[at] = state[:number]
            state[:number] = came_from[at, state[:number]]
        labels, letters = [None] * len(rows), [None] * len(rows)
        for i, start, length in zip(order, starts, lengths):
            labels[i], letters[i] = path[start:start + length], words[start:start + length, -2:]
        return labels, letters, [len(r) > 0 for r in rows]

    def identify(self, texts) -> list[tuple[str, float, list[dict]]]:
        """(language, its share of the letters, spans in words) per text."""
        return [found[:3] for found in self.describe(texts)]

    def describe(self, texts) -> list[tuple[str, float, list[dict], float]]:
        """As ``identify``, then the share of letters in scripts that any
        language uses."""
        out = []
        if not self.languages:
            return [(UNKNOWN, 0.0, [], 0.0) for _ in texts]
        for labels, letters, has_letters in zip(*self.label(list(texts))):
            if not has_letters:
                out.append((UNKNOWN, 0.0, [], 0.0))
                continue
            share, total = np.bincount(labels, letters[:, 0], len(self.languages)), max(1.0, letters.sum())
            main = int(share.argmax()) if share.any() else self.main
            edges = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
            spans = [{"start": a, "end": b, "lang": self.languages[labels[a]]} for a, b in zip(edges, edges[1:])]
            out.append((self.languages[main], float(share[main] / total), spans, float(share.sum() / total)))
        return out


def learn(docs: DataFrame) -> LanguageModel:
    """A model of the non-NULL values of ``lang`` in ``docs`` (doc_id, text, lang)."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col("lang") == name, F.lit(min(1.0, MAX_PER_LANGUAGE / sizes[name]))).otherwise(share)
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53  # from 0 to just under 1
    drawn = known.where(place < share).select("text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams, scripts = np.zeros((len(languages), BUCKETS), np.int64), np.zeros((len(languages), len(NAMES)), np.int64)
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                found, _, _, script = letter_grams(text)
                grams[languages.index(lang)] += np.bincount(found.ravel(), minlength=BUCKETS)
                scripts[languages.index(lang)] += np.bincount(script, minlength=len(NAMES))
        for kind, counts in (("gram", grams), ("script", scripts)):
            lang, item = np.nonzero(counts)
            yield pd.DataFrame({"kind": kind, "lang": lang, "item": item, "n": counts[lang, item]})

    send_package()
    counted = (drawn.mapInPandas(count, "kind string, lang int, item int, n bigint")
               .groupBy("kind", "lang", "item").agg(F.sum("n").alias("n")).toPandas())
    grams, scripts = np.zeros((len(languages), BUCKETS)), np.zeros((len(NAMES), len(languages)))
    of = {kind: part for kind, part in counted.groupby("kind")}
    if of:
        grams[of["gram"]["lang"], of["gram"]["item"]] = of["gram"]["n"]
        scripts[of["script"]["item"], of["script"]["lang"]] = of["script"]["n"]
    return LanguageModel(languages, grams, np.array([sizes[name] for name in languages]), scripts)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct ``into``: lang_pred, score, the spans and
    the share of letters in scripts of known languages."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            length = texts.str.len().fillna(0).cumsum()
            parts = [shared.value.describe(part) for _, part in texts.groupby(length // CHARACTERS_AT_ONCE)]
            yield pd.DataFrame([row for rows in parts for row in rows], columns=["lang_pred", "score", "spans", "known"])

    schema = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>, known double"
    return docs.withColumn(into, batch_udf(identify, schema)(F.col(text)))


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` whose text is in languages it is labelled with. Texts that mix
    them stay; texts without letters, or mostly in scripts of no such language, go."""
    judged = with_language(docs, learn(docs), into="language__")
    return judged.where((F.col("language__.lang_pred") != UNKNOWN) & (F.col("language__.known") >= LEAST_KNOWN)).drop("language__")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one fold of three is never learned from."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = learn(docs.where(fold("doc_id", FOLDS) != HELD_OUT_FOLD))
    return with_language(docs.drop("lang"), model).select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), "language.lang_pred", "language.score",
        F.size("language.spans").alias("n_spans"))
