"""Text quality from document statistics: random Fourier features, ridge
regression and isotonic calibration.

Each whole text becomes a short vector of statistics (shares of character
classes, word and line repetition, lengths). Cosines of random projections
approximate a Gaussian kernel on these vectors, so that a linear fit on them
can bend. Tasks sum the normal equations of their rows; the small sums are
added up and solved. They are kept in two halves: each half is scored by the
fit on the other, and these honest scores calibrate the final one.

The fit uses at most about ``MAX_LABELLED`` labelled rows, drawn by id hash;
means and deviations of the statistics cover all documents.

Defined results: NULL and empty texts get the score of their statistics (all
zero); NULL labels are ignored; a repeated label row counts each time;
without any labelled row every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcarbon.llm.corpus import as_bytes, batch_udf, checkpointed, fold, read_text_table

MAX_LABELLED = 200_000
SUMMING_TASKS = 16
FEATURES = 192
BANDWIDTH = 3.0
RIDGE = 1.0
BINS = 500
FOLDS, HELD_OUT_FOLD = 5, 0
THRESHOLD = 0.3

CLASSES = np.zeros((256, 6))
CLASSES[[b for b in range(256) if b >= 128 or chr(b).isalpha()], 0] = 1
CLASSES[[b for b in range(128) if chr(b).isupper()], 1] = 1
CLASSES[[b for b in range(128) if chr(b).isdigit()], 2] = 1
CLASSES[[b for b in range(128) if chr(b).isspace()], 3] = 1
CLASSES[list(b".,;:'\"-?()"), 4] = 1
CLASSES[[b for b in range(33, 127) if not chr(b).isalnum() and b not in b".,;:'\"-?()"], 5] = 1


def statistics(text: bytes) -> list[float]:
    """The statistics of one whole text."""
    words = text.split()
    if not words:
        return [0.0] * 13
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = text.split(b"\n")
    share = histogram / len(text)
    seen = share[share > 0]
    repeated = sum(map(eq, words, words[1:]))
    return [
        *(share @ CLASSES), np.log1p(len(text)), (len(text) - histogram[32]) / len(words),
        np.log(len(set(words))) / np.log(len(words) + 1), repeated / len(words),
        1 - len(set(lines)) / len(lines), np.log1p(len(text) / len(lines)), -float(seen @ np.log(seen)),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, x) for every document."""
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([statistics(t) for t in texts], dtype=object)

    return docs.select("doc_id", batch_udf(measure, "array<double>")(as_bytes("text")).alias("x"))


@dataclass
class KernelModel:
    """Scaling of the statistics, the random features, the weights of the
    final fit and of each half, and the calibration curve."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    halves: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, x) -> np.ndarray:
        x = np.clip((np.vstack(x) - self.mean) / self.scale, -6, 6)
        random = np.random.default_rng(7)
        waves = random.normal(0, 1 / BANDWIDTH, (x.shape[1], FEATURES))
        shifts = random.uniform(0, 2 * np.pi, FEATURES)
        return np.hstack([np.sqrt(2 / FEATURES) * np.cos(x @ waves + shifts), np.ones((len(x), 1))])

    def score(self, x) -> np.ndarray:
        if self.curve is None:
            return np.full(len(x), 0.5)
        return np.clip(np.interp(self.features(x) @ self.weights, *self.curve), 0, 1)


def isotonic(at: np.ndarray, mean: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbours that fall until the means rise; the centres and means
    of the pools, between which scores are interpolated."""
    pools: list[list[float]] = []
    for x, y, w in zip(at, mean, weight):
        pools.append([x, y, w])
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            (x1, y1, w1), (x2, y2, w2) = pools[-2:]
            pools[-2:] = [[(x1 * w1 + x2 * w2) / (w1 + w2), (y1 * w1 + y2 * w2) / (w1 + w2), w1 + w2]]
    table = np.array(pools)
    return table[:, 0], table[:, 1]


def fit(measured: DataFrame, labels: DataFrame, label: str) -> KernelModel:
    """Fit on the rows of ``labels`` (doc_id, ``label``) that have statistics."""
    width = len(statistics(b"a"))
    moments = measured.agg(*[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    values = np.array([v or 0.0 for v in moments])
    model = KernelModel(values[:width], np.maximum(values[width:], 1e-6))

    known = labels.select("doc_id", F.col(label).cast("double").alias("y")).where("y IS NOT NULL")
    steps = 1_000_000
    share = min(1.0, MAX_LABELLED / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < int(share * steps))
    rows = checkpointed(measured.join(drawn, "doc_id")
                        .select("x", "y", F.pmod(F.hash("doc_id"), F.lit(2)).alias("half")).repartition(SUMMING_TASKS))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, FEATURES + 2, FEATURES + 2))
        for batch in batches:
            for half, part in batch.groupby("half"):
                z = np.hstack([model.features(part["x"]), part[["y"]].to_numpy()])
                sums[half] += z.T @ z
        yield pd.DataFrame({"sums": [sums.tobytes()]})

    parts = rows.mapInPandas(add_up, "sums binary").collect()
    sums = sum((np.frombuffer(r["sums"]).reshape(2, FEATURES + 2, -1) for r in parts), np.zeros((2, FEATURES + 2, FEATURES + 2)))
    if not sums.any():
        return model

    def solve(s: np.ndarray) -> np.ndarray:
        penalty = RIDGE * np.eye(FEATURES + 1)
        penalty[-1, -1] = 1e-6
        return np.linalg.solve(s[:-1, :-1] + penalty, s[:-1, -1])

    model.weights, model.halves = solve(sums[0] + sums[1]), np.array([solve(sums[1]), solve(sums[0])])

    def crossed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            score = (model.features(batch["x"]) * model.halves[batch["half"]]).sum(axis=1)
            yield pd.DataFrame({"bin": np.clip(np.floor(score * BINS), -BINS, 2 * BINS).astype("int64"), "y": batch["y"]})

    bins = rows.mapInPandas(crossed, "bin bigint, y double").groupBy("bin").agg(F.avg("y"), F.count("y")).orderBy("bin").collect()
    at, mean, weight = np.array([tuple(b) for b in bins]).T
    model.curve = isotonic((at + 0.5) / BINS, mean, weight)
    return model


def with_scores(measured: DataFrame, model: KernelModel) -> DataFrame:
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            yield pd.Series(model.score(x) if len(x) else [], dtype="float64")

    return measured.withColumn("score", batch_udf(score, "double")("x"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated quality of every document; one fold of five is never learned from."""
    measured = checkpointed(document_statistics(read_text_table(spark, data_dir, "documents")))
    labels = read_text_table(spark, data_dir, "labels").where(fold("doc_id", FOLDS) != HELD_OUT_FOLD)
    return with_scores(measured, fit(measured, labels, "quality")).select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
