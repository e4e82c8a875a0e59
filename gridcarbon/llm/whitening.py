"""Whitening of embedding vectors along their leading principal components.

Vectors become integers first, so that the statistics behind the components
are exact: partition by partition, sums of products of whole numbers are added
up to the scatter matrix of the distinct vectors. ``spectrum`` finds its
eigenvalues and eigenvectors, and every vector is then centred, projected on
them and divided by their spread.

Only sums by pair of dimensions, coefficients and components reach the Spark
driver: none of them grows with the number of vectors.

Defined results: vectors that are NULL, empty, or hold a NULL, an entry that
is not finite or one beyond ``LARGEST`` are left out, as are those whose length
is not the most common one among distinct vectors (ties: the longer);
components along which nothing varies do not exist, so equal vectors have none.
A deviation that exceeds a 64-bit integer is NULL.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcarbon.llm import spectrum
from gridcarbon.llm.corpus import batch_udf, read_text_table, send_package
from gridcarbon.sources.store import write_once

STEPS = 64  # whole steps in a distance of one
OFFSET = 1_000_000
LARGEST = 1e12
COMPONENTS = 16
EXACT = 2.0**53  # doubles hold all whole numbers up to here


def usable(column: str) -> Column:
    """Whether a vector has entries and all of them can become whole steps."""
    fits = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False)))
    return fits & (F.size(column) > 0)


def in_steps(column: str) -> Column:
    """A vector's entries as whole numbers."""
    return F.transform(column, lambda c: F.floor(STEPS * c.cast("double")) + F.lit(OFFSET).cast("long"))


def exact_products(z: np.ndarray) -> np.ndarray:
    """The sum of the outer products of the rows, without rounding."""
    largest = float(np.abs(z).max(initial=0))
    if largest**2 * len(z) < EXACT:
        return (z.T.astype(np.float64) @ z.astype(np.float64)).astype(np.int64).astype(object)
    return z.T.astype(object) @ z.astype(object)


def scatter(fit: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """(n, sums, matrix) of the distinct vectors ``fit``; the matrix is n**2
    times their covariance. Sums are taken of entries less ``OFFSET``."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, rows in batch["steps"].groupby(batch["steps"].map(len)):
                z = np.column_stack([np.ones(len(rows), np.int64), np.stack(rows.to_list()) - OFFSET])
                totals[size] = totals.get(size, 0) + exact_products(z)
        for size, matrix in totals.items():
            i, j = np.triu_indices(size + 1)
            yield pd.DataFrame({"size": size, "i": i, "j": j, "total": [Decimal(int(v)) for v in matrix[i, j]]})

    send_package()
    sums = (fit.mapInPandas(add_up, "size int, i int, j int, total decimal(38,0)")
            .groupBy("size", "i", "j").agg(F.sum("total").alias("total")))
    counts = sums.where("i = 0 AND j = 0").orderBy(F.desc("total"), F.desc("size")).limit(1).select("size")
    rows = sums.join(F.broadcast(counts), "size").collect()
    if not rows:
        return 0, [], np.zeros((0, 0), object)
    whole = np.zeros((rows[0]["size"] + 1,) * 2, object)
    for row in rows:
        whole[row["i"], row["j"]] = whole[row["j"], row["i"]] = int(row["total"])
    n, sums_of = whole[0, 0], whole[0, 1:]
    return n, sums_of.tolist(), n * whole[1:, 1:] - np.outer(sums_of, sums_of)


def leading_components(spark: SparkSession, matrix: np.ndarray, wanted: int) -> list[tuple[float, list[float]]]:
    """(eigenvalue, unit eigenvector) of the largest eigenvalues above zero.
    Each task takes some primes, then some components."""
    if not len(matrix) or not np.trace(matrix):
        return []
    primes = spectrum.primes_for(matrix)

    def remainders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chosen = [primes[i] for i in batch["id"]]
            yield pd.DataFrame({"prime": chosen, "coefficients": [spectrum.polynomial_modulo(matrix, p) for p in chosen]})

    found = spark.range(len(primes)).mapInPandas(remainders, "prime long, coefficients array<long>").collect()
    polynomial = spectrum.combine({row["prime"]: list(row["coefficients"]) for row in found})
    rank = len(matrix) - next(i for i, c in enumerate(polynomial) if c)
    limit = int(np.trace(matrix))

    def components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number in batch["id"]:
                low, first, last = spectrum.root(polynomial, number, limit)
                vector = spectrum.eigenvector(matrix, low, first, last, number)
                yield pd.DataFrame({"number": [number], "value": [low / 2**spectrum.EXTRA_BITS], "vector": [vector]})

    rows = (spark.range(1, min(wanted, rank) + 1, numPartitions=min(wanted, rank))
            .mapInPandas(components, "number long, value double, vector array<double>").collect())
    return [(row["value"], list(row["vector"])) for row in sorted(rows)]


class Whitener:
    """Centres, projects and scales vectors given in whole steps."""

    def __init__(self, n: int, sums: list[int], components: list[tuple[float, list[float]]]):
        self.n, self.sums = n, sums
        spread = [value**0.5 / n for value, _ in components]
        self.axes = np.array([vector for _, vector in components]).T / spread

    def apply(self, vectors: pd.Series) -> tuple[np.ndarray, list[int | None]]:
        """The whitened vectors, and the sum of the squares of n * x - sums."""
        z = np.stack(vectors.to_list()) - OFFSET
        largest = self.n * int(np.abs(z).max()) + max(map(abs, self.sums))
        small = largest**2 * len(self.sums) < 2**63
        away = (z if small else z.astype(object)) * self.n - np.array(self.sums, np.int64 if small else object)
        squares = (away * away).sum(axis=1).tolist()
        return (away / self.n).astype(np.float64) @ self.axes, [v if v < 2**63 else None for v in squares]


def identity_error(fit: DataFrame, whitener: Whitener) -> float:
    """Largest entry of the whitened vectors' covariance less the identity."""
    size = len(whitener.sums)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            rows = batch["steps"][batch["steps"].map(len) == size]
            if len(rows):
                w, _ = whitener.apply(rows)
                w = np.column_stack([np.ones(len(w)), w])
                total = total + w.T @ w
        if not np.isscalar(total):
            i, j = np.triu_indices(len(total))
            yield pd.DataFrame({"i": i, "j": j, "total": total[i, j]})

    rows = fit.mapInPandas(add_up, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    mean = {(row["i"], row["j"]): row["total"] / whitener.n for row in rows}
    return max(abs(value - mean[0, i] * mean[0, j] - (i == j)) for (i, j), value in mean.items() if i)


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``vectors`` that can be used, with ``whitened`` (one entry per component,
    by falling variance), ``explained`` (each component's share of the whole
    variance), ``fitted`` (number of distinct vectors), ``deviation`` (the sum
    over dimensions of (fitted * x - sums)**2) and ``identity_error``. They
    replace columns of the same names."""
    spark = vectors.sparkSession
    vectors = vectors.where(usable(column))
    fit = write_once(spark, vectors.select(in_steps(column).alias("steps")).distinct(), "distinct-vectors")
    n, sums, matrix = scatter(fit)
    found = leading_components(spark, matrix, components)
    if not found:
        return vectors.limit(0).withColumns({
            "whitened": F.array().cast("array<double>"), "deviation": F.lit(0).cast("long"),
            "explained": F.array().cast("array<double>"), "fitted": F.lit(n).cast("long"), "identity_error": F.lit(0.0)})
    whitener = Whitener(n, sums, found)

    def project(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whitened, deviation = whitener.apply(batch)
            yield pd.DataFrame({"whitened": list(whitened), "deviation": pd.array(deviation, "Int64")})

    added = ["whitened", "deviation", "explained", "fitted", "identity_error"]
    trace = int(np.trace(matrix))
    projected = batch_udf(project, "whitened array<double>, deviation bigint")(in_steps(column))
    return (vectors.where(F.size(column) == len(sums))
            .select(*[c for c in vectors.columns if c not in added], projected.alias("projected_vector"))
            .select(*[c for c in vectors.columns if c not in added], "projected_vector.*",
                    F.array(*[F.lit(value / trace) for value, _ in found]).alias("explained"),
                    F.lit(n).cast("long").alias("fitted"), F.lit(identity_error(fit, whitener)).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per usable embedding and component."""
    rows = whiten(read_text_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return rows.select("vec_id", "fitted", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.col("fitted").alias("n"), "deviation",
        F.col("part.whitened").alias("whitened"), F.col("part.explained").alias("explained"), "identity_error")
