"""Best contiguous window of consecutive rows within a partition.

Used to find the cleanest block of hours in a day for a flexible job of
constant power. Everything runs on one partitioning of the input (by the
partition columns), so the candidate frames, the choice of the best window
and the baseline window share a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def candidate_windows(df: DataFrame, partition: Sequence[str], order: str, value: str,
                      rows: int) -> DataFrame:
    """Each row with the window made of it and the next ``rows - 1`` rows.

    Adds ``window_end`` (order value of the last row, NULL when fewer rows
    remain in the partition) and ``window_mean`` (plain mean of the values,
    NULL if any is NULL or missing).
    """
    w = Window.partitionBy(*partition).orderBy(F.col(order).asc_nulls_first())
    values = [F.col(value)] + [F.lead(F.col(value), k).over(w) for k in range(1, rows)]
    total = values[0]
    for v in values[1:]:
        total = total + v
    return df.select(
        *partition,
        F.col(order).alias("window_start"),
        F.lead(F.col(order), rows - 1).over(w).alias("window_end"),
        (total / F.lit(float(rows))).alias("window_mean"),
    )


def complete_windows(candidates: DataFrame, rows: int, step_seconds: int) -> DataFrame:
    """Windows with all rows present, all values non-NULL and an exact span.

    The span test (last start = first start + (rows - 1) steps) keeps a
    window from crossing a gap; the partition keeps it inside one day.
    """
    span = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(step_seconds * (rows - 1)))
    return candidates.where(
        F.col("window_mean").isNotNull()
        & F.col("window_end").isNotNull()
        & (F.col("window_end") == F.col("window_start") + span)
    )


def best_window(complete: DataFrame, partition: Sequence[str], baseline_hour: int) -> DataFrame:
    """Per partition: the lowest mean (earliest start on ties) and the
    baseline window, the earliest complete one starting in ``baseline_hour``.
    """
    by_mean = Window.partitionBy(*partition).orderBy(
        F.col("window_mean").asc(), F.col("window_start").asc()
    )
    whole = Window.partitionBy(*partition).orderBy(F.col("window_start").asc()) \
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    baseline = F.first(
        F.when(F.hour("window_start") == baseline_hour, F.col("window_mean")), ignorenulls=True
    ).over(whole)
    ranked = complete.select(
        *partition,
        "window_start",
        "window_mean",
        baseline.alias("baseline_mean"),
        F.row_number().over(by_mean).alias("__rank"),
    )
    return ranked.where(F.col("__rank") == 1).drop("__rank")
