"""Joins against lookups and validity-interval (as-of) tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_force(ts: Column, valid_from: Column, valid_to: Column) -> Column:
    """``ts`` lies in [valid_from, valid_to), with NULL valid_to as open-ended."""
    return (valid_from <= ts) & (valid_to.isNull() | (ts < valid_to))


def as_of_join(facts: DataFrame, versions: DataFrame, keys: Sequence[str], ts: str,
               valid_from: str = "valid_from", valid_to: str = "valid_to",
               take: Sequence[str] = (), prefix: str = "__v_") -> DataFrame:
    """Left join each fact to the version of its key in force at ``ts``.

    An equi-join on ``keys`` with the interval test as an extra condition,
    so it shuffles on the key (or Spark broadcasts a version table that its
    size statistics show to be small) and never forms a cartesian product. Versions of one key must not overlap,
    so a fact matches at most one version. Columns in ``take`` are added
    under their own names; facts without a version get NULLs.
    """
    v = versions.select(
        *[F.col(k).alias(prefix + k) for k in keys],
        F.col(valid_from).alias(prefix + "from"),
        F.col(valid_to).alias(prefix + "to"),
        *[F.col(c).alias(prefix + c) for c in take],
    )
    cond = None
    for k in keys:
        c = F.col(k) == F.col(prefix + k)
        cond = c if cond is None else cond & c
    cond = cond & in_force(F.col(ts), F.col(prefix + "from"), F.col(prefix + "to"))
    joined = facts.join(v, on=cond, how="left")
    matched = F.col(prefix + "from").isNotNull()
    out = joined.select(
        *facts.columns,
        *[F.col(prefix + c).alias(c) for c in take],
        matched.alias(prefix + "matched"),
    )
    return out
