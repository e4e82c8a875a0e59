"""Current-state tables and type-2 history.

``upsert_newer`` maintains a mutable table from batches that may be stale;
``scd2_apply`` folds one observed snapshot of a source into a versioned
history. Both return the next state; callers write it as a new version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcarbon.functions.columns import surrogate_key
from gridcarbon.operators.revisions import top_one_per_key


def reduce_batch(batch: DataFrame, key: str, version: str, tie_break: Sequence[str]) -> DataFrame:
    """One row per key: the greatest non-NULL ``version``; ties (or all NULL)
    go to the least ``tie_break`` values in order, NULL last."""
    order = [F.col(version).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return top_one_per_key(batch, [key], order)


def upsert_newer(target: DataFrame, batch: DataFrame, key: str = "facility_id",
                 version: str = "updated_at",
                 tie_break: Sequence[str] = ("facility_name", "region", "owner_name")) -> DataFrame:
    """Apply one batch: insert new keys; replace a stored row only when both
    stamps are non-NULL and the incoming one is strictly later; never delete.

    Rows with a NULL key are rejected. Applying the same batch twice is a
    no-op, because an equal stamp never replaces.
    """
    cols = target.columns
    incoming = reduce_batch(batch.where(F.col(key).isNotNull()), key, version, tie_break)
    t = target.select(*[F.col(c).alias("t_" + c) for c in cols])
    b = incoming.select(*[F.col(c).alias("b_" + c) for c in cols])
    j = t.join(b, on=F.col("t_" + key) == F.col("b_" + key), how="full_outer")
    take_new = F.col("t_" + key).isNull() | (
        F.col("t_" + version).isNotNull()
        & F.col("b_" + version).isNotNull()
        & (F.col("b_" + version) > F.col("t_" + version))
    )
    return j.select(
        *[F.when(take_new, F.col("b_" + c)).otherwise(F.col("t_" + c)).alias(c) for c in cols]
    )


HISTORY_COLUMNS = ("scd_id", "valid_from", "valid_to")


def scd2_step(closed: DataFrame | None, unsettled: DataFrame | None, snapshot: DataFrame, as_of,
              key: str = "facility_id", updated_at: str = "updated_at",
              invalidate_deleted: bool = True) -> tuple[DataFrame, DataFrame]:
    """Fold one full snapshot of the source, observed at ``as_of``.

    * a key seen for the first time opens a version at its ``updated_at``;
    * a strictly newer ``updated_at`` closes the open version at that time
      and opens a new one at it; equal, older or NULL stamps change nothing;
    * an open key missing from the snapshot closes at ``as_of``, or at its own
      start if that is later (unless ``invalidate_deleted`` is false, for
      partial snapshots);
    * a key that returns opens at the later of its ``updated_at`` and the end
      of its last version, so intervals never overlap. A last version that
      started at the same instant lasted no time and is replaced.

    ``snapshot`` holds one row per key with the source's columns. ``unsettled``
    holds the versions that a later run may still change, at most one per key:
    those that are open, and those that closed at their own start. ``closed``
    versions never change, so they are only read (for the end of each key's
    last version). Returns the versions this run settles and the unsettled
    ones after it; one shuffle on the key joins these to the snapshot.
    """
    src_cols = list(snapshot.columns)
    as_of_col = as_of if not isinstance(as_of, str) else F.lit(as_of).cast("timestamp_ntz")
    never = F.lit(None).cast("timestamp_ntz")
    s = snapshot.select(*[F.col(c).alias("s_" + c) for c in src_cols])
    first = _finish(snapshot.select(*src_cols, F.col(updated_at).alias("valid_from"), never.alias("valid_to")), key, src_cols)
    if unsettled is None and closed is None:
        return first.where(F.lit(False)), first

    empty = snapshot.sparkSession.createDataFrame([], first.schema)
    closed = empty if closed is None else closed
    unsettled = empty if unsettled is None else unsettled
    last_end = closed.groupBy(F.col(key).alias("l_" + key)).agg(F.max("valid_to").alias("l_last_end"))
    o = unsettled.select(*[F.col(c).alias("o_" + c) for c in [*src_cols, "valid_from", "valid_to"]])
    j = (
        s.join(o, on=F.col("s_" + key) == F.col("o_" + key), how="full_outer")
        .join(last_end, on=F.col("s_" + key) == F.col("l_" + key), how="left")
    )
    stored, seen = F.col("o_" + key).isNotNull(), F.col("s_" + key).isNotNull()
    is_open = stored & F.col("o_valid_to").isNull()
    newer = is_open & F.coalesce(F.col("s_" + updated_at) > F.col("o_valid_from"), F.lit(False))
    returns = seen & ~is_open
    opens_at = F.when(newer, F.col("s_" + updated_at)).otherwise(
        F.greatest(F.col("s_" + updated_at), F.col("o_valid_to"), F.col("l_last_end")))
    replaced = returns & stored & (opens_at == F.col("o_valid_from"))
    ends_at = (
        F.when(newer, F.col("s_" + updated_at))
        .when(is_open & ~seen & F.lit(invalidate_deleted), F.greatest(as_of_col, F.col("o_valid_from")))
        .otherwise(F.col("o_valid_to"))
    )
    lasted = F.coalesce(ends_at > F.col("o_valid_from"), ends_at.isNotNull())
    old_row = F.when(stored & ~F.coalesce(replaced, F.lit(False)), F.struct(
        *[F.col("o_" + c).alias(c) for c in src_cols], F.col("o_valid_from").alias("valid_from"),
        ends_at.alias("valid_to"), (lasted | returns).alias("settled")))
    new_row = F.when(newer | returns, F.struct(
        *[F.col("s_" + c).alias(c) for c in src_cols], opens_at.alias("valid_from"), never.alias("valid_to"),
        F.lit(False).alias("settled")))
    touched = j.select(F.explode(F.array(old_row, new_row)).alias("v")).where(F.col("v").isNotNull())
    return (_finish(touched.where("v.settled").select("v.*"), key, src_cols),
            _finish(touched.where("NOT v.settled").select("v.*"), key, src_cols))


def scd2_apply(history: DataFrame | None, snapshot: DataFrame, as_of, key: str = "facility_id",
               updated_at: str = "updated_at", invalidate_deleted: bool = True) -> DataFrame:
    """The whole history after folding one snapshot in (see ``scd2_step``).

    Columns: ``scd_id``, the source columns, ``valid_from`` and ``valid_to``
    (NULL while open).
    """
    if history is None:
        return scd2_step(None, None, snapshot, as_of, key, updated_at, invalidate_deleted)[1]
    latest = F.max("valid_from").over(Window.partitionBy(key))
    empty_last = (F.col("valid_to") == F.col("valid_from")) & (F.col("valid_from") == F.col("latest_start"))
    marked = history.withColumn("latest_start", latest).withColumn(
        "unsettled", F.col("valid_to").isNull() | F.coalesce(empty_last, F.lit(False)))
    closed = marked.where("NOT unsettled").select(*history.columns)
    settled, unsettled = scd2_step(closed, marked.where("unsettled").select(*history.columns), snapshot, as_of, key,
                                   updated_at, invalidate_deleted)
    return closed.unionByName(settled).unionByName(unsettled)


def _finish(df: DataFrame, key: str, src_cols: list[str]) -> DataFrame:
    scd_id = surrogate_key(key, "valid_from")
    return df.select(scd_id.alias("scd_id"), *src_cols, "valid_from", "valid_to")


def current_versions(history: DataFrame) -> DataFrame:
    """Open versions without the history columns: the current dimension."""
    return history.where(F.col("valid_to").isNull()).drop(*HISTORY_COLUMNS)


def versions_in_force(history: DataFrame, instant) -> DataFrame:
    """Each key's version with valid_from <= instant < valid_to (NULL open)."""
    t = instant if not isinstance(instant, str) else F.lit(instant).cast("timestamp_ntz")
    return history.where(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    )


def history_from_snapshots(snapshots: DataFrame, run_col: str = "snapshot_at", key: str = "facility_id",
                           updated_at: str = "updated_at") -> DataFrame:
    """Rebuild the type-2 history from an archive of every run's snapshot.

    Gives the same versions as folding the runs one by one with
    ``scd2_apply``, in one pass: window functions over each key's
    observations in run order, one shuffle on the key. ``snapshots`` holds
    the staged source rows of every run with the run time in ``run_col``,
    one row per key and run.

    Per key, consecutive runs in which it is present form a segment. A
    segment ends at the first run that misses the key, or at the start of its
    last version if that is later. It opens a version at the later of its
    first ``updated_at`` and the end of the previous segment; inside a segment
    a row opens a new version exactly when its ``updated_at`` exceeds every
    start so far; a segment whose first start is NULL never does, as nothing
    exceeds NULL. A version ends where the next one starts, or with its
    segment; it stays open if the key is in the last run. A segment's last
    version is left out if the next segment opens at the very same instant.
    """
    src_cols = [c for c in snapshots.columns if c != run_col]
    spark = snapshots.sparkSession
    # The run calendar: one row per snapshot run, numbered in time order.
    run_times = sorted(r[0] for r in snapshots.select(run_col).where(F.col(run_col).isNotNull())
                       .distinct().collect())
    run_type = snapshots.schema[run_col].dataType.simpleString()
    numbered = spark.createDataFrame([(t, i + 1, run_times[i + 1] if i + 1 < len(run_times) else None)
                                      for i, t in enumerate(run_times)], f"{run_col} {run_type}, run_no int, next_run_at {run_type}")
    by_key = Window.partitionBy(key).orderBy("run_no")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    obs = (
        snapshots.join(numbered, on=run_col, how="inner")
        .withColumn("prev_no", F.lag("run_no").over(by_key))
        .withColumn("seg_start", F.col("prev_no").isNull() | (F.col("prev_no") != F.col("run_no") - 1))
        .withColumn("segment", F.sum(F.col("seg_start").cast("int")).over(by_key))
    )
    # Only a key's first segment can start at NULL; its later stamps open nothing.
    starts_at_null = (F.col("segment") == 1) & F.first(F.col(updated_at).isNull()).over(by_key)
    obs = obs.withColumn("stamp", F.when(~starts_at_null, F.col(updated_at)))
    # The end of all earlier segments: their latest stamp or first missing run.
    obs = obs.withColumn("reopens_at", F.when(F.col("seg_start"), F.greatest(
        F.max("stamp").over(before), F.lag("next_run_at").over(by_key))))
    obs = obs.withColumn("start_at", F.greatest("stamp", "reopens_at"))
    by_seg = Window.partitionBy(key, "segment").orderBy("run_no")
    obs = obs.withColumn("max_before", F.max("start_at").over(by_seg.rowsBetween(Window.unboundedPreceding, -1)))
    whole_seg = Window.partitionBy(key, "segment").orderBy("run_no").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    obs = obs.withColumn("missed_at", F.last("next_run_at").over(whole_seg))
    opens = obs.where(F.col("seg_start") | F.coalesce(F.col("start_at") > F.col("max_before"), F.lit(False)))
    next_in_seg = F.lead("start_at").over(by_seg)
    closes_at = F.when(F.col("missed_at").isNotNull(), F.greatest("missed_at", "start_at"))
    versions = opens.withColumn("valid_to", F.coalesce(next_in_seg, closes_at)).withColumn(
        "next_start", F.lead("start_at").over(by_key))
    kept = versions.where(~F.coalesce(F.col("next_start") == F.col("start_at"), F.lit(False)))
    return _finish(kept.select(*src_cols, F.col("start_at").alias("valid_from"), "valid_to"), key, src_cols)
