"""Landed readings, appended batch by batch and found again without a full scan.

Readings lie in folders by the UTC date of their hour. A second, narrow table
tells on which dates each reading id is stored; it lies in folders by a hash of
the id. A batch therefore meets stored copies of its ids by reading only their
buckets and dates, and a job that recomputes some hours reads only their dates.

An id can be delivered again for another hour. The copy that counts is then
stored on the dates of the copies it replaces as well, so the readings of any
one date are enough to tell which copy of each of its ids counts.

A batch writes folders of its own. Writing it again, after a stop, replaces them.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcarbon.functions.columns import utc_date
from gridcarbon.operators.revisions import first_arrival
from gridcarbon.sources.store import COMPRESSION

BUCKETS = 64
DATE = "part_date"


def on_dates(readings: DataFrame, dates: Iterable[str | None], hour: str = "hour_utc") -> DataFrame:
    """Readings of the given UTC dates (None: without an hour). Where they are
    stored by date, only the folders of these dates are read."""
    date = F.col(DATE) if DATE in readings.columns else utc_date(hour)
    known = [F.lit(d).cast("date") for d in dates if d is not None]
    wanted = date.isin(known) if known else F.lit(False)
    return readings.where(wanted | date.isNull() if None in set(dates) else wanted)


def dates_of(keys: DataFrame, hour: str = "hour_utc") -> list[str | None]:
    """The UTC dates of some keys: as many values as there are days."""
    return [None if r["d"] is None else r["d"].isoformat() for r in keys.select(F.to_date(hour).alias("d")).distinct().collect()]


class ReadingLog:
    """All stored copies of one feed's readings under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, tie_break: Sequence[str], key: str = "reading_id"):
        self.spark, self.root, self.schema, self.tie_break, self.key = spark, root, schema, tie_break, key
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        self._rows = f"{columns}, batch string, {DATE} date"
        self._ids = f"`{key}` string, {DATE} date, batch string, bucket int"

    def _stored(self, part: str, schema: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(os.path.join(self.root, part))
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(BUCKETS)).cast("int")

    def rows(self, dates: Iterable[str | None] | None = None) -> DataFrame:
        """Stored copies with the date they are stored on, of some dates or all."""
        stored = self._stored("rows", self._rows)
        stored = self.spark.createDataFrame([], self._rows) if stored is None else stored
        return stored if dates is None else on_dates(stored, dates)

    def batches(self) -> set[str]:
        stored = self._stored("ids", self._ids)
        return set() if stored is None else {r["batch"] for r in stored.select("batch").distinct().collect()}

    def holds_one_batch(self) -> bool:
        """True as long as each id is stored once, since a first batch has one copy of each."""
        return len(self.batches()) == 1

    def dates_by_id(self, ids: DataFrame) -> DataFrame | None:
        """(key, date, batch) of stored ids among ``ids``; None before the first batch."""
        stored = self._stored("ids", self._ids)
        if stored is None:
            return None
        buckets = [r["b"] for r in ids.select(self._bucket().alias("b")).distinct().collect()]
        return stored.where(F.col("bucket").isin(buckets)).join(ids, self.key, "left_semi").select(self.key, DATE, "batch")

    def append(self, readings: DataFrame, batch: str) -> None:
        """Store ``readings`` on their ``part_date``, or else on their own date.
        Files are sorted by id, since neighbouring ids have much text in common."""
        if DATE not in readings.columns:
            readings = readings.withColumn(DATE, utc_date("hour_utc"))
        rows = os.path.join(self.root, "rows", f"batch={batch}")
        self._write(readings, DATE, rows)
        written = self.rows().where(F.col("batch") == batch).select(self.key, DATE, self._bucket().alias("bucket"))
        ids = os.path.join(self.root, "ids", f"batch={batch}")
        self._write(written, "bucket", ids)

    def _write(self, rows: DataFrame, folder: str, path: str) -> None:
        placed = rows.hint("rebalance", folder).sortWithinPartitions(folder, self.key)
        placed.write.mode("overwrite").option("compression", COMPRESSION).partitionBy(folder).parquet(path)

    def append_new(self, readings: DataFrame) -> None:
        """Store one copy of each id that isn't stored yet; stored ids stay as they are."""
        fresh = first_arrival(readings, self.key, "ingested_at", self.tie_break)
        known = self.dates_by_id(readings.select(self.key))
        if known is not None:
            fresh = fresh.join(known, self.key, "left_anti")
        self.append(fresh, str(len(self.batches())))

    def land(self, readings: DataFrame, batch: str) -> DataFrame:
        """Store the copies that count instead of all stored ones, in whatever
        order they come; return all copies of the ids that changed. Landing a
        batch again gives the same."""
        fresh = first_arrival(readings, self.key, "ingested_at", self.tie_break)
        known = self.dates_by_id(readings.select(self.key))
        names = self.schema.names
        if known is None:
            self.append(fresh, batch)
            return self.rows().where(F.col("batch") == batch).select(*names)
        known = known.where(F.col("batch") != batch)
        dates = [None if r[DATE] is None else r[DATE].isoformat() for r in known.select(DATE).distinct().collect()]
        stored = self.rows(dates).where(F.col("batch") != batch).join(readings.select(self.key), self.key, "left_semi").select(*names)
        both = stored.withColumn("is_new", F.lit(1)).unionByName(fresh.select(*names).withColumn("is_new", F.lit(2)))
        winners = first_arrival(both, self.key, "ingested_at", [*self.tie_break, "is_new"]).where("is_new = 2").select(*names)
        elsewhere = winners.join(known.select(self.key, DATE).distinct(), self.key)
        self.append(winners.withColumn(DATE, utc_date("hour_utc")).unionByName(elsewhere).dropDuplicates([self.key, DATE]), batch)
        changed = self.rows().where(F.col("batch") == batch).select(*names)
        return stored.join(changed.select(self.key), self.key, "left_semi").unionByName(changed)

    def landed(self, dates: Iterable[str | None] | None = None) -> DataFrame:
        """The copy that counts of every id stored on ``dates`` (default: all).
        Its own hour may lie on another date."""
        if self.holds_one_batch():
            return self.rows(dates).select(*self.schema.names)
        return first_arrival(self.rows(dates).select(*self.schema.names), self.key, "ingested_at", self.tie_break)
