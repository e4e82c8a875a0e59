"""Versioned table storage in the cluster's shared folder.

Plain Parquet has no in-place update, and overwriting a path that the same
plan reads destroys the data. Every stateful job therefore writes each new
state of a table as a new version folder and records it in a small commit
log; readers take the newest committed version. A write that dies half way
leaves an uncommitted folder that nobody reads, so a retry is safe.

The root folder comes from the session's ``spark.checkpoint.dir``, the
folder the cluster shares between executors. Only in local mode, when it is
unset, does the store pick a fresh temporary folder itself.
"""

from __future__ import annotations

import datetime as _dt
import json
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Partition column of dated tables (the UTC date of their time column).
DATE_PARTITION = "part_date"

# Compression of stored tables: they are written once and read several times.
COMPRESSION = "zstd"

COMMIT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("version", LongType(), False),
        StructField("state", StringType(), False),
        StructField("path", StringType(), True),
        StructField("mark", StringType(), True),
        StructField("note", StringType(), True),
        StructField("high_water", StringType(), True),
        StructField("dates", StringType(), True),
        StructField("dropped", StringType(), True),
        StructField("recorded_at", StringType(), True),
    ]
)


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can read and write"
        )
    local = tempfile.mkdtemp(prefix="gridcarbon-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def describe(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Attach column descriptions as field metadata (kept in Parquet footers)."""
    for name, text in columns.items():
        if name in df.columns:
            df = df.withMetadata(name, {"comment": text})
    return df


class TableStore:
    """Versioned tables under one root folder, with a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log_path = os.path.join(root, "_commits")
        self._cache: list | None = None
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> TableStore:
        """A store in a new folder; its commit log starts empty."""
        store = cls(spark, new_run_dir(spark, label))
        store._cache = []
        return store

    def _hadoop_fs(self):
        """The Hadoop file system of the store's root, through the JVM
        gateway of a classic session; None where there is none."""
        sc = self.spark.sparkContext
        jvm = getattr(sc, "_jvm", None)
        if jvm is None:
            return None
        conf = sc._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.log_path)
        return jvm, path.getFileSystem(conf), path

    def _log(self) -> list:
        """All commit-log records, read once from storage."""
        handle = self._hadoop_fs()
        if handle is not None:
            jvm, fs, root = handle
            if not fs.exists(root):
                return []
            rows = []
            for status in fs.listStatus(root):
                if not status.getPath().getName().endswith(".json"):
                    continue
                stream = fs.open(status.getPath())
                try:
                    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
                    line = reader.readLine()
                    while line is not None:
                        if line.strip():
                            record = json.loads(line)
                            rows.append(Row(**{k: record.get(k) for k in COMMIT_SCHEMA.names}))
                        line = reader.readLine()
                finally:
                    stream.close()
            return rows
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(self.log_path).collect()
        except Exception as exc:  # the log does not exist before the first write
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise

    def _record(self, table: str, version: int, state: str, path: str | None = None,
                mark: str | None = None, note: str | None = None,
                high_water: str | None = None, dates: list | None = None,
                dropped: list | None = None) -> None:
        """Append one record. Each record is its own small file, written in
        full under a hidden name and then renamed, so readers never see a
        partial record."""
        values = (table, version, state, path, mark, note, high_water,
                  None if dates is None else json.dumps(dates),
                  None if dropped is None else json.dumps(dropped),
                  _dt.datetime.now(_dt.timezone.utc).isoformat())
        record = dict(zip(COMMIT_SCHEMA.names, values))
        if self._cache is None:
            self._cache = self._log()
        handle = self._hadoop_fs()
        if handle is not None:
            jvm, fs, root = handle
            name = f"{len(self._cache):08d}-{uuid.uuid4().hex[:8]}"
            tmp = jvm.org.apache.hadoop.fs.Path(root, f".{name}.tmp")
            out = fs.create(tmp, True)
            try:
                out.write(bytearray((json.dumps(record) + "\n").encode("utf-8")))
            finally:
                out.close()
            fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(root, f"{name}.json"))
        else:
            (self.spark.createDataFrame([values], COMMIT_SCHEMA).coalesce(1)
             .write.mode("append").json(self.log_path))
        self._cache.append(Row(**record))

    def entries(self, table: str) -> list:
        """Commit-log rows of one table; one per write attempt, so few.

        The log is read from storage once per store object (a restarted job
        sees everything committed before) and then kept current in memory,
        since this object is the only writer while the job runs.
        """
        if self._cache is None:
            self._cache = self._log()
        rows = [e for e in self._cache if e.table_name == table]
        return sorted(rows, key=lambda e: (e.version, e.state))

    def committed_version(self, table: str) -> int | None:
        done = [e.version for e in self.entries(table) if e.state == "committed"]
        return max(done) if done else None

    def version_path(self, table: str, version: int) -> str:
        return os.path.join(self.root, table, f"v{version:06d}")

    def read(self, table: str, schema=None) -> DataFrame | None:
        version = self.committed_version(table)
        if version is None:
            return None
        schema = schema or self._schemas.get(table)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.version_path(table, version))

    def commit(self, table: str, df: DataFrame, version: int | None = None,
               mark: str | None = None, partition_by: list[str] | None = None,
               note: str | None = None, high_water_of: str | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``table`` and return it read back.

        With ``high_water_of``, the greatest value of that column is observed
        while the data is written (no extra pass) and kept in the log, so the
        next incremental run finds its mark without scanning the table.
        """
        if version is None:
            version = self.next_version(table)
        path = self.version_path(table, version)
        observation = None
        if high_water_of is not None:
            observation = Observation(f"high_water_{uuid.uuid4().hex[:8]}")
            df = df.observe(observation, F.max(F.col(high_water_of)).alias("m"))
        writer = df.write.mode("overwrite").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        high_water = None
        if observation is not None:
            value = observation.get.get("m")
            high_water = value.isoformat(sep=" ") if value is not None else ""
        self._record(table, version, "committed", path, mark, note, high_water)
        self._schemas[table] = df.schema
        return self.spark.read.schema(df.schema).parquet(path)

    # ------------------------------------------------------------ dated tables
    #
    # A dated table is stored partitioned by a date derived from one of its
    # columns. A write replaces only the dates present in the new rows (and
    # drops the dates it is told to drop); every other date keeps its files
    # from an earlier version. The log records, per write, the dates
    # replaced and dropped, so a reader can pick the newest folder per date
    # and prune to the dates it needs without listing or scanning data.

    def next_version(self, table: str) -> int:
        return max([e.version for e in self.entries(table)], default=0) + 1

    def dated_paths(self, table: str, dates=None) -> dict:
        """Current folder of every stored date (or of the given ``dates``)."""
        current: dict = {}
        committed = [e for e in self.entries(table) if e.state == "committed"]
        for e in sorted(committed, key=lambda e: e.version):
            for d in json.loads(e.dates or "[]"):
                folder = d if d is not None else "__HIVE_DEFAULT_PARTITION__"
                current[d] = os.path.join(e.path, f"{DATE_PARTITION}={folder}")
            for d in json.loads(e.dropped or "[]"):
                current.pop(d, None)
        if dates is not None:
            wanted = set(dates)
            current = {d: p for d, p in current.items() if d in wanted}
        return current

    def read_dated(self, table: str, schema: StructType | None = None, dates=None) -> DataFrame | None:
        """The table as of its newest writes, optionally only some dates."""
        if self.committed_version(table) is None:
            return None
        schema = schema or self._schemas.get(table)
        paths = list(self.dated_paths(table, dates).values())
        if not paths:
            if schema is None:
                raise ValueError(f"no stored dates and no schema for {table}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def schema_of(self, table: str) -> StructType | None:
        """Schema of a stored dated table without listing all its dates."""
        if table not in self._schemas:
            paths = list(self.dated_paths(table).values())
            if not paths:
                return None
            self._schemas[table] = self.spark.read.parquet(paths[0]).schema
        return self._schemas[table]

    def commit_dated(self, table: str, df: DataFrame, date_of: str, note: str | None = None,
                     mark: str | None = None, high_water_of: str | None = None,
                     drop_dates=(), replace_all: bool = False, in_time_order: bool = False) -> list:
        """Write ``df`` partitioned by the date of ``date_of``, replacing the
        dates it holds. Dates in ``drop_dates`` that it does not hold are
        dropped; with ``replace_all`` every stored date it does not hold is.
        ``in_time_order`` tells that ``df`` is already partitioned by ranges of
        ``date_of`` and need not be shuffled again.
        Returns the dates written, observed during the write.
        """
        version = self.next_version(table)
        path = self.version_path(table, version)
        # Grouped by date, so that a date's files follow its size and not the
        # number of tasks; very large dates are split.
        dated = df.withColumn(DATE_PARTITION, F.to_date(F.col(date_of)))
        if not in_time_order:
            dated = dated.hint("rebalance", DATE_PARTITION)
        observation = Observation(f"dated_{uuid.uuid4().hex[:8]}")
        metrics = [F.collect_set(DATE_PARTITION).alias("dates"),
                   F.count_if(F.col(DATE_PARTITION).isNull()).alias("undated")]
        if high_water_of is not None:
            metrics.append(F.max(F.col(high_water_of)).alias("m"))
        dated.observe(observation, *metrics).write.mode("overwrite").option("compression", COMPRESSION).partitionBy(DATE_PARTITION).parquet(path)
        got = observation.get
        written = sorted(d.isoformat() for d in (got.get("dates") or []))
        if got.get("undated"):
            written.append(None)
        high_water = None
        if high_water_of is not None:
            value = got.get("m")
            high_water = value.isoformat(sep=" ") if value is not None else ""
        known = set(self.dated_paths(table)) if replace_all else set(drop_dates)
        dropped = sorted((d for d in known if d not in set(written)), key=lambda d: (d is None, d or ""))
        self._record(table, version, "committed", path, mark, note, high_water, written, dropped)
        self._schemas[table] = df.schema
        return written

    def record_unchanged(self, table: str, note: str) -> None:
        """Log a run that left ``table`` as it was: the current version stands."""
        version = self.committed_version(table)
        rows = [e for e in self.entries(table) if e.state == "committed" and e.version == version]
        last = rows[-1]
        self._record(table, version, "committed", last.path, last.mark, note, last.high_water)

    def high_water(self, table: str) -> str | None:
        """High-water value observed when the current version was written;
        '' when the table was empty, None when it was not observed."""
        version = self.committed_version(table)
        if version is None:
            return None
        rows = [e for e in self.entries(table) if e.state == "committed" and e.version == version]
        return rows[-1].high_water if rows else None

    def has_note(self, table: str, note: str) -> bool:
        """True if a committed write of ``table`` carries ``note``."""
        return any(e.state == "committed" and e.note == note for e in self.entries(table))

    def commit_part(self, table: str, df: DataFrame, note: str) -> DataFrame:
        """Append ``df`` as one more part of an append-only table."""
        return self.commit(table, df, note=note)

    def part_paths(self, table: str, note: str | None = None) -> list[str]:
        rows = [e for e in self.entries(table) if e.state == "committed"]
        if note is not None:
            rows = [e for e in rows if e.note == note]
        return [e.path for e in rows]

    def read_parts_except(self, table: str, note: str | None, schema: StructType | None = None) -> DataFrame | None:
        """All committed parts of an append-only table except the one
        written under ``note``; None before the first part."""
        paths = [e.path for e in self.entries(table) if e.state == "committed" and e.note != note]
        schema = schema or self._schemas.get(table)
        if not paths:
            return None if schema is None else self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    def read_parts(self, table: str, schema: StructType, note: str | None = None) -> DataFrame:
        """All committed parts of an append-only table (or the part of ``note``)."""
        paths = self.part_paths(table, note)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def materialize(spark: SparkSession, df: DataFrame, name: str, kind: str = "view",
                descriptions: dict[str, str] | None = None) -> DataFrame:
    """Publish a relation for ad hoc SQL: as a temporary view (recomputed on
    read) or as a table written once to the shared folder and registered
    under ``name``. Column descriptions travel as field metadata."""
    df = describe(df, descriptions or {})
    if kind == "table":
        df = write_once(spark, df, name.replace("_", "-"))
    elif kind != "view":
        raise ValueError(f"kind must be 'view' or 'table', not {kind!r}")
    df.createOrReplaceTempView(name)
    return df


def write_once(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared dir and read it back.

    Used to publish a built table and to cut a long lineage at a stage
    boundary in a way that survives the loss of executors.
    """
    path = new_run_dir(spark, label)
    df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
