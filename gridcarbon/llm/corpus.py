"""What the corpus operators share: reading text tables, folds, checkpoints."""

from __future__ import annotations

import os
import tempfile
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcarbon.sources.store import shared_dir
from gridcarbon.sources.tables import table_path


BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
ROWS_PER_BATCH = 1000

SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
TO_WORDS = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters outside ASCII,
    A-Z in lower case, from a text in UTF-8."""
    return text.translate(TO_WORDS).lower().split()


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One text table of the data folder (``documents``, ``pages``, ...)."""
    return spark.read.parquet(table_path(data_dir, name))


def fold(id_column: str, folds: int) -> Column:
    """A stable fold number from an id: CRC-32 of its text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder,
    which every executor reads, so a lost executor loses none of it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def _sent_to(application_id: str) -> None:
    package = Path(__file__).resolve().parents[1]
    archive = os.path.join(tempfile.mkdtemp(prefix="package-"), f"{package.name}.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    SparkSession.active().sparkContext.addPyFile(archive)


def send_package() -> None:
    """Prepare the session for this package's Python functions.

    Executors get the package once per application, so that they need not
    have it installed. Texts can be long, so a Python worker is given at most
    ``ROWS_PER_BATCH`` rows at a time, fewer if the session says so.
    """
    spark = SparkSession.active()
    _sent_to(spark.sparkContext.applicationId)
    rows = int(spark.conf.get(BATCH_SETTING))
    if not 0 < rows <= ROWS_PER_BATCH:
        spark.conf.set(BATCH_SETTING, str(ROWS_PER_BATCH))


def batch_udf(function, schema: str):
    """A pandas UDF from an iterator of batches to an iterator of batches.

    Marked as not deterministic so that a filter or a second use of its
    result never makes Spark run it twice.
    """
    send_package()
    return F.pandas_udf(function, schema).asNondeterministic()


def as_bytes(text: str) -> Column:
    """UTF-8 bytes of a text column; NULL becomes empty."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")
