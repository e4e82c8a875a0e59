"""CSV export and strict CSV landing.

Exports carry one header line; NULL is an empty unquoted field and an
empty string is a quoted empty field, so the two stay distinct. Landing
reads with a fixed schema, checks the header against it and fails the
whole load on the first malformed line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"


def _options() -> dict[str, str]:
    return {
        "header": "true",
        "dateFormat": DATE_FORMAT,
        "timestampFormat": TIMESTAMP_FORMAT,
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "nullValue": "",
        "emptyValue": '""',
        "quoteAll": "false",
        "encoding": "UTF-8",
        # Keep leading and trailing spaces: raw ids and names are not trimmed.
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


# Line breaks inside text travel as control characters, so that every record
# stays on one line and large files can be split between tasks.
_LINE_BREAKS = "\n\r"
_BREAK_MARKS = "\u001c\u001d"


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header into a new folder."""
    df = df.select(*[F.translate(f.name, _LINE_BREAKS, _BREAK_MARKS).alias(f.name)
                     if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema.fields])
    df.write.mode("errorifexists").options(**_options()).csv(path)


# Stand-in for a quoted empty field while reading: Spark would otherwise
# read it as the NULL marker (also empty). Mapped back to '' after parsing.
_EMPTY_MARK = "\u001e"


def read_csv_strict(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with a fixed schema; malformed lines or a wrong header fail.

    ``enforceSchema=false`` makes Spark compare the header with the schema,
    so a file without its header (whose first data line would be taken as
    one) is rejected too. An empty unquoted field is NULL; a quoted empty
    field is the empty string.
    """
    opts = _options()
    opts.pop("quoteAll")
    opts["emptyValue"] = _EMPTY_MARK
    df = (
        spark.read.schema(schema)
        .options(**opts)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .option("multiLine", "false")
        .csv(path)
    )
    return df.select(*[
        F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(
            F.translate(f.name, _BREAK_MARKS, _LINE_BREAKS)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields
    ])
