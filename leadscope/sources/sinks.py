"""File sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_EXACT = {"header": True, "encoding": "UTF-8", "timestampFormat": _TS_FORMAT, "timestampNTZFormat": _TS_FORMAT,
          "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as CSV part files with a header row, UTF-8, no index column.

    The target folder must not exist yet: an export never replaces files.

    Each task writes its own part file, so the export never funnels all rows
    through one task; readers concatenate the parts (each has a header).
    """
    df.write.mode(mode).options(**_EXACT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV part files written by ``write_csv`` with a declared schema.

    Null is written as nothing and empty text as "".  The reader takes both for
    null if its null mark is the empty text, so it gets one that never occurs.
    """
    return spark.read.schema(schema).options(**_EXACT, multiLine=True, nullValue="\u0000").csv(path)
