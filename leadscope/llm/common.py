"""What the operators share: reading texts and vectors, sending a tokenizer file to the tasks, caches of a fixed size."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: White space as tokenizers understand it: the characters with Unicode's White_Space property.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

#: Texts that go to a Python worker together, unless the session asks for fewer.
BATCH_ROWS = 1000

#: The folder that this package is imported from.
HOME = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def ready_workers(spark: SparkSession) -> None:
    """Python workers look for this package where it is installed, and in the folder from which the driver has it."""
    environment = spark.sparkContext.environment
    if HOME not in environment.get("PYTHONPATH", "").split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [HOME, environment.get("PYTHONPATH")]))


def texts(docs: DataFrame) -> DataFrame:
    """doc_id and text alone, so that further columns cannot clash; a missing text counts as empty.

    Python workers get at most ``BATCH_ROWS`` texts at a time, as long ones take
    much memory on both sides.
    """
    conf, rows = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(rows)) <= BATCH_ROWS:
        conf.set(rows, BATCH_ROWS)
    ready_workers(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and embedding of the rows whose vector is there and has only finite numbers."""
    ready_workers(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.select("vec_id", "label", "embedding").where(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))


def sent_if_few(frame: DataFrame, most: int = 10_000) -> DataFrame:
    """Computed now, and marked to be sent to all tasks in joins unless it has more rows than ``most``."""
    frame = frame.checkpoint()
    return F.broadcast(frame) if frame.count() <= most else frame


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of equal length, one a row, in double precision."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def lower_ascii(text):
    """Lower-case A-Z and nothing else.  ``lower`` is faster and does the same where all characters are ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shipped(spark: SparkSession, path: str) -> Broadcast:
    """The bytes of a tokenizer file (a few MB at most), read once by the driver: tasks may not see its disk."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


#: Keys with more characters are long texts without spaces; they hardly ever come again and would fill the memory.
LONGEST_KEY = 64


class Memo(dict):
    """Remembers the results of a function for short keys, and starts anew when it holds ``limit`` of them."""

    def __init__(self, make: Callable, limit: int = 400_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if isinstance(key, (str, bytes)) and len(key) > LONGEST_KEY:
            return self.make(key)
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value
