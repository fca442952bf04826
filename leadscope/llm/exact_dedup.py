"""Find documents with equal texts and choose the one of each group that stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.common import documents, lower_ascii, texts


def exact_duplicates(docs: DataFrame, keep: str = "smallest", content_hash=F.md5) -> DataFrame:
    """doc_id, text -> doc_id, keep_id, group_size, kept, text_sha256: one row per row of ``docs``.

    Texts are equal when they are identical after lower-casing A-Z.  The row
    with the smallest (or ``keep="largest"``) doc_id of a group stays.

    Grouping by the 128-bit hash and the text itself compares the bytes within
    a hash value, so texts that collide form groups of their own.  Each task
    first reduces its rows to one per text; a text with very many copies is
    thus sent once per task.  Rows then find their group by both digests, which
    are short, so that texts travel once only.

    A null text counts as empty.  Repeated rows (equal doc_id and text) share
    their fate: all are marked as kept, or none.  A null doc_id never wins
    against another; rows are kept where their group has no other ids.
    """
    body = lower_ascii(F.col("text"))
    rows = texts(docs).select("doc_id", body.alias("body"))
    sha256: Column = F.sha2(F.col("body"), 256)
    chosen = (F.max if keep == "largest" else F.min)("doc_id")
    groups = (
        rows.groupBy(content_hash("body").alias("hash"), "body").agg(chosen.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", sha256.alias("text_sha256"), "keep_id", "group_size"))
    return (
        rows.select("doc_id", content_hash("body").alias("hash"), sha256.alias("text_sha256"))
        .join(groups, ["hash", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Equal texts among all documents; the newest (largest doc_id) stays."""
    return exact_duplicates(documents(spark, folder), keep="largest")
