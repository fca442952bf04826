"""From raw documents to packed training sequences, in stages that each read what the one before wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.common import documents, lower_ascii, tokenizer_path
from leadscope.llm.exact_dedup import exact_duplicates
from leadscope.llm.ngram_join import similar_documents
from leadscope.llm.packing import pack_documents
from leadscope.llm.repeated_spans import cut_repeats
from leadscope.llm.toxicity import train_toxicity, without_toxic
from leadscope.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the labels does not find toxic.

    Null and empty texts stay, as do rows without doc_id if their text isn't
    toxic.  Repeated rows are judged alike.  Without labels of both kinds all stay.
    """
    return without_toxic(docs, train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The newest document (largest doc_id) of each group of equal texts.

    Null texts count as empty.  Rows with equal doc_id and text stay together,
    as do equal texts without any doc_id.
    """
    dropped = exact_duplicates(docs, keep="largest").where("not kept").select(F.col("doc_id").alias("dropped_id"), F.col("text_sha256").alias("dropped_text")).distinct()
    text = F.sha2(lower_ascii(F.coalesce(docs["text"], F.lit(""))), 256)
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["dropped_id"]) & (text == dropped["dropped_text"]), "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document (the smallest doc_id) of each class of similar ones.

    Texts that are null or have no words are similar to nothing and stay, as do
    rows without doc_id.  Repeated rows share their doc_id and stay or go together.
    """
    dropped = similar_documents(docs).where("doc_id != class_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of over 50 words that occur more than once, and with n_chars to match.

    Every row stays, even if nothing is left of its text.  Null texts stay null;
    repeated rows are copies of each other, so both lose their text from 51 words on.
    """
    found, row = cut_repeats(docs, window=51, by_word=True), F.col("row")
    new = {"text": F.coalesce("cut.kept_text", row["text"])}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("cut").isNull(), row["n_chars"]).otherwise(F.char_length("cut.kept_text")).cast(docs.schema["n_chars"].dataType)
    return found.select(*[new.get(name, row[name]).alias(name) for name in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of 2,048 tokens.

    A null text counts as empty, which is a piece of one token.  Repeated rows
    and rows without doc_id are packed like any other.
    """
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("repeated_text", cut_repeated_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    folder, docs = work_dir(spark, "corpus"), documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
