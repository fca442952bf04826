"""Draw the documents that are most like a target set, by importance resampling.

Texts are described by their words and pairs of neighbouring words, hashed into
buckets.  A bucket's gain tells how much more often the target has it than the
documents do; a document's weight is the mean gain of its features.  Noise from
a hash of the doc_id makes the highest scores a random draw in which likelier
documents have better chances.

Most features of a corpus are a few frequent ones.  The CRC states of frequent
words, and the buckets of all pairs of the most frequent ones, are computed once
and sent to all tasks; everything else is hashed where it occurs.  Which words
count as frequent decides about speed alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import nlargest
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.common import documents, texts
from leadscope.session import checkpoint_root

#: UTF-8 bytes of words: letters and digits, ASCII ones in lower case, and all bytes beyond ASCII.  All others part words.
WORD_BYTES = bytes(x if x > 127 or chr(x).isalnum() else 32 for x in bytes(range(256)).lower())

#: Frequent words that are sent to all tasks, the longest of them in bytes, and how many have a bucket for each pair: about 10 MB in all.
MOST_FREQUENT, LONGEST, PAIRED = 50_000, 40, 2_000


def words_of(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    return (text.as_py().translate(WORD_BYTES).split() for text in batch["text"].cast(pa.binary()))


class FrequentWords(Counter):
    """Counts words in bounded memory, so that frequent ones are never lost (Misra and Gries, 1982)."""

    def add(self, words: list[bytes]) -> None:
        self.update(words)
        if len(self) > 8 * MOST_FREQUENT:
            self.prune(2 * MOST_FREQUENT)

    def prune(self, most: int) -> None:
        """Keep ``most`` words, less the count of the next one."""
        if len(self) > most:
            kept = nlargest(most + 1, self.items(), key=lambda x: x[1])
            self.clear()
            self.update({key: n - kept[-1][1] for key, n in kept if n > kept[-1][1]})


def frequent_words(rows: DataFrame) -> list[bytes]:
    """The most frequent words over all texts, without very long ones."""

    def counted(batches):
        found = FrequentWords()
        for batch in batches:
            for words in words_of(batch):
                found.add(words)
        found.prune(MOST_FREQUENT)
        short = [x for x in found.items() if len(x[0]) <= LONGEST]
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in short], pa.binary()), pa.array([x[1] for x in short], pa.int64())], ["word", "n"])

    counts = rows.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(r.word) for r in counts.orderBy(F.col("n").desc(), "word").limit(MOST_FREQUENT).collect()]


class Features:
    """Words and pairs of neighbouring words as numbers of buckets.

    The CRC of a pair follows from the CRC state after its first word and the
    CRC of the rest: each byte of the state changes the result in a way that
    depends only on how many bytes follow (``moved``).
    """

    def __init__(self, frequent: list[bytes], buckets: int):
        self.buckets = buckets
        self.index = {word: i for i, word in enumerate(frequent)}
        self.moved = np.array([[[crc32(bytes(size), byte << 8 * place) ^ crc32(bytes(size)) for byte in range(256)] for place in range(4)] for size in range(LONGEST + 2)], np.uint32)
        # state after the word, and CRC and length of a space and the word; the last row stands for words that aren't frequent
        self.states, self.spaced, self.sizes = np.array([*map(self.hashes, frequent), (0, 0, 0)], np.uint32).T.copy()
        top = np.arange(min(PAIRED, len(frequent)))
        self.pairs = np.array([self.continued(self.states[top], self.spaced[i], self.sizes[i]) % buckets for i in top], np.uint32).reshape(len(top), len(top)).astype(np.min_scalar_type(buckets))

    @staticmethod
    def hashes(word: bytes) -> tuple[int, int, int]:
        return crc32(word), crc32(b" " + word), min(len(word), LONGEST + 1) + 1

    def continued(self, states, rest, sizes) -> np.ndarray:
        """CRCs of what led to ``states``, followed by as many bytes as ``sizes`` says, which have the CRC ``rest``."""
        return rest ^ self.moved[sizes, 0, states & 255] ^ self.moved[sizes, 1, states >> 8 & 255] ^ self.moved[sizes, 2, states >> 16 & 255] ^ self.moved[sizes, 3, states >> 24]

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """The buckets of a text's words, then those of its pairs."""
        index = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        states, spaced, sizes = self.states[index], self.spaced[index], self.sizes[index]
        for i in np.flatnonzero(index < 0).tolist():
            states[i], spaced[i], sizes[i] = self.hashes(words[i])
        top = (index >= 0) & (index < len(self.pairs))
        known, short = top[1:] & top[:-1], sizes[1:] <= LONGEST + 1
        pairs = np.zeros(len(known), np.int64)
        pairs[known] = self.pairs[index[1:][known], index[:-1][known]]
        rest = np.flatnonzero(~known & short)
        pairs[rest] = self.continued(states[rest], spaced[rest + 1], sizes[rest + 1]) % self.buckets
        for i in np.flatnonzero(~short).tolist():
            pairs[i] = crc32(b" " + words[i + 1], int(states[i])) % self.buckets
        return np.append(states % self.buckets, pairs)


def bucket_totals(rows: DataFrame, features, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def counted(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for words in words_of(batch):
                total += np.bincount(features.value(words), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for bucket, n in rows.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def gains(source: np.ndarray, target: np.ndarray, scale: int = 1000) -> np.ndarray:
    """Scaled log ratio of a bucket's shares in the target and in the source, each with one more feature in every bucket."""
    source, target, buckets = source.astype(np.float64), target.astype(np.float64), len(source)
    ratio = (target + 1) * (source.sum() + buckets) / ((source + 1) * (target.sum() + buckets))
    return np.floor(scale * np.log(ratio)).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """doc_id, text -> doc_id, n_features, weight, score and rank, one row per row of ``docs``.

    Of the documents with at least ``least_words`` words, ``percent`` % are drawn
    (rounded down): those with the highest scores, equal ones by the smaller
    doc_id.  ``rank`` counts them from 1 and is null for all others.  Words are
    compared in lower case (A-Z only).

    A null or empty text has no features and weight 0.  Repeated rows count and
    are drawn as often as they occur.  A missing doc_id comes before all others.
    An empty target makes rare features gain and frequent ones lose.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = texts(docs)
    features = spark.sparkContext.broadcast(Features(frequent_words(rows), buckets))
    gain = gains(bucket_totals(rows, features, buckets), bucket_totals(target.select(F.coalesce("text", F.lit("")).alias("text")), features, buckets))

    def weighted(batches):
        for batch in batches:
            found = [features.value(words) for words in words_of(batch)]
            weights = [int(gain[x].sum()) // max(len(x), 1) for x in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(map(len, found), pa.int64()), pa.array(weights, pa.int64())], ["doc_id", "n_features", "weight"])

    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((number + 0.5) / 2.0**32)))
    scored = rows.mapInArrow(weighted, "doc_id long, n_features long, weight long").select(
        "*", (F.col("weight") + noise).alias("score"), (F.col("n_features") >= 2 * least_words - 1).alias("long_enough"))
    return _ranked(scored, percent).select("doc_id", "n_features", "weight", "score", "rank")


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Number the drawn rows in order.  Places within sorted partitions and the partitions' sizes give the numbers, so no task sees all rows."""
    row_bits = 33  # of monotonically_increasing_id; the partition's number is above them
    order = [F.col("long_enough").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    scored = scored.checkpoint()  # sorting reads its input twice
    placed = scored.orderBy(*order).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    sizes = placed.groupBy(F.shiftright("place", row_bits).alias("part")).agg(F.count(F.lit(1)).alias("size"), F.count_if("long_enough").alias("drawable")).orderBy("part").collect()
    before = np.cumsum([0, *[r["size"] for r in sizes]])
    drawn = percent * sum(r.drawable for r in sizes) // 100
    starts = scored.sparkSession.createDataFrame([(r.part, int(n)) for r, n in zip(sizes, before)], "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND(2**row_bits - 1) + 1
    return placed.join(F.broadcast(starts), F.shiftright("place", row_bits) == F.col("part")).withColumn("rank", F.when(rank <= drawn, rank))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of all documents, drawn for their likeness to the benchmark texts."""
    return resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
