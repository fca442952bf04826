"""Compress vectors to a few bytes: each part of a vector becomes the number of the nearest entry in a codebook.

Codebooks are fitted to all vectors by Lloyd's algorithm in whole numbers, so
results don't depend on the order of sums.  Parts of vectors stay with the owner
of their entry, which is a partition found by (position, entry, salt).  In each
round, owners sum their own members; only members whose nearest entry has
changed move to another owner.  This needs partitions that stay in place from
round to round, which RDDs offer and DataFrames don't.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.common import embeddings, matrix, sent_if_few, usable_vectors
from leadscope.session import checkpoint_root

#: Vectors for which an entry gets one more salt; even if one entry holds them all, its owners have at most so many each.
OWNER_ROWS = 100_000


def whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(vectors * scale)


def packed(members: np.ndarray) -> np.ndarray:
    """The same whole numbers in as few bytes as they need."""
    most = np.abs(members).max(initial=0)
    return members.astype(np.int16 if most < 2**15 else np.int32 if most < 2**31 else np.float64)


def nearest(members: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each member's nearest entry; of equally near ones the first."""
    members, index, distance = members.astype(np.float64), [], []
    for start in range(0, len(members), 8192):
        part = members[start:start + 8192]
        beyond = (book * book).sum(1) - 2 * part @ book.T
        index.append(beyond.argmin(1))
        distance.append((part * part).sum(1) + beyond.min(1))
    return np.concatenate(index), np.concatenate(distance)


def by_entry(members: np.ndarray, entries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(entries, kind="stable")
    found, starts = np.unique(entries[order], return_index=True)
    return zip(found.tolist(), np.split(members[order], starts[1:]))


def fit_codebooks(vectors: DataFrame, books: np.ndarray, rounds: int, scale: int) -> np.ndarray:
    """Improve codebooks (position, entry, component) by some rounds over all vectors."""
    spark = vectors.sparkSession
    checkpoint_root(spark)
    positions, entries, _ = books.shape
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salts = 1 + vectors.count() // OWNER_ROWS
    owner = lambda key: (key[0] * entries + key[1]) * salts + key[2]

    def first_blocks(batches, books=books):
        salt = TaskContext.get().partitionId()
        for batch in batches:
            salt += 1
            for position, members in enumerate(np.split(whole(matrix(batch["embedding"]), scale), positions, axis=1)):
                blocks = [(entry, packed(block)) for entry, block in by_entry(members, nearest(members, books[position])[0])]
                yield pa.RecordBatch.from_pylist(
                    [{"position": position, "entry": entry, "salt": salt % salts, "kind": block.dtype.str, "members": block.tobytes()} for entry, block in blocks],
                    pa.schema([("position", pa.int32()), ("entry", pa.int32()), ("salt", pa.int32()), ("kind", pa.string()), ("members", pa.binary())]))

    def joined(blocks):
        """One block for each key of a partition."""
        found = {}
        for key, members in blocks:
            found.setdefault(key, []).append(members)
        return ((key, np.concatenate(members)) for key, members in found.items())

    def kept(resident: RDD) -> RDD:
        resident = resident.mapPartitions(joined, preservesPartitioning=True)
        resident.checkpoint()
        resident.count()
        return resident

    size = books.shape[2]
    blocks = vectors.select("embedding").mapInArrow(first_blocks, "position int, entry int, salt int, kind string, members binary").rdd
    resident = kept(blocks.map(lambda r: ((r.position, r.entry, r.salt), np.frombuffer(r.members, r.kind).reshape(-1, size))).partitionBy(partitions, owner))
    for left in reversed(range(rounds)):
        sums = resident.map(lambda x: (x[0][:2], np.append(x[1].astype(np.int64).sum(0), len(x[1])))).reduceByKey(np.add)
        books = books.copy()
        for (position, entry), total in sums.collect():  # one row for each entry
            books[position, entry] = total[:-1] // total[-1]
        if not left:
            return books

        def assigned(block, books=books):
            (position, _, salt), members = block
            return [((position, entry, salt), part) for entry, part in by_entry(members, nearest(members, books[position])[0])]

        staying = resident.map(lambda block: (block[0], dict(assigned(block)).get(block[0])), preservesPartitioning=True).filter(lambda block: block[1] is not None)
        moving = resident.flatMap(lambda block: [x for x in assigned(block) if x[0] != block[0]]).partitionBy(partitions, owner)
        resident = kept(staying.union(moving))
    return books


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """vec_id, label, embedding -> (vec_id, label, code binary, error long) and the codebooks.

    Components are taken as ``floor(scale * x)``.  Codebooks start as the parts
    of the vectors with the smallest vec_ids, and have fewer entries where there
    are fewer vectors.  An entry without members stays as it is.  ``error`` is
    the squared distance between a vector and its entries.

    Rows whose vector is null, empty or has null or non-finite components are
    dropped, as are those of another length than the one with the smallest
    vec_id.  Repeated rows count as often as they occur; a missing vec_id comes
    after all others.  Distances are exact for components up to 8,192 and have
    double precision beyond.
    """
    vectors = usable_vectors(vectors)
    order = [F.col("vec_id").asc_nulls_last(), "embedding"]
    first = vectors.orderBy(*order).first()
    length = len(first.embedding) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    vectors = vectors.where(F.size("embedding") == length)
    start = np.array([r.embedding for r in vectors.orderBy(*order).limit(entries).select("embedding").collect()], np.float64)
    books = whole(start.reshape(-1, parts, length // parts), scale).transpose(1, 0, 2)
    if first:
        books = fit_codebooks(vectors, books, rounds, scale)
    width = 1 if entries <= 256 else 2

    def encoded(batches):
        for batch in batches:
            found = [nearest(members, book) for members, book in zip(np.split(whole(matrix(batch["embedding"]), scale), parts, axis=1), books)]
            codes = np.stack([index for index, _ in found], 1).astype(f">u{width}")
            errors = sum(distance for _, distance in found).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(errors)], ["vec_id", "label", "code", "error"])

    kinds = dict(vectors.dtypes)
    return vectors.mapInArrow(encoded, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long"), books


def books_sha256(books: np.ndarray) -> str:
    return hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The codes of all embeddings, how far they are off, and how far those of their label are."""
    codes, books = compress_vectors(embeddings(spark, folder))
    codes = codes.checkpoint()
    errors = sent_if_few(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books_sha256(books)).alias("codebooks_sha256"))
