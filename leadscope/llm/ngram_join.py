"""Link documents whose word 5-grams have a Jaccard similarity of 0.8 or more, by a chosen-path join.

In each run, all sets start in one bucket.  A bucket is split by a token sampled
from each set: the one with the smallest hash, under a hash function of the
bucket's own.  Two sets choose the same token with a chance equal to their
similarity.  A bucket is split no further once it is small; its sets are then
compared with each other.  Runs repeat with other hash functions, as many as a
pair at the threshold needs to meet with the target recall even in the deepest
buckets.

Copies are one set.  Sets that are still together in large buckets after all
splits are much alike; those buckets are cut into blocks, and pairs of blocks are
compared in separate tasks.  No pair leaves a task: sets get their number of
links and a link to one member of each cluster, which keeps clusters connected.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.common import Memo, documents, texts
from leadscope.operators.graph import component_roots
from leadscope.session import checkpoint_root

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingles:
    """Texts as sorted distinct hashes of their word n-grams; a shorter text is one n-gram."""

    def __init__(self, size: int):
        self.size = size
        self.words = Memo(lambda word: hash_word(word), 500_000)

    def __call__(self, text: str) -> np.ndarray:
        words = np.array(list(map(self.words.__getitem__, text.lower().split())), np.uint64)
        grams = np.zeros(max(min(len(words), 1), len(words) - self.size + 1), np.uint64)
        with np.errstate(over="ignore"):
            for i in range(min(self.size, len(words))):
                grams = grams * MIX + words[i:i + len(grams)]
            return np.unique(mixed(grams))


def hash_word(word: str) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))


def paths(grams: np.ndarray, runs: int, depth: int) -> np.ndarray:
    """The buckets of a set, run by run, from the first split to the deepest."""
    result = np.zeros((runs, depth), np.uint64)
    with np.errstate(over="ignore"):
        for run in range(runs):
            bucket = mixed(np.array([run + 1], np.uint64) * MIX)
            for level in range(depth):
                bucket = mixed(bucket + mixed(grams ^ bucket).min() * MIX)
                result[run, level] = bucket[0]
    return result.view(np.int64)


def linked(frame: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Compare the sets of one bucket, or of two blocks of it.

    Gives each set that is similar to another: how many documents it is linked
    to by pairs that meet here first, and one member of its cluster.
    """
    grams = [np.frombuffer(x, np.uint32) for x in frame["grams"]]
    sizes = np.array([len(x) for x in grams])
    owner = np.repeat(np.arange(len(grams)), sizes)
    values, column, holders = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = np.cumsum(holders > 1) - 1  # only n-grams of several sets count for the intersections
    keep = holders[column] > 1
    owner, column = owner[keep], shared[column[keep]]
    common = np.zeros((len(grams), len(grams)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column.max(initial=-1)) + 1, 8192):
        a, b = np.searchsorted(column, [start, start + 8192])
        part = np.zeros((len(grams), 8192), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    similar = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(similar, False)
    block = frame["block"].to_numpy()
    if block.min() != block.max():
        similar &= block[:, None] != block[None, :]
    if not similar.any():
        return pd.DataFrame({"set": [], "links": [], "other": []})
    run, buckets = int(frame["run"].iloc[0]), np.array(frame["buckets"].tolist())
    met = np.zeros_like(similar)
    for earlier in range(run):
        met |= (buckets[:, earlier, None] == buckets[None, :, earlier]) & (buckets[:, earlier, None] != 0)
    links = ((similar & ~met) * frame["copies"].to_numpy()[None, :]).sum(1)
    cluster = np.arange(len(grams))
    while True:
        smallest = np.minimum(cluster, np.where(similar, cluster[None, :], len(grams)).min(1))
        if (smallest == cluster).all():
            break
        cluster = smallest
    some = similar.any(1)
    name = frame["set"].to_numpy()
    return pd.DataFrame({"set": name[some], "links": links[some], "other": name[cluster[some]]})


def similar_documents(docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.99, depth: int = 3, small: int = 64, block: int = 512) -> DataFrame:
    """doc_id, text -> doc_id, class_id, n_links, one row per row of ``docs``.

    ``class_id`` is the smallest doc_id that a document is linked to, directly
    or through others, or its own; ``n_links`` counts the other documents with
    a similarity of ``threshold`` or more.  Words are what white space
    separates, in lower case.

    A null text, or one without words, is similar to nothing.  A row without
    doc_id cannot be named in a link: its class_id is null and it has none.
    Repeated rows count as copies of each other.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold**depth))
    rows = texts(docs)

    def sets_of(batches):
        shingles = Shingles(words)
        for batch in batches:
            found = [shingles(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([set_name(x) for x in found], pa.binary()),
                pa.array([paths(x, runs, depth).ravel() if len(x) else None for x in found], pa.list_(pa.int64()))], ["doc_id", "set", "paths"])

    named = rows.where("doc_id is not null").mapInArrow(sets_of, "doc_id long, set binary, paths array<long>").checkpoint()
    sets = named.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("paths").alias("paths"))

    places = _places(sets, runs, depth, small).checkpoint()  # set, run, bucket, size: where sets are compared
    needed = _first_of_equal(places)
    blocks = F.when(F.col("size") > small, F.ceil(F.col("size") / (block // 2))).otherwise(1).cast("int")
    wanted = (
        places.join(needed.select("run", "bucket", F.lit(True).alias("compare")), ["run", "bucket"], "left")
        .groupBy("set").agg(F.collect_list(F.struct("run", "bucket", blocks.alias("blocks"), F.coalesce("compare", F.lit(False)).alias("compare"))).alias("places"))
        .where(F.exists("places", lambda x: x["compare"]))
        .join(sets.select("set", "first_id", "copies"), "set"))

    def grams_of(batches):
        shingles = Shingles(words)
        for batch in batches:
            found = [shingles(text.as_py()) for text in batch["text"]]
            same = pa.array([set_name(x) == name.as_py() for x, name in zip(found, batch["set"])], pa.bool_())  # a repeated doc_id can have other texts
            grams = pa.array([(x & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes() for x in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["set"], batch["copies"], batch["places"], grams], ["set", "copies", "places", "grams"]).filter(same)

    place = "struct<run:int,bucket:bigint,blocks:int,compare:boolean>"
    located = (
        rows.join(wanted.withColumnRenamed("first_id", "doc_id"), "doc_id").select("text", "set", "copies", "places")
        .mapInArrow(grams_of, f"set binary, copies long, places array<{place}>, grams binary"))
    bucket_of = lambda run: F.coalesce(F.get(F.filter("places", lambda x: x["run"] == run), 0)["bucket"], F.lit(0))
    own: Column = F.pmod(F.xxhash64("set"), F.col("place.blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("place.blocks") - 1), lambda other: F.struct(F.least(other, own).alias("a"), F.greatest(other, own).alias("b")))
    compared = (
        located.select("set", "copies", "grams", F.array(*map(bucket_of, range(runs))).alias("buckets"), F.explode(F.filter("places", lambda x: x["compare"])).alias("place"))
        .select("set", "copies", "grams", "buckets", "place.run", "place.bucket", own.alias("block"), F.explode(pairs).alias("pair"))
        .groupBy("run", "bucket", "pair").applyInPandas(lambda frame: linked(frame.drop_duplicates("set"), threshold), "set binary, links long, other binary").checkpoint())

    roots = component_roots(compared.select(F.col("set").alias("u"), F.col("other").alias("v"))).withColumnRenamed("node", "set")
    classes = (
        sets.select("set", "first_id", "copies").join(roots, "set", "left").join(compared.groupBy("set").agg(F.sum("links").alias("links")), "set", "left")
        .select("set", "first_id", F.coalesce("root", "set").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("class_id"))
    found = named.select("doc_id", "set").join(classes.join(smallest, "root").select("set", "class_id", "n_links"), "set", "left")
    return found.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")).unionByName(
        rows.where("doc_id is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def set_name(grams: np.ndarray) -> bytes | None:
    import hashlib

    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None


def _places(sets: DataFrame, runs: int, depth: int, small: int) -> DataFrame:
    """Follow the paths level by level: the bucket of each set and run in which it is to be compared."""
    run_paths = F.array(*[F.struct(F.lit(run).alias("run"), F.slice("paths", run * depth + 1, depth).alias("path")) for run in range(runs)])
    active = sets.select("set", F.explode(run_paths).alias("at")).select("set", "at.run", "at.path")
    found = []
    for level in range(depth):
        keyed = active.select("set", "run", "path", F.get("path", F.lit(level)).alias("bucket"))
        sizes = keyed.groupBy("run", "bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")  # alone: nothing to compare
        keyed = keyed.join(sizes, ["run", "bucket"])
        ready = F.col("size") <= small if level < depth - 1 else F.lit(True)
        if level < depth - 1:
            keyed = keyed.checkpoint()
            active = keyed.where(~ready).select("set", "run", "path")
        found.append(keyed.where(ready).select("set", "run", "bucket", "size"))
    return reduce(DataFrame.unionByName, found)


def _first_of_equal(places: DataFrame) -> DataFrame:
    """Of buckets that hold the same sets in several runs, the first: comparing them again finds nothing."""
    members = places.groupBy("run", "bucket").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("set")).alias("sets"), F.sum(F.xxhash64("set") % 1_000_003).alias("more"))
    return members.groupBy("size", "sets", "more").agg(F.min(F.struct("run", "bucket")).alias("kept")).select("kept.run", "kept.bucket")


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return similar_documents(documents(spark, folder))
