"""Group vectors whose cosine is at or above a threshold, and keep one of each group.

Spherical k-means puts vectors into cells, and vectors are compared with those of
their cell.  As similar vectors can lie on both sides of a border, a vector also
visits the cells with lower numbers whose border is close to it.

Groups of near copies can hold a large share of all rows.  Vectors close to the
centre of their cell, the core, are all similar to each other, so they are
counted and not compared.  They are only compared with the belt around them, as
no vector beyond it can be similar to one of the core.  Cells that are still
large are cut into blocks, and pairs of blocks are compared in separate tasks.
No pair leaves a task: vectors get their number of links, and a link to the
smallest vec_id of each cluster, which keeps clusters connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.common import embeddings, matrix, sent_if_few, usable_vectors
from leadscope.operators.graph import component_roots
from leadscope.session import checkpoint_root

#: Vectors that k-means is fitted to, for each cell.  All vectors are then put into cells.
FITTED_ROWS = 256

#: Cosines this close to a bound count as uncertain, and the vectors are compared.
ROUNDING = 1e-9


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # else squares of very small or large numbers are lost
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def fit_cells(vectors: DataFrame, rows: int, cells: int, threshold: float) -> np.ndarray:
    """Unit vectors in the middle of cells, the fullest cell first, none within the threshold of another.

    So a group of near copies isn't divided, however large its share of the rows.
    """
    sample = vectors.sample(min(1.0, FITTED_ROWS * cells / rows), seed=1).select(array_to_vector(F.col("embedding").cast("array<double>")).alias("features"))
    model = KMeans(k=cells, distanceMeasure="cosine", maxIter=10, seed=1).fit(sample)
    centres = np.array(model.clusterCenters())
    order = np.argsort([-n for n in model.summary.clusterSizes[:len(centres)]], kind="stable")  # few rows give fewer centres
    centres = unit(centres[[i for i in order if np.abs(centres[i]).max() > 0]])
    kept = centres[:1]
    for centre in centres[1:]:
        if (kept @ centre).max() < threshold:
            kept = np.vstack([kept, centre])
    return kept


def places(vectors: np.ndarray, centres: np.ndarray, margin: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, cell, cosine with its centre, and whether it is the row's own cell, for the cells that each vector belongs to or visits."""
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, ROUNDING))
    for start in range(0, len(vectors), 1024):
        cosines = vectors[start:start + 1024] @ centres.T
        own = cosines.argmax(1)
        row = np.arange(len(own))
        to_border = (cosines[row, own][:, None] - cosines) / apart[own]
        here = (to_border <= margin) & (np.arange(len(centres)) < own[:, None])
        here[row, own] = True
        row, cell = np.nonzero(here)
        yield row + start, cell, cosines[row, cell], own[row] == cell


def clusters(similar: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns that are connected by true cells."""
    seen = np.zeros(len(similar), bool)
    for start in np.flatnonzero(similar.any(1)):
        if seen[start]:
            continue
        rows = np.arange(len(similar)) == start
        columns = new = similar[start]
        while new.any():
            more = similar[:, new].any(1) & ~rows
            new = similar[more].any(0) & ~columns
            rows, columns = rows | more, columns | new
        seen |= rows
        yield np.flatnonzero(rows), np.flatnonzero(columns)


def linked(frame: pd.DataFrame, threshold: float, kind: str) -> pd.DataFrame:
    """Compare the two sides of a task, or all its vectors with each other where it has one side."""
    frame = frame.drop_duplicates(["vec_id", "vector"])
    ids, own, second = frame["vec_id"].to_numpy(), frame["own"].to_numpy(), frame["second"].to_numpy()
    vectors = unit(np.frombuffer(b"".join(frame["vector"]), kind).astype(np.float64).reshape(len(frame), -1))
    both = frame["two_sides"].iloc[0]
    left, right = (np.flatnonzero(~second), np.flatnonzero(second)) if both else (np.arange(len(ids)),) * 2
    similar = np.zeros((len(left), len(right)), bool)
    for start in range(0, len(left), 1024):
        part = left[start:start + 1024]
        similar[start:start + 1024] = (vectors[part] @ vectors[right].T >= threshold) & (ids[part][:, None] != ids[right]) & (own[part][:, None] | own[right])
    links = np.zeros(len(ids), np.int64)
    links[left] += similar.sum(1)
    if both:
        links[right] += similar.sum(0)
    found = [pd.DataFrame({"vec_id": ids[links > 0], "links": links[links > 0], "other": ids[links > 0]})]
    for rows, columns in clusters(similar):
        members = np.unique(ids[np.append(left[rows], right[columns])])
        found.append(pd.DataFrame({"vec_id": members[1:], "links": 0, "other": members[0]}))
    return pd.concat(found)


def near_vectors(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.999, cell_rows: int = 8192, most_cells: int = 4096) -> DataFrame:
    """vec_id, label, embedding -> vec_id, n_links, component_id and kept, one row per row of ``vectors``.

    Vectors with equal labels are linked where their cosine is ``threshold`` or
    more.  ``component_id`` is the smallest vec_id that a vector is linked to,
    directly or through others, or its own; the vector of that id is kept.

    Each pair that is just at the threshold is found with a chance of ``recall``
    if neighbours lie in all directions alike, closer ones with a higher one.
    With ``recall=1`` none is lost in any case, but vectors visit many more cells.

    Vectors that are null, empty, zero or have null or non-finite components,
    and those without label or vec_id, are linked to nothing and kept.  Vectors
    of different length aren't linked either.  Repeated rows are one vector;
    different vectors with the same vec_id share their links.
    """
    checkpoint_root(vectors.sparkSession)
    keys = ["label", "length", "cell"]
    usable = usable_vectors(vectors).where("label is not null and vec_id is not null and exists(embedding, x -> x != 0)").withColumns({"length": F.size("embedding"), "vec_id": F.col("vec_id").cast("long")})
    kind = "<f4" if dict(vectors.dtypes)["embedding"] == "array<float>" else "<f8"
    label = dict(vectors.dtypes)["label"]

    largest = usable.groupBy("label", "length").count().orderBy(F.col("count").desc(), "length").first()
    if largest is None:
        centres = np.ones((1, 1))
    else:
        alike = usable.where(F.col("length") == largest["length"])
        centres = fit_cells(alike, alike.count(), min(most_cells, max(2, math.ceil(largest["count"] / cell_rows))), threshold)
    angle = math.acos(threshold)
    margin = math.sin(angle)  # no vector further from a border has similar ones beyond it
    if recall < 1:
        margin = min(margin, math.tan(angle) * NormalDist().inv_cdf(recall) / math.sqrt(max(centres.shape[1] - 1, 1)))
    core, belt = math.cos(angle / 2) + ROUNDING, math.cos(min(1.5 * angle, math.pi)) - ROUNDING

    def placed(batches):
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                values = matrix(part["embedding"])
                stored = pa.array([x.tobytes() for x in values.astype(kind)], pa.binary())
                middle = centres if length == centres.shape[1] else np.eye(1, length)  # rare lengths have one cell each
                for row, cell, cosine, own in places(unit(values), middle, margin):
                    yield pa.RecordBatch.from_arrays(
                        [*(part[name].take(pa.array(row)) for name in ("vec_id", "label", "length")), pa.array(cell, pa.int32()), pa.array(own), pa.array(own & (cosine >= core)), pa.array(cosine >= belt), stored.take(pa.array(row))],
                        ["vec_id", "label", "length", "cell", "own", "core", "belt", "vector"])

    rows = usable.mapInArrow(placed, f"vec_id long, label {label}, length int, cell int, own boolean, core boolean, belt boolean, vector binary").checkpoint()

    in_core = rows.where("core").select(*keys, "vec_id").distinct()
    cores = sent_if_few(in_core.groupBy(*keys).agg((F.count(F.lit(1)) - 1).alias("links"), F.min("vec_id").alias("other")))
    core_links = in_core.join(cores, keys).select("vec_id", "links", "other")

    blocks = lambda condition: F.ceil(F.count_if(condition) / cell_rows).cast("int")
    sizes = sent_if_few(rows.groupBy(*keys).agg(blocks(F.col("core")).alias("cores"), blocks(F.col("belt") & ~F.col("core")).alias("belts"), blocks(~F.col("core")).alias("rests")))
    numbers = lambda n: F.filter(F.sequence(F.lit(0), F.greatest(n, F.lit(1)) - 1), lambda i: i < n)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.greatest(n, F.lit(1))).cast("int")
    task = lambda with_core, a, b, second: F.struct(F.lit(with_core).alias("with_core"), a.alias("a"), b.alias("b"), second.alias("second"))
    no, yes = F.lit(False), F.lit(True)
    with_belt = F.transform(numbers(F.col("belts")), lambda i: task(True, block(F.col("cores")), i, no))
    with_core = F.transform(numbers(F.when(F.col("belt"), F.col("cores")).otherwise(0)), lambda i: task(True, i, block(F.col("belts")), yes))
    with_rest = F.transform(numbers(F.col("rests")), lambda i: task(False, F.least(i, block(F.col("rests"))), F.greatest(i, block(F.col("rests"))), i < block(F.col("rests"))))
    tasks = F.when(F.col("core"), with_belt).otherwise(F.concat(with_core, with_rest))
    compared = (
        rows.join(sizes, keys).select(*keys, "vec_id", "own", "vector", F.explode(tasks).alias("task"))
        .select(*keys, "vec_id", "own", "vector", "task.*", (F.col("task.with_core") | (F.col("task.a") != F.col("task.b"))).alias("two_sides"))
        .groupBy(*keys, "with_core", "a", "b").applyInPandas(lambda frame: linked(frame, threshold, kind), "vec_id long, links long, other long"))

    links = compared.unionByName(core_links).checkpoint()
    roots = component_roots(links.select(F.col("vec_id").alias("u"), F.col("other").alias("v")))
    found = links.groupBy("vec_id").agg(F.sum("links").alias("n_links")).join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("root", "vec_id")
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar embeddings with equal labels."""
    return near_vectors(embeddings(spark, folder))
