"""Operators on vectors against plain versions of their definitions, on rows made up for the tests."""

import collections
import hashlib

import numpy as np
import pytest

from leadscope.llm import near_vectors, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, entry int, links string"  # the last three clash with columns of the operators
rng = np.random.default_rng(3)


def odd_vectors(size):
    """Vectors that can't be used."""
    good = [0.5] * size
    return [None, [], good[:-1], good[:-1] + [None], good[:-1] + [float("nan")], good[:-1] + [float("inf")]]


@pytest.fixture(scope="module")
def vectors(spark):
    made = [rng.normal(0, 0.2, 16) for _ in range(300)]
    made += [made[0] + rng.normal(0, 0.001, 16) for _ in range(300)] + [made[1]] * 5  # a large group of near copies, and exact ones
    rows = [(i, x.tolist(), [None, 1, 2, 2][i % 4], "x", 1, "y") for i, x in enumerate(made)]
    rows += [(1000 + i, x, 1, None, None, None) for i, x in enumerate(odd_vectors(16))]
    return spark.createDataFrame(rows + [rows[7], (None, *rows[8][1:])], SCHEMA)


def coded(rows, entries, rounds):
    """The definition in plain Python integers."""
    rows = sorted((r for r in rows if r.embedding and len(r.embedding) == 16 and all(x is not None and np.isfinite(x) for x in r.embedding)), key=lambda r: (r.vec_id is None, r.vec_id, r.embedding))
    whole = [[int(np.floor(1024 * x)) for x in r.embedding] for r in rows]
    result, books = [""] * len(rows), []
    errors = [0] * len(rows)
    for at in range(0, 16, 4):
        members = [x[at:at + 4] for x in whole]
        book = members[:entries]
        nearest = lambda x: min((sum((a - b) ** 2 for a, b in zip(x, entry)), i) for i, entry in enumerate(book))
        for _ in range(rounds):
            groups = collections.defaultdict(list)
            for x in members:
                groups[nearest(x)[1]].append(x)
            book = [[sum(column) // len(groups[i]) for column in zip(*groups[i])] if groups[i] else entry for i, entry in enumerate(book)]
        for i, x in enumerate(members):
            distance, entry = nearest(x)
            result[i] += f"{entry:02x}"
            errors[i] += distance
        books += [x for entry in book for x in entry]
    return [(r.vec_id, r.label, code, error) for r, code, error in zip(rows, result, errors)], hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()


@pytest.mark.parametrize("owner_rows", [vector_codes.OWNER_ROWS, 50])
def test_codes_equal_plain_lloyd(vectors, monkeypatch, owner_rows):
    monkeypatch.setattr(vector_codes, "OWNER_ROWS", owner_rows)  # with 50, entries have many owners
    expected, books_hash = coded(vectors.collect(), 20, 4)
    found, books = vector_codes.compress_vectors(vectors, entries=20)
    assert sorted(((r.vec_id, r.label, r.code.hex(), r.error) for r in found.collect()), key=repr) == sorted(expected, key=repr)
    assert vector_codes.books_sha256(books) == books_hash


def test_codes_of_few_vectors(spark, vectors, tmp_path):
    vectors.where("vec_id < 3").write.parquet(f"{tmp_path}/few/embeddings.parquet")
    found = vector_codes.vector_codes(spark, f"{tmp_path}/few").collect()
    assert [(r.code, r.error, r.label_error) for r in sorted(found, key=lambda r: r.vec_id)] == [(f"{i:02x}" * 4, 0, 0) for i in range(3)]
    vectors.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert vector_codes.vector_codes(spark, f"{tmp_path}/none").count() == 0


def links_of(rows, threshold):
    """All links between usable vectors by plain comparison, as sets of vec_ids."""
    found = {r.vec_id: set() for r in rows}
    able = [r for r in rows if None not in (r.vec_id, r.label, r.embedding) and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    for a in able:
        for b in able:
            if a.vec_id != b.vec_id and a.label == b.label and len(a.embedding) == len(b.embedding):
                x, y = np.array(a.embedding, float), np.array(b.embedding, float)
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold:
                    found[a.vec_id].add(b.vec_id)
    return found


def check_groups(found, links):
    for r in found:
        assert r.n_links == len(links[r.vec_id])
        reached, new = {r.vec_id}, {r.vec_id}
        while new:
            new = set().union(*(links[i] for i in new)) - reached
            reached |= new
        assert r.component_id == (r.vec_id if r.vec_id is None else min(reached)) and r.kept == (r.component_id == r.vec_id)


@pytest.mark.parametrize("cell_rows", [8192, 40])
def test_groups_equal_plain_comparison(vectors, cell_rows):
    """With 40 rows a cell, there are many cells, and large groups are cut into blocks."""
    rows = vectors.collect()
    found = near_vectors.near_vectors(vectors, recall=1, cell_rows=cell_rows).collect()
    assert len(found) == len(rows)
    links = links_of(rows, 0.93)
    assert max(map(len, links.values())) > 100
    check_groups(found, links)


def test_links_at_the_threshold_are_found(spark):
    """Pairs just above 0.93 among many cells."""
    made = []
    for x in rng.normal(size=(1500, 64)):
        x /= np.linalg.norm(x)
        aside = rng.normal(size=64)
        aside -= aside @ x * x
        made += [x, 0.931 * x + np.sqrt(1 - 0.931**2) * aside / np.linalg.norm(aside)]
    frame = spark.createDataFrame([(i, x.tolist(), "same") for i, x in enumerate(made)], "vec_id long, embedding array<double>, label string")
    found = near_vectors.near_vectors(frame, cell_rows=100).collect()
    assert sum(r.n_links for r in found) >= 0.99 * len(made) and max(r.n_links for r in found) == 1
    assert all(r.component_id == r.vec_id - r.vec_id % 2 for r in found if r.n_links)


def test_no_groups_without_vectors(vectors):
    assert near_vectors.near_vectors(vectors.limit(0)).count() == 0
    alone = near_vectors.near_vectors(vectors.where("embedding is null or vec_id is null or vec_id = 1")).collect()
    assert len(alone) == 3 and all(r.kept and not r.n_links for r in alone)
