"""Importance resampling against a plain version of its definition, on rows made up for the tests."""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest

from leadscope.llm import target_sampling

rng = random.Random(9)
COMMON, RARE = ["the", "of", "Año", "x1", "don't", "and"], [f"rare{i}" for i in range(300)]


def prose(words):
    return " ".join(rng.choice(COMMON if rng.random() < 0.7 else RARE) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    made = [None, "", " ", "one", "ONE two", "É é 日本語 テスト 😀", "w" * 5000, prose(30_000), prose(20), prose(19)] + [prose(rng.randrange(5, 80)) for _ in range(200)]
    rows = [(i, text, "x", 1) for i, text in enumerate(made)]
    return spark.createDataFrame(rows + [rows[20], rows[20], (None, prose(40), None, None)], "doc_id long, text string, rank string, place int")  # the last two columns clash with those of the operator


def plain(docs, target, percent, least_words, buckets):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = lambda w: [zlib.crc32(x.encode()) % buckets for x in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]
    s, t = (collections.Counter(b for text in texts for b in runs(words(text))) for texts in ([x[1] for x in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for doc_id, text in docs:
        found = runs(words(text))
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r, (_, text) in zip(rows, docs) if len(words(text)) >= least_words), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for i, row in enumerate(able[:percent * len(able) // 100]):
        row[4] = i + 1
    return rows


@pytest.mark.parametrize("most_frequent", [target_sampling.MOST_FREQUENT, 4, 0])
def test_draw_equals_the_definition(spark, docs, monkeypatch, most_frequent):
    """Whatever counts as frequent, results are the same."""
    monkeypatch.setattr(target_sampling, "MOST_FREQUENT", most_frequent)
    target = [None, prose(300), "the rare1 rare2 of"]
    found = target_sampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), buckets=500)
    assert sorted(map(list, found.collect()), key=repr) == sorted(plain([(r.doc_id, r.text) for r in docs.collect()], target, 25, 20, 500), key=repr)


def test_frequent_words_survive_pruning(monkeypatch):
    monkeypatch.setattr(target_sampling, "MOST_FREQUENT", 10)
    counts = target_sampling.FrequentWords()
    for i in range(500):
        counts.add([b"often", b"once%d" % i, b"never%d" % i])
    counts.prune(10)
    assert counts[b"often"] > 300 and len(counts) <= 10


def test_empty_tables(spark, docs):
    target = spark.createDataFrame([], "text string")
    assert target_sampling.resample(docs.limit(0), target).count() == 0
    found = target_sampling.resample(docs, target).collect()
    assert sorted(map(list, found), key=repr) == sorted(plain([(r.doc_id, r.text) for r in docs.collect()], [], 25, 20, 10_000), key=repr)
