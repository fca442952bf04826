"""Remove every byte that lies in a string of 400 bytes which occurs more than once in the corpus.

No task sees the whole corpus.  Equal strings are brought together by anchors:
of the 128-byte pieces of each window of 400 bytes, the one with the smallest
hash.  Equal windows have equal anchors, and some 137 windows in a row share one.
Shorter pieces would make fewer anchors, but bring together more texts that have
only a phrase in common.  Only the text around anchors that occur repeatedly goes on, and equal stretches of
it travel once, with their number.

A task then sorts the suffixes of such stretches, some hundred kilobytes at a
time, and extends strings backwards on the Burrows-Wheeler transform, breadth
first.  Level by level this finds the places in the suffix array where neighbours have a common prefix of
0, 1, 2 ... bytes.  It stops at 400: where no shorter common prefix was found,
neighbours share 400 bytes or more.

An anchor with contexts in very many texts would not fit into a task.  Its windows
are told apart by where the anchor stands in them: those of one half of the places
share more text than the anchor, and only windows with the same text there stay
together.  Halving goes on, down to whole windows, until each group is small.

The same works on words instead of bytes: each word is then one letter, a 64-bit
number, and a window is a run of words, however many bytes these have.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.common import Memo, documents, sent_if_few, texts
from leadscope.llm.ngram_join import mixed
from leadscope.session import checkpoint_root

#: Letters of the pieces that can be anchors, for texts as bytes and as words.
GRAM, WORD_GRAM = 128, 16
#: Letters of text in which the positions of anchors are told apart at once.
STRETCH = 1 << 20
#: What stands between white space.  Kana and ideographs (U+3000 to U+9FFF) are words of their own, as no spaces part them.
WORD = re.compile(rb"[^\x20\x09-\x0D\xE3-\xE9]+|[\xE3-\xE9][\x80-\xBF]{2}")
#: Numbers of 63 bits, so that none is the border between stretches.
WORD_NUMBERS = Memo(lambda word: int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "big") >> 1)


def letters(text: bytes, by_word: bool) -> np.ndarray:
    """The bytes of a text, or a number for each of its words."""
    if not by_word:
        return np.frombuffer(text, np.uint8)
    words = WORD.findall(text)
    return np.fromiter(map(WORD_NUMBERS.__getitem__, words), np.uint64, len(words))


def hashes(data: np.ndarray, size: int, seed: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A 64-bit hash of every string of ``size`` letters, put together from strings whose lengths are powers of two."""
    grown, length, done, result = data.astype(np.uint64) + np.uint64(seed & 0xFFFF), 1, 0, None
    factor = np.uint64(seed)
    count = len(data) - size + 1
    with np.errstate(over="ignore"):
        while True:
            if size & length:
                part = grown[done:done + count]
                result = part.copy() if result is None else mixed(result * factor) + part
                done += length
            if done == size:
                return mixed(result)
            grown = grown[:-length] * factor + grown[length:]
            grown ^= grown >> np.uint64(29)
            factor = factor * np.uint64(seed | 1) + np.uint64(2)
            length *= 2


def anchor_size(window: int, by_word: bool) -> int:
    return min(WORD_GRAM if by_word else GRAM, window)


def anchors(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a text: hash, the first and last start of the windows that have it, and its own start."""
    found = []
    gram = anchor_size(window, data.dtype != np.uint8)
    width = window - gram + 1
    for start in range(0, len(data) - window + 1, STRETCH):
        part = data[start:start + STRETCH + window - 1]
        grams = hashes(part, gram)
        low = np.uint64(2 * STRETCH - 1)
        keyed = np.concatenate([(grams & ~low) | np.arange(len(grams), dtype=np.uint64), np.full(-len(grams) % width, ~np.uint64(0))]).reshape(-1, width)
        ahead = np.minimum.accumulate(keyed, 1).ravel()
        behind = np.minimum.accumulate(keyed[:, ::-1], 1)[:, ::-1].ravel()
        count = len(part) - window + 1
        at = (np.minimum(behind[:count], ahead[width - 1:width - 1 + count]) & low).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        found.append((grams[at[first]].view(np.int64), first + start, np.append(first[1:], count) - 1 + start, at[first] + start))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def repeated_starts(stretches: list[np.ndarray], weights: np.ndarray, window: int) -> np.ndarray:
    """For the stretches laid end to end with a border after each: whether the window that starts there occurs twice or more.

    The stretches differ from each other; ``weights`` says how often each occurs.
    """
    kind = stretches[0].dtype
    border = np.array([np.iinfo(kind).max], kind)  # never part of a UTF-8 text, nor the number of a word
    text = np.concatenate([part for x in stretches for part in (x, border)])
    if kind != np.uint8:
        text = np.unique(text, return_inverse=True)[1].astype(np.uint32)
    size = len(text)
    place = _sorted_rotations(text)  # of each rotation in sorted order
    order = np.empty(size, np.int32)
    order[place] = np.arange(size, dtype=np.int32)
    before = place[order - 1]  # of the rotation with one more letter in front
    letter = text[order - 1]
    by_letter = np.argsort(letter, kind="stable")  # a radix sort for bytes
    same = letter[by_letter][1:] == letter[by_letter][:-1]
    following, previous = np.full(size, size, np.int32), np.full(size, -1, np.int32)  # the next and last place with this letter in front
    following[by_letter[:-1][same]] = by_letter[1:][same]
    previous[by_letter[1:][same]] = by_letter[:-1][same]

    differs = np.zeros(size + 1, bool)  # a common prefix with the place before that is shorter than the window
    differs[[0, size]] = True
    left, right = np.array([0]), np.array([size - 1])
    for _ in range(window):
        if not len(left):
            break
        lengths = right - left + 1
        interval = np.repeat(np.arange(len(left)), lengths)
        inside = np.arange(lengths.sum()) + np.repeat(left - np.cumsum(lengths) + lengths, lengths)
        # rotations that begin with one letter and then this string are neighbours, so both ends pair up in order
        lefts = np.sort(before[inside[previous[inside] < left[interval]]])
        rights = np.sort(before[inside[following[inside] > right[interval]]])
        new = ~differs[rights + 1]
        left, right = lefts[new], rights[new]
        differs[right + 1] = True
    group = np.cumsum(differs[:size])[place]  # of windows that are equal, by start

    lengths = np.array([len(x) + 1 for x in stretches])
    to_border = np.repeat(np.cumsum(lengths), lengths) - np.arange(size) - 1
    whole = to_border >= window
    times = np.bincount(group, np.repeat(weights, lengths) * whole)
    return whole & (times[group] >= 2)


def _sorted_rotations(text: np.ndarray) -> np.ndarray:
    """The place of each rotation of the text among all, by doubling the length that is sorted.

    Equal ones share their first place until a greater length tells them apart;
    only those are sorted again.
    """
    size = len(text)
    key, length, bits = text.astype(np.uint64), 1, 8 * text.itemsize
    while 2 * length * bits <= 64:
        key = key << np.uint64(length * bits) | np.roll(key, -length)
        length *= 2
    place, open_, slots = np.empty(size, np.int64), np.arange(size, dtype=np.int32), np.arange(size, dtype=np.int32)
    while True:
        order = np.argsort(key)
        open_, key = open_[order], key[order]
        new = np.append(True, key[1:] != key[:-1])
        place[open_] = slots[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
        tied = ~(new & np.append(new[1:], True))
        open_, slots = open_[tied], slots[tied]
        if not len(open_) or length >= size:
            place[open_] = slots
            return place
        ahead = open_ + length
        key = place[open_] * size + place[np.where(ahead >= size, ahead - size, ahead)]
        length *= 2


def spans_of(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """The letters covered by windows at these starts, as (from, to) without overlaps."""
    starts = np.unique(starts)
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > window)
    return list(zip(starts[np.append(0, gap + 1)].tolist(), (starts[np.append(gap, len(starts) - 1)] + window).tolist()))


def _in_shards(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[tuple[list, list, list]]:
    """Rows sorted by anchor, so many at a time that no anchor is split."""
    rows: list[tuple] = []
    size, last = 0, None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if size >= most_bytes and row[0] != last:
                yield tuple(map(list, zip(*rows)))
                rows, size = [], 0
            rows.append(row)
            size, last = size + len(row[1]), row[0]
    if rows:
        yield tuple(map(list, zip(*rows)))


def text_key(text):
    return F.unhex(F.md5(text))


def in_small_groups(groups: DataFrame, window: int, most: int, width: int) -> DataFrame:
    """Split the stretches around an anchor until no group has more than ``most`` different ones.

    ``anchor`` names the group, ``place`` is where the anchor stands in the
    stretch, and ``low`` and ``high`` say how many letters windows can have
    before it.  A letter has ``width`` bytes.
    """
    small = []
    while True:
        large = sent_if_few(groups.where("low < high").groupBy("anchor").agg(F.count_distinct("digest").alias("n")).where(F.col("n") > most).select("anchor"))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, small, groups)
        small.append(groups.join(large, "anchor", "left_anti"))
        middle = F.expr("int((low + high) div 2)")
        halves = F.array(F.struct(F.col("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high")))
        groups = (
            groups.join(large, "anchor").withColumn("half", F.explode(halves)).where("half.low <= half.high")
            .withColumns({"start": F.expr("greatest(0, place - half.high)"), "end": F.expr(f"least(int(octet_length(stretch) div {width}) - {window}, place - half.low)")}).where("start <= end")
            .selectExpr(
                f"xxhash64(anchor, half.low, substring(stretch, (place - half.low) * {width} + 1, ({window} - half.high + half.low) * {width})) AS anchor",
                f"substring(stretch, start * {width} + 1, (end - start + {window}) * {width}) AS stretch",
                "place - start AS place", "half.low AS low", "half.high AS high", "copies", "key", "first + start AS first")
            .withColumn("digest", text_key("stretch")).checkpoint())


def repeated_runs(docs: DataFrame, window: int, most_texts: int, shard_bytes: int, by_word: bool) -> DataFrame:
    """doc_id, text -> key, spans: where each different text has letters to remove.  Spans can overlap."""
    rows = texts(docs).withColumns({"key": text_key("text"), "doc": F.coalesce("doc_id", F.lit(-(1 << 63)))})
    long_rows = rows.where(F.octet_length("text") >= window)

    def anchors_of(batches):
        for batch in batches:
            found, counts = [], []
            for text in batch["text"]:
                values, times = np.unique(anchors(letters(text.as_py().encode(), by_word), window)[0], return_counts=True)  # one text can have an anchor twice
                found.append(values)
                counts.append(times)
            sizes = [len(x) for x in found]
            owner = np.repeat(np.arange(len(sizes)), sizes)
            yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(owner)), batch["doc"].take(pa.array(owner)), pa.array(np.concatenate(found)), pa.array(np.concatenate(counts))], ["key", "doc", "anchor", "times"])

    seen = (
        long_rows.select("key", "doc", "text").mapInArrow(anchors_of, "key binary, doc long, anchor long, times long")
        .groupBy("anchor", "key").agg(F.sum("times").alias("times"), F.min("doc").alias("doc"), F.count(F.lit(1)).alias("copies")).checkpoint())
    repeated = seen.groupBy("anchor").agg(F.sum("times").alias("places")).where("places > 1")
    wanted = seen.join(repeated.select("anchor"), "anchor").groupBy("key", "doc", "copies").agg(F.collect_list("anchor").alias("wanted"))
    candidates = long_rows.select("key", "doc", "text").join(wanted, ["key", "doc"]).dropDuplicates(["key", "doc"])

    def stretches_of(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                found, cut, starts, places = [], [], [], []
                for text, wanted in zip(part["text"], part["wanted"]):
                    data = letters(text.as_py().encode(), by_word)
                    values, first, last, place = anchors(data, window)
                    here = np.flatnonzero(np.isin(values, wanted.values.to_numpy()))
                    found.append(values[here])
                    starts.append(first[here])
                    places.append((place - first)[here])
                    cut += [data[a:b].tobytes() for a, b in zip(first[here].tolist(), (last[here] + window).tolist())]
                owner = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found)), pa.array(cut, pa.binary()), pa.array(np.concatenate(places), pa.int32()), part["copies"].take(owner), part["key"].take(owner), pa.array(np.concatenate(starts))],
                    ["anchor", "stretch", "place", "copies", "key", "first"])

    stretches = (
        candidates.select("key", "text", "copies", "wanted").mapInArrow(stretches_of, "anchor long, stretch binary, place int, copies long, key binary, first long")
        .withColumns({"low": F.lit(0), "high": F.lit(window - anchor_size(window, by_word)), "digest": text_key("stretch")}).checkpoint())
    stretches = in_small_groups(stretches, window, most_texts, 8 if by_word else 1)

    def repeats_in(batches):
        for _, found, weights, digests in _in_shards(batches, shard_bytes):
            parts = [np.frombuffer(x, np.uint64 if by_word else np.uint8) for x in found]
            again = repeated_starts(parts, np.array(weights), window)
            ends = np.cumsum([len(x) + 1 for x in parts])
            starts = [np.flatnonzero(again[end - len(x) - 1:end]) for x, end in zip(parts, ends)]
            some = [i for i, x in enumerate(starts) if len(x)]
            yield pa.RecordBatch.from_arrays([pa.array([digests[i] for i in some], pa.binary()), pa.array([spans_of(starts[i], window) for i in some], SPANS)], ["digest", "spans"])

    repeats = (
        stretches.groupBy("anchor", "stretch", "digest").agg(F.sum("copies").alias("copies")).select("anchor", "stretch", "copies", "digest")
        .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(repeats_in, f"digest binary, spans {SPANS_TYPE}"))
    return (
        stretches.select("key", "first", "digest").join(repeats, "digest").select("key", "first", F.explode("spans").alias("span"))
        .groupBy("key").agg(F.collect_list(F.struct((F.col("first") + F.col("span.start")).alias("start"), (F.col("first") + F.col("span.end")).alias("end"))).alias("spans")))


def without_runs(by_word: bool):
    """A function of a text and its spans: what is left, and how much is gone; null where either is null."""

    @F.arrow_udf("n_removed long, n_spans long, kept binary, kept_text string")
    def cut(text: pa.Array, spans: pa.Array) -> pa.Array:
        result = []
        for text, found in zip(text, spans):
            if not (text.is_valid and found.is_valid):
                result.append(None)
                continue
            data, gone = text.as_py().encode(), []
            for span in sorted(found.as_py(), key=lambda x: x["start"]):
                if gone and span["start"] <= gone[-1][1]:
                    gone[-1][1] = max(gone[-1][1], span["end"])
                else:
                    gone.append([span["start"], span["end"]])
            if by_word:
                words = [word.span() for word in WORD.finditer(data)]
                gone = [(words[a][0], words[b - 1][1]) for a, b in gone]
            kept = b"".join(data[a:b] for a, b in zip([0, *(b for _, b in gone)], [*(a for a, _ in gone), len(data)]))
            result.append({"n_removed": len(data) - len(kept), "n_spans": len(gone), "kept": kept, "kept_text": kept.decode("utf-8", "ignore")})
        return pa.array(result, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()), ("kept_text", pa.string())]))

    return cut


def cut_repeats(docs: DataFrame, window: int = 400, most_texts: int = 5_000, shard_bytes: int = 1 << 18, by_word: bool = False) -> DataFrame:
    """doc_id, text, ... -> row, cut: each row of ``docs`` as it was, and what is left of its text.

    ``cut`` has n_removed, n_spans (how many bytes and runs are gone), kept (the
    bytes that are left) and kept_text (the same without characters cut in
    half).  It is null where a text loses nothing.

    Strings are judged on the input: all copies go, the first too.  They can
    overlap, lie in one text, and start or end within a character.  No task
    compares more than about ``most_texts`` different stretches around one anchor.

    With ``by_word``, ``window`` is a number of words.  White space between the
    words makes no difference; that within a repeated run goes with it.

    Null texts, and texts shorter than ``window``, lose nothing.  Repeated
    rows are copies of each other.  The doc_id may be null.
    """
    checkpoint_root(docs.sparkSession)
    runs = repeated_runs(docs, window, most_texts, shard_bytes, by_word)
    rows = docs.select(F.struct("*").alias("row"))
    found = rows.join(runs, text_key(F.coalesce("row.text", F.lit(""))) == runs["key"], "left")
    return found.select("row", without_runs(by_word)(F.when(F.col("spans").isNotNull(), F.col("row.text")), "spans").alias("cut"))


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without repeated strings of 400 bytes."""
    text = F.coalesce("row.text", F.lit(""))
    return cut_repeats(documents(spark, folder)).select(
        F.col("row.doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
        F.coalesce("cut.n_removed", F.lit(0)).alias("n_removed"), F.coalesce("cut.n_spans", F.lit(0)).alias("n_spans"),
        F.sha2(F.coalesce("cut.kept", text.cast("binary")), 256).alias("kept_sha256"), F.coalesce("cut.kept_text", text).alias("kept_text"))
