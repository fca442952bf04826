"""Each operator against a plain version of its definition, on rows made up for the tests."""

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from leadscope.llm import common, exact_dedup, license_scan, ngram_join, packing, piece_encoding, quality_divergence, repeated_spans, token_counts, toxicity
from leadscope.llm.common import tokenizer_path
from leadscope.llm.merging import Neighbours, merge_all

BYTE_BPE, PIECES = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, n_tokens string, kept string, `key` string"  # the last three clash with columns of the operators
rng = random.Random(5)
VOCABULARY = ["the", "of", "and", "house", "river", "Überfall", "don't", "x1", "light,", "stone.", "año"]


def prose(words):
    return " ".join(rng.choice(VOCABULARY) + rng.choice(["", "", "s", "\n"]) for _ in range(words))


LONG = prose(4000)
PASSAGE = prose(120)
TEXTS = [
    None, "", " ", "\n\t \n", "a", "A", "same text here", "SAME text here", "É", "é", "a  b   c ", "日本語 テスト 😀\x00\x1c", "x<|endoftext|> y", "▁under▁score",
    "aaaaaaaa" * 200, PASSAGE, LONG, LONG, LONG[:9000] + " changed " + LONG[9000:], "start " + PASSAGE + " end", prose(300) + PASSAGE, prose(60), "# * $ % same line\nsame line\nsame line\n",
    "Released under the MIT License.", "mit license MIT-License apache license", "Licensed under the Apache License, Version 2.0.", "GNU General Public License, version 3"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, [None, "en"][i % 2], "x", "y", "z") for i, text in enumerate(TEXTS)]
    rows += [(None, "no id", "en", None, None, None), (None, None, None, None, None, None), rows[6], rows[15]]  # repeated rows too
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def texts_of(docs):
    return [(row.doc_id, row.text or "") for row in docs.collect()]


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_pieces_equal_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    expected = []
    for doc_id, text in texts_of(docs):
        ids = library.encode(text)
        expected.append((doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids))))
    assert rows_of(piece_encoding.piece_digests(docs, PIECES)) == sorted(expected, key=repr)
    assert {(r.doc_id, tuple(r.ids)) for r in piece_encoding.encode_pieces(docs, PIECES).collect()} == {(i, tuple(library.encode(t))) for i, t in texts_of(docs)}


def test_decoding_any_ids():
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    encoder = piece_encoding.PieceEncoder(open(PIECES, "rb").read())
    for _ in range(300):
        ids = [rng.randrange(rng.choice([262, 32000])) for _ in range(6)]
        assert encoder.decode(ids) == library.decode(ids)


def test_undoing_merges_tells_neighbours():
    ranks = {pair: i for i, pair in enumerate(["aa", "ab", "ba", "aaa", "aba", "bb", "abb", "aaab"])}
    rank_of = lambda a, b: ranks.get(a + b)
    made = {token: merge_all(token, rank_of)[1] for token in ranks if merge_all(token, rank_of)[0] == [token]}
    fits = Neighbours(rank_of, made).fits
    tokens = [*made, "a", "b"]
    assert all(fits[a, b] == (merge_all(a + b, rank_of)[0] == [a, b]) for a in tokens for b in tokens)


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(BYTE_BPE)
    counts = [(i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in texts_of(docs)]
    assert rows_of(token_counts.count_tokens(docs, BYTE_BPE)) == sorted([(*x, x[2] > 1024) for x in counts], key=repr)


def test_transducer_survives_recompiling():
    small = token_counts.CountingTransducer(open(BYTE_BPE, "rb").read(), most_states=20)
    assert small.count([LONG]).tolist() == [len(Tokenizer.from_file(BYTE_BPE).encode(LONG).ids)]


def test_packing_keeps_every_token(docs):
    library = Tokenizer.from_file(BYTE_BPE)
    found = collections.defaultdict(list)
    sequences = collections.defaultdict(list)
    for r in packing.pack_documents(docs, BYTE_BPE, capacity=512, most_open=8).collect():
        found[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    expected = collections.defaultdict(list)
    for doc_id, text in texts_of(docs):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        ends = [*range((len(ids) - 1) % 512 + 1, len(ids), 512), len(ids)]
        expected[doc_id] += [(i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip([0, *ends], ends))]
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(n for _, n in places) <= 512


def test_the_fullest_sequence_closes_first():
    fit = packing.BestFit(10, most_open=2)
    assert [fit.place(n) for n in (7, 4, 9, 1, 3)] == [(0, 0), (1, 0), (2, 0), (0, 7), (1, 4)]


@pytest.mark.parametrize("content_hash", [None, lambda text: __import__("pyspark.sql.functions").sql.functions.length(text)])
def test_exact_duplicates(docs, content_hash):
    """The second hash is the length, so that different texts collide."""
    found = exact_dedup.exact_duplicates(docs, "largest", **({"content_hash": content_hash} if content_hash else {}))
    groups = collections.defaultdict(list)
    for doc_id, text in texts_of(docs):
        groups[lower(text)].append(doc_id)
    keep = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    assert rows_of(found) == sorted([(i, keep[lower(t)], len(groups[lower(t)]), i == keep[lower(t)], sha256(lower(t))) for i, t in texts_of(docs)], key=repr)


def cut_texts(found):
    """What is left of each different text that loses something, by its digest."""
    return {hashlib.md5((r.row.text or "").encode()).digest(): r.cut for r in found.collect() if r.cut}


@pytest.mark.parametrize("most_texts", [20_000, 2, 0])
def test_repeated_bytes(docs, most_texts):
    """With 0 and 2, groups around an anchor are split as very large ones are: down to single windows, or part of the way."""
    changed = cut_texts(repeated_spans.cut_repeats(docs, 400, most_texts))
    texts = [t.encode() for _, t in texts_of(docs)]
    times = collections.Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    lost = 0
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if times[text[i:i + 400]] > 1:
                gone[i:i + 400] = True
        row = changed.get(hashlib.md5(text).digest())
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (row.n_removed, row.n_spans, bytes(row.kept)) == (gone.sum(), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()) if gone.any() else row is None
        lost += gone.sum()
    assert lost > 10_000


@pytest.mark.parametrize("most_texts", [20_000, 0])
def test_repeated_words(docs, most_texts):
    changed = cut_texts(repeated_spans.cut_repeats(docs, 51, most_texts, by_word=True))
    texts = [(t, list(re.finditer(r"[^\x20\x09-\x0D\u3000-\u9FFF]+|[\u3000-\u9FFF]", t))) for _, t in texts_of(docs)]
    runs = lambda words: [tuple(w[0] for w in words[i:i + 51]) for i in range(len(words) - 50)]
    times = collections.Counter(run for _, words in texts for run in runs(words))
    lost = 0
    for text, words in texts:
        gone = np.zeros(len(text), bool)
        for i, run in enumerate(runs(words)):
            if times[run] > 1:
                gone[words[i].start():words[i + 50].end()] = True
        # runs that touch go with the white space between them
        for a, b in zip(words, words[1:]):
            gone[a.end():b.start()] |= gone[a.start()] and gone[b.start()]
        row = changed.get(hashlib.md5(text.encode()).digest())
        assert row.kept_text == "".join(c for c, g in zip(text, gone) if not g) if gone.any() else row is None
        lost += gone.sum()
    assert lost > 10_000


def test_similar_documents(spark):
    """Classes of near copies, one so large that it is compared in blocks."""
    base = [[f"w{rng.randrange(9999)}" for _ in range(100)] for _ in range(12)]
    made = [(None, "no id"), (900, None), (901, ""), (902, " ")]
    for i in range(150):
        words = list(base[0] if i < 90 else base[i % 12])
        words[rng.randrange(100)] = f"changed{i}"
        made.append((i, " ".join(words)))
    made += [made[10], (950, made[10][1].upper()), (951, "short text"), (952, "Short  text")]
    found = {r.doc_id: r for r in ngram_join.similar_documents(spark.createDataFrame(made, "doc_id long, text string"), recall=1 - 1e-9, small=8, block=32).collect()}
    grams = [(i, {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))}) for i, t in made if i is not None and (w := (t or "").lower().split())]
    links = collections.defaultdict(list)
    for a, (i, x) in enumerate(grams):
        for b, (j, y) in enumerate(grams):
            if a != b and len(x & y) >= 0.8 * len(x | y):
                links[i, a].append(j)
    for a, (i, _) in enumerate(grams):
        assert found[i].n_links == len(links[i, a])
        assert all(found[j].class_id == found[i].class_id <= i for j in links[i, a])
    assert all((found[i].class_id, found[i].n_links) == (i, 0) for i in (None, 900, 901, 902))


def test_quality_measures(docs):
    for r, (doc_id, text) in zip(sorted(quality_divergence.judge_quality(docs).collect(), key=lambda r: repr((r.doc_id, r.n_words, r.word_chars))), sorted(texts_of(docs), key=lambda x: repr((x[0], len(re.findall(r"[^\x20\x09-\x0D]+", x[1])), sum(map(len, re.findall(r"[^\x20\x09-\x0D]+", x[1]))))))):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        times = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if times[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.kept and r.base_failed)


def test_texts_unlike_their_language_are_dropped(spark):
    usual = [["the", "of", "and", "to", "in"][i % 5] if i % 2 else "".join(rng.sample("abcdefghij", 5)) for i in range(300)]
    made = [(i, " ".join(rng.sample(usual, 300)), "en") for i in range(40)] + [(99, " ".join(f"{w}{i}|||" for i, w in enumerate(usual)), "en")]
    assert {r.doc_id for r in quality_divergence.judge_quality(spark.createDataFrame(made, "doc_id long, text string, lang string")).where("not kept").collect()} == {99}


def test_license_places(docs):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    expected = []
    for doc_id, text in texts_of(docs):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(i, label) for i in range(len(words)) for phrase, label in phrases.items() if words[i:i + len(phrase.split())] == phrase.split()]
        expected.append((doc_id, len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None, ",".join(sorted({x for _, x in places}))))
    found = license_scan.scan_licenses(docs)
    assert rows_of(found.drop("labels", "score")) == sorted(expected, key=repr)
    labels = {r.doc_id: (r.labels, r.score) for r in found.collect()}
    assert labels[25] == ("apache,apache-2.0", 1.0) and labels[16] == ("", 0.0)


def test_statements_without_the_word_license(spark):
    """Each has a signature with a keyword of its own."""
    expected = {
        "Copyright 2020 Example. All rights reserved.": "all-rights-reserved", "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Redistribution and use in source and binary forms, with or without\n * modification, are permitted": "bsd", "This code is MIT licensed.": "mit", "GPLv3": "gpl", "LGPL-2.1+": "lgpl",
        "see CC-BY-SA 4.0": "cc-by-sa", "Tous droits réservés": "all-rights-reserved", "fahren mit dem Rad, with reserved seats": ""}
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.labels, r.score > 0) for r in found} == {i: (label, label != "") for i, label in enumerate(expected.values())}


def example(pattern):
    """A text that a signature describes: the first of all alternatives, without what is optional."""
    while (shorter := re.sub(r"\(\?:[^()]*\)\?|\(\?:([^()|]*)[^()]*\)[+*]?", lambda m: m[1] or "", pattern)) != pattern:
        pattern = shorter
    return re.sub(r"\[(.)[^]]*\]", r"\1", re.sub(r" ?\?|>", "", pattern.replace(".*", "somebody")))


def test_each_signature_finds_its_text(spark):
    texts = [(label, example(pattern)) for signatures, _, _ in license_scan.SIGNATURES for label, patterns in signatures.items() for pattern in patterns]
    assert len(texts) >= 200
    found = license_scan.scan_licenses(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string"))
    scores = {r.doc_id: r for r in found.collect()}
    assert not [text for i, (_, text) in enumerate(texts) if not scores[i].score]


def test_licenses_in_long_texts(spark):
    """Suppression looks at near detections alone, so time grows with the text."""
    long_text = "the standard version of the package holiday. " + "mit license, " * 50_000 + "This software is provided by the copyright holders and contributors 'as is' and any express or implied warranties"
    found = license_scan.scan_licenses(spark.createDataFrame([(1, long_text)], "doc_id long, text string")).first()
    assert (found.n_base, found.labels) == (50_000, "bsd,mit")


def test_long_chunks_are_not_remembered():
    memo = common.Memo(len)
    assert [memo["a" * n] for n in (3, 5000)] == [3, 5000] and list(memo) == ["aaa"]


def test_toxicity_is_learned(spark):
    """Insults are made up for the test, with endings that the training texts lack."""
    text = lambda toxic, ending: " ".join(rng.choice(VOCABULARY) if rng.random() > 0.1 or not toxic else f"grumblor{ending}" for _ in range(80))
    made = [(i, text(i % 4 == 0, i % 7), i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame([x[:2] for x in made] + [(None, None), (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in made[:300]] + [(500, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    assert (np.diff(model.thresholds) > 0).all()
    found = [r.doc_id for r in toxicity.score_toxicity(docs, model).where("toxic").collect()]
    assert sorted(found) == [i for i, _, t in made if t]
    assert toxicity.without_toxic(docs, model).count() == docs.count() - len(found)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    model = toxicity.train_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int"))
    for found in (piece_encoding.piece_digests(none, PIECES), token_counts.count_tokens(none, BYTE_BPE), packing.pack_documents(none, BYTE_BPE), exact_dedup.exact_duplicates(none), repeated_spans.cut_repeats(none),
                  ngram_join.similar_documents(none), quality_divergence.judge_quality(none), license_scan.scan_licenses(none), toxicity.score_toxicity(none, model)):
        assert found.count() == 0
