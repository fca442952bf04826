"""The corpus pipeline on the small tables."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_the_rest(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small).checkpoint()
        assert after.columns == docs.columns
        assert 0.7 * left <= after.count() <= left, name
        docs, left = after, after.count()
    assert docs.where("n_chars != char_length(text)").count() == 0
    packed = corpus_pipeline.pack(spark, docs, small)
    assert packed.select("doc_id").distinct().count() == left


def test_short_words_make_a_repeated_passage_too(spark):
    """A passage of 51 words goes, though it has under 400 bytes; one of 50 words stays."""
    long, short = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 51), ("b", 50)))
    docs = spark.createDataFrame([(i, f"start{i} {long} middle{i} {short} end{i}") for i in range(2)], "doc_id long, text string")
    assert len(long) < 400
    assert {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_text(spark, docs, "").collect()} == {i: f"start{i}  middle{i} {short} end{i}" for i in range(2)}


SCHEMA = "doc_id long, text string, n_chars int, kept boolean, class_id string, `key` string, `row` string, cut string, spans string, score string"  # all but three are names that the operators use themselves


def test_odd_rows_pass_through_each_stage(spark, small):
    """Missing ids and texts, repeated rows and clashing column names, on rows made up for the test."""
    words = [f"w{i}" for i in range(200)]
    passage = " ".join(f"p{i}" for i in range(60))
    odd = [(1, "same text"), (2, "SAME text"), (3, None), (4, ""), (5, " "), (5, " "), (None, "no id"), (None, None), (6, " ".join(words)), (7, " ".join([*words[:-1], "x"])), (8, f"a {passage} b"), (9, f"c {passage} d")]
    docs = spark.createDataFrame([(i, text, None if text is None else len(text), True, *"abcdefg"[:6]) for i, text in odd], SCHEMA)
    ids = lambda frame: sorted((r.doc_id for r in frame.collect()), key=lambda i: (i is None, i))
    after = {name: stage(spark, docs, small).checkpoint() for name, stage in corpus_pipeline.STAGES}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert after[name].columns == docs.columns
        assert {tuple(r)[3:] for r in after[name].collect()} == {(True, *"abcdef")}
    everything = [1, 2, 3, 4, 5, 5, 6, 7, 8, 9, None, None]
    assert ids(after["toxicity"]) == everything
    assert ids(after["exact_dedup"]) == [2, 4, 5, 5, 6, 7, 8, 9, None]
    assert ids(after["near_duplicates"]) == [1, 3, 4, 5, 5, 6, 8, None, None]  # 8 and 9 share 56 of 60 word 5-grams
    assert ids(after["repeated_text"]) == everything
    left = {r.doc_id: (r.text, r.n_chars) for r in after["repeated_text"].where("doc_id in (3, 4, 8, 9)").collect()}
    assert left == {3: (None, None), 4: ("", 0), 8: ("a  b", 4), 9: ("c  d", 4)}
    assert ids(after["packing"]) == everything


def test_stages_take_empty_tables(spark, small):
    none = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, small).count() == 0
