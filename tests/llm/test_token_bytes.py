"""Token ids for packing equal the tokenizer's own, wherever texts are cut."""

import json

import numpy as np
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from leadscope.llm.common import tokenizer_path
from leadscope.llm.packing import TokenBytes

with open(tokenizer_path("byte_bpe_50k.json"), "rb") as file:
    FILE = file.read()
OURS, THEIRS = TokenBytes(FILE), Tokenizer.from_buffer(FILE)
PARTS = ["word", "don't", "it's,", "'s", ".", ",", "...", "?!", ").", "a.b,c", "é,", "ß.", "1,000.5", " ", "  ", "\n\n", "\t", " ", "　", "<|endoftext|>", "漢字。", "x:", "_y;", "́,", "😀!"]


@settings(max_examples=600, deadline=None)
@given(st.one_of(st.lists(st.sampled_from(PARTS), max_size=25).map("".join), st.text(max_size=60)))
def test_ids_equal_the_tokenizers(text):
    assert np.frombuffer(OURS(text), "<u4").tolist() == THEIRS.encode(text, add_special_tokens=False).ids


def test_very_long_text_without_spaces():
    text = "漢字かな" * 20_000 + "word," * 20_000
    assert np.frombuffer(OURS(text), "<u4").tolist() == THEIRS.encode(text, add_special_tokens=False).ids
    assert all(len(key) <= 64 for key in OURS.chunks)


def test_special_string_with_punctuation_stays_whole():
    """The special string is made up for the test."""
    spec = json.loads(FILE)
    spec["added_tokens"].append({**spec["added_tokens"][0], "id": 60_000, "content": "<stop.here>"})
    changed = json.dumps(spec).encode()
    text = "go on <stop.here> word, word."
    assert np.frombuffer(TokenBytes(changed)(text), "<u4").tolist() == Tokenizer.from_buffer(changed).encode(text, add_special_tokens=False).ids
