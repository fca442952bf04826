"""Count the tokens of texts without making them, by a finite-state transducer compiled from a BPE tokenizer.

The transducer reads a word byte by byte.  Its state says which tokens could
still grow: for each place where one may have begun, the bytes since then, the
token that ends there, and how many tokens the text up to there has against the
text up to now.  That is finite, as tokens have a greatest length.  The next
byte completes exactly one token that can follow the one before it, so every
transition carries the number of tokens by which the count changes.  States and
transitions are compiled when a text first needs them.

Texts are cut into chunks before white space that follows other characters.  No
token reaches across such a place: whatever the state before, the next one is
the start state.  The state map of a chunk is therefore constant and composing
two of them adds their counts, so the parallel prefix scan over all chunks of a
batch is a running sum, and a document's count the difference of two entries.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.common import WHITE_SPACE, Memo, documents, shipped, texts, tokenizer_path
from leadscope.llm.merging import Neighbours

CHUNKS = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
#: How byte-level BPE splits texts into words before it merges.
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")

#: The bytes since a place, the token that ends there, the count up to there less the count up to now.
Place = tuple[str, str | None, int]
State = tuple[Place, ...]


def byte_characters() -> dict[str, str]:
    """Byte-level vocabularies write bytes as visible characters: printable ones as themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): chr(b) for b in printable} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


def check_tokenizer(spec: dict) -> None:
    """Chunks can be taken one by one only if the tokenizer neither normalises texts nor adds a space to each."""
    kind = spec["pre_tokenizer"] or {}
    if (spec["model"]["type"] != "BPE" or spec["normalizer"] or kind.get("type") != "ByteLevel" or kind["add_prefix_space"]
            or not kind.get("use_regex", True) or any(x[k] for x in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip"))):
        raise ValueError("only byte-level BPE tokenizers without normaliser and added space are supported")


class CountingTransducer:
    START = 0

    def __init__(self, tokenizer: bytes, most_states: int = 400_000):
        spec = json.loads(tokenizer)
        check_tokenizer(spec)
        plain = str.maketrans(byte_characters())
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        ranks = {(a.translate(plain), b.translate(plain)): i for i, (a, b) in enumerate(merges)}
        self.tokens = {chr(b) for b in range(256)} | {a + b for a, b in ranks}
        self.beginnings = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.places: dict[Place, Place] = {}  # each once, as states have many in common
        self.fits = Neighbours(lambda a, b: ranks.get((a, b)), {a + b: (a, b) for a, b in ranks}).fits
        self.special = re.compile("|".join(re.escape(x["content"]) for x in spec["added_tokens"]) or r"(?!)")
        self.most_states = most_states
        self.chunks, self.words = Memo(self._count_chunk), Memo(self.count_word)
        self._restart()

    def _restart(self) -> None:
        self.places.clear()
        start: State = (("", None, 0),)
        self.states: list[State] = [start]
        self.numbers: dict[State, int] = {start: self.START}
        self.transitions: list[dict[str, tuple[int, int]]] = [{}]

    def _compile(self, state: int, byte: str) -> tuple[int, int]:
        """The transition for a byte: the next state and by how much the count changes."""
        places = self.states[state]
        token, change = next((since + byte, count + 1) for since, before, count in places if since + byte in self.tokens and (before is None or self.fits[before, since + byte]))
        following = [(since + byte, before, count - change) for since, before, count in places if since + byte in self.beginnings]
        following = tuple([self.places.setdefault(place, place) for place in (*following, ("", token, 0))])
        if following not in self.numbers:
            self.numbers[following] = len(self.states)
            self.states.append(following)
            self.transitions.append({})
        result = self.transitions[state][byte] = self.numbers[following], change
        return result

    def count_word(self, word: str) -> int:
        if len(self.states) > self.most_states:
            self._restart()
        state = total = 0
        transitions = self.transitions
        for byte in word.encode("utf-8", "replace").decode("latin-1"):
            state, change = transitions[state].get(byte) or self._compile(state, byte)
            total += change
        return total

    def _count_chunk(self, chunk: str) -> int:
        return sum(map(self.words.__getitem__, SPLIT.findall(chunk)))

    def count(self, batch: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        counts, ends, special = [], [], []
        for text in batch:
            parts = self.special.split(text) if self.special.search(text) else (text,)
            for part in parts:
                counts += map(self.chunks.__getitem__, CHUNKS.findall(part))
            ends.append(len(counts))
            special.append(len(parts) - 1)
        scan = np.concatenate([[0], np.cumsum(np.array(counts, np.int64))])
        return np.diff(scan[ends], prepend=0) + np.array(special, np.int64)


@lru_cache(maxsize=2)
def _transducer(tokenizer: bytes) -> CountingTransducer:
    return CountingTransducer(tokenizer)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """doc_id, text -> doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    Strings of special tokens inside a text count as those tokens.  Every row
    gives one row, repeated ones too; a null text counts as empty (0 tokens);
    a null doc_id stays null.
    """
    tokenizer = shipped(docs.sparkSession, tokenizer_file)

    def run(batches):
        transducer = _transducer(tokenizer.value)
        for batch in batches:
            counts = [transducer.count(batch["text"].slice(at, 256).to_pylist()) for at in range(0, batch.num_rows, 256)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))], ["doc_id", "n_bytes", "n_tokens"])

    sized = texts(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    return sized.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))
