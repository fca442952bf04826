"""Pack tokenized documents into training sequences of a fixed length, with a bounded number of open sequences.

Every task packs the documents it reads, so nothing is shuffled and tokens never
leave the task.  Pieces are taken in small groups, the longest first, and each
goes where it leaves the least room.  When more sequences are open than allowed,
the fullest closes.  A task wastes at most what its last few sequences lack.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from leadscope.llm.common import WHITE_SPACE, Memo, documents, shipped, texts, tokenizer_path
from leadscope.llm.token_counts import CHUNKS, check_tokenizer

SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

#: Like ``CHUNKS``, but words are parted from the punctuation after them, so that "word", "word," and "word." are one to remember.
WORDS = re.compile(rf"[{WHITE_SPACE}]*[A-Za-z]++(?=[,.;:!?])|{CHUNKS.pattern}")


class BestFit:
    """Open sequences by their free space.  Bit f of ``free`` is set while one with f free places is open."""

    def __init__(self, capacity: int, most_open: int, first_number: int = 0):
        self.capacity, self.most_open, self.number = capacity, most_open, first_number
        self.free, self.open, self.count = 0, defaultdict(deque), 0

    def _take(self, free: int) -> int:
        number = self.open[free].popleft()
        if not self.open[free]:
            self.free ^= 1 << free
        self.count -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of this length, and where in it the piece starts."""
        roomy = self.free >> length
        if roomy:
            free = length + (roomy & -roomy).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.number
            self.number += 1
        if left := free - length:
            self.open[left].append(number)
            self.free |= 1 << left
            self.count += 1
            if self.count > self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
        return number, self.capacity - free


class TokenBytes:
    """Token ids as little-endian unsigned 32-bit numbers.  Texts are tokenized in chunks that no token reaches across, each once."""

    def __init__(self, tokenizer: bytes):
        spec = json.loads(tokenizer)
        check_tokenizer(spec)
        parted = any(re.search("[A-Za-z][,.;:!?]", token["content"]) for token in spec["added_tokens"])  # a special string must stay whole
        self.split = (CHUNKS if parted else WORDS).findall
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.chunks = Memo(self.encode, 600_000)

    def encode(self, chunk: str) -> bytes:
        ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: str) -> bytes:
        return b"".join(map(self.chunks.__getitem__, self.split(text)))


@lru_cache(maxsize=2)
def _token_bytes(tokenizer: bytes) -> TokenBytes:
    return TokenBytes(tokenizer)


def pieces(doc_id: int | None, ids: bytes, capacity: int) -> Iterator[tuple]:
    """Cut a document where it is longer than a sequence; only the first piece may then be shorter than one."""
    size = len(ids) // 4
    start, end, number = 0, (size - 1) % capacity + 1, 0
    while start < size:
        yield doc_id, number, start, end - start, zlib.crc32(ids[4 * start:4 * end])
        start, end, number = end, end + capacity, number + 1


def packed(rows: Iterable[tuple], fit: BestFit, at_once: int) -> Iterator[list[tuple]]:
    """Add sequence and offset to pieces, ``at_once`` of them at a time, the longest first."""
    waiting: list[tuple] = []

    def flush():
        waiting.sort(key=lambda row: -row[3])
        return [row + fit.place(row[3]) for row in waiting]

    for row in rows:
        waiting.append(row)
        if len(waiting) == at_once:
            yield flush()
            waiting.clear()
    if waiting:
        yield flush()


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, most_open: int = 1024) -> DataFrame:
    """doc_id, text -> one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids and ``end_id``; special strings in it become
    special tokens.  Every row is packed, repeated ones too; a null or empty
    text is the end id alone; a null doc_id stays null.
    """
    tokenizer = shipped(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        token_bytes = _token_bytes(tokenizer.value)
        fit = BestFit(capacity, most_open, TaskContext.get().partitionId() << 40)
        rows = (row for batch in batches for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]) for row in pieces(doc_id, token_bytes(text.as_py()) + end, capacity))
        for done in packed(rows, fit, most_open):
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*done), types)], [x.split()[0] for x in SCHEMA.split(", ")])

    return texts(docs).mapInArrow(run, SCHEMA)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens."""
    return pack_documents(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))
