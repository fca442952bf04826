"""Encode texts with a SentencePiece BPE model and decode them again.

The encoder does not merge.  It walks through a word with the longest pieces
that an Aho-Corasick automaton finds there, keeps a piece only if it can follow
the one before (``merging.Neighbours``), and steps back to a shorter piece where
nothing fits.  A field of bits marks the positions from which no way leads on,
so none is tried twice.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections import defaultdict
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from leadscope.llm.common import Memo, documents, shipped, texts, tokenizer_path
from leadscope.llm.merging import Neighbours, merge_all

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceEncoder:
    """For BPE models with byte fallback that leave texts unnormalised and put a space before them."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        kinds = {p.type for p in proto.pieces}
        if (proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}):
            raise ValueError("only unnormalised BPE models with byte fallback and a space put first are supported")
        self.ids = {p.piece.replace(SPACE, " "): i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.byte_ids = [i for i, p in enumerate(proto.pieces) if p.type == BYTE]
        surfaces = {NORMAL: lambda p: p.piece.replace(SPACE, " ").encode(), BYTE: lambda p: bytes([int(p.piece[3:-1], 16)]),
                    UNKNOWN: lambda p: proto.trainer_spec.unk_surface.encode(), CONTROL: lambda p: b""}
        self.surface = [surfaces[p.type](p) for p in proto.pieces]
        self.decimal = [str(i) for i in range(len(proto.pieces))]
        self.leading = {i for piece, i in self.ids.items() if piece.startswith(" ")}

        scores = {p.piece.replace(SPACE, " "): p.score for p in proto.pieces if p.type == NORMAL}
        order = {score: i for i, score in enumerate(sorted(set(scores.values()), reverse=True))}
        ranks = {piece: order[score] for piece, score in scores.items()}
        rank_of = lambda left, right: ranks.get(left + right)
        made, self.automaton = {}, ahocorasick.Automaton()
        for piece in self.ids:
            parts, joined = merge_all(piece, rank_of)
            if len(parts) == 1:  # else merging never makes it
                self.automaton.add_word(piece, piece)
                if joined:
                    made[piece] = joined
        self.automaton.make_automaton()
        self.fits = Neighbours(rank_of, made).fits
        self.shorter = {piece: next((piece[:i] for i in range(len(piece) - 1, 0, -1) if piece[:i] in self.automaton), None) for piece in self.automaton}
        self.parts = self._parts()
        self.words = Memo(self._encode_word, 600_000)

    def _parts(self) -> re.Pattern:
        """Cuts texts where no piece can reach across.

        Characters that stand in one piece belong together; a run of spaces
        belongs to what follows it, as pieces have spaces only at their start.
        """
        group: dict[str, str] = {}

        def root(c: str) -> str:
            while group.setdefault(c, c) != c:
                c = group[c]
            return c

        for piece in self.ids:
            body = piece.lstrip()
            if " " in body:
                raise ValueError(f"a space inside the piece {piece!r}")
            if len(piece) > 1:
                for c in body:
                    if c not in self.ids:
                        raise ValueError(f"{c!r} is part of a piece but none itself")
                    group[root(c)] = root(body[0])
        together = defaultdict(list)
        for c in list(group):
            together[root(c)].append(c)
        classes = sorted(("".join(map(re.escape, cs)) for cs in together.values()), key=len, reverse=True)
        runs = "|".join(f"[{c}]+" for c in classes)
        return re.compile(f" *(?:{runs})| +|." if runs else ".", re.DOTALL)

    def _encode_word(self, word: str) -> tuple[int, ...]:
        if len(word) == 1:
            return (self.ids[word],) if word in self.ids else tuple(self.byte_ids[b] for b in word.encode("utf-8", "replace"))
        size, fits, shorter, longest = len(word), self.fits, self.shorter, self.automaton.iter_long
        failed = bytearray(size // 8 + 1)
        way: list[str] = []
        at, last, piece = 0, None, next(longest(word))[1]
        while True:
            while piece:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and (last is None or fits[last, piece]):
                    break
                piece = shorter[piece]
            if piece:
                way.append(piece)
                if end == size:
                    return tuple(map(self.ids.__getitem__, way))
                at, last, piece = end, piece, next(longest(word, end))[1]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = shorter[last]
                at -= len(way.pop())
                last = way[-1] if way else None

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        return list(chain.from_iterable(map(self.words.__getitem__, self.parts.findall(" " + text.replace(SPACE, " ")))))

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "each_byte")
        return text[1:] if ids and ids[0] in self.leading else text


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, text -> doc_id, ids, decoded: the piece ids of each text, without begin and end, and the text they decode to.

    Every row gives one row, repeated ones too; a null text counts as empty
    and has no ids; a null doc_id stays null.
    """
    model = shipped(docs.sparkSession, model_path)

    def run(batches):
        encoder = _encoder(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # lists of ids take several times the room of their texts
                part = batch.slice(at, 256)
                ids = [encoder.encode(text) for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array(map(encoder.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    return texts(docs).mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def piece_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """As :func:`encode_pieces`, with SHA-256 digests of the ids and the decoded text instead of both."""
    model = shipped(docs.sparkSession, model_path)

    def run(batches):
        encoder = _encoder(model.value)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            counts, of_ids, of_texts = [], [], []
            for text in batch["text"]:
                ids = encoder.encode(text.as_py())
                counts.append(len(ids))
                of_ids.append(digest(",".join(map(encoder.decimal.__getitem__, ids))))
                of_texts.append(digest(encoder.decode(ids)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return texts(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece counts and digests of all documents."""
    return piece_digests(documents(spark, folder), tokenizer_path("piece_bpe_32k.model"))
