"""Byte-level BPE ids of whole texts, and texts back from their ids.

The encoder is a sentencepiece model written straight from a rank file: each
token's bytes become printable characters, one per byte, and its score is its
negative rank, so that sentencepiece joins pairs in the order of the ranks.
The model changes nothing in its input.  Texts are cut by the vocabulary's
split pattern first, and each piece is encoded by itself.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguestat.llm import texts

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: One printable character per byte, none of them a space.
BYTE_CHARACTERS = "".join(chr(0x4E00 + byte) for byte in range(256))
REMEMBERED_PIECES = 200_000
LONGEST_REMEMBERED = 40


def read_ranks(path: str) -> list[bytes]:
    """Tokens by id, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[k] for k in range(len(ranks))]


def _field(number: int, value: int | float | bytes | str) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    data = value.encode() if isinstance(value, str) else value
    return _varint(number << 3 | 2) + _varint(len(data)) + data


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    out.append(value)
    return bytes(out)


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose ids are the tokens' ranks.

    The unknown piece that the format asks for comes after the last token.
    Every byte is a token, so no text needs it.
    """
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, token.decode("latin-1").translate(BYTE_CHARACTERS)) + _field(2, -float(rank)) + _field(3, normal)
              for rank, token in enumerate(tokens)]
    pieces.append(_field(1, "<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    # Neither a space in front, nor spaces removed or replaced.
    normalizer = _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normalizer)


class Codec:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, tokens: list[bytes], model: bytes):
        self.tokens = tokens
        self.whole = {token: rank for rank, token in enumerate(tokens)}
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        pieces = self.split(text)
        new = [piece for piece in set(pieces) if piece not in self.known]
        if len(self.known) + len(new) > REMEMBERED_PIECES:
            self.known.clear()
            new = list(set(pieces))
        self.known.update(self._encode_pieces(new))
        ids = list(chain.from_iterable(map(self.known.__getitem__, pieces)))
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del self.known[piece]
        return ids

    def _encode_pieces(self, pieces: list[str]) -> Iterable[tuple[str, list[int]]]:
        raw = [piece.encode() for piece in pieces]
        mapped = [r.decode("latin-1").translate(BYTE_CHARACTERS) for r in raw]
        coded = self.processor.encode(mapped, num_threads=1) if mapped else []
        # A piece that is a token as it stands is that token, whatever joins lead to it.
        return ((piece, [self.whole[r]] if r in self.whole else ids) for piece, r, ids in zip(pieces, raw, coded))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_documents(docs: DataFrame, rank_file: str, decode: bool = True) -> DataFrame:
    """(doc_id, ids, decoded) for every document: its token ids and the bytes they stand for.

    A null text reads as empty and has no ids.  Texts are never cut, and
    special tokens in them are ordinary text.  Without ``decode`` there are
    ids only.
    """
    tokens = read_ranks(rank_file)
    shared = docs.sparkSession.sparkContext.broadcast((tokens, serialise_model(tokens)))

    def start():
        codec = Codec(*shared.value)  # remembers pieces from slice to slice

        def run(_: texts.Slice, column: pa.Array) -> list:
            ids = [np.array(codec.encode(text or ""), np.int32) for text in column.to_pylist()]
            coded = pa.array(ids, pa.list_(pa.int32()))
            return [coded, pa.array([codec.decode(row.tolist()) for row in ids], pa.binary())] if decode else [coded]

        return run

    return texts.map_texts(docs, ["doc_id"], "ids array<int>" + ", decoded binary" * decode, start=start)


def encode_all(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), rank_file)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
