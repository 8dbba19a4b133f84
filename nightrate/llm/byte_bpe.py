"""Byte-level BPE tokenization from a rank file, backed by SentencePiece.

SentencePiece merges the adjacent pair with the highest score, while a rank file prioritises the
pair with the lowest rank. Mapping each byte to a printable character and scoring each token by its
negated rank therefore produces the same merges. The model is serialised directly from the
vocabulary, with no training step.

Null or empty text encodes to an empty id list, and a null or empty id list decodes to empty bytes.
Rows are processed independently without a shuffle, so duplicate rows and empty DataFrames need no
special handling.
"""

from __future__ import annotations

import base64
import struct
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from nightrate.llm.runtime import sizes_to_offsets, map_text_slices, ship_package
from nightrate.llm.tokenizing import WordCache, encode_each

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to code point 256 + b. These are all letters, and none is special to SentencePiece.
_BYTE_TO_CODE_POINT = {byte: 256 + byte for byte in range(256)}
_CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
}


@dataclass(frozen=True)
class RankFile:
    """A BPE vocabulary (one base64 token and rank per line) and its pre-tokenization pattern."""

    content: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Read a rank file on the driver; executors receive its content."""
        return cls(Path(path).read_bytes(), pattern)

    def ranks(self) -> dict[bytes, int]:
        """Return a mapping from each token to its rank, which is also its token id."""
        lines = (line.split() for line in self.content.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        return {token: rank for token, rank in ranks.items() if token}


def encode_texts(
    docs: DataFrame, vocabulary: RankFile, text_col: str = "text", ids_col: str = "ids"
) -> DataFrame:
    """Add the token ids of each full text. Special token strings are encoded as ordinary text."""
    ids = map_text_slices(
        lambda texts: _get_codec(vocabulary).encode(texts), "array<int>", docs[text_col]
    )
    return docs.withColumn(ids_col, ids)


def decode_ids(
    df: DataFrame,
    vocabulary: RankFile,
    ids_col: str = "ids",
    bytes_col: str = "decoded",
) -> DataFrame:
    """Add a column of decoded bytes, which is null if any id is null or out of vocabulary."""
    ship_package(df.sparkSession)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _get_codec(vocabulary).decode(ids)

    return df.withColumn(bytes_col, decode(df[ids_col].cast("array<int>")))


def round_trip(
    docs: DataFrame, vocabulary: RankFile, text_col: str = "text"
) -> DataFrame:
    """Add token `ids` and their `decoded` bytes, using one Python worker instead of two."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        codec = _get_codec(vocabulary)
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    result = map_text_slices(
        encode_and_decode, "ids array<int>, decoded binary", docs[text_col]
    )
    return docs.withColumn("ids", result).withColumns(
        {"ids": F.col("ids.ids"), "decoded": F.col("ids.decoded")}
    )


class Codec:
    """Encodes and decodes Arrow arrays with a SentencePiece model built from a vocabulary."""

    def __init__(self, vocabulary: RankFile) -> None:
        ranks = vocabulary.ranks()
        self._model = SentencePieceProcessor(model_proto=serialise_model(ranks))
        # This regex engine classifies letters like tiktoken; `regex` uses a newer Unicode version.
        self._split = Split(
            Regex(vocabulary.pattern), "removed", invert=True
        ).pre_tokenize_str
        # Piece ids are sequential in vocabulary order, whereas ranks may have gaps.
        self._rank_at = list(ranks.values())
        pieces = self._model.id_to_piece(list(range(len(ranks))))
        self._rank_of = dict(zip(pieces, self._rank_at))
        tokens_by_rank = {
            rank: _piece_to_bytes(piece) for piece, rank in self._rank_of.items()
        }
        # A null sentinel after the last rank handles out-of-range ids.
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 2)), pa.binary()
        )
        # Cache only with the default pattern; others may match across the cache's word boundaries.
        encode_uncached = partial(encode_each, self._merge)
        self._encode = (
            WordCache(encode_uncached)
            if vocabulary.pattern == SPLIT_PATTERN
            else encode_uncached
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ranks = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        tokens = self._tokens.take(np.minimum(ranks, len(self._tokens) - 1))
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")

    def _merge(self, texts: list[str]) -> list[list[int]]:
        pre_tokenized = [
            [_bytes_to_piece(match.encode()) for match, _ in self._split(text)]
            for text in texts
        ]
        unique_pieces = set(chain.from_iterable(pre_tokenized))
        # A pre-token in the vocabulary maps directly to its id, even if no merges would produce it.
        ids_by_piece = {
            piece: [self._rank_of[piece]]
            for piece in unique_pieces
            if piece in self._rank_of
        }
        to_merge = list(unique_pieces - ids_by_piece.keys())
        for piece, piece_ids in zip(
            to_merge, self._model.encode(to_merge, num_threads=1)
        ):
            ids_by_piece[piece] = [self._rank_at[piece_id] for piece_id in piece_ids]
        return [
            [rank for piece in pieces for rank in ids_by_piece[piece]]
            for pieces in pre_tokenized
        ]


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """Serialise a SentencePiece BPE `ModelProto` with byte-mapped pieces and no normalisation."""
    # Field numbers and enum values come from sentencepiece_model.proto.
    pieces, trainer_spec, normalizer_spec = 1, 2, 3
    piece, score, piece_type, unknown = 1, 2, 3, 2
    model_type, bpe = 3, 2
    name = 1
    add_dummy_prefix = 3
    remove_extra_whitespaces = 4
    escape_whitespaces = 5

    entries = [
        {piece: _bytes_to_piece(token), score: -float(rank)}
        for token, rank in ranks.items()
    ]
    entries.append({piece: "<unk>", piece_type: unknown})
    identity_spec = {
        name: "identity",
        add_dummy_prefix: False,
        remove_extra_whitespaces: False,
        escape_whitespaces: False,
    }
    specs = _encode_protobuf_message(
        {trainer_spec: {model_type: bpe}, normalizer_spec: identity_spec}
    )
    return (
        b"".join(_encode_protobuf_message({pieces: entry}) for entry in entries) + specs
    )


def _encode_protobuf_message(fields: dict) -> bytes:
    """Encode a mapping of field numbers to values in the protobuf wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, int):
            parts += _encode_varint(field_number << 3), _encode_varint(value)
        elif isinstance(value, float):
            parts += _encode_varint(field_number << 3 | 5), struct.pack("<f", value)
        else:
            payload = (
                value.encode()
                if isinstance(value, str)
                else _encode_protobuf_message(value)
            )
            parts += (
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            )
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _bytes_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CODE_POINT)


def _piece_to_bytes(piece: str) -> bytes:
    return piece.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


@lru_cache(maxsize=2)
def _get_codec(vocabulary: RankFile) -> Codec:
    """Return a cached codec, so the model is built once per Python worker."""
    return Codec(vocabulary)
