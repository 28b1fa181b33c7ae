"""Byte-level BPE tokenization using a SentencePiece model built directly from token ranks.

SentencePiece merges the adjacent pair whose merged piece has the highest score, leftmost first.
Mapping each byte to one character, using negative ranks as scores and disabling normalisation makes
this equivalent to rank-based byte-level BPE. No training is required.
"""

import base64
import struct
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cartera.llm.arrays import (
    matrix_to_binary,
    iter_bounded_slices,
    flatten_bytes,
    to_list_array,
    flatten_lists,
    sizes_to_offsets,
    split_batches,
)
from cartera.llm.frames import unpack_rows

# Pre-tokenization: English contractions, then runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to code points starting at U+0100, which have no special meaning in SentencePiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE, _SCORE, _TYPE, _UNKNOWN = 1, 2, 3, 2
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5

# Scores are 32-bit floats, which represent integers exactly only up to this limit.
_MAX_RANKS = 2**24
_PRE_TOKEN_CACHE_SIZE = 250_000
_ENCODE_BATCH_BYTES = 2**17
_DECODE_BATCH_IDS = 2**18


@dataclass(frozen=True)
class Vocabulary:
    """A serialised SentencePiece model and the regex that splits text into pre-tokens."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary with ranks as token ids. Gaps are allowed, but every byte needs a rank."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if len({rank for rank in ranks.values() if 0 <= rank < _MAX_RANKS}) < len(
            ranks
        ):
            raise ValueError(
                f"ranks must be distinct, and from 0 to below {_MAX_RANKS}"
            )
        pieces = [
            _encode_protobuf_field(_PIECE, _token_to_chars(token).encode())
            + _encode_protobuf_field(_SCORE, -float(rank))
            for token, rank in ranks.items()
            if token
        ]
        pieces.append(
            _encode_protobuf_field(_PIECE, b"<unk>")
            + _encode_protobuf_field(_TYPE, _UNKNOWN)
        )
        disabled_flags = (
            _ADD_DUMMY_PREFIX,
            _REMOVE_EXTRA_WHITESPACES,
            _ESCAPE_WHITESPACES,
        )
        normalizer_spec = _encode_protobuf_field(_NAME, b"identity") + b"".join(
            _encode_protobuf_field(flag, 0) for flag in disabled_flags
        )
        model = b"".join(_encode_protobuf_field(_PIECES, piece) for piece in pieces)
        model += _encode_protobuf_field(
            _TRAINER_SPEC, _encode_protobuf_field(_MODEL_TYPE, _BPE)
        )
        return cls(
            model + _encode_protobuf_field(_NORMALIZER_SPEC, normalizer_spec), pattern
        )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. Executors do not need the file."""
        entries = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, _, rank in entries}, pattern
        )


class Codec:
    """Encodes and decodes Arrow arrays of text within a single task."""

    def __init__(self, vocabulary: Vocabulary):
        self._split = regex.compile(vocabulary.pattern).findall
        self._processor = sentencepiece.SentencePieceProcessor(
            model_proto=vocabulary.model
        )
        self._pieces = list(range(self._processor.unk_id()))
        self._ranks = -np.array(self._processor.get_score(self._pieces)).astype(
            np.int32
        )
        self._encoded: dict[str, bytes] = {}
        self._tokens: pa.Array | None = None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pre_tokens = [self._split(text or "") for text in _iter_decoded_strings(texts)]
        self._remember(set().union(*pre_tokens))
        encoded = [
            b"".join(map(self._encoded.__getitem__, doc_pre_tokens))
            for doc_pre_tokens in pre_tokens
        ]
        ids = np.frombuffer(b"".join(encoded), dtype=np.int32)
        return to_list_array(
            ids,
            sizes_to_offsets(
                [len(packed_ids) // ids.itemsize for packed_ids in encoded]
            ),
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        tokens = self._tokens_by_rank().take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id is null, or not in the vocabulary")
        data, token_offsets = flatten_bytes(tokens)
        return matrix_to_binary(
            data[:, None], token_offsets[sizes_to_offsets(flatten_lists(ids)[1])]
        )

    def _remember(self, pre_tokens: set[str]) -> None:
        """Cache the token ids of these pre-tokens as packed integers. Most are already cached."""
        if len(self._encoded) > _PRE_TOKEN_CACHE_SIZE:
            self._encoded.clear()
        uncached = list(pre_tokens.difference(self._encoded))
        pieces = self._processor.encode(
            [_token_to_chars(text.encode()) for text in uncached], num_threads=1
        )
        ids = self._ranks[np.fromiter(chain.from_iterable(pieces), np.int32)]
        packed_ids = ids.tobytes()
        offsets = sizes_to_offsets(list(map(len, pieces))) * ids.itemsize
        self._encoded.update(
            zip(
                uncached,
                (packed_ids[start:end] for start, end in pairwise(offsets.tolist())),
            )
        )

    def _tokens_by_rank(self) -> pa.Array:
        """Return the bytes of each token, indexed by rank."""
        if self._tokens is None:
            tokens = [None] * (self._ranks.max() + 1)
            for rank, piece in zip(
                self._ranks, self._processor.id_to_piece(self._pieces)
            ):
                tokens[rank] = piece.translate(_CHAR_TO_BYTE).encode("latin-1")
            self._tokens = pa.array(tokens, pa.large_binary())
        return self._tokens


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` in full and replace it with an ``ids`` column of token ids.

    No special tokens are added. Null or empty text produces an empty array. Rows are encoded
    independently, and any existing ``ids`` column is overwritten.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary)
        for batch in split_batches(batches, _ENCODE_BATCH_BYTES):
            yield pa.record_batch(
                {"row": batch["row"], "ids": codec.encode(batch["text"])}
            )

    return _transcode_column(docs, "text", encode_batches, "ids ARRAY<INT>")


def decode_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` and add the resulting bytes as a ``decoded`` column.

    The column is binary because a slice of token ids may end inside a multi-byte character. Null
    input decodes to empty bytes, and an out-of-vocabulary id raises an error.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary)
        for batch in batches:
            for row_slice in iter_bounded_slices(
                flatten_lists(batch["ids"])[1], _DECODE_BATCH_IDS
            ):
                yield batch[row_slice].append_column(
                    "decoded", codec.decode(batch["ids"][row_slice])
                )

    return _transcode_column(
        docs, "ids", decode_batches, "ids ARRAY<INT>, decoded BINARY"
    )


def _transcode_column(
    docs: DataFrame, input_col: str, transcode_fn: Callable, output_ddl: str
) -> DataFrame:
    """Stream one column through ``mapInArrow``. A scalar UDF would buffer a whole batch's output."""
    output_schema = StructType.fromDDL(output_ddl)
    packed_df = docs.select(
        F.struct("*").withField(input_col, lit(False)).alias("row"), input_col
    )
    transcoded_df = packed_df.mapInArrow(
        transcode_fn, StructType([packed_df.schema["row"], *output_schema])
    )
    result_df = unpack_rows(
        transcoded_df, **{name: col(name) for name in output_schema.names}
    )
    return result_df if input_col in output_schema.names else result_df.drop(input_col)


def _iter_decoded_strings(texts: pa.Array) -> Iterator[str | None]:
    """Yield each text, substituting the replacement character for invalid UTF-8 bytes."""
    for raw in texts.cast(pa.binary()).to_pylist():
        yield raw and raw.decode(errors="replace")


def _token_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
