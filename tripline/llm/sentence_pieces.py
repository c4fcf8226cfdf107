"""Encodes text to SentencePiece token ids and decodes it back, with no shuffle.

Unigram and BPE models are loaded from model files, and the token ids match the SentencePiece
library's. The only exception is U+2581, which the library treats as a space. Here, if the model
does not normalize, it is treated as a regular character and is preserved in a round trip.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tripline.llm.corpus import text_or_empty
from tripline.llm.piece_lattice import NO_PIECE, Lattice
from tripline.llm.tasks import (
    PIECE_OVERHEAD,
    apply_arrow_udf,
    broadcast_model,
    code_points,
    groups,
    batch_texts,
    tile_slices,
)

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_ENCODED_SCHEMA = "token_ids array<int>, round_trip boolean"
_SPACE_MARK = "\u2581"
# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10
_BATCH_CHARACTERS = 2**21
_BREAK_SEARCH_WINDOW = 1024
_ID_BATCH_SIZE = 2**16
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with its pre- and post-processing settings."""

    lattice: Lattice
    surfaces: np.ndarray
    byte_ids: np.ndarray | None
    adds_space: bool
    normalizer: SentencePieceProcessor | None

    def encode(
        self, texts: list[str], batch_chars: int = _BATCH_CHARACTERS
    ) -> list[np.ndarray]:
        """Encode each text to token ids, in batches of about ``batch_chars`` characters."""
        id_chunks = [[np.zeros(0, np.int32)] for _ in texts]
        chunked_texts = (
            self._cut(self._normalize(text), batch_chars) for text in texts
        )
        for rows, chunks in batch_texts(chunked_texts, batch_chars):
            for row, ids in zip(rows, self._encode_pack(chunks)):
                id_chunks[row].append(ids)
        return [self._merge_unknowns(np.concatenate(ids)) for ids in id_chunks]

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text. Out-of-vocabulary ids decode as the unknown token."""
        is_known = (ids >= 0) & (ids < len(self.surfaces))
        surfaces = self.surfaces[np.where(is_known, ids, self.lattice.unknown_id)]
        chunks = (
            b"".join(surfaces[batch].tolist())
            for batch in tile_slices(len(ids), _ID_BATCH_SIZE)
        )
        text = b"".join(chunks).decode(errors="replace")
        return text.removeprefix(" ") if self.adds_space else text

    def _normalize(self, text: str) -> str:
        if self.normalizer is not None:
            return self.normalizer.normalize(text).replace(_SPACE_MARK, " ")
        return " " + text if text and self.adds_space else text

    def _cut(self, text: str, chunk_size: int) -> Iterator[str]:
        """Split text at word boundaries into chunks of about ``chunk_size`` characters."""
        start, end = 0, chunk_size
        while end < len(text):
            breaks = self.lattice.word_breaks(
                code_points(text[end - 1 : end + _BREAK_SEARCH_WINDOW])
            )
            if breaks.any():
                end += int(breaks.argmax())
                yield text[start:end]
                start, end = end, end + chunk_size
            else:
                end += _BREAK_SEARCH_WINDOW
        if text:
            yield text[start:]

    def _encode_pack(self, texts: list[str]) -> list[np.ndarray]:
        codes = code_points("".join(texts))
        starts = np.cumsum([0, *map(len, texts[:-1])])
        ids_by_end = self.lattice.segment(codes, starts)
        ends = np.flatnonzero(ids_by_end != NO_PIECE)
        ids = ids_by_end[ends]
        offsets = np.searchsorted(ends, starts[1:])
        if self.byte_ids is not None:
            unk_indices = np.flatnonzero(ids == self.lattice.unknown_id)
            unk_codes = codes[ends[unk_indices]]
            utf8_bytes = np.frombuffer(
                unk_codes.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            insert_at = np.repeat(
                unk_indices,
                np.searchsorted(_UTF8_LENGTH_BOUNDARIES, unk_codes, side="right"),
            )
            ids = np.insert(ids, insert_at, self.lattice.unknown_id)
            ids[ids == self.lattice.unknown_id] = self.byte_ids[utf8_bytes]
            offsets += np.searchsorted(insert_at, offsets)
        return np.split(ids, offsets)

    def _merge_unknowns(self, ids: np.ndarray) -> np.ndarray:
        """Collapse consecutive unknown tokens into one, unless the model has byte fallback."""
        if self.byte_ids is not None:
            return ids
        is_unknown = ids == self.lattice.unknown_id
        return np.delete(ids, np.flatnonzero(is_unknown[1:] & is_unknown[:-1]))


def load_piece_model(path: str | Path | None = None) -> PieceModel:
    """Load a SentencePiece model, defaulting to ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``."""
    serialized = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    ).read_bytes()
    model = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    if (
        trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or trainer_spec.treat_whitespace_as_suffix
        or any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in model.pieces
        )
    ):
        raise ValueError(
            "Only plain unigram and BPE models with leading spaces are supported"
        )

    vocab = {}
    byte_ids = np.zeros(256, np.int32)
    unknown_id = 0
    surfaces = np.full(len(model.pieces), b"", object)
    for piece_id, piece in enumerate(model.pieces):
        if piece.type == piece_types.NORMAL:
            text = piece.piece.replace(_SPACE_MARK, " ")
            vocab[text], surfaces[piece_id] = piece_id, text.encode()
        elif piece.type == piece_types.BYTE:
            value = int(piece.piece.strip("<>"), 16)
            byte_ids[value], surfaces[piece_id] = piece_id, bytes([value])
        elif piece.type == piece_types.UNKNOWN:
            unknown_id, surfaces[piece_id] = piece_id, trainer_spec.unk_surface.encode()
    scores = np.array([piece.score for piece in model.pieces])
    scores[unknown_id] = scores[list(vocab.values())].min() - _UNKNOWN_PENALTY
    has_normalizer = (
        normalizer_spec.precompiled_charsmap or normalizer_spec.remove_extra_whitespaces
    )
    return PieceModel(
        Lattice.of(
            vocab, scores, unknown_id, trainer_spec.model_type == TrainerSpec.BPE
        ),
        surfaces,
        byte_ids if trainer_spec.byte_fallback else None,
        normalizer_spec.add_dummy_prefix,
        SentencePieceProcessor(model_proto=serialized) if has_normalizer else None,
    )


def encode_texts(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column, without BOS or EOS tokens.

    If ``verify`` is set, the same task decodes the ids and adds a ``round_trip`` column indicating
    whether the result equals the input text.

    Null or empty text produces no ids. Out-of-vocabulary characters use byte fallback if the model
    supports it, and the unknown token otherwise. Ties between unigram paths go to the one with the
    longer last piece. Returns one row per input row, overwriting any existing output columns.
    """
    get_model = broadcast_model(docs.sparkSession, model)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = get_model()
        for batch in _slice_batches(batches, pc.binary_length):
            texts = batch.to_pylist()
            encoded = tokenizer.encode(texts)
            round_trip = [
                verify and tokenizer.decode(ids) == text
                for ids, text in zip(encoded, texts)
            ]
            columns = [pa.array(encoded, pa.list_(pa.int32())), pa.array(round_trip)]
            yield pa.StructArray.from_arrays(columns, ["token_ids", "round_trip"])

    result = apply_arrow_udf(
        docs.sparkSession, encode, _ENCODED_SCHEMA, text_or_empty("text")
    )
    output_names = ["token_ids", "round_trip"] if verify else ["token_ids"]
    output_columns = {name: F.col("token_ids")[name] for name in output_names}
    return docs.withColumn("token_ids", result).withColumns(output_columns)


def decode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column.

    A null array decodes to an empty string, and control tokens produce no text. Null and
    out-of-vocabulary ids decode as the unknown token, and invalid UTF-8 bytes as U+FFFD. Returns
    one row per input row, overwriting any existing ``decoded`` column.
    """
    get_model = broadcast_model(docs.sparkSession, model)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = get_model()
        for batch in _slice_batches(batches, pc.list_value_length):
            ids = batch.flatten().fill_null(NO_PIECE).to_numpy()
            rows = np.split(ids, np.cumsum(pc.list_value_length(batch))[:-1])
            yield pa.array([tokenizer.decode(row) for row in rows], pa.string())

    ids = F.coalesce("token_ids", F.array().cast("array<int>"))
    return docs.withColumn(
        "decoded", apply_arrow_udf(docs.sparkSession, decode, "string", ids)
    )


def _slice_batches(
    batches: Iterable[pa.Array], length_fn: Callable
) -> Iterator[pa.Array]:
    """Split batches into slices of about ``_BATCH_CHARACTERS`` so that results can be streamed."""
    for batch in batches:
        slice_ids = (
            np.cumsum(np.asarray(length_fn(batch)) + PIECE_OVERHEAD)
            // _BATCH_CHARACTERS
        )
        for _, rows in groups(slice_ids):
            yield batch[rows[0] : rows[-1] + 1]
