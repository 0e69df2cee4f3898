"""SentencePiece encoding and decoding of full texts, with ids matching the sentencepiece library.

Rows are processed independently with no shuffle, so duplicate rows and null ids have no effect.
"""

import os
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm import arrays
from smeltery.llm.frames import expand_struct
from smeltery.llm.memory import frees_memory, configure_arrow_batch_size
from smeltery.llm.piece_model import (
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
    PrefixTableEncoder,
)
from smeltery.llm.text import Texts
from smeltery.sources import files

DEFAULT_MODEL = "piece_bpe_32k.model"

# Maximum number of chunks (roughly word-sized) whose token ids are cached per task.
_CHUNK_CACHE_SIZE = 2**19
_MAX_CACHED_CHUNK_LENGTH = 64
_BLOCK_BYTES = 2**21
_BLOCK_IDS = 2**19
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def load_model(spark: SparkSession, uri: str | None = None) -> PieceModel:
    """Load a model from any Spark-readable URI, defaulting to the one in ``$TOKENIZER_DIR``."""
    uri = uri or files.join_uri(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return PieceModel.parse(files.read_bytes(spark, uri))


def encode(
    docs: DataFrame,
    model: PieceModel,
    add_begin: bool = False,
    add_end: bool = True,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each text into ``ids``, optionally adding the round-tripped text as ``decoded``.

    Null text is treated as empty and gets only the requested BOS/EOS ids. Merges with equal scores
    are applied left to right. Each invalid UTF-8 byte is treated as U+FFFD.
    """
    prefix_ids = [model.begin_id] * add_begin
    suffix_ids = [model.end_id] * add_end
    if None in prefix_ids + suffix_ids:
        raise ValueError("the model has no such begin or end piece")
    configure_arrow_batch_size(docs.sparkSession)

    @frees_memory
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model, prefix_ids, suffix_ids)
        decoder = _Decoder(model)
        for batch in batches:
            for texts in Texts.of(batch).blocks(_BLOCK_BYTES):
                ids, offsets = encoder.encode(texts)
                decoded = (
                    {"decoded": decoder.decode(ids, offsets)} if with_decoded else {}
                )
                yield arrays.to_struct_array(
                    ids=arrays.to_list_array(ids, offsets), **decoded
                )

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return expand_struct(
        docs, F.arrow_udf(encode_texts, schema)(F.col("text").cast("string"))
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    A null list is treated as empty. Null and out-of-vocabulary ids map to the unknown piece, and
    each byte piece that is not part of a complete character becomes U+FFFD.
    """

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        unk_id = model.kinds.index(UNKNOWN)
        for batch in batches:
            for block in arrays.iter_chunk_slices(
                arrays.flatten_lists(batch)[1], _BLOCK_IDS
            ):
                ids, offsets = arrays.flatten_lists(batch[block])
                is_valid = (ids >= 0) & (ids < len(model.pieces))
                yield decoder.decode(
                    np.where(is_valid, ids, unk_id).astype(np.int32), offsets
                )

    return df.withColumn("decoded", F.arrow_udf(decode_ids, "string")("ids"))


class _Encoder:
    """Splits texts at byte boundaries that no piece spans and encodes each distinct chunk once."""

    def __init__(self, model: PieceModel, prefix_ids: list[int], suffix_ids: list[int]):
        self._table = PrefixTableEncoder(model)
        self._adds_space = model.adds_space
        self._before = prefix_ids
        self._after = suffix_ids
        self._remembered: dict[bytes, bytes] = {}
        can_merge = np.zeros((256, 256), bool)
        pieces = Texts.of(
            piece.replace(SPACE_MARK, " ") for piece in model.ids_of(NORMAL)
        )
        inner_indices = np.delete(np.arange(len(pieces.data)), pieces.bounds[:-1])
        can_merge[pieces.data[inner_indices - 1], pieces.data[inner_indices]] = True
        # A literal space marker merges like a space, and multi-byte characters are never split.
        marker_bytes = SPACE_MARK.encode()
        can_merge[marker_bytes[-1]] |= can_merge[ord(" ")]
        can_merge[:, marker_bytes[0]] |= can_merge[:, ord(" ")]
        can_merge[:, 0x80:0xC0] = True
        self._parts = ~can_merge.ravel()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and their per-text offsets."""
        sizes = np.diff(texts.bounds)
        needs_space = (sizes > 0) & self._adds_space
        data = np.insert(texts.data, texts.bounds[:-1][needs_space], ord(" "))
        text_offsets = arrays.sizes_to_offsets(sizes + needs_space)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parts.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)

        chunks = arrays.to_binary_array(data, chunk_offsets).dictionary_encode()
        get_cached = self._remembered.get
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            [get_cached(chunk) or self._learn(chunk) for chunk in distinct], pa.binary()
        )
        packed = Texts.of(encoded.take(chunks.indices))
        offsets = packed.bounds[chunk_offsets.searchsorted(text_offsets)] // 4

        special_ids = self._before + self._after
        spans = np.column_stack([offsets[:-1], offsets[1:]])
        positions = spans.repeat([len(self._before), len(self._after)], axis=1).ravel()
        ids = np.insert(
            packed.data.view(np.int32), positions, np.tile(special_ids, len(texts))
        )
        return ids, offsets + len(special_ids) * np.arange(len(offsets))

    def _learn(self, chunk: bytes) -> bytes:
        ids = array("i", self._table.encode(_decode_utf8(chunk))).tobytes()
        if len(self._remembered) >= _CHUNK_CACHE_SIZE:
            self._remembered.clear()
        if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
            self._remembered[chunk] = ids
        return ids


class _Decoder:
    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(
            map(model.surface, range(len(model.pieces))), pa.binary()
        )
        self._is_control = np.array(model.kinds) == CONTROL
        self._has_added_space = [
            model.adds_space and p[0] == SPACE_MARK for p in model.pieces
        ]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of token ids into a string."""
        surfaces = Texts.of(self._surfaces.take(ids))
        data, decoded = surfaces.data.tobytes(), []
        control_idx = np.flatnonzero(self._is_control[ids])
        for (start, end), control_range in zip(
            pairwise(offsets), pairwise(control_idx.searchsorted(offsets))
        ):
            # Byte pieces combine into a character only if no control piece separates them.
            boundaries = [start - 1, *control_idx[slice(*control_range)], end]
            runs = [
                (low + 1, high) for low, high in pairwise(boundaries) if low + 1 < high
            ]
            parts = [
                data[surfaces.bounds[low] : surfaces.bounds[high]] for low, high in runs
            ]
            text = "".join(map(_decode_utf8, parts))
            decoded.append(
                text[1:] if runs and self._has_added_space[ids[runs[0][0]]] else text
            )
        return pa.array(decoded, pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
