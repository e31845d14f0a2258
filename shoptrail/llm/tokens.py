"""Batch tokenization that matches the tokenizer's output at a fraction of the cost.

Tokens never span certain boundaries, such as between a word and the following space. Texts are
pre-split at those boundaries, and each distinct piece is encoded only once.
"""

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shoptrail.llm.tasks import slice_batches
from shoptrail.llm.words import (
    Words,
    byte_mask,
    lengths_to_offsets,
    concat_ranges,
    utf8_buffers,
)

_MAX_CACHED_PIECES = 500_000
_CACHE_SLOTS = 2**21
_MAX_CACHED_PIECE_LENGTH = 32
# Encoding objects are large, so limit how many are in memory at once.
_PIECES_PER_CALL = 2048
_ID_LISTS = pa.list_(pa.uint32())

# Normalizer and pre-tokenizer steps for which splitting at `_piece_offsets` is safe.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_SPLIT_SAFE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)
_VISIBLE = bytes(0x21 <= byte <= 0x7E for byte in range(256))
_ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))
_TWO_BYTE_UTF8_LEAD = bytes(0xC3 <= byte <= 0xDF for byte in range(256))
_SPACE_OR_NEWLINE = bytes(byte in b" \n" for byte in range(256))
_PERIOD_OR_COMMA = bytes(byte in b".," for byte in range(256))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a `tokenizers` file so that executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the token ids between consecutive offsets into binary values of little-endian uint32."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _supports_presplitting(definition: dict) -> bool:
    def get_steps(config: dict | None) -> list[dict]:
        return (
            (config.get("normalizers") or config.get("pretokenizers") or [config])
            if config
            else []
        )

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    pre_tokenizers = get_steps(definition["pre_tokenizer"])
    other_steps = get_steps(definition["normalizer"]) + pre_tokenizers[1:]
    return (
        any(matches_any(step, _WORD_SPLITTERS) for step in pre_tokenizers[:1])
        and all(matches_any(step, _SPLIT_SAFE_STEPS) for step in other_steps)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
            for token in definition["added_tokens"]
        )
    )


def _piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into pieces.

    Splits fall between texts, between a visible character and a space or newline, and between a word
    and a period or comma.
    """
    is_visible_end = byte_mask(data, _VISIBLE).copy()
    is_visible_end[1:] |= byte_mask(data, _TWO_BYTE_UTF8_LEAD)[:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible_end[:-1] & byte_mask(data, _SPACE_OR_NEWLINE)[1:]
        | byte_mask(data, _ALPHANUMERIC)[:-1] & byte_mask(data, _PERIOD_OR_COMMA)[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _PieceCache:
    """Bounded cache of token ids for short pieces. A hash collision never evicts an existing entry."""

    def __init__(self):
        self.pieces = pa.array([""], pa.large_string())
        self.ids = pa.array([[]], _ID_LISTS)
        self._table = np.zeros(_CACHE_SLOTS, np.int32)

    @staticmethod
    def _slots(pieces: pa.Array) -> np.ndarray:
        data, offsets = utf8_buffers(pieces)
        return (
            Words(data, offsets[:-1], offsets[1:], np.arange(len(offsets))).hashes()
            % _CACHE_SLOTS
        )

    def places(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's index in the cache, or 0 on a cache miss."""
        indices = self._table[self._slots(pieces)]
        return indices * pc.equal(self.pieces.take(indices), pieces).to_numpy(False)

    def add(self, pieces: pa.Array, ids: pa.Array) -> None:
        if len(self.pieces) < _MAX_CACHED_PIECES:
            slots = self._slots(pieces)
            cacheable = (self._table[slots] == 0) & (
                pc.binary_length(pieces).to_numpy() <= _MAX_CACHED_PIECE_LENGTH
            )
            self._table[slots[cacheable]] = len(self.pieces) + np.arange(
                cacheable.sum()
            )
            self.pieces = pa.concat_arrays([self.pieces, pieces.filter(cacheable)])
            self.ids = pa.concat_arrays([self.ids, ids.filter(cacheable)])


class Encoder:
    """Tokenizer wrapper that caches encoded pieces and does not truncate, pad or add special tokens."""

    def __init__(self, definition: str):
        self._may_cut = _supports_presplitting(json.loads(definition))
        self._known = _PieceCache()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def _encode_distinct(self, pieces: pa.Array) -> pa.Array:
        cache_indices = self._known.places(pieces)
        uncached = pieces.filter(cache_indices == 0)
        id_arrays = [self._known.ids.take(cache_indices)]
        for start in range(0, len(uncached), _PIECES_PER_CALL):
            texts = uncached[start : start + _PIECES_PER_CALL].to_numpy(False).tolist()
            encodings = self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LISTS)
            )
        ids = pa.concat_arrays(id_arrays)
        self._known.add(uncached, ids[len(pieces) :])
        return ids.take(
            np.where(
                cache_indices,
                np.arange(len(pieces)),
                len(pieces) + np.cumsum(cache_indices == 0) - 1,
            )
        )

    def _encode_slice(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = utf8_buffers(texts)
        boundaries = (
            _piece_offsets(data, text_offsets)
            if self._may_cut
            else np.unique(text_offsets)
        )
        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        distinct = pieces.dictionary_encode()
        encoded = self._encode_distinct(distinct.dictionary)
        piece_indices = distinct.indices.to_numpy()
        starts = encoded.offsets.to_numpy()
        lengths = np.diff(starts)[piece_indices]
        ids = encoded.values.to_numpy()[concat_ranges(starts[piece_indices], lengths)]
        token_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(boundaries, text_offsets)
        ]
        # Arrow would otherwise retain its hash table memory on top of NumPy's allocations.
        pa.default_memory_pool().release_unused()
        return np.insert(ids, token_offsets[1:], end_id), np.diff(token_offsets) + 1

    def encode(
        self, texts: pa.Array | pa.ChunkedArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more texts, appending `end_id` to each. Return flat uint32 ids and per-text offsets."""
        slices = slice_batches(pa.table({"text": texts}).to_batches())
        ids, lengths = zip(
            *(self._encode_slice(batch["text"], end_id) for batch in slices)
        )
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's encoder, reusing its piece cache across tasks.

    Tokenizer parallelism is disabled by default because Spark already parallelizes across cores.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
