"""Order-preserving packing of documents into training sequences.

The documents' token ids are concatenated, and dynamic programming chooses where to cut them into
windows. It trades off the padding in each window against a penalty for each cut inside a document,
which is small at a sentence boundary and large elsewhere.
"""

from collections import deque
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from shoptrail.llm.stretches import assign_chunks
from shoptrail.llm.tasks import Columns, map_groups
from shoptrail.llm.tokens import Encoder, as_binary, broadcast_tokenizer, encoder_for
from shoptrail.llm.words import concat_ranges

_SENTENCE_ENDS = (".", "!", "?", "\n", "。", "！", "？")
# A sentence longer than `window` divided by this value gets candidate cuts at that interval.
_FORCED_CUTS_PER_WINDOW = 32
# A sequence id bit-packs the range number, the chunk number and the sequence's index within the chunk.
_NUMBER_BITS = 23
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, sequence_tokens bigint, ids binary"
)


@dataclass(frozen=True)
class CutCosts:
    """Penalties for cutting inside a document, measured in padding tokens."""

    after_sentence: int = 16
    within_sentence: int = 96


def find_optimal_cuts(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return the cuts that minimize padding plus penalties, at most `window` apart and including both endpoints.

    A window from i to j needs `window - (j - i)` padding tokens, so the best start for any end is the
    one in range with the minimum `cost + i`. A monotonic queue tracks this sliding-window minimum.
    """
    queue = deque([(positions[0], positions[0], 0)])
    backpointers = [0] * len(positions)
    for idx in range(1, len(positions)):
        position = positions[idx]
        while queue[0][1] < position - window:
            queue.popleft()
        min_cost, _, backpointers[idx] = queue[0]
        cost = min_cost + window + penalties[idx]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, idx))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(backpointers[path[-1]])
    return [positions[idx] for idx in reversed(path)]


@lru_cache(maxsize=1)
def _sentence_end_mask(encoder: Encoder) -> np.ndarray:
    tokens = encoder.tokenizer.decode_batch(
        [[token_id] for token_id in range(encoder.tokenizer.get_vocab_size())]
    )
    return np.array([*(token.endswith(_SENTENCE_ENDS) for token in tokens), False])


def _candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, window: int, costs: CutCosts
) -> tuple[list, list]:
    penalties = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = costs.after_sentence
    penalties[doc_offsets] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    step = max(1, window // _FORCED_CUTS_PER_WINDOW)
    num_forced = (np.diff(boundaries) - 1) // step
    penalties[
        np.repeat(boundaries[:-1], num_forced)
        + step * concat_ranges(np.ones_like(num_forced), num_forced)
    ] = costs.within_sentence
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def _pack_chunk(
    docs: pa.Table, tokenizer: Broadcast, end_id: int, window: int, costs: CutCosts
) -> Columns:
    docs = docs.sort_by(
        [("position", "ascending"), ("doc_id", "ascending"), ("text", "ascending")]
    )
    encoder = encoder_for(tokenizer.value)
    token_ids, doc_offsets = encoder.encode(docs["text"], end_id)
    is_sentence_end = _sentence_end_mask(encoder).take(token_ids, mode="clip")
    # Keep the end-of-document token attached to the last sentence.
    is_sentence_end[np.maximum(doc_offsets[1:] - 2, 0)] = False
    cuts = np.array(
        find_optimal_cuts(
            *_candidate_cuts(
                doc_offsets, np.flatnonzero(is_sentence_end) + 1, window, costs
            ),
            window,
        )
    )
    piece_offsets = np.union1d(doc_offsets, cuts)
    starts = piece_offsets[:-1]
    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    seq_idx = np.searchsorted(cuts, starts, "right") - 1
    base_sequence_id = (
        docs["range_no"][0].as_py() << _NUMBER_BITS | docs["stretch_no"][0].as_py()
    ) << _NUMBER_BITS
    return (
        docs["doc_id"].combine_chunks().take(doc_idx),
        starts - doc_offsets[doc_idx],
        np.diff(piece_offsets),
        np.diff(doc_offsets)[doc_idx],
        base_sequence_id + seq_idx,
        starts - cuts[seq_idx],
        np.diff(cuts)[seq_idx],
        as_binary(token_ids, piece_offsets),
    )


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    order: Column | None = None,
    costs: CutCosts = CutCosts(),
    stretch_bytes: int = 2**22,
) -> DataFrame:
    """Pack documents into sequences of at most `window` tokens, returning one row per document piece.

    Each document is tokenized and terminated with `end_id`, for a total of `doc_tokens` tokens. A piece
    holds `length` of them from `start`, as little-endian uint32 in `ids`, at `offset` in a sequence whose
    unpadded length is `sequence_tokens`. `sequence_id` increases, with gaps, in document order: by the
    bigint `order`, then by id and text. Each chunk of about `stretch_bytes` of text is packed optimally
    and independently, which wastes less than one sequence per chunk.

    Every row is packed, including duplicates. A NULL id or order is treated as position 0.
    A NULL text is treated as empty. Other columns are ignored.
    """
    if stretch_bytes >= 2**_NUMBER_BITS:
        raise ValueError(f"stretch_bytes must be under {2**_NUMBER_BITS}")
    position = coalesce(col("doc_id") if order is None else order, lit(0)).cast(
        "bigint"
    )
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    pack_fn = partial(
        _pack_chunk, tokenizer=tokenizer, end_id=end_id, window=window, costs=costs
    )
    return map_groups(
        assign_chunks(docs, position, stretch_bytes),
        ["range_no", "stretch_no"],
        pack_fn,
        _PIECES_SCHEMA,
    )


def build_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into (sequence_id, doc_ids, offsets, ids), padding unless the length is a power of two."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id")))
    sequences = pieces.groupBy("sequence_id", "sequence_tokens").agg(
        sorted_pieces.alias("pieces"),
        expr("listagg(ids) within group (order by offset)").alias("ids"),
    )
    padded_length = when(
        bit_count("sequence_tokens") == 1, col("sequence_tokens")
    ).otherwise(window)
    padded_ids = rpad(
        "ids", (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )
