"""Shingle sets and b-bit MinHash signatures for a batch of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoptrail.llm.words import Words, ngram_hashes, lengths_to_offsets, mix64

SYMBOL_BITS = 8


@dataclass(frozen=True)
class ShingleSets:
    """One set of sorted, distinct 64-bit shingle hashes per text. Set t is `shingles[offsets[t]:offsets[t + 1]]`."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, size: int) -> "ShingleSets":
        """Build `size`-word shingles from ASCII-lowercased texts. A shorter text with any words is one shingle."""
        words = Words.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        ngrams = ngram_hashes(hashes, size)
        sets = []
        for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
            if end - start < size:
                sets.append(ngram_hashes(hashes[start:end], size)[:1])
            else:
                sorted_ngrams = np.sort(ngrams[start : end - size + 1])
                sets.append(
                    sorted_ngrams[
                        np.concatenate(
                            [[True], sorted_ngrams[1:] != sorted_ngrams[:-1]]
                        )
                    ]
                )
        return cls(
            np.concatenate(sets),
            lengths_to_offsets([len(shingles) for shingles in sets]),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> list[bytes | None]:
        """Return a 128-bit hash of each set, or None for an empty set."""
        bounds = pairwise(self.offsets.tolist())
        return [
            xxhash.xxh3_128_digest(self.shingles[start:end]) if start < end else None
            for start, end in bounds
        ]

    def signatures(self, num_symbols: int) -> np.ndarray:
        """Return one row of bytes per set. At Jaccard similarity J, bytes match with probability J + (1 - J) / 256."""
        multipliers = (
            mix64(np.arange(1, num_symbols + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        values = self.shingles.astype(np.uint32) | 1
        non_empty = self.sizes > 0
        permuted = np.empty_like(values)
        starts = self.offsets[:-1][non_empty]
        min_hashes = np.zeros((len(non_empty), num_symbols), np.uint64)
        for symbol, multiplier in enumerate(multipliers):
            min_hashes[non_empty, symbol] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return mix64(min_hashes).astype(np.uint8)
