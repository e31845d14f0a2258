"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

Each signature is split into chunks. By the pigeonhole principle, two signatures within the radius have
a chunk with few mismatches. Each chunk is indexed once per combination of mismatch positions, with those
positions masked out, so every such pair shares a bucket. Identical shingle sets are indexed only once.

Candidate pairs are never materialized. Documents are compared in tiles of bounded size, each of which
returns a spanning forest of the edges verified on the full shingle sets. The first pass links documents
that share a pivot, at linear cost. The second compares documents that share a bucket but are not yet
connected, so no edge is missed.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from shoptrail.llm.components import find_connected_components
from shoptrail.llm.corpus import doc_id, deduplicate_by_id
from shoptrail.llm.minhash import SYMBOL_BITS, ShingleSets
from shoptrail.llm.tasks import Columns, map_groups, map_slices
from shoptrail.llm.words import lengths_to_offsets, concat_ranges
from shoptrail.llm.working import store, materialize_result
from shoptrail.operators.skew import broadcast_if_small, get_shuffle_partitions

# A chunk occupies the low bytes of a bigint, leaving the two high bytes for its index number.
_CHUNK_SYMBOLS = 6
# Per-row overhead added to the text size, so that a block of short texts also has a bounded row count.
_ROW_BYTES = 2000
_SIGNATURE_ROW_BYTES = 512
_SIGNATURE_SCHEMA = (
    "doc_id bigint, n_shingles bigint, fingerprint binary, signature array<bigint>"
)
_NEIGHBOURS_SCHEMA = "tile bigint, doc_id bigint, component bigint, pairing bigint"


@dataclass(frozen=True)
class HammingIndex:
    """Index for finding all pairs of signatures that differ in at most `radius` symbols."""

    chunks: int
    chunk_errors: int

    @classmethod
    def for_similarity(
        cls, similarity: float, max_false_negative_rate: float = 1e-4
    ) -> "HammingIndex":
        """Return the smallest index that meets `max_false_negative_rate` for pairs at exactly `similarity`."""
        p_diff = (1 - similarity) * (1 - 2**-SYMBOL_BITS)
        for index in (
            cls(chunks, errors)
            for errors in range(_CHUNK_SYMBOLS)
            for chunks in range(8, 41)
        ):
            n = index.symbols
            tail_probs = (
                math.comb(n, k) * p_diff**k * (1 - p_diff) ** (n - k)
                for k in range(index.radius + 1, n + 1)
            )
            if sum(tail_probs) <= max_false_negative_rate:
                return index
        raise ValueError(f"a similarity of {similarity} is too low to index")

    @property
    def symbols(self) -> int:
        return self.chunks * _CHUNK_SYMBOLS

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def entries(self, signatures: DataFrame) -> DataFrame:
        """Return (doc_id, bucket) for each `signature` chunk and each combination of allowed mismatch positions."""
        masks = [
            sum(2**SYMBOL_BITS - 1 << SYMBOL_BITS * pos for pos in unmasked)
            for unmasked in combinations(
                range(_CHUNK_SYMBOLS), _CHUNK_SYMBOLS - self.chunk_errors
            )
        ]
        chunks = signatures.select(
            "doc_id", posexplode("signature").alias("chunk_no", "chunk")
        )
        chunk_masks = chunks.select(
            "*", posexplode(lit(masks).cast("array<bigint>")).alias("mask_no", "mask")
        )
        index_no = (col("chunk_no") * len(masks) + col("mask_no")).cast("bigint")
        bucket = shiftleft(index_no, _CHUNK_SYMBOLS * SYMBOL_BITS) + col(
            "chunk"
        ).bitwiseAND(col("mask"))
        return chunk_masks.select("doc_id", bucket.alias("bucket"))


def _compute_signatures(
    docs: pa.RecordBatch, shingle_words: int, index: HammingIndex
) -> Columns:
    sets = ShingleSets.of(docs["text"], shingle_words)
    chunks = np.zeros((len(docs) * index.chunks, 8), np.uint8)
    chunks[:, :_CHUNK_SYMBOLS] = sets.signatures(index.symbols).reshape(
        -1, _CHUNK_SYMBOLS
    )
    signatures = pa.FixedSizeListArray.from_arrays(
        pa.array(chunks.view("<i8").ravel()), index.chunks
    )
    return docs["doc_id"], sets.sizes, sets.fingerprints(), signatures


def _signature_symbols(tile: pa.Table) -> np.ndarray:
    return (
        tile["signature"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint8)
        .reshape(len(tile), -1)
    )


def _hamming_distances(symbols: np.ndarray, row: int, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count((symbols[others] != symbols[row]).view(np.uint64)).sum(
        axis=1
    )


def _find_docs_with_neighbours(
    tile: pa.Table, radius: int, block_bytes: int
) -> Columns:
    """Return the documents in a tile that have a neighbour from another component within `radius`.

    The tile is split into blocks by text size. A document is emitted once for each `pairing` of its
    own block with a block that contains such a neighbour.
    """
    tile = tile.sort_by([("is_rival", "ascending"), ("doc_id", "ascending")])
    symbols = _signature_symbols(tile)
    labels = tile["component"].to_numpy()
    is_right_side = tile["is_rival"].to_numpy()
    _, block_ids = np.unique(
        np.cumsum(tile["bytes"].to_numpy()) // block_bytes, return_inverse=True
    )
    has_neighbour = np.zeros((len(tile), block_ids[-1] + 1), bool)
    right_rows = (
        np.flatnonzero(is_right_side) if is_right_side.any() else np.arange(len(tile))
    )
    for row in np.flatnonzero(~is_right_side):
        others = right_rows[(right_rows > row) & (labels[right_rows] != labels[row])]
        neighbours = others[_hamming_distances(symbols, row, others) <= radius]
        has_neighbour[neighbours, block_ids[row]] = has_neighbour[
            row, block_ids[neighbours]
        ] = True
    rows, neighbour_blocks = np.nonzero(has_neighbour)
    pairing = np.minimum(block_ids[rows], neighbour_blocks) * len(tile) + np.maximum(
        block_ids[rows], neighbour_blocks
    )
    return (
        *(tile[name].to_numpy()[rows] for name in ("tile", "doc_id", "component")),
        pairing,
    )


def _spanning_links(
    tile: pa.Table, shingle_words: int, percent: int, radius: int
) -> Columns:
    """Return spanning edges (node, other) that give a tile's components the same connectivity as all similar pairs."""
    sets = ShingleSets.of(tile["text"], shingle_words)
    vocabulary, shingles = np.unique(sets.shingles, return_inverse=True)
    symbols = _signature_symbols(tile)
    sizes = sets.sizes
    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    in_current_doc = np.zeros(len(vocabulary), bool)

    def merge_if_similar(row: int, others: np.ndarray) -> None:
        others = others[labels[others] != labels[row]]
        if len(others):
            is_shared = in_current_doc[
                shingles[concat_ranges(sets.offsets[others], sizes[others])]
            ]
            overlap = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
            )
            matched_labels = labels[
                [
                    row,
                    *others[
                        100 * overlap
                        >= percent * (sizes[others] + sizes[row] - overlap)
                    ],
                ]
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()

    for row in range(1, len(tile)):
        others = np.flatnonzero(labels[:row] != labels[row])
        distances = _hamming_distances(symbols, row, others)
        neighbours = others[
            np.argsort(distances)[: np.count_nonzero(distances <= radius)]
        ]
        doc_shingles = shingles[sets.offsets[row] : sets.offsets[row + 1]]
        in_current_doc[doc_shingles] = True
        # The nearest neighbour usually matches, which avoids comparing against the rest of its component.
        for candidates in (neighbours[:1], neighbours[1:8], neighbours[8:]):
            merge_if_similar(row, candidates)
        in_current_doc[doc_shingles] = False
    return initial_labels[initial_labels != labels], labels[initial_labels != labels]


def _with_initial_components(signatures: DataFrame) -> DataFrame:
    """Add each document's initial `component`: the minimum id among documents with an identical shingle set."""
    groups = signatures.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least"), count("*").alias("size")
    )
    joined = signatures.join(
        store(groups.filter("size > 1").drop("size"), "equal-sets"),
        "fingerprint",
        "left",
    )
    return joined.select(
        "doc_id",
        "n_shingles",
        "signature",
        coalesce("least", "doc_id").alias("component"),
    )


def _find_bucket_collisions(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """Return (bucket, doc_id, pivot) for buckets with multiple documents. The pivot is the bucket's minimum id."""
    # Each signature explodes into over a hundred entries, so the input file splits would make tasks far too large.
    entries = index.entries(
        signatures.repartition(
            get_shuffle_partitions(signatures.sparkSession), "doc_id"
        )
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("size")
    )
    return store(
        entries.join(
            store(buckets.filter("size > 1").drop("size"), "buckets"), "bucket"
        ),
        "entries",
    )


def _get_candidates(
    docs: DataFrame, signatures: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the documents that share a bucket, each with its text, signature and minimum pivot."""
    pivots = store(
        entries.groupBy("doc_id").agg(F.min("pivot").alias("pivot")), "pivots"
    )
    texts = docs.join(
        broadcast_if_small(pivots.select("doc_id")), "doc_id", "left_semi"
    )
    candidates = texts.join(pivots, "doc_id").join(
        signatures.select("doc_id", "signature"), "doc_id"
    )
    return store(
        candidates.withColumn("bytes", octet_length("text") + _ROW_BYTES), "candidates"
    )


def _assign_blocks(candidates: DataFrame, block_bytes: int) -> DataFrame:
    """Hash each `pivot` group into blocks of about `block_bytes`, adding the count `blocks` and the index `block`."""
    counts = candidates.groupBy("pivot").agg(
        ceil(F.sum("bytes") / block_bytes).alias("blocks")
    )
    joined = candidates.join(
        store(counts.filter("blocks > 1"), "large-pivots"), "pivot", "left"
    ).fillna(1, ["blocks"])
    return joined.withColumn("block", pmod(xxhash64("doc_id"), col("blocks")))


def _relabel_components(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each `component` with the component it was merged into in `groups`, if any."""
    merged = df.join(
        groups.selectExpr("node as component", "component as merged"),
        "component",
        "left",
    )
    return merged.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _find_unresolved_members(entries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components and multiple first-pass blocks (`past`).

    Buckets with the same minimum pivot overlap heavily, so they are merged into one comparison group (`arena`).
    """
    unresolved = (F.min("component") < F.max("component")) & (
        F.min("past") < F.max("past")
    )
    buckets = (
        entries.join(candidates, "doc_id")
        .groupBy("bucket")
        .agg(when(unresolved, F.min("pivot")).alias("arena"))
    )
    members = (
        entries.join(store(buckets.dropna(), "open-buckets"), "bucket")
        .select("arena", "doc_id")
        .distinct()
    )
    return store(members.join(candidates, "doc_id"), "unsettled")


def _signature_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Build two-block tiles covering all document pairs in each `arena`, except pairs within its largest component."""
    sizes = members.groupBy("arena", "component").count().groupBy("arena")
    sizes = sizes.agg(
        F.max(struct("count", "component")).alias("largest"),
        F.sum("count").alias("size"),
    )
    oversized = sizes.filter(col("size") > block_rows).select(
        "arena",
        col("largest.component").alias("major"),
        ceil(col("largest.count") / block_rows).alias("major_blocks"),
        ceil((col("size") - col("largest.count")) / block_rows).alias("minor_blocks"),
    )
    members = members.join(store(oversized, "large-arenas"), "arena", "left").fillna(
        {"major_blocks": 0, "minor_blocks": 1}
    )
    is_major = col("component") == col("major")
    id_hash = xxhash64("doc_id")
    minor_blocks = col("minor_blocks")
    block = when(is_major, minor_blocks + pmod(id_hash, col("major_blocks"))).otherwise(
        pmod(id_hash, minor_blocks)
    )
    num_paired_blocks = minor_blocks + when(is_major, 0).otherwise(col("major_blocks"))
    return members.withColumn(
        "met", explode(sequence(lit(0), num_paired_blocks - 1))
    ).select(
        xxhash64("arena", least(block, "met"), greatest(block, "met")).alias("tile"),
        (block > col("met")).alias("is_rival"),
        *("doc_id", "component", "bytes", "signature"),
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, block_bytes: int = 2**21
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each document. `kept` marks each group's minimum id.

    Documents are linked if their sets of ASCII-lowercased word shingles have a Jaccard similarity of
    at least `percent`. A text shorter than `shingle_words` is a single shingle, and a text that is NULL
    or has no words is never linked. Ids are deduplicated with `deduplicate_by_id`, and other columns
    are ignored. The false negative rate is 1 in 10,000 for pairs exactly at the threshold, and much
    lower for more similar pairs. Each task compares two blocks of about `block_bytes`.
    """
    docs = deduplicate_by_id(docs.select(doc_id(), "text"))
    index = HammingIndex.for_similarity(percent / 100)
    compute_signatures = partial(
        _compute_signatures, shingle_words=shingle_words, index=index
    )
    signatures = store(
        map_slices(docs, compute_signatures, _SIGNATURE_SCHEMA), "signatures"
    )
    labelled = _with_initial_components(signatures)
    entries = _find_bucket_collisions(
        labelled.filter("n_shingles > 0 and doc_id = component"), index
    )
    candidates = _get_candidates(docs, signatures, entries)

    def find_groups(tiles: DataFrame) -> DataFrame:
        find_edges = partial(
            _spanning_links,
            shingle_words=shingle_words,
            percent=percent,
            radius=index.radius,
        )
        tiles = tiles.select("tile", "component", "signature", "text")
        return find_connected_components(
            map_groups(tiles, ["tile"], find_edges, "node bigint, other bigint")
        )

    blocks = _assign_blocks(candidates, block_bytes).withColumn(
        "component", col("doc_id")
    )
    own_tile = xxhash64("pivot", "block")
    next_tile = xxhash64("pivot", (col("block") + 1) % col("blocks"))
    first_pass_groups = find_groups(
        blocks.withColumn("tile", explode(array_distinct(array(own_tile, next_tile))))
    )

    compared = blocks.select(
        "doc_id", "pivot", "component", "bytes", "signature", own_tile.alias("past")
    )
    unresolved = _find_unresolved_members(
        entries.drop("pivot"),
        store(_relabel_components(compared, first_pass_groups), "compared"),
    )
    prefilter = partial(
        _find_docs_with_neighbours, radius=index.radius, block_bytes=block_bytes
    )
    neighbours = map_groups(
        _signature_tiles(unresolved, block_bytes // _SIGNATURE_ROW_BYTES + 1),
        ["tile"],
        prefilter,
        _NEIGHBOURS_SCHEMA,
    )
    neighbours = store(
        neighbours.withColumn("tile", xxhash64("tile", "pairing")), "neighbours"
    )
    second_pass_groups = find_groups(neighbours.join(candidates, "doc_id"))

    grouped = _relabel_components(
        _relabel_components(labelled, first_pass_groups), second_pass_groups
    )
    return grouped.selectExpr(
        "doc_id",
        "n_shingles",
        "component as component_id",
        "doc_id = component as kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one document per group from `near_duplicate_groups`, preserving all columns."""
    find_groups = partial(near_duplicate_groups, docs, shingle_words, percent)
    duplicate_ids = materialize_result(
        docs.sparkSession,
        lambda: find_groups().filter("not kept").select("doc_id"),
        "near-copies",
    )
    return deduplicate_by_id(docs).join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
