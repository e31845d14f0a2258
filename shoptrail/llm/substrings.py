"""Substring deduplication: remove passages that occur earlier in the corpus, using sharded suffix automata.

The corpus is matched against itself, and probing every shard with every document would be quadratic.
Instead, each window of words gets an anchor (a minimizer): the minimum hash of the shorter n-grams
within it. Equal windows have equal anchors, so later occurrences of an anchor only need to probe one
reference shard, the text around its first occurrence. Hashes are used only for routing. What is
removed is determined by the automata's matching statistics on the actual words.

The automata of the hottest shards are broadcast, up to a size limit. The remaining automata are
built by the tasks that their text is shuffled to.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoptrail.llm.corpus import doc_id, deduplicate_by_id
from shoptrail.llm.suffix_automaton import SuffixAutomaton
from shoptrail.llm.tasks import Columns, map_slices, map_tasks
from shoptrail.llm.words import Words, ngram_hashes
from shoptrail.llm.working import store

# Longer documents are split into multiple shards to bound each automaton's memory.
_SHARD_WORDS = 2**16
_MAX_BROADCAST_SHARDS = 1024
_RUNS_SCHEMA = "anchor bigint, doc_id bigint, piece int, start int, windows int"
_SEGMENTS_SCHEMA = (
    "shard bigint, is_reference boolean, doc_id bigint, piece int, text binary"
)
# Rows with text are still unresolved. Rows with NULL text mark a duplicate span, at word offsets [`piece`, `end`).
_MATCHES_SCHEMA = "doc_id bigint, piece int, end int, text binary"
_CLEANED_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, spans array<struct<start: int, end: int>>"


def _anchor_runs(pieces: pa.RecordBatch, window: int, anchor_words: int) -> Columns:
    """Find runs of consecutive windows that share an anchor position. All windows within a run are distinct."""
    words = Words.of(pieces["text"])
    starts = words.window_starts(window)
    if not len(starts):
        return ()
    hashes = ngram_hashes(words.hashes(), anchor_words)
    n_windows = len(hashes) - window + 1
    min_hashes = hashes[:n_windows].copy()
    shifts = np.zeros(n_windows, np.int32)
    for shift in range(1, window - anchor_words + 1):
        candidates = hashes[shift : shift + n_windows]
        np.maximum(shifts, (candidates < min_hashes) * np.int32(shift), out=shifts)
        np.minimum(min_hashes, candidates, out=min_hashes)
    first_idx = np.flatnonzero(np.diff(starts + shifts[starts], prepend=-1))
    run_starts = starts[first_idx]
    row_idx = np.searchsorted(words.offsets, run_starts, "right") - 1
    location = (
        pieces["doc_id"].take(row_idx),
        pieces["piece"].take(row_idx),
        run_starts - words.offsets[row_idx],
    )
    return (
        min_hashes[run_starts].view(np.int64),
        *location,
        np.diff(first_idx, append=len(starts)),
    )


def _extract_segments(pieces: pa.RecordBatch, window: int) -> Columns:
    """Extract the text of each piece's `runs`, merging adjacent runs routed to the same shard."""
    words = Words.of(pieces["text"])
    row_idx = np.repeat(
        np.arange(len(pieces)), pc.list_value_length(pieces["runs"]).to_numpy()
    )
    start, n_windows, shard, is_reference = (
        field.to_numpy(False) for field in pieces["runs"].flatten().flatten()
    )
    end = start + n_windows
    breaks = (
        (np.diff(row_idx) != 0)
        | (np.diff(shard) != 0)
        | np.diff(is_reference)
        | (start[1:] != end[:-1])
    )
    first_idx = np.flatnonzero(np.append(True, breaks))
    last_idx = np.flatnonzero(np.append(breaks, True))
    row_idx = row_idx[first_idx]
    start = start[first_idx]
    base = words.offsets[row_idx]
    data = words.data.tobytes()
    bounds = zip(
        words.starts[base + start].tolist(),
        words.ends[base + end[last_idx] + window - 2].tolist(),
    )
    location = (
        pieces["doc_id"].take(row_idx),
        pieces["piece"].to_numpy()[row_idx] + start,
    )
    return (
        shard[first_idx],
        is_reference[first_idx],
        *location,
        [data[lo:hi] for lo, hi in bounds],
    )


def _route_segments(pieces: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Route the text around each repeated anchor to a shard, as either a reference or a probe segment."""
    runs = store(
        map_slices(
            pieces,
            partial(_anchor_runs, window=window, anchor_words=anchor_words),
            _RUNS_SCHEMA,
        ),
        "anchors",
    )
    section = struct(
        "doc_id", expr(f"(piece + start) div {_SHARD_WORDS}").alias("section")
    )
    anchors = runs.groupBy("anchor").agg(
        F.min(section).alias("first"), count("*").alias("runs")
    )
    anchors = store(anchors.filter("runs > 1").drop("runs"), "shared-anchors")
    run = struct(
        "start",
        "windows",
        xxhash64("first").alias("shard"),
        (section == col("first")).alias("is_first"),
    )
    shared_runs = (
        runs.join(anchors, "anchor")
        .groupBy("doc_id", "piece")
        .agg(sort_array(collect_list(run)).alias("runs"))
    )
    with_runs = pieces.join(store(shared_runs, "shared-runs"), ["doc_id", "piece"])
    return store(
        map_slices(
            with_runs, partial(_extract_segments, window=window), _SEGMENTS_SCHEMA
        ),
        "stretches",
    )


def _match_segment(
    segment: dict, automaton: SuffixAutomaton, window: int
) -> Iterator[tuple]:
    """Match a segment against its shard's automaton. Reference segments are also added to the automaton."""
    words = segment["text"].split()
    match_lengths = (
        automaton.add(words)
        if segment["is_reference"]
        else automaton.matching_statistics(words)
    )
    is_duplicate = match_lengths[window - 1 :] >= window
    bounds = [
        0,
        *(np.flatnonzero(np.diff(is_duplicate)) + 1).tolist(),
        len(is_duplicate),
    ]
    for start, next_start in zip(bounds, bounds[1:]):
        end = next_start + window - 1
        if is_duplicate[start] or not segment["is_reference"]:
            unresolved_text = (
                None if is_duplicate[start] else b" ".join(words[start:end])
            )
            yield segment["doc_id"], segment["piece"] + start, segment[
                "piece"
            ] + end, unresolved_text


def _match_broadcast(
    stretches: pa.RecordBatch, automata: Broadcast, window: int
) -> Columns:
    matches = (
        _match_segment(segment, automata.value[segment["shard"]], window)
        for segment in stretches.to_pylist()
    )
    return list(zip(*(row for rows in matches for row in rows)))


def _match_shuffled(slices: Iterator[pa.RecordBatch], window: int) -> Iterator[Columns]:
    """Match segments sorted by shard and salt, references first, so a task holds one automaton at a time."""
    current_key = automaton = None
    for batch in slices:
        rows = []
        for segment in batch.to_pylist():
            if current_key != (segment["shard"], segment["salt"]):
                current_key = (segment["shard"], segment["salt"])
                automaton = SuffixAutomaton()
            rows += _match_segment(segment, automaton, window)
        yield list(zip(*rows))


def _build_hot_shard_automata(
    stretches: DataFrame, shards: DataFrame, budget_bytes: int
) -> dict[int, SuffixAutomaton]:
    """Build automata for the shards with the highest probe-to-reference ratio, up to `budget_bytes` of reference text."""
    ranked = shards.filter("probe_bytes > 0").orderBy(
        expr("-probe_bytes / reference_bytes"), "shard"
    )
    hot_shard_ids = []
    for shard in ranked.limit(_MAX_BROADCAST_SHARDS).collect():
        if shard.reference_bytes <= budget_bytes:
            budget_bytes -= shard.reference_bytes
            hot_shard_ids.append(shard.shard)
    references = stretches.filter(
        col("is_reference") & col("shard").isin(hot_shard_ids)
    )
    passages = defaultdict(list)
    for shard, text in references.select("shard", "text").collect():
        passages[shard].append(bytes(text).split())
    return {shard: SuffixAutomaton(texts) for shard, texts in passages.items()}


def _match(
    stretches: DataFrame, window: int, broadcast_bytes: int, task_bytes: int
) -> DataFrame:
    size = octet_length("text")
    is_reference = col("is_reference")
    shards = stretches.groupBy("shard").agg(
        F.sum(when(is_reference, size)).alias("reference_bytes"),
        F.sum(when(~is_reference, size)).alias("probe_bytes"),
    )
    shards = store(shards, "shards")
    automata = _build_hot_shard_automata(stretches, shards, broadcast_bytes)
    is_broadcast = col("shard").isin(list(automata))
    broadcast_automata = stretches.sparkSession.sparkContext.broadcast(automata)
    match_batch = partial(_match_broadcast, automata=broadcast_automata, window=window)

    # Salt skewed shards that did not fit in the broadcast: several tasks build the automaton and split the probes.
    skewed = shards.filter(~is_broadcast & (col("probe_bytes") > task_bytes))
    skewed = skewed.select(
        "shard", ceil(col("probe_bytes") / task_bytes).alias("salts")
    )
    n_salts = coalesce("salts", lit(1))
    probe_salt = array(pmod(xxhash64("doc_id", "piece"), n_salts))
    shuffled = (
        stretches.filter(is_reference | ~is_broadcast)
        .join(store(skewed, "busy-shards"), "shard", "left")
        .withColumn(
            "salt",
            explode(
                when(is_reference, sequence(lit(0), n_salts - 1)).otherwise(probe_salt)
            ),
        )
        .repartition("shard", "salt")
        .sortWithinPartitions("shard", "salt", ~is_reference, "doc_id", "piece")
    )
    broadcast_matches = map_slices(
        stretches.filter(~is_reference & is_broadcast), match_batch, _MATCHES_SCHEMA
    )
    return store(
        map_tasks(
            shuffled, partial(_match_shuffled, window=window), _MATCHES_SCHEMA
        ).union(broadcast_matches),
        "matches",
    )


def _merge_spans(spans: list[dict]) -> list[dict]:
    """Merge adjacent or overlapping spans. The input must be sorted."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans(docs: pa.RecordBatch) -> Columns:
    """Remove each span and its trailing whitespace from the text."""
    words = Words.of(docs["text"])
    texts = docs["text"].cast(pa.large_binary()).to_pylist()
    spans_by_doc = [_merge_spans(spans or []) for spans in docs["spans"].to_pylist()]
    text_start = 0
    for i, (text, spans) in enumerate(zip(texts, spans_by_doc)):
        if spans:
            byte_offsets = np.append(
                words.starts[words.offsets[i] : words.offsets[i + 1]] - text_start,
                len(text),
            )
            bounds = [
                0,
                *(
                    byte_offsets[span[key]]
                    for span in spans
                    for key in ("start", "end")
                ),
                len(text),
            ]
            texts[i] = b"".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
        text_start += len(text or b"")
    n_removed = [
        sum(span["end"] - span["start"] for span in spans) for spans in spans_by_doc
    ]
    return docs["doc_id"], texts, words.counts, n_removed, spans_by_doc


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    broadcast_bytes: int = 2**19,
    task_bytes: int = 2**23,
) -> DataFrame:
    """Remove repeated passages from each document, returning (doc_id, text, n_words, n_removed, spans).

    A word is removed if it is part of `window` consecutive words that also occur at an earlier position,
    either in a document with a smaller id or in the same document. `spans` holds the maximal removed
    ranges as zero-based, end-exclusive word offsets. NULL text stays NULL and has no words, ids are
    handled as in `deduplicate_by_id`, and other columns are ignored.

    The broadcast automata hold at most `broadcast_bytes` of text, and a task probes any other automaton
    with up to about `task_bytes` of text. Neither setting affects the result.
    """
    docs = deduplicate_by_id(docs.select(doc_id(), "text"))
    pieces = docs.withColumn("piece", lit(0))
    anchor_words = max(1, window * 2 // 5)
    passes = []
    while not passes or not pieces.isEmpty():
        passes.append(
            _match(
                _route_segments(pieces, window, anchor_words),
                window,
                broadcast_bytes,
                task_bytes,
            )
        )
        # Windows not found in their shard may still duplicate each other. The next pass anchors on the
        # full window, which routes equal windows to the same shard.
        pieces = passes[-1].filter("text is not null").drop("end")
        anchor_words = window
    duplicates = reduce(DataFrame.union, passes).filter("text is null")
    span = struct(col("piece").alias("start"), "end")
    spans = duplicates.groupBy("doc_id").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    return map_slices(
        docs.join(spans, "doc_id", "left"), _remove_spans, _CLEANED_SCHEMA
    )
