"""Exact deduplication using an extendible hash index on shared storage, with DataFrame operations only.

The leading bits of a text's hash select a directory slot, which points to a bucket. An oversized
bucket is split on its next bit, doubling the directory if its global depth is too small. The task
that owns a bucket's key range chains texts with equal hashes and compares their bytes, so a hash
collision never merges different texts. Splitting cannot separate duplicates of one text, so a bucket
that stays oversized spreads them over overflow pages, and only chain heads are compared across pages.

An index is immutable. Extending it writes a new generation, which contains the buckets that received
new texts and references earlier generations' folders for the rest.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    length,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from shoptrail.llm.corpus import WHITESPACE_PATTERN, deduplicate_by_id, text_or_empty
from shoptrail.llm.working import store, materialize_result
from shoptrail.operators.skew import broadcast_if_small
from shoptrail.sources.filesystem import qualify_path
from shoptrail.sources.tables import write_table
from shoptrail.sources.workspace import create_work_path

# The directory has at most 2 ** MAX_DEPTH slots, which bounds what is collected and broadcast.
MAX_DEPTH = 20
_MIN_BUCKET_BYTES = 2**17
_ENTRY_BYTES = 100
# Number of salt values for pre-aggregating a text's chain heads, so no single task receives all their bytes.
_HEAD_SHARES = 512


def without_blanks(text: Column) -> Column:
    return regexp_replace(text, WHITESPACE_PATTERN, "")


def _leading_bits(depth: int) -> Column:
    return shiftrightunsigned("key", 64 - depth) if depth else lit(0).cast("bigint")


def _compute_cell_sizes(entries: DataFrame) -> DataFrame:
    """Return (cell, bytes), where a cell is the narrowest key range a bucket can cover."""
    cells = entries.groupBy(_leading_bits(MAX_DEPTH).alias("cell"))
    return cells.agg(F.sum(octet_length("content") + _ENTRY_BYTES).alias("bytes"))


def _split_buckets(cells: DataFrame, bucket_bytes: int) -> DataFrame:
    """Split oversized buckets and return all leaf buckets as (depth, prefix, pages)."""
    sizes = (
        cells.withColumn("depth", explode(sequence(lit(0), lit(MAX_DEPTH))))
        .groupBy(
            "depth", expr(f"shiftright(cell, {MAX_DEPTH} - depth)").alias("prefix")
        )
        .agg(F.sum("bytes").alias("bytes"), F.max("bytes").alias("indivisible"))
    )
    sizes = store(sizes.filter(col("bytes") > bucket_bytes), "overfull")
    parents = sizes.filter(col("bytes") - col("indivisible") > bucket_bytes)
    children = parents.selectExpr(
        "depth + 1 as depth", "explode(array(2 * prefix, 2 * prefix + 1)) as prefix"
    )
    root = cells.sparkSession.range(1).selectExpr("0 as depth", "id as prefix")
    leaves = (
        root.union(children)
        .join(parents, ["depth", "prefix"], "left_anti")
        .join(sizes, ["depth", "prefix"], "left")
    )
    # A bucket may exceed its target size by one text. Overflow pages are only added at twice the target size.
    num_pages = coalesce(floor(col("bytes") / bucket_bytes), lit(1))
    return store(leaves.select("depth", "prefix", num_pages.alias("pages")), "buckets")


def _build_directory(cells: DataFrame, bucket_bytes: int) -> DataFrame:
    """Return one row per slot. When the directory doubles, unsplit buckets double their slots and keep their ids."""
    buckets = _split_buckets(cells, bucket_bytes)
    depth_diff = f"{buckets.agg(F.max('depth')).first()[0]} - depth"
    return buckets.selectExpr(
        f"explode(sequence(shiftleft(prefix, {depth_diff}), shiftleft(prefix + 1, {depth_diff}) - 1)) as slot",
        "shiftleft(1L, depth) + prefix as bucket",
        "depth",
        "pages",
        f"{bucket_bytes:d}L as bucket_bytes",
    )


def _assign_pages(entries: DataFrame, directory: DataFrame) -> DataFrame:
    slot = _leading_bits(round(math.log2(directory.count())))
    slots = broadcast(directory.select("slot", "bucket", "pages"))
    bucketed = entries.withColumn("slot", slot).join(slots, "slot", "left")
    return bucketed.withColumn("page", pmod(xxhash64("doc_id"), col("pages")))


def _build_chains(entries: DataFrame, directory: DataFrame) -> DataFrame:
    """Chain equal texts within each page, tagging each entry with its chain's `head` and size (`copies`)."""
    chain_window = Window.partitionBy("bucket", "page", "key", "content")
    chained = (
        _assign_pages(entries, directory)
        .repartition("bucket", "page")
        .withColumns(
            {
                "head": F.min("head").over(chain_window),
                "copies": F.sum("copies").over(chain_window),
            }
        )
    )
    is_head = col("head.doc_id") == col("doc_id")
    # Each text is stored once per page. Texts that must be compared across pages go in a separate column.
    return chained.select(
        "bucket",
        "key",
        "doc_id",
        "head",
        "copies",
        sha2("content", 256).alias("text_sha256"),
        when(is_head & (col("pages") == 1), col("content")).alias("content"),
        when(is_head & (col("pages") > 1), col("content")).alias("overflow"),
    )


def _extend_chains(
    pages: DataFrame, entries: DataFrame, directory: DataFrame
) -> DataFrame:
    """Merge new entries into stored pages. Only chain heads are compared again; members inherit the result."""
    heads = pages.filter("doc_id = head.doc_id").withColumn(
        "content", coalesce("content", "overflow")
    )
    chained = store(
        _build_chains(entries.unionByName(heads.select(entries.columns)), directory),
        "chained",
    )
    members = pages.filter("doc_id != head.doc_id").selectExpr(
        "doc_id", "head.doc_id as followed"
    )
    head_lookup = chained.drop("content", "overflow").withColumnRenamed(
        "doc_id", "followed"
    )
    return chained.unionByName(
        members.join(head_lookup, "followed").drop("followed"), allowMissingColumns=True
    )


def _with_groups(pages: DataFrame) -> DataFrame:
    """Add `keep_id` and `group_size`, merging chains that span multiple pages."""
    heads = pages.filter(col("overflow").isNotNull())
    partials = heads.groupBy(
        "key", "overflow", pmod(F.hash("doc_id"), lit(_HEAD_SHARES))
    ).agg(
        F.min("head").alias("head"),
        F.sum("copies").alias("copies"),
        collect_list("doc_id").alias("head_ids"),
    )
    chain_window = Window.partitionBy("key", "overflow")
    keep_id = F.min("head").over(chain_window)["doc_id"]
    group_size = F.sum("copies").over(chain_window)
    merged = partials.select(
        "head_ids", keep_id.alias("keep_id"), group_size.alias("group_size")
    )
    merged = store(
        merged.select(explode("head_ids").alias("head_id"), "keep_id", "group_size"),
        "chains",
    )
    joined = pages.withColumn("head_id", col("head.doc_id")).join(
        merged, "head_id", "left"
    )
    return joined.withColumns(
        {
            "keep_id": coalesce("keep_id", "head_id"),
            "group_size": coalesce("group_size", "copies"),
        }
    )


@dataclass(frozen=True)
class TextIndex:
    """A hash index stored at `path`. Texts are compared after `normalize`; `hasher` produces 64-bit keys.

    NULL text is treated as empty, and ids are deduplicated with `deduplicate_by_id`.
    """

    spark: SparkSession
    path: str
    normalize: Callable[[Column], Column] = without_blanks
    hasher: Callable[[Column], Column] = xxhash64

    def directory(self) -> DataFrame:
        """Read each `slot` with its `bucket`, the bucket's `generation` and, for earlier generations, its `folder`."""
        return self.spark.read.parquet(f"{self.path}/directory")

    def _pages(self) -> DataFrame:
        directory = self.directory()
        prior_folders = [
            row.folder
            for row in directory.select("folder").dropna().distinct().collect()
        ]
        pages = self.spark.read.parquet(
            *(f"{folder}/pages" for folder in [self.path, *prior_folders])
        )
        live_buckets = directory.select("bucket", "generation")
        return (
            pages.join(broadcast(live_buckets), live_buckets.columns, "left_semi")
            if prior_folders
            else pages
        )

    def _entries(self, docs: DataFrame) -> DataFrame:
        """Convert each document to a single-entry chain. Merging chains keeps the minimum `head`."""
        text = text_or_empty()
        head = struct((-length(text)).alias("shortness"), "doc_id").alias("head")
        content = self.normalize(text).alias("content")
        copies = lit(1).alias("copies")
        entries = deduplicate_by_id(docs).select("doc_id", head, copies, content)
        return entries.withColumn("key", self.hasher(col("content")))

    def build(self, docs: DataFrame, bucket_bytes: int | None = None) -> TextIndex:
        """Build and write the index. By default, buckets are sized to stay within the directory's slot limit.

        Extensions reuse `bucket_bytes`, so if the index will grow a lot, set it to 1/250,000 of the final size.
        """
        entries = self._entries(docs)
        cells = write_table(_compute_cell_sizes(entries), f"{self.path}/cells")
        if bucket_bytes is None:
            total_bytes = cells.agg(F.sum("bytes")).first()[0] or 0
            bucket_bytes = max(_MIN_BUCKET_BYTES, total_bytes >> (MAX_DEPTH - 2))
        slots = _build_directory(cells, bucket_bytes).selectExpr(
            "*", "0 as generation", "string(null) as folder"
        )
        directory = write_table(slots, f"{self.path}/directory")
        write_table(
            _build_chains(entries, directory).withColumn("generation", lit(0)),
            f"{self.path}/pages",
        )
        return self

    def extend(self, docs: DataFrame, path: str) -> TextIndex:
        """Add documents by writing a new generation to `path`. Its groups match those of a full rebuild.

        Only buckets that receive new texts are rewritten, and split if oversized. The rest are read in
        place, so this index must be retained. Documents whose ids are already indexed are skipped.
        """
        directory, pages = self.directory(), self._pages()
        generation, bucket_bytes = directory.agg(
            F.max("generation") + 1, F.max("bucket_bytes")
        ).first()
        entries = store(self._entries(docs), "entries")
        existing_ids = pages.select("doc_id").join(
            broadcast_if_small(entries.select("doc_id")), "doc_id", "left_semi"
        )
        entries = entries.join(
            broadcast_if_small(store(existing_ids, "known")), "doc_id", "left_anti"
        )
        affected = broadcast(
            store(
                _assign_pages(entries, directory).select("bucket").distinct(), "touched"
            )
        )

        cells = self.spark.read.parquet(f"{self.path}/cells").union(
            _compute_cell_sizes(entries)
        )
        cells = write_table(
            cells.groupBy("cell").agg(F.sum("bytes").alias("bytes")), f"{path}/cells"
        )
        folder = coalesce(
            "folder", lit(unquote(qualify_path(self.spark, self.path)))
        ).alias("folder")
        reused = (
            directory.join(affected, "bucket", "left_anti")
            .select("bucket", "generation", folder)
            .distinct()
        )
        slots = (
            _build_directory(cells, bucket_bytes)
            .join(reused, "bucket", "left")
            .fillna(generation, ["generation"])
        )
        updated = _extend_chains(
            pages.join(affected, "bucket", "left_semi"),
            entries,
            write_table(slots, f"{path}/directory"),
        )
        write_table(updated.withColumn("generation", lit(generation)), f"{path}/pages")
        return replace(self, path=path)

    def groups(self) -> DataFrame:
        """Return (doc_id, keep_id, group_size, kept, text_sha256) for every indexed document.

        Each group keeps the text with the most code points before normalization, breaking ties by lowest id.
        """
        is_kept = (col("doc_id") == col("keep_id")).alias("kept")
        return _with_groups(self._pages()).select(
            "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Look up documents and return (doc_id, keep_id), where `keep_id` is the indexed duplicate or NULL."""
        canonical = _with_groups(self._pages()).filter("doc_id = keep_id")
        canonical = canonical.select(
            "bucket", "key", coalesce("content", "overflow").alias("content"), "keep_id"
        )
        probes = store(_assign_pages(self._entries(docs), self.directory()), "probes")
        # An inner join lets Spark broadcast a small batch instead of shuffling the index.
        matches = probes.join(canonical, ["bucket", "key", "content"]).select(
            "doc_id", "keep_id"
        )
        return probes.select("doc_id").join(matches, "doc_id", "left")


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Build an index in the working folder and return `TextIndex.groups`, ignoring whitespace differences."""
    spark = docs.sparkSession
    return TextIndex(spark, create_work_path(spark, "text-index")).build(docs).groups()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that `exact_duplicate_groups` keeps, with all their columns."""
    duplicates = materialize_result(
        docs.sparkSession,
        lambda: exact_duplicate_groups(docs).filter("not kept"),
        "copies",
    )
    return deduplicate_by_id(docs).join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
