"""Read and write the corpus as binary files of token ids, with Elias-Fano encoded document boundaries.

Each shard file stores consecutive documents: a header, their boundaries, their doc_ids, and then all
their token ids as one little-endian array that can be memory-mapped. The Parquet table `manifest`
lists the shards with their global token offsets. It is written last, so a folder without a manifest
is incomplete.
"""

import struct
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.llm.corpus import doc_id, deduplicate_by_id
from shoptrail.llm.elias_fano import EliasFano
from shoptrail.llm.stretches import assign_chunks
from shoptrail.llm.tasks import Columns, map_groups, map_tasks
from shoptrail.llm.tokens import as_binary, broadcast_tokenizer, encoder_for
from shoptrail.llm.working import store
from shoptrail.operators.skew import get_shuffle_partitions
from shoptrail.sources.filesystem import glob_exists, qualify_path
from shoptrail.sources.tables import write_table

_MAGIC = b"TOKENEF1"
# Header fields: magic number, then the sizes in bytes of a token id, the encoded boundaries and the encoded doc_ids.
_HEADER = struct.Struct("<8sIII")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class TokenShard:
    """Random-access reader for the documents in an open shard file. Only the encoded index is held in memory."""

    def __init__(self, file: pa.NativeFile):
        magic, width, boundary_bytes, id_bytes = _HEADER.unpack(
            file.read_at(_HEADER.size, 0)
        )
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        self.boundaries = EliasFano.from_bytes(
            file.read_at(boundary_bytes, _HEADER.size)
        )
        self.doc_ids = EliasFano.from_bytes(
            file.read_at(id_bytes, _HEADER.size + boundary_bytes)
        )
        self._file = file
        self._width = width
        self._tokens_at = _HEADER.size + boundary_bytes + id_bytes
        if (
            file.size()
            != self._tokens_at
            + width * self.boundaries.select(len(self), len(self) + 1)[0]
        ):
            raise ValueError("the token shard is incomplete")

    @staticmethod
    def encode(
        doc_ids: np.ndarray, boundaries: np.ndarray, tokens: np.ndarray
    ) -> bytes:
        encoded_boundaries = EliasFano.of(boundaries).to_bytes()
        encoded_ids = EliasFano.of(doc_ids).to_bytes()
        encoded_ids += bytes(-(len(encoded_boundaries) + len(encoded_ids)) % 4)
        header = _HEADER.pack(
            _MAGIC, tokens.itemsize, len(encoded_boundaries), len(encoded_ids)
        )
        return b"".join([header, encoded_boundaries, encoded_ids, tokens.tobytes()])

    def __len__(self) -> int:
        return self.doc_ids.count

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at `index` in this shard."""
        return self.tokens(*self.boundaries.select(index, index + 2).tolist())

    def tokens(self, start: int, end: int) -> np.ndarray:
        data = self._file.read_at(
            (end - start) * self._width, self._tokens_at + start * self._width
        )
        return np.frombuffer(data, f"<u{self._width}")


def _write_shard(
    docs: pa.Table, folder: str, tokenizer: Broadcast, end_id: int
) -> Columns:
    """Tokenize a chunk of documents, write it as a shard file and return the shard's metadata.

    The write is idempotent: a retried task produces the same bytes under the same name. Data goes to a
    temporary file that is renamed once complete, so a partial shard never appears under the final name.
    """
    docs = docs.sort_by("doc_id")
    encoder = encoder_for(tokenizer.value)
    tokens, boundaries = encoder.encode(docs["text"], end_id)
    if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 2**16:
        tokens = tokens.astype("<u2")
    range_no = docs["range_no"][0].as_py()
    chunk_no = docs["stretch_no"][0].as_py()
    filename = f"{range_no:05d}-{chunk_no:07d}.tokens"
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/_attempt-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        file.write(TokenShard.encode(docs["doc_id"].to_numpy(), boundaries, tokens))
    fs.move(temp_path, f"{path}/{filename}")
    return (
        [filename],
        [range_no],
        [docs["doc_id"][0].as_py()],
        [len(docs)],
        [len(tokens)],
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = 2**22,
) -> DataFrame:
    """Write each document's token ids, followed by `end_id`, to a new folder in ascending doc_id order.

    Returns the manifest (file, first_doc_id, n_docs, n_tokens, start). A shard holds up to about
    `shard_bytes` of text, and the folder must be on a filesystem accessible to both Spark and Arrow.
    NULL text is treated as empty, ids are handled as in `deduplicate_by_id`, and other columns are ignored.
    """
    spark = docs.sparkSession
    if glob_exists(spark, f"{path}/*"):
        raise FileExistsError(f"{path} is not empty")
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    write_shard = partial(
        _write_shard,
        folder=qualify_path(spark, path),
        tokenizer=tokenizer,
        end_id=end_id,
    )
    chunks = assign_chunks(
        deduplicate_by_id(docs.select(doc_id(), "text")), col("doc_id"), shard_bytes
    )
    schema = (
        "file string, range_no int, first_doc_id bigint, n_docs bigint, n_tokens bigint"
    )
    shards = store(
        map_groups(chunks, ["range_no", "stretch_no"], write_shard, schema), "shards"
    )

    # The unpartitioned window is safe: there are at most tens of thousands of ranges, regardless of corpus size.
    totals = shards.groupBy("range_no").agg(F.sum("n_tokens").alias("total"))
    range_offset = F.sum("total").over(Window.orderBy("range_no")) - col("total")
    shard_offset = F.sum("n_tokens").over(
        Window.partitionBy("range_no").orderBy("file")
    ) - col("n_tokens")
    manifest = shards.join(
        totals.select("range_no", range_offset.alias("start")), "range_no"
    )
    return write_table(
        manifest.withColumn("start", col("start") + shard_offset).drop("range_no"),
        f"{path}/manifest",
    )


def _read_shards(slices: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    fs, path = _resolve_filesystem(folder)
    for entry in (entry for manifest in slices for entry in manifest.to_pylist()):
        with fs.open_input_file(f"{path}/{entry['file']}") as file:
            shard = TokenShard(file)
            bounds = shard.boundaries.select(0, len(shard) + 1)
            tokens = shard.tokens(0, int(bounds[-1]))
        ids = as_binary(tokens, bounds)
        yield shard.doc_ids.select(0, len(shard)), entry["start"] + bounds[
            :-1
        ], np.diff(bounds), ids


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files as (doc_id, start, n_tokens, ids).

    `start` is the document's global token offset, and `ids` holds its token ids as little-endian uint32.
    """
    shards = (
        spark.read.parquet(f"{path}/manifest")
        .select("file", "start")
        .repartition(get_shuffle_partitions(spark))
    )
    read_shards = partial(_read_shards, folder=qualify_path(spark, path))
    return map_tasks(
        shards, read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
