"""Read and write a tokenised corpus as Arrow stream files of fixed-length sequences that a trainer can memory-map.

A folder contains the shards (``*.arrows``) and ``manifest``, a Parquet table that lists them in order. Each shard row
is one sequence with this schema:

    input_ids        fixed-size list of token ids; documents are packed with no padding between them
    attention_mask   fixed-size list, false on the padding of a shard's last sequence
    document_start   fixed-size list, true on each document's first token
    doc_ids          ids of the documents that start in this sequence
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.cluster.ordering import exclusive_running_sum
from kerbside.cluster.scratch import pin
from kerbside.cluster.storage import (
    exists,
    join_path,
    resolve_hadoop_path,
    write_parquet,
)
from kerbside.llm.arrays import binary_array, list_array, sizes_to_offsets
from kerbside.llm.corpus import deduplicate_by_id
from kerbside.llm.tasks import Batches, Columns, map_batches, slice_text_batches
from kerbside.llm.tokens import Encoder

MANIFEST = "manifest"
SEQUENCES_PER_BATCH = 512


class _Stream(NamedTuple):
    """A contiguous chunk of token ids, with a document-start mask and the ids of the documents starting in it."""

    ids: np.ndarray
    is_start: np.ndarray
    doc_ids: np.ndarray

    def then(self, other: "_Stream") -> "_Stream":
        return _Stream(*map(np.concatenate, zip(self, other)))

    def split(self, offset: int) -> tuple["_Stream", "_Stream"]:
        n_docs = np.count_nonzero(self.is_start[:offset])
        head = _Stream(self.ids[:offset], self.is_start[:offset], self.doc_ids[:n_docs])
        return head, _Stream(
            self.ids[offset:], self.is_start[offset:], self.doc_ids[n_docs:]
        )


def _resolve_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _qualify_path(spark: SparkSession, folder: str) -> str:
    filesystem, path = resolve_hadoop_path(spark, folder)
    return filesystem.makeQualified(path).toString()


class TokenShard:
    """Random-access reader for a shard's sequences. Local files are memory-mapped and read zero-copy."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_arrow_filesystem(uri)
        with filesystem.open_input_file(path) as source:
            self._batches = list(pa.ipc.open_stream(source))

    def __len__(self) -> int:
        return sum(batch.num_rows for batch in self._batches)

    def __getitem__(self, number: int) -> dict[str, pa.Array]:
        """Return the columns of the sequence at a zero-based index. All batches but the last have the same size."""
        if number < 0:
            raise IndexError(number)
        batch_idx, row_idx = divmod(number, self._batches[0].num_rows)
        batch = self._batches[batch_idx]
        return {name: batch[name][row_idx].values for name in batch.schema.names}


def write_token_files(
    docs: DataFrame,
    encoder: Encoder,
    folder: str,
    sequence_length: int = 1024,
    shards: int | None = None,
) -> DataFrame:
    """Tokenise each document's ``text``, write the token ids in ascending ``doc_id`` order and return the manifest.

    The manifest has ``file, first_doc_id, n_docs, n_tokens, start`` per shard, where ``start`` is the shard's global
    token offset. At most ``shards`` shards are written, by default one per shuffle partition. The folder must be on
    a filesystem that Arrow can open from the executors, and must not already contain a manifest.

    Each task attempt writes a uniquely named file, and readers only use files listed in the manifest, which Spark
    commits. A lost executor therefore leaves at worst an orphaned file.

    Null or empty text produces only the end token. Rows with a null ``doc_id`` are dropped, and the rest are
    deduplicated by ``doc_id``, keeping the maximum text. Other columns are ignored. Empty input produces an empty
    manifest.
    """
    spark = docs.sparkSession
    manifest_path = join_path(folder, MANIFEST)
    if exists(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds token files.")
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    partitioned_df = (
        docs.repartitionByRange(shards, "doc_id")
        if shards
        else docs.repartitionByRange("doc_id")
    )
    write_shard = partial(
        _write_shard,
        spark.sparkContext.broadcast(encoder),
        _qualify_path(spark, folder),
        sequence_length,
    )
    schema = "file string, first_doc_id long, n_docs long, n_tokens long"
    shards_df = pin(
        map_batches(partitioned_df.sortWithinPartitions("doc_id"), write_shard, schema),
        "shards",
    ).frame
    manifest_df = shards_df.withColumn(
        "start", exclusive_running_sum("n_tokens", Window.orderBy("first_doc_id"))
    )
    write_parquet(manifest_df, manifest_path, mode="errorifexists")
    return spark.read.parquet(manifest_path)


def _write_shard(
    encoder_bc: Broadcast, folder: str, sequence_length: int, batches: Batches
) -> Iterator[Columns]:
    streams = (
        _encode(encoder_bc.value, batch) for batch in slice_text_batches(batches)
    )
    chunks = _rechunk_streams(streams, SEQUENCES_PER_BATCH * sequence_length)
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    filename = (
        f"tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.arrows"
    )
    filesystem, path = _resolve_arrow_filesystem(join_path(folder, filename))
    filesystem.create_dir(posixpath.dirname(path))
    n_docs = n_tokens = 0
    schema = _to_sequence_batch(first_chunk, sequence_length).schema
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, schema
    ) as writer:
        for chunk in chain([first_chunk], chunks):
            writer.write_batch(_to_sequence_batch(chunk, sequence_length))
            n_docs += len(chunk.doc_ids)
            n_tokens += len(chunk.ids)
    yield {
        "file": [filename],
        "first_doc_id": first_chunk.doc_ids[:1],
        "n_docs": [n_docs],
        "n_tokens": [n_tokens],
    }


def _encode(encoder: Encoder, batch: pa.RecordBatch) -> _Stream:
    ids, sizes = encoder.encode(batch["text"])
    is_start = np.zeros(len(ids), bool)
    is_start[sizes_to_offsets(sizes)[:-1]] = True
    return _Stream(ids, is_start, batch["doc_id"].to_numpy())


def _rechunk_streams(streams: Iterable[_Stream], chunk_size: int) -> Iterator[_Stream]:
    """Rechunk the streams into chunks of ``chunk_size`` tokens. The last chunk may be shorter."""
    buffer = None
    for stream in streams:
        buffer = buffer.then(stream) if buffer else stream
        while len(buffer.ids) > chunk_size:
            chunk, buffer = buffer.split(chunk_size)
            yield chunk
    if buffer:
        yield buffer


def _to_sequence_batch(stream: _Stream, length: int) -> pa.RecordBatch:
    padding = (0, -len(stream.ids) % length)
    padded = {
        "input_ids": np.pad(stream.ids, padding),
        "attention_mask": np.pad(np.ones(len(stream.ids), bool), padding),
        "document_start": np.pad(stream.is_start, padding),
    }
    columns = {
        name: pa.FixedSizeListArray.from_arrays(pa.array(values), length)
        for name, values in padded.items()
    }
    starts_per_sequence = padded["document_start"].reshape(-1, length).sum(axis=1)
    return pa.record_batch(
        {**columns, "doc_ids": list_array(stream.doc_ids, starts_per_sequence)}
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for every document in a folder, using one task per shard.

    ``start`` is the document's global token offset; ``ids`` holds little-endian unsigned 32-bit integers.
    """
    manifest_df = spark.read.parquet(join_path(folder, MANIFEST))
    shards_df = manifest_df.select(
        F.concat(F.lit(_qualify_path(spark, folder) + "/"), "file").alias("uri"),
        "start",
    )
    partitioned_df = shards_df.repartition(max(manifest_df.count(), 1))
    return map_batches(
        partitioned_df,
        _read_shards,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _read_shards(batches: Batches) -> Iterator[Columns]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        offset = shard["start"]
        for stream in _read_document_chunks(shard["uri"]):
            starts = np.flatnonzero(stream.is_start)
            sizes = np.diff(starts, append=len(stream.ids))
            ids = binary_array(stream.ids.astype("<u4"), sizes)
            yield {
                "doc_id": stream.doc_ids,
                "start": offset + starts,
                "n_tokens": sizes,
                "ids": ids,
            }
            offset += len(stream.ids)


def _read_document_chunks(uri: str) -> Iterator[_Stream]:
    """Yield a shard's token ids without padding, in chunks aligned to document boundaries."""
    filesystem, path = _resolve_arrow_filesystem(uri)
    buffer = None
    with filesystem.open_input_file(path) as source:
        for batch in pa.ipc.open_stream(source):
            ids, attention_mask, is_start, doc_ids = (
                c.flatten().to_numpy(zero_copy_only=False) for c in batch.columns
            )
            stream = _Stream(ids[attention_mask], is_start[attention_mask], doc_ids)
            buffer = buffer.then(stream) if buffer else stream
            complete_docs, buffer = buffer.split(np.flatnonzero(buffer.is_start)[-1])
            yield complete_docs
    yield buffer
