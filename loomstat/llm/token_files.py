"""Tokenised documents as Arrow files of equal-length sequences with random access.

A dataset is a folder of shards. Each shard has two Arrow IPC files:

* ``<shard>.tokens.arrow``: record batches with the columns ``input_ids``, a fixed-size list
  of ``sequence_length`` unsigned integers (16 bits where the vocabulary allows), and
  ``mask``, a fixed-size list of booleans that is false on the padding of the last sequence.
  Uncompressed, so a memory-mapped sequence is a slice of the file.
* ``<shard>.documents.arrow``: doc_id and n_tokens of every document, in order.

Documents ascend by doc_id within a shard and from shard to shard. Every task writes its own
shard under a name of its own and reports it; a repeated task writes another one, and the
manifest names those that count.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.tokens import encoder, tokenizer_path
from loomstat.session import shared_dir

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
SHARD_DOCUMENTS = 25_000


def _filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a folder named by a path or a URI (file, hdfs, s3, gs)."""
    local = re.fullmatch(r"(?:file:/*)?/(.*)", uri)
    return (pafs.LocalFileSystem(), f"/{local[1]}") if local else pafs.FileSystem.from_uri(uri)


class _SequenceWriter:
    """Cuts a stream of ids into sequences and writes them in batches."""

    def __init__(self, sink, length: int, kind: np.dtype):
        self.length, self.kind = length, kind
        fields = [("input_ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))]
        self.schema = pa.schema(fields)
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.held: list[np.ndarray] = []
        self.size = 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.kind))
        self.size += len(ids)
        if self.size >= self.length * BATCH_SEQUENCES:
            flat = np.concatenate(self.held)
            full = len(flat) // self.length * self.length
            self._write(flat[:full], full)
            self.held, self.size = [flat[full:]], len(flat) - full

    def _write(self, flat: np.ndarray, valid: int) -> None:
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length)
                 for values in (flat, np.arange(len(flat)) < valid)]
        self.writer.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        if self.size:
            flat = np.concatenate(self.held)
            self._write(np.append(flat, np.zeros(-len(flat) % self.length, self.kind)), len(flat))
        self.writer.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                      sequence_length: int = SEQUENCE_LENGTH, shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """Encode every whole text, append ``end_id``, and write the ids in ascending doc_id order.

    ``folder`` must be reachable from every executor. A null text counts as empty; rows
    without doc_id come first; repeated doc_ids are all written. Returns the manifest, one
    row per shard in order: shard, start (ids in all earlier shards), n_tokens, n_documents.
    An empty table writes no shard.
    """
    shards = max(1, -(-docs.count() // shard_documents))

    def write(batches):
        fs, root = _filesystem(folder)
        fs.create_dir(root, recursive=True)
        encode, end = encoder(tokenizer), np.array([end_id], np.uint32)
        kind = np.dtype(np.uint16 if max(encode.vocabulary_size() - 1, end_id) < 2**16 else np.uint32)
        shard, counts, ids, writer = uuid.uuid4().hex, [], [], None
        for batch in batches:
            if writer is None and len(batch):
                sink = fs.open_output_stream(f"{root}/{shard}.tokens.arrow")
                writer = _SequenceWriter(sink, sequence_length, kind)
            for found in encode.encode_batch(batch):
                found = np.concatenate([found, end])
                counts.append(len(found))
                writer.add(found)
            ids.append(batch["doc_id"])
        if writer is None:
            return
        writer.close()
        sink.close()
        index = pa.table({"doc_id": pa.chunked_array(ids), "n_tokens": pa.array(counts, pa.int64())})
        with fs.open_output_stream(f"{root}/{shard}.documents.arrow") as out, pa.ipc.new_file(out, index.schema) as file:
            file.write_table(index, max_chunksize=100_000)
        first = index["doc_id"][0].as_py()
        yield pa.RecordBatch.from_pydict({"shard": [shard], "first": pa.array([first], pa.int64()),
                                          "n_tokens": [sum(counts)], "n_documents": [len(counts)]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    dealt = rows.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    # One row per shard comes to the driver; it fixes which attempt of every task counts.
    found = dealt.mapInArrow(write, "shard string, first long, n_tokens long, n_documents long").toArrow()
    found = found.sort_by([("first", "ascending")]) if not found["first"].null_count else pa.concat_tables(
        [found.filter(found["first"].is_null()), found.filter(found["first"].is_valid()).sort_by("first")])
    totals = found["n_tokens"].to_numpy()
    manifest = found.drop_columns(["first"]).append_column("start", pa.array(np.cumsum(totals) - totals))
    return docs.sparkSession.createDataFrame(manifest.select(["shard", "start", "n_tokens", "n_documents"]))


def open_sequences(folder: str, shard: str) -> pa.ipc.RecordBatchFileReader:
    """Random access to a shard's sequences; a local file is memory-mapped, not read."""
    fs, root = _filesystem(folder)
    path = f"{root}/{shard}.tokens.arrow"
    return pa.ipc.open_file(pa.memory_map(path) if isinstance(fs, pafs.LocalFileSystem) else fs.open_input_file(path))


def _documents(folder: str, shard: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids) of every document of a shard, reading batch by batch."""
    fs, root = _filesystem(folder)
    reader = open_sequences(folder, shard)
    batches = (reader.get_batch(k) for k in range(reader.num_record_batches))
    held = np.empty(0, np.uint32)
    with fs.open_input_file(f"{root}/{shard}.documents.arrow") as source:
        index = pa.ipc.open_file(source)
        for k in range(index.num_record_batches):
            part = index.get_batch(k)
            for doc_id, n in zip(part["doc_id"].to_pylist(), part["n_tokens"].to_pylist()):
                if len(held) < n:
                    parts, size = [held], len(held)
                    while size < n:
                        parts.append(next(batches)["input_ids"].flatten().to_numpy())
                        size += len(parts[-1])
                    held = np.concatenate(parts)
                yield doc_id, held[:n]
                held = held[n:]


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """What the files hold, one row per document: doc_id, start (ids of all documents before
    it), n_tokens, ids_crc32 (of the ids as little-endian unsigned 32-bit integers)."""

    def read(batches):
        for batch in batches:
            for shard, at in zip(batch["shard"].to_pylist(), batch["start"].to_pylist()):
                rows = []
                for doc_id, ids in _documents(folder, shard):
                    rows.append((doc_id, at, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    at += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One task per shard: the manifest's rows are few and cheap, the files behind them are not.
    dealt = manifest.select("shard", "start").repartition(max(1, manifest.count()))
    return dealt.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the ``documents`` table as token files and return what the files hold.

    The files stay in ``folder`` (default: a new one under the shared checkpoint folder).
    """
    folder = folder or shared_dir(spark, "token-files")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return read_token_files(write_token_files(docs, folder, tokenizer_path("byte_bpe_50k.json")), folder)
