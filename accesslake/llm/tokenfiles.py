"""Token files: documents as token ids, each id in the fewest bits its vocabulary needs.

A file holds the ids of consecutive documents in blocks of BLOCK ids, each packed on
its own and starting on a byte, then an index: the documents' ids and starts, and the
byte at which each block begins. Any range of ids is read by unpacking only the blocks
that it touches, with numpy.

Layout, little-endian: blocks; doc_ids int64[docs]; doc_id known uint8[docs]; first id
of each document int64[docs + 1]; first byte of each block int64[blocks + 1]; then
FOOTER: bits, docs, blocks as int64 and the eight bytes of MAGIC.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslake.llm.tokens import encoder, tokenizer_file

BLOCK = 65_536
MAGIC = b"TOKBITS1"
FOOTER = struct.Struct("<qqq8s")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids of `bits` bits each, lowest bit first, padded to a whole byte."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(spread[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first `count` ids of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype(np.uint32)
    spread = np.zeros((count, 32), np.uint8)
    spread[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(-1, bits)
    return np.packbits(spread, axis=1, bitorder="little").view("<u4").ravel()


class TokenFileWriter:
    """Writes documents in the order they are added; holds one block and the index."""

    def __init__(self, stream, vocabulary_size: int):
        self.stream = stream
        self.bits = max(vocabulary_size - 1, 1).bit_length()
        self.doc_ids: list[int | None] = []
        self.starts, self.offsets = [0], [0]
        self.waiting: list[np.ndarray] = []
        self.held = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.starts.append(self.starts[-1] + len(ids))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK:
            self._write_blocks(self.held - self.held % BLOCK)

    def _write_blocks(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        for i in range(0, count, BLOCK):
            block = pack(ids[i : min(i + BLOCK, count)], self.bits)
            self.stream.write(block)
            self.offsets.append(self.offsets[-1] + len(block))
        self.waiting, self.held = [ids[count:].copy()], len(ids) - count

    def close(self) -> None:
        self._write_blocks(self.held)
        known = [i is not None for i in self.doc_ids]
        self.stream.write(np.array([i or 0 for i in self.doc_ids], "<i8").tobytes() + np.array(known, np.uint8).tobytes())
        self.stream.write(np.array(self.starts, "<i8").tobytes() + np.array(self.offsets, "<i8").tobytes())
        self.stream.write(FOOTER.pack(self.bits, len(known), len(self.offsets) - 1, MAGIC))
        self.stream.close()


class TokenFile:
    """Reads a token file by document or by range of ids."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        end = file.size() - FOOTER.size
        self.bits, docs, blocks, magic = FOOTER.unpack(self._read(end, FOOTER.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        size = 17 * docs + 8 + 8 * (blocks + 1)
        index = self._read(end - size, size)
        known = np.frombuffer(index, np.uint8, docs, 8 * docs)
        ids = np.frombuffer(index, "<i8", docs).tolist()
        self.doc_ids = [i if k else None for i, k in zip(ids, known)]
        self.starts = np.frombuffer(index, "<i8", docs + 1, 9 * docs)
        self.offsets = np.frombuffer(index, "<i8", blocks + 1, 17 * docs + 8)

    def _read(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids from `start` up to `end`, counted over the whole file."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (end - 1) // BLOCK
        data = self._read(int(self.offsets[first]), int(self.offsets[last + 1] - self.offsets[first]))
        parts = []
        for block in range(first, last + 1):
            count = min(BLOCK, int(self.starts[-1]) - block * BLOCK)
            a, b = self.offsets[block : block + 2] - self.offsets[first]
            parts.append(unpack(data[a:b], self.bits, count))
        return np.concatenate(parts)[start - first * BLOCK : end - first * BLOCK]

    def documents(self, at_once: int = 64 * BLOCK) -> Iterator[tuple[int | None, np.ndarray]]:
        """(doc_id, ids) of each document in order, reading about `at_once` ids a time."""
        i = 0
        while i < len(self.doc_ids):
            j = max(int(np.searchsorted(self.starts, self.starts[i] + at_once, "right")) - 1, i + 1)
            ids, base = self.ids(int(self.starts[i]), int(self.starts[j])), self.starts[i]
            for k in range(i, j):
                yield self.doc_ids[k], ids[self.starts[k] - base : self.starts[k + 1] - base]
            i = j


def _open(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri)


def write_token_files(docs: DataFrame, folder: str, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """Encode (doc_id, text), end each document with `end_id`, and write token files
    below `folder` (a URI that all executors reach) in ascending order of doc_id.

    Returns the manifest, also written to `folder`/manifest: (part, file, docs, ids).
    Only files it names count; a task that ran twice leaves one more, unnamed file.
    Rows with equal ids follow each other by the hash of their text, NULL ids come
    first, and NULL texts count as empty. Other columns are ignored.
    """
    path = tokenizer or tokenizer_file()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, part = encoder(path), None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                part, name = batch.column(2)[0].as_py(), f"{batch.column(2)[0].as_py():06d}-{uuid.uuid4().hex}.tok"
                store, at = _open(f"{folder}/{name}")
                store.create_dir(at.rpartition("/")[0], recursive=True)
                writer = TokenFileWriter(store.open_output_stream(at), encode.size)
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode.documents(batch.column(1))):
                writer.add(doc_id, np.append(ids, np.uint32(end_id)))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "docs": len(writer.doc_ids), "ids": writer.starts[-1]}])

    order = ["doc_id", F.xxhash64("text")]
    manifest = (
        docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id().cast("long"))
        .mapInArrow(write, "part long, file string, docs long, ids long")
    )
    manifest.write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the token files below
    `folder`: start counts the ids of all documents before it, ids_crc32 is the CRC-32
    of its ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, at = _open(f"{folder}/{row['file']}")
                with store.open_input_file(at) as file:
                    start, rows = row["start"], []
                    for doc_id, ids in TokenFile(file).documents():
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    manifest = spark.read.parquet(f"{folder}/manifest")
    # One row per file: the running sum is over the list of files, not over documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    return files.repartition(max(manifest.count(), 1), "part").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
