"""Token-id files with a fixed number of bits per id.

A file holds, in this order: the ids of its documents, packed in blocks of
``BLOCK`` ids that start on a byte; the offset of every block (unsigned 64-bit);
for every document its id (signed 64-bit), whether it has one (a byte), and
its number of ids (unsigned 64-bit); and a trailer of five unsigned 64-bit
integers: bits per id, number of ids, of blocks, of documents, and ``MAGIC``.
Each id takes the fewest bits that hold the vocabulary's largest id, lowest bit
first, so a block unpacks with a few numpy calls, and any id can be read alone.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import new_folder, stored
from .tokens import vocabulary_size, word_encoder

BLOCK = 1 << 16
MAGIC = 0x544F4B42495453


def pack(ids: np.ndarray, bits: int) -> bytes:
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    places = np.arange(bits, dtype=np.uint32)
    return np.packbits(((ids[:, None] >> places) & 1).astype(np.uint8), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype("<u4")
    flat = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return (flat.astype("<u4") << np.arange(bits, dtype=np.uint32)).sum(1, dtype=np.uint32).astype("<u4")


def location(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


class TokenWriter:
    """Writes one file; memory holds one block and the documents' lengths."""

    def __init__(self, sink, bits: int):
        self.sink, self.bits, self.at = sink, bits, 0
        self.rest, self.offsets, self.names, self.counts = np.empty(0, "<u4"), [], [], []

    def _block(self, ids: np.ndarray) -> None:
        self.offsets.append(self.at)
        data = pack(ids, self.bits)
        self.at += len(data)
        self.sink.write(data)

    def add(self, name: int | None, ids: np.ndarray) -> None:
        self.names.append(name)
        self.counts.append(len(ids))
        self.rest = np.concatenate([self.rest, ids]) if len(self.rest) else ids
        while len(self.rest) >= BLOCK:
            self._block(self.rest[:BLOCK])
            self.rest = self.rest[BLOCK:]

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        self.sink.write(np.array(self.offsets, "<u8").tobytes())
        self.sink.write(np.array([n or 0 for n in self.names], "<i8").tobytes())
        self.sink.write(np.array([n is not None for n in self.names], np.uint8).tobytes())
        self.sink.write(np.array(self.counts, "<u8").tobytes())
        self.sink.write(np.array([self.bits, sum(self.counts), len(self.offsets), len(self.names), MAGIC], "<u8").tobytes())
        self.sink.close()


class TokenReader:
    """Reads ids anywhere in a file without reading what lies before them."""

    def __init__(self, uri: str):
        files, path = location(uri)
        self.file = files.open_input_file(path)
        size = self.file.size()
        self.bits, self.n_ids, blocks, docs, magic = map(int, np.frombuffer(self.file.read_at(40, size - 40), "<u8"))
        if magic != MAGIC:
            raise ValueError(f"{uri} is no token file, or is cut off")
        index = self.file.read_at(8 * blocks + 17 * docs, size - 40 - 8 * blocks - 17 * docs)
        self.offsets = np.frombuffer(index, "<u8", blocks)
        named = np.frombuffer(index, np.uint8, docs, 8 * blocks + 8 * docs).astype(bool)
        names = np.frombuffer(index, "<i8", docs, 8 * blocks)
        self.names = [int(n) if ok else None for n, ok in zip(names, named)]
        self.counts = np.frombuffer(index, "<u8", docs, 8 * blocks + 9 * docs).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` (included) to ``stop`` of the file."""
        first, out = start // BLOCK, []
        for k in range(first, -(-stop // BLOCK)):
            count = min(BLOCK, self.n_ids - k * BLOCK)
            out.append(unpack(self.file.read_at(-(-count * self.bits // 8), int(self.offsets[k])), self.bits, count))
        return np.concatenate(out)[start - first * BLOCK:stop - first * BLOCK] if out else np.empty(0, "<u4")

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, start in the file and ids, in order; reads about a megabyte of ids at a time."""
        starts = np.concatenate([[0], np.cumsum(self.counts)])
        at, held = 0, np.empty(0, "<u4")
        for name, start, stop in zip(self.names, starts[:-1].tolist(), starts[1:].tolist()):
            if stop > at + len(held):
                at, held = start, self.ids(start, min(max(stop, start + 4 * BLOCK), self.n_ids))
            yield name, start, held[start - at:stop - at]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write all documents in ascending ``doc_id`` order; one row per file: ``file``, ``number``, ``n_ids``.

    Every document's ids end with ``end_id``.  A null text is empty.  Rows
    without ``doc_id`` come first; rows that repeat one follow each other, by
    text.  A task writes under a name of its own and renames the finished file,
    so a repeated or speculative task leaves one whole file.
    """
    folder = new_folder(docs.sparkSession, "tokens")
    bits = max(1, (max(vocabulary_size(tokenizer) - 1, end_id)).bit_length())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId()
        files, base = location(folder)
        files.create_dir(base)
        target = f"{base}/part-{number:06d}.tokens"
        part = f"{target}.{uuid.uuid4().hex}"
        writer, encoder, end = TokenWriter(files.open_output_stream(part), bits), word_encoder(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.iloc[at:at + 500]
                for name, ids in zip(some.doc_id, encoder.encode(some.text.tolist())):
                    writer.add(None if pd.isna(name) else int(name), np.frombuffer(ids + end, "<u4"))
        writer.close()
        files.move(part, target)
        yield pd.DataFrame({"file": [f"{folder}/part-{number:06d}.tokens"], "number": [number], "n_ids": [sum(writer.counts)]})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return stored(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                  .mapInPandas(run, "file string, number int, n_ids long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``, read from the files."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, before in zip(batch.file, batch.before):
                out = [(name, before + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                       for name, start, ids in TokenReader(uri).documents()]
                frame = pd.DataFrame(out, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                yield frame.astype({"doc_id": "Int64"})

    # One row per file: the running total is over file names, not documents.
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (files.select("file", before.alias("before")).repartition(max(1, files.count()))
            .mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))
