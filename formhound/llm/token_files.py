"""Token ids in binary files that give back single documents.

A file is a row of independent Zstandard frames, one for each document, each with a content checksum. After
them come a skippable frame that holds the document ids and a last skippable frame, the seek table of the
public seekable Zstandard layout: compressed size, original size and a 32-bit xxHash64 checksum of every
frame, then their number, a flag byte and a magic number. Any Zstandard tool can unpack the whole file; a
reader that wants some documents reads the file's end, then only their frames.

Files are written by tasks through ``pyarrow.fs``, so the folder must be one that every executor reaches.
A task that runs again writes a new file; the returned list names only the files of tasks that ended well.

Rows and columns: a NULL text is an empty document, which still gets its end id. A NULL document id is
stored as the smallest 64-bit integer and comes first. Rows that repeat an id are all kept, in any order
among themselves. An empty table gives no file. Columns other than the two named ones are not read.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formhound.llm.batches import slices, texts, tokenizer_file
from formhound.llm.tokens import text_encoder
from formhound.session import scratch_path

# Numbers that the seekable layout fixes: a skippable frame's magic, the table's own magic, the footer's magic
# and the flag for checksums. The frame of document ids uses another magic of the skippable range.
TABLE_MAGIC, FOOTER_MAGIC, HAS_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
IDS_MAGIC = 0x184D2A51
NULL_ID = -(2**63)

_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])


class TokenFileWriter:
    """Writes documents' ids, given as little-endian unsigned 32-bit integers, to an open binary file."""

    def __init__(self, out, level: int = 3):
        self.out, self.ids, self.entries = out, [], []
        self.packer = zstandard.ZstdCompressor(level=level, write_checksum=True, write_content_size=True)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.packer.compress(ids)
        self.out.write(frame)
        self.ids.append(NULL_ID if doc_id is None else doc_id)
        self.entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))

    def finish(self) -> None:
        ids = np.array(self.ids, "<i8").tobytes()
        self.out.write(struct.pack("<II", IDS_MAGIC, len(ids)) + ids)
        table = np.array([*self.entries, (len(ids) + 8, 0, 0)], _ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self.entries) + 1, HAS_CHECKSUMS, FOOTER_MAGIC)
        self.out.write(struct.pack("<II", TABLE_MAGIC, len(table) + len(footer)) + table + footer)


class TokenFileReader:
    """Reads single documents of a file made by ``TokenFileWriter``; only requested frames are unpacked."""

    def __init__(self, source):
        self.source = source
        size = source.seek(0, io.SEEK_END) or source.tell()
        frames, flags, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != FOOTER_MAGIC or not flags & HAS_CHECKSUMS:
            raise ValueError("not a token file: its seek table is missing")
        table = np.frombuffer(self._read(size - 9 - 12 * frames, 12 * frames), _ENTRY)
        starts = np.concatenate([[0], np.cumsum(table["packed"].astype(np.int64))])
        self.doc_ids = np.frombuffer(self._read(int(starts[-2]) + 8, int(table["packed"][-1]) - 8), "<i8")
        self.entries, self.starts = table[:-1], starts
        self.unpacker = zstandard.ZstdDecompressor()

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def __len__(self) -> int:
        return len(self.entries)

    def document(self, place: int) -> bytes:
        """The ids of the document at ``place``, checked against the seek table."""
        entry = self.entries[place]
        ids = self.unpacker.decompress(self._read(int(self.starts[place]), int(entry["packed"])))
        if len(ids) != entry["size"] or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != entry["check"]:
            raise ValueError(f"document {place} does not match its checksum")
        return ids

    def find(self, doc_id: int) -> list[int]:
        """Places of the documents with this id; ids ascend within a file."""
        first, last = np.searchsorted(self.doc_ids, [doc_id, doc_id], "left"), None
        last = np.searchsorted(self.doc_ids, doc_id, "right")
        return list(range(int(first[0]), int(last)))


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int, *, id_col: str = "doc_id",
                      text_col: str = "text", files: int | None = None) -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids in ascending order of ``id_col``.

    Returns one row per file: ``file`` (its place in the order), ``path``, ``documents`` and ``tokens``.
    """
    spark = documents.sparkSession
    where, folder_path = fs.FileSystem.from_uri(folder)
    where.create_dir(folder_path, recursive=True)
    end = np.array([end_id], "<u4").tobytes()
    count = files or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer)
        out = writer = None
        tokens = 0
        for batch in slices(batches, "text"):
            if writer is None:
                place = batch.column("file")[0].as_py()
                path = f"{folder.rstrip('/')}/tokens-{place:06d}-{uuid.uuid4().hex[:8]}.zst"
                target, target_path = fs.FileSystem.from_uri(path)
                out = target.open_output_stream(target_path, compression=None)
                writer = TokenFileWriter(out)
            for doc_id, ids in zip(batch.column("id").to_pylist(), encode(texts(batch, "text"))):
                writer.add(doc_id, ids + end)
                tokens += len(ids) // 4 + 1
        if writer:
            writer.finish()
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [place], "path": [path], "documents": [len(writer.ids)],
                                              "tokens": [tokens]}, schema)

    schema = pa.schema([("file", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())])
    ordered = (documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange(count, "id").sortWithinPartitions("id")
               .withColumn("file", F.spark_partition_id()))
    listed = ordered.mapInArrow(write, "file int, path string, documents long, tokens long")
    # The list has one short row for each file, so it is stored in one piece.
    listed.repartition(1).write.parquet(f"{folder.rstrip('/')}/files.parquet")
    return spark.read.parquet(f"{folder.rstrip('/')}/files.parquet")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (binary)."""
    # One row per file: this window orders files, not documents.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                source, source_path = fs.FileSystem.from_uri(path)
                with source.open_input_file(source_path) as stream:
                    reader, rows, held = TokenFileReader(stream), [], 0
                    for place, doc_id in enumerate(reader.doc_ids.tolist()):
                        ids = reader.document(place)
                        rows.append((None if doc_id == NULL_ID else doc_id, start, ids))
                        start, held = start + len(ids) // 4, held + len(ids)
                        if held > 4_000_000 or place == len(reader) - 1:
                            yield pa.RecordBatch.from_arrays([pa.array(x, t.type) for x, t in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
    count = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(count, "path").mapInArrow(read, "doc_id long, start long, ids binary")


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the document table's token ids to files and describe each document as read back from them."""
    files = write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), scratch_path(spark, "token-files"),
                              tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
