"""Token ids in length-delimited binary files, with a separate offset index for shuffled reads.

A file is a sequence of frames, all integers little-endian:

    length of the record     8 bytes
    checksum of the length   4 bytes
    record                   ``length`` bytes
    checksum of the record   4 bytes
    line feed                1 byte

A record holds the bytes per id (1 byte), whether the document has a key (1
byte), the key (8 bytes, signed), and the ids. Checksums are CRC-32, rotated
and shifted by a constant ("masked"), so that a checksum stored inside other
checksummed data does not weaken the outer one.

The frames are written by Spark's own file writer: its commit protocol leaves
one whole copy of each file even if tasks fail or run twice, on any file
system that Spark can write to. Files follow one another in the order of keys.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubstar.llm.batches import slices, text_column
from hubstar.llm.tokens import encoder, share_tokenizer, tokenizer_path
from hubstar.session import work_dir

#: Text per file, which one task reads whole.
FILE_BYTES = 16 << 20

_HEAD, _RECORD = struct.Struct("<QI"), struct.Struct("<BBq")
_SUM = struct.Struct("<I")


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits plus a constant."""
    crc = crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(key: int | None, ids: np.ndarray) -> bytes:
    """One document's frame, without the closing line feed."""
    record = _RECORD.pack(ids.itemsize, key is not None, key or 0) + ids.tobytes()
    length = struct.pack("<Q", len(record))
    return length + _SUM.pack(masked_crc(length)) + record + _SUM.pack(masked_crc(record))


def parse(data: bytes, at: int = 0) -> Iterator[tuple[int, int, int | None, np.ndarray]]:
    """(offset, size, key, ids) of each frame from ``at`` on; a damaged frame raises ValueError."""
    while at < len(data):
        if at + _HEAD.size > len(data):
            raise ValueError(f"cut off at byte {at}")
        length, check = _HEAD.unpack_from(data, at)
        first = at + _HEAD.size
        end = first + length + _SUM.size + 1
        if masked_crc(data[at:at + 8]) != check or end > len(data):
            raise ValueError(f"damaged length at byte {at}")
        record = data[first:first + length]
        if masked_crc(record) != _SUM.unpack_from(data, first + length)[0] or data[end - 1] != 10:
            raise ValueError(f"damaged record at byte {at}")
        width, has_key, key = _RECORD.unpack_from(record)
        yield at, end - at, key if has_key else None, np.frombuffer(record, f"<u{width}", offset=_RECORD.size)
        at = end


def write_records(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id",
                  text: str = "text", file_bytes: int = FILE_BYTES) -> None:
    """Encode every document, close it with ``end_id`` and write the frames to ``path`` in the order of ``key``.

    ``key`` is an integer column; null keys come first, equal keys follow one
    another. A null text gives the end id alone. Other columns are left out. An
    empty table gives no records.
    """
    spark = docs.sparkSession
    definition = share_tokenizer(spark, tokenizer)
    rows = docs.select(docs[key].cast("long").alias("key"), text_column(docs, text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = encoder(definition).encode(batch.column("text").to_pylist())
            frames = [frame(k, np.append(x, x.dtype.type(end_id)))
                      for k, x in zip(batch.column("key").to_pylist(), ids, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    ordered = rows.repartitionByRange(total // file_bytes + 1, "key").sortWithinPartitions("key")
    ordered.mapInArrow(encode, "frame binary").select(F.col("frame").cast("string")).write.text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path``: part (the file's place), file, offset, size, key, start, n_tokens, ids.

    start counts the tokens before the record within its file. ids are
    little-endian unsigned 32-bit integers. Damaged files raise an error.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows, size, start = [], 0, 0
                for offset, length, key, ids in parse(memoryview(content.as_buffer())):
                    rows.append((file.as_py(), offset, length, key, start, len(ids), ids.astype("<u4").tobytes()))
                    start += len(ids)
                    size += length
                    if size >= 4 << 20:
                        yield table(rows)
                        rows, size = [], 0
                if rows:
                    yield table(rows)

    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["file", "offset", "size", "key", "start", "n_tokens", "ids"]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    records = files.mapInArrow(
        unpack, "file string, offset long, size long, key long, start long, n_tokens long, ids binary")
    return records.select(F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("long").alias("part"), *names)


def write_index(spark: SparkSession, path: str, index: str) -> DataFrame:
    """Write the offset index of the records under ``path`` as a Parquet table and return it.

    One row per record: where its frame lies (file, offset, size), its key, its
    first token's place among all records, n_tokens, and the CRC-32 of its ids.
    A shuffled reader sorts these rows at random and fetches the frames one by
    one. The files' checksums are verified on the way.
    """
    folder = work_dir(spark, "record-places")
    read_records(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids").write.parquet(folder)
    places = spark.read.parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = places.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).select(
        "part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    places.join(files, "part").withColumn("start", F.col("start") + F.col("base")).drop("base").write.parquet(index)
    return spark.read.parquet(index)


def document_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids as binary records and report what the files hold, one row per document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = work_dir(spark, "token-records")
    write_records(docs, path, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return write_index(spark, path, work_dir(spark, "token-index")).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32", "file", "offset", "size")
