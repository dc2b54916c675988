"""Token ids in files, stored as compressed byte planes.

Documents are written in ascending ``doc_id`` order.  Runs of whole documents
form chunks; the ids of a chunk are cut into blocks of a fixed number of ids, and
each block is transposed, so that all lowest bytes lie together, then all second
bytes, and so on.  Each plane is compressed on its own; the upper ones nearly
vanish.  A file row holds one chunk, and the columns beside the planes are the
chunk index: a reader finds a document, or a position in the whole stream of
ids, without unpacking other chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terravigil.llm.shared import text_or_empty
from terravigil.llm.tokens import tokenizer_json, word_encoder

BLOCK_IDS = 65_536
#: A chunk is closed with the document that takes it to this many ids.
CHUNK_IDS = 1_048_576

CHUNKS = pa.schema([
    ("part", pa.int32()), ("chunk", pa.int32()), ("part_start", pa.int64()),
    ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))])
CHUNKS_DDL = ("part int, chunk int, part_start long, n_ids long, doc_ids array<long>, "
              "doc_lengths array<long>, planes array<binary>")
DOCUMENTS = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "n_tokens", "ids_crc32")])


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Four compressed byte planes for each block of ids."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(np.ascontiguousarray(plane))
            for at in range(0, len(ids), BLOCK_IDS)
            for plane in ids[at:at + BLOCK_IDS].view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = [np.stack([np.frombuffer(unpack(plane), np.uint8) for plane in planes[at:at + 4]], axis=1)
              for at in range(0, len(planes), 4)]
    return np.concatenate(blocks).reshape(-1).view("<u4")


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode all documents and write their ids below ``path``.

    Each document ends with the end id; null and empty texts are that id alone.
    Repeated rows are written as often as they occur, rows without a ``doc_id``
    first.  Other columns are ignored.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer_json(tokenizer))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        part, chunk, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, encoded, size = [], [], 0

        def close() -> pa.RecordBatch:
            row = {"part": part, "chunk": chunk, "part_start": start, "n_ids": size, "doc_ids": doc_ids,
                   "doc_lengths": [len(ids) for ids in encoded],
                   "planes": to_planes(np.concatenate(encoded))}
            return pa.RecordBatch.from_pylist([row], schema=CHUNKS)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                doc_ids.append(doc_id)
                encoded.append(ids)
                size += len(ids)
                if size >= CHUNK_IDS:
                    yield close()
                    chunk, start = chunk + 1, start + size
                    doc_ids, encoded, size = [], [], 0
        if encoded:
            yield close()

    (docs.select("doc_id", text_or_empty().alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(chunks, CHUNKS_DDL)
     .write.option("compression", "none").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the chunks below ``path``, each with ``start``, the ids before it in all files."""
    chunks = spark.read.schema(CHUNKS_DDL).parquet(path)
    # One row per written part, of which there are as many as the writing job had tasks.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return chunks.join(F.broadcast(parts), "part").withColumn(
        "start", F.col("before") + F.col("part_start")).drop("before", "part_start")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Per written document its place, length and the CRC-32 of its ids, from the files."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, at, rows = from_planes(row["planes"]), 0, []
                for doc_id, length in zip(row["doc_ids"], row["doc_lengths"]):
                    rows.append({"doc_id": doc_id, "start": row["start"] + at, "n_tokens": length,
                                 "ids_crc32": crc32(ids[at:at + length])})
                    at += length
                yield pa.RecordBatch.from_pylist(rows, schema=DOCUMENTS)

    return (read_tokens(spark, path).select("start", "doc_ids", "doc_lengths", "planes")
            .mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long"))
