"""Passages that occur more than once in a corpus, found through a run-length index.

A passage is a string of ``length`` bytes.  Sorting every suffix of a large corpus
takes many times its size, so the index samples: the anchor of a passage is the
part of half its length with the smallest hash, which equal passages have in common
wherever they stand.  Neighbouring passages mostly share an anchor and form a block,
and equal blocks under one anchor form a run.  The index stores a run once, with its
length and one sampled position, so that a text copied a million times costs no more
than one copied twice.

All passages of a run of two or more occur again.  Where an anchor has several runs,
passages of one may also occur in another: their sampled blocks are read again and
compared passage by passage.  Sixteen neighbours at a time are first ruled out by the
bytes that they all contain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terravigil.llm.shared import materialise, text_or_empty

LENGTH = 400
#: Passages that are hashed in one go; longer texts take several.
CHUNK = 1 << 17
BLOCKS = "doc_id long, row_key long, first int, last int, anchor long, content long"
#: Neighbouring passages that are ruled out together.
STEP = 16
STRETCHES = "doc_id long, row_key long, first int, copies long, core long, passages array<long>"
CUT = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
ROW = ["doc_id", "row_key"]


@lru_cache(maxsize=1)
def _constants(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte value; powers of an odd number, and their inverses."""
    base = 0x9E3779B97F4A7C15
    values = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
    powers = [np.full(size, x, np.uint64) for x in (base, pow(base, -1, 1 << 64))]
    for power in powers:
        power[0] = 1
        np.cumprod(power, out=power)
    return values, *powers


class Hashes:
    """64-bit hashes of any part of ``data``; equal parts have equal hashes."""

    def __init__(self, data: bytes, size: int):
        values, powers, self.inverses = _constants(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[np.frombuffer(data, np.uint8)] * powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._mixed((self.sums[end] - self.sums[start]) * self.inverses[start])

    def all(self, length: int) -> np.ndarray:
        """Hashes of all parts of one length."""
        sums = self.sums[length:] - self.sums[:-length]
        return self._mixed(sums * self.inverses[:len(sums)])

    @staticmethod
    def _mixed(value: np.ndarray) -> np.ndarray:
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(32)
        return value


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _pieces(texts: Iterable[str], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Groups of row number, offset and bytes, in which every passage occurs once."""
    group, size = [], 0
    for row, text in enumerate(texts):
        data = text.encode()
        for start in range(0, len(data) - length + 1, CHUNK):
            piece = data[start:start + CHUNK + length - 1]
            group.append((row, start, piece))
            size += len(piece)
            if size >= CHUNK:
                yield group
                group, size = [], 0
    if group:
        yield group


def _blocks(group: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, ...]:
    """Row number, first and last passage, anchor and content of all blocks."""
    part = length // 2
    rows, starts, data = zip(*group)
    sizes = np.array([len(piece) for piece in data])
    hashes = Hashes(b"".join(data), 2 * (CHUNK + length))
    parts = hashes.all(part)
    # The upper half ranks the parts; the lower one is the position, so the first of equals wins.
    ranked = (parts & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(parts), dtype=np.uint64)
    anchors = (_window_minima(ranked, length - part + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    passages = sizes - length + 1
    piece = np.repeat(np.arange(len(sizes)), passages)
    begins = np.cumsum(sizes) - sizes
    at = np.arange(len(piece)) + (begins - (np.cumsum(passages) - passages))[piece]
    anchor = anchors[at]
    new = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(piece) != 0)) + 1
    heads, tails = np.append(0, new), np.append(new, len(at)) - 1
    first, last, piece = at[heads], at[tails], piece[heads]
    shift = np.array(starts)[piece] - begins[piece]
    return (np.array(rows)[piece], first + shift, last + shift, parts[anchor[heads]],
            hashes.of(first, last + length))


def find_blocks(docs: DataFrame, length: int) -> DataFrame:
    """All blocks of neighbouring passages that share an anchor."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _pieces((text.as_py() for text in batch["text"]), length):
                row, first, last, anchor, content = _blocks(group, length)
                row = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(row), batch["row_key"].take(row),
                     pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)),
                     pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                    ["doc_id", "row_key", "first", "last", "anchor", "content"])

    return docs.where(F.octet_length("text") >= length).mapInArrow(tasks, BLOCKS)


def run_index(blocks: DataFrame) -> DataFrame:
    """A row per run: ``anchor``, ``content``, number of ``copies``, and one ``sample``."""
    return blocks.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(*ROW, "first", "last")).alias("sample"))


def _stretches(data: bytes, length: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Split a block where its passages' distance to the anchor is a multiple of ``STEP``.

    Yields the first passage, the hash of what all passages in such a place contain,
    and the hashes of the passages.
    """
    hashes = Hashes(data, 2 * (CHUNK + length))
    part = length // 2
    anchor = int(np.argmin(hashes.all(part)[:length - part + 1] >> np.uint64(32)))
    passages = hashes.all(length)
    steps = (anchor - np.arange(len(passages))) // STEP
    heads = np.append(0, np.flatnonzero(np.diff(steps)) + 1)
    start = anchor - steps[heads] * STEP
    cores = hashes.of(start, start - STEP + 1 + length)
    for head, tail, core in zip(heads, np.append(heads[1:], len(passages)), cores.view(np.int64)):
        yield int(head), int(core), passages[head:tail].view(np.int64)


def _read_samples(docs: DataFrame, samples: DataFrame, length: int) -> DataFrame:
    """Read sampled blocks from their documents again, as stretches of hashed passages."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                doc_id, row_key = batch["doc_id"][row].as_py(), batch["row_key"][row].as_py()
                data, found = batch["text"][row].as_py().encode(), []
                for block in batch["blocks"][row].as_py():
                    first = block["first"]
                    for head, core, passages in _stretches(data[first:block["last"] + length], length):
                        found.append((doc_id, row_key, first + head, block["copies"], core, passages))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*found), (
                        pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64())))],
                    ["doc_id", "row_key", "first", "copies", "core", "passages"])

    # Where a row is repeated, each of its copies is read.  That does no harm: its blocks
    # all lie in runs of two or more, which only serve to find the passages of others.
    wanted = samples.groupBy(*ROW).agg(F.collect_list(F.struct("first", "last", "copies")).alias("blocks"))
    return _with_row(docs, wanted, "inner").mapInArrow(tasks, STRETCHES)


def _with_row(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join what was found in a row to it; ids may be null."""
    found = found.withColumnsRenamed({name: f"found_{name}" for name in ROW})
    return docs.join(found, (docs.row_key == found.found_row_key)
                     & docs.doc_id.eqNullSafe(found.found_doc_id), how).drop(*(f"found_{name}" for name in ROW))


def repeated_passages(docs: DataFrame, length: int) -> DataFrame:
    """``first`` and ``last`` start of neighbouring passages that also start elsewhere."""
    blocks = materialise(find_blocks(docs, length), "passage-blocks")
    runs = materialise(run_index(blocks), "passage-runs")
    in_runs = blocks.join(runs.where("copies > 1").select("anchor", "content"), ["anchor", "content"])
    several = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("runs")).where("runs > 1")
    samples = runs.join(several, "anchor").select("sample.*", "copies")
    stretches = materialise(_read_samples(docs, samples, length), "passage-stretches")
    # A run's own passages are known to occur again; it only serves to find those of others.
    cores = (stretches.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.min("copies").alias("least"))
             .where("n > 1 AND least = 1").select("core"))
    passages = materialise(
        stretches.join(cores, "core").select(*ROW, "first", "copies", F.posexplode("passages").alias("at", "passage"))
        .select(*ROW, (F.col("first") + F.col("at")).alias("first"), "copies", "passage"), "passages")
    again = passages.groupBy("passage").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("passage")
    alone = passages.where("copies = 1").join(again, "passage")
    return in_runs.select(*ROW, "first", "last").union(
        alone.select(*ROW, "first", F.col("first").alias("last")))


def _cut(data: bytes, found: list[dict] | None, length: int) -> tuple[list[dict], bytes]:
    """Join touching passages to spans; returns these and the bytes outside them."""
    spans, kept, end = [], [], 0
    for first, last in sorted((block["first"], block["last"]) for block in found or ()):
        if spans and first <= end:
            end = spans[-1]["end"] = max(end, last + length)
        else:
            kept.append(data[end:first])
            end = last + length
            spans.append({"start": first, "end": end})
    return spans, b"".join([*kept, data[end:]])


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every passage of ``length`` bytes that occurs more than once, all copies included.

    Returns one row per input row: ``doc_id``, ``n_bytes`` of the text in UTF-8, the
    ``spans`` cut from it (byte offsets, the end excluded), and the ``kept`` bytes.
    A cut may fall inside a character.  Passages never cross texts, and overlapping
    ones count.  Null texts count as empty and lose nothing; repeated rows are copies
    of each other.  Other columns are ignored.
    """

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            data = [text.as_py().encode() for text in batch["text"]]
            cut = [_cut(text, found.as_py(), length) for text, found in zip(data, batch["found"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, data), pa.int64()),
                 pa.array([spans for spans, _ in cut], pa.list_(kinds)),
                 pa.array([kept for _, kept in cut], pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"])

    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"),
                       text_or_empty().alias("text"))
    # Written out first, so that the shuffles behind it are gone when the texts are shuffled.
    found = materialise(repeated_passages(docs, length).groupBy(*ROW).agg(
        F.collect_set(F.struct("first", "last")).alias("found")), "repeated-passages")
    return _with_row(docs, found, "left").select("doc_id", "text", "found").mapInArrow(tasks, CUT)
