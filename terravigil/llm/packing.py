"""Packing documents into training sequences of a fixed number of tokens.

Each Spark task packs the documents it reads, so nothing is shuffled.  Whole
windows are cut off long documents; what remains is placed online by the
sum-of-squares rule: an array counts the partly filled windows at each fill
level, and a piece goes where the sum of the squared counts grows least.  That
keeps windows of all levels at hand, so later pieces nearly always find one that
they fill exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from terravigil.llm.shared import text_or_empty
from terravigil.llm.tokens import tokenizer_json, word_encoder

WINDOW = 4096
#: Share of a window that may stay empty when a task ends; emptier ones are poured together.
SLACK = 0.005

PIECES = pa.schema([(name, pa.int64()) for name in (
    "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])


class WindowPacker:
    """Places pieces ``(doc_id, start, ids, doc_tokens)`` into windows."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.counts = np.zeros(window + 1, dtype=np.int64)
        self.open: dict[int, list[list[tuple]]] = {}

    def level_for(self, size: int) -> int:
        """The fill level whose windows should take a piece of ``size``; 0 opens a new one."""
        before, after = self.counts[:self.window - size + 1], self.counts[size:]
        growth = 2 * (after - before) + 2
        growth[-1] -= 2 * after[-1] + 1  # a full window is closed and no longer counts
        growth[0] = 2 * after[0] + 1
        growth[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return int(len(growth) - 1 - np.argmin(growth[::-1]))  # of equals, the fullest

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Place a document; yields the windows that became full."""
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            yield [(doc_id, start, ids[start:start + self.window], len(ids))]
        size = len(ids) - whole
        if size:
            level = self.level_for(size)
            pieces = []
            if level:
                pieces = self.open[level].pop()
                self.counts[level] -= 1
            pieces.append((doc_id, whole, ids[whole:], len(ids)))
            if level + size == self.window:
                yield pieces
            else:
                self.open.setdefault(level + size, []).append(pieces)
                self.counts[level + size] += 1

    def finish(self) -> Iterator[list[tuple]]:
        """Close the remaining windows.

        Nearly full ones stay as they are.  The others are poured together and
        cut where a window ends; the last, partial one is cut into lengths that
        are powers of two, which need no padding.
        """
        rest = []
        for level, windows in sorted(self.open.items(), reverse=True):
            for pieces in windows:
                if level >= self.window * (1 - SLACK):
                    yield pieces
                else:
                    rest.extend(pieces)
        left = sum(len(ids) for _, _, ids, _ in rest)
        room, pieces = 0, []
        for doc_id, start, ids, doc_tokens in rest:
            while len(ids):
                if not room:
                    room = self.window if left >= self.window else 1 << (left.bit_length() - 1)
                part, ids = ids[:room], ids[room:]
                pieces.append((doc_id, start, part, doc_tokens))
                start, room, left = start + len(part), room - len(part), left - len(part)
                if not room:
                    yield pieces
                    pieces = []


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pack all documents; returns one row per piece of a document.

    ``start`` counts the document's ids before the piece, ``sequence_id`` and
    ``offset`` say where it lies, ``ids_crc32`` is the checksum of its ids as
    little-endian 32-bit integers, and ``doc_tokens`` is the document's length
    with its end id.  Null and empty texts are a lone end id.  Repeated rows are
    packed as often as they occur.  Other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(definition.value), WindowPacker(window)
        sequence = TaskContext.get().partitionId() << 36

        def placed(windows: Iterator[list[tuple]]) -> Iterator[dict]:
            nonlocal sequence
            for pieces in windows:
                offset = 0
                for doc_id, start, ids, doc_tokens in pieces:
                    yield {"doc_id": doc_id, "start": start, "length": len(ids),
                           "ids_crc32": crc32(ids), "doc_tokens": doc_tokens,
                           "sequence_id": sequence, "offset": offset}
                    offset += len(ids)
                sequence += 1

        for batch in batches:
            rows = []
            doc_ids, texts = (column.to_pylist() for column in batch.columns)
            for doc_id, ids in zip(doc_ids, encoder.encode(texts)):
                rows.extend(placed(packer.add(doc_id, ids)))
            yield pa.RecordBatch.from_pylist(rows, schema=PIECES)
        yield pa.RecordBatch.from_pylist(list(placed(packer.finish())), schema=PIECES)

    return docs.select("doc_id", text_or_empty()).mapInArrow(
        pack_task, ", ".join(f"{field.name} long" for field in PIECES))
