"""Mixing text sources to target weights.

Every source is laid out as one long run of words and cut into blocks of equal
length, give or take a word.  A source gets as many slots as its target has blocks.
They are spread evenly over the mix's shards from a random phase, so that fractions
of a slot carry over to the next shard and none is lost.  A source's slots, counted
through all shards, are mapped to its blocks by a pseudorandom permutation: the first
pass uses each block once, the second once more.  Blocks and slots then meet in a
plain join on the block's number.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terravigil.llm.shared import WORD, materialise, text_or_empty

WEIGHTS = (5, 2, 1)
#: Words in the mix for each word of the sources.
VOLUME = 1.5
#: Times that the mix may use a text.
MAX_PASSES = 2
#: Words of a block at most.
BLOCK_WORDS = 128
#: Slots of a shard, give or take one for each source.
SHARD_SLOTS = 65_536
#: Words per shelf: a run of a source's documents whose positions one task counts.
SHELF_WORDS = 4_000_000

SLOTS = pa.schema([("shard", pa.int64()), ("source_no", pa.int32()), ("block", pa.int64()),
                   ("pass", pa.int32())])


def source_targets(sizes: Sequence[int], weights: Sequence[float] = WEIGHTS,
                   volume: float = VOLUME, passes: int = MAX_PASSES) -> list[float]:
    """Words to take from each source; what a full source can't give goes to the others."""
    weight = np.resize(np.asarray(weights, float), len(sizes))
    limit = passes * np.asarray(sizes, float)
    target, full = np.zeros(len(sizes)), limit == 0
    while not full.all():
        rest = volume * sum(sizes) - limit[full].sum()
        target = np.where(full, limit, weight * rest / weight[~full].sum())
        if not (target > limit).any():
            break
        full |= target > limit
    return np.minimum(target, limit).tolist()


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of ``range(size)``: a Feistel network over the next
    power of four, applied again where it leaves the range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, out = np.uint64((1 << half) - 1), index.astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        left, right = out[outside] >> np.uint64(half), out[outside] & mask
        for turn in range(4):
            mixed = (right + np.uint64(key * 4 + turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(32) & mask)
        out[outside] = left << np.uint64(half) | right
        outside = out >= size
    return out.astype(np.int64)


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words."""
    return docs.select("doc_id", "source",
                       F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"))


def place_documents(sizes: DataFrame) -> DataFrame:
    """Add ``start``: where each document begins in its source's run of words.

    A source is dealt to shelves of bounded size, so that no task counts through
    a whole source; shelves follow each other.
    """
    # One document's size is counted in its own row, so a shelf may only exceed its words by chance.
    sizes = sizes.withColumn("shelf", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.col("shelves")))
    shelves = sizes.groupBy("source_no", "shelf").agg(F.sum("size").alias("n"))
    before = Window.partitionBy("source_no").orderBy("shelf").rowsBetween(Window.unboundedPreceding, -1)
    shelves = shelves.select("source_no", "shelf", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = (Window.partitionBy("source_no", "shelf").orderBy("doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (sizes.withColumn("start", F.sum("size").over(within) - F.col("size"))
            .join(shelves, ["source_no", "shelf"])
            .withColumn("start", F.col("start") + F.col("before")).drop("shelf", "before"))


def source_slots(sizes: Sequence[int], targets: Sequence[float]) -> list[int]:
    """Slots of each source in the whole mix, by the words that its blocks really hold."""
    blocks = [-(-size // BLOCK_WORDS) for size in sizes]
    return [min(round(target * n / size), MAX_PASSES * n) if size else 0
            for size, target, n in zip(sizes, targets, blocks)]


def slots_before(shard: int, slots: int, total: int, phase: float) -> int:
    """How many of a source's ``slots`` lie in earlier shards of a mix of ``total`` slots."""
    return min(int(slots * min(shard * SHARD_SLOTS / total, 1) + phase), slots)


def draw_slots(spark, sizes: Sequence[int], targets: Sequence[float], seed: int) -> DataFrame:
    """The mix as slots: ``shard``, ``source_no``, ``block`` and ``pass``."""
    blocks, slots = [-(-size // BLOCK_WORDS) for size in sizes], source_slots(sizes, targets)
    total, phases = sum(slots), np.random.default_rng(seed).random(len(sizes)).tolist()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                shard, source = divmod(number, len(sizes))
                n = blocks[source]
                slot = np.arange(*(slots_before(at, slots[source], total, phases[source])
                                   for at in (shard, shard + 1)))
                for turn in range(MAX_PASSES):
                    own = slot[slot // n == turn] % n if n else slot[:0]
                    if len(own):
                        yield pa.RecordBatch.from_pydict({
                            "shard": np.full(len(own), shard),
                            "source_no": np.full(len(own), source, np.int32),
                            "block": permuted(own, n, (seed * 1009 + source) * MAX_PASSES + turn),
                            "pass": np.full(len(own), turn, np.int32)}, schema=SLOTS)

    # A row for each shard and source; it stands for up to SHARD_SLOTS slots.
    return (spark.range(0, -(-total // SHARD_SLOTS) * len(sizes), 1, 1 + total // 1_000_000)
            .mapInArrow(assign, "shard long, source_no int, block long, pass int"))


def block_of(word: Column) -> Column:
    """The block with a word of a source: the first ``longer`` blocks hold a word more than ``length``."""
    edge = F.col("longer") * (F.col("length") + 1)
    return F.when(word < edge, F.floor(word / (F.col("length") + 1))).otherwise(
        F.col("longer") + F.floor((word - edge) / F.col("length")))


def block_start(block: Column) -> Column:
    return block * F.col("length") + F.least(block, "longer")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, volume: float = VOLUME,
        seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Draw the mix.

    Returns the documents (``doc_id``, ``size``, ``source_size``, ``target``) and the
    pieces that the mix consists of: ``shard``, ``block``, ``pass``, and words
    ``first`` to ``last`` (exclusive) of ``doc_id``.  Sources take the weights in
    code point order, null last.  Null and empty texts have no words and no
    pieces.  Repeated rows count as often as they occur.  The same documents
    and seed give the same mix.
    """
    spark = docs.sparkSession
    sizes = materialise(document_sizes(docs), "document-sizes")
    # One number per source of the mix; sources are few, whatever their size.
    totals = sorted(((row["source"], row["n"]) for row in
                     sizes.groupBy("source").agg(F.sum("size").alias("n")).collect()),
                    key=lambda item: (item[0] is None, item[0] or ""))
    if not totals:
        totals = [(None, 0)]
    targets = source_targets([n for _, n in totals], weights, volume)
    blocks = [-(-n // BLOCK_WORDS) or 1 for _, n in totals]
    sources = spark.createDataFrame(
        [(name, no, n, target, -(-n // SHELF_WORDS) or 1, n // count or 1, n % count)
         for no, ((name, n), target, count) in enumerate(zip(totals, targets, blocks))],
        "name string, source_no int, source_size long, target double, shelves long, length long, longer long")
    sizes = sizes.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")

    first, last = F.col("start"), F.col("start") + F.col("size")
    pieces = (place_documents(sizes).where("size > 0")
              .withColumn("block", F.explode(F.sequence(block_of(first), block_of(last - 1))))
              .select("source_no", "block", "doc_id",
                      (F.greatest(first, block_start(F.col("block"))) - first).alias("first"),
                      (F.least(last, block_start(F.col("block") + 1)) - first).alias("last")))
    slots = draw_slots(spark, [n for _, n in totals], targets, seed)
    return (sizes.select("doc_id", "size", "source_size", "target"),
            pieces.join(slots.hint("merge"), ["source_no", "block"]).drop("source_no"))


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes."""
    documents, pieces = mix(docs, **options)
    taken = pieces.groupBy("doc_id").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return documents.join(taken, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: a row for each pass that takes words of a document.

    A text taken whole is unchanged; otherwise it consists of the words taken,
    in their order.  All columns of ``docs`` are kept.
    """
    _, pieces = mix(docs, **options)
    taken = (pieces.groupBy("doc_id", "pass")
             .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("_taken"),
                  F.sum(F.col("last") - F.col("first")).alias("_words")).drop("pass"))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    chosen = F.flatten(F.transform("_taken", lambda piece: F.slice(
        F.col("_all"), piece["first"].cast("int") + 1, (piece["last"] - piece["first"]).cast("int"))))
    return (docs.join(taken, "doc_id").withColumn("_all", words)
            .withColumn("text", F.when(F.col("_words") >= F.size("_all"), F.col("text"))
                        .otherwise(F.array_join(chosen, " ")))
            .select(docs.columns))
