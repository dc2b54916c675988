"""Ranked lexical search over a term-partitioned index.

The index keeps, for each block of documents, a posting list per term.  Terms are
dealt to a few successive owners by how common they are.  Items travel in bundles:
a bundle visits the owners in turn, carrying for each item the documents met so far
with their scores, and every owner adds what its terms contribute.  The rarest
terms come first, so a bundle stays light until the last owner, who has the common
words and picks the best documents at once instead of passing them on.

Documents are searched in blocks, each on its own, so that no posting list and no
bundle grows with the corpus.  Contributions are whole numbers, which makes scores
exact and the same in any order.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terravigil.llm.shared import REMEMBERED_WORDS, materialise

#: One term: a run of ASCII letters and digits and of anything beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The same for bytes of UTF-8: ASCII letters in lower case, what ends a term as a space.
TERM_BYTES = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).translate(
    bytes.maketrans(UPPER.encode(), LOWER.encode()))
FOUND = 50
#: Documents in a block, at most.
BLOCK_DOCUMENTS = 10_000
#: Items in a bundle, about.
BUNDLE_ITEMS = 256
#: An owner holds the terms that occur in at most this share of the documents, and in more
#: than the owner before it.
OWNER_SHARES = (1 / 32, 1 / 8, 1.0)
#: Bits of the filter that keeps terms which no item asks for out of the index.
FILTER_BITS = 2**22

INDEX = "block long, term string, places binary, counts binary, documents long, total long"
CARRIED = "bundle long, block long, item_id long, places binary, scores binary"


def terms_of(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(TERM), F.lit(0))


class Asked(dict):
    """Whether an item may ask for a term, by a filter of fixed size without false negatives."""

    def __init__(self, bits: np.ndarray):
        super().__init__()
        self.bits = bits

    def __missing__(self, term: bytes) -> bool:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        place = xxhash.xxh64_intdigest(term, 42) % FILTER_BITS
        found = self[term] = bool(self.bits[place >> 3] >> (place & 7) & 1)
        return found


def term_filter(asked: DataFrame) -> np.ndarray:
    """The filter's bits; ``asked`` has a column ``term``."""
    place = F.pmod(F.xxhash64("term"), F.lit(FILTER_BITS))
    rows = (asked.select((place / 8).cast("int").alias("byte"), F.pow(F.lit(2), place % 8).cast("int").alias("bit"))
            .groupBy("byte").agg(F.bit_or("bit").alias("bits")).collect())
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows:
        bits[row.byte] = row.bits
    return bits


def build_index(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """Posting lists by block and term, written once.

    ``places`` are the documents' numbers within their block, by ascending ``doc_id``, and
    ``counts`` the term's occurrences in each.  A row without a term describes the block:
    all ids, and the number of terms of each document.
    """
    schema = pa.schema([("block", pa.int64()), ("term", pa.string()), ("places", pa.binary()),
                        ("counts", pa.binary()), ("documents", pa.int64()), ("total", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, number = Asked(bits), 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_DOCUMENTS):
                part = batch.slice(at, BLOCK_DOCUMENTS)
                block, ids = part.column(0)[0].as_py() << 24 | number, part.column(1).to_numpy()
                number += 1
                order = np.argsort(ids, kind="stable")
                lengths = np.zeros(len(ids), "<u4")
                lists = defaultdict(lambda: (array("H"), array("I")))
                for place, row in enumerate(order.tolist()):
                    terms = (part.column(2)[row].as_py() or "").encode().translate(TERM_BYTES).split()
                    lengths[place] = len(terms)
                    for term, count in Counter(terms).items():
                        if asked[term]:
                            places, counts = lists[term]
                            places.append(place)
                            counts.append(count)
                rows = [(block, None, ids[order].astype("<i8").tobytes(), lengths.tobytes(),
                         int(np.count_nonzero(lengths)), int(lengths.sum(dtype=np.int64)))]
                rows += [(block, term.decode(), places.tobytes(), counts.tobytes(), len(places), sum(counts))
                         for term, (places, counts) in lists.items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    return materialise(docs.where(F.col("doc_id").isNotNull()).select(
        F.spark_partition_id().cast("long").alias("part"), F.col("doc_id").cast("long"), "text").mapInArrow(run, INDEX),
        "term-index")


def best_places(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores above 0, highest first; ties to the first place."""
    least = max(np.partition(scores, -k)[-k], 1) if len(scores) > k else 1
    places = np.flatnonzero(scores >= least)
    return places[np.argsort(-scores[places], kind="stable")][:k]


def search(docs: DataFrame, items: DataFrame, k: int = FOUND) -> DataFrame:
    """The ``k`` documents with the highest score for each item.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores go by
    ascending ``doc_id``.  Documents that share no term with an item aren't returned, so an item
    without terms has no rows.  Rows without an id take no part.  Repeated document
    rows are ranked each; items that repeat an id are searched as one, with the terms of
    all.  A document's text is held in memory whole, one at a time.  Other columns are
    ignored.
    """
    spark: SparkSession = docs.sparkSession
    asked = materialise(items.where(F.col("item_id").isNotNull()).select(
        F.col("item_id").cast("long"), F.explode(terms_of(F.col("text"))).alias("term")).distinct(), "asked-terms")
    index = build_index(docs.select("doc_id", "text"), term_filter(asked))
    blocks = index.where("term IS NULL")
    documents, total = blocks.agg(F.sum("documents"), F.sum("total")).first()
    bundles = -(-asked.select("item_id").distinct().count() // BUNDLE_ITEMS)
    if not documents or not bundles:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")

    known = index.where("term IS NOT NULL").groupBy("term").agg(F.sum("documents").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2.0 * F.col("df") + 1)))
    bundle = F.pmod(F.xxhash64("item_id"), F.lit(bundles))
    # For each term and bundle, the items that ask for it.
    askers = materialise(asked.join(known, "term").groupBy("term", "df", bundle.alias("bundle"))
                         .agg(F.collect_list("item_id").alias("items")).withColumn("weight", weight), "askers")
    described = blocks.select(
        F.explode(F.sequence(F.lit(0), F.lit(bundles - 1)).cast("array<long>")).alias("bundle"), "block",
        F.lit(None).cast("long").alias("weight"), F.lit(None).cast("array<long>").alias("items"), "places", "counts")

    def owner(last: bool):
        def add(carried: pa.Table, owned: pa.Table) -> pa.Table:
            described = owned.column("items").is_null().to_pylist().index(True)
            ids = np.frombuffer(owned.column("places")[described].as_py(), "<i8")
            lengths = np.frombuffer(owned.column("counts")[described].as_py(), "<u4").astype(np.int64)
            damping = 20 * (50 + 50 * lengths * documents // total)
            scores: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(len(ids), np.int64))
            for item, places, known in zip(*(carried.column(name) for name in ("item_id", "places", "scores"))):
                scores[item.as_py()][np.frombuffer(places.as_buffer(), "<u2")] = np.frombuffer(known.as_buffer(), "<i8")
            for at in range(owned.num_rows):
                if at != described:
                    places = np.frombuffer(owned.column("places")[at].as_buffer(), "<u2")
                    counts = np.frombuffer(owned.column("counts")[at].as_buffer(), "<u4").astype(np.int64)
                    gain = owned.column("weight")[at].as_py() * (
                        1_000_000_000 * counts // (1000 * counts + damping[places]))
                    for item in owned.column("items")[at].as_py():
                        scores[item][places] += gain
            if last:
                best = {item: best_places(found, k) for item, found in scores.items()}
                return pa.table({
                    "item_id": pa.array(np.repeat(list(best), [len(places) for places in best.values()]), pa.int64()),
                    "doc_id": pa.array(np.concatenate([ids[places] for places in best.values()] or [ids[:0]])),
                    "score": pa.array(np.concatenate([scores[item][places] for item, places in best.items()]
                                                     or [ids[:0]]))})
            met = {item: np.flatnonzero(found) for item, found in scores.items()}
            return pa.table({
                "bundle": pa.array([owned.column("bundle")[0].as_py()] * len(met), pa.int64()),
                "block": pa.array([owned.column("block")[0].as_py()] * len(met), pa.int64()),
                "item_id": pa.array(list(met), pa.int64()),
                "places": pa.array([places.astype("<u2").tobytes() for places in met.values()], pa.binary()),
                "scores": pa.array([scores[item][places].tobytes() for item, places in met.items()], pa.binary())})
        return add

    carried, common = spark.createDataFrame([], CARRIED), 0.0
    for share in OWNER_SHARES:
        last = share == OWNER_SHARES[-1]
        own = askers.where((F.col("df") > common * documents) & (F.col("df") <= share * documents))
        owned = (index.join(own, "term").select("bundle", "block", "weight", "items", "places", "counts")
                 .union(described))
        carried = carried.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block")).applyInArrow(
            owner(last), "item_id long, doc_id long, score long" if last else CARRIED)
        common = share
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return carried.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
