"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct shingles, runs of a given number of words.
Each permutation of the shingles contributes both its smallest and its largest value
to the signature, which halves the hashing for the same number of unbiased samples.
Documents that agree in all values of a band share a bucket.  Full shingle sets
confirm every link.

Equal sets are one class from the start.  Within a bucket not all pairs are
compared: members are first linked to a pivot, then to the member with the most
links so far.  Links inside a component change nothing, so after that only
members outside a bucket's main component remain to be compared, with each other
and with that component, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terravigil.llm.components import connected_components
from terravigil.llm.shared import WordHashes, materialise, words_of

#: Words of a shingle.  Longer ones tell texts apart that share phrases but no passages.
SHINGLE_WORDS = 2
#: Links need 100 * common shingles >= SIMILARITY * shingles of either.
SIMILARITY = 80
BANDS, BAND_VALUES = 42, 6
PERMUTATIONS = BANDS * BAND_VALUES // 2
#: Signatures of linked documents agree in less than this share once in ten thousand times.
LEAST_AGREEMENT = 0.70
BLOCK_MEMBERS = 4096

_ODD = np.random.default_rng(20_011).integers(0, 2**31, PERMUTATIONS, dtype=np.uint32) * 2 + 1
_MIX = np.uint64(0x9E3779B97F4A7C15)

SKETCHES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("same_set", pa.binary()),
                      ("signature", pa.binary()), ("bands", pa.list_(pa.int64()))])


def shingle_set(words: list[bytes], hashes: WordHashes, length: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; a text of fewer words is one by itself."""
    own = hashes.of(words)
    count = max(len(own) - length, 0) + 1
    shingles = own[:count]
    for i in range(1, min(length, len(own))):
        shingles = (shingles * _MIX) ^ (own[i:i + count] + _MIX)
        shingles = (shingles ^ (shingles >> np.uint64(31))) * _MIX
    return np.unique(shingles)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 2 * PERMUTATIONS values for each (non-empty) set."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), 2 * PERMUTATIONS), np.uint32)
    for i, odd in enumerate(_ODD):
        permuted = values * odd
        permuted ^= permuted >> np.uint32(15)
        permuted *= np.uint32(0x85EBCA6B)
        out[:, 2 * i] = np.minimum.reduceat(permuted, starts)
        out[:, 2 * i + 1] = np.maximum.reduceat(permuted, starts)
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band, different for equal values in different bands."""
    # Strided, so that the two values of one permutation fall into different bands.
    parts = signature.reshape(len(signature), BAND_VALUES, BANDS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[::2]).copy()
    for i in range(BAND_VALUES):
        keys = (keys ^ parts[:, i]) * _MIX
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document its set's size, digest, signature (a byte per value) and bucket keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingle_set(words_of(text), hashes, shingle_words)
                        for text in part.column(1).to_pylist()]
                full = [s for s in sets if len(s)]
                values = signatures(full) if full else np.zeros((0, 2 * PERMUTATIONS), np.uint32)
                own = iter(zip((values & 0xFF).astype(np.uint8), band_keys(values)))
                rows = [{"doc_id": doc_id, "n_shingles": len(s)} | (
                    {"same_set": xxhash.xxh3_128_digest(s.tobytes()), "signature": (now := next(own))[0].tobytes(),
                     "bands": now[1]} if len(s) else {})
                        for doc_id, s in zip(part.column(0).to_pylist(), sets)]
                yield pa.RecordBatch.from_pylist(rows, schema=SKETCHES)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, same_set binary, signature binary, bands array<long>")


LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def similar(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether two shingle sets are linked."""
    common = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * common >= SIMILARITY * (len(left) + len(right) - common)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def agreeing(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Those pairs ``a``, ``b`` whose signatures agree enough for a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch[name].to_pylist()), np.uint8)
                               .reshape(batch.num_rows, -1) for name in ("left", "right"))
                keep = (left == right).mean(axis=1) >= LEAST_AGREEMENT
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    for own, name in (("a", "left"), ("b", "right")):
        pairs = pairs.join(classes.select(F.col("doc_id").alias(own), F.col("signature").alias(name)), own)
    return pairs.select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """Those pairs ``a``, ``b`` whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last, pivot = WordHashes(), None, None
        for batch in batches:
            keep = []
            for a, b, left, right in rows_of([batch]):
                if b != last:  # rows come sorted by b
                    last, pivot = b, shingle_set(words_of(right), hashes, shingle_words)
                keep.append(similar(shingle_set(words_of(left), hashes, shingle_words), pivot))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = docs.select("doc_id", "text")
    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b")
            .select("a", "b", "left", "right").sortWithinPartitions("b").mapInArrow(run, "a long, b long"))


def pivot_pairs(members: DataFrame, order: Column) -> DataFrame:
    """Each member of a bucket with the one that comes first in ``order``, once for all buckets."""
    pivots = members.groupBy("bucket").agg(F.min_by("doc_id", F.struct(order, "doc_id")).alias("b"),
                                           F.min("component").alias("low"), F.max("component").alias("high"))
    return (members.join(pivots.where("low != high").select("bucket", "b"), "bucket")
            .where("doc_id != b").select(F.col("doc_id").alias("a"), "b").distinct())


def outer_members(members: DataFrame) -> DataFrame:
    """Members outside their bucket's largest component ``main``; ``n`` counts them."""
    sizes = members.groupBy("bucket", "component").count()
    buckets = sizes.groupBy("bucket").agg(F.max_by("component", F.struct("count", "component")).alias("main"),
                                          (F.sum("count") - F.max("count")).alias("n"))
    return (members.join(buckets.where("n > 0"), "bucket").where("component != main")
            .select("bucket", "doc_id", "component", "main", "n"))


def outer_pairs(outer: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of ``outer_members`` of one bucket that agree in their signatures.

    They are dealt to blocks, every two of which meet, and a pair is reported
    only in the first band that both share.
    """
    rows = outer.where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK_MEMBERS))
    own = F.pmod(F.xxhash64("doc_id", F.lit(3)), "blocks")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    outer = rows.select("bucket", own.alias("i"), others.alias("j"), F.lit(0).alias("side"), "doc_id", "component")
    every = rows.select("bucket", others.alias("i"), own.alias("j"), F.lit(1).alias("side"), "doc_id", "component")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (bucket, _, _), found in groupby(rows_of(batches), key=lambda row: row[:3]):
            sides: tuple[list, list] = ([], [])
            for row in found:
                sides[row[3]].append(row[4:])
            if not sides[0] or not sides[1]:  # a block that chance left empty
                continue
            ids, parts = (np.array([row[i] for row in sides[1]]) for i in (0, 1))
            signature = np.frombuffer(b"".join(row[2] for row in sides[1]), np.uint8).reshape(len(ids), -1)
            keys = np.array([row[3] for row in sides[1]])
            for doc_id, part, own, bands in sides[0]:
                hit = np.flatnonzero(((signature == np.frombuffer(own, np.uint8)).mean(axis=1)
                                      >= LEAST_AGREEMENT) & (parts != part))
                shared = keys[hit] == np.array(bands)
                hit = hit[np.array(bands)[shared.argmax(axis=1)] == bucket] if len(hit) else hit
                yield pa.RecordBatch.from_pydict({"a": np.full(len(hit), doc_id), "b": ids[hit]})

    return (outer.union(every).join(classes.select("doc_id", "signature", "bands"), "doc_id")
            .select("bucket", "i", "j", "side", "doc_id", "component", "signature", "bands")
            .repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
            .mapInArrow(run, "a long, b long")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def links_to_main(outer: DataFrame, components: DataFrame, classes: DataFrame, texts: DataFrame,
                  shingle_words: int) -> DataFrame:
    """For each of ``outer_members``, a link into the main component of its buckets, if there is one.

    One link joins two components, so a member is compared with the most similar
    signatures first and no further than the first link.  Those without any are
    compared with every member whose signature agrees.
    """
    wanted = outer.select(F.col("main").alias("component"), "doc_id").distinct()
    inner = (classes.select("doc_id").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select("doc_id", F.coalesce("component", "doc_id").alias("component")))
    sizes = (inner.join(wanted.select("component").distinct(), "component").groupBy("component")
             .agg(F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS).alias("blocks")))
    block = F.pmod(F.xxhash64("doc_id", F.lit(3)), "blocks")
    rows = (wanted.join(sizes, "component").select(
        "component", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("side"), "doc_id")
        .union(inner.join(sizes, "component").select("component", block.alias("block"), F.lit(0).alias("side"), "doc_id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for _, found in groupby(rows_of(batches), key=lambda row: row[:2]):
            ids, own, sets, links = [], [], [], []
            for _, _, side, doc_id, signature, text in found:
                shingles = shingle_set(words_of(text), hashes, shingle_words)
                if side == 0:
                    ids.append(doc_id)
                    own.append(np.frombuffer(signature, np.uint8))
                    sets.append(shingles)
                elif ids:
                    if isinstance(own, list):  # side 0 comes first and is complete now
                        own = np.stack(own)
                    agreement = (own == np.frombuffer(signature, np.uint8)).mean(axis=1)
                    for other in np.argsort(-agreement, kind="stable"):
                        if agreement[other] < LEAST_AGREEMENT:
                            break
                        if similar(shingles, sets[other]):
                            links.append({"a": doc_id, "b": ids[other]})
                            break
            yield pa.RecordBatch.from_pylist(links, schema=LINKS)

    return (rows.join(classes.select("doc_id", "signature"), "doc_id").join(texts, "doc_id")
            .select("component", "block", "side", "doc_id", "signature", "text")
            .repartition("component", "block").sortWithinPartitions("component", "block", "side")
            .mapInArrow(run, "a long, b long"))


def link_classes(docs: DataFrame, classes: DataFrame, shingle_words: int) -> DataFrame:
    """``node`` and ``component`` of all classes that are linked with another."""
    buckets = classes.select("doc_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    members = materialise(buckets.join(shared, "bucket"), "near-buckets")
    texts = docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    texts = materialise(texts.select("doc_id", "text").dropDuplicates(["doc_id"]), "near-texts")

    alone = members.select("bucket", "doc_id", F.col("doc_id").alias("component"))
    pairs = pivot_pairs(alone, F.xxhash64("doc_id"))
    links = materialise(confirmed(agreeing(pairs, classes), texts, shingle_words), "near-links")
    for step in ("best-linked pivots", "others"):
        components = materialise(connected_components(links), "near-components")
        degrees = links.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").count()
        now = (members.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .join(degrees, "doc_id", "left")
               .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"), "count"))
        if step == "best-linked pivots":
            found = confirmed(agreeing(pivot_pairs(now, F.coalesce(-F.col("count"), F.lit(0))), classes),
                              texts, shingle_words)
        else:
            outer = materialise(outer_members(now), "near-outer-members")
            found = confirmed(outer_pairs(outer, classes), texts, shingle_words).union(
                links_to_main(outer, components, classes, texts, shingle_words))
        links = links.union(materialise(found, "near-links"))
    return materialise(connected_components(links), "near-components")


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, and the document
    with that id stays.  Texts without words, null ones among them, link with
    nothing; a text shorter than ``shingle_words`` is a shingle by itself.  Repeated rows share their
    answer; rows without a ``doc_id`` link with nothing.  Other columns are ignored.
    """
    sketches = materialise(sketch(docs, shingle_words), "near-sketches")
    classes = materialise(
        sketches.where("doc_id is not null and n_shingles > 0").groupBy("same_set").agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by(F.struct("signature", "bands"), "doc_id").alias("s")).select("same_set", "doc_id", "s.*"),
        "near-classes")
    linked = link_classes(docs, classes, shingle_words).withColumnRenamed("node", "class_id")
    # Written out, so that adaptive execution can split a set that very many documents share.
    answers = materialise(classes.select("same_set", F.col("doc_id").alias("class_id"))
                          .join(linked, "class_id", "left")
                          .select("same_set", F.coalesce("component", "class_id").alias("component")),
                          "near-answers")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (sketches.select("doc_id", "n_shingles", "same_set").join(answers, "same_set", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group of near copies, with all its columns."""
    dropped = near_copies(docs, shingle_words).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
