"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled documents serves as examples.  Texts are TF-IDF
vectors over the words whose presence depends on the label, and the nearest
examples by cosine are found exactly: the examples lie in ranges, an inverted
index holds each word's greatest weight per range, and ranges are searched in the
order of the score they could reach at most, until none can improve the result.
The neighbours vote with their cosine as weight, together with the share of toxic
examples as a prior; their ids are the evidence for a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terravigil.llm.shared import id_fold, materialise, text_or_empty

#: Labelled documents that serve as examples at most.
MAX_EXAMPLES = 20_000
#: Words that tell the labels apart at most, the clearest first.
MAX_TERMS = 5_000
NEIGHBOURS = 15
#: Weight of the prior beside the neighbours' cosines.
PRIOR_WEIGHT = 1.0
RANGE_EXAMPLES = 128
#: Labelled documents of this fold, of FOLDS, are held out.
FOLDS, HELD_OUT_FOLD = 5, 0

#: Lower-cases A-Z and turns all other ASCII characters but digits into spaces.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())

SCORES = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("evidence", pa.list_(pa.int64()))])


def plain_words(text: str | None) -> list[bytes]:
    return text.encode().translate(_PLAIN).split() if text else []


class ExampleIndex:
    """Exact nearest examples by cosine, from a block-max inverted index."""

    def __init__(self, examples: Sequence[tuple[int, int, dict[bytes, int]]], idf: dict[bytes, float]):
        """``examples``: id, label and word counts, restricted to the words in ``idf``."""
        self.idf, self.ids = idf, np.array([e[0] for e in examples], np.int64)
        self.labels = np.array([e[1] for e in examples], float)
        self.ranges = -(-len(examples) // RANGE_EXAMPLES)
        postings: dict[bytes, list[tuple[int, float]]] = {term: [] for term in idf}
        for number, (_, _, counts) in enumerate(examples):
            for term, weight in self.vector(counts).items():
                postings[term].append((number, weight))
        self.postings, self.highest = {}, {}
        for term, found in postings.items():
            numbers = np.array([n for n, _ in found], np.int64)
            weights = np.array([w for _, w in found])
            cuts = np.searchsorted(numbers, np.arange(self.ranges + 1) * RANGE_EXAMPLES)
            self.postings[term] = numbers, weights, cuts
            self.highest[term] = np.zeros(self.ranges)
            np.maximum.at(self.highest[term], numbers // RANGE_EXAMPLES, weights)

    def vector(self, counts: dict[bytes, int]) -> dict[bytes, float]:
        weights = {term: (1 + np.log(n)) * self.idf[term] for term, n in counts.items()}
        norm = np.sqrt(sum(w * w for w in weights.values())) or 1.0
        return {term: w / norm for term, w in weights.items()}

    def nearest(self, counts: dict[bytes, int], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the ``k`` nearest examples with a cosine above 0."""
        query = self.vector(counts)
        bound = sum((w * self.highest[term] for term, w in query.items()), np.zeros(self.ranges))
        numbers, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            # Rounding may put a bound a little below a score that it equals.
            if bound[block] <= 0 or len(cosines) == k and bound[block] < cosines[-1] - 1e-9:
                break
            scores = np.zeros(RANGE_EXAMPLES)
            for term, w in query.items():
                own, weights, cuts = self.postings[term]
                part = slice(cuts[block], cuts[block + 1])
                scores[own[part] - block * RANGE_EXAMPLES] += w * weights[part]
            hit = np.flatnonzero(scores)
            numbers = np.concatenate([numbers, hit + block * RANGE_EXAMPLES])
            cosines = np.concatenate([cosines, scores[hit]])
            best = np.lexsort((numbers, -cosines))[:k]
            numbers, cosines = numbers[best], cosines[best]
        return numbers, cosines


def label_terms(examples: DataFrame, n: int, toxic: int) -> list[bytes]:
    """Words whose presence depends on the label more than chance explains.

    The test is a likelihood ratio, which stays reliable for words of few documents;
    its bound grows with the number of words tested, so that a word passes by chance
    in about one corpus of twenty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                found[label].update(set(plain_words(text)))
        terms = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_pydict({
            "term": pa.array(terms, pa.binary()),
            "toxic": pa.array([found[1][t] for t in terms], pa.int64()),
            "clean": pa.array([found[0][t] for t in terms], pa.int64())})

    counts = materialise(
        examples.select("text", "toxic").mapInArrow(count, "term binary, toxic long, clean long")
        .groupBy("term").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b")), "label-terms")
    tested = max(counts.count(), 2)
    a, b, share = F.col("a").cast("double"), F.col("b").cast("double"), toxic / max(n, 1)
    if not 0 < share < 1:
        return []
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / ((a + b) * expected))).otherwise(0.0)
    ratio = 2 * (part(a, share) + part(b, 1 - share))
    return [bytes(row["term"]) for row in
            counts.select("term", ratio.alias("ratio")).where(F.col("ratio") > 2 * float(np.log(20 * tested)))
            .orderBy(F.desc("ratio"), "term").limit(MAX_TERMS).collect()]


def document_frequencies(docs: DataFrame, terms: list[bytes]) -> tuple[int, dict[bytes, int]]:
    """The number of documents, and for each term that of the documents with it."""
    wanted = frozenset(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found[b""] += 1
                found.update(wanted.intersection(plain_words(text)))
        yield pa.RecordBatch.from_pydict({"term": pa.array(list(found), pa.binary()),
                                          "n": pa.array(list(found.values()), pa.int64())})

    rows = (docs.select(text_or_empty()).mapInArrow(count, "term binary, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).collect())
    counts = {bytes(row["term"]): row["n"] for row in rows}
    return counts.pop(b"", 0), counts


def build_index(docs: DataFrame, labels: DataFrame) -> tuple[ExampleIndex, float]:
    """Choose examples among the labelled documents that aren't held out; index them.

    Returns the index and the share of toxic examples.  Rows without a label or
    a ``doc_id`` are no examples; of repeated labels the greatest counts.
    """
    chosen = (labels.where((id_fold(FOLDS) != HELD_OUT_FOLD) & F.col("toxic").isin(0, 1))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES))
    # At most MAX_EXAMPLES ids.  Copies of a text count once, or their words would look telling.
    examples = materialise(
        docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id")
        .groupBy(F.xxhash64("text").alias("copy")).agg(F.min_by(F.struct("doc_id", "text", "toxic"),
                                                                "doc_id").alias("e"))
        .select("e.*"), "toxicity-examples")
    n, toxic = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    terms = label_terms(examples, n, toxic)
    total, frequencies = document_frequencies(docs, terms)
    idf = {term: float(np.log((1 + total) / (1 + frequencies.get(term, 0)))) + 1 for term in terms}
    wanted = frozenset(terms)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "toxic": batch["toxic"],
                "terms": pa.array([[w for w in plain_words(text) if w in wanted]
                                   for text in batch["text"].to_pylist()], pa.list_(pa.binary()))})

    rows = examples.mapInArrow(reduce, "doc_id long, toxic int, terms array<binary>").where(
        "size(terms) > 0").orderBy("doc_id").collect()
    return ExampleIndex([(row["doc_id"], row["toxic"], Counter(map(bytes, row["terms"]))) for row in rows],
                        idf), toxic / (n + 1)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document by its whole text.

    Returns ``doc_id``, ``held_out`` (whether its label was out of reach), ``score``
    from 0 to 1, ``predicted`` (1 from a score of 0.5) and ``evidence``, the ids of the
    nearest examples.  Texts without telling words, empty and null ones among
    them, get the share of toxic examples as their score.  Repeated rows are
    scored alike.  Other columns are ignored.
    """
    index, prior = build_index(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                counts = Counter(w for w in plain_words(text) if w in index.idf)
                numbers, cosines = index.nearest(counts) if counts else (np.zeros(0, int), np.zeros(0))
                votes = PRIOR_WEIGHT * prior + cosines @ index.labels[numbers]
                rows.append({"doc_id": doc_id, "score": float(votes / (PRIOR_WEIGHT + cosines.sum())),
                             "evidence": index.ids[numbers].tolist()})
            yield pa.RecordBatch.from_pylist(rows, schema=SCORES)

    return (docs.select("doc_id", text_or_empty())
            .mapInArrow(score, "doc_id long, score double, evidence array<long>")
            .select("doc_id", (id_fold(FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't predicted to be toxic, with all their columns."""
    toxic = score_documents(docs, labels).where("predicted = 1").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti")
