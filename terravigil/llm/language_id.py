"""Language identification by sparse multinomial logistic regression.

A text's features are the TF-IDF weights of its character n-grams, hashed into a
fixed number of buckets.  Document frequencies are counted over all texts to learn
from.  The classifier is fitted to a bounded number of texts of each language by
follow-the-regularised-leader, whose elastic-net penalty leaves most weights at
exactly zero.  Several learners each take a share of those texts; after every pass
their states are averaged and handed out again.  Texts kept back from fitting then
set a temperature, so that scores are probabilities one can rely on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terravigil.llm.shared import id_fold, materialise

UNDETERMINED = "und"
#: Longest n-gram, and buckets that n-grams are hashed into.
LONGEST = 3
BUCKETS = 2**15
#: Texts of each language that the classifier is fitted to at most, and the most frequent
#: languages that it tells apart.
MAX_EXAMPLES = 1_000
MAX_LANGUAGES = 64
#: One text in this many is kept back to set the temperature.
KEPT_BACK = 5
LEARNERS, PASSES = 4, 3
#: Step size, its smoothing, and the two penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 1e-4
#: Temperatures tried; texts too easy to tell anything end at the lowest.
TEMPERATURES = np.geomspace(0.05, 20, 241)


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's n-grams in lower case, and how often each occurs."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    found, key = [], np.zeros(len(codes), np.uint32)
    for length in range(1, min(LONGEST, len(codes)) + 1):
        key = key[:len(codes) - length + 1] * np.uint32(1_000_003) + codes[length - 1:] + np.uint32(1)
        found.append(key * np.uint32(0x9E3779B1) >> np.uint32(17))
    return np.unique(np.concatenate(found).astype(np.uint16), return_counts=True)


def weighted(text: str, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The TF-IDF vector of a text, of length one: buckets and values."""
    buckets, counts = grams(text)
    values = (1 + np.log(counts)) * rarity[buckets]
    return buckets, values / (np.linalg.norm(values) or 1)


def weights_of(gradients: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """The weights that minimise the linearised loss plus both penalties, given the sums of
    the gradients (less what past steps moved) and of their squares."""
    excess = np.sign(gradients) * L1 - gradients
    return np.where(np.abs(gradients) > L1, excess / ((BETA + np.sqrt(squares)) / ALPHA + L2), 0.0)


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def learn(state: np.ndarray, buckets: np.ndarray, values: np.ndarray, language: int) -> None:
    """One step of follow-the-regularised-leader, in place.

    ``state`` holds the gradient sums and the squares, each by bucket and language.
    """
    gradients, squares = state[0, buckets], state[1, buckets]
    weights = weights_of(gradients, squares)
    miss = softmax(values @ weights)
    miss[language] -= 1
    step = np.outer(values, miss)
    more = squares + step**2
    state[0, buckets] = gradients + step - (np.sqrt(more) - np.sqrt(squares)) / ALPHA * weights
    state[1, buckets] = more


def rarities(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of every bucket over all ``texts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                documents[grams(text.as_py())[0]] += 1
            documents[BUCKETS] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([documents])], ["documents"])

    found = (texts.select("text").mapInArrow(run, "documents array<long>").select(F.posexplode("documents"))
             .groupBy("pos").agg(F.sum("col").alias("documents")).collect())
    documents = np.zeros(BUCKETS + 1)
    for row in found:
        documents[row.pos] = row.documents
    return np.log((1 + documents[-1]) / (1 + documents[:-1])) + 1


def examples(labelled: DataFrame, languages: list[str]) -> DataFrame:
    """At most ``MAX_EXAMPLES`` texts of each language, picked by a hash of their id.

    Columns ``language`` (its number), ``learner`` (null for texts kept back) and ``text``.
    """
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = (labelled.select("doc_id", "lang").where(F.col("lang").isin(languages))
              .withColumn("place", order).where(F.col("place") <= MAX_EXAMPLES))
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1
    # Written before the texts are joined: a bounded table of known size, so Spark leaves the texts where they are.
    own = materialise(picked.select("doc_id", "place", number.cast("int").alias("language"))
                      .dropDuplicates(["doc_id"]), "chosen-examples")
    learner = F.when(F.col("place") % KEPT_BACK != 0, (F.col("place") % LEARNERS).cast("int"))
    return materialise(labelled.select("doc_id", "text").join(own, "doc_id").dropDuplicates(["doc_id"])
                       .select("language", learner.alias("learner"), "place", "text"), "language-examples")


def fit(chosen: DataFrame, rarity: np.ndarray, languages: int) -> np.ndarray:
    """Weights by bucket and language, already divided by the temperature."""
    state = np.zeros((2, BUCKETS, languages))
    shares = chosen.where("learner IS NOT NULL").repartition(LEARNERS, "learner").sortWithinPartitions("learner", "place")
    for _ in range(PASSES):
        def run(batches: Iterator[pa.RecordBatch], before: np.ndarray = state) -> Iterator[pa.RecordBatch]:
            states: dict[int, np.ndarray] = {}
            for batch in batches:
                for learner, language, text in zip(*(column.to_pylist() for column in batch.columns)):
                    own = states.setdefault(learner, before.copy())
                    learn(own, *weighted(text, rarity), language)
            for own in states.values():
                yield pa.RecordBatch.from_arrays([pa.array([own.tobytes()])], ["state"])

        found = shares.select("learner", "language", "text").mapInArrow(run, "state binary").toLocalIterator()
        states = [np.frombuffer(row.state).reshape(state.shape) for row in found]
        state = reduce(np.add, states) / len(states) if states else state
    weights = weights_of(*state)

    def kept_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = [values @ weights[buckets] for buckets, values in
                      (weighted(text.as_py(), rarity) for text in batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(logits, pa.list_(pa.float64()))],
                                             ["language", "logits"])

    rows = (chosen.where("learner IS NULL").select("language", "text")
            .mapInArrow(kept_back, "language int, logits array<double>").collect())
    if not rows:
        return weights
    known, logits = np.array([row.language for row in rows]), np.array([row.logits for row in rows])
    losses = [-np.log(softmax(logits / t)[np.arange(len(rows)), known] + 1e-300).mean() for t in TEMPERATURES]
    return weights / TEMPERATURES[int(np.argmin(losses))]


def predict_languages(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """The language of every document, learnt from ``lang`` of those outside one fold.

    Returns ``doc_id``, ``held_out`` (the document lies in that fold, from which nothing is
    learnt), ``lang_pred`` and ``score``, its probability.  A text that is null or has no letter
    gets ``und`` with score 0, and so does every text if there is nothing to learn from.
    Learning skips documents without an id, a text with letters or a language, and counts
    repeated ids once among its examples; all of them get a row.  With more languages
    than ``MAX_LANGUAGES``, the rarest are never predicted.  Whole texts are read, one at a
    time.  Other columns are ignored.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    inside = F.coalesce(id_fold(folds) == held_out, F.lit(False))
    docs = docs.select("doc_id", "text", "lang")
    labelled = docs.where(F.col("doc_id").isNotNull() & ~inside & lettered & F.col("lang").isNotNull())
    languages = [row.lang for row in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
                 .limit(MAX_LANGUAGES).collect()]
    if not languages:
        return docs.select("doc_id", inside.alias("held_out"), F.lit(UNDETERMINED).alias("lang_pred"),
                           F.lit(0.0).alias("score"))
    rarity = rarities(labelled)
    weights = fit(examples(labelled, languages), rarity, len(languages))
    model = docs.sparkSession.sparkContext.broadcast((rarity, weights))
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("lang_pred", pa.string()),
                        ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, weights = model.value
        for batch in batches:
            names, scores = [], []
            for text in batch.column(2):
                if text.is_valid:
                    buckets, values = weighted(text.as_py(), rarity)
                    chances = softmax(values @ weights[buckets])
                    names.append(languages[int(np.argmax(chances))])
                    scores.append(float(chances.max()))
                else:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             schema=schema)

    return docs.select(F.col("doc_id").cast("long"), inside.alias("held_out"), F.when(lettered, F.col("text")).alias("text")
                       ).mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double")
