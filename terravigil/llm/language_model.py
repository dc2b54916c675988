"""Text scores from a hierarchical Pitman-Yor language model.

Each word has a restaurant for the words that follow it.  Their parent is one
restaurant for all words, whose parent is a model of their spelling: every new
table of a word orders its bytes from restaurants for the two preceding bytes,
whose parents are those for one preceding byte, for none, and at last the uniform
distribution.  So an unseen word still has a probability, by how it is written.
Gibbs sampling seats the customers anew in each sweep, given all other seats, and
the predictive probabilities of the sweeps are averaged.

The vocabulary and the pairs of neighbouring words grow with the corpus and stay
distributed.  A pair seen once always has one table, so that only repeated pairs are
sampled; the others follow from the words' counts.  The spelling model has
at most 256**3 counts, whatever the corpus, and is sampled in one place.

Words are known by 64-bit hashes.  Texts are kept in blocks, each with its distinct words
and their places in its texts.  Words and pairs are dealt by ranges of their hashes, and
each range keeps its own in sorted arrays, as do the messages between them.
Pairs are counted and texts scored a part at a time, so that the shuffles need little disk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terravigil.llm.shared import discard, id_fold, materialise

FOLDS, HELD_OUT_FOLD = 5, 1
#: Sweeps of the sampler; the first only settles the seats.
SWEEPS = 4
STRENGTH = 1.0
SPELLING_DISCOUNT = 0.5
#: The end of a text; no word contains white space.
END = b"\n"
#: Bytes of text in a block: documents whose words are looked up together.
BLOCK_BYTES = 8_000_000
#: Words of the corpus for each range of hashes, the unit in which they are counted.
RANGE_WORDS = 2_000_000
#: Pairs are counted and documents scored in so many parts, one after the other.
PARTS = 4
#: Longer words are hashed one by one.
LONG_WORD = 64
#: Columns of the blocks of texts.
BLOCKS = ("block long, part int, size long, doc_id array<long>, held_out array<boolean>, lengths binary, "
          "hash binary, words binary, places binary")
#: Columns of the ranges of pairs, and of the ranges of words with their replies to the pairs.
PAIRS = ("range long, pair binary, n binary, hash binary, before binary, after binary, tables binary, seated binary, "
         "single binary, repeated long, twice long")
WORDS = ("range long, pairs long, hash binary, n binary, words binary, own binary, parent binary, opened binary, "
         "tables binary, total binary, all_opened binary, sum_tables double, customers double, seen double")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [*b" \t\n\v\f\r"])
#: Keeps the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_END_HASH = np.uint64(xxhash.xxh3_64_intdigest(END))


def seat(customers: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Draw the number of tables of each dish for its customers.

    ``new`` is the weight of a new table, (strength + discount * all tables) * parent
    probability.  Customers sit down one after the other; from the eighth on, an
    eighth of those present at a time.
    """
    tables = (customers > 0).astype(float)
    seated, active = 1, np.flatnonzero(customers > 1)
    while len(active):
        step = max(1, seated // 8)
        chance = new[active] / (new[active] + seated - discount * tables[active])
        tables[active] += rng.binomial(np.minimum(step, customers[active] - seated).astype(np.int64),
                                       np.clip(chance, 0, 1))
        seated += step
        active = active[customers[active] > seated]
    return tables


def predictive(parent: np.ndarray, row: np.ndarray, byte: np.ndarray, customers: np.ndarray,
               tables: np.ndarray) -> np.ndarray:
    """Probabilities of all bytes in each restaurant; ``parent`` has its parent's in the same row."""
    total, all_tables = (np.bincount(row, x, len(parent)) for x in (customers, tables))
    out = parent * ((STRENGTH + SPELLING_DISCOUNT * all_tables) / (STRENGTH + total))[:, None]
    out[row, byte] += (customers - SPELLING_DISCOUNT * tables) / (STRENGTH + total)[row]
    return out


class Spelling:
    """Log probabilities of a byte after two others; spaces stand around each word."""

    def __init__(self, codes: np.ndarray, customers: np.ndarray, rng: np.random.Generator):
        """``codes``: three bytes as one number; ``customers``: how many ordered the last."""
        levels = []
        for mask in (0xFFFFFF, 0xFFFF, 0xFF):
            codes, back = np.unique(codes & mask, return_inverse=True)
            customers = np.bincount(back, customers, len(codes))
            tables = seat(customers, np.full(len(codes), STRENGTH), SPELLING_DISCOUNT, rng)
            levels.append((codes & 0xFF, customers, tables))
            if mask == 0xFFFFFF:
                pairs, pair = np.unique(codes >> 8, return_inverse=True)
            elif mask == 0xFFFF:
                single = codes >> 8
            customers = tables  # each table is a customer of the parent
        none = predictive(np.full((1, 256), 1 / 256), np.zeros(len(codes), np.int64), *levels[2])
        one = predictive(np.repeat(none, 256, axis=0), single, *levels[1])
        two = predictive(one[pairs & 0xFF], pair, *levels[0])
        # Pairs of bytes that never occurred use the row of their second byte.
        self.rows = len(two) + np.arange(65_536) % 256
        self.rows[pairs] = np.arange(len(two))
        self.logs = np.log(np.concatenate([two, one]))

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        codes, starts = spelled(words)
        return np.add.reduceat(self.logs[self.rows[codes >> 8], codes & 0xFF], starts)


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The byte triples of the words, each with its closing space, and where each word starts."""
    text = np.frombuffer(b"  " + b"  ".join(words) + b"  ", np.uint8).astype(np.int64)
    codes = text[:-2] << 16 | text[1:-1] << 8 | text[2:]
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(lengths)
    keep = np.ones(len(codes), bool)
    keep[ends[ends <= len(codes)] - 1] = False  # the second space belongs to the next word
    return codes[keep], np.concatenate([[0], np.cumsum(lengths - 1)[:-1]])


class Words:
    """The words of some texts, lower-cased: ``hashes``, and how many each text has in ``counts``."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.binary()).fill_null(b"")
        # White space around each text, and enough of it at the end to read eight bytes anywhere.
        self.text = (b"\n" + b"\n".join(texts.to_pylist()) + b"\n" * 9).lower()
        data = np.frombuffer(self.text, np.uint8)
        space = _SPACE[data]
        self.bounds = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, ends = self.bounds[::2], self.bounds[1::2]
        closed = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        self.counts = np.diff(np.searchsorted(starts, closed), prepend=0)
        lengths = ends - starts
        self.hashes = lengths.astype(np.uint64) * _MIX
        eights = np.lib.stride_tricks.sliding_window_view(data, 8)
        active = np.arange(len(starts))
        for done in range(0, LONG_WORD, 8):
            active = active[lengths[active] > done] if done else active
            if not len(active):
                break
            read = eights[starts[active] + done].view("<u8")[:, 0]
            read &= _FIRST_BYTES[np.minimum(lengths[active] - done, 8)]
            mixed = (self.hashes[active] ^ read) * _MIX
            self.hashes[active] = mixed ^ (mixed >> np.uint64(32))
        self.hashes *= _MIX
        self.hashes ^= self.hashes >> np.uint64(29)
        for i in np.flatnonzero(lengths > LONG_WORD):
            self.hashes[i] = xxhash.xxh3_64_intdigest(self.text[starts[i]:ends[i]])

    def spelled_out(self, places: np.ndarray) -> pa.Array:
        """The words at ``places``."""
        # Words and the gaps between them take turns.
        offsets = np.append(self.bounds, len(self.text)).astype(np.int64)
        both = pa.Array.from_buffers(pa.large_binary(), len(self.bounds),
                                     [None, pa.py_buffer(offsets), pa.py_buffer(self.text)])
        return both.take(pa.array(2 * places)).cast(pa.binary())


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Gather rows with a ``text`` into blocks of about ``BLOCK_BYTES``, numbered from 0."""

    def runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        size = 0
        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            numbers = (size + np.cumsum(lengths) - lengths) // BLOCK_BYTES
            size += int(lengths.sum())
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    yield int(numbers[start]), batch.slice(start, end - start)

    for number, rows in groupby(runs(), itemgetter(0)):
        yield number, pa.concat_batches([run for _, run in rows])


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and where each new key starts in it."""
    order = np.argsort(keys)
    return order, np.flatnonzero(firsts(keys[order]))


def firsts(keys: np.ndarray) -> np.ndarray:
    """Whether each of some sorted keys differs from the one before it."""
    return np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]


def places_among_distinct(order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each key its place among the distinct ones, from what ``distinct`` returned."""
    places = np.empty(len(order), np.int32)
    places[order] = np.repeat(np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(order)))
    return places


def packed(**columns) -> pa.RecordBatch:
    """One row; arrays become bytes."""
    return pa.RecordBatch.from_pylist([{name: value.tobytes() if isinstance(value, np.ndarray) else value
                                        for name, value in columns.items()}])


def unpacked(rows: pa.Table | pa.RecordBatch, name: str, kind: type = float) -> np.ndarray:
    """The arrays of a column of ``packed`` rows, one after the other."""
    return np.frombuffer(b"".join(rows[name].to_pylist()), kind)


def ranges(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Where the ``2**bits`` ranges of keys lie in sorted ``keys``; empty ones are left out."""
    firsts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(1, np.uint64)
    cuts = [*np.searchsorted(keys, firsts).tolist(), len(keys)]
    for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
        if end > start:
            yield number, slice(start, end)


def dealt(keys: np.ndarray, bits: int, /, **columns) -> pa.RecordBatch:
    """A row for each range of sorted ``keys``, with its part of the arrays as bytes; other values are repeated."""
    found = list(ranges(keys, bits))
    cuts = np.array([0, *(at.stop for _, at in found)], np.int64)
    out = {"range": pa.array([number for number, _ in found], pa.int64())}
    for name, values in columns.items():
        if isinstance(values, np.ndarray):
            ends = pa.py_buffer((cuts * values.itemsize).astype(np.int32))
            out[name] = pa.Array.from_buffers(pa.binary(), len(found), [None, ends, pa.py_buffer(values)])
        elif isinstance(values, list):
            out[name] = pa.array([b" ".join(values[at]) for _, at in found], pa.binary())
        else:
            out[name] = pa.array(np.full(len(found), values))
    return pa.RecordBatch.from_pydict(out)


def totals(df: DataFrame, *names: str) -> tuple:
    """The sums of some columns, 0 without rows."""
    return tuple(df.agg(*[F.coalesce(F.sum(name), F.lit(0)) for name in names]).first())


def encode(docs: DataFrame) -> DataFrame:
    """The texts in blocks: a row for each, whose ``size`` counts its words and ends.

    ``hash`` holds its distinct words in order, ``words`` their spelling, and ``places`` where
    they stand in ``hash``, text after text, with an end before, between and after the texts.
    ``lengths`` counts the words of each text and its end.  Each of the ``PARTS`` parts is
    found in files of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in text_blocks(batches):
            words, task = Words(rows["text"]), rows["task"][0].as_py()
            lengths = words.counts + 1
            is_word = np.ones(int(lengths.sum()) + 1, bool)
            is_word[0] = is_word[np.cumsum(lengths)] = False
            hashes = np.full(len(is_word), _END_HASH)
            hashes[is_word] = words.hashes
            order, starts = distinct(hashes)
            first = order[starts]
            spelling = words.spelled_out((np.cumsum(is_word) - 1)[first[is_word[first]]]).to_pylist()
            spelling.insert(int(np.argmin(is_word[first])), END)
            yield pa.RecordBatch.from_pydict({
                "block": [task << 32 | number], "part": pa.array([task % PARTS], pa.int32()), "size": [len(hashes) - 1],
                **{name: pa.ListArray.from_arrays([0, len(rows)], rows[name]) for name in ("doc_id", "held_out")},
                "lengths": [lengths.tobytes()], "hash": [hashes[first].tobytes()], "words": [b" ".join(spelling)],
                "places": [places_among_distinct(order, starts).tobytes()]})

    return docs.select(F.col("doc_id").cast("long"), "text", held_out().alias("held_out"),
                       F.spark_partition_id().alias("task")).mapInArrow(run, BLOCKS)


def each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1)


def held_tokens(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Whether each word and end of a block is in a held-out text."""
    return np.repeat(np.array(block["held_out"][0].as_py(), bool), unpacked(block, "lengths", np.int64))


def count_words(texts: DataFrame, bits: int) -> DataFrame:
    """All words of the corpus by range, with ``n``, their number in the training documents.

    ``trained``, ``known``, ``once`` and ``twice`` are the sum of ``n`` and how often it is
    above 0, 1 and 2.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in each_row(batches):
            hashes, spelling = unpacked(block, "hash", np.uint64), block["words"][0].as_py().split(b" ")
            n = np.bincount(unpacked(block, "places", np.int32)[1:][~held_tokens(block)], minlength=len(hashes))
            yield dealt(hashes, bits, hash=hashes, n=n, words=spelling)
        # Without any text there is still an end.
        yield dealt(_END_HASH.reshape(1), bits, hash=_END_HASH.reshape(1), n=np.zeros(1, np.int64), words=[END])

    def add(rows: pa.Table) -> pa.Table:
        hashes, words = unpacked(rows, "hash", np.uint64), b" ".join(rows["words"].to_pylist()).split(b" ")
        order, starts = distinct(hashes)
        n, first = np.add.reduceat(unpacked(rows, "n", np.int64)[order], starts), order[starts]
        return pa.Table.from_batches([packed(
            range=rows["range"][0].as_py(), hash=hashes[first], n=n, words=b" ".join([words[i] for i in first.tolist()]),
            trained=int(n.sum()), known=int((n > 0).sum()), once=int((n == 1).sum()), twice=int((n == 2).sum()))])

    return (texts.select("held_out", "lengths", "hash", "words", "places")
            .mapInArrow(run, "range long, hash binary, n binary, words binary").groupBy("range").applyInArrow(
                add, "range long, hash binary, n binary, words binary, trained long, known long, once long, twice long"))


def pairs_of(block: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all pairs of a block, and the hashes of the words they begin with."""
    words = unpacked(block, "hash", np.uint64)[unpacked(block, "places", np.int32)]
    return pair_keys(words), words[:-1]


def pair_keys(hashes: np.ndarray) -> np.ndarray:
    """A 64-bit key for each two neighbours; with the first of them it gives the second."""
    return hashes[:-1] * _MIX + hashes[1:]


def count_pairs(texts: DataFrame, bits: int, part: int) -> DataFrame:
    """Pairs of neighbouring words by range, with ``n``, their number in the training documents.

    ``hash`` holds the words of a range's pairs, and ``before`` and ``after`` their places
    there.  Pairs seen once stand apart in ``single``, if a held-out document has them too,
    and are left out otherwise.  ``repeated`` and ``twice`` are the sum of ``n`` and how
    often it is 2.  ``part`` chooses among ``PARTS`` parts of the ranges.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in each_row(batches):
            pairs, before = pairs_of(block)
            number = pairs >> np.uint64(64 - bits) if bits else np.zeros(len(pairs), np.uint64)
            mine = np.flatnonzero(number % np.uint64(PARTS) == part)
            if len(mine):
                order, starts = distinct(pairs[mine])
                first, held = mine[order[starts]], held_tokens(block)[mine[order]]
                pairs, before = pairs[first], before[first]
                yield dealt(pairs, bits, pair=pairs, before=before, n=np.add.reduceat(~held, starts, dtype=np.int32),
                            asked=np.logical_or.reduceat(held, starts))

    def add(rows: pa.Table) -> pa.Table:
        pairs, before = unpacked(rows, "pair", np.uint64), unpacked(rows, "before", np.uint64)
        order, starts = distinct(pairs)
        n = np.add.reduceat(unpacked(rows, "n", np.int32)[order], starts, dtype=np.int64)
        single = (n == 1) & np.logical_or.reduceat(unpacked(rows, "asked", bool)[order], starts)
        first, single, n = order[starts][n > 1], pairs[order[starts][single]], n[n > 1]
        pairs, before = pairs[first], before[first]
        words, places = np.unique(np.concatenate([before, pairs - before * _MIX]), return_inverse=True)
        places = places.astype(np.int32)
        return pa.Table.from_batches([packed(
            range=rows["range"][0].as_py(), pair=pairs, n=n, hash=words, before=places[:len(n)], after=places[len(n):],
            tables=np.ones(len(n)), seated=np.zeros(len(n)), single=single, repeated=int(n.sum()),
            twice=int((n == 2).sum()))])

    return (texts.select("held_out", "lengths", "hash", "places")
            .mapInArrow(find, "range long, pair binary, before binary, n binary, asked binary")
            .groupBy("range").applyInArrow(add, PAIRS))


def words_in_pairs(pairs: DataFrame, bits: int) -> DataFrame:
    """What each range of ``pairs`` tells each range of words: how many customers tables save them."""

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            words, saved = unpacked(row, "hash", np.uint64), unpacked(row, "tables") - unpacked(row, "n", np.int64)
            as_word, as_context = (np.bincount(unpacked(row, name, np.int32), saved, len(words))
                                   for name in ("after", "before"))
            yield dealt(words, bits, pairs=row["range"][0].as_py(), hash=words, as_word=as_word, as_context=as_context)

    return pairs.select("range", "hash", "n", "before", "after", "tables").mapInArrow(
        tell, "range long, pairs long, hash binary, as_word binary, as_context binary")


def held_out() -> Column:
    """Whether a document is kept from training."""
    return F.coalesce(id_fold(FOLDS) == HELD_OUT_FOLD, F.lit(False))


def train(vocabulary: DataFrame, pair_tables: list[DataFrame], tokens: int, bits: int,
          seed: int = 1) -> tuple[DataFrame, float, float]:
    """What the model knows, by range, for words and for pairs.

    The tables given are discarded as soon as seats have taken their place.

    Each row has sorted ``keys`` and their ``values``.  Those of words are ``n``, the log10
    probability of the word whatever stands before it and that of a new table after it, one
    after the other.  Those of pairs are their customers less the discounts.

    The second value is the log10 probability of the one event "a word not seen in
    training", which all such words share, and the last is the value of a pair seen once.
    """
    spark, pairs = vocabulary.sparkSession, reduce(DataFrame.union, pair_tables)
    once, twice = totals(vocabulary, "once", "twice")
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.95)
    repeated, twice = totals(pairs, "repeated", "twice")
    once = tokens - repeated
    pair_discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.95)
    rng = np.random.default_rng(seed)

    def orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                tables = unpacked(row, "tables") if "tables" in row.schema.names else unpacked(row, "n", np.int64) > 0
                codes, starts = spelled(row["words"][0].as_py().split(b" "))
                weights = np.repeat(tables, np.diff(np.append(starts, len(codes))))
                counts = np.bincount(codes, weights)
                codes = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict({"code": codes, "n": counts[codes]})

    state, replies, all_tables, unseen = vocabulary, None, 0.0, 0.0
    all_tables = float(*totals(vocabulary, "known"))
    customers = new = 0.0
    seats, both = pair_tables, vocabulary
    for sweep in range(SWEEPS):
        if sweep:
            def sit_pairs(rows: pa.Table, words: pa.Table) -> pa.Table:
                words = words.sort_by("range")
                n, before, after = (unpacked(rows, name, kind) for name, kind in (
                    ("n", np.int64), ("before", np.int32), ("after", np.int32)))
                chance = unpacked(words, "own") / (STRENGTH + customers) + np.exp(new + unpacked(words, "parent"))
                weight = STRENGTH + pair_discount * unpacked(words, "opened")
                # The seed follows from the range, so that a repeated task draws the same.
                draw = np.random.default_rng([seed, sweep, 1, rows["range"][0].as_py()])
                tables = seat(n, weight[before] * chance[after], pair_discount, draw)
                row = rows.to_pylist()[0]
                return pa.Table.from_batches([packed(**{
                    **row, "tables": tables, "seated": unpacked(rows, "seated") + tables})])

            last_seats, seats = seats, [materialise(pairs.groupBy("range").cogroup(
                replies.select(F.col("pairs").alias("to"), "range", "own", "parent", "opened").groupBy("to"))
                .applyInArrow(sit_pairs, PAIRS), "pair-seats")]
            discard(*last_seats)
            pairs = seats[0]
        rows = (state.select("words", "tables" if sweep else "n").mapInArrow(orders, "code long, n double")
                .groupBy("code").agg(F.sum("n").alias("n")).orderBy("code").toArrow())
        spelling = spark.sparkContext.broadcast(
            Spelling(rows["code"].to_numpy(), rows["n"].to_numpy(), rng))
        weight = STRENGTH + discount * all_tables

        last = new, customers

        def sit(rows: pa.Table, told: pa.Table) -> pa.Table:
            hashes, n = unpacked(rows, "hash", np.uint64), unpacked(rows, "n", np.int64)
            at = np.searchsorted(hashes, unpacked(told, "hash", np.uint64))
            # Each table after some word is a customer of the restaurant for all words.
            customers, opened = (n + np.bincount(at, unpacked(told, name), len(n)) for name in ("as_word", "as_context"))
            parent = spelling.value.log_probability(rows["words"][0].as_py().split(b" "))
            # The seed follows from the range, so that a repeated task draws the same.
            draw = np.random.default_rng([seed, sweep, 0, rows["range"][0].as_py()])
            tables = seat(customers, weight * np.exp(parent), discount, draw)
            own = customers - discount * tables
            total, all_opened = np.full(len(n), -np.inf), np.zeros(len(n))
            if sweep > 1:
                total, all_opened = added(rows, *last)
            out = [packed(range=rows["range"][0].as_py(), pairs=None, hash=hashes, n=n, words=rows["words"][0].as_py(),
                          own=own, parent=parent, opened=opened, tables=tables, total=total, all_opened=all_opened,
                          sum_tables=float(tables.sum()), customers=float(customers.sum()),
                          seen=float(np.exp(parent[n > 0]).sum()))]
            ends = np.cumsum([len(keys) // 8 for keys in told["hash"].to_pylist()]).tolist()
            for pairs, start, end in zip(told["pairs"].to_pylist(), [0, *ends], ends):
                out.append(packed(range=rows["range"][0].as_py(), pairs=pairs, own=own[at[start:end]],
                                  parent=parent[at[start:end]], opened=opened[at[start:end]]))
            # Without a pair in the range, nothing else tells the type of ``pairs``.
            kinds = {"long": pa.int64(), "binary": pa.binary(), "double": pa.float64()}
            return pa.Table.from_pylist([row for batch in out for row in batch.to_pylist()], pa.schema(
                [(name, kinds[kind]) for name, kind in map(str.split, WORDS.split(", "))]))

        last_both, both = both, materialise(state.groupBy("range").cogroup(words_in_pairs(pairs, bits).groupBy("range"))
                                            .applyInArrow(sit, WORDS), "word-seats")
        discard(last_both)
        state, replies = both.where("pairs is null"), both.where("pairs is not null")
        all_tables, customers, seen = totals(state, "sum_tables", "customers", "seen")
        # In logarithms, as the probability of a very long word is too small for a double.
        new = float(np.log((STRENGTH + discount * all_tables) / (STRENGTH + customers)))
        if sweep:
            unseen += (STRENGTH + discount * all_tables) * (1 - seen) / (STRENGTH + customers)

    def words_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                n, (total, all_opened) = unpacked(row, "n", np.int64), added(row, new, customers)
                after = np.log10((STRENGTH + pair_discount * all_opened / (SWEEPS - 1)) / (STRENGTH + n))
                yield packed(pairs=False, range=row["range"][0].as_py(), keys=row["hash"][0].as_py(), values=np.stack(
                    [n, (total - np.log(SWEEPS - 1)) / np.log(10), after]).astype(float))

    def pairs_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                single = unpacked(row, "single", np.uint64)
                keys = np.concatenate([unpacked(row, "pair", np.uint64), single])
                own = unpacked(row, "n", np.int64) - pair_discount * unpacked(row, "seated") / (SWEEPS - 1)
                order = np.argsort(keys)
                yield packed(pairs=True, range=row["range"][0].as_py(), keys=keys[order],
                             values=np.concatenate([own, np.full(len(single), 1 - pair_discount)])[order])

    known = "pairs boolean, range long, keys binary, values binary"
    model = materialise(state.mapInArrow(words_known, known).union(pairs.mapInArrow(pairs_known, known)), "model")
    discard(*seats, both)
    return (model, float(np.log10(max(unseen, 1e-300) / (SWEEPS - 1))), 1 - pair_discount)


def added(rows: pa.Table | pa.RecordBatch, new: float, customers: float) -> tuple[np.ndarray, np.ndarray]:
    """The logarithm of the sum of a word's probabilities over the sweeps, and the sum of ``opened``."""
    unlikely = new + unpacked(rows, "parent")
    chance = np.where(unpacked(rows, "n", np.int64) > 0, np.logaddexp(np.log(np.maximum(
        unpacked(rows, "own"), 1e-300) / (STRENGTH + customers)), unlikely), unlikely)
    return np.logaddexp(unpacked(rows, "total"), chance), unpacked(rows, "all_opened") + unpacked(rows, "opened")


def look_up(texts: DataFrame, known: DataFrame, bits: int) -> DataFrame:
    """The ``values`` of ``known`` for the words and ``pairs`` of each block, by range.

    They stand in the order of the distinct keys; those of unknown keys are 0.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in each_row(batches):
            pairs = np.sort(pairs_of(block)[0])
            for is_pair, keys in enumerate((unpacked(block, "hash", np.uint64), pairs[firsts(pairs)])):
                yield dealt(keys, bits, block=block["block"][0].as_py(), pairs=bool(is_pair), keys=keys)

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows and known.num_rows and len(known["keys"][0].as_py()):
            pairs = asked["pairs"][0].as_py()
            keys = unpacked(known, "keys", np.uint64)
            values = unpacked(known, "values").reshape(1 if pairs else 3, -1)
            for row in asked.select(["block", "pairs", "range", "keys"]).to_pylist():
                wanted = np.frombuffer(row.pop("keys"), np.uint64)
                spot = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                out.append({**row, "values": np.where(keys[spot] == wanted, values[:, spot], 0.0).tobytes()})
        return pa.Table.from_pylist(out, pa.schema([("block", pa.int64()), ("pairs", pa.bool_()), ("range", pa.int64()),
                                                    ("values", pa.binary())]))

    return (texts.select("block", "hash", "places").mapInArrow(ask, "range long, block long, pairs boolean, keys binary")
            .groupBy("pairs", "range").cogroup(known.groupBy("pairs", "range"))
            .applyInArrow(answer, "block long, pairs boolean, range long, values binary"))


def score_documents(docs: DataFrame) -> DataFrame:
    """Score all documents by a model of those that aren't held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (tokens
    that occur in training), ``train_tokens``, ``base_score`` and ``score``.  Both scores are
    log10 probabilities of the text in which all words unknown to the training
    documents are one event: by smoothed word frequencies, and by the model.
    ``spelled_score`` also counts how the unknown words are written.  Null and empty
    texts are a lone end.  Rows without a ``doc_id`` are trained on; repeated rows count
    as often as they occur.  Other columns are ignored.
    """
    # Blocks are runs of rows as first read; written out, they stay as they are.
    texts = materialise(encode(docs), "encoded-texts")
    bits = int(totals(texts, "size")[0] // RANGE_WORDS).bit_length()
    vocabulary = materialise(count_words(texts, bits), "vocabulary")
    tokens, distinct_words = totals(vocabulary, "trained", "known")
    pairs = [materialise(count_pairs(texts, bits, part), "word-pairs") for part in range(min(PARTS, 1 << bits))]
    known, unseen, once = train(vocabulary, pairs, tokens, bits)

    def score(answers: pa.Table, rows: pa.Table) -> pa.Table:
        def answered(pairs: bool, keys: np.ndarray) -> np.ndarray:
            found = answers.filter(pc.equal(answers["pairs"], pairs))
            replies = dict(zip(found["range"].to_pylist(), found["values"].to_pylist()))
            values = np.zeros((1 if pairs else 3, len(keys)))
            for number, at in ranges(keys, bits):
                if number in replies:
                    values[:, at] = np.frombuffer(replies[number]).reshape(len(values), -1)
            return values

        lengths, places = unpacked(rows, "lengths", np.int64), unpacked(rows, "places", np.int32)
        starts = np.cumsum(lengths) - lengths
        counts, logs, news = answered(False, unpacked(rows, "hash", np.uint64))
        before, at = places[:-1], places[1:]
        base = np.log10((counts + 0.5) / (tokens + 0.5 * (distinct_words + 1)))
        pairs, _ = pairs_of(rows)
        order, pair_starts = distinct(pairs)
        own = answered(True, pairs[order[pair_starts]])[0][places_among_distinct(order, pair_starts)]
        # Pairs without an answer occur once in training, if at all, and not in held-out texts besides.
        seated = np.where(own > 0, own, np.where(held_tokens(rows), 0.0, once))
        seen, new = counts[at] > 0, news[before] + logs[at]
        spelled_log = np.log10(seated / (STRENGTH + counts[before]) + 10 ** new, out=new.copy(), where=seen)
        return pa.table({
            "doc_id": pc.list_flatten(rows["doc_id"]), "held_out": pc.list_flatten(rows["held_out"]),
            "n_tokens": lengths, "n_known": np.add.reduceat(seen, starts, dtype=np.int64),
            **{name: np.add.reduceat(value, starts) for name, value in (
                ("base_score", base[at]), ("spelled_score", spelled_log),
                ("score", np.where(seen, spelled_log, news[before] + unseen)))}})

    scores = []
    for part in range(PARTS):
        some = texts.where(F.col("part") == part)
        scores.append(materialise(
            look_up(some, known, bits).groupBy("block").cogroup(some.drop("words").groupBy("block")).applyInArrow(
                score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
                       "spelled_score double, score double"), "text-scores"))
    discard(texts, known)
    return reduce(DataFrame.union, scores).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "spelled_score")
