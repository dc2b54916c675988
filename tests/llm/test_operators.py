"""The corpus operators on small tables, compared with brute force or an exact round trip."""

import hashlib
import re
from collections import Counter, defaultdict
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from terravigil.llm import (exact_dedup, language_model, mixing, near_dedup, neighbours, packing,
                            queries, repeats, sharding, shared, token_planes, tokens, toxicity)
from terravigil.llm.components import connected_components

WORDS = [f"w{i}" for i in range(400)]


def _texts():
    """Invented texts: random ones, copies, near copies, empty, null, tiny and long ones."""
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(WORDS, rng.integers(1, 120))) for _ in range(60)]
    base = rng.choice(WORDS, 150)
    for edits in (0, 1, 2, 4, 8, 16, 30):
        near = base.copy()
        near[rng.choice(150, edits, replace=False)] = "edit"
        texts.append(" ".join(near))
    return [*texts, texts[3], texts[3].replace(" ", " \n\t"), None, "", " ", "one", "One", "Ünï　cödé <|endoftext|>", "z" * 3000,
            " ".join(rng.choice(WORDS, 9000))]


@pytest.fixture(scope="module")
def rows():
    return [(i * 3, text, [None, "a", "b"][i % 3], "x", i) for i, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The last columns carry names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, size int").repartition(3)


@pytest.fixture(scope="module")
def labels(spark, rows):
    return spark.createDataFrame([(row[0], row[0] % 2) for row in rows], "doc_id long, toxic int")


def _by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_exact_copies_and_a_second_batch(spark, docs, rows):
    index = exact_dedup.new_index(spark, buckets=3)
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    found = _by_id(exact_dedup.find_copies(docs, index))
    assert len(found) == len(rows)
    for text, ids in groups.items():
        for doc_id in ids:
            row = found[doc_id]
            assert (row.keep_id, row.group_size, row.kept) == (min(ids), len(ids), doc_id == min(ids))
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    later = spark.createDataFrame([(1, rows[5][1]), (2, "never seen")], "doc_id long, text string")
    assert [r.doc_id for r in exact_dedup.drop_copies(later, index).collect()] == [2]
    assert exact_dedup.drop_copies(docs, exact_dedup.new_index(spark)).columns == docs.columns


@pytest.mark.parametrize("length", [2, 5])
def test_near_copies_match_all_pairs(docs, rows, length):
    sets, parent = {}, {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + length]) for i in range(max(len(words) - length, 0) + 1)} if words else set()
        parent[doc_id] = doc_id

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = _by_id(near_dedup.near_copies(docs, length))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_pipeline_keeps_texts_that_share_only_short_phrases(spark):
    # Six scattered edits in 150 words leave 0.85 of the two-word shingles, 0.66 of the five-word ones.
    edited = [f"edit{i}" if i % 25 == 12 else word for i, word in enumerate(WORDS[:150])]
    table = spark.createDataFrame([(1, " ".join(WORDS[:150])), (2, " ".join(edited)), (3, " ".join(WORDS[:149]))],
                                  "doc_id long, text string")
    assert near_dedup.near_copies(table).where("kept").count() == 1
    assert {row.doc_id for row in corpus_pipeline.drop_near_copies(spark, table, "").collect()} == {1, 2}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40)], "a long, b long")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(31), 0), 40: 40, 50: 40}


def _encoded(rows):
    tokenizer = tokens.Tokenizer.from_str(tokens.tokenizer_json())
    return {row[0]: np.array([*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2], "<u4") for row in rows}


def test_words_encode_as_the_tokenizer_does_in_any_company():
    """Texts made up for the test: letters, accents, endings, control characters and special tokens."""
    rng = np.random.default_rng(3)
    parts = [*map(chr, range(0x180)), *"   '''\n<|>sstdmlaH̱́̇ΣςБ中٣½Ⅷ　​😀",
             "'ll", "'RE", "<|endoftext|>", "<|ENDOFTEXT|>"]
    rows = [(i, "".join(rng.choice(parts, rng.integers(0, 30)))) for i in range(3000)]
    encoder = tokens.WordEncoder(tokens.tokenizer_json())
    found = encoder.encode(text for _, text in rows)
    assert [ids.tolist() for ids in found] == [ids.tolist() for ids in _encoded(rows).values()]


def test_a_word_is_encoded_once_for_all_capitals_and_punctuation():
    encoder = tokens.WordEncoder(tokens.tokenizer_json())
    before = set(encoder)
    list(encoder.encode(["Zebrafish, zebrafish. (ZEBRAFISH)", "zebrafish; zebraFish!"]))
    assert [word for word in set(encoder) - before if b"zebrafish" in word.lower()] == [b"zebrafish"]


def test_texts_encoded_in_groups_keep_their_ids_and_order(rows, monkeypatch):
    monkeypatch.setattr(tokens, "GROUP_CHARS", 500)
    found = tokens.WordEncoder(tokens.tokenizer_json()).encode(row[1] or "" for row in rows)
    for ids, wanted in zip(found, _encoded(rows).values(), strict=True):
        assert ids.tolist() == wanted.tolist()
        assert ids.base is None  # a piece that waits for its window keeps no other text in memory


def test_packed_pieces_cover_every_token_once(docs, rows):
    ids, windows, pieces = _encoded(rows), defaultdict(list), defaultdict(list)
    for row in packing.pack(docs, window=512).collect():
        assert crc32(ids[row.doc_id][row.start:row.start + row.length]) == row.ids_crc32
        assert row.doc_tokens == len(ids[row.doc_id])
        windows[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append((row.start, row.length))
    for parts, size in [(p, len(ids[d])) for d, p in pieces.items()] + [(w, None) for w in windows.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == size if size else at <= 512
    assert pieces.keys() == ids.keys()


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    token_planes.write_tokens(docs, str(tmp_path / "t"))
    found, at = _by_id(token_planes.token_checksums(spark, str(tmp_path / "t"))), 0
    for doc_id, ids in sorted(_encoded(rows).items()):
        row = found[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), crc32(ids))
        at += len(ids)


def test_planes_restore_ids_over_several_blocks():
    ids = np.arange(150_000, dtype="<u4") * 7
    assert (token_planes.from_planes(token_planes.to_planes(ids)) == ids).all()


def test_targets_stop_at_two_passes_and_pass_on_the_rest():
    assert mixing.source_targets([100, 100, 100]) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.source_targets([0, 10]) == [0, 15]


def test_block_permutations_are_permutations():
    for size in (1, 2, 5, 64, 1000):
        assert sorted(mixing.permuted(np.arange(size), size, 3)) == list(range(size))


def test_mix_comes_near_its_targets_and_repeats_itself(docs, rows):
    first, again = (sorted(map(tuple, mixing.words_taken(docs).collect()), key=str) for _ in range(2))
    assert first == again and len(first) == len(rows)
    taken = Counter()
    for _, size, source_size, target, words in first:
        assert words <= 2 * size
        taken[source_size, target] += words
    for (_, target), words in taken.items():
        assert abs(words - target) <= 3 * mixing.BLOCK_WORDS
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(row.text.encode().split()) for row in mixed.collect()) == sum(taken.values())


def test_tiny_source_beside_a_huge_one_gives_both_passes(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 100)  # so that the mix has several shards
    texts = [(i, " ".join(WORDS[:300]), "huge") for i in range(300)]
    table = spark.createDataFrame([*texts, (1000, " ".join(WORDS[:20]), "tiny"), (1001, " ".join(WORDS[:131]), "tiny too")],
                                  "doc_id long, text string, source string")
    for seed in range(4):
        found = _by_id(mixing.words_taken(table, seed=seed))
        assert (found[1000].taken, found[1001].taken) == (40, 262)
        huge = sum(found[i].taken for i in range(300))
        assert abs(huge - found[0].target) <= mixing.BLOCK_WORDS


def test_every_slot_lies_in_one_shard():
    sizes = [20, 100, 10**9, 0, 3 * 10**8 + 1]
    targets = mixing.source_targets(sizes)
    slots = mixing.source_slots(sizes, targets)
    total = sum(slots)
    shards = -(-total // mixing.SHARD_SLOTS)
    assert slots[:2] == [2, 2] and slots[3] == 0
    for n in slots:
        before = [mixing.slots_before(shard, n, total, 0.999999) for shard in range(shards + 1)]
        assert (before[0], before[-1]) == (0, n) and before == sorted(before)


def test_toxic_words_are_learned_and_held_out_documents_found(spark):
    # Made up for the test: "badword" marks the toxic texts.
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(WORDS, 30)) + (" Badword!" if i % 4 == 0 else ""), int(i % 4 == 0))
            for i in range(400)] + [(1001, None, None), (1002, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = _by_id(toxicity.score_documents(table.drop("toxic"), table.select("doc_id", "toxic")))
    assert all(found[i].predicted == int(toxic or 0) for i, _, toxic in rows)
    assert found[4].held_out == (crc32(b"4") % 5 == 0)
    assert toxicity.drop_toxic(table, table.select("doc_id", "toxic")).count() == 302


def test_nearest_examples_equal_brute_force():
    rng = np.random.default_rng(3)
    terms = [bytes([65 + i]) for i in range(12)]
    examples = [(i, i % 2, Counter(terms[j] for j in rng.choice(12, 4))) for i in range(700)]
    index = toxicity.ExampleIndex(examples, {term: 1 + i / 3 for i, term in enumerate(terms)})
    for _, _, query in examples[:20]:
        own = index.vector(query)
        cosines = np.array([sum(own.get(t, 0) * w for t, w in index.vector(c).items()) for _, _, c in examples])
        assert np.allclose(index.nearest(query)[1], np.sort(cosines)[::-1][:toxicity.NEIGHBOURS])


def test_nearest_vectors_reach_their_recall_and_break_ties_by_id(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1500, 16)).round(3)
    points[700:760] = points[20]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [(2000, None, "x"), (2020, [0.0] * 16, "x"), (2040, [float("nan")] * 16, "x"), (2060, [None] * 16, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    found = defaultdict(list)
    for row in neighbours.nearest(table).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.vec_id)
    hits = 0
    for query in range(0, 1500, 20):
        scores = (points * points[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:20]) & set(found[query]))
    assert found.keys() == set(range(0, 1500, 20)) and hits >= 0.9 * 20 * 75
    assert [i for i in found[20] if 700 <= i < 760] == list(range(700, 700 + sum(700 <= i < 760 for i in found[20])))


def test_shards_keep_their_limit(docs, rows):
    found, sizes = _by_id(sharding.assign_shards(docs, limit_bytes=4000)), Counter()
    for doc_id, text, *_ in rows:
        sizes[found[doc_id].shard] += len((text or "").encode())
    assert all(r.shard_bytes == sizes[r.shard] and (r.shard_bytes <= 4000 or r.shard_docs == 1) for r in found.values())
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_written_shards_hold_every_document_once_and_keep_their_limit(spark, docs, rows, tmp_path):
    # Rows without an id, and two texts under one id, are documents like any other.
    more = docs.union(spark.createDataFrame([(None, "no id", None, None, 1), (3, "same id", "a", "x", 2)], docs.schema))
    path = str(tmp_path / "shards")
    sharding.write_shards(more, path, limit_bytes=4000)
    written = spark.read.parquet(path)
    assert sorted(map(str, written.select(docs.columns).collect())) == sorted(map(str, more.collect()))
    sizes = defaultdict(list)
    for row in written.collect():
        sizes[row.shard].append(len((row.text or "").encode()))
    assert len(sizes) > 5 and all(sum(s) <= 4000 or len(s) == 1 for s in sizes.values())
    expected = sharding.assign_shards(more, limit_bytes=4000)
    assert sorted(map(str, sharding.read_shards(spark, path).collect())) == sorted(map(str, expected.collect()))


def test_query_of_document_shards_writes_the_texts(spark, docs, rows, tmp_path, monkeypatch):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(queries, "work_dir", lambda spark, label: str(tmp_path / label))
    assert queries.document_shards(spark, str(tmp_path)).count() == len(rows)
    written = spark.read.parquet(str(tmp_path / "document-shards"))
    assert Counter(row.text for row in written.collect()) == Counter(row[1] for row in rows)


def test_language_model_predicts_held_out_texts_better_than_frequencies(docs, rows):
    found = _by_id(language_model.score_documents(docs))
    counts = Counter()
    for doc_id, text, *_ in rows:
        if crc32(str(doc_id).encode()) % 5 != 1:
            counts.update([*(text or "").encode().lower().split(), b"\n"])
    total = sum(counts.values())
    for doc_id, text, *_ in rows:
        words, row = [*(text or "").encode().lower().split(), b"\n"], found[doc_id]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(base) and row.spelled_score <= row.score + 1e-9 < 1e-6
    held = [row for row in found.values() if row.held_out]
    assert held and sum(row.score for row in held) > 1.02 * sum(row.base_score for row in held)


def test_language_model_knows_which_words_follow_each_other(spark):
    rng = np.random.default_rng(6)
    pairs = [f"{a} {b}" for a, b in zip(WORDS[:20], WORDS[20:40])]
    texts = [" ".join(rng.choice(pairs, 30)) for _ in range(100)]
    held = [i for i in range(1000, 1100) if crc32(str(i).encode()) % 5 == 1][:2]
    reordered = " ".join(sorted(texts[0].split(), key=lambda word: int(word[1:])))
    rows = [*enumerate(texts), (held[0], texts[0]), (held[1], reordered)]
    found = _by_id(language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[held[0]].base_score == pytest.approx(found[held[1]].base_score)
    assert found[held[0]].score > found[held[1]].score + 20 and found[held[0]].score > found[held[0]].base_score + 20


def test_words_of_texts_are_found_and_hashed_alike(spark):
    texts = [None, "", " Ab\u00c9 c\t\nabcdefghij ", "x" * 70 + " " + "x" * 64 + " \x00 \u00a0", "abcdefghij ab\u00c9"]
    words = language_model.Words(pa.array(texts))
    plain = [word for text in texts for word in (text or "").encode().lower().split()]
    assert words.counts.tolist() == [len((text or "").encode().split()) for text in texts]
    assert words.spelled_out(np.arange(len(plain))).to_pylist() == plain
    assert len(set(words.hashes.tolist())) == len(set(plain)) == len(set(zip(plain, words.hashes.tolist())))


def test_language_model_scores_alike_in_many_ranges_and_leaves_only_its_scores(spark, docs, monkeypatch, tmp_path):
    whole = _by_id(language_model.score_documents(docs))
    monkeypatch.setattr(language_model, "RANGE_WORDS", docs.count() * 5)
    monkeypatch.setattr(shared, "work_dir", lambda spark, label: str(tmp_path / f"{label}-{uuid4().hex}"))
    dealt = _by_id(language_model.score_documents(docs))
    assert {path.name.rsplit("-", 1)[0] for path in tmp_path.iterdir() if path.is_dir()} == {"text-scores"}
    assert dealt.keys() == whole.keys()
    for doc_id, row in dealt.items():
        assert row[:5] == whole[doc_id][:5] and row.base_score == pytest.approx(whole[doc_id].base_score)
        assert row.score == pytest.approx(whole[doc_id].score, rel=0.1, abs=1)


def test_language_model_keeps_no_table_that_seats_have_replaced(spark, docs, monkeypatch, tmp_path):
    kept, write = {}, language_model.materialise

    def watched(df, label):
        table = write(df, label)
        kept[label] = {path.name.rsplit("-", 1)[0] for path in tmp_path.iterdir() if path.is_dir()}
        return table

    monkeypatch.setattr(shared, "work_dir", lambda spark, label: str(tmp_path / f"{label}-{uuid4().hex}"))
    monkeypatch.setattr(language_model, "materialise", watched)
    assert language_model.score_documents(docs).count() == docs.count()
    assert kept["model"] == {"encoded-texts", "word-seats", "pair-seats", "model"}


def test_blocks_of_texts_hold_each_word_once_and_all_places(spark):
    texts = ["b a  B", None, "", "c a", "a " * 40]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    block, = language_model.encode(table).collect()
    assert block.doc_id == [*range(5)]
    words, hashes, places = block.words.split(b" "), np.frombuffer(block.hash, np.uint64), np.frombuffer(block.places, np.int32)
    assert sorted(words) == [b"\n", b"a", b"b", b"c"] and (hashes[1:] > hashes[:-1]).all()
    plain = [word for text in texts for word in [*(text or "").encode().lower().split(), b"\n"]]
    assert [words[i] for i in places] == [b"\n", *plain] and block.size == len(plain)


def test_blocks_of_texts_reach_across_batches(monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 8)
    batch = pa.RecordBatch.from_pydict({"text": ["b a  B", None, "", "c a", "a " * 40, "d"]})
    for rows in (1, 4, 6):
        blocks = language_model.text_blocks(batch.slice(i, rows) for i in range(0, 6, rows))
        assert [(number, block.num_rows) for number, block in blocks] == [(0, 4), (1, 1), (11, 1)]


def test_spelling_probabilities_sum_to_one():
    codes, _ = language_model.spelled([b"abc", b"abd", b"b"])
    codes, counts = np.unique(codes, return_counts=True)
    model = language_model.Spelling(codes, counts.astype(float), np.random.default_rng(1))
    assert np.allclose(np.exp(model.logs).sum(axis=1), 1)


def test_empty_tables_give_empty_results(spark, docs, labels, tmp_path):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    token_planes.write_tokens(none, str(tmp_path / "t"))
    for result in (exact_dedup.find_copies(none, exact_dedup.new_index(spark)), near_dedup.near_copies(none),
                   packing.pack(none), token_planes.token_checksums(spark, str(tmp_path / "t")),
                   mixing.words_taken(none), mixing.mixed_documents(none), toxicity.score_documents(none, labels),
                   sharding.assign_shards(none), language_model.score_documents(none), neighbours.nearest(vectors)):
        assert result.count() == 0
    assert toxicity.score_documents(docs, labels.limit(0)).where("predicted = 0").count() == docs.count()


def test_repeated_rows_and_missing_ids_are_tolerated(spark, docs, labels):
    more = docs.union(docs.limit(9)).union(spark.createDataFrame([(None, "w1 w2 w3", None, None, None)], docs.schema))
    n = more.count()
    for result in (exact_dedup.find_copies(more, exact_dedup.new_index(spark)), near_dedup.near_copies(more),
                   toxicity.score_documents(more, labels), sharding.assign_shards(more),
                   language_model.score_documents(more)):
        assert result.count() == n
    assert packing.pack(more).where("start = 0").count() == n
    assert mixing.words_taken(more).count() == n


def test_exact_dedup_keeps_new_texts_without_an_id(spark):
    texts = [(1, "a b c", "s"), (1, "a b c", "s"), (1, "other text", "s"), (None, "no id", "s"), (None, "no id", "s"),
             (None, "none here", "t"), (2, "no  id", "s"), (3, None, None)]
    table = spark.createDataFrame(texts, "doc_id long, text string, source string")
    kept = exact_dedup.drop_copies(table, exact_dedup.new_index(spark)).collect()
    assert sorted(kept, key=str) == sorted([texts[0], texts[2], texts[5], texts[6], texts[7]], key=str)


def test_shards_keep_a_column_of_their_own_name(spark, tmp_path):
    table = spark.createDataFrame([(1, "a", "x", "y"), (2, "b", "z", None)], "doc_id long, text string, Shard string, shard_ string")
    sharding.write_shards(table, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(tuple, written.select("doc_id", "text", "Shard__", "shard_").collect())) == sorted(map(tuple, table.collect()))


def test_pipeline_runs_on_odd_rows(spark, docs, rows, tmp_path):
    labelled = spark.createDataFrame([(row[0], 0) for row in rows], "doc_id long, toxic int")
    more = docs.union(docs.limit(9)).union(spark.createDataFrame([(None, "w1 w2 w3 w4", None, None, None)], docs.schema))
    more.write.parquet(str(tmp_path / "documents.parquet"))
    labelled.write.parquet(str(tmp_path / "labels.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Small sources are taken whole and twice, so each text that stays is packed.
    texts = {row[0]: re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "") for row in rows}
    packed = {row.doc_id for row in found}
    assert packed - {None} <= texts.keys()
    assert len({texts[i] for i in packed - {None}}) == len(packed - {None}) > 60


def _repeats_by_brute_force(texts, length):
    """Per text, whether each byte lies in a string of ``length`` bytes that starts elsewhere too."""
    data = [(text or "").encode() for text in texts]
    counts = Counter(text[i:i + length] for text in data for i in range(len(text) - length + 1))
    for text in data:
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                covered[i:i + length] = True
        yield text, covered


@pytest.mark.parametrize("length", [60, 400])
def test_repeated_passages_equal_brute_force(spark, length):
    rng = np.random.default_rng(length)
    letters = lambda n: "".join(rng.choice(list("abcdefgh é"), n))
    shared = [letters(n) for n in (length - 8, length // 2, length, length, length + 1, 3 * length)]
    texts = [letters(rng.integers(0, 300)) + shared[i % 6] + letters(rng.integers(0, 300)) for i in range(60)]
    whole = letters(5 * length)
    texts += [whole, whole, whole[:777] + "#" + whole[777:], whole[50:length + 70], None, None, "",
              "z" * (length + 1), "z" * (length - 1), "ab" * length, "abc" * length, shared[2], letters(2000) * 2]
    rows = [(None if i == 7 else i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, first string").repartition(3)
    found = defaultdict(list)
    for row in repeats.cut_repeats(docs, length).collect():
        found[row.doc_id].append(row)
    assert len(found) == len(rows) and len(found[3]) == 2
    for (doc_id, *_), (text, covered) in zip(rows, _repeats_by_brute_force([*texts, texts[3]], length)):
        for row in found[doc_id]:
            assert row.kept == bytes(np.frombuffer(text, np.uint8)[~covered]), doc_id
            assert row.n_bytes == len(text)
            assert len(row.spans) == np.sum(np.diff(np.append(0, covered.astype(int))) == 1)


def test_long_texts_are_read_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK", 500)
    repeats._constants.cache_clear()
    text = "".join(np.random.default_rng(3).choice(list("abcd"), 3000))
    pieces = [piece for group in repeats._pieces([text, "x" + text], 100) for piece in group]
    assert sum(len(data) - 99 for *_, data in pieces) == 2901 + 2902
    repeats._constants.cache_clear()


def test_no_documents_have_no_repeated_passages(spark, docs):
    assert repeats.cut_repeats(docs.limit(0)).count() == 0
