"""Language identification: held-out accuracy, odd rows and a plain version of the learner."""

from collections import Counter
from math import copysign, exp, sqrt
from zlib import crc32

import numpy as np
import pytest

from terravigil.llm import language_id

#: Invented languages that share most letters and differ in their syllables.
SYLLABLES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["at", "ok", "im", "ar"], "çc": ["ça", "to", "im", "ré"]}


def _text(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 4))) for _ in range(words)).capitalize()


def test_held_out_texts_are_told_apart(spark):
    rng = np.random.default_rng(2)
    rows = [(i, _text(rng, lang, int(rng.integers(3, 80))), lang) for i in range(400)
            for lang in [rng.choice(list(SYLLABLES), p=[0.9, 0.05, 0.05])]]
    # Labels of the fold that is held out are wrong on purpose: none may be learnt.
    truth = {i: lang for i, _, lang in rows}
    rows = [(i, text, "zz" if crc32(str(i).encode()) % 4 == 2 else lang) for i, text, lang in rows]
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 % 3 ...", "bb"), (1003, "Kato mira", None), (5, rows[5][1], rows[5][2]),
           (None, "Kato mira", "aa"), (1004, "kato mira " * 20_000, "aa"), (1005, "中", None)]
    # The last columns carry names that the operator uses itself.
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows + odd],
                                 "doc_id long, text string, lang string, learner string, place int").repartition(3)
    found = language_id.predict_languages(docs).collect()
    assert sorted(str(row.doc_id) for row in found) == sorted(str(row[0]) for row in rows + odd)
    by_id = {row.doc_id: row for row in found}
    assert all(row.held_out == (row.doc_id is not None and crc32(str(row.doc_id).encode()) % 4 == 2) for row in found)
    assert {(by_id[i].lang_pred, by_id[i].score) for i in (1000, 1001, 1002)} == {("und", 0.0)}
    assert by_id[1003].lang_pred == by_id[None].lang_pred == by_id[1004].lang_pred == "aa"
    assert {row.lang_pred for row in found} == {*SYLLABLES, "und"}
    assert all(0 <= row.score <= 1 for row in found)
    held = [by_id[i] for i in truth if by_id[i].held_out]
    assert np.mean([row.lang_pred == truth[row.doc_id] for row in held]) > 0.97


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "Kato", None), (2, None, "aa")], "doc_id long, text string, lang string")
    assert {(row.lang_pred, row.score) for row in language_id.predict_languages(docs).collect()} == {("und", 0.0)}
    assert language_id.predict_languages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["a", "", "Banana bandana", "ÇA ça 中文"])
def test_ngram_counts(text):
    def bucket(gram):
        key = 0
        for char in gram:
            key = (key * 1_000_003 + ord(char) + 1) % 2**32
        return (key * 0x9E3779B1 % 2**32) >> 17

    padded = f" {text.lower()} "
    want = Counter(bucket(padded[i:i + n]) for n in (1, 2, 3) for i in range(len(padded) - n + 1))
    assert dict(zip(*(x.tolist() for x in language_id.grams(text)))) == want


def test_learning_step_equals_the_plain_formula():
    rng = np.random.default_rng(4)
    state = np.zeros((2, language_id.BUCKETS, 2))
    plain = {}
    a, b, l1, l2 = language_id.ALPHA, language_id.BETA, language_id.L1, language_id.L2
    for _ in range(30):
        buckets, values, language = np.sort(rng.choice(6, 3, replace=False)), rng.uniform(0, 1, 3), int(rng.integers(2))
        weights = {}
        for i in buckets.tolist():
            for k in (0, 1):
                z, n = plain.get((i, k), (0.0, 0.0))
                weights[i, k] = 0.0 if abs(z) <= l1 else -(z - copysign(l1, z)) / ((b + sqrt(n)) / a + l2)
        raised = [exp(sum(v * weights[i, k] for i, v in zip(buckets.tolist(), values))) for k in (0, 1)]
        for i, v in zip(buckets.tolist(), values):
            for k in (0, 1):
                gradient = (raised[k] / sum(raised) - (k == language)) * v
                z, n = plain.get((i, k), (0.0, 0.0))
                sigma = (sqrt(n + gradient**2) - sqrt(n)) / a
                plain[i, k] = z + gradient - sigma * weights[i, k], n + gradient**2
        language_id.learn(state, buckets, values, language)
    for (i, k), want in plain.items():
        assert np.allclose(state[:, i, k], want)
