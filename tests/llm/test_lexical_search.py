"""Ranked lexical search against a plain scorer."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from terravigil.llm import lexical_search

WORDS = [f"w{i}" for i in range(60)] + ["Éa", "ça", "中文", "x9"]


def _plain(docs, items, k):
    def terms(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(lexical_search.TERM, lower)

    counts = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs if doc_id is not None]
    filled = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    asked = {}
    for item_id, text, *_ in items:
        if item_id is not None:
            asked.setdefault(item_id, set()).update(terms(text))
    out = []
    for item_id, wanted in asked.items():
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * filled // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if t in c)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Invented texts, with copies (ties), a very long one and odd ones."""
    rng = np.random.default_rng(3)
    common = 1 / np.arange(1, len(WORDS) + 1)
    texts = [" ".join(rng.choice(WORDS, rng.integers(1, 60), p=common / common.sum())) for _ in range(150)]
    texts += [texts[0], texts[0], None, "", "...", "W3, w3;W3", "\x00w4\x7fw5", "w7 " * 20_000, "ÉA éa Éa"]
    return [(i, text, "n") for i, text in enumerate(texts)] + [(5, texts[5], "again"), (None, "w1 w2", "no id")]


ITEMS = [(1, "W0 w1, w50 w51"), (2, "中文 x9 nowhere"), (3, None), (4, "!"), (5, "w3 w3 Éa"), (5, "w40"), (None, "w1"),
         (-6, "w7"), (7, " ".join(WORDS))]


@pytest.mark.parametrize("block,bundle", [(10_000, 256), (7, 2)])
def test_search_equals_a_plain_scorer(spark, monkeypatch, rows, block, bundle):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", bundle)
    # The last columns carry names that the search uses itself.
    docs = spark.createDataFrame(rows, "doc_id long, text string, term string").repartition(3)
    items = spark.createDataFrame([(*item, 1) for item in ITEMS], "item_id long, text string, bundle int")
    found = lexical_search.search(docs, items, 20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _plain(rows, ITEMS, 20)


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([(1, "w1")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert lexical_search.search(docs, items).count() == 1
