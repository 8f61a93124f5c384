"""Ranked search against scoring every text, on texts made up here."""

import math
import random
import re
from collections import Counter

import pytest

from tapcube.llm import signature_search


def words(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))


def every_score(docs, items, top):
    counted = [(i, c) for i, t in docs if (c := words(t))]
    texts, total = len(counted), sum(c.total() for _, c in counted)
    holders = Counter(w for _, c in counted for w in c)
    out = {}
    for item, text in items:
        found = []
        for i, c in counted:
            m = 50 + 50 * c.total() * texts // total
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in words(text) if c[w])
            if score > 0:
                found.append((-score, i))
        out[item] = [(rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:top], 1)]
    return {item: rows for item, rows in out.items() if rows}


@pytest.mark.parametrize("terms", [4096, 5])
def test_ranks_equal_those_of_every_score(spark, terms):
    rng = random.Random(6)
    common, rare = [f"w{i}" for i in range(40)], [f"Été{i}" for i in range(400)]
    texts = [" ".join(rng.choices(common, k=rng.randint(1, 80)) + rng.choices(rare, k=rng.randint(0, 9))) for _ in range(700)]
    texts += texts[:30] + [texts[5]] * 60 + [None, "", " ,.", "w1 " * 5000, " ".join(rare * 9)]
    docs = list(enumerate(texts))
    items = [(i, " ".join(rng.choices(common, k=6) + rng.choices(rare, k=3))) for i in range(12)]
    items += [(20, texts[5]), (21, None), (22, "unseen"), (23, "W1, w1!")]
    got = {}
    result = signature_search.ranked_texts(
        spark.createDataFrame([(*d, 1.0) for d in docs], "doc_id long, text string, score double"), spark.createDataFrame(items, "item_id long, text string"), 20, terms
    )
    for r in result.collect():
        got.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    assert {k: sorted(v) for k, v in got.items()} == every_score(docs, items, 20)


def test_search_of_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string"), spark.createDataFrame([(None, "a"), (None, "b")], "item_id string, text string")
    got = signature_search.ranked_texts(docs, items).collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in sorted(got, key=lambda r: r["rank"])] == [(None, 1, None), (None, 2, 1), (None, 3, 1)]
    assert signature_search.ranked_texts(docs.limit(0), items).isEmpty()
    assert signature_search.ranked_texts(docs, items.limit(0)).isEmpty()
