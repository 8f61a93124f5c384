"""Recurring word passages against a count of every window, on texts made up here."""

import hashlib
import random
from collections import Counter

import pytest

from tapcube.llm import phrase_automata


def without_recurring(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        out.append((len(w), sum(gone), hashlib.sha256(b" ".join(x for x, g in zip(w, gone) if not g)).hexdigest()))
    return out


@pytest.mark.parametrize("window, shard_words, shard_texts", [(9, 400_000, 20_000), (9, 60, 7), (1, 5, 50), (4, 50, 9)])
def test_recurring_passages(spark, monkeypatch, window, shard_words, shard_texts):
    # few and many shards, each with one or several tasks
    monkeypatch.setattr(phrase_automata, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(phrase_automata, "SHARD_TEXTS", shard_texts)
    rng = random.Random(8)
    phrases = [[rng.choice(["a", "B", "é", " ", "x,"]) + str(rng.randint(0, 99)) for _ in range(rng.randint(2, 25))] for _ in range(40)]
    texts = [rng.choice([" ", "\n", " \t"]).join(w for _ in range(rng.randint(0, 8)) for w in rng.choice(phrases)[rng.randint(0, 4) :]) for _ in range(150)]
    texts += texts[:20] + [None, "", "same " * 4000, " ".join(map(str, range(30_000)))]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, removed string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in phrase_automata.without_recurring_passages(docs, window).collect()}
    assert [got[i] for i in range(len(texts))] == without_recurring(texts, window)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([("a", "one two three"), ("a", "one two three"), (None, "two three")], "doc_id string, text string")
    got = sorted(phrase_automata.without_recurring_passages(docs, 3).collect(), key=lambda r: r.n_words)
    assert [(r.doc_id, r.n_removed) for r in got] == [(None, 0), ("a", 3), ("a", 3)]
    assert phrase_automata.without_recurring_passages(docs.limit(0)).isEmpty()
