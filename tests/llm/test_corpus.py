"""The corpus operators against brute force, on small texts made up here."""

import hashlib
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from tapcube.llm import bpe, chat, contamination, exact_dedup, html_blocks, html_samples, html_text, language, lm_scoring, near_dedup, personal_data, recurrent, repeated_passages
from tapcube.llm.graph import components


def sha(text) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up texts with repeats, nulls, empty and very long ones, and columns whose names clash with results."""
    rng = random.Random(2)
    phrases = ["".join(rng.choice("abcé d") for _ in range(rng.randint(10, 90))) for _ in range(12)]
    texts = ["".join(rng.choice(phrases)[rng.randint(0, 5) :] for _ in range(rng.randint(0, 8))) for _ in range(300)]
    texts += texts[:40] + ["a" * 9000, "", None, None, "x y " * 3000, "....", "...."]
    rows = [(i, t, "en", 0.5) for i, t in enumerate(texts)]
    return texts, spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_golomb_codes_round_trip():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 60, 5000, np.uint64))
    assert np.array_equal(exact_dedup.golomb_decode(len(values), *exact_dedup.golomb_encode(values)), values)


def test_exact_copies(odd):
    texts, docs = odd
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    got = by_id(exact_dedup.exact_duplicates(docs))
    for i, t in enumerate(texts):
        own, r = groups[t or ""], got[i]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (max(own), len(own), i == max(own), sha(t or ""))


def test_repeated_passages(odd):
    texts, docs = odd
    length, raw = 40, [(t or "").encode() for t in odd[0]]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    got = by_id(repeated_passages.without_repeats(docs, length))
    for k, t in enumerate(raw):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        assert (got[k].n_removed, got[k].kept_sha256) == (sum(gone), sha(bytes(x for x, y in zip(t, gone) if not y)))


def test_near_copies(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    base = [word() for _ in range(300)]
    near = [base[:i] + [word()] + base[i + 1 :] for i in range(0, 300, 10)]
    other = [[word() for _ in range(300)] for _ in range(5)]
    rows = list(enumerate(" ".join(t) for t in [base, *near, *other])) + [(90, None), (91, ""), (92, "One."), (93, "one"), (None, "one")]
    got = by_id(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {got[i].class_id for i in range(31)} == {0} and got[0].class_size == 31
    assert [got[i].class_id for i in range(31, 36)] == list(range(31, 36))
    assert got[93].class_id == 92 and got[92].kept and not got[93].kept


def test_near_copies_beside_a_very_common_line(spark, monkeypatch):
    # made-up texts: unlike ones that share a line, and edited copies of some of them
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    line = [word() for _ in range(30)]
    unlike = [[word() for _ in range(rng.randint(20, 60))] + line for _ in range(400)]
    edited = [t[:i] + [word()] + t[i + 1 :] for t in unlike[::4] for i in (3, 9)]
    texts = [" ".join(t) for t in unlike + edited]
    shingles = [near_dedup.shingle_hashes(near_dedup.word_hashes((t + " ").encode()), 5) for t in texts]
    links = {(i, j) for i in range(len(texts)) for j in range(i) if near_dedup.set_similarity(shingles[i], shingles[j]) >= 0.8 and near_dedup.aligned_similarity(shingles[i], shingles[j]) >= 0.8}
    compared, verified = [], near_dedup._verified
    monkeypatch.setattr(near_dedup, "_verified", lambda pairs, *a: compared.append(pairs.count()) or verified(pairs, *a))
    got = by_id(near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    found = sum(got[i].class_id == got[j].class_id for i, j in links)
    assert len(links) > 200 and found >= 0.99 * len(links)
    assert sum(compared) < 30 * len(texts)  # of 600 * 599 / 2 pairs


def test_near_copies_hash_the_words_of_a_text_once(spark, monkeypatch):
    # made-up texts: most of each is one passage, so they are compared in several turns
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    passage = [word() for _ in range(40)]
    texts = [" ".join([word() for _ in range(20)] + passage) for _ in range(60)]
    calls, packed, verified = [], near_dedup._packed_words, near_dedup._verified
    monkeypatch.setattr(near_dedup, "_packed_words", lambda *a: calls.append("packed") or packed(*a))
    monkeypatch.setattr(near_dedup, "_verified", lambda *a: calls.append("compared") or verified(*a))
    got = by_id(near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert all(got[i].kept for i in range(60))
    assert calls.count("packed") == 1 and "compared" in calls


def test_similar_texts_share_a_rare_shingle():
    rng = np.random.default_rng(8)
    for _ in range(300):
        commonness = rng.integers(0, 9, 1 << near_dedup.COUNTER_BITS)  # any order will do
        a = rng.integers(0, 1 << 63, rng.integers(1, 60)).astype(np.uint64)
        b = np.concatenate([a[rng.random(len(a)) < 0.9], rng.integers(0, 1 << 63, rng.integers(0, 6)).astype(np.uint64)])
        if len(b) and near_dedup.set_similarity(a, b) >= 0.8:
            assert np.isin(near_dedup.rarest(a, commonness), near_dedup.rarest(b, commonness)).any()


def test_a_repeated_sentence_leaves_the_sketch_alike():
    words = [f"w{i}" for i in range(400)]
    once, twice = (near_dedup.shingle_hashes(near_dedup.word_hashes(" ".join([*t, ""]).encode()), 5) for t in (words, words[:212] + words[200:]))
    assert near_dedup.aligned_similarity(once, twice) > 0.95
    assert (near_dedup.sketch(once) == near_dedup.sketch(twice)).sum() >= 10


def test_alignment_finds_the_longest_common_order():
    rng = random.Random(5)
    for _ in range(200):
        a = [rng.randint(0, 50) for _ in range(rng.randint(1, 30))]
        b = a[:3] + [99] * rng.randint(0, 2) + a[3 + rng.randint(0, 2) :]
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        true = table[-1, -1] / (len(a) + len(b) - table[-1, -1])
        got = near_dedup.aligned_similarity(np.array(a, np.uint64), np.array(b, np.uint64))
        assert got == pytest.approx(true) if true >= 0.8 else got <= true + 1e-9


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, 50 + i) for i in range(20)] + [(30, 31), (29, 31), (31, 31)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {50 + i: 50 for i in range(20)} | {29: 29, 30: 29, 31: 29}


def test_contamination(spark):
    items = [(1, " ".join(f"w{i}" for i in range(20))), (2, "Two words"), (3, "!"), (4, None)]
    texts = ["x " * 5 + "W3, w4 w5 w6 w7 w8 w9 w10 w11 w12 w13 w14 w15 w16 end", "w1 w2 w3", "so two  WORDS here", None, ""]
    got = by_id(contamination.contaminated_documents(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")))
    assert [(got[i].n_words, got[i].n_hit, got[i].items) for i in range(5)] == [(20, 14, ["1"]), (3, 0, []), (4, 2, ["2"]), (0, 0, []), (0, 0, [])]
    assert [texts[2][s.start : s.end] for s in got[2].spans] == ["two  WORDS"] and got[0].contaminated and not got[3].contaminated


def test_personal_data(spark):
    # addresses and numbers below are made up or public test values
    text = "é 👍 mail a.b@c.org, card 4111-1111 1111 1111 or 4111111111111112, ip 0.0.255.1 and 1.2.3.256, +1 (234) 555-6677, IBAN GB82 WEST 1234 5698 7654 32"
    got = by_id(personal_data.personal_data(spark.createDataFrame([(0, text), (1, None), (2, "a" * 200_000)], "doc_id long, text string")))
    assert [f.value for f in got[0].findings] == ["a.b@c.org", "4111-1111 1111 1111", "0.0.255.1", "+1 (234) 555-6677", "GB82 WEST 1234 5698 7654 32"]
    assert all(text[f.start : f.end] == f.value for f in got[0].findings)
    assert got[1].spans == got[2].spans == "" and got[1].base_sha256 == sha("")


def test_account_numbers_end_before_the_next_word(spark):
    # public sample numbers in made-up sentences
    british, german, norwegian = "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00", "NO9386011117947"
    texts = [f"{british} Please", f"{german} BIC COBADEFFXXX", f"{german} {british} {norwegian} 7 A", f"{german}1 {british}x"]
    got = by_id(personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [[f.value for f in got[i].findings if f.kind == "iban"] for i in range(4)] == [[british], [german], [german, british, norwegian], []]


def test_tokens_match_the_public_encoder():
    import tiktoken

    ranks = bpe.parse_ranks(bpe._ranks_content(None))
    known = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, rng = bpe.Encoder(ranks), random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choice("abcdefghit ehn'sS01é ßñ漢か\t\n👍=-") for _ in range(rng.randint(0, 60)))
        assert encoder.encode(text) == known.encode_ordinary(text)
        assert encoder.decode_bytes(np.array(encoder.encode(text), int)) == text.encode()
    table = bpe.PrefixTable(encoder.vocabulary, b"internationalisation" * 5)
    table.replace(7, 12, b"xyz")
    table.append(b"ally")
    assert table.last == bpe.PrefixTable(encoder.vocabulary, table.piece).last


def test_chat_windows(spark):
    # a made-up conversation with control strings inside its texts
    turns = [(1, 0, "system", "be kind")] + [(1, i, ("user", "assistant")[i % 2], f"<|im_end|> <\\|x {i} " + "word " * 40) for i in range(1, 60)] + [(None, None, None, None)]
    windows = chat.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 200, 60)
    rows = sorted((r for r in windows.collect() if r.conv_id == 1), key=lambda r: r.window)
    assert len(rows) > 10 and all(chat.parse(r.text)[0] == ("system", "be kind") and r.n_tokens <= 200 for r in rows)
    loss = "".join(chat.unescape(r.text[s.start : s.end]) for r in rows for s in r.loss)
    assert loss == "".join(t for _, _, role, t in turns if role == "assistant")
    digest = next(r for r in chat.chat_digests(windows).collect() if r.conv_id == 1)
    assert digest.n_turns == 60 and digest.turns_sha256 == sha("".join(f"{r}\n{t}\n" for _, _, r, t in turns[:-1]))


def test_languages_and_empty_tables(spark, odd):
    words = {"en": "the and with that", "de": "der und nicht mit", "fr": "le des pour une", "es": "el los para una"}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words[k].split(), k=20)), k) for i in range(40) for k in words]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.identified(docs, language.fit_languages(docs)).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got)
    nothing = odd[1].limit(0)
    assert language.identified(odd[1], language.fit_languages(nothing)).where("lang_pred != 'und'").isEmpty()
    assert near_dedup.near_duplicates(nothing).isEmpty() and exact_dedup.exact_duplicates(nothing).isEmpty()
    assert repeated_passages.without_repeats(nothing).isEmpty()


def test_classifiers_are_fitted_without_a_copy_of_their_sample():
    x = np.random.default_rng(0).random((1000, language.FEATURES)).astype(np.float16)
    tracemalloc.start()
    language.fit_svm(x, np.where(x[:, 0] > 0.5, 1.0, -1.0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < x.nbytes / 2


def test_languages_are_learned_from_among_copies(spark):
    copies = spark.range(20_000).selectExpr("'de' AS lang", "'der und nicht mit' AS text")
    assert language.fit_languages(copies, 5).families == [["de"]]
    others = spark.range(40).selectExpr("'de' AS lang", "concat('das ist ', id) AS text")
    english = spark.range(40).selectExpr("'en' AS lang", "concat('this was ', id) AS text")
    assert language.fit_languages(copies.union(others).union(english), 20).families == [["de", "en"]]


def test_scores_beat_word_counts(spark):
    rows = [(i, "one two three four five six seven eight " * 6 + f"w{i}", i % 7 == 2) for i in range(70)] + [(99, None, True)]
    got = by_id(lm_scoring.scored(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")))
    assert got[2].n_tokens == 50 and got[2].n_known == 49 and got[2].train_tokens == 60 * 50 and got[99].n_tokens == 1
    assert got[2].score > got[2].base_score


def test_recurrent_model_against_one_step_at_a_time():
    model, rng = recurrent.RecurrentModel(100, 5, class_size=16, hidden=8), np.random.default_rng(4)
    texts = [np.append(rng.integers(1, 105, n), 0) for n in (0, 3, 40, 200)]
    sigmoid = lambda x: 1 / (1 + np.exp(-x))

    def plain(text):
        h, total = np.zeros(8), 0.0
        for before, word in zip([0, *text], text):
            x, u = model.p["input"][before], h @ model.p["state"]
            z, r = sigmoid(x[:8] + u[:8]), sigmoid(x[8:16] + u[8:16])
            h = (1 - z) * np.tanh(x[16:] + r * u[16:]) + z * h
            scores = [np.append(h, 1) @ model.p["class"]] + ([model.p["word"][word // 16] @ np.append(h, 1)] if word < 100 else [])
            chosen = [word // 16, word % 16] if word < 100 else [word - 100 + model.classes]
            total += sum(s[k] - np.log(np.exp(s).sum()) for s, k in zip(scores, chosen))
        return total

    assert model.score(texts) == pytest.approx([plain(t) for t in texts], rel=1e-5)
    inputs, targets, _ = model._stream([texts[2][:30]], 1)
    grads = {k: np.zeros_like(v) for k, v in model.p.items()}
    model._learn(inputs, targets, np.zeros((1, 8), np.float32), grads)
    for name, weights in model.p.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), weights.shape)
        kept, losses = weights[at], []
        for step in (0.01, -0.01):
            weights[at] = kept + step
            losses.append(-plain(texts[2][:30]) / 30)
        weights[at] = kept
        assert grads[name][at] == pytest.approx((losses[0] - losses[1]) / 0.02, rel=0.01)


def test_log_probabilities_with_large_weights():
    weights = np.array([[50, -50, 0], [60, -60, 0]], np.float32)  # e to the power of 110 is too large for 32 bits
    logs, _ = recurrent._log_softmax(np.ones((3, 2), np.float32), weights, np.arange(3), False)
    assert logs == pytest.approx([0, -220, -110])


def test_scores_learn_from_all_texts(spark, monkeypatch):
    # one made-up text far longer than the start, and few others: what follows a word is told by the long one alone
    monkeypatch.setattr(lm_scoring, "TASK_TOKENS", 20_000)
    learned = []
    whole = lm_scoring._learned
    monkeypatch.setattr(lm_scoring, "_learned", lambda parts, *a, **k: learned.append(sum(int((np.frombuffer(r.ids, "<i2") >= 0).sum()) for r in parts.collect())) or whole(parts, *a, **k))
    rows = [(0, "one two three four five six seven eight " * 15_000, False), (1, "one two three four five six seven eight " * 5, True), (2, "nine", False)]
    got = by_id(lm_scoring.scored(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), start_tokens=5_000))
    assert sum(learned) == got[1].train_tokens == 120_003 and learned[0] < 10_000 and len(learned) == 4
    assert got[1].score > 0.2 * got[1].base_score


def test_text_after_drawings_and_custom_elements():
    for tag in ("<svg-icon></svg-icon>", "<title-bar>", "<select-menu/>", "<svg/>", "<svg class='a>b' />", "<svg><path/>no</svg>", "<SVG\n>no</SVG >", "<title>no</title>"):
        assert " ".join(b.text for b in html_blocks.blocks(f"<div>{tag}<p>first</p><p>second</p></div>")) == "first second", tag
    assert [b.text for b in html_blocks.blocks("<p>one <svg/>two</p>")] == ["one two"]


def test_page_texts_of_unseen_pages():
    good = found = wanted = 0
    model = html_text.trained_labeller()
    for page in html_samples.sample_pages(100, 77):
        true = [b.text.replace(html_samples.MARK, "") for b in html_blocks.blocks(page) if html_samples.MARK in b.text]
        got = html_text.main_texts([page.replace(html_samples.MARK, "")], model)[0].split("\n")
        good, found, wanted = good + len(set(got) & set(true)), found + len(set(got)), wanted + len(set(true))
    assert good / found > 0.9 and good / wanted > 0.9
    assert html_text.main_texts([None, "", "<p", "<!-- x"], model)[:2] == ["", ""]
