"""Near-duplicate texts and vectors against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from tidemark.llm import embeddings, minhash


def components(ids, linked):
    """Smallest id reachable from each id."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def word_sets(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def edited_texts():
    """Made-up texts: families that drift apart word by word, copies, and odd rows."""
    draw = random.Random(5)
    texts = [None, "", " \t\n", "one", "ONE", "One two", "É a b c", "é a b c", "w " * 30_000, "w " * 30_000 + "v"]
    for _ in range(12):
        words = [f"w{draw.randrange(10_000)}" for _ in range(draw.choice([20, 120, 400]))]
        for _ in range(12):
            words = words.copy()
            words[draw.randrange(len(words))] = "new"
            texts += [" ".join(words)] * draw.choice([1, 1, 3])
    return texts


def check_texts(spark, texts, words, percent, **settings):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = minhash.near_duplicates(docs, words=words, percent=percent, **settings).collect()
    sets = [word_sets(t, words) for t in texts]
    links = [
        (a, b)
        for a in range(len(texts))
        for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    want = components(range(len(texts)), links)
    assert {r.id: r.n_shingles for r in found} == {i: len(s) for i, s in enumerate(sets)}
    assert {r.id: r.component for r in found} == want


def test_texts_equal_brute_force(spark):
    check_texts(spark, edited_texts(), words=3, percent=85)


def test_small_tiles_lose_no_link(spark):
    check_texts(spark, edited_texts(), words=5, percent=80, block=3)


def test_one_text_of_a_group_stays(spark):
    rows = [(3, "a b c d e f", 1), (1, "a b c d e f", 2), (None, "a b c d e f", 3), (4, None, 4), (5, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _copy int")
    assert sorted(r._copy for r in minhash.drop_near_duplicates(docs).collect()) == [2, 3, 4, 5]
    assert minhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = []
    for label in (1, 2):
        for _ in range(25):
            vector = draw.normal(size=16)
            for _ in range(draw.integers(1, 8)):
                vector = vector + draw.normal(size=16) * 0.12
                rows += [(len(rows) + i, label, vector.tolist()) for i in range(draw.integers(1, 3))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    rows += [(1000 + i, 1, v) for i, v in enumerate(odd)]
    rows += [(2000, None, rows[0][2]), (2001, None, rows[0][2]), (2002, 1, [1e-300] * 3), (2003, 1, [1e300] * 3)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")

    def usable(row):
        return row[1] is not None and row[2] and None not in row[2] and np.isfinite(row[2]).all() and np.any(row[2])

    good = [(i, label, np.array(v) / max(map(abs, v))) for i, label, v in filter(usable, rows)]
    links = [
        (a, b)
        for a, x, v in good
        for b, y, w in good
        if b < a and x == y and len(v) == len(w) and v @ w >= 0.98 * np.sqrt((v @ v) * (w @ w))
    ]
    want = components([r[0] for r in rows], links)
    for block in (2048, 10):
        found = {r.id: r for r in embeddings.near_duplicate_vectors(vectors, block=block).collect()}
        assert {i: r.component for i, r in found.items()} == want
        assert {i: r.n_links for i, r in found.items()} == {i: sum(i in pair for pair in links) for i in want}


def test_quantisation_error_is_bounded():
    draw = np.random.default_rng(1)
    left, right = (embeddings.unit_rows(draw.normal(size=(200, 24)) ** 3) for _ in range(2))
    (a, s, e, length), (b, t, f, _) = embeddings.quantised(left), embeddings.quantised(right)
    coded = (a.astype(float) @ b.T.astype(float)) * s[:, None] * t
    assert (np.abs(coded - left @ right.T) <= e[:, None] + length[:, None] * f + 1e-12).all()


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert embeddings.near_duplicate_vectors(none).count() == 0


def test_repeated_rows_leave_one_and_texts_sharing_an_id_are_judged_apart(spark):
    one, other = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "ab")
    rows = [(1, one), (1, one), (1, one), (2, other), (3, other), (3, "quite another text than the others here")]
    rows += [(None, one), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.text) for r in minhash.drop_near_duplicates(docs).collect())
    assert kept == [(0, one), (0, one), (1, one), (2, other), (3, rows[5][1])]
