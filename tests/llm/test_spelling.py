"""Spelling variants equal a comparison of all pairs of words."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidemark.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def brute_force(counts: dict[str, int]) -> set[tuple]:
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    out = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return out


def test_equals_all_pairs(spark):
    draw = random.Random(3)
    counts = {"".join(draw.choices("abcdé", k=draw.randint(1, 6))): draw.choice([1, 2, 4, 9, 40]) for _ in range(900)}
    counts |= {"aaaaaaa": 1, "aaaaaaaa": 2, "aaaaaaaaa": 4, "aaaaaaaaaa": 8, "aaaaaaaaaaa": 16, "aaaaaaaaaaaa": 32}
    counts |= {"": 3, "😀日本": 5, "😀日": 10, "y" * 300: 1, "y" * 299 + "z": 2}
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, near string")
    assert {tuple(r) for r in spelling.spelling_variants(words).collect()} == brute_force(counts)
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_words_are_runs_of_letters(spark):
    texts = spark.createDataFrame([("Ébène ÉBÈNE don't x1y",), (None,), ("",), ("ébène " * 3,)], "text string")
    runs = texts.select(F.explode(spelling.letter_runs(F.col("text"))).alias("word"))
    assert sorted(r.word for r in runs.collect()) == sorted(["Ébène", "ÉbÈne", "don", "t", "x", "y", *["ébène"] * 3])
    assert [tuple(r) for r in spelling.count_words(runs).collect()] == [("ébène", 3)]
