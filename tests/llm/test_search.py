"""Ranked search returns what scoring every document for every item does."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tidemark.llm import search

SCHEMA = "doc_id long, text string, score string, item int"


def brute_force(docs, items, top):
    """(item, rank, document, score) from the definition, on characters instead of bytes."""

    def terms(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    counts = [(doc, Counter(terms(text))) for doc, text, *_ in docs if doc is not None]
    counts = [(doc, held) for doc, held in counts if held]
    total = sum(sum(held.values()) for _, held in counts)
    holders = Counter(term for _, held in counts for term in held)
    texts: dict[int, set[str]] = {}
    for item, text in items:
        texts.setdefault(item, set()).update(terms(text))
    out = set()
    for item, wanted in texts.items():
        scored = []
        for doc, held in counts:
            norm = 50 + 50 * sum(held.values()) * len(counts) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[term] + 1)))
                * (10**9 * held[term] // (1000 * held[term] + 20 * norm))
                for term in wanted & held.keys()
            )
            if score > 0:
                scored.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.mark.parametrize("block_chars", [4_000_000, 100])
def test_equals_scoring_everything(spark, block_chars):
    draw = random.Random(7)
    words = [f"w{i}" for i in range(200)]
    docs = [(i, " ".join(words[int(200 * draw.random() ** 3)] for _ in range(draw.choice([0, 3, 30, 200]))), "x", 1) for i in range(600)]
    docs += [(1000 + i, "W1, w150 w7", "x", 1) for i in range(40)]  # equal scores
    docs += [(2000, None, "x", 1), (2001, "!? --", "x", 1), (2002, "É é 日本語 W150\x00w9", "x", 1), (None, "w5 w150", "x", 1), (2003, "w3 " * 50_000, "x", 1)]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(1, 25)))) for i in range(20)]
    items += [(50, None), (51, ""), (52, "é É 日本語"), (53, "w150 w1"), (53, "w150 w1"), (53, "w8"), (54, "unknown"), (None, "w10 w11")]
    found = search.search_documents(
        spark.createDataFrame(docs, SCHEMA).repartition(5),
        spark.createDataFrame(items, "item_id long, text string"),
        top=10,
        block_chars=block_chars,
    )
    assert {tuple(r) for r in found.collect()} == brute_force(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1)], SCHEMA)
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search_documents(docs.limit(0), items).count() == 0
    assert search.search_documents(docs, items.limit(0)).count() == 0
