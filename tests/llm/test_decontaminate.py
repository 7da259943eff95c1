"""Benchmark passages in documents: planted copies with edits, and alignment against a plain one."""

from __future__ import annotations

import random

import numpy as np

from tidemark.llm import decontaminate

ITEM = "Which river flows through the old town of Beldova before it reaches the northern sea at Karn?"


def test_edited_copies_are_found(spark):
    filler = "Nothing here resembles a question from any test at all. " * 40
    texts = {
        1: filler + ITEM + filler,
        2: filler + ITEM.upper().replace(" ", " \n ") + filler,
        3: filler + ITEM.replace("river", "rivers").replace("old ", "") + filler,
        4: filler,
        5: None,
        6: "",
        7: ITEM[: len(ITEM) // 2],
        8: filler * 200 + ITEM,
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, ""), (None, ITEM), (4, "short")], "item_id long, text string")
    found = decontaminate.find_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1), (3, 1), (8, 1)}
    whole = next(r for r in found if r.doc_id == 1)
    assert texts[1][whole.first : whole.last].strip(" .?") == ITEM.strip("?")
    assert sorted(r.doc_id for r in decontaminate.drop_leaks(docs, items).collect()) == [4, 5, 6, 7]
    assert decontaminate.find_leaks(docs, items.limit(0)).count() == 0
    assert decontaminate.drop_leaks(docs.limit(0), items).count() == 0


def test_banded_alignment_equals_a_plain_one():
    draw = random.Random(4)
    for _ in range(100):
        item = [draw.randrange(3) for _ in range(draw.randint(1, 12))]
        text = [draw.randrange(3) for _ in range(draw.randint(1, 20))]
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, start=1):
            above, row = row, [i]
            for j, b in enumerate(text, start=1):
                row.append(min(above[j - 1] + (a != b), above[j] + 1, row[-1] + 1))
        width = len(item) + len(text) + 1
        edits, _ = decontaminate.banded_edits(np.array(item), np.array(text), -len(item), width)
        assert edits == min(row)
